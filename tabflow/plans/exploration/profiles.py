"""Data profiling for the training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabflow.operators import associations, distributions, profiling
from tabflow.operators.batches import union_results
from tabflow.operators.cells import get_numeric_columns, text_columns
from tabflow.operators.report import (
    extract_categorical_associations,
    build_exploratory_report,
)
from tabflow.operators.shaping import drop_incomplete_rows
from tabflow.plans.cover import schema as cover
from tabflow.plans.readmission.schema import IDENTIFIERS
from tabflow.plans.species.sheets import read_sheets
from tabflow.session import cut_lineage
from tabflow.sources.files import Location
from tabflow.sources.frames import read_dataset, repartition_to_cores
from tabflow.sources.tables import Table
from tabflow.sources.workspace import Workspace

TRAINING_TABLES = ("cover_raw", "encounters", "penguin_sheets", "regression_samples")

# Columns that identify a row rather than hold observed values.
ID_COLUMNS_BY_TABLE = {"encounters": IDENTIFIERS, "cover_raw": ("id", "inserted_at")}

PLOTTED_MEASUREMENTS = ("elevation", "slope", "hillshade_9am", "hillshade_3pm")


def _add_table_name(table_name: str, df: DataFrame) -> DataFrame:
    return df.select(lit(table_name).alias("table_name"), "*")


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, column count and column types of each training table."""
    return union_results(
        _add_table_name(
            name, profiling.get_table_shape(read_dataset(spark, data_dir, name))
        )
        for name in TRAINING_TABLES
    )


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows (excluding first occurrences) in the raw tables, with and without their ID columns."""
    return union_results(
        _add_table_name(
            name,
            profiling.count_duplicates(read_dataset(spark, data_dir, name), id_columns),
        )
        for name, id_columns in ID_COLUMNS_BY_TABLE.items()
    )


def row_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five forest-cover rows by ID and a random sample of five."""
    return profiling.preview_rows(
        read_dataset(spark, data_dir, "cover_raw").select("id", *cover.VALUE_COLUMNS),
        ["id"],
    )


def encounter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each encounter column (missing and distinct counts, mode or numeric statistics) and export to CSV."""
    profile_df = cut_lineage(
        profiling.profile_columns(
            repartition_to_cores(read_dataset(spark, data_dir, "encounters"))
        )
    )
    Workspace.fresh(spark).export("encounter_profile").replace(profile_df.coalesce(1))
    return profile_df


def encounter_report(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Save and return a report of the encounters' alerts, distributions, associations and missing-value patterns.

    The report overwrites the `Table` at `path`, or is written to a new workspace if no path is given.
    """
    report_table = (
        Table(Location(spark, path))
        if path
        else Workspace.fresh(spark).table("encounter_report")
    )
    return report_table.replace(
        build_exploratory_report(
            repartition_to_cores(read_dataset(spark, data_dir, "encounters")),
            IDENTIFIERS,
        )
    ).read()


def saved_text_associations(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Save the encounter report and extract the bias-corrected Cramér's V for each pair of string columns."""
    string_columns = text_columns(read_dataset(spark, data_dir, "encounters"))
    return extract_categorical_associations(
        encounter_report(spark, data_dir, path), string_columns
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and proportions for each of the encounters' string columns."""
    encounters_df = read_dataset(spark, data_dir, "encounters")
    return profiling.compute_value_frequencies(
        encounters_df, text_columns(encounters_df)
    )


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the encounters' string columns by cardinality and flag constant and binary columns."""
    encounters_df = read_dataset(spark, data_dir, "encounters")
    return profiling.compute_cardinalities(
        encounters_df, text_columns(encounters_df)
    ).selectExpr(
        "column_name",
        "distinct_count",
        "place",
        "place <= 15 as in_top_15",
        "is_constant",
        "is_binary",
        "few_values",
    )


def sketched_sample_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and approximate quartiles and distinct counts for the high-cardinality regression columns."""
    samples_df = read_dataset(spark, data_dir, "regression_samples").drop("sample_id")
    return profiling.describe_numeric_approx(samples_df, samples_df.columns)


def encounter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of the encounters' numeric columns."""
    encounters_df = repartition_to_cores(read_dataset(spark, data_dir, "encounters"))
    return associations.compute_correlation_matrix(
        encounters_df, get_numeric_columns(encounters_df)
    )


def redundant_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of forest-cover measurements with an absolute correlation above 0.8."""
    return associations.find_correlated_pairs(
        repartition_to_cores(read_dataset(spark, data_dir, "cover_raw")),
        cover.MEASUREMENT_COLUMNS,
    )


def measurement_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histogram counts for a pair plot of four measurements by cover type, using only complete rows."""
    complete_df = drop_incomplete_rows(
        read_dataset(spark, data_dir, "cover_raw"), cover.VALUE_COLUMNS
    )
    return distributions.compute_pair_histograms(
        complete_df, PLOTTED_MEASUREMENTS, cover.LABEL
    )


def species_by_island(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count penguins by species and island; the count is null for unobserved combinations."""
    counts_df = distributions.crosstab(
        read_sheets(spark, data_dir), "species", "island"
    )
    return counts_df.withColumnRenamed("row_count", "penguins")


def species_by_island_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count penguins by species, pivoted to one column per island."""
    return distributions.wide_crosstab(
        read_sheets(spark, data_dir), "species", "island"
    )


def body_mass_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute body mass quartiles, whiskers and outliers for each species."""
    stats_df = distributions.compute_boxplot_stats(
        read_sheets(spark, data_dir), "body_mass_g", "species"
    )
    return stats_df.withColumnRenamed("total", "penguins")
