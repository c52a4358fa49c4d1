"""Aggregations for crosstabs, box plots and pair plots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, floor, lit, sequence, when

from tabflow.functions.columns import column, quoted
from tabflow.functions.numbers import finite_or_null
from tabflow.operators.associations import explode_column_pairs
from tabflow.operators.cells import column_name_at, unpivot_numeric_columns
from tabflow.operators.quantiles import compute_grouped_quantiles
from tabflow.operators.ranking import add_running_totals
from tabflow.session import cut_lineage


def _count_pairs(df: DataFrame, index_col: str, pivot_col: str) -> DataFrame:
    group_columns = [quoted(index_col), quoted(pivot_col)]
    return (
        df.dropna(subset=group_columns)
        .groupBy(*group_columns)
        .agg(count("*").alias("row_count"))
    )


def crosstab(df: DataFrame, index_col: str, pivot_col: str) -> DataFrame:
    """Return the `row_count` of every combination of the two columns' values, or null if it never occurs.

    The distinct `pivot_col` values are numbered, each `index_col` value is exploded over those numbers, and an
    equi-join maps them back to values. Cost scales with the output size, and neither value set has to fit in memory.
    """
    counts_df = cut_lineage(_count_pairs(df, index_col, pivot_col))
    pivot_values_df = add_running_totals(
        counts_df.select(quoted(pivot_col)).distinct(),
        [],
        [pivot_col],
        {"_slot": lit(1)},
    )
    num_pivot_values = pivot_values_df.agg(count("*")).scalar()
    index_values_df = (
        counts_df.select(quoted(index_col))
        .distinct()
        .withColumn("_width", num_pivot_values)
    )
    grid_df = index_values_df.withColumn(
        "_slot", explode(sequence(lit(1), "_width"))
    ).join(pivot_values_df, "_slot")
    return grid_df.join(counts_df, [index_col, pivot_col], "left").select(
        quoted(index_col), quoted(pivot_col), "row_count"
    )


def wide_crosstab(df: DataFrame, index_col: str, pivot_col: str) -> DataFrame:
    """Return a crosstab with one column per `pivot_col` value. Spark raises above `spark.sql.pivotMaxValues` values.

    Column names are case-insensitive, so colliding names are suffixed with '_' until they are unique.
    """
    pivoted_df = (
        _count_pairs(df, index_col, pivot_col)
        .groupBy(quoted(index_col))
        .pivot(quoted(pivot_col))
        .sum("row_count")
    )
    unique_names: dict[str, str] = {}
    for name in pivoted_df.columns:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return pivoted_df.toDF(*unique_names.values())


def compute_boxplot_stats(
    df: DataFrame, value_col: str, by: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute each group's `total`, exact quartiles, whiskers within `iqr_multiplier` IQRs, and outlier count."""
    values_df = df.select(
        quoted(by), finite_or_null(column(value_col).cast("double")).alias("value")
    ).dropna()
    counts_df = cut_lineage(
        values_df.groupBy(quoted(by), "value").agg(count("*").alias("row_count"))
    )
    quartiles_df = compute_grouped_quantiles(
        counts_df, [by], {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    margin = (col("q3") - col("q1")) * iqr_multiplier
    is_inlier = col("value").between(col("q1") - margin, col("q3") + margin)
    return (
        counts_df.join(quartiles_df, by)
        .groupBy(quoted(by), "total", "q1", "median", "q3")
        .agg(
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("row_count"))).alias("outliers"),
        )
    )


def compute_value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the minimum and maximum finite value of each column, or (0, 0) if it has none."""
    range_rows = (
        unpivot_numeric_columns(df, columns)
        .groupBy("column_name")
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    return dict.fromkeys(columns, (0.0, 0.0)) | {
        name: (low, high) for name, low, high in range_rows
    }


def equal_width_bin(value: Column, low: float, high: float, bins: int) -> Column:
    """Return the zero-based index of `value` among `bins` equal-width bins.

    `high` falls in the last bin, and a constant column falls in the first. Multiplying before dividing makes the
    result exact for 32-bit integers.
    """
    bin_index = floor(
        (finite_or_null(value.cast("double")) - low) * bins / (high - low or 1.0)
    )
    return when(bin_index >= bins, bins - 1).otherwise(bin_index).cast("int")


def compute_pair_histograms(
    df: DataFrame, columns: Sequence[str], by: str, bins: int = 20
) -> DataFrame:
    """Compute a 2D histogram per class for every column pair. A column paired with itself gives its 1D histogram."""
    ranges = compute_value_ranges(df, columns)
    bin_indices = array(
        *(equal_width_bin(column(name), *ranges[name], bins) for name in columns)
    )
    pairs_df = explode_column_pairs(
        df, bin_indices, len(columns), True, [quoted(by)]
    ).dropna(subset=["value_a", "value_b"])
    counts_df = pairs_df.groupBy("a", "b", quoted(by), "value_a", "value_b").agg(
        count("*").alias("row_count")
    )
    return counts_df.select(
        column_name_at(columns, "a").alias("column_a"),
        column_name_at(columns, "b").alias("column_b"),
        quoted(by),
        col("value_a").alias("bin_a"),
        col("value_b").alias("bin_b"),
        "row_count",
    )
