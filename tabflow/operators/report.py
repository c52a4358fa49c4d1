"""Exploratory data analysis report for a table, as rows of (section, column_name, other_column, item, value).

| section        | item                                                              | value                    |
| -------------- | ----------------------------------------------------------------- | ------------------------ |
| `overview`     | rows, columns, missing_cells, duplicate_rows                      | count                    |
| `statistic`    | missing_percent, distinct_count, top_count, mean, median, ...     | value of the statistic   |
| `distribution` | each text value, and each numeric value or histogram bin          | row count                |
| `association`  | pearson for numeric pairs, else cramers_v with numerics binned    | coefficient              |
| `association`  | reported with cramers_v: pair_rows, values_a, values_b            | count                    |
| `missing`      | the columns that are missing together, or `correlation` of a pair | row count or coefficient |
| `alert`        | constant, unique, missing, high_cardinality, imbalanced, ...      | value that triggered it  |
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    get,
    isnull,
    lit,
    skewness,
    when,
)

from tabflow.functions.columns import column, quoted
from tabflow.functions.text import MISSING_SENTINEL
from tabflow.operators.associations import compute_correlation_matrix, cramers_v
from tabflow.operators.batches import union_results
from tabflow.operators.cells import (
    count_values,
    unpivot_numeric_columns,
    get_numeric_columns,
)
from tabflow.operators.distributions import equal_width_bin
from tabflow.operators.profiling import count_duplicates, profile_columns
from tabflow.operators.shaping import replace_with_null
from tabflow.session import run_concurrently, cut_lineage
from tabflow.sources.frames import create_local_dataframe

REPORT_SCHEMA = (
    "section string, column_name string, other_column string, item string, value double"
)

# Numeric columns with more distinct values than this are discretized into this many bins.
HISTOGRAM_BINS = 20

# An alert is raised above these thresholds.
MISSING_PERCENT_THRESHOLD = 1
HIGH_CARDINALITY_THRESHOLD = 50
DOMINANT_PERCENT_THRESHOLD = 90
ZEROS_PERCENT_THRESHOLD = 10
SKEWNESS_THRESHOLD = 20
STRONG_ASSOCIATION_THRESHOLD = 0.5

_CONTINGENCY_ITEMS = {name: name for name in ("pair_rows", "values_a", "values_b")} | {
    "cramers_v": "association"
}
_STATISTICS = (
    *(
        "missing_percent",
        "distinct_count",
        "top_count",
        "mean",
        "deviation",
        "skewness",
        "zeros_percent",
    ),
    *("minimum", "q1", "median", "q3", "maximum"),
)


def build_exploratory_report(
    df: DataFrame, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Profile `df`, treating '?' as missing. ID columns get statistics and alerts only.

    Associations between text columns use the raw values, since the pattern of '?' values is itself informative.
    """
    spark = df.sparkSession
    cleaned_df = replace_with_null(df)
    numeric_stats = unpivot_numeric_columns(
        cleaned_df, get_numeric_columns(cleaned_df)
    ).groupBy("column_name")
    numeric_stats = numeric_stats.agg(
        skewness("value").alias("skewness"),
        expr("100 * avg(double(value = 0)) as zeros_percent"),
    )
    profile_rows, duplicate_stats = run_concurrently(
        spark,
        [
            lambda: profile_columns(cleaned_df)
            .join(numeric_stats, "column_name", "left")
            .collect(),
            lambda: count_duplicates(df, ()).first(),
        ],
    )
    profiles = {row.column_name: row.asDict() for row in profile_rows}
    summary_df = create_local_dataframe(
        spark,
        _generate_summary_rows(
            profiles, duplicate_stats.total_rows, duplicate_stats.duplicate_rows
        ),
        REPORT_SCHEMA,
    )

    non_id_columns = [name for name in cleaned_df.columns if name not in id_columns]
    categorical_df = cut_lineage(
        df.select(*(_level(profiles[name]).alias(name) for name in non_id_columns))
    )
    counts_df = count_values(categorical_df, non_id_columns).filter(
        col("value") != MISSING_SENTINEL
    )
    columns_with_nulls = [
        name for name in cleaned_df.columns if profiles[name]["null_count"]
    ]
    sections = run_concurrently(
        spark,
        [
            lambda: cut_lineage(_counts_to_report_rows(counts_df, "distribution")),
            lambda: _build_association_section(cleaned_df, categorical_df),
            lambda: (
                _build_missingness_section(cleaned_df, columns_with_nulls)
                if columns_with_nulls
                else None
            ),
        ],
    )
    return union_results([summary_df, *sections])


def _generate_summary_rows(
    profiles: Mapping[str, Mapping[str, Any]], total: int, duplicate_count: int
) -> Iterator[tuple]:
    missing_count = sum(profile["null_count"] for profile in profiles.values())
    overview = {
        "rows": total,
        "columns": len(profiles),
        "missing_cells": missing_count,
        "duplicate_rows": duplicate_count,
    }
    yield from (
        ("overview", None, None, item, float(value)) for item, value in overview.items()
    )
    if duplicate_count:
        yield "alert", None, None, "duplicates", float(duplicate_count)
    for name, profile in profiles.items():
        yield from (
            ("statistic", name, None, item, float(profile[item]))
            for item in _STATISTICS
            if profile[item] is not None
        )
        yield from (
            ("alert", name, None, item, float(value))
            for item, value in _generate_alerts(profile, total)
        )


def _generate_alerts(
    profile: Mapping[str, Any], total: int
) -> Iterator[tuple[str, float]]:
    distinct_count = profile["distinct_count"]
    non_null_count = total - profile["null_count"]
    if (profile["missing_percent"] or 0) > MISSING_PERCENT_THRESHOLD:
        yield "missing", profile["missing_percent"]
    if distinct_count == 1:
        yield "constant", distinct_count
    if distinct_count <= 1:
        return
    if distinct_count == non_null_count:
        yield "unique", distinct_count
    if profile["kind"] == "text" and distinct_count > HIGH_CARDINALITY_THRESHOLD:
        yield "high_cardinality", distinct_count
    if 100 * (profile["top_count"] or 0) > DOMINANT_PERCENT_THRESHOLD * non_null_count:
        yield "imbalanced", 100 * profile["top_count"] / non_null_count
    if (profile["zeros_percent"] or 0) > ZEROS_PERCENT_THRESHOLD:
        yield "zeros", profile["zeros_percent"]
    if abs(profile["skewness"] or 0) > SKEWNESS_THRESHOLD:
        yield "skewed", profile["skewness"]


def _level(profile: Mapping[str, Any]) -> Column:
    """Convert a column to string categories, using equal-width bins for high-cardinality numeric columns."""
    value = column(profile["column_name"])
    if profile["kind"] == "text" or profile["distinct_count"] <= HISTOGRAM_BINS:
        return value.cast("string")
    low, high = profile["minimum"], profile["maximum"]
    bin_edges = [
        low + (high - low) * i / HISTOGRAM_BINS for i in range(HISTOGRAM_BINS + 1)
    ]
    bin_labels = array(
        *(
            lit(f"{start:.12g} to {end:.12g}")
            for start, end in zip(bin_edges, bin_edges[1:])
        )
    )
    return get(bin_labels, equal_width_bin(value, low, high, HISTOGRAM_BINS))


def _counts_to_report_rows(counts_df: DataFrame, section: str) -> DataFrame:
    return counts_df.selectExpr(
        f"'{section}' as section",
        "column_name",
        "value as item",
        "double(row_count) as value",
    )


def _pairs_to_report_rows(pairs_df: DataFrame, section: str, **items: str) -> DataFrame:
    """Unpivot to one row per column pair and item, dropping nulls. `items` maps each item to its source column."""
    stack_args = ", ".join(f"'{item}', double({name})" for item, name in items.items())
    return pairs_df.selectExpr(
        f"'{section}' as section",
        "column_a as column_name",
        "column_b as other_column",
        f"stack({len(items)}, {stack_args}) as (item, value)",
    ).dropna(subset="value")


def _build_association_section(df: DataFrame, categorical_df: DataFrame) -> DataFrame:
    numeric_columns = [
        name for name in get_numeric_columns(df) if name in categorical_df.columns
    ]
    pearson_df = compute_correlation_matrix(df, numeric_columns).filter(
        "column_a < column_b"
    )
    pearson_df = _pairs_to_report_rows(pearson_df, "association", pearson="correlation")
    cramers_v_df = cramers_v(
        categorical_df,
        [
            pair
            for pair in combinations(categorical_df.columns, 2)
            if not set(pair) <= set(numeric_columns)
        ],
    )
    associations_df = cut_lineage(
        pearson_df.unionByName(
            _pairs_to_report_rows(cramers_v_df, "association", **_CONTINGENCY_ITEMS)
        )
    )
    strong_df = associations_df.filter(
        col("item").isin("pearson", "cramers_v")
        & (F.abs("value") > STRONG_ASSOCIATION_THRESHOLD)
    )
    return associations_df.unionByName(
        strong_df.withColumns(
            {"section": lit("alert"), "item": lit("strong_association")}
        )
    )


def extract_categorical_associations(
    report_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Extract from a report the `associations.cramers_v` results for every pair of the given non-numeric columns."""
    is_selected_pair = col("column_name").isin(list(columns)) & col(
        "other_column"
    ).isin(list(columns))
    grouped_pairs = report_df.filter(
        (col("section") == "association") & is_selected_pair
    ).groupBy("column_name", "other_column")
    pivoted_df = grouped_pairs.pivot("item", list(_CONTINGENCY_ITEMS)).max("value")
    return pivoted_df.selectExpr(
        "column_name as column_a",
        "other_column as column_b",
        *(
            f"bigint({name}) as {name}"
            for name in ("pair_rows", "values_a", "values_b")
        ),
        "cramers_v as association",
    )


def _build_missingness_section(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    null_pattern = concat_ws(
        ", ", *(when(isnull(quoted(name)), name) for name in columns)
    )
    counts_df = (
        df.groupBy(null_pattern.alias("value"))
        .agg(count("*").alias("row_count"))
        .replace("", "(none)")
    )
    patterns_df = _counts_to_report_rows(
        counts_df.withColumn("column_name", lit(None).cast("string")), "missing"
    )
    null_indicators_df = df.selectExpr(
        *(f"int({quoted(name)} is null) as {quoted(name)}" for name in columns)
    )
    correlations_df = compute_correlation_matrix(null_indicators_df, columns).filter(
        "column_a < column_b"
    )
    return union_results(
        [
            patterns_df,
            _pairs_to_report_rows(
                correlations_df, "missing", correlation="correlation"
            ),
        ]
    )
