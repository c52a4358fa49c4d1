"""Column selection, schema alignment, type coercion, null handling and deduplication."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    zeroifnull,
)

from tabflow.functions.columns import column, constant, quoted
from tabflow.functions.numbers import parse_decimal
from tabflow.functions.text import MISSING_SENTINEL, null_if_in
from tabflow.operators.cells import columns_to_array, column_name_at, text_columns
from tabflow.sources.frames import create_local_dataframe


def conform_columns(
    df: DataFrame, expected_columns: Sequence[str], fill_value: Any = None
) -> DataFrame:
    """Select exactly the `expected_columns`, in order, filling missing columns with `fill_value`.

    Name matching is case-insensitive and treats hyphens and underscores as equivalent.
    """
    source_names = {_normalize_column_name(name): name for name in df.columns}
    return df.select(
        *(
            (
                column(source_names[_normalize_column_name(name)])
                if _normalize_column_name(name) in source_names
                else lit(fill_value)
            ).alias(name)
            for name in expected_columns
        )
    )


def _normalize_column_name(name: str) -> str:
    return name.lower().replace("-", "_")


def align_columns(
    left_df: DataFrame, right_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Project both DataFrames to their common columns, in the column order of `left_df`."""
    common_columns = [
        quoted(name) for name in left_df.columns if name in right_df.columns
    ]
    return left_df.select(*common_columns), right_df.select(*common_columns)


def replace_with_null(
    df: DataFrame,
    null_values: Sequence[str] = (MISSING_SENTINEL,),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace strings that exactly match one of `null_values` with null, in the given columns (default: all)."""
    target_columns = [
        name for name in text_columns(df) if columns is None or name in columns
    ]
    null_values_array = constant(list(null_values), "array<string>")
    return df.withColumns(
        {name: null_if_in(name, null_values_array) for name in target_columns}
    )


def fill_constants(
    df: DataFrame, string_fill: str = "Unknown", numeric_fill: float = 0
) -> DataFrame:
    """Fill missing values with `string_fill` in string columns and `numeric_fill` in numeric columns."""
    return df.fillna(string_fill).fillna(numeric_fill)


def _parse_number(value: Column) -> Column:
    return parse_decimal(btrim(value, lit(string.whitespace)))


def build_coercion_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the missing (null, empty or '?'), numeric and unparseable values in each string column.

    `is_numeric` is true if no value fails to parse. `forced_mean` is the mean with missing and unparseable values
    counted as 0.
    """
    unpivoted_df = df.select(
        posexplode(columns_to_array(columns, "string")).alias("position", "cell")
    )
    counts_df = (
        unpivoted_df.withColumn("number", _parse_number(col("cell")))
        .groupBy("position")
        .agg(
            count("*").alias("cells"),
            count_if(isnull("cell") | col("cell").isin("", MISSING_SENTINEL)).alias(
                "missing_values"
            ),
            count("number").alias("number_values"),
            avg(zeroifnull("number")).alias("forced_mean"),
        )
    )
    column_names_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    report_df = column_names_df.join(
        counts_df.withColumn("column_name", column_name_at(columns, "position")),
        "column_name",
        "left",
    )
    return report_df.fillna(0, ["cells", "missing_values", "number_values"]).selectExpr(
        *["column_name", "missing_values", "number_values"],
        "cells - missing_values - number_values as failed_values",
        "failed_values = 0 as is_numeric",
        "forced_mean",
    )


def coerce_numeric(
    df: DataFrame, columns: Sequence[str], force: bool = False, default: float = 0.0
) -> DataFrame:
    """Convert the given string columns to double, skipping those with unparseable values unless `force` is set.

    Missing and unparseable values in a converted column become `default`.
    """
    if not force:
        columns = [
            row.column_name
            for row in build_coercion_report(df, columns).filter("is_numeric").collect()
        ]
    return df.withColumns(
        {
            name: coalesce(_parse_number(column(name)), lit(float(default)))
            for name in columns
        }
    )


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a missing value in any of the columns."""
    return df.dropna(how="any", subset=[quoted(name) for name in columns or df.columns])


def drop_empty_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with missing values in all of the columns."""
    return df.dropna(how="all", subset=[quoted(name) for name in columns or df.columns])


def drop_duplicates(df: DataFrame, min_col: str | None = None) -> DataFrame:
    """Deduplicate rows, treating nulls as equal. `min_col` is excluded from the comparison and keeps its minimum."""
    if min_col is None:
        return df.distinct()
    dedup_keys = [quoted(name) for name in df.columns if name != min_col]
    return (
        df.groupBy(*dedup_keys)
        .agg(F.min(quoted(min_col)).alias(min_col))
        .select(*map(quoted, df.columns))
    )
