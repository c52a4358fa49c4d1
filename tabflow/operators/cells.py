"""Unpivot wide tables to long format so that one aggregation covers every column in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, min_by, posexplode, struct, when
from pyspark.sql.types import NumericType, StringType

from tabflow.functions.columns import constant, quoted
from tabflow.functions.numbers import finite_or_null


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def columns_to_array(columns: Sequence[str], data_type: str) -> Column:
    """Cast `columns` to `data_type` and combine them into one array column."""
    elements = ", ".join(f"cast({quoted(name)} as {data_type})" for name in columns)
    return expr(f"cast(array({elements}) as array<{data_type}>)")


def column_name_at(columns: Sequence[str], index_col: str) -> Column:
    """Look up the name in `columns` at the index stored in `index_col`."""
    return get(constant(list(columns), "array<string>"), index_col)


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value` rows, keeping only finite values."""
    unpivoted_df = df.select(
        *group_cols,
        posexplode(columns_to_array(columns, "double")).alias("_position", "value"),
    )
    return unpivoted_df.filter(finite_or_null(col("value")).isNotNull()).select(
        *group_cols, column_name_at(columns, "_position").alias("column_name"), "value"
    )


def count_values(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the `row_count` for each `column_name` and distinct `value` (cast to string), including nulls."""
    unpivoted_df = df.select(
        *group_cols,
        posexplode(columns_to_array(columns, "string")).alias("_position", "value"),
    )
    counts_df = unpivoted_df.groupBy(*group_cols, "_position", "value").agg(
        F.count("*").alias("row_count")
    )
    return counts_df.select(
        *group_cols,
        column_name_at(columns, "_position").alias("column_name"),
        "value",
        "row_count",
    )


def commonest(value: Column, count: Column) -> Column:
    """Aggregate value counts to the mode, ignoring nulls and breaking ties by the lowest value."""
    return min_by(value, when(value.isNotNull(), struct(-count, value)))
