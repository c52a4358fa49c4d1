"""Test helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*(columns or ["*"])).collect()), key=_sort_key
    )


def collect_column(df: DataFrame, column: str) -> list[Any]:
    """Collect the values of one column, preserving row order."""
    return [row[column] for row in df.collect()]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet dataset in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_probabilities(
    rows: Sequence, labels: Sequence, prediction_col: str = "prediction"
) -> None:
    """Assert that each row has a valid distribution over `labels` and predicts a highest-probability label."""
    for row in rows:
        assert len(row.probabilities) == len(labels)
        assert min(row.probabilities) >= 0 and math.isclose(sum(row.probabilities), 1)
        assert row.probabilities[labels.index(row[prediction_col])] == max(
            row.probabilities
        )


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value


def _sort_key(value: Any) -> tuple:
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (
        (0,)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
