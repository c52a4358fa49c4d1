"""Shuffled batch assignment, cumulative batch selection and row count validation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, when

from tabflow.operators.ranking import (
    draw,
    add_running_totals,
    shuffle_and_range_partition,
)
from tabflow.operators.splits import DEFAULT_SEED

DEFAULT_BATCH_SIZE = 15_000


class CountMismatchError(RuntimeError):
    """Raised when the stored row count differs from the expected count."""


def assign_batches(
    df: DataFrame,
    key: Sequence[str],
    size: int = DEFAULT_BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Shuffle by the unique `key` and add zero-based `position` and `batch_id`. Only the last batch may be partial."""
    shuffled_df = shuffle_and_range_partition(
        df, draw(key, seed, "batches"), df.count()
    )
    return shuffled_df.withColumn(
        "batch_id", expr(f"cast(position div {size:d} as int)")
    )


def select_cumulative_batches(batched_df: DataFrame, last_batch: int) -> DataFrame:
    """Return the rows of batches 0 through `last_batch`.

    Rows are written in position order, so Parquet statistics let the scan skip later batches. Partitioning by batch
    would prune them too, but would split a large table into millions of small files.
    """
    return batched_df.filter(col("batch_id") <= last_batch)


def build_batch_manifest(batched_df: DataFrame) -> DataFrame:
    """Return each batch's row count, first and last position, and cumulative row count."""
    batch_stats_df = batched_df.groupBy("batch_id").agg(
        count("*").alias("batch_rows"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )
    return add_running_totals(
        batch_stats_df, [], ["batch_id"], {"cumulative_rows": col("batch_rows")}
    )


def validate_manifest(manifest_df: DataFrame, total_rows: int, size: int) -> None:
    """Raise unless the cumulative counts, and hence the batch counts, match `total_rows` split into batches of `size`."""
    actual_df = manifest_df.select(
        "batch_id", col("cumulative_rows").alias("actual_rows")
    )
    assert_counts_match(
        reconcile_counts(
            _build_expected_totals(manifest_df.sparkSession, total_rows, size),
            actual_df,
            ["batch_id"],
        ),
        True,
    )


def _build_expected_totals(
    spark: SparkSession, total_rows: int, size: int
) -> DataFrame:
    cumulative_rows = least((col("id") + 1) * size, lit(total_rows))
    batch_ids_df = spark.range((total_rows + size - 1) // size)
    return batch_ids_df.select(
        col("id").alias("batch_id"), cumulative_rows.alias("expected_rows")
    )


def reconcile_counts(
    expected_df: DataFrame, actual_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Compare `expected_rows` with `actual_rows` per key, adding `difference` and `verdict` columns."""
    joined_df = expected_df.join(actual_df, list(join_keys), "full").fillna(
        0, ["actual_rows"]
    )
    difference = col("actual_rows") - col("expected_rows")
    verdict = (
        when(difference.isNull(), "undeclared")
        .when(difference == 0, "match")
        .when(col("actual_rows") == 0, "absent")
        .otherwise("mismatch")
    )
    return joined_df.select(
        *join_keys,
        "expected_rows",
        "actual_rows",
        difference.alias("difference"),
        verdict.alias("verdict"),
    )


def assert_counts_match(
    reconciled_df: DataFrame, require_declared: bool = False
) -> None:
    """Raise `CountMismatchError` with a sample of the mismatches if any declared count differs from the actual count."""
    allowed_verdicts = ["match"] if require_declared else ["match", "undeclared"]
    mismatches = reconciled_df.filter(~col("verdict").isin(allowed_verdicts)).take(5)
    if mismatches:
        raise CountMismatchError(
            f"Row counts differ, for example: {[row.asDict() for row in mismatches]}"
        )


def assert_row_count(dataset_name: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise CountMismatchError(
            f"{dataset_name} has {actual} rows where {expected} were expected"
        )


def union_results(results: Iterable[DataFrame | None]) -> DataFrame:
    """Union partial results by column name, skipping `None`. Raise `ValueError` if no results remain."""
    dfs = [result for result in results if result is not None]
    if not dfs:
        raise ValueError("There are no results to gather")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
