"""Exact, linearly interpolated quantiles.

Spark's `percentile` buffers all distinct values of a group in one task's memory, and `percentile_approx` does not
interpolate. The implementations here never collect a whole group into a single task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, floor, struct, when

from tabflow.operators.cells import unpivot_numeric_columns
from tabflow.operators.ranking import add_running_totals
from tabflow.sources.frames import create_local_dataframe

HISTOGRAM_BUCKETS = 8192


class Quantiles(NamedTuple):
    count: int
    values: list[float]


def select_quantiles(
    values_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> dict[tuple, Quantiles]:
    """Compute quantiles of the finite double column `value`, grouped by low-cardinality `keys` such as column or fold.

    Builds a histogram and iteratively refines only the buckets that contain a target rank and more than one distinct
    value. Only bucket aggregates are shuffled. The first histogram is log-scaled, so it needs no bounds and resolves
    integers up to `HISTOGRAM_BUCKETS` in one scan; each further scan narrows the range by that factor.
    """
    rank_values = _find_values_at_ranks(values_df, keys, probabilities)

    def interpolate(key: tuple, count: int, probability: float) -> float:
        position = probability * (count - 1)
        lower = rank_values[key, count][math.floor(position)]
        upper = rank_values[key, count][math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        key: Quantiles(count, [interpolate(key, count, p) for p in probabilities])
        for key, count in rank_values
    }


def _find_values_at_ranks(
    values_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> dict[tuple, dict]:
    """Map each (key, value count) to a {rank: value} dict covering the floor and ceiling ranks of every quantile."""
    rank_keys = [*keys, "total", "rank"]
    ranks_sql = ", ".join(
        f"{round_fn}({float(p)!r}d * (total - 1))"
        for p in probabilities
        for round_fn in ("floor", "ceil")
    )
    buckets_df = (
        _build_histogram(
            values_df,
            keys,
            expr(f"floor(signum(value) * log1p(abs(value)) * {HISTOGRAM_BUCKETS})"),
        )
        .withColumn("total", F.sum("rows").over(Window.partitionBy(*keys)))
        .withColumn("rank", expr(f"explode(array_distinct(array({ranks_sql})))"))
    )
    rank_values = defaultdict(dict)
    while True:
        target_buckets_df = buckets_df.filter(
            "before <= rank and rank < before + rows"
        ).select(*rank_keys, "low", "high", "before")
        unresolved_buckets = []
        for bucket in target_buckets_df.collect():
            if bucket.low == bucket.high:
                rank_values[bucket[: len(keys)], bucket.total][bucket.rank] = bucket.low
            else:
                unresolved_buckets.append(bucket)
        if not unresolved_buckets:
            return rank_values
        ranges_df = create_local_dataframe(
            values_df.sparkSession, unresolved_buckets, target_buckets_df.schema
        ).toDF(*rank_keys, "start", "stop", "skipped")
        in_range_df = values_df.join(broadcast(ranges_df), list(keys)).filter(
            "value between start and stop"
        )
        refined_bucket_expr = expr(
            f"floor((value - start) / (stop - start) * {HISTOGRAM_BUCKETS})"
        )
        buckets_df = _build_histogram(
            in_range_df, [*rank_keys, "skipped"], refined_bucket_expr
        ).withColumn("before", expr("before + skipped"))


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], bucket_expr: Column
) -> DataFrame:
    """Compute each bucket's count (`rows`), min (`low`), max (`high`) and preceding cumulative count (`before`)."""
    buckets_df = values_df.groupBy(*keys, bucket_expr.alias("bucket")).agg(
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return buckets_df.withColumn(
        "before",
        F.sum("rows").over(Window.partitionBy(*keys).orderBy("bucket")) - col("rows"),
    )


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute quantiles of each column's finite values, omitting columns that have none."""
    if not columns:
        return {}
    quantiles_by_key = select_quantiles(
        unpivot_numeric_columns(df, columns), ["column_name"], probabilities
    )
    return {name: quantiles for (name,), quantiles in quantiles_by_key.items()}


def compute_grouped_quantiles(
    counts_df: DataFrame, by: Sequence[str], probabilities: dict[str, float]
) -> DataFrame:
    """Compute quantiles for any number of groups from the `row_count` of each distinct `value`.

    Returns the grouping columns, the `total` count and one column per entry of `probabilities`.
    """
    cumulative_df = add_running_totals(
        counts_df, by, ["value"], {"reached": col("row_count")}
    )
    totals_df = counts_df.groupBy(*by).agg(F.sum("row_count").alias("total"))

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(when(col("reached") > rank, col("value")))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("total") - 1) * probability
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    join_key = struct(*by).alias("_group")
    joined_df = cumulative_df.select("*", join_key).join(
        totals_df.select(join_key, "total"), "_group"
    )
    return joined_df.groupBy(*by, "total").agg(
        *(interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )
