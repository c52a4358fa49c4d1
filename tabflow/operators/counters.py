"""Service metrics computed from cumulative counters scraped from every instance.

A series is identified by its instance, metric and label set. Samples are pre-aggregated per minute, and only those
aggregates are shuffled to a single task, so even a very large series is processed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    floor,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from tabflow.functions.columns import constant
from tabflow.functions.numbers import finite_or_null, parse_decimal
from tabflow.functions.times import add_seconds, floor_time, ticks_between
from tabflow.operators.calls import (
    PERCENTILES,
    aggregate_by_window,
    interpolate_in_bucket,
)

LABEL_COLUMNS = ("method", "endpoint", "status", "prediction_class", "error_type", "le")
SERIES_KEY = ("instance", "metric", *LABEL_COLUMNS)

SECONDS_PER_MINUTE = 60
STALE_SECONDS = 300


def label_text(name: str) -> Column:
    """Return the label column with nulls replaced by an empty string."""
    return coalesce(name, lit("")).alias(name)


def _filter_finite_samples(samples_df: DataFrame) -> DataFrame:
    return samples_df.filter(finite_or_null(col("reading")).isNotNull())


def _counter_delta(previous: Column, current: Column) -> Column:
    """Return the increase between two readings, treating a decrease as a counter reset to zero."""
    return when(current < previous, current).otherwise(current - previous)


def compute_counter_increases(samples_df: DataFrame) -> DataFrame:
    """Compute the `increase` per series for every minute that contains a sample other than the series' first.

    Each delta is attributed to the later sample's minute, however long the gap. Nothing is extrapolated.
    """
    readings_df = (
        _filter_finite_samples(samples_df)
        .groupBy(*SERIES_KEY, "scraped_at")
        .agg(F.max("reading").alias("reading"))
    )
    readings_df = readings_df.withColumn(
        "window_start", floor_time(col("scraped_at"), SECONDS_PER_MINUTE)
    )
    previous = lag("reading").over(
        Window.partitionBy(*SERIES_KEY, "window_start").orderBy("scraped_at")
    )
    per_minute_df = (
        readings_df.withColumn("rise", _counter_delta(previous, col("reading")))
        .groupBy(*SERIES_KEY, "window_start")
        .agg(
            F.sum("rise").alias("inside"),
            min_by("reading", "scraped_at").alias("opening"),
            max_by("reading", "scraped_at").alias("closing"),
        )
    )
    boundary_delta = _counter_delta(
        lag("closing").over(Window.partitionBy(*SERIES_KEY).orderBy("window_start")),
        col("opening"),
    )
    increase = coalesce(col("inside") + boundary_delta, col("inside"), boundary_delta)
    return per_minute_df.select(
        *SERIES_KEY, "window_start", increase.alias("increase")
    ).filter("increase is not null")


def compute_counter_rates(samples_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the total increase, per-second rate and reporting instance count per minute, metric and label."""
    grouped = compute_counter_increases(samples_df).groupBy(
        "window_start", "metric", *map(label_text, by)
    )
    return grouped.agg(
        F.sum("increase").alias("increase"),
        (F.sum("increase") / SECONDS_PER_MINUTE).alias("rate_per_second"),
        count_distinct("instance").alias("instances"),
    )


def compute_sliding_rates(
    samples_df: DataFrame, minutes: Mapping[str, Sequence[int]], by: Sequence[str]
) -> DataFrame:
    """Compute `increase` and `rate_per_second` per metric and label over windows that slide by one minute.

    `minutes` maps each requested metric to its window lengths. Instances are summed unless `by` includes `instance`.
    """
    increases_df = compute_counter_increases(
        samples_df.filter(col("metric").isin(*minutes))
    )
    offsets_by_metric = {
        metric: [
            {
                "window_seconds": length * SECONDS_PER_MINUTE,
                "earlier": offset * SECONDS_PER_MINUTE,
            }
            for length in lengths
            for offset in range(length)
        ]
        for metric, lengths in minutes.items()
    }
    offsets_map = constant(
        [offsets_by_metric],
        "array<map<string, array<struct<window_seconds int, earlier int>>>>",
    )[0]
    window_start = add_seconds(col("window_start"), -col("earlier")).alias(
        "window_start"
    )
    grouped = increases_df.select("*", inline(offsets_map[col("metric")])).groupBy(
        window_start, "window_seconds", "metric", *map(label_text, by)
    )
    totals_df = grouped.agg(F.sum("increase").alias("increase"))
    return totals_df.withColumn(
        "rate_per_second", col("increase") / col("window_seconds")
    )


def compute_sliding_means(
    samples_df: DataFrame, histogram: str, by: Sequence[str], minutes: int = 5
) -> DataFrame:
    """Compute a histogram's `observations` and `mean` per label over windows of `minutes` that slide by one minute.

    Both are derived from the increases of its `_count` and `_sum` series. Windows without observations are omitted.
    """
    metric_filters = {
        suffix: col("metric") == f"{histogram}_{suffix}" for suffix in ("sum", "count")
    }
    increases_df = compute_counter_increases(
        samples_df.filter(metric_filters["sum"] | metric_filters["count"])
    )
    labelled_df = increases_df.withColumns({name: label_text(name) for name in by})
    total, count = (
        F.sum(when(condition, col("increase"))) for condition in metric_filters.values()
    )
    aggregates = [count.alias("observations"), try_divide(total, count).alias("mean")]
    return aggregate_by_window(
        labelled_df,
        by,
        aggregates,
        minutes * SECONDS_PER_MINUTE,
        SECONDS_PER_MINUTE,
        time="window_start",
    ).filter("observations > 0")


def compute_instant_totals(
    samples_df: DataFrame, labels_by_metric: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Sum the latest non-stale reading of every series at each minute boundary.

    `labels_by_metric` maps each requested metric to its grouping labels, whose values are concatenated with '|'.
    """
    # Only the last reading of each minute affects the result. It is valid until it is superseded or goes stale.
    minute = floor((unix_micros("scraped_at") - 1) / (SECONDS_PER_MINUTE * 1_000_000))
    latest_df = (
        _filter_finite_samples(samples_df.filter(col("metric").isin(*labels_by_metric)))
        .groupBy(*SERIES_KEY, minute.alias("minute"))
        .agg(F.max(struct("scraped_at", "reading")).alias("last"))
        .select(*SERIES_KEY, "last.*")
    )
    next_scraped_at = lead("scraped_at").over(
        Window.partitionBy(*SERIES_KEY).orderBy("scraped_at")
    )
    intervals_df = latest_df.withColumn(
        "until",
        least(next_scraped_at, add_seconds(col("scraped_at"), lit(STALE_SECONDS))),
    )
    label_exprs = {
        metric: concat_ws("|", *map(label_text, names))
        for metric, names in labels_by_metric.items()
    }
    label = coalesce(
        *(when(col("metric") == metric, expr) for metric, expr in label_exprs.items())
    )
    evaluated_at = explode(
        ticks_between(col("scraped_at"), col("until"), SECONDS_PER_MINUTE)
    )
    return (
        intervals_df.select(
            evaluated_at.alias("evaluated_at"),
            "metric",
            label.alias("label"),
            "reading",
        )
        .groupBy("evaluated_at", "metric", "label")
        .agg(F.sum("reading").alias("total"), F.count("*").alias("series_count"))
    )


def compute_bucket_quantiles(samples_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate percentiles per minute and label from histogram bucket increases, using `le` as the upper bound.

    Missed scrapes can make the cumulative bucket counts non-monotonic, so a running maximum is applied first.
    """
    upper_bound = when(col("le") == "+Inf", math.inf).otherwise(
        parse_decimal(col("le"))
    )
    increases_df = (
        compute_counter_increases(samples_df.filter(upper_bound > 0))
        .groupBy("window_start", *map(label_text, by), upper_bound.alias("upper"))
        .agg(F.sum("increase").alias("increase"))
    )
    bucket_window = Window.partitionBy("window_start", *by).orderBy("upper")
    buckets_df = increases_df.withColumns(
        {
            "lower": lag("upper").over(bucket_window),
            "below": zeroifnull(
                F.max("increase").over(
                    bucket_window.rowsBetween(Window.unboundedPreceding, -1)
                )
            ),
            "reached": F.max("increase").over(bucket_window),
        }
    )
    is_inf_bucket = col("upper") == math.inf
    observations = F.max(when(is_inf_bucket, col("reached"))).over(
        Window.partitionBy("window_start", *by)
    )

    def estimate_quantile(probability: float) -> Column:
        rank = col("observations") * probability
        interpolated = interpolate_in_bucket(
            rank, zeroifnull("lower"), col("upper"), col("below"), col("reached")
        )
        contains_rank = (col("below") < rank) & (rank <= col("reached"))
        return F.max(
            when(contains_rank & is_inf_bucket, col("lower")).when(
                contains_rank, interpolated
            )
        )

    non_empty_df = buckets_df.withColumn("observations", observations).filter(
        "observations > 0"
    )
    return non_empty_df.groupBy("window_start", *by, "observations").agg(
        *(
            estimate_quantile(probability).alias(name)
            for name, probability in PERCENTILES.items()
        )
    )
