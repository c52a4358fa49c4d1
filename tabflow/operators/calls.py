"""Service metrics computed from a log with one row per call.

Metrics derived from counts and sums are returned as an `AdditiveAggregation`, which supports both batch and streaming
input. Windows are based on `started_at`; `window_start` is inclusive and the window end is exclusive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    max_by,
    percentile_approx,
    size,
    struct,
    when,
    zeroifnull,
)

from tabflow.functions.columns import constant
from tabflow.functions.numbers import finite_or_null, percent
from tabflow.functions.times import add_seconds, floor_time, ticks_between
from tabflow.operators.outliers import SKETCH_ACCURACY
from tabflow.operators.quantiles import compute_grouped_quantiles
from tabflow.operators.ranking import add_running_totals
from tabflow.operators.tallies import AdditiveAggregation
from tabflow.session import cut_lineage

# Default latency histogram upper bounds, in seconds. An implicit +Inf bucket follows the last bound.
LATENCY_BUCKET_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Longer calls are treated as logging errors and are not counted as in flight.
MAX_CALL_SECONDS = 3600


class ColorThresholds(NamedTuple):
    """Color bands for a percentage: one color below each limit, with the last color as the fallback."""

    limits: tuple[int, ...]
    colours: tuple[str, ...]

    def of(self, numerator: Column, denominator: Column) -> Column:
        """Return the color for `numerator / denominator` using integer comparisons. A zero denominator counts as 0%."""
        cases = (
            when(numerator * 100 < greatest(denominator, lit(1)) * limit, color)
            for limit, color in zip(self.limits, self.colours)
        )
        return coalesce(*cases, lit(self.colours[-1]))


# Dashboard thresholds, in percent.
SUCCESS_THRESHOLDS = ColorThresholds((70, 90), ("red", "yellow", "green"))
FAILURE_THRESHOLDS = ColorThresholds((10, 30), ("green", "yellow", "red"))
ERROR_THRESHOLDS = ColorThresholds((1, 5), ("green", "yellow", "red"))


def timed(calls: DataFrame) -> DataFrame:
    """Filter to calls with a finite, non-negative latency."""
    return calls.filter("latency_s >= 0").filter(
        finite_or_null(col("latency_s")).isNotNull()
    )


def aggregate_by_window(
    calls: DataFrame,
    group_cols: Sequence[str],
    agg_exprs: Sequence[Column],
    seconds: int = 60,
    slide: int | None = None,
    time: str = "started_at",
) -> DataFrame:
    """Aggregate per group over windows of `seconds` that start every `slide` seconds (tumbling by default)."""
    window = F.window(time, f"{seconds} seconds", f"{slide or seconds} seconds")
    totals_df = calls.groupBy(window, *group_cols).agg(*agg_exprs)
    return totals_df.select(
        col("window.start").alias("window_start"), *totals_df.columns[1:]
    )


def build_window_aggregation(
    group_cols: Sequence[str],
    agg_exprs: Sequence[str],
    seconds: int = 60,
    slide: int | None = None,
    time: str = "started_at",
) -> AdditiveAggregation:
    """Build an `AdditiveAggregation` that applies `aggregate_by_window` to additive SQL aggregate expressions."""
    return AdditiveAggregation(
        ["window_start", *group_cols],
        lambda calls: aggregate_by_window(
            calls, group_cols, [*map(expr, agg_exprs)], seconds, slide, time
        ),
    )


def call_totals(breakdowns: Mapping[str, str]) -> AdditiveAggregation:
    """Count `calls` per `breakdown` and `label`, with the breakdown's total and each label's share of it.

    `breakdowns` maps each name to a SQL label expression. Calls with a null label are excluded from that breakdown.
    """

    def count_calls(calls: DataFrame) -> DataFrame:
        labels_df = calls.selectExpr(
            *(f"string({label}) as {name}" for name, label in breakdowns.items())
        )
        unpivoted_df = labels_df.unpivot(
            [], list(breakdowns), "breakdown", "label"
        ).dropna()
        return unpivoted_df.groupBy("breakdown", "label").agg(
            F.count("*").alias("calls")
        )

    def add_shares(totals_df: DataFrame) -> DataFrame:
        breakdown_totals_df = totals_df.groupBy("breakdown").agg(
            F.sum("calls").alias("breakdown_calls")
        )
        # Safe to broadcast: there is only one row per breakdown.
        joined_df = totals_df.join(broadcast(breakdown_totals_df), "breakdown")
        return joined_df.withColumn(
            "share_percent", percent(col("calls"), col("breakdown_calls"))
        )

    return AdditiveAggregation(["breakdown", "label"], count_calls, add_shares)


def call_rate(
    group_cols: Sequence[str],
    seconds: int = 60,
    slide: int | None = None,
    counted: str = "calls",
) -> AdditiveAggregation:
    """Compute the call count and `rate_per_second` per window and group. `counted` names the count column."""
    aggregation = build_window_aggregation(
        group_cols, [f"count(*) as {counted}"], seconds, slide
    )
    return aggregation.then(
        lambda totals_df: totals_df.withColumn(
            "rate_per_second", col(counted) / seconds
        )
    )


def mean_latency(
    group_cols: Sequence[str], seconds: int = 300, slide: int | None = 60
) -> AdditiveAggregation:
    """Compute `timed_calls` and `mean_latency` per window and group."""
    aggregation = build_window_aggregation(
        group_cols,
        ["count(*) as timed_calls", "sum(latency_s) as total"],
        seconds,
        slide,
    ).after(timed)
    return aggregation.then(
        lambda totals_df: totals_df.withColumn(
            "mean_latency", expr("total / timed_calls")
        ).drop("total")
    )


def outcome_percentages(seconds: int = 60) -> AdditiveAggregation:
    """Compute per-window success and failure rates (of predictions), error rate (of all calls) and their color bands."""
    count_exprs = [
        "count(*) as calls",
        "count(outcome) as predictions",
        "count(error_type) as errors",
        "count_if(outcome = 'success') as successes",
        "count_if(outcome = 'failed') as failures",
    ]

    def add_percentages(totals_df: DataFrame) -> DataFrame:
        metrics = {
            "success": (col("successes"), col("predictions"), SUCCESS_THRESHOLDS),
            "failure": (col("failures"), col("predictions"), FAILURE_THRESHOLDS),
            "error": (col("errors"), col("calls"), ERROR_THRESHOLDS),
        }.items()
        return totals_df.select(
            *["window_start", "calls", "predictions", "errors"],
            *(
                zeroifnull(percent(count, total)).alias(f"{name}_percent")
                for name, (count, total, _) in metrics
            ),
            *(
                thresholds.of(count, total).alias(f"{name}_band")
                for name, (count, total, thresholds) in metrics
            ),
        )

    return build_window_aggregation([], count_exprs, seconds).then(add_percentages)


def _cumulative_bucket_counts(bounds: Sequence[float]) -> Column:
    """Aggregate timed calls into an array of the counts at or below each bound, followed by the total count."""
    return array(
        *(expr(f"count_if(latency_s <= {float(bound)!r}d)") for bound in bounds),
        F.count("*"),
    )


def compute_latency_histogram(
    calls: DataFrame,
    group_cols: Sequence[str],
    bounds: Sequence[float] = LATENCY_BUCKET_BOUNDS,
) -> DataFrame:
    """Return cumulative `bucket_calls` per group and upper bound `le`, with the group's call count and latency sum."""
    totals_df = (
        timed(calls)
        .groupBy(*group_cols)
        .agg(
            _cumulative_bucket_counts(bounds).alias("buckets"),
            F.count("*").alias("timed_calls"),
            F.sum("latency_s").alias("latency_sum"),
        )
    )
    buckets = map_from_arrays(
        constant([*map(str, bounds), "+Inf"], "array<string>"), "buckets"
    )
    return totals_df.select(
        *group_cols,
        explode(buckets).alias("le", "bucket_calls"),
        "timed_calls",
        "latency_sum",
    )


def interpolate_in_bucket(
    rank: Column, lower: Column, upper: Column, lower_count: Column, upper_count: Column
) -> Column:
    """Linearly interpolate the value at `rank` between a bucket's bounds, given the cumulative count at each bound."""
    return lower + (upper - lower) * (rank - lower_count) / (upper_count - lower_count)


def histogram_quantiles(
    group_cols: Sequence[str],
    seconds: int = 60,
    bounds: Sequence[float] = LATENCY_BUCKET_BOUNDS,
) -> AdditiveAggregation:
    """Estimate percentiles per window and group from the histogram. The +Inf bucket maps to the last finite bound."""
    buckets = {f"bucket_{index}": float(bound) for index, bound in enumerate(bounds)}
    count_exprs = [
        f"count_if(latency_s <= {bound!r}d) as {name}"
        for name, bound in buckets.items()
    ]

    def estimate_quantile(probability: float) -> Column:
        edges = constant([0.0, *bounds, bounds[-1]], "array<double>")
        cumulative_counts = col("reached")
        rank = col("timed_calls") * probability
        index = size(F.filter(cumulative_counts, lambda count: count < rank))
        return interpolate_in_bucket(
            rank,
            edges[index - 1],
            edges[index],
            cumulative_counts[index - 1],
            cumulative_counts[index],
        )

    def add_quantiles(totals_df: DataFrame) -> DataFrame:
        cumulative_df = totals_df.withColumn(
            "reached", array(lit(0), *buckets, "timed_calls")
        )
        return cumulative_df.withColumns(
            {name: estimate_quantile(p) for name, p in PERCENTILES.items()}
        ).drop("reached", *buckets)

    return (
        build_window_aggregation(
            group_cols, ["count(*) as timed_calls", *count_exprs], seconds
        )
        .after(timed)
        .then(add_quantiles)
    )


def compute_approx_percentiles(
    calls: DataFrame, group_cols: Sequence[str], seconds: int = 3600
) -> DataFrame:
    """Estimate raw latency percentiles per window and group with a mergeable sketch. The maximum is exact."""
    estimates = percentile_approx(
        "latency_s", list(PERCENTILES.values()), SKETCH_ACCURACY
    )
    agg_exprs = [
        F.count("*").alias("timed_calls"),
        F.max("latency_s").alias("max_latency"),
    ]
    agg_exprs += [
        estimates[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return aggregate_by_window(timed(calls), group_cols, agg_exprs, seconds)


def _add_end_time(calls: DataFrame) -> DataFrame:
    valid_df = calls.filter(col("latency_s").between(0, MAX_CALL_SECONDS))
    return valid_df.withColumn(
        "ended_at", add_seconds(col("started_at"), col("latency_s"))
    )


def in_flight_gauge(group_cols: Sequence[str], seconds: int = 5) -> AdditiveAggregation:
    """Count the calls `in_flight` at each `tick` (a multiple of `seconds`), omitting ticks with no calls."""

    def count_in_flight(calls: DataFrame) -> DataFrame:
        ticks = explode(ticks_between(col("started_at"), col("ended_at"), seconds))
        ticks_df = _add_end_time(calls).select(ticks.alias("tick"), *group_cols)
        return ticks_df.groupBy("tick", *group_cols).agg(
            F.count("*").alias("in_flight")
        )

    return AdditiveAggregation(["tick", *group_cols], count_in_flight)


def compute_in_flight_timeline(
    calls: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each timestamp at which calls start or end, with the resulting in-flight count."""
    events_df = _add_end_time(calls).selectExpr(
        *group_cols,
        "stack(2, started_at, 1, 0, ended_at, 0, 1) as (changed_at, up, down)",
    )
    changes_df = events_df.groupBy(*group_cols, "changed_at").agg(
        F.sum("up").alias("started"), F.sum("down").alias("ended")
    )
    return add_running_totals(
        changes_df,
        group_cols,
        ["changed_at"],
        {"in_flight": col("started") - col("ended")},
    )


def summarize_error_series(
    calls: DataFrame, group_cols: Sequence[str], seconds: int = 60
) -> DataFrame:
    """Summarize each group's error percentage time series with its last value, maximum, mean and percentiles."""
    errors = F.count("error_type")
    total = F.count("*")
    points = calls.groupBy(
        *group_cols, floor_time(col("started_at"), seconds).alias("window_start")
    )
    points = cut_lineage(
        points.agg(
            percent(errors, total).alias("value"),
            ERROR_THRESHOLDS.of(errors, total).alias("band"),
        )
    )
    stats_df = points.groupBy(struct(*group_cols).alias("series")).agg(
        F.count("*").alias("points"),
        max_by("value", "window_start").alias("last_percent"),
        F.max("value").alias("max_percent"),
        avg("value").alias("mean_percent"),
        max_by("band", "window_start").alias("band"),
    )
    counts_df = points.groupBy(struct(*group_cols).alias("series"), "value").agg(
        F.count("*").alias("row_count")
    )
    percentiles = {"p95_percent": 0.95, "p99_percent": 0.99}
    summary_df = stats_df.join(
        compute_grouped_quantiles(counts_df, ["series"], percentiles), "series"
    )
    return summary_df.select(
        "series.*",
        "points",
        "last_percent",
        "max_percent",
        "mean_percent",
        *percentiles,
        "band",
    )
