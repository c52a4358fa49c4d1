"""Dashboard metrics computed from the counters scraped from each service instance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tabflow.operators import counters
from tabflow.sources.frames import read_dataset
from tabflow.sources.workspace import Workspace

# Metrics exposed by the service.
REQUESTS_METRIC = "predict_requests_total"
PREDICTIONS_METRIC = "predictions_total"
ERRORS_METRIC = "predict_errors_total"
IN_PROGRESS_METRIC = "predict_requests_in_progress"
LATENCY_METRIC = "predict_latency_seconds"

TOTAL_LABELS_BY_METRIC = {
    REQUESTS_METRIC: ["status"],
    PREDICTIONS_METRIC: ["prediction_class"],
    ERRORS_METRIC: ["error_type"],
    IN_PROGRESS_METRIC: ["endpoint"],
}
OUTCOME_LABELS_BY_METRIC = {
    PREDICTIONS_METRIC: ["prediction_class", "status"],
    ERRORS_METRIC: ["error_type", "endpoint"],
}

# Lower bound for percentage denominators, so an idle minute shows 0 instead of a gap.
MIN_RATE = 0.0001


def compute_service_panels(samples: DataFrame) -> DataFrame:
    """Compute per-minute request, prediction and error rates and outcome percentages across all instances."""
    metric, status = col("metric"), col("status")

    def rate(condition: Column) -> Column:
        return (
            F.sum(when(condition, col("increase")).otherwise(0.0))
            / counters.SECONDS_PER_MINUTE
        )

    def percentage(condition: Column, denominator_metric: str) -> Column:
        return (
            100
            * rate(condition)
            / greatest(rate(metric == denominator_metric), lit(MIN_RATE))
        )

    increases = counters.compute_counter_increases(
        samples.filter(metric.isin(REQUESTS_METRIC, PREDICTIONS_METRIC, ERRORS_METRIC))
    )
    return increases.groupBy("window_start").agg(
        rate(metric == REQUESTS_METRIC).alias("request_rate"),
        rate(metric == PREDICTIONS_METRIC).alias("prediction_rate"),
        rate(metric == ERRORS_METRIC).alias("error_rate"),
        percentage(
            (metric == PREDICTIONS_METRIC) & (status == "success"), PREDICTIONS_METRIC
        ).alias("success_percent"),
        percentage(
            (metric == PREDICTIONS_METRIC) & (status == "failed"), PREDICTIONS_METRIC
        ).alias("failure_percent"),
        percentage(metric == ERRORS_METRIC, REQUESTS_METRIC).alias("error_percent"),
    )


def service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the service-wide per-minute panels to a table and return its contents."""
    panels = compute_service_panels(read_dataset(spark, data_dir, "metric_samples"))
    return Workspace.fresh(spark).table("service_dashboard").replace(panels).read()


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's rate by minute and label set, summed across instances and adjusted for counter resets."""
    samples = read_dataset(spark, data_dir, "metric_samples").filter(
        col("metric").endswith("_total")
    )
    return counters.compute_counter_rates(
        samples, [label for label in counters.LABEL_COLUMNS if label != "le"]
    )


def instance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-instance request rates (1m and 5m windows) and error rates (5m windows), sliding every minute."""
    labels = ["method", "endpoint", "status", "error_type"]
    samples = read_dataset(spark, data_dir, "metric_samples")
    rates = counters.compute_sliding_rates(
        samples, {REQUESTS_METRIC: [1, 5], ERRORS_METRIC: [5]}, ["instance", *labels]
    )
    return rates.select(
        "window_start",
        "window_seconds",
        "instance",
        "metric",
        *labels,
        "increase",
        "rate_per_second",
    )


def totals_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time totals of requests, predictions, errors and in-flight calls at each minute."""
    return counters.compute_instant_totals(
        read_dataset(spark, data_dir, "metric_samples"), TOTAL_LABELS_BY_METRIC
    )


def outcome_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative predictions by class and outcome, and errors by type and endpoint, at each minute."""
    return counters.compute_instant_totals(
        read_dataset(spark, data_dir, "metric_samples"), OUTCOME_LABELS_BY_METRIC
    )


def mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean latency per instance and endpoint over five-minute windows sliding every minute."""
    means = counters.compute_sliding_means(
        read_dataset(spark, data_dir, "metric_samples"),
        LATENCY_METRIC,
        ["instance", "endpoint"],
    )
    return means.withColumnRenamed("mean", "mean_latency")


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per endpoint and minute from the histogram buckets of all instances."""
    samples = read_dataset(spark, data_dir, "metric_samples").filter(
        col("metric") == f"{LATENCY_METRIC}_bucket"
    )
    return counters.compute_bucket_quantiles(samples, ["endpoint"])
