"""Dashboard panels updated incrementally from a stream of completed API calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators import calls as figures
from tabflow.plans.monitoring.call_reports import prediction_calls
from tabflow.sources.frames import stream_dataset
from tabflow.sources.workspace import Workspace
from tabflow.streaming.live_table import LiveTable

CALLS_SCHEMA = (
    "started_at timestamp, logged_at timestamp, instance string, method string, endpoint string, status int, "
    "prediction_class string, outcome string, error_type string, latency_s double"
)

_BREAKDOWNS = {
    name: name for name in ("status", "endpoint", "prediction_class", "error_type")
} | {
    "class_outcome": "prediction_class || '|' || outcome",
    "error_endpoint": "error_type || '|' || endpoint",
    "success_class": "if(outcome = 'success', prediction_class, null)",
}

PANELS = {
    "call_totals": figures.call_totals(_BREAKDOWNS),
    "request_rate": figures.call_rate(["instance", "method", "endpoint", "status"]),
    "error_rate": figures.call_rate(
        ["error_type", "endpoint"], seconds=300, slide=60, counted="errors"
    ).after(lambda calls: calls.filter("error_type is not null")),
    "mean_latency": figures.mean_latency(["instance", "endpoint"]),
    "latency_quantiles": figures.histogram_quantiles(["endpoint"]),
    "outcomes": figures.outcome_percentages(),
    "in_flight": figures.in_flight_gauge(["instance"]).after(prediction_calls),
}


def get_panel(workspace: Workspace, name: str) -> LiveTable:
    """Return the live table for the named panel. Late-arriving calls in its input stream are never dropped."""
    return LiveTable(workspace, name, PANELS[name])


def stream_calls(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    return stream_dataset(spark, data_dir, "api_calls", CALLS_SCHEMA, files_per_batch)


def _backfill_panel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = get_panel(Workspace.fresh(spark), name)
    table.follow(stream_calls(spark, data_dir)).awaitTermination()
    return table.read()


def call_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running call totals and percentages by status, endpoint, predicted class and error type."""
    return _backfill_panel(spark, data_dir, "call_totals")


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second in one-minute windows, by instance, method, endpoint and status."""
    return _backfill_panel(spark, data_dir, "request_rate")


def sliding_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors per second by error type and endpoint over five-minute windows sliding every minute."""
    return _backfill_panel(spark, data_dir, "error_rate")


def mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean latency per instance and endpoint over five-minute windows sliding every minute."""
    return _backfill_panel(spark, data_dir, "mean_latency")


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per endpoint and minute from fixed histogram buckets."""
    return _backfill_panel(spark, data_dir, "latency_quantiles")


def outcome_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute success, failure and error percentages with their colour bands."""
    return _backfill_panel(spark, data_dir, "outcomes")


def in_flight_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-flight prediction calls per instance, sampled every five seconds."""
    return _backfill_panel(spark, data_dir, "in_flight")
