"""Batch reports over the full API call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabflow.operators import calls as figures
from tabflow.sources.frames import read_dataset


def prediction_calls(calls: DataFrame) -> DataFrame:
    return calls.filter(col("endpoint") == "/predict")


def latency_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative latency histogram, with sum and count, per instance and endpoint."""
    return figures.compute_latency_histogram(
        read_dataset(spark, data_dir, "api_calls"), ["instance", "endpoint"]
    )


def hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate hourly p50, p95 and p99 latency per endpoint, with a relative rank error of at most 0.0001."""
    return figures.compute_approx_percentiles(
        read_dataset(spark, data_dir, "api_calls"), ["endpoint"]
    )


def in_flight_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-flight prediction calls across all instances at each call start and end time."""
    return figures.compute_in_flight_timeline(
        prediction_calls(read_dataset(spark, data_dir, "api_calls"))
    )


def error_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each instance's per-minute error percentage as dashboard legend statistics and a colour band."""
    return figures.summarize_error_series(
        read_dataset(spark, data_dir, "api_calls"), ["instance"]
    )
