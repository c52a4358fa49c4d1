"""Score readmission requests in batch, or stream them into outcome events or dashboard metrics."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tabflow.functions.numbers import percent
from tabflow.ml.registry import PRODUCTION, ModelRegistry
from tabflow.ml.training import TrainedModel, fit_model
from tabflow.operators.calls import build_window_aggregation
from tabflow.plans.readmission.cleaning import clean_encounters
from tabflow.plans.readmission.requests import extract_request_features
from tabflow.plans.readmission.schema import MODEL_NAME
from tabflow.plans.readmission.training import CANDIDATES, task_for
from tabflow.plans.serving import (
    STATUS_INVALID_REQUEST,
    STATUS_MODEL_NOT_FOUND,
    STATUS_OK,
    build_responses,
    publish_model,
    read_requests,
    stream_requests,
)
from tabflow.sources.frames import read_dataset
from tabflow.sources.workspace import Workspace
from tabflow.streaming.live_table import LiveTable
from tabflow.streaming.queries import append_stream

EVENTS_TABLE = "readmission_events"
EVENTS_SCHEMA = "request_id bigint, received_at timestamp, status int, outcome string, prediction_class string, error_type string"

_DASHBOARD_CLASSES = {
    "predicted_no": "NO",
    "predicted_under_30": "<30",
    "predicted_over_30": ">30",
}


def score_requests(
    workspace: Workspace, requests: DataFrame, choice: str | int = PRODUCTION
) -> DataFrame:
    """Score requests with the model selected by stage, version or path, and write the responses to a table."""
    served_model = ModelRegistry(workspace, MODEL_NAME).load(choice)
    return (
        workspace.table("readmission_answers")
        .replace(
            build_responses(
                extract_request_features(requests), col("usable"), served_model
            )
        )
        .read()
    )


def build_outcome_events(requests: DataFrame, model: TrainedModel | None) -> DataFrame:
    """Build one event per batch or streaming request. Without a model, valid requests fail with 'model_not_found'."""
    parsed_df = extract_request_features(requests)
    scored_df = (
        model.transform(parsed_df)
        if model
        else parsed_df.withColumn("prediction", lit(None))
    )
    status = when(~col("usable"), STATUS_INVALID_REQUEST).otherwise(
        STATUS_OK if model else STATUS_MODEL_NOT_FOUND
    )
    error_type = when(status == STATUS_INVALID_REQUEST, "invalid_request").when(
        status == STATUS_MODEL_NOT_FOUND, "model_not_found"
    )
    return scored_df.select(
        "request_id",
        "received_at",
        status.alias("status"),
        when(status == STATUS_OK, "success").otherwise("failed").alias("outcome"),
        when(status == STATUS_OK, col("prediction").cast("string"))
        .otherwise("unknown")
        .alias("prediction_class"),
        error_type.alias("error_type"),
    )


def start_scoring(
    workspace: Workspace, requests: DataFrame, poll_seconds: float | None = None
) -> StreamingQuery:
    """Start a stream that appends one event per request, resolving the Production model for each micro-batch."""
    workspace.table(EVENTS_TABLE).create_if_absent(EVENTS_SCHEMA)
    registry = ModelRegistry(workspace, MODEL_NAME)
    load_model = lru_cache(maxsize=1)(registry.tracker.load_model)

    def score_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        model_version = registry.resolve(PRODUCTION)
        return {
            EVENTS_TABLE: build_outcome_events(
                batch_df, load_model(model_version.run_id) if model_version else None
            )
        }

    return append_stream(
        workspace, "readmission_scoring", requests, score_batch, poll_seconds
    )


def get_dashboard_table(workspace: Workspace) -> LiveTable:
    """Return the live table of per-minute success and failure counts, success percentage and predictions by class."""
    count_exprs = [
        "count_if(outcome = 'success') as succeeded",
        "count_if(outcome = 'failed') as failed",
    ]
    count_exprs += [
        f"count_if(prediction_class = '{label}') as {name}"
        for name, label in _DASHBOARD_CLASSES.items()
    ]

    def add_success_percent(totals_df: DataFrame) -> DataFrame:
        success_percent = percent(
            col("succeeded"), col("succeeded") + col("failed")
        ).alias("success_percent")
        return totals_df.select(
            "window_start", "succeeded", "failed", success_percent, *_DASHBOARD_CLASSES
        )

    return LiveTable(
        workspace,
        "readmission_dashboard",
        build_window_aggregation([], count_exprs, time="received_at").then(
            add_success_percent
        ),
    )


def start_monitor(
    workspace: Workspace, requests: DataFrame, poll_seconds: float | None = None
) -> StreamingQuery:
    """Start a stream that scores requests and aggregates the outcomes into one-minute event-time windows.

    The Production model is loaded once at startup. Late-arriving requests are never dropped.
    """
    events_df = build_outcome_events(
        requests, ModelRegistry(workspace, MODEL_NAME).load(PRODUCTION).model
    )
    return get_dashboard_table(workspace).follow(events_df, poll_seconds)


def _create_workspace_with_model(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a workspace whose Production model is the logistic regression candidate fitted on all encounters."""
    workspace = Workspace.fresh(spark)
    cleaned = clean_encounters(
        read_dataset(spark, data_dir, "encounters")
    ).computed_once()
    model = fit_model(
        cleaned.rows, task_for(cleaned), CANDIDATES["logistic_regression"]
    )
    publish_model(workspace, MODEL_NAME, model)
    return workspace


def score_logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a label and class probabilities per logged request, imputing missing values from training statistics."""
    return score_requests(
        _create_workspace_with_model(spark, data_dir),
        read_requests(spark, data_dir, "readmission"),
    )


def run_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the logged requests as a stream and return the stored outcome events."""
    workspace = _create_workspace_with_model(spark, data_dir)
    start_scoring(
        workspace, stream_requests(spark, data_dir, "readmission")
    ).awaitTermination()
    return workspace.table(EVENTS_TABLE).read()


def run_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the logged requests as a stream and return the stored per-minute outcome and predicted class counts."""
    workspace = _create_workspace_with_model(spark, data_dir)
    start_monitor(
        workspace, stream_requests(spark, data_dir, "readmission")
    ).awaitTermination()
    return get_dashboard_table(workspace).read()
