"""Idempotent training and batch or streaming scoring for the linear regression model."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabflow.ml.comparison import Comparison
from tabflow.ml.linear import LeastSquares
from tabflow.ml.registry import PRODUCTION, ModelRegistry
from tabflow.ml.training import fit_model
from tabflow.operators.metrics import regression_metrics
from tabflow.operators.splits import holdout_split
from tabflow.operators.validation import NumberField, is_valid, validate_request_bodies
from tabflow.plans.regression.samples import (
    FEATURES,
    PROGRESSION_TASK,
    SERVED_FEATURES,
    TARGET_TASK,
    read_samples,
)
from tabflow.plans.serving import (
    build_responses,
    publish_model,
    read_requests,
    stream_requests,
)
from tabflow.session import cut_lineage
from tabflow.sources.frames import create_local_dataframe
from tabflow.sources.workspace import Execution, Workspace
from tabflow.streaming.queries import append_stream

log = logging.getLogger(__name__)

MODEL_NAME = "linear_regression"
FIELDS = tuple(NumberField(name) for name in SERVED_FEATURES)

STREAMED_TABLE = "regression_streamed_answers"
REJECTED_TABLE = "regression_rejected_requests"


def ensure_production_model(
    workspace: Workspace, samples_df: DataFrame
) -> dict[str, Any]:
    """Train on 80% of the samples and promote the model, unless a Production version already exists."""
    registry = ModelRegistry(workspace, MODEL_NAME)
    if production_version := registry.resolve(PRODUCTION):
        log.info(
            "Version %d is in Production, so nothing is trained",
            production_version.number,
        )
        return {"trained": False, "production_version": production_version.number}
    split = holdout_split(samples_df, TARGET_TASK.key)
    model = fit_model(split.part("train"), TARGET_TASK, LeastSquares())
    comparison = Comparison.of(split, {MODEL_NAME: model}, TARGET_TASK.label)
    run = comparison.runs(MODEL_NAME, Execution(workspace).id)[MODEL_NAME]
    registry.tracker.record([run])
    summary = {
        "trained": True,
        "production_version": registry.publish(run.id),
        "intercept": model.predictor.intercept,
    }
    weights = {
        f"weight{index}": weight
        for index, weight in enumerate(model.predictor.weights, 1)
    }
    return summary | weights | comparison.sizes | dict(run.metrics)


def score_requests(
    workspace: Workspace, requests: DataFrame, choice: str | int = PRODUCTION
) -> DataFrame:
    """Score the requests with the model selected by `choice` (a stage, version or path) and save the responses."""
    responses_df = build_responses(
        validate_request_bodies(requests, FIELDS),
        is_valid(),
        ModelRegistry(workspace, MODEL_NAME).load(choice),
    )
    return workspace.table("regression_answers").replace(responses_df).read()


def start_scoring(
    workspace: Workspace, requests: DataFrame, poll_seconds: float | None = None
) -> StreamingQuery:
    """Start a stream that scores each valid request exactly once and quarantines invalid requests.

    The Production model is loaded once, when the stream starts.
    """
    model = ModelRegistry(workspace, MODEL_NAME).load(PRODUCTION).model
    workspace.table(STREAMED_TABLE).create_if_absent(
        "request_id bigint, received_at timestamp, prediction double"
    )

    def route_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        validated_df = cut_lineage(validate_request_bodies(batch_df, FIELDS))
        return {
            STREAMED_TABLE: model.transform(validated_df.filter(is_valid())),
            REJECTED_TABLE: validated_df.filter(~is_valid()).select(
                "request_id", "received_at", "body", "problems"
            ),
        }

    return append_stream(
        workspace, "regression_scoring", requests, route_batch, poll_seconds
    )


def _create_workspace_with_model(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a workspace with a Production model fitted on all samples."""
    workspace = Workspace.fresh(spark)
    publish_model(
        workspace,
        MODEL_NAME,
        fit_model(
            read_samples(spark, data_dir, TARGET_TASK), TARGET_TASK, LeastSquares()
        ),
    )
    return workspace


def run_idempotent_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training twice on a new registry: the first attempt trains and promotes a model, the second reuses it."""
    workspace = Workspace.fresh(spark)
    samples_df = read_samples(spark, data_dir, TARGET_TASK)
    return create_local_dataframe(
        spark,
        [
            {"attempt": attempt, **ensure_production_model(workspace, samples_df)}
            for attempt in (1, 2)
        ],
        "attempt int, trained boolean, production_version int, train_rows bigint, test_rows bigint, "
        "intercept double, weight1 double, weight2 double, weight3 double, mse double, rmse double",
    )


def fit_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress progression on all ten features and return the intercept, coefficients and training metrics."""
    samples_df = read_samples(spark, data_dir, PROGRESSION_TASK)
    model = fit_model(samples_df, PROGRESSION_TASK, LeastSquares())
    metrics = regression_metrics(
        model.transform(samples_df), PROGRESSION_TASK.label, "prediction"
    ).first()
    terms = zip(
        ["intercept", *FEATURES], [model.predictor.intercept, *model.predictor.weights]
    )
    schema = "term string, estimate double, fitted_rows bigint, mse double, rmse double, r2 double"
    return create_local_dataframe(spark, [(*term, *metrics) for term in terms], schema)


def score_logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged request that has three finite feature values and return status 422 for the rest."""
    return score_requests(
        _create_workspace_with_model(spark, data_dir),
        read_requests(spark, data_dir, "regression"),
    )


def run_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the logged requests as a stream and return the saved responses."""
    workspace = _create_workspace_with_model(spark, data_dir)
    start_scoring(
        workspace, stream_requests(spark, data_dir, "regression")
    ).awaitTermination()
    return workspace.table(STREAMED_TABLE).read()
