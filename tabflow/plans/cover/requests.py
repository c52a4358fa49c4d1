"""Validate and score forest-cover prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabflow.ml.registry import PRODUCTION, ModelRegistry
from tabflow.ml.training import fit_model
from tabflow.operators.validation import (
    NumberField,
    TextField,
    is_valid,
    validate_request_bodies,
)
from tabflow.plans.cover import schema
from tabflow.plans.cover.cleaning import rebuild
from tabflow.plans.cover.training import CANDIDATES, TASK
from tabflow.plans.serving import build_responses, publish_model, read_requests
from tabflow.session import cut_lineage
from tabflow.sources.frames import read_dataset
from tabflow.sources.workspace import Workspace

REQUEST_FIELDS = (
    *(
        NumberField(name, *schema.VALID_RANGES.get(name, ()), whole=True)
        for name in schema.MEASUREMENT_COLUMNS
    ),
    *(TextField(name) for name in schema.CATEGORICAL_COLUMNS),
)


def route_requests(workspace: Workspace, requests: DataFrame) -> DataFrame:
    """Write valid requests as typed rows and rejected ones with their body and errors; return all validation results."""
    validated_df = cut_lineage(
        validate_request_bodies(requests, REQUEST_FIELDS).withColumn(
            "is_valid", is_valid()
        )
    )
    workspace.table("cover_valid_requests").replace(
        validated_df.filter("is_valid").select("request_id", *schema.FEATURE_COLUMNS)
    )
    workspace.table("cover_rejected_requests").replace(
        validated_df.filter("not is_valid").select("request_id", "body", "problems")
    )
    return validated_df.select("request_id", "is_valid", "problems")


def score_requests(
    workspace: Workspace, requests: DataFrame, choice: str | int = PRODUCTION
) -> DataFrame:
    """Score requests with the model selected by `choice` (a stage, version or path) and save the responses."""
    served_model = ModelRegistry(workspace, schema.MODEL_NAME).load(choice)
    responses_df = build_responses(
        validate_request_bodies(requests, REQUEST_FIELDS), is_valid(), served_model
    )
    return (
        workspace.table("cover_answers")
        .replace(responses_df.withColumnRenamed("prediction", schema.LABEL))
        .read()
    )


def request_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the presence, type and range of all twelve fields in each logged request, reporting every error."""
    return route_requests(
        Workspace.fresh(spark), read_requests(spark, data_dir, "cover")
    )


def request_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the full clean table, promote it to Production and score the logged requests."""
    workspace = Workspace.fresh(spark)
    clean_df = rebuild(workspace, read_dataset(spark, data_dir, "cover_raw"))
    publish_model(
        workspace, schema.MODEL_NAME, fit_model(clean_df, TASK, CANDIDATES["rf"])
    )
    return score_requests(workspace, read_requests(spark, data_dir, "cover"))
