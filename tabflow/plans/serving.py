"""Helpers shared by all scoring jobs: request log readers, model publishing and response status codes."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tabflow.ml.registry import ModelRegistry, LoadedModel
from tabflow.ml.tracking import Run
from tabflow.ml.training import TrainedModel
from tabflow.sources.frames import read_dataset, repartition_to_cores, stream_dataset
from tabflow.sources.workspace import Execution, Workspace

REQUESTS_SCHEMA = (
    "request_id bigint, received_at timestamp, service string, body string"
)

STATUS_OK = HTTPStatus.OK.value
STATUS_MODEL_NOT_FOUND = HTTPStatus.NOT_FOUND.value
STATUS_INVALID_REQUEST = HTTPStatus.UNPROCESSABLE_ENTITY.value
STATUS_INTERNAL_ERROR = HTTPStatus.INTERNAL_SERVER_ERROR.value


def read_requests(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    return repartition_to_cores(
        read_dataset(spark, data_dir, "predict_requests").filter(
            col("service") == service
        )
    )


def stream_requests(
    spark: SparkSession, data_dir: str, service: str, files_per_batch: int | None = None
) -> DataFrame:
    requests_df = stream_dataset(
        spark, data_dir, "predict_requests", REQUESTS_SCHEMA, files_per_batch
    )
    return requests_df.filter(col("service") == service)


def publish_model(workspace: Workspace, model_name: str, model: TrainedModel) -> int:
    """Log `model` in a new run, register it as the next version and promote it to Production."""
    run = Run(model_name, Execution(workspace).id, "all_rows", model=model)
    registry = ModelRegistry(workspace, model_name)
    registry.tracker.record([run])
    return registry.publish(run.id)


def build_responses(
    requests_df: DataFrame, is_accepted: Column, loaded_model: LoadedModel
) -> DataFrame:
    """Score parsed requests in a single scan. Requests that fail `is_accepted` get status 422 and null outputs."""
    scored_df = loaded_model.model.transform(
        requests_df.withColumn("_accepted", is_accepted)
    )
    output_columns = {
        "model_version": lit(loaded_model.version).cast("int"),
        "prediction": col("prediction"),
    }
    if loaded_model.model.labels is not None:
        output_columns["probabilities"] = col("probabilities")
    return scored_df.select(
        "request_id",
        when(col("_accepted"), STATUS_OK)
        .otherwise(STATUS_INVALID_REQUEST)
        .alias("status"),
        *(
            when(col("_accepted"), column).alias(name)
            for name, column in output_columns.items()
        ),
    )
