"""Parse and score batch requests, each containing a model name and a list of penguin records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tabflow.ml.stage import load_stage
from tabflow.operators.batches import union_results
from tabflow.operators.envelopes import listed_records, parse_record_lists
from tabflow.operators.validation import NumberField, TextField, is_valid
from tabflow.plans.serving import (
    STATUS_INTERNAL_ERROR,
    STATUS_INVALID_REQUEST,
    STATUS_MODEL_NOT_FOUND,
    STATUS_OK,
    read_requests,
)
from tabflow.plans.species.sheets import MEASUREMENTS
from tabflow.plans.species.training import train_candidates
from tabflow.session import run_concurrently, cut_lineage
from tabflow.sources.files import Location
from tabflow.sources.frames import read_dataset
from tabflow.sources.workspace import Workspace

ISLANDS = ("Biscoe", "Dream", "Torgersen")
SEXES = ("male", "female")

FIELDS = (
    TextField("island", ISLANDS, required=False),
    *(NumberField(name, minimum=0, required=False) for name in MEASUREMENTS),
    TextField("sex", SEXES, required=False),
)


def _parse_requests(requests_df: DataFrame) -> DataFrame:
    """Parse each request into a `listing` struct, keeping the raw body only for malformed requests."""
    parsed_df = parse_record_lists(requests_df, "penguins", FIELDS)
    return cut_lineage(
        parsed_df.select(
            "request_id", "listing", when(isnull("listing"), col("body")).alias("body")
        )
    )


def score_requests(
    workspace: Workspace, requests_df: DataFrame, models_dir: Location
) -> DataFrame:
    """Score each request with the model it names, loaded from `models_dir`, and save the responses.

    The status is 422 for a malformed body or any invalid record, 404 for an unknown model and 500 for an empty
    list. Records are exploded, scored and collected back in order, so each array is bounded by the size of one request.
    """
    model_names = models_dir.names()
    parsed_df = _parse_requests(requests_df)
    records_df = cut_lineage(listed_records(parsed_df, ["request_id"], FIELDS))

    def score_with_model(model_name: str) -> DataFrame:
        model_records_df = records_df.filter(
            (col("model_name") == model_name) & is_valid()
        )
        return (
            load_stage(models_dir / model_name)
            .transform(model_records_df)
            .select("request_id", "position", "prediction")
        )

    invalid_df = records_df.filter(~is_valid()).select(
        "request_id", "position", lit(None).cast("string").alias("prediction")
    )
    predictions_df = union_results(
        [
            invalid_df,
            *run_concurrently(
                workspace.spark,
                [partial(score_with_model, name) for name in model_names],
            ),
        ]
    )
    request_predictions_df = predictions_df.groupBy("request_id").agg(
        bool_or(isnull("prediction")).alias("faulty"),
        sort_array(collect_list(struct("position", "prediction")))["prediction"].alias(
            "labels"
        ),
    )
    status = (
        when(isnull("listing") | col("faulty"), STATUS_INVALID_REQUEST)
        .when(~col("listing.model_name").isin(model_names), STATUS_MODEL_NOT_FOUND)
        .when(isnull("labels"), STATUS_INTERNAL_ERROR)
        .otherwise(STATUS_OK)
    )
    responses_df = parsed_df.join(request_predictions_df, "request_id", "left").select(
        "request_id",
        status.alias("status"),
        when(status != STATUS_INVALID_REQUEST, col("listing.model_name")).alias(
            "model_name"
        ),
        when(status == STATUS_OK, size("labels")).alias("num_predictions"),
        when(status == STATUS_OK, col("labels")).alias("species"),
    )
    return workspace.table("species_answers").replace(responses_df).read()


def extract_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the logged requests into one validated row per penguin, in list order. Quarantine malformed requests."""
    parsed_df = _parse_requests(read_requests(spark, data_dir, "species"))
    Workspace.fresh(spark).table("species_rejected_requests").replace(
        parsed_df.filter("listing is null").drop("listing")
    )
    return listed_records(parsed_df, ["request_id"], FIELDS)


def score_logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the six candidate models, then score each logged request with the model it names."""
    workspace = Workspace.fresh(spark)
    training_result = train_candidates(
        workspace, read_dataset(spark, data_dir, "penguin_sheets")
    )
    return score_requests(
        workspace,
        read_requests(spark, data_dir, "species"),
        training_result.models_folder,
    )
