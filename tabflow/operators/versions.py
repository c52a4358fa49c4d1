"""Model versions and their stages, derived from the model registry's event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tabflow.operators.ranking import add_running_totals

EVENTS_SCHEMA = (
    "event_id bigint, logged_at timestamp, model_name string, event_kind string, run_id string, target_version int, "
    "target_stage string, archive_existing boolean"
)

STAGES = ("None", "Staging", "Production", "Archived")
SERVING_STAGES = ("Staging", "Production")


def model_versions(events_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per version with its `run_id`, final `stage` and the `keep` columns of its 'register' event.

    The log does not need to be replayed sequentially. A version's final stage is set by its latest transition,
    unless a later transition of the same model into that serving stage archived it with `archive_existing`.
    """
    event_kind = col("event_kind")
    event_order = struct("logged_at", "event_id")
    with_counts_df = add_running_totals(
        events_df.filter(event_kind.isin("register", "transition")),
        ["model_name"],
        ["logged_at", "event_id"],
        {"registered": event_kind == "register"},
    )
    versions_df = with_counts_df.filter(event_kind == "register").withColumn(
        "version", col("registered").cast("int")
    )

    normalized_stage = coalesce(
        *(when(lower("target_stage") == name.lower(), name) for name in STAGES)
    )
    transitions_df = with_counts_df.filter(
        (event_kind == "transition")
        & col("target_version").between(1, col("registered"))
    )
    transitions_df = transitions_df.withColumn("stage", normalized_stage).dropna(
        subset="stage"
    )
    latest_transitions_df = transitions_df.groupBy(
        "model_name", col("target_version").alias("version")
    ).agg(
        max_by("stage", event_order).alias("stage"), F.max(event_order).alias("moved")
    )
    archive_events_df = transitions_df.filter(
        col("archive_existing") & col("stage").isin(*SERVING_STAGES)
    )
    latest_archive_events_df = archive_events_df.groupBy("model_name", "stage").agg(
        F.max(event_order).alias("swept")
    )

    final_stage = when(col("swept") > col("moved"), "Archived").otherwise(
        coalesce("stage", lit("None"))
    )
    stages_df = latest_transitions_df.join(
        latest_archive_events_df, ["model_name", "stage"], "left"
    )
    return versions_df.join(stages_df, ["model_name", "version"], "left").select(
        "model_name", "version", "run_id", final_stage.alias("stage"), *keep
    )


def flag_serving_versions(versions_df: DataFrame) -> DataFrame:
    """Add `serves_stage`, true for a model's highest version in each serving stage, which loading by stage returns."""
    grouped_by_stage = versions_df.filter(col("stage").isin(*SERVING_STAGES)).groupBy(
        "model_name", "stage"
    )
    latest_versions_df = grouped_by_stage.agg(
        F.max("version").alias("version"), lit(True).alias("serves_stage")
    ).drop("stage")
    return versions_df.join(
        latest_versions_df, ["model_name", "version"], "left"
    ).fillna(False, ["serves_stage"])


def publish_versions(versions_df: DataFrame, best_runs_df: DataFrame) -> DataFrame:
    """Return the version table with each best run (`model_name`, `run_id`, `tags`) as a new Production version.

    Previous Production versions are archived and listed in the new row's `archived_versions`. A run that is already
    its model's latest published version is skipped, so publishing is idempotent.
    """
    in_production = col("stage") == "Production"
    published_run_id = when(col("archived_versions").isNotNull(), col("run_id"))
    model_state_df = versions_df.groupBy("model_name").agg(
        F.max("version").alias("latest"),
        max_by(published_run_id, "version").alias("published_run"),
        sort_array(collect_list(when(in_production, col("version")))).alias("holders"),
    )
    new_versions_df = (
        best_runs_df.join(model_state_df, "model_name", "left")
        .filter(~col("published_run").eqNullSafe(col("run_id")))
        .select(
            "model_name",
            (zeroifnull("latest") + 1).alias("version"),
            "run_id",
            lit("Production").alias("stage"),
            "tags",
            coalesce("holders", array().cast("array<int>")).alias("archived_versions"),
        )
    )
    archived_df = new_versions_df.select(
        "model_name",
        explode("archived_versions").alias("version"),
        lit("Archived").alias("now"),
    )
    existing_df = versions_df.join(archived_df, ["model_name", "version"], "left")
    return (
        existing_df.withColumn("stage", coalesce("now", "stage"))
        .drop("now")
        .unionByName(new_versions_df)
    )
