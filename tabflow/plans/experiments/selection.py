"""List, rank and publish tracked runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tabflow.functions.numbers import parse_digits
from tabflow.operators import runs as reports
from tabflow.operators.versions import (
    flag_serving_versions,
    model_versions,
    publish_versions,
)
from tabflow.session import cut_lineage
from tabflow.sources.frames import read_dataset
from tabflow.sources.workspace import Workspace

VERSIONS_TABLE = "model_versions"

_RANKING_METRICS = ("val_f1_score", "val_roc_auc")
_TAGS_SCHEMA = "struct<model_type string, val_f1_score double, val_accuracy double>"


def _read_tracking_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "training_runs"), read_dataset(
        spark, data_dir, "run_log"
    )


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with its latest params, tags and metrics."""
    return reports.build_run_table(*_read_tracking_tables(spark, data_dir))


def leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten runs per experiment, ranked by validation F1 and then ROC AUC."""
    params = ["model_type", "cumulative_idx"]
    metrics = [*_RANKING_METRICS, "val_accuracy"]
    run_values_df = reports.pivot_run_values(
        *_read_tracking_tables(spark, data_dir), params, metrics
    )
    return reports.build_leaderboard(
        run_values_df, ["experiment"], _RANKING_METRICS
    ).select("experiment", "place", "run_id", *params, *metrics)


def best_run_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the highest macro F1 for each experiment and periodic batch."""
    run_values_df = reports.pivot_run_values(
        *_read_tracking_tables(spark, data_dir),
        ["batch_number", "model_name"],
        ["f1_macro", "accuracy"],
    )
    parsed_df = run_values_df.withColumn(
        "batch_number", parse_digits(col("batch_number"), 9).cast("int")
    )
    batch_runs_df = parsed_df.dropna(subset="batch_number")
    return reports.select_best_runs(
        batch_runs_df, ["experiment", "batch_number"], ["f1_macro"]
    ).drop("started_at")


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's best validation scores as the cumulative training set grows."""
    return reports.compute_learning_curve(*_read_tracking_tables(spark, data_dir))


def family_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max, mean and standard deviation of validation scores per experiment and model type."""
    return reports.compute_model_family_stats(*_read_tracking_tables(spark, data_dir))


def version_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered model version with its current stage and whether it is the one served for that stage."""
    return flag_serving_versions(
        cut_lineage(model_versions(read_dataset(spark, data_dir, "registry_events")))
    )


def publish_best_runs(
    workspace: Workspace,
    runs_df: DataFrame,
    run_log_df: DataFrame,
    events_df: DataFrame,
) -> DataFrame:
    """Promote each experiment's best run to Production and return the updated versions table.

    If the table does not exist, it is initialized from the registry events in `events_df`.
    """
    versions_table = workspace.table(VERSIONS_TABLE)
    if not versions_table.exists():
        null_columns = {
            "tags": lit(None).cast(_TAGS_SCHEMA),
            "archived_versions": lit(None).cast("array<int>"),
        }
        versions_table.replace(model_versions(events_df).withColumns(null_columns))
    run_values_df = reports.pivot_run_values(
        runs_df, run_log_df, ["model_type"], [*_RANKING_METRICS, "val_accuracy"]
    )
    best_runs_df = reports.select_best_runs(
        run_values_df, ["experiment"], _RANKING_METRICS
    ).fillna({"model_type": "unknown", "val_accuracy": 0.0})
    tags = struct("model_type", "val_f1_score", "val_accuracy")
    new_versions_df = best_runs_df.select(
        col("experiment").alias("model_name"), "run_id", tags.alias("tags")
    )
    return versions_table.reload(
        publish_versions(versions_table.read(), new_versions_df)
    ).read()


def published_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each experiment's best run and return its new model version and the versions it archived."""
    events_df = read_dataset(spark, data_dir, "registry_events")
    versions_df = publish_best_runs(
        Workspace.fresh(spark), *_read_tracking_tables(spark, data_dir), events_df
    )
    published_df = versions_df.filter(
        "archived_versions is not null and stage = 'Production'"
    )
    return published_df.selectExpr(
        "model_name", "version as new_version", "run_id", "tags.*", "archived_versions"
    )
