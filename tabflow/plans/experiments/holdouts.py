"""Evaluate each tracked run from its holdout predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline

from tabflow.functions.labels import decode_label, labelled_probabilities
from tabflow.functions.numbers import parse_digits
from tabflow.operators import metrics
from tabflow.operators.batches import reconcile_counts, assert_counts_match
from tabflow.operators.runs import latest
from tabflow.sources.frames import read_dataset

_PER_RUN_KWARGS = {
    "label": "true_class",
    "prediction": "predicted_class",
    "by": ["run_id"],
}


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's holdout rows by true and predicted class."""
    return metrics.confusion_matrix(
        read_dataset(spark, data_dir, "holdout_scores"), **_PER_RUN_KWARGS
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro F1 and support-weighted precision, recall and F1 for each run."""
    return metrics.classification_metrics(
        read_dataset(spark, data_dir, "holdout_scores"), **_PER_RUN_KWARGS
    )


def class_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall, F1 and support, plus macro and weighted averages."""
    return metrics.classification_report(
        read_dataset(spark, data_dir, "holdout_scores"), **_PER_RUN_KWARGS
    )


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact one-vs-rest ROC AUC, weighted by class support."""
    scores_df = read_dataset(spark, data_dir, "holdout_scores")
    return metrics.weighted_roc_auc(
        scores_df, "true_class", "probabilities", ["run_id"]
    )


def decoded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per prediction and class, with class indices decoded to the run's saved labels."""
    scores_df = read_dataset(spark, data_dir, "holdout_scores").filter(
        "predicted_class is not null"
    )
    runs_df = read_dataset(spark, data_dir, "training_runs").select(
        "run_id", "class_labels"
    )
    labels = col("class_labels")
    # Spark broadcasts the runs table while it is small. Beyond that, AQE splits partitions skewed by large runs.
    decoded_df = scores_df.join(runs_df, "run_id", "left").withColumn(
        "prediction", decode_label(col("predicted_class"), labels)
    )
    class_probabilities = labelled_probabilities(
        col("probabilities"), labels, col("prediction")
    )
    return decoded_df.select(
        "run_id", "example_id", "prediction", inline(class_probabilities)
    )


def reconciled_sizes(
    spark: SparkSession, data_dir: str, fail_on_mismatch: bool = False
) -> DataFrame:
    """Reconcile each run's logged holdout size with its scored row count."""
    size_params_df = read_dataset(spark, data_dir, "run_log").filter(
        "kind = 'param' and name in ('val_size', 'test_size')"
    )
    expected_df = (
        size_params_df.groupBy("run_id")
        .agg(parse_digits(latest("text_value"), 18).alias("expected_rows"))
        .dropna()
    )
    actual_df = (
        read_dataset(spark, data_dir, "holdout_scores")
        .groupBy("run_id")
        .agg(count("*").alias("actual_rows"))
    )
    reconciled_df = reconcile_counts(expected_df, actual_df, ["run_id"])
    if fail_on_mismatch:
        assert_counts_match(reconciled_df)
    return reconciled_df
