"""Holdout splits and cross-validation folds as standalone tables for use by other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from tabflow.operators.splits import assign_folds, holdout_split
from tabflow.plans.species.sheets import read_sheets
from tabflow.sources.frames import create_local_dataframe, read_dataset


def random_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each regression sample to 'train' or 'test', holding out exactly 20% (rounded up) for testing."""
    split = holdout_split(
        read_dataset(spark, data_dir, "regression_samples").select("sample_id"),
        ["sample_id"],
    )
    row_counts = {
        "total_rows": split.size("train") + split.size("test"),
        "test_rows": split.size("test"),
    }
    return split.rows.withColumns(
        {name: lit(count).cast("bigint") for name, count in row_counts.items()}
    )


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled forest-cover row to 'train' or 'test' and add the test row count for its class."""
    labelled_df = (
        read_dataset(spark, data_dir, "cover_raw")
        .select("id", "cover_type")
        .filter("cover_type is not null")
    )
    split = holdout_split(labelled_df, ["id"], "cover_type")
    test_counts_df = create_local_dataframe(
        spark,
        split.class_sizes["test"].items(),
        "cover_type int, class_test_rows bigint",
    )
    # Safe to broadcast because the split limits the number of classes.
    joined_df = split.rows.join(broadcast(test_counts_df), "cover_type", "left")
    return joined_df.select(
        "id",
        "cover_type",
        "split",
        lit(split.stratified).alias("stratified"),
        "class_test_rows",
    )


def repeated_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled penguins to ten cross-validation folds, stratified by species and repeated five times."""
    labelled_df = read_sheets(spark, data_dir).select("record_id", "species").dropna()
    folds_df = assign_folds(labelled_df, ["record_id"], "species", folds=10, repeats=5)
    return folds_df.select("record_id", "repeat_idx", "species", "fold")
