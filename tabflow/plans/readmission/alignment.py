"""Align independently cleaned training and validation splits to their common features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators.ranking import COPY_NUMBER_COL
from tabflow.operators.shaping import align_columns
from tabflow.operators.splits import three_way_split
from tabflow.plans.readmission.cleaning import clean_batch
from tabflow.plans.readmission.schema import FEATURES, LABEL
from tabflow.plans.readmission.storage import ROW_KEY, keyed
from tabflow.session import run_concurrently, cut_lineage
from tabflow.sources.frames import (
    create_local_dataframe,
    read_dataset,
    repartition_to_cores,
)
from tabflow.sources.tables import Table
from tabflow.sources.workspace import Workspace

ALIGNED_SPLITS = ("train", "validation")


def get_aligned_table(workspace: Workspace, split_name: str) -> Table:
    return workspace.table(f"{split_name}_aligned")


def write_aligned_splits(
    workspace: Workspace, train_df: DataFrame, validation_df: DataFrame
) -> DataFrame:
    """Clean each split using its own statistics, write both with the same columns and return a per-feature report."""
    spark = workspace.spark
    cleaned_dfs = [
        result.rows
        for result in run_concurrently(
            spark, [partial(clean_batch, df) for df in (train_df, validation_df)]
        )
    ]
    for split_name, df in zip(ALIGNED_SPLITS, cleaned_dfs):
        if LABEL not in df.columns:
            raise ValueError(
                f"Cleaning dropped the label {LABEL} of the {split_name} rows: it is constant or mostly missing"
            )
    aligned_dfs = align_columns(*cleaned_dfs)
    write_tasks = [
        partial(get_aligned_table(workspace, split_name).replace, df)
        for split_name, df in zip(ALIGNED_SPLITS, aligned_dfs)
    ]
    stored_dfs = [table.read() for table in run_concurrently(spark, write_tasks)]
    row_counts = run_concurrently(
        spark, [df.count for df in (train_df, validation_df, *stored_dfs)]
    )
    positions = {name: position for position, name in enumerate(stored_dfs[0].columns)}
    return create_local_dataframe(
        spark,
        [
            (
                name,
                *(name in df.columns for df in cleaned_dfs),
                positions.get(name),
                *row_counts,
            )
            for name in FEATURES
        ],
        "column_name string, in_train boolean, in_validation boolean, position int, train_rows bigint, "
        "validation_rows bigint, aligned_train_rows bigint, aligned_validation_rows bigint",
    )


def report_feature_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features the training and validation splits each retain, and their aligned column positions."""
    split = three_way_split(
        keyed(repartition_to_cores(read_dataset(spark, data_dir, "encounters"))),
        ROW_KEY,
        LABEL,
    )
    split_dfs = run_concurrently(
        spark,
        [
            partial(cut_lineage, split.part(split_name).drop(COPY_NUMBER_COL))
            for split_name in ALIGNED_SPLITS
        ],
    )
    return write_aligned_splits(Workspace.fresh(spark), *split_dfs)
