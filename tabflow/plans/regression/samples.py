"""Read the regression samples and define a training task for each of their two labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabflow.functions.columns import all_of
from tabflow.functions.numbers import finite_or_null
from tabflow.ml.features import Preprocessor
from tabflow.ml.training import TrainingTask
from tabflow.sources.frames import read_dataset

FEATURES = tuple(f"feature{index}" for index in range(1, 11))
SERVED_FEATURES = FEATURES[:3]


def _build_task(label: str, features: Sequence[str]) -> TrainingTask:
    return TrainingTask(
        label,
        ["sample_id"],
        Preprocessor(features, scale=False, impute=False),
        regression=True,
    )


TARGET_TASK = _build_task("target", SERVED_FEATURES)
PROGRESSION_TASK = _build_task("progression", FEATURES)


def filter_complete_samples(samples_df: DataFrame, task: TrainingTask) -> DataFrame:
    """Return the samples in which the task's features and label are all non-null and finite."""
    required_columns = [*task.preparation.columns, task.label]
    return samples_df.select(*task.key, *required_columns).filter(
        all_of(finite_or_null(col(name)).isNotNull() for name in required_columns)
    )


def read_samples(spark: SparkSession, data_dir: str, task: TrainingTask) -> DataFrame:
    return filter_complete_samples(
        read_dataset(spark, data_dir, "regression_samples"), task
    )
