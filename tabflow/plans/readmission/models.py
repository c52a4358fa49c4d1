"""Train individual model families on all 47 raw encounter features and report unseen categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabflow.ml.cleaners import PlaceholderCleaner
from tabflow.ml.features import Preprocessor
from tabflow.ml.learner import Learner
from tabflow.ml.training import TrainingTask, fit_model, predict_holdout
from tabflow.operators.profiling import find_unseen_values
from tabflow.operators.shaping import replace_with_null
from tabflow.operators.splits import holdout_split, three_way_split
from tabflow.plans.readmission.schema import FEATURES, LABEL, TEXT_FEATURES
from tabflow.plans.readmission.storage import ROW_KEY, keyed
from tabflow.plans.readmission.training import CANDIDATES
from tabflow.sources.frames import read_dataset

# Tree-based models do not need feature scaling.
_TASK = TrainingTask(
    LABEL,
    ROW_KEY,
    Preprocessor(
        FEATURES, "ordinal", scale=False, cleaners=[PlaceholderCleaner(TEXT_FEATURES)]
    ),
)


def _fit_and_predict_holdout(encounters: DataFrame, learner: Learner) -> DataFrame:
    split = holdout_split(keyed(encounters), ROW_KEY, LABEL)
    model = fit_model(split.part("train"), _TASK, learner)
    return predict_holdout(split, model).select(
        "encounter_id", LABEL, "is_test", "prediction", "probabilities"
    )


def predict_with_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all encounters with a depth-10 decision tree, holding out the 20% marked `is_test` from training."""
    return _fit_and_predict_holdout(
        read_dataset(spark, data_dir, "encounters"), CANDIDATES["decision_tree"]
    )


def predict_with_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all encounters with 100 gradient-boosted trees, holding out the 20% marked `is_test` from training."""
    return _fit_and_predict_holdout(
        read_dataset(spark, data_dir, "encounters"), CANDIDATES["gradient_boosting"]
    )


def find_unseen_validation_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find validation categories that are absent from the training split and therefore encoded as 0."""
    split = three_way_split(
        keyed(read_dataset(spark, data_dir, "encounters")), ROW_KEY, LABEL
    )
    unseen_df = find_unseen_values(
        split.part("train"),
        replace_with_null(split.part("validation")),
        TEXT_FEATURES,
        "encounter_id",
    )
    return unseen_df.withColumnsRenamed(
        {"value": "unseen_value", "first_id": "first_encounter_id"}
    )
