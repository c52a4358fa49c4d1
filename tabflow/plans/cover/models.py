"""Train individual model families on the raw forest-cover data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabflow.ml.adaboost import AdaBoost
from tabflow.ml.features import Preprocessor
from tabflow.ml.knn import label_by_neighbours
from tabflow.ml.learner import Learner
from tabflow.ml.training import (
    TrainingTask,
    fit_model,
    predict_holdout,
    prepare_training_data,
)
from tabflow.operators.shaping import drop_incomplete_rows
from tabflow.operators.splits import holdout_split
from tabflow.plans.cover.schema import LABEL, MEASUREMENT_COLUMNS
from tabflow.plans.cover.training import CANDIDATES, PREPARATION
from tabflow.sources.frames import (
    create_local_dataframe,
    read_dataset,
    repartition_to_cores,
)

_TASK = TrainingTask(LABEL, ["id"], PREPARATION)


def _read_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows labelled with one of the seven valid cover types."""
    return read_dataset(spark, data_dir, "cover_raw").filter(col(LABEL).between(1, 7))


def _fit_and_predict_holdout(df: DataFrame, learner: Learner) -> DataFrame:
    split = holdout_split(df, _TASK.key, LABEL)
    model = fit_model(split.part("train"), _TASK, learner)
    return predict_holdout(split, model).select(
        "id", LABEL, "is_test", "prediction", "probabilities"
    )


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all labelled rows and return in-sample predictions and class probabilities."""
    labelled_df = _read_labelled_rows(spark, data_dir)
    model = fit_model(labelled_df, _TASK, CANDIDATES["logreg"])
    return model.transform(repartition_to_cores(labelled_df)).select(
        "id", LABEL, "prediction", "probabilities"
    )


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all labelled rows with a random forest trained without the 20% holdout flagged by `is_test`."""
    return _fit_and_predict_holdout(
        _read_labelled_rows(spark, data_dir), CANDIDATES["rf"]
    )


def svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all labelled rows with an RBF-kernel SVM trained without the 20% holdout flagged by `is_test`."""
    return _fit_and_predict_holdout(
        _read_labelled_rows(spark, data_dir), CANDIDATES["svc"]
    )


def adaboost_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit AdaBoost on the unscaled measurements and return each round's stump, error, weight and training accuracy."""
    task = TrainingTask(
        LABEL, ["id"], Preprocessor(MEASUREMENT_COLUMNS, scale=False, impute=False)
    )
    training_data = prepare_training_data(
        drop_incomplete_rows(_read_labelled_rows(spark, data_dir), MEASUREMENT_COLUMNS),
        task,
    )
    rounds = [
        stump._asdict()
        | {
            "round_number": round_number,
            "feature_name": MEASUREMENT_COLUMNS[stump.feature],
            "left_class": training_data.labels[stump.left_class],
            "right_class": training_data.labels[stump.right_class],
            "stump_weight": stump.weight,
        }
        for round_number, stump in enumerate(
            AdaBoost(rounds=100).stumps(training_data.examples), 1
        )
    ]
    return create_local_dataframe(
        spark,
        rounds,
        "round_number int, feature_name string, threshold double, left_class int, right_class int, "
        "weighted_error double, stump_weight double, train_accuracy double",
    )


def label_by_approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cover type of unlabelled rows with complete measurements using approximate k-NN (k=5)."""
    raw_df = read_dataset(spark, data_dir, "cover_raw")
    return label_by_neighbours(
        raw_df, "id", LABEL, MEASUREMENT_COLUMNS, CANDIDATES["knn"]
    ).drop("votes")
