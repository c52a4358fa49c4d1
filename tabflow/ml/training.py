"""End-to-end model training, including preprocessing, and model evaluation."""

from __future__ import annotations

import itertools
import math
import time
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, xxhash64

from tabflow.functions.columns import column, constant, quoted
from tabflow.functions.labels import encode_label, argmax_label
from tabflow.ml.examples import TrainingSet
from tabflow.ml.features import COMPACT_FEATURES_COL, FittedPreprocessor, Preprocessor
from tabflow.ml.learner import ConstantPredictor, Learner, SparkPredictor
from tabflow.ml.stage import Stage
from tabflow.ml.vocabulary import FOLD_COL
from tabflow.operators.batches import union_results
from tabflow.operators.metrics import (
    classification_metrics,
    regression_metrics,
    weighted_roc_auc,
)
from tabflow.operators.splits import Split, count_classes
from tabflow.session import run_concurrently, cut_lineage
from tabflow.sources.frames import repartition_to_cores

Name = TypeVar("Name")


@dataclass(frozen=True)
class TrainingTask:
    """Specifies the `label` to predict and the feature preprocessing. The `key` columns uniquely identify a row."""

    label: str
    key: Sequence[str]
    preparation: Preprocessor
    regression: bool = False


@dataclass(eq=False)
class TrainedModel(Stage):
    """A fitted preprocessor and predictor. Adds `prediction` and, for classifiers, `probabilities` in `labels` order."""

    preparation: FittedPreprocessor
    predictor: Stage
    labels: list | None
    label_type: str
    settings: dict[str, Any]
    train_seconds: float

    def label_names(self) -> Column:
        return constant(self.labels, f"array<{self.label_type}>")

    def decode(self, output: Column) -> dict[str, Column]:
        if self.labels is None:
            return {"prediction": output[0]}
        return {
            "prediction": argmax_label(output, self.label_names()),
            "probabilities": output,
        }

    def _transform(self, rows: DataFrame) -> DataFrame:
        scored_df = self.predictor.transform(
            self.preparation.expand(self.preparation.compact(rows))
        )
        return scored_df.withColumns(self.decode(col("output"))).drop(
            "features", COMPACT_FEATURES_COL, "output"
        )


class PreparedData(NamedTuple):
    """A fitted preprocessor and the training set it produced.

    `unarranged` holds the same examples unmaterialized, so that one fold can be read without scanning all the others.
    """

    preparation: FittedPreprocessor
    labels: list | None
    label_type: str
    examples: TrainingSet
    unarranged: TrainingSet

    def model(
        self, learner: Learner, predictor: Stage, train_seconds: float
    ) -> TrainedModel:
        return TrainedModel(
            self.preparation,
            predictor,
            self.labels,
            self.label_type,
            learner.settings(),
            train_seconds,
        )


def build_compact_examples(
    rows: DataFrame,
    task: TrainingTask,
    preprocessor: FittedPreprocessor,
    labels: list | None,
) -> DataFrame:
    """Convert rows that have a `FOLD_COL` to the `TrainingSet` schema, leaving the features in compact form."""
    if labels is None:
        label = column(task.label).cast("double")
    else:
        label = encode_label(
            column(task.label),
            constant(labels, f"array<{dict(rows.dtypes)[task.label]}>"),
        )
    keyed_df = rows.withColumns(
        {"_key": xxhash64(lit("examples"), *map(quoted, task.key)), "_label": label}
    )
    return preprocessor.compact(keyed_df).selectExpr(
        FOLD_COL, "_key as key", "_label as label", "features"
    )


def prepare_training_data(
    train_df: DataFrame, task: TrainingTask, folds: int = 1, arranged: bool = True
) -> PreparedData:
    """Fit the preprocessor on the labelled rows, per `FOLD_COL` value if `folds` > 1, and build the training set."""
    labelled_df = train_df.dropna(subset=quoted(task.label))
    labelled_df = labelled_df if folds > 1 else labelled_df.withColumn(FOLD_COL, lit(0))
    preprocessor, label_counts = run_concurrently(
        labelled_df.sparkSession,
        [
            lambda: task.preparation.fit_folds(labelled_df, folds),
            lambda: (
                {None: labelled_df.count()}
                if task.regression
                else count_classes(labelled_df, task.label)
            ),
        ],
    )
    rows_per_fold = math.ceil(sum(label_counts.values()) / folds)
    if not rows_per_fold:
        raise ValueError(f"There are no rows with a {task.label} to train on")
    labels = None if task.regression else list(label_counts)
    compact_df = build_compact_examples(labelled_df, task, preprocessor, labels)
    indicator_counts = preprocessor.indicator_counts.values()
    examples = TrainingSet(
        compact_df,
        rows_per_fold,
        preprocessor.width,
        len(labels or []),
        folds,
        tuple(indicator_counts),
    )
    unarranged = replace(examples, rows=preprocessor.expand(compact_df))
    if arranged:
        examples = replace(
            examples,
            rows=preprocessor.expand(cut_lineage(examples.arrange(compact_df))),
        )
    label_type = dict(labelled_df.dtypes)[task.label]
    return PreparedData(
        preprocessor,
        labels,
        label_type,
        examples if arranged else unarranged,
        unarranged,
    )


def fit_models(
    train_df: DataFrame, task: TrainingTask, learners: Mapping[Name, Learner]
) -> dict[Name, TrainedModel]:
    """Fit several learners concurrently, preprocessing the features only once."""
    needs_arrangement = len(learners) > 1 or any(
        learner.needs_arrangement for learner in learners.values()
    )
    prepared = prepare_training_data(train_df, task, arranged=needs_arrangement)

    def fit_learner(learner: Learner) -> TrainedModel:
        start_time = time.perf_counter()
        predictor = (
            ConstantPredictor([1.0])
            if prepared.examples.classes == 1
            else learner.fit(prepared.examples)
        )
        return prepared.model(learner, predictor, time.perf_counter() - start_time)

    models = run_concurrently(
        train_df.sparkSession,
        [partial(fit_learner, learner) for learner in learners.values()],
    )
    return dict(zip(learners, models))


def fit_model(
    train_df: DataFrame, task: TrainingTask, learner: Learner
) -> TrainedModel:
    return fit_models(train_df, task, {0: learner})[0]


def predict_holdout(split: Split, model: TrainedModel) -> DataFrame:
    """Score every row of a split and flag the holdout rows with `is_test`."""
    return model.transform(repartition_to_cores(split.rows)).withColumn(
        "is_test", col("split") == "test"
    )


def score_models(
    models: Mapping[Name, TrainedModel], splits: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Return one row per `model_name`, `split` and labelled input row, with `truth` and the model's prediction.

    Models with the same preprocessor share a scan, except that each task receives at most one forest. The result is
    materialized because several metrics read it.
    """
    df = union_results(
        split_df.withColumn("split", lit(name)) for name, split_df in splits.items()
    )
    df = repartition_to_cores(df.withColumn("_truth", column(label_col)))
    scan_groups = defaultdict(dict)
    forest_ids = itertools.count()
    for name, model in models.items():
        is_forest = (
            isinstance(model.predictor, SparkPredictor) and model.predictor.is_forest
        )
        scan_groups[model.preparation, next(forest_ids) if is_forest else 0][
            name
        ] = model
    scans = [
        partial(_score_in_single_scan, group, df) for group in scan_groups.values()
    ]
    return union_results(run_concurrently(df.sparkSession, scans))


def _score_in_single_scan(
    models: Mapping[Name, TrainedModel], rows: DataFrame
) -> DataFrame:
    preprocessor = next(iter(models.values())).preparation
    scored_df = preprocessor.expand(
        preprocessor.compact(rows).select(
            "split", col("_truth").alias("truth"), "features"
        )
    )
    prediction_structs = []
    for index, (name, model) in enumerate(models.items()):
        scored_df = model.predictor.transform(scored_df).withColumnRenamed(
            "output", f"output_{index}"
        )
        prediction_cols = {
            "model_name": lit(name),
            **model.decode(col(f"output_{index}")),
        }
        if model.labels is not None:
            prediction_cols["class_index"] = encode_label(
                col("truth"), model.label_names()
            )
        prediction_structs.append(
            struct(*(value.alias(field) for field, value in prediction_cols.items()))
        )
    return cut_lineage(
        scored_df.select("split", "truth", inline(array(*prediction_structs)))
    )


def measure(
    scored_df: DataFrame, auc_splits: Sequence[str] = ()
) -> dict[tuple[Any, str], dict[str, Any]]:
    """Compute metrics by (model name, split) from the output of `score_models`, adding ROC AUC for `auc_splits`."""
    group_cols = ["model_name", "split"]
    compute_metrics = (
        classification_metrics
        if "probabilities" in scored_df.columns
        else regression_metrics
    )
    metrics_df = compute_metrics(scored_df, "truth", "prediction", group_cols)
    if auc_splits:
        auc_df = weighted_roc_auc(
            scored_df.filter(col("split").isin(*auc_splits)),
            "class_index",
            "probabilities",
            group_cols,
        )
        metrics_df = metrics_df.join(auc_df.drop("scored_rows"), group_cols, "left")
    return {
        (row.model_name, row["split"]): {c: row[c] for c in metrics_df.columns[2:]}
        for row in metrics_df.collect()
    }


def rank_models(
    metrics: Mapping[Name, Mapping[str, Any]], *criteria: str
) -> list[Name]:
    """Return the model names sorted by each criterion in turn, descending with nulls last. Ties keep input order."""
    return sorted(
        metrics,
        key=lambda name: [
            (metrics[name][c] is None, -(metrics[name][c] or 0)) for c in criteria
        ],
    )
