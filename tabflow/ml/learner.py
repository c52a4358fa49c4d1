"""Base classes and shared helpers for learners and their fitted predictors.

A predictor is a stage that reads `features` and adds an `output` column, holding either the class probabilities or a
single-element array with the regression prediction.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, ClassVar, Self

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr

from tabflow.functions.columns import constant, quoted
from tabflow.functions.matrices import to_lists, to_matrix
from tabflow.ml.examples import TrainingSet
from tabflow.ml.features import COMPACT_FEATURES_COL
from tabflow.ml.stage import Stage
from tabflow.session import run_concurrently
from tabflow.sources.shipping import ship_package

VECTOR_COL = "_vector"


@dataclass(frozen=True)
class Learner(ABC):
    """A model family and its hyperparameters."""

    # Whether the fit depends on how rows are partitioned and ordered within each partition.
    needs_arrangement: ClassVar[bool] = True

    @abstractmethod
    def fit(self, examples: TrainingSet) -> Stage:
        """Fit a predictor on a single-fold training set."""

    @classmethod
    def fit_many(
        cls, learners: Sequence[Self], examples: TrainingSet
    ) -> list[list[Stage]]:
        """Fit one predictor per fold for each learner. Subclasses can override this to share work between fits."""
        spark = examples.rows.sparkSession
        folds = run_concurrently(
            spark, [partial(examples.fold, index) for index in range(examples.folds)]
        )
        predictors = run_concurrently(
            spark,
            [partial(learner.fit, fold) for learner in learners for fold in folds],
        )
        return [
            predictors[start : start + examples.folds]
            for start in range(0, len(predictors), examples.folds)
        ]

    def settings(self) -> dict[str, Any]:
        return asdict(self)


class ArrayPredictor(Stage):
    """A NumPy-based predictor for models that have no Spark ML model class.

    It is safe to broadcast because its size depends on its hyperparameters (rounds and leaves, units or landmarks),
    never on the row count.
    """

    @abstractmethod
    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one output row for each row of `features`."""

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        broadcast_model = df.sparkSession.sparkContext.broadcast(self)
        predict_udf = arrow_udf(
            lambda features: to_lists(
                broadcast_model.value.predict(to_matrix(features))
            ),
            "array<double>",
        )
        return df.withColumn("output", predict_udf("features"))


@dataclass(eq=False)
class SparkPredictor(Stage):
    """A predictor that wraps a Spark ML model. `indicators` holds the one-hot group sizes of its training set."""

    model: Transformer
    indicators: Sequence[int] = ()

    @classmethod
    def fit(cls, estimator: Estimator, examples: TrainingSet) -> SparkPredictor:
        if examples.classes:
            estimator.setParams(
                featuresCol=VECTOR_COL,
                probabilityCol="_output",
                predictionCol="",
                rawPredictionCol="",
            )
        else:
            estimator.setParams(featuresCol=VECTOR_COL, predictionCol="_output")
        return cls(estimator.fit(vector_table(examples)), examples.indicators)

    @property
    def is_forest(self) -> bool:
        return self.model.hasParam("numTrees")

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            _with_vector(df, self.model.numFeatures, self.indicators)
        )
        output = (
            vector_to_array(col("_output"))
            if self.model.hasParam("probabilityCol")
            else array("_output")
        )
        return scored_df.select(*map(quoted, df.columns), output.alias("output"))


@dataclass(eq=False)
class ConstantPredictor(Stage):
    """A predictor that returns the same output for every row, used when the training data has only one class."""

    output: list[float]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("output", constant(self.output, "array<double>"))


def vector_table(examples: TrainingSet) -> DataFrame:
    """Convert a training set to Spark ML format. Class and feature counts in the metadata each save a scan."""
    if VECTOR_COL in examples.rows.columns:
        return examples.rows
    label_metadata = (
        {"ml_attr": {"type": "nominal", "num_vals": examples.classes}}
        if examples.classes
        else {}
    )
    vector_df = _with_vector(examples.rows, examples.width, examples.indicators)
    return vector_df.select(
        col("label").cast("double").alias("label", metadata=label_metadata), VECTOR_COL
    )


def _with_vector(
    df: DataFrame, num_features: int, one_hot_sizes: Sequence[int]
) -> DataFrame:
    """Add the feature vector column. One-hot groups are built from their codes to avoid wide, dense vectors."""
    vector_metadata = {"ml_attr": {"num_attrs": num_features}}
    if not any(one_hot_sizes):
        return df.withColumn(VECTOR_COL, array_to_vector(col("features"))).withMetadata(
            VECTOR_COL, vector_metadata
        )
    num_numeric = num_features - sum(one_hot_sizes)
    sizes = {
        position: size
        for position, size in enumerate(one_hot_sizes, num_numeric)
        if size
    }
    # Map unseen values (code -1) to an extra, final category, which the encoder drops.
    code_cols = [
        expr(f"pmod({COMPACT_FEATURES_COL}[{position}], {size + 1})").alias(
            f"_code_{position}",
            metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
        )
        for position, size in sizes.items()
    ]
    indexed_df = df.select(
        "*",
        array_to_vector(F.slice(COMPACT_FEATURES_COL, 1, num_numeric)).alias(
            "_numbers"
        ),
        *code_cols,
    )
    indexed_df = indexed_df.withMetadata(
        "_numbers", {"ml_attr": {"num_attrs": num_numeric}}
    )
    one_hot_cols = [f"_run_{position}" for position in sizes]
    encoder = OneHotEncoder(
        inputCols=[f"_code_{position}" for position in sizes], outputCols=one_hot_cols
    )
    assembler = VectorAssembler(
        inputCols=["_numbers"] * bool(num_numeric) + one_hot_cols, outputCol=VECTOR_COL
    )
    assembled_df = assembler.transform(encoder.fit(indexed_df).transform(indexed_df))
    return assembled_df.select(
        *map(quoted, df.columns),
        col(VECTOR_COL).alias(VECTOR_COL, metadata=vector_metadata),
    )
