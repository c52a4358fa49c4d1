"""Least squares and multinomial logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import classification, regression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, get, lit

from tabflow.ml.examples import TrainingSet
from tabflow.ml.learner import VECTOR_COL, Learner, SparkPredictor, vector_table
from tabflow.ml.stage import Stage
from tabflow.session import run_concurrently


@dataclass(eq=False)
class LinearTerms(Stage):
    """A linear predictor with an intercept and one weight per feature."""

    intercept: float
    weights: list[float]

    def _transform(self, df: DataFrame) -> DataFrame:
        terms = (
            get("features", index) * weight for index, weight in enumerate(self.weights)
        )
        return df.withColumn("output", array(sum(terms, lit(self.intercept))))


@dataclass(frozen=True)
class LeastSquares(Learner):
    """Ordinary least squares with an intercept, solved using the normal equations."""

    needs_arrangement = False

    def fit(self, examples: TrainingSet) -> LinearTerms:
        # maxIter and tol matter only for collinear features, where Spark ML falls back to an iterative solver.
        estimator = regression.LinearRegression(
            featuresCol=VECTOR_COL, solver="normal", maxIter=1000, tol=1e-14
        )
        model = estimator.fit(vector_table(examples))
        return LinearTerms(model.intercept, model.coefficients.toArray().tolist())


@dataclass(frozen=True)
class LogisticRegression(Learner):
    """Multinomial logistic regression with L2 regularisation.

    Minimises `c` times the summed log loss plus half the sum of squared weights. Intercepts are not penalised.
    """

    c: float = 1.0
    max_iter: int = 1000
    tolerance: float = 1e-6

    needs_arrangement = False

    def fit(self, examples: TrainingSet) -> SparkPredictor:
        estimator = classification.LogisticRegression(
            family="multinomial",
            regParam=1 / (self.c * examples.count),
            standardization=False,
            maxIter=self.max_iter,
            tol=self.tolerance,
        )
        return SparkPredictor.fit(estimator, examples)

    @classmethod
    def fit_many(
        cls, learners: Sequence[LogisticRegression], examples: TrainingSet
    ) -> list[list[SparkPredictor]]:
        """Fit each learner on every fold, reusing a converged model for learners that only raise `max_iter`."""
        spark = examples.rows.sparkSession
        base_configs = {learner: replace(learner, max_iter=0) for learner in learners}
        # Materialise the vectors to truncate their lineage, which is sent to the tasks on every iteration.
        folds = run_concurrently(
            spark,
            [
                partial(examples.fold, index, vector_table)
                for index in range(examples.folds)
            ],
        )

        def fit_max_iter_grid(
            config: LogisticRegression, fold: TrainingSet
        ) -> dict[LogisticRegression, SparkPredictor]:
            predictors, converged_predictor = {}, None
            for learner in sorted(
                (x for x in learners if base_configs[x] == config),
                key=lambda x: x.max_iter,
            ):
                predictors[learner] = converged_predictor or learner.fit(fold)
                if (
                    converged_predictor is None
                    and predictors[learner].model.summary.totalIterations
                    < learner.max_iter
                ):
                    converged_predictor = predictors[learner]
            return predictors

        jobs = {
            (config, i): partial(fit_max_iter_grid, config, fold)
            for config in base_configs.values()
            for i, fold in enumerate(folds)
        }
        results = dict(zip(jobs, run_concurrently(spark, jobs.values())))
        return [
            [results[base_configs[learner], i][learner] for i in range(examples.folds)]
            for learner in learners
        ]
