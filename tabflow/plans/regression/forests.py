"""Train and tune random forests that predict progression, all using the same 25% holdout split."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tabflow.ml.comparison import Comparison
from tabflow.ml.search import grid, search, sweep
from tabflow.ml.tracking import Run, Tracker
from tabflow.ml.training import fit_model, predict_holdout
from tabflow.ml.trees import RandomForest
from tabflow.operators.splits import Split, holdout_split
from tabflow.plans.regression.samples import PROGRESSION_TASK, read_samples
from tabflow.sources.frames import create_local_dataframe
from tabflow.sources.workspace import Execution, Workspace

EXPERIMENT = "progression_forest"

FOREST = RandomForest(trees=100, max_depth=6, max_features=3)
FOREST_SIZE_GRID = grid(FOREST, trees=[20, 40, 60, 80])

# Ordered by increasing complexity, so ties are broken in favor of the simpler model.
PARAM_GRID = grid(
    FOREST, max_depth=[2, 4, 6], max_features=[3, 4, 5], trees=[33, 66, 200]
)


def _read_holdout_split(spark: SparkSession, data_dir: str) -> Split:
    return holdout_split(
        read_samples(spark, data_dir, PROGRESSION_TASK),
        PROGRESSION_TASK.key,
        test=Fraction(1, 4),
    )


def predict_with_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one random forest, log the model with its test error, and return predictions for all samples."""
    workspace = Workspace.fresh(spark)
    split = _read_holdout_split(spark, data_dir)
    model = fit_model(split.part("train"), PROGRESSION_TASK, FOREST)
    runs = Comparison.of(split, {"forest": model}, PROGRESSION_TASK.label).runs(
        EXPERIMENT, Execution(workspace).id
    )
    Tracker(workspace).record(list(runs.values()))
    return predict_holdout(split, model).select(
        "sample_id", PROGRESSION_TASK.label, "is_test", "prediction"
    )


def sweep_forest_sizes(workspace: Workspace, split: Split) -> DataFrame:
    """Fit forests with increasing tree counts and log them as child runs of one parent run."""
    models = {
        f"trees-{forest.trees}": model
        for forest, model in zip(
            FOREST_SIZE_GRID,
            sweep(split.part("train"), PROGRESSION_TASK, FOREST_SIZE_GRID),
        )
    }
    comparison = Comparison.of(split, models, PROGRESSION_TASK.label)
    parent_run = Run(
        EXPERIMENT,
        Execution(workspace).id,
        "size_sweep",
        {"candidates": len(FOREST_SIZE_GRID)},
    )
    child_runs = list(
        comparison.runs(EXPERIMENT, parent_run.execution_id, parent_run).values()
    )
    Tracker(workspace).record([parent_run, *child_runs])
    return create_local_dataframe(
        workspace.spark,
        [
            {
                "n_estimators": forest.trees,
                "run_id": run.id,
                "parent_run_id": parent_run.id,
                **comparison.sizes,
                **run.metrics,
            }
            for forest, run in zip(FOREST_SIZE_GRID, child_runs)
        ],
        "n_estimators int, run_id string, parent_run_id string, train_rows bigint, test_rows bigint, "
        "mse double, r2 double",
    )


def run_nested_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test metrics and run IDs for forests of 20 to 80 trees."""
    return sweep_forest_sizes(
        Workspace.fresh(spark), _read_holdout_split(spark, data_dir)
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean 5-fold cross-validation R-squared of 27 forests, and refit, save and log the best one."""
    workspace = Workspace.fresh(spark)
    split = _read_holdout_split(spark, data_dir)
    cv_scores, best_index, best_model = search(
        split.part("train"), PROGRESSION_TASK, PARAM_GRID, folds=5
    )
    params = {"candidates": len(PARAM_GRID), "folds": 5}
    Tracker(workspace).record(
        [
            Run(
                EXPERIMENT,
                Execution(workspace).id,
                "grid_search",
                params,
                {"cv_r2": cv_scores[best_index]},
                best_model,
            )
        ]
    )
    return create_local_dataframe(
        spark,
        [
            (
                forest.trees,
                forest.max_depth,
                forest.max_features,
                split.size("train"),
                cv_scores[index],
                index == best_index,
            )
            for index, forest in enumerate(PARAM_GRID)
        ],
        "n_estimators int, max_depth int, max_features int, train_rows bigint, cv_r2 double, is_best boolean",
    )
