import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id
from tabflow.ml import examples as layout
from tabflow.ml import passes
from tabflow.ml.binning import fit_bins
from tabflow.ml.boosting import GradientBoosting
from tabflow.ml.features import Preprocessor
from tabflow.ml.linear import LeastSquares, LogisticRegression
from tabflow.ml.training import (
    TrainingTask,
    fit_model,
    prepare_training_data,
    rank_models,
)
from tabflow.ml.trees import RandomForest
from tabflow.ml.vocabulary import FOLD_COL
from tests.ml.conftest import LABELS, RINGS_TASK
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def examples(rings):
    return prepare_training_data(rings, RINGS_TASK).examples


@pytest.fixture(scope="module")
def arrays(examples):
    rows = examples.rows.collect()
    return np.array([row.features for row in rows]), np.array(
        [row.label for row in rows]
    )


def get_max_depth(ensemble):
    nodes, depth = ensemble.roots, -1
    while len(nodes):
        nodes = ensemble.children[nodes[ensemble.children[nodes, 0] != nodes]].ravel()
        depth = depth + 1
    return depth


def test_each_cv_fold_spans_multiple_partitions(rings):
    cv_examples = prepare_training_data(
        rings.withColumn(FOLD_COL, col("id") % 10), RINGS_TASK, folds=10
    ).examples
    for df, num_folds in [(cv_examples.rows, 10), (cv_examples.fold(3).rows, 1)]:
        partition_counts_df = (
            df.select(FOLD_COL, spark_partition_id())
            .distinct()
            .groupBy(FOLD_COL)
            .count()
        )
        assert collect_sorted_rows(partition_counts_df) == [
            (fold, 2) for fold in range(num_folds)
        ]


def test_fit_is_unaffected_by_cache_eviction(spark, examples, arrays, monkeypatch):
    monkeypatch.setattr(passes, "CARRY_EVERY", 2)
    monkeypatch.setattr(passes, "CHECKPOINT_EVERY", 8)
    learner = GradientBoosting(max_iter=10, max_depth=2)
    original_one_pass = passes._one_pass
    expected = learner.fit(examples).predict(arrays[0])

    def clear_cache_and_run_pass(*args):
        spark.catalog.clearCache()
        return original_one_pass(*args)

    monkeypatch.setattr(passes, "_one_pass", clear_cache_and_run_pass)
    np.testing.assert_array_equal(learner.fit(examples).predict(arrays[0]), expected)


def test_partial_sums_of_many_blocks_are_aggregated_on_executors(
    rings, examples, arrays, monkeypatch
):
    learner = GradientBoosting(max_iter=2, max_depth=2)
    expected = learner.fit(examples).predict(arrays[0])
    monkeypatch.setattr(layout, "BLOCK_ROWS", 60)
    collected_columns = set()
    original_collect = type(rings).collect

    def spy_collect(df):
        collected_columns.update(df.columns)
        return original_collect(df)

    monkeypatch.setattr(type(rings), "collect", spy_collect)
    np.testing.assert_allclose(
        learner.fit(prepare_training_data(rings, RINGS_TASK).examples).predict(
            arrays[0]
        ),
        expected,
        atol=1e-6,
    )
    assert "state" in collected_columns and "sums" not in collected_columns


def test_logistic_fit_many_on_vectorized_folds_matches_individual_fits(rings):
    examples = prepare_training_data(
        rings.withColumn(FOLD_COL, (col("id") % 2).cast("int")), RINGS_TASK, folds=2
    ).examples
    (fold_models,) = LogisticRegression.fit_many([LogisticRegression()], examples)
    for fold, actual in enumerate(fold_models):
        expected = LogisticRegression().fit(examples.fold(fold))
        assert actual.indicators == expected.indicators
        np.testing.assert_allclose(
            *(
                fitted.model.coefficientMatrix.toArray()
                for fitted in (actual, expected)
            ),
            atol=1e-6
        )


@pytest.mark.parametrize("inexact, most_bytes", [(10, 5500), (1000, 9000)])
def test_sparse_packing_is_lossless_and_uses_float32_where_exact(inexact, most_bytes):
    sums = np.concatenate([np.arange(1, 1001) / 64, np.zeros(3000), [1e300, -1e-300]])
    sums[:inexact] += 0.1
    payload = passes._pack_sparse(sums)
    assert len(payload) < most_bytes
    np.testing.assert_array_equal(passes._total([(payload,), (payload,)]), 2 * sums)


def test_boosting_leaf_values_are_newton_steps_from_previous_trees(examples, arrays):
    features, labels = arrays
    model = GradientBoosting(max_iter=20, max_depth=3, l2=2.0).fit(examples)
    assert len(model.roots) == 20 and get_max_depth(model) == 3
    previous_predictions = model.first(19).predict(features)
    node = np.full(len(labels), model.roots[-1])
    for _ in range(3):
        node = model.children[
            node,
            (
                features[np.arange(len(labels)), model.feature[node]]
                > model.threshold[node]
            )
            * 1,
        ]
    for leaf in np.unique(node):
        probs = previous_predictions[node == leaf]
        targets = np.eye(3)[labels[node == leaf]]
        newton_step = (targets - probs).sum(axis=0) / (
            (probs * (1 - probs)).sum(axis=0) + 2.0
        )
        assert len(probs) >= 20
        np.testing.assert_allclose(model.values[leaf], 0.1 * newton_step, atol=1e-5)


def test_boosting_stops_early_and_reuses_fit_across_max_iter_values(examples):
    learners = [
        GradientBoosting(max_iter=limit, learning_rate=0.5, patience=5)
        for limit in (3, 500, 900)
    ]
    (model_3,), (model_500,), (model_900,) = GradientBoosting.fit_many(
        learners, examples
    )
    assert (
        len(model_3.roots) == 3
        and 5 <= len(model_500.roots) < 200
        and model_900 is model_500
    )


def test_feature_constant_only_in_binning_sample_gets_split_threshold(spark):
    df = spark.range(2000).selectExpr("id", "double(id = 7) as rare", "id % 2 as label")
    (bins,) = fit_bins(
        prepare_training_data(
            df, TrainingTask("label", ["id"], Preprocessor(["rare"], scale=False))
        ).examples,
        8,
        10,
    )
    assert bins.thresholds[0] == 0.5


def test_unlimited_depth_forest_has_pure_leaves_and_scores_in_jvm(examples, capsys):
    forest = RandomForest(
        trees=1, max_features=examples.width, max_depth=None, max_bins=1000
    ).fit(examples)
    scored_df = forest.transform(examples.rows)
    assert (
        forest.model.getMinWeightFractionPerNode() == 0
        and forest.model.trees[0].depth > 10
    )
    assert all(max(row.output) == 1 for row in scored_df.collect())
    scored_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("collinear", [False, True])
def test_least_squares_matches_numpy(table, collinear):
    data = np.random.default_rng(14).normal(size=(50, 3))
    if collinear:
        data[:, 1] = 2 * data[:, 0]
    df = table(
        "id int, a double, b double, y double",
        [(i, *row) for i, row in enumerate(data.tolist())],
    )
    model = fit_model(
        df,
        TrainingTask(
            "y", ["id"], Preprocessor(["a", "b"], scale=False, impute=False), True
        ),
        LeastSquares(),
    )
    design_matrix = np.column_stack([np.ones(50), data[:, :2]])
    predictions = [
        row[1] for row in collect_sorted_rows(model.transform(df), "id", "prediction")
    ]
    np.testing.assert_allclose(
        predictions,
        design_matrix @ np.linalg.lstsq(design_matrix, data[:, 2])[0],
        atol=1e-7,
    )


def test_rank_models_is_stable_on_ties_and_sorts_nulls_last():
    metrics = {
        "a": {"f1": 0.5, "auc": None},
        "b": {"f1": 0.5, "auc": 0.0},
        "c": {"f1": 0.6, "auc": None},
    }
    assert (rank_models(metrics, "f1"), rank_models(metrics, "f1", "auc")) == (
        ["c", "a", "b"],
        ["c", "b", "a"],
    )
