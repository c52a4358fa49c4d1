import numpy as np
import pytest

from tabflow.ml import crowns, trees
from tabflow.ml.bagged_tree import TreeGrower
from tabflow.ml.stage import load_stage, save_snapshot
from tabflow.ml.training import fit_model, prepare_training_data
from tabflow.ml.trees import RandomForest
from tests.ml.conftest import LABELS, RINGS_TASK
from tests.support import assert_probabilities


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(trees, "SPARK_ML_ROWS", 0)


@pytest.fixture(scope="module")
def examples(rings):
    return prepare_training_data(rings, RINGS_TASK).examples


def collect_predictions(predictor, examples):
    scored_df = predictor.transform(examples.rows).select("key", "output")
    return np.array([row.output for row in sorted(scored_df.collect())])


@pytest.mark.parametrize("classes", [0, 3])
def test_splits_minimize_impurity_on_bootstrap_sample(classes):
    rng = np.random.default_rng(16)
    bins = rng.integers(8, size=(600, 3), dtype=np.uint8)
    keys = rng.integers(1 << 63, size=600)
    labels = (bins[:, 0] // 3 + bins[:, 1] // 5 + rng.integers(2, size=600)) % 3
    targets = np.eye(3)[labels] if classes else labels[:, None]
    grower = TreeGrower(
        0x9E3779B97F4A7C15,
        np.full(3, 8),
        classes,
        max_features=3,
        max_depth=3,
        min_leaf_rows=1,
    )

    def compute_impurity(*sides):
        return sum(
            len(side) * targets[side].var(axis=0).sum() for side in sides if len(side)
        )

    nodes = grower.root()
    while len(leaves := np.flatnonzero(nodes["open"])):
        sample = grower.draw(nodes, bins, labels, keys)
        nodes = grower.split(nodes, leaves, grower.histograms(nodes, leaves, [sample]))
        for leaf in leaves:
            rows, node = (
                np.repeat(sample.rows, sample.times * (sample.node == leaf)),
                nodes[leaf],
            )
            splits = {
                (f, b): (rows[bins[rows, f] <= b], rows[bins[rows, f] > b])
                for f in range(3)
                for b in range(8)
            }
            chosen_split = splits[node["feature"], node["highest"]]
            assert compute_impurity(*chosen_split) == pytest.approx(
                min(compute_impurity(*sides) for sides in splits.values())
            )
            for child, side in enumerate(chosen_split, node["left"]):
                np.testing.assert_allclose(
                    nodes["value"][child], targets[side].mean(axis=0), atol=1e-6
                )
    assert (
        len(nodes) > 7
        and 0.55 < len(sample.rows) / 600 < 0.7
        and 0.85 < sample.times.sum() / 600 < 1.15
    )


@pytest.mark.parametrize("max_depth", [7, None])
def test_forest_learns_synthetic_signal_and_round_trips_through_snapshot(
    rings, workspace, max_depth
):
    model = fit_model(
        rings.filter("id < 700"),
        RINGS_TASK,
        RandomForest(trees=20, max_depth=max_depth, max_features=3),
    )
    holdout_df = rings.filter("id >= 700")
    scored = model.transform(holdout_df).orderBy("id").collect()
    assert_probabilities(scored, LABELS)
    assert (
        len(scored) == 200
        and np.mean([row.prediction == row.label for row in scored]) > 0.85
    )
    assert (
        load_stage(save_snapshot(model, workspace.root / "forest"))
        .transform(holdout_df)
        .orderBy("id")
        .collect()
        == scored
    )
