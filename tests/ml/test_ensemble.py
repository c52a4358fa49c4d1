import numpy as np
import pytest

from tabflow.ml import ensemble
from tabflow.ml.ensemble import TreeEnsemble


def generate_random_tree(rng, num_splits):
    num_nodes, leaves = 2 * num_splits + 1, [0]
    children = np.repeat(np.arange(num_nodes)[:, None], 2, axis=1)
    for left_child in range(1, num_nodes, 2):
        children[leaves.pop(rng.integers(len(leaves)))] = left_child, left_child + 1
        leaves += [left_child, left_child + 1]
    split_conditions = rng.integers(12, size=num_nodes), rng.integers(
        4, size=num_nodes
    ).astype(float)
    return *split_conditions, children, rng.random((num_nodes, 3), np.float32)


@pytest.mark.parametrize("sizes", [[], [0], [1, 0, 30, 255, 256, 700]])
def test_large_batch_skips_tree_traversal_and_matches_small_batches(monkeypatch, sizes):
    rng = np.random.default_rng(22)
    model = TreeEnsemble.of(
        [generate_random_tree(rng, num_splits) for num_splits in sizes], np.arange(3.0)
    )
    features = rng.choice(
        [-np.inf, 0, 1, 2, 3, 4, np.inf, np.nan],
        size=(ensemble.LARGE_BATCH_ROWS + 13, 12),
    )
    expected = np.concatenate(
        [model.sums(batch) for batch in np.array_split(features, 3)]
    )
    monkeypatch.delattr(TreeEnsemble, "_walk")
    np.testing.assert_array_equal(model.sums(features), expected)
