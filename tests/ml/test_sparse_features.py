import numpy as np
import pytest

from tabflow.ml.bagged_tree import TreeGrower
from tabflow.ml.indexed_rows import IndexedRows


@pytest.mark.parametrize(
    "dense, sparse, offered",
    [(0, 5, 3), (3, 8, 20), (10, 64, 9), (4, 150, 13), (2, 300, 302)],
)
def test_sparse_histograms_match_dense_histograms(dense, sparse, offered):
    rng = np.random.default_rng(25)
    num_features = dense + sparse
    bins = rng.integers(4, size=(900, num_features), dtype=np.uint8)
    is_default_bin = rng.random(bins.shape) < 0.85 * (
        rng.permutation(num_features) >= dense
    )
    bins = np.where(
        is_default_bin, rng.integers(4, size=num_features, dtype=np.uint8), bins
    )
    arrays = (
        bins,
        rng.integers(3, size=900, dtype=np.uint8),
        rng.integers(1 << 63, size=900),
    )
    grower = TreeGrower(
        0x9E3779B97F4A7C15,
        np.full(num_features, 4),
        3,
        offered,
        max_depth=6,
        min_leaf_rows=1,
    )
    rows, nodes = IndexedRows(*arrays), grower.root()
    assert len(rows.sparse.features) == sparse and rows.sparse.suits(grower)
    while len(leaves := np.flatnonzero(nodes["open"] & (nodes["rows"] > 30))):
        expected = grower.histograms(nodes, leaves, [grower.draw(nodes, *arrays)])
        np.testing.assert_array_equal(rows.histograms(grower, nodes, leaves), expected)
        nodes = grower.split(nodes, leaves, expected)
    assert len(nodes) > 7
