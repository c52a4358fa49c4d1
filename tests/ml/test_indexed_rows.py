import numpy as np
import pytest

from tabflow.ml import indexed_rows
from tabflow.ml.bagged_tree import TreeGrower
from tabflow.ml.indexed_rows import IndexedRows


@pytest.mark.parametrize("classes", [0, 3])
def test_indexed_histograms_match_tree_traversal(monkeypatch, classes):
    monkeypatch.setattr(indexed_rows, "SLICE_ROWS", 400)
    rng = np.random.default_rng(24)
    bins = rng.integers(8, size=(1001, 4), dtype=np.uint8)
    arrays = bins, rng.integers(3, size=1001), rng.integers(1 << 63, size=1001)
    grower = TreeGrower(
        0x9E3779B97F4A7C15,
        np.full(4, 8),
        classes,
        max_features=2,
        max_depth=10,
        min_leaf_rows=1,
    )
    rows, nodes = IndexedRows(*arrays), grower.root()
    while len(leaves := np.flatnonzero(nodes["open"])):
        expected = grower.histograms(nodes, leaves, [grower.draw(nodes, *arrays)])
        np.testing.assert_array_equal(rows.histograms(grower, nodes, leaves), expected)
        nodes = grower.split(nodes, leaves, expected)
    assert nodes["path"][-1] >= 1 << 10 and rows.above.cache_info().misses <= 4 * 7
