import numpy as np
import pytest

from tabflow.ml import histograms
from tabflow.ml.binning import BinLayout


@pytest.mark.parametrize(
    "largest", [1 << 20, 1 << 40], ids=["with the count", "too large to hold the count"]
)
@pytest.mark.parametrize("kinds", [0, 1, 2, 6])
def test_shared_passes_compute_exact_leaf_histograms(kinds, largest):
    rng = np.random.default_rng(21)
    bins = BinLayout(
        np.tile([-0.5, 0.5, np.inf], 3), np.array([0, 3, 6]), np.array([1, 4, 7])
    )
    rows = bins.encode(rng.normal(size=(2000, 3)))
    leaf_ids = np.array(
        [rng.integers(num_leaves, size=2000) for num_leaves in (4, 4, 3, 2, 1)],
        np.uint8,
    )
    leaf_mask = np.array(
        [[0, 0, 0, 0], [0, 1, 0, 1], [1, 1, 1, 1], [1, 1, 0, 0], [1, 0, 0, 0]], bool
    )
    counts = rng.integers(2, size=2000).astype(float)
    stats = rng.integers(-largest, largest, size=(kinds, 2000)).astype(float)

    def compute_expected_histograms(weights):
        row_masks = (leaf_ids[tree] == leaf for tree, leaf in np.argwhere(leaf_mask))
        return [
            np.bincount(rows.slots, np.repeat(weights * mask, rows.lengths), bins.size)
            for mask in row_masks
        ]

    actual = histograms.leaf_histograms(
        histograms.LayeredRows.of(rows), bins.size, leaf_ids, leaf_mask, counts, stats
    )
    np.testing.assert_array_equal(
        actual, list(map(compute_expected_histograms, [counts, *stats]))
    )


def test_trees_at_five_depths_are_grouped_into_two_passes():
    assert histograms._group_trees_by_width(dict(enumerate([16, 8, 4, 2, 1])), 32) == [
        [0, 3, 4],
        [1, 2],
    ]
