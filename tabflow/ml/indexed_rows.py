"""A chunk of binned rows, with indexes and caches shared by all trees trained on it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np

from tabflow.ml.bagged_tree import BootstrapSample, TreeGrower, traverse_tree
from tabflow.ml.row_sets import ALL_ROWS_MASK, to_bitsets, get_row_set_indices
from tabflow.ml.sparse_features import SparseFeatures

# Trees process rows in slices small enough to fit in the CPU cache.
SLICE_ROWS = 1 << 14

# Number of tree levels traversed with bitsets. Deeper levels have so many nodes that per-row traversal is faster.
MAX_BITSET_LEVELS = 7

# Maximum number of split results to cache, each taking one bit per row.
MAX_CACHED_TESTS = 1 << 10


class IndexedRows:
    """Binned rows aligned with `labels` and `keys`. Split results are cached and reused across nodes."""

    def __init__(self, bins: np.ndarray, labels: np.ndarray, keys: np.ndarray):
        self.bins = bins
        self.labels = labels
        self.keys = keys
        self.columns = columns = np.empty(bins.shape[::-1], np.uint8)
        for start in range(0, len(bins), SLICE_ROWS // 8):
            columns[:, start : start + SLICE_ROWS // 8] = bins[
                start : start + SLICE_ROWS // 8
            ].T
        self.above = lru_cache(MAX_CACHED_TESTS)(
            lambda feature, threshold: to_bitsets(columns[feature] > threshold)
        )

    @cached_property
    def sparse(self) -> SparseFeatures:
        return SparseFeatures.of(self.columns)

    def histograms(
        self, grower: TreeGrower, nodes: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Compute `TreeGrower.histograms` over the tree's bootstrap sample of all rows."""
        if self.sparse.suits(grower):
            return self.sparse.histograms(
                grower, nodes, leaves, self.bags(grower, nodes)
            )
        return grower.histograms(nodes, leaves, self.bags(grower, nodes))

    def bags(self, grower: TreeGrower, nodes: np.ndarray) -> Iterator[BootstrapSample]:
        """Yield the bootstrap sample that `TreeGrower.draw` would return for all rows, one slice at a time."""
        frontier, frontier_indices = self._divide(nodes)
        remaining_depth = int(nodes["path"][-1]).bit_length() - 1 - MAX_BITSET_LEVELS
        for start in range(0, len(self.bins), SLICE_ROWS):
            row_slice = slice(start, start + SLICE_ROWS)
            sample = grower.draw(
                nodes[:1],
                self.bins[row_slice],
                self.labels[row_slice],
                self.keys[row_slice],
            )
            row_ids = sample.rows + start
            node_ids = traverse_tree(
                nodes,
                self.bins,
                row_ids,
                frontier.take(frontier_indices.take(row_ids)),
                remaining_depth,
            )
            yield BootstrapSample(
                self.bins, row_ids, sample.labels, sample.times, node_ids
            )

    def _divide(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the frontier nodes after `MAX_BITSET_LEVELS` levels and each row's index into that frontier."""
        node_masks = {0: np.full(-(-len(self.bins) // 64), ALL_ROWS_MASK)}
        internal = np.flatnonzero(
            (nodes["left"] != np.arange(len(nodes)))
            & (nodes["path"] < 1 << MAX_BITSET_LEVELS)
        )
        splits = nodes[["feature", "highest", "left"]][internal].tolist()
        for node, (feature, threshold, left) in zip(internal.tolist(), splits):
            node_masks[left + 1] = node_masks[node] & self.above(feature, threshold)
            node_masks[left] = node_masks.pop(node) ^ node_masks[left + 1]
        return np.array(list(node_masks)), get_row_set_indices(
            np.array(list(node_masks.values())), len(self.bins)
        )
