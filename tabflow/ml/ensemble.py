"""Boosted tree ensembles stored as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tabflow.functions.matrices import softmax
from tabflow.ml.learner import ArrayPredictor
from tabflow.ml.row_sets import ALL_ROWS_MASK, to_bitsets, get_row_set_indices

# Number of (tree, row) pairs to traverse per batch, chosen to keep the working set in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 1 << 15

# At or above this row count, partitioning rows across nodes with bitsets is faster than per-row traversal.
LARGE_BATCH_ROWS = 1 << 11


class _LevelOrderTree(NamedTuple):
    """A tree with its nodes in level order, where each level lists all left children before the right children.

    `steps` holds the positions and split indices of each level's internal nodes. `leaves` holds the leaf positions,
    and `values` the corresponding leaf values.
    """

    steps: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray
    values: np.ndarray


@dataclass(eq=False)
class TreeEnsemble(ArrayPredictor):
    """An additive ensemble of decision trees.

    Node n routes a row to `children[n, 0]` if its `feature` is at most `threshold`, and to `children[n, 1]` otherwise.
    A leaf points to itself. Each tree's nodes are stored contiguously, starting at its root. Leaf `values` are added
    to `base` and converted to probabilities with softmax.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    values: np.ndarray
    base: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[tuple], base: np.ndarray) -> TreeEnsemble:
        """Build an ensemble from (feature, threshold, children, values) tuples, each with zero-based node indices."""
        empty_tree = (
            np.zeros(0, int),
            np.zeros(0),
            np.zeros((0, 2), int),
            np.zeros((0, len(base))),
        )
        feature, threshold, children, values = map(
            np.concatenate, zip(empty_tree, *trees)
        )
        sizes = np.array([len(tree[0]) for tree in trees], int)
        roots = sizes.cumsum() - sizes
        children = (children + np.repeat(roots, sizes)[:, None]).astype(np.int32)
        return cls(roots, feature.astype(np.int32), threshold, children, values, base)

    def predict(self, features: np.ndarray) -> np.ndarray:
        return softmax(self.sums(features))

    def sums(self, features: np.ndarray) -> np.ndarray:
        """Return each row's raw scores: `base` plus the values of the leaves it reaches."""
        scores = np.tile(self.base.astype(float), (len(features), 1))
        for values in (
            self._divide(features)
            if len(features) >= LARGE_BATCH_ROWS
            else self._walk(features)
        ):
            scores += values
        return scores

    @cached_property
    def _by_level(self) -> tuple[list[tuple[int, float]], list[_LevelOrderTree]]:
        """The distinct (feature, threshold) splits and the trees in level order."""
        is_internal = self.children[:, 0] != np.arange(len(self.children))
        split_ids = np.zeros(len(is_internal), np.intp)
        trees = []
        cuts, cut_ids = np.unique(self.threshold[is_internal], return_inverse=True)
        splits, split_ids[is_internal] = np.unique(
            self.feature[is_internal] * np.int64(len(cuts)) + cut_ids,
            return_inverse=True,
        )
        for nodes in self.roots[:, None]:
            steps, level_start = [], 0
            while len(
                positions := level_start
                + np.flatnonzero(is_internal[nodes[level_start:]])
            ):
                steps.append((positions, split_ids[nodes[positions]]))
                level_start = len(nodes)
                nodes = np.concatenate([nodes, *self.children[nodes[positions]].T])
            leaves = np.flatnonzero(~is_internal[nodes])
            trees.append(
                _LevelOrderTree(steps, leaves, self.values[nodes[leaves]].astype(float))
            )
        return [
            (split // len(cuts), cuts[split % len(cuts)]) for split in splits.tolist()
        ], trees

    def _divide(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's leaf values for all rows using bitsets, evaluating each distinct split only once."""
        (splits, trees), columns = self._by_level, np.ascontiguousarray(features.T)
        split_masks = np.empty((len(splits), -(-len(features) // 64)), np.uint64)
        for mask, (feature, threshold) in zip(split_masks, splits):
            mask[:] = to_bitsets(columns[feature] > threshold)
        for steps, leaves, values in trees:
            node_masks = np.empty((leaves[-1] + 1, split_masks.shape[1]), np.uint64)
            end = 1
            node_masks[0] = ALL_ROWS_MASK
            for positions, split_ids in steps:
                parent_masks = node_masks.take(positions, axis=0)
                start = end
                end = end + 2 * len(positions)
                right_masks = np.bitwise_and(
                    parent_masks,
                    split_masks.take(split_ids, axis=0),
                    out=node_masks[end - len(positions) : end],
                )
                np.bitwise_xor(
                    parent_masks,
                    right_masks,
                    out=node_masks[start : start + len(positions)],
                )
            yield values.take(
                get_row_set_indices(node_masks.take(leaves, axis=0), len(features)),
                axis=0,
            )

    def _walk(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's leaf values for all rows using per-row traversal from root to leaf."""
        num_rows, num_features = features.shape
        flat_features = features.ravel()
        children = self.children.ravel()
        trees_per_batch = max(_TRAVERSAL_BATCH_SIZE // max(num_rows, 1), 1)
        for start in range(0, len(self.roots), trees_per_batch):
            roots = self.roots[start : start + trees_per_batch]
            leaves = np.repeat(roots, num_rows)
            active = np.arange(len(leaves))
            node = leaves.copy()
            offset = np.tile(np.arange(num_rows) * num_features, len(roots))
            while len(active):
                for _ in range(3):
                    node = children.take(
                        2 * node
                        + (
                            flat_features.take(offset + self.feature.take(node))
                            > self.threshold.take(node)
                        )
                    )
                leaves[active] = node
                internal = np.flatnonzero(children.take(2 * node) != node)
                active = active[internal]
                node = node[internal]
                offset = offset[internal]
            for leaf_ids in leaves.reshape(len(roots), num_rows):
                yield self.values.take(leaf_ids, axis=0)

    def first(self, num_trees: int) -> TreeEnsemble:
        """Return the ensemble truncated to its first `num_trees` trees."""
        if num_trees >= len(self.roots):
            return self
        end = self.roots[num_trees]
        node_arrays = (
            array[:end]
            for array in (self.feature, self.threshold, self.children, self.values)
        )
        return TreeEnsemble(self.roots[:num_trees], *node_arrays, self.base)
