"""A single random forest tree, stored as an array of nodes and grown level by level from histograms of its rows.

Sampling is hash-based: the bootstrap hashes each row's key, and feature subsampling hashes each node's path. The tree
is therefore the same wherever its parts are grown, and a shallower tree is a truncation of a deeper one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Maps the leading 16 bits of a row's hash to its bootstrap count, which is Poisson distributed with mean 1.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
_BOOTSTRAP_COUNT_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)

# No bin exceeds this threshold, so rows that reach a leaf stay there.
_ALL_LEFT_THRESHOLD = 255


def node_dtype(num_classes: int) -> np.dtype:
    """Return the structured dtype of a tree node.

    A row goes to node `left` if its bin for `feature` is at most `highest`, and to `left + 1` otherwise. A leaf's
    `left` points to itself, and the leaf is `open` while it can still be split. The root has `path` 1, and the
    children of path p have 2p and 2p + 1. `value` holds the class proportions, or the mean label, of the node's `rows`.
    """
    link_fields = [
        ("feature", "<i4"),
        ("highest", "u1"),
        ("left", "<i4"),
        ("path", "<u4"),
        ("open", "?"),
    ]
    return np.dtype(
        [
            *link_fields,
            ("rows", "<f4"),
            ("value", "<f4" if num_classes else "<f8", (num_classes or 1,)),
        ]
    )


class BootstrapSample(NamedTuple):
    """Sampled `rows` of the `bins` matrix, each with its label, bootstrap count (`times`) and current `node`."""

    bins: np.ndarray
    rows: np.ndarray
    labels: np.ndarray
    times: np.ndarray
    node: np.ndarray

    def only(self, indices: np.ndarray) -> BootstrapSample:
        return (
            self
            if len(indices) == len(self.rows)
            else BootstrapSample(
                self.bins, *(values.take(indices) for values in self[1:])
            )
        )


def traverse_tree(
    nodes: np.ndarray,
    bins: np.ndarray,
    row_indices: np.ndarray,
    node_ids: np.ndarray,
    num_steps: int,
) -> np.ndarray:
    """Return the node that each selected row of `bins` reaches after descending `num_steps` levels from `node_ids`."""
    feature = nodes["feature"].astype(np.intp)
    left = nodes["left"].astype(np.intp)
    threshold = nodes["highest"].copy()
    offsets = row_indices * bins.shape[1]
    for _ in range(num_steps):
        node_ids = left.take(node_ids) + (
            bins.take(offsets + feature.take(node_ids)) > threshold.take(node_ids)
        )
    return node_ids


def find_leaves(
    nodes: np.ndarray, bins: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    height = int(nodes["path"][-1]).bit_length() - int(nodes["path"][0]).bit_length()
    return traverse_tree(
        nodes, bins, row_indices, np.zeros(len(row_indices), np.intp), height
    )


def truncate_tree(nodes: np.ndarray, max_depth: int) -> np.ndarray:
    """Return the nodes that the tree would have if it had been limited to `max_depth`."""
    nodes = nodes[nodes["path"] < 2 << max_depth]
    last_level = np.flatnonzero(nodes["path"] >= 1 << max_depth)
    (
        nodes["left"][last_level],
        nodes["highest"][last_level],
        nodes["open"][last_level],
    ) = (last_level, _ALL_LEFT_THRESHOLD, False)
    return nodes


def relink_nodes(nodes: np.ndarray) -> np.ndarray:
    """Merge separately grown nodes into one tree by rebuilding the child links from their paths."""
    nodes = nodes[np.argsort(nodes["path"])]
    left_paths = 2 * nodes["path"]
    is_internal = np.isin(left_paths, nodes["path"])
    nodes["left"] = np.where(
        is_internal, np.searchsorted(nodes["path"], left_paths), np.arange(len(nodes))
    )
    return nodes


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class TreeGrower(NamedTuple):
    """Sampling and split logic for one tree. `salt` is a random odd 64-bit integer; `bin_counts` is per feature."""

    salt: int
    bin_counts: np.ndarray
    classes: int
    max_features: int
    max_depth: int
    min_leaf_rows: int

    def root(self) -> np.ndarray:
        return np.array(
            [(0, _ALL_LEFT_THRESHOLD, 0, 1, True, np.inf, 0)], node_dtype(self.classes)
        )

    def draw(
        self, nodes: np.ndarray, bins: np.ndarray, labels: np.ndarray, keys: np.ndarray
    ) -> BootstrapSample:
        """Draw this tree's bootstrap sample from the given rows and assign each sampled row to its leaf."""
        counts = _BOOTSTRAP_COUNT_TABLE.take(
            (keys.view(np.uint64) * np.uint64(self.salt) >> 48).view(np.int64)
        )
        row_indices = np.flatnonzero(counts > 0)
        return BootstrapSample(
            bins,
            row_indices,
            labels.take(row_indices),
            counts.take(row_indices),
            find_leaves(nodes, bins, row_indices),
        )

    def offer(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's candidate split features, with their bin counts and first histogram slots."""
        seeds = _splitmix64(paths ^ np.uint64(self.salt))
        feature_hashes = _splitmix64(
            seeds[:, None] + np.arange(len(self.bin_counts), dtype=np.uint64)
        )
        features = np.argsort(feature_hashes, axis=1)[:, : self.max_features]
        sizes = self.bin_counts[features]
        return features, sizes, sizes.cumsum().reshape(sizes.shape) - sizes

    def histograms(
        self, nodes: np.ndarray, leaves: np.ndarray, samples: Iterable[BootstrapSample]
    ) -> np.ndarray:
        """Compute the class counts, or the row count and label sum, for every candidate bin of `leaves`."""
        features, sizes, starts = self.offer(nodes["path"][leaves])
        candidates = list(zip(features.T.copy(), starts.T.copy()))
        sums = np.zeros(
            (self.classes or 2, sizes.sum()), np.int32 if self.classes else float
        )
        node_to_position = np.full(len(nodes), -1)
        node_to_position[leaves] = np.arange(len(leaves))
        for sample in samples:
            active = sample.only(
                np.flatnonzero(node_to_position.take(sample.node) >= 0)
            )
            positions = node_to_position.take(active.node)
            offsets = active.rows * active.bins.shape[1]
            weights = active.times.astype(sums.dtype)
            label_terms = active.labels * (
                np.intp(sums.shape[1]) if self.classes else weights
            )
            for feature, start in candidates:
                slots = start.take(positions) + active.bins.take(
                    offsets + feature.take(positions)
                )
                if self.classes:
                    np.add.at(sums.ravel(), slots + label_terms, weights)
                else:
                    np.add.at(sums[0], slots, weights)
                    np.add.at(sums[1], slots, label_terms)
        return sums

    def split(
        self, nodes: np.ndarray, leaves: np.ndarray, histograms: np.ndarray
    ) -> np.ndarray:
        """Apply the split that most reduces each leaf's Gini impurity or variance; close the leaf if none does."""
        features, sizes, starts = self.offer(nodes["path"][leaves])
        leaf_starts = starts[:, 0]
        leaf_widths = sizes.sum(axis=1)
        sizes = sizes.ravel()
        starts = starts.ravel()
        sums = (
            np.vstack([histograms.sum(axis=0), histograms], dtype=float)
            if self.classes
            else histograms.copy()
        )
        totals = np.add.reduceat(sums, starts, axis=1)
        sums[:, starts[1:]] -= totals[:, :-1]
        left = sums.cumsum(axis=1)
        total = np.repeat(totals, sizes, axis=1)
        expected = left[0] * (total[1:] / total[0])
        right_count = total[0] - left[0]
        squared_deviation = ((left[1:] - expected) ** 2).sum(axis=0)
        # Reject splits whose apparent gain is only floating-point rounding error.
        is_valid = squared_deviation > 1e-24 * (expected**2).sum(axis=0)
        is_valid &= np.minimum(left[0], right_count) >= self.min_leaf_rows
        gains = (
            squared_deviation
            * is_valid
            * total[0]
            / np.maximum(left[0] * right_count, 1)
        )
        best_gains = np.maximum.reduceat(gains, leaf_starts)
        best_slots = np.flatnonzero(gains == np.repeat(best_gains, leaf_widths))
        parents = leaves[best_gains > 0]
        split_slots = best_slots[
            np.searchsorted(best_slots, leaf_starts[best_gains > 0])
        ]

        child_sums = np.stack(
            [left[:, split_slots], total[:, split_slots] - left[:, split_slots]], axis=2
        ).reshape(len(left), 2 * len(split_slots))
        children = np.zeros(2 * len(split_slots), nodes.dtype)
        children["highest"], children["left"] = _ALL_LEFT_THRESHOLD, len(
            nodes
        ) + np.arange(len(children))
        children["path"] = (2 * nodes["path"][parents, None] + np.arange(2)).ravel()
        children["rows"], children["value"] = (
            child_sums[0],
            (child_sums[1:] / child_sums[0]).T,
        )
        is_impure = child_sums[1:].max(axis=0) < child_sums[0] if self.classes else True
        children["open"] = (
            is_impure
            & (child_sums[0] >= 2 * self.min_leaf_rows)
            & (children["path"] < 1 << self.max_depth)
        )

        updated = np.concatenate([nodes, children])
        candidate_ids = np.searchsorted(starts, split_slots, "right") - 1
        updated["open"][leaves], updated["left"][parents] = False, children["left"][::2]
        updated["feature"][parents], updated["highest"][parents] = (
            features.ravel()[candidate_ids],
            split_slots - starts[candidate_ids],
        )
        return updated
