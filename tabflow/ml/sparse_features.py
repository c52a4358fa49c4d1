"""Class histograms that skip each sparse feature's default (most frequent) bin, such as the zero of an indicator.

The default bin's counts are the leaf total minus the other bins. Counts are integers, so the subtraction is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tabflow.ml.bagged_tree import BootstrapSample, TreeGrower

# A feature is sparse if at least this fraction of the first SPARSITY_SAMPLE_ROWS rows falls in one bin.
# These values affect performance only, not results.
MIN_DEFAULT_BIN_SHARE = 0.75
SPARSITY_SAMPLE_ROWS = 1 << 12

# Number of sparse features per word of a row's bitmask, at one bit per feature.
MASK_BITS = 64

# Skipping default bins is only faster if a leaf averages at least this many sparse candidate features.
MIN_SKIPPED_FEATURES = 2.5


class SparseFeatures(NamedTuple):
    """Sparse feature indices (`features`), their default bins (`usual`) and per-row bitmasks (`marks`).

    Bit n of a row's bitmask is set if the row is outside the default bin of the n-th sparse feature.
    """

    features: np.ndarray
    usual: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, binned_columns: np.ndarray) -> SparseFeatures:
        """Detect the sparse features in `binned_columns`, an array of bin indices with shape (features, rows)."""
        counts = np.array(
            [
                np.bincount(bins[:SPARSITY_SAMPLE_ROWS], minlength=256)
                for bins in binned_columns
            ]
        )
        features = np.flatnonzero(
            counts.max(axis=1) >= MIN_DEFAULT_BIN_SHARE * counts.sum(axis=1)
        )
        default_bins = counts.argmax(axis=1)[features]
        mask_bytes = np.zeros(
            (-(-len(features) // MASK_BITS), 8, binned_columns.shape[1]), np.uint8
        )
        for bit, (feature, default_bin) in enumerate(
            zip(features.tolist(), default_bins.tolist())
        ):
            mask_bytes[divmod(bit // 8, 8)] |= (
                binned_columns[feature] != default_bin
            ).view(np.uint8) * (1 << bit % 8)
        return cls(features, default_bins, mask_bytes.mT.copy().view("<u8")[..., 0])

    def suits(self, grower: TreeGrower) -> bool:
        feature_fraction = min(grower.max_features / len(grower.bin_counts), 1)
        return (
            bool(grower.classes)
            and feature_fraction * len(self.features) >= MIN_SKIPPED_FEATURES
        )

    def histograms(
        self,
        grower: TreeGrower,
        nodes: np.ndarray,
        leaves: np.ndarray,
        samples: Iterable[BootstrapSample],
    ) -> np.ndarray:
        """Compute the same result as `TreeGrower.histograms`. `samples` must be drawn from the rows in `marks`."""
        features, sizes, starts = grower.offer(nodes["path"][leaves])
        bit_by_feature = np.full(len(grower.bin_counts), -1)
        bit_by_feature[self.features] = np.arange(len(self.features))
        leaf, candidate = np.nonzero(is_sparse := bit_by_feature[features] >= 0)
        bit = bit_by_feature[features[leaf, candidate]]
        candidate_masks = np.zeros((len(self.marks), len(leaves)), np.uint64)
        np.add.at(
            candidate_masks,
            (bit // MASK_BITS, leaf),
            1 << bit.astype(np.uint64) % MASK_BITS,
        )
        sparse_starts = np.zeros((len(leaves), len(self.features)), np.intp)
        sparse_starts[leaf, bit] = starts[leaf, candidate]
        dense_first = np.argsort(is_sparse, axis=1, kind="stable")
        dense = list(
            zip(
                *(
                    np.take_along_axis(values, dense_first, 1).T.copy()
                    for values in (features, starts)
                )
            )
        )

        # Sort rows by their leaf's number of sparse candidates, so each dense candidate applies to a prefix of them.
        # Rows in other leaves sort last and are dropped.
        skip_limits = np.arange(len(dense), -1, -1).astype(
            np.min_scalar_type(len(dense) + 1)
        )
        leaf_idx_by_node = np.zeros(len(nodes), np.intp)
        skips_by_node = np.full(len(nodes), len(dense) + 1, skip_limits.dtype)
        leaf_idx_by_node[leaves], skips_by_node[leaves] = np.arange(
            len(leaves)
        ), is_sparse.sum(axis=1)
        counts = np.zeros((grower.classes, len(leaves) + sizes.sum()), np.int32)
        flat_hist = counts.ravel()[len(leaves) :]
        for sample in samples:
            order = np.argsort(
                row_skips := skips_by_node.take(sample.node), kind="stable"
            )
            num_active, *ends = np.searchsorted(
                row_skips, skip_limits, "right", order
            ).tolist()
            rows, labels, weights, node = (
                values.take(order[:num_active]) for values in sample[1:]
            )
            leaf_idx = leaf_idx_by_node.take(node)
            row_offsets = rows * sample.bins.shape[1]
            weights = weights.astype(counts.dtype)
            label_offsets = labels * np.intp(counts.shape[1])
            np.add.at(counts.ravel(), leaf_idx + label_offsets, weights)
            for (feature, start), end in zip(dense, filter(None, ends)):
                hist_idx = start.take(leaf_idx[:end]) + sample.bins.take(
                    row_offsets[:end] + feature.take(leaf_idx[:end])
                )
                np.add.at(flat_hist, hist_idx + label_offsets[:end], weights[:end])
            for row_idx, bit_idx in _iter_set_bits(
                self.marks.take(rows, axis=1) & candidate_masks.take(leaf_idx, axis=1)
            ):
                hist_idx = sparse_starts.take(
                    len(self.features) * leaf_idx.take(row_idx) + bit_idx
                ) + label_offsets.take(row_idx)
                np.add.at(
                    flat_hist,
                    hist_idx
                    + sample.bins.take(
                        row_offsets.take(row_idx) + self.features.take(bit_idx)
                    ),
                    weights.take(row_idx),
                )

        leaf_totals, hist = np.split(counts, [len(leaves)], axis=1)
        non_default_counts = np.add.reduceat(hist, starts.ravel(), axis=1).reshape(
            -1, *starts.shape
        )
        hist[:, starts[leaf, candidate] + self.usual[bit]] = (
            leaf_totals[:, leaf] - non_default_counts[:, leaf, candidate]
        )
        return hist


def _iter_set_bits(bitmasks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, bit positions) for all set bits in `bitmasks`, with at most one bit per row each time."""
    for word_idx, words in enumerate(bitmasks):
        row_idx = np.arange(len(words))
        while len(remaining := np.flatnonzero(words != 0)):
            row_idx = row_idx.take(remaining)
            words = words.take(remaining)
            yield row_idx, np.bitwise_count(~words & words - 1) + np.intp(
                word_idx * MASK_BITS
            )
            words &= words - 1
