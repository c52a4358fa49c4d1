"""Leaf histograms for multiple trees trained on the same rows.

Accumulating rows into histogram cells dominates the cost of a boosting pass. To reduce it, trees share one scan of the
rows by aggregating over each combination of their leaves, and several statistics are packed into one number so they
share an addition. All statistics are integer-valued, so the sums remain exact under both optimisations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tabflow.ml.binning import BinnedRows

# Trees share a scan as long as their joint histogram averages at least this many entries per cell.
ENTRIES_PER_CELL = 3

# A double represents every integer below this value exactly.
_MAX_EXACT_INTEGER = 2.0**53


class LayeredRows(NamedTuple):
    """Binned rows in jagged diagonal layout. `bins` has one row per feature.

    Layer n holds the n-th histogram slot of every row that has one. `order` sorts the rows by descending length, so
    each layer aligns with a prefix of the sorted rows.
    """

    bins: np.ndarray
    order: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def of(cls, rows: BinnedRows) -> LayeredRows:
        order = np.argsort(-rows.lengths, kind="stable")
        offsets = (rows.lengths.cumsum() - rows.lengths)[order]
        lengths = rows.lengths[order]
        layers = [
            rows.slots[offsets[lengths > layer] + layer]
            for layer in range(lengths.max(initial=0))
        ]
        return cls(rows.bins, order.astype(np.min_scalar_type(len(order))), layers)


def leaf_histograms(
    rows: LayeredRows,
    num_slots: int,
    leaf_ids: np.ndarray,
    leaf_mask: np.ndarray,
    count_mask: np.ndarray,
    stats: np.ndarray,
) -> np.ndarray:
    """Sum `count_mask` (0 or 1 per row), followed by each row of `stats`, by selected leaf and slot.

    For each tree, `leaf_ids` gives every row's leaf, and `leaf_mask` selects the leaves that get a histogram with
    `num_slots` slots.
    """
    # Pack the count into the high bits of the first statistic if both fit in one double.
    count_scale = 2.0 ** (int(np.abs(stats[:1]).sum()).bit_length() + 1)
    if not len(stats) or count_scale * (len(count_mask) + 1) > _MAX_EXACT_INTEGER:
        return _sum_by_leaf(rows, num_slots, leaf_ids, leaf_mask, [count_mask, *stats])
    sums = _sum_by_leaf(
        rows,
        num_slots,
        leaf_ids,
        leaf_mask,
        [stats[0] + count_scale * count_mask, *stats[1:]],
    )
    counts = np.rint(sums[:1] * (1 / count_scale))
    sums[:1] -= count_scale * counts
    return np.concatenate([counts, sums])


def _sum_by_leaf(
    rows: LayeredRows,
    num_slots: int,
    leaf_ids: np.ndarray,
    leaf_mask: np.ndarray,
    stats: Sequence[np.ndarray],
) -> np.ndarray:
    """Sum `stats` by leaf and slot, two at a time, packed as the real and imaginary parts of a complex number."""
    parts = np.zeros((math.ceil(len(stats) / 2), leaf_ids.shape[1], 2))
    for index, stat in enumerate(stats):
        parts[index // 2, :, index % 2] = stat
    order = rows.order.astype(np.intp)
    pairs = parts.view(complex)[..., 0].take(order, axis=1)

    # Any rows in a tree's unselected leaves go to one extra histogram, which is discarded.
    leaf_counts = leaf_mask.sum(axis=1)
    leaf_to_hist = np.where(
        leaf_mask, leaf_mask.cumsum(axis=1) - 1, leaf_counts[:, None]
    )
    hist_ids = {
        tree: leaf_to_hist[tree].take(leaf_ids[tree])
        for tree in np.flatnonzero(leaf_counts).tolist()
    }
    widths = {
        tree: max(int(leaf_counts[tree]), int(ids.max(initial=0)) + 1)
        for tree, ids in hist_ids.items()
    }

    sums = np.empty((len(pairs), leaf_counts.sum(), num_slots), complex)
    offsets = leaf_counts.cumsum() - leaf_counts
    for trees in _group_trees_by_width(
        widths, sum(map(len, rows.layers)) / num_slots / ENTRIES_PER_CELL
    ):
        joint_ids = hist_ids[trees[0]]
        for tree in trees[1:]:
            joint_ids = joint_ids * widths[tree] + hist_ids[tree]
        starts = (joint_ids * num_slots).take(order)
        for pair_sums, pair in zip(sums, pairs):
            joint_hist = np.zeros(
                math.prod(map(widths.get, trees)) * num_slots, complex
            )
            for slots in rows.layers:
                np.add.at(joint_hist, starts[: len(slots)] + slots, pair[: len(slots)])
            for tree in trees:
                joint_hist = joint_hist.reshape(widths[tree], -1, num_slots)
                pair_sums[offsets[tree] : offsets[tree] + leaf_counts[tree]] = (
                    joint_hist[: leaf_counts[tree]].sum(axis=1)
                )
                joint_hist = joint_hist.sum(axis=0)
    return np.array(
        [part for pair_sums in sums for part in (pair_sums.real, pair_sums.imag)][
            : len(stats)
        ]
    )


def _group_trees_by_width(widths: dict[int, int], max_width: float) -> list[list[int]]:
    """Group trees so that each group's widths multiply to at most `max_width`. A wider tree gets its own group."""
    groups: list[list[int]] = []
    for tree in sorted(widths, key=widths.get, reverse=True):
        for group in groups:
            if widths[tree] * math.prod(map(widths.get, group)) <= max_width:
                group.append(tree)
                break
        else:
            groups.append([tree])
    return groups
