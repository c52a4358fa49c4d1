"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Sets are bucketed by size into bands so that similar sets fall in the same or adjacent bands, and each set gets
signatures for its own band and the next. Within a band, similar sets differ in at most k features. The feature domain
is partitioned into groups of `parts` parts each, with enough groups that at least one contains at most `omitted` of
the differences. A signature is the set's projection onto a group with `omitted` of its parts left out, and one is
generated for every such combination. Two similar sets therefore always share a signature.

Adding a few spare groups guarantees that similar sets share several signatures. If they share at least n, each set can
prune n - 1. It prunes those covering the fewest features, which are the most likely to collide with unrelated sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np

from tabflow.llm.arrays import sizes_to_offsets, splitmix64, segment_ids, concat_ranges

MAX_SET_SIZE = 1 << 31

# Each set gets one spare group, plus another for every this many required groups.
GROUPS_PER_SPARE = 24

# Signatures covering at least this many features are treated as equally selective.
MIN_SELECTIVE_WEIGHT = 15


@dataclass(frozen=True)
class PartEnum:
    threshold: Fraction
    parts: int = 3
    omitted: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.omitted < self.parts):
            raise ValueError(
                "The threshold must lie in (0, 1], and a signature must keep at least one part"
            )

    @cached_property
    def band_tops(self) -> np.ndarray:
        """Inclusive upper bound of each size band, covering every size that can be similar to the band's smallest."""
        upper_bounds = [0]
        while len(upper_bounds) < 2 or upper_bounds[-2] < MAX_SET_SIZE:
            upper_bounds.append(
                max(
                    math.floor((upper_bounds[-1] + 1) / self.threshold),
                    upper_bounds[-1] + upper_bounds[-1] // 64,
                )
            )
        return np.array(upper_bounds)

    def sign(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of concatenated sets of sorted 64-bit hashes, and the set index of each signature."""
        bands = np.searchsorted(self.band_tops, sizes)
        signatures, set_ids = zip(
            *(self._sign_for(band, features, sizes) for band in (bands, bands + 1))
        )
        return np.concatenate(signatures).view(np.int64), np.concatenate(set_ids)

    def _sign_for(
        self, bands: np.ndarray, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        upper_bounds = self.band_tops[bands]
        min_groups = (
            self._most_differences(upper_bounds + upper_bounds) // (self.omitted + 1)
            + 1
        )
        n_groups = np.where(
            sizes > 0, min_groups + min_groups // GROUPS_PER_SPARE + 1, 0
        )
        n_parts = n_groups * self.parts

        # Each part is a hash range, so its features are contiguous and their sum is a difference of prefix sums.
        part_ids = (features >> 33).view(np.int64) * np.repeat(n_parts, sizes) >> 31
        weights = np.bincount(
            part_ids + np.repeat(sizes_to_offsets(n_parts)[:-1], sizes),
            minlength=n_parts.sum(),
        )
        sums = np.diff(
            np.append(np.uint64(0), np.cumsum(features))[sizes_to_offsets(weights)]
        )
        weights = weights.reshape(-1, self.parts).T
        sums = sums.reshape(-1, self.parts).T

        part_subsets = np.array(
            list(combinations(range(self.parts), self.parts - self.omitted))
        )
        set_ids = segment_ids(n_groups)
        projection_ids = (
            (bands[set_ids] << 40)
            + concat_ranges(0, n_groups) * len(part_subsets)
            + np.arange(len(part_subsets))[:, None]
        )
        signatures = splitmix64(
            sums[part_subsets].sum(axis=1) + splitmix64(projection_ids)
        )

        max_match_sizes = np.minimum(
            upper_bounds, sizes * self.threshold.denominator // self.threshold.numerator
        )
        min_shared = self._least_shared(
            self._most_differences(sizes + max_match_sizes), np.maximum(n_groups, 1)
        )
        bin_ids = set_ids * (MIN_SELECTIVE_WEIGHT + 1) + np.minimum(
            weights[part_subsets].sum(axis=1), MIN_SELECTIVE_WEIGHT
        )
        weight_histogram = np.bincount(
            bin_ids.ravel(), minlength=len(sizes) * (MIN_SELECTIVE_WEIGHT + 1)
        )
        # Pruning is safe: in both of two similar sets, at least `min_shared` signatures weigh no more than their top shared one.
        keep_mask = (
            weight_histogram.reshape(-1, MIN_SELECTIVE_WEIGHT + 1).cumsum(axis=1)
            >= min_shared[:, None]
        ).take(bin_ids)
        return (
            signatures[keep_mask],
            np.broadcast_to(set_ids, keep_mask.shape)[keep_mask],
        )

    def _most_differences(self, combined_sizes: np.ndarray) -> np.ndarray:
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)
        return combined_sizes * max_diff_ratio.numerator // max_diff_ratio.denominator

    def _least_shared(self, n_diffs: np.ndarray, n_groups: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared signatures. The worst case spreads differences evenly across groups."""
        shared_by_diffs = [
            math.comb(self.parts - changed_parts, self.omitted - changed_parts)
            for changed_parts in range(self.omitted + 1)
        ]
        shared_by_diffs, (per_group, remainder) = np.array(
            [*shared_by_diffs, 0]
        ), np.divmod(n_diffs, n_groups)
        return (n_groups - remainder) * shared_by_diffs[
            per_group
        ] + remainder * shared_by_diffs[per_group + 1]
