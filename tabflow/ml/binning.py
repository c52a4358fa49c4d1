"""Feature binning, which lets a single pass aggregate statistics for every candidate split."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql.functions import array, col, explode, lit, pmod, xxhash64

from tabflow.functions.matrices import to_matrix
from tabflow.ml.examples import TrainingSet
from tabflow.ml.vocabulary import FOLD_COL
from tabflow.sources.shipping import ship_package

# A bin index is stored in one byte.
MAX_BINS = 255

# By default, bin thresholds are quantiles of a random sample of about this many feature values.
SAMPLE_CELLS = 2_000_000


class BinnedRows(NamedTuple):
    """Binned features. `bins` has a row per feature; `slots` lists each row's histogram slots and `lengths` their count."""

    bins: np.ndarray
    slots: np.ndarray
    lengths: np.ndarray


class BinLayout(NamedTuple):
    """A flat histogram layout with one slot per bin, ordered by feature; `starts` holds each feature's first slot.

    Bin b of a feature holds the values above threshold b - 1 and at most threshold b. The first feature's bins sum
    to the total. For the other features, the most frequent slot (`commonest`) is not accumulated but derived from
    that total, which skips nearly all values of indicator features.
    """

    thresholds: np.ndarray
    starts: np.ndarray
    commonest: np.ndarray

    @property
    def size(self) -> int:
        return len(self.thresholds)

    def place_of(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature index and bin index of each slot."""
        feature = np.searchsorted(self.starts, slots, side="right") - 1
        return feature, slots - self.starts[feature]

    def binned(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with one row per feature."""
        feature_edges = np.split(self.thresholds, self.starts[1:])
        return np.array(
            [
                np.searchsorted(edges[:-1], values)
                for edges, values in zip(feature_edges, features.T)
            ],
            np.uint8,
        )

    def encode(self, features: np.ndarray) -> BinnedRows:
        bins = self.binned(features)
        slots = bins.T + self.starts
        is_stored = slots != self.commonest
        is_stored[:, 0] = True
        return BinnedRows(
            bins,
            slots[is_stored].astype(np.min_scalar_type(self.size)),
            is_stored.sum(axis=1, dtype=np.int32),
        )

    def left_sums(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative sum at each threshold, and the total, for histograms along the last axis."""
        counts = histograms.copy()
        stored_sums = np.add.reduceat(histograms, self.starts, axis=-1)
        total = stored_sums[..., :1]
        counts[..., self.commonest] += total - stored_sums
        counts[..., self.starts[1:]] -= total
        return counts.cumsum(axis=-1, out=counts), total


def fit_bins(
    examples: TrainingSet, max_bins: int, sample_cells: int
) -> list[BinLayout]:
    """Fit one bin layout per fold, used to bin all rows of that fold.

    Thresholds are quantiles of a random sample of about `sample_cells` feature values. Each feature's minimum and
    maximum over all rows are added to the sample, so any feature that varies, however rarely, can be split on.
    """
    if not 2 <= max_bins <= MAX_BINS:
        raise ValueError(f"The number of bins must be between 2 and {MAX_BINS}")
    ship_package(examples.rows.sparkSession)
    sampled_df = examples.rows.filter(
        pmod(xxhash64("key"), lit(examples.count)) < sample_cells / examples.width
    )
    min_max = (
        Summarizer.metrics("min", "max")
        .summary(array_to_vector(col("features")))
        .alias("ends")
    )
    extremes = explode(
        array(vector_to_array(col("ends.min")), vector_to_array(col("ends.max")))
    )
    quantile_input_df = sampled_df.select(FOLD_COL, "features").union(
        examples.rows.groupBy(FOLD_COL).agg(min_max).select(FOLD_COL, extremes)
    )

    def compute_fold_layout(table: pa.Table) -> pa.Table:
        thresholds = []
        starts = []
        most_frequent_slots = []
        for values in to_matrix(table["features"]).T:
            edges = _compute_thresholds(values, max_bins)
            starts.append(len(thresholds))
            most_frequent_slots.append(
                len(thresholds)
                + int(np.bincount(np.searchsorted(edges, values)).argmax())
            )
            thresholds += [*edges, np.finfo(float).max]
        return pa.table(
            {
                "fold": table[FOLD_COL][:1],
                "thresholds": [thresholds],
                "starts": [starts],
                "commonest": [most_frequent_slots],
            }
        )

    schema = "fold int, thresholds array<double>, starts array<bigint>, commonest array<bigint>"
    layout_rows = sorted(
        quantile_input_df.groupBy(FOLD_COL)
        .applyInArrow(compute_fold_layout, schema)
        .collect()
    )
    if len(layout_rows) < examples.folds:
        raise ValueError("A fold has no training rows")
    return [BinLayout(*map(np.array, row[1:])) for row in layout_rows]


def _compute_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values: all if they fit, else those giving equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        ranks = np.arange(1, max_bins) * len(values) / max_bins
        lower_indices = np.unique(
            np.minimum(np.searchsorted(counts.cumsum(), ranks), len(distinct) - 2)
        )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
