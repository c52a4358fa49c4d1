"""Multiclass gradient-boosted trees on binned features.

Spark ML's boosting supports only two classes, has no L2 penalty, and scans the data once per level of every tree.
Here each round adds one tree whose leaves hold a value per class, and tree growth is pipelined: every pass applies
the best few splits of each unfinished tree, at any depth, and finalises the oldest tree. A round therefore costs one
pass regardless of depth. A tree's first splits are chosen from residuals that are a few rounds stale, but its leaf
values are always Newton steps on the current residuals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tabflow.functions.matrices import log_loss, softmax
from tabflow.ml.binning import SAMPLE_CELLS, BinLayout, fit_bins
from tabflow.ml.ensemble import TreeEnsemble
from tabflow.ml.examples import TrainingSet
from tabflow.ml.histograms import LayeredRows, leaf_histograms
from tabflow.ml.learner import Learner
from tabflow.ml.passes import Block, EarlyStopping, Solver, solve_with_iteration_limits
from tabflow.ml.row_sets import ALL_ROWS_MASK, to_bitsets, get_row_set_indices

# A nearly pure leaf has a Hessian close to zero, so its Newton step is clipped.
MAX_DELTA_STEP = 5.0

# A pass uses at most 1 / GROWTH_STEPS of a tree's leaf budget, leaving the rest for better splits deeper in the tree.
GROWTH_STEPS = 6

# Splits are chosen from residuals quantised to multiples of this unit. Their sums are exact in any order, and most
# fit in single precision, which halves the shuffle size of a pass. Leaf values use the unquantised residuals.
RESIDUAL_UNIT = 2.0**-20


@dataclass(frozen=True)
class GradientBoosting(Learner):
    """Fit `max_iter` boosted trees, each grown best-first up to `max_leaves` leaves and `max_depth` levels.

    If `patience` is set, 10% of the rows are held out, and training stops early once their loss has not improved for
    that many rounds. `bin_sample_cells` bounds the sample from which `binning.fit_bins` takes the candidate thresholds.
    """

    max_iter: int = 100
    learning_rate: float = 0.1
    max_depth: int | None = None
    max_leaves: int = 31
    min_leaf_rows: int = 20
    l2: float = 0.0
    patience: int | None = None
    max_bins: int = 64
    bin_sample_cells: int = SAMPLE_CELLS

    def __post_init__(self) -> None:
        if not 2 <= self.max_leaves <= 255:
            raise ValueError("A tree must be allowed between 2 and 255 leaves")

    def fit(self, examples: TrainingSet) -> TreeEnsemble:
        return self.fit_many([self], examples)[0][0]

    @classmethod
    def fit_many(
        cls, learners: Sequence[GradientBoosting], examples: TrainingSet
    ) -> list[list[TreeEnsemble]]:
        bin_config, *other_configs = {
            (learner.max_bins, learner.bin_sample_cells) for learner in learners
        }
        if other_configs:
            return [cls.fit_many([learner], examples)[0] for learner in learners]
        bins = fit_bins(examples, *bin_config)
        return solve_with_iteration_limits(
            learners,
            examples,
            lambda learner, fold, iteration_limits: _Booster(
                learner, iteration_limits, bins[fold], examples.classes
            ),
            lambda fold, features: LayeredRows.of(bins[fold].encode(features)),
        )


# A tree is a list of splits. Split s moves the rows of its leaf whose bin for its feature exceeds the threshold
# (_HIGHEST) into the new leaf s + 1. Unused splits have level 0 and move no rows.
_LEAF, _FEATURE, _HIGHEST, _LEVEL = range(4)
_NO_SPLIT = (0, 0, 255, 0)
_LEAF_STATE_DTYPE = np.dtype(
    [("open", bool), ("depth", np.uint8), ("slot", np.int32), ("gain", np.float32)]
)


def _route_to_leaves(trees: np.ndarray, rows: LayeredRows) -> np.ndarray:
    """Return the leaf index of every row in each tree. `trees` is indexed by (tree, split, field)."""
    splits = trees[:, : (trees[..., _LEVEL] > 0).sum(axis=1).max(initial=0)].T.astype(
        np.intp
    )
    conditions, condition_ids = np.unique(
        splits[_FEATURE] << 8 | splits[_HIGHEST], return_inverse=True
    )
    above_threshold = to_bitsets(
        rows.bins.take(conditions >> 8, axis=0) > conditions.astype(np.uint8)[:, None]
    )
    leaf_bitsets = np.empty(
        (len(condition_ids) + 1, len(trees), above_threshold.shape[1]), np.uint64
    )
    leaf_bitsets[0], flat_bitsets = ALL_ROWS_MASK, leaf_bitsets.reshape(
        -1, above_threshold.shape[1]
    )
    for child_rows, parents, condition_id in zip(
        leaf_bitsets[1:],
        splits[_LEAF] * len(trees) + np.arange(len(trees)),
        condition_ids,
    ):
        parent_rows = flat_bitsets.take(parents, axis=0)
        flat_bitsets[parents] = parent_rows ^ np.bitwise_and(
            parent_rows, above_threshold.take(condition_id, axis=0), out=child_rows
        )
    return get_row_set_indices(leaf_bitsets, rows.bins.shape[1])


class _Booster(Solver):
    """Boosting solver. `growing` holds the unfinished trees, oldest first, and `leaves` their leaf state.

    New leaves are `open` and need histograms; the others store the `gain` and `slot` of their best split.
    `recent` and `values` hold the finished trees that the cached margins do not include yet.
    """

    carries = True
    joins_blocks = True

    def __init__(
        self,
        learner: GradientBoosting,
        iteration_limits: list[int],
        bins: BinLayout,
        classes: int,
    ):
        self.learner = learner
        self.limits = iteration_limits
        self.bins = bins
        self.classes = classes
        self.patience = (
            EarlyStopping(learner.patience, 1e-7) if learner.patience else None
        )
        self.base: np.ndarray | None = None
        self.growing = self.recent = np.zeros(
            (0, learner.max_leaves - 1, len(_NO_SPLIT)), np.int16
        )
        self.leaves = np.zeros((0, learner.max_leaves), _LEAF_STATE_DTYPE)
        self.values = np.zeros((0, learner.max_leaves, classes), np.float32)
        self.rounds = 0

    def carry(self, block: Block, cached_margins: np.ndarray | None) -> np.ndarray:
        return self._margins(
            cached_margins, _route_to_leaves(self.recent, block.features)
        )

    def _margins(
        self, cached_margins: np.ndarray | None, leaves: np.ndarray
    ) -> np.ndarray:
        margins = (
            np.tile(self.base, (leaves.shape[1], 1))
            if cached_margins is None
            else cached_margins.copy()
        )
        for leaf_values, leaf_ids in zip(self.values, leaves):
            margins += leaf_values.take(leaf_ids, axis=0)
        return margins

    def settle(self) -> list[tuple[np.ndarray, np.ndarray]]:
        finished_trees = self.recent, self.values
        self.recent, self.values = self.recent[:0], self.values[:0]
        return [finished_trees]

    def measure(self, block: Block, cached_margins: np.ndarray | None) -> np.ndarray:
        """Compute the validation loss, the leaf sums of the oldest tree, and the histograms of all open leaves."""
        rows = block.features
        labels = block.labels
        is_validation = block.watched & bool(self.patience)
        if self.base is None:
            return np.bincount(labels, minlength=self.classes)
        recent_leaves, growing_leaves = np.split(
            _route_to_leaves(np.concatenate([self.recent, self.growing]), rows),
            [len(self.recent)],
        )
        probabilities = softmax(
            np.asfortranarray(self._margins(cached_margins, recent_leaves))
        )
        weights = 1.0 - is_validation
        residuals = (
            (labels == np.arange(self.classes)[:, None]) - probabilities.T
        ) * weights
        hessians = probabilities.T * (1 - probabilities.T) * weights
        sums = [
            [
                log_loss(probabilities[is_validation], labels[is_validation]),
                is_validation.sum(),
            ]
        ]
        oldest_leaves = growing_leaves[0].astype(np.intp)
        sums += [
            np.bincount(oldest_leaves, values, self.learner.max_leaves)
            for values in (*residuals, *hessians)
        ]

        # A row's residuals sum to zero, so the last class needs no histogram and the row count is stored instead.
        quantised_residuals = np.rint(residuals[:-1] / RESIDUAL_UNIT)
        histograms = leaf_histograms(
            rows,
            self.bins.size,
            growing_leaves,
            self.leaves["open"],
            weights,
            quantised_residuals,
        )
        histograms[1:] *= RESIDUAL_UNIT
        return np.concatenate([*sums, histograms.ravel()])

    def advance(self, totals: np.ndarray) -> None:
        if self.base is None:
            self.base = np.log(np.maximum(totals, 0.5) / totals.sum()).astype(
                np.float32
            )
        else:
            (loss, validation_count), leaf_sums, histograms = np.split(
                totals, [2, 2 + 2 * self.classes * self.learner.max_leaves]
            )
            oldest_is_complete = not (
                self.leaves["open"][0].any() or self.leaves["gain"][0].any()
            )
            if (
                oldest_is_complete
                and validation_count
                and self.patience.is_over(loss / validation_count)
            ):
                self.done = True
                return
            self._deepen(histograms.reshape(self.classes, -1, self.bins.size))
            if oldest_is_complete:
                self._complete_oldest(*leaf_sums.reshape(2, self.classes, -1))
        if self.rounds + len(self.growing) < self.limits[-1]:
            self.growing = np.concatenate(
                [
                    self.growing,
                    np.full((1, *self.growing.shape[1:]), _NO_SPLIT, np.int16),
                ]
            )
            self.leaves = np.concatenate(
                [self.leaves, np.zeros((1, self.learner.max_leaves), _LEAF_STATE_DTYPE)]
            )
            self.leaves["open"][-1, 0] = True
        self.done = not len(self.growing)

    def _complete_oldest(self, residuals: np.ndarray, hessians: np.ndarray) -> None:
        newton_steps = np.clip(
            residuals / (hessians + self.learner.l2 + 1e-12),
            -MAX_DELTA_STEP,
            MAX_DELTA_STEP,
        )
        self.values = np.concatenate(
            [self.values, [self.learner.learning_rate * newton_steps.T]],
            dtype=np.float32,
        )
        self.recent = np.concatenate([self.recent, self.growing[:1]])
        self.growing, self.leaves = self.growing[1:], self.leaves[1:]
        self.rounds += 1

    def _deepen(self, histograms: np.ndarray) -> None:
        """Apply the few highest-gain splits of each unfinished tree, within its leaf budget."""
        is_open, depth, slot, gain = (
            self.leaves[name] for name in ("open", "depth", "slot", "gain")
        )
        # Compare in single precision so that gains differing only by rounding error tie, and the first is chosen.
        split_gains = self._gains(histograms).astype(np.float32)
        gain[is_open], slot[is_open] = split_gains.max(axis=1), split_gains.argmax(
            axis=1
        )
        gain[gain <= 1e-12] = 0

        max_leaves = self.learner.max_leaves
        num_splits = (self.growing[..., _LEVEL] > 0).sum(axis=1)
        # If the leaf budget covers a full tree of the maximum depth, there is no need to limit the splits per pass.
        splits_per_pass = (
            max_leaves
            if 2 ** (self.learner.max_depth or max_leaves) <= max_leaves
            else max(max_leaves // GROWTH_STEPS, 1)
        )
        num_new_splits = np.minimum(
            np.minimum(max_leaves - 1 - num_splits, (gain > 0).sum(axis=1)),
            splits_per_pass,
        )
        tree, rank = np.nonzero(np.arange(max_leaves) < num_new_splits[:, None])
        leaf = np.argsort(-gain, axis=1, kind="stable")[tree, rank]
        split = num_splits[tree] + rank
        level = depth[tree, leaf] + 1
        self.growing[tree, split] = np.column_stack(
            [leaf, *self.bins.place_of(slot[tree, leaf]), level]
        )

        is_open[:], gain[tree, leaf] = False, 0
        for child in (leaf, split + 1):
            is_open[tree, child], depth[tree, child] = (
                level != self.learner.max_depth,
                level,
            )
        is_full = num_splits + num_new_splits == max_leaves - 1
        is_open[is_full], gain[is_full] = False, 0

    def _gains(self, histograms: np.ndarray) -> np.ndarray:
        """Return the reduction in squared residuals from splitting each open leaf above each slot."""
        left, total = self.bins.left_sums(histograms)
        left_count = left[0]
        right_count = total[0] - left[0]
        deviation = left[1:] - left_count * (total[1:] / np.maximum(total[0], 1))
        is_valid = np.minimum(left_count, right_count) >= self.learner.min_leaf_rows
        squared_deviation = (deviation**2).sum(axis=0) + deviation.sum(axis=0) ** 2
        return (
            squared_deviation
            * is_valid
            * total[0]
            / np.maximum(left_count * right_count, 1)
        )

    def result(
        self, finished_trees: list[tuple[np.ndarray, np.ndarray]]
    ) -> dict[int, TreeEnsemble]:
        trees, leaf_values = map(
            np.concatenate, zip(*finished_trees, (self.recent, self.values))
        )
        ensemble = TreeEnsemble.of(
            list(zip(*self._as_nodes(trees, leaf_values))), self.base
        )
        return {limit: ensemble.first(limit) for limit in self.limits}

    def _as_nodes(
        self, trees: np.ndarray, leaf_values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Convert split lists to linked nodes: split s gives its leaf's node the children 2s + 1 and 2s + 2."""
        shape = len(trees), 2 * self.learner.max_leaves - 1
        feature = np.zeros(shape, int)
        threshold = np.zeros(shape)
        children = np.zeros((*shape, 2), int) + np.arange(shape[1])[:, None]
        leaf_to_node = np.full(leaf_values.shape[:2], shape[1] - 1)
        leaf_to_node[:, 0] = 0
        for split in range(trees.shape[1]):
            tree_ids = np.flatnonzero(trees[:, split, _LEVEL])
            leaf, split_feature, split_bin, _ = trees[tree_ids, split].T
            node = tree_ids, leaf_to_node[tree_ids, leaf]
            feature[node], threshold[node] = (
                split_feature,
                self.bins.thresholds[self.bins.starts[split_feature] + split_bin],
            )
            children[node] = (
                leaf_to_node[tree_ids, leaf],
                leaf_to_node[tree_ids, split + 1],
            ) = (2 * split + 1, 2 * split + 2)
        node_values = np.zeros((*shape, self.classes), np.float32)
        node_values[np.arange(len(trees))[:, None], leaf_to_node] = leaf_values
        return feature, threshold, children, node_values
