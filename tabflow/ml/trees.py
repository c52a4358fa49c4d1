"""Decision trees and random forests."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from tabflow.ml.bagged_tree import TreeGrower, truncate_tree
from tabflow.ml.binning import MAX_BINS, SAMPLE_CELLS, BinLayout, fit_bins
from tabflow.ml.branches import (
    MAX_SUBTREE_ROWS,
    DistributedForest,
    grow_subtrees,
    collect_truncated_trees,
)
from tabflow.ml.crowns import (
    AveragedTrees,
    TopTree,
    build_binned_chunks,
    grow_top_trees,
)
from tabflow.ml.examples import BASE_PARTITIONS, TrainingSet
from tabflow.ml.learner import Learner, SparkPredictor
from tabflow.ml.stage import Stage
from tabflow.operators.splits import DEFAULT_SEED

# Maximum tree depth supported by Spark ML.
MAX_TREE_DEPTH = 30

# Maximum row count for training with Spark ML, which stores up to two numbers per row per tree and holds the whole
# forest in one JVM.
SPARK_ML_ROWS = 100_000

# Up to this depth, a forest is small enough to broadcast regardless of the training set size.
BROADCAST_DEPTH = 10


@dataclass(frozen=True)
class DecisionTree(Learner):
    """Decision tree that splits on Gini impurity for classification and on variance for regression."""

    max_depth: int = 10
    max_bins: int = 64
    seed: int = DEFAULT_SEED

    def fit(self, examples: TrainingSet) -> SparkPredictor:
        estimator_cls = (
            DecisionTreeClassifier if examples.classes else DecisionTreeRegressor
        )
        return SparkPredictor.fit(
            estimator_cls(
                maxDepth=self.max_depth, maxBins=self.max_bins, seed=self.seed
            ),
            examples,
        )


@dataclass(frozen=True)
class RandomForest(Learner):
    """Bagged trees that consider `max_features` features per split (default: square root of the feature count).

    Small datasets are trained with Spark ML. Large datasets use the same algorithm on binned rows, with different
    random draws, and forests that differ only in tree count and depth share their trees. On that path, a forest
    deeper than `BROADCAST_DEPTH` is stored in a DataFrame and scored with a join. Hyperparameters are never adjusted
    automatically.
    """

    trees: int = 100
    max_depth: int | None = 10
    max_features: int | None = None
    min_leaf_rows: int = 1
    max_bins: int = 32
    seed: int = DEFAULT_SEED

    @property
    def depth(self) -> int:
        return self.max_depth or MAX_TREE_DEPTH

    def fit(self, examples: TrainingSet) -> Stage:
        return (
            self._fit_in_jvm(examples)
            if self._suits_spark_ml(examples)
            else self.fit_many([self], examples)[0][0]
        )

    @classmethod
    def fit_many(
        cls, learners: Sequence[RandomForest], examples: TrainingSet
    ) -> list[list[Stage]]:
        spark_ml_learners = [
            learner for learner in learners if learner._suits_spark_ml(examples)
        ]
        models = (
            dict(zip(spark_ml_learners, super().fit_many(spark_ml_learners, examples)))
            if spark_ml_learners
            else {}
        )
        learners_by_max_bins = defaultdict(list)
        for learner in learners:
            if learner not in models:
                learners_by_max_bins[learner.max_bins].append(learner)
        for max_bins, group in learners_by_max_bins.items():
            bins = fit_bins(examples, max_bins, SAMPLE_CELLS)
            chunks_df = build_binned_chunks(examples, bins)
            uses_deep_forest = {
                learner: any(map(learner._is_part_of_deep, group)) for learner in group
            }
            for is_deep in set(uses_deep_forest.values()):
                selected = [
                    learner for learner in group if uses_deep_forest[learner] == is_deep
                ]
                models |= _fit_shared_forests(
                    selected, chunks_df, bins, examples.classes, is_deep
                )
        return [models[learner] for learner in learners]

    @property
    def _kind(self) -> RandomForest:
        return replace(self, trees=0, max_depth=None)

    def _is_part_of_deep(self, other: RandomForest) -> bool:
        """Return whether `other` is a deep forest that shares its upper levels with every tree in this forest."""
        return (
            other.depth > BROADCAST_DEPTH
            and other.trees >= self.trees
            and other._kind == self._kind
        )

    def _suits_spark_ml(self, examples: TrainingSet) -> bool:
        """Return whether to use Spark ML: for small datasets, or to fit or reject settings beyond binned tree limits."""
        return (
            examples.count <= SPARK_ML_ROWS
            or self.max_bins > MAX_BINS
            or self.depth > MAX_TREE_DEPTH
        )

    def _roots(self, fold: int, bins: BinLayout, classes: int) -> list[TopTree]:
        rng = random.Random(self.seed)
        bin_counts = np.diff(bins.starts, append=bins.size)
        features_per_split = self.max_features or math.ceil(math.sqrt(len(bin_counts)))
        tree_params = (
            bin_counts,
            classes,
            features_per_split,
            self.depth,
            self.min_leaf_rows,
        )
        growers = (
            TreeGrower(rng.getrandbits(64) | 1, *tree_params) for _ in range(self.trees)
        )
        return [TopTree(fold, grower, grower.root()) for grower in growers]

    def _fit_in_jvm(self, examples: TrainingSet) -> SparkPredictor:
        depth = self.depth
        estimator = (_ForestClassifier if examples.classes else _ForestRegressor)(
            numTrees=self.trees,
            maxDepth=depth,
            featureSubsetStrategy=str(self.max_features or "sqrt"),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            cacheNodeIds=depth >= 10,
            seed=self.seed,
        )
        if depth >= 10 and examples.partitions < BASE_PARTITIONS:
            # Repartition for parallelism: a deep forest's many nodes are spread over one task per input partition.
            examples = replace(
                examples,
                rows=examples.rows.repartition(
                    BASE_PARTITIONS, "key"
                ).sortWithinPartitions("key"),
            )
        return SparkPredictor.fit(estimator, examples)


def _fit_shared_forests(
    learners: Sequence[RandomForest],
    chunks_df: DataFrame,
    bins: Sequence[BinLayout],
    classes: int,
    is_deep: bool,
) -> dict[RandomForest, list[Stage]]:
    """Fit a predictor per learner and fold by truncating the first trees of the largest compatible forest."""
    learners_by_config = defaultdict(list)
    for learner in dict.fromkeys(learners):
        learners_by_config[learner._kind].append(learner)
    roots = {}
    for config, group in learners_by_config.items():
        largest = replace(
            config,
            trees=max(rf.trees for rf in group),
            max_depth=max(rf.depth for rf in group),
        )
        roots |= {
            (config, fold): largest._roots(fold, bins[fold], classes)
            for fold in range(len(bins))
        }
    top_trees = grow_top_trees(
        chunks_df, list(chain(*roots.values())), MAX_SUBTREE_ROWS if is_deep else 0
    )
    subtrees = grow_subtrees(chunks_df, top_trees) if is_deep else None
    offset, models = 0, defaultdict(list)
    for (config, fold), forest_roots in roots.items():
        local_trees = [
            tree.nodes for tree in top_trees[offset : offset + len(forest_roots)]
        ]
        if is_deep and (
            shallow_learners := [
                rf for rf in learners_by_config[config] if rf.depth <= BROADCAST_DEPTH
            ]
        ):
            tree_ids = range(offset, offset + max(rf.trees for rf in shallow_learners))
            local_trees = collect_truncated_trees(
                top_trees, subtrees, tree_ids, max(rf.depth for rf in shallow_learners)
            )
        for learner in learners_by_config[config]:
            if learner.depth > BROADCAST_DEPTH:
                trees = [
                    truncate_tree(tree.nodes, learner.depth)
                    for tree in top_trees[offset : offset + learner.trees]
                ]
                models[learner].append(
                    DistributedForest.of(
                        trees, subtrees, offset, learner.depth, bins[fold], classes
                    )
                )
            else:
                trees = [
                    truncate_tree(nodes, learner.depth)
                    for nodes in local_trees[: learner.trees]
                ]
                models[learner].append(AveragedTrees.of_nodes(trees, bins[fold]))
        offset += len(forest_roots)
    return models


class _LazyTreesMixin:
    """Avoid PySpark's eager creation of a Python wrapper per tree, which takes longer than fitting a small forest."""

    @property
    def trees(self) -> list:
        return super().trees


class _LazyForestClassificationModel(_LazyTreesMixin, RandomForestClassificationModel):
    pass


class _LazyForestRegressionModel(_LazyTreesMixin, RandomForestRegressionModel):
    pass


class _ForestClassifier(RandomForestClassifier):
    _create_model = _LazyForestClassificationModel


class _ForestRegressor(RandomForestRegressor):
    _create_model = _LazyForestRegressionModel
