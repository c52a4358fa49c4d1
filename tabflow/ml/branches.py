"""Deep forests, whose size scales with the training data and which are therefore kept in a DataFrame.

Below its top levels, each tree is divided into subtrees with a bounded number of rows. Spark partitions the rows by
subtree, and a task grows each subtree to completion. Scoring shuffles rows to their subtrees in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tabflow.functions.matrices import (
    pack_arrays,
    to_lists,
    to_matrix,
    iter_rows,
    unpack_arrays,
)
from tabflow.ml.bagged_tree import (
    BootstrapSample,
    truncate_tree,
    find_leaves,
    node_dtype,
    relink_nodes,
    traverse_tree,
)
from tabflow.ml.binning import BinLayout
from tabflow.ml.crowns import TopTree, average_tree_outputs, iter_tree_chunks
from tabflow.ml.stage import Stage
from tabflow.session import cut_lineage
from tabflow.sources.shipping import ship_package

# A top tree is grown until no subtree has more rows than this.
MAX_SUBTREE_ROWS = 1 << 18

# Rows are scored in bundles of this many consecutive row IDs, so a row's offset within its bundle fits in two bytes.
_BUNDLE_ROWS = 1 << 16

# Sentinel tree ID for records that hold the summed values of the final leaves reached within the top trees.
_NO_SUBTREE = -1


def grow_subtrees(chunks_df: DataFrame, top_trees: Sequence[TopTree]) -> DataFrame:
    """Grow the subtree `nodes` rooted at every open `leaf` of each `tree`, which is an index into `top_trees`."""
    # Keep the broadcast alive so that a lost partition can be recomputed.
    shared = chunks_df.sparkSession.sparkContext.broadcast(dict(enumerate(top_trees)))
    routed_df = chunks_df.mapInArrow(
        partial(_route_examples_to_subtrees, shared),
        "tree long, leaf long, chunk long, content binary",
    )
    partitioned_df = _repartition_and_sort(
        routed_df, chunks_df.rdd.getNumPartitions(), ["tree", "leaf"], "chunk"
    )
    return cut_lineage(
        partitioned_df.mapInArrow(
            partial(_grow_partition_subtrees, shared),
            "tree long, leaf long, nodes binary",
        )
    )


def truncate_subtrees(
    subtrees_df: DataFrame, trees: range, max_depth: int, num_classes: int
) -> DataFrame:
    """Select the subtrees of `trees`, truncate them to `max_depth`, and renumber the trees from 0."""

    def truncate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tree_id, leaf, payload in iter_rows(batches):
            if len(
                nodes := truncate_tree(
                    np.frombuffer(payload, node_dtype(num_classes)), max_depth
                )
            ):
                yield pa.record_batch(
                    {
                        "tree": [tree_id - trees.start],
                        "leaf": [leaf],
                        "nodes": [nodes.tobytes()],
                    }
                )

    return subtrees_df.filter(
        col("tree").between(trees.start, trees.stop - 1)
    ).mapInArrow(truncate_partition, subtrees_df.schema)


def collect_truncated_trees(
    top_trees: Sequence[TopTree], subtrees_df: DataFrame, trees: range, max_depth: int
) -> list[np.ndarray]:
    """Collect the nodes of each of `trees` to the driver, truncated to `max_depth`, which the caller must bound."""
    parts_by_tree = [
        [
            truncate_tree(
                top_trees[tree_id].nodes[~top_trees[tree_id].nodes["open"]], max_depth
            )
        ]
        for tree_id in trees
    ]
    for tree_id, _, payload in truncate_subtrees(
        subtrees_df, trees, max_depth, top_trees[0].grower.classes
    ).collect():
        parts_by_tree[tree_id].append(np.frombuffer(payload, top_trees[0].nodes.dtype))
    return [relink_nodes(np.concatenate(parts)) for parts in parts_by_tree]


def _repartition_and_sort(
    df: DataFrame, num_partitions: int, partition_cols: Sequence[str], sort_col: str
) -> DataFrame:
    """Repartition and sort with a fixed partition count, as packed rows cost far more than their size suggests."""
    num_partitions = max(
        num_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *partition_cols).sortWithinPartitions(
        *partition_cols, sort_col
    )


def _group_by_subtree(
    nodes: np.ndarray, leaf_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each open leaf in `leaf_ids` with the indices at which it occurs."""
    order = np.argsort(leaf_ids.astype(np.min_scalar_type(len(nodes))), kind="stable")
    sizes = np.bincount(leaf_ids, minlength=len(nodes))
    ends = sizes.cumsum()
    for leaf in np.flatnonzero(nodes["open"] & (sizes > 0)).tolist():
        yield leaf, order[ends[leaf] - sizes[leaf] : ends[leaf]]


def _route_examples_to_subtrees(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree_id, top_tree, chunk_id, rows in iter_tree_chunks(batches, shared.value):
        sample = top_tree.grower.draw(top_tree.nodes, rows.bins, rows.labels, rows.keys)
        records = []
        for leaf, indices in _group_by_subtree(top_tree.nodes, sample.node):
            payload = pack_arrays(
                sample.bins.take(sample.rows[indices], axis=0),
                sample.labels[indices],
                sample.times[indices],
            )
            records.append(
                {"tree": tree_id, "leaf": leaf, "chunk": chunk_id, "content": payload}
            )
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _grow_partition_subtrees(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (tree_id, leaf), records in groupby(iter_rows(batches), itemgetter(0, 1)):
        bins, labels, counts = map(
            np.concatenate, zip(*(unpack_arrays(payload) for *_, payload in records))
        )
        sample = BootstrapSample(
            bins, np.arange(len(bins)), labels, counts, np.zeros(len(bins), np.intp)
        )
        grower = shared.value[tree_id].grower
        nodes = shared.value[tree_id].nodes[[leaf]]
        nodes["left"] = 0
        while len(open_leaves := np.flatnonzero(nodes["open"])):
            sample = sample.only(np.flatnonzero(nodes["open"].take(sample.node)))
            nodes = grower.split(
                nodes, open_leaves, grower.histograms(nodes, open_leaves, [sample])
            )
            sample = sample._replace(
                node=traverse_tree(nodes, bins, sample.rows, sample.node, 1)
            )
        yield pa.record_batch(
            {"tree": [tree_id], "leaf": [leaf], "nodes": [nodes.tobytes()]}
        )


@dataclass(eq=False)
class DistributedForest(Stage):
    """A forest with its top trees concatenated in `crowns`, at offsets `roots`, and its subtrees in `branches`.

    Scoring requires a join, so streaming queries must run it inside `foreachBatch`.
    """

    crowns: np.ndarray
    roots: np.ndarray
    branches: DataFrame
    classes: int
    thresholds: np.ndarray
    starts: np.ndarray
    commonest: np.ndarray

    @classmethod
    def of(
        cls,
        top_trees: Sequence[np.ndarray],
        subtrees_df: DataFrame,
        first_tree_id: int,
        max_depth: int,
        layout: BinLayout,
        num_classes: int,
    ) -> DistributedForest:
        """Build a forest from `top_trees`, numbered from `first_tree_id`, with subtrees truncated to `max_depth`."""
        truncated_df = truncate_subtrees(
            subtrees_df,
            range(first_tree_id, first_tree_id + len(top_trees)),
            max_depth,
            num_classes,
        )
        return cls(
            np.concatenate(top_trees),
            np.cumsum([0, *map(len, top_trees[:-1])]),
            truncated_df,
            num_classes,
            *layout,
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        layout = BinLayout(self.thresholds, self.starts, self.commonest)
        dtype = node_dtype(self.classes)
        shared = df.sparkSession.sparkContext.broadcast(
            (layout, np.split(self.crowns, self.roots[1:]))
        )
        indexed_df = cut_lineage(df.withColumn("_row", monotonically_increasing_id()))
        num_partitions = indexed_df.rdd.getNumPartitions()
        routed_df = indexed_df.select("_row", "features").mapInArrow(
            partial(_route_rows_to_subtrees, shared),
            "tree long, leaf long, bundle long, content binary",
        )
        # A subtree has a null bundle, so it sorts before the rows routed to it.
        combined_df = routed_df.unionByName(
            self.branches.withColumnRenamed("nodes", "content"),
            allowMissingColumns=True,
        )
        votes_df = _repartition_and_sort(
            combined_df, num_partitions, ["tree", "leaf"], "bundle"
        ).mapInArrow(
            partial(_predict_subtrees, dtype), "bundle long, tree long, content binary"
        )
        outputs_df = _repartition_and_sort(
            votes_df, num_partitions, ["bundle"], "tree"
        ).mapInArrow(
            partial(_average_votes, len(self.roots)), "_row long, output array<double>"
        )
        return (
            indexed_df.drop("output")
            .join(outputs_df.hint("merge"), "_row")
            .drop("_row")
        )


def _route_rows_to_subtrees(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    layout, top_trees = shared.value

    def iter_bundle_parts() -> Iterator[tuple]:
        for batch in batches:
            bundle_ids, offsets = np.divmod(batch["_row"].to_numpy(), _BUNDLE_ROWS)
            binned = layout.binned(to_matrix(batch["features"])).T
            for bundle_id in np.unique(bundle_ids).tolist():
                yield bundle_id, offsets[bundle_ids == bundle_id].astype(
                    np.uint16
                ), binned[bundle_ids == bundle_id]

    for bundle_id, group in groupby(iter_bundle_parts(), itemgetter(0)):
        offsets, bins = (
            np.ascontiguousarray(np.concatenate(values))
            for values in zip(*(part[1:] for part in group))
        )
        sums = 0.0
        for tree_id, nodes in enumerate(top_trees):
            leaf_ids = find_leaves(nodes, bins, np.arange(len(bins)))
            sums += np.where(
                nodes["open"][:, None], 0, nodes["value"].astype(float)
            ).take(leaf_ids, axis=0)
            records = [
                {
                    "tree": tree_id,
                    "leaf": leaf,
                    "bundle": bundle_id,
                    "content": pack_arrays(
                        offsets[indices], bins.take(indices, axis=0)
                    ),
                }
                for leaf, indices in _group_by_subtree(nodes, leaf_ids)
            ]
            if records:
                yield pa.RecordBatch.from_pylist(records)
        top_tree_votes = {
            "tree": _NO_SUBTREE,
            "leaf": bundle_id,
            "bundle": bundle_id,
            "content": pack_arrays(offsets, sums),
        }
        yield pa.RecordBatch.from_pylist([top_tree_votes])


def _predict_subtrees(
    kind: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree_id, _, bundle_id, payload in iter_rows(batches):
        if bundle_id is None:
            nodes = np.frombuffer(payload, kind)
            continue
        if tree_id != _NO_SUBTREE:
            offsets, bins = unpack_arrays(payload)
            payload = pack_arrays(
                offsets, nodes["value"][find_leaves(nodes, bins, np.arange(len(bins)))]
            )
        yield pa.record_batch(
            {"bundle": [bundle_id], "tree": [tree_id], "content": [payload]}
        )


def _average_votes(
    trees: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Average each row's votes. The input is sorted by tree, so rounding does not depend on shuffle order."""
    for bundle_id, records in groupby(iter_rows(batches), itemgetter(0)):
        sums = None
        is_present = np.zeros(_BUNDLE_ROWS, bool)
        for *_, payload in records:
            offsets, values = unpack_arrays(payload)
            sums = np.zeros((_BUNDLE_ROWS, values.shape[1])) if sums is None else sums
            sums[offsets] += values
            is_present[offsets] = True
        row_ids = bundle_id * _BUNDLE_ROWS + np.flatnonzero(is_present)
        yield pa.record_batch(
            {
                "_row": row_ids,
                "output": to_lists(average_tree_outputs(sums[is_present], trees)),
            }
        )
