"""The top levels of many trees, grown together with one aggregation per level.

Rows are stored once, at one byte per feature, with no per-tree state. Tasks aggregate their rows into histograms,
Spark shuffles the histograms by tree, and only the tree nodes are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabflow.functions.matrices import pack_arrays, to_matrix, iter_rows, unpack_arrays
from tabflow.ml.bagged_tree import TreeGrower, node_dtype
from tabflow.ml.binning import BinLayout
from tabflow.ml.ensemble import TreeEnsemble
from tabflow.ml.examples import TrainingSet
from tabflow.ml.indexed_rows import IndexedRows
from tabflow.session import cut_lineage

# Approximate upper bounds on the rows and feature values in the chunk that one task holds.
CHUNK_ROWS = 1 << 19
CHUNK_CELLS = 1 << 25


class TopTree(NamedTuple):
    """The levels grown so far of one tree on one fold."""

    fold: int
    grower: TreeGrower
    nodes: np.ndarray

    def leaves_above(self, row_threshold: int) -> np.ndarray:
        """Return the indices of the open leaves with more than `row_threshold` rows."""
        return np.flatnonzero(self.nodes["open"] & (self.nodes["rows"] > row_threshold))


def build_binned_chunks(
    examples: TrainingSet, layouts: Sequence[BinLayout]
) -> DataFrame:
    """Pack already arranged examples into bins, labels and keys, with one chunk of one fold per partition.

    Larger chunks produce fewer histograms. If that would leave cores idle, each chunk is replicated across `lanes`,
    each of which processes a subset of the trees.
    """
    num_blocks = examples.blocks
    label_dtype = np.min_scalar_type(examples.classes) if examples.classes else float
    num_chunks = min(
        math.ceil(examples.count * max(1 / CHUNK_ROWS, examples.width / CHUNK_CELLS)),
        num_blocks,
    )
    num_cores = examples.rows.sparkSession.sparkContext.defaultParallelism
    num_lanes = max(2 * num_cores // (examples.folds * num_chunks), 1)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, start, size in zip(
                *np.unique(batch["block"], return_index=True, return_counts=True)
            ):
                rows = batch.slice(start, size)
                keys = rows["key"].to_numpy()
                labels = rows["label"].to_numpy().astype(label_dtype)
                payload = pack_arrays(
                    layouts[block_id // num_blocks]
                    .binned(to_matrix(rows["features"]))
                    .T,
                    labels,
                    keys,
                )
                yield pa.record_batch(
                    {"block": [block_id], "first_key": keys[:1], "content": [payload]}
                )

    examples_df = examples.rows.select(
        examples.block.alias("block"), "key", "label", "features"
    )
    replicated_df = examples_df.mapInArrow(
        encode_partition, "block long, first_key long, content binary"
    ).selectExpr(
        "*",
        f"block div {num_blocks} as fold",
        f"block % {num_blocks} % {num_chunks} as chunk",
        f"explode(sequence(0, {num_lanes - 1})) as lane",
        f"{num_lanes} as lanes",
    )
    partition_id = expr(f"int((fold * {num_chunks} + chunk) * lanes + lane)")
    partitioned_df = replicated_df.repartitionById(
        examples.folds * num_chunks * num_lanes, partition_id
    )
    sorted_df = partitioned_df.sortWithinPartitions("block", "first_key")
    return cut_lineage(sorted_df.select("fold", "chunk", "lane", "lanes", "content"))


def iter_tree_chunks(
    batches: Iterable[pa.RecordBatch], top_trees: dict[int, TopTree]
) -> Iterator[tuple]:
    """Yield (tree ID, top tree, chunk ID, chunk rows) for each tree assigned to a `build_binned_chunks` partition."""
    for (fold, chunk_id, lane, num_lanes), records in groupby(
        iter_rows(batches), itemgetter(0, 1, 2, 3)
    ):
        rows = IndexedRows(
            *map(
                np.concatenate,
                zip(*(unpack_arrays(payload) for *_, payload in records)),
            )
        )
        for tree_id in [
            tree_id for tree_id, top_tree in top_trees.items() if top_tree.fold == fold
        ][lane::num_lanes]:
            yield tree_id, top_trees[tree_id], chunk_id, rows


def grow_top_trees(
    chunks_df: DataFrame, top_trees: Sequence[TopTree], leaf_rows: int = 0
) -> list[TopTree]:
    """Split leaves until no open leaf has more than `leaf_rows` rows."""
    sc, top_trees = chunks_df.sparkSession.sparkContext, list(top_trees)
    while active_trees := {
        tree_id: top_tree
        for tree_id, top_tree in enumerate(top_trees)
        if len(top_tree.leaves_above(leaf_rows))
    }:
        shared = sc.broadcast(active_trees)
        try:
            histograms_df = chunks_df.mapInArrow(
                partial(_compute_chunk_histograms, shared, leaf_rows),
                "tree long, chunk long, sums binary",
            )
            partitioned_df = histograms_df.repartition(
                sc.defaultParallelism, "tree"
            ).sortWithinPartitions("tree", "chunk")
            updated_trees = partitioned_df.mapInArrow(
                partial(_split_leaves, shared, leaf_rows), "tree long, nodes binary"
            ).collect()
        finally:
            shared.destroy()
        for tree_id, node_bytes in updated_trees:
            top_trees[tree_id] = top_trees[tree_id]._replace(
                nodes=np.frombuffer(
                    node_bytes, node_dtype(top_trees[tree_id].grower.classes)
                )
            )
    return top_trees


def _compute_chunk_histograms(
    shared: Broadcast, leaf_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree_id, top_tree, chunk_id, rows in iter_tree_chunks(batches, shared.value):
        histograms = rows.histograms(
            top_tree.grower, top_tree.nodes, top_tree.leaves_above(leaf_rows)
        )
        yield pa.record_batch(
            {"tree": [tree_id], "chunk": [chunk_id], "sums": [pack_arrays(*histograms)]}
        )


def _split_leaves(
    shared: Broadcast, leaf_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree_id, records in groupby(iter_rows(batches), itemgetter(0)):
        top_tree = shared.value[tree_id]
        histograms = sum(
            np.array(unpack_arrays(payload), float) for *_, payload in records
        )
        nodes = top_tree.grower.split(
            top_tree.nodes, top_tree.leaves_above(leaf_rows), histograms
        )
        yield pa.record_batch({"tree": [tree_id], "nodes": [nodes.tobytes()]})


def average_tree_outputs(sums: np.ndarray, num_trees: int) -> np.ndarray:
    """Average the summed tree outputs. Class probabilities are normalised to sum to one despite rounding error."""
    return sums / (sums.sum(axis=1, keepdims=True) if sums.shape[1] > 1 else num_trees)


@dataclass(eq=False)
class AveragedTrees(TreeEnsemble):
    """An in-memory forest whose size is bounded by its depth limit."""

    @classmethod
    def of_nodes(cls, trees: Sequence[np.ndarray], layout: BinLayout) -> AveragedTrees:
        def to_linked_nodes(nodes: np.ndarray) -> tuple[np.ndarray, ...]:
            is_internal = nodes["left"] != np.arange(len(nodes))
            threshold = layout.thresholds[
                layout.starts[nodes["feature"]] + nodes["highest"] * is_internal
            ]
            return (
                nodes["feature"],
                threshold,
                np.column_stack([nodes["left"], nodes["left"] + is_internal]),
                nodes["value"],
            )

        return cls.of(
            list(map(to_linked_nodes, trees)), np.zeros(trees[0]["value"].shape[1])
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        return average_tree_outputs(self.sums(features), len(self.roots))
