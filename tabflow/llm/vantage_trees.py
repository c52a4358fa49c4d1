"""Maximum inner product search using one vantage-point tree (Yianilos, 1993) per shard.

An extra coordinate lifts each shard's vectors onto a sphere, where a larger inner product means a smaller Euclidean
distance (Bachrach et al., 2014). Each node splits its points by distance from a vantage point, and the triangle
inequality bounds the inner product of a query with any point in either subtree. A subtree is pruned if that bound is
below the worst current result, so the search is exact when the relaxation factor is 1.

A relaxation factor f scales by f^2 the gap between the bound and the score that the subtree's shortest vector would
have if it were aligned with the query. A query q can therefore miss a vector p only if f^2 * (|q||p| - dot(q, p))
exceeds |q||p| minus its worst result, regardless of the other vectors' norms. For vectors of equal norm, no result is
more than f times as far away as the true neighbor.

Every query block is searched against every shard, and the per-shard top results are merged. The speedup depends on the
intrinsic dimension of the vectors; nothing can be pruned for high-dimensional isotropic noise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from tabflow.llm.arrays import (
    sizes_to_offsets,
    list_sizes,
    to_list_array,
    numbers,
    concat_ranges,
    runs,
)
from tabflow.llm.tasks import (
    Batches,
    Columns,
    map_in_arrow,
    get_shuffle_partitions,
    materialize,
    rebatch_by_group,
)
from tabflow.llm.vectors import embeddings_to_matrix, filter_valid_vectors
from tabflow.operators.ranking import top_n_per_group

# Each row stores one tree. `points` holds the deduplicated vectors in tree order, and `ids` lists the ids of each.
# Nodes use binary heap numbering and split their range of points in half. `vantages[n]` is node n's vantage point, and
# `shells[2n]` and `shells[2n + 1]` are the min and max distance of its points from its parent's vantage point.
TREES_SCHEMA = "shard long, dimensions int, points binary, ids array<array<long>>, vantages array<long>, shells array<double>"
QUERY_BLOCKS_SCHEMA = (
    "block long, dimensions int, queries binary, query_ids array<long>"
)

# Tolerances for comparing distances and cosines with a bound, so that floating-point error never drops a tie.
DISTANCE_TOLERANCE = 1e-6
COSINE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VantagePointForest:
    """A sharded vantage-point tree index. Persist it by writing `trees`, and restore it from `trees` and `shards`."""

    trees: DataFrame
    shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_rows: int = 8192, leaf_rows: int = 256
    ) -> VantagePointForest:
        """Index the vectors that pass `filter_valid_vectors`, sharded by id hash so duplicates do not cause skew."""
        num_shards, partitioned_df = _dealt(vectors, shard_rows)
        return cls(
            materialize(
                map_in_arrow(
                    partitioned_df,
                    partial(_build_trees, leaf_rows=leaf_rows),
                    TREES_SCHEMA,
                )
            ),
            num_shards,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        relaxation: float = 1.0,
        block_rows: int = 2048,
    ) -> DataFrame:
        """Return up to `k` top matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

        The score is the double-precision inner product of the original vectors; ties go to the smaller id. A query
        never matches the row with its own id. Both sides go through `filter_valid_vectors`, and only vectors of the
        same dimension are compared. Empty input on either side returns no rows; other columns are ignored.
        """
        if k < 1 or relaxation < 1:
            raise ValueError("Both k and the relaxation factor must be at least one")
        num_blocks, partitioned_df = _dealt(queries, block_rows)
        query_blocks = map_in_arrow(partitioned_df, _pack_queries, QUERY_BLOCKS_SCHEMA)
        num_partitions = min(self.shards * num_blocks, get_shuffle_partitions(queries))
        partition_id = pmod(
            col("block") * self.shards + col("shard"), lit(num_partitions)
        ).cast("int")
        trees = self.trees.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        query_blocks = query_blocks.withColumn(
            "shard", explode(sequence(lit(0), lit(self.shards - 1)))
        )
        combined_df = trees.unionByName(
            query_blocks, allowMissingColumns=True
        ).repartitionById(num_partitions, partition_id)
        sorted_df = combined_df.sortWithinPartitions(
            "block", "shard", "dimensions", col("points").isNull()
        )

        search_func = partial(_search_trees, k=k, relaxation=relaxation)
        candidates = map_in_arrow(
            sorted_df, search_func, "query_id long, vec_id long, score double"
        )
        top_k_df = top_n_per_group(
            candidates, ["query_id"], [desc("score"), "vec_id"], k
        )
        return top_k_df.select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )

    def recall(self, queries: DataFrame, k: int, relaxation: float) -> float:
        """Return the recall@k of a relaxed search against the exact results, or 1.0 if there are none."""
        relaxed_df = self.search(queries, k, relaxation).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        exact_df = self.search(queries, k).join(
            relaxed_df, ["query_id", "vec_id"], "left"
        )
        return exact_df.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]


def _dealt(df: DataFrame, rows_per_part: int) -> tuple[int, DataFrame]:
    """Hash-partition the valid vectors into parts of about `rows_per_part` rows.

    Return the number of parts and the vectors, sorted within partitions by `part`, `dimensions` and `vec_id`.
    """
    num_parts = max(1, math.ceil(df.count() / rows_per_part))
    part_id = pmod(xxhash64("vec_id"), lit(num_parts)).cast("int")
    partitioned_df = filter_valid_vectors(df).withColumns(
        {"part": part_id, "dimensions": F.size("embedding")}
    )
    partitioned_df = partitioned_df.repartitionById(
        min(num_parts, get_shuffle_partitions(df)), "part"
    )
    return num_parts, partitioned_df.sortWithinPartitions(
        "part", "dimensions", "vec_id"
    )


def _iter_vector_groups(
    batches: Batches,
) -> Iterator[tuple[Columns, np.ndarray, np.ndarray]]:
    for batch in rebatch_by_group(batches, "part", "dimensions"):
        for start, size in zip(
            *runs(numbers(batch["part"]), numbers(batch["dimensions"]))
        ):
            group = batch.slice(start, size)
            yield [group["part"][:1], group["dimensions"][:1]], numbers(
                group["vec_id"]
            ), embeddings_to_matrix(group["embedding"])


def _pack_queries(batches: Batches) -> Iterator[Columns]:
    for group_key, ids, queries in _iter_vector_groups(batches):
        yield [*group_key, [queries.tobytes()], [ids]]


def _build_trees(batches: Batches, leaf_rows: int) -> Iterator[Columns]:
    for group_key, ids, vectors in _iter_vector_groups(batches):
        points, point_indices, id_counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        lifted = _lift_to_unit_sphere(points)
        order = np.arange(len(points))
        num_internal_nodes = (
            1 << ((len(points) - 1) // max(leaf_rows, 2)).bit_length()
        ) - 1
        node_ranges = [(0, len(points))]
        vantages = []
        shells = [0.0, 2.0]
        for node in range(num_internal_nodes):
            low, high = node_ranges[node]
            node_points = lifted[order[low:high]]
            half = (high - low) // 2
            # The point farthest from an arbitrary one lies near the boundary, where distances to the rest vary most.
            vantage = np.argmin(node_points @ node_points[0])
            distances = _cosine_to_euclidean(node_points @ node_points[vantage])
            vantages.append(order[low + vantage])
            order[low:high] = order[low:high][np.argsort(distances, kind="stable")]
            shells += np.sort(distances)[[0, half - 1, half, -1]].tolist()
            node_ranges += [(low, low + half), (low + half, high)]
        tree_positions = np.argsort(order)
        ids_by_point = to_list_array(
            ids[np.argsort(tree_positions[point_indices], kind="stable")],
            id_counts[order],
        )
        yield [
            *group_key,
            [points[order].tobytes()],
            to_list_array(ids_by_point, [len(points)]),
            [tree_positions[vantages]],
            [shells],
        ]


def _search_trees(batches: Batches, k: int, relaxation: float) -> Iterator[Columns]:
    """Search each query block against its tree. Rows must be sorted so each tree directly precedes its query block."""
    key_cols = ["block", "shard", "dimensions"]
    tree = None
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(batch.num_rows)
    ):
        if row["points"][0].is_valid:
            tree = row
        elif tree is not None and tree.select(key_cols).equals(row.select(key_cols)):
            queries = np.frombuffer(row["queries"][0].as_py()).reshape(
                -1, row["dimensions"][0].as_py()
            )
            yield _BatchTreeSearch(tree, queries, k, relaxation).results(
                numbers(row["query_ids"].flatten())
            )


class _BatchTreeSearch:
    """Traverses one tree for a whole block of queries, so that each leaf scan is a single matrix multiplication."""

    def __init__(
        self, tree: pa.RecordBatch, queries: np.ndarray, k: int, relaxation: float
    ):
        self.points = np.frombuffer(tree["points"][0].as_py()).reshape(
            -1, queries.shape[1]
        )
        self.ids = tree["ids"].flatten()
        self.vantages = numbers(tree["vantages"].flatten())
        self.shells = numbers(tree["shells"].flatten()).reshape(-1, 2)
        self.queries = queries
        self.k = k
        self.relaxation = relaxation
        # A query's extra coordinate is zero, so it does not affect the cosines and can be dropped.
        self.lifted = np.ascontiguousarray(_lift_to_unit_sphere(self.points)[:, :-1])
        self.lengths = np.linalg.norm(self.lifted, axis=1)
        self.aims = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        # Track the top k + 1 cosines, since a query may match itself. Column 0 holds each query's lowest.
        self.best = np.full((len(queries), k + 1), -np.inf)
        self.hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def results(self, query_ids: np.ndarray) -> Columns:
        self._descend(0, 0, len(self.points), np.arange(len(self.queries)))
        query_indices, point_indices, cosines = map(np.concatenate, zip(*self.hits))
        is_candidate = cosines >= self.best[query_indices, 0] - COSINE_TOLERANCE
        query_indices = query_indices[is_candidate]
        point_indices = point_indices[is_candidate]
        # Unlike a matrix multiplication, this sum gives equal vectors identical scores regardless of their position.
        scores = (self.queries[query_indices] * self.points[point_indices]).sum(axis=1)

        id_counts = list_sizes(self.ids)
        capped_counts = np.minimum(id_counts[point_indices], self.k + 1)
        hit_vec_ids = numbers(self.ids.flatten())[
            concat_ranges(sizes_to_offsets(id_counts)[point_indices], capped_counts)
        ]
        hit_query_ids = np.repeat(query_ids[query_indices], capped_counts)
        scores = np.repeat(scores, capped_counts)
        order = np.lexsort((hit_vec_ids, -scores, hit_query_ids))
        order = order[hit_vec_ids[order] != hit_query_ids[order]]
        order = order[concat_ranges(0, runs(hit_query_ids[order])[1]) < self.k]
        return hit_query_ids[order], hit_vec_ids[order], scores[order]

    def _descend(
        self, node: int, low: int, high: int, active_queries: np.ndarray
    ) -> None:
        if node >= len(self.vantages):
            self._scan(low, high, active_queries)
            return
        distances = _cosine_to_euclidean(
            self.aims[active_queries] @ self.lifted[self.vantages[node]]
        )
        min_radii, max_radii = self.shells[2 * node + 1 : 2 * node + 3].T
        gaps = (
            np.maximum(min_radii[:, None] - distances, distances - max_radii[:, None])
            - DISTANCE_TOLERANCE
        )
        child_offsets = low, (low + high) // 2, high
        min_norms = np.minimum.reduceat(
            self.lengths[low:high], [0, child_offsets[1] - low]
        )
        upper_bounds = 1 - np.maximum(gaps, 0) ** 2 / 2
        upper_bounds -= (self.relaxation**2 - 1) * np.maximum(
            min_norms[:, None] - upper_bounds, 0
        )
        # Queries without a full result set visit their nearer child first. The rest stay batched, inner child first.
        outer_first = (gaps[1] < gaps[0]) & np.isinf(self.best[active_queries, 0])
        for child, mask in ((1, outer_first), (0, True), (1, ~outer_first)):
            child_queries = active_queries[
                mask
                & (
                    upper_bounds[child]
                    >= self.best[active_queries, 0] - COSINE_TOLERANCE
                )
            ]
            if len(child_queries):
                self._descend(
                    2 * node + 1 + child,
                    child_offsets[child],
                    child_offsets[child + 1],
                    child_queries,
                )

    def _scan(self, low: int, high: int, active_queries: np.ndarray) -> None:
        cosines = self.aims[active_queries] @ self.lifted[low:high].T
        self.best[active_queries] = np.partition(
            np.hstack([cosines, self.best[active_queries]]), high - low, axis=1
        )[:, high - low :]
        rows, cols = np.nonzero(
            cosines >= self.best[active_queries, :1] - COSINE_TOLERANCE
        )
        self.hits.append((active_queries[rows], low + cols, cosines[rows, cols]))


def _lift_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    """Scale the points uniformly into the unit ball and append a coordinate that gives each one unit norm."""
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return np.hstack([points / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)])


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
