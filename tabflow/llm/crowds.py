"""Dense clusters of near-duplicate embeddings, whose edges are counted rather than enumerated.

By the triangle inequality, vectors within half the threshold angle of a common centre are all pairwise neighbours. Such
a ball of m vectors is contracted to a single node with a radius for the similarity search, so it costs O(m) rows rather
than O(m^2). A ball's candidate neighbours are then compared with its members in tiles, each of which returns one count
per vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from tabflow.llm.arrays import numbers, runs
from tabflow.llm.components import connected_components, with_component_id
from tabflow.llm.joins import join_counted
from tabflow.llm.tasks import (
    Batches,
    Columns,
    map_in_arrow,
    get_shuffle_partitions,
    materialize,
    rebatch_by_group,
)
from tabflow.llm.vectors import to_unit_vectors

# Safety margins, so that rounding error never admits a vector to a ball or drops one of a ball's candidate neighbours.
COSINE_TOLERANCE = 1e-9
ANGLE_TOLERANCE = 1e-6

# Maximum number of cluster centres to broadcast. The largest clusters take priority.
MAX_BROADCAST_CENTRES = 5000

BLOCK_KEYS = ("cell", "block", "dimensions")
TILE_KEYS = ("ball", "host_block", "guest_block")


@dataclass(frozen=True)
class DenseClusters:
    """Dense clusters represented as balls. `members` maps nodes to their `ball`, identified by its smallest node ID.

    `balls` holds each ball's `centre`, angular `radius` and member count (`rows`).
    """

    members: DataFrame
    balls: DataFrame
    threshold: float
    tile_rows: int

    @classmethod
    def among(
        cls,
        nodes: DataFrame,
        cells: DataFrame,
        threshold: float,
        least: int,
        tile_rows: int,
    ) -> DenseClusters | None:
        """Find the balls in `nodes` (`node`, `copies`, `embedding`), or return None if there are none.

        Searches each block of `cells` (`node`, `cell`) for clusters of `least` or more nodes. Clusters that share a
        node are merged, so every node should be assigned to at least two cells.
        """
        cell_sizes_df = materialize(
            cells.groupBy("cell").count().filter(col("count") >= least)
        )
        block_id = pmod(xxhash64("node", "cell"), ceil(col("count") / tile_rows)).alias(
            "block"
        )
        blocked_df = (
            cells.join(cell_sizes_df, "cell")
            .select("node", "cell", block_id)
            .join(nodes, "node")
        )
        find_clusters = partial(
            _find_clusters_in_blocks, threshold=threshold, least=least
        )
        partitioned_df = _repartition_and_sort(
            blocked_df.withColumn("dimensions", F.size("embedding")), BLOCK_KEYS
        )
        star_edges_df = materialize(
            map_in_arrow(partitioned_df, find_clusters, "node long, first long")
        )
        if star_edges_df.isEmpty():
            return None

        clustered_df = with_component_id(
            nodes.join(star_edges_df, "node", "left_semi"),
            connected_components(star_edges_df),
            "node",
        )
        clustered_df = materialize(
            clustered_df.withColumn("length", sqrt(_dot("embedding", "embedding")))
        )
        join_on_component = partial(
            join_counted,
            key="component_id",
            count=col("rows"),
            total=clustered_df.count(),
        )
        unit_vector = array_to_vector(
            transform("embedding", lambda value: value / col("length"))
        )
        centre = vector_to_array(Summarizer.mean(unit_vector), "float32").alias(
            "centre"
        )
        row_count = count("*").alias("rows")
        centres_df = materialize(
            clustered_df.groupBy("component_id").agg(centre, row_count)
        )

        cosine = try_divide(
            _dot("embedding", "centre"), col("length") * sqrt(_dot("centre", "centre"))
        )
        similarity_df = (
            join_on_component(clustered_df, centres_df, most=MAX_BROADCAST_CENTRES)
            .withColumn("cosine", cosine)
            .drop("centre", "rows")
        )
        inliers_df = materialize(
            similarity_df.filter(col("cosine") >= _half_angle_cosine(threshold))
        )
        radius = (acos(F.least(F.min("cosine"), lit(1.0))) + ANGLE_TOLERANCE).alias(
            "radius"
        )
        aggregates = (
            F.min("node").alias("ball"),
            F.sum("copies").alias("ball_copies"),
            row_count,
            radius,
        )
        balls_df = materialize(
            inliers_df.groupBy("component_id")
            .agg(*aggregates)
            .join(centres_df.drop("rows"), "component_id")
        )
        members_df = join_on_component(inliers_df, balls_df.drop("centre")).select(
            "node", "copies", "embedding", "ball", "ball_copies"
        )
        return cls(materialize(members_df), balls_df, threshold, tile_rows)

    def contract(self, nodes: DataFrame) -> DataFrame:
        """Contract each ball to one node. Return `node`, `embedding` and `radius` for balls and unclustered nodes."""
        unclustered_df = nodes.join(self.members, "node", "left_anti").selectExpr(
            "node", "embedding", "0D as radius"
        )
        return materialize(
            unclustered_df.union(self.balls.select("ball", "centre", "radius"))
        )

    def outside(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs of contracted nodes in which neither endpoint is a ball."""
        for endpoint in ("node", "neighbour"):
            pairs = pairs.join(
                self.balls.select(col("ball").alias(endpoint)), endpoint, "left_anti"
            )
        return pairs.select("node", "neighbour")

    def count_links(self, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the edge count (`linked`) for each `node` and ball (`neighbour`), excluding the node's own copies."""
        directed_pairs_df = pairs.selectExpr(
            "node",
            "neighbour",
            "stack(2, node, neighbour, neighbour, node) as (ball, guest)",
        )
        ball_pairs_df = directed_pairs_df.join(self.balls, "ball", "left_semi")
        # If both endpoints are balls, keep only the direction in which the one with the smaller ID is the host.
        deduplicated_df = ball_pairs_df.groupBy("node", "neighbour").agg(
            F.min(struct("ball", "guest")).alias("visit")
        )
        membership_df = nodes.join(self.members.select("node", "ball"), "node", "left")
        membership_df = membership_df.selectExpr(
            "coalesce(ball, node) as guest", "node", "copies", "embedding"
        )
        candidates_df = materialize(
            materialize(deduplicated_df.select("visit.*"))
            .join(membership_df, "guest")
            .drop("guest")
        )
        sizes_df = materialize(
            candidates_df.groupBy("ball")
            .count()
            .join(self.balls.select("ball", "rows"), "ball")
        )

        num_blocks = {
            "host": ceil(col("rows") / self.tile_rows),
            "guest": ceil(col("count") / self.tile_rows),
        }

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            block_id = pmod(xxhash64("node"), num_blocks[side]).alias(f"{side}_block")
            other_block_id = explode(
                sequence(lit(0), num_blocks[other_side] - 1)
            ).alias(f"{other_side}_block")
            is_host = lit(side == "host").alias("is_host")
            return df.join(sizes_df, "ball").select(
                "ball", "node", "copies", "embedding", is_host, block_id, other_block_id
            )

        tiles_df = _repartition_and_sort(
            assign_tiles(self.members, "host", "guest").unionByName(
                assign_tiles(candidates_df, "guest", "host")
            ),
            TILE_KEYS,
        )
        count_edges = partial(_count_edges_in_tiles, threshold=self.threshold)
        intra_ball_df = self.members.selectExpr("node", "ball", "ball_copies - copies")
        return materialize(
            map_in_arrow(
                tiles_df, count_edges, "node long, neighbour long, linked long"
            ).union(intra_ball_df)
        )


def cosine_upper_bounds(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    """Return pairwise upper bounds on the cosine similarity between vectors within `radius` of each `embedding`."""
    vectors = to_unit_vectors(left["embedding"])
    cosines = (
        vectors @ (vectors if right is left else to_unit_vectors(right["embedding"])).T
    )
    left_radii = numbers(left["radius"])
    right_radii = numbers(right["radius"])
    if left_radii.any() or right_radii.any():
        radius_sums = left_radii[:, None] + right_radii
        has_radius = radius_sums > 0
        cosines[has_radius] = np.cos(
            np.maximum(
                np.arccos(cosines[has_radius].clip(-1, 1)) - radius_sums[has_radius], 0
            )
        )
    return cosines


def _half_angle_cosine(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus a rounding tolerance."""
    return math.sqrt((1 + threshold) / 2) + COSINE_TOLERANCE


def _dot(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _repartition_and_sort(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df), *keys).sortWithinPartitions(
        *keys, "node"
    )


def _iter_groups(batches: Batches, keys: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, *keys):
        for start, size in zip(*runs(*(numbers(batch[key]) for key in keys))):
            yield batch.slice(start, size)


def _find_clusters_in_blocks(
    batches: Batches, threshold: float, least: int
) -> Iterator[Columns]:
    """Greedily find balls centred on the mean of each high-degree node's nearest neighbours.

    Yields star edges from every member of a ball to its first member.
    """
    for block in _iter_groups(batches, BLOCK_KEYS):
        nodes = numbers(block["node"])
        vectors = to_unit_vectors(block["embedding"])
        cosines = vectors @ vectors.T
        is_unassigned = np.ones(len(nodes), bool)
        degrees = (cosines >= threshold).sum(axis=1)
        for seed_idx in np.argsort(-degrees, kind="stable")[
            : np.count_nonzero(degrees >= least)
        ]:
            if is_unassigned[seed_idx]:
                centre = vectors[
                    np.argpartition(cosines[seed_idx], -least)[-least:]
                ].sum(axis=0)
                member_idx = np.flatnonzero(
                    is_unassigned
                    & (
                        vectors @ centre
                        >= _half_angle_cosine(threshold) * np.linalg.norm(centre)
                    )
                )
                if len(member_idx) >= least:
                    is_unassigned[member_idx] = False
                    yield nodes[member_idx], np.full(
                        len(member_idx), nodes[member_idx[0]]
                    )


def _count_edges_in_tiles(batches: Batches, threshold: float) -> Iterator[Columns]:
    for tile in _iter_groups(batches, TILE_KEYS):
        members = tile.filter(tile["is_host"])
        candidates = tile.filter(~numbers(tile["is_host"]))
        adjacency = (
            to_unit_vectors(members["embedding"])
            @ to_unit_vectors(candidates["embedding"]).T
            >= threshold
        )
        for side, counts in (members, adjacency @ numbers(candidates["copies"])), (
            candidates,
            numbers(members["copies"]) @ adjacency,
        ):
            yield [
                *side.select(["node", "ball"]).filter(counts > 0).columns,
                counts[counts > 0],
            ]
