"""Near-duplicate embedding detection with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Each vector keeps a list of its nearest
known neighbours, initialized from random-hyperplane LSH buckets. Each pass joins and compares vectors that share a
forward or reverse neighbour, and keeps the best candidates. A list that is saturated with near duplicates doubles in
capacity until it has room, so no match is evicted. After each pass, recall is estimated by comparing a sample with all
vectors. The final edges at or above the threshold are the matches, or links.

An isolated pair has almost no common neighbours, so it is only found if it shares a bucket. Larger datasets need more
hyperplanes, which lowers the collision probability per hash table; the number of tables grows to compensate.

As in the original algorithm, each pass uses a sample of each list. All vectors sample in the same random order, so the
members of a dense cluster select the same few neighbours, and the cluster is compared a few times rather than once per
member. Exact duplicates are collapsed into one node, as is each dense cluster (see `crowds`), whose neighbour lists
would otherwise grow quadratically.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    first,
    greatest,
    lit,
    log2,
    md5,
    row_number,
    unhex,
    xxhash64,
    zeroifnull,
)

from tabflow.llm.arrays import list_sizes, to_list_array, splitmix64, numbers, runs
from tabflow.llm.components import connected_components, with_component_id
from tabflow.llm.crowds import DenseClusters, cosine_upper_bounds
from tabflow.llm.tasks import (
    Batches,
    Columns,
    bounded_sample,
    map_in_arrow,
    get_shuffle_partitions,
    materialize,
    rebatch_by_group,
)
from tabflow.llm.vectors import to_unit_vectors, filter_valid_vectors

log = logging.getLogger(__name__)

EDGES_SCHEMA = "node long, neighbour long, cosine double"

# Number of LSH tables used to detect dense clusters. A cluster split by one table is reconnected by another.
DENSE_CLUSTER_TABLES = 2

# Each LSH table shuffles a copy of the vectors, so the graph is initialized from this many tables at a time.
TABLES_PER_PASS = 8


@dataclass(frozen=True)
class NeighbourDescent:
    """NN-descent search and its configuration.

    `neighbours` is the initial capacity of a neighbour list, and `sample` is the number of entries used per pass. The
    graph is initialized from `tables` LSH tables with buckets of about `cell_rows` vectors. By default, there are
    enough tables that two vectors at the threshold share no bucket with probability at most `miss_chance`, at any
    dataset size. Each pass adds one more table so that disconnected clusters can be compared. A task compares blocks
    of `tile_rows` vectors at a time.

    The search converges when a pass adds at most the fraction `tolerance` of a vector's links and the recall on
    `audit_rows` sampled vectors reaches `target_recall`; otherwise it stops with a warning after `max_passes`. Both
    metrics are macro-averaged over linked vectors, regardless of degree. A dense cluster of at least `crowd_rows`
    vectors is searched as a single node.
    """

    threshold: float = 0.95
    neighbours: int = 8
    sample: int = 2
    tables: int | None = None
    cell_rows: int = 256
    tile_rows: int = 512
    crowd_rows: int = 32
    tolerance: float = 0.001
    audit_rows: int = 1000
    target_recall: float = 0.99
    max_passes: int = 12
    seed: int = 0
    miss_chance: float = 0.001

    def near_duplicates(self, vectors: DataFrame) -> DataFrame:
        """Return one row per `vec_id` with `n_links`, `component_id`, `kept` and `audit_recall`.

        `kept` marks the smallest id in each component. Two vectors are linked if the search finds the pair and their
        double-precision cosine similarity is at least `threshold`. Identical vectors are always linked and are searched
        as one node. Vectors rejected by `filter_valid_vectors` have no links, and vectors of different dimensions are
        never linked. Rows with a null id are dropped, and duplicate ids count as one. Empty input returns no rows;
        other columns are ignored.
        """
        hashed = filter_valid_vectors(vectors).withColumn(
            "digest", unhex(md5(col("embedding").cast("string")))
        )
        valid = materialize(hashed)
        dedup_aggs = (
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        nodes = materialize(valid.groupBy("digest").agg(*dedup_aggs))
        links, recall = self._counted_links(nodes.drop("digest"))

        degrees = links.groupBy("node").agg(F.sum("linked").alias("linked"))
        per_node = with_component_id(
            nodes.join(degrees, "node", "left"),
            connected_components(links.drop("linked")),
            "node",
        )
        per_node = materialize(
            per_node.selectExpr(
                "digest", "zeroifnull(linked) + copies - 1 as n_links", "component_id"
            )
        )

        ids = vectors.select(col("vec_id").cast("long")).dropna().distinct()
        per_vector = ids.join(
            valid.select("vec_id", "digest").join(per_node, "digest"), "vec_id", "left"
        )
        component = coalesce("component_id", "vec_id")
        return per_vector.select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component.alias("component_id"),
            (component == col("vec_id")).alias("kept"),
            lit(recall).alias("audit_recall"),
        )

    def links(self, nodes: DataFrame) -> tuple[DataFrame, float]:
        """Return the pairs `node < neighbour` of valid vectors found at or above the threshold, and estimated recall.

        A node with an optional angular `radius` is paired with any node that could match a vector within that radius.
        """
        planes = self._planes(nodes)
        nodes = (
            nodes if "radius" in nodes.columns else nodes.withColumn("radius", lit(0.0))
        )
        n_tables = self._tables(planes) if self.tables is None else self.tables
        estimator = _RecallEstimator.of(
            nodes, self.audit_rows, self.threshold, self.seed
        )
        graph = self._first_lists(nodes, planes, n_tables)
        degrees = self._degrees(graph)
        recall = estimator.recall(degrees)
        for iteration in range(1, self.max_passes + 1):
            candidates = self._proposals(
                self._with_meetings(nodes, graph), planes, [n_tables + iteration]
            )
            graph = self._lists(
                graph.select("node", "neighbour", "cosine").union(candidates), iteration
            )
            prev_degrees = degrees
            degrees = self._degrees(graph)
            recall = estimator.recall(degrees)
            if (
                recall >= self.target_recall
                and _new_edge_fraction(prev_degrees, degrees) <= self.tolerance
            ):
                break
        else:
            log.warning(
                "The neighbour graph has not settled in %d passes; recall is %.3f",
                self.max_passes,
                recall,
            )
        matches = graph.filter(col("cosine") >= self.threshold)
        pairs = matches.selectExpr(
            "least(node, neighbour) as node", "greatest(node, neighbour) as neighbour"
        )
        return materialize(pairs.distinct()), recall

    def _planes(self, nodes: DataFrame) -> int:
        return math.ceil(math.log2(max(nodes.count() / self.cell_rows, 1)))

    def _tables(self, planes: int) -> int:
        """Return the number of LSH tables needed. A hyperplane separates two vectors with probability angle / pi."""
        miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** planes
        return (
            max(math.ceil(math.log(self.miss_chance, miss_prob)), 1)
            if 0 < miss_prob < 1
            else 1
        )

    def _first_lists(self, nodes: DataFrame, planes: int, n_tables: int) -> DataFrame:
        initial_nodes = nodes.selectExpr(
            "*", "-2D as floor", "cast(array() as array<long>) as meetings"
        )
        graph = None
        for start in range(0, n_tables, TABLES_PER_PASS):
            edges = self._proposals(
                initial_nodes,
                planes,
                range(start, min(start + TABLES_PER_PASS, n_tables)),
            )
            graph = self._lists(
                edges if graph is None else edges.union(graph.select(*edges.columns)), 0
            )
        return graph

    def _degrees(self, graph: DataFrame) -> DataFrame:
        """Return the `count` of links in each `node`'s neighbour list, omitting nodes with none."""
        return graph.filter(col("cosine") >= self.threshold).groupBy("node").count()

    def _counted_links(self, nodes: DataFrame) -> tuple[DataFrame, float]:
        """Return (`node`, `neighbour`) edges and estimated recall. `linked` counts the vectors an edge represents."""
        vectors = nodes.select("node", "embedding")
        seeds = [(self.seed, table) for table in range(DENSE_CLUSTER_TABLES)]
        assign_buckets = partial(
            _assign_lsh_buckets, planes=self._planes(nodes), seeds=seeds
        )
        bucketed = map_in_arrow(vectors, assign_buckets, "node long, cells array<long>")
        buckets = materialize(bucketed.selectExpr("node", "explode(cells) as cell"))
        clusters = DenseClusters.among(
            nodes, buckets, self.threshold, self.crowd_rows, self.tile_rows
        )
        pairs, recall = self.links(clusters.contract(nodes) if clusters else vectors)

        unclustered_pairs = clusters.outside(pairs) if clusters else pairs
        edges = unclustered_pairs.selectExpr(
            "stack(2, node, neighbour, neighbour, node) as (node, neighbour)"
        )
        links = edges.join(
            nodes.selectExpr("node as neighbour", "copies as linked"), "neighbour"
        )
        return (
            materialize(
                links.unionByName(clusters.count_links(pairs, nodes))
                if clusters
                else links
            ),
            recall,
        )

    def _lists(self, edges: DataFrame, iteration: int) -> DataFrame:
        """Truncate each node's edges to its list capacity and flag those `sampled` for the next pass."""
        distinct = (
            edges.repartition("node")
            .groupBy("node", "neighbour")
            .agg(F.max("cosine").alias("cosine"))
        )
        by_node = Window.partitionBy("node")
        is_link = col("cosine") >= self.threshold
        doublings = greatest(
            ceil(log2((count_if(is_link).over(by_node) + 1) / self.neighbours)), lit(0)
        )
        free_slots = self.neighbours * F.pow(2, doublings) - row_number().over(
            by_node.orderBy(desc("cosine"), "neighbour")
        )
        top_edges = distinct.withColumn("free", free_slots).filter("free >= 0")
        rank = row_number().over(
            by_node.orderBy(
                ~is_link, xxhash64("neighbour", lit(self.seed), lit(iteration))
            )
        )
        is_last = (col("free") == 0).alias("last")
        return materialize(
            top_edges.select(
                "node",
                "neighbour",
                "cosine",
                is_last,
                (rank <= self.sample).alias("sampled"),
            )
        )

    def _with_meetings(self, nodes: DataFrame, graph: DataFrame) -> DataFrame:
        """Add `meetings`, each node's local join keys, and `floor`, the minimum cosine to enter its neighbour list.

        The join keys are the node's own id, its sampled neighbours, and up to `sample` reverse neighbours.
        """
        sampled = graph.filter("sampled").select("node", "neighbour")
        rank = row_number().over(
            Window.partitionBy("neighbour").orderBy(xxhash64("node", "neighbour"))
        )
        reverse = (
            sampled.withColumn("turn", rank)
            .filter(col("turn") <= self.sample)
            .select("neighbour", "node")
        )
        neighbour_sets = (
            sampled.union(reverse)
            .groupBy("node")
            .agg(collect_set("neighbour").alias("visits"))
        )
        min_cosines = graph.filter("last").select("node", "cosine")
        enriched = nodes.join(neighbour_sets, "node", "left").join(
            min_cosines, "node", "left"
        )
        join_keys = "array_append(coalesce(visits, array()), node) as meetings"
        return enriched.selectExpr(
            "node", "embedding", "radius", "coalesce(cosine, -2D) as floor", join_keys
        )

    def _proposals(
        self, nodes: DataFrame, planes: int, table_ids: range | list[int]
    ) -> DataFrame:
        """Generate candidate edges by comparing, tile by tile, nodes that share a `meetings` key or an LSH bucket."""
        assign_buckets = partial(
            _assign_lsh_buckets,
            planes=planes,
            seeds=[(self.seed, table) for table in table_ids],
        )
        bucketed = map_in_arrow(
            nodes,
            assign_buckets,
            nodes.withColumn("cells", col("meetings")).drop("embedding").schema,
        )
        keyed = materialize(
            bucketed.selectExpr(
                "node", "floor", "explode(concat(meetings, cells)) as meeting"
            )
        )
        sizes = keyed.groupBy("meeting").count().filter("count > 1")
        sized = keyed.join(materialize(sizes), "meeting").withColumn(
            "blocks", ceil(col("count") / self.tile_rows)
        )
        blocked = sized.selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) as block",
            "explode(sequence(0, blocks - 1))",
        )
        block_pair = "least(block, col) as low", "greatest(block, col) as high"
        tiled = blocked.selectExpr("node", "floor", "block", "meeting", *block_pair)
        tile_key = ["meeting", "low", "high"]
        members = tiled.join(
            nodes.selectExpr(
                "node", "embedding", "radius", "size(embedding) as dimensions"
            ),
            "node",
        )
        members = members.repartition(
            get_shuffle_partitions(nodes), *tile_key
        ).sortWithinPartitions(*tile_key, "dimensions", "node")
        return map_in_arrow(
            members,
            partial(_compare_tiles, threshold=self.threshold, best=self.neighbours),
            EDGES_SCHEMA,
        )


@dataclass(frozen=True)
class _RecallEstimator:
    """Estimates recall from the exact link counts of the sampled nodes that have at least one link."""

    true_links: dict[int, int]

    @classmethod
    def of(
        cls, nodes: DataFrame, sample_size: int, threshold: float, seed: int
    ) -> _RecallEstimator:
        sample = (
            bounded_sample(nodes, xxhash64(lit(seed), "node"), sample_size)
            .toArrow()
            .combine_chunks()
        )
        sample_bc = nodes.sparkSession.sparkContext.broadcast(sample.to_batches())

        def count_links(batches: Batches) -> Iterator[Columns]:
            sample_by_dim = {
                dim: rows
                for batch in sample_bc.value
                for dim, rows in _group_by_dimensions(batch)
            }
            for dim, rows in (
                group
                for batch in batches
                for group in _group_by_dimensions(batch)
                if group[0] in sample_by_dim
            ):
                is_match = cosine_upper_bounds(rows, sample_by_dim[dim]) >= threshold
                sample_ids = numbers(sample_by_dim[dim]["node"])
                link_counts = np.count_nonzero(
                    is_match & (numbers(rows["node"])[:, None] != sample_ids), axis=0
                )
                yield sample_ids[link_counts > 0], link_counts[link_counts > 0]

        totals = (
            map_in_arrow(nodes, count_links, "node long, links long")
            .groupBy("node")
            .sum("links")
        )
        return cls(dict(totals.collect()))

    def recall(self, degrees: DataFrame) -> float:
        """Return the mean fraction of true links found per sampled node, or 1.0 if no sampled node has links."""
        if not self.true_links:
            return 1.0
        found = degrees.filter(
            f"node in ({', '.join(map(str, self.true_links))})"
        ).collect()
        return math.fsum(
            min(degree / self.true_links[node], 1) for node, degree in found
        ) / len(self.true_links)


def _new_edge_fraction(prev_degrees: DataFrame, degrees: DataFrame) -> float:
    """Return the fraction of a node's links added since the previous pass, averaged over linked nodes."""
    joined = degrees.join(
        prev_degrees.withColumnRenamed("count", "earlier"), "node", "left"
    )
    return joined.agg(avg(1 - zeroifnull("earlier") / col("count"))).first()[0] or 0.0


def _group_by_dimensions(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = list_sizes(batch["embedding"])
    for dim in np.unique(dims).tolist():
        yield dim, batch.filter(dims == dim)


def _assign_lsh_buckets(
    batches: Batches, planes: int, seeds: list[tuple[int, int]]
) -> Iterator[Columns]:
    """Replace each embedding with its bucket id in each LSH table, hashed from the signs of its random projections."""
    for dim, rows in (
        group for batch in batches for group in _group_by_dimensions(batch)
    ):
        unit_vectors = to_unit_vectors(rows["embedding"])
        buckets = []
        for seed in seeds:
            rng = np.random.default_rng([*seed, dim])
            sign_bits = unit_vectors @ rng.normal(size=(dim, planes)) > 0
            buckets.append(
                splitmix64(
                    sign_bits @ (1 << np.arange(planes)) + rng.integers(1 << 62)
                ).view(np.int64)
            )
        bucket_lists = to_list_array(
            np.stack(buckets, axis=1).ravel(), np.full(len(unit_vectors), len(seeds))
        )
        yield [*rows.drop_columns("embedding").columns, bucket_lists]


def _compare_tiles(batches: Batches, threshold: float, best: int) -> Iterator[Columns]:
    """Yield all links in each tile, plus each node's top `best` pairs that qualify for its neighbour list."""
    for batch in rebatch_by_group(batches, "meeting", "low", "high"):
        node, floor, block, low, high = (
            numbers(batch[name]) for name in ("node", "floor", "block", "low", "high")
        )
        vectors = batch.select(["embedding", "radius"])
        candidates = []
        n_buffered = 0
        for start, size in zip(
            *runs(numbers(batch["meeting"]), low, high, numbers(batch["dimensions"]))
        ):
            tile = slice(start, start + size)
            rows = vectors.slice(start, size)
            cosines = cosine_upper_bounds(rows, rows)
            # Off-diagonal tiles skip pairs within a block, which that block's diagonal tile already covers.
            group_ids = node[tile] if low[start] == high[start] else block[tile]
            cosines[group_ids[:, None] == group_ids] = -np.inf
            kth_best = (
                np.partition(cosines, -best, axis=1)[:, -best]
                if size > best
                else -np.inf
            )
            row, column = np.nonzero(
                cosines
                >= np.minimum(np.maximum(kth_best, floor[tile]), threshold)[:, None]
            )
            candidates.append(
                (node[start + row], node[start + column], cosines[row, column])
            )
            n_buffered += len(row)
            if n_buffered >= 1 << 18 or start + size == batch.num_rows:
                yield list(map(np.concatenate, zip(*candidates)))
                candidates, n_buffered = [], 0
