"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from tabflow.llm.arrays import numbers
from tabflow.llm.tasks import Batches, Columns, map_in_arrow, materialize

# Number of Arrow batches of edges that a task contracts at a time.
BATCHES_PER_CONTRACTION = 64


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the smallest reachable node, given an edge list of two integer columns.

    The smallest node of each component has no row, so left join the result and coalesce with the node itself.
    """
    edges = _contract_edges(input_edges)
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(_contract_edges(_large_star(edges))))
    return edges.toDF("node", "component")


def with_component_id(
    df: DataFrame, components_df: DataFrame, node_col: str
) -> DataFrame:
    """Add `component_id` by joining the result of `connected_components` on `node_col`."""
    joined_df = df.join(components_df.toDF(node_col, "component_id"), node_col, "left")
    return joined_df.withColumn("component_id", coalesce("component_id", node_col))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges locally within each partition into star graphs that preserve connectivity."""
    return materialize(
        map_in_arrow(edges, _compute_local_stars, "high long, low long").distinct()
    )


def _compute_local_stars(batches: Batches) -> Iterator[Columns]:
    for batch_group in batched(batches, BATCHES_PER_CONTRACTION):
        endpoints = np.stack(
            [numbers(column) for column in pa.concat_batches(batch_group).columns]
        )
        nodes, (left, right) = np.unique(endpoints, return_inverse=True)
        root = np.arange(len(nodes))
        while (roots_differ := root[left] != root[right]).any():
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparent := root[root]) != root).any():
                root = grandparent
        is_leaf = nodes[root] != nodes
        yield nodes[is_leaf], nodes[root[is_leaf]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return edges.join(min_neighbors, "low", "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined_df = edges.join(
        edges.groupBy("high").agg(F.min("low").alias("smallest")), "high"
    )
    return joined_df.selectExpr(
        "if(low = smallest, high, low) as high", "smallest as low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, points)")
    return (
        endpoints.groupBy("node")
        .agg((bool_or("points") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
