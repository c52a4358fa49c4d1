"""Deterministic shuffling into shards, using a Feistel permutation of the row numbers (Black and Rogaway, 2002).

A row's shard and slot depend only on its row number and the seed, and the mapping is invertible. Changing the seed
therefore requires no new sort, and a reader can determine which row is at any position without an index.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from tabflow.functions.columns import column
from tabflow.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, splitmix64, numbers
from tabflow.llm.tasks import materialize
from tabflow.sources.frames import create_local_dataframe
from tabflow.sources.shipping import ship_package

FEISTEL_ROUNDS = 8

# `monotonically_increasing_id` stores the row's position in this many low bits, and the partition id above them.
POSITION_BITS = 33


@dataclass(frozen=True)
class Permutation:
    """A seeded pseudorandom permutation of `range(size)`."""

    size: int
    seed: int = 0

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._keys())

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return splitmix64(
            splitmix64(np.array([self.seed]))
            + np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Cycle-walk the Feistel network: its domain is a power of four, so reapply it until values are below `size`."""
        half_bits = (max(self.size - 1, 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        result = np.array(values).astype(np.uint64)
        pending = np.arange(len(values))
        if (result >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted")
        while len(pending):
            left = result[pending] >> half_bits
            right = result[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64(right + key) & mask)
            result[pending] = right << half_bits | left
            pending = pending[result[pending] >= self.size]
        return result.astype(np.int64)


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add `row_number`, `shard` and `slot` columns, replacing any existing columns with those names.

    Rows are numbered from 0 in `key` order, nulls first. Ties are broken by a hash of the whole row, and duplicate
    rows get consecutive numbers, so the result does not depend on the input partitioning. Row `n` is placed at
    `slot * shards + shard = Permutation(count, seed).forward(n)`, so shard row counts differ by at most one and slots
    are contiguous. Row contents, including null or long values, have no other effect. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    numbered_df, row_count = add_row_numbers(df.drop("shard", "slot"), key)
    ship_package(df.sparkSession)
    permute_udf = arrow_udf(
        lambda n: pa.array(Permutation(row_count, seed).forward(numbers(n))), "long"
    )
    permuted_df = numbered_df.withColumn("shard", permute_udf("row_number"))
    return permuted_df.withColumns(
        {
            "shard": (col("shard") % shards).cast("int"),
            "slot": expr(f"shard div {shards}"),
        }
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as `shard=N` and sorted by slot.

    A large shard is written by multiple tasks; its file names also sort in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def add_row_numbers(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, int]:
    """Return `df` with a consecutive `row_number`, and the row count. Only per-partition counts are collected."""
    df = df.drop("row_number")
    temp_names = [f"column_{index}" for index in range(len(df.columns))]
    hashable_cols = (
        column(name).cast("string") if "map<" in dtype else column(name)
        for name, dtype in df.dtypes
    )
    row_hash = xxhash64(*hashable_cols, *(column(name).isNull() for name in df.columns))
    keyed_df = df.select(struct(*map(column, key)), row_hash, spark_partition_id(), "*")
    # Identical rows are interchangeable, so the source partition id can safely spread them across range partitions.
    sort_cols = ["key", "content", "origin"]
    sorted_df = (
        keyed_df.toDF(*sort_cols, *temp_names)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sorted_df = materialize(
        sorted_df.select(*temp_names, monotonically_increasing_id().alias("place"))
    )
    sorted_df = sorted_df.withColumn("range", shiftright("place", POSITION_BITS))

    partition_sizes = dict(sorted(sorted_df.groupBy("range").count().collect()))
    offsets = sizes_to_offsets(
        np.array(list(partition_sizes.values()), np.int64)
    ).tolist()
    offsets_df = create_local_dataframe(
        df.sparkSession, zip(partition_sizes, offsets), "range long, first long"
    )
    row_number = col("first") + col("place") % (1 << POSITION_BITS)
    numbered_df = sorted_df.join(broadcast(offsets_df), "range").select(
        *temp_names, row_number
    )
    return numbered_df.toDF(*df.columns, "row_number"), offsets[-1]
