"""Join helpers that handle key skew and avoid shuffling document text unnecessarily."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tabflow.llm.tasks import text_bytes
from tabflow.operators.ranking import filter_by_bitmap, build_id_bitmap

# A key is hot if it has at least 1 / HEAVY_KEYS of the rows, so at most this many keys are broadcast.
HEAVY_KEYS = 100_000


def row_key() -> Column:
    """Return a composite key of id and text hash that identifies a document even if `doc_id` is null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_bytes()).alias("text_hash"),
    )


def lookup_documents(docs: DataFrame, names: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `doc_id` in `names`, matching its text against the given `text_hash`."""
    joined = docs.join(
        names.select("doc_id", col("text_hash").alias("_named_hash")), "doc_id"
    )
    # Compare with XOR: an equality would become a join key, and deduplicating would then shuffle the texts again.
    matched = joined.filter(xxhash64(text_bytes()).bitwiseXOR(col("_named_hash")) == 0)
    return matched.drop("_named_hash").dropDuplicates(["doc_id"])


def join_counted(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    count: Column,
    total: int,
    most: int = HEAVY_KEYS,
) -> DataFrame:
    """Inner-join `rows` to `per_key`, which has one row per key, handling key skew.

    `count` gives each key's frequency among the `total` rows. Up to `most` hot keys use a broadcast join, so their rows
    are not shuffled; the remaining keys use a shuffle join.
    """
    is_hot = count >= total / most
    hot_keys = per_key.filter(is_hot)
    cold_rows = rows.join(broadcast(hot_keys.select(key)), key, "left_anti")
    return rows.join(broadcast(hot_keys), key).unionByName(
        cold_rows.join(per_key.filter(~is_hot), key)
    )


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose integer `key` is in `keys_df`, without a shuffle. Bitmap collisions cause false positives."""
    return filter_by_bitmap(rows, build_id_bitmap(keys_df, key), key)
