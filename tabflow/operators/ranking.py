"""Ranks and running totals over groups of any size.

A plain window processes a whole group in one task. Here each group is split into consecutive ranges: each range
is accumulated by its own task, and only one subtotal per range is needed to compute its starting offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    inline_outer,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tabflow.functions.columns import quoted
from tabflow.session import cut_lineage

SHUFFLE_KEY_COL = "_draw"
COPY_NUMBER_COL = "copy_number"

# Target number of rows per hash bucket. A single task sums a group's bucket sizes, so the number of buckets is
# capped at 2**MAX_BUCKET_BITS.
ROWS_PER_BUCKET = 200_000
MIN_BUCKET_BITS = 6
MAX_BUCKET_BITS = 20

COPIES_PER_TASK = 100_000

# Maximum number of 64-bit words in an ID bitmap, which bounds its broadcast size.
BITMAP_WORDS = 1 << 20


def _group(by: Sequence[str]) -> Column:
    """Pack the grouping columns into a struct. Structs compare equal on null fields, so joins on it are null-safe."""
    return struct(*map(quoted, by))


def join_groups(rows: DataFrame, lookup_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left-join a lookup table on null-safe keys. If `by` is empty, all rows match.

    The caller must ensure that `lookup_df` is small enough to broadcast.
    """
    if not by:
        lookup_array = lookup_df.agg(collect_list(struct("*"))).scalar()
        return (
            rows.withColumn("_listed", lookup_array)
            .select("*", inline_outer("_listed"))
            .drop("_listed")
        )
    keyed_df = lookup_df.withColumn("_of", _group(by)).drop(*by)
    return rows.join(broadcast(keyed_df), _group(by) == col("_of"), "left").drop("_of")


def add_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry of `sum_exprs`.

    `order_by` must be unique within a group. The summed expressions must not be null or reference the `by` columns.
    """
    amounts = {name: amount.cast("bigint") for name, amount in sum_exprs.items()}
    partitioned_df = rows.repartitionByRange(*map(quoted, [*by, *order_by])).withColumn(
        "_range", spark_partition_id()
    )
    # Range bounds are sampled, so materialize the partition assignment before the rows are read twice.
    partitioned_df = cut_lineage(
        partitioned_df.withColumn("_group", _group(by)).drop(*by)
    )

    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_group",
            "_range",
            *(
                F.sum(name).over(offset_window).alias(f"_carried_{name}")
                for name in amounts
            ),
        )
        .dropna()
    )
    # Only a range's first group can start in an earlier range, so `offsets_df` has at most one row per partition.
    with_offsets_df = partitioned_df.join(
        broadcast(offsets_df), ["_group", "_range"], "left"
    )

    running_window = Window.partitionBy("_range", "_group").orderBy(
        *map(quoted, order_by)
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Hash partitioning would put several ranges in one task and cause skew, so use the range as the partition ID.
    return with_offsets_df.repartitionById(
        partitioned_df.rdd.getNumPartitions() or 1, "_range"
    ).select(
        *(
            f"_group.{quoted(name)}" if name in by else quoted(name)
            for name in rows.columns
        ),
        *(
            (zeroifnull(f"_carried_{name}") + F.sum(amount).over(running_window)).alias(
                name
            )
            for name, amount in amounts.items()
        ),
    )


def number_copies(rows: DataFrame) -> DataFrame:
    """Add a zero-based `copy_number` that distinguishes duplicate rows.

    Duplicates are aggregated to counts before the shuffle and exploded again after it. A heavily duplicated row is
    exploded across multiple tasks.
    """
    columns = [quoted(name) for name in rows.columns]
    counts_df = rows.groupBy(*columns).agg(F.count("*").alias("_copies"))
    overflow_starts = sequence(
        lit(COPIES_PER_TASK), col("_copies") - 1, lit(COPIES_PER_TASK)
    )
    overflow_df = counts_df.filter(col("_copies") > COPIES_PER_TASK).withColumn(
        "_start", explode(overflow_starts)
    )
    # These few rows explode into many, so set the partition count explicitly or Spark would coalesce them into one.
    overflow_df = overflow_df.repartition(
        rows.sparkSession.sparkContext.defaultParallelism
    )
    chunks_df = counts_df.withColumn("_start", lit(0)).unionByName(overflow_df)
    copy_numbers = sequence(
        "_start", least(col("_start") + COPIES_PER_TASK, col("_copies")) - 1
    )
    return chunks_df.select(*columns, explode(copy_numbers).alias(COPY_NUMBER_COL))


def build_id_bitmap(rows: DataFrame, key: str) -> DataFrame:
    """Build a bitmap with a bit set for each value of the integer column `key`. Distant values may collide."""
    return rows.groupBy(_word(key).alias("_word")).agg(
        bit_or(_bit_mask(key)).alias("_bits")
    )


def filter_by_bitmap(
    rows: DataFrame, bitmap_df: DataFrame, key: str, marked: bool = True
) -> DataFrame:
    """Keep the rows whose `key` bit is set in `bitmap_df`, or the other rows if `marked` is false.

    The bitmap comes from `build_id_bitmap` and is broadcast to avoid a shuffle.
    """
    is_bit_set = (_word(key) == col("_word")) & (
        _bit_mask(key).bitwiseAND(col("_bits")) != 0
    )
    return rows.join(
        broadcast(bitmap_df), is_bit_set, "left_semi" if marked else "left_anti"
    )


def _word(key: str) -> Column:
    return expr(f"pmod(shiftright(zeroifnull({quoted(key)}), 6), {BITMAP_WORDS})")


def _bit_mask(key: str) -> Column:
    return expr(f"shiftleft(1L, int(zeroifnull({quoted(key)}) & 63))")


def number_duplicates_by_id(rows: DataFrame, key: str) -> DataFrame:
    """Add `copy_number` like `number_copies`, optimized for a wide table whose integer `key` is mostly unique.

    Duplicates are detected on the key column alone, and only the candidate duplicate rows are shuffled.
    """
    duplicate_bitmap_df = cut_lineage(
        build_id_bitmap(rows.groupBy(quoted(key)).count().filter("count > 1"), key)
    )
    unique_df = filter_by_bitmap(
        rows, duplicate_bitmap_df, key, marked=False
    ).withColumn(COPY_NUMBER_COL, lit(0).cast("bigint"))
    return unique_df.unionByName(
        cut_lineage(number_copies(filter_by_bitmap(rows, duplicate_bitmap_df, key)))
    )


def draw(key: Sequence[str], seed: int, salt: str) -> Column:
    """Build a sort key for a seeded random shuffle that depends on no columns other than the unique `key`.

    Different salts give independent shuffles. The key itself breaks ties on hash collisions.
    """
    key_cols = [quoted(name) for name in key]
    return struct(
        xxhash64(lit(f"{salt}:{seed}"), *key_cols).alias("hash"),
        struct(*key_cols).alias("key"),
    )


def _assign_hash_buckets(
    keyed_df: DataFrame, by: Sequence[str], max_group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Bucket rows by the leading bits of the shuffle key's hash, which gives even ranges without sampling.

    Returns the rows with their group and bucket, and each bucket's row count `_rows` and start offset `_before`.
    """
    bucket_bits = min(
        max((max_group_size // ROWS_PER_BUCKET).bit_length(), MIN_BUCKET_BITS),
        MAX_BUCKET_BITS,
    )
    bucketed_df = keyed_df.withColumns(
        {
            "_group": _group(by),
            "_bucket": shiftright(f"{SHUFFLE_KEY_COL}.hash", 64 - bucket_bits),
        }
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy("_group").orderBy("_bucket")
    )
    bucket_sizes_df = bucketed_df.groupBy("_group", "_bucket").agg(
        F.count("*").alias("_rows")
    )
    return bucketed_df, bucket_sizes_df.withColumn(
        "_before", cumulative_count - col("_rows")
    )


def assign_shuffled_positions(
    rows: DataFrame, shuffle_key: Column, max_group_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a contiguous, zero-based `position` within each group, ordered by a `shuffle_key` from `draw`.

    `max_group_size` only affects the number of buckets, not the result.
    """
    bucketed_df, offsets_df = _assign_hash_buckets(
        rows.withColumn(SHUFFLE_KEY_COL, shuffle_key), by, max_group_size
    )
    with_offsets_df = bucketed_df.join(offsets_df, ["_group", "_bucket"])
    position = (
        col("_before")
        + row_number().over(
            Window.partitionBy("_group", "_bucket").orderBy(SHUFFLE_KEY_COL)
        )
        - 1
    )
    return with_offsets_df.select(
        *map(quoted, rows.columns), position.alias("position")
    )


def shuffle_and_range_partition(
    rows: DataFrame, shuffle_key: Column, total: int
) -> DataFrame:
    """Add `position` like `assign_shuffled_positions` to a whole table of `total` rows, range-partitioned in order."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df, offsets_df = _assign_hash_buckets(
        rows.withColumn(SHUFFLE_KEY_COL, shuffle_key), [], total
    )
    partition_id = expr(f"int(_before div {total // num_partitions + 1}) as _stretch")
    # Safe to broadcast: there are at most 2**MAX_BUCKET_BITS buckets.
    with_offsets_df = bucketed_df.join(
        broadcast(offsets_df.select("_bucket", "_before", partition_id)), "_bucket"
    )
    position = (
        col("_before")
        + row_number().over(
            Window.partitionBy("_stretch", "_bucket").orderBy(SHUFFLE_KEY_COL)
        )
        - 1
    )
    return with_offsets_df.repartitionById(num_partitions, "_stretch").select(
        *map(quoted, rows.columns), position.alias("position")
    )


def lookup_shuffle_keys(
    rows: DataFrame,
    shuffle_key: Column,
    positions_df: DataFrame,
    max_group_size: int,
    by: Sequence[str],
) -> DataFrame:
    """Look up the shuffle key at each group and `position` in `positions_df` and add it as a column.

    Only buckets containing a requested position are sorted. `positions_df` must be small enough to broadcast.
    """
    bucketed_df, offsets_df = _assign_hash_buckets(
        rows.select(*map(quoted, by), shuffle_key.alias(SHUFFLE_KEY_COL)),
        by,
        max_group_size,
    )
    candidate_buckets_df = join_groups(
        offsets_df.select("*", "_group.*"), positions_df, by
    ).drop(*by)
    matched_buckets_df = candidate_buckets_df.filter(
        "position >= _before and position < _before + _rows"
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("_group", "position").orderBy(SHUFFLE_KEY_COL)
    )
    return (
        bucketed_df.join(broadcast(matched_buckets_df), ["_group", "_bucket"])
        .withColumn("_place", rank_in_bucket)
        .filter("_before + _place - 1 = position")
        .select(*map(quoted, positions_df.columns), SHUFFLE_KEY_COL)
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows per group with a one-based rank `place`. Tasks shuffle only their local top rows."""
    rank = row_number().over(Window.partitionBy(*map(quoted, by)).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= count)


def first_n_rows(rows: DataFrame, sort_key: Column, count: int) -> DataFrame:
    """Return the first `count` rows of the whole table by a unique `sort_key`, with a one-based `position`."""
    top_df = (
        rows.select(sort_key.alias("order"), struct("*").alias("row"))
        .orderBy("order")
        .limit(count)
    )
    collected_df = top_df.agg(
        sort_array(collect_list(struct("order", "row"))).alias("chosen")
    )
    return collected_df.select(posexplode("chosen")).select(
        (col("pos") + 1).alias("position"), "col.row.*"
    )
