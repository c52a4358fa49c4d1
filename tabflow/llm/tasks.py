"""Helpers for running vectorized code on size-bounded batches in Spark tasks and materializing the results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabflow.functions.columns import column
from tabflow.llm.arrays import sizes_to_offsets, numbers, runs
from tabflow.llm.texts import TextBatch
from tabflow.session import get_shared_dir, apply_tuning_defaults
from tabflow.sources.frames import as_schema
from tabflow.sources.shipping import ship_package

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

# Vectorized code needs dozens of bytes of memory per byte of text, so text is processed in slices of about this size.
SLICE_BYTES = 1 << 20

_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 23,
    "parquet.page.size.row.check.min": 1,
}


def text_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(column(col_name).cast("binary"), lit(b""))


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length(text_bytes()))).first()[0] or 0


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing the count explicitly stops Spark from coalescing partitions that are small but expensive to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def map_in_arrow(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields sequences of columns in `schema` order."""
    spark = apply_tuning_defaults(df.sparkSession)
    schema = as_schema(schema)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)
    ship_package(spark)

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # The Python worker outlives the task and runs alongside the executor, so release unused memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to about `limit`, without splitting any item."""
    for start, count in zip(*runs(sizes_to_offsets(sizes)[:-1] // limit)):
        yield slice(start, start + count)


def text_slices(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Split batches into slices of about `limit` bytes of `text`, yielding each slice with its `TextBatch`."""
    for batch in batches:
        for row_slice in slice_by_size(
            numbers(pc.binary_length(batch["text"]).fill_null(0)), limit
        ):
            yield batch[row_slice], TextBatch.of(batch[row_slice]["text"])


def map_texts(
    docs: DataFrame,
    func: Callable[[TextBatch], Columns],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply `func` to the texts in `docs`, returning one row per input row.

    The output has the `keep` columns followed by the `schema` columns, which replace any of the same name.
    """
    result_schema = as_schema(schema)
    passthrough_cols = [
        column(name) for name in keep if name.lower() not in result_schema.names
    ]
    aliased_cols = (
        col.alias(f"kept_{index}") for index, col in enumerate(passthrough_cols)
    )

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch, texts in text_slices(batches):
            yield [*batch.columns[1:], *func(texts)]

    fields = [*docs.select(*passthrough_cols).schema, *result_schema]
    return map_in_arrow(
        docs.select(text_bytes().alias("text"), *aliased_cols),
        process_batches,
        StructType(fields),
    )


def rebatch_by_group(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `keys` so that no group spans two batches. The caller must bound the group size."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = runs(*(numbers(batch[key]) for key in keys))[0][-1]
        if last_group_start or (
            pending and any(pending[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def bounded_sample(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by `hash_col`, prefiltering so only a few times that many are shuffled."""
    candidates = df.withColumn("_draw", hash_col).where(
        pmod("_draw", lit(max(df.count(), 1))) < 4 * max_rows
    )
    return candidates.distinct().orderBy("_draw").limit(max_rows).drop("_draw")


def new_scratch_path(df: DataFrame) -> str:
    """Return a unique path in the application's shared directory."""
    return f"{get_shared_dir(df.sparkSession)}/corpus-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared directory and read it back.

    The result is computed once, survives executor loss and supports column pruning.
    """
    path = new_scratch_path(df)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like `materialize`, but bucket by `key` so that a join on it shuffles only the other side.

    Tuned for rows of about a megabyte, which are written and read in small row groups.
    """
    spark = df.sparkSession
    table_name = f"tabflow_{uuid.uuid4().hex}"
    options = {
        "path": new_scratch_path(df),
        "compression": "zstd",
        **_SMALL_ROW_GROUP_OPTIONS,
    }
    df.write.bucketBy(get_shuffle_partitions(df), key).options(**options).saveAsTable(
        table_name, "parquet"
    )
    try:
        return spark.table(table_name)
    finally:
        # The DataFrame retains the bucketing metadata, and dropping an external table leaves its files in place.
        spark.sql(f"DROP TABLE {table_name}")
