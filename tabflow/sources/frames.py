"""Helpers for reading input datasets and creating small DataFrames from in-memory data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabflow.session import apply_tuning_defaults

# Split a large backlog into multiple micro-batches so that an interruption does not lose all progress.
BYTES_PER_BATCH = 1 << 40


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return apply_tuning_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def stream_dataset(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a stream of existing and newly added files."""
    # The file source requires a plain path to be a directory, whereas a glob can also match a single file.
    return stream_parquet(
        spark, f"{data_dir}/{{{name}.parquet}}", schema, files_per_batch
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files, limiting each micro-batch to `files_per_batch` if set, otherwise to `BYTES_PER_BATCH`."""
    rate_limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    )
    return (
        apply_tuning_defaults(spark)
        .readStream.schema(schema)
        .option(*rate_limit)
        .parquet(path)
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition `df` to one partition per core if it has fewer; otherwise return it unchanged.

    The shuffle is worthwhile when downstream per-row processing is much more expensive than the scan.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def create_local_dataframe(
    spark: SparkSession,
    rows: Iterable[Sequence[Any] | Mapping[str, Any]],
    schema: StructType | str,
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, embedded in the query plan so that reads need no Python worker."""
    schema = as_schema(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
