"""Load forest-cover data into named catalog or relational database tables that other tools can query."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabflow.operators.envelopes import parse_batches
from tabflow.operators.shaping import conform_columns
from tabflow.plans.cover import schema
from tabflow.plans.cover.cleaning import RECIPE
from tabflow.plans.cover.ingest import numbered_rows
from tabflow.session import cut_lineage
from tabflow.sources.catalogs import Catalog, Warehouse
from tabflow.sources.frames import as_schema, read_dataset

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    appended_rows: int
    clean_rows: int


def refresh_tables(
    warehouse: Warehouse,
    fetches_df: DataFrame,
    initial_df: DataFrame,
    raw_table: str = schema.RAW_TABLE,
    clean_table: str = schema.CLEAN_TABLE,
) -> LoadResult:
    """Append rows from new, valid fetches to the raw table with increasing IDs, then rebuild the clean table.

    The raw table is seeded from `initial_df` if it does not exist. The load is idempotent: a rerun appends nothing.
    """
    spark = fetches_df.sparkSession
    raw_schema = as_schema(schema.RAW_SCHEMA)
    if not warehouse.exists(spark, raw_table):
        warehouse.reload(
            raw_table, conform_columns(initial_df, raw_schema.names), raw_schema
        )
    raw_df = warehouse.read(spark, raw_table, split_by="id")
    loaded_ids_df = (
        raw_df.filter(col("fetch_id") >= fetches_df.agg(F.min("fetch_id")).first()[0])
        .select("fetch_id")
        .distinct()
    )
    new_batches_df = parse_batches(
        fetches_df.join(loaded_ids_df, "fetch_id", "left_anti").dropDuplicates(
            ["fetch_id"]
        )
    )
    valid_batches_df = cut_lineage(new_batches_df.select("fetch_id", "batch")).filter(
        "batch is not null"
    )
    new_rows_df, new_row_count = numbered_rows(
        valid_batches_df, raw_df.agg(F.max("id")).first()[0] or 0
    )
    if new_row_count:
        warehouse.append(raw_table, new_rows_df, unit="fetch_id")

    values_df = warehouse.read(spark, raw_table, split_by="id").select(
        col("id").alias("first_id"), *schema.VALUE_COLUMNS
    )
    # Cleaning scans its input many times, so materialize it to avoid re-reading from the database.
    values_df = values_df if isinstance(warehouse, Catalog) else cut_lineage(values_df)
    clean_df = RECIPE.fit(values_df).apply(values_df, row_id="first_id")
    result = LoadResult(
        new_row_count,
        warehouse.reload(clean_table, clean_df, schema.CLEAN_VALUES_SCHEMA),
    )
    log.info(
        "Appended %d rows to %s and stored %d in %s",
        new_row_count,
        raw_table,
        result.clean_rows,
        clean_table,
    )
    return result


def refreshed_clean_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    raw_table: str = schema.RAW_TABLE,
    clean_table: str = schema.CLEAN_TABLE,
) -> DataFrame:
    """Load the archived fetches into `warehouse` (a new catalog database by default) and return the clean table."""
    warehouse = warehouse or Catalog.fresh(spark, "cover")
    fetches_df, initial_df = (
        read_dataset(spark, data_dir, name) for name in ("cover_batches", "cover_raw")
    )
    refresh_tables(warehouse, fetches_df, initial_df, raw_table, clean_table)
    raw_row_count = lit(warehouse.read(spark, raw_table, split_by="id").count()).cast(
        "bigint"
    )
    return warehouse.read(spark, clean_table, split_by="first_id").withColumn(
        "raw_rows", raw_row_count
    )
