"""Load the raw and clean training tables as named tables in two separate databases."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabflow.operators.batches import union_results
from tabflow.operators.profiling import list_columns
from tabflow.plans.readmission.cleaning import CLEAN_TABLE, clean_encounters
from tabflow.plans.readmission.schema import IDENTIFIERS
from tabflow.session import cut_lineage
from tabflow.sources.catalogs import Catalog, Warehouse
from tabflow.sources.frames import read_dataset, repartition_to_cores

log = logging.getLogger(__name__)

RAW_TABLE = "train_raw"


def load_tables(
    encounters_df: DataFrame, raw_db: Warehouse, clean_db: Warehouse
) -> tuple[int, int]:
    """Recreate the raw table from the encounters, rebuild the clean table from it, and return both row counts."""
    raw_count = raw_db.replace(RAW_TABLE, encounters_df)
    raw_df = raw_db.read(encounters_df.sparkSession, RAW_TABLE, split_by="encounter_id")
    # Cleaning scans its input many times, so checkpoint a JDBC source to read from the database only once.
    cleaned = clean_encounters(
        raw_df if isinstance(raw_db, Catalog) else cut_lineage(raw_df)
    )
    clean_count = clean_db.replace(CLEAN_TABLE, cleaned.rows.drop(*IDENTIFIERS))
    log.info(
        "Cleaned %d rows to %d and removed %d",
        raw_count,
        clean_count,
        raw_count - clean_count,
    )
    return raw_count, clean_count


def report_loaded_columns(
    spark: SparkSession,
    data_dir: str,
    raw_db: Warehouse | None = None,
    clean_db: Warehouse | None = None,
) -> DataFrame:
    """Load the encounters, by default into two new catalog databases, and list the columns of both tables."""
    raw_db = raw_db or Catalog.fresh(spark, "readmission_raw")
    clean_db = clean_db or Catalog.fresh(spark, "readmission_clean")
    load_tables(
        repartition_to_cores(read_dataset(spark, data_dir, "encounters")),
        raw_db,
        clean_db,
    )
    tables = {
        RAW_TABLE: raw_db.read(spark, RAW_TABLE, "encounter_id"),
        CLEAN_TABLE: clean_db.read(spark, CLEAN_TABLE),
    }
    return union_results(
        list_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
