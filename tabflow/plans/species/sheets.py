"""Parse the manually entered field sheets and load them into the raw and clean tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from tabflow.functions.numbers import parse_float
from tabflow.functions.text import parse_text
from tabflow.operators.batches import assert_row_count
from tabflow.operators.shaping import drop_empty_rows, drop_incomplete_rows
from tabflow.sources.frames import read_dataset
from tabflow.sources.workspace import Workspace

log = logging.getLogger(__name__)

LABEL = "species"
MEASUREMENTS = ("bill_length_mm", "bill_depth_mm", "flipper_length_mm", "body_mass_g")
CATEGORIES = ("island", "sex")
FEATURES = (*MEASUREMENTS, *CATEGORIES)

SCHEMA = (
    "record_id bigint, species string, island string, bill_length_mm double, bill_depth_mm double, "
    "flipper_length_mm double, body_mass_g double, sex string"
)


def parse_sheets(sheets_df: DataFrame) -> DataFrame:
    """Trim whitespace, convert missing-value tokens to null, and parse the measurements, allowing decimal commas."""
    text_columns = {name: parse_text(col(name)) for name in (LABEL, *CATEGORIES)}
    return sheets_df.withColumns(
        text_columns | {name: parse_float(col(name)) for name in MEASUREMENTS}
    )


def read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sheets(read_dataset(spark, data_dir, "penguin_sheets"))


def reload_tables(workspace: Workspace, sheets_df: DataFrame) -> DataFrame:
    """Reload the raw table with rows that have a measurement, and the clean table with those that also have a species.

    Verifies both row counts after writing and returns the clean rows. Imputation is left to the models.
    """
    observation = Observation()
    measured_df = drop_empty_rows(parse_sheets(sheets_df), MEASUREMENTS)
    measured_df = measured_df.observe(
        observation, count("*").alias("measured"), count(LABEL).alias("labelled")
    )
    raw_df = (
        workspace.table("penguins_raw")
        .create_if_absent(SCHEMA)
        .reload(measured_df)
        .read()
    )
    clean_df = (
        workspace.table("penguins_clean")
        .create_if_absent(SCHEMA)
        .reload(drop_incomplete_rows(raw_df, [LABEL]))
        .read()
    )
    total_count = sheets_df.count()
    inserted_count = raw_df.count()
    assert_row_count("penguins_raw", inserted_count, observation.get["measured"])
    assert_row_count("penguins_clean", clean_df.count(), observation.get["labelled"])
    log.info(
        "Of %d rows, %d were inserted and %d skipped",
        total_count,
        inserted_count,
        total_count - inserted_count,
    )
    return clean_df


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the clean table: the parsed rows that have a species and at least one measurement."""
    return reload_tables(
        Workspace.fresh(spark), read_dataset(spark, data_dir, "penguin_sheets")
    )
