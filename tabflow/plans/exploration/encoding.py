"""Standalone categorical encoding steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains

from tabflow.ml.cleaners import CategoryCleaner
from tabflow.ml.stage import load_stage, save_snapshot
from tabflow.ml.vocabulary import Vocabulary
from tabflow.operators.cells import text_columns
from tabflow.operators.validation import TextField, validate_request_bodies
from tabflow.plans.cover import schema as cover
from tabflow.plans.serving import read_requests
from tabflow.plans.species import sheets
from tabflow.sources.frames import read_dataset, repartition_to_cores
from tabflow.sources.workspace import Workspace

MISSING_CATEGORY = "missing"


def cleaned_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase each penguin record's island and sex, filling missing values with a placeholder."""
    cleaner = load_stage(
        save_snapshot(
            CategoryCleaner(sheets.CATEGORIES), Workspace.fresh(spark).root / "cleaner"
        )
    )
    return cleaner.transform(read_dataset(spark, data_dir, "penguin_sheets")).select(
        "record_id", *sheets.CATEGORIES
    )


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the encounters' string columns as indices into their sorted vocabularies."""
    encounters_df = repartition_to_cores(read_dataset(spark, data_dir, "encounters"))
    string_columns = text_columns(encounters_df)
    vocabulary = load_stage(
        save_snapshot(
            Vocabulary.fit(encounters_df, string_columns),
            Workspace.fresh(spark).root / "vocabulary",
        )
    )
    return vocabulary.transform(encounters_df.select("encounter_id", *string_columns))


def request_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each forest-cover request's categorical fields using vocabularies fitted on the raw table."""
    vocabulary = Vocabulary.fit(
        read_dataset(spark, data_dir, "cover_raw").fillna(MISSING_CATEGORY),
        cover.CATEGORICAL_COLUMNS,
    )
    validated_df = validate_request_bodies(
        read_requests(spark, data_dir, "cover"),
        [TextField(name) for name in cover.CATEGORICAL_COLUMNS],
    )
    well_formed_df = validated_df.filter(~array_contains("problems", "body")).fillna(
        MISSING_CATEGORY, cover.CATEGORICAL_COLUMNS
    )
    return vocabulary.indicators(well_formed_df).select("request_id", "width", "active")
