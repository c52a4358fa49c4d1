"""Parse the schemaless feature maps in readmission requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, when

from tabflow.functions.documents import extract_json_string
from tabflow.functions.numbers import parse_decimal
from tabflow.ml.cleaners import PlaceholderCleaner
from tabflow.ml.features import Preprocessor
from tabflow.ml.stage import load_stage, save_snapshot
from tabflow.operators.cleaning import UNKNOWN_CATEGORY
from tabflow.operators.envelopes import parse_feature_maps
from tabflow.operators.profiling import find_unseen_values
from tabflow.operators.shaping import (
    replace_with_null,
    coerce_numeric,
    build_coercion_report,
    fill_constants,
)
from tabflow.plans.readmission.schema import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from tabflow.plans.serving import read_requests
from tabflow.session import cut_lineage
from tabflow.sources.frames import read_dataset
from tabflow.sources.workspace import Workspace


def extract_request_features(
    requests: DataFrame, any_value_as_text: bool = False
) -> DataFrame:
    """Add a `usable` flag and one column per training feature, null where the value is missing or invalid.

    Numeric features accept JSON numbers or numeric strings. Text features must be JSON strings unless
    `any_value_as_text` is set.
    """

    def parse_feature(position: int, name: str) -> Column:
        raw_value = get("sent", position)
        if name in NUMERIC_FEATURES:
            return parse_decimal(raw_value.cast("string"))
        return raw_value if any_value_as_text else extract_json_string(raw_value)

    parsed_df = parse_feature_maps(
        requests, FEATURES, "string" if any_value_as_text else "variant"
    )
    features = {
        name: parse_feature(position, name) for position, name in enumerate(FEATURES)
    }
    return parsed_df.withColumns({"usable": col("sent").isNotNull(), **features}).drop(
        "sent"
    )


def flatten_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid requests into the training columns, filling nulls with 'Unknown' or 0. Quarantine the rest."""
    parsed_df = extract_request_features(
        read_requests(spark, data_dir, "readmission"), any_value_as_text=True
    )
    parsed_df = cut_lineage(
        parsed_df.withColumn("body", when(~col("usable"), col("body")))
    )
    quarantine_table = Workspace.fresh(spark).table("readmission_rejected_requests")
    quarantine_table.replace(
        parsed_df.filter("not usable").select("request_id", "body")
    )
    return fill_constants(
        replace_with_null(parsed_df.filter("usable").select("request_id", *FEATURES)),
        UNKNOWN_CATEGORY,
        0,
    )


def _read_raw_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request with its raw feature values as strings."""
    parsed_df = parse_feature_maps(
        read_requests(spark, data_dir, "readmission"), FEATURES, "string"
    )
    valid_df = cut_lineage(parsed_df.select("request_id", "sent")).filter(
        "sent is not null"
    )
    return valid_df.selectExpr(
        "request_id",
        *(f"sent[{position}] as {name}" for position, name in enumerate(FEATURES)),
    )


def coerce_requests(
    spark: SparkSession, data_dir: str, force: bool = False
) -> DataFrame:
    """Return valid requests with all-numeric features cast to numbers. With `force`, cast every feature."""
    return coerce_numeric(_read_raw_feature_values(spark, data_dir), FEATURES, force)


def report_feature_coercion(
    spark: SparkSession, data_dir: str, force: bool = False
) -> DataFrame:
    """Count missing, numeric and non-numeric values per feature, and write the coerced requests to a table."""
    raw_df = _read_raw_feature_values(spark, data_dir)
    report_df = cut_lineage(build_coercion_report(raw_df, FEATURES))
    columns_to_coerce = [
        row.column_name for row in report_df.collect() if force or row.is_numeric
    ]
    Workspace.fresh(spark).table("readmission_coerced_requests").replace(
        coerce_numeric(raw_df, columns_to_coerce, force=True)
    )
    return report_df


def find_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in the requests that never appear in the corresponding encounters column."""
    features_df = replace_with_null(
        extract_request_features(read_requests(spark, data_dir, "readmission")),
        columns=TEXT_FEATURES,
    )
    unseen_df = find_unseen_values(
        read_dataset(spark, data_dir, "encounters"),
        features_df,
        TEXT_FEATURES,
        "request_id",
    )
    return unseen_df.withColumnsRenamed(
        {
            "value": "unseen_value",
            "row_count": "requests",
            "first_id": "first_request_id",
        }
    )


def build_scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, encode and scale each valid request into 47 features with a saved preprocessor fitted on encounters."""
    preprocessor = Preprocessor(
        FEATURES, "ordinal", cleaners=[PlaceholderCleaner(TEXT_FEATURES)]
    )
    fitted = preprocessor.fit(read_dataset(spark, data_dir, "encounters"))
    reloaded = load_stage(
        save_snapshot(fitted, Workspace.fresh(spark).root / "preparation")
    )
    valid_df = extract_request_features(
        read_requests(spark, data_dir, "readmission")
    ).filter("usable")
    return reloaded.transform(valid_df).select("request_id", "features")
