"""Table and column profiling. The number of scans does not grow with the number of columns."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from tabflow.functions.columns import constant, quoted
from tabflow.functions.numbers import percent
from tabflow.functions.text import MISSING_SENTINEL
from tabflow.operators.cells import (
    commonest,
    count_values,
    column_name_at,
    unpivot_numeric_columns,
    get_numeric_columns,
    text_columns,
)
from tabflow.operators.outliers import SKETCH_ACCURACY
from tabflow.operators.quantiles import compute_column_quantiles
from tabflow.operators.ranking import (
    draw,
    filter_by_bitmap,
    first_n_rows,
    build_id_bitmap,
)
from tabflow.operators.splits import DEFAULT_SEED
from tabflow.sources.frames import create_local_dataframe

log = logging.getLogger(__name__)

# 2**16 HyperLogLog registers give distinct counts a standard error of 0.4%.
DISTINCT_SKETCH_BITS = 16


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the table's dimensions and a breakdown of its columns by data type."""
    integer_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    string_columns = text_columns(df)
    return df.agg(
        F.count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        lit(len(integer_columns)).alias("integer_columns"),
        lit(len(float_columns)).alias("float_columns"),
        lit(len(string_columns)).alias("text_columns"),
        lit(
            len(df.columns)
            - len(integer_columns)
            - len(float_columns)
            - len(string_columns)
        ).alias("other_columns"),
        constant(
            [name for name in df.columns if name in integer_columns + float_columns],
            "array<string>",
        ).alias("numeric_names"),
        constant(string_columns, "array<string>").alias("text_names"),
    )


def list_columns(df: DataFrame) -> DataFrame:
    """Return each column's zero-based `position`, `kind` ('numeric' or 'text'), row count and null count."""
    non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts_df = df.selectExpr(
        "count(*) as row_count", f"array({non_null_counts_sql}) as present"
    )
    name = column_name_at(df.columns, "position")
    return counts_df.select(
        "row_count", posexplode("present").alias("position", "present")
    ).select(
        name.alias("column_name"),
        "position",
        when(name.isin(get_numeric_columns(df)), "numeric")
        .otherwise("text")
        .alias("kind"),
        "row_count",
        (col("row_count") - col("present")).alias("null_count"),
    )


def summarize_tables(
    spark: SparkSession, readers: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Return each table's current row and column counts. Unreadable tables are logged and flagged without raising."""
    summaries = []
    for name, read in readers.items():
        try:
            df = read()
            summaries.append((name, True, df.count(), len(df.columns)))
        except (OSError, PySparkException, Py4JJavaError) as error:
            log.warning("Table %s cannot be read: %s", name, error)
            summaries.append((name, False, None, None))
    return create_local_dataframe(
        spark,
        summaries,
        "table_name string, readable boolean, row_count bigint, column_count int",
    )


def preview_rows(
    df: DataFrame, key: Sequence[str], count: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the first `count` rows by the unique `key` (kind 'head') and `count` random rows (kind 'sample')."""
    head_df = first_n_rows(df, struct(*map(quoted, key)), count).select(
        lit("head").alias("kind"), "*"
    )
    sample_df = first_n_rows(df, draw(key, seed, "preview"), count).select(
        lit("sample").alias("kind"), "*"
    )
    return head_df.unionByName(sample_df)


def count_duplicates(df: DataFrame, id_columns: Collection[str]) -> DataFrame:
    """Count duplicate rows, excluding first occurrences, for the scopes 'all_columns' and 'without_ids'.

    Row hashes are counted first, so only candidate duplicates are shuffled and compared in full.
    """
    non_id_columns = [quoted(name) for name in df.columns if name not in id_columns]
    hashed_df = df.withColumn("_hash", xxhash64(lit(0), *non_id_columns))
    duplicate_hash_bitmap = build_id_bitmap(
        hashed_df.groupBy("_hash").count().filter("count > 1"), "_hash"
    )
    candidates_df = filter_by_bitmap(hashed_df, duplicate_hash_bitmap, "_hash")
    full_row_counts_df = candidates_df.groupBy(*map(quoted, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    non_id_counts_df = full_row_counts_df.groupBy(*non_id_columns).agg(
        F.sum("_copies").alias("_copies"), F.count("*").alias("_variants")
    )
    duplicate_counts_df = non_id_counts_df.agg(
        zeroifnull(F.sum(col("_copies") - col("_variants"))).alias("all_columns"),
        zeroifnull(F.sum(col("_copies") - 1)).alias("without_ids"),
    )
    totals_df = df.agg(F.count("*").alias("total_rows")).crossJoin(duplicate_counts_df)
    return totals_df.unpivot(
        "total_rows", ["all_columns", "without_ids"], "scope", "duplicate_rows"
    ).select(
        "scope",
        "total_rows",
        "duplicate_rows",
        percent(col("duplicate_rows"), col("total_rows")).alias("duplicate_percent"),
    )


def compute_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count of each non-null value and its percentage of the column's non-null values."""
    counts_df = count_values(df, columns).dropna(subset=["column_name", "value"])
    totals_df = counts_df.groupBy("column_name").agg(F.sum("row_count").alias("cells"))
    share_percent = percent(col("row_count"), col("cells"))
    # `totals_df` has one row per column, so it is small enough to broadcast.
    return counts_df.join(broadcast(totals_df), "column_name").select(
        "column_name",
        col("value").alias("category"),
        "row_count",
        share_percent.alias("share_percent"),
    )


def compute_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank columns by exact distinct count, and list the values of constant and binary columns."""
    distinct_count = F.count("value")
    min_max_values = array_distinct(array(F.min("value"), F.max("value")))
    stats_df = (
        count_values(df, columns)
        .groupBy("column_name")
        .agg(distinct_count, when(distinct_count.between(1, 2), min_max_values))
    )
    cardinalities = dict.fromkeys(columns, (0, None)) | {
        name: (count, values) for name, count, values in stats_df.collect()
    }
    ranked = sorted(cardinalities.items(), key=lambda item: -item[1][0])
    return create_local_dataframe(
        df.sparkSession,
        [
            (name, count, rank, count == 1, count == 2, values)
            for rank, (name, (count, values)) in enumerate(ranked, 1)
        ],
        "column_name string, distinct_count bigint, place int, is_constant boolean, is_binary boolean, "
        "few_values array<string>",
    )


def _create_column_names_df(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return create_local_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )


def describe_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null and '?' counts, their combined percentage, distinct count, and mode with its count."""
    value, count = col("value"), col("row_count")
    null_count = F.sum(when(value.isNull(), count).otherwise(0))
    sentinel_count = F.sum(when(value == MISSING_SENTINEL, count).otherwise(0))
    stats_df = (
        count_values(df, columns)
        .groupBy("column_name")
        .agg(
            null_count.alias("null_count"),
            sentinel_count.alias("sentinel_count"),
            percent(null_count + sentinel_count, F.sum(count)).alias("missing_percent"),
            F.count(value).alias("distinct_count"),
            commonest(value, count).alias("top_value"),
            F.max(when(value.isNotNull(), count)).alias("top_count"),
        )
    )
    summary_df = _create_column_names_df(df, columns).join(
        stats_df, "column_name", "left"
    )
    return summary_df.fillna(0, ["null_count", "sentinel_count", "distinct_count"])


def _summary_aggregates() -> list:
    return [
        F.count("value").alias("value_count"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("deviation"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    ]


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    quantiles = compute_column_quantiles(df, columns, [0.25, 0.5, 0.75])
    quartiles_df = create_local_dataframe(
        df.sparkSession,
        [
            (name, *(quantiles[name].values if name in quantiles else [None] * 3))
            for name in columns
        ],
        "column_name string, q1 double, median double, q3 double",
    )
    stats_df = (
        unpivot_numeric_columns(df, columns)
        .groupBy("column_name")
        .agg(*_summary_aggregates())
    )
    return quartiles_df.join(stats_df, "column_name", "left").fillna(0, ["value_count"])


def describe_numeric_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate `describe_numeric` in a single scan, using fixed-size sketches for quartiles and a distinct count."""
    # Adding zero normalizes -0.0 to 0.0 so that both hash to the same value.
    distinct_estimate = hll_sketch_estimate(
        hll_sketch_agg(xxhash64(col("value") + 0.0), DISTINCT_SKETCH_BITS)
    )
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], SKETCH_ACCURACY)
    stats_df = (
        unpivot_numeric_columns(df, columns)
        .groupBy("column_name")
        .agg(
            *_summary_aggregates(),
            distinct_estimate.alias("distinct_estimate"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(["q1", "median", "q3"])
            ),
        )
    )
    summary_df = _create_column_names_df(df, columns).join(
        stats_df, "column_name", "left"
    )
    return summary_df.fillna(0, ["value_count", "distinct_estimate"])


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with missing and distinct counts, plus the mode (text) or summary stats (numeric)."""
    numeric_columns = get_numeric_columns(df)
    is_text = ~col("column_name").isin(numeric_columns)
    profile_df = describe_values(df, df.columns).join(
        describe_numeric(df, numeric_columns), "column_name", "left"
    )
    return profile_df.select(
        "column_name",
        when(is_text, "text").otherwise("numeric").alias("kind"),
        *["null_count", "sentinel_count", "missing_percent", "distinct_count"],
        *(when(is_text, col(name)).alias(name) for name in ["top_value", "top_count"]),
        *["mean", "deviation", "minimum", "q1", "median", "q3", "maximum"],
    )


def find_unseen_values(
    reference_df: DataFrame, incoming_df: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Return each column's values in `incoming_df` but not in `reference_df`, with their count and lowest `row_id`."""
    unpivoted_df = incoming_df.unpivot(
        row_id, [quoted(name) for name in columns], "column_name", "value"
    ).dropna(subset="value")
    incoming_counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count"), F.min(row_id).alias("first_id")
    )
    return incoming_counts_df.join(
        count_values(reference_df, columns), ["column_name", "value"], "left_anti"
    )
