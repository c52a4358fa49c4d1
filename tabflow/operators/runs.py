"""Reports over an append-only log of training runs.

`runs_df` has one row per run. `log_df` has one row per logged param, tag or metric. When several entries share a
name, the one with the latest `logged_at` takes precedence, with ties broken by the highest `entry_id`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    collect_list,
    desc_nulls_last,
    isnull,
    max_by,
    min_by,
    negative,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from tabflow.functions.numbers import finite_or_null, parse_digits
from tabflow.operators.ranking import top_n_per_group

RUNS_SCHEMA = (
    "run_id string, experiment string, run_name string, parent_run_id string, started_at timestamp, status string, "
    "class_labels array<string>"
)
LOG_SCHEMA = (
    "entry_id bigint, run_id string, logged_at timestamp, kind string, name string, text_value string, "
    "metric_value double"
)


def latest(value: Column | str, condition: Column | None = None) -> Column:
    """Aggregate to the value of the latest log entry that matches the optional `condition`, even if it is null."""
    sort_key = struct("logged_at", "entry_id")
    return max_by(value, sort_key if condition is None else when(condition, sort_key))


def build_run_table(runs_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return one row per run with its `params`, `tags` and `metrics` as arrays of (name, value), sorted by name."""
    value_by_kind = {
        "param": col("text_value"),
        "tag": col("text_value"),
        "metric": finite_or_null(col("metric_value")),
    }
    latest_entries_df = (
        log_df.filter(col("kind").isin(*value_by_kind))
        .groupBy("run_id", "kind", "name")
        .agg(latest(struct("text_value", "metric_value")).alias("entry"))
        .select("run_id", "kind", "name", "entry.*")
    )
    run_columns = ["run_id", "experiment", "run_name", "parent_run_id", "status"]
    entries = {
        kind: when(col("kind") == kind, struct("name", v.alias("value")))
        for kind, v in value_by_kind.items()
    }
    agg_exprs = (
        sort_array(collect_list(entry)).alias(f"{kind}s")
        for kind, entry in entries.items()
    )
    return (
        runs_df.join(latest_entries_df, "run_id", "left")
        .groupBy(*run_columns)
        .agg(*agg_exprs)
    )


def pivot_run_values(
    runs_df: DataFrame, log_df: DataFrame, params: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Pivot the log to one column per param and metric, null where absent. Runs without `metrics[0]` are dropped."""
    kind, name = col("kind"), col("name")
    is_requested = ((kind == "param") & name.isin(*params)) | (
        (kind == "metric") & name.isin(*metrics)
    )
    pivoted_df = (
        log_df.filter(is_requested)
        .groupBy("run_id")
        .agg(
            *(latest("text_value", name == param).alias(param) for param in params),
            *(
                finite_or_null(latest("metric_value", name == metric)).alias(metric)
                for metric in metrics
            ),
        )
    )
    return runs_df.select("run_id", "experiment", "started_at").join(
        pivoted_df.dropna(subset=metrics[0]), "run_id"
    )


def build_leaderboard(
    run_values_df: DataFrame,
    group_by: Sequence[str],
    metrics: Sequence[str],
    count: int = 10,
) -> DataFrame:
    """Return the top runs per group, ordered by `metrics` descending with nulls last. Ties go to the earlier run."""
    return top_n_per_group(
        run_values_df,
        group_by,
        [*map(desc_nulls_last, metrics), "started_at", "run_id"],
        count,
    )


def select_best_runs(
    run_values_df: DataFrame, group_by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return the top run on each group's leaderboard, with the number of `candidates` in the group."""
    sort_key = struct(
        *(expr for m in metrics for expr in (isnull(m), negative(m))),
        "started_at",
        "run_id",
    )
    run_struct = struct(
        *(name for name in run_values_df.columns if name not in group_by)
    )
    best_df = run_values_df.groupBy(*group_by).agg(
        F.count("*").alias("candidates"), min_by(run_struct, sort_key).alias("best")
    )
    return best_df.select(*group_by, "candidates", "best.*")


def compute_learning_curve(runs_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Compute the run count, best F1, best accuracy and training set size per experiment and cumulative step."""
    run_values_df = pivot_run_values(
        runs_df,
        log_df,
        ["cumulative_idx", "total_records"],
        ["val_f1_score", "val_accuracy"],
    )
    steps_df = run_values_df.withColumn(
        "cumulative_idx", parse_digits(col("cumulative_idx"), 9).cast("int")
    )
    record_count = parse_digits(col("total_records"), 18)
    return (
        steps_df.dropna(subset="cumulative_idx")
        .groupBy("experiment", "cumulative_idx")
        .agg(
            F.count("*").alias("runs"),
            F.max("val_f1_score").alias("best_f1"),
            F.max("val_accuracy").alias("best_accuracy"),
            min_by(
                record_count,
                when(record_count.isNotNull(), struct("started_at", "run_id")),
            ).alias("total_records"),
        )
    )


def compute_model_family_stats(runs_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Compute the max, mean and sample stddev of F1 and accuracy per experiment and model type, to 4 decimals."""
    run_values_df = pivot_run_values(
        runs_df, log_df, ["model_type"], ["val_f1_score", "val_accuracy"]
    ).dropna(subset="model_type")
    # Round off floating-point summation error first, so that it cannot affect half-even rounding of exact ties.
    agg_exprs = (
        bround(F.round(agg_func(metric), 12), 4).alias(f"{prefix}_{suffix}")
        for prefix, metric in [("f1", "val_f1_score"), ("accuracy", "val_accuracy")]
        for suffix, agg_func in [
            ("max", F.max),
            ("mean", avg),
            ("deviation", stddev_samp),
        ]
    )
    return run_values_df.groupBy("experiment", "model_type").agg(
        F.count("*").alias("runs"), *agg_exprs
    )
