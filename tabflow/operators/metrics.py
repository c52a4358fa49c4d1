"""Evaluation metrics for any number of models at once. `by` lists the grouping columns that identify each model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    expr,
    forall,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from tabflow.functions.columns import column, quoted
from tabflow.functions.numbers import finite_or_null, ratio_or_zero, variance_or_null
from tabflow.operators.ranking import add_running_totals

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def confusion_matrix(
    scored: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `row_count` per true and predicted class, ignoring rows where either is null."""
    y_true, y_pred = column(label), column(prediction)
    valid_df = scored.filter(y_true.isNotNull() & y_pred.isNotNull())
    return valid_df.groupBy(*by, y_true, y_pred).agg(count("*").alias("row_count"))


def _compute_class_scores(
    scored: DataFrame, label: str, prediction: str, by: Sequence[str]
) -> DataFrame:
    """Compute precision, recall, F1 and support for every true or predicted class. Zero division yields 0."""
    y_true, y_pred = quoted(label), quoted(prediction)
    stacked_df = confusion_matrix(scored, label, prediction, by).selectExpr(
        *by,
        f"""stack(2, {y_true}, row_count, 0L, if({y_true} = {y_pred}, row_count, 0L),
                     {y_pred}, 0L, row_count, 0L) as (class, support, claimed, hits)""",
    )
    class_counts_df = stacked_df.groupBy(*by, "class").agg(
        *(F.sum(name).alias(name) for name in ["support", "claimed", "hits"])
    )
    return class_counts_df.withColumns(
        {
            "precision_score": ratio_or_zero("hits", "claimed"),
            "recall_score": ratio_or_zero("hits", "support"),
            "f1_score": expr("2 * hits / (support + claimed)"),
        }
    )


def _support_weighted_avg(score: str) -> Column:
    return expr(f"sum({score} * support) / sum(support)")


def classification_metrics(
    scored: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, macro F1, and support-weighted precision, recall and F1."""
    accuracy = expr("sum(hits) / sum(support)")
    return (
        _compute_class_scores(scored, label, prediction, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("scored_rows"),
            accuracy.alias("accuracy"),
            # Sum as decimals so the result is independent of row order and tied models get identical scores.
            (
                F.sum(col("f1_score").cast("decimal(20, 18)")).cast("double")
                / count("*")
            ).alias("f1_macro"),
            _support_weighted_avg("precision_score").alias("weighted_precision"),
            accuracy.alias("weighted_recall"),
            expr(
                "double(sum(cast(f1_score * support as decimal(28, 14)))) / sum(support)"
            ).alias("weighted_f1"),
        )
    )


def classification_report(
    scored: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one `entry` per class with its scores and support, plus 'macro avg' and 'weighted avg' entries."""
    class_scores_df = _compute_class_scores(scored, label, prediction, by)

    def build_average_entry(entry: str, avg_fn) -> Column:
        avg_scores = (avg_fn(score).alias(score) for score in _SCORE_COLUMNS)
        return struct(
            lit(entry).alias("entry"), *avg_scores, F.sum("support").alias("support")
        )

    average_entries = array(
        build_average_entry("macro avg", avg),
        build_average_entry("weighted avg", _support_weighted_avg),
    )
    averages_df = (
        class_scores_df.groupBy(*by)
        .agg(average_entries.alias("averages"))
        .select(*by, inline("averages"))
    )
    class_entries_df = class_scores_df.select(
        *by, col("class").cast("string").alias("entry"), *_SCORE_COLUMNS, "support"
    )
    return class_entries_df.unionByName(averages_df.filter("support is not null"))


def weighted_roc_auc(
    scored: DataFrame, class_index_col: str, probability_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the exact support-weighted one-vs-rest ROC AUC and the number of `scored_rows` used.

    A row is included if its probability array has the group's maximum length, contains only finite values and has
    an element at the row's class index. Ties count as 0.5. The AUC is null with fewer than two classes. To avoid a
    pairwise join, rows are counted per distinct score and a running total gives the negatives ranked below each score.
    """
    probabilities = column(probability_col)
    class_index = column(class_index_col)
    is_valid = forall(
        probabilities, lambda score: finite_or_null(score).isNotNull()
    ) & class_index.between(0, col("width") - 1)
    sized_df = scored.withColumn("width", zeroifnull(array_size(probabilities)))
    # Rank each array length separately and select the longest after aggregating, to avoid joining the raw rows.
    curve_keys = [*by, "width", "class"]
    score_counts_df = (
        sized_df.filter(is_valid)
        .select(
            *by,
            "width",
            class_index.alias("truth"),
            posexplode(probabilities).alias("class", "score"),
        )
        .groupBy(*curve_keys, "score")
        .agg(
            expr("count_if(truth = class) as positives"),
            expr("count_if(truth != class) as negatives"),
        )
    )
    class_stats_df = (
        add_running_totals(
            score_counts_df, curve_keys, ["score"], {"reached": col("negatives")}
        )
        .groupBy(*curve_keys)
        .agg(
            expr("sum(positives) as support"),
            expr(
                "try_divide(sum(positives * (reached - negatives / 2)), sum(negatives)) as wins"
            ),
        )
    )
    auc_df = class_stats_df.groupBy(*by, "width").agg(
        expr("sum(support) as scored_rows"),
        expr("sum(if(support > 0, wins, null)) / sum(support) as roc_auc"),
    )
    max_width_df = sized_df.groupBy(*by).agg(F.max("width").alias("width"))
    return (
        max_width_df.join(auc_df, [*by, "width"], "left")
        .fillna(0, ["scored_rows"])
        .drop("width")
    )


def regression_metrics(
    scored: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute MSE, RMSE and R-squared. R-squared is null for a constant label."""
    valid_df = scored.dropna(subset=[quoted(label), quoted(prediction)])
    mse = avg(F.pow(column(label) - column(prediction), 2))
    return valid_df.groupBy(*by).agg(
        count("*").alias("scored_rows"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        (1 - try_divide(mse, variance_or_null(column(label)))).alias("r2"),
    )
