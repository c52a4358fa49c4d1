"""Feature preprocessing: impute, encode and scale columns using statistics from the training data only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, when

from tabflow.functions.columns import quoted
from tabflow.functions.numbers import variance_or_null
from tabflow.ml.stage import Stage
from tabflow.ml.vocabulary import FOLD_COL, Vocabulary
from tabflow.operators.cells import commonest, unpivot_numeric_columns, text_columns
from tabflow.operators.cleaning import fill_nulls
from tabflow.operators.quantiles import select_quantiles
from tabflow.session import run_concurrently

# Holds the features with a single category code in place of each one-hot group.
COMPACT_FEATURES_COL = "_compact"


class _ColumnStats(NamedTuple):
    """A column's fill value and the moments of its non-missing values."""

    fill: float
    count: int = 0
    mean: float = 0.0
    variance: float | None = None

    def once_filled(self, num_rows: int) -> tuple[float, float]:
        """Derive the mean and population standard deviation after imputation, avoiding another scan.

        A constant column gets a scale of 1.
        """
        if not self.count or not self.variance:
            return self.fill, 1.0
        valid_ratio = self.count / num_rows
        delta = self.fill - self.mean
        return self.mean + (1 - valid_ratio) * delta, float(
            np.sqrt(valid_ratio * (self.variance + (1 - valid_ratio) * delta**2))
        )


@dataclass(eq=False)
class Preprocessor(Estimator):
    """An estimator that learns how to convert `columns` into a `features` array.

    The `cleaners` run first; they may be any persistable transformers that pass other columns through. Missing
    numeric values are imputed with the exact median (0 if `impute` is false), and missing text with `text_fill` or,
    if that is unset, the mode. With 'one_hot' encoding, numeric columns come first, followed by one indicator per
    training category, all zero for an unseen category. With 'ordinal' encoding, column order is preserved and each
    category maps to its sorted position, or 0 if unseen. `scale` standardises numeric values and ordinal codes using
    the population standard deviation.
    """

    columns: Sequence[str]
    encoding: Literal["one_hot", "ordinal"] = "one_hot"
    text_fill: str | None = None
    scale: bool = True
    impute: bool = True
    cleaners: Sequence[Transformer] = ()

    def __post_init__(self) -> None:
        Estimator.__init__(self)
        if not self.columns:
            raise ValueError("There are no columns to make features of")

    def _fit(self, df: DataFrame) -> FittedPreprocessor:
        return self.fit_folds(df, 1)

    def fit_folds(self, df: DataFrame, num_folds: int) -> FittedPreprocessor:
        """Fit separately for each value of `FOLD_COL`, using the same number of scans as a single fit."""
        df = _apply_cleaners(df, self.cleaners)
        df = df if num_folds > 1 else df.withColumn(FOLD_COL, lit(0))
        text_cols = [name for name in self.columns if name in text_columns(df)]
        numeric_cols = [name for name in self.columns if name not in text_cols]
        one_hot = self.encoding == "one_hot"
        fold_sizes, numeric_stats, (vocabulary, code_stats) = run_concurrently(
            df.sparkSession,
            [
                lambda: (
                    dict(df.groupBy(FOLD_COL).count().collect()) if self.scale else {}
                ),
                lambda: self._number_spreads(df, numeric_cols) if numeric_cols else {},
                lambda: (
                    self._fit_texts(df, text_cols, num_folds)
                    if text_cols
                    else (None, {})
                ),
            ],
        )
        ordered_cols = [*numeric_cols, *text_cols] if one_hot else list(self.columns)
        shape = num_folds, len(ordered_cols)
        fills = np.zeros(shape)
        centres = np.zeros(shape)
        scales = np.ones(shape)
        for (fold, name), stats in (numeric_stats | code_stats).items():
            index = fold, ordered_cols.index(name)
            fills[index] = stats.fill
            if self.scale and not (one_hot and name in text_cols):
                centres[index], scales[index] = stats.once_filled(fold_sizes[fold])
        return FittedPreprocessor(
            list(self.cleaners),
            ordered_cols,
            one_hot,
            vocabulary,
            fills.tolist(),
            centres.tolist(),
            scales.tolist(),
        )

    def _number_spreads(
        self, df: DataFrame, numeric_cols: Sequence[str]
    ) -> dict[tuple, _ColumnStats]:
        """Compute the median (if imputing) and moments (if scaling) for each (fold, column)."""
        group_keys = [FOLD_COL, "column_name"]
        unpivoted_df = unpivot_numeric_columns(df, numeric_cols, [FOLD_COL])
        moments_df = unpivoted_df.groupBy(group_keys).agg(
            F.count("*"), avg("value"), variance_or_null(col("value"))
        )
        medians, moments = run_concurrently(
            df.sparkSession,
            [
                lambda: (
                    select_quantiles(unpivoted_df, group_keys, [0.5])
                    if self.impute
                    else {}
                ),
                lambda: (
                    {(fold, name): stats for fold, name, *stats in moments_df.collect()}
                    if self.scale
                    else {}
                ),
            ],
        )
        return {
            key: _ColumnStats(
                medians[key].values[0] if medians else 0.0, *moments.get(key, ())
            )
            for key in {*medians, *moments}
        }

    def _fit_texts(
        self, df: DataFrame, text_cols: Sequence[str], num_folds: int
    ) -> tuple[Vocabulary, dict[tuple, _ColumnStats]]:
        """Fit the vocabulary, then derive the fill code and code moments of each (fold, column) from its counts."""
        fill_code = commonest(col("code"), col("row_count"))
        if self.text_fill is not None:
            df = fill_nulls(df, dict.fromkeys(text_cols, self.text_fill))
            unseen_code = _unseen_code(self.encoding == "one_hot")
            fill_code = F.max(
                when(col("value") == self.text_fill, col("code")).otherwise(unseen_code)
            )
        vocabulary = Vocabulary.fit(df, text_cols, num_folds)
        mean_sql = "sum(double(code) * row_count) / sum(row_count)"
        variance_sql = f"sum(double(code) * code * row_count) / sum(row_count) - pow({mean_sql}, 2)"
        stats_df = vocabulary.codes.groupBy(FOLD_COL, "column_name").agg(
            fill_code, F.sum("row_count"), expr(mean_sql), expr(variance_sql)
        )
        return vocabulary, {
            (fold, name): _ColumnStats(*stats)
            for fold, name, *stats in stats_df.collect()
        }


def _apply_cleaners(df: DataFrame, cleaners: Sequence[Transformer]) -> DataFrame:
    for cleaner in cleaners:
        df = cleaner.transform(df)
    return df


def _unseen_code(one_hot: bool) -> int:
    return -1 if one_hot else 0


@dataclass(eq=False)
class FittedPreprocessor(Stage):
    """A stage that adds the `features` column. `fills`, `centres` and `scales` are indexed by fold, then by column."""

    cleaners: list[Transformer]
    columns: list[str]
    one_hot: bool
    vocabulary: Vocabulary | None
    fills: list[list[float]]
    centres: list[list[float]]
    scales: list[list[float]]

    @property
    def indicator_counts(self) -> dict[str, int]:
        return self.vocabulary.sizes if self.vocabulary and self.one_hot else {}

    @property
    def width(self) -> int:
        return len(self.columns) + sum(
            size - 1 for size in self.indicator_counts.values()
        )

    def feature_names(self) -> list[str]:
        """Return the name of each element of `features`. One-hot indicators are named 'column=value'."""
        indicators = {name: [] for name in self.indicator_counts}
        if indicators:
            for name, value in self.vocabulary.codes.select(
                "column_name", "value"
            ).collect():
                indicators[name].append(f"{name}={value}")
        return [
            feature
            for name in self.columns
            for feature in sorted(indicators.get(name, [name]))
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.expand(self.compact(df)).drop(COMPACT_FEATURES_COL)

    def compact(self, df: DataFrame) -> DataFrame:
        """Add `features` with one value per input column. Columns missing from `df` are treated as null."""
        text_cols = list(self.vocabulary.sizes) if self.vocabulary else []
        existing_cols = {name.lower() for name in df.columns}
        missing_cols = {
            c: lit(None).cast("string" if c in text_cols else "double")
            for c in self.columns
            if c.lower() not in existing_cols
        }
        df = _apply_cleaners(df.withColumns(missing_cols), self.cleaners)
        code_cols = {name: f"_code_{index}" for index, name in enumerate(text_cols)}
        if code_cols:
            df = self.vocabulary.look_up(df, code_cols)

        def build_feature_sql(position: int, name: str) -> str:
            fill, centre, scale = (
                _per_fold_sql(stats, position)
                for stats in (self.fills, self.centres, self.scales)
            )
            if name in code_cols:
                imputed_sql = f"if({quoted(name)} is null, {fill}, coalesce({code_cols[name]}, {_unseen_code(self.one_hot)}))"
            else:
                imputed_sql = f"if(abs(double({quoted(name)})) < double('inf'), double({quoted(name)}), {fill})"
            return f"({imputed_sql} - {centre}) / {scale}"

        features_sql = ", ".join(
            build_feature_sql(position, name)
            for position, name in enumerate(self.columns)
        )
        return df.withColumn("features", expr(f"array({features_sql})")).drop(
            *code_cols.values()
        )

    def expand(self, df: DataFrame) -> DataFrame:
        """One-hot encode the codes in compact `features`. Apply this last so shuffles carry codes rather than zeros.

        The codes are kept in `COMPACT_FEATURES_COL`. Spark ML models read only that column, which lets Spark prune
        the expansion.
        """
        sizes = self.indicator_counts.values()
        if not sizes:
            return df
        num_numeric = len(self.columns) - len(sizes)
        parts = [f"slice(features, 1, {num_numeric})"]
        for position, size in enumerate(sizes, num_numeric):
            # Build the one-hot vector by slicing a constant array of zeros with a single 1 in the middle.
            template_sql = (
                f"concat(array_repeat(0d, {size}), array(1d), array_repeat(0d, {size}))"
            )
            parts.append(
                f"slice({template_sql}, {size + 1} - int(features[{position}]), {size})"
            )
        return df.withColumns(
            {
                "features": expr(f"concat({', '.join(parts)})"),
                COMPACT_FEATURES_COL: col("features"),
            }
        )


def _per_fold_sql(stats_by_fold: list[list[float]], position: int) -> str:
    """Return a SQL expression for a fitted statistic, indexed by the row's fold if there are several folds."""
    literals = [f"({float(fold_stats[position])!r}d)" for fold_stats in stats_by_fold]
    return (
        literals[0]
        if len(literals) == 1
        else f"array({', '.join(literals)})[{FOLD_COL}]"
    )
