"""Data cleaning operators. Each fits a few statistics per column and then applies them as a lazy projection."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, expr, lit, when

from tabflow.functions.columns import column, quoted
from tabflow.functions.numbers import clip
from tabflow.functions.text import CSV_NULL_VALUES, MISSING_SENTINEL
from tabflow.operators.cells import (
    commonest,
    count_values,
    get_numeric_columns,
    text_columns,
)
from tabflow.operators.outliers import Fence, fit_fences, within_fences
from tabflow.operators.quantiles import compute_column_quantiles
from tabflow.operators.shaping import replace_with_null, drop_duplicates
from tabflow.session import run_concurrently

UNKNOWN_CATEGORY = "Unknown"

FillValues = Mapping[str, float | str]


def compute_median_fill_values(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float]:
    """Return the exact interpolated median of each column, omitting columns with no finite values."""
    return {
        name: quantiles.values[0]
        for name, quantiles in compute_column_quantiles(df, columns, [0.5]).items()
    }


def compute_mode_fill_values(
    df: DataFrame, columns: Sequence[str], fallback: str = UNKNOWN_CATEGORY
) -> dict[str, str]:
    """Return the mode of each column, or `fallback` if it has no values. Ties resolve to the lowest value."""
    modes_df = (
        count_values(df, columns)
        .groupBy("column_name")
        .agg(commonest(col("value"), col("row_count")))
    )
    return dict.fromkeys(columns, fallback) | {
        name: mode for name, mode in modes_df.collect() if mode is not None
    }


def fill_nulls(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace nulls with `fill_values`. Columns filled with a float are cast to double to avoid truncation."""
    double_columns = [
        name for name, value in fill_values.items() if isinstance(value, float)
    ]
    df = df.withColumns(
        {
            name: expr(f"nanvl(cast({quoted(name)} as double), null)")
            for name in double_columns
        }
    )
    return df.withColumns(
        {
            name: coalesce(quoted(name), lit(value))
            for name, value in fill_values.items()
        }
    )


@dataclass(frozen=True)
class RangeCleaningConfig:
    """Cleaning config for measurements with known ranges: impute, drop outliers, clip, normalize case, deduplicate.

    `codes` are integer columns, such as a class label, whose median is rounded half up so that they stay integers.
    """

    measurements: Sequence[str]
    codes: Sequence[str] = ()
    text_styles: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    fenced: Sequence[str] = ()
    bounds: Mapping[str, tuple[int | None, int | None]] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> RangeCleaningModel:
        medians, modes = run_concurrently(
            df.sparkSession,
            [
                lambda: compute_median_fill_values(
                    df, [*self.measurements, *self.codes]
                ),
                lambda: compute_mode_fill_values(df, [*self.text_styles]),
            ],
        )
        fill_values = {
            name: math.floor(median + 0.5) if name in self.codes else median
            for name, median in medians.items()
        } | modes
        imputed_df = fill_nulls(
            df.select(*map(quoted, self.fenced)),
            {n: fill_values[n] for n in self.fenced if n in fill_values},
        )
        return RangeCleaningModel(
            self, fill_values, fit_fences(imputed_df, self.fenced)
        )


@dataclass(frozen=True)
class RangeCleaningModel:
    """A `RangeCleaningConfig` with its fitted fill values and outlier fences."""

    recipe: RangeCleaningConfig
    fills: FillValues
    fences: Sequence[Fence]

    def apply(self, df: DataFrame, row_id: str | None = None) -> DataFrame:
        """Clean `df` and deduplicate the result, keeping the row with the lowest `row_id`."""
        inliers_df = within_fences(fill_nulls(df, self.fills), self.fences)
        clipped_exprs = {
            name: clip(column(name), *bounds)
            for name, bounds in self.recipe.bounds.items()
        }
        normalized_exprs = {
            name: normalize(column(name))
            for name, normalize in self.recipe.text_styles.items()
        }
        return drop_duplicates(
            inliers_df.withColumns(clipped_exprs | normalized_exprs), row_id
        )


class ColumnDecision(NamedTuple):
    """A column's cleaning decision ('kept', 'identifier', 'constant' or 'sparse') and its fill value."""

    column_name: str
    missing_cells: int
    missing_share: float | None
    decision: str
    fill: float | str | None


class _ColumnStats(NamedTuple):
    present: int = 0
    values: int = 0
    has_sentinel: bool = False
    fill: float | str | None = None


def classify_columns(
    df: DataFrame,
    id_columns: Collection[str] = (),
    max_missing_ratio: float = 0.5,
    sentinel_is_value: bool = True,
) -> list[ColumnDecision]:
    """Return a cleaning decision for every numeric and text column of a wide export.

    CSV null markers and '?' count as missing. A column is constant if it has exactly one distinct value, and sparse
    if its missing ratio exceeds `max_missing_ratio`. If `sentinel_is_value` is true, '?' counts as a distinct value,
    which is equivalent to checking for constant columns before replacing it with null rather than after.
    """
    total_rows, numeric_stats, text_stats = run_concurrently(
        df.sparkSession,
        [
            df.count,
            lambda: _compute_numeric_stats(df, id_columns),
            lambda: _compute_text_stats(df, id_columns),
        ],
    )
    supported_columns = {*get_numeric_columns(df), *text_columns(df)}
    decisions = []
    for name in (name for name in df.columns if name in supported_columns):
        stats = (numeric_stats | text_stats).get(name, _ColumnStats())
        missing_count = total_rows - stats.present
        if name in id_columns:
            decision = "identifier"
        elif stats.values + (sentinel_is_value and stats.has_sentinel) == 1:
            decision = "constant"
        elif missing_count > max_missing_ratio * total_rows:
            decision = "sparse"
        else:
            decision = "kept"
        fill_value = stats.fill if decision == "kept" else None
        decisions.append(
            ColumnDecision(
                name,
                missing_count,
                missing_count / total_rows if total_rows else None,
                decision,
                fill_value,
            )
        )
    return decisions


def _mask_identifier_values(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace non-null IDs with 0. Only their null counts are needed, and a constant is much cheaper to aggregate."""
    return df.withColumns(
        {
            name: when(column(name).isNotNull(), 0)
            for name in df.columns
            if name in columns
        }
    )


def _compute_numeric_stats(
    df: DataFrame, id_columns: Collection[str]
) -> dict[str, _ColumnStats]:
    quantiles = compute_column_quantiles(
        _mask_identifier_values(df, id_columns), get_numeric_columns(df), [0, 0.5, 1]
    )
    return {
        name: _ColumnStats(count, 1 if min_value == max_value else 2, False, median)
        for name, (count, (min_value, median, max_value)) in quantiles.items()
    }


def _compute_text_stats(
    df: DataFrame, id_columns: Collection[str]
) -> dict[str, _ColumnStats]:
    value, count = col("value"), col("row_count")
    is_present = ~value.isin(*CSV_NULL_VALUES, MISSING_SENTINEL)
    stats_df = (
        count_values(_mask_identifier_values(df, id_columns), text_columns(df))
        .filter(value.isNotNull())
        .groupBy("column_name")
        .agg(
            F.sum(when(is_present, count).otherwise(0)),
            count_if(is_present),
            bool_or(value == MISSING_SENTINEL),
            commonest(when(is_present, value), count),
        )
    )
    return {name: _ColumnStats(*stats) for name, *stats in stats_df.collect()}


def get_retained_fill_values(
    decisions: Sequence[ColumnDecision],
) -> dict[str, float | str | None]:
    """Return the fill value of each retained column, preserving column order."""
    return {
        entry.column_name: entry.fill for entry in decisions if entry.decision == "kept"
    }


def impute_export(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute nulls, CSV null markers and '?' in the `fill_values` columns without dropping any rows."""
    return fill_nulls(
        replace_with_null(df, (*CSV_NULL_VALUES, MISSING_SENTINEL), list(fill_values)),
        fill_values,
    )


def clean_export(
    df: DataFrame, fill_values: FillValues, key_columns: Sequence[str] = ()
) -> DataFrame:
    """Select `key_columns` and the `fill_values` columns, impute the latter, and deduplicate.

    Pass the ID columns as `key_columns` to preserve rows that differ only by ID.
    """
    return drop_duplicates(
        impute_export(
            df.select(*map(quoted, [*key_columns, *fill_values])), fill_values
        )
    )
