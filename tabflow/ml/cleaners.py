"""Cleaning stages that are saved with a model, so that scoring applies exactly the same cleaning as training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabflow.functions.columns import column
from tabflow.functions.text import MISSING_SENTINEL, clean_category
from tabflow.ml.stage import Stage
from tabflow.operators.cells import text_columns
from tabflow.operators.cleaning import impute_export
from tabflow.operators.shaping import replace_with_null

UNKNOWN_CATEGORY = "desconocido"


@dataclass(eq=False)
class CategoryCleaner(Stage):
    """Trim and lowercase `columns` (default: all string columns), replacing null and 'nan' with `fill`."""

    columns: Sequence[str] | None = None
    fill: str = UNKNOWN_CATEGORY

    def _transform(self, df: DataFrame) -> DataFrame:
        columns = text_columns(df) if self.columns is None else self.columns
        return df.withColumns(
            {name: clean_category(column(name), self.fill) for name in columns}
        )


@dataclass(eq=False)
class PlaceholderCleaner(Stage):
    """Replace the placeholder values in `cells` with null, in `columns` (default: all string columns)."""

    columns: Sequence[str] | None = None
    cells: Sequence[str] = (MISSING_SENTINEL,)

    def _transform(self, df: DataFrame) -> DataFrame:
        return replace_with_null(df, self.cells, self.columns)


@dataclass(eq=False)
class ExportCleaner(Stage):
    """Impute nulls, missing-value tokens and '?'. `fills` maps each column kept by export cleaning to its fill value."""

    fills: dict[str, float | str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return impute_export(
            df,
            {
                name: fill_value
                for name, fill_value in self.fills.items()
                if name in df.columns
            },
        )
