"""Additive aggregations: metrics derived from sums, so that partial aggregates can be merged by addition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AdditiveAggregation:
    """A two-phase aggregation: `sums` reduces events to `keys` and additive columns; `figures` derives the result."""

    keys: Sequence[str]
    sums: Step
    figures: Step = lambda totals_df: totals_df

    def of(self, events_df: DataFrame) -> DataFrame:
        """Compute the final metrics over a complete table of events."""
        return self.figures(self.sums(events_df))

    def merged(self, partial_sums_df: DataFrame) -> DataFrame:
        """Merge partial sums into one row per key."""
        return partial_sums_df.groupBy(*self.keys).agg(
            *(
                F.sum(name).alias(name)
                for name in partial_sums_df.columns[len(self.keys) :]
            )
        )

    def after(self, transform: Step) -> AdditiveAggregation:
        """Return a copy that applies `transform` to the events before aggregating them."""
        return replace(self, sums=lambda events_df: self.sums(transform(events_df)))

    def then(self, transform: Step) -> AdditiveAggregation:
        return replace(
            self, figures=lambda totals_df: transform(self.figures(totals_df))
        )
