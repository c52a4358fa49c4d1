"""Deterministic holdout splits and cross-validation folds of exact size.

Rows are assigned by a seeded hash of their key, so the result does not depend on row order or partitioning. Keys
must be unique; use `ranking.number_copies` to disambiguate duplicate rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence, when

from tabflow.functions.columns import column, quoted
from tabflow.operators.ranking import (
    SHUFFLE_KEY_COL,
    draw,
    lookup_shuffle_keys,
    join_groups,
    assign_shuffled_positions,
)
from tabflow.sources.frames import create_local_dataframe

DEFAULT_SEED = 42

# Quotas are computed per class and broadcast, so the label's cardinality is capped.
MAX_CLASSES = 100_000


@dataclass(frozen=True)
class Split:
    """A split dataset: `rows` with a `split` column, plus each split's total and per-class row counts."""

    rows: DataFrame
    stratified: bool
    class_sizes: dict[str, dict[Any, int]]

    def part(self, name: str) -> DataFrame:
        return self.rows.filter(col("split") == name).drop("split")

    def size(self, name: str) -> int:
        return sum(self.class_sizes[name].values())


def count_classes(rows: DataFrame, label: str) -> dict[Any, int]:
    """Return the row count per value of `label`, sorted by value in ascending order with null first."""
    counts = (
        rows.groupBy(column(label).alias("class"))
        .count()
        .orderBy("class")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(
            f"{label} has more than {MAX_CLASSES} values, so it is not a class label"
        )
    return dict(counts)


def allocate_proportionally(
    class_counts: Mapping[Any, int], sample_size: int
) -> dict[Any, int]:
    """Allocate `sample_size` across classes by the largest remainder method, breaking ties by input order."""
    total = sum(class_counts.values()) or 1
    quotas = {cls: count * sample_size // total for cls, count in class_counts.items()}
    by_remainder = sorted(
        class_counts, key=lambda cls: -(class_counts[cls] * sample_size % total)
    )
    for cls in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[cls] += 1
    return quotas


def holdout_split(
    rows: DataFrame,
    key: Sequence[str],
    label: str | None = None,
    test: Fraction = Fraction(1, 5),
    seed: int = DEFAULT_SEED,
) -> Split:
    """Assign the fraction `test` of the rows, rounded up, to 'test' and the rest to 'train'.

    The split is stratified by `label` if given. It falls back to an unstratified split if a class has a single row
    or either split has fewer rows than there are classes.
    """
    class_counts = count_classes(rows, label) if label else {None: rows.count()}
    total = sum(class_counts.values())
    test_size = math.ceil(total * test)
    if label and (
        min(class_counts.values(), default=0) < 2
        or min(test_size, total - test_size) < len(class_counts)
    ):
        label, class_counts = None, {None: total}
    return _split_by_quotas(
        rows,
        key,
        label,
        class_counts,
        {"test": allocate_proportionally(class_counts, test_size)},
        seed,
    )


def three_way_split(
    rows: DataFrame,
    key: Sequence[str],
    label: str,
    holdout_fraction: Fraction = Fraction(3, 10),
    seed: int = DEFAULT_SEED,
) -> Split:
    """Hold out a fraction of the rows, then halve it into 'test' and 'validation'. Both steps are stratified."""
    class_counts = count_classes(rows, label)
    holdout_quotas = allocate_proportionally(
        class_counts, math.ceil(sum(class_counts.values()) * holdout_fraction)
    )
    test_quotas = allocate_proportionally(
        holdout_quotas, math.ceil(Fraction(sum(holdout_quotas.values()), 2))
    )
    validation_quotas = {
        cls: holdout_quotas[cls] - test_quotas[cls] for cls in class_counts
    }
    return _split_by_quotas(
        rows,
        key,
        label,
        class_counts,
        {"test": test_quotas, "validation": validation_quotas},
        seed,
    )


def _split_by_quotas(
    rows: DataFrame,
    key: Sequence[str],
    label: str | None,
    class_counts: dict[Any, int],
    quotas: dict[str, dict[Any, int]],
    seed: int,
) -> Split:
    """Fill each split in `quotas` in order from each class's randomly ordered rows, and assign the rest to 'train'.

    Only keys are read to find each split's cutoff (its last shuffle key). The full rows are then compared with those
    few cutoffs map-side, so a wide table is split without being shuffled.
    """
    group_by = [label] if label else []
    shuffle_key = draw(key, seed, "split")
    assigned_counts, cutoff_positions = dict.fromkeys(class_counts, 0), []
    for split_name, quota in quotas.items():
        assigned_counts = {
            cls: assigned_counts[cls] + quota[cls] for cls in class_counts
        }
        cutoff_positions += [
            (cls, split_name, assigned_counts[cls] - 1)
            for cls in class_counts
            if quota[cls]
        ]
    positions_df = _create_class_lookup(
        rows, label, cutoff_positions, "_part string, position bigint"
    )

    cutoff_exprs = (
        F.max(when(col("_part") == split_name, col(SHUFFLE_KEY_COL))).alias(
            f"_last_{split_name}"
        )
        for split_name in quotas
    )
    cutoffs_df = (
        lookup_shuffle_keys(
            rows,
            shuffle_key,
            positions_df,
            max(class_counts.values(), default=0),
            group_by,
        )
        .groupBy(*map(quoted, group_by))
        .agg(*cutoff_exprs)
    )
    with_cutoffs_df = join_groups(
        rows,
        create_local_dataframe(
            rows.sparkSession, cutoffs_df.collect(), cutoffs_df.schema.toNullable()
        ),
        group_by,
    )

    split = coalesce(
        *(
            when(shuffle_key <= col(f"_last_{split_name}"), split_name)
            for split_name in quotas
        ),
        lit("train"),
    )
    class_sizes = {
        "train": {
            cls: class_counts[cls] - assigned_counts[cls] for cls in class_counts
        },
        **quotas,
    }
    return Split(
        with_cutoffs_df.select(*map(quoted, rows.columns), split.alias("split")),
        label is not None,
        class_sizes,
    )


def _create_class_lookup(
    rows: DataFrame, label: str | None, entries: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a lookup table from tuples whose first element is the class, which is omitted if `label` is None."""
    if label is None:
        return create_local_dataframe(
            rows.sparkSession, [entry[1:] for entry in entries], schema
        )
    class_type = rows.schema[label].dataType.simpleString()
    return create_local_dataframe(
        rows.sparkSession, entries, f"{quoted(label)} {class_type}, {schema}"
    )


def assign_folds(
    rows: DataFrame,
    key: Sequence[str],
    label: str | None,
    folds: int,
    repeats: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per input row and `repeat_idx`, with its `fold`. Each repeat is shuffled independently.

    Rows are ordered by class and assigned to folds round-robin, so fold sizes differ by at most one both overall
    and within each class.
    """
    class_counts = count_classes(rows, label) if label else {None: rows.count()}
    group_by = [label] if label else []
    shuffle_key = draw(["repeat_idx", *key], seed, "folds")
    repeated_df = rows.withColumn(
        "repeat_idx", explode(sequence(lit(0), lit(repeats - 1)))
    )
    shuffled_df = assign_shuffled_positions(
        repeated_df,
        shuffle_key,
        max(class_counts.values(), default=0),
        ["repeat_idx", *group_by],
    )
    class_offsets_df = _create_class_lookup(
        rows,
        label,
        zip(class_counts, accumulate(class_counts.values(), initial=0)),
        "_dealt bigint",
    )
    fold = expr(f"int((_dealt + position) % {folds:d})")
    return join_groups(shuffled_df, class_offsets_df, group_by).select(
        *map(quoted, rows.columns), "repeat_idx", fold.alias("fold")
    )
