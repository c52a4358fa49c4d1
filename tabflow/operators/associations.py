"""Correlation and association measures for column pairs. The cost per row depends only on the schema."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    inline,
    least,
    signum,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tabflow.functions.columns import constant, quoted
from tabflow.functions.matrices import to_matrix
from tabflow.functions.numbers import clip
from tabflow.operators.cells import columns_to_array, column_name_at
from tabflow.session import cut_lineage
from tabflow.sources.frames import create_local_dataframe
from tabflow.sources.shipping import ship_package

# Approximate input size per partial contingency table. With a single Arrow batch, the tables of high-cardinality
# columns would have about as many cells as there are rows.
COUNTED_BYTES = 1 << 26

# Per-batch statistics for a column pair. Products and squares are computed on deviations from the batch means.
_MOMENT_COLUMNS = [
    "products",
    *(f"{stat}_{side}" for side in "ab" for stat in ("mean", "squares", "low", "high")),
]


def explode_column_pairs(
    rows: DataFrame,
    values: Column,
    width: int,
    include_self: bool,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode the `values` array into one row with `value_a` and `value_b` per index pair `a` <= `b`."""
    pairs = (combinations_with_replacement if include_self else combinations)(
        range(width), 2
    )
    pairs_array = constant(
        [{"a": a, "b": b} for a, b in pairs], "array<struct<a int, b int>>"
    )
    exploded_df = rows.select(*keep, values.alias("_values")).select(
        "*", inline(pairs_array)
    )
    return exploded_df.select(
        *keep,
        "a",
        "b",
        get("_values", "a").alias("value_a"),
        get("_values", "b").alias("value_b"),
    )


def _compute_pearson(
    rows: DataFrame, columns: Sequence[str], include_self: bool
) -> DataFrame:
    ship_package(rows.sparkSession)
    pairs = list(
        (combinations_with_replacement if include_self else combinations)(
            range(len(columns)), 2
        )
    )
    schema = ", ".join(
        ["a int, b int, n bigint", *(f"{name} double" for name in _MOMENT_COLUMNS)]
    )
    moments_df = rows.select(
        columns_to_array(columns, "double").alias("values")
    ).mapInArrow(partial(_compute_pair_moments, pairs), schema)
    pair_window = Window.partitionBy("a", "b")
    n = col("n")
    for side in "ab":
        mean = col(f"mean_{side}")
        moments_df = moments_df.withColumn(
            f"shift_{side}",
            mean
            - try_divide(F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)),
        )
    # Detect constant columns by comparing min and max, since rounding error can make their variance nonzero.
    variance_a, variance_b = (
        expr(
            f"if(min(low_{s}) < max(high_{s}), sum(squares_{s} + n * shift_{s} * shift_{s}) / sum(n), null)"
        )
        for s in "ab"
    )
    covariance = expr("try_divide(sum(products + n * shift_a * shift_b), sum(n))")
    coefficient = try_divide(covariance, sqrt(variance_a * variance_b))
    correlations_df = moments_df.groupBy("a", "b").agg(
        zeroifnull(F.sum(n)).alias("pair_rows"), coefficient.alias("correlation")
    )
    clipped = when(col("a") == col("b"), signum("correlation")).otherwise(
        clip(col("correlation"), -1, 1)
    )
    return correlations_df.withColumn("correlation", clipped)


def _compute_pair_moments(
    pairs: Sequence[tuple[int, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `_MOMENT_COLUMNS` per batch and pair over the `n` rows where both values are finite (null if `n` is 0)."""
    pair_indices = np.array(pairs, np.int32).T
    for batch in filter(len, batches) if pairs else ():
        columns = np.ascontiguousarray(to_matrix(batch["values"]).T)
        is_finite = np.isfinite(columns)
        full_column_cache = {}
        counts, moments = np.zeros(len(pairs), np.int64), np.zeros(
            (len(_MOMENT_COLUMNS), len(pairs))
        )
        for pair_id, (a, b) in enumerate(pairs):
            counts[pair_id] = np.count_nonzero(
                both_finite := is_finite[a] & is_finite[b]
            )
            if counts[pair_id]:
                centered = full_column_cache if counts[pair_id] == len(batch) else {}
                centered |= {
                    index: _center_values(columns[index][both_finite])
                    for index in {a, b} - centered.keys()
                }
                (x, *stats_a), (y, *stats_b) = centered[a], centered[b]
                moments[:, pair_id] = (x * y).sum(), *stats_a, *stats_b
        moment_arrays = (pa.array(values, mask=counts == 0) for values in moments)
        yield pa.record_batch(
            [*pair_indices, counts, *moment_arrays], ["a", "b", "n", *_MOMENT_COLUMNS]
        )


def _center_values(values: np.ndarray) -> tuple:
    """Return the mean-centered values, the mean, the sum of squared deviations, the minimum and the maximum."""
    deviations = values - (mean := values.mean())
    return deviations, mean, (deviations * deviations).sum(), values.min(), values.max()


def _add_column_names(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    name_cols = (column_name_at(columns, side).alias(f"column_{side}") for side in "ab")
    return pairs.select(*name_cols, "*").drop("a", "b")


def compute_correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered column pair, using pairwise-complete rows."""
    # Append an all-null row so that every pair appears even for empty input. It does not affect the statistics.
    padded_df = rows.unionByName(
        rows.sparkSession.range(0, 1, 1, 1).drop("id"), allowMissingColumns=True
    )
    symmetric_pairs = expr(
        "array_distinct(array(struct(a, b), struct(b as a, a as b)))"
    )
    return _add_column_names(
        _compute_pearson(padded_df, columns, True).select(
            inline(symmetric_pairs), "pair_rows", "correlation"
        ),
        columns,
    )


def find_correlated_pairs(
    rows: DataFrame, columns: Sequence[str], above: float = 0.8
) -> DataFrame:
    """Return the pairs of distinct columns whose absolute correlation is strictly greater than `above`."""
    return _add_column_names(
        _compute_pearson(rows, columns, False).filter(F.abs("correlation") > above),
        columns,
    )


def cramers_v(rows: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute bias-corrected Cramer's V (Bergsma, 2013) as the `association` of each given column pair.

    `pair_rows` counts the rows where both columns are non-null, and `values_a` and `values_b` are the distinct counts
    over those rows. The result is between 0 and 1, or null if either column is constant or has only unique values.
    Values are compared by 64-bit hash to keep the many contingency cells small.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    hashed_df = rows.selectExpr(
        *(
            f"if({quoted(name)} is null, null, xxhash64({quoted(name)}))"
            for name in columns
        )
    )
    ship_package(rows.sparkSession)
    count_cells = partial(
        _count_contingency_cells,
        [(columns.index(a), columns.index(b)) for a, b in pairs],
    )
    cells_df = hashed_df.mapInArrow(
        count_cells, "pair int, value_a bigint, value_b bigint, n bigint"
    )
    cells_df = cut_lineage(
        cells_df.groupBy("pair", "value_a", "value_b").agg(F.sum("n").alias("n"))
    )
    joined_df = cells_df
    for side in "ab":
        marginals_df = cells_df.groupBy("pair", f"value_{side}").agg(
            F.sum("n").alias(f"rows_{side}")
        )
        joined_df = joined_df.join(marginals_df, ["pair", f"value_{side}"])
    # Each value's cell counts sum to its marginal total, so summing count / marginal gives the distinct count.
    stats_df = joined_df.groupBy("pair").agg(
        F.sum("n").alias("pair_rows"),
        *(
            expr(f"bigint(round(sum(n / rows_{side}))) as values_{side}")
            for side in "ab"
        ),
        expr("sum(n / rows_a * n / rows_b) - 1 as contingency"),
    )
    indexed_pairs = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    pairs_df = create_local_dataframe(
        rows.sparkSession, indexed_pairs, "pair int, column_a string, column_b string"
    )
    count_cols = ["pair_rows", "values_a", "values_b"]
    numerator = expr(
        "greatest(contingency * (pair_rows - 1) - (values_a - 1d) * (values_b - 1), 0)"
    )
    denominator = least(
        *(expr(f"(values_{side} - 1d) * (pair_rows - values_{side})") for side in "ab")
    )
    association = sqrt(clip(try_divide(numerator, denominator), 0, 1)).alias(
        "association"
    )
    return (
        pairs_df.join(stats_df, "pair", "left")
        .fillna(0, count_cols)
        .select("column_a", "column_b", *count_cols, association)
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate record batches into batches of about `COUNTED_BYTES`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= COUNTED_BYTES:
            buffer = [pa.concat_batches(buffer)]
            buffered_bytes = 0
            yield buffer.pop()
    if buffer:
        yield pa.concat_batches(buffer)


def _count_contingency_cells(
    pairs: Sequence[tuple[int, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial contingency tables. Counting column-wise avoids exploding each input row into one row per pair."""
    for batch in _coalesce_batches(batches) if pairs else ():
        codes, values, tables = [], [], []
        for column in batch.columns:
            encoded = column.dictionary_encode()
            # Code 0 is reserved for null.
            codes.append(encoded.indices.fill_null(-1).to_numpy() + 1)
            values.append(encoded.dictionary.to_numpy())
        for pair_id, (a, b) in enumerate(pairs):
            width = np.int64(len(values[b]) + 1)
            flat_indices = codes[a] * width + codes[b]
            if len(values[a]) * width <= len(batch):
                counts = np.bincount(flat_indices)
                cells = np.flatnonzero(counts)
                counts = counts[counts > 0]
            else:
                cells, counts = np.unique(flat_indices, return_counts=True)
            codes_a, codes_b = np.divmod(cells, width)
            non_null = (codes_a > 0) & (codes_b > 0)
            pair_ids = np.full(non_null.sum(), pair_id, np.int32)
            tables.append(
                (
                    pair_ids,
                    values[a][codes_a[non_null] - 1],
                    values[b][codes_b[non_null] - 1],
                    counts[non_null],
                )
            )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*tables))), ["pair", "value_a", "value_b", "n"]
        )
