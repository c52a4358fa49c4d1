"""Sorted vocabularies for encoding string columns of any cardinality."""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    broadcast,
    col,
    count,
    expr,
    get,
    lit,
    octet_length,
    row_number,
)

from tabflow.functions.columns import constant, quoted
from tabflow.ml.stage import Stage
from tabflow.operators.cells import count_values
from tabflow.operators.ranking import add_running_totals
from tabflow.session import cut_lineage

# Identifies the cross-validation fold of each row, so that all folds can be fitted together.
FOLD_COL = "_fold"

# Size thresholds for the lookup strategy: inline literals in the query plan, then broadcast join, then shuffle join.
INLINE_BYTES = 256 << 10
BROADCAST_BYTES = 32 << 20
_BYTES_PER_ENTRY = 48

# Spark searches array literals linearly, so longer value lists are split into hash buckets.
_VALUES_PER_BUCKET = 16


@dataclass(eq=False)
class Vocabulary(Stage):
    """Label encoder that maps each column's distinct values to their index in code point order.

    Transforming replaces each column with its codes: nulls are preserved and unseen values map to 0. `codes` holds
    all entries, `sizes` and `weights` hold each column's cardinality and size in bytes, and `inline` holds the values
    of vocabularies small enough to inline.
    """

    codes: DataFrame
    sizes: dict[str, int]
    weights: dict[str, int]
    inline: dict[str, list[list[str]]]
    folds: int = 1

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str], folds: int = 1) -> Vocabulary:
        """Build the vocabularies in a single scan, separately for each `FOLD_COL` value if `folds` > 1."""
        rows = rows if folds > 1 else rows.withColumn(FOLD_COL, lit(0))
        group_cols = [FOLD_COL, "column_name"]
        counts_df = cut_lineage(
            count_values(rows, columns, [FOLD_COL]).dropna(subset="value")
        )
        sizes = dict.fromkeys(columns, 0)
        byte_sizes = dict.fromkeys(columns, 0)
        stats_df = counts_df.groupBy(group_cols).agg(
            count("*"), F.sum(octet_length("value") + _BYTES_PER_ENTRY)
        )
        for _, name, size, num_bytes in stats_df.collect():
            sizes[name], byte_sizes[name] = (
                max(sizes[name], size),
                byte_sizes[name] + num_bytes,
            )

        inline = {
            name: [[] for _ in range(folds)]
            for name in columns
            if byte_sizes[name] <= INLINE_BYTES
        }
        for fold, name, value, _ in sorted(
            counts_df.filter(col("column_name").isin(list(inline))).collect()
        ):
            inline[name][fold].append(value)
        if max(byte_sizes.values()) <= BROADCAST_BYTES:
            ranked_df = counts_df.withColumn(
                "code",
                row_number().over(Window.partitionBy(group_cols).orderBy("value")),
            )
        else:
            ranked_df = cut_lineage(
                add_running_totals(counts_df, group_cols, ["value"], {"code": lit(1)})
            )
        return cls(
            ranked_df.withColumn("code", expr("int(code - 1)")),
            sizes,
            byte_sizes,
            inline,
            folds,
        )

    def look_up(self, rows: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Write each column's code to its output column. Null and unseen values map to null."""
        for name, output_col in output_cols.items():
            if name not in self.inline:
                rows = self._join(rows, name, "value", col("code").alias(output_col))
        return rows.withColumns(
            {
                output_cols[name]: self._inline_code(name)
                for name in output_cols
                if name in self.inline
            }
        )

    def _inline_code(self, name: str) -> Column:
        num_buckets = self.sizes[name] // _VALUES_PER_BUCKET + 1
        values = [[] for _ in range(self.folds * num_buckets)]
        codes = [[None] for _ in range(self.folds * num_buckets)]
        for fold, fold_values in enumerate(self.inline[name]):
            for code, value in enumerate(fold_values):
                bucket_index = (
                    fold * num_buckets + zlib.crc32(value.encode()) % num_buckets
                )
                values[bucket_index].append(value)
                codes[bucket_index].append(code)
        hash_sql = (
            f"int(crc32(binary({quoted(name)})) % {num_buckets})"
            if num_buckets > 1
            else "0"
        )
        bucket = expr(
            f"{FOLD_COL} * {num_buckets} + {hash_sql}" if self.folds > 1 else hash_sql
        )
        # array_position returns 0 for an unseen value, and every bucket holds a null code at index 0.
        position = array_position(
            get(constant(values, "array<array<string>>"), bucket), expr(quoted(name))
        )
        return get(
            get(constant(codes, "array<array<int>>"), bucket), position.cast("int")
        )

    def _join(
        self, rows: DataFrame, name: str, match: str, output_col: Column
    ) -> DataFrame:
        join_keys = [FOLD_COL, name] if self.folds > 1 else [name]
        lookup_df = self.codes.filter(col("column_name") == name).select(
            *join_keys[:-1], col(match).alias(name), output_col
        )
        # Frequent values skew the shuffle join; adaptive query execution splits the skewed partitions.
        joined_df = rows.join(
            (
                broadcast(lookup_df)
                if self.weights[name] <= BROADCAST_BYTES
                else lookup_df
            ),
            join_keys,
            "left",
        )
        return joined_df.selectExpr(
            *map(quoted, [*rows.columns, lookup_df.columns[-1]])
        )

    def _targets(self) -> dict[str, str]:
        return {name: f"_code_{index}" for index, name in enumerate(self.sizes)}

    def _transform(self, rows: DataFrame) -> DataFrame:
        code_cols = self._targets()
        codes = {
            name: expr(f"nvl2({quoted(name)}, coalesce({code_col}, 0), null)")
            for name, code_col in code_cols.items()
        }
        return (
            self.look_up(rows, code_cols).withColumns(codes).drop(*code_cols.values())
        )

    def decode(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Decode the codes in `columns` back to their string values."""
        for name in columns:
            rows = self._join(rows, name, "code", col("value").alias("_text"))
            rows = rows.withColumn(name, col("_text")).drop("_text")
        return rows

    def indicators(self, rows: DataFrame) -> DataFrame:
        """Add a sparse one-hot encoding: `width` is the total vocabulary size and `active` lists the nonzero indices."""
        code_cols = self._targets()
        offsets = accumulate(self.sizes.values(), initial=0)
        active_indices = array_compact(
            array(
                *(
                    col(code_col) + offset
                    for code_col, offset in zip(code_cols.values(), offsets)
                )
            )
        )
        encoded_df = self.look_up(rows, code_cols).withColumns(
            {"width": lit(sum(self.sizes.values())), "active": active_indices}
        )
        return encoded_df.drop(*code_cols.values())
