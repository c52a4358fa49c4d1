"""The training data format shared by all learners."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, shiftright

from tabflow.ml.vocabulary import FOLD_COL
from tabflow.session import cut_lineage

# Each fold is bucketed by key into at least MIN_BLOCKS blocks, with approximate limits on rows and cells per block.
BLOCK_ROWS = 10_000
BLOCK_CELLS = 4_000_000
MIN_BLOCKS = 2

# Use BASE_PARTITIONS partitions if there are enough blocks, and more if a partition would exceed BLOCKS_PER_PARTITION.
BASE_PARTITIONS = 8
BLOCKS_PER_PARTITION = 16
MAX_PARTITIONS = 20_000


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with the columns `FOLD_COL`, a unique pseudo-random `key`, a numeric `label` and `features`.

    `count` is the number of rows per fold, and `classes` is 0 for regression. The trailing features may be one-hot
    encoded groups, whose sizes are listed in `indicators`.
    """

    rows: DataFrame
    count: int
    width: int
    classes: int
    folds: int = 1
    indicators: tuple[int, ...] = ()

    @property
    def blocks(self) -> int:
        """The number of blocks per fold. It depends only on the data, so fits are reproducible on any cluster."""
        required_blocks = max(
            MIN_BLOCKS, self.count / BLOCK_ROWS, self.count * self.width / BLOCK_CELLS
        )
        return 1 << math.ceil(math.log2(required_blocks))

    @property
    def partitions(self) -> int:
        total_blocks = self.folds * self.blocks
        return min(
            total_blocks,
            max(BASE_PARTITIONS, math.ceil(total_blocks / BLOCKS_PER_PARTITION)),
            MAX_PARTITIONS,
        )

    @property
    def run(self) -> int:
        """The number of consecutive blocks of a fold to co-locate, so that each task aggregates only a few folds."""
        max_run_length = min(
            self.folds * self.blocks // self.partitions, self.blocks // MIN_BLOCKS
        )
        return 1 << max_run_length.bit_length() - 1 if self.folds > 1 else 1

    @property
    def block(self) -> Column:
        """A row's block ID, unique across all folds."""
        return expr(f"{FOLD_COL} * {self.blocks}L + pmod(key, {self.blocks})")

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition runs of blocks round-robin so every fold spans several partitions, then sort by block and key."""
        partition_id = (
            shiftright(self.block, self.run.bit_length() - 1) % self.partitions
        ).cast("int")
        return rows.repartitionById(self.partitions, partition_id).sortWithinPartitions(
            self.block, "key"
        )

    def fold(
        self, index: int, to_df: Callable[[TrainingSet], DataFrame] = attrgetter("rows")
    ) -> TrainingSet:
        """Return a single fold. If there are several, repartition it and materialise the result of `to_df`."""
        if self.folds == 1:
            return self
        single_fold = replace(self, folds=1)
        fold_df = self.rows.filter(col(FOLD_COL) == index).withColumn(FOLD_COL, lit(0))
        return replace(
            single_fold,
            rows=cut_lineage(
                to_df(replace(single_fold, rows=single_fold.arrange(fold_df)))
            ),
        )
