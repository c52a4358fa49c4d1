"""An incremental suffix index, stored as suffix arrays using the logarithmic method (Bentley and Saxe, 1980).

Each new batch of documents gets its own suffix array, which is merge-joined against every existing level. Levels with
the same number of batches are then compacted, so b batches occupy about log2(b) levels and each suffix is rewritten
about log2(b) times.

The arrays are sparse. Winnowing (Schleimer et al., 2003) selects one anchor position in every window of `min_length`
bytes, based only on that window's contents. Identical windows therefore select the same relative position, so only
suffixes that start at anchors need indexing, about one in `min_length / 2`. Suffixes are sorted by their first `depth`
bytes, and those that share this prefix are seeds. Every repeated window contains a seed, and `repeats` extends the
seeds to exact matches.

Each array is a Parquet table, bucketed and sorted by prefix. Scans and compactions are bucketed sort-merge joins, so
only the new batch is ever shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, zeroifnull

from tabflow.llm.arrays import GOLDEN_GAMMA, numbers, concat_ranges, runs
from tabflow.llm.tasks import Batches, Columns, map_in_arrow, text_bytes, text_slices
from tabflow.llm.texts import TextBatch
from tabflow.sources.files import Location
from tabflow.sources.frames import create_local_dataframe

# Each row represents the `count` suffixes that start with `prefix` by the one at `offset` in `doc_id`. A single-batch
# array also stores the other suffixes, with `head` set to false. Duplicates already matched within a task have a null
# prefix and are stored as the span from `offset` to `offset + extent`. Their `lane` is the document id, which salts
# the bucket key so that a frequently repeated passage does not cause skew.
SUFFIXES_SCHEMA = "prefix binary, lane long, doc_id long, offset int, count long"
BATCH_SUFFIXES_SCHEMA = f"{SUFFIXES_SCHEMA}, extent int, head boolean"
SEEDS_SCHEMA = "doc_id long, offset int, extent int"
ORDER = ["prefix", "lane"]


@dataclass(frozen=True)
class SuffixSampling:
    """Suffix sampling that detects every repeat of `min_length` bytes, using a sort key of `depth` bytes."""

    min_length: int = 200
    depth: int = 32

    def __post_init__(self) -> None:
        if not 8 <= self.depth <= self.min_length:
            raise ValueError(
                "The depth must lie between 8 and the least length of a repeat"
            )

    def anchors(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted anchors, the start of the first window that selects each, and each one's window count."""
        num_windows = len(texts.data) - self.min_length + 1
        if num_windows < 1:
            return (np.zeros(0, np.int64),) * 3
        # A rank packs a hash of the bytes at a position into the high 32 bits and the position into the low 32 bits.
        ranks = (texts.octets() ^ GOLDEN_GAMMA) * GOLDEN_GAMMA >> 32 << 32 | np.arange(
            len(texts.data), dtype=np.uint64
        )
        num_candidates = self.min_length - self.depth + 1
        covered = 1
        while step := min(covered, num_candidates - covered):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            covered = covered + step
        window_anchors = np.full(len(texts.data), -1, np.int32)
        window_anchors[:num_windows] = ranks[:num_windows].astype(np.int32)
        tail_sizes = np.minimum(texts.sizes, self.min_length - 1)
        window_anchors[concat_ranges(texts.bounds[1:] - tail_sizes, tail_sizes)] = -1
        run_starts, run_lengths = runs(window_anchors)
        is_valid = window_anchors[run_starts] >= 0
        return (
            window_anchors[run_starts[is_valid]].astype(np.int64),
            run_starts[is_valid],
            run_lengths[is_valid],
        )

    def prefixes(self, texts: TextBatch, anchors: np.ndarray) -> np.ndarray:
        """Return the first `depth` bytes of each anchor's suffix, one row per anchor."""
        return np.lib.stride_tricks.sliding_window_view(texts.data, self.depth)[anchors]


class SuffixIndex:
    """A suffix index stored under `root`, which all executors must share. An existing index keeps its saved settings.

    `buckets` is the number of tasks per level; size it for the expected final corpus. A batch is committed by an
    atomic rename, so a failed `add` is safe to retry. Only one writer at a time is supported. Compacted levels remain
    on disk; any data not referenced by the latest state file can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int,
        sampling: SuffixSampling = SuffixSampling(),
    ):
        self.spark = spark
        self._root = Location(spark, root)
        self._state = {
            "sampling": asdict(sampling),
            "buckets": buckets,
            "batches": [],
            "levels": [],
            "seeds": [],
        }
        if state_files := (self._root / "states").names():
            self._state = (self._root / "states" / state_files[-1]).read_json()
        self.sampling = SuffixSampling(**self._state["sampling"])

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [num_batches for num_batches, _ in self._state["levels"]]

    def add(self, docs: DataFrame, batch_name: str) -> None:
        """Index the `text` of new documents by `doc_id` and record their seeds. Idempotent per `batch_name`.

        Compaction is deferred until the next batch scans the levels, so the final batch never triggers one.
        """
        if batch_name in self._state["batches"]:
            return
        levels = self._merged(self._state["levels"])
        path = self._write(self._suffix_array(docs))
        batch_seeds = (
            self._read(path, BATCH_SUFFIXES_SCHEMA)
            .filter("count > 1 or not head")
            .select("doc_id", "offset", "extent")
        )
        cross_batch_seeds = (
            _find_new_seeds(self._level(1, path), self._level(*level))
            for level in levels
        )
        seeds_path = f"seeds/{uuid.uuid4().hex}"
        reduce(DataFrame.unionByName, cross_batch_seeds, batch_seeds).write.parquet(
            (self._root / seeds_path).path, compression="zstd"
        )

        state = self._state | {
            "batches": [*self._state["batches"], batch_name],
            "levels": [*levels, [1, path]],
            "seeds": [*self._state["seeds"], seeds_path],
        }
        with (
            self._root / "states" / f"{len(state['batches']):09d}.json"
        ).publishing() as staging_file:
            staging_file.write_json(state)
        self._state = state

    def seeds(self) -> DataFrame:
        """Return the spans (`offset` to `offset + extent` in `doc_id`) in which every anchor's prefix is duplicated."""
        paths = [(self._root / name).path for name in self._state["seeds"]]
        return (
            self.spark.read.schema(SEEDS_SCHEMA).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], SEEDS_SCHEMA)
        )

    def frequent_prefixes(self, threshold: int) -> DataFrame:
        """Return a superset of the prefixes that occur more than `threshold` times.

        Any such `prefix` must occur more than `threshold / len(levels)` times in at least one level.
        """
        levels = [self._level(*level) for level in self._state["levels"]]
        candidates = (
            level.filter(col("count") * len(levels) > threshold).select("prefix")
            for level in levels
        )
        return reduce(
            DataFrame.union,
            candidates,
            create_local_dataframe(self.spark, [], "prefix binary"),
        )

    def _suffix_array(self, docs: DataFrame) -> DataFrame:
        text_df = docs.select(
            zeroifnull(col("doc_id").cast("long")).alias("doc_id"),
            text_bytes().alias("text"),
        )
        suffixes = map_in_arrow(
            text_df,
            partial(_sort_suffixes, sampling=self.sampling),
            f"{SUFFIXES_SCHEMA}, extent int",
        )
        prefix_window = Window.partitionBy(*ORDER).orderBy("doc_id", "offset")
        unbounded_window = prefix_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_head = (row_number().over(prefix_window) == 1) & col("prefix").isNotNull()
        bucketed_df = suffixes.repartition(self._state["buckets"], *ORDER)
        return bucketed_df.withColumns(
            {"count": F.sum("count").over(unbounded_window), "head": is_head}
        )

    def _merged(self, levels: list) -> list:
        levels = list(levels)
        while len(levels) > 1 and levels[-1][0] == levels[-2][0]:
            newer, older = levels.pop(), levels.pop()
            merged_df = _sort_merge_join(
                self._level(*newer), self._level(*older), "full"
            ).selectExpr(
                *ORDER,
                "coalesce(older.doc_id, newer.doc_id) as doc_id",
                "coalesce(older.offset, newer.offset) as offset",
                "zeroifnull(older.count) + zeroifnull(newer.count) as count",
            )
            levels.append([newer[0] + older[0], self._write(merged_df)])
        return levels

    def _level(self, num_batches: int, path: str) -> DataFrame:
        """Read a level, returning one row per distinct prefix."""
        return (
            self._read(path, SUFFIXES_SCHEMA)
            if num_batches > 1
            else self._read(path, BATCH_SUFFIXES_SCHEMA).filter("head")
        )

    def _write(self, suffixes: DataFrame) -> str:
        path = f"levels/{uuid.uuid4().hex}"
        with self._table_name() as table_name:
            writer = suffixes.write.bucketBy(self._state["buckets"], *ORDER).sortBy(
                *ORDER
            )
            writer.saveAsTable(
                table_name,
                "parquet",
                path=(self._root / path).qualified(),
                compression="zstd",
            )
        return path

    def _read(self, path: str, schema: str) -> DataFrame:
        bucket_spec = f"CLUSTERED BY (prefix, lane) SORTED BY (prefix, lane) INTO {self._state['buckets']} BUCKETS"
        location = (self._root / path).literal()
        with self._table_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION {location}"
            )
            return self.spark.table(table_name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only through the catalog. Dropping an external table leaves its files in place.
        """
        table_name = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _sort_merge_join(newer_df: DataFrame, older_df: DataFrame, how: str) -> DataFrame:
    return (
        newer_df.alias("newer").hint("merge").join(older_df.alias("older"), ORDER, how)
    )


def _find_new_seeds(newer_df: DataFrame, older_df: DataFrame) -> DataFrame:
    """Return head rows that match across the two levels, skipping those with `count` > 1, which are already seeds."""
    stack_expr = "stack(2, newer.doc_id, newer.offset, newer.count, older.doc_id, older.offset, older.count)"
    matched_df = _sort_merge_join(newer_df, older_df, "inner").selectExpr(
        f"{stack_expr} as (doc_id, offset, count)"
    )
    return matched_df.filter("count = 1").selectExpr("doc_id", "offset", "0 as extent")


def _sort_suffixes(batches: Batches, sampling: SuffixSampling) -> Iterator[Columns]:
    """Sort each text slice's sampled suffixes, yielding the first per distinct prefix and the duplicates as spans."""
    for batch, texts in text_slices(batches):
        anchors, _, _ = sampling.anchors(texts)
        if not len(anchors):
            continue
        doc_indices = texts.owner_of(anchors)
        doc_ids = numbers(batch["doc_id"])[doc_indices]
        offsets = anchors - texts.bounds[doc_indices]
        prefixes = sampling.prefixes(texts, anchors)
        sort_keys = prefixes.view(f"S{sampling.depth}").ravel()
        suffix_array = np.argsort(sort_keys, kind="stable")
        starts, counts = runs(sort_keys[suffix_array])
        heads = suffix_array[starts]
        zeros = np.zeros(len(starts), np.int64)
        head_prefixes = TextBatch(
            prefixes[heads].ravel(), sampling.depth * np.arange(len(heads) + 1)
        )
        yield head_prefixes.column(), zeros, doc_ids[heads], offsets[
            heads
        ], counts, zeros

        duplicates = np.delete(np.arange(len(anchors)), heads)
        starts, counts = runs(
            doc_indices[duplicates], duplicates - np.arange(len(duplicates))
        )
        first = duplicates[starts]
        last = duplicates[starts + counts - 1]
        yield pa.nulls(len(first)), doc_ids[first], doc_ids[first], offsets[
            first
        ], counts, offsets[last] - offsets[first]
