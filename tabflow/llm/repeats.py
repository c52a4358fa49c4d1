"""Exact substring deduplication: remove every byte of any long substring that occurs more than once (Lee et al., 2022).

The suffix index provides the seeds. Each seed is extended to its context (the bytes of all windows that selected it),
and contexts are shuffled by prefix. Sorting them by the bytes to the right and to the left of their anchors, then
taking the longest common prefix (LCP) of neighbours, identifies exactly which windows are equal. Text without seeds is
never sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tabflow.functions.columns import column
from tabflow.llm.arrays import (
    sizes_to_offsets,
    list_sizes,
    to_list_array,
    merge_spans,
    numbers,
    segment_ids,
    concat_ranges,
    runs,
)
from tabflow.llm.suffix_index import SuffixSampling, SuffixIndex
from tabflow.llm.tasks import (
    Batches,
    Columns,
    new_scratch_path,
    map_in_arrow,
    get_shuffle_partitions,
    slice_by_size,
    text_bytes,
    text_slices,
)
from tabflow.llm.texts import TextBatch
from tabflow.sources.frames import as_schema

# A segment is the byte range `start` to `end` of a text. If `context` is set, it still has to be compared with the
# other contexts in its `group`, and `lead` is the anchor's offset within it. If null, it is a confirmed duplicate.
SEGMENTS_SCHEMA = "doc_key long, text_hash long, start int, end int, group long, lead int, context binary"
SPANS_SCHEMA = "doc_key long, text_hash long, start int, end int"

# Sentinel `lead` value indicating that the context is the 128-bit digest of a single window.
DIGEST_MARKER = -1

# Hot prefixes are hashed into this many slots, which bounds the size of the broadcast.
HOT_KEY_SLOTS = 1 << 24

# Approximate number of context bytes that a task processes at a time.
CONTEXT_BYTES = 1 << 22


def deduplicate_substrings(
    docs: DataFrame,
    sampling: SuffixSampling = SuffixSampling(),
    batches: int = 4,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Index `docs` in `batches` batches under a new scratch directory, then apply `remove_duplicate_spans`."""
    index = SuffixIndex(
        docs.sparkSession,
        new_scratch_path(docs),
        get_shuffle_partitions(docs),
        sampling,
    )
    for batch_id in range(batches):
        index.add(
            docs.filter(pmod(F.hash("doc_id"), lit(batches)) == batch_id), str(batch_id)
        )
    return remove_duplicate_spans(docs, index, keep)


def remove_duplicate_spans(
    docs: DataFrame,
    index: SuffixIndex,
    keep: Sequence[str] = ("doc_id",),
    crowd: int = 100_000,
) -> DataFrame:
    """Remove every byte covered by a duplicated substring. `docs` must be the full set of documents in `index`.

    Substrings are `min_length` bytes of the UTF-8 input. Occurrences may overlap or be in the same text, but never
    cross texts. All occurrences are removed, so no tie-breaking is needed. Returns one row per input row with the
    `keep` columns, `n_bytes`, `removed` (the maximal removed spans as `start` and `end`, in order) and `kept` (the
    remaining bytes, which may split a character).

    Null text is treated as empty, and text shorter than `min_length` is unchanged. A duplicate row counts as a second
    occurrence. Rows with null or duplicate ids are handled like any other. Empty input returns no rows, and other
    columns are ignored.

    To avoid skew, the contexts of a prefix with more than `crowd` occurrences are not sent to a single task. They are
    compared by per-window digests instead, which gives the same result.
    """
    sampling = index.sampling
    slot_col = (crc32("prefix") % HOT_KEY_SLOTS).cast("int")
    hot_slots = (
        index.frequent_prefixes(crowd)
        .select(slot_col)
        .distinct()
        .toArrow()
        .column(0)
        .to_numpy()
    )
    hot_slots_bc = docs.sparkSession.sparkContext.broadcast(
        np.append(np.sort(hot_slots), HOT_KEY_SLOTS)
    )

    doc_key = zeroifnull(col("doc_id").cast("long"))
    passthrough = struct(*map(column, keep))
    texts_df = docs.select(
        doc_key.alias("doc_key"),
        passthrough.alias("carried"),
        text_bytes().alias("text"),
    )
    # Both joins below read the same columns from this shuffle, so Spark reuses the exchange and runs it only once.
    texts_df = texts_df.repartition(get_shuffle_partitions(docs), "doc_key")
    seeds_by_doc = index.seeds().groupBy(col("doc_id").alias("doc_key"))
    seeded_df = texts_df.join(
        seeds_by_doc.agg(collect_list(struct("offset", "extent")).alias("seeds")),
        "doc_key",
        "left",
    )

    def extract_segments(batches: Batches) -> Iterator[Columns]:
        for batch, texts in text_slices(batches):
            for segments in _extract_seed_contexts(
                batch, texts, sampling, hot_slots_bc.value
            ):
                yield from (
                    output.columns for output in _deduplicate_contexts(segments)
                )

    hashed_df = seeded_df.filter(size(coalesce("seeds", array())) > 0).withColumn(
        "text_hash", xxhash64("text")
    )
    segments_df = map_in_arrow(hashed_df, extract_segments, SEGMENTS_SCHEMA)
    grouped_df = segments_df.repartition(
        get_shuffle_partitions(docs), "group"
    ).sortWithinPartitions("group")
    spans_df = map_in_arrow(
        grouped_df,
        partial(_find_duplicate_spans, min_length=sampling.min_length),
        SPANS_SCHEMA,
    )
    doc_spans_df = spans_df.groupBy("doc_key").agg(
        collect_list(struct("text_hash", "start", "end")).alias("spans")
    )
    annotated_df = texts_df.join(doc_spans_df, "doc_key", "left").withColumn(
        "text_hash", xxhash64("text")
    )
    added_fields = as_schema(
        "n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
    )
    return map_in_arrow(
        annotated_df,
        _remove_spans,
        StructType([*texts_df.schema["carried"].dataType, *added_fields]),
    )


def _extract_seed_contexts(
    batch: pa.RecordBatch,
    texts: TextBatch,
    sampling: SuffixSampling,
    hot_slots: np.ndarray,
) -> Batches:
    """Yield the segments surrounding the seeds in `texts`."""
    anchors, window_starts, window_counts = sampling.anchors(texts)
    offsets, extents = map(numbers, batch["seeds"].flatten().flatten())
    doc_idx = segment_ids(list_sizes(batch["seeds"]))
    # When rows share an id, a seed may belong to a different text. The extra comparison is harmless.
    lows, highs = (
        texts.bounds[doc_idx] + np.minimum(offset, texts.sizes[doc_idx])
        for offset in (offsets, offsets + extents + 1)
    )
    lows, highs = merge_spans(
        np.searchsorted(anchors, lows), np.searchsorted(anchors, highs)
    )
    seed_idx = concat_ranges(lows, highs - lows)

    def build_segments(
        starts: np.ndarray,
        sizes: np.ndarray,
        keys: list,
        anchor_offsets: np.ndarray,
        contexts,
    ) -> pa.RecordBatch:
        doc_idx = texts.owner_of(starts)
        groups = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)
        doc_offsets = starts - texts.bounds[doc_idx]
        segment_cols = {
            "start": doc_offsets,
            "end": doc_offsets + sizes,
            "group": groups.view(np.int64),
            "lead": anchor_offsets,
        }
        key_cols = {
            name: batch[name].take(doc_idx) for name in ("doc_key", "text_hash")
        }
        return pa.record_batch(
            key_cols | segment_cols | {"context": pa.array(contexts, pa.large_binary())}
        )

    for chunk in slice_by_size(
        window_counts[seed_idx] + sampling.min_length, CONTEXT_BYTES
    ):
        anchor_pos = anchors[seed_idx[chunk]]
        context_starts = window_starts[seed_idx[chunk]]
        counts = window_counts[seed_idx[chunk]]
        prefixes, sizes = (
            sampling.prefixes(texts, anchor_pos),
            counts + sampling.min_length - 1,
        )
        slots = np.fromiter(map(zlib.crc32, prefixes), np.int64) % HOT_KEY_SLOTS
        is_cold = hot_slots[np.searchsorted(hot_slots, slots)] != slots
        contexts = texts.excerpts(context_starts[is_cold], sizes[is_cold]).column()
        yield build_segments(
            context_starts[is_cold],
            sizes[is_cold],
            prefixes[is_cold],
            (anchor_pos - context_starts)[is_cold],
            contexts,
        )

        starts, data = concat_ranges(
            context_starts[~is_cold], counts[~is_cold]
        ), memoryview(texts.data)
        digests = [
            xxhash.xxh3_128_digest(data[start : start + sampling.min_length])
            for start in starts.tolist()
        ]
        yield build_segments(
            starts,
            sampling.min_length,
            digests,
            np.full(len(starts), DIGEST_MARKER),
            digests,
        )


def _deduplicate_contexts(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return one segment per distinct context, and the merged spans of all segments whose context is duplicated."""
    codes = numbers(segments["context"].dictionary_encode().indices)
    _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    duplicates = segments.filter(counts[codes] > 1)
    doc_keys, hashes, starts, ends = map(numbers, duplicates.columns[:4])
    row_idx, run_lengths = runs(doc_keys, hashes)
    lows, highs = merge_spans(
        (segment_ids(run_lengths) << 32) + starts,
        (segment_ids(run_lengths) << 32) + ends,
    )
    row_idx = row_idx[lows >> 32]
    nulls = pa.nulls(len(lows))
    spans = [
        doc_keys[row_idx],
        hashes[row_idx],
        lows & 0xFFFFFFFF,
        highs & 0xFFFFFFFF,
        doc_keys[row_idx],
        nulls,
        nulls,
    ]
    return segments.take(first_idx), pa.record_batch(spans, schema=segments.schema)


def _find_duplicate_spans(batches: Batches, min_length: int) -> Iterator[Columns]:
    """Yield duplicate spans from segments sorted by group, buffering only the last group's distinct contexts."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        yield batch.filter(batch["context"].is_null()).columns[:4]
        distinct, spans = _deduplicate_contexts(
            pa.concat_batches([*buffered, batch.filter(batch["context"].is_valid())])
        )
        yield spans.columns[:4]
        last_group_start = runs(numbers(distinct["group"]))[0].max(initial=0)
        yield from _find_shared_windows(distinct[:last_group_start], min_length)
        buffered = [distinct[last_group_start:]]
    for remaining in buffered:
        yield from _find_shared_windows(remaining, min_length)


def _find_shared_windows(
    segments: pa.RecordBatch, min_length: int
) -> Iterator[Columns]:
    """Yield the spans of windows that occur in at least two distinct contexts."""
    segments = segments.filter(numbers(segments["lead"]) != DIGEST_MARKER)
    _, group_sizes = runs(numbers(segments["group"]))
    segments = segments.filter(np.repeat(group_sizes > 1, group_sizes))
    if not segments.num_rows:
        return
    contexts = TextBatch.of(segments["context"])
    left_sizes = numbers(segments["lead"])
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(contexts.data, min_length), min_length
    )
    anchors = contexts.bounds[:-1] + left_sizes
    right_sizes = contexts.sizes - left_sizes
    right_rank, right_lcp = _sort_with_lcp(windows[anchors + min_length], right_sizes)
    left_rank, left_lcp = _sort_with_lcp(windows[anchors][:, ::-1], left_sizes)

    max_left = np.full(len(left_sizes), -1)
    min_left = np.full(len(left_sizes), min_length)
    for n_left in range(left_sizes.max() + 1):
        # Windows starting `n_left` bytes before the anchor are equal if they fall in the same run in both sort orders.
        candidates = np.flatnonzero(
            (left_sizes >= n_left) & (right_sizes >= min_length - n_left)
        )
        left_run = np.cumsum(left_lcp < n_left)[left_rank[candidates]]
        right_run = np.cumsum(right_lcp < min_length - n_left)[right_rank[candidates]]
        _, window_ids, counts = np.unique(
            left_run << 32 | right_run, return_inverse=True, return_counts=True
        )
        shared = candidates[counts[window_ids] > 1]
        max_left[shared], min_left[shared] = n_left, np.minimum(
            min_left[shared], n_left
        )
    # Every window of a context contains its anchor, so the shared windows form one contiguous span.
    has_match = max_left >= 0
    anchor_pos = numbers(segments["start"]) + left_sizes
    yield [
        *segments.filter(has_match).columns[:2],
        (anchor_pos - max_left)[has_match],
        (anchor_pos - min_left + min_length)[has_match],
    ]


def _sort_with_lcp(
    rows: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by their first `sizes` bytes. Return each row's rank and the LCP array, indexed by rank."""
    rows = np.ascontiguousarray(rows * (np.arange(rows.shape[1]) < sizes[:, None]))
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
    mismatches = np.pad(
        rows[order[1:]] != rows[order[:-1]], ((1, 0), (0, 1)), constant_values=True
    )
    return np.argsort(order), mismatches.argmax(axis=1)


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch, texts in text_slices(batches):
        hashes, starts, ends = map(numbers, batch["spans"].flatten().flatten())
        doc_idx = segment_ids(list_sizes(batch["spans"]))
        same_text = hashes == numbers(batch["text_hash"])[doc_idx]
        lows, highs = merge_spans(
            (doc_idx[same_text] << 32) + starts[same_text],
            (doc_idx[same_text] << 32) + ends[same_text],
        )
        doc_idx = lows >> 32
        starts = lows.astype(np.int32)
        ends = highs.astype(np.int32)
        removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        kept_sizes = texts.sizes - np.bincount(
            doc_idx, ends - starts, len(texts)
        ).astype(np.int64)
        kept_texts = TextBatch(
            np.delete(
                texts.data, concat_ranges(texts.bounds[doc_idx] + starts, ends - starts)
            ),
            sizes_to_offsets(kept_sizes),
        )
        removed_per_doc = to_list_array(
            removed_spans, np.bincount(doc_idx, minlength=len(texts))
        )
        yield [
            *batch["carried"].flatten(),
            texts.sizes,
            removed_per_doc,
            kept_texts.column(),
        ]
