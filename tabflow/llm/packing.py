"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into chunks according to the binary representation of its token count, and chunks are bucketed
by length. Each chunk is its own sequence, so no sequence crosses a document boundary or needs padding. A training
batch draws its sequences from a single bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from tabflow.llm.arrays import sizes_to_offsets, segment_ids
from tabflow.llm.bpe import BPETokenizer
from tabflow.llm.tasks import (
    Batches,
    Columns,
    map_in_arrow,
    materialize,
    text_bytes,
    text_slices,
)
from tabflow.llm.texts import TextBatch
from tabflow.operators.ranking import assign_shuffled_positions


def pack(
    docs: DataFrame,
    tokenizer: BPETokenizer,
    end_id: int,
    longest: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into non-overlapping sequences, one per row.

    `doc_id`, `doc_tokens` and `start` locate the sequence in its source document. `length`, a power of two up to
    `longest`, is the bucket key, and `ids` holds the tokens as little-endian unsigned 32-bit integers. `position` is
    the index in a seeded shuffle of the bucket, so `position div n` gives batches of size n. `sequence_id` numbers all
    sequences from 0, bucket by bucket, longest first. Neither depends on the input partitioning.

    A null or empty text yields the single sequence `[end_id]`. A very long text yields many sequences of `longest`
    tokens. Duplicate rows and rows with a null id are packed normally. Empty input returns no rows; other columns are
    ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("The longest sequence must be a power of two")
    chunks = materialize(_tokenize_and_split(docs, tokenizer, end_id, longest))
    bucket_sizes = dict(chunks.groupBy("length").count().collect())
    sort_key = struct(
        xxhash64(lit(seed), "doc_id", "start", "checksum").alias("hash"),
        "doc_id",
        "start",
    )
    # Count every few tokens as one row, so buckets are partitioned by token volume rather than by chunk count.
    effective_rows = (
        max((length * size for length, size in bucket_sizes.items()), default=0) // 4
    )
    shuffled = assign_shuffled_positions(
        chunks, sort_key, effective_rows, by=["length"]
    )
    offset_terms = (
        when(col("length") < length, size).otherwise(0)
        for length, size in bucket_sizes.items()
    )
    return shuffled.withColumn("sequence_id", sum(offset_terms, col("position"))).drop(
        "checksum"
    )


def power_of_two_lengths(
    token_counts: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened chunk lengths, longest first within each document, and the chunk count per document."""
    powers = longest >> np.arange(longest.bit_length())
    repeats = token_counts[:, None] // powers
    repeats[:, 1:] %= 2
    return np.repeat(np.tile(powers, len(token_counts)), repeats.ravel()), repeats.sum(
        axis=1
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer: BPETokenizer, end_id: int, longest: int
) -> DataFrame:
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def split_into_chunks(batches: Batches) -> Iterator[Columns]:
        for batch, texts in text_slices(batches):
            ids, counts = tokenizer_bc.value.encode(texts)
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            doc_tokens = counts + 1
            lengths, chunk_counts = power_of_two_lengths(doc_tokens, longest)
            doc_idx = segment_ids(chunk_counts)
            offsets = sizes_to_offsets(lengths)
            starts = offsets[:-1] - sizes_to_offsets(doc_tokens)[doc_idx]
            yield batch["doc_id"].take(doc_idx), doc_tokens[
                doc_idx
            ], starts, lengths, TextBatch(ids.view(np.uint8), 4 * offsets).column()

    rows = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    chunks = map_in_arrow(
        rows,
        split_into_chunks,
        "doc_id long, doc_tokens long, start long, length long, ids binary",
    )
    return chunks.withColumn("checksum", F.hash("ids", "doc_tokens"))
