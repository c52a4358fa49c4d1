"""Exact corpus word counts and smoothed unigram scoring, the baseline for more complex language models.

A text is tokenized into its ASCII-lowercased words plus one end-of-text token, encoded as an empty byte string.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    log10,
    size,
    zeroifnull,
)

from tabflow.llm.arrays import list_sizes, to_list_array, numbers, segment_ids
from tabflow.llm.joins import row_key
from tabflow.llm.tasks import (
    Batches,
    Columns,
    map_in_arrow,
    materialize,
    text_bytes,
    text_slices,
)
from tabflow.llm.texts import TextBatch

# Counts are broadcast for short tokens with a relative frequency of at least 1 / COMMON_TOKENS, which caps the
# broadcast at COMMON_TOKENS rows. All other tokens are too rare to be hot keys, or too long, and use a join instead.
COMMON_TOKENS = 1 << 21
MAX_COMMON_TOKEN_BYTES = 32

SLICE_BYTES = 1 << 22


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model with a `count` per `token` in `counts`, the `total` token count and `distinct` vocabulary size."""

    counts: DataFrame
    total: int
    distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        """Count the tokens in the `text` column. Nulls are treated as empty, and duplicate rows are all counted."""
        partial_counts = map_in_arrow(
            docs.select(text_bytes().alias("text")),
            _count_tokens,
            "token binary, count long",
        )
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        total, vocab_size = counts.agg(F.sum("count"), count("*")).first()
        return cls(counts, total or 0, vocab_size)

    def score(self, docs: DataFrame, smoothing: float = 0.1) -> DataFrame:
        """Score each distinct `row_key`, returning `key`, `n_tokens`, `n_known` (in-vocabulary) and `log10_probability`.

        A token with count c has probability (c + smoothing) / (total + smoothing * (distinct + 1)).
        A null or empty text has only the end-of-text token. Empty input returns no rows; other columns are ignored.
        """
        is_common = (col("count") >= self.total / COMMON_TOKENS) & (
            length("token") <= MAX_COMMON_TOKEN_BYTES
        )
        common_broadcast = docs.sparkSession.sparkContext.broadcast(
            self.counts.filter(is_common).toArrow()
        )

        def score_common_tokens(batches: Batches) -> Iterator[Columns]:
            vocab = common_broadcast.value["token"].cast(pa.large_binary())
            counts = common_broadcast.value["count"].to_numpy()
            log_gains = np.append(np.log10(1 + counts / smoothing), 0)
            for batch, texts in text_slices(batches, SLICE_BYTES):
                tokens, doc_indices = _tokenize(texts)
                vocab_indices = numbers(pc.index_in(tokens, vocab).fill_null(-1))
                rare_indices = np.flatnonzero(vocab_indices < 0)
                rare_indices = rare_indices[
                    np.argsort(doc_indices[rare_indices], kind="stable")
                ]
                rare_tokens = to_list_array(
                    tokens.take(rare_indices),
                    np.bincount(doc_indices[rare_indices], minlength=len(texts)),
                )
                yield batch["key"], np.bincount(doc_indices), np.bincount(
                    doc_indices, log_gains[vocab_indices]
                ), rare_tokens

        keyed_df = docs.select(row_key().alias("key"), text_bytes().alias("text"))
        schema = "key struct<doc_id: long, text_hash: long>, n_tokens long, gain double, rest array<binary>"
        partial_scores = materialize(
            map_in_arrow(keyed_df, score_common_tokens, schema)
        )
        rare_matches = partial_scores.select(
            "key", explode("rest").alias("token")
        ).join(self.counts.filter(~is_common), "token")
        rare_scores = rare_matches.groupBy("key").agg(
            count("*").alias("rare_known"),
            F.sum(log10(1 + col("count") / smoothing)).alias("rare_gain"),
        )
        common_scores = partial_scores.groupBy("key").agg(
            count("*").alias("copies"),
            F.max("n_tokens").alias("n_tokens"),
            F.max("gain").alias("gain"),
            F.max(size("rest")).alias("n_rare"),
        )
        oov_log_prob = math.log10(
            smoothing / (self.total + smoothing * (self.distinct + 1))
        )
        total_gain = col("gain") + zeroifnull("rare_gain") / col("copies")
        return common_scores.join(rare_scores, "key", "left").select(
            "key",
            "n_tokens",
            expr("n_tokens - n_rare + zeroifnull(rare_known) div copies").alias(
                "n_known"
            ),
            (col("n_tokens") * oov_log_prob + total_gain).alias("log10_probability"),
        )


def _tokenize(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Return all word tokens followed by all end-of-text tokens, and the index of each token's text."""
    split_texts = pc.ascii_split_whitespace(texts.lowered().column(pa.large_string()))
    raw_tokens = split_texts.flatten().view(pa.large_binary())
    is_word = numbers(pc.binary_length(raw_tokens)) > 0
    end_tokens = pa.repeat(pa.scalar(b"", pa.large_binary()), len(texts))
    doc_indices = np.append(
        segment_ids(list_sizes(split_texts))[is_word], np.arange(len(texts))
    )
    return pa.concat_arrays([raw_tokens.filter(is_word), end_tokens]), doc_indices


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    for _, texts in text_slices(batches, SLICE_BYTES):
        yield _tokenize(texts)[0].value_counts().flatten()
