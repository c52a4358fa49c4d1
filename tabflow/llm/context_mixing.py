"""Bits-per-byte scoring with online logistic context mixing (Mahoney, 2005).

Each bit is predicted from several contexts: the last few bytes and the current word prefix. The successors of each
context are counted over the whole training corpus in a single pass that is independent of row order. Each context has
its own counts, so the model grows with the corpus. The most frequent contexts are broadcast, and the rest are joined.

Each text is then scored from left to right. A mixer combines the predictors' log-odds using one of several weight sets,
selected by a gate: the number of predictors whose context was seen in training, and which nibble is next. An adaptive
probability map (APM) refines the result according to its confidence. Both are trained online on the prediction errors
so far and are reset for each text, so a score is a true probability and is independent of the other scored texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    length,
    monotonically_increasing_id,
    shiftright,
    struct,
    try_divide,
)
from pyspark.sql.types import StructType

from tabflow.functions.columns import column
from tabflow.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    to_list_array,
    splitmix64,
    numbers,
    concat_ranges,
    runs,
)
from tabflow.llm.tasks import (
    Batches,
    Columns,
    map_in_arrow,
    get_shuffle_partitions,
    slice_by_size,
    materialize,
    materialize_bucketed,
    text_bytes,
    text_slices,
    total_bytes,
)
from tabflow.llm.texts import TextBatch
from tabflow.sources.frames import as_schema

# A context is a number of preceding bytes (at most 8). WORD_CONTEXT uses up to 8 bytes since the last whitespace.
WORD_CONTEXT = -1
CONTEXTS = (1, 2, 4, WORD_CONTEXT)

# End-of-text marker, appended so that the end of a text is predicted too. This byte never occurs in UTF-8.
END = 0xFF

# An n-gram packs a context and its successor byte into one integer: a 56-bit key, then the byte. Contexts of up to this
# many bytes are encoded in the key without collisions; longer contexts and words are hashed to the full key width.
MAX_EXACT_CONTEXT_BYTES = 6

# Contexts of up to this many bytes have low enough cardinality to be counted in a dense table instead of by sorting.
MAX_DENSE_CONTEXT_BYTES = 2

# An n-gram's `odds` are eight int8 values: the log-odds of each bit of its successor byte, quantized to LOG_ODDS_STEP.
# A stored context lists its successors in the `followers` column, each as a byte with its log-odds.
SUCCESSOR_DTYPE = np.dtype([("byte", "u1"), ("odds", "<i8")])
LOG_ODDS_STEP = 1 / 12
PRIOR_COUNT = 0.3

# Row x converts an n-gram's log-odds to those of an n-gram whose XOR with it is x: unchanged before the first differing
# bit, negated at that bit, and zero after it. The last row is for an n-gram with a different context.
_XOR_PREFIXES = np.arange(257)[:, None] >> np.arange(7, -1, -1)
BIT_SIGNS = (_XOR_PREFIXES == 0).astype(np.int8) - (_XOR_PREFIXES == 1)

# Contexts are partitioned into one block per BLOCK_BYTES of text. Each merge takes at most FAN_IN count lists or about
# MAX_BUFFERED_NGRAMS n-grams, and a map task flushes its partial counts whenever it has buffered that many n-grams.
BLOCK_BYTES = 1 << 22
FAN_IN = 512
MAX_BUFFERED_NGRAMS = 1 << 21

# Frequent n-grams are broadcast in shards of about this size, which are streamed through the driver one at a time.
# Shards are range-partitioned on the leading RANGE_BITS bits of the key.
PIECE_GRAMS = 1 << 19
RANGE_BITS = 16

# N-grams in ascending order, paired with their counts or their log-odds.
NgramCounts = GramTable = tuple[np.ndarray, np.ndarray]

# The mixer and APM are updated after each step. The step size is a quarter of the bytes scored so far, clamped to these
# bounds, so they adapt quickly at first and then stabilize. Texts are batched to at most BYTES_PER_STEP bytes per step.
SHORTEST_STEP, LONGEST_STEP = 128, 2048
BYTES_PER_STEP = 6144
MIXER_RATE = 0.005
MAP_RATE = 0.002
PROBABILITY_MAP_BINS = 8

# Approximate chunk sizes, in bytes of text, for n-gram encoding and lookup. They keep the working set in the CPU cache.
_GRAMS_AT_ONCE = 1 << 14
_LOOKUPS_AT_ONCE = 1 << 18

# Each task caches its lookups in a table with 2**MEMO_BITS slots.
MEMO_BITS = 20


@dataclass(frozen=True)
class ContextMixer:
    """A context-mixing model whose `pieces` are broadcast n-gram table shards for the frequent contexts, in key order.

    `rare` holds every remaining `context` with its `followers`, or is None if all contexts are broadcast.
    """

    contexts: tuple[int, ...]
    pieces: tuple[Broadcast[GramTable], ...]
    rare: DataFrame | None = None

    @property
    def grams(self) -> np.ndarray:
        """The n-grams of all broadcast shards, fetched for inspection."""
        return np.concatenate(
            [np.empty(0, np.uint64), *(shard.value[0] for shard in self.pieces)]
        )

    @property
    def odds(self) -> np.ndarray:
        """The packed log-odds corresponding to `grams`."""
        return np.concatenate(
            [np.empty(0, np.int64), *(shard.value[1] for shard in self.pieces)]
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        contexts: Sequence[int] = CONTEXTS,
        max_model_bytes: int = 1 << 27,
    ) -> ContextMixer:
        """Fit the model by counting every bit of the `text` column.

        Nulls are treated as empty, duplicate rows are each counted, and a model fitted on no rows costs 8 bits a byte.

        List `contexts` from the most general to the most specific. `max_model_bytes` limits the broadcast part of the
        model. The rest stays in a partitioned table, so the limit affects the cost of scoring but not the scores.
        """
        contexts = tuple(contexts)
        num_partitions = get_shuffle_partitions(docs)
        count_ngrams = partial(
            _count_ngrams_by_block,
            contexts=contexts,
            blocks=max(num_partitions, math.ceil(total_bytes(docs) / BLOCK_BYTES)),
        )
        counts_df = map_in_arrow(
            docs.select(text_bytes().alias("text")),
            count_ngrams,
            "block long, size long, counts binary",
        )
        partitioned_df = counts_df.repartitionById(
            num_partitions, (F.col("block") % num_partitions).cast("int")
        ).sortWithinPartitions("block")
        model_df = materialize(
            map_in_arrow(
                partitioned_df,
                _compute_block_log_odds,
                "context long, level int, followers binary",
            )
        )

        level_sizes = (
            model_df.groupBy("level").agg(F.sum(length("followers"))).collect()
        )
        num_frequent, max_rare_level = 0, -1
        for level, size in sorted(level_sizes, reverse=True):
            if num_frequent + size // SUCCESSOR_DTYPE.itemsize > max_model_bytes // 16:
                max_rare_level = level
                break
            num_frequent += size // SUCCESSOR_DTYPE.itemsize
        frequent_df = model_df.filter(F.col("level") > max_rare_level).drop("level")
        rare_df = (
            model_df.filter(F.col("level") <= max_rare_level).drop("level")
            if max_rare_level >= 0
            else None
        )
        return cls(
            contexts,
            _broadcast_in_pieces(frequent_df, num_frequent // PIECE_GRAMS + 1),
            rare_df,
        )

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the `keep` columns plus `n_bytes`, `bits`, `bits_per_byte` and `log10_probability` of each `text`.

        Rows are scored independently, so duplicate rows and null IDs pass through, and empty input gives empty output.
        A null or empty text costs only its end marker and has null `bits_per_byte`. Other columns are ignored.
        """
        model = ContextMixer(self.contexts, self.pieces)
        score_schema = as_schema("n_bytes long, bits double")
        keep_cols = [
            column(name) for name in keep if name.lower() not in score_schema.names
        ]
        keep_aliases = [f"kept_{index}" for index in range(len(keep_cols))]
        input_df = docs.select(
            text_bytes().alias("text"),
            *(col.alias(name) for col, name in zip(keep_cols, keep_aliases)),
        )

        def score_batch(
            batch: pa.RecordBatch,
            texts: TextBatch,
            rare_batches: Batches,
            cache: _NgramCache,
        ) -> Columns:
            return [
                *batch.select(keep_aliases).columns,
                texts.sizes,
                model._read(_append_end_markers(texts), rare_batches, cache),
            ]

        def score_partition(batches: Batches) -> Iterator[Columns]:
            cache = _NgramCache()
            for batch, texts in text_slices(batches):
                yield score_batch(batch, texts, [], cache)

        def build_bundles(batches: Batches) -> Iterator[Columns]:
            cache = _NgramCache()
            for batch, texts in text_slices(batches):
                contexts = model._other_contexts(texts, cache)
                yield [_compress_batch(batch)], to_list_array(
                    contexts, np.array([len(contexts)])
                )

        def score_bundles(batches: Batches) -> Iterator[Columns]:
            cache = _NgramCache()
            for row in (
                batch.slice(index, 1)
                for batch in batches
                for index in range(len(batch))
            ):
                batch = pa.ipc.open_stream(
                    row["content"][0].as_buffer()
                ).read_next_batch()
                rare_batch = pa.record_batch(
                    row["rare"].flatten().flatten(), names=["context", "followers"]
                )
                yield score_batch(
                    batch, TextBatch.of(batch["text"]), [rare_batch], cache
                )

        schema = StructType([*docs.select(*keep_cols).schema, *score_schema])
        if self.rare is None:
            scored_df = map_in_arrow(input_df, score_partition, schema)
        else:
            # Store texts in compressed, bucketed bundles with deduplicated context keys, so that the lookup results
            # are shuffled but the texts are not.
            bundles_df = map_in_arrow(
                input_df, build_bundles, "content binary, contexts array<long>"
            )
            bundles_df = materialize_bucketed(
                bundles_df.withColumn("bundle", monotonically_increasing_id()), "bundle"
            )
            lookup_keys_df = bundles_df.selectExpr(
                "bundle", "explode(contexts) as context"
            )
            matched_df = lookup_keys_df.join(self.rare.hint("merge"), "context")
            rare_by_bundle_df = matched_df.groupBy("bundle").agg(
                collect_list(struct("context", "followers")).alias("rare")
            )
            enriched_df = bundles_df.drop("contexts").join(
                rare_by_bundle_df.hint("merge"), "bundle", "left"
            )
            scored_df = map_in_arrow(enriched_df, score_bundles, schema)
        return scored_df.withColumns(
            {
                "bits_per_byte": try_divide("bits", "n_bytes"),
                "log10_probability": 0 - F.col("bits") * math.log10(2),
            }
        )

    def bits(self, texts: TextBatch) -> np.ndarray:
        """Return the ideal code length in bits of each text, including its end marker."""
        return self.prefix_bits(_append_end_markers(texts))

    def prefix_bits(self, texts: TextBatch) -> np.ndarray:
        """Return the code length in bits of each text as a prefix, without adding an end marker."""
        if self.rare is None:
            return self._read(texts, [], _NgramCache())
        lookup_keys = pa.table({"context": self._other_contexts(texts, _NgramCache())})
        matched_df = self.rare.join(
            self.rare.sparkSession.createDataFrame(lookup_keys), "context", "left_semi"
        )
        return self._read(texts, matched_df.toArrow().to_batches(), _NgramCache())

    def _other_contexts(self, texts: TextBatch, cache: _NgramCache) -> np.ndarray:
        """Return the distinct context keys of the texts, end markers included, that are not in the broadcast shards."""
        context_values = enumerate(
            zip(
                self.contexts,
                _iter_context_values(_append_end_markers(texts), self.contexts),
            )
        )
        keys = np.concatenate(
            [
                _keys(_unique_contexts(values, context), index, context)
                for index, (context, values) in context_values
            ]
        )
        return (
            _count_unique(keys[cache.values(keys, self._is_other) > 0])[0] >> 8
        ).view(np.int64)

    def _is_other(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams whose context is not broadcast. `ngrams` must be sorted by leading bits."""
        is_missing = np.ones(len(ngrams), bool)
        for (shard_ngrams, _), shard_slice in self._by_piece(ngrams):
            is_missing[shard_slice] = (
                _find_longest_prefix_match(shard_ngrams, ngrams[shard_slice])[1] > 255
            )
        return is_missing

    def _by_piece(self, ngrams: np.ndarray) -> Iterator[tuple[GramTable, slice]]:
        """Pair each shard with the slice of `ngrams` in its key range. `ngrams` must be sorted by leading bits."""
        tables = [shard.value for shard in self.pieces]
        shift = 64 - RANGE_BITS
        starts = np.searchsorted(
            ngrams,
            np.array([shard_ngrams[0] for shard_ngrams, _ in tables], np.uint64)
            >> shift
            << shift,
        )
        return zip(tables, map(slice, starts, [*starts[1:], len(ngrams)]))

    def _odds_of(self, rare_table: GramTable, ngrams: np.ndarray) -> np.ndarray:
        """Look up the packed log-odds of `ngrams`, which must be sorted by leading bits."""
        log_odds = np.zeros(len(ngrams), np.int64)
        xor_bits = np.full(len(ngrams), 256)

        def look_up(table: GramTable, selection: slice | np.ndarray) -> None:
            match_idx, xor_bits[selection] = _find_longest_prefix_match(
                table[0], ngrams[selection]
            )
            log_odds[selection] = table[1].take(match_idx)

        for table, shard_slice in self._by_piece(ngrams):
            look_up(table, shard_slice)
        if len(rare_table[0]):
            look_up(rare_table, np.flatnonzero(xor_bits > 255))
        unseen_idx = np.flatnonzero(xor_bits > 0)
        log_odds.view(np.int8).reshape(-1, 8)[unseen_idx] *= BIT_SIGNS.take(
            xor_bits[unseen_idx], axis=0
        )
        return log_odds

    def _opinions(
        self, texts: TextBatch, rare_table: GramTable, cache: _NgramCache
    ) -> np.ndarray:
        """Return log-odds indexed by (nibble, context, byte), zero-padded so that a step can overrun the last text."""
        predictions = np.zeros(
            (2, len(self.contexts), len(texts.data) + LONGEST_STEP), np.int32
        )
        for chunk in slice_by_size(texts.sizes, _LOOKUPS_AT_ONCE):
            start, end = texts.bounds[[chunk.start, chunk.stop]]
            chunk_texts = TextBatch(
                texts.data[start:end],
                texts.bounds[chunk.start : chunk.stop + 1] - start,
            )
            for index, (context, values) in enumerate(
                zip(self.contexts, _iter_context_values(chunk_texts, self.contexts))
            ):
                log_odds = cache.values(
                    _encode_ngrams(values, chunk_texts.data, index, context),
                    partial(self._odds_of, rare_table),
                )
                predictions[:, index, start:end] = log_odds[:, None].view(np.int32).T
        return predictions

    def _read(
        self, texts: TextBatch, rare_batches: Batches, cache: _NgramCache
    ) -> np.ndarray:
        """Return the code length in bits of each text, given the rows of `rare` that the texts need."""
        predictions = self._opinions(texts, _build_ngram_table(rare_batches), cache)
        windows = np.lib.stride_tricks.sliding_window_view(
            predictions.transpose(2, 0, 1), LONGEST_STEP, axis=0
        )
        nats = np.zeros(len(texts))
        longest_first = np.argsort(-texts.sizes)
        starts = texts.bounds[longest_first]
        sizes = texts.sizes[longest_first]
        mixer = _OnlineMixer(len(self.contexts), len(texts))
        offset = 0
        while num_active := np.count_nonzero(sizes > offset):
            step_size = min(max(offset // 4, SHORTEST_STEP), LONGEST_STEP)
            for group_start in range(
                0, num_active, group_size := BYTES_PER_STEP // step_size
            ):
                group = slice(group_start, min(group_start + group_size, num_active))
                step_predictions = np.ascontiguousarray(
                    windows[
                        starts[group] + offset,
                        ...,
                        : min(step_size, sizes[group_start] - offset),
                    ]
                )
                nats[longest_first[group]] += mixer.read(
                    group, step_predictions, sizes[group] - offset
                )
            offset += step_size
        return nats / math.log(2)


class _NgramCache:
    """A direct-mapped cache from n-gram to integer. Each slot stores the latest n-gram hashed to it as its full key."""

    def __init__(self):
        self.slots = np.zeros((1 << MEMO_BITS, 2), np.int64)
        # An empty slot must hold a key that hashes to a different slot, to avoid false hits.
        self.slots[0, 0] = 1

    def values(
        self, ngrams: np.ndarray, look_up: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the value of each n-gram. Cache misses are passed to `look_up`, sorted by leading bits."""
        values = np.empty(len(ngrams), np.int64)
        is_miss = np.empty(len(ngrams), bool)
        for start in range(0, len(ngrams), _GRAMS_AT_ONCE):
            chunk = slice(start, start + _GRAMS_AT_ONCE)
            cached_keys, values[chunk] = self.slots.take(
                self._places(ngrams[chunk]), axis=0, mode="clip"
            ).T
            np.not_equal(cached_keys, ngrams[chunk].view(np.int64), out=is_miss[chunk])
        if len(miss_idx := np.flatnonzero(is_miss)):
            missed_ngrams, order, sizes = _group_ngrams(ngrams.take(miss_idx))
            new_entries = np.column_stack(
                [missed_ngrams.view(np.int64), look_up(missed_ngrams)]
            )
            values[miss_idx.take(order)] = new_entries[:, 1].repeat(sizes)
            # Write each key and value as a single element, so they stay paired when two n-grams collide on a slot.
            self.slots.view(complex)[:, 0][self._places(missed_ngrams)] = (
                new_entries.view(complex)[:, 0]
            )
        return values

    @staticmethod
    def _places(ngrams: np.ndarray) -> np.ndarray:
        return (ngrams * GOLDEN_GAMMA >> 64 - MEMO_BITS).view(np.int64)


class _OnlineMixer:
    """Online state for a batch of texts: mixer weights indexed by (text, nibble, gate, predictor), and APM gains."""

    def __init__(self, num_predictors: int, num_texts: int):
        # Initially, each predictor with a known context has three times the weight of the more general one before it.
        initial_weights = 3.0 ** np.minimum(
            np.arange(num_predictors) + 1 - np.arange(num_predictors + 1)[:, None], 0
        )
        self.weights = np.tile(
            (0.5 * LOG_ODDS_STEP * initial_weights).astype(np.float32),
            (num_texts, 2, 1, 1),
        )
        self.gains = np.ones((num_texts, PROBABILITY_MAP_BINS), np.float32)

    def read(
        self, group: slice, predictions: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        """Return the loss in nats of the next step for a group of texts, and update their weights and gains.

        `predictions` is indexed by (text, nibble, predictor, byte). Bytes beyond a text's `remaining_bytes` add no
        loss. The updates they cause are never used, since that step is the text's last.

        Usually all contexts are known, and that gate is a matrix product. The other positions take a sparse path.
        """
        num_texts, _, num_predictors, step_size = predictions.shape
        weights = self.weights[group].reshape(-1, num_predictors)
        gains = self.gains[group].ravel()
        predictions = predictions.reshape(-1, num_predictors, step_size)
        dense_gates = slice(num_predictors, None, num_predictors + 1)
        row_idx, byte_idx = np.divmod(
            np.flatnonzero((predictions & 255).min(axis=1) == 0), step_size
        )
        sparse_inputs = (
            predictions[row_idx, :, byte_idx][..., None]
            .view(np.int8)
            .astype(np.float32)
        )
        sparse_gates = (num_predictors + 1) * row_idx + (
            sparse_inputs[..., 0] != 0
        ).sum(axis=1)
        predictions[row_idx, :, byte_idx] = 0
        dense_inputs = predictions.view(np.int8).astype(np.float32)

        logits = (weights[dense_gates, None] @ dense_inputs).reshape(num_texts, -1)
        logits.reshape(-1, step_size, 4)[row_idx, byte_idx] = np.einsum(
            "cp,cpb->cb", weights[sparse_gates], sparse_inputs
        )
        bin_idx = np.abs(
            logits.clip(1 - PROBABILITY_MAP_BINS, PROBABILITY_MAP_BINS - 1).astype(
                np.int32
            )
        )
        bin_idx += np.arange(0, len(gains), PROBABILITY_MAP_BINS, np.int32)[:, None]
        bin_idx = bin_idx.astype(np.intp)
        odds_against = (-gains).take(bin_idx, mode="wrap")
        odds_against *= logits
        np.exp(odds_against.clip(-16, 16, out=odds_against), out=odds_against)
        inverse_probs = 1 + odds_against
        error = np.divide(odds_against, inverse_probs, out=odds_against)

        weight_grads = np.zeros_like(weights)
        gain_grads = np.zeros_like(gains)
        rate_scale = SHORTEST_STEP / step_size
        weight_grads[dense_gates] = (
            dense_inputs @ error.reshape(2 * num_texts, -1, 1)
        )[..., 0]
        sparse_grads = np.einsum(
            "cpb,cb->cp",
            sparse_inputs,
            error.reshape(-1, step_size, 4)[row_idx, byte_idx],
        )
        np.add.at(
            weight_grads.ravel(),
            (
                num_predictors * sparse_gates[:, None] + np.arange(num_predictors)
            ).ravel(),
            sparse_grads.ravel(),
        )
        weights += LOG_ODDS_STEP * _clip_update(
            rate_scale * MIXER_RATE * LOG_ODDS_STEP * weight_grads
        )
        np.add.at(
            gain_grads, bin_idx.ravel(), np.multiply(error, logits, out=logits).ravel()
        )
        gains += _clip_update(rate_scale * MAP_RATE * gain_grads)

        for text_idx in np.flatnonzero(remaining_bytes < step_size):
            inverse_probs[text_idx].reshape(2, step_size, 4)[
                :, remaining_bytes[text_idx] :
            ] = 1
        return np.log(
            inverse_probs[:, : 4 * step_size] * inverse_probs[:, 4 * step_size :]
        ).sum(axis=1, dtype=np.float64)


def _clip_update(change: np.ndarray) -> np.ndarray:
    """Soft-clip an update so that a single outlier step cannot wipe out the learned weights."""
    return change / (1 + 4 * np.abs(change))


def _append_end_markers(texts: TextBatch) -> TextBatch:
    return TextBatch(
        np.insert(texts.data, texts.bounds[1:], END),
        texts.bounds + np.arange(len(texts) + 1),
    )


def _iter_context_values(
    texts: TextBatch, contexts: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield one array per context, with the context bytes before each position packed into an integer."""
    history = texts.octets(before=8).copy()
    prefix_sizes = np.minimum(texts.sizes, 8)
    out_of_bounds_bits = (64 - 8 * concat_ranges(0, prefix_sizes)).astype(np.uint64)
    history[concat_ranges(texts.bounds[:-1], prefix_sizes)] &= (
        ~np.uint64(0) << out_of_bounds_bits
    )
    for context in contexts:
        yield history >> (
            _bits_before_word(texts) if context == WORD_CONTEXT else 64 - 8 * context
        )


def _keys(values: np.ndarray, index: int, context: int) -> np.ndarray:
    """Encode the packed `values` of the context at `index` as n-grams with a zero successor byte."""
    if context == WORD_CONTEXT or context > MAX_EXACT_CONTEXT_BYTES:
        return splitmix64(values * GOLDEN_GAMMA + (index + 1)) & ~np.uint64(255)
    return values * (GOLDEN_GAMMA << 64 - 8 * context) | index << 8


def _encode_ngrams(
    values: np.ndarray, data: np.ndarray, index: int, context: int
) -> np.ndarray:
    """Encode the n-gram for each byte of `data`, overwriting the context `values` in place."""
    for start in range(0, len(values), _GRAMS_AT_ONCE):
        chunk = slice(start, start + _GRAMS_AT_ONCE)
        np.bitwise_or(
            _keys(values[chunk], index, context), data[chunk], out=values[chunk]
        )
    return values


def _is_dense_context(context: int) -> bool:
    return context != WORD_CONTEXT and context <= MAX_DENSE_CONTEXT_BYTES


def _count_dense_ngrams(
    values: np.ndarray, data: np.ndarray, index: int, context: int
) -> NgramCounts:
    """Count n-grams in a dense table with 256 bins per observed context."""
    unique_values = _unique_contexts(values, context)
    unique_values = unique_values[np.argsort(_keys(unique_values, index, context))]
    bin_offsets = np.zeros(1 << 8 * context, np.intp)
    bin_offsets[unique_values] = 256 * np.arange(len(unique_values))
    bins = bin_offsets.take(values.view(np.int64), mode="wrap")
    counts = np.bincount(np.add(bins, data, out=bins))
    nonzero_bins = np.flatnonzero(counts > 0)
    return (
        _keys(unique_values[nonzero_bins >> 8], index, context)
        | nonzero_bins.astype(np.uint8),
        counts[nonzero_bins],
    )


def _group_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal n-grams, sorted by leading bits. Return each group's n-gram, the sort order and the group sizes.

    The original indices replace the low bits of the key during the sort, so n-grams that differ only in those bits may
    each be split into several groups.
    """
    index_bits = len(ngrams).bit_length()
    order = np.arange(len(ngrams), dtype=np.uint64)
    order |= ngrams >> index_bits + 8 << index_bits + 8 | (ngrams & 255) << index_bits
    order.sort()
    order &= (1 << index_bits) - 1
    starts, sizes = runs(ngrams := ngrams.take(order.view(np.int64), mode="wrap"))
    return ngrams.take(starts), order.view(np.int64), sizes


def _bits_before_word(texts: TextBatch) -> np.ndarray:
    """Return, for each position, how many bits of the eight preceding bytes come before the current word."""
    continues_word = np.append(False, ~texts.spaces())[:-1]
    continues_word[texts.firsts] = False
    unused_bytes = np.full(len(continues_word), 8, np.uint8)
    for _ in range(8):
        unused_bytes -= continues_word
        continues_word[1:] = continues_word[1:] & continues_word[:-1]
    return 8 * unused_bytes


def _count_unique(values: np.ndarray) -> NgramCounts:
    """Return the distinct values in ascending order with their counts. Sorts `values` in place."""
    values.sort()
    starts, counts = runs(values)
    return values.take(starts), counts


def _unique_contexts(values: np.ndarray, context: int) -> np.ndarray:
    """Return the distinct packed values of a context. May reorder `values` in place unless the context is dense."""
    if _is_dense_context(context):
        seen = np.zeros(1 << 8 * context, bool)
        seen[values.view(np.int64)] = True
        return np.flatnonzero(seen).astype(np.uint64)
    return _count_unique(values.astype(np.uint32) if 0 < context <= 4 else values)[
        0
    ].astype(np.uint64)


def _compress_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _find_longest_prefix_match(
    table_ngrams: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each n-gram's longest prefix match and their XOR, which is 256 if the contexts differ."""
    upper_idx = np.minimum(np.searchsorted(table_ngrams, ngrams), len(table_ngrams) - 1)
    lower_xor = table_ngrams[upper_idx - 1] ^ ngrams
    upper_xor = table_ngrams[upper_idx] ^ ngrams
    return upper_idx - (lower_xor < upper_xor), np.minimum(
        np.minimum(lower_xor, upper_xor), 256
    ).view(np.int64)


def _broadcast_in_pieces(
    contexts: DataFrame, num_shards: int
) -> tuple[Broadcast[GramTable], ...]:
    """Build `num_shards` sorted n-gram tables on the executors, and broadcast each as it reaches the driver."""

    def build_shard(batches: Batches) -> Iterator[Columns]:
        yield [[values.tobytes()] for values in _build_ngram_table(batches)]

    shard_id = shiftright(
        shiftright("context", 56 - RANGE_BITS) * num_shards, RANGE_BITS
    ).cast("int")
    shards_df = map_in_arrow(
        contexts.repartitionById(num_shards, shard_id),
        build_shard,
        "grams binary, odds binary",
    )
    return tuple(
        contexts.sparkSession.sparkContext.broadcast(
            (np.frombuffer(ngrams, np.uint64), np.frombuffer(log_odds, np.int64))
        )
        for ngrams, log_odds in shards_df.toLocalIterator(prefetchPartitions=True)
        if ngrams
    )


def _build_ngram_table(rows: Batches) -> GramTable:
    """Expand stored context rows into sorted n-grams and their log-odds."""
    ngrams = [np.empty(0, np.uint64)]
    log_odds = [np.empty(0, np.int64)]
    for batch in rows:
        packed = TextBatch.of(batch["followers"])
        successors = packed.data.view(SUCCESSOR_DTYPE)
        keys = numbers(batch["context"]).view(np.uint64)
        ngrams.append(
            np.repeat(keys << 8, packed.sizes // SUCCESSOR_DTYPE.itemsize)
            | successors["byte"]
        )
        log_odds.append(successors["odds"])
    ngrams = np.concatenate(ngrams)
    log_odds = np.concatenate(log_odds)[np.argsort(ngrams)]
    ngrams.sort()
    return ngrams, log_odds


def _iter_ngram_counts(
    texts: TextBatch, contexts: Sequence[int]
) -> Iterator[NgramCounts]:
    for index, (context, values) in enumerate(
        zip(contexts, _iter_context_values(texts, contexts))
    ):
        if _is_dense_context(context):
            yield _count_dense_ngrams(values, texts.data, index, context)
        else:
            yield _count_unique(_encode_ngrams(values, texts.data, index, context))


def _count_ngrams_by_block(
    batches: Batches, contexts: Sequence[int], blocks: int
) -> Iterator[Columns]:
    """Yield partial n-gram counts by block. N-gram deltas and counts are byte-shuffled so that they compress well."""
    partial_counts = (
        counts
        for _, texts in text_slices(batches)
        for counts in _iter_ngram_counts(_append_end_markers(texts), contexts)
    )
    for ngrams, counts in _merge_counts(partial_counts, MAX_BUFFERED_NGRAMS):
        block_ids = (ngrams >> 32) * blocks >> 32
        for start, size in zip(*runs(block_ids)):
            block_slice = slice(start, start + size)
            pairs = np.stack(
                [
                    np.diff(ngrams[block_slice].view(np.int64), prepend=0),
                    counts[block_slice],
                ],
                axis=1,
            )
            yield [int(block_ids[start])], [size], [
                pa.compress(pairs.view(np.uint8).T.tobytes(), "zstd", asbytes=True)
            ]


def _unpack_counts(size: int, packed: pa.Scalar) -> NgramCounts:
    byte_planes = np.frombuffer(
        pa.decompress(packed.as_buffer(), 16 * size, "zstd"), np.uint8
    )
    deltas, counts = byte_planes.reshape(16, size).T.copy().view(np.int64).T
    return np.cumsum(deltas).view(np.uint64), counts


def _merge_counts(
    partial_counts: Iterable[NgramCounts], most: float = math.inf
) -> Iterator[NgramCounts]:
    """Yield sorted distinct n-grams with summed counts, flushing whenever a merge produces at least `most` n-grams."""
    buffer, num_pending = [], 0
    for part in partial_counts:
        buffer.append(part)
        num_pending += len(part[0])
        if len(buffer) >= FAN_IN or num_pending >= MAX_BUFFERED_NGRAMS:
            buffer, num_pending = [_merged(buffer)], 0
            if len(buffer[0][0]) >= most:
                yield buffer.pop()
    if buffer:
        yield _merged(buffer)


def _merged(partial_counts: list[NgramCounts]) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    # Each input is already sorted, which a stable sort takes advantage of.
    order = np.argsort(ngrams, kind="stable")
    starts = runs(ngrams := ngrams[order])[0]
    return ngrams[starts], np.add.reduceat(counts[order], starts)


def _compute_block_log_odds(batches: Batches) -> Iterator[Columns]:
    """Yield each context with its frequency `level`, 8 * log2(count), and its successors' log-odds."""
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["block"].to_pylist(), batch["size"].to_pylist(), batch["counts"]
        )
    )
    for _, block_rows in groupby(rows, lambda row: row[0]):
        [(ngrams, counts)] = _merge_counts(
            _unpack_counts(size, packed) for _, size, packed in block_rows
        )
        log_odds = np.empty((len(ngrams), 8), np.int8)
        for bit in range(8):
            (starts, sizes), is_one = (
                runs(ngrams >> (8 - bit)),
                ngrams & (128 >> bit) > 0,
            )
            zero_counts = np.add.reduceat(counts * ~is_one, starts)
            one_counts = np.add.reduceat(counts * is_one, starts)
            quantized = np.clip(
                np.rint(
                    np.log((one_counts + PRIOR_COUNT) / (zero_counts + PRIOR_COUNT))
                    / LOG_ODDS_STEP
                ),
                -127,
                127,
            )
            # Reserve zero log-odds for unseen contexts, since the gate uses zero to detect them.
            quantized[(quantized == 0) & (one_counts > 0)] = 1
            log_odds[:, bit] = np.repeat(quantized, sizes) * np.where(is_one, 1, -1)
        successors = np.empty(len(ngrams), SUCCESSOR_DTYPE)
        successors["byte"], successors["odds"] = (
            ngrams & 255,
            log_odds.view(np.int64)[:, 0],
        )
        starts, sizes = runs(ngrams >> 8)
        level = (8 * np.log2(np.add.reduceat(counts, starts))).astype(np.int32)
        packed = TextBatch(
            successors.view(np.uint8),
            sizes_to_offsets(sizes * SUCCESSOR_DTYPE.itemsize),
        )
        yield (ngrams[starts] >> 8).view(np.int64), level, packed.column()
