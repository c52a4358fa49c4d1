"""Byte-pair encoding and decoding with the vocabulary and merges of a `tokenizer.json` file.

Each task splits its texts at guaranteed word boundaries and encodes each distinct chunk once. The symbols of all
uncached words are stored in one flat array. In each merge round, every word merges its lowest-ranked pair; ranks are
looked up by binary search over the sorted pair keys. Only normalization and pre-tokenization are delegated to the
`tokenizers` library, because other Unicode tables disagree with it on recently added characters.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer, normalizers

from tabflow.llm.arrays import (
    sizes_to_offsets,
    list_sizes,
    to_list_array,
    numbers,
    segment_ids,
    concat_ranges,
    runs,
)
from tabflow.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_in_arrow,
    map_texts,
    slice_by_size,
)
from tabflow.llm.texts import TextBatch

NO_MERGE = np.iinfo(np.int32).max

# Per-worker token id cache limits: entry count and chunk size. Uncached chunks are re-encoded each time.
REMEMBERED_CHUNKS = 500_000
MAX_CACHED_CHUNK_BYTES = 32

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at U+0100.
PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))


class BPETokenizer:
    """Byte-level BPE tokenizer with an optional end-of-word suffix. Words must not extend into trailing whitespace."""

    def __init__(self, config: dict):
        model = config["model"]
        _check_supported(config)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        hf_tokenizer = Tokenizer.from_str(json.dumps(config))
        self._normalizer = hf_tokenizer.normalizer or normalizers.Sequence([])
        self._splitter = hf_tokenizer.pre_tokenizer
        # Fast path: most chunks are a space plus already normalized Latin letters, so they can bypass `tokenizers`.
        latin_letters = filter(str.isalpha, map(chr, range(0x250)))
        plain_letters = "".join(
            letter
            for letter in latin_letters
            if self._normalizer.normalize_str(letter) == letter
        )
        probe_spans = [
            span for _, span in self._splitter.pre_tokenize_str(f" {plain_letters}. a,")
        ]
        if [end - len(plain_letters) for _, end in probe_spans] != [1, 2, 4, 5]:
            raise ValueError(
                "The tokenizer must take a run of letters as a word of its own"
            )
        self._plain_pattern = f"^ ?[{plain_letters}]+$"
        self._keeps_space = probe_spans[0][0] == 0

        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }
        self._byte_of_letter = np.zeros(256 + len(non_printable), np.uint8)
        self._inner_id, self._final_id = np.zeros((2, 256), np.int64)
        for char, byte in char_to_byte.items():
            self._byte_of_letter[ord(char)] = byte
            self._inner_id[byte], self._final_id[byte] = (
                vocab[char],
                vocab[char + suffix],
            )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        left, right, self._merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        ).T
        _check_merge_order(left, right, self._merged)
        keys = left << 32 | right
        self._longest = max(map(len, vocab))
        self._pair_ranks = np.append(np.argsort(keys), NO_MERGE).astype(np.int32)
        self._pair_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

        self._separator = b"" if config["decoder"] else b" "
        id_to_bytes = {
            i: (
                token.encode()
                if self._separator
                else bytes(map(char_to_byte.get, token))
            )
            for token, i in vocab.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in self._added.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 2)], pa.large_binary()
        )
        self._remembered: dict[bytes, bytes] = {}

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> BPETokenizer:
        """Load a tokenizer from `directory` (default `$TOKENIZER_DIR`). It is broadcast, so executors need no file."""
        return cls(
            json.loads(
                Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
            )
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        chunks = _split_into_chunks(texts)
        dict_encoded = chunks.column().dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        packed_ids = list(map(self._remembered.get, distinct_chunks))
        cache_misses = np.flatnonzero([cached is None for cached in packed_ids])
        uncached_chunks = dict_encoded.dictionary.take(cache_misses).view(
            pa.large_string()
        )
        is_plain = numbers(
            pc.match_substring_regex(uncached_chunks, self._plain_pattern)
        )
        plain_idx = cache_misses[is_plain].tolist()
        other_idx = cache_misses[~is_plain].tolist()
        encodings = self._encode_plain(
            uncached_chunks.filter(is_plain)
        ) + self._encode_chunks([distinct_chunks[i] for i in other_idx])
        for index, encoded in zip(plain_idx + other_idx, encodings):
            packed_ids[index] = encoded
            if (
                len(self._remembered) < REMEMBERED_CHUNKS
                and len(distinct_chunks[index]) <= MAX_CACHED_CHUNK_BYTES
            ):
                self._remembered[distinct_chunks[index]] = encoded
        encoded_chunks = TextBatch.of(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        byte_offsets = encoded_chunks.bounds[
            np.searchsorted(chunks.bounds, texts.bounds)
        ]
        return encoded_chunks.data.view(np.int32), np.diff(byte_offsets) // 4

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = numbers(ids.flatten().fill_null(-1))
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        counts = np.diff(
            sizes_to_offsets(numbers(tokens.is_valid()))[
                sizes_to_offsets(list_sizes(ids))
            ]
        )
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), counts),
            pa.scalar(self._separator, pa.large_binary()),
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _encode_plain(self, chunks: pa.Array) -> list[bytes]:
        words = TextBatch.of(
            chunks if self._keeps_space else pc.ascii_ltrim(chunks, " ")
        )
        return self._encode_words(words, range(len(words) + 1), {})

    def _encode_chunks(self, chunks: Sequence[bytes]) -> list[bytes]:
        normalize = self._normalizer.normalize_str
        split_added = self._added_pattern.split
        split_words = self._splitter.pre_tokenize_str
        words, added_ids, chunk_offsets = [], {}, [0]
        for chunk in chunks:
            for part in split_added(chunk.decode(errors="replace")):
                if part in self._added:
                    added_ids[len(words)] = self._added[part]
                    words.append("?")
                else:
                    words += [word for word, _ in split_words(normalize(part))]
            chunk_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        return self._encode_words(
            TextBatch(
                self._byte_of_letter[code_points],
                sizes_to_offsets(list(map(len, words))),
            ),
            chunk_offsets,
            added_ids,
        )

    def _encode_words(
        self, words: TextBatch, chunk_offsets: Sequence[int], added_ids: dict[int, int]
    ) -> list[bytes]:
        """Encode each chunk's words as packed int32 ids. `added_ids` maps placeholder word indexes to added token ids."""
        symbols = self._inner_id[words.data]
        last_idx = words.bounds[1:] - 1
        symbols[last_idx] = self._final_id[words.data[last_idx]]
        symbols[last_idx[list(added_ids)]] = list(added_ids.values())
        ids, counts = self._merge(symbols, words.sizes)
        packed_ids = ids.astype(np.int32).tobytes()
        byte_offsets = (4 * sizes_to_offsets(counts)[chunk_offsets]).tolist()
        return [
            packed_ids[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])
        ]

    def _merge(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run merge rounds until no mergeable pairs remain, dropping finished words from the working arrays."""
        position_to_word = segment_ids(sizes)
        output_ids = np.full(len(symbols), -1)
        positions, word_ids = np.arange(len(symbols)), position_to_word
        ranks, is_stale = np.empty(len(symbols), np.int32), np.ones(len(symbols), bool)
        while len(symbols):
            starts, lengths = runs(word_ids)
            last_idx = starts + lengths - 1
            ranks[last_idx], is_stale[last_idx] = NO_MERGE, False
            stale_idx = np.flatnonzero(is_stale)
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])

            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != NO_MERGE
            output_ids[positions[~is_active]] = symbols[~is_active]
            # Token length is bounded, so in a very long word a pair only needs the lowest rank in its local window.
            candidates = np.flatnonzero(
                (ranks <= np.maximum(min_ranks, self._lowest_nearby(ranks)))
                & (ranks != NO_MERGE)
            )
            # For overlapping pairs, as in "aaaa", merge every other pair once the leftmost is a candidate.
            run_starts, run_lengths = runs(candidates - np.arange(len(candidates)))
            includes_leftmost = np.repeat(
                ranks[candidates[run_starts] - 1] != ranks[candidates[run_starts]],
                run_lengths,
            )
            merge_idx = candidates[
                includes_leftmost & (concat_ranges(0, run_lengths) % 2 == 0)
            ]
            symbols[merge_idx], is_active[merge_idx + 1] = (
                self._merged[ranks[merge_idx]],
                False,
            )
            is_stale[:] = False
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            active_idx = np.flatnonzero(is_active)
            symbols, positions, word_ids, ranks, is_stale = (
                values[active_idx]
                for values in (symbols, positions, word_ids, ranks, is_stale)
            )
        return output_ids[output_ids >= 0], np.bincount(
            position_to_word[output_ids >= 0], minlength=len(sizes)
        )

    def _lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Return the minimum rank around each pair, over a window of at least the maximum token length on each side."""
        block_mins = np.pad(
            np.minimum.reduceat(ranks, np.arange(0, len(ranks), self._longest)),
            1,
            "edge",
        )
        return np.repeat(
            np.minimum.reduce([block_mins[:-2], block_mins[1:-1], block_mins[2:]]),
            self._longest,
        )[: len(ranks)]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indexes = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indexes] == keys, self._pair_ranks[indexes], NO_MERGE
        )


def encode(
    docs: DataFrame, tokenizer: BPETokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize `text` and return the `keep` columns plus `ids`, without adding tokens, truncating or padding.

    Rows are encoded independently, so duplicate rows and null document ids pass through, and empty input stays empty.
    Null or empty text yields no tokens. Special tokens in the text map to their own ids. Other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return map_texts(
        docs,
        lambda texts: [to_list_array(*broadcast_tokenizer.value.encode(texts))],
        "ids array<int>",
        keep,
    )


def decode(encoded_df: DataFrame, tokenizer: BPETokenizer) -> DataFrame:
    """Decode `ids` into a `text` column, replacing any existing column of that name.

    Special tokens are kept. A null or empty array yields an empty string, and null or unknown ids are skipped.
    If the tokenizer defines no decoder, the raw vocabulary tokens are joined with spaces.
    """
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)
    input_df = encoded_df.drop("text").withColumn("ids", col("ids").cast("array<int>"))

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in slice_by_size(list_sizes(batch["ids"]), SLICE_BYTES):
                yield [
                    *batch[row_slice].columns,
                    broadcast_tokenizer.value.decode(batch[row_slice]["ids"]),
                ]

    return map_in_arrow(
        input_df, decode_batches, input_df.withColumn("text", lit("")).schema
    )


def _split_into_chunks(texts: TextBatch) -> TextBatch:
    """Split where ASCII whitespace follows non-whitespace, and where a period or comma follows an ASCII letter."""
    is_space = texts.spaces()
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[2:-1] = is_space[2:] & ~is_space[1:-1]
    candidates = np.flatnonzero(is_boundary)
    is_boundary[candidates] = ~_build_whitespace_suffix_table()[
        texts.data[candidates - 2], texts.data[candidates - 1]
    ]
    punctuation_idx = np.flatnonzero(
        (texts.data == ord(".")) | (texts.data == ord(","))
    )
    is_boundary[punctuation_idx] = (texts.data[punctuation_idx - 1] | 32) - ord(
        "a"
    ) < 26
    is_boundary[texts.bounds] = True
    return TextBatch(texts.data, np.flatnonzero(is_boundary))


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for encoded in (
        chr(code_point).encode()
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            re.search(r"[\s.,]", token["content"]),
        ]
        unsupported_options.append(token["normalized"] and config["normalizer"])
    component_types = (
        model["type"],
        last_step.get("type"),
        (config["decoder"] or last_step).get("type"),
    )
    if (
        component_types != ("BPE", "ByteLevel", "ByteLevel")
        or last_step["add_prefix_space"]
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def _check_merge_order(left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
    """Check that no merge can create a lower-ranked pair, so all occurrences of a pair can be merged at once."""
    ranks = np.arange(len(merged))
    creation_rank = np.full(max(left.max(), right.max(), merged.max()) + 1, -1)
    np.maximum.at(creation_rank, merged, ranks)
    if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
        raise ValueError("A merge comes before one that makes its parts")
