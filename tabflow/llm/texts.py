"""Batches of UTF-8 texts in a contiguous byte array, with 64-bit word and shingle hashing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tabflow.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    splitmix64,
    segment_ids,
    concat_ranges,
    runs,
)

# PREFIX_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
PREFIX_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


@dataclass
class TextBatch:
    """A batch of texts in one byte buffer, where text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Create a view of an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.bounds[index] : self.bounds[index + 1]].tobytes()

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def firsts(self) -> np.ndarray:
        """The start offset of each non-empty text."""
        return self.bounds[:-1][self.sizes > 0]

    def column(self, data_type: pa.DataType | None = None) -> pa.Array:
        """Return the texts as a zero-copy Arrow array of `data_type`: large binary (the default) or large string."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(data_type or pa.large_binary(), len(self), buffers)

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> TextBatch:
        """Copy the given byte ranges of `data` into a new batch. The ranges may overlap."""
        return TextBatch(
            self.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def spaces(self) -> np.ndarray:
        """Return a boolean mask of the ASCII whitespace bytes."""
        return (self.data == 32) | (self.data - 9 <= 4)

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(
            self.data + (self.data - 65 < 26).view(np.uint8) * 32, self.bounds
        )

    def octets(self, before: int = 0) -> np.ndarray:
        """Return a uint64 per position, holding the 8 bytes from `before` bytes earlier. Both ends are zero-padded."""
        padded = np.concatenate(
            [np.zeros(before, np.uint8), self.data, np.zeros(8, np.uint8)]
        )
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The start offset and size of each word, split on ASCII whitespace, and the word count of each text."""
        in_word = ~self.spaces()
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        return starts, ends + 1 - starts, np.diff(np.searchsorted(starts, self.bounds))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        starts, sizes, _ = self.words
        chunks = self.octets()
        hashes = splitmix64(
            chunks[starts] & PREFIX_MASKS[np.minimum(sizes, 8)]
        ) + sizes.astype(np.uint64)
        long_words = np.flatnonzero(sizes > 8)
        extra_chunk_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        extra_chunks = (
            chunks[starts[word_indices] + chunk_offsets]
            & PREFIX_MASKS[np.minimum(sizes[word_indices] - chunk_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64(
                splitmix64(extra_chunks)
                + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA
            ),
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of each text's distinct `width`-word shingles, and the shingle count per text.

        A text with fewer than `width` words has a single shingle of all its words; a text with no words has none.
        """
        word_counts = self.words[2]
        padded_offsets = sizes_to_offsets(word_counts + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = self.word_hashes
        window_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[step : step + len(window_hashes)]
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        hashes = splitmix64(
            window_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
        )
        bounds = sizes_to_offsets(shingle_counts)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        distinct_indices, _ = runs(hashes, segment_ids(shingle_counts))
        return hashes[distinct_indices], np.diff(
            np.searchsorted(distinct_indices, bounds)
        )
