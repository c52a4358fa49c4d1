"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO (begin, inside, outside) token tagging.

A token is a run of letters and digits, or any other single character. Its features are its own shape, the shapes and
words in a surrounding window, and its shape crossed with the file type. Each feature has one weight for "begin" and one
for "inside"; "outside" is the reference class.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tabflow.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
)
from tabflow.llm.texts import PREFIX_MASKS, TextBatch

OUTSIDE, BEGIN, INSIDE = range(3)

# A word's shape combines a bitmask of the character classes it contains with its length bin.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "ghijklmnopqrstuvwxyz",
)
DIGIT = 4
NOT_HEX = 8
NOT_ASCII = 16
LATE_CAPITAL = 32
LENGTH_BIN_EDGES = (2, 4, 6, 9, 13, 20, 32)
NUM_SHAPE_BUCKETS = 4096
NUM_WORD_BUCKETS = 1 << 18

# The file type is derived from two binned ratios: tokens that contain digits, and tokens that are code symbols.
CODE_SYMBOLS = b"=:_{}[]/\\"
RATIO_BIN_EDGES = (0.01, 0.1)

# Relative positions of the tokens used for shape and word features.
SHAPE_OFFSETS = (-3, -2, -1, 0, 1, 2, 3, 4)
WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)
WINDOW_RADIUS = 4
TABLE_SIZES = (
    *[NUM_SHAPE_BUCKETS] * len(SHAPE_OFFSETS),
    *[NUM_WORD_BUCKETS] * len(WORD_OFFSETS),
    NUM_SHAPE_BUCKETS * (len(RATIO_BIN_EDGES) + 1) ** 2,
)


def _build_byte_classes() -> np.ndarray:
    classes = np.where(np.arange(256) < 128, 0, NOT_ASCII | NOT_HEX).astype(np.uint8)
    for bit, chars in enumerate(CHARACTER_CLASSES):
        classes[list(chars.encode())] |= 1 << bit
    classes[list(CHARACTER_CLASSES[-1].upper().encode())] |= NOT_HEX
    return classes


BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts: token offsets into `TextBatch.data`, token counts per text, and feature values."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    shapes: np.ndarray
    words: np.ndarray
    file_kinds: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> Tokens:
        classes = BYTE_CLASSES[texts.data]
        is_non_space = ~texts.spaces()
        continues_token = np.zeros(len(classes) + 1, bool)
        continues_token[1:-1] = (classes[1:] != 0) & (classes[:-1] != 0)
        continues_token[texts.bounds] = False
        starts = np.flatnonzero(is_non_space & ~continues_token[:-1])
        ends = np.flatnonzero(is_non_space & ~continues_token[1:]) + 1
        counts = np.diff(np.searchsorted(starts, texts.bounds))
        sizes = ends - starts
        first_bytes = texts.data[starts]

        class_flags = np.bitwise_or.reduceat(
            classes | ((classes & 2) * continues_token[:-1]) * (LATE_CAPITAL // 2),
            starts,
        )
        length_bins = np.searchsorted(
            LENGTH_BIN_EDGES, np.arange(LENGTH_BIN_EDGES[-1] + 1), "right"
        )
        shapes = np.where(
            class_flags,
            128 + 64 * length_bins.take(sizes, mode="clip") + class_flags,
            first_bytes,
        )
        # The two low bits record whether the token directly adjoins the previous token and the next one.
        is_adjacent = np.zeros(len(starts) + 1, bool)
        is_adjacent[1:-1] = starts[1:] == ends[:-1]
        is_adjacent[sizes_to_offsets(counts)] = False
        shapes = 4 * (shapes + 1) + 2 * is_adjacent[:-1] + is_adjacent[1:]
        word_hashes = (
            texts.lowered().octets()[starts] & PREFIX_MASKS[np.minimum(sizes, 8)]
        ) * GOLDEN_GAMMA
        word_hashes = (word_hashes >> 65 - NUM_WORD_BUCKETS.bit_length()).view(np.int64)

        text_idx, file_types = segment_ids(counts), 0
        for mask in (
            class_flags & DIGIT != 0,
            np.isin(np.arange(256), list(CODE_SYMBOLS))[first_bytes],
        ):
            ratio = np.bincount(text_idx[mask], minlength=len(texts)) / np.maximum(
                counts, 1
            )
            file_types = file_types * (len(RATIO_BIN_EDGES) + 1) + np.searchsorted(
                RATIO_BIN_EDGES, ratio
            )
        return cls(starts, ends, counts, shapes, word_hashes, file_types)

    def features(self) -> Iterator[np.ndarray]:
        """Yield the tokens' row indices for each weight table. Shapes and words are zero-padded at text boundaries."""
        text_idx = segment_ids(self.counts)
        positions = np.arange(len(text_idx)) + WINDOW_RADIUS * text_idx
        for values, offsets in (
            (self.shapes, SHAPE_OFFSETS),
            (self.words, WORD_OFFSETS),
        ):
            padded = np.zeros(
                len(text_idx) + WINDOW_RADIUS * (len(self.counts) + 1), np.int64
            )
            padded[positions + WINDOW_RADIUS] = values
            yield from (
                padded[WINDOW_RADIUS + offset :].take(positions) for offset in offsets
            )
        yield self.file_kinds[text_idx] * NUM_SHAPE_BUCKETS + self.shapes


@dataclass(frozen=True)
class CRFTagger:
    """A CRF whose `weights` are the concatenated feature tables. Each text has an implicit OUTSIDE tag at both ends."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        tokens: Tokens,
        tags: np.ndarray,
        steps: int = 80,
        learning_rate: float = 0.3,
        l2_penalty: float = 0.3,
    ) -> CRFTagger:
        """Train on short texts by maximising the L2-regularised log-likelihood of `tags` with Adam."""
        feature_ids = np.stack(
            [
                feature + offset
                for feature, offset in zip(
                    tokens.features(), sizes_to_offsets(TABLE_SIZES)
                )
            ]
        )
        active_features, feature_ids = np.unique(feature_ids, return_inverse=True)
        sequences = _PaddedSequences(tokens.counts, tags)
        parameters, first_moment, second_moment = np.zeros(
            (3, 2 * len(active_features) + 9)
        )
        weights = parameters[9:].reshape(2, -1)
        transitions = parameters[:9].reshape(3, 3)
        for step in range(1, steps + 1):
            emission_grads, transition_grads = sequences.surplus(
                weights.take(feature_ids, axis=1).sum(axis=1), transitions
            )
            feature_grads = (
                np.bincount(feature_ids.ravel(), np.tile(tag_grads, len(feature_ids)))
                for tag_grads in emission_grads
            )
            gradient = (
                np.concatenate([transition_grads.ravel(), *feature_grads])
                + l2_penalty * parameters
            )
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.8**step)
                / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
            )
            parameters -= (
                learning_rate * min(1, 2 * (1 - step / (steps + 1))) * direction
            )
        table = np.zeros((sum(TABLE_SIZES), 2), np.float32)
        table[active_features] = weights.T
        return cls(table, transitions)

    def scores(self, tokens: Tokens) -> np.ndarray:
        """Return each token's emission scores for BEGIN and INSIDE, relative to OUTSIDE."""
        tables = np.split(self.weights, sizes_to_offsets(TABLE_SIZES)[1:-1])
        return sum(
            table.take(feature, axis=0)
            for table, feature in zip(tables, tokens.features())
        )

    def spans(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the tagged spans in `texts.data`."""
        tokens = Tokens.of(texts)
        tags = viterbi(self.scores(tokens), self.transitions, tokens.counts)
        tagged_idx = np.flatnonzero(tags)
        span_keys = (
            tagged_idx - np.arange(len(tagged_idx)),
            np.cumsum(tags[tagged_idx] == BEGIN),
            texts.owner_of(tokens.starts[tagged_idx]),
        )
        span_starts, sizes = runs(*span_keys)
        return (
            tokens.starts[tagged_idx[span_starts]],
            tokens.ends[tagged_idx[span_starts + sizes - 1]],
        )


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the most likely tags for a batch of texts, where `counts` is the number of tokens in each text.

    A token whose emission scores are too low for any transitions to offset is OUTSIDE in every optimal path. Pruning
    these tokens splits a text into short independent segments, which are decoded as one batch; the result is exact.
    """
    two_step_scores = transitions[:, :, None] + transitions[None, :, :]
    max_gain = (two_step_scores - two_step_scores[:, :1]).max(axis=(0, 2))
    candidates = np.flatnonzero(
        (scores[:, 0] > -max_gain[BEGIN]) | (scores[:, 1] > -max_gain[INSIDE])
    )
    starts, sizes = runs(
        candidates - np.arange(len(candidates)),
        np.searchsorted(sizes_to_offsets(counts), candidates, "right"),
    )
    longest_first = np.argsort(-sizes)
    starts = starts[longest_first]
    sizes = sizes[longest_first]
    active_counts = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))

    emissions = np.pad(scores[candidates], ((0, 0), (1, 0)))
    best_scores = np.tile([0, -np.inf, -np.inf], (len(starts), 1))
    backpointers = np.zeros((len(candidates), 3), np.int8)
    for step, num_active in enumerate(active_counts):
        positions = starts[:num_active] + step
        path_scores = best_scores[:num_active, :, None] + transitions
        backpointers[positions], best_scores[:num_active] = (
            path_scores.argmax(axis=1),
            path_scores.max(axis=1) + emissions[positions],
        )
    tags = np.zeros(len(scores), np.int8)
    current_tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step, num_active in reversed(list(enumerate(active_counts))):
        positions = starts[:num_active] + step
        tags[candidates[positions]] = current_tags[:num_active]
        current_tags[:num_active] = backpointers[positions, current_tags[:num_active]]
    return tags


class _PaddedSequences:
    """A batch of labelled sequences, padded at both ends with tokens constrained to OUTSIDE."""

    def __init__(self, counts: np.ndarray, tags: np.ndarray):
        self.step = concat_ranges(1, counts)
        self.text = segment_ids(counts)
        self.truth = np.zeros((counts.max(initial=0) + 2, 3, len(counts)))
        self.truth[self.step, tags, self.text] = 1
        self.truth[:, OUTSIDE] = 1 - self.truth[:, BEGIN] - self.truth[:, INSIDE]
        self.true_transitions = np.einsum(
            "sit,sjt->ij", self.truth[:-1], self.truth[1:]
        )

    def surplus(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the emission and transition gradients (expected minus observed counts) using forward-backward."""
        transition_potentials = np.exp(transitions)
        emission_potentials = np.zeros_like(self.truth)
        (
            emission_potentials[:, OUTSIDE],
            emission_potentials[self.step, 1:, self.text],
        ) = 1, np.exp(scores.T)
        forward = emission_potentials.copy()
        backward = np.ones_like(emission_potentials)
        expected_transitions = np.zeros((3, 3))
        for step in range(1, len(emission_potentials)):
            forward_message = transition_potentials.T @ forward[step - 1]
            emission_potentials[step] /= (
                emission_potentials[step] * forward_message
            ).sum(axis=0)
            forward[step] = emission_potentials[step] * forward_message
        for step in range(len(emission_potentials) - 1, 0, -1):
            backward_message = emission_potentials[step] * backward[step]
            backward[step - 1] = transition_potentials @ backward_message
            expected_transitions += transition_potentials * (
                forward[step - 1] @ backward_message.T
            )
        return (forward * backward - self.truth)[
            self.step, 1:, self.text
        ].T, expected_transitions - self.true_transitions
