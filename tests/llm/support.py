"""Edge-case rows that every operator must handle, and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import pyarrow as pa

from tabflow.llm.texts import TextBatch

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<float>"

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(words: int, seed: int) -> str:
    """Generate random words with enough variety to avoid accidental long duplicate substrings."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéghiklmnoprstu", k=rng.randint(2, 9)))
        for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "Word"),
    (
        5,
        "ÉCOLE Σίσυφος İstanbul é    x　\n\n  y\x00z \x1c 👩‍👩‍👧 日本語 don't  I'LL 12345 <|endoftext|>!",
    ),
    (6, generate_text(40_000, 6)),
    (7, generate_text(80, 7)),
    (7, generate_text(80, 7)),
    (8, generate_text(60, 8)),
    (8, generate_text(70, 9)),
    (None, generate_text(50, 10)),
    (-(2**63) + 1, "a" * 3000),
    (2**63 - 1, generate_text(80, 7).upper()),
]

# Synthetic vectors that cannot be normalized.
INVALID_VECTORS = [
    (-1, None),
    (-2, []),
    (-3, [0.0, 0.0]),
    (-4, [1.0, None]),
    (-5, [1.0, float("nan")]),
    (-6, [float("inf"), 1.0]),
]


def make_texts(values: Iterable[str | None]) -> TextBatch:
    return TextBatch.of(pa.array(list(values), pa.string()))


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def compute_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard_clusters(
    rows: Sequence[tuple], shingle_size: int, threshold: str
) -> list[tuple[int, int, int]]:
    """Return (doc_id, n_shingles, component_id) tuples, computed by comparing all document pairs."""
    shingles = {doc_id: compute_shingles(text, shingle_size) for doc_id, text in rows}
    min_similarity = Fraction(threshold)
    pairs = combinations(filter(shingles.get, shingles), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b])
        >= min_similarity * len(shingles[a] | shingles[b])
    )
    component_ids = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    )


def brute_force_substring_dedup(rows: Sequence[tuple], length: int) -> list[tuple]:
    """Return (doc_id, n_bytes, removed spans, remaining bytes) tuples, computed by counting all sliding windows."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[start : start + length]
        for _, data in encoded_docs
        for start in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        removed_spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(data),
                removed_spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results
