from collections import defaultdict

import numpy as np
import pytest

from tabflow.llm.packing import power_of_two_lengths, pack
from tests.llm.support import EDGE_CASE_TEXTS
from tests.llm.test_bpe import both
from tests.support import assert_same_rows, collect_sorted_rows


def test_lengths_decompose_into_powers_of_two_up_to_max_length():
    lengths, counts = power_of_two_lengths(np.array([1, 8, 21, 7]), 8)
    assert (lengths.tolist(), counts.tolist()) == (
        [1, 8, 8, 8, 4, 1, 4, 2, 1],
        [1, 1, 4, 3],
    )


def test_each_token_is_packed_into_exactly_one_single_document_sequence(odd_docs):
    vocabulary, reference_tokenizer = both("byte_bpe_50k.json")
    expected = []
    for doc_id, text in EDGE_CASE_TEXTS:
        ids = [*reference_tokenizer.encode(text or "").ids, 1]
        start = 0
        while start < len(ids):
            length = min(256, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (
                    doc_id,
                    len(ids),
                    start,
                    length,
                    np.array(ids[start : start + length], "<u4").tobytes(),
                )
            )
            start += length
    packed = pack(odd_docs, vocabulary, end_id=1, longest=256)
    assert_same_rows(
        collect_sorted_rows(packed, "doc_id", "doc_tokens", "start", "length", "ids"),
        expected,
    )

    sequences = collect_sorted_rows(packed, "sequence_id", "length", "position")
    positions_by_length = defaultdict(list)
    for _, length, position in sequences:
        positions_by_length[length].append(position)
    assert [row[0] for row in sequences] == list(range(len(expected)))
    assert list(positions_by_length) == sorted(positions_by_length, reverse=True)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_length.values()
    )
    assert collect_sorted_rows(
        pack(odd_docs.repartition(3), vocabulary, end_id=1, longest=256)
    ) == collect_sorted_rows(packed)


def test_empty_input_returns_no_sequences_and_non_power_of_two_length_raises(no_docs):
    vocabulary, _ = both("byte_bpe_50k.json")
    assert pack(no_docs, vocabulary, end_id=1).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack(no_docs, vocabulary, end_id=1, longest=1000)
