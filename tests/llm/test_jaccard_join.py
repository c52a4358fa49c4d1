import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabflow.llm import jaccard_join
from tabflow.llm.jaccard_join import cluster_by_jaccard
from tabflow.llm.signatures import PartEnum
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    brute_force_jaccard_clusters,
)
from tests.support import collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"edit{rng.random()}"]
    return " ".join(words)


@settings(deadline=None, max_examples=400)
@given(
    st.sampled_from(["0.3", "0.8", "0.85", "0.99", "1"]).map(Fraction),
    st.sampled_from([(3, 1), (1, 0), (5, 2)]),
    st.integers(1, 40) | st.integers(1, 2000),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_signature(
    threshold, partenum_params, intersection_size, left_fraction, seed
):
    difference_size = int(intersection_size / threshold) - intersection_size
    features = np.random.default_rng(seed).integers(
        2**64, size=intersection_size + difference_size, dtype=np.uint64
    )
    left_only_size = round(left_fraction * difference_size)
    sets = np.sort(features[: left_only_size + intersection_size]), np.sort(
        features[left_only_size:]
    )
    signatures, set_indexes = PartEnum(threshold, *partenum_params).sign(
        np.concatenate(sets), np.array(list(map(len, sets)))
    )
    assert set(signatures[set_indexes == 0]) & set(signatures[set_indexes == 1])


@pytest.mark.parametrize("words, threshold", [(4, "0.85"), (5, "0.8")])
def test_clusters_match_brute_force(table, words, threshold):
    rng = random.Random(words)
    boilerplate = generate_text(40, 0)
    texts = [
        f"{boilerplate} {generate_text(rng.choice([3, 6, 30, 150]), seed)}"
        for seed in range(1, 40)
    ]
    texts += [generate_text(size, size) for size in range(1, 30)]
    for _ in range(330):
        texts.append(
            apply_random_edits(rng.choice(texts), rng.choice([0, 1, 1, 2, 4]), rng)
        )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = brute_force_jaccard_clusters(rows, words, threshold)
    assert 60 < len({row[2] for row in expected}) < 320
    assert (
        collect_sorted_rows(
            cluster_by_jaccard(table(TEXTS_SCHEMA, rows), words, float(threshold)),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(table, monkeypatch):
    rng = random.Random(0)
    original_verify = jaccard_join._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    rows = [
        (doc_id, apply_random_edits(generate_text(200, 1), 1, rng))
        for doc_id in range(400)
    ]
    assert collect_sorted_rows(
        cluster_by_jaccard(table(TEXTS_SCHEMA, rows)).select("component_id").distinct()
    ) == [(0,)]
    assert sum(pair_counts) < 5 * len(rows)


def test_handles_edge_cases_and_similarity_equal_to_threshold(cluttered):
    words = generate_text(23, 30).split()
    rows = [
        *EDGE_CASE_TEXTS,
        (30, " ".join(words)),
        (31, " ".join(words[:20])),
        (32, " ".join(words[4:])),
        (33, " wORD\n"),
    ]
    expected = brute_force_jaccard_clusters(
        [row for row in rows if row[0] is not None], 4, "0.85"
    )
    assert {(31, 17, 30), (32, 16, 32), (33, 1, 4), (2, 0, 2), (8, 67, 8)} < set(
        expected
    )
    assert (
        collect_sorted_rows(
            cluster_by_jaccard(cluttered(TEXTS_SCHEMA, rows), 4, 0.85), *RESULT_COLUMNS
        )
        == expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert cluster_by_jaccard(no_docs).collect() == []
