# All credentials in this file are fake test data.
import random
from itertools import product

import numpy as np
import pytest

from tabflow.llm import crf
from tabflow.llm.secret_examples import inject_secret_or_decoy
from tabflow.llm.secret_scan import SecretScanner, find_pattern_spans
from tabflow.sources.frames import read_dataset
from tests.llm.support import EDGE_CASE_TEXTS, TEXTS_SCHEMA, generate_text, make_texts
from tests.support import assert_same_rows, collect_sorted_rows, collect_column

FAKE_HEX_SECRET = "0123456789abcdef01234567"
FAKE_AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


@pytest.fixture(scope="module")
def scanner(spark, tiny_dir):
    return SecretScanner.fit(read_dataset(spark, tiny_dir, "documents"))


def find_secret_spans(scanner, texts):
    spans_by_index = {
        index: spans for index, _, spans in scanner.findings(make_texts(texts))
    }
    return [spans_by_index.get(index, []) for index in range(len(texts))]


def score_all_tag_sequences(scores, transitions):
    """Return the score of every possible tag sequence for a single text."""
    emissions = np.pad(scores, ((0, 0), (1, 0)))
    paths = product(range(3), repeat=len(scores))
    return {
        p: emissions[range(len(p)), p].sum() + transitions[(0, *p), (*p, 0)].sum()
        for p in paths
    }


@pytest.mark.parametrize(
    "text, spans",
    [
        ("é Api_Key' :  \"abc.12", [("assign", 15, 21)]),
        ("password=short token=token: abcdefg", []),
        ("ſecret=abcdefg toKen=abcdefg", []),
        (f"secret={FAKE_HEX_SECRET}", [("assign", 7, 31), ("hex", 7, 31)]),
        (
            f"x{FAKE_AWS_ACCESS_KEY} {FAKE_AWS_ACCESS_KEY[:-1]} {FAKE_HEX_SECRET[:-1]}",
            [("access", 1, 21)],
        ),
    ],
)
def test_pattern_spans_cover_secret_value_in_code_point_offsets(text, spans):
    assert find_pattern_spans(text) == spans


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([6, 0, 1, 5])
    scores = rng.normal(-2, 4, (lengths.sum(), 2))
    transitions = rng.normal(0, 1.5, (3, 3))
    scored_paths = (
        score_all_tag_sequences(part, transitions)
        for part in np.split(scores, lengths.cumsum()[:-1])
        if len(part)
    )
    expected = [
        tag
        for path_scores in scored_paths
        for tag in max(path_scores, key=path_scores.get)
    ]
    assert crf.viterbi(scores, transitions, lengths).tolist() == expected


def test_forward_backward_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    tags = np.array([0, 1, 2, 0, 1])
    scores = rng.normal(size=(5, 2))
    transitions = rng.normal(size=(3, 3))
    expected_emission_grad = -np.eye(3)[tags]
    expected_transition_grad = np.zeros((3, 3))
    for token_range in (range(0, 4), range(4, 5)):
        path_scores = score_all_tag_sequences(scores[token_range], transitions)
        np.add.at(
            expected_transition_grad,
            ((0, *tags[token_range]), (*tags[token_range], 0)),
            -1,
        )
        for path, score in path_scores.items():
            probability = np.exp(score) / np.exp(list(path_scores.values())).sum()
            expected_emission_grad[token_range, path] += probability
            np.add.at(expected_transition_grad, ((0, *path), (*path, 0)), probability)
    emission_grad, transition_grad = crf._PaddedSequences(
        np.array([4, 1]), tags
    ).surplus(scores.T, transitions)
    assert np.allclose(emission_grad.T, expected_emission_grad[:, 1:]) and np.allclose(
        transition_grad, expected_transition_grad
    )


def test_detects_secrets_injected_into_held_out_documents_with_few_false_positives(
    scanner, spark, small_dir
):
    rng = random.Random(99)
    examples = [
        inject_secret_or_decoy(text, rng)
        for text in collect_column(read_dataset(spark, small_dir, "documents"), "text")
    ]
    detected = []
    detected_by_regex = []
    false_positives = 0
    for (_, secret_spans), spans in zip(
        examples, find_secret_spans(scanner, [text for text, _ in examples])
    ):
        secret_offsets = {offset for span in secret_spans for offset in range(*span)}
        false_positives += sum(
            kind == "crf" and secret_offsets.isdisjoint(range(start, end))
            for kind, start, end in spans
        )
        if secret_offsets:
            detected.append(
                secret_offsets
                <= {offset for _, start, end in spans for offset in range(start, end)}
            )
            detected_by_regex.append(
                secret_offsets
                <= {
                    offset
                    for kind, *span in spans
                    if kind != "crf"
                    for offset in range(*span)
                }
            )
    assert np.mean(detected) > 0.93 > 0.6 > np.mean(detected_by_regex)
    assert false_positives < 0.015 * len(examples)


def test_short_value_is_classified_by_context(scanner):
    texts = [
        f"{generate_text(30, 1)} {name} = 'hunter22' {generate_text(30, 2)}"
        for name in ("pwd", "user")
    ]
    start = texts[0].index("hunter22")
    assert find_secret_spans(scanner, texts) == [[("crf", start, start + 8)], []]


def test_edge_case_rows_are_fully_scanned_and_redacted(scanner, cluttered):
    clean_rows = [row for row in EDGE_CASE_TEXTS if row[1] != "a" * 3000]
    prefix = f'{generate_text(40_000, 1)} token = "'
    docs = cluttered(
        TEXTS_SCHEMA,
        [*clean_rows, (9, f'{prefix}{FAKE_HEX_SECRET}" é {FAKE_AWS_ACCESS_KEY}')],
    )
    hex_span = (len(prefix), len(prefix) + 24)
    access_key_span = (len(prefix) + 28, len(prefix) + 48)
    spans = [("assign", *hex_span), ("hex", *hex_span), ("access", *access_key_span)]
    assert_same_rows(
        scanner.scan(docs).collect(),
        [*((doc_id, []) for doc_id, _ in clean_rows), (9, spans)],
    )
    redacted = scanner.redact(docs)
    assert redacted.columns == docs.columns
    expected = [
        *((doc_id, text or "") for doc_id, text in clean_rows),
        (9, f'{prefix}[SECRET]" é [SECRET]'),
    ]
    assert_same_rows(collect_sorted_rows(redacted, "doc_id", "text"), expected)


def test_fit_handles_empty_input_and_edge_case_rows(no_docs, odd_docs):
    assert SecretScanner.fit(no_docs, examples=200).scan(no_docs).collect() == []
    assert SecretScanner.fit(odd_docs, examples=200).scan(odd_docs).count() == len(
        EDGE_CASE_TEXTS
    )
