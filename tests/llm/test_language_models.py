import math
import random
import re
import string
import tracemalloc
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tabflow.llm import context_mixing, unigrams
from tabflow.llm.context_mixing import ContextMixer
from tabflow.llm.texts import TextBatch
from tabflow.llm.unigrams import UnigramModel
from tabflow.sources.frames import read_dataset
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    make_texts,
    split_words,
)
from tests.support import assert_same_rows, collect_column


@pytest.fixture(scope="module")
def corpus(spark, tiny_dir):
    docs = read_dataset(spark, tiny_dir, "documents")
    return docs.filter("doc_id % 5 > 0"), collect_column(
        docs.filter("doc_id % 5 = 0"), "text"
    )


@pytest.fixture(scope="module")
def mixer(corpus):
    return ContextMixer.fit(corpus[0])


@pytest.mark.parametrize("known", [0, 3, 127, 128, 700])
def test_next_byte_probabilities_sum_to_one(mixer, corpus, known):
    prefix = max(corpus[1], key=len).encode()[:known]
    bits = mixer.prefix_bits(
        TextBatch.of(
            pa.array([prefix, *(prefix + bytes([byte]) for byte in range(256))])
        )
    )
    assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1, abs=1e-3)


def test_held_out_bits_per_byte_is_well_below_byte_entropy(mixer, corpus):
    held_out = make_texts(corpus[1])
    byte_freqs = np.array(list(Counter(held_out.data.tolist()).values())) / len(
        held_out.data
    )
    assert mixer.bits(held_out).sum() / len(held_out.data) < 0.7 * -(
        byte_freqs @ np.log2(byte_freqs)
    )
    # Shuffle each text to keep its character frequencies but destroy the context.
    shuffled = make_texts(
        "".join(random.Random(0).sample(text, len(text))) for text in corpus[1]
    )
    assert mixer.bits(shuffled).sum() > 1.8 * mixer.bits(held_out).sum()


def test_mixer_adapts_online_while_scoring(mixer, monkeypatch):
    out_of_domain = make_texts([generate_text(3000, 1)])
    adaptive_bits = mixer.bits(out_of_domain)[0]
    monkeypatch.setattr(context_mixing, "MIXER_RATE", 0)
    monkeypatch.setattr(context_mixing, "MAP_RATE", 0)
    assert adaptive_bits < 0.9 * mixer.bits(out_of_domain)[0]


def test_fit_is_independent_of_partitioning_and_fan_in(mixer, corpus, monkeypatch):
    monkeypatch.setattr(context_mixing, "FAN_IN", 2)
    assert np.array_equal(ContextMixer.fit(corpus[0].repartition(5)).odds, mixer.odds)


def test_unseen_contexts_do_not_collide_with_seen_contexts(table):
    # Random letters give about 200,000 contexts, none of which contains a digit.
    letters = "".join(random.Random(0).choices(string.ascii_letters, k=200_000))
    model = ContextMixer.fit(table(TEXTS_SCHEMA, [(1, letters)]), contexts=[4])
    first_byte_bits, total_bits = model.prefix_bits(
        make_texts(["0", "".join(map(str, range(100)))])
    )
    assert total_bits - first_byte_bits == pytest.approx(8 * 189, rel=1e-5)


@pytest.mark.parametrize("order", [2, 8])
def test_odds_match_naive_bit_counts(table, monkeypatch, order):
    monkeypatch.setattr(context_mixing, "MIXER_RATE", 0)
    monkeypatch.setattr(context_mixing, "MAP_RATE", 0)

    def iter_bit_events(text):
        data = bytes(order) + text.encode() + bytes([context_mixing.END])
        for pos in range(order, len(data)):
            bits = f"{data[pos]:08b}"
            yield from (
                (data[pos - order : pos], bits[:i], bits[i] == "1") for i in range(8)
            )

    train_text = generate_text(2000, 1)
    text = generate_text(50, 1) + generate_text(50, 2)
    counts = Counter(iter_bit_events(train_text))
    expected = 0
    for context, bit_prefix, is_one in iter_bit_events(text):
        ones = counts[context, bit_prefix, True]
        zeros = counts[context, bit_prefix, False]
        quantized_logit = round(12 * math.log((ones + 0.3) / (zeros + 0.3))) or int(
            ones > 0
        )
        expected += math.log2(
            1 + math.exp((-quantized_logit if is_one else quantized_logit) / 24)
        )
    model = ContextMixer.fit(table(TEXTS_SCHEMA, [(1, train_text)]), contexts=[order])
    assert model.bits(make_texts([text]))[0] == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("max_model_bytes", [0, 1 << 20])
def test_scores_are_independent_of_model_size_limit(
    odd_docs, no_docs, monkeypatch, max_model_bytes
):
    monkeypatch.setattr(
        context_mixing, "text_slices", partial(context_mixing.text_slices, limit=1000)
    )
    train_df = odd_docs.filter("doc_id not in (4, 7)")
    texts = make_texts(text for _, text in EDGE_CASE_TEXTS)
    expected = ContextMixer.fit(train_df).bits(texts)
    bounded = ContextMixer.fit(train_df, max_model_bytes=max_model_bytes)
    assert bounded.bits(texts) == pytest.approx(expected, rel=1e-6)
    scored = bounded.score(odd_docs, keep=["doc_id", "text"]).collect()
    assert_same_rows([row[:2] for row in scored], EDGE_CASE_TEXTS)
    assert [row.bits for row in scored] == pytest.approx(
        [expected[EDGE_CASE_TEXTS.index(row[:2])] for row in scored]
    )
    assert (
        bounded.grams.nbytes + bounded.odds.nbytes <= max_model_bytes
        and not bounded.rare.isEmpty()
    )
    assert bounded.score(no_docs).collect() == []


def test_rare_context_join_does_not_shuffle_text_or_leak_tables(
    spark, odd_docs, scattered, capsys
):
    tables_before = spark.catalog.listTables()
    ContextMixer.fit(odd_docs, max_model_bytes=0).score(odd_docs).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not any(
        re.search(r"\b(text|content)#", columns) for columns in exchange_inputs
    )
    assert spark.catalog.listTables() == tables_before


def test_scores_are_independent_of_ngram_batch_size(mixer, corpus, monkeypatch):
    texts = make_texts(corpus[1][:5])
    expected = mixer.bits(texts)
    monkeypatch.setattr(context_mixing, "_GRAMS_AT_ONCE", 37)
    assert np.array_equal(mixer.bits(texts), expected)


def test_edge_case_rows_are_scored_independently(mixer, odd_docs):
    scored = mixer.score(odd_docs, keep=["doc_id", "text", "bits"]).collect()
    assert_same_rows([row[:2] for row in scored], EDGE_CASE_TEXTS)
    for row in scored:
        assert row.bits == pytest.approx(
            mixer.bits(make_texts([row.text]))[0], rel=1e-6
        )
        assert row.log10_probability == pytest.approx(-row.bits * math.log10(2))
        assert row.bits_per_byte == (
            row.bits / len(row.text.encode()) if row.text else None
        )


def test_empty_model_uses_eight_bits_per_byte_and_end_marker(mixer, no_docs):
    empty_model = ContextMixer.fit(no_docs)
    assert empty_model.odds.size < mixer.odds.size
    assert empty_model.bits(make_texts(["abc", None])) == pytest.approx([32, 8])
    assert (
        empty_model.score(no_docs).collect()
        == UnigramModel.fit(no_docs).score(no_docs).collect()
        == []
    )


@pytest.mark.parametrize("common_tokens", [1, 100, 1 << 20])
def test_unigram_scores_are_exact_for_any_common_token_limit(
    table, odd_docs, monkeypatch, common_tokens
):
    monkeypatch.setattr(unigrams, "COMMON_TOKENS", common_tokens)
    train_rows = [row for row in EDGE_CASE_TEXTS if row[0] not in (4, 6)]
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), None]
    )
    expected = []
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in set(EDGE_CASE_TEXTS):
        freqs = [counts[token] for token in [*split_words(text), None]]
        expected.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                sum(math.log10((n + 0.1) / smoothed_total) for n in freqs),
            )
        )
    model = UnigramModel.fit(table(TEXTS_SCHEMA, train_rows))
    assert (model.total, model.distinct) == (counts.total(), len(counts))
    scored = model.score(odd_docs).select(
        "key.doc_id", "n_tokens", "n_known", "log10_probability"
    )
    assert_same_rows(scored.collect(), expected)


def test_fit_streams_frequent_ngrams_through_driver_in_chunks(
    mixer, corpus, monkeypatch
):
    monkeypatch.setattr(
        context_mixing, "PIECE_GRAMS", len(mixer.grams) // 16, raising=False
    )
    tracemalloc.start()
    try:
        chunked = ContextMixer.fit(corpus[0])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < mixer.grams.nbytes + mixer.odds.nbytes
    assert np.array_equal(chunked.grams, mixer.grams) and np.array_equal(
        chunked.odds, mixer.odds
    )
    assert np.array_equal(
        chunked.bits(make_texts(corpus[1])), mixer.bits(make_texts(corpus[1]))
    )


@pytest.mark.parametrize("memo_bits", [1, 10])
def test_scores_are_independent_of_lookup_cache_size(
    mixer, corpus, monkeypatch, memo_bits
):
    texts = make_texts([*corpus[1][:20], "\0\1\0\0", *corpus[1][:20]])
    expected = mixer.bits(texts)
    monkeypatch.setattr(context_mixing, "MEMO_BITS", memo_bits)
    monkeypatch.setattr(context_mixing, "_LOOKUPS_AT_ONCE", 500)
    assert np.array_equal(mixer.bits(texts), expected)
