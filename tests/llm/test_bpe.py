import json
import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabflow.llm import bpe
from tests.llm.support import EDGE_CASE_TEXTS, make_texts
from tests.support import assert_same_rows, collect_column

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1f",
    "'s",
    "'",
    "aaa",
    "the",
    "7",
    "́",
    "Σ",
    "é",
)
SPECIAL_FRAGMENTS = (
    ".",
    ",",
    " Éa",
    "ǅ",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
)
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS + SPECIAL_FRAGMENTS) | st.text(max_size=6)
).map("".join)


@cache
def both(name):
    return bpe.BPETokenizer.load(name), Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], name))
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_and_decode_match_hf_tokenizers(name, texts):
    tokenizer, hf_tokenizer = both(name)
    expected = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    token_ids, token_counts = tokenizer.encode(make_texts(texts))
    assert [
        doc_tokens.tolist()
        for doc_tokens in np.split(token_ids, token_counts.cumsum()[:-1])
    ] == expected
    decoded = tokenizer.decode(pa.array(expected, pa.list_(pa.int32())))
    assert decoded == hf_tokenizer.decode_batch(expected, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_long_word_matches_hf_tokenizers(name):
    (tokenizer, hf_tokenizer), rng = both(name), random.Random(0)
    word = "".join(
        rng.choice("aeiolnrstz") * rng.choice([1] * 200 + [2, 3, 301, 700])
        for _ in range(30_000)
    )
    assert (
        tokenizer.encode(make_texts([word]))[0].tolist()
        == hf_tokenizer.encode(word).ids
    )


def test_round_trip_preserves_edge_case_texts(odd_docs):
    tokenizer, hf_tokenizer = both("byte_bpe_50k.json")
    expected = [
        (doc_id, hf_tokenizer.encode(text or "").ids, text or "")
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(
        bpe.decode(bpe.encode(odd_docs, tokenizer), tokenizer).collect(), expected
    )


def test_empty_input_returns_no_rows(no_docs):
    tokenizer, _ = both("word_bpe_49k.json")
    assert bpe.decode(bpe.encode(no_docs, tokenizer), tokenizer).collect() == []


def test_decode_skips_null_and_unknown_ids_and_overwrites_text_column(table):
    df = table(
        "ids array<long>, text int",
        [(None, 1), ([], 2), ([64, None, -1, 10**6, 65], 3), ([127], 4)],
    )
    assert collect_column(bpe.decode(df, both("byte_bpe_50k.json")[0]), "text") == [
        "",
        "",
        "ab",
        "�",
    ]


def test_token_ids_are_independent_of_cache_state(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_CHUNKS", 3)
    tokenizer = bpe.BPETokenizer.load("byte_bpe_50k.json")
    text = "one two three four five two five"
    for _ in range(2):
        assert (
            tokenizer.encode(make_texts([text]))[0].tolist()
            == both("byte_bpe_50k.json")[1].encode(text).ids
        )


def test_rejects_unsupported_tokenizer_configs():
    config = json.loads(both("byte_bpe_50k.json")[1].to_str())
    model = config["model"]
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.BPETokenizer(config | {"model": model | {"dropout": 0.1}})
    with pytest.raises(ValueError, match="comes before"):
        bpe.BPETokenizer(config | {"model": model | {"merges": model["merges"][::-1]}})
