import random

import numpy as np
import pytest

from corpus_pipeline import STAGES
from tabflow.llm import stages
from tabflow.llm.tasks import materialize
from tabflow.sources.frames import read_dataset
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text
from tests.llm.test_bpe import both
from tests.support import collect_sorted_rows


def test_packed_sequences_reflect_every_pipeline_stage(spark, table, tiny_dir):
    corpus = read_dataset(spark, tiny_dir, "documents")
    high_quality_docs = corpus.join(
        read_dataset(spark, tiny_dir, "labels"), "doc_id"
    ).filter("quality = 1 and lang = 'en'")
    words, rng = [
        word
        for (text,) in collect_sorted_rows(high_quality_docs, "text")
        for word in text.split(" ")
    ], random.Random(0)
    words = [
        word for word in words if not set(word) & set("0123456789=") and word != "token"
    ]
    clean, duplicated, passage, prefix, suffix, secret_prefix = (
        " ".join(rng.choices(words, k=300)) for _ in range(6)
    )
    # Synthetic documents: clean text, exact and near duplicates, two that share a passage, spam and a credential.
    texts = [
        clean,
        duplicated,
        duplicated,
        f"{duplicated} more",
        f"{prefix} {passage}",
        f"{passage}\n{suffix}",
        "BUY!! NOW!! " * 50,
    ]
    texts.append(f'{secret_prefix} token = "0123456789abcdef0123456789abcdef"')
    docs = corpus.union(
        table(
            DOCUMENTS_SCHEMA,
            [(-9 + n, text, "en", "src1", len(text)) for n, text in enumerate(texts)],
        )
    )

    packed = stages.run_stages(spark, STAGES, docs, tiny_dir)
    ids_by_doc = {}
    for doc_id, _, id_bytes in collect_sorted_rows(
        packed.filter("doc_id < 0"), "doc_id", "start", "ids"
    ):
        ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(id_bytes, "<u4").tolist()
        )
    assert {
        doc_id: both("byte_bpe_50k.json")[1].decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == {
        -9: clean,
        -8: duplicated,
        -5: f"{prefix} ",
        -4: f"\n{suffix}",
        -2: f'{secret_prefix} token = "[SECRET]"',
    }


@pytest.mark.parametrize(
    "stage, stay, go",
    [
        (stages.drop_low_quality, set(), {1, 2, 3}),
        (stages.drop_near_duplicates, {1, 2, 3, 4, 5, 6, 7, 8}, {None}),
        (stages.cut_repeated_passages, {1, 2, 3, 4, 5, 6, 8, None}, {7}),
        (stages.redact_secrets, {1, 2, 3, 4, 5, 6, 7, 8, None}, set()),
    ],
)
def test_cleaning_stages_handle_edge_case_rows(
    spark, odd_docs, tiny_dir, stage, stay, go
):
    result = materialize(stage(spark, odd_docs, tiny_dir))
    assert result.dtypes == read_dataset(spark, tiny_dir, "documents").dtypes
    remaining_ids = [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")]
    assert stay <= set(remaining_ids) and go.isdisjoint(remaining_ids)
    assert stage is not stages.drop_near_duplicates or len(remaining_ids) == len(
        set(remaining_ids)
    )


def test_span_removal_inside_multibyte_character_keeps_valid_text_and_updates_length(
    spark, table, tiny_dir
):
    passage = generate_text(60, 0)
    docs = table(
        DOCUMENTS_SCHEMA,
        [(1, f"aé{passage}éb", None, None, 0), (2, f"ĩ{passage}è", "en", "web", None)],
    )
    assert collect_sorted_rows(stages.cut_repeated_passages(spark, docs, tiny_dir))[
        0
    ] == (1, "ab", None, None, 2)


def test_empty_input_passes_through_all_stages(spark, no_docs, tiny_dir):
    assert stages.run_stages(spark, STAGES, no_docs, tiny_dir).collect() == []
