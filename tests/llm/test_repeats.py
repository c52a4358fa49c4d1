import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabflow.llm import suffix_index
from tabflow.llm.repeats import remove_duplicate_spans, deduplicate_substrings
from tabflow.llm.suffix_index import SuffixSampling, SuffixIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    make_texts,
    brute_force_substring_dedup,
)
from tests.support import assert_same_rows

SHORT_REPEAT_SAMPLING = SuffixSampling(min_length=24, depth=8)


def generate_overlapping_texts(count):
    """Generate small-alphabet texts that share substrings close to the minimum duplicate length."""
    rng, rows = random.Random(3), []
    for doc_id in range(count):
        text = "".join(rng.choices("ab\0é", k=rng.randint(0, 60)))
        for _, source_text in rng.sample(rows, min(len(rows), 3)):
            start = rng.randint(0, len(source_text))
            text += source_text[start : start + rng.randint(10, 30)]
            text += "".join(rng.choices("abc", k=rng.randint(0, 30)))
        rows.append((doc_id, text))
    return [*rows, (count, "xy" * 40), (count + 1, "z" * 24), (count + 2, "q" * 25)]


ROWS = generate_overlapping_texts(150)


@pytest.fixture(scope="module")
def grown(spark, table, tmp_path_factory):
    """Build an index in five batches, reopening it each time; return it with the level sizes after each batch."""
    root = str(tmp_path_factory.mktemp("index"))
    level_sizes = []
    for batch in range(5):
        index = (
            SuffixIndex(spark, root, 3, SHORT_REPEAT_SAMPLING)
            if batch == 0
            else SuffixIndex(spark, root, 99)
        )
        index.add(table(TEXTS_SCHEMA, ROWS[batch::5]).coalesce(2), f"day {batch}")
        level_sizes.append(index.level_sizes)
    return index, level_sizes


@given(st.lists(st.text("ab", max_size=70), max_size=4))
def test_each_window_has_one_content_defined_anchor(values):
    texts = make_texts(values)
    offset_by_window = {}
    num_windows = 0
    for anchor, first_start, count in zip(*SHORT_REPEAT_SAMPLING.anchors(texts)):
        for start in range(first_start, first_start + count):
            assert (
                offset_by_window.setdefault(
                    texts.data[start : start + 24].tobytes(), anchor - start
                )
                == anchor - start
            )
            assert 0 <= anchor - start <= 16 and texts.owner_of(
                start
            ) == texts.owner_of(start + 23)
        num_windows += count
    assert num_windows == sum(max(len(value) - 23, 0) for value in values)


def test_equal_sized_levels_are_compacted_and_add_is_idempotent(grown, table):
    index, level_sizes = grown
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    index.add(table(TEXTS_SCHEMA, ROWS), "day 2")
    assert index.level_sizes == [4, 1]


def test_levels_are_joined_without_shuffle(grown, capsys):
    index, _ = grown
    suffix_index._find_new_seeds(
        *(index._level(*level) for level in index._state["levels"])
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan


@pytest.mark.parametrize("crowd", [1, 8, 100_000])
def test_removed_spans_match_brute_force(grown, table, setting, crowd):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    assert_same_rows(
        remove_duplicate_spans(
            table(TEXTS_SCHEMA, ROWS), grown[0], crowd=crowd
        ).collect(),
        brute_force_substring_dedup(ROWS, 24),
    )


def test_handles_edge_case_rows_and_min_length_boundary(cluttered):
    at_min_length, too_short, split_passage = (
        generate_text(60, seed).replace("é", "e")[:200] for seed in (20, 21, 22)
    )
    rows = [
        *EDGE_CASE_TEXTS,
        (20, f"<{at_min_length}>{too_short[1:]}"),
        (21, f"{too_short[1:]}[{at_min_length}"),
        (22, split_passage),
        (23, split_passage[:100]),
        (24, split_passage[100:]),
    ]
    assert brute_force_substring_dedup(rows, 200)[-5][2] == [(1, 201)]
    assert_same_rows(
        deduplicate_substrings(cluttered(TEXTS_SCHEMA, rows), batches=2).collect(),
        brute_force_substring_dedup(rows, 200),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert deduplicate_substrings(no_docs, batches=3).collect() == []
