import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tabflow.llm import joins
from tabflow.llm.arrays import merge_spans
from tabflow.llm.components import connected_components
from tabflow.llm.tasks import rebatch_by_group
from tests.llm.support import (
    compute_shingles,
    find_connected_components,
    make_texts,
    split_words,
)
from tests.support import collect_sorted_rows


@given(
    st.lists(st.none() | st.text("abAÉé \t\n\x00 ", max_size=40), max_size=6),
    st.integers(1, 4),
)
def test_word_and_shingle_counts_match_reference(texts, shingle_size):
    batch = make_texts(texts).lowered()
    hashes, shingle_counts = batch.shingles(shingle_size)
    assert batch.words[2].tolist() == [len(split_words(text)) for text in texts]
    assert shingle_counts.tolist() == [
        len(compute_shingles(text, shingle_size)) for text in texts
    ]
    assert len(set(hashes)) == len(
        set().union(*(compute_shingles(text, shingle_size) for text in texts))
    )


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])


@given(st.lists(st.integers(0, 4), min_size=1), st.integers(1, 5))
def test_rebatch_by_group_does_not_split_groups(keys, batch_size):
    input_batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    batches = [
        batch["key"].to_pylist() for batch in rebatch_by_group(input_batches, "key")
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


def test_connected_components_of_path_and_star_graphs_across_partitions(
    table, scattered
):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(500, 700)),
        (5000, 5000),
        (1000, 500),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table("one long, other long", edges).repartition(8)
    )
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_join_counted_handles_skewed_and_rare_keys(table, monkeypatch):
    monkeypatch.setattr(joins, "HEAVY_KEYS", 2)
    df = table("key string", "aaaabc")
    joined_df = joins.join_counted(
        df, df.groupBy("key").count(), "key", col("count"), 6
    )
    assert collect_sorted_rows(joined_df) == [("a", 4)] * 4 + [("b", 1), ("c", 1)]


def test_bloom_prefilter_keeps_all_matching_ids(table):
    matching_ids = [-(2**63), -1, 0, 63, 64, 2**63 - 1]
    filtered_df = joins.bloom_prefilter(
        table("id long", [*matching_ids, 1, 65, -2]),
        table("id long", matching_ids),
        "id",
    )
    assert collect_sorted_rows(filtered_df) == [(value,) for value in matching_ids]
