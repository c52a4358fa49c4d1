import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from tabflow.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, collect_sorted_rows


@given(st.integers(0, 3000), st.integers(-(2**63), 2**63 - 1))
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = Permutation(size, seed)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == indices.tolist()
    assert (
        permutation.backward(permutation.forward(indices)).tolist() == indices.tolist()
    )


def test_permutation_is_uniform_and_uncorrelated_across_indices_and_seeds():
    indices = np.arange(24_000)
    first, second = (Permutation(10**12, seed).forward(indices) for seed in (0, 1))
    assert np.abs(np.bincount(first % 24) - 1000).max() < 150
    assert (
        abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.03
        and abs(np.corrcoef(first, second)[0, 1]) < 0.03
    )


def test_shard_assignment_preserves_edge_case_rows_and_is_independent_of_partitioning(
    odd_docs, scattered
):
    assigned = assign_shards(odd_docs, shards=4, seed=5)
    assert_same_rows(collect_sorted_rows(assigned, "doc_id", "text"), EDGE_CASE_TEXTS)
    assignments = collect_sorted_rows(assigned, "row_number", "doc_id", "shard", "slot")
    assert [row[1] for row in assignments] == [
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_TEXTS if doc_id),
    ]
    expected_positions = Permutation(len(EDGE_CASE_TEXTS), 5).forward(
        np.arange(len(EDGE_CASE_TEXTS))
    )
    assert [
        4 * slot + shard for _, _, shard, slot in assignments
    ] == expected_positions.tolist()
    assert collect_sorted_rows(
        assign_shards(odd_docs.repartition(3), shards=4, seed=5)
    ) == collect_sorted_rows(assigned)


def test_written_shards_are_balanced_and_sorted_by_slot_for_identical_rows(
    spark, tmp_path, scattered
):
    df = spark.range(0, 100, 1, 7).select(
        lit(1).alias("doc_id"), create_map(lit("a"), lit(1)).alias("tags")
    )
    write_shards(assign_shards(df, shards=3), str(tmp_path / "shards"))
    for shard, size in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(no_docs, shards=24).collect() == []
