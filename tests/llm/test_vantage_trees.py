import numpy as np
import pytest

from tabflow.llm import vantage_trees
from tabflow.llm.vantage_trees import VantagePointForest
from tests.llm.support import INVALID_VECTORS, VECTORS_SCHEMA
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_top_k(rows, queries, k):
    """Return each query's top k by inner product as (query_id, rank, vec_id, score), excluding self-matches."""
    ids = np.array([row[0] for row in rows])
    points = np.array([row[1] for row in rows], np.float32).astype(float)
    results = []
    for query_id, query in queries:
        scores = (points * np.float32(query)).sum(axis=1)
        top_indices = [
            index for index in np.lexsort((ids, -scores)) if ids[index] != query_id
        ][:k]
        results += [
            (query_id, rank, int(ids[index]), float(scores[index]))
            for rank, index in enumerate(top_indices, 1)
        ]
    return results


def generate_random_vectors(count, dimensions):
    """Generate vectors with widely varying norms, a third of which are identical."""
    rng = np.random.default_rng(dimensions)
    points = rng.normal(size=(count, dimensions)) * rng.uniform(0.5, 2, (count, 1))
    points[::3] = 2
    return list(enumerate(points.tolist()))


@pytest.mark.parametrize("dimensions", [1, 3, 32])
def test_search_with_factor_one_is_exact_across_shards_and_blocks(table, dimensions):
    rows = generate_random_vectors(900, dimensions)
    forest = VantagePointForest.build(
        table(VECTORS_SCHEMA, rows), shard_rows=300, leaf_rows=4
    )
    result = forest.search(table(VECTORS_SCHEMA, rows[::20]), k=7, block_rows=12)
    assert_same_rows(result.collect(), brute_force_top_k(rows, rows[::20], 7))


def test_larger_factor_scans_fewer_rows_and_keeps_high_recall(table, monkeypatch):
    points = np.random.default_rng(0).normal(size=(3000, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = list(enumerate(points.tolist()))
    forest = VantagePointForest.build(table(VECTORS_SCHEMA, rows), leaf_rows=8)
    queries = table(VECTORS_SCHEMA, rows[::20])
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(rows, rows[::20], 20)
    }
    recall = len(
        exact_pairs
        & set(
            collect_sorted_rows(forest.search(queries, 20, 1.25), "query_id", "vec_id")
        )
    ) / len(exact_pairs)
    assert forest.recall(queries, 20, 1.25) == pytest.approx(recall) and recall > 0.95

    scan_counts = []
    original_scan = vantage_trees._BatchTreeSearch._scan

    def spy_scan(search, low, high, active):
        scan_counts[-1] += (high - low) * len(active)
        original_scan(search, low, high, active)

    monkeypatch.setattr(vantage_trees._BatchTreeSearch, "_scan", spy_scan)
    for factor in (1, 1.25, 4):
        scan_counts.append(0)
        vantage_trees._BatchTreeSearch(
            forest.trees.toArrow().to_batches()[0], points[::20], 20, factor
        ).results(np.arange(150))
    assert 0.5 * 3000 * 150 > scan_counts[0] > scan_counts[1] > scan_counts[2]


@pytest.mark.parametrize(
    "dimensions, stretches", [(64, [10]), (64, [10, 30, 100]), (5, [10, 30, 100])]
)
def test_approximate_search_recall_is_robust_to_high_norm_outliers(
    table, dimensions, stretches
):
    points = np.random.default_rng(0).normal(size=(4000, dimensions))
    points[1 : 1 + len(stretches)] *= np.array(stretches)[:, None]
    rows = list(enumerate(points.tolist()))
    result = VantagePointForest.build(table(VECTORS_SCHEMA, rows)).search(
        table(VECTORS_SCHEMA, rows[::40]), 20, 1.25
    )
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(rows, rows[::40], 20)
    }
    recall = len(
        exact_pairs & set(collect_sorted_rows(result, "query_id", "vec_id"))
    ) / len(exact_pairs)
    assert recall > 0.99


def test_search_ignores_invalid_vectors_and_mismatched_dimensions(cluttered):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-2, 1]),
        (3, [-2, 5]),
        (4, [1, 1, 1]),
        (None, [9, 9]),
    ]
    vectors = cluttered(VECTORS_SCHEMA, rows + INVALID_VECTORS)
    expected = [
        (1, 1, 2, -2),
        (1, 2, 3, -2),
        (2, 1, 3, 9),
        (2, 2, 1, -2),
        (3, 1, 2, 9),
        (3, 2, 1, -2),
    ]
    assert (
        collect_sorted_rows(VantagePointForest.build(vectors).search(vectors, k=20))
        == expected
    )


def test_empty_index_or_queries_return_no_rows(table):
    non_empty_df = table(VECTORS_SCHEMA, [(1, [1.0])])
    empty_df = table(VECTORS_SCHEMA, [])
    assert VantagePointForest.build(empty_df).search(non_empty_df, 3).collect() == []
    assert VantagePointForest.build(non_empty_df).search(empty_df, 3).collect() == []
