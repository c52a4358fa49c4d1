import numpy as np
import pytest

from tabflow.llm.neighbour_descent import NeighbourDescent
from tests.llm.support import INVALID_VECTORS, VECTORS_SCHEMA, find_connected_components
from tests.support import collect_sorted_rows

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


@pytest.fixture(scope="module")
def points():
    """Return vectors mixing noise, a dense cluster, a loose cluster, close pairs, exact duplicates and a chain.

    The dense cluster is much larger than a neighbour list.
    """
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(500, 24))
    cluster_specs = [
        (noise[0], 0.05, 150),
        (noise[1], 0.2, 80),
        (noise[2:62], 0.25, 60),
        (noise[62], 0, 30),
    ]
    clusters = [
        centre + std * rng.normal(size=(size, 24))
        for centre, std, size in cluster_specs
    ]
    angles = 0.25 * np.arange(12)[:, None]
    chain = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    return rng.permutation(np.vstack([noise, *clusters, chain])).astype(np.float32)


def true_links(points):
    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(points), dtype=bool)


def test_links_and_components_match_brute_force(table, points):
    adjacency = true_links(points)
    components = find_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    search = NeighbourDescent(cell_rows=64, tile_rows=50, tolerance=0, target_recall=1)
    result = search.near_duplicates(table(VECTORS_SCHEMA, enumerate(points.tolist())))
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in components
    ]


def test_adjacent_dense_clusters_get_exact_link_counts_without_materializing_pairs(
    table, monkeypatch
):
    rng = np.random.default_rng(1)
    angles = np.array([[0], [0.31], [-0.31]])
    centre_a, centre_b, centre_c = (
        np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    )
    cluster_specs = [
        (centre_a, 0.01, 400),
        (centre_b, 0.01, 150),
        (centre_c, 0.01, 10),
        (0, 1, 300),
    ]
    points = np.vstack(
        [
            centre + std * rng.normal(size=(size, 24))
            for centre, std, size in cluster_specs
        ]
    )
    points *= rng.uniform(0.1, 9, (len(points), 1))
    points = rng.permutation(np.vstack([points, points[::5]])).astype(np.float32)
    adjacency = true_links(points)
    original_links = NeighbourDescent.links
    pair_counts = []

    def spy_links(search, nodes):
        pairs, recall = original_links(search, nodes)
        pair_counts.append(pairs.count())
        return pairs, recall

    monkeypatch.setattr(NeighbourDescent, "links", spy_links)
    result = NeighbourDescent(tile_rows=256, crowd_rows=16).near_duplicates(
        table(VECTORS_SCHEMA, enumerate(points.tolist()))
    )
    components = find_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in components
    ]
    assert adjacency.sum() > 250_000 and pair_counts[0] < 100


def test_refinement_passes_improve_recall_and_reported_recall_is_accurate(
    table, points, caplog
):
    nodes = table("node long, embedding array<float>", enumerate(points.tolist()))
    adjacency = true_links(points)
    recalls = []
    for passes in (0, 3):
        links, reported_recall = NeighbourDescent(
            tables=1, cell_rows=2, max_passes=passes
        ).links(nodes)
        pairs = collect_sorted_rows(links)
        assert all(adjacency[pair] for pair in pairs)
        degrees = np.bincount(np.ravel(pairs), minlength=len(points))
        true_degrees = adjacency.sum(axis=1)
        assert reported_recall == pytest.approx(
            np.mean(degrees[true_degrees > 0] / true_degrees[true_degrees > 0])
        )
        recalls.append(2 * len(pairs) / adjacency.sum())
    assert recalls[0] < 0.9 and recalls[1] > 0.98
    assert "has not settled" in caplog.text


def test_loose_cluster_does_not_mask_low_recall_on_isolated_pairs(table):
    rng = np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.normal(size=(1500, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cluster = rng.normal(size=64) + 0.19 * rng.normal(size=(300, 64))
    points = np.vstack(
        [base, 0.951 * base + np.sqrt(1 - 0.951**2) * orthogonal, cluster]
    )
    nodes = table("node long, embedding array<float>", enumerate(points.tolist()))
    # One row per LSH bucket requires as many hyperplanes as a million vectors would.
    links, _ = NeighbourDescent(cell_rows=1).links(nodes)
    num_missing = len(
        {(n, n + 1500) for n in range(1500)} - set(collect_sorted_rows(links))
    )
    assert num_missing <= 4


@pytest.mark.parametrize("planes", [0, 9, 15, 19])
def test_lsh_miss_rate_at_threshold_is_bounded_for_any_hyperplane_count(planes):
    collision_probability = (1 - np.arccos(0.95) / np.pi) ** planes
    assert (1 - collision_probability) ** NeighbourDescent()._tables(planes) <= 0.001


def test_invalid_vectors_have_no_links_and_threshold_is_inclusive(cluttered):
    rows = [
        (1, [2, 0]),
        (1, [2, 0]),
        (2, [3, 4]),
        (3, [3, 4]),
        (4, [2, 0, 0]),
        (None, [2, 0]),
    ]
    result = NeighbourDescent(threshold=0.6).near_duplicates(
        cluttered(VECTORS_SCHEMA, [*rows, *INVALID_VECTORS, (5, None)])
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(-6, 0), 4, 5)]
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == sorted(
        [*singletons, (1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    )


def test_empty_input_returns_no_rows(table):
    assert NeighbourDescent().near_duplicates(table(VECTORS_SCHEMA, [])).collect() == []
