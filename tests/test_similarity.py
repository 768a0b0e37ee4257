import random

import numpy as np
import pytest

from careerlake.functions import kernels
from careerlake.operators import similarity, vector_index
from careerlake.operators.components import find_connected_components
from careerlake.plans.similarity import jobs
from careerlake.sources.store import Store
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    collect_dicts,
    frame,
    read_input,
    collect_tuples,
)


def matrix_to_player_rows(matrix) -> list[dict]:
    return [
        {"player_id": f"p{i:05d}", "embedding": list(row)}
        for i, row in enumerate(matrix)
    ]


INVALID_EMBEDDING_ROWS = [
    {"player_id": f"odd{i}", "embedding": embedding}
    for i, embedding in enumerate(
        [
            None,
            [],
            [1.0] * 63,
            [0.0] * 64,
            *([1.0] * 63 + [invalid_value] for invalid_value in (None, NAN, INF)),
        ]
    )
]


def generate_clustered_players() -> list[dict]:
    """Generate embeddings: a third exact duplicates, a third near-duplicates, a third scattered."""
    rng = np.random.default_rng(0)
    duplicates = np.tile(rng.normal(size=64), (300, 1))
    near_duplicates = rng.normal(size=64) + 0.02 * rng.normal(size=(300, 64))
    scattered = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 64))
    embeddings = np.vstack([duplicates, near_duplicates, scattered, 4 * scattered[:5]])
    return matrix_to_player_rows(rng.permutation(embeddings)) + INVALID_EMBEDDING_ROWS


def get_usable_vectors(spark, players):
    return similarity.filter_valid_vectors(frame(spark, "player_vectors", players))


def validate_neighbors_and_get_recall(rows: list[tuple], players: list[dict]) -> float:
    """Assert that the neighbor lists are well formed and return recall against exact k-NN."""
    index_by_id, unit_vectors = brute_force.normalize_vectors(players)
    k, hits = min(10, len(index_by_id) - 1), 0
    neighbors_by_player = brute_force.group_by(sorted(rows), lambda row: row[0])
    assert neighbors_by_player.keys() == index_by_id.keys()
    for player_id, neighbors in neighbors_by_player.items():
        cosines = unit_vectors @ unit_vectors[index_by_id[player_id]]
        kth_cosine = np.sort(np.delete(cosines, index_by_id[player_id]))[-k]
        assert [row[1] for row in neighbors] == list(range(1, k + 1))
        assert len({row[2] for row in neighbors} - {player_id}) == k
        assert neighbors == sorted(
            neighbors, key=lambda row: (-round(row[3], 6), row[2])
        )
        assert all(
            abs(row[3] - cosines[index_by_id[row[2]]]) < 1e-9 for row in neighbors
        )
        hits += sum(row[3] >= kth_cosine - 1e-6 for row in neighbors)
    return hits / len(rows)


def validate_groups_and_get_link_recall(
    rows: list[tuple], players: list[dict]
) -> float:
    """Assert that true near-duplicate edges connect each group and return the edge recall."""
    index_by_id, unit_vectors = brute_force.normalize_vectors(players)
    ids = list(index_by_id)
    group_by_id = {player_id: group_id for player_id, group_id, _ in rows}
    true_edges = np.argwhere(
        np.triu((unit_vectors @ unit_vectors.T).round(6) >= 0.995, 1)
    )
    intra_group_edges = [
        (ids[a], ids[b])
        for a, b in true_edges
        if group_by_id[ids[a]] == group_by_id[ids[b]]
    ]
    assert group_by_id == brute_force.connected_components(
        ids, intra_group_edges
    ) and len(rows) == len(ids)
    members_by_group = brute_force.group_by(rows, lambda row: row[1])
    assert all(size == len(members_by_group[group_id]) for _, group_id, size in rows)
    return len(intra_group_edges) / len(true_edges)


def test_approximate_neighbors_meet_recall_target(spark, dataset, tmp_path):
    rows = collect_tuples(jobs.approx_similar_players(spark, dataset, str(tmp_path)))
    assert (
        validate_neighbors_and_get_recall(rows, read_input(dataset, "player_vectors"))
        >= 0.93
    )
    assert_same_rows(
        Store(spark, str(tmp_path)).table("gold/similar_players").read(), rows
    )


def test_approximate_neighbors_handle_duplicates_with_tiled_cells(spark, monkeypatch):
    monkeypatch.setattr(kernels, "MAX_MATRIX_ENTRIES", 300)
    players = generate_clustered_players()
    neighbors_df = vector_index.find_approximate_neighbors(
        get_usable_vectors(spark, players), tile_rows=40
    )
    assert (
        validate_neighbors_and_get_recall(collect_tuples(neighbors_df), players) >= 0.93
    )


def test_approximate_neighbors_meet_recall_target_on_unclustered_vectors(spark):
    players = matrix_to_player_rows(np.random.default_rng(1).normal(size=(1500, 64)))
    neighbors_df = vector_index.find_approximate_neighbors(
        get_usable_vectors(spark, players)
    )
    assert (
        validate_neighbors_and_get_recall(collect_tuples(neighbors_df), players) >= 0.93
    )


def test_index_subdivides_regions_above_single_level_cell_limit(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "SINGLE_LEVEL_CELLS", 4)
    monkeypatch.setattr(vector_index, "CELL_ROWS", 16)
    rng = np.random.default_rng(7)
    scattered = rng.normal(size=(1500, 5)) @ rng.normal(size=(5, 64))
    players = matrix_to_player_rows(
        np.vstack([scattered, scattered[:100] + 0.1 * rng.normal(size=64)])
    )
    vectors_df = get_usable_vectors(spark, players)
    index = vector_index.fit_index(vectors_df, 10, 0.97, close_enough=1)
    assert (len(index.centers), len(index.directions)) == (10, 10) and index.visits < 40
    assert (
        validate_neighbors_and_get_recall(
            collect_tuples(vector_index.find_approximate_neighbors(vectors_df)), players
        )
        >= 0.93
    )
    assert (
        validate_groups_and_get_link_recall(
            collect_tuples(vector_index.find_near_duplicate_groups(vectors_df)), players
        )
        >= 0.97
    )


def test_approximate_neighbors_return_k_results_when_cells_are_too_small(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_index, "MIN_VISITS", 1)
    monkeypatch.setattr(vector_index, "CELL_ROWS", 8)
    players = matrix_to_player_rows(np.random.default_rng(2).normal(size=(90, 64)))
    neighbors_df = vector_index.find_approximate_neighbors(
        get_usable_vectors(spark, players), recall=0.01
    )
    assert validate_neighbors_and_get_recall(collect_tuples(neighbors_df), players) > 0


@pytest.mark.parametrize("count", [2, 11, 13])
def test_approximate_neighbors_handle_very_small_inputs(spark, count):
    players = (
        matrix_to_player_rows(np.random.default_rng(3).normal(size=(count, 64)))
        + INVALID_EMBEDDING_ROWS
    )
    neighbors_df = vector_index.find_approximate_neighbors(
        get_usable_vectors(spark, players)
    )
    assert (
        validate_neighbors_and_get_recall(collect_tuples(neighbors_df), players) >= 0.93
    )


def test_exact_neighbors_search_large_watchlist_in_batches(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PROBES_PER_SCAN", 400)
    players = generate_clustered_players()
    vectors_df = get_usable_vectors(spark, players)
    assert (
        validate_neighbors_and_get_recall(
            collect_tuples(similarity.find_exact_neighbors(vectors_df, vectors_df)),
            players,
        )
        == 1
    )


def test_groups_meet_edge_recall_target(spark, dataset):
    rows = collect_tuples(jobs.similar_player_groups(spark, dataset))
    assert (
        validate_groups_and_get_link_recall(rows, read_input(dataset, "player_vectors"))
        >= 0.97
    )


def test_groups_handle_many_exact_and_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(kernels, "MAX_MATRIX_ENTRIES", 300)
    players = generate_clustered_players()
    rows = collect_tuples(
        vector_index.find_near_duplicate_groups(
            get_usable_vectors(spark, players), tile_rows=40
        )
    )
    assert validate_groups_and_get_link_recall(rows, players) >= 0.99


def test_dense_cluster_forms_one_group_with_minimum_cell_probes(spark):
    rng = np.random.default_rng(6)
    cluster_df = get_usable_vectors(
        spark,
        matrix_to_player_rows(rng.normal(size=64) + 0.02 * rng.normal(size=(4000, 64))),
    )
    index = vector_index.fit_index(cluster_df, 10, 0.97, close_enough=0.995)
    assert index.visits == vector_index.MIN_VISITS < len(index.centers) / 4
    groups_df = (
        vector_index.find_near_duplicate_groups(cluster_df).drop("player_id").distinct()
    )
    assert collect_tuples(groups_df) == [("p00000", 4000)]


def test_transitive_near_duplicates_form_one_group(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "CELL_ROWS", 8)
    angles = np.random.default_rng(4).permutation(70) * 0.08
    players = matrix_to_player_rows(
        np.pad(np.c_[np.cos(angles), np.sin(angles)], [(0, 0), (0, 62)])
    )
    rows = collect_tuples(
        vector_index.find_near_duplicate_groups(get_usable_vectors(spark, players))
    )
    assert {row[1:] for row in rows} == {("p00000", 70)}


def test_connected_components_handle_chains_stars_and_self_loops(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(400, 700)), (5, 5)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    roots = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(
        find_connected_components(frame(spark, "a int, b int", edges)), expected
    )


def test_archetypes_explain_most_of_the_variance(spark, dataset, tmp_path):
    index_by_id, unit_vectors = brute_force.normalize_vectors(
        read_input(dataset, "player_vectors")
    )
    rows = sorted(collect_tuples(jobs.player_archetypes(spark, dataset, str(tmp_path))))
    assert [row[0] for row in rows] == list(index_by_id)
    archetypes, cluster_sizes, distances = np.array([row[1:] for row in rows]).T
    centroids = collect_dicts(
        Store(spark, str(tmp_path)).table("gold/archetypes").read()
    )
    assert (
        {centroid["archetype"] for centroid in centroids}
        == set(archetypes)
        <= set(range(12))
    )
    for centroid in centroids:
        in_cluster = archetypes == centroid["archetype"]
        assert centroid["center"] == pytest.approx(
            unit_vectors[in_cluster].mean(axis=0), abs=1e-9
        )
        expected_distances = np.linalg.norm(
            unit_vectors[in_cluster] - centroid["center"], axis=1
        )
        assert distances[in_cluster] == pytest.approx(expected_distances, abs=1e-9)
        assert (cluster_sizes[in_cluster] == in_cluster.sum()).all()
    assert (distances**2).sum() <= 0.35 * (
        (unit_vectors - unit_vectors.mean(axis=0)) ** 2
    ).sum()
