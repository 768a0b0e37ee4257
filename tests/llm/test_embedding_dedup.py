import numpy as np
import pytest

from careerlake.functions.kernels import normalize_rows
from careerlake.llm import jobs
from careerlake.llm.embedding_dedup import find_near_duplicate_vectors
from careerlake.llm.quantizer import Quantizer
from tests import brute_force
from tests.llm.support import table
from tests.support import INF, NAN, assert_same_rows, read_input, collect_tuples


def rotate_to_cosine(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=points.shape)
    orthogonal = normalize_rows(
        noise - points * (noise * points).sum(axis=1, keepdims=True)
    )
    return cosine * points + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(matrix: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_rows(matrix.astype(np.float32).astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = brute_force.connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, int(row.sum()) - 1, roots[i], roots[i] == i)
        for i, row in enumerate(adjacency)
    ]


def make_embeddings_df(spark, matrix: np.ndarray, labels: np.ndarray):
    return table(
        spark, "embeddings", zip(range(len(matrix)), matrix.tolist(), labels.tolist())
    )


def test_lookup_table_distances_match_decoded_vector_distances():
    rng = np.random.default_rng(0)
    points = normalize_rows(rng.normal(size=(600, 20)))
    quantizer = Quantizer.fit(points, 2, rng)
    residuals = quantizer.residuals(
        points, 2, quantizer.nearest_lists(points, 2, 4)[:, 0]
    )
    codes, errors = quantizer.encode(residuals)
    estimated = np.sqrt(np.abs(quantizer.squared_distances(residuals, codes)))
    exact = np.linalg.norm(residuals[:, None] - residuals, axis=2)
    assert codes.shape == (600, 3) and np.diag(estimated) == pytest.approx(
        errors, abs=1e-3
    )
    assert (abs(estimated - exact) <= errors[:, None] + 1e-3).all()
    assert errors.mean() < 0.6 * np.linalg.norm(residuals, axis=1).mean() < 0.6


@pytest.mark.parametrize("list_size", [2048, 16])
def test_high_recall_and_no_false_positives_near_threshold(spark, list_size):
    rng = np.random.default_rng(1)
    points = normalize_rows(rng.normal(size=(1500, 64)))
    above_threshold = rotate_to_cosine(points[:1000], 0.9301, rng)
    below_threshold = rotate_to_cosine(points[1000:], 0.9299, rng)
    matrix = np.vstack([points, 5 * above_threshold, below_threshold])
    labels = np.arange(3000) % 2
    embeddings_df = make_embeddings_df(spark, matrix, labels)
    actual = sorted(
        collect_tuples(find_near_duplicate_vectors(embeddings_df, list_size=list_size))
    )
    expected = brute_force_groups(matrix, labels)
    assert sum(row[1] for row in expected) == 2000
    assert all(
        row in (expected_row, (expected_row[0], 0, expected_row[0], True))
        for row, expected_row in zip(actual, expected)
    )
    assert len(actual) == 3000 and sum(row[1] for row in actual) >= 0.97 * 2000


def test_groups_duplicates_clusters_and_chains_across_blocks(spark):
    rng = np.random.default_rng(2)
    center = rng.normal(size=64)
    angles = 0.1 * np.arange(30)
    chain = np.pad(np.c_[np.cos(angles), np.sin(angles)], [(0, 0), (0, 62)])
    cluster = center + 0.02 * rng.normal(size=(300, 64))
    parts = [np.tile(center, (300, 1)), cluster, chain, rng.normal(size=(270, 64))]
    matrix = rng.permutation(np.vstack(parts))
    labels = (np.arange(900) % 9 == 0).astype(int)
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, matrix, labels), recall=1, block_size=100
    )
    assert_same_rows(result_df, brute_force_groups(matrix, labels))


def test_results_are_independent_of_block_size(spark):
    rng = np.random.default_rng(3)
    points = normalize_rows(rng.normal(size=(600, 64)))
    matrix = np.vstack([points, rotate_to_cosine(points, 0.9301, rng)])
    embeddings_df = make_embeddings_df(spark, matrix, np.zeros(1200, int))
    baseline, *small_block_results = (
        collect_tuples(
            find_near_duplicate_vectors(
                embeddings_df, recall=0.8, list_size=16, block_size=block_size
            )
        )
        for block_size in (8192, 160, 4)
    )
    assert 0.8 * 0.9 * 1200 < sum(row[1] for row in baseline) < 1200
    for actual in small_block_results:
        assert_same_rows(actual, baseline)


def test_invalid_and_incompatible_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, INF]]
    rows = [(i, embedding, 1) for i, embedding in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0, 0.0, 0.0], 1), (24, [-1.0, 0.0], 1)]
    matched_rows = [(30, [1.0, 0.0], 1), (31, [3e38, 1e37], 1), (32, [1e-44, -0.0], 1)]
    matched_rows += [(40, [1.0] * 30, 1), (41, [1.0] * 29 + [1.1], 1)]
    ignored_rows = [(None, [1.0, 0.0], 1), matched_rows[0], (32, [7.0, 7.0], 1)]
    result_df = find_near_duplicate_vectors(
        table(spark, "embeddings", rows + matched_rows + ignored_rows)
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    expected += [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]
    assert_same_rows(result_df, [*expected, (40, 1, 40, True), (41, 1, 40, False)])


def test_embedding_groups_match_brute_force(spark, sample):
    rows = sorted(read_input(sample, "embeddings"), key=lambda row: row["vec_id"])
    matrix, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    assert_same_rows(
        jobs.embedding_groups(spark, sample), brute_force_groups(matrix, labels)
    )
