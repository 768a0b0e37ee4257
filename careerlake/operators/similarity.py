"""Exact nearest-neighbor search for a set of query players (probes).

Probes are sent to the executors in bounded batches. Each Arrow batch of players is scored against
them with one matrix operation and reduced to its top k, so only those candidates are shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from careerlake.functions.kernels import (
    to_matrix,
    top_k_indices,
    top_k_dot_products,
    normalize_rows,
)
from careerlake.functions.values import descending_score_key
from careerlake.operators.joins import process_requests_in_batches
from careerlake.operators.ranking import top_k
from careerlake.operators.scoring import get_complete_profiles
from careerlake.schemas import EMBEDDING_SIZE

NUM_NEIGHBORS = 10
PROBES_PER_SCAN = 512

PROFILE_METRICS = (
    "points_per_game",
    "rebounds_per_game",
    "assists_per_game",
    "true_shooting_pct",
    "player_efficiency_rating",
    "win_shares_per_48",
)


def filter_valid_vectors(vectors: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Keep players whose embedding has exactly `size` elements, all finite and not all zero."""
    # A null, NaN or infinite element propagates to the sum.
    has_valid_norm = """aggregate(
        embedding, 0D, (total, x) -> total + abs(x), total -> total > 0 AND total < double('inf')
    )"""
    valid_vectors = vectors.filter(f"size(embedding) = {size} AND {has_valid_norm}")
    return valid_vectors.select("player_id", "embedding")


def find_neighbor_candidates(
    vectors: DataFrame, probes: Sequence[Row], k: int
) -> DataFrame:
    """Return a superset of each probe's `k` most similar vectors, which may include the probe itself."""
    probe_ids = pa.array([probe.player_id for probe in probes], pa.string())
    probe_vectors = (
        normalize_rows(np.array([probe.embedding for probe in probes]))
        if probes
        else None
    )

    def search_partition(batches):
        for batch in batches:
            batch = batch.sort_by("player_id")
            indices, similarities = top_k_dot_products(
                probe_vectors, normalize_rows(to_matrix(batch["embedding"])), k
            )
            yield pa.record_batch(
                {
                    "player_id": probe_ids.take(
                        np.arange(len(indices)).repeat(indices.shape[1])
                    ),
                    "neighbor_id": batch["player_id"].take(indices.ravel()),
                    "similarity": similarities.ravel(),
                }
            )

    corpus = vectors if probes else vectors.limit(0)
    return corpus.select("player_id", "embedding").mapInArrow(
        search_partition, "player_id string, neighbor_id string, similarity double"
    )


def select_top_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    """Return each player's `k` most similar candidates, excluding self-matches and breaking ties by id."""
    non_self_pairs = candidates.filter("player_id != neighbor_id")
    ranked = top_k(
        non_self_pairs,
        ["player_id"],
        [descending_score_key("similarity"), "neighbor_id"],
        k,
    )
    return ranked.select("player_id", "place", "neighbor_id", "similarity")


def find_exact_neighbors(
    vectors: DataFrame, query_players: DataFrame, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Find each query player's `k` nearest neighbors by cosine similarity. `vectors` must be valid."""
    probes = vectors.join(query_players.select("player_id"), "player_id", "left_semi")
    return process_requests_in_batches(
        probes,
        PROBES_PER_SCAN,
        lambda batch: select_top_neighbors(
            find_neighbor_candidates(vectors, batch, k + 1), k
        ),
    )


def find_cross_era_matches(
    silver: DataFrame,
    query_players: DataFrame,
    metrics: Sequence[str] = PROFILE_METRICS,
) -> DataFrame:
    """Find each query player's nearest neighbor in every other era, by Euclidean z-score distance."""
    profiles = get_complete_profiles(silver, metrics)
    probes = profiles.join(query_players.select("player_id"), "player_id", "left_semi")
    return process_requests_in_batches(
        probes, PROBES_PER_SCAN, lambda batch: _find_nearest_per_era(profiles, batch)
    )


def _find_nearest_per_era(profiles: DataFrame, probes: Sequence[Row]) -> DataFrame:
    probe_ids = pa.array([probe.player_id for probe in probes], pa.string())
    probe_eras = np.array([probe.era for probe in probes])
    probe_zscores = np.array([probe.z for probe in probes])

    def search_partition(batches):
        for batch in batches:
            batch = batch.sort_by("player_id")
            eras, zscores = batch["era"].to_numpy(), to_matrix(batch["z"])
            for era in np.unique(eras):
                (era_indices,) = np.nonzero(eras == era)
                diffs = (
                    np.subtract.outer(a, b)
                    for a, b in zip(probe_zscores.T, zscores[era_indices].T)
                )
                distances = np.sqrt(sum(diff * diff for diff in diffs))
                nearest = top_k_indices(-distances, 1).ravel()
                yield pa.record_batch(
                    {
                        "player_id": probe_ids,
                        "other_era": np.full(len(nearest), era),
                        "match_id": batch["player_id"].take(era_indices[nearest]),
                        "distance": distances[np.arange(len(nearest)), nearest],
                    }
                ).filter(probe_eras != era)

    candidates = (profiles if probes else profiles.limit(0)).mapInArrow(
        search_partition,
        "player_id string, other_era int, match_id string, distance double",
    )
    order_by = [-descending_score_key("distance"), "match_id"]
    return top_k(candidates, ["player_id", "other_era"], order_by, 1).drop("place")
