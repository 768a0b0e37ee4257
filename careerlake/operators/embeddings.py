"""Compute player embeddings with PCA, and cluster players by their embeddings."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit

from careerlake.functions.values import weighted_sum_sql
from careerlake.operators.matrices import compute_moments
from careerlake.operators.scoring import get_complete_profiles
from careerlake.schemas import PERFORMANCE_METRICS
from careerlake.sources.scratch import materialize

NUM_COMPONENTS = 4
NUM_ARCHETYPES = 12


def project_principal_components(
    silver: DataFrame,
    num_components: int = NUM_COMPONENTS,
    metrics: Sequence[str] = PERFORMANCE_METRICS,
) -> DataFrame:
    """Project each complete z-score profile onto the principal components, as `pc1`, `pc2`, etc.

    For reproducibility, each component's sign is chosen so its largest absolute loading is positive.
    """
    profiles = get_complete_profiles(silver, metrics)
    means, second_moments = compute_moments(profiles, "z", len(metrics))
    _, eigenvectors = np.linalg.eigh(second_moments - np.outer(means, means))

    def projection_sql(axis: np.ndarray) -> str:
        axis = axis * np.sign(axis[np.abs(axis).argmax()])
        return weighted_sum_sql("z", axis, -means @ axis)

    axes = enumerate(eigenvectors.T[::-1][:num_components], start=1)
    return profiles.selectExpr(
        "player_id", *(f"{projection_sql(axis)} AS pc{n}" for n, axis in axes)
    )


def cluster_archetypes(
    vectors: DataFrame, num_clusters: int = NUM_ARCHETYPES, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """L2-normalize the embeddings, which must already be valid, and cluster them with k-means.

    Returns the players with their `archetype` and unit vector (`direction`), and the archetypes
    with their size (`members`) and centroid (`center`).
    """
    l2_norm = expr(
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
    )
    unit_vectors = materialize(
        vectors.withColumn("length", l2_norm).selectExpr(
            "player_id", "length", "transform(embedding, x -> x / length) AS direction"
        ),
        "directions",
    ).withColumn("features", array_to_vector("direction"))
    if unit_vectors.isEmpty():
        assignments = unit_vectors.withColumn("archetype", lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=10, tol=1e-3, predictionCol="archetype"
        )
        assignments = kmeans.fit(unit_vectors).transform(unit_vectors)
    centers = assignments.groupBy("archetype").agg(
        count("*").alias("members"),
        vector_to_array(Summarizer.mean(col("features"))).alias("center"),
    )
    return assignments.select("player_id", "archetype", "direction"), centers


def compute_center_distances(assignments: DataFrame, centers: DataFrame) -> DataFrame:
    """Return each player's archetype, its size, and the Euclidean `distance` to its center."""
    squared_diffs = "zip_with(direction, center, (x, y) -> (x - y) * (x - y))"
    # Safe to broadcast: at most one row per requested cluster.
    return assignments.join(broadcast(centers), "archetype", "left").selectExpr(
        "player_id",
        "archetype",
        "members",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, gap) -> total + gap)) AS distance",
    )
