"""Build player embeddings and use them for similarity search, duplicate detection and clustering."""

from pyspark.sql import DataFrame, SparkSession

from careerlake.operators import embeddings, narratives, similarity, vector_index
from careerlake.operators.similarity import NUM_NEIGHBORS
from careerlake.plans.common import read_silver
from careerlake.sources.inputs import Inputs, read_table
from careerlake.sources.store import Store


def _read_valid_vectors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return similarity.filter_valid_vectors(read_table(spark, inputs, "player_vectors"))


def similar_players(
    spark: SparkSession, inputs: Inputs, neighbors: int = NUM_NEIGHBORS
) -> DataFrame:
    """Find the exact nearest neighbors of each watchlist player by embedding."""
    watchlist = read_table(spark, inputs, "watchlist")
    return similarity.find_exact_neighbors(
        _read_valid_vectors(spark, inputs), watchlist, neighbors
    )


def cross_era_comparables(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each watchlist player's nearest neighbor in every other era, by era z-scores."""
    watchlist = read_table(spark, inputs, "watchlist")
    return similarity.find_cross_era_matches(read_silver(spark, inputs), watchlist)


def approx_similar_players(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    neighbors: int = NUM_NEIGHBORS,
    recall: float = vector_index.TARGET_RECALL,
) -> DataFrame:
    """Precompute similar players for everyone, and write the lists to `gold/similar_players`."""
    neighbors_df = vector_index.find_approximate_neighbors(
        _read_valid_vectors(spark, inputs), neighbors, recall
    )
    return Store(spark, store_root).table("gold/similar_players").replace(neighbors_df)


def similar_player_groups(
    spark: SparkSession,
    inputs: Inputs,
    threshold: float = vector_index.DUPLICATE_COSINE_THRESHOLD,
) -> DataFrame:
    """Group players with nearly identical embeddings, which are likely duplicate records."""
    return vector_index.find_near_duplicate_groups(
        _read_valid_vectors(spark, inputs), threshold
    )


def player_archetypes(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    clusters: int = embeddings.NUM_ARCHETYPES,
) -> DataFrame:
    """Cluster the embeddings into types of player. Writes the centers to `gold/archetypes`."""
    assignments, centers = embeddings.cluster_archetypes(
        _read_valid_vectors(spark, inputs), clusters
    )
    saved_centers = Store(spark, store_root).table("gold/archetypes").replace(centers)
    return embeddings.compute_center_distances(assignments, saved_centers)


def stat_embeddings(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    components: int = embeddings.NUM_COMPONENTS,
) -> DataFrame:
    """Project era z-scores onto their top principal components. Writes `gold/stat_embeddings`."""
    vectors = embeddings.project_principal_components(
        read_silver(spark, inputs), components
    )
    return Store(spark, store_root).table("gold/stat_embeddings").replace(vectors)


def term_embeddings(
    spark: SparkSession, inputs: Inputs, store_root: str | None = None
) -> DataFrame:
    """Embed generated career descriptions with hashed TF-IDF. Writes `gold/term_embeddings`.

    Requires no pretrained model. The similarity jobs accept the output as `player_vectors`.
    """
    descriptions = narratives.build_career_descriptions(read_silver(spark, inputs))
    vectors = narratives.embed_with_tfidf(descriptions)
    return Store(spark, store_root).table("gold/term_embeddings").replace(vectors)


def text_embeddings(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Embed generated career descriptions with a sentence model. Writes `gold/text_embeddings`.

    `model_dir` must contain a pretrained sentence model: `model.onnx` and its `tokenizer.json`.
    """
    if not model_dir:
        raise ValueError(
            "Name a sentence model as model_dir, or run term_embeddings instead"
        )
    descriptions = narratives.build_career_descriptions(read_silver(spark, inputs))
    vectors = narratives.embed_with_model(descriptions, model_dir)
    return Store(spark, store_root).table("gold/text_embeddings").replace(vectors)
