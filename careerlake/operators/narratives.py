"""Generate career descriptions and embeddings for search, and short insights for reports."""

from collections.abc import Mapping
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    split,
    transform,
)

from careerlake.functions.kernels import normalize_rows
from careerlake.functions.values import typed_literal
from careerlake.operators.joins import lookup
from careerlake.operators.ranking import rank_by_score
from careerlake.operators.scoring import metric_contributions, with_scores, with_zscores
from careerlake.schemas import AWARDS, METRICS
from careerlake.sources.filesystem import escape_glob

# Display label for each metric in generated text.
METRIC_LABELS = {
    "games_played": "longevity",
    "points_per_game": "scoring",
    "rebounds_per_game": "rebounding",
    "assists_per_game": "passing",
    "true_shooting_pct": "shooting",
    "player_efficiency_rating": "efficiency",
    "box_plus_minus": "on-court impact",
    "win_shares": "wins added",
    "win_shares_per_48": "wins per minute",
    "value_over_replacement": "value over replacement",
    "championships": "championships",
    "mvp_awards": "MVP awards",
    "all_star_selections": "All-Star selections",
    "all_nba_selections": "All-NBA selections",
}
DESCRIBED_METRICS = METRICS[:6]

# Minimum z-score for each grade, in descending order.
GRADE_THRESHOLDS = {"elite": 1.5, "strong": 0.5, "average": -0.5, "weak": float("-inf")}
NOTABLE_Z_THRESHOLD = 0.5

MAX_MODEL_BYTES = 2**30
INFERENCE_BATCH_SIZE = 64
# Maps each model input name to the tokenizer encoding attribute that supplies it.
MODEL_INPUTS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


def _count_phrase_sql(count_col: str, plural: str) -> str:
    return f"IF({count_col} > 0, {count_col} || IF({count_col} = 1, ' {plural[:-1]}', ' {plural}'), NULL)"


def _grade_phrase_sql(metric: str) -> str:
    zscore = f"z[{DESCRIBED_METRICS.index(metric)}]"
    cases = (
        f"WHEN {zscore} >= double('{threshold}') THEN '{grade}'"
        for grade, threshold in GRADE_THRESHOLDS.items()
    )
    return f"CASE {' '.join(cases)} END || ' {METRIC_LABELS[metric]}'"


_AWARD_PHRASES = [_count_phrase_sql(award, METRIC_LABELS[award]) for award in AWARDS]


def build_career_descriptions(silver: DataFrame) -> DataFrame:
    """Build a `description` of each career, graded within its era. Names are deliberately omitted."""
    position = (
        r"nvl(nullif(lower(trim(regexp_replace(position, r'\s+', ' '))), ''), 'player')"
    )
    clauses = (
        position,
        "'debut in the ' || era || 's'",
        "IF(is_active, 'still active', NULL)",
        *map(_grade_phrase_sql, DESCRIBED_METRICS),
        *_AWARD_PHRASES,
    )
    return with_zscores(silver, DESCRIBED_METRICS).selectExpr(
        "player_id", f"concat_ws(', ', {', '.join(clauses)}) AS description"
    )


def embed_with_tfidf(df: DataFrame) -> DataFrame:
    """Add a unit-length `embedding` by random projection of TF-IDF, without a pretrained model.

    Each clause's 64-bit hash defines a sign vector that is nearly orthogonal to those of other
    clauses. A description's embedding is the IDF-weighted sum of its clause vectors.
    """

    def project_terms(batches):
        for batch in batches:
            terms = batch["terms"]
            hashes, idf_weights = (
                field.to_numpy() for field in terms.flatten().flatten()
            )
            signs = (
                2.0 * np.unpackbits(hashes.view(np.uint8)).reshape(len(hashes), -1) - 1
            )
            row_offsets = terms.offsets.to_numpy()[:-1] - terms.offsets[0].as_py()
            unit_vectors = normalize_rows(
                np.add.reduceat(signs * idf_weights[:, None], row_offsets)
            )
            embeddings = pa.array(
                list(unit_vectors.astype(np.float32)), pa.list_(pa.float32())
            )
            yield batch.drop_columns(["terms"]).append_column("embedding", embeddings)

    clauses = df.withColumn("clause", explode(split("description", ", ")))
    idf = log(1 + lit(df.count()) / col("count"))
    vocabulary = clauses.groupBy("clause").count().select("clause", idf.alias("rarity"))
    terms = expr("collect_list(struct(xxhash64(clause), rarity)) AS terms")
    terms_df = lookup(clauses, vocabulary, ["clause"]).groupBy(*df.columns).agg(terms)
    return terms_df.mapInArrow(
        project_terms, f"{df.schema.toDDL()}, embedding array<float>"
    )


def embed_with_model(df: DataFrame, model_dir: str, max_tokens: int = 256) -> DataFrame:
    """Add a unit-length `embedding` by mean pooling a pretrained sentence model's token vectors.

    `model_dir` must contain `model.onnx` and `tokenizer.json`. A description longer than
    `max_tokens` is split into chunks, all of which contribute to the embedding.
    """
    spark = df.sparkSession
    paths = [
        escape_glob(f"{model_dir}/{name}") for name in ("model.onnx", "tokenizer.json")
    ]
    files = spark.read.load(paths, "binaryFile")
    if files.agg(F.sum("length")).first()[0] > MAX_MODEL_BYTES:
        raise ValueError(f"A sentence model may have at most {MAX_MODEL_BYTES} bytes")
    contents = [bytes(file.content) for file in sorted(files.collect())]
    model_broadcast = spark.sparkContext.broadcast(contents)

    def embed_partition(batches):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(model_broadcast.value[0], options)
        input_names = [model_input.name for model_input in session.get_inputs()]
        tokenizer = Tokenizer.from_buffer(model_broadcast.value[1])
        tokenizer.no_padding()
        tokenizer.enable_truncation(max_tokens)

        def sum_token_embeddings(chunks) -> np.ndarray:
            input_feed = {
                name: np.array(
                    [getattr(chunk, MODEL_INPUTS[name]) for chunk in chunks], np.int64
                )
                for name in input_names
            }
            return session.run(None, input_feed)[0].sum(axis=1)

        def embed_descriptions(descriptions: list[str]) -> np.ndarray:
            """Embed descriptions, batching chunks of equal length to avoid padding."""
            encodings = enumerate(tokenizer.encode_batch(descriptions))
            chunks = [
                (i, chunk)
                for i, encoding in encodings
                for chunk in (encoding, *encoding.overflowing)
            ]
            chunks.sort(key=lambda indexed_chunk: len(indexed_chunk[1]))
            length_groups = groupby((chunk for _, chunk in chunks), len)
            inference_batches = (
                b
                for _, group in length_groups
                for b in batched(group, INFERENCE_BATCH_SIZE)
            )
            chunk_sums = np.concatenate(
                list(map(sum_token_embeddings, inference_batches))
            )
            totals = np.zeros((len(descriptions), chunk_sums.shape[1]), np.float32)
            np.add.at(totals, [i for i, _ in chunks], chunk_sums)
            return normalize_rows(totals)

        for batch in batches:
            dict_encoded = batch["description"].dictionary_encode()
            embeddings = pa.array(
                list(embed_descriptions(dict_encoded.dictionary.to_pylist())),
                pa.list_(pa.float32()),
            )
            yield batch.append_column(
                "embedding", embeddings.take(dict_encoded.indices)
            )

    return df.mapInArrow(
        embed_partition, f"{df.schema.toDDL()}, embedding array<float>"
    )


def _notable_metrics(weights: Mapping[str, float]) -> Column:
    """Return a player's notable metrics with `words` and `z`, by descending score contribution."""
    labels = typed_literal(METRIC_LABELS, "map<string, string>")
    notable = F.filter(
        metric_contributions(weights),
        lambda contribution: F.abs(contribution["z"]) >= NOTABLE_Z_THRESHOLD,
    )
    return transform(
        notable,
        lambda contribution: contribution.withField(
            "words", labels[contribution["metric"]]
        ),
    )


def build_player_insights(silver: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Build a short summary of each player's era rank, strengths, main weakness and awards."""
    scored_df = with_scores(silver, weights).withColumn(
        "traits", _notable_metrics(weights)
    )
    summary_df = scored_df.selectExpr(
        "player_id",
        "name",
        "era",
        "score",
        "slice(filter(traits, trait -> trait.z > 0), 1, 2) AS strengths",
        "try_element_at(filter(traits, trait -> trait.z < 0), -1) AS weakness",
        f"nullif(concat_ws(', ', {', '.join(_AWARD_PHRASES)}), '') AS honours",
    )
    # Safe to broadcast: at most `warehouse.MAX_ERAS` rows.
    era_counts = broadcast(
        summary_df.groupBy("era").agg(count("score").alias("era_players"))
    )
    ranked_df = rank_by_score(summary_df, ["era"], name="era_place").join(
        era_counts, "era", "left"
    )

    def format_trait_sql(trait: str) -> str:
        return (
            f"format_string('%s (%+.1f standard deviations)', {trait}.words, {trait}.z)"
        )

    display_name = "nvl(nullif(trim(name), ''), player_id)"
    sentences = (
        f"""IF(score IS NULL, {display_name} || ' cannot be scored: the era or the figures are missing.',
            format_string('%s ranks %d of %d among players of the %ds, with a score of %.1f.',
                {display_name}, era_place, era_players, era, score))""",
        f"""'Stands out for ' || nullif(array_join(
            transform(strengths, strength -> {format_trait_sql("strength")}), ' and '), '') || '.'""",
        f"'Held back most by ' || nvl2(weakness, {format_trait_sql('weakness')}, NULL) || '.'",
        """IF(score IS NOT NULL AND size(strengths) = 0 AND weakness IS NULL,
            'Close to the average of the era throughout.', NULL)""",
        "'Honours: ' || honours || '.'",
    )
    return ranked_df.selectExpr(
        "player_id",
        "name",
        "era",
        "score",
        "era_place",
        "get(strengths, 0).words AS strength",
        "weakness.words AS weakness",
        f"concat_ws(' ', {', '.join(sentences)}) AS insight",
    )
