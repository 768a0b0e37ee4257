import numpy as np
import pytest

from careerlake import catalog
from careerlake.operators import narratives, warehouse
from careerlake.plans.rankings.jobs import player_insights
from careerlake.plans.similarity.jobs import term_embeddings, text_embeddings
from tests import brute_force
from tests.support import (
    NAN,
    assert_same_rows,
    collect_dicts,
    run_duckdb,
    frame,
    read_input,
    record,
    collect_tuples,
    write_inputs,
)


@pytest.fixture(scope="module")
def silver(spark):
    def make_player(player_id, points, assists, **extra_fields):
        metrics = {"points_per_game": points, "assists_per_game": assists}
        return record(player_id, years_active="1991-Present", **metrics, **extra_fields)

    awards = {"mvp_awards": 1, "championships": 3}
    records = [
        make_player(
            "star", 30.0, 1.0, name="Ann Star", position="Point\n Guard", **awards
        ),
        make_player("mid", 20.0, 2.0),
        make_player("low", 10.0, 3.0, name=" "),
        record("lost", points_per_game=NAN, position=""),
    ]
    return warehouse.to_silver(frame(spark, "bronze_players", records))


def test_descriptions_rate_career_relative_to_era(silver):
    descriptions = dict(collect_tuples(narratives.build_career_descriptions(silver)))
    assert descriptions["lost"] == "player"
    assert descriptions["star"] == (
        "point guard, debut in the 1990s, still active, strong scoring, weak passing, "
        "3 championships, 1 MVP award"
    )


def test_insights_include_rank_strengths_and_weakness(silver):
    insights_df = narratives.build_player_insights(
        silver, {"points_per_game": 3, "assists_per_game": 1}
    )
    insights = dict(collect_tuples(insights_df.select("player_id", "insight")))
    assert insights["star"] == (
        "Ann Star ranks 1 of 3 among players of the 1990s, with a score of 100.0. "
        "Stands out for scoring (+1.2 standard deviations). "
        "Held back most by passing (-1.2 standard deviations). "
        "Honours: 3 championships, 1 MVP award."
    )
    assert insights["mid"].endswith(
        "score of 50.0. Close to the average of the era throughout."
    )
    assert insights["low"].startswith("low ranks 3 of 3")
    assert (
        insights["lost"] == "lost cannot be scored: the era or the figures are missing."
    )


def test_insight_scores_and_ranks_match_dashboard_extract(spark, dataset):
    sql = f"SELECT player_id, score, era_place FROM ({catalog.render_sql('dashboard_extract')})"
    insights_df = player_insights(spark, dataset).filter("insight != ''")
    assert_same_rows(
        insights_df.select("player_id", "score", "era_place"), run_duckdb(dataset, sql)
    )


def test_term_embedding_nearest_neighbors_have_high_clause_overlap(spark, dataset):
    rows = sorted(
        collect_dicts(term_embeddings(spark, dataset)), key=lambda row: row["player_id"]
    )
    _, unit_vectors = brute_force.normalize_vectors(rows)
    assert len(unit_vectors) == len(read_input(dataset, "bronze_players"))
    assert unit_vectors == pytest.approx(
        np.array([row["embedding"] for row in rows]), abs=1e-6
    )
    clause_sets = [set(row["description"].split(", ")) for row in rows]

    def compute_mean_overlap(neighbor_indices) -> float:
        return np.mean(
            [
                len(clauses & clause_sets[i]) / len(clauses)
                for clauses, i in zip(clause_sets, neighbor_indices)
            ]
        )

    nearest_indices = (
        unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    ).argmax(axis=1)
    assert compute_mean_overlap(nearest_indices) > 2 * compute_mean_overlap(
        np.roll(range(len(rows)), 1)
    )


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    def encode_varint(value: int) -> bytes:
        high_bits, low_bits = divmod(value, 128)
        return (
            bytes([low_bits + 128]) + encode_varint(high_bits)
            if high_bits
            else bytes([low_bits])
        )

    def encode_field(field_number: int, value) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def build_embedding_lookup_model(embedding_matrix: np.ndarray) -> bytes:
    """Build a minimal ONNX test model that looks up each token's vector in an embedding matrix."""
    float32, int64 = 1, 7

    def encode_value_info(name: str, elem_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, elem_type)))))
        )

    dims = ((1, size) for size in embedding_matrix.shape)
    weights = encode_protobuf(
        *dims, (2, float32), (8, "table"), (9, embedding_matrix.astype("<f4").tobytes())
    )
    node = encode_protobuf((1, "table"), (1, "input_ids"), (2, "tokens"), (4, "Gather"))
    io_fields = (11, encode_value_info("input_ids", int64)), (
        12,
        encode_value_info("tokens", float32),
    )
    graph = encode_protobuf((1, node), (2, "lookup"), (5, weights), *io_fields)
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


@pytest.fixture
def model_dir(tmp_path) -> str:
    tokenizers = pytest.importorskip("tokenizers")
    pytest.importorskip("onnxruntime")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "a": 1, "b": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_embedding_lookup_model(np.eye(3)))
    return str(tmp_path)


@pytest.mark.parametrize("records", [[], [record("x", position="a")]])
def test_text_embeddings_require_model_dir(spark, model_dir, tmp_path, records):
    inputs = write_inputs(tmp_path / "inputs", bronze_players=records)
    with pytest.raises(ValueError, match="model_dir"):
        text_embeddings(spark, inputs)
    rows = collect_tuples(text_embeddings(spark, inputs, model_dir=model_dir))
    assert rows == [("x", "a", [0, 1, 0])] * len(records)


def test_embedding_pools_all_tokens_when_text_exceeds_max_tokens(spark, model_dir):
    texts_df = frame(
        spark, "id int, description string", enumerate(["a a a b b b b", "x", "x"])
    )
    rows = sorted(
        collect_tuples(narratives.embed_with_model(texts_df, model_dir, max_tokens=2))
    )
    expected = np.array([[0, 0.6, 0.8], [1, 0, 0], [1, 0, 0]])
    assert np.array([row[2] for row in rows]) == pytest.approx(expected)
