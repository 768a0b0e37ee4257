import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careerlake.operators import scoring, standings, warehouse
from careerlake.plans.common import read_silver
from careerlake.plans.rankings.jobs import scenario_agreement, what_if_rankings
from careerlake.schemas import METRICS
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    frame,
    record,
    collect_tuples,
    write_inputs,
)


def scores(silver_df, weights) -> list[tuple]:
    return collect_tuples(
        scoring.with_scores(silver_df, weights).select(
            "player_id", "raw_score", "score"
        )
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.sampled_from(METRICS), st.floats(0.01, 100), min_size=1),
    st.sampled_from([1e-300, 3.0, 1e306]),
)
def test_scores_span_0_to_100_and_are_invariant_to_weight_scaling(
    spark, tiny, weights, factor
):
    silver_df = read_silver(spark, tiny)
    score_rows = scores(silver_df, weights)
    non_null_scores = [score for *_, score in score_rows if score is not None]
    assert (min(non_null_scores), max(non_null_scores)) == (0, 100)
    assert_same_rows(
        scores(silver_df, {metric: factor * w for metric, w in weights.items()}),
        score_rows,
    )


def test_null_metric_is_excluded_from_mean_and_zero_variance_scores_fifty(spark):
    records = [
        record("a", years_active="1990-1999", win_shares=1.0, points_per_game=0.1),
        record("b", years_active="1999-Present", win_shares=3.0),
        record("c", years_active="1990-99", win_shares=9.0, points_per_game=0.1),
    ]
    silver_df = warehouse.to_silver(frame(spark, "bronze_players", records))
    two_metric_scores = scores(silver_df, {"win_shares": 1, "points_per_game": 3})
    assert_same_rows(
        two_metric_scores, [("a", -0.25, 0.0), ("b", 1.0, 100.0), ("c", None, None)]
    )
    zero_variance_scores = scores(silver_df, {"points_per_game": 1})
    assert_same_rows(
        zero_variance_scores, [("a", 0.0, 50.0), ("b", None, None), ("c", None, None)]
    )


@pytest.mark.parametrize(
    "weights", [{"steals": 1}, {"win_shares": -1}, {"win_shares": NAN}]
)
def test_with_scores_rejects_invalid_weights(spark, tiny, weights):
    with pytest.raises(ValueError):
        scoring.with_scores(read_silver(spark, tiny), weights)


def test_scenarios_are_scored_in_batches(spark, tiny, monkeypatch):
    monkeypatch.setattr(scoring, "SCENARIOS_PER_SCAN", 5)
    assert_matches_sql(what_if_rankings(spark, tiny), "what_if_rankings", tiny)


def test_scenario_agreement_matches_sql_across_multiple_blocks(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(standings, "SCENARIOS_PER_BLOCK", 2)
    assert_matches_sql(
        scenario_agreement(spark, awkward), "scenario_agreement", awkward
    )


def test_scenario_agreement_compares_all_pairs_beyond_1000_scenarios(spark, tmp_path):
    def make_player(level: int) -> dict:
        return record(
            f"p{level}", years_active="1990-1999", win_shares=level, games_played=-level
        )

    metrics = ("win_shares", "games_played")
    weights = [(f"s{i:04d}", metrics[i % 2], 1.0) for i in range(1001)]
    inputs = write_inputs(
        tmp_path, bronze_players=map(make_player, range(3)), weight_sets=weights
    )
    result_df = scenario_agreement(spark, inputs).selectExpr(
        "(int(right(scenario_a, 4)) + int(right(scenario_b, 4))) % 2 AS opposed",
        "round(place_correlation, 9) AS correlation",
        "scenario_a < scenario_b AND players = 3 AND shared_top = 3 AS sound",
    )
    expected = [(0, 1.0, True, 500 * 500), (1, -1.0, True, 500 * 501)]
    assert_same_rows(result_df.groupBy(result_df.columns).count(), expected)
