import random

import pytest

from careerlake.operators import ratings
from careerlake.plans.seasons.jobs import season_adjusted_scoring, teammate_rank
from careerlake.sources.store import Store
from tests import brute_force
from tests.support import INF, NAN, assert_same_rows, frame, read_input


def generate_skewed_league() -> list[dict]:
    """Generate skewed season lines, including invalid values and duplicate rows.

    One team and one player each account for about a third of the lines.
    """
    rng, lines = random.Random(3), {}
    for i in range(600):
        player_id = "busy" if i % 3 == 0 else f"p{rng.randrange(300)}"
        random_team_season = rng.randrange(40), rng.randrange(1990, 2000)
        team_id, season = (0, 2000) if i % 3 == 1 else random_team_season
        lines[player_id, season, team_id] = {
            "player_id": player_id,
            "season": season,
            "team_id": team_id,
            "g": rng.choice([None, 0, 10, 40, 82, 82]),
            "mp": rng.choice([None, -5, 300, 900, 2000, 3000]),
            "pts_per_g": rng.choice([None, NAN, 0.0, 4.5, 11.0, 23.1]),
            "per": rng.choice([None, NAN, INF, *map(float, range(-3, 20))]),
        }
    return [*lines.values(), *list(lines.values())[:30]]


def test_season_adjusted_scoring_matches_alternating_means(spark, dataset, tmp_path):
    rates, effects = brute_force.season_adjusted(read_input(dataset, "season_lines"))
    assert_same_rows(season_adjusted_scoring(spark, dataset, str(tmp_path)), rates)
    assert_same_rows(
        Store(spark, str(tmp_path)).table("gold/season_effects").read(), effects
    )


@pytest.mark.parametrize("max_matrix_seasons", [2, 100])
def test_matrix_and_join_strategies_give_same_season_effects(spark, max_matrix_seasons):
    lines = generate_skewed_league()
    lines_df = frame(spark, "season_lines", lines)
    result_dfs = ratings.fit_season_adjusted_scoring(lines_df, 3, max_matrix_seasons)
    for result_df, expected in zip(result_dfs, brute_force.season_adjusted(lines, 3)):
        assert_same_rows(result_df, expected)


def test_adjusted_rate_equals_raw_rate_for_single_season(spark):
    lines = [line for line in generate_skewed_league() if line["season"] == 2000]
    players_df, _ = ratings.fit_season_adjusted_scoring(
        frame(spark, "season_lines", lines)
    )
    assert_same_rows(
        *(
            players_df.select("player_id", rate_col)
            for rate_col in ("adjusted_rate", "raw_rate")
        )
    )


def test_teammate_pagerank_matches_brute_force(spark, dataset):
    expected = brute_force.teammate_rank(read_input(dataset, "season_lines"))
    assert_same_rows(teammate_rank(spark, dataset), expected, tolerance=1e-14)


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_teammate_pagerank_handles_skewed_team_and_player_keys(spark, iterations):
    lines = generate_skewed_league()
    result_df = ratings.compute_teammate_pagerank(
        frame(spark, "season_lines", lines), iterations
    )
    assert_same_rows(
        result_df, brute_force.teammate_rank(lines, iterations), tolerance=1e-14
    )
