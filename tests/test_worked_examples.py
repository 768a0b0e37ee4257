"""Run jobs on small synthetic inputs and compare against hand-computed results.

Each example exercises the job's handling of ties, nulls, duplicate rows and boundary values.
"""

import math

import pytest

from careerlake import catalog
from careerlake.operators.similarity import PROFILE_METRICS
from tests.support import (
    INF,
    MONDAY,
    NAN,
    after,
    assert_same_rows,
    change,
    record,
    player_url,
    write_inputs,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, options: dict | None = None, **tables):
        return catalog.jobs()[name](
            spark, write_inputs(tmp_path / name, **tables), **options or {}
        )

    return run_job


def player(player_id: str, start: int = 1990, **fields) -> dict:
    return record(player_id, years_active=f"{start}-Present", **fields)


def make_stat_line(player_id: str, season: int, team_id: int = 1, **stats) -> dict:
    return {"player_id": player_id, "season": season, "team_id": team_id, **stats}


def page(points: str, label: str = "Career") -> str:
    return f'<table><tfoot><tr><th>{label}</th><td data-stat="pts_per_g">{points}</td></table>'


def test_lake_inventory(run):
    keys = [
        "bronze/b",
        "bronze/B",
        "bronze/é",
        "bronze/.x/y",
        "bronze_2/a",
        "Bronze/a",
        "bronze",
    ]
    actual = run(
        "lake_inventory",
        lake_objects=[(k, b"x" * n, MONDAY) for n, k in enumerate(keys)],
    )
    expected = [
        ("bronze/.x/y", 1, 3),
        ("bronze/B", 2, 1),
        ("bronze/b", 3, 0),
        ("bronze/é", 4, 2),
    ]
    assert_same_rows(actual, [(*row, MONDAY) for row in expected])


def test_keys_exist(run):
    names = ["a.json", ".json", "b.json.tmp", "c.json/x", "old/d.json", "unwanted.json"]
    actual = run(
        "keys_exist",
        roster=[(player_id, "n") for player_id in ("a", "A", "a ", "", "b", "c", "d")],
        lake_objects=[(f"bronze/players/{name}", b"", MONDAY) for name in names],
    )
    assert_same_rows(actual.filter("is_stored").select("player_id"), [("a",), ("",)])
    assert actual.filter("NOT is_stored").count() == 5


def test_referential_integrity(run):
    actual = run(
        "referential_integrity",
        roster=[("a", "n"), ("", "n")],
        bronze_players=[record("a"), record("A")],
        season_lines=[
            make_stat_line("a", 1),
            make_stat_line("x", 1),
            make_stat_line("x", 1),
            make_stat_line("", 1),
        ],
        official_awards=[(None, 1, "mvp"), ("a ", None, None)],
        player_vectors=[("A", None)],
    )
    expected = [
        ("bronze_players", "A", "roster", 1),
        ("season_lines", "x", "roster", 2),
    ]
    expected += [
        ("official_awards", "a ", "roster", 1),
        ("roster", "", "bronze_players", 1),
    ]
    assert_same_rows(actual, expected)


def test_completeness(run):
    records = [record(f"p{n}", win_shares=0.0, position="") for n in range(47)]
    records += [
        record("p47", win_shares=NAN, position=""),
        record("p48", win_shares=INF),
    ]
    actual = run(
        "completeness",
        roster=[(f"p{n}", "n") for n in range(50)],
        bronze_players=[*records, record("stranger", mvp_awards=1)],
    ).filter("item IN ('record', 'win_shares', 'position', 'mvp_awards')")
    expected = [("record", 50, 49, 0.98, True), ("win_shares", 49, 47, 47 / 49, False)]
    expected += [
        ("position", 49, 48, 48 / 49, False),
        ("mvp_awards", 49, 0, 0.0, False),
    ]
    assert_same_rows(actual, expected)


def test_source_accuracy(run):
    cases = {
        "same": (1.5, "1.5"),
        "none": (NAN, ""),
        "differ": (1.5, "2"),
        "stored": (1.5, "x"),
    }
    cases |= {"source": (INF, "3"), "source2": (None, "3")}
    actual = run(
        "source_accuracy",
        roster=[(key, "n") for key in (*cases, "pageless")],
        bronze_players=[record("pageless")]
        + [record(key, points_per_game=stored) for key, (stored, _) in cases.items()],
        player_pages=[
            (player_url(key), page(text)) for key, (_, text) in cases.items()
        ],
    ).filter("field IN ('points_per_game', 'position')")
    expected = [("points_per_game", 6, 2, 1, 1, 2, 1 / 3, False)]
    assert_same_rows(actual, [*expected, ("position", 6, 6, 0, 0, 0, 1.0, True)])


def test_extraction_diagnostics(run):
    cell = "<td data-stat='pts_per_g'>"
    pages = [
        None,
        "",
        "text",
        f"{cell}</table>",
        f"<table>{cell}",
        page("1", "1 Yr"),
        page("1"),
    ]
    pages.append(page("2", "3 Yrs"))
    actual = run("extraction_diagnostics", player_pages=zip("bAcdefgh", pages))
    stage_counts = [
        ("no_html", 2, "A"),
        ("no_marker", 1, "c"),
        ("no_table_start", 1, "d"),
    ]
    stage_counts += [
        ("no_table_end", 1, "e"),
        ("no_career_row", 1, "f"),
        ("footer", 2, "g"),
    ]
    expected = [
        ("pts_per_g", stage, count, count / 8, url)
        for stage, count, url in stage_counts
    ]
    expected += [("per", "no_html", 2, 0.25, "A"), ("per", "no_marker", 6, 0.75, "c")]
    assert_same_rows(actual, expected)


def test_stat_column_census(run):
    first_html = """data-stat="g" <!-- data-stat='g' --> data-stat="G" data-stat="a-b" data-stat="x'"""
    second_html = """data-stat="g" data-stat = "per" DATA-STAT="ws" data-stat=''"""
    actual = run(
        "stat_column_census",
        player_pages=zip("abcd", [first_html, second_html, None, ""]),
    )
    assert_same_rows(actual, [("g", 3, 2, 0.5, True), ("G", 1, 1, 0.25, False)])


def test_record_history(run):
    changes = [change(9, "a", 0, win_shares=NAN), change(2, "a", 1, win_shares=NAN)] * 2
    changes += [change(3, "a", 2, win_shares=1.0), change(4, "a", 2, deleted=True)]
    changes += [change(1, "a", 3, win_shares=1.0), change(5, "b", deleted=True)]
    actual = run("record_history", record_changes=changes)
    assert_same_rows(
        actual.select("win_shares", *actual.columns[-5:]),
        [
            (NAN, 1, after(), after(hours=2), False, 2),
            (1.0, 2, after(hours=2), after(hours=2), False, 1),
            (1.0, 3, after(hours=3), None, True, 1),
        ],
    )


def test_record_history_with_skewed_key_nulls_and_duplicates(run):
    changes = [change(n, "busy", n, games_played=n // 100) for n in range(200)]
    changes += [
        change(200, None, 0, win_shares=-0.0),
        change(201, None, 1, win_shares=0.0),
    ]
    changes += [
        change(202, "a") | {"changed_at": None},
        change(None, "a", 1),
        change(202, "a", 2),
    ]
    changes += [change(203, "a", 3, deleted=None), change(204, "a", 4)]
    late_duplicates = [row | {"received_at": after(days=30)} for row in changes]
    actual = run("record_history", record_changes=changes + late_duplicates)
    assert_same_rows(
        actual.selectExpr("player_id", "string(win_shares)", *actual.columns[-5:]),
        [
            ("busy", None, 1, after(), after(hours=100), False, 100),
            ("busy", None, 2, after(hours=100), None, True, 100),
            (None, "0.0", 1, after(), None, True, 2),
            ("a", None, 1, None, after(hours=3), False, 3),
            ("a", None, 2, after(hours=4), None, True, 1),
        ],
    )


def test_record_field_changes(run):
    changes = [change(7, "a", 0, games_played=10, win_shares=2.0, box_plus_minus=NAN)]
    changes += [
        change(1, "a", 1, deleted=True),
        change(2, "a", 2, games_played=11, win_shares=INF),
    ] * 2
    changes += [
        change(3, "a", 2, games_played=9, mvp_awards=0),
        change(4, "b", games_played=1),
    ]
    assert_same_rows(
        run("record_field_changes", record_changes=changes),
        [
            (2, "games_played", "a", 10.0, 11.0, "up"),
            (2, "win_shares", "a", 2.0, None, "lost"),
            (3, "games_played", "a", 11.0, 9.0, "down"),
            (3, "mvp_awards", "a", None, 0.0, "gained"),
        ],
    )


def test_metric_profile(run):
    values = [1.0, 1.0, 3.0, 7.0, None, NAN, -INF]
    records = [record(f"p{i}", win_shares=value) for i, value in enumerate(values)]
    actual = run("metric_profile", bronze_players=records)
    expected = [("win_shares", 1, 2, 4, 1.0, 1.0, 2.0, 4.0, 7.0, 3.0, math.sqrt(6))]
    expected += [("mvp_awards", 7, 0, 0, *[None] * 7)]
    assert_same_rows(actual.filter("metric IN ('win_shares', 'mvp_awards')"), expected)


def test_era_percentiles(run):
    values = {"a": 1.0, "b": 5.0, "c": 5.0, "d": 1e9, "e": NAN}
    records = [player(key, 1989, win_shares=value) for key, value in values.items()]
    records += [player("alone", win_shares=0.0), record("timeless", win_shares=2.0)]
    actual = run("era_percentiles", bronze_players=records).filter(
        "metric = 'win_shares'"
    )
    expected = [
        (key, 1980, 4, percentile)
        for key, percentile in zip("abcd", (12.5, 50.0, 50.0, 87.5))
    ]
    assert_same_rows(actual.drop("metric"), [*expected, ("alone", 1990, 1, 50.0)])


def test_leaderboard(run):
    records = [
        player("a", win_shares=3.0, position="C"),
        player("B", win_shares=3.0 - 1e-9),
    ]
    records += [player(key, win_shares=1.0, position="C") for key in "cd"]
    records += [
        player("e", 2005, win_shares=9.0, position="c"),
        player("unscored", position="C"),
    ]
    actual = run(
        "leaderboard",
        {"overall_places": 4, "group_places": 2},
        bronze_players=records,
        weight_sets=[("baseline", "win_shares", 1.0)],
    )
    rankings = [("overall", "Baec"), ("era", "Ba"), ("era", "e")]
    rankings += [("position", "ac"), ("position", "e")]
    expected = [
        (board, key, rank)
        for board, keys in rankings
        for rank, key in enumerate(keys, 1)
    ]
    assert_same_rows(actual.select("board", "player_id", "place"), expected)


@pytest.fixture
def rivals() -> dict:
    """Return ranking inputs in which players `a` to `d` have z-scores of 1 or -1.

    Players `a` and `b` lead in win shares; `a` and `c` lead in points per game.
    """
    stats = {"a": (2.0, 2.0), "b": (2.0, 0.0), "c": (0.0, 2.0), "d": (0.0, 0.0)}
    records = [
        player(k, win_shares=ws, points_per_game=pts) for k, (ws, pts) in stats.items()
    ]
    weights = [("baseline", "win_shares", 1.5)] * 2 + [
        ("baseline", "points_per_game", 1.0)
    ]
    weights += [("Baseline", "points_per_game", 9.0), ("Baseline", "win_shares", -1.0)]
    weights += [
        ("games", "games_played", 1.0),
        ("void", "win_shares", NAN),
        ("void", "x", 1.0),
    ]
    return {
        "bronze_players": [*records, player("e", games_played=5)],
        "weight_sets": weights,
    }


def test_score_breakdown(run, rivals):
    assert_same_rows(
        run("score_breakdown", **rivals).filter("player_id > 'b'"),
        [
            ("c", "points_per_game", 0.25, 0.25, 1),
            ("c", "win_shares", 0.75, -0.75, 2),
            ("d", "points_per_game", 0.25, -0.25, 1),
            ("d", "win_shares", 0.75, -0.75, 2),
        ],
    )


def test_what_if_rankings(run, rivals):
    ranked_scores = enumerate(zip("abcd", (100.0, 75.0, 25.0, 0.0)), 1)
    expected = [
        ("baseline", key, score, rank, rank, 0) for rank, (key, score) in ranked_scores
    ]
    expected += [("Baseline", "a", 100.0, 1, 1, 0), ("Baseline", "c", 100.0, 1, 3, 2)]
    expected += [("Baseline", "b", 0.0, 3, 2, -1), ("Baseline", "d", 0.0, 3, 4, 1)]
    expected += [("games", "e", 50.0, 1, None, None)]
    assert_same_rows(run("what_if_rankings", **rivals), expected)


def test_rank_stability(run, rivals):
    expected = [("a", 2, 1, 1, 1.0, 2), ("b", 2, 2, 3, 2.5, 2), ("c", 2, 1, 3, 2.0, 2)]
    expected += [("d", 2, 3, 4, 3.5, 2), ("e", 1, 1, 1, 1.0, 1)]
    assert_same_rows(run("rank_stability", **rivals), expected)


def test_scenario_agreement(run, rivals):
    """The ranks (1, 3, 1, 3) and (1, 2, 3, 4) have covariance 0.5 and variances 1 and 1.25."""
    expected = [("Baseline", "baseline", 4, 0.5 / math.sqrt(1.25), 4)]
    assert_same_rows(run("scenario_agreement", **rivals), expected)


def test_compare_players(run):
    pairs = [(1, "a", "b"), (1, "a", "b"), (2, "b", "b"), (3, None, "a"), (4, "a", "A")]
    actual = run(
        "compare_players",
        bronze_players=[
            record("a", win_shares=2.5),
            record("b", win_shares=INF, mvp_awards=2),
        ],
        compare_requests=[
            (compare_id, MONDAY, left, right) for compare_id, left, right in pairs
        ],
    )
    assert actual.count() == 4 * 14
    filtered_df = actual.filter(
        "metric = 'mvp_awards' OR (metric = 'win_shares' AND compare_id = 1)"
    )
    assert_same_rows(
        filtered_df.drop("metric"),
        [
            (1, "a", "b", 2.5, None, None, None),
            (1, "a", "b", 0.0, 2.0, -2.0, "right"),
            (2, "b", "b", 2.0, 2.0, 0.0, "tie"),
            (3, None, "a", None, 0.0, None, None),
            (4, "a", "A", 0.0, None, None, None),
        ],
    )


def test_compare_as_of(run):
    changes = [
        change(5, "a", 1, points_per_game=9.0),
        change(6, "a", 1, points_per_game=2.0),
    ] * 2
    timestamps = [after(minutes=59), after(hours=1), after(hours=2)]
    requests = [
        (compare_id, as_of, "a", "b") for compare_id, as_of in enumerate(timestamps)
    ]
    actual = run(
        "compare_as_of",
        bronze_players=[
            record("a", points_per_game=1.0),
            record("b", points_per_game=2.0),
        ],
        record_changes=[*changes, change(1, "a", 2, deleted=True)],
        compare_requests=[*requests, *requests, (3, MONDAY, None, "b")],
    )
    expected = [(0, None, None, 1.0, 2.0, "right"), (1, 6, None, 2.0, 2.0, "tie")]
    expected += [(2, 1, None, None, 2.0, None), (3, None, None, None, 2.0, None)]
    assert_same_rows(actual, expected)


def test_season_zscores(run):
    lines = [make_stat_line("a", 1, g=10, pts_per_g=4.0)] * 2 + [
        make_stat_line("a", 1, 2, g=30, pts_per_g=8.0)
    ]
    lines += [
        make_stat_line("b", 1, g=1, pts_per_g=1.0),
        make_stat_line("b", 1, 2, g=9, pts_per_g=NAN),
    ]
    lines += [
        make_stat_line("c", 1, g=0, pts_per_g=50.0),
        make_stat_line("c", 2, g=5, ast_per_g=3.0),
    ]
    expected = [
        ("a", 1, "pts_per_g", 40, 7.0, 1.0),
        ("b", 1, "pts_per_g", 1, 1.0, -1.0),
    ]
    expected += [("c", 2, "ast_per_g", 5, 3.0, 0.0)]
    assert_same_rows(run("season_zscores", season_lines=lines), expected)


def test_peak_vs_longevity(run):
    lines = [make_stat_line("a", 2000, ws=3.0)] * 2 + [
        make_stat_line("a", 2004, ws=1.0),
        make_stat_line("a", 2004, 2, ws=1.0),
    ]
    lines += [
        make_stat_line("a", 2005, ws=3.0),
        make_stat_line("a", 2020, ws=-4.0),
        make_stat_line("a", 2021, ws=NAN),
    ]
    lines += [
        make_stat_line("b", 2000, ws=-1.0),
        make_stat_line("b", 2001, ws=1.0),
        make_stat_line("c", 2000),
    ]
    expected = [("a", 4, 4.0, 2000, 5.0, 1.25), ("b", 2, 0.0, 2001, 1.0, None)]
    assert_same_rows(run("peak_vs_longevity", season_lines=lines), expected)


def test_all_time_leaders_by_season(run):
    lines = [make_stat_line("b", 1, ws=0.1), make_stat_line("b", 1, 2, ws=0.2)] * 2 + [
        make_stat_line("a", 3, ws=0.3)
    ]
    lines += [
        make_stat_line("a", 4, ws=-1.0),
        make_stat_line("b", 4, ws=INF),
        make_stat_line("c", 9, ws=NAN),
    ]
    expected = [(1, 1, "b", 0.3, True), (3, 1, "a", 0.3, True), (3, 2, "b", 0.3, False)]
    expected += [(4, 1, "b", 0.3, False), (4, 2, "a", -0.7, True)]
    assert_same_rows(run("all_time_leaders_by_season", season_lines=lines), expected)


@pytest.mark.parametrize("extreme", [1e6, 1e9, 1e18])
def test_teammate_context(run, extreme):
    lines = [make_stat_line("a", 1, g=10, pts_per_g=3.0, mp=2048, per=extreme)] * 2
    lines += [
        make_stat_line("b", 1, g=5, pts_per_g=2.0, mp=1, per=15.3),
        make_stat_line("a", 2, g=0, pts_per_g=9.0),
    ]
    lines += [make_stat_line("c", 2, g=-1, pts_per_g=-1.0, mp=0, per=99.0)]
    expected = [("a", 1, 1, 1, 15.3, 0.75), ("b", 1, 1, 1, extreme, 0.25)]
    expected += [("a", 2, 1, 1, None, None), ("c", 2, 1, 1, None, None)]
    assert_same_rows(run("teammate_context", season_lines=lines), expected)


def test_complete_careers(run):
    lines = [make_stat_line("a", 1, g=10, pts_per_g=4.0, mp=96, ws=1.0)] * 2
    lines += [
        make_stat_line("a", 2, g=30, pts_per_g=8.0, mp=0, ws=2.0),
        make_stat_line("idle", 1, g=0, ws=5.0),
    ]
    actual = run(
        "complete_careers",
        bronze_players=[record("a", games_played=-3, points_per_game=NAN), record("b")],
        season_lines=lines,
    ).select(
        "player_id",
        "has_record",
        "games_played",
        "points_per_game",
        "win_shares_per_48",
    )
    expected = [
        ("a", True, -3, 7.0, 0.5),
        ("b", True, *[None] * 3),
        ("idle", False, *[None] * 3),
    ]
    assert_same_rows(actual, expected)


def test_cross_era_comparables(run):
    """Each player's six metrics share a z-score: 1 or -1 in a two-player era, 0 in a one-player era."""
    profiles = [
        ("a", 1970, 2),
        ("b", 1970, 0),
        ("d", 1980, 9),
        ("C", 1980, 1),
        ("e", 1990, 5),
    ]
    records = [
        player(key, start, **dict.fromkeys(PROFILE_METRICS, x))
        for key, start, x in profiles
    ]
    actual = run(
        "cross_era_comparables",
        bronze_players=[*records, player("partial", 2000, points_per_game=1.0)],
        watchlist=[(key, "n") for key in ("a", "e", "partial", "unknown")],
    )
    expected = [
        ("a", 1980, "d", 0),
        ("a", 1990, "e", 6),
        ("e", 1970, "a", 6),
        ("e", 1980, "C", 6),
    ]
    assert_same_rows(
        actual,
        [(*row, math.sqrt(squared_distance)) for *row, squared_distance in expected],
    )
