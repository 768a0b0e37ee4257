from careerlake.operators import quality
from tests.support import (
    INF,
    NAN,
    after,
    assert_same_rows,
    frame,
    record,
    collect_tuples,
    player_url,
)


def test_range_rule_is_inclusive_and_exempts_only_nulls(spark):
    values = [0.3, 0.7, None, 0.2999, 54.1, NAN, -INF]
    records = [
        record(f"p{i}", true_shooting_pct=value) for i, value in enumerate(values)
    ]
    checked_df = quality.with_failed_rules(frame(spark, "bronze_players", records))
    expected = [(f"p{i}", "true_shooting_range") for i in (3, 4, 5, 6)]
    assert_same_rows(quality.explode_violations(checked_df), expected)


def test_positive_integer_rule_rejects_zero_and_negative_keys(spark):
    df = frame(spark, "id bigint", [(12,), (0,), (-3,)])
    checked_df = quality.with_failed_rules(
        df, {"id_rule": quality.positive_integer_rule("id")}
    )
    assert collect_tuples(quality.filter_valid_rows(checked_df)) == [(12,)]


def test_each_plausibility_rule_flags_only_its_own_violation(spark):
    invalid_fields_by_rule = {
        "player_id_format": {"player_id": "P0", "url": player_url("P0")},
        "true_shooting_range": {"true_shooting_pct": 54.1},
        "box_plus_minus_range": {"box_plus_minus": 41.3},
        "name_filled": {"name": " "},
        "url_names_player": {"url": player_url("other01")},
        "position_format": {"position": "Point\n Guard"},
        "years_format": {"years_active": "1990-present"},
        "first_year_range": {"years_active": "5501-Present"},
        "career_length_range": {"years_active": "2001-1999"},
        "games_range": {"games_played": 0},
        "points_range": {"points_per_game": NAN},
        "rebounds_range": {"rebounds_per_game": -0.1},
        "assists_range": {"assists_per_game": INF},
        "efficiency_range": {"player_efficiency_rating": 133.0},
        "win_shares_range": {"win_shares": 2519.0},
        "win_shares_per_48_range": {"win_shares_per_48": 244.0},
        "value_over_replacement_range": {"value_over_replacement": -99.0},
        "awards_positive": {"mvp_awards": 0, "championships": 2},
        "awards_fit_career": {"years_active": "1990-1992", "championships": 4},
    }
    valid_records = (
        record(f"p{i}", url=player_url(f"p{i}"))
        for i in range(len(invalid_fields_by_rule))
    )
    records = [
        row | overrides
        for row, overrides in zip(valid_records, invalid_fields_by_rule.values())
    ]
    records_df = frame(spark, "bronze_players", records)
    report_df = quality.build_rule_report(records_df, quality.PLAUSIBILITY_RULES)
    expected = [
        (rule, 1, row["player_id"])
        for rule, row in zip(invalid_fields_by_rule, records)
    ]
    assert_same_rows(report_df.select("rule_name", "failures", "example"), expected)


def test_reconcile_awards_normalizes_names_and_deduplicates_per_season(spark):
    records_df = frame(
        spark, "bronze_players", [record("a", championships=1, mvp_awards=3)]
    )
    awards = [
        ("a", 1990, " MVP "),
        ("a", 1990, "mvp"),
        ("a", 1991, "mvp"),
        ("a", None, "mvp"),
    ]
    awards += [
        ("b", 1990, "Championship"),
        ("c", 1990, "all_star"),
        (None, 1990, "mvp"),
    ]
    reconciled_df = quality.reconcile_awards(
        records_df, frame(spark, "official_awards", awards)
    )
    assert sorted(collect_tuples(reconciled_df)) == [
        ("a", "championships", 1, 0, "extra"),
        ("a", "mvp_awards", 3, 2, "mismatch"),
        ("b", "championships", None, 1, "missing"),
        ("b", "mvp_awards", None, 0, "missing"),
    ]


def test_freshness_floors_age_to_whole_seconds(spark):
    updates = [
        ("a", after(seconds=-0.9)),
        ("a", after(days=8)),
        ("b", after(seconds=-1)),
    ]
    updates_df = frame(spark, "player_id string, updated_at timestamp_ntz", updates)
    freshness_df = quality.freshness(updates_df, after(days=7)).drop("updated_at")
    assert_same_rows(freshness_df, [("a", 604_800, False), ("b", 604_801, True)])
