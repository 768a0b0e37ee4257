"""Tests that jobs write the expected output to the store and are idempotent."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import length

from careerlake import catalog
from careerlake.operators import quality, standings
from careerlake.plans.bronze import jobs as bronze
from careerlake.plans.crawl import jobs as crawl
from careerlake.plans.gold import jobs as gold
from careerlake.plans.lake.jobs import bronze_scan
from careerlake.plans.quality import jobs as checks
from careerlake.plans.warehouse import jobs as warehouse
from careerlake.sources.object_store import ObjectStore
from careerlake.sources.store import Store
from tests.support import (
    MONDAY,
    assert_matches_sql,
    assert_same_rows,
    change,
    collect_dicts,
    run_duckdb,
    read_input,
    record,
    collect_tuples,
    write_inputs,
)

ERA_FIELDS = {"years_active": "1990-1999"}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_ingest_reports_counts_and_is_idempotent(spark, tiny, store):
    first_run_df = bronze.ingest_roster_to_bronze(spark, tiny, store.root)
    summary_df = crawl.ingest_summary(spark, tiny).select("successful", "failed")
    assert [store.read_report("ingest")] == collect_dicts(summary_df)
    bronze.ingest_roster_to_bronze(spark, tiny, store.root)
    assert_same_rows(store.bronze().records(), first_run_df.drop("action"))


def test_ingest_resume_writes_nothing_on_rerun(spark, tiny, store):
    first_run_df = bronze.ingest_resume(spark, tiny, store.root)
    counts = store.read_report("ingest_resume")
    saved_df = ObjectStore(store).read()
    keys = [row["object_key"] for row in read_input(tiny, "lake_objects")]
    assert (
        saved_df.count()
        == sum(k.startswith("bronze/players/") for k in keys) + counts["written"]
    )
    second_run_df = bronze.ingest_resume(spark, tiny, store.root)
    completed_count = counts["skipped"] + counts["repaired"] + counts["written"]
    assert completed_count > counts["skipped"]
    expected_counts = counts | {"skipped": completed_count, "repaired": 0, "written": 0}
    assert store.read_report("ingest_resume") == expected_counts
    assert_same_rows(second_run_df.drop("action"), first_run_df.drop("action"))
    assert_same_rows(ObjectStore(store).read(), saved_df)


def test_validated_load_rerun_leaves_bronze_and_quarantine_unchanged(
    spark, tiny, store
):
    outcomes_df = bronze.validated_bronze_load(spark, tiny, store.root)
    tables = store.bronze(), store.table("quarantine/players")
    snapshots = [table.read() for table in tables]
    assert (
        0
        < snapshots[1].count()
        == outcomes_df.filter("outcome = 'quarantined'").count()
    )
    bronze.validated_bronze_load(spark, tiny, store.root)
    for table, snapshot_df in zip(tables, snapshots):
        assert_same_rows(table.read(), snapshot_df)


@pytest.mark.parametrize(
    "name",
    [
        "bronze_upsert",
        "delete_keys",
        "json_store_to_silver",
        "player_marts",
        "pages_to_leaderboard",
        "dashboard_extract",
    ],
)
def test_job_is_idempotent(spark, tiny, store, name):
    job = catalog.jobs()[name]
    job(spark, tiny, store.root)
    assert_matches_sql(job(spark, tiny, store.root), name, tiny)


def test_each_successful_request_stores_its_page_once(spark, dataset, store):
    successful_df = crawl.fetch_outcomes(spark, dataset, store.root).filter(
        "outcome = 'ok'"
    )
    pages_df = (
        store.table("raw/fetched_pages")
        .read()
        .select("request_id", "url", length("html"))
    )
    assert_same_rows(pages_df, successful_df.select("request_id", "url", "html_length"))


def test_every_record_file_is_loaded_or_quarantined(spark, dataset, store):
    loaded_df = warehouse.json_store_to_silver(spark, dataset, store.root)
    quarantined_rows = collect_dicts(store.table("quarantine/record_files").read())
    assert (
        loaded_df.count() + len(quarantined_rows) == bronze_scan(spark, dataset).count()
    )
    assert {"corrupt"} < {row["reason"] for row in quarantined_rows}


def test_marts_with_duplicate_keys_are_not_published(spark, tiny, store, tmp_path):
    player_count = warehouse.player_marts(spark, tiny, store.root).count()
    assert (
        spark.table("staging_players").count()
        == spark.table("intermediate_players").count()
    )
    duplicate_inputs = write_inputs(tmp_path, bronze_players=[record("a"), record("a")])
    with pytest.raises(quality.QualityError):
        warehouse.player_marts(spark, duplicate_inputs, store.root)
    for table in ("dim_player", "fact_career"):
        assert store.read_released("marts", table).count() == player_count


def test_metric_view_totals_match_across_grains(spark, tiny):
    warehouse.metric_views(spark, tiny)
    totals = {
        spark.sql(f"SELECT sum(players), sum(games) FROM metrics_{grain}").first()
        for grain in ("all", "era", "position", "era_position")
    }
    assert len(totals) == 1


def test_refresh_retry_after_post_merge_failure_reports_rank_changes(
    spark, tiny, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(standings, "movements", lambda *_: 1 / 0)
        gold.weekly_refresh(spark, tiny, store.root)
    assert not store.table("gold/standings").exists()
    assert_matches_sql(
        gold.weekly_refresh(spark, tiny, store.root), "weekly_refresh", tiny
    )


@pytest.fixture
def refresh(spark, store, tmp_path_factory):
    """Return a function that runs a weekly refresh on a store seeded with `a` ranked above `b`.

    The function returns each player's current and previous rank.
    """

    def run_refresh(*batch: dict) -> list[tuple]:
        inputs = write_inputs(
            tmp_path_factory.mktemp("week"),
            bronze_players=[
                record(p, win_shares=ws, **ERA_FIELDS)
                for p, ws in (("a", 2.0), ("b", 1.0))
            ],
            weight_sets=[("baseline", "win_shares", 1.0)],
            record_changes=batch,
        )
        rank_changes_df = gold.weekly_refresh(spark, inputs, store.root)
        return sorted(
            collect_tuples(
                rank_changes_df.select("player_id", "place", "previous_place")
            )
        )

    return run_refresh


def test_refresh_compares_ranks_with_previous_refresh(refresh):
    new_player_change = change(1, "c", win_shares=9.0, **ERA_FIELDS)
    assert refresh() == [("a", 1, 1), ("b", 2, 2)]
    for batch in ([new_player_change], [new_player_change, new_player_change]):
        assert refresh(*batch) == [("a", 2, 1), ("b", 3, 2), ("c", 1, None)]
    assert refresh() == [("a", 2, 2), ("b", 3, 3), ("c", 1, 1)]
    assert refresh(change(2, "a", deleted=True)) == [("b", 2, 3), ("c", 1, 1)]


def test_late_arriving_changes_do_not_overwrite_newer_state(refresh):
    refresh(
        change(1, "a", hours=5, deleted=True),
        change(5, "c", hours=5, win_shares=9.0, **ERA_FIELDS),
    )
    late_changes = change(3, "a", hours=4, win_shares=5.0, **ERA_FIELDS), change(
        4, "c", hours=5, deleted=True
    )
    assert refresh(*late_changes) == [("b", 2, 2), ("c", 1, 1)]


def test_backfill_matches_point_in_time_weekly_refreshes(spark, dataset, store):
    arrival_times = (
        row["received_at"] for row in read_input(dataset, "record_changes")
    )
    weeks = sorted({ts - (ts - MONDAY) % timedelta(weeks=1) for ts in arrival_times})
    expected, previous_places = [], None
    for week in weeks:
        sql = f"""WITH arrived AS (
                FROM record_changes WHERE received_at < TIMESTAMP '{week + timedelta(weeks=1)}'
            ) FROM (
                WITH record_changes AS (FROM arrived) FROM ({catalog.render_sql("weekly_refresh")})
            )"""
        week_standings = collect_tuples(run_duckdb(dataset, sql))
        for player_id, era, score, place, initial_place, _ in week_standings:
            previous_place = (
                initial_place
                if previous_places is None
                else previous_places.get(player_id)
            )
            places_gained = previous_place and place and previous_place - place
            expected.append(
                (week, player_id, era, score, place, previous_place, places_gained)
            )
        previous_places = {row[0]: row[3] for row in week_standings}
    for _ in range(2):
        gold.backfill_ranking_history(spark, dataset, store.root)
    assert_same_rows(store.table("gold/ranking_history").read(), expected)
    assert not store.bronze().exists() and not store.silver().exists()


def test_pages_to_leaderboard_preserves_existing_bronze_records(spark, tiny, store):
    ingested_df = bronze.ingest_roster_to_bronze(spark, tiny, store.root)
    leaderboard_df = gold.pages_to_leaderboard(spark, tiny, store.root)
    assert_matches_sql(leaderboard_df, "pages_to_leaderboard", tiny)
    assert ingested_df.join(store.bronze().read(), "player_id", "left_anti").isEmpty()


def test_validation_writes_valid_rows_violations_and_rule_counts(
    spark, store, tmp_path
):
    records = [
        record("a1", true_shooting_pct=0.7, box_plus_minus=-10.0),
        record("a1\n"),
    ]
    checks.validate_rules(
        spark, write_inputs(tmp_path, bronze_players=records), store.root
    )
    assert collect_tuples(
        store.table("validated/players").read().select("player_id")
    ) == [("a1",)]
    assert collect_tuples(store.table("quality/violations").read()) == [
        ("a1\n", "player_id_format")
    ]
    expected_counts = dict.fromkeys(quality.RECORD_RULES, 0) | {"player_id_format": 1}
    assert store.read_report("validate_rules") == expected_counts


def test_quality_run_stores_one_row_per_failure(spark, tiny, store):
    failed_tests_df = checks.quality_test_run(spark, tiny, store.root).filter(
        "NOT passed"
    )
    stored_counts_df = store.table("test_results").read().groupBy("test_name").count()
    assert_same_rows(stored_counts_df, failed_tests_df.select("test_name", "failures"))
    assert store.read_report("quality_test_run")["all_passed"] is False


def test_passing_quality_run_writes_empty_table_with_schema(spark, store, tmp_path):
    inputs = write_inputs(tmp_path, roster=[("a1", "n")], bronze_players=[record("a1")])
    assert (
        checks.quality_test_run(spark, inputs, store.root)
        .filter("NOT passed")
        .isEmpty()
    )
    results_df = store.table("test_results").read()
    assert results_df.columns == ["player_id", "test_name"] and results_df.isEmpty()
