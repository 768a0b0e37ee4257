"""Tests for the physical plan properties that jobs need in order to scale on a large cluster."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import count

from careerlake import catalog
from careerlake.operators import changes, crawl, extraction
from careerlake.operators.joins import lookup, bloom_prefilter
from careerlake.sources.inputs import read_tables, spread
from careerlake.sources.scratch import materialize
from tests.support import assert_matches_sql, change, frame


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with auto-broadcast disabled."""

    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield capture_plan


def test_pages_are_parsed_once_in_the_jvm_and_never_shuffled(spark, tiny, plan_of):
    roster_df, pages_df = read_tables(spark, tiny, "roster", "player_pages")
    plan = plan_of(extraction.player_records(roster_df, pages_df), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert len(shuffle_inputs) == 2 and not any(
        "html" in columns for columns in shuffle_inputs
    )
    assert plan.count("</(?i:table)>") == len(extraction.MARKERS)
    assert not re.search("Python|Arrow|Pandas", plan)


def test_ingest_does_not_shuffle_or_sort_html(spark, tiny, plan_of, monkeypatch):
    roster_df, fetch_log_df = read_tables(spark, tiny, "roster", "fetch_log")
    multi_file_log_df = materialize(spread(fetch_log_df), "log")
    monkeypatch.setattr(crawl, "materialize", lambda df, _: df)
    plan = plan_of(crawl.get_latest_records(roster_df, multi_file_log_df), "formatted")
    exchange_and_sort_inputs = re.findall(r"\) (?:\w*Exchange|Sort)\nInput.*", plan)
    assert exchange_and_sort_inputs and not any(
        "html" in columns for columns in exchange_and_sort_inputs
    )
    assert plan.count("</(?i:table)>") == len(extraction.MARKERS)


def test_export_read_back_does_not_shuffle_record_content(spark, tiny, plan_of):
    plan = plan_of(catalog.jobs()["export_record_files"](spark, tiny), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert len(shuffle_inputs) == 3
    assert set(re.findall(r"(\w+)#", "".join(shuffle_inputs))) == {
        "object_key",
        "is_stored",
        "is_saved",
    }


def test_record_versions_shuffle_and_sort_change_log_once(spark, plan_of):
    change_log_df = frame(spark, "record_changes", [change(1, "a"), change(2, "b")] * 2)
    plan = plan_of(changes.build_record_versions(change_log_df))
    assert plan.count("Exchange") == plan.count("Sort ") == 1


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(df) is df


@pytest.mark.parametrize(
    "name",
    [
        "ingest_summary",
        "weekly_fetch_reliability",
        "approx_crawl_coverage",
        "keys_exist",
    ],
)
def test_unused_payload_columns_are_pruned(spark, tiny, plan_of, name):
    read_schemas = re.findall(
        "ReadSchema: .*", plan_of(catalog.jobs()[name](spark, tiny), "formatted")
    )
    assert read_schemas and not re.search("html|content", "".join(read_schemas))


@pytest.mark.parametrize("name", ["era_zscores", "weighted_score", "score_breakdown"])
def test_scoring_does_not_shuffle_players(spark, tiny, plan_of, name):
    assert "Exchange" not in plan_of(catalog.jobs()[name](spark, tiny))


@pytest.mark.parametrize(
    "name", ["leaderboard", "all_time_leaders_by_season", "similar_players"]
)
def test_top_k_limit_is_applied_before_shuffle(spark, tiny, plan_of, name):
    plan = plan_of(catalog.jobs()[name](spark, tiny))
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert not re.search("CartesianProduct|NestedLoop", plan)


def test_lookup_allows_aqe_skew_join_optimization(spark, plan_of):
    skewed_df = spark.range(60_000).selectExpr(
        "IF(rand(0) < 0.6, 0, id) AS k", "uuid()"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, low_skew_thresholds):
        joined_df = lookup(
            skewed_df, skewed_df.groupBy("k").agg(count("*").alias("n")), ["k"]
        )
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = bloom_prefilter(spark.range(500_000), spark.range(0, 500_000, 10))
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert matches == 50_000 and false_positives < 50


@pytest.mark.parametrize(
    "name",
    [
        "weekly_fetch_reliability",
        "freshness",
        "refetch_queue",
        "bronze_upsert",
        "player_records",
        "stream_fetch_health",
    ],
)
def test_results_are_independent_of_time_zone_and_ansi_mode(spark, tiny, name):
    overrides = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ansi.enabled": "false",
    }
    with configured(spark, overrides):
        assert_matches_sql(catalog.jobs()[name](spark, tiny), name, tiny)
