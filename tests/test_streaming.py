"""Streaming results are unaffected by input order, batching, duplicates and restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from careerlake import catalog
from careerlake.plans.bronze.jobs import delete_keys
from careerlake.schemas import INPUT_SCHEMAS
from careerlake.sources import tables
from careerlake.sources.store import Store
from careerlake.streaming import crawl, records
from tests.support import (
    after,
    to_arrow_table,
    assert_matches_sql,
    change,
    read_input,
    record,
    collect_tuples,
    write_inputs,
)

SOURCE_TABLE_BY_JOB = {
    "stream_ingest_to_bronze": "fetch_log",
    "stream_fetch_health": "fetch_log",
    "stream_url_status": "fetch_log",
    "stream_bronze_changes": "record_changes",
    "stream_validation": "record_changes",
    "stream_era_leaders": "record_changes",
    "stream_fresh_spells": "record_changes",
}


class FileStreamSource:
    """A file stream source for one input table; all other input tables are static."""

    def __init__(self, folder: Path, table: str, static_input_dir: str):
        self.table = table
        self.folder = folder / "feed"
        self.store_root = str(folder / "store")
        self.folder.mkdir()
        self.inputs = {
            name: f"{static_input_dir}/{name}.parquet" for name in INPUT_SCHEMAS
        }
        self.inputs[table] = str(self.folder)

    def deliver(self, *rows, days_old: int = 0) -> None:
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(to_arrow_table(self.table, rows), self.folder / file_name)
        os.utime(self.folder / file_name, (time.time() - days_old * 86_400,) * 2)

    def run(self, spark, job, **options):
        return job(spark, self.inputs, self.store_root, files_per_batch=1, **options)


@pytest.mark.parametrize(("name", "table"), SOURCE_TABLE_BY_JOB.items())
def test_handles_unordered_duplicate_late_data_and_restart(
    spark, tiny, tmp_path, monkeypatch, name, table
):
    job = catalog.jobs()[name]
    source = FileStreamSource(tmp_path, table, tiny)
    rows = read_input(tiny, table)
    rows += rows[::4]
    random.Random(0).shuffle(rows)
    source.deliver(*rows[0::3])
    source.run(spark, job)

    original_run_stream = crawl.run_stream

    def fail_before_checkpoint(stream, store, label, write_batch, *options):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped")

        original_run_stream(stream, store, label, write_then_fail, *options)

    source.deliver(*rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(f"{job.__module__}.run_stream", fail_before_checkpoint)
        source.run(spark, job)

    source.deliver(*rows[2::3], days_old=30)
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 3)
    assert_matches_sql(source.run(spark, job, keep_versions=0), name, tiny)


@pytest.mark.parametrize(
    "name", ["stream_fetch_health", "stream_validation", "stream_fresh_spells"]
)
def test_full_backfill_includes_old_rows_without_double_counting(
    spark, tiny, tmp_path, name
):
    source = FileStreamSource(tmp_path, SOURCE_TABLE_BY_JOB[name], tiny)
    rows = read_input(tiny, source.table)
    rows.sort(key=lambda row: row.get("logged_at") or row["received_at"])
    for batch, days_old in ((rows[len(rows) // 2 :], 0), (rows, 15_000)):
        source.deliver(*batch, days_old=days_old)
        result = source.run(spark, catalog.jobs()[name])
    assert_matches_sql(result, name, tiny)


def test_batch_job_compaction_preserves_latest_change_id(spark, tmp_path, monkeypatch):
    source = FileStreamSource(tmp_path, "record_changes", write_inputs(tmp_path))
    source.deliver(change(7, "a"))
    source.run(spark, records.stream_bronze_changes)
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 2)
    unknown_key_inputs = write_inputs(
        tmp_path / "other", record_changes=[change(8, "x", deleted=True)]
    )
    delete_keys(spark, unknown_key_inputs, source.store_root)
    bronze = Store(spark, source.store_root).bronze()
    assert bronze.versions.current()[0].endswith("3-full")
    assert collect_tuples(bronze.read().select("player_id", "change_id")) == [("a", 7)]


def test_stream_prunes_its_own_old_versions(spark, tmp_path):
    source = FileStreamSource(tmp_path, "record_changes", write_inputs(tmp_path))
    for change_id in range(4):
        source.deliver(change(change_id, "a1"))
    assert (
        source.run(spark, records.stream_validation, keep_versions=1).first().writes
        == 4
    )
    assert len(list(Path(source.store_root, "monitoring/validation").iterdir())) == 2


def test_late_write_does_not_restore_deleted_record(spark, tmp_path):
    input_dir = write_inputs(tmp_path, bronze_players=[record("a"), record("b")])
    source = FileStreamSource(tmp_path, "record_changes", input_dir)
    for event in (change(1, "a", hours=5, deleted=True), change(2, "a", hours=4)):
        source.deliver(event)
        bronze_df = source.run(spark, records.stream_bronze_changes)
        assert collect_tuples(bronze_df.select("player_id", "change_id")) == [
            ("b", None)
        ]


def test_runner_up_is_promoted_when_leader_is_deleted_or_changes_era(spark, tmp_path):
    nineties = {"years_active": "1990-1999"}
    players = [
        record(p, win_shares=ws, **nineties) for p, ws in zip("abc", (3.0, 2.0, 1.0))
    ]
    source = FileStreamSource(
        tmp_path, "record_changes", write_inputs(tmp_path, bronze_players=players)
    )
    steps = [
        (change(1, "a", deleted=True), [(1990, "b")]),
        (change(2, "d", win_shares=2.5, **nineties), [(1990, "d")]),
        (
            change(3, "d", win_shares=2.5, years_active="2001-Present"),
            [(1990, "b"), (2000, "d")],
        ),
    ]
    for event, expected_leaders in steps:
        source.deliver(event)
        leaders_df = source.run(spark, records.stream_era_leaders, places=1)
        assert (
            sorted(collect_tuples(leaders_df.select("era", "player_id")))
            == expected_leaders
        )


def test_late_write_merges_two_freshness_intervals(spark, tmp_path):
    source = FileStreamSource(tmp_path, "record_changes", write_inputs(tmp_path))
    source.deliver(change(1, "a"), change(2, "a", hours=14 * 24))
    assert source.run(spark, records.stream_fresh_spells).count() == 2
    source.deliver(change(3, "a", hours=7 * 24))
    intervals_df = source.run(spark, records.stream_fresh_spells)
    assert collect_tuples(intervals_df) == [("a", after(), after(days=21), 3)]


def test_late_success_reduces_consecutive_failure_count(spark, tmp_path):
    def make_log_row(hour: int, status: int | None) -> tuple:
        return hour, "u", 1, status, None, None, after(hours=hour), after(hours=hour)

    source = FileStreamSource(tmp_path, "fetch_log", write_inputs(tmp_path))
    source.deliver(make_log_row(1, 500), make_log_row(3, 403), make_log_row(4, None))
    expected = [("u", None, after(hours=4), None, 3)]
    assert collect_tuples(source.run(spark, crawl.stream_url_status)) == expected
    source.deliver(make_log_row(2, 200), make_log_row(1, 500))
    expected = [("u", None, after(hours=4), after(hours=2), 2)]
    assert collect_tuples(source.run(spark, crawl.stream_url_status)) == expected
    (change_set_path,) = Path(source.store_root).glob("monitoring/open_lines/*-changes")
    change_set = pq.read_table(change_set_path, columns=["request_id", "deleted"])
    assert sorted(collect_tuples(change_set)) == [(1, True), (2, False)]


def test_routes_each_write_to_valid_table_or_quarantine_exactly_once(spark, tmp_path):
    source = FileStreamSource(tmp_path, "record_changes", write_inputs(tmp_path))
    valid_change = change(1, "a1")
    invalid_change = change(2, "A1", box_plus_minus=15.1)
    source.deliver(valid_change, invalid_change, change(3, "B", deleted=True))
    source.deliver(valid_change, invalid_change)
    assert collect_tuples(source.run(spark, records.stream_validation)) == [
        (after(), 2, 1, 0, 1, 1)
    ]
    store = Store(spark, source.store_root)
    valid_df = store.batch_log("validated/writes", records.WRITE_SCHEMA).read()
    quarantine_df = store.batch_log(
        "quarantine/writes", records.QUARANTINE_SCHEMA
    ).read()
    assert collect_tuples(valid_df.select("change_id")) == [(1,)]
    failed_rules = ["box_plus_minus_range", "player_id_format"]
    assert collect_tuples(quarantine_df.select("change_id", "failed_rules")) == [
        (2, failed_rules)
    ]
