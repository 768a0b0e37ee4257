"""Tests for reading and writing objects by key under one root. Pages and corrupt files are synthetic."""

import hashlib
import json
import os
from datetime import UTC
from pathlib import Path

import pytest

from careerlake import catalog
from careerlake.plans.bronze import jobs as bronze
from careerlake.plans.lake import jobs
from careerlake.sources import files, task_files
from careerlake.sources.store import Store
from tests.support import (
    MONDAY,
    assert_same_rows,
    change,
    frame,
    record,
    collect_tuples,
    player_url,
    write_inputs,
)


def encode_player_record(player_id: str) -> bytes:
    return json.dumps({"player_id": player_id, "name": "n", "url": "u"}).encode()


PAGE_HTML = '<table><tfoot><tr><th>15&#160;Yrs</th><td data-stat="pts_per_g">&#x31;&period;5</table>'
STORE_FILES = {
    "bronze/players/a1.json": encode_player_record("a1"),
    "bronze/players/_b1.json": encode_player_record("_b1"),
    "bronze/players/.json": encode_player_record(""),
    "bronze/players/c1.json": b"",
    "bronze/players/.a1.json.crc": b"no checksum",
    "bronze/players/d1.json/inner": b"in a folder",
    "bronze/_temporary/0/x": b"\xff",
    "raw/pages/a/a1.html": PAGE_HTML.encode(),
    "raw/pages/c/c1.html": b"\xe9",
    "raw/pages/é/É 1.html": PAGE_HTML.encode(),
    "raw/pages/b.html._COPYING_": b"half",
    "raw/pages/_/_b1.html": b"hidden",
    "raw/pages/empty.html": b"",
    "_SUCCESS": b"",
}
PLAYER_IDS = ["a1", "_b1", "", "c1", "d1", "É 1"]


def read_local_files(root: str) -> dict[str, bytes]:
    paths = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in paths}


@pytest.fixture
def tree(tmp_path) -> str:
    for key, content in STORE_FILES.items():
        path = tmp_path / "tree" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (MONDAY.replace(tzinfo=UTC).timestamp(),) * 2)
    return str(tmp_path / "tree")


@pytest.fixture
def inputs(tmp_path) -> str:
    deleted_ids = ["a1", "a1", "", "c1", "d1", "A1"]
    return write_inputs(
        tmp_path / "inputs",
        lake_objects=[(key, content, MONDAY) for key, content in STORE_FILES.items()],
        roster=[(player_id, "n") for player_id in PLAYER_IDS],
        player_pages=[
            (player_url(player_id), PAGE_HTML) for player_id in ("a1", "c1", "É 1")
        ],
        bronze_players=[record("c1", win_shares=1.5), record("É 1")],
        record_changes=[
            change(i, player_id, deleted=True)
            for i, player_id in enumerate(deleted_ids)
        ],
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("lake_scan", 4),
        ("lake_inventory", 7),
        ("bronze_scan", 4),
        ("keys_exist", 6),
        ("json_store_to_silver", 3),
        ("store_migration", 14),
    ],
)
def test_filesystem_and_table_sources_return_same_rows(spark, inputs, tree, name, rows):
    filesystem_rows = collect_tuples(
        catalog.jobs()[name](spark, inputs, files_root=tree)
    )
    assert len(filesystem_rows) == rows
    assert_same_rows(catalog.jobs()[name](spark, inputs), filesystem_rows)


def test_migration_copies_all_files_when_listing_spans_multiple_tasks(
    spark, tree, monkeypatch
):
    monkeypatch.setattr(files, "ENTRIES_PER_TASK", 2)
    monkeypatch.setattr(task_files, "BYTES_PER_BATCH", 20)
    expected = [
        (k, len(v), hashlib.sha256(v).hexdigest())
        for k, v in read_local_files(tree).items()
    ]
    assert_same_rows(jobs.store_migration(spark, "unused", files_root=tree), expected)


def test_inventory_does_not_read_file_contents(spark, inputs, tree, monkeypatch):
    monkeypatch.delattr(task_files, "read_contents")
    inventory_df = jobs.lake_inventory(spark, inputs, folder="", files_root=tree)
    expected = [
        (key, i, len(STORE_FILES[key]), MONDAY)
        for i, key in enumerate(sorted(STORE_FILES), 1)
    ]
    assert_same_rows(inventory_df, expected)


def test_saved_pages_are_converted_to_record_files_in_same_store(spark, inputs, tree):
    for expected_action in ("inserted", "replaced"):
        result_df = jobs.saved_pages_to_records(spark, inputs, tree)
        assert sorted(
            collect_tuples(result_df.select(*result_df.columns[:3], "points_per_game"))
        ) == [
            ("raw/pages/a/a1.html", "replaced", "a1", 1.5),
            ("raw/pages/b.html._COPYING_", "unmatched", None, None),
            ("raw/pages/c/c1.html", "unreadable", "c1", None),
            ("raw/pages/é/É 1.html", expected_action, "É 1", 1.5),
        ]
    stored_files = read_local_files(tree)
    assert json.loads(stored_files["bronze/players/É 1.json"])["url"] == player_url(
        "É 1"
    )
    assert [key for key in STORE_FILES if stored_files[key] != STORE_FILES[key]] == [
        "bronze/players/a1.json"
    ]
    expected_counts = {"unmatched": 1, "unreadable": 1, "replaced": 2, "inserted": 0}
    assert Store(spark, tree).read_report("saved_pages") == expected_counts


def test_ingest_resumes_from_existing_files(spark, inputs, tree):
    actions = dict(
        collect_tuples(
            bronze.ingest_resume(spark, inputs, tree).select("player_id", "action")
        )
    )
    expected = ["skipped", "skipped", "skipped", "repaired", "failed", "written"]
    assert actions == dict(zip(PLAYER_IDS, expected))
    assert (
        json.loads(read_local_files(tree)["bronze/players/c1.json"])["points_per_game"]
        == 1.5
    )


def test_export_writes_only_indented_json_files_and_is_idempotent(spark, inputs, tree):
    exported_df = jobs.export_record_files(spark, inputs, tree).filter(
        "action != 'kept'"
    )
    actions = sorted(collect_tuples(exported_df.select("player_id", "action")))
    assert actions == [("c1", "replaced"), ("É 1", "inserted")]
    stored_files = read_local_files(tree)
    assert stored_files.keys() == STORE_FILES.keys() | {"bronze/players/É 1.json"}
    assert stored_files["bronze/players/c1.json"].count(b'\n  "') == 4
    jobs.export_record_files(spark, inputs, tree)
    assert read_local_files(tree) == stored_files


def test_export_handles_duplicate_null_and_invalid_ids(spark, tmp_path):
    records = [record("a1"), record("b1")] * 2 + [
        record(None),
        record("../x"),
        record("sub/x"),
    ]
    existing_objects = [
        (f"bronze/players/{name}.json", b"", MONDAY) for name in ("a1", "c1")
    ]
    inputs = write_inputs(
        tmp_path, bronze_players=records, lake_objects=existing_objects
    )
    exported_df = jobs.export_record_files(spark, inputs).select(
        "player_id", "action", "status"
    )
    upserted_rows = [("a1", "replaced", "ok"), ("b1", "inserted", "ok")]
    assert_same_rows(
        exported_df, [*upserted_rows, *upserted_rows, (None, "kept", "corrupt")]
    )


def test_path_conflicts_do_not_block_other_writes(spark, tree, caplog):
    keys = ["bronze/players/d1.json", "_SUCCESS/a/b", "new/file"]
    objects_df = frame(
        spark, "lake_objects", [(key, b"new", MONDAY) for key in keys]
    ).coalesce(1)
    assert files.write_files(objects_df, tree) == 1 and "2 keys" in caplog.text
    assert read_local_files(tree) == STORE_FILES | {"new/file": b"new"}


def test_deleted_file_is_absent_until_rewritten(spark, inputs, tree):
    def get_stored_player_ids() -> list[tuple]:
        stored_df = jobs.keys_exist(spark, inputs, tree).filter("is_stored")
        return sorted(collect_tuples(stored_df.select("player_id")))

    result_df = jobs.delete_objects(spark, inputs, tree)
    counts = dict(collect_tuples(result_df.groupBy("action").count()))
    assert counts == {"deleted": 3, "absent": 2, "kept": 11}
    assert_same_rows(result_df, jobs.delete_objects(spark, inputs))
    rerun_df = jobs.delete_objects(spark, inputs, tree).filter("action != 'absent'")
    assert_same_rows(rerun_df, result_df.filter("action = 'kept'"))
    assert get_stored_player_ids() == [("_b1",)]
    Path(tree, "bronze/players/a1.json").write_bytes(b"{}")
    assert get_stored_player_ids() == [("_b1",), ("a1",)]


def test_deleting_all_keys_empties_store(spark, inputs, tmp_path):
    root = str(tmp_path / "store")
    keys_path = str(tmp_path / "keys")
    frame(spark, "object_key string", [(key,) for key in STORE_FILES]).write.parquet(
        keys_path
    )
    for action in ("deleted", "absent"):
        result_df = jobs.delete_objects(spark, inputs, root, keys_path)
        assert_same_rows(result_df, [(key, action, None, None) for key in STORE_FILES])
    assert jobs.lake_inventory(spark, inputs, folder="", files_root=root).isEmpty()


def test_ingested_records_support_lookup_resume_export_and_delete_by_key(
    spark, tiny, tmp_path
):
    root = str(tmp_path)
    ingested_df = bronze.ingest_roster_to_bronze(spark, tiny, root).select(
        "player_id", "name"
    )
    assert_same_rows(
        jobs.bronze_scan(spark, tiny, root).select("player_id", "name"), ingested_df
    )
    stored_ids = collect_tuples(
        jobs.keys_exist(spark, tiny, root).filter("is_stored").select("player_id")
    )
    resumed_df = bronze.ingest_resume(spark, tiny, root)
    assert_same_rows(
        resumed_df.join(ingested_df, "player_id", "semi").select("player_id"),
        stored_ids,
    )
    assert_same_rows(
        resumed_df.filter("action = 'skipped'").select("player_id"), stored_ids
    )

    bronze_layer = Store(spark, root).bronze()
    player_count = bronze_layer.read().count()
    assert (
        player_count
        == ingested_df.count() + resumed_df.filter("action = 'written'").count()
    )
    assert jobs.export_record_files(spark, tiny, root).count() == player_count
    assert len(list(tmp_path.glob("bronze/players/*.json"))) == player_count
    deleted_count = (
        jobs.delete_objects(spark, tiny, root).filter("action = 'deleted'").count()
    )
    assert (
        bronze_layer.read().count()
        == jobs.bronze_scan(spark, tiny, root).count()
        == player_count - deleted_count
    )
    assert deleted_count > 0
