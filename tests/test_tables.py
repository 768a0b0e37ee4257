import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from careerlake.sources import scratch, tables
from careerlake.sources.store import Store
from tests.support import (
    INF,
    NAN,
    after,
    assert_same_rows,
    frame,
    record,
    collect_tuples,
)

SCHEMA = "k string, v int"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def generate_edge_case_strings() -> list[str | None]:
    rng = random.Random(0)
    tokens = [*",\"'\\ #aé😀", "\n", "\r", "\r\n", "\t", "\u2028", "\0"]
    random_strings = (
        "".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(2000)
    )
    return [
        None,
        "",
        "null",
        "NULL",
        "\\N",
        '""',
        "NaN",
        "\ufeffa",
        *tokens,
        *random_strings,
    ]


@pytest.mark.parametrize(
    "file_format", [tables.JSON_LINES, tables.CSV], ids=lambda f: f.name
)
def test_text_formats_round_trip_edge_case_values(spark, store, file_format):
    numbers = [None, NAN, INF, -INF, 0.1 + 0.2, 1e-320, 1.2345678e7]
    rows = [
        (text, i, numbers[i % 7], text)
        for i, text in enumerate(generate_edge_case_strings())
    ]
    df = frame(spark, "first string, id bigint, x double, last string", rows)
    assert_same_rows(store.table("t", file_format=file_format).replace(df), rows, 0)


def test_bronze_json_omits_nulls_and_preserves_timestamp_precision(
    spark, store, tmp_path
):
    records_df = frame(
        spark, "bronze_players", [record("a", scraped_at=after(microseconds=123456))]
    )
    assert_same_rows(store.bronze(records_df).records(), records_df)
    (json_path,) = tmp_path.glob("bronze/players/*/*.json")
    assert list(json.loads(json_path.read_text())) == [
        "player_id",
        "name",
        "url",
        "scraped_at",
    ]


def test_keyed_table_matches_dict_across_upserts_and_deletes(spark, store):
    table, expected, rng = store.keyed_table("t", SCHEMA, ["k"]), {}, random.Random(0)
    for step in range(tables.MAX_CHANGE_SETS + 5):
        keys = rng.sample(["a", "A", "a ", "", "é", "b", "c"], 3)
        if step % 3 == 0:
            table.delete(frame(spark, "k string", [(key,) for key in keys * 2]))
            expected = {
                key: value for key, value in expected.items() if key not in keys
            }
        else:
            batch = {key: rng.choice([None, step]) for key in keys}
            table.upsert(frame(spark, SCHEMA, batch.items()))
            expected |= batch
        assert_same_rows(table.read(), list(expected.items()))
        assert len(table.versions.current()) <= tables.MAX_CHANGE_SETS
    assert not set(table.versions.superseded()) & set(table.versions.current())
    table.delete(table.read())
    assert collect_tuples(table.read()) == collect_tuples(table.compact()) == []


def test_small_batches_do_not_rewrite_large_table(spark, store, tmp_path):
    table = store.keyed_table("t", SCHEMA, ["k"])
    expected = {}
    table.replace(spark.range(100_000).selectExpr("md5(string(id)) AS k", "-1 AS v"))
    first_key = table.read().first().k
    table.delete(frame(spark, "k string", [(first_key,)]))
    for step in range(30):
        batch = {f"new{step}": step, f"again{step % 4}": step}
        table.upsert(frame(spark, SCHEMA, batch.items()))
        expected |= batch
    assert_same_rows(table.read().filter("v >= 0"), list(expected.items()))
    assert table.read().count() == 99_999 + len(expected)
    assert len(table.versions.current()) <= tables.MAX_CHANGE_SETS

    def get_size_bytes(version_glob: str) -> int:
        return sum(file.stat().st_size for file in tmp_path.glob(f"t/{version_glob}/*"))

    assert len(list(tmp_path.glob("t/*-full"))) == 1
    assert get_size_bytes("*-changes*") < get_size_bytes("*-full") / 20


def test_prune_removes_only_old_versions_from_current_run(spark, store, tmp_path):
    Store(spark, store.root).table("t").replace(
        frame(spark, SCHEMA, [("earlier run", 0)])
    )
    table = store.table("t")
    for step in range(4):
        table.replace(frame(spark, SCHEMA, [("a", step)]))
    store.prune(keep=1)
    assert [int(path.name[:10]) for path in sorted(Path(tmp_path, "t").iterdir())] == [
        1,
        4,
        5,
    ]
    assert collect_tuples(table.read()) == [("a", 3)]


def test_upsert_replaces_all_rows_for_matching_keys(spark, store):
    table = store.keyed_table("t", SCHEMA, ["k"])
    for batch in (
        [("a", 1), ("b", 1)],
        [("a", 2), ("a", 3), ("a", 4)],
        [("a", 5), ("a", 6)],
    ):
        table.upsert(frame(spark, SCHEMA, batch))
    assert_same_rows(table.read(), [("a", 5), ("a", 6), ("b", 1)])


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, store, write):
    table = store.keyed_table("t", SCHEMA, ["k"], tables.JSON_LINES)
    table.replace(frame(spark, SCHEMA, [("0", 1)]))
    failing_df = spark.range(4).selectExpr(
        "string(id) AS k", "IF(id < 3, 7, raise_error('no')) AS v"
    )
    with pytest.raises(PySparkException):
        getattr(table, write)(failing_df)
    assert collect_tuples(table.read()) == [("0", 1)]
    getattr(table, write)(table.read().withColumn("v", col("v") + 1))
    assert collect_tuples(table.read()) == [("0", 2)]


def test_batch_log_append_is_idempotent(spark, store):
    log = store.batch_log("log", SCHEMA)
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1):
        log.append(frame(spark, SCHEMA, [("a", batch_id)]), batch_id)
    assert_same_rows(log.read(), [("a", 0), ("a", 1)])


def test_rolling_checkpoint_deletes_previous_only_after_next_is_written(spark):
    checkpoint = scratch.RollingCheckpoint(spark, "test")
    first_df = checkpoint.advance(spark.range(3, numPartitions=1))
    (first_path,) = (Path(uri.removeprefix("file:")) for uri in first_df.inputFiles())
    with pytest.raises(PySparkException):
        checkpoint.advance(first_df.selectExpr("1 DIV id AS id"))
    assert first_path.exists()
    second_df = checkpoint.advance(first_df.selectExpr("id + 1 AS id"))
    assert not first_path.parent.exists()
    assert_same_rows(second_df, [(1,), (2,), (3,)])


def test_context_cleanup_keeps_referenced_dataframes_usable(spark):
    joined_df = (
        spark.range(6).repartition(2).join(spark.range(2).hint("broadcast"), "id")
    )
    assert sorted(joined_df.collect()) == [(0,), (1,)]
    scratch.trigger_context_cleanup(spark)
    assert sorted(joined_df.collect()) == [(0,), (1,)]


def test_materialize_writes_to_shared_folder(spark):
    (file_uri,) = scratch.materialize(
        spark.range(3, numPartitions=1), "test"
    ).inputFiles()
    assert scratch.shared_folder(spark).removeprefix("file:") in file_uri


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={scratch.CHECKPOINT_DIR_KEY: "hdfs:/shared"}, sparkContext=context
    )
    assert scratch.shared_folder(configured_spark) == "hdfs:/shared"
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
