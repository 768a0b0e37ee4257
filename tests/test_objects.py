"""Tests for JSON record files and directory I/O. All corrupt inputs are synthetic."""

import json
import math
import random

import pytest

from careerlake.functions.times import timestamp_ntz_literal
from careerlake.operators import objects
from careerlake.operators.quality import QualityError
from careerlake.operators.warehouse import to_silver
from careerlake.plans.lake import jobs
from careerlake.plans.warehouse.jobs import json_store_to_silver
from careerlake.schemas import RECORD_TYPES
from careerlake.sources.files import read_files, write_files
from careerlake.sources.inputs import read_table
from careerlake.sources.object_store import ObjectStore
from careerlake.sources.store import Store
from tests.support import (
    MONDAY,
    assert_same_rows,
    collect_dicts,
    frame,
    read_input,
    collect_tuples,
    write_inputs,
)


def stored(contents: dict[str, bytes]) -> list[tuple]:
    return [(key, content, MONDAY) for key, content in contents.items()]


def decode_with_python(content: bytes) -> tuple:
    try:
        document = json.loads(content.decode())
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "corrupt", *[None] * len(RECORD_TYPES)

    def cast_or_none(value, data_type: str):
        if data_type == "double":
            return (
                float(value)
                if type(value) in (int, float) and math.isfinite(value)
                else None
            )
        if data_type == "bigint":
            return value if type(value) is int and -(2**63) <= value < 2**63 else None
        return value if isinstance(value, str) else None

    return "ok", *(
        cast_or_none(document.get(field), data_type)
        for field, data_type in RECORD_TYPES.items()
    )


def assert_decoding_matches_python(spark, contents: list[bytes]) -> None:
    files = stored({repr(content): content for content in contents})
    decoded_df = objects.decode_records(
        frame(spark, "lake_objects", files).drop("modified_at")
    )
    assert_same_rows(
        decoded_df,
        [(key, *decode_with_python(content)) for key, content, _ in files],
        0,
    )


def test_decode_nulls_fields_with_mismatched_json_type(spark):
    values = [
        "82",
        "-0",
        "82.0",
        "1e2",
        "0.1",
        "1e999",
        "1E-400",
        "0.30000000000000004",
    ]
    values += ['"82"', '""']
    values += [
        '"NaN"',
        "NaN",
        "Infinity",
        "-Infinity",
        "null",
        "true",
        "[1]",
        '{"name": "x"}',
    ]
    values += [str(2**63 - 1), str(2**63), str(-(2**63)), "9" * 45, r'"é\n\"😀 NaN"']
    values += [
        '{"a": 1, "a": 2}',
        "0." + "3" * 1200,
        "7" * 1200 + ".5",
        '"|1"',
        '"a|"',
        '"|"',
    ]
    template = '{"name": %s, "games_played": %s, "win_shares": %s, "url": "kept"}'
    assert_decoding_matches_python(
        spark, [(template % ((value,) * 3)).encode() for value in values]
    )


def test_decode_requires_exactly_one_json_object_per_file(spark):
    texts = ["", " ", "{}", " \n{}\r\n\t", "[]", "[{}]", "null", "3", '"a"']
    texts += ["{} {}", "{},{}", "{}]}", "{/**/}"]
    texts += [
        "{}x",
        "{},",
        "\ufeff{}",
        "{'name': 'a'}",
        '{"a": 01}',
        '{"a": 1,}',
        "{a: 1}",
        "NaN",
    ]
    texts += [
        '{"a": +Infinity}',
        '{"a": -NaN}',
        '{"a": INF}',
        '{"a": "\n"}',
        '{"a": "\\x"}',
    ]
    texts += [
        '{"Name": "a", "source": {"name": "b", "x": 1, "x": 2}}',
        '{"url": "a", "url": "a"}',
    ]
    texts += [
        '{"_seal": 1, "_error": "e", "items": []}',
        '{},{"_seal": 1}]}',
        "{}\u00a0",
        "{}\0",
    ]
    texts += [
        "{1: 2}",
        '{"a": 1 2}',
        "{NaN : 1}",
        '{"a": 1.}',
        '{"a": 1e}',
        '{"name|": "a"}',
    ]
    non_utf8 = [b'{"name": "\xe9"}', '{"name": "a"}'.encode("utf-16")]
    assert_decoding_matches_python(spark, [text.encode() for text in texts] + non_utf8)


def test_decode_matches_python_on_fuzzed_json(spark):
    rng = random.Random(0)
    valid_json = '{"name": "A \\"b\\"", "games_played": 12, "win_shares": -1.5, "x": [NaN, {"y": "z"}]}'

    def mutate_json() -> bytes:
        offset = rng.randrange(len(valid_json))
        noise = "".join(rng.choices('{}[]",:\\ -.e01N', k=rng.randrange(3)))
        return (
            valid_json[:offset] + noise + valid_json[offset + rng.randrange(4) :]
        ).encode()

    assert_decoding_matches_python(spark, [mutate_json() for _ in range(4000)])


def test_records_round_trip_through_json(spark, dataset):
    encoded = {
        row["player_id"]: row
        for row in collect_dicts(jobs.records_json(spark, dataset))
    }
    records = read_input(dataset, "bronze_players")
    assert len(encoded) == len(records)
    for record in records:
        fields = ["name", "player_id", *list(RECORD_TYPES)[2:]]
        non_null_items = [(f, record[f]) for f in fields if record[f] is not None]
        expected_items = [
            (f, v)
            for f, v in non_null_items
            if not isinstance(v, float) or math.isfinite(v)
        ]
        row = encoded[record["player_id"]]
        assert repr(list(json.loads(row["record_json"]).items())) == repr(
            expected_items
        )
        assert row["field_names"] == ",".join(field for field, _ in expected_items)
        assert row["object_key"] == f"bronze/players/{record['player_id']}.json"


def test_file_round_trip_preserves_keys_and_bytes(spark, tmp_path):
    names = [
        "plain.html",
        "a b/é ž.html",
        "100%25+#?.html",
        "x=1/[a]{b}*.gz",
        "c:d.html",
        "d/e/f",
    ]
    page_files = {f"raw/{name}": name.encode() + b"\xff\r\n" for name in names}
    ignored_keys = [
        "raw/.plain.html.crc",
        "raw/_tmp/a",
        "raw/_a=1/b",
        "raw/_metadata",
        "rawer/a",
    ]
    ignored_files = dict.fromkeys(ignored_keys, b"crc\0\0\0\2\0wrong") | {
        "raw/empty": b""
    }
    invalid_path_files = dict.fromkeys(
        ["raw/../../out", "/abs", "raw/", "raw//a", "raw/" + "n" * 300], b"x"
    )
    root = str(tmp_path / "my [store]")
    objects_df = frame(
        spark, "lake_objects", stored(page_files | ignored_files | invalid_path_files)
    )
    assert write_files(objects_df, root) == len(page_files | ignored_files)
    assert (
        dict(collect_tuples(read_files(spark, root).drop("modified_at")))
        == page_files | ignored_files
    )
    pages_df = objects.decode_pages(read_files(spark, root, "raw"))
    assert {key for key, *_ in collect_tuples(pages_df)} == page_files.keys()
    assert read_files(spark, root, "missing").isEmpty()
    assert [path.name for path in tmp_path.iterdir()] == ["my [store]"]


def test_lake_scan_decodes_only_valid_utf8_pages(spark, tmp_path):
    pages = {
        "raw/pages/a": "\ufeff é\r\n".encode(),
        "raw/pages/b": b"\xe9",
        "raw/Pages/c": b"c",
    }
    result_df = jobs.lake_scan(
        spark, write_inputs(tmp_path, lake_objects=stored(pages))
    )
    assert sorted(collect_tuples(result_df.drop("sha256"))) == [
        ("raw/pages/a", 8, "\ufeff é\r\n"),
        ("raw/pages/b", 1, None),
    ]


def test_migration_completes_partial_copy_and_is_idempotent(spark, tiny, tmp_path):
    source = read_input(tiny, "lake_objects")
    partial_copy = [*source[1:20], {**source[0], "content": b"cut short"}]
    target = ObjectStore(Store(spark, str(tmp_path))).packed
    target.replace(frame(spark, "lake_objects", partial_copy))
    for _ in range(2):
        assert jobs.store_migration(spark, tiny, str(tmp_path)).count() == len(source)
        assert_same_rows(target.read(), [tuple(row.values()) for row in source])


def test_migration_rejects_target_with_unexpected_keys(spark, tiny, tmp_path):
    target = ObjectStore(Store(spark, str(tmp_path))).packed
    target.replace(frame(spark, "lake_objects", stored({"x": b""})))
    with pytest.raises(QualityError):
        jobs.store_migration(spark, tiny, str(tmp_path))


def test_jobs_read_exported_record_files(spark, tiny, tmp_path):
    records_df = read_table(spark, tiny, "bronze_players")
    write_files(
        objects.records_to_objects(records_df, timestamp_ntz_literal(MONDAY)),
        str(tmp_path),
    )
    loaded_df = json_store_to_silver(spark, tiny, files_root=str(tmp_path))
    assert_same_rows(loaded_df.drop("scraped_at"), to_silver(records_df, kept=()))
    assert (
        jobs.store_migration(spark, tiny, files_root=str(tmp_path)).count()
        == records_df.count()
    )
