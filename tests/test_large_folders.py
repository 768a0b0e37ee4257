"""Test that folders with one file per record cause no single-process bottleneck or lock contention."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs

from careerlake.sources import task_files
from careerlake.sources.filesystem import Folder
from careerlake.sources.tables import COMMIT_MARKER, Versions

FILE_CONTENTS = {f"players/{i}.json": b"x" * i for i in range(300)}


def write_test_files(root: Path) -> None:
    (root / "players").mkdir(exist_ok=True)
    for key, content in FILE_CONTENTS.items():
        (root / key).write_bytes(content)


def listed(root: Path, keys: list[str], limit: int) -> list[dict]:
    batches = [pa.record_batch({"object_key": keys})]
    entry_batches = task_files.list_entries(f"file:{root}", batches, limit)
    return [entry for batch in entry_batches for entry in batch.to_pylist()]


def write(root: Path, contents: dict[str, bytes | None]) -> None:
    batch = pa.record_batch(
        {"object_key": list(contents), "content": list(contents.values())}
    )
    list(task_files.write_contents(f"file:{root}", [batch]))


@pytest.fixture(params=["file", "viewfs"])
def uri(request, spark, tmp_path) -> str:
    """Return the temporary directory as either a local path or a Hadoop ViewFs mount."""
    if request.param == "file":
        return str(tmp_path)
    mount_table = tmp_path.name.replace("_", "-")
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./store"
    spark.sparkContext._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/store"


def test_version_listing_avoids_jvm_calls_for_unrelated_files(
    spark, tmp_path, uri, monkeypatch
):
    write_test_files(tmp_path)
    for name in (
        "0000000001-full",
        "0000000004-changes-from-0000000002",
        "0000000005-other",
    ):
        (tmp_path / "players" / name).mkdir()
        (tmp_path / "players" / name / COMMIT_MARKER).touch()
    versions = Versions(spark, f"{uri}/players")
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send_command = client.send_command

    def spy_send_command(command, *args, **kwargs):
        commands.append(command)
        return original_send_command(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", spy_send_command)
    names = [path.rpartition("/")[2] for path in versions.current()]
    assert names == ["0000000001-full", "0000000004-changes-from-0000000002"]
    assert (
        0
        < sum(command.startswith("c\n") for command in commands)
        < len(FILE_CONTENTS) / 5
    )


def test_names_are_sorted_and_exclude_checksum_files(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "a [b] é%20"))
    assert folder.names() == []
    for name in ("b1", "_a", "a1"):
        folder.write_text(name, "text")
    assert folder.names() == ["_a", "a1", "b1"]
    assert folder.names("*[0-9]") == ["a1", "b1"]


def test_listing_defers_files_over_limit_to_other_tasks(tmp_path):
    write_test_files(tmp_path)
    first_pass = listed(tmp_path, ["players"], limit=10)
    file_entries = [entry for entry in first_pass if entry["is_file"]]
    assert len(file_entries) <= 10
    deferred_keys = [
        entry["object_key"] for entry in first_pass if not entry["is_file"]
    ]
    file_entries += listed(tmp_path, deferred_keys, limit=10)
    sizes = sorted((entry["object_key"], entry["size_bytes"]) for entry in file_entries)
    assert sizes == sorted(
        (key, len(content)) for key, content in FILE_CONTENTS.items()
    )


def test_listing_that_includes_sizes_completes_in_one_pass(tmp_path, monkeypatch):
    write_test_files(tmp_path)
    bucket = fs.SubTreeFileSystem(str(tmp_path.parent), fs.LocalFileSystem())
    monkeypatch.setattr(
        task_files, "open_location", lambda uri: (bucket, tmp_path.name)
    )
    entries = listed(tmp_path, ["players"], limit=10)
    sizes = sorted((entry["object_key"], entry["size_bytes"]) for entry in entries)
    assert sizes == sorted(
        (key, len(content)) for key, content in FILE_CONTENTS.items()
    )


def test_writers_stage_all_files_in_separate_folders_before_moving(
    tmp_path, monkeypatch
):
    operations = []

    class RecordingFileSystem(fs.LocalFileSystem):
        def open_output_stream(self, path, **kwargs):
            operations.append(("draft", Path(path).parent))
            return super().open_output_stream(path, **kwargs)

        def move(self, source, target):
            operations.append(("move", Path(source).parent))
            super().move(source, target)

    monkeypatch.setattr(
        task_files, "open_location", lambda uri: (RecordingFileSystem(), str(tmp_path))
    )
    for _ in range(2):
        write(tmp_path, {"players/a": b"a", "players/b": b"b"})
    assert [operation for operation, _ in operations] == [
        "draft",
        "draft",
        "move",
        "move",
    ] * 2
    assert len({folder for _, folder in operations}) == 2
    assert not any((tmp_path / task_files.STAGING_FOLDER).iterdir())
    assert [(tmp_path / "players" / name).read_bytes() for name in "ab"] == [b"a", b"b"]


def test_failed_write_preserves_existing_file_and_cleans_up_staging(tmp_path):
    write_test_files(tmp_path)
    with pytest.raises(TypeError):
        write(tmp_path, {"players/2.json": None})
    assert (tmp_path / "players/2.json").read_bytes() == FILE_CONTENTS["players/2.json"]
    assert not any((tmp_path / task_files.STAGING_FOLDER).iterdir())
