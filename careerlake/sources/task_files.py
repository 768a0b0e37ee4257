"""Executor-side file I/O for Python tasks, which cannot access Spark's Hadoop file systems.

This module is pickled by value with each task, so executors do not need this package installed.
"""

import os
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import accumulate, batched
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Files are staged here and then moved into place, so readers never see a partial file.
STAGING_FOLDER = "_careerlake_staging"
BYTES_PER_BATCH = 2**25
ENTRIES_PER_BATCH = 10_000

Batches = Iterable[pa.RecordBatch]


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and a path within it."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _list_children(
    files: fs.FileSystem, folder: str
) -> Iterator[tuple[str, fs.FileInfo | None]]:
    """Yield each path in a directory, with its metadata if the listing includes it for free.

    On a local file system, Arrow would stat and buffer every entry before returning the first.
    """
    if isinstance(files, fs.LocalFileSystem):
        with os.scandir(folder.encode()) as entries:
            yield from ((entry.path.decode(), None) for entry in entries)
    else:
        yield from (
            (entry.path, entry)
            for entry in files.get_file_info(fs.FileSelector(folder))
        )


def list_entries(uri: str, keys: Batches, limit: int) -> Iterator[pa.RecordBatch]:
    """Recursively list the files at or under the given keys.

    After `limit` directory entries, paths not already known to be files are emitted without
    metadata and with `is_file` set to false, to be expanded in a later pass.
    """
    files, base = open_location(uri)

    def walk(entry: fs.FileInfo) -> Iterator[tuple]:
        nonlocal limit
        if entry.is_file:
            yield entry.path, entry.size, entry.mtime, True
        elif entry.type == fs.FileType.Directory:
            for path, child in _list_children(files, entry.path):
                limit -= 1
                if limit > 0 or (child and child.is_file):
                    yield from walk(child or files.get_file_info(path))
                else:
                    yield path, None, None, False

    start_paths = (
        f"{base}/{key}" for batch in keys for key in batch["object_key"].to_pylist()
    )
    entries = (row for path in start_paths for row in walk(files.get_file_info(path)))
    for chunk in batched(entries, ENTRIES_PER_BATCH):
        paths, sizes, mtimes, is_file = zip(*chunk)
        yield pa.record_batch(
            {
                "object_key": [path[len(base) :].lstrip("/") for path in paths],
                "size_bytes": pa.array(sizes, pa.int64()),
                "modified_at": pa.array(mtimes, pa.timestamp("us")),
                "is_file": pa.array(is_file, pa.bool_()),
            }
        )


def read_contents(uri: str, listed: Batches) -> Iterator[pa.RecordBatch]:
    """Append the `content` of each listed file, buffering about `BYTES_PER_BATCH` at a time."""
    files, base = open_location(uri)
    for batch in listed:
        contents, buffered_bytes = [], 0
        for num_read, key in enumerate(batch["object_key"].to_pylist(), 1):
            with files.open_input_stream(f"{base}/{key}", compression=None) as stream:
                contents.append(stream.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= BYTES_PER_BATCH or num_read == len(batch):
                chunk = batch[num_read - len(contents) : num_read]
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _has_path_conflict(files: fs.FileSystem, path: str) -> bool:
    """Return whether the path is a directory or any of its ancestors is a file."""
    prefixes = accumulate(path.split("/"), "{}/{}".format)
    *ancestors, target = files.get_file_info(list(filter(None, prefixes)))
    return target.type == fs.FileType.Directory or any(
        entry.is_file for entry in ancestors
    )


@contextmanager
def _stage_files(
    files: fs.FileSystem, base: str, contents: pa.Array
) -> Iterator[list[str]]:
    """Write `contents` as files in a new staging directory, yield their paths, then delete it.

    Creating or moving a file locks its directory. Sharing a staging directory between tasks, or
    moving each file to the target as soon as it is written, would cause heavy lock contention.
    """
    staging_dir = f"{base}/{STAGING_FOLDER}/{uuid4().hex}"
    paths = [f"{staging_dir}/{i}" for i in range(len(contents))]
    files.create_dir(staging_dir)
    try:
        for path, content in zip(paths, contents):
            with files.open_output_stream(path, compression=None) as stream:
                stream.write(content.as_py())
        yield paths
    finally:
        files.delete_dir(staging_dir)


def write_contents(uri: str, objects: Batches) -> Iterator[pa.RecordBatch]:
    """Write each object atomically as a file, yielding `written` and `blocked` counts per batch."""
    files, base = open_location(uri)
    ensure_dir = lru_cache(files.create_dir)
    for batch in objects:
        num_blocked = 0
        with _stage_files(files, base, batch["content"]) as staged_paths:
            for key, staged_path in zip(batch["object_key"].to_pylist(), staged_paths):
                path = f"{base}/{key}"
                try:
                    ensure_dir(path.rpartition("/")[0])
                    files.move(staged_path, path)
                except OSError:
                    if not _has_path_conflict(files, path):
                        raise
                    num_blocked += 1
        yield pa.record_batch(
            {"written": [len(batch) - num_blocked], "blocked": [num_blocked]}
        )
