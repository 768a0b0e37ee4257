"""Versioned tables stored as immutable plain files.

Each write goes to a new numbered subdirectory that becomes visible once it has a commit marker.
Writes are therefore atomic, a job can read the table it is replacing, and an interrupted job can
safely be rerun. Each table supports only one writer at a time.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from careerlake.sources.filesystem import Folder, escape_glob

COMMIT_MARKER = "_COMMITTED"
FULL, CHANGES = "full", "changes"
# Matches the version number, its kind and, for a merged change set, the oldest version it covers.
VERSION_NAME_PATTERN = rf"([0-9]{{10}})-(?:{FULL}|{CHANGES}(?:-from-([0-9]{{10}}))?)"
# Filters the listing to versions, since the directory may also contain one file per record.
_VERSION_GLOB = "[0-9]" * 10 + "-*"

MAX_CHANGE_SETS = 8
# Rewrite the full snapshot only once the change sets reach this fraction of its size.
COMPACTION_RATIO = 0.5


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the read and write options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, schema: StructType | str | None, *paths: str
    ) -> DataFrame:
        escaped_paths = [escape_glob(path) for path in paths]
        return spark.read.load(escaped_paths, self.name, schema, **self.read_options)

    def write(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` to a path that must not exist yet, and read it back."""
        df.write.save(
            path, self.name, partitionBy=partition_by or None, **self.write_options
        )
        return self.read(df.sparkSession, df.schema, path)


_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only if
# `nullValue` is non-empty, so use a sentinel built from Unicode noncharacters.
_CSV_NULL = "\ufffe\uffffnull\uffff\ufffe"

PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat(
    "json",
    write_options={**_TIMESTAMP_OPTIONS, "ignoreNullFields": "true"},
    read_options={**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
)
CSV = FileFormat(
    "csv",
    write_options=_CSV_OPTIONS,
    read_options={
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "multiLine": "true",
        "nullValue": _CSV_NULL,
    },
)


def _oldest_covered_version(path: str) -> str:
    """Return the oldest version number in a merged change set, otherwise the version's own."""
    version, merged_from = re.search(rf"{VERSION_NAME_PATTERN}$", path).groups()
    return merged_from or version


class Versions:
    """Manages the numbered version directories of one location, such as `0000000003-full`."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def _names(self) -> list[str]:
        candidates = self.folder.names(_VERSION_GLOB)
        return [name for name in candidates if re.fullmatch(VERSION_NAME_PATTERN, name)]

    def current(self) -> list[str]:
        """Return the paths of the latest committed full snapshot and its subsequent change sets."""
        paths = []
        for name in reversed(self._names()):
            is_covered = paths and name >= _oldest_covered_version(paths[-1])
            if not is_covered and self.folder.contains(f"{name}/{COMMIT_MARKER}"):
                paths.append(self.folder.child(name))
                if name.endswith(FULL):
                    break
        return paths[::-1]

    def superseded(self) -> list[str]:
        """Return the paths no new reader needs, oldest first, for a retention policy to delete."""
        current = self.current()
        paths = map(self.folder.child, self._names())
        return [
            path
            for path in paths
            if path < max(current, default="") and path not in current
        ]

    def newest_is_tagged(self, tag: str) -> bool:
        names = [path.rpartition("/")[2] for path in self.current()]
        return bool(names) and self.folder.contains(f"{names[-1]}/_TAG-{tag}")

    @contextmanager
    def create(self, kind: str = FULL, tag: str | None = None) -> Iterator[str]:
        """Yield the path of the next version and commit it if the block exits without an error."""
        last_version = max(
            (int(name.partition("-")[0]) for name in self._names()), default=0
        )
        name = f"{last_version + 1:010d}-{kind}"
        yield self.folder.claim(name)
        if tag:
            self.folder.write_text(f"{name}/_TAG-{tag}", "")
        self.folder.write_text(f"{name}/{COMMIT_MARKER}", "")

    def prune(self, keep: int) -> None:
        """Delete superseded versions written by this instance, except for the latest `keep`.

        Those are retained for in-flight readers. Versions from earlier runs are never deleted.
        """
        for path in self.superseded()[::-1][keep:]:
            self.folder.remove_if_claimed(path)


class Table:
    """A versioned table where each write replaces the full snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.schema = schema
        self.file_format = file_format
        self.versions = Versions(spark, path)

    def exists(self) -> bool:
        return bool(self.versions.current())

    def read(self) -> DataFrame:
        """Read the current snapshot. An unwritten table reads as empty if it has a schema."""
        paths = self.versions.current()
        if not paths and not self.schema:
            raise FileNotFoundError(
                f"No table has been written to {self.versions.folder.uri}"
            )
        return self.file_format.read(self.spark, self.schema, *paths)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the table's contents with `df` and read them back."""
        with self.versions.create(FULL, tag) as path:
            return self.file_format.write(df, path)


class KeyedTable(Table):
    """A merge-on-read table that supports upserts and deletes by key.

    Each merge writes only the changed keys, as a change set alongside the last full snapshot, so
    its cost scales with the batch rather than the table. The latest change set containing a key
    supplies all rows for that key. To limit the number of change sets, small ones are merged
    together. The snapshot is rewritten only when they reach `COMPACTION_RATIO` of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        file_format: FileFormat = PARQUET,
    ):
        super().__init__(spark, path, schema, file_format)
        self.key = list(key)
        self._empty = file_format.read(spark, schema)

    def read(self) -> DataFrame:
        paths = self.versions.current()
        snapshot_df = self.file_format.read(self.spark, self.schema, *paths[:1])
        if len(paths) <= 1:
            return snapshot_df
        changes_df = self._newest_changes(paths[1:])
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.key), self.key, "left_anti"
        )
        return (
            changes_df.filter("NOT deleted").drop("deleted").unionByName(unchanged_df)
        )

    def _newest_changes(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, deleted boolean"
        change_dfs = [self.file_format.read(self.spark, schema, path) for path in paths]
        if len(change_dfs) == 1:
            return change_dfs[0]
        indexed_dfs = (df.withColumn("_set", lit(i)) for i, df in enumerate(change_dfs))
        recency_rank = rank().over(Window.partitionBy(*self.key).orderBy(desc("_set")))
        ranked_df = reduce(DataFrame.unionByName, indexed_dfs).withColumn(
            "_age", recency_rank
        )
        return ranked_df.filter("_age = 1").drop("_set", "_age")

    def merge(self, changes_df: DataFrame, tag: str | None = None) -> DataFrame:
        """Apply changes that have the table's columns plus a `deleted` flag marking tombstones.

        Resolve conflicting changes to a key first, for example with `ranking.get_latest_rows`.
        Returns the changes read back from storage, so they can be reused without recomputation.
        """
        changes_df = changes_df.selectExpr(*self._empty.columns, "deleted")
        paths = self.versions.current()
        if not paths:
            snapshot_df = self.replace(
                changes_df.filter("NOT deleted").drop("deleted"), tag
            )
            return snapshot_df.withColumn("deleted", lit(False))
        if len(paths) >= MAX_CHANGE_SETS:
            self._make_room(*paths)
        with self.versions.create(CHANGES, tag) as path:
            return self.file_format.write(changes_df, path)

    def _make_room(self, snapshot_path: str, *change_paths: str) -> None:
        """Merge the latest change sets, stopping at one more than twice their combined size.

        Runs a full compaction instead if the change sets have reached `COMPACTION_RATIO`.
        """
        sizes = [Folder(self.spark, path).size() for path in change_paths]
        if sum(sizes) >= COMPACTION_RATIO * Folder(self.spark, snapshot_path).size():
            self.compact()
            return
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        with self.versions.create(
            f"{CHANGES}-from-{_oldest_covered_version(change_paths[start])}"
        ) as path:
            self.file_format.write(self._newest_changes(change_paths[start:]), path)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert `df`, replacing all existing rows with matching keys. Other keys are unchanged."""
        return self.merge(df.withColumn("deleted", lit(False))).drop("deleted")

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows with the given keys. Unknown and duplicate keys are ignored."""
        distinct_keys_df = keys_df.select(*self.key).distinct()
        tombstones_df = self._empty.unionByName(
            distinct_keys_df, allowMissingColumns=True
        )
        self.merge(tombstones_df.withColumn("deleted", lit(True)))

    def compact(self) -> DataFrame:
        """Compact all change sets into a full snapshot that any tool can read as plain files."""
        return self.replace(self.read())


class BatchLog:
    """An append-only Parquet table with one subdirectory per streaming micro-batch.

    Appends are idempotent: a batch replayed after a restart replaces its earlier output.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        return Table(self.spark, self.folder.child(f"batch-{batch_id:010d}")).replace(
            df
        )

    def read(self) -> DataFrame:
        batches = (
            Versions(self.spark, self.folder.child(name))
            for name in self.folder.names()
        )
        paths = [path for batch in batches for path in batch.current()]
        return PARQUET.read(self.spark, self.schema, *paths)
