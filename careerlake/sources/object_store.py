"""Unified access to all objects under a root path, regardless of writer or storage layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careerlake.operators.joins import union_all
from careerlake.operators.objects import record_key, records_to_objects
from careerlake.schemas import INPUT_SCHEMAS, RECORD_FOLDER
from careerlake.sources.files import (
    in_folder,
    list_files,
    read_listed_files,
    write_files,
)
from careerlake.sources.filesystem import Folder
from careerlake.sources.inputs import Inputs, read_table, spread
from careerlake.sources.scratch import materialize
from careerlake.sources.store import Store
from careerlake.sources.tables import VERSION_NAME_PATTERN

PACKED, DELETED_FILES = "objects", "deleted_files"
_INTERNAL_TABLE_PATTERN = rf"\A(?:{RECORD_FOLDER}|{PACKED}|{DELETED_FILES}|reports/[^/]+)/{VERSION_NAME_PATTERN}/"


def _to_listing(objects: DataFrame) -> DataFrame:
    return objects.selectExpr(
        "object_key", "bigint(length(content)) AS size_bytes", "modified_at"
    )


class ObjectStore:
    """Object store under a root path. Keys are resolved in this order of precedence:

    1. the bronze layer, whose records are exposed as `bronze/players/<player_id>.json`;
    2. the `objects` table, which packs objects into Parquet to avoid the small files problem;
    3. the standalone file at that path, unless it has a tombstone in the `deleted_files` table.

    Files are only soft-deleted. A tombstone records the key and modification time, hiding the file
    until it is rewritten. The owner of the directory tree can physically remove tombstoned files.
    """

    def __init__(self, store: Store):
        self.store = store
        self.layer = store.bronze()
        self.packed = store.keyed_table(
            PACKED, INPUT_SCHEMAS["lake_objects"], ["object_key"]
        )
        self.deleted_files = store.keyed_table(
            DELETED_FILES,
            "object_key string, modified_at timestamp_ntz",
            ["object_key"],
        )

    def is_new(self) -> bool:
        """Return whether the store was never written to, or holds only an incomplete write."""
        entry_names = set(Folder(self.store.spark, self.store.root).names())
        return not entry_names or (
            entry_names == {PACKED} and not self._tables() and self.files("").isEmpty()
        )

    def _tables(self) -> list[DataFrame]:
        """Return the bronze layer's objects and the packed objects that it does not override."""
        table_dfs = [self.packed.read()] if self.packed.exists() else []
        if not self.layer.exists():
            return table_dfs
        bronze_df = records_to_objects(self.layer.read(), col("scraped_at"))
        return [
            bronze_df,
            *(
                packed_df.join(bronze_df, "object_key", "left_anti")
                for packed_df in table_dfs
            ),
        ]

    def files(self, folder: str) -> DataFrame:
        """List standalone files under a folder, excluding internal table and tombstoned files."""
        files_df = list_files(self.store.spark, self.store.root, folder)
        files_df = files_df.filter(~col("object_key").rlike(_INTERNAL_TABLE_PATTERN))
        if self.deleted_files.exists():
            tombstones_df = self.deleted_files.read()
            files_df = files_df.join(tombstones_df, tombstones_df.columns, "left_anti")
        return files_df

    def _parts(self, folder: str) -> tuple[DataFrame, list[DataFrame]]:
        files_df = self.files(folder)
        table_dfs = [df.filter(in_folder(folder)) for df in self._tables()]
        for table_df in table_dfs:
            files_df = files_df.join(table_df, "object_key", "left_anti")
        return files_df, table_dfs

    def listing(self, folder: str = "") -> DataFrame:
        """List `object_key`, `size_bytes` and `modified_at` without opening standalone files."""
        files_df, table_dfs = self._parts(folder)
        return union_all([*map(_to_listing, table_dfs), files_df])

    def read(self, folder: str = "") -> DataFrame:
        """Read `object_key`, `content` and `modified_at` for each object under a folder."""
        files_df, table_dfs = self._parts(folder)
        return union_all([*table_dfs, read_listed_files(files_df, self.store.root)])

    def unpack(self, folder: str) -> None:
        """Move packed objects under a folder to standalone files. Interruption loses no data."""
        packed_df = self.packed.read().filter(in_folder(folder))
        if self.packed.exists() and write_files(spread(packed_df), self.store.root):
            self.packed.delete(
                self.files(folder).join(packed_df, "object_key", "left_semi")
            )

    def save_records(self, records_df: DataFrame) -> DataFrame:
        """Upsert records into the highest-precedence existing layout and return them as objects."""
        objects_df = records_to_objects(records_df, col("scraped_at"))
        if self.layer.exists():
            return records_to_objects(self.layer.upsert(records_df), col("scraped_at"))
        if self.packed.exists():
            return self.packed.upsert(objects_df)
        objects_df = materialize(objects_df, "record-files")
        write_files(objects_df, self.store.root)
        saved_files_df = self.files(RECORD_FOLDER).join(
            objects_df, "object_key", "left_semi"
        )
        return read_listed_files(saved_files_df, self.store.root)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete each `object_key` from every layout, ignoring unknown keys and duplicates."""
        keys_df = keys_df.select("object_key").distinct()
        matched_files_df = self.files("").join(keys_df, "object_key", "left_semi")
        if not matched_files_df.isEmpty():
            self.deleted_files.upsert(matched_files_df)
        if self.packed.exists():
            self.packed.delete(keys_df)
        if self.layer.exists():
            self.layer.delete(
                self.layer.read().join(
                    keys_df, record_key() == keys_df.object_key, "semi"
                )
            )


def open_objects(
    spark: SparkSession, inputs: Inputs, root: str | None, folder: str = ""
) -> ObjectStore:
    """Open the store at `root`. If it is new, seed it with `lake_objects` rows under `folder`."""
    object_store = ObjectStore(Store(spark, root))
    if object_store.is_new():
        object_store.packed.replace(read_objects(spark, inputs, folder))
    return object_store


def read_objects(
    spark: SparkSession, inputs: Inputs, folder: str = "", root: str | None = None
) -> DataFrame:
    """Read objects under a folder from the store at `root` if given, else from `lake_objects`."""
    if root:
        return ObjectStore(Store(spark, root)).read(folder)
    return read_table(spark, inputs, "lake_objects").filter(in_folder(folder))


def list_objects(
    spark: SparkSession, inputs: Inputs, folder: str = "", root: str | None = None
) -> DataFrame:
    """List the same objects as `read_objects`, with `size_bytes` instead of `content`."""
    if root:
        return ObjectStore(Store(spark, root)).listing(folder)
    return _to_listing(read_objects(spark, inputs, folder))
