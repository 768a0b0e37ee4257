"""List, read, write, delete and migrate the objects in an object store.

Read-only jobs use the `lake_objects` table or, if `files_root` is set, everything under that root,
which can be a directory tree or a store written by other jobs. Jobs that write take a `store_root`
and seed it from `lake_objects` if it is new.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from careerlake.functions.values import prevent_inlining
from careerlake.operators import extraction, objects, quality
from careerlake.operators.extraction import BASE_URL
from careerlake.schemas import PAGE_FOLDER, RECORD_FIELDS, RECORD_FOLDER
from careerlake.sources.files import read_files, read_listed_files, write_files
from careerlake.sources.inputs import Inputs, read_table, spread
from careerlake.sources.object_store import (
    ObjectStore,
    list_objects,
    open_objects,
    read_objects,
)
from careerlake.sources.scratch import materialize, scratch_path
from careerlake.sources.store import Store

PAGE_ACTIONS = ("unmatched", "unreadable", "replaced", "inserted")


def _round_trip_through_files(objects_df: DataFrame, folder: str) -> DataFrame:
    """Write objects as files in a scratch directory and read them back."""
    scratch_dir = scratch_path(objects_df.sparkSession, "files")
    write_files(objects_df, scratch_dir)
    return read_files(objects_df.sparkSession, scratch_dir, folder)


def lake_scan(
    spark: SparkSession,
    inputs: Inputs,
    folder: str = PAGE_FOLDER,
    files_root: str | None = None,
) -> DataFrame:
    """Recursively read the saved pages in a folder as rows with size, checksum and text.

    If `files_root` is not set, the folder's objects are first unpacked into a scratch directory.
    """
    objects_df = read_objects(spark, inputs, folder, files_root)
    return objects.decode_pages(
        objects_df if files_root else _round_trip_through_files(objects_df, folder)
    )


def lake_inventory(
    spark: SparkSession,
    inputs: Inputs,
    folder: str = "bronze",
    files_root: str | None = None,
) -> DataFrame:
    """List the object keys under a folder in sorted order, with size and modification time."""
    return objects.build_inventory(list_objects(spark, inputs, folder, files_root))


def bronze_scan(
    spark: SparkSession, inputs: Inputs, files_root: str | None = None
) -> DataFrame:
    """Parse the per-player JSON files into the full record schema, flagging corrupt files."""
    files = objects.record_files(read_objects(spark, inputs, RECORD_FOLDER, files_root))
    return objects.decode_records(spread(files.drop("modified_at")))


def records_json(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Serialize each record to JSON, omitting empty fields, and pair it with its object key."""
    return objects.encode_records(read_table(spark, inputs, "bronze_players"))


def keys_exist(
    spark: SparkSession, inputs: Inputs, files_root: str | None = None
) -> DataFrame:
    """Check whether a record file exists for each roster player."""
    roster = read_table(spark, inputs, "roster")
    expected_keys = roster.select("player_id", objects.record_key().alias("object_key"))
    return objects.with_is_stored(
        expected_keys, list_objects(spark, inputs, RECORD_FOLDER, files_root)
    )


def saved_pages_to_records(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    folder: str = PAGE_FOLDER,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Extract records from a store's saved pages and upsert them into the same store.

    Each roster player's page is expected at `<folder>/<initial>/<player_id>.html`. Returns one row
    per page with the record read back and its `action`: `unmatched` or `unreadable` if the page was
    skipped, otherwise `inserted` or `replaced`. Reports a count per action.
    """
    object_store = open_objects(spark, inputs, store_root)
    folder = folder.strip("/")
    object_store.unpack(folder)
    roster = extraction.with_urls(read_table(spark, inputs, "roster"), base_url).select(
        "*",
        extraction.page_path(folder).alias("page"),
        objects.record_key().alias("object_key"),
    )
    roster = objects.with_is_stored(roster, object_store.listing(RECORD_FOLDER))
    pages = objects.decode_pages(object_store.read(folder), "modified_at").selectExpr(
        "object_key AS page",
        "modified_at AS scraped_at",
        "html",
        "html IS NULL AS unreadable",
    )
    action_expr = """CASE WHEN player_id IS NULL THEN 'unmatched' WHEN unreadable THEN 'unreadable'
        WHEN is_stored THEN 'replaced' ELSE 'inserted' END"""
    # Isolate the parsing expressions: combined in one plan with the scans of the store's layouts
    # and the join, they take minutes to optimize.
    pages = pages.withColumn("html", prevent_inlining(col("html")))
    extracted = materialize(extraction.extract_fields(pages), "fields").join(
        roster, "page", "left"
    )
    extracted = materialize(
        extracted.withColumn("action", expr(action_expr)), "extracted"
    )

    saved = object_store.save_records(
        extracted.filter("action IN ('replaced', 'inserted')")
    )
    object_store.store.report(
        "saved_pages", **quality.count_by_value(extracted, "action", PAGE_ACTIONS)
    )
    return (
        extracted.select("page", "action", "player_id", "object_key")
        .join(objects.decode_records(saved).drop("player_id"), "object_key", "left")
        .selectExpr("page AS object_key", "action", *RECORD_FIELDS)
    )


def export_record_files(
    spark: SparkSession, inputs: Inputs, store_root: str | None = None
) -> DataFrame:
    """Export the bronze layer as one indented JSON file per player, for tools that read by key.

    Reads the store's bronze layer, falling back to `bronze_players` if it has none. Returns every
    record file read back, with its `action`: `inserted`, `replaced` or `kept` (unchanged).
    """
    object_store = open_objects(spark, inputs, store_root, RECORD_FOLDER)
    object_store.unpack(RECORD_FOLDER)
    bronze = object_store.layer
    records = (
        bronze.read()
        if bronze.exists()
        else read_table(spark, inputs, "bronze_players")
    )
    exported = objects.records_to_objects(records, col("scraped_at"))
    files_before = object_store.files(RECORD_FOLDER)
    write_files(spread(exported), object_store.store.root)

    def with_action(listing: DataFrame) -> DataFrame:
        exported_keys = exported.selectExpr("object_key", "true AS is_saved")
        flagged = objects.with_is_stored(listing, files_before).join(
            exported_keys, "object_key", "left"
        )
        action_expr = (
            "IF(is_saved, IF(is_stored, 'replaced', 'inserted'), 'kept') AS action"
        )
        return flagged.selectExpr("object_key", action_expr)

    files_after = objects.record_files(object_store.files(RECORD_FOLDER))
    files = read_listed_files(files_after, object_store.store.root, label=with_action)
    return objects.decode_records(files).select(
        "object_key", "action", "status", *RECORD_FIELDS
    )


def delete_objects(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    keys: str | None = None,
) -> DataFrame:
    """Delete objects by exact key and return the outcome for every existing or requested key.

    `keys` is the path to a Parquet table with an `object_key` column. If omitted, the keys come
    from the delete events in `record_changes`. Each key's `action` is `deleted`, `absent` or
    `kept`, and its size and checksum reflect the store after the deletion.
    """
    object_store = open_objects(spark, inputs, store_root)
    if keys:
        delete_keys = spark.read.parquet(keys).select("object_key").dropna()
    else:
        deletes = read_table(spark, inputs, "record_changes").filter("deleted")
        delete_keys = deletes.select(objects.record_key().alias("object_key"))
    delete_keys = materialize(
        delete_keys.distinct().withColumn("is_named", lit(True)), "keys"
    )
    existing_keys = object_store.listing().selectExpr(
        "object_key", "true AS was_stored"
    )
    object_store.delete(delete_keys)
    action_expr = "IF(is_named, IF(was_stored, 'deleted', 'absent'), 'kept') AS action"
    actions = existing_keys.join(delete_keys, "object_key", "full").selectExpr(
        "object_key", action_expr
    )
    return actions.join(
        objects.compute_digests(object_store.read()), "object_key", "left"
    )


def store_migration(
    spark: SparkSession,
    inputs: Inputs,
    target_root: str | None = None,
    files_root: str | None = None,
) -> DataFrame:
    """Copy every object to the store at `target_root` and verify its checksum.

    The copy is incremental, so a rerun skips objects that were already copied. Raises
    `QualityError` if the source and target differ for any key afterwards.
    """
    source_df = read_objects(spark, inputs, root=files_root)
    target_store = ObjectStore(Store(spark, target_root))
    packed_table = target_store.packed
    pending = (
        objects.find_objects_to_copy(source_df, packed_table.read())
        if packed_table.exists()
        else source_df
    )
    packed_table.upsert(pending.sortWithinPartitions("object_key"))
    target_df = target_store.read()
    if mismatches := objects.find_mismatched_keys(source_df, target_df).take(5):
        raise quality.QualityError(
            f"The copy differs from its source, for example in {mismatches}"
        )
    return objects.compute_digests(target_df)
