"""Set operations on an object store, modeled as rows of `object_key`, `content` and `modified_at`."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from careerlake.functions import json_records
from careerlake.functions.values import prevent_inlining
from careerlake.operators.ranking import with_row_number
from careerlake.schemas import IDENTITY_FIELDS, PAGE_FIELDS, RECORD_FOLDER, RECORD_TYPES
from careerlake.sources.files import in_folder

# JSON fields of a record file and their types, in serialization order.
JSON_TYPES = {
    field: RECORD_TYPES[field] for field in ("name", "player_id", "url", *PAGE_FIELDS)
}


def record_key() -> Column:
    """Build the object key of the record file for `player_id`."""
    return expr(f"'{RECORD_FOLDER}/' || player_id || '.json'")


def with_digest(objects: DataFrame) -> DataFrame:
    """Add `size_bytes` and `sha256` of the content."""
    return objects.selectExpr(
        "*", "bigint(length(content)) AS size_bytes", "sha2(content, 256) AS sha256"
    )


def compute_digests(objects: DataFrame) -> DataFrame:
    return with_digest(objects).select("object_key", "size_bytes", "sha256")


def decode_pages(objects: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each object's digest and its content as `html`, which is null for invalid UTF-8.

    Empty objects and those with a path segment that starts with `_` or `.` are skipped.
    """
    pages = objects.filter("length(content) > 0 AND object_key NOT RLIKE '(^|/)[._]'")
    return with_digest(pages).selectExpr(
        "object_key",
        "size_bytes",
        "sha256",
        "try_validate_utf8(string(content)) AS html",
        *passthrough_cols,
    )


def build_inventory(listing_df: DataFrame) -> DataFrame:
    """Return the listed keys, numbered in sorted order, with their size and modification time."""
    numbered_df = with_row_number(listing_df, ["object_key"], "key_no")
    return numbered_df.select("object_key", "key_no", "size_bytes", "modified_at")


def with_is_stored(keys_df: DataFrame, objects: DataFrame) -> DataFrame:
    """Add `is_stored`, true if the exact `object_key` exists. Object content is not read."""
    stored_keys = objects.selectExpr("object_key", "true AS is_stored")
    joined_df = keys_df.join(stored_keys, "object_key", "left")
    return joined_df.selectExpr(*keys_df.columns, "nvl(is_stored, false) AS is_stored")


def encode_records(records: DataFrame) -> DataFrame:
    """Return each record's object key, sparse JSON and serialized field names."""
    return records.select(
        "player_id",
        record_key().alias("object_key"),
        json_records.encode(JSON_TYPES).alias("record_json"),
        json_records.encoded_field_names(JSON_TYPES).alias("field_names"),
    )


def records_to_objects(records: DataFrame, modified_at: Column) -> DataFrame:
    """Serialize records as objects, with one indented JSON file per player."""
    return records.select(
        record_key().alias("object_key"),
        json_records.encode(JSON_TYPES, indented=True).cast("binary").alias("content"),
        modified_at.alias("modified_at"),
    )


def record_files(objects: DataFrame) -> DataFrame:
    """Return the `.json` objects in the record folder, excluding subfolders."""
    is_top_level_json = col("object_key").rlike(
        rf"\A{re.escape(RECORD_FOLDER)}/[^/]*\.json\z"
    )
    return objects.filter(in_folder(RECORD_FOLDER) & is_top_level_json)


def decode_records(files: DataFrame) -> DataFrame:
    """Replace `content` with a `status` of `ok` or `corrupt` and the 19 record fields."""
    passthrough_cols = [name for name in files.columns if name != "content"]
    parsed = prevent_inlining(
        json_records.parse_json_object(col("content"), RECORD_TYPES)
    )
    return files.select(*passthrough_cols, parsed.alias("record")).select(
        *passthrough_cols,
        expr("nvl2(record, 'ok', 'corrupt') AS status"),
        *(
            json_records.get_typed_value("record", field, dtype).alias(field)
            for field, dtype in RECORD_TYPES.items()
        ),
    )


def with_rejection_reason(decoded_df: DataFrame) -> DataFrame:
    """Add the `reason` a decoded file cannot be loaded, or null if it is valid."""
    is_missing_identity = expr(
        " OR ".join(f"{field} IS NULL" for field in IDENTITY_FIELDS)
    )
    reason = (
        when(col("status") != "ok", "corrupt")
        .when(is_missing_identity, "missing_identity")
        .when(col("object_key") != record_key(), "wrong_key")
    )
    return decoded_df.withColumn("reason", reason)


def find_objects_to_copy(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the `source` objects that are missing from `target` or have different content there."""
    new_or_changed = with_digest(source).join(
        compute_digests(target), ["object_key", "sha256"], "left_anti"
    )
    return new_or_changed.select(*source.columns)


def find_mismatched_keys(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the keys whose content or number of occurrences differs between the two stores."""
    digests = compute_digests(source).withColumn("side", lit(1))
    digests = digests.unionByName(compute_digests(target).withColumn("side", lit(-1)))
    count_diffs = digests.groupBy("object_key", "sha256").agg(
        F.sum("side").alias("balance")
    )
    return count_diffs.filter("balance != 0").select("object_key").distinct()
