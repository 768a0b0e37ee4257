"""Read and write directory trees as rows of `object_key` and `content`, one file per object."""

import logging
import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, octet_length, split

from careerlake.sources import task_files
from careerlake.sources.filesystem import Folder
from careerlake.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_NAME_BYTES = 255

# After listing this many entries, a task defers the remaining paths to the next listing pass.
ENTRIES_PER_TASK = 20_000
# Target bytes per read task, and the estimated cost in bytes of opening a file.
BYTES_PER_TASK, BYTES_PER_OPENING = 2**27, 2**14

_ENTRY_SCHEMA = (
    "object_key string, size_bytes bigint, modified_at timestamp_ntz, is_file boolean"
)


def in_folder(folder: str) -> Column:
    """Check whether `object_key` is under `folder` at any depth. An empty string means the root."""
    folder = folder.strip("/")
    return col("object_key").startswith(f"{folder}/" if folder else "")


def is_safe_file_path() -> Column:
    """Check whether `object_key` is a valid file path that cannot escape the root."""
    bad_segment = col("object_key").rlike(r"(^|/)\.{0,2}(/|\z)|\x00")
    too_long = exists(
        split("object_key", "/"), lambda s: octet_length(s) > MAX_NAME_BYTES
    )
    return ~bad_segment & ~too_long


def list_files(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """List the key, `size_bytes` and `modified_at` of every file under a folder of `root`.

    Executors walk the tree directly because Spark's own listing skips empty files and many file
    names. No content is read, and a missing folder returns no rows.
    """
    list_fn = partial(
        task_files.list_entries, Folder(spark, root).uri, limit=ENTRIES_PER_TASK
    )
    pending_df = spark.range(1, numPartitions=1).select(
        lit(folder.strip("/")).alias("object_key")
    )
    listings = []
    while True:
        listings.append(
            materialize(pending_df.mapInArrow(list_fn, _ENTRY_SCHEMA), "listing")
        )
        pending_df = listings[-1].filter("NOT is_file").select("object_key")
        if pending_df.isEmpty():
            break
        pending_df = pending_df.repartition(spark.sparkContext.defaultParallelism)
    files_df = reduce(DataFrame.union, listings).filter("is_file").drop("is_file")
    return files_df.filter(~in_folder(task_files.STAGING_FOLDER))


def read_listed_files(
    listing_df: DataFrame,
    root: str,
    label: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read the files in a `list_files` result, replacing `size_bytes` with `content`.

    `label` is an optional transform that may add or drop columns before any file is read. Its input
    is already partitioned by `object_key`, so joining on it shuffles neither listing nor content.
    """
    spark = listing_df.sparkSession
    cost_bytes = (
        listing_df.agg(F.sum(col("size_bytes") + BYTES_PER_OPENING)).first()[0] or 0
    )
    num_tasks = max(
        math.ceil(cost_bytes / BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    read_fn = partial(task_files.read_contents, Folder(spark, root).uri)
    df = listing_df.drop("size_bytes")
    df = (
        label(df.repartition(num_tasks, "object_key"))
        if label
        else df.repartition(num_tasks)
    )
    files_df = df.mapInArrow(read_fn, f"{df.schema.toDDL()}, content binary")
    return files_df.select("object_key", "content", *df.drop("object_key").columns)


def read_files(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Read every file under a folder of `root`, with keys relative to `root`."""
    return read_listed_files(list_files(spark, root, folder), root)


def write_files(objects_df: DataFrame, root: str) -> int:
    """Write each object to `<root>/<object_key>` from the executors and return the number written.

    Keys that are not valid file paths are skipped. Keys that conflict with an existing file or
    directory are skipped with a warning. Task retries are idempotent.
    """
    write_fn = partial(
        task_files.write_contents, Folder(objects_df.sparkSession, root).uri
    )
    valid_df = objects_df.filter(is_safe_file_path()).select("object_key", "content")
    counts_df = valid_df.mapInArrow(write_fn, "written bigint, blocked bigint")
    num_written, num_blocked = counts_df.groupBy().sum().first()
    if num_blocked:
        log.warning(
            "%d keys under %s have a file or folder in their way", num_blocked, root
        )
    return num_written or 0
