"""Load records into the bronze layer, upsert and delete them by key, and track their history.

A store without a bronze layer is initialized from the `bronze_players` input.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from careerlake.functions.times import DEFAULT_AS_OF, timestamp_ntz_literal
from careerlake.operators import changes, crawl, extraction, objects, quality
from careerlake.operators.extraction import BASE_URL
from careerlake.operators.joins import bloom_prefilter
from careerlake.schemas import RECORD_FOLDER
from careerlake.sources.inputs import Inputs, read_pages, read_table
from careerlake.sources.object_store import open_objects
from careerlake.sources.scratch import materialize
from careerlake.sources.store import Store

RESUME_ACTIONS = ("skipped", "repaired", "written", "failed")


def ingest_roster_to_bronze(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Extract a record from each roster player's latest fetched page and upsert it into bronze.

    If all of a player's fetches failed, their existing record is unchanged. Returns the full layer
    with the `action` this run applied to each record, and reports success and failure counts.
    """
    store = Store(spark, store_root)
    roster_df = read_table(spark, inputs, "roster")
    bronze = store.bronze(initial=read_table(spark, inputs, "bronze_players"))
    existing_df = bronze.read().selectExpr("player_id", "true AS was_stored")

    fetch_log_df = read_table(spark, inputs, "fetch_log")
    upserted_df = bronze.upsert(
        crawl.get_latest_records(roster_df, fetch_log_df, base_url)
    )

    success_count = upserted_df.count()
    store.report(
        "ingest", successful=success_count, failed=roster_df.count() - success_count
    )
    actions_df = upserted_df.join(existing_df, "player_id", "left").selectExpr(
        "player_id", "IF(was_stored, 'replaced', 'inserted') AS action"
    )
    return (
        bronze.records()
        .join(actions_df, "player_id", "left")
        .fillna({"action": "kept"})
    )


def ingest_resume(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Resume an interrupted ingest, skipping valid records and reprocessing corrupt or missing ones.

    Progress is derived from the store itself (a bronze layer or a file tree), so only the pages of
    pending players are parsed. A new store is initialized from the record files in `lake_objects`.
    Reports a count for each action.
    """
    object_store = open_objects(spark, inputs, store_root, RECORD_FOLDER)
    metric_cols = ["games_played", "points_per_game", "win_shares"]

    def decode_metrics(objects_df: DataFrame, alias: str) -> DataFrame:
        decoded_df = objects.decode_records(objects_df)
        return decoded_df.select(
            "object_key", struct("status", *metric_cols).alias(alias)
        )

    roster_df = read_table(spark, inputs, "roster").withColumn(
        "object_key", objects.record_key()
    )
    existing_df = decode_metrics(
        objects.record_files(object_store.read(RECORD_FOLDER)), "old"
    )
    progress_df = materialize(
        roster_df.join(existing_df, "object_key", "left"), "progress"
    )
    pending_df = progress_df.filter("old.status IS DISTINCT FROM 'ok'").select(
        "player_id", "name"
    )
    pending_urls_df = extraction.with_urls(pending_df, base_url).select("url")
    pages_df = bloom_prefilter(read_pages(spark, inputs), pending_urls_df)
    records_df = extraction.player_records(pending_df, pages_df, base_url)
    saved_df = object_store.save_records(
        records_df.withColumn("scraped_at", timestamp_ntz_literal(datetime.now(UTC)))
    )

    outcomes_df = progress_df.join(
        decode_metrics(saved_df, "new"), "object_key", "left"
    ).selectExpr(
        "player_id",
        """CASE WHEN old.status = 'ok' THEN 'skipped' WHEN new IS NULL THEN 'failed'
            WHEN old IS NULL THEN 'written' ELSE 'repaired' END AS action""",
        *(f"nvl(new, old).{metric} AS {metric}" for metric in metric_cols),
    )
    object_store.store.report(
        "ingest_resume", **quality.count_by_value(outcomes_df, "action", RESUME_ACTIONS)
    )
    return outcomes_df


def validated_bronze_load(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    base_url: str = BASE_URL,
    scraped_at: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Extract records, upsert those that pass validation and quarantine the rest.

    Saved pages have no timestamp, so records use `scraped_at`. An invalid record is written to
    `quarantine/players` with its failed rules and does not overwrite an existing record.
    """
    store = Store(spark, store_root)
    roster_df = read_table(spark, inputs, "roster")
    records_df = extraction.player_records(
        roster_df, read_pages(spark, inputs), base_url
    )
    timestamped_df = records_df.withColumn(
        "scraped_at", timestamp_ntz_literal(scraped_at)
    )
    checked_df = materialize(quality.with_failed_rules(timestamped_df), "checked")

    bronze = store.bronze(initial=read_table(spark, inputs, "bronze_players"))
    existing_df = bronze.read().selectExpr("player_id", "true AS was_stored")
    store.table("quarantine/players").replace(quality.filter_invalid_rows(checked_df))
    bronze.upsert(quality.filter_valid_rows(checked_df))

    updated_df = bronze.read().selectExpr(
        "player_id", "games_played AS stored_games", "points_per_game AS stored_points"
    )
    return (
        checked_df.join(existing_df, "player_id", "left")
        .join(updated_df, "player_id", "left")
        .selectExpr(
            "player_id",
            f"""CASE WHEN NOT {quality.IS_VALID} THEN 'quarantined' WHEN was_stored THEN 'replaced'
                ELSE 'inserted' END AS outcome""",
            "array_join(failed_rules, ',') AS failed_rules",
            "stored_games",
            "stored_points",
        )
    )


def bronze_upsert(
    spark: SparkSession, inputs: Inputs, store_root: str | None = None
) -> DataFrame:
    """Upsert each player's latest write, replacing the whole record, and return the bronze layer."""
    bronze = Store(spark, store_root).bronze(
        initial=read_table(spark, inputs, "bronze_players")
    )
    writes_df = changes.writes(read_table(spark, inputs, "record_changes"))
    bronze.upsert(changes.get_latest_changes(writes_df))
    return bronze.records()


def delete_keys(
    spark: SparkSession, inputs: Inputs, store_root: str | None = None
) -> DataFrame:
    """Delete every player with a delete event in the change log and return the remaining records."""
    bronze = Store(spark, store_root).bronze(
        initial=read_table(spark, inputs, "bronze_players")
    )
    bronze.delete(read_table(spark, inputs, "record_changes").filter("deleted"))
    return bronze.records()


def record_history(
    spark: SparkSession, inputs: Inputs, store_root: str | None = None
) -> DataFrame:
    """Build SCD Type 2 record versions, each with its validity interval, from the change log.

    Writes them to `snapshots/players`.
    """
    versions_df = changes.build_record_versions(
        read_table(spark, inputs, "record_changes")
    )
    return Store(spark, store_root).table("snapshots/players").replace(versions_df)


def record_field_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the metrics that each write changed, including values that it silently dropped."""
    return changes.detect_field_changes(read_table(spark, inputs, "record_changes"))
