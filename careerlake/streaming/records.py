"""Streaming jobs over the record change log: CDC merge, validation, leaderboards and freshness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr, lag, lit

from careerlake.functions.times import WEEK_SECONDS, week_start
from careerlake.operators import changes, quality, warehouse
from careerlake.operators.ranking import top_k
from careerlake.operators.standings import GROUP_TOP_N
from careerlake.schemas import INPUT_SCHEMAS
from careerlake.sources.inputs import Inputs, read_stream, read_table
from careerlake.sources.store import Store
from careerlake.streaming.runner import (
    cached,
    ignore_batch_id,
    deduplicate_stream,
    run_stream,
)

WRITE_SCHEMA = INPUT_SCHEMAS["record_changes"]
QUARANTINE_SCHEMA = f"{WRITE_SCHEMA}, failed_rules array<string>"

# Count column -> SQL predicate for the writes that it counts.
WEEKLY_COUNTS = {
    "writes": "true",
    "bad_id": "array_contains(failed_rules, 'player_id_format')",
    "bad_true_shooting": "array_contains(failed_rules, 'true_shooting_range')",
    "bad_box_plus_minus": "array_contains(failed_rules, 'box_plus_minus_range')",
    "quarantined": f"NOT {quality.IS_VALID}",
}
WEEKS_SCHEMA = "week_start timestamp_ntz, last_batch bigint, " + ", ".join(
    f"{name} bigint" for name in WEEKLY_COUNTS
)

CANDIDATE_SCHEMA = "player_id string, era int, win_shares double"
LEADERBOARD_SCHEMA = "era int, place int, player_id string, win_shares double"
FRESH_PERIOD_SCHEMA = "player_id string, spell_start timestamp_ntz, fresh_until timestamp_ntz, writes bigint"
_FRESHNESS_INTERVAL = f"INTERVAL {WEEK_SECONDS} SECONDS"


def stream_bronze_changes(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Merge a stream of writes and deletes into the bronze layer.

    The streaming state holds each player's latest change, including tombstones, so an out-of-order
    write neither overwrites a newer record nor restores a deleted one.
    """
    store = Store(spark, store_root)
    bronze = store.bronze(initial=read_table(spark, inputs, "bronze_players"))
    latest = changes.get_latest_changes(
        read_stream(spark, inputs, "record_changes", files_per_batch)
    )
    run_stream(
        latest,
        store,
        "bronze_changes",
        ignore_batch_id(bronze.merge),
        every,
        keep_versions,
    )
    return bronze.read()


def stream_validation(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Validate writes as they arrive, and count each week's violations by rule.

    Valid writes are appended to `validated/writes`, and invalid ones to `quarantine/writes` with
    their failed rules. The counts are stored in `monitoring/validation`.
    """
    store = Store(spark, store_root)
    valid_log = store.batch_log("validated/writes", WRITE_SCHEMA)
    quarantine_log = store.batch_log("quarantine/writes", QUARANTINE_SCHEMA)
    weekly_counts = store.table("monitoring/validation", WEEKS_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(quality.with_failed_rules(batch)) as checked:
            valid_log.append(quality.filter_valid_rows(checked), batch_id)
            quarantine_log.append(quality.filter_invalid_rows(checked), batch_id)
            weekly_counts.replace(
                _merge_weekly_counts(weekly_counts.read(), checked, batch_id)
            )

    writes = changes.writes(
        read_stream(spark, inputs, "record_changes", files_per_batch)
    )
    unique_writes = deduplicate_stream(writes, ["change_id"])
    run_stream(unique_writes, store, "validation", write_batch, every, keep_versions)
    return weekly_counts.read().drop("last_batch")


def _merge_weekly_counts(
    counts: DataFrame, checked: DataFrame, batch_id: int
) -> DataFrame:
    """Add a batch to the weekly counts, using `last_batch` to make replays idempotent."""
    increments = checked.select(
        week_start("changed_at"),
        lit(batch_id).cast("bigint").alias("last_batch"),
        *(
            expr(f"bigint({predicate}) AS {name}")
            for name, predicate in WEEKLY_COUNTS.items()
        ),
    )
    pending = increments.join(
        counts.filter(col("last_batch") >= batch_id), "week_start", "left_anti"
    )
    sums = (F.sum(name).alias(name) for name in WEEKLY_COUNTS)
    last_batch = F.max("last_batch").alias("last_batch")
    return counts.unionByName(pending).groupBy("week_start").agg(last_batch, *sums)


def stream_era_leaders(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    places: int = GROUP_TOP_N,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Publish each era's leaders in win shares to `gold/era_leaders` after every batch.

    Updates are usually incremental: changed rows are ranked against the current leaders only. An
    era is recomputed from all its candidates only when one of its leaders has changed, since that
    player may drop off the leaderboard.
    """
    store = Store(spark, store_root)
    candidates = store.keyed_table(
        "gold/era_contenders", CANDIDATE_SCHEMA, ["player_id"]
    )
    leaderboards = store.table("gold/era_leaders", LEADERBOARD_SCHEMA)

    def publish_leaders(players: DataFrame) -> None:
        leaderboards.replace(
            top_k(players, ["era"], [-col("win_shares"), "player_id"], places)
        )

    def write_batch(batch: DataFrame, _: int) -> None:
        changed = candidates.merge(batch)
        leaders = leaderboards.read().drop("place")
        # Safe to collect: at most `warehouse.MAX_ERAS` values.
        (stale_eras,) = (
            leaders.join(changed, "player_id", "semi").agg(collect_set("era")).first()
        )
        is_stale = col("era").isin(stale_eras)
        incremental = leaders.unionByName(changed.filter("NOT deleted").drop("deleted"))
        publish_leaders(
            incremental.filter(~is_stale).unionByName(
                candidates.read().filter(is_stale)
            )
        )

    if not leaderboards.exists():
        initial = read_table(spark, inputs, "bronze_players").withColumn(
            "deleted", lit(False)
        )
        publish_leaders(
            candidates.replace(
                _to_leaderboard_candidates(initial)
                .filter("NOT deleted")
                .drop("deleted")
            )
        )
    stream = read_stream(spark, inputs, "record_changes", files_per_batch)
    latest = changes.get_latest_changes(
        _to_leaderboard_candidates(stream, *changes.CHANGE_ORDER)
    )
    run_stream(latest, store, "era_leaders", write_batch, every, keep_versions)
    return leaderboards.read()


def _to_leaderboard_candidates(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each record's era and win shares, marking it `deleted` if either is null."""
    silver = warehouse.to_silver(records, kept=["deleted", *extra_columns])
    deleted_expr = "deleted OR era IS NULL OR win_shares IS NULL AS deleted"
    return silver.selectExpr(
        "player_id", "era", "win_shares", deleted_expr, *extra_columns
    )


def stream_fresh_spells(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Maintain `monitoring/fresh_spells`: periods when a player's data was at most a week old.

    Writes in the same week always belong to the same period, so the stream pre-aggregates them to
    one row per player and week. Sessionizing those rows keeps the cost bounded for hot keys.
    """
    store = Store(spark, store_root)
    columns = ["change_id", "changed_at", "deleted", "player_id"]
    writes = changes.writes(
        read_stream(spark, inputs, "record_changes", files_per_batch, columns)
    )
    weekly = (
        deduplicate_stream(writes, ["change_id"])
        .groupBy("player_id", week_start("changed_at"))
        .agg(
            F.min("changed_at").alias("first_at"),
            F.max("changed_at").alias("last_at"),
            count("*").alias("writes"),
        )
    )
    weekly_table = store.keyed_table(
        "monitoring/write_weeks", weekly.schema.toDDL(), ["player_id", "week_start"]
    )
    periods = store.keyed_table(
        "monitoring/fresh_spells", FRESH_PERIOD_SCHEMA, ["player_id"]
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        updated = weekly_table.upsert(batch)
        periods.upsert(
            _merge_fresh_periods(
                weekly_table.read().join(updated, "player_id", "left_semi")
            )
        )

    run_stream(weekly, store, "fresh_spells", write_batch, every, keep_versions)
    return periods.read()


def _merge_fresh_periods(weekly: DataFrame) -> DataFrame:
    player_window = Window.partitionBy("player_id").orderBy("week_start")
    prev_fresh_until = lag(expr(f"last_at + {_FRESHNESS_INTERVAL}")).over(player_window)
    return (
        weekly.withColumn("follows_gap", col("first_at") > prev_fresh_until)
        .withColumn("spell", count_if("follows_gap").over(player_window))
        .groupBy("player_id", "spell")
        .agg(
            F.min("first_at").alias("spell_start"),
            expr(f"max(last_at) + {_FRESHNESS_INTERVAL} AS fresh_until"),
            F.sum("writes").alias("writes"),
        )
        .drop("spell")
    )
