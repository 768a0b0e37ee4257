"""Change data capture (CDC) operators: latest changes, snapshots, versions and field-level diffs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, row_number, struct, xxhash64

from careerlake.functions.times import week_start
from careerlake.functions.values import finite_sql
from careerlake.operators.joins import lookup
from careerlake.operators.ranking import get_latest_rows
from careerlake.operators.windows import SplitWindow, previous_non_null, collapse_runs
from careerlake.schemas import METRICS, RECORD_FIELDS, RECORD_TYPES

CHANGE_ORDER = ["changed_at", "change_id"]


def writes(changes: DataFrame) -> DataFrame:
    return changes.filter("NOT deleted")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each player's latest change as a bronze batch, with `changed_at` as `scraped_at`."""
    latest_changes = get_latest_rows(
        changes.drop("received_at"), ["player_id"], CHANGE_ORDER
    )
    return latest_changes.withColumnRenamed("changed_at", "scraped_at")


def drop_superseded_changes(latest_changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Drop rows from `get_latest_changes` whose player already has a later change in `applied`."""
    order_key = "struct(scraped_at, change_id)"
    applied_keys = applied.dropna(subset="change_id").selectExpr(
        "player_id AS id", f"{order_key} AS applied"
    )
    return latest_changes.join(
        applied_keys, expr(f"player_id = id AND applied > {order_key}"), "left_anti"
    )


def fingerprint(changes: DataFrame) -> str:
    """Return a hash of the batch's change IDs that is unaffected by row order and duplicates."""
    id_hash = xxhash64("change_id").cast("decimal(38, 0)")
    hash_sum = (
        changes.select("change_id").distinct().agg(F.sum(id_hash)).first()[0] or 0
    )
    return f"{int(hash_sum) & (2**64 - 1):016x}"


def get_arrival_weeks(changes: DataFrame) -> DataFrame:
    """Return `week_start` and a 1-based `week` for each refresh week in which a change arrived."""
    weeks = changes.select(week_start("received_at")).distinct()
    # An unpartitioned window is safe here because there is only one row per week.
    return weeks.withColumn("week", row_number().over(Window.orderBy("week_start")))


def build_weekly_snapshots(
    records: DataFrame, changes: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Snapshot all records at the end of each `week` from `get_arrival_weeks`. Week 0 is `records`.

    The log is first reduced to one change per player and week, so window partitions stay small even
    for frequently updated players. Late-arriving changes that are already superseded are ignored.
    """
    changes_with_week = lookup(
        changes.select("*", week_start("received_at")), weeks, ["week_start"]
    )
    columns = ["week", *CHANGE_ORDER, "deleted", *RECORD_FIELDS]
    events = get_latest_rows(
        changes_with_week.select(columns), ["player_id", "week"], CHANGE_ORDER
    ).unionByName(
        records.selectExpr("0 AS week", "false AS deleted", *RECORD_FIELDS),
        allowMissingColumns=True,
    )
    player_window = Window.partitionBy("player_id").orderBy("week")
    order_key = struct(*CHANGE_ORDER)
    return (
        events.withColumn(
            "takes_effect", order_key == F.max(order_key).over(player_window)
        )
        .filter("takes_effect")
        .withColumn(
            "until", lead("week", default=weeks.count() + 1).over(player_window)
        )
        .filter("NOT deleted")
        .selectExpr("explode(sequence(week, until - 1)) AS week", *RECORD_FIELDS)
    )


def build_record_versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per interval in which a player's record was unchanged."""
    tracked_cols = [
        "deleted",
        *(field for field in RECORD_FIELDS if field != "player_id"),
    ]
    # Adding zero normalizes -0.0 to 0.0, so the result is the same whichever duplicate is kept.
    normalized_doubles = {
        name: col(name) + 0.0
        for name, dtype in RECORD_TYPES.items()
        if dtype == "double"
    }
    window = SplitWindow(changes, ["player_id"], CHANGE_ORDER)
    deduplicated = window.distinct(
        changes.drop("received_at").withColumns(normalized_doubles)
    )
    states = deduplicated.withColumn("state", struct(*tracked_cols)).drop(*tracked_cols)
    versions = collapse_runs(
        window, states, "state", "changed_at", counted=~col("state.deleted")
    )
    return versions.select("*", "state.*").selectExpr(
        *RECORD_FIELDS,
        "run_no AS version_no",
        "changed_at AS valid_from",
        "ended_at AS valid_to",
        "ended_at IS NULL AS is_current",
        "run_rows AS writes",
    )


def detect_field_changes(changes: DataFrame) -> DataFrame:
    """Return one row per metric that differs between a write and the player's previous write."""
    upserts = writes(changes)
    metrics_sql = ", ".join(f"{finite_sql(metric)} AS {metric}" for metric in METRICS)
    metric_values = (
        upserts.selectExpr("player_id", *CHANGE_ORDER, *METRICS)
        .distinct()
        .selectExpr("player_id", *CHANGE_ORDER, f"struct({metrics_sql}) AS new")
    )
    window = SplitWindow(upserts, ["player_id"], CHANGE_ORDER)
    changed_rows = window.over(metric_values, old=previous_non_null(col("new"))).filter(
        "old != new"
    )
    diffs = changed_rows.selectExpr(
        "change_id", "player_id", *map(_metric_change_sql, METRICS)
    )
    return (
        diffs.unpivot(["change_id", "player_id"], list(METRICS), "metric", "change")
        .select("change_id", "metric", "player_id", "change.*")
        .filter("kind IS NOT NULL")
    )


def _metric_change_sql(metric: str) -> str:
    old, new = f"old.{metric}", f"new.{metric}"
    kind_sql = f"""CASE WHEN {new} <=> {old} THEN NULL WHEN {new} IS NULL THEN 'lost'
        WHEN {old} IS NULL THEN 'gained' WHEN {new} > {old} THEN 'up' ELSE 'down' END"""
    values_sql = f"double({old}) AS old_value, double({new}) AS new_value"
    return f"struct({values_sql}, {kind_sql} AS kind) AS {metric}"
