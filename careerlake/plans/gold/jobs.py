"""Scheduled and end-to-end jobs that publish scores to the gold layer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careerlake.functions.times import DEFAULT_AS_OF, timestamp_ntz_literal
from careerlake.operators import (
    changes,
    extraction,
    quality,
    scoring,
    standings,
    warehouse,
)
from careerlake.operators.extraction import BASE_URL
from careerlake.operators.joins import lookup
from careerlake.operators.ranking import rank_by_score
from careerlake.operators.scoring import BASELINE
from careerlake.plans.common import read_scored, read_weights
from careerlake.sources.inputs import Inputs, read_pages, read_table, read_tables
from careerlake.sources.scratch import materialize
from careerlake.sources.store import Store
from careerlake.sources.tables import CSV, PARQUET

DELETION_SCHEMA = "player_id string, scraped_at timestamp_ntz, change_id bigint"

EXTRACT_COLUMNS = (
    "player_id",
    "name",
    "position",
    "era",
    "games_played",
    "points_per_game",
    "win_shares",
    "championships",
    "score",
)


def _score_and_rank(silver: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    return rank_by_score(
        scoring.with_scores(silver, weights).select("player_id", "era", "score")
    )


def weekly_refresh(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    scenario: str = BASELINE,
) -> DataFrame:
    """Merge `record_changes` into bronze, rebuild silver and scores, and return rank changes.

    A late change, older than one already applied to the same player, is ignored so that it cannot
    overwrite a newer record or restore a deleted one. The players are snapshotted before bronze is
    modified. If this batch was also the last one merged, as on a retry after an interruption, the
    snapshot is reused and the rank changes are identical. `gold/standings` is replaced only after
    the new standings are fully written.
    """
    store = Store(spark, store_root)
    weights = read_weights(spark, inputs, scenario)
    bronze = store.bronze(initial=read_table(spark, inputs, "bronze_players"))
    tombstone_table = store.keyed_table(
        "snapshots/deletions", DELETION_SCHEMA, ["player_id"]
    )
    batch = read_table(spark, inputs, "record_changes")
    batch_tag = changes.fingerprint(batch)
    snapshot = store.table("snapshots/before_refresh")

    if not (
        bronze.versions.newest_is_tagged(batch_tag)
        and snapshot.versions.newest_is_tagged(batch_tag)
    ):
        snapshot.replace(warehouse.to_silver(bronze.read()), batch_tag)
        tombstones = tombstone_table.read()
        applied = tombstones.union(bronze.read().select(tombstones.columns))
        pending = materialize(
            changes.drop_superseded_changes(changes.get_latest_changes(batch), applied),
            "due",
        )
        tombstone_table.upsert(pending.filter("deleted"))
        bronze.merge(pending, batch_tag)

    silver = store.silver().replace(warehouse.to_silver(bronze.read()))
    rank_changes = standings.movements(
        _score_and_rank(silver, weights), _score_and_rank(snapshot.read(), weights)
    )
    return store.table("gold/standings").replace(rank_changes)


def backfill_ranking_history(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    scenario: str = BASELINE,
) -> DataFrame:
    """Replay the change log as it arrived, and keep each week's ranking in `gold/ranking_history`.

    Each week is scored on its own, as a `weekly_refresh` at its end would have, but all weeks are
    computed at once. The table is replaced as a whole, and no other is touched.
    """
    records, change_log = read_tables(spark, inputs, "bronze_players", "record_changes")
    weeks = materialize(changes.get_arrival_weeks(change_log), "weeks")
    silver = warehouse.to_silver(
        changes.build_weekly_snapshots(records, change_log, weeks), kept=["week"]
    )
    scores = scoring.score_within_groups(
        silver, "week", read_weights(spark, inputs, scenario)
    )
    ranks = materialize(rank_by_score(scores, ["week"]), "weekly-places")
    rank_changes = standings.movements(
        ranks, ranks.withColumn("week", col("week") + 1), ["week"]
    )
    history = lookup(rank_changes, weeks, ["week"], "inner").select(
        "week_start", *rank_changes.columns[1:]
    )
    return Store(spark, store_root).table("gold/ranking_history").replace(history)


def pages_to_leaderboard(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    scenario: str = BASELINE,
    base_url: str = BASE_URL,
    scraped_at: str = DEFAULT_AS_OF,
    places: int = standings.OVERALL_TOP_N,
) -> DataFrame:
    """Process saved pages through bronze, silver and gold, and return the all-time leaderboard.

    Valid records are upserted into bronze, leaving other players' records in place. Only this
    run's valid records are cleaned and scored; invalid records go to `quarantine/players`. `scores`
    and `leaderboard` are published as one release of `gold/rankings`, only if all scores are in
    range.
    """
    store = Store(spark, store_root)
    roster = read_table(spark, inputs, "roster")
    records = extraction.player_records(roster, read_pages(spark, inputs), base_url)
    timestamped = records.withColumn("scraped_at", timestamp_ntz_literal(scraped_at))
    checked = materialize(quality.with_failed_rules(timestamped), "checked")

    store.table("quarantine/players").replace(quality.filter_invalid_rows(checked))
    store.bronze().upsert(quality.filter_valid_rows(checked))
    silver = store.silver().replace(
        warehouse.to_silver(quality.filter_valid_rows(checked))
    )
    scored = scoring.with_scores(silver, read_weights(spark, inputs, scenario))
    scored = scored.select("player_id", "name", "era", "score")

    with store.release("gold/rankings").create() as release_dir:
        scores = PARQUET.write(scored, f"{release_dir}/scores")
        if invalid_rows := scores.filter(f"NOT {quality.SCORE_RULE}").take(5):
            raise quality.QualityError(
                f"Scores must lie within 0 to 100: {invalid_rows}"
            )
        top_players = standings.get_top_players(scores, places)
        leaderboard = top_players.select("player_id", "place", "name", "era", "score")
        return PARQUET.write(leaderboard, f"{release_dir}/leaderboard")


def dashboard_extract(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    scenario: str = BASELINE,
) -> DataFrame:
    """Write the scored players to `gold/dashboard_extract` as CSV and return the rows read back."""
    scores = read_scored(spark, inputs, scenario).select(*EXTRACT_COLUMNS)
    extract_table = Store(spark, store_root).table(
        "gold/dashboard_extract", file_format=CSV
    )
    return extract_table.replace(rank_by_score(scores, ["era"], name="era_place"))
