"""Silver layer transformations, the star schema built on them, and shared report measures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from careerlake.functions.values import finite_sql
from careerlake.schemas import AWARDS, DOUBLE_METRICS, METRICS

YEARS_ACTIVE_PATTERN = r"\A[0-9]{4}-(?:[0-9]{4}|Present)\z"

# An era is the decade of a four-digit year, so a table with one row per era is safe to broadcast.
MAX_ERAS = 1000

PLAYER_ATTRIBUTES = ("name", "position", "start_year", "end_year", "is_active")

_PLAYED_FILTER = "FILTER (WHERE games_played > 0)"
MEASURES = {
    "players": "count(*)",
    "active_players": "count_if(is_active)",
    "games": "try_sum(greatest(games_played, 0))",
    "points_per_game": (
        f"sum(games_played * points_per_game) {_PLAYED_FILTER}"
        f" / sum(nvl2(points_per_game, double(games_played), NULL)) {_PLAYED_FILTER}"
    ),
    "mean_efficiency": "avg(player_efficiency_rating)",
    "championships": "try_sum(championships)",
    "mvp_awards": "try_sum(mvp_awards)",
}
GRAINS = {
    "all": (),
    "era": ("era",),
    "position": ("position",),
    "era_position": ("era", "position"),
}


def to_silver(
    records_df: DataFrame, kept: Sequence[str] = ("scraped_at",)
) -> DataFrame:
    """Set non-finite metrics to null, fill missing awards with 0, and parse `years_active`."""
    valid_years = expr(
        f"IF(years_active RLIKE r'{YEARS_ACTIVE_PATTERN}', years_active, NULL)"
    )
    return records_df.withColumn("years", valid_years).selectExpr(
        "player_id",
        "name",
        "position",
        "games_played",
        *(f"{finite_sql(metric)} AS {metric}" for metric in DOUBLE_METRICS),
        *(f"nvl({award}, 0) AS {award}" for award in AWARDS),
        "int(left(years, 4)) AS start_year",
        "try_cast(substring(years, 6) AS int) AS end_year",
        "endswith(years, 'Present') AS is_active",
        "int(left(years, 3)) * 10 AS era",
        *kept,
    )


def unpivot_metrics(
    players_df: DataFrame,
    id_cols: Sequence[str],
    metrics: Sequence[str] = METRICS,
    value_col: str = "value",
) -> DataFrame:
    """Unpivot to one row per player and `metric`, with values cast to double."""
    cast_df = players_df.selectExpr(
        *id_cols, *(f"double({metric}) AS {metric}" for metric in metrics)
    )
    return cast_df.unpivot(list(id_cols), list(metrics), "metric", value_col)


def dim_player(silver_df: DataFrame) -> DataFrame:
    return silver_df.select("player_id", *PLAYER_ATTRIBUTES)


def dim_era(silver_df: DataFrame) -> DataFrame:
    era_counts_df = silver_df.filter("era IS NOT NULL").groupBy("era").count()
    return era_counts_df.selectExpr(
        "era", "era || 's' AS era_label", "count AS era_players"
    )


def fact_career(silver_df: DataFrame) -> DataFrame:
    return silver_df.selectExpr("player_id", "era", *METRICS)


def star_join(
    facts_df: DataFrame, players_df: DataFrame, eras_df: DataFrame
) -> DataFrame:
    """Join the career facts to the player and era dimensions, keeping players without an era.

    The era dimension is broadcast, as it has at most `MAX_ERAS` rows.
    """
    joined_df = facts_df.join(players_df, "player_id").join(
        broadcast(eras_df), "era", "left"
    )
    return joined_df.selectExpr(
        "player_id", *PLAYER_ATTRIBUTES, *eras_df.columns, *METRICS
    )


def aggregate_by_grain(
    silver_df: DataFrame,
    measures: Mapping[str, str] = MEASURES,
    grains: Mapping[str, Sequence[str]] = GRAINS,
) -> DataFrame:
    """Aggregate every measure at every named `grain` in one pass, using grouping sets."""
    group_cols = list(
        dict.fromkeys(column for grain in grains.values() for column in grain)
    )

    def get_grouping_id(grain: Sequence[str]) -> int:
        return sum(
            2**bit
            for bit, column in enumerate(reversed(group_cols))
            if column not in grain
        )

    when_clauses = " ".join(
        f"WHEN {get_grouping_id(grain)} THEN '{name}'" for name, grain in grains.items()
    )
    aggregated_df = silver_df.groupingSets(
        [list(grain) for grain in grains.values()], *group_cols
    ).agg(
        expr(f"CASE grouping_id() {when_clauses} END AS grain"),
        *(expr(measure).alias(name) for name, measure in measures.items()),
    )
    return aggregated_df.select("grain", *group_cols, *measures)
