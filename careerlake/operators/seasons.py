"""Season-level analytics: per-season normalization, peak versus longevity, and team context."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    stddev_pop,
)

from careerlake.functions.values import DECIMALS, finite_sql, matching_condition_names
from careerlake.operators.joins import lookup
from careerlake.operators.ranking import top_k
from careerlake.operators.windows import SplitWindow, sum_after, sum_before

LINE_KEY = ["player_id", "season", "team_id"]
TEAM_SEASON_KEY = ["team_id", "season"]
BOX_SCORE_STATS = ("pts_per_g", "trb_per_g", "ast_per_g")

PEAK_YEARS = 5
NUM_LEADERS = 10

# A season with a standard deviation below this is treated as constant and gets z-scores of 0.
MIN_STDDEV = 1e-9


def _weighted_mean_sql(stat: str, weight: str) -> str:
    return f"sum({weight} * {stat}) / sum(nvl2({stat}, {weight}, NULL))"


# Maps each career metric to its SQL aggregate over stat lines. `minutes` is `mp` if positive, else null.
CAREER_AGGREGATES = {
    "games_played": "sum(g)",
    "points_per_game": _weighted_mean_sql("pts_per_g", "g"),
    "rebounds_per_game": _weighted_mean_sql("trb_per_g", "g"),
    "assists_per_game": _weighted_mean_sql("ast_per_g", "g"),
    "true_shooting_pct": _weighted_mean_sql("ts_pct", "minutes"),
    "player_efficiency_rating": _weighted_mean_sql("per", "minutes"),
    "box_plus_minus": _weighted_mean_sql("bpm", "minutes"),
    "win_shares": "sum(ws)",
    "win_shares_per_48": "48 * sum(nvl2(minutes, ws, NULL)) / sum(nvl2(ws, minutes, NULL))",
    "value_over_replacement": "sum(vorp)",
}


def deduplicate_lines(lines: DataFrame, *stats: str) -> DataFrame:
    """Select the line key and `stats`, replace NaN and infinities with null, and drop duplicates."""
    return lines.selectExpr(
        *LINE_KEY, *(f"{finite_sql(s)} AS {s}" for s in stats)
    ).distinct()


def season_zscores(
    lines: DataFrame, stats: Sequence[str] = BOX_SCORE_STATS
) -> DataFrame:
    """Compute each stat's games-weighted mean per player and season, and its `z` within the season."""
    mean_exprs = (
        f"""struct(sum(nvl2({stat}, g, NULL)) AS games,
            sum(g * {stat}) / sum(nvl2({stat}, g, NULL)) AS stat_value) AS {stat}"""
        for stat in stats
    )
    player_stats = (
        deduplicate_lines(lines.filter("g > 0"), "g", *stats)
        .groupBy("player_id", "season")
        .agg(*map(expr, mean_exprs))
        .unpivot(["player_id", "season"], list(stats), "stat", "figures")
        .select("player_id", "season", "stat", "figures.*")
        .filter("games IS NOT NULL")
    )
    season_stats = player_stats.groupBy("season", "stat").agg(
        avg("stat_value").alias("mean"), stddev_pop("stat_value").alias("spread")
    )
    z = f"IF(spread < {MIN_STDDEV}, 0, (stat_value - mean) / spread) AS z"
    return lookup(player_stats, season_stats, ["season", "stat"]).selectExpr(
        *player_stats.columns, z
    )


def _win_shares_by_season(lines: DataFrame) -> DataFrame:
    """Sum win shares per player and season, which keeps per-player window partitions small."""
    valid_lines = deduplicate_lines(lines, "ws").filter("ws IS NOT NULL")
    return valid_lines.groupBy("player_id", "season").agg(F.sum("ws").alias("ws"))


def peak_vs_longevity(lines: DataFrame, years: int = PEAK_YEARS) -> DataFrame:
    """Compare each player's best window of `years` calendar years with their career win shares."""
    window = Window.partitionBy("player_id").orderBy(col("season").cast("bigint"))
    rolling_ws = F.round(F.sum("ws").over(window.rangeBetween(0, years - 1)), DECIMALS)
    careers = (
        _win_shares_by_season(lines)
        .withColumn("stretch_ws", rolling_ws)
        .groupBy("player_id")
        .agg(
            count("*").alias("seasons"),
            F.round(F.sum("ws"), DECIMALS).alias("career_ws"),
            expr("min_by(season, struct(-stretch_ws, season)) AS peak_start"),
            F.max("stretch_ws").alias("peak_ws"),
        )
    )
    return careers.withColumn(
        "peak_share", expr("IF(career_ws > 0, peak_ws / career_ws, NULL)")
    )


def compute_all_time_leaders(
    lines: DataFrame, num_leaders: int = NUM_LEADERS
) -> DataFrame:
    """Return the leaders in cumulative win shares after each season, including retired players.

    A running total is valid from one of the player's seasons `until` their next. Totals with the
    same interval compete in the same seasons, so only each interval's top rows are exploded by season.
    """
    season_ws = _win_shares_by_season(lines)
    career_window = Window.partitionBy("player_id").orderBy("season")
    running_totals = season_ws.select(
        "player_id",
        col("season").alias("since"),
        lead("season").over(career_window).alias("until"),
        F.round(F.sum("ws").over(career_window), DECIMALS).alias("career_ws"),
    )
    order_by = [-col("career_ws"), "player_id"]
    all_seasons = (
        lines.filter(f"{finite_sql('ws')} IS NOT NULL")
        .agg(collect_set("season"))
        .scalar()
    )
    in_interval = "season -> season >= since AND (until IS NULL OR season < until)"
    candidates = (
        top_k(running_totals, ["since", "until"], order_by, num_leaders)
        .withColumn("calendar", all_seasons)
        .withColumn("season", explode(expr(f"filter(calendar, {in_interval})")))
    )
    return top_k(
        candidates.drop("place"), ["season"], order_by, num_leaders
    ).selectExpr(
        "season", "place", "player_id", "career_ws", "season = since AS played"
    )


def teammate_context(lines: DataFrame) -> DataFrame:
    """Compute teammate efficiency and the player's share of team points for each stat line.

    Teammate totals are the sums over the team's lines before and after the player's own. This avoids
    a self-join, and an outlier in the player's own line cannot add rounding error to those totals.
    """
    line_totals = deduplicate_lines(lines, "g", "mp", "pts_per_g", "per").selectExpr(
        *LINE_KEY,
        "IF(mp > 0 AND per IS NOT NULL, mp, 0) AS minutes",
        "IF(mp > 0 AND per IS NOT NULL, mp * per, 0) AS production",
        "IF(g >= 0 AND pts_per_g >= 0, g * pts_per_g, NULL) AS points",
    )
    measures = ("lines", "minutes", "production", "points")
    window_sums = {
        f"{measure}_{suffix}": sum_fn(col(measure))
        for suffix, sum_fn in (("before", sum_before), ("after", sum_after))
        for measure in measures
    }
    team_window = SplitWindow(lines, TEAM_SEASON_KEY, ["player_id"])
    teammate_totals = team_window.over(
        line_totals.withColumn("lines", lit(1)), **window_sums
    ).withColumns(
        {
            f"other_{measure}": expr(f"{measure}_before + {measure}_after")
            for measure in measures
        }
    )
    return teammate_totals.selectExpr(
        *LINE_KEY,
        "other_lines AS teammates",
        "try_divide(other_production, other_minutes) AS teammate_per",
        "try_divide(points, points + other_points) AS points_share",
    )


def completed_careers(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every player in either table, filling missing career metrics from their stat lines.

    A stored value is kept even if implausible, unless it is NaN or infinite. `filled_fields` lists
    the metrics that were filled.
    """
    stats = ("g", "mp", *BOX_SCORE_STATS, "ts_pct", "per", "bpm", "ws", "vorp")
    masked_lines = lines.withColumns(
        {stat: expr(f"IF(g > 0, {stat}, NULL)") for stat in stats}
    )
    derived = (
        deduplicate_lines(masked_lines, *stats)
        .withColumn("minutes", expr("IF(mp > 0, mp, NULL)"))
        .groupBy("player_id")
        .agg(
            *(
                expr(sql).alias(f"derived_{name}")
                for name, sql in CAREER_AGGREGATES.items()
            )
        )
    )
    stored = records.selectExpr(
        "player_id",
        "true AS has_record",
        *(f"{finite_sql(m)} AS {m}" for m in CAREER_AGGREGATES),
    )
    filled_fields = matching_condition_names(
        {m: f"{m} IS NULL AND derived_{m} IS NOT NULL" for m in CAREER_AGGREGATES}
    )
    return stored.join(derived, "player_id", "full").select(
        "player_id",
        isnotnull("has_record").alias("has_record"),
        *(
            coalesce(metric, f"derived_{metric}").alias(metric)
            for metric in CAREER_AGGREGATES
        ),
        array_join(filled_fields, ",").alias("filled_fields"),
    )
