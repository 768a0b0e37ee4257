"""Cross-era player ratings based on overlapping careers and the teammate graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from careerlake.operators.joins import lookup
from careerlake.operators.matrices import sum_over_batches
from careerlake.operators.seasons import TEAM_SEASON_KEY, deduplicate_lines
from careerlake.operators.windows import SplitWindow, sum_before
from careerlake.sources.scratch import RollingCheckpoint, materialize

ITERATIONS = 20
DAMPING = 0.85
RATE_MINUTES = 36

# Up to this many seasons, the season overlap matrix takes at most 2 MB.
MAX_MATRIX_SEASONS = 512


def fit_season_adjusted_scoring(
    lines: DataFrame,
    iterations: int = ITERATIONS,
    max_matrix_seasons: int = MAX_MATRIX_SEASONS,
) -> tuple[DataFrame, DataFrame]:
    """Decompose points per 36 minutes into a per-player level and a per-season effect.

    Uses alternating least squares: each iteration fits the levels given the effects, then the
    effects given the levels, as minutes-weighted means. Returns the players with `raw_rate` and
    `adjusted_rate`, and the seasons with their `effect`.
    """
    scaled_points = F.sum(RATE_MINUTES * col("pts_per_g") * col("g"))
    player_seasons = materialize(
        deduplicate_lines(lines, "g", "mp", "pts_per_g")
        .filter("g > 0 AND mp > 0 AND pts_per_g IS NOT NULL")
        .groupBy("player_id", "season")
        .agg(F.sum("mp").alias("minutes"), scaled_points.alias("scored")),
        "stints",
    )
    distinct_seasons = (
        player_seasons.select("season")
        .distinct()
        .limit(max_matrix_seasons + 1)
        .toArrow()
    )
    if len(distinct_seasons) <= max_matrix_seasons:
        seasons = np.sort(distinct_seasons["season"].to_numpy())
        prev_effects, effects = _fit_effects_by_matrix(
            player_seasons, seasons, iterations
        )
    else:
        prev_effects, effects = _fit_effects_by_joins(player_seasons, iterations)
    return _fit_player_levels(player_seasons, prev_effects), effects


def _fit_player_levels(player_seasons: DataFrame, effects: DataFrame) -> DataFrame:
    return (
        lookup(player_seasons, effects, ["season"])
        .groupBy("player_id")
        .agg(
            expr("sum(minutes) AS minutes"),
            expr("sum(scored) / sum(minutes) AS raw_rate"),
            expr("sum(scored - minutes * effect) / sum(minutes) AS adjusted_rate"),
        )
    )


def _fit_effects_by_matrix(
    player_seasons: DataFrame, seasons: np.ndarray, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Return the season effects before and after the last iteration, in one pass over the players.

    Each iteration is linear in the effects: `minutes * new = residual + overlap @ old`, where
    `overlap` measures how much two seasons share players and `residual` is what a season's players
    scored above their career rates. Both are sums over players, so they are computed only once.
    """

    def compute_overlap_and_residual(batch: pa.RecordBatch) -> np.ndarray:
        careers = batch["career"]
        season, minutes, scaled_points = (
            field.to_numpy() for field in careers.flatten().flatten()
        )
        indices = careers.value_parent_indices().to_numpy(), np.searchsorted(
            seasons, season
        )
        minutes_matrix, points_matrix = np.zeros((2, len(careers), len(seasons)))
        minutes_matrix[indices], points_matrix[indices] = minutes, scaled_points
        shares = minutes_matrix / minutes_matrix.sum(axis=1, keepdims=True)
        return np.vstack(
            [
                minutes_matrix.T @ shares,
                points_matrix.sum(axis=0) - points_matrix.sum(axis=1) @ shares,
            ]
        )

    career = expr("collect_list(struct(season, minutes, scored)) AS career")
    careers = player_seasons.groupBy("player_id").agg(career).select("career")
    sums = sum_over_batches(
        careers, (len(seasons) + 1, len(seasons)), compute_overlap_and_residual
    )
    overlap, residual = sums[:-1], sums[-1]
    prev_effects = effects = np.zeros(len(seasons))
    for _ in range(iterations):
        prev_effects = effects
        effects = (residual + overlap @ effects) / overlap.sum(axis=1)

    def to_dataframe(values: np.ndarray) -> DataFrame:
        return player_seasons.sparkSession.createDataFrame(
            pa.table({"season": seasons, "effect": values})
        )

    return to_dataframe(prev_effects), to_dataframe(effects)


def _fit_effects_by_joins(
    player_seasons: DataFrame, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Fit the same effects with joins, for any number of seasons, at two passes per iteration."""
    prev_effects = effects = (
        player_seasons.select("season").distinct().withColumn("effect", lit(0.0))
    )
    effect_expr = expr("sum(scored - minutes * adjusted_rate) / sum(minutes) AS effect")
    for _ in range(iterations):
        levels = _fit_player_levels(player_seasons, effects).select(
            "player_id", "adjusted_rate"
        )
        new_effects = (
            lookup(player_seasons, levels, ["player_id"])
            .groupBy("season")
            .agg(effect_expr)
        )
        prev_effects = effects
        effects = materialize(new_effects, "effects")
    return prev_effects, effects


def compute_teammate_pagerank(
    lines: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Run PageRank on a graph with an edge (vote) from each player to every more efficient teammate.

    The edges are never materialized. With a team sorted by efficiency, a stat line's inflow is a
    running sum over the preceding lines, so the cost scales with a team's lines rather than its pairs.
    """
    valid_lines = (
        deduplicate_lines(lines, "mp", "per")
        .filter("mp > 0 AND per IS NOT NULL")
        .drop("mp")
    )
    vote_rows = materialize(_build_vote_rows(valid_lines), "ballots")
    window = SplitWindow(vote_rows, TEAM_SEASON_KEY, ["per", "gives", "player_id"])

    # `weight` is the rating multiplied by the number of players, so its mean is always 1.
    initial_players = _count_votes(window, vote_rows).withColumn("weight", lit(1.0))
    checkpoint = RollingCheckpoint(lines.sparkSession, "ratings")
    players, num_players, dangling_mass = _checkpoint_players(
        checkpoint, initial_players
    )
    inflow = sum_before(expr("IF(gives, try_divide(weight, votes_cast), NULL)"))
    for _ in range(iterations):
        weight = 1 - damping + damping * (F.sum("inflow") + dangling_mass)
        players, num_players, dangling_mass = _checkpoint_players(
            checkpoint,
            window.over(vote_rows.join(players, "player_id", "left"), inflow=inflow)
            .filter("receives")
            .groupBy("player_id", "votes_received", "votes_cast")
            .agg(weight.alias("weight")),
        )
    rating = col("weight") / max(num_players, 1)
    return players.select("player_id", "votes_received", rating.alias("rating"))


def _build_vote_rows(lines: DataFrame) -> DataFrame:
    """Flag whether each row `receives` votes from earlier team rows and `gives` votes to later ones.

    A stat line normally does both in one row. A line tied on efficiency is split into two rows, and
    all receivers in a tie sort before its givers, so tied lines do not vote for each other.
    """
    tie_key = [*TEAM_SEASON_KEY, "per"]
    ties = lines.groupBy(*tie_key).count().filter("count > 1")
    roles = "explode(nvl2(count, array('receiver', 'giver'), array('both'))) AS role"
    return (
        lookup(lines, ties, tie_key)
        .selectExpr("*", roles)
        .selectExpr(
            *lines.columns, "role != 'giver' AS receives", "role != 'receiver' AS gives"
        )
    )


def _count_votes(window: SplitWindow, vote_rows: DataFrame) -> DataFrame:
    """Compute each player's in-degree (preceding givers) and out-degree (following receivers)."""
    gives = col("gives").cast("int")
    receives = col("receives").cast("int")
    running_counts = window.over(
        vote_rows, givers=sum_before(gives), receivers=sum_before(receives)
    )
    team_sizes = vote_rows.groupBy(*TEAM_SEASON_KEY).agg(
        F.sum(receives).alias("team_lines")
    )
    receivers_after = col("team_lines") - col("receivers") - receives
    return (
        lookup(running_counts, team_sizes, TEAM_SEASON_KEY)
        .groupBy("player_id")
        .agg(
            F.sum(receives * col("givers")).alias("votes_received"),
            F.sum(gives * receivers_after).alias("votes_cast"),
        )
    )


def _checkpoint_players(
    checkpoint: RollingCheckpoint, players: DataFrame
) -> tuple[DataFrame, int, float]:
    """Checkpoint one iteration's players and return them with their count and dangling node mass."""
    observation = Observation()
    dangling_mass = expr("nvl(avg(IF(votes_cast = 0, weight, 0)), 0) AS idle")
    checkpointed = checkpoint.advance(
        players.observe(observation, count("*").alias("count"), dangling_mass)
    )
    return checkpointed, observation.get["count"], observation.get["idle"]
