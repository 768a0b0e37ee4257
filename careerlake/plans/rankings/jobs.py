"""Score and rank players under user-defined weights, explain the results, and compare pairs."""

from pyspark.sql import DataFrame, SparkSession

from careerlake.operators import comparison, dominance, narratives, scoring, standings
from careerlake.operators.scoring import BASELINE
from careerlake.plans.common import read_scored, read_silver, read_weights
from careerlake.sources.inputs import Inputs, read_table, read_tables, spread
from careerlake.sources.scratch import materialize


def _materialize_scenario_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    weight_sets = read_table(spark, inputs, "weight_sets")
    scores = scoring.score_scenarios(spread(read_silver(spark, inputs)), weight_sets)
    return materialize(scores, "scores")


def _compute_scenario_ranks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return standings.rank_within_scenarios(_materialize_scenario_scores(spark, inputs))


def weighted_score(
    spark: SparkSession, inputs: Inputs, scenario: str = BASELINE
) -> DataFrame:
    """Score each player from 0 to 100 by the weighted mean of their era z-scores."""
    return read_scored(spark, inputs, scenario).select(
        "player_id", "era", "raw_score", "score"
    )


def leaderboard(
    spark: SparkSession,
    inputs: Inputs,
    scenario: str = BASELINE,
    overall_places: int = standings.OVERALL_TOP_N,
    group_places: int = standings.GROUP_TOP_N,
) -> DataFrame:
    """Return the top N players overall, per era and per position."""
    scored = read_scored(spark, inputs, scenario)
    return standings.build_leaderboards(scored, overall_places, group_places)


def score_breakdown(
    spark: SparkSession, inputs: Inputs, scenario: str = BASELINE
) -> DataFrame:
    """Compute each metric's contribution to each player's score."""
    weights = read_weights(spark, inputs, scenario)
    return scoring.score_breakdown(read_silver(spark, inputs), weights)


def player_insights(
    spark: SparkSession, inputs: Inputs, scenario: str = BASELINE
) -> DataFrame:
    """Generate a short text summary of each player's ranking, strengths, weakness and awards."""
    weights = read_weights(spark, inputs, scenario)
    return narratives.build_player_insights(read_silver(spark, inputs), weights)


def what_if_rankings(
    spark: SparkSession, inputs: Inputs, baseline: str = BASELINE
) -> DataFrame:
    """Rank all players under every weight set, with the rank change relative to the baseline."""
    return standings.compare_to_baseline(
        _compute_scenario_ranks(spark, inputs), baseline
    )


def rank_stability(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each player's best, worst and median rank across all weight sets."""
    return standings.rank_stability(_compute_scenario_ranks(spark, inputs))


def scenario_agreement(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure pairwise agreement between weight sets, over the full ranking and the top 100."""
    return standings.scenario_agreement(_compute_scenario_ranks(spark, inputs))


def approx_score_percentiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each player's percentile under every weight set without computing exact ranks."""
    return standings.estimate_percentiles(_materialize_scenario_scores(spark, inputs))


def dominance_tiers(
    spark: SparkSession, inputs: Inputs, tiers: int = dominance.MAX_TIERS
) -> DataFrame:
    """Assign players to Pareto dominance tiers within each era, without using weights."""
    return dominance.compute_dominance_tiers(read_silver(spark, inputs), tiers)


def compare_players(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each requested pair of players on every metric."""
    requests = read_table(spark, inputs, "compare_requests")
    return comparison.compare_pairs(requests, read_silver(spark, inputs))


def compare_as_of(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reproduce each comparison using point-in-time records as of its request timestamp."""
    tables = read_tables(
        spark, inputs, "compare_requests", "bronze_players", "record_changes"
    )
    return comparison.compare_as_of(*tables)
