"""Rankings derived from scores: leaderboards, scenario rankings and weight sensitivity analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, median, percentile_approx, when

from careerlake.functions.values import (
    DECIMALS,
    search_sorted_right,
    descending_score_key,
)
from careerlake.operators.joins import lookup
from careerlake.operators.matrices import compute_block_correlations
from careerlake.operators.ranking import with_row_number, rank_by_score, top_k
from careerlake.operators.scoring import BASELINE
from careerlake.sources.scratch import materialize

OVERALL_TOP_N = 100
GROUP_TOP_N = 10
SCENARIOS_PER_BLOCK = 256

# The percentile estimation error is at most 50 / NUM_CUT_POINTS + 100 / SKETCH_ACCURACY points.
NUM_CUT_POINTS = 127
SKETCH_ACCURACY = 1000


def get_top_players(scored_df: DataFrame, places: int = OVERALL_TOP_N) -> DataFrame:
    """Return the top players with their `place`, breaking ties by id and excluding null scores."""
    return top_k(
        scored_df.dropna(subset="score"),
        [],
        [descending_score_key("score"), "player_id"],
        places,
    )


def build_leaderboards(
    scored_df: DataFrame,
    overall_places: int = OVERALL_TOP_N,
    group_places: int = GROUP_TOP_N,
) -> DataFrame:
    """Build the `overall` leaderboard and the top-N leaderboards per `era` and `position`."""
    entries_df = scored_df.dropna(subset="score").selectExpr(
        "player_id",
        "name",
        "era",
        "position",
        "score",
        "stack(3, 'overall', '', 'era', string(era), 'position', position) AS (board, list)",
    )
    ranked_df = top_k(
        entries_df.filter("list IS NOT NULL"),
        ["board", "list"],
        [descending_score_key("score"), "player_id"],
        max(overall_places, group_places),
    )
    top_df = ranked_df.filter(
        f"place <= IF(board = 'overall', {overall_places}, {group_places})"
    )
    return top_df.select(
        "board", "player_id", "place", "name", "era", "position", "score"
    )


def rank_within_scenarios(scores_df: DataFrame) -> DataFrame:
    """Add each player's rank within the scenario as `place`. Ties share a rank and leave a gap."""
    return rank_by_score(scores_df, ["scenario"])


def compare_to_baseline(places: DataFrame, baseline: str = BASELINE) -> DataFrame:
    """Add each player's `baseline_place` and the `places_gained` relative to it."""
    baseline_place = F.max(when(col("scenario") == baseline, col("place")))
    compared_df = places.withColumn(
        "baseline_place", baseline_place.over(Window.partitionBy("player_id"))
    )
    return compared_df.withColumn("places_gained", expr("baseline_place - place"))


def movements(
    current_df: DataFrame, previous_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each current player's `previous_place` and the `places_gained` relative to it."""
    previous_ranks_df = previous_df.selectExpr(
        *by, "player_id", "place AS previous_place"
    )
    joined_df = current_df.join(previous_ranks_df, [*by, "player_id"], "left")
    return joined_df.withColumn("places_gained", expr("previous_place - place"))


def rank_stability(places: DataFrame) -> DataFrame:
    """Compute each player's best, worst and median rank and top-ten count across scenarios."""
    return places.groupBy("player_id").agg(
        count("*").alias("scenarios"),
        F.min("place").alias("best_place"),
        F.max("place").alias("worst_place"),
        median("place").alias("median_place"),
        expr("count_if(place <= 10) AS top_ten"),
    )


def scenario_agreement(places: DataFrame, top_n: int = OVERALL_TOP_N) -> DataFrame:
    """Compute the rank correlation and top-N overlap for each pair of scenarios.

    Both reduce to sums of products over players, computed for one pair of scenario blocks at a
    time. This avoids a row per player and scenario pair, and supports any number of scenarios.
    """
    block_size = SCENARIOS_PER_BLOCK
    places = materialize(places.drop("score"), "places")
    scenarios_df = materialize(places.select("scenario").distinct(), "scenarios")
    numbered_df = materialize(
        with_row_number(scenarios_df, ["scenario"], "number"), "scenario-numbers"
    )
    block_end_sql = f"least(first + {block_size - 1}, {scenarios_df.count()})"
    rank_array_sql = (
        f"transform(sequence(first, {block_end_sql}), number -> by_number[number])"
    )
    blocks_df = (
        lookup(places, numbered_df, ["scenario"])
        .groupBy("player_id", expr(f"number - (number - 1) % {block_size} AS first"))
        .agg(
            expr(
                "map_from_entries(collect_list(struct(number, double(place)))) AS by_number"
            )
        )
        .selectExpr("player_id", "first AS first_a", f"{rank_array_sql} AS xs")
    )
    blocks_df = materialize(blocks_df, "place-blocks")
    right_blocks_df = blocks_df.filter("first_a > 1").toDF("player_id", "first_b", "ys")
    pairs_df = blocks_df.selectExpr("*", "first_a AS first_b", "xs AS ys").union(
        blocks_df.join(right_blocks_df, "player_id").filter("first_a < first_b")
    )
    sorted_pairs_df = pairs_df.drop("player_id").sortWithinPartitions(
        "first_a", "first_b"
    )
    stats_df = compute_block_correlations(sorted_pairs_df, top_n)
    for side in ("a", "b"):
        stats_df = stats_df.join(numbered_df.toDF(f"scenario_{side}", side), side)
    return stats_df.selectExpr(
        "scenario_a",
        "scenario_b",
        "shared AS players",
        "correlation AS place_correlation",
        "both_low AS shared_top",
    )


def estimate_percentiles(scores_df: DataFrame) -> DataFrame:
    """Add each score's `percentile` within its scenario, accurate to one point, without sorting.

    A quantile sketch per scenario provides evenly spaced cut points. The percentile is the share
    of cut points below the score, with those equal to it counting half.
    """
    rounded_score = -descending_score_key("score")
    fractions = ", ".join(
        f"{(i + 0.5) / NUM_CUT_POINTS}D" for i in range(NUM_CUT_POINTS)
    )
    sketch = percentile_approx(
        rounded_score, expr(f"array({fractions})"), SKETCH_ACCURACY
    )
    joined_df = lookup(
        scores_df, scores_df.groupBy("scenario").agg(sketch.alias("cuts")), ["scenario"]
    )
    lower_bound = rounded_score - 10.0**-DECIMALS / 2
    num_lt, num_le = (
        search_sorted_right(col("cuts"), NUM_CUT_POINTS, x)
        for x in (lower_bound, rounded_score)
    )
    return joined_df.withColumn(
        "percentile", 50.0 * (num_lt + num_le) / NUM_CUT_POINTS
    ).drop("cuts")
