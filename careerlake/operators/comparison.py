"""Head-to-head comparisons of requested pairs of players."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from careerlake.functions.values import finite_sql, leader
from careerlake.operators.joins import as_of_join, lookup
from careerlake.schemas import METRICS

SIDES = ("left", "right")


def compare_pairs(
    requests: DataFrame, silver: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return both players' values, their difference and the leader for each request and metric."""
    pairs = requests.select("compare_id", "left_id", "right_id").distinct()
    metrics_struct = expr(f"struct({', '.join(metrics)})")
    for side in SIDES:
        players = silver.select(
            col("player_id").alias(f"{side}_id"), metrics_struct.alias(f"_{side}")
        )
        pairs = lookup(pairs, players, [f"{side}_id"])
    stack_args = ", ".join(
        f"'{m}', double(_left.{m}), double(_right.{m})" for m in metrics
    )
    stack_sql = (
        f"stack({len(metrics)}, {stack_args}) AS (metric, left_value, right_value)"
    )
    unpivoted = pairs.selectExpr("*", stack_sql)
    return unpivoted.select(
        "compare_id",
        "metric",
        "left_id",
        "right_id",
        "left_value",
        "right_value",
        expr("left_value - right_value AS difference"),
        leader("left_value", "right_value").alias("leader"),
    )


def compare_as_of(
    requests: DataFrame, records: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return both players' points per game and the leader as of each request's timestamp."""
    points_sql = finite_sql("points_per_game")
    history = changes.selectExpr(
        "player_id",
        "changed_at AS at",
        "change_id AS id",
        f"IF(deleted, NULL, {points_sql}) AS points",
    )
    states = history.unionByName(
        records.selectExpr("player_id", f"{points_sql} AS points"),
        allowMissingColumns=True,
    ).selectExpr("*", "struct(id AS change_id, points) AS state")
    request_sides = requests.selectExpr(
        "compare_id AS id",
        "requested_at AS at",
        "stack(2, 'left', left_id, 'right', right_id) AS (side, player_id)",
    )
    joined = as_of_join(
        request_sides, states, key="player_id", time="at", tie_break="id", value="state"
    )
    pivoted = joined.groupBy(col("id").alias("compare_id")).agg(
        *(
            expr(f"max(IF(side = '{side}', state.{field}, NULL)) AS {side}_{field}")
            for field in ("change_id", "points")
            for side in SIDES
        )
    )
    return pivoted.withColumn("leader", leader("left_points", "right_points"))
