"""Rank players within each era into Pareto tiers (non-dominated sorting), without metric weights.

A player's tier within any subset is at most their true tier, so each task can prune rows whose
local tier already exceeds the last requested one. Candidates are merged and pruned again until
each era fits in one block. If pruning stalls first, they are range-partitioned into blocks, and
each block is compared only with those whose bounds allow them to dominate its points.
"""

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, lit, pmod, xxhash64

from careerlake.functions.kernels import is_dominated, compute_pareto_tiers
from careerlake.operators.joins import lookup, union_all
from careerlake.operators.ranking import with_row_number
from careerlake.sources.scratch import materialize

DOMINANCE_METRICS = (
    "points_per_game",
    "rebounds_per_game",
    "assists_per_game",
    "win_shares",
)
MAX_TIERS = 5
BLOCK_ROWS = 50_000


def compute_dominance_tiers(
    silver: DataFrame,
    max_tiers: int = MAX_TIERS,
    metrics: Sequence[str] = DOMINANCE_METRICS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the players in each era's first `max_tiers` tiers. Tied players share a tier."""
    metrics = list(metrics)
    players = silver.select("player_id", "era", *metrics).dropna()
    points = players.drop("player_id")
    schema = points.withColumn("tier", lit(0)).schema

    def select_top_tiers(block: pd.DataFrame) -> pd.DataFrame:
        block = block[["era", *metrics]].drop_duplicates()
        tier = compute_pareto_tiers(block[metrics].to_numpy(), max_tiers)
        return block.assign(tier=tier)[tier > 0]

    def select_top_tiers_per_era(batches):
        for batch in batches:
            yield pd.concat(
                select_top_tiers(block) for _, block in batch.groupby("era")
            )

    candidates = points.mapInPandas(select_top_tiers_per_era, schema)
    prev_max_blocks = float("inf")
    while True:
        candidates = materialize(candidates.drop("tier").distinct(), "candidates")
        partitioned, max_blocks = _assign_blocks(candidates, block_rows)
        if max_blocks > max(1, prev_max_blocks / 2):
            tiered = _compute_tiers_across_blocks(
                assign_range_blocks(candidates, metrics, block_rows), metrics, max_tiers
            )
            break
        tiered = partitioned.groupBy("era", "block").applyInPandas(
            select_top_tiers, schema
        )
        if max_blocks <= 1:
            break
        candidates, prev_max_blocks = tiered, max_blocks
    return lookup(players, tiered, ["era", *metrics], "inner").select(
        "player_id", "era", "tier"
    )


def _assign_blocks(points: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Hash-partition each era's points into blocks of about `block_rows` rows.

    Returns the partitioned points and the largest number of blocks in any era.
    """
    block_counts = points.groupBy("era").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    block_id = pmod(xxhash64(*points.columns, "blocks"), col("blocks"))
    # Safe to broadcast: at most `warehouse.MAX_ERAS` rows.
    partitioned = points.join(broadcast(block_counts), "era").withColumn(
        "block", block_id
    )
    return partitioned, block_counts.agg(F.max("blocks")).first()[0] or 0


def assign_range_blocks(
    points: DataFrame, metrics: list[str], block_rows: int
) -> DataFrame:
    """Range-partition on each metric in turn, adding a `block` of at most `block_rows` points."""
    num_splits = math.ceil((points.count() / block_rows) ** (1 / len(metrics)))
    partitioned = points.withColumn("block", lit(0))
    for dim in reversed(range(len(metrics))):
        numbered = with_row_number(
            partitioned, metrics[dim:] + metrics[:dim], "n", ["era", "block"]
        )
        block_sql = f"block * {num_splits} + (n - 1) DIV {block_rows * num_splits**dim} AS block"
        partitioned = materialize(
            numbered.selectExpr(*points.columns, block_sql), "blocks"
        )
    return partitioned


def threats(points: DataFrame, metrics: list[str]) -> DataFrame:
    """Pair each `block` with every `other` block in its era that could dominate its points.

    A pair qualifies if the maximum in `other` is at least the minimum in `block` on every metric.
    """
    blocks = points.groupBy("era", "block")
    lower_bounds = blocks.agg(
        *(F.min(metric).alias(f"low_{metric}") for metric in metrics)
    )
    upper_bounds = blocks.agg(
        *(F.max(metric).alias(f"high_{metric}") for metric in metrics)
    )
    can_dominate = " AND ".join(f"high_{metric} >= low_{metric}" for metric in metrics)
    block_pairs = lower_bounds.join(
        upper_bounds.withColumnRenamed("block", "other"), "era"
    ).where(can_dominate)
    return block_pairs.select("era", "block", "other")


def _compute_tiers_across_blocks(
    points: DataFrame, metrics: list[str], max_tiers: int
) -> DataFrame:
    """Extract one Pareto front per iteration, holding at most two blocks at a time in any task."""

    def find_dominated(pair_pdf: pd.DataFrame) -> pd.DataFrame:
        block_points = pair_pdf[~pair_pdf["is_rival"]]
        other_points = pair_pdf[pair_pdf["is_rival"]]
        dominated_mask = is_dominated(
            block_points[metrics].to_numpy(), other_points[metrics].to_numpy()
        )
        return block_points[dominated_mask].drop(columns=["other", "is_rival"])

    fronts = []
    for tier in range(1, max_tiers + 1):
        block_pairs = materialize(threats(points, metrics), "threats")
        block_points = points.join(block_pairs, ["era", "block"]).withColumn(
            "is_rival", lit(False)
        )
        other_points = points.withColumnRenamed("block", "other").join(
            block_pairs, ["era", "other"]
        )
        paired_points = block_points.unionByName(
            other_points.withColumn("is_rival", lit(True))
        )
        dominated = paired_points.groupBy(block_pairs.columns).applyInPandas(
            find_dominated, points.schema
        )
        remaining = materialize(dominated.distinct(), "beaten")
        fronts.append(points.subtract(remaining).withColumn("tier", lit(tier)))
        points = remaining
    return union_all(fronts).drop("block")
