"""Shuffle a corpus into equal-sized, stratified shards that preserve the overall source mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from careerlake.llm.corpus import deterministic_uniform
from careerlake.operators.joins import lookup
from careerlake.operators.windows import SplitWindow, sum_before
from careerlake.sources.scratch import materialize
from careerlake.sources.tables import PARQUET


def assign_stratified_shards(
    df: DataFrame,
    shards: int,
    stratum_col: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add `shard` and `slot`, the row's zero-based, contiguous position within its shard.

    Rows in each stratum are shuffled by a seeded hash of `key`, and their ranks are scaled to evenly
    spaced fractions between 0 and 1. All rows are then sorted by that fraction and split into shards
    whose row counts differ by at most one. Any contiguous range of that ordering matches the overall
    mix to within a few rows. Both rankings are distributed across tasks, so strata may be
    arbitrarily skewed.

    Null is treated as a regular stratum or key value. Rows with duplicate keys each get their own
    position, in unspecified order. Existing `shard` and `slot` columns are overwritten, all other
    columns are preserved, and empty input produces empty output. `df` must be deterministic because
    it is evaluated more than once.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    hashed_df = df.select(
        col(stratum_col).alias("stratum"),
        deterministic_uniform(seed, key).alias("draw"),
        col(key).alias("key"),
        struct("*").alias("row"),
    )
    stratum_counts = materialize(hashed_df.groupBy("stratum").count(), "strata")
    total_rows = stratum_counts.agg(F.sum("count")).first()[0] or 1

    ranked_df = SplitWindow(hashed_df, ["stratum"], ["draw", "key"]).over(
        hashed_df, rank=sum_before(lit(1))
    )
    # Use a per-stratum random offset; otherwise the smallest strata would all land in the middle shard.
    fraction = (col("rank") + deterministic_uniform(seed + 1, "stratum")) / col("count")
    scaled_df = lookup(ranked_df, stratum_counts, ["stratum"]).select(
        fraction.alias("fraction"), "stratum", "row"
    )
    # `draw` is uniformly distributed like `fraction`, and can be sampled without computing the ranks.
    global_window = SplitWindow(
        hashed_df.withColumnRenamed("draw", "fraction"), [], ["fraction", "stratum"]
    )
    positioned_df = global_window.over(scaled_df, place=sum_before(lit(1)))

    shard_expr = f"place * {shards} DIV {total_rows}"
    passthrough_cols = [
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return positioned_df.select(
        *passthrough_cols,
        expr(f"int({shard_expr}) AS shard"),
        expr(
            f"place - (({shard_expr}) * {total_rows} + {shards - 1}) DIV {shards} AS slot"
        ),
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write `assign_stratified_shards` output as Parquet partitioned by shard, each file sorted by slot."""
    return PARQUET.write(
        sharded_df.sortWithinPartitions("shard", "slot"), path, ["shard"]
    )
