"""Distribution statistics for metrics, overall and per era."""

from collections.abc import Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    expr,
    greatest,
    inline,
    least,
    percentile_approx,
    posexplode,
    stddev_pop,
    when,
)

from careerlake.functions.values import typed_literal, finite
from careerlake.operators.joins import lookup
from careerlake.operators.matrices import compute_pairwise_correlations
from careerlake.operators.ranking import exact_quantiles, get_latest_rows, value_counts
from careerlake.operators.warehouse import unpivot_metrics
from careerlake.schemas import DOUBLE_METRICS, METRICS

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BAND_PERCENTS = (10, 25, 50, 75, 90, 99)

# This accuracy bounds the sketch's rank error at 0.05% of the group size.
SKETCH_ACCURACY = 2000

CLIP_DEVIATIONS = 3.0
CLIP_TOLERANCE = 1e-9
MAX_CLIP_PASSES = 10

ERA_METRIC_KEYS = ["era", "metric"]


def _create_dimension_df(
    reference_df: DataFrame, rows: list[dict], fields: str
) -> DataFrame:
    """Create a small DataFrame of the rows a report must include even when they have no data."""
    return reference_df.sparkSession.range(1, numPartitions=1).select(
        inline(typed_literal(rows, f"array<struct<{fields}>>"))
    )


def metric_profile(records: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Profile each metric, counting its null, non-finite and finite values.

    The range, exact quartiles, mean and standard deviation cover finite values only.
    """
    values = unpivot_metrics(records, [], metrics, "stored").withColumn(
        "value", finite("stored")
    )
    summaries = values.groupBy("metric").agg(
        expr("count(*) - count(stored) AS nulls"),
        expr("count(stored) - count(value) AS non_finite"),
        expr("count(value) AS finite"),
        expr("min(value) AS minimum"),
        expr("max(value) AS maximum"),
        expr("avg(value) AS mean"),
        expr("stddev_pop(value) AS std_dev"),
    )
    count_cols = ["nulls", "non_finite", "finite"]
    return (
        _create_dimension_df(
            records, [{"metric": metric} for metric in metrics], "metric string"
        )
        .join(summaries, "metric", "left")
        .join(exact_quantiles(values, ["metric"], "value", QUARTILES), "metric", "left")
        .fillna(0, count_cols)
        .select(
            "metric", *count_cols, "minimum", *QUARTILES, "maximum", "mean", "std_dev"
        )
    )


def metric_correlations(
    silver: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the correlation of each pair of metrics over the players who have both."""
    sorted_metrics = sorted(metrics)
    values = silver.selectExpr(
        f"array({', '.join(f'double({m})' for m in sorted_metrics)}) AS values"
    )
    pairs = [
        {"a": a, "b": b, "metric_a": metric_a, "metric_b": metric_b}
        for (a, metric_a), (b, metric_b) in combinations(enumerate(sorted_metrics), 2)
    ]
    return (
        _create_dimension_df(
            silver, pairs, "a int, b int, metric_a string, metric_b string"
        )
        .join(compute_pairwise_correlations(values, "values"), ["a", "b"], "left")
        .selectExpr("metric_a", "metric_b", "nvl(shared, 0) AS players", "correlation")
    )


def _unpivot_era_metrics(silver: DataFrame, metrics: Sequence[str]) -> DataFrame:
    values = unpivot_metrics(
        silver.filter("era IS NOT NULL"), ["player_id", "era"], metrics
    )
    return values.filter("value IS NOT NULL")


def era_percentiles(silver: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Compute each value's exact percentile rank within its era and metric. Ties count as half."""
    values = _unpivot_era_metrics(silver, metrics)
    ranked = lookup(
        values,
        value_counts(values, ERA_METRIC_KEYS, "value"),
        [*ERA_METRIC_KEYS, "value"],
    )
    percentile = "100 * (below + equal / 2) / total AS percentile"
    return ranked.selectExpr("player_id", "metric", "era", "total AS peers", percentile)


def estimate_era_quantiles(
    silver: DataFrame,
    percents: Sequence[int] = BAND_PERCENTS,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Estimate quantiles per era and metric with mergeable sketches, in one pass without sorting."""
    sketch = percentile_approx(
        "value", [pct / 100 for pct in percents], SKETCH_ACCURACY
    )
    quantiles = (
        _unpivot_era_metrics(silver, metrics)
        .groupBy(*ERA_METRIC_KEYS)
        .agg(count("*").alias("players"), sketch.alias("cuts"))
    )
    bands = posexplode(typed_literal(list(percents), "array<int>")).alias("at", "pct")
    exploded = quantiles.select("*", bands)
    return exploded.selectExpr(
        *ERA_METRIC_KEYS, "pct", "players", "cuts[at] AS estimate"
    )


def compute_clipped_baselines(
    silver: DataFrame,
    metrics: Sequence[str] = DOUBLE_METRICS,
    num_std_devs: float = CLIP_DEVIATIONS,
    max_passes: int = MAX_CLIP_PASSES,
) -> DataFrame:
    """Compute the mean and standard deviation per era and metric after iterative sigma clipping.

    A group's inliers always form an interval, so the state between passes is one row per era and
    metric: at most `warehouse.MAX_ERAS` times the number of metrics. Each pass is a single scan
    that aggregates the groups that have not converged, without shuffling the raw values.
    """
    spark = silver.sparkSession
    values = _unpivot_era_metrics(silver, metrics)
    margin = stddev_pop("value") * num_std_devs + CLIP_TOLERANCE
    min_value = F.min("value")
    max_value = F.max("value")
    low = greatest(min_value, avg("value") - margin)
    high = least(max_value, avg("value") + margin)
    has_outliers = (min_value < max_value) & ((min_value < low) | (high < max_value))
    is_inlier = "low IS NULL OR value BETWEEN low AND high"

    inliers, intervals = values, []
    for pass_number in range(1, max_passes + 1):
        bounds = inliers.groupBy(*ERA_METRIC_KEYS).agg(
            low.alias("low"),
            high.alias("high"),
            when(has_outliers, pass_number).alias("rounds"),
        )
        intervals.append(bounds.filter("rounds IS NOT NULL").toArrow())
        if not intervals[-1].num_rows:
            break
        active_bounds = broadcast(spark.createDataFrame(intervals[-1]))
        inliers = values.join(active_bounds, ERA_METRIC_KEYS).filter(is_inlier)

    final_bounds = get_latest_rows(
        spark.createDataFrame(pa.concat_tables(intervals)), ERA_METRIC_KEYS, ["rounds"]
    )
    return (
        values.join(broadcast(final_bounds), ERA_METRIC_KEYS, "left")
        .withColumn("value", expr(f"IF({is_inlier}, value, NULL)"))
        .groupBy(*ERA_METRIC_KEYS)
        .agg(
            expr("count(value) AS kept"),
            expr("count(*) - count(value) AS dropped"),
            expr("nvl(max(rounds), 0) AS rounds"),
            expr("avg(value) AS mean"),
            expr("stddev_pop(value) AS std_dev"),
        )
    )
