"""Era normalization and 0 to 100 player scores based on user-defined weights."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from careerlake.functions.values import (
    typed_literal,
    finite,
    descending_score_key,
    evaluate_once,
    prevent_inlining,
)
from careerlake.operators.joins import process_requests_in_batches, lookup
from careerlake.schemas import METRICS
from careerlake.sources.scratch import materialize

BASELINE = "baseline"
SCENARIOS_PER_SCAN = 256

# If the range of the raw scores is below this, they are treated as equal and all scale to 50.
MIN_SCORE_RANGE = 1e-9

_WEIGHTS_TYPE = "array<struct<at int, metric string, weight double>>"


def _metric_array(metrics: Sequence[str]) -> Column:
    return expr(f"array({', '.join(f'double({metric})' for metric in metrics)})")


def _stddev(figure: str) -> Column:
    return expr(f"IF(min({figure}) < max({figure}), stddev_pop({figure}), 0) AS spread")


def _zscore(figure: Column, norm: Column) -> Column:
    deviation = figure - norm["mean"]
    return when(norm["spread"] > 0, deviation / norm["spread"]).when(
        deviation.isNotNull(), 0.0
    )


def _era_stats_map(silver: DataFrame, metrics: Sequence[str]) -> Column:
    """Build a literal map from each era to the mean and standard deviation of each metric."""
    stats_df = (
        silver.filter("era IS NOT NULL")
        .select("era", posexplode(_metric_array(metrics)).alias("at", "x"))
        .groupBy("era", "at")
        .agg(avg("x"), _stddev("x"))
    )
    stats_by_era = {}
    for era, _, mean, stddev in sorted(stats_df.collect()):
        stats_by_era.setdefault(era, []).append({"mean": mean, "spread": stddev})
    value_type = "array<struct<mean double, spread double>>"
    return typed_literal(stats_by_era, f"map<string, {value_type}>").cast(
        f"map<int, {value_type}>"
    )


def with_zscores(silver: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Add `z`, an array with each metric's z-score within the player's era.

    Zero variance in an era gives 0, and a null value or era gives null. Era statistics are
    collected once, into at most `warehouse.MAX_ERAS` entries. The result is therefore a plain
    projection that needs no shuffle and is deterministic when re-evaluated.
    """
    era_stats = _era_stats_map(silver, metrics)[col("era")]
    return silver.withColumn(
        "z", prevent_inlining(zip_with(_metric_array(metrics), era_stats, _zscore))
    )


def unpivot_zscores(silver: DataFrame) -> DataFrame:
    """Return one row per player and metric, with the `metric_value` and its `z` within the era."""
    metric_values = posexplode(_metric_array(METRICS)).alias("at", "metric_value")
    exploded = with_zscores(silver).select("player_id", "era", "z", metric_values)
    metric = typed_literal(METRICS, "array<string>")[col("at")].alias("metric")
    return exploded.select(
        "player_id", metric, "era", "metric_value", expr("z[at] AS z")
    )


def get_complete_profiles(silver: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return `player_id`, `era` and `z` for players whose era and `metrics` are all non-null."""
    complete = with_zscores(silver, metrics).dropna(subset=["era", *metrics])
    return complete.select("player_id", "era", "z")


def clean_weights(weight_sets: DataFrame) -> DataFrame:
    """Keep the finite, positive weights of known metrics and sum them per scenario and metric."""
    valid_weights = weight_sets.filter(
        col("metric").isin(*METRICS) & (finite("weight") > 0)
    )
    return valid_weights.groupBy("scenario", "metric").agg(
        F.sum("weight").alias("weight")
    )


def get_scenario_weights(
    weight_sets: DataFrame, scenario: str = BASELINE
) -> dict[str, float]:
    """Collect the valid weights of one scenario, which has at most one weight per metric."""
    scenario_weights = clean_weights(weight_sets).filter(col("scenario") == scenario)
    return dict(sorted(scenario_weights.select("metric", "weight").collect()))


def _weight_list(weights: Mapping[str, float]) -> list[dict]:
    """List the positive weights with their indices in `z`, divided by the maximum to avoid overflow."""
    if unknown := set(weights) - set(METRICS):
        raise ValueError(f"Unknown metrics: {sorted(unknown)}")
    if not all(0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    return [
        {"at": i, "metric": metric, "weight": weights[metric] / max(weights.values())}
        for i, metric in enumerate(METRICS)
        if weights.get(metric)
    ]


def _weight_vector(weights: Mapping[str, float]) -> list[float]:
    weight_by_index = {entry["at"]: entry["weight"] for entry in _weight_list(weights)}
    return [weight_by_index.get(i, 0.0) for i in range(len(METRICS))]


def _raw_score() -> Column:
    """Compute the mean of `z` weighted by `weights`, unrolled to stay in whole-stage codegen."""
    indices = range(len(METRICS))
    weighted_sum = " + ".join(f"weights[{i}] * nvl(z[{i}], 0)" for i in indices)
    total_weight = " + ".join(f"nvl2(z[{i}], weights[{i}], 0)" for i in indices)
    return prevent_inlining(expr(f"try_divide({weighted_sum}, {total_weight})"))


def _min_max_scale(low: Column, high: Column) -> Column:
    score_range = high - low
    value = col("raw_score")
    return when(score_range >= MIN_SCORE_RANGE, (value - low) / score_range * 100).when(
        value.isNotNull(), 50.0
    )


def _score_weight_sets(
    zscores: DataFrame, weight_sets: Sequence[Mapping[str, float]]
) -> DataFrame:
    """Return `raw_score` and `score` for each player and weight set, indexed by `number`."""
    vectors = typed_literal(
        list(map(_weight_vector, weight_sets)), "array<array<double>>"
    )
    weighted = zscores.select("*", posexplode(vectors).alias("number", "weights"))
    raw_scores = weighted.withColumn("raw_score", _raw_score()).drop("weights")
    ranges = (
        raw_scores.groupBy("number")
        .agg(F.min("raw_score"), F.max("raw_score"))
        .collect()
    )
    bounds = get(
        typed_literal([row[1:] for row in sorted(ranges)], "array<array<double>>"),
        "number",
    )
    return raw_scores.withColumn("score", _min_max_scale(bounds[0], bounds[1]))


def with_scores(silver: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add the z-scores, their weighted mean `raw_score`, and `score`, min-max scaled from 0 to 100.

    A null metric is excluded from both the weighted sum and the total weight.
    """
    return _score_weight_sets(with_zscores(silver), [weights]).drop("number")


def score_within_groups(
    silver: DataFrame, group_col: str, weights: Mapping[str, float]
) -> DataFrame:
    """Score each group independently, returning `group_col`, `player_id`, `era` and `score`."""
    stat_exprs = (
        struct(avg(col(m).cast("double")).alias("mean"), _stddev(m)) for m in METRICS
    )
    silver = materialize(
        silver.select(group_col, "player_id", "era", *METRICS), "figures"
    )
    era_stats = (
        silver.dropna(subset="era")
        .groupBy(group_col, "era")
        .agg(array(*stat_exprs).alias("norms"))
    )
    raw_scores = (
        lookup(silver, materialize(era_stats, "norms"), [group_col, "era"])
        .withColumn(
            "z", prevent_inlining(zip_with(_metric_array(METRICS), "norms", _zscore))
        )
        .withColumn("weights", typed_literal(_weight_vector(weights), "array<double>"))
        .select(group_col, "player_id", "era", _raw_score().alias("raw_score"))
    )
    bounds = raw_scores.groupBy(group_col).agg(
        F.min("raw_score").alias("low"), F.max("raw_score").alias("high")
    )
    score = _min_max_scale(col("low"), col("high")).alias("score")
    return lookup(raw_scores, materialize(bounds, "ends"), [group_col]).select(
        group_col, "player_id", "era", score
    )


def score_scenarios(silver: DataFrame, weight_sets: DataFrame) -> DataFrame:
    """Return each player's non-null `score` for every `scenario`, scaled per scenario."""
    zscores = with_zscores(silver)

    def score_batch(batch: Sequence[Row]) -> DataFrame:
        scenario = get(
            typed_literal([row.scenario for row in batch], "array<string>"), "number"
        )
        scored = _score_weight_sets(zscores, [row.weights for row in batch]).filter(
            "raw_score IS NOT NULL"
        )
        return scored.select(scenario.alias("scenario"), "player_id", "score")

    weights_map = expr(
        "map_from_entries(collect_list(struct(metric, weight))) AS weights"
    )
    scenarios = clean_weights(weight_sets).groupBy("scenario").agg(weights_map)
    return process_requests_in_batches(scenarios, SCENARIOS_PER_SCAN, score_batch)


def metric_contributions(weights: Mapping[str, float]) -> Column:
    """Compute each weighted metric's contribution to the raw score, in descending order.

    Returns an array of structs with `metric`, `z`, `weight_share` and `contribution`. Metrics that
    are null in `z` are omitted.
    """
    z = col("z")
    weight_entries = typed_literal(_weight_list(weights), _WEIGHTS_TYPE)
    present_entries = F.filter(weight_entries, lambda w: z[w["at"]].isNotNull())

    def build_contributions(total_weight: Column) -> Column:
        def build_contribution(w: Column) -> Column:
            share = w["weight"] / total_weight
            return struct(
                descending_score_key(share * z[w["at"]]).alias("order"),
                w["metric"].alias("metric"),
                z[w["at"]].alias("z"),
                share.alias("weight_share"),
                (share * z[w["at"]]).alias("contribution"),
            )

        return sort_array(transform(present_entries, build_contribution))

    return evaluate_once(
        aggregate(present_entries, lit(0.0), lambda acc, w: acc + w["weight"]),
        build_contributions,
    )


def score_breakdown(silver: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Return each weighted metric's contribution to each player's raw score, ranked largest first."""
    contributions = posexplode(metric_contributions(weights)).alias("at", "part")
    exploded = (
        with_zscores(silver)
        .select("player_id", contributions)
        .select("player_id", "at", "part.*")
    )
    return exploded.selectExpr(
        "player_id", "metric", "weight_share", "contribution", "at + 1 AS strength_no"
    )
