"""Fit models, write their predictions to `gold`, and report metrics on held-out players."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from careerlake.operators import models
from careerlake.plans.common import read_silver
from careerlake.sources.inputs import Inputs, read_tables
from careerlake.sources.store import Store


def learn_score_weights(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    scenario: str = "learned",
) -> DataFrame:
    """Fit the non-negative performance metric weights that best explain All-Star selections.

    Writes them to `gold/weight_sets` as a scenario that any scoring job can read.
    """
    weights = models.learn_weights(read_silver(spark, inputs))
    weight_set = weights.select(lit(scenario).alias("scenario"), "metric", "weight")
    Store(spark, store_root).table("gold/weight_sets").replace(weight_set)
    return weights


def impute_box_plus_minus(
    spark: SparkSession, inputs: Inputs, store_root: str | None = None
) -> DataFrame:
    """Impute box plus/minus for players with no recorded value."""
    store = Store(spark, store_root)
    estimates = models.impute_box_plus_minus(read_silver(spark, inputs))
    saved = store.table("gold/box_plus_minus").replace(estimates)
    store.report("impute_box_plus_minus", **models.regression_errors(saved))
    return saved


def predict_position(
    spark: SparkSession, inputs: Inputs, store_root: str | None = None
) -> DataFrame:
    """Predict one of the five standard positions where the position is missing or ambiguous."""
    store = Store(spark, store_root)
    predictions = models.predict_position(read_silver(spark, inputs))
    saved = store.table("gold/positions").replace(predictions)
    store.report("predict_position", **models.classification_accuracy(saved))
    return saved


def all_star_likelihood(
    spark: SparkSession, inputs: Inputs, store_root: str | None = None
) -> DataFrame:
    """Predict the probability of a later All-Star selection from a player's first three seasons."""
    store = Store(spark, store_root)
    season_lines, official_awards = read_tables(
        spark, inputs, "season_lines", "official_awards"
    )
    probabilities = models.all_star_likelihood(season_lines, official_awards)
    saved = store.table("gold/all_star_likelihood").replace(probabilities)
    store.report("all_star_likelihood", **models.area_under_curve(saved))
    return saved
