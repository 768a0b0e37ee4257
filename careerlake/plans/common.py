"""Input readers shared by jobs across domains."""

import logging

from pyspark.sql import DataFrame, SparkSession

from careerlake.operators import scoring, warehouse
from careerlake.sources.inputs import Inputs, read_table

log = logging.getLogger(__name__)


def read_silver(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the bronze records and apply the silver transformations."""
    return warehouse.to_silver(read_table(spark, inputs, "bronze_players"))


def read_weights(
    spark: SparkSession, inputs: Inputs, scenario: str
) -> dict[str, float]:
    weights = scoring.get_scenario_weights(
        read_table(spark, inputs, "weight_sets"), scenario
    )
    if not weights:
        log.warning(
            "Scenario %r has no usable weights, so no player gets a score", scenario
        )
    return weights


def read_scored(spark: SparkSession, inputs: Inputs, scenario: str) -> DataFrame:
    """Read the silver records and score them with the given scenario's weights."""
    return scoring.with_scores(
        read_silver(spark, inputs), read_weights(spark, inputs, scenario)
    )
