"""Profile the metrics and normalize them for comparison across eras."""

from pyspark.sql import DataFrame, SparkSession

from careerlake.operators import distributions, scoring
from careerlake.plans.common import read_silver
from careerlake.sources.inputs import Inputs, read_table


def metric_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile each bronze metric: nulls, range, exact quartiles, mean and standard deviation."""
    return distributions.metric_profile(read_table(spark, inputs, "bronze_players"))


def metric_correlations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute pairwise metric correlations to help weight sets avoid double-counting a skill."""
    return distributions.metric_correlations(read_silver(spark, inputs))


def era_zscores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each metric's z-score within the player's era."""
    return scoring.unpivot_zscores(read_silver(spark, inputs))


def era_percentiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each metric's exact percentile within the era, which is robust to outliers."""
    return distributions.era_percentiles(read_silver(spark, inputs))


def clipped_era_baselines(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute per-era means and standard deviations with iterative 3-sigma clipping."""
    return distributions.compute_clipped_baselines(read_silver(spark, inputs))


def approx_era_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute approximate quantiles of each metric per era, for use as dashboard bands."""
    return distributions.estimate_era_quantiles(read_silver(spark, inputs))
