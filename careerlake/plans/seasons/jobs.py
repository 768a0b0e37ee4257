"""Analyze careers from per-season stats: league context, peak performance and teammates."""

from pyspark.sql import DataFrame, SparkSession

from careerlake.operators import ratings, seasons
from careerlake.operators.quality import COMPLETENESS_TARGET
from careerlake.sources.inputs import Inputs, read_table, read_tables
from careerlake.sources.store import Store


def _read_season_lines(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_table(spark, inputs, "season_lines")


def season_zscores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute z-scores for points, rebounds and assists per season rather than per decade."""
    return seasons.season_zscores(_read_season_lines(spark, inputs))


def peak_vs_longevity(
    spark: SparkSession, inputs: Inputs, years: int = seasons.PEAK_YEARS
) -> DataFrame:
    """Compare win shares in each player's best window of consecutive years to the career total."""
    return seasons.peak_vs_longevity(_read_season_lines(spark, inputs), years)


def all_time_leaders_by_season(
    spark: SparkSession, inputs: Inputs, places: int = seasons.NUM_LEADERS
) -> DataFrame:
    """Return the top N players by cumulative career win shares after each season."""
    return seasons.compute_all_time_leaders(_read_season_lines(spark, inputs), places)


def teammate_context(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute teammate strength and the player's share of team scoring for each season."""
    return seasons.teammate_context(_read_season_lines(spark, inputs))


def complete_careers(
    spark: SparkSession, inputs: Inputs, store_root: str | None = None
) -> DataFrame:
    """Fill missing metrics in bronze records from season lines. Writes `silver/completed_careers`.

    Reports each metric's fill rate before and after, and whether the final rate meets the target.
    """
    store = Store(spark, store_root)
    records, season_lines = read_tables(spark, inputs, "bronze_players", "season_lines")
    table = store.table("silver/completed_careers")
    careers = table.replace(seasons.completed_careers(records, season_lines))

    def build_fill_rate_expr(metric: str) -> str:
        rate_after = f"avg(int({metric} IS NOT NULL))"
        rate_before = f"avg(int({metric} IS NOT NULL AND find_in_set('{metric}', filled_fields) = 0))"
        meets_target = f"{rate_after} >= {COMPLETENESS_TARGET}D"
        return f"struct({rate_before} AS before, {rate_after} AS after, {meets_target} AS meets_target) AS {metric}"

    fill_rates = careers.selectExpr(
        *map(build_fill_rate_expr, seasons.CAREER_AGGREGATES)
    ).first()
    store.report(
        "complete_careers",
        target=COMPLETENESS_TARGET,
        **fill_rates.asDict(recursive=True),
    )
    return careers


def season_adjusted_scoring(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    iterations: int = ratings.ITERATIONS,
) -> DataFrame:
    """Estimate each player's scoring rate, adjusted for season effects.

    Writes the fitted season effects to `gold/season_effects`.
    """
    players, effects = ratings.fit_season_adjusted_scoring(
        _read_season_lines(spark, inputs), iterations
    )
    Store(spark, store_root).table("gold/season_effects").replace(effects)
    return players


def teammate_rank(
    spark: SparkSession, inputs: Inputs, iterations: int = ratings.ITERATIONS
) -> DataFrame:
    """Rate players with PageRank over the graph of which teammates they outperformed."""
    return ratings.compute_teammate_pagerank(
        _read_season_lines(spark, inputs), iterations
    )
