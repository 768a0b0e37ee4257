"""Jobs for each step of parsing saved pages into typed records, plus page content checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careerlake.functions import profile
from careerlake.operators import extraction, page_checks
from careerlake.operators.extraction import ADVANCED_MARKER, BASE_URL, PER_GAME_MARKER
from careerlake.schemas import ADVANCED_STATS, METRICS, PER_GAME_STATS
from careerlake.sources.inputs import Inputs, read_pages, read_table


def player_urls(
    spark: SparkSession, inputs: Inputs, base_url: str = BASE_URL
) -> DataFrame:
    """Build the page URL for each roster player."""
    return extraction.with_urls(read_table(spark, inputs, "roster"), base_url)


def table_by_marker(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the per-game and advanced tables from each page, even inside HTML comments."""
    return extraction.extract_tables_by_marker(read_pages(spark, inputs))


def table_cells(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List every cell of both stat tables with its position, stat name and cleaned text."""
    return extraction.extract_table_cells(table_by_marker(spark, inputs))


def career_row(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each table's career summary row and the rule that selected it."""
    return extraction.extract_career_rows(table_by_marker(spark, inputs))


def per_game_stats(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract career games, points, rebounds and assists as raw strings."""
    pages = read_pages(spark, inputs)
    return extraction.with_career_stats(pages, {PER_GAME_MARKER: PER_GAME_STATS}).drop(
        "html"
    )


def advanced_stats(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the six advanced career stats as raw strings."""
    pages = read_pages(spark, inputs)
    return extraction.with_career_stats(pages, {ADVANCED_MARKER: ADVANCED_STATS}).drop(
        "html"
    )


def player_position(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the playing position from each page."""
    position = profile.position(col("html"))
    return read_pages(spark, inputs).select("url", position.alias("position"))


def player_years_active(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the range of active years from each page."""
    years = profile.years_active(col("html"))
    return read_pages(spark, inputs).select("url", years.alias("years_active"))


def accolade_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract championship, MVP, All-Star and All-NBA counts from each page."""
    return extraction.with_award_counts(read_pages(spark, inputs)).drop("html")


def coerce_types(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cast each page's metrics to numeric types and list the fields that failed to cast."""
    typed = extraction.with_metrics(read_pages(spark, inputs))
    return typed.selectExpr("url", *METRICS, "failed_fields")


def player_records(
    spark: SparkSession, inputs: Inputs, base_url: str = BASE_URL
) -> DataFrame:
    """Parse each roster player's page into one flat, typed career record.

    Fields are extracted independently, so a malformed section only affects the fields it contains.
    """
    roster = read_table(spark, inputs, "roster")
    return extraction.player_records(roster, read_pages(spark, inputs), base_url)


def season_rows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the per-season rows, which are not included in the career record."""
    return extraction.extract_season_rows(read_pages(spark, inputs))


def extraction_diagnostics(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count extraction failures by stage to distinguish layout changes from missing data."""
    return page_checks.count_pages_by_stage(read_pages(spark, inputs))


def stat_column_census(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count stat names across pages to detect renamed columns and stats that are not extracted."""
    return page_checks.profile_stat_names(read_pages(spark, inputs))


def roster_name_check(
    spark: SparkSession, inputs: Inputs, base_url: str = BASE_URL
) -> DataFrame:
    """Compare roster names with page headings to detect IDs that resolve to the wrong player."""
    roster = read_table(spark, inputs, "roster")
    return page_checks.check_roster_names(
        roster, read_table(spark, inputs, "player_pages"), base_url
    )


def career_row_check(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile each career row with the page's season rows to detect a wrong row or cell."""
    return page_checks.reconcile_career_rows(read_pages(spark, inputs))
