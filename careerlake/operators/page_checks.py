"""Quality checks that distinguish site layout changes and wrong pages from missing data."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pandas_udf,
    regexp_extract_all,
    when,
)

from careerlake.functions import html
from careerlake.operators import extraction
from careerlake.schemas import ADVANCED_STATS, PER_GAME_STATS

STAT_NAME_PATTERN = r"""data-stat=(["'])([A-Za-z0-9_]++)\1"""

# Allow for rounding: both career and season averages are published to one decimal place.
POINTS_TOLERANCE = 0.1


def count_pages_by_stage(pages: DataFrame) -> DataFrame:
    """Count pages by marker and final extraction stage, with an example URL for each group."""
    counts = (
        extraction.diagnose_extraction_stages(pages)
        .groupBy("marker", "stage")
        .agg(count("*").alias("pages"), F.min("url").alias("example_url"))
    )
    share = col("pages") / F.sum("pages").over(Window.partitionBy("marker"))
    return counts.select(
        "marker", "stage", "pages", share.alias("share"), "example_url"
    )


def profile_stat_names(pages: DataFrame) -> DataFrame:
    """Count occurrences and pages per `data-stat` name, and flag the names that are collected."""
    names_df = pages.select(
        regexp_extract_all("html", lit(STAT_NAME_PATTERN), 2).alias("names")
    )
    # Explode each page's names followed by a deduplicated copy, so that distinct pages can be
    # counted without shuffling a row for every page and name.
    exploded_df = names_df.selectExpr(
        "size(names) AS matches",
        "posexplode(concat(names, array_distinct(names))) AS (at, stat)",
    )
    counts = exploded_df.groupBy("stat").agg(
        expr("count_if(at < matches) AS occurrences"),
        expr("count_if(at >= matches) AS pages"),
    )
    return counts.withColumns(
        {
            "share": col("pages") / pages.agg(count("*")).scalar(),
            "is_collected": col("stat").isin(
                *PER_GAME_STATS.values(), *ADVANCED_STATS.values()
            ),
        }
    )


def _normalized_names_match(left: Column, right: Column) -> Column:
    """Check whether two names match, ignoring accents, case, whitespace and punctuation.

    Spark has no Unicode decomposition, so names that differ are normalized in a pandas UDF.
    """

    def normalize_names(names: pd.Series) -> pd.Series:
        decomposed = names.dropna().astype(str).str.normalize("NFD").str.lower()
        return decomposed.astype("string[pyarrow]").str.replace(
            r"[^\pL\p{Nd}]+", "", regex=True
        )

    @pandas_udf("boolean")
    def names_match_udf(left_names: pd.Series, right_names: pd.Series) -> pd.Series:
        return (normalize_names(left_names) == normalize_names(right_names)).reindex(
            left_names.index
        )

    names_differ = left != right
    return ~names_differ | names_match_udf(
        when(names_differ, left), when(names_differ, right)
    )


def check_roster_names(
    roster: DataFrame, pages: DataFrame, base_url: str = extraction.BASE_URL
) -> DataFrame:
    """Compare each roster name with the heading of the page for that player's ID."""
    heading = html.compact_text(html.extract_first_heading(col("html")))
    headings = pages.select("url", heading.alias("page_name"))
    name = col("name")
    page_name = col("page_name")
    match_status = (
        when(page_name.isNull(), "no_name")
        .when(page_name == name, "same")
        .when(_normalized_names_match(name, page_name), "variant")
        .otherwise("different")
    )
    joined_df = extraction.with_urls(roster, base_url).join(headings, "url")
    return joined_df.select(
        "player_id", "name", "page_name", match_status.alias("verdict")
    )


def reconcile_career_rows(pages: DataFrame) -> DataFrame:
    """Check each page's career games and points per game against its aggregated season rows."""
    totals = (
        extraction.extract_career_and_season_stats(pages)
        .where("g > 0")
        .groupBy("url", "career_games", "career_points")
        .agg(
            expr("try_sum(g) AS season_games"),
            expr(
                "sum(g * pts_per_g) / sum(nvl2(pts_per_g, double(g), NULL)) AS season_points"
            ),
        )
    )
    return totals.selectExpr(
        "url",
        "season_games",
        "career_games",
        "career_games = season_games AS games_agree",
        "season_points",
        "career_points",
        f"round(abs(career_points - season_points), 6) <= {POINTS_TOLERANCE}D AS points_agree",
    )
