"""Extract tables, cells, career rows and typed records from HTML pages.

Every transformation is a projection of a DataFrame with an `html` column, so pages are parsed in
the JVM by the tasks that read them, and column pruning skips extractors whose fields are unused.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    transform,
    when,
)

from careerlake.functions import html, profile, stat_tables
from careerlake.functions.values import (
    typed_literal,
    evaluate_once,
    matching_condition_names,
    parse_number,
)
from careerlake.schemas import (
    ADVANCED_STATS,
    AWARDS,
    PAGE_FIELDS,
    PER_GAME_STATS,
    PERFORMANCE_METRICS,
    RECORD_FIELDS,
    RECORD_TYPES,
)

BASE_URL = "https://stats.example"

# A table is identified by a marker: a `data-stat` name that is unique to that table type.
PER_GAME_MARKER = "pts_per_g"
ADVANCED_MARKER = "per"
CAREER_TABLES = {PER_GAME_MARKER: PER_GAME_STATS, ADVANCED_MARKER: ADVANCED_STATS}
MARKERS = tuple(CAREER_TABLES)

# Stats extracted from the season rows of each table.
SEASON_PER_GAME = ("g", "pts_per_g", "trb_per_g", "ast_per_g")
SEASON_ADVANCED = ("per", "ws")


def _columns_except(df: DataFrame, *excluded_cols: str) -> list[str]:
    return [name for name in df.columns if name not in excluded_cols]


def _extract_marker_table(marker: str) -> Column:
    return html.extract_table(col("html"), lit(marker))


def page_path(prefix: str) -> Column:
    """Build the page path for `player_id` under a directory or URL, or null for an empty ID."""
    path = expr("'/' || lower(left(player_id, 1)) || '/' || player_id || '.html'")
    return when(col("player_id") != "", concat(lit(prefix), path))


def with_urls(roster: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Add each player's page `url`, which is null for an empty ID."""
    return roster.withColumn("url", page_path(f"{base_url.rstrip('/')}/players"))


def _explode_markers(pages: DataFrame, markers: Sequence[str]) -> DataFrame:
    return pages.withColumn(
        "marker", explode(typed_literal(list(markers), "array<string>"))
    )


def extract_tables_by_marker(
    pages: DataFrame, markers: Sequence[str] = MARKERS
) -> DataFrame:
    """Return one row per page and `marker`, replacing `html` with a nullable `table_html`."""
    table = html.extract_table(col("html"), col("marker"))
    return _explode_markers(pages, markers).withColumn("table_html", table).drop("html")


def extract_table_cells(tables: DataFrame) -> DataFrame:
    """Explode `table_html` into one row per cell, with its position, tag, stat name and text."""
    passthrough_cols = _columns_except(tables, "table_html")
    table_rows = stat_tables.extract_rows_with_section(col("table_html"))
    rows_df = tables.select(
        *passthrough_cols, posexplode(table_rows).alias("row_at", "row")
    )
    cells_df = rows_df.select(
        "*", posexplode(html.extract_cells(col("row.markup"))).alias("at", "cell")
    )
    cell = col("cell")
    return cells_df.select(
        *passthrough_cols,
        expr("row_at + 1 AS row_no"),
        expr("at + 1 AS cell_no"),
        "row.section",
        html.get_cell_tag(cell).alias("tag"),
        html.get_attribute(cell, "data-stat").alias("stat"),
        html.compact_text(cell).alias("cell_text"),
    )


def extract_career_rows(tables: DataFrame) -> DataFrame:
    """Return the match method, row number and label of each table's career row, if it has one."""
    table = col("table_html")
    career = col("career")
    # Drop nulls with a generator: a filter would be pushed down and parse each table twice.
    career_row = explode(array_compact(array(stat_tables.find_career_row(table))))
    return tables.withColumn("career", career_row).select(
        *_columns_except(tables, "table_html"),
        "career.found_by",
        stat_tables.find_career_row_number(table, career).alias("row_no"),
        evaluate_once(
            html.extract_first_cell(career["markup"]), html.compact_text
        ).alias("label"),
    )


@cache
def _extract_career_texts(marker: str, stats: tuple[str, ...]) -> Column:
    return stat_tables.extract_stat_texts(
        stat_tables.find_career_row(_extract_marker_table(marker))["markup"], stats
    )


def with_career_stats(
    pages: DataFrame, tables: Mapping[str, Mapping[str, str]] = CAREER_TABLES
) -> DataFrame:
    """Add career stats as string columns. `tables` maps each marker to `{field: stat name}`."""
    text_cols, field_exprs = {}, []
    for table_idx, (marker, stats) in enumerate(tables.items()):
        text_cols[f"_texts{table_idx}"] = _extract_career_texts(
            marker, tuple(stats.values())
        )
        field_exprs += [
            f"_texts{table_idx}[{i}] AS {field}" for i, field in enumerate(stats)
        ]
    return pages.withColumns(text_cols).selectExpr(*pages.columns, *field_exprs)


def with_award_counts(pages: DataFrame) -> DataFrame:
    """Add the four award counts, defaulting to 0 for awards the page does not mention."""
    awards_df = pages.withColumn("_awards", profile.extract_award_counts(col("html")))
    return awards_df.selectExpr(*pages.columns, "_awards.*")


def coerce_numeric_columns(
    raw_df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Parse string columns as numbers, nulling invalid fields and listing them in `failed_fields`."""
    parsed_cols = {
        f"_{field}": parse_number(field, dtype) for field, dtype in column_types.items()
    }
    failed_fields = matching_condition_names(
        {field: f"{field} IS NOT NULL AND _{field} IS NULL" for field in column_types}
    )
    return raw_df.withColumns(parsed_cols).select(
        *(
            expr(f"_{name} AS {name}") if name in column_types else name
            for name in raw_df.columns
        ),
        array_join(failed_fields, ",").alias("failed_fields"),
    )


def with_metrics(pages: DataFrame) -> DataFrame:
    """Add the 14 typed metrics and `failed_fields`. Award counts of 0 become null."""
    award_cols = {award: expr(f"nullif({award}, 0)") for award in AWARDS}
    raw_df = with_career_stats(with_award_counts(pages).withColumns(award_cols))
    return coerce_numeric_columns(
        raw_df, {field: RECORD_TYPES[field] for field in PERFORMANCE_METRICS}
    )


def extract_fields(pages: DataFrame) -> DataFrame:
    """Replace `html` with the 16 record fields extracted from the page."""
    page = col("html")
    profile_cols = {
        "position": profile.position(page),
        "years_active": profile.years_active(page),
    }
    extracted_df = with_metrics(pages.withColumns(profile_cols))
    return extracted_df.selectExpr(*_columns_except(pages, "html"), *PAGE_FIELDS)


def player_records(
    roster: DataFrame, pages: DataFrame, base_url: str = BASE_URL
) -> DataFrame:
    """Return one record per roster player with a page, followed by any extra columns of `pages`.

    Fields are extracted before the join to avoid shuffling raw HTML.
    """
    players = with_urls(roster.select("player_id", "name"), base_url)
    records = extract_fields(pages).join(players, "url")
    return records.selectExpr(*RECORD_FIELDS, *_columns_except(pages, "url", "html"))


def extract_season_rows(pages: DataFrame) -> DataFrame:
    """Return one typed row per season row of the per-game table, with its advanced stats."""
    per_game_rows = stat_tables.extract_season_texts(
        _extract_marker_table(PER_GAME_MARKER), ["team_id", *SEASON_PER_GAME]
    )

    def join_advanced_rows(advanced_rows: Column) -> Column:
        def add_advanced_stats(row: Column) -> Column:
            matching_row = get(
                F.filter(advanced_rows, lambda other: other["label"] == row["label"]), 0
            )
            return row.withField("advanced", matching_row["texts"])

        return transform(per_game_rows, add_advanced_stats)

    passthrough_cols = _columns_except(pages, "html")
    seasons = evaluate_once(
        stat_tables.extract_season_texts(
            _extract_marker_table(ADVANCED_MARKER), SEASON_ADVANCED
        ),
        join_advanced_rows,
    )
    raw_df = pages.select(*passthrough_cols, inline(seasons)).selectExpr(
        *passthrough_cols,
        "row_no",
        "int(left(label, 4)) AS season",
        *(f"texts[{i}] AS {name}" for i, name in enumerate(("team", *SEASON_PER_GAME))),
        *(f"advanced[{i}] AS {name}" for i, name in enumerate(SEASON_ADVANCED)),
    )
    column_types = dict.fromkeys(SEASON_PER_GAME + SEASON_ADVANCED, "double") | {
        "g": "bigint"
    }
    return coerce_numeric_columns(raw_df, column_types).drop("failed_fields")


def extract_career_and_season_stats(pages: DataFrame) -> DataFrame:
    """Return each season row's games and points (`g`, `pts_per_g`) with the career values."""
    stats = ("g", "pts_per_g")

    def extract_seasons(table: Column) -> Column:
        def append_career_stats(career_stats: Column) -> Column:
            seasons = stat_tables.extract_season_texts(table, stats)
            return transform(seasons, lambda row: concat(row["texts"], career_stats))

        return evaluate_once(
            stat_tables.extract_stat_texts(
                stat_tables.find_career_row(table)["markup"], stats
            ),
            append_career_stats,
        )

    passthrough_cols = _columns_except(pages, "html")
    column_types = dict(
        zip((*stats, "career_games", "career_points"), ("bigint", "double") * 2)
    )
    seasons_df = pages.select(
        *passthrough_cols,
        explode(
            evaluate_once(_extract_marker_table(PER_GAME_MARKER), extract_seasons)
        ).alias("texts"),
    )
    raw_df = seasons_df.selectExpr(
        *passthrough_cols,
        *(f"texts[{i}] AS {name}" for i, name in enumerate(column_types)),
    )
    return coerce_numeric_columns(raw_df, column_types).drop("failed_fields")


def diagnose_extraction_stages(
    pages: DataFrame, markers: Sequence[str] = MARKERS
) -> DataFrame:
    """Report, per page and marker, the `stage` at which extraction fails or finds the career row."""
    page, marker = col("html"), col("marker")

    def classify_stage(table: Column) -> Column:
        found_by = coalesce(
            stat_tables.find_career_row(table)["found_by"], lit("no_career_row")
        )
        return (
            when(table.isNotNull(), found_by)
            .when(page.isNull() | (page == ""), "no_html")
            .when(html.find_marker_attribute(page, marker).isNull(), "no_marker")
            .when(
                html.split_table_at_marker(page, marker)[0].isNull(), "no_table_start"
            )
            .otherwise("no_table_end")
        )

    stage = evaluate_once(html.extract_table(page, marker), classify_stage)
    return _explode_markers(pages, markers).withColumn("stage", stage).drop("html")
