"""Extract the career summary row and the season rows from an HTML statistics table."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    flatten,
    get,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from careerlake.functions import html
from careerlake.functions.text import WHITESPACE_PATTERN
from careerlake.functions.values import typed_literal, evaluate_once

# Patterns matching the text of a career row and the label of a season row.
CAREER_LABEL_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}*+[0-9]++{WHITESPACE_PATTERN}++Yrs|Career"
)
SEASON_LABEL_PATTERN = r"\A[0-9]{4}-[0-9]{2}\z"

# Sections searched for a career row, in order, before falling back to the `class` attribute.
CAREER_SECTIONS = {"footer": "tfoot", "body": "tbody"}


def extract_rows_with_section(table: Column) -> Column:
    """Return all rows of a table in document order, as structs of `section` and `markup`."""

    def extract_section_rows(fragment: Column) -> Column:
        section = html.get_section_name(fragment).alias("section")
        return transform(
            html.extract_rows(fragment),
            lambda row: struct(section, row.alias("markup")),
        )

    return flatten(
        transform(
            html.split_table_sections(html.sanitize_table(table)), extract_section_rows
        )
    )


def find_career_row(table: Column) -> Column:
    """Return a table's career summary row as a struct of `found_by` and `markup`, or null.

    Fallback rules are evaluated lazily, so season rows are never parsed on a typical page.
    """

    def has_career_label(row: Column) -> Column:
        return html.has_data_cell(row) & html.extract_inner_text(row).rlike(
            CAREER_LABEL_PATTERN
        )

    def has_career_class(row: Column) -> Column:
        return html.get_attribute(row, "class").rlike("(?i)career")

    def find_first_row(
        found_by: str, markup: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        def to_struct(row: Column) -> Column:
            return struct(lit(found_by).alias("found_by"), row.alias("markup"))

        return get(
            transform(F.filter(html.extract_rows(markup), predicate), to_struct), 0
        )

    def search(markup: Column) -> Column:
        label_matches = (
            find_first_row(
                found_by, html.extract_first_section(markup, section), has_career_label
            )
            for found_by, section in CAREER_SECTIONS.items()
        )
        return coalesce(
            *label_matches, find_first_row("class", markup, has_career_class)
        )

    return evaluate_once(html.sanitize_table(table), search)


def find_career_row_number(table: Column, career_row: Column) -> Column:
    """Return the 1-based position of a `find_career_row` result among all rows of the table."""
    section = try_element_at(
        typed_literal(CAREER_SECTIONS, "map<string, string>"), career_row["found_by"]
    )

    def is_career_row(row: Column) -> Column:
        in_section = section.isNull() | (row["section"] == section)
        return (row["markup"] == career_row["markup"]) & in_section

    return array_position(
        transform(extract_rows_with_section(table), is_career_row), True
    ).cast("int")


def extract_stat_texts(row: Column, stats: Iterable[str]) -> Column:
    """Return an array with the text of the row's first `td` for each stat, in `stats` order."""

    def with_stat_name(cell: Column) -> Column:
        return struct(
            html.get_attribute(cell, "data-stat").alias("stat"), cell.alias("markup")
        )

    def select_cells(cells: Column) -> Column:
        return transform(
            typed_literal(list(stats), "array<string>"),
            lambda stat: get(F.filter(cells, lambda cell: cell["stat"] == stat), 0)[
                "markup"
            ],
        )

    return transform(
        evaluate_once(
            transform(html.extract_data_cells(row), with_stat_name), select_cells
        ),
        html.compact_text,
    )


def extract_season_texts(table: Column, stats: Iterable[str]) -> Column:
    """Return a table's season rows as structs of `row_no`, `label` and the `texts` of `stats`."""

    def parse_season_row(row: Column, index: Column) -> Column:
        def build_season(label: Column) -> Column:
            texts = extract_stat_texts(row, stats).alias("texts")
            season = struct((index + 1).alias("row_no"), label.alias("label"), texts)
            return when(label.rlike(SEASON_LABEL_PATTERN), season)

        return evaluate_once(
            evaluate_once(html.extract_first_cell(row), html.compact_text), build_season
        )

    return array_compact(
        transform(html.extract_rows(html.sanitize_table(table)), parse_season_row)
    )
