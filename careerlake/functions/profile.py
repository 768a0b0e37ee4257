"""Extract position, active years and award counts from the raw HTML of a player's page.

When a field has several patterns, pattern order takes precedence over match position in the page.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    exists,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)

from careerlake.functions.text import (
    WHITESPACE_PATTERN,
    extract_first_match,
    non_empty,
    strip,
)
from careerlake.functions.values import typed_literal, evaluate_once

# Patterns for the text after `Position:`, in priority order.
POSITION_PATTERNS = (
    r"<strong>([^<]+)</strong>",
    rf"([A-Z][a-z]+{WHITESPACE_PATTERN}+[A-Z][a-z]+)",
    r"([A-Z][a-z]+)",
)
POSITION_SEPARATORS = "▪•"
MAX_POSITION_LENGTH = 29

# Patterns for the end of a year range, in priority order.
CAREER_END_PATTERNS = ("[0-9]{4}", "Present")

# Title patterns for each award, in priority order. A space matches any run of whitespace.
AWARD_TITLES = {
    "championships": ("NBA [Cc]hamp",),
    "mvp_awards": (
        "NBA Most Valuable Player",
        "NBA MVP",
        f"MVP[{WHITESPACE_PATTERN}<]",
    ),
    "all_star_selections": ("NBA All-Star", "All-Star"),
    "all_nba_selections": ("All-NBA",),
}
# Every title contains one of these keywords, so pages without any can skip the regex search.
AWARD_KEYWORDS = ("NBA", "MVP", "All-Star")


def position(html: Column) -> Column:
    """Extract the playing position, using the first capture with a valid length after trimming."""

    def extract_candidate(pattern: str) -> Column:
        captured = regexp_extract(html, f"Position:{WHITESPACE_PATTERN}*+{pattern}", 1)
        trimmed = strip(regexp_extract(captured, f"[^{POSITION_SEPARATORS}]*+", 0))
        return extract_first_match(trimmed, rf"(?s)\A(.{{1,{MAX_POSITION_LENGTH}}})\z")

    return coalesce(*map(extract_candidate, POSITION_PATTERNS))


def years_active(html: Column) -> Column:
    """Extract the first `YYYY-YYYY`, falling back to `YYYY-Present`, with whitespace removed."""
    start_pattern = f"[0-9]{{4}}{WHITESPACE_PATTERN}*+-{WHITESPACE_PATTERN}*+"
    year_ranges = (
        regexp_extract(html, start_pattern + end_pattern, 0)
        for end_pattern in CAREER_END_PATTERNS
    )
    return regexp_replace(
        coalesce(*map(non_empty, year_ranges)), WHITESPACE_PATTERN, ""
    )


def _award_suffix_pattern(*titles: str) -> str:
    """Build a regex for the part of an award mention that follows the count."""
    return f"[×x]{WHITESPACE_PATTERN}*+(?:{'|'.join(titles).replace(' ', WHITESPACE_PATTERN + '++')})"


def extract_award_counts(html: Column) -> Column:
    """Return a struct with the count N from each award's first `Nx <title>` mention.

    A count is 0 if the award is not mentioned and null if it overflows 64 bits. The page is scanned
    once for all awards, and each count is then extracted from the short list of mentions.
    """
    count_pattern = f"([0-9](?![^0-9×x{WHITESPACE_PATTERN}])(?<![0-9]{{2}})[0-9]*+){WHITESPACE_PATTERN}*+"
    any_award_pattern = _award_suffix_pattern(
        *(title for titles in AWARD_TITLES.values() for title in titles)
    )
    has_keyword = exists(
        typed_literal(AWARD_KEYWORDS, "array<string>"),
        lambda keyword: html.contains(keyword),
    )
    matches = when(
        has_keyword, regexp_extract_all(html, lit(count_pattern + any_award_pattern), 0)
    )

    def extract_count(mentions: Column, award: str) -> Column:
        candidates = (
            regexp_extract(mentions, count_pattern + _award_suffix_pattern(t), 1)
            for t in AWARD_TITLES[award]
        )
        return (
            coalesce(*map(non_empty, candidates), lit("0"))
            .try_cast("bigint")
            .alias(award)
        )

    return evaluate_once(
        concat_ws(";", matches),
        lambda mentions: struct(
            *(extract_count(mentions, award) for award in AWARD_TITLES)
        ),
    )
