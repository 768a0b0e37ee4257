"""Extract tables, rows, cells and their text from HTML.

Every repeated group in these patterns is possessive. The JVM then matches it iteratively instead of
recursively, so a huge table cannot cause a stack overflow or catastrophic backtracking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from careerlake.functions.entities import (
    decode_non_markup_entities,
    decode_markup_entities,
)
from careerlake.functions.text import (
    WHITESPACE_PATTERN,
    byte_slice,
    extract_first_match,
    non_empty,
)
from careerlake.functions.values import evaluate_once

# Maximum number of characters a table may extend before and after its marker.
MAX_CHARS_BEFORE = 49_999
MAX_CHARS_AFTER = 99_999

SECTION_TAGS = ("thead", "tbody", "tfoot")

_SECTION_TAG_PATTERN = "|".join(SECTION_TAGS)
_CELL_TAG_PATTERN = "t[dh]"
_TAG_NAME_END_PATTERN = r"(?=[\s/>])"
_QUOTED_VALUE_PATTERN = r"""(?:"[^"]*"|'[^']*')"""
_TAG_PATTERN = rf"<[A-Za-z/!?](?>[^<>=]*(?:=\s*{_QUOTED_VALUE_PATTERN}?[^<>=]*)*+)>"


def _until_tag_pattern(tag_names: str) -> str:
    """Build a regex matching everything up to the next opening or closing tag in `tag_names`."""
    return rf"[^<]*(?:<(?!/?(?:{tag_names})[\s/>])[^<]*)*+"


def _element_pattern(tag_name: str, stop_tags: str) -> str:
    """Build a regex matching an opening tag and its content. The closing tag may be missing."""
    return rf"(?i)<{tag_name}{_TAG_NAME_END_PATTERN}{_until_tag_pattern(stop_tags)}"


def find_marker_attribute(html: Column, marker: Column) -> Column:
    """Return `data-stat="<marker>"` as found in the page, preferring double quotes, or null."""
    double_quoted, single_quoted = (
        concat(lit(f"data-stat={q}"), marker, lit(q)) for q in "\"'"
    )
    return when(html.contains(double_quoted), double_quoted).when(
        html.contains(single_quoted), single_quoted
    )


def _null_if_too_long(text: Column, max_chars: int) -> Column:
    def check_length(value: Column) -> Column:
        fits_in_bytes = octet_length(value) <= max_chars
        return when(fits_in_bytes | (F.length(value) <= max_chars), value)

    return evaluate_once(text, check_length)


def _slice_from_last_table_open(text: Column) -> Column:
    # The last case-insensitive match cannot precede the last lowercase one, which is cheap to find.
    suffix_bytes = octet_length(substring_index(text, "<table", -1)) + len("<table")
    return extract_first_match(byte_slice(text, -suffix_bytes), r"(?is)\A.*(<table.*)")


def _slice_through_first_table_close(text: Column) -> Column:
    def slice_prefix(parts: Column) -> Column:
        length = octet_length(parts[0]) + len("</table>")
        return when(size(parts) == 2, byte_slice(text, lit(1), length))

    return evaluate_once(split(text, "</(?i:table)>", 2), slice_prefix)


def split_table_at_marker(html: Column, marker: Column) -> Column:
    """Split the enclosing table in two: up to the marker, and from the marker through `</table>`.

    A half is null if its table tag is missing or it exceeds `MAX_CHARS_BEFORE` / `MAX_CHARS_AFTER`.
    """

    def build_halves(prefix: Column) -> Column:
        head = _slice_from_last_table_open(prefix)
        tail = evaluate_once(
            byte_slice(html, octet_length(prefix) + 1), _slice_through_first_table_close
        )
        return array(
            _null_if_too_long(head, MAX_CHARS_BEFORE),
            _null_if_too_long(tail, MAX_CHARS_AFTER),
        )

    prefix = call_function(
        "substring_index", html, find_marker_attribute(html, marker), lit(1)
    )
    return evaluate_once(prefix, build_halves)


def extract_table(html: Column, marker: Column) -> Column:
    """Return the table enclosing a marker, or null.

    Comment delimiters are removed so that commented-out content is parsed too.
    """

    def uncomment(table: Column) -> Column:
        uncommented = replace(replace(table, lit("<!--")), lit("-->"))
        return when(table.contains("--"), uncommented).otherwise(table)

    raw_table = evaluate_once(
        split_table_at_marker(html, marker), lambda halves: concat(halves[0], halves[1])
    )
    return evaluate_once(raw_table, uncomment)


def sanitize_table(table: Column) -> Column:
    """Escape text inside attribute values that could be mistaken for a row, cell or section tag.

    The functions below rely on this to find elements with a simple regex search. Only the rare
    tables that contain such attribute values are tokenized and rebuilt.
    """
    tag_start_pattern = "<(?=/?[tT])"
    tag_in_value_pattern = "|".join(
        rf"{q}(?>[^{q}<]*(?:(?!{tag_start_pattern})<[^{q}<]*)*+)<" for q in "\"'"
    )

    def escape_token(token: Column) -> Column:
        return regexp_replace(token, rf"(?!\A){tag_start_pattern}", "&lt;")

    def escape_if_needed(markup: Column) -> Column:
        tokens = regexp_extract_all(markup, lit(f"{_TAG_PATTERN}|<?[^<]*"), 0)
        escaped = array_join(transform(tokens, escape_token), "")
        return when(
            markup.rlike(rf"=\s*(?:{tag_in_value_pattern})"), escaped
        ).otherwise(markup)

    return evaluate_once(table, escape_if_needed)


def split_table_sections(table: Column) -> Column:
    """Split a table into an array of fragments, before each opening or closing section tag."""
    return regexp_extract_all(
        table, lit(f"(?i)<{_until_tag_pattern(_SECTION_TAG_PATTERN)}"), 0
    )


def get_section_name(fragment: Column) -> Column:
    """Return the lowercase section tag that opens a `split_table_sections` fragment, or null."""
    name = lower(substring(fragment, 2, 5))
    return when(name.isin(*SECTION_TAGS), name)


def extract_first_section(table: Column, name: str) -> Column:
    """Return the markup of the first section with the given tag name, or an empty string."""
    return regexp_extract(table, _element_pattern(name, _SECTION_TAG_PATTERN), 0)


def extract_rows(markup: Column) -> Column:
    """Return an array with the markup of each `tr`."""
    return regexp_extract_all(
        markup, lit(_element_pattern("tr", "t(?:r|head|body|foot)")), 0
    )


def extract_cells(row: Column) -> Column:
    """Return an array with the markup of each `td` and `th`."""
    return regexp_extract_all(
        row, lit(_element_pattern(_CELL_TAG_PATTERN, _CELL_TAG_PATTERN)), 0
    )


def extract_data_cells(row: Column) -> Column:
    """Return an array with the markup of each `td`."""
    return regexp_extract_all(row, lit(_element_pattern("td", _CELL_TAG_PATTERN)), 0)


def extract_first_cell(row: Column) -> Column:
    """Return the markup of a row's first cell, or an empty string if it has none."""
    return regexp_extract(
        row, _element_pattern(_CELL_TAG_PATTERN, _CELL_TAG_PATTERN), 0
    )


def has_data_cell(row: Column) -> Column:
    return row.rlike(f"(?i)<td{_TAG_NAME_END_PATTERN}")


def get_cell_tag(cell: Column) -> Column:
    """Return a cell's tag name, `td` or `th`."""
    return lower(substring(cell, 2, 2))


def extract_first_heading(html: Column) -> Column:
    """Return the markup of the page's first `h1`, or null if it is missing or unclosed."""
    h1_pattern = rf"<h1{_TAG_NAME_END_PATTERN}(?>[^<]*(?:(?!</h1\s*>)(?:{_TAG_PATTERN}|<)[^<]*)*+)"
    return extract_first_match(
        html,
        rf"(?i)\A(?>[^<]*(?:<(?!h1{_TAG_NAME_END_PATTERN})[^<]*)*+)({h1_pattern})</h1",
    )


def get_attribute(element: Column, name: str) -> Column:
    """Return the value of the named attribute in an element's opening tag, or null."""
    other_attr_pattern = (
        rf"(?!{name}[\s=/>])[^\s=/>]+(?:\s*=\s*(?:{_QUOTED_VALUE_PATTERN}|[^\s>]*))?"
    )
    value_pattern = r"""(?:\s*=\s*["']?)?((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
    fallback = extract_first_match(
        element,
        rf"(?i)\A<\w++(?:[\s/]*+{other_attr_pattern})*+[\s/]*+{name}{value_pattern}",
    )
    # Fast path: the attribute is usually first and double-quoted, which is much cheaper to extract.
    first_quoted = substring_index(substring_index(element, '"', 2), '"', -1)
    return when(element.rlike(rf'\A<\w+ {name}="'), first_quoted).otherwise(fallback)


def _strip_and_decode(markup: Column, pattern: str) -> Column:
    """Remove matches of `pattern` and decode entities, except those formed by the removal."""
    text = decode_markup_entities(
        regexp_replace(decode_non_markup_entities(markup), pattern, "")
    )
    return when(markup.contains("&"), text).otherwise(
        regexp_replace(markup, pattern, "")
    )


def extract_inner_text(element: Column) -> Column:
    """Return all text inside an element, with entities decoded and whitespace preserved."""
    return _strip_and_decode(element, _TAG_PATTERN)


def compact_text(element: Column) -> Column:
    """Decode, trim and concatenate an element's text nodes. Return null if the result is empty."""
    trailing_space = rf"{WHITESPACE_PATTERN}(?<!{WHITESPACE_PATTERN}{{2}}){WHITESPACE_PATTERN}*+(?={_TAG_PATTERN}|\z)"
    cleaned = _strip_and_decode(
        element, f"{_TAG_PATTERN}{WHITESPACE_PATTERN}*|{trailing_space}"
    )
    # Fast path: most elements are a single tag and a plain number, which needs no cleaning.
    is_plain_value = element.rlike(r'\A<[a-z]+(?: [a-z-]+="[^"]*")*+>[\w.-]*\z')
    return non_empty(
        when(is_plain_value, substring_index(element, ">", -1)).otherwise(cleaned)
    )
