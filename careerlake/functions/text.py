"""String helpers, each of which evaluates its argument only once."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    substr,
)

# Unicode whitespace. The JVM's `\s` does not match the no-break space, among others.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def extract_first_match(text: Column, pattern: str) -> Column:
    """Return group 1 of a pattern anchored with `\\A`, or null if it does not match."""
    return get(regexp_extract_all(text, lit(pattern)), 0)


def non_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return get(array_remove(array(text), ""), 0)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def byte_slice(text: Column, start: Column, length: Column | None = None) -> Column:
    """Slice by byte offset to avoid scanning the string. The range must not split a character."""
    return substr(text.cast("binary"), start, length).cast("string")
