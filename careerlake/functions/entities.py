"""Decode semicolon-terminated HTML5 character references: named, decimal and hexadecimal.

Decoding runs in two passes so tags can be stripped in between without mistaking text for a tag.
"""

from functools import cache
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    conv,
    elt,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from careerlake.functions.values import evaluate_once

# Entities for HTML syntax characters. The ampersand must come last to avoid double decoding.
MARKUP_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}

_ENTITY_PATTERN = "&(?:#[0-9]++|#[xX][0-9a-fA-F]++|[A-Za-z0-9]++);"
# Browsers interpret numeric references in this range as Windows-1252.
_C1_CONTROL_CODES = range(0x80, 0xA0)


def _decode_numeric_entity(entity: Column) -> Column:
    digits = regexp_extract(entity, "(?i)&#x?0*([^;]{1,8})", 1)
    code = (
        when(entity.rlike("[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .cast("bigint")
    )

    def to_character(code: Column) -> Column:
        is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        return format_string("%c", when(is_valid, code).otherwise(0xFFFD).cast("int"))

    cp1252_chars = "".join(
        unescape(f"&#{control_code};") for control_code in _C1_CONTROL_CODES
    )
    return translate(
        evaluate_once(code, to_character),
        "".join(map(chr, _C1_CONTROL_CODES)),
        cp1252_chars,
    )


@cache
def _build_entity_lookup() -> list[Column]:
    """Build lookup strings of ` &name;characters` entries, bucketed by the name's first letter.

    The 1-based position of each bucket is the ASCII code of that letter.
    """
    buckets = [" "] * ord("z")
    for name, characters in html5.items():
        if name.endswith(";"):
            buckets[ord(name[0]) - 1] += f"&{name}{characters} "
    return list(map(lit, buckets))


def _decode_named_entity(entity: Column) -> Column:
    """Decode a named entity, leaving unknown names unchanged."""

    def extract_value(suffix: Column) -> Column:
        return when(suffix.startswith(" "), entity).otherwise(
            substring_index(suffix, " ", 1)
        )

    bucket = elt(F.ascii(substring(entity, 2, 1)), *_build_entity_lookup())
    return evaluate_once(
        call_function("substring_index", bucket, entity, lit(-1)), extract_value
    )


def decode_non_markup_entities(text: Column) -> Column:
    """Decode all references, but keep `MARKUP_ENTITIES` characters and bare ampersands escaped."""

    def decode_token(token: Column) -> Column:
        decoded = when(token.startswith("&#"), _decode_numeric_entity(token)).otherwise(
            _decode_named_entity(token)
        )
        for entity, character in reversed(MARKUP_ENTITIES.items()):
            decoded = replace(decoded, lit(character), lit(entity))
        return (
            when(~token.startswith("&") | token.isin(*MARKUP_ENTITIES), token)
            .when(token == "&", "&amp;")
            .when(token == "&nbsp;", html5["nbsp;"])
            .otherwise(decoded)
        )

    tokens = regexp_extract_all(text, lit(f"{_ENTITY_PATTERN}|&|[^&]++"), 0)
    return array_join(transform(tokens, decode_token), "")


def decode_markup_entities(text: Column) -> Column:
    """Decode the entities that `decode_non_markup_entities` leaves escaped."""
    for entity, character in MARKUP_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text
