"""Column expressions to format and parse a chat template that round-trips losslessly.

    <s>[SYS]system text[/SYS][INST]user text[/INST][ANS]assistant text</s>

Any other role is formatted as `[ROLE]role[TEXT]text[/ROLE]`. A control string inside a text is
escaped by inserting a backslash after its first character, so content cannot open or close a turn.
Sequences that already look escaped get an extra backslash, and all other text is unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_CLOSE = "[/ROLE]"

_OPENING_DELIMITERS = (*(opening for opening, _ in ROLE_DELIMITERS.values()), ROLE_OPEN)
_CLOSING_DELIMITERS = (
    *(closing for _, closing in ROLE_DELIMITERS.values()),
    ROLE_CLOSE,
)
CONTROL_STRINGS = (BOS_TOKEN, ROLE_TEXT, *_OPENING_DELIMITERS, *_CLOSING_DELIMITERS)


def _alternation_pattern(strings) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"


_CONTROL_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*+{_alternation_pattern(control[1:] for control in CONTROL_STRINGS)})"
)


def escape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[]){_CONTROL_SUFFIX_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])\\{_CONTROL_SUFFIX_LOOKAHEAD}", "$1")


def format_turn(role: Column, text: Column) -> Column:
    """Escape `text` and wrap it in the delimiters for `role`. Neither argument may be null."""
    opening = concat(lit(ROLE_OPEN), escape(role), lit(ROLE_TEXT))
    closing = lit(ROLE_CLOSE)
    for name, delimiters in ROLE_DELIMITERS.items():
        opening = when(role == name, delimiters[0]).otherwise(opening)
        closing = when(role == name, delimiters[1]).otherwise(closing)
    return concat(opening, escape(text), closing)


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into an array with the original `role` and `text` of each turn."""
    custom_role_pattern = f"{re.escape(ROLE_OPEN)}(.*?){re.escape(ROLE_TEXT)}"
    turn_pattern = f"(?s)(?:{custom_role_pattern}|{_alternation_pattern(_OPENING_DELIMITERS)})(.*?){_alternation_pattern(_CLOSING_DELIMITERS)}"

    def parse_turn(turn: Column) -> Column:
        role = unescape(regexp_extract(turn, turn_pattern, 1))
        for name, (opening, _) in ROLE_DELIMITERS.items():
            role = when(turn.startswith(opening), name).otherwise(role)
        text = unescape(regexp_extract(turn, turn_pattern, 2))
        return struct(role.alias("role"), text.alias("text"))

    return transform(regexp_extract_all(formatted, lit(turn_pattern), 0), parse_turn)
