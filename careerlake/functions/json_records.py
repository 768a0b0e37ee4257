"""Serialize records as sparse JSON and parse them with strict validation.

Spark's JSON parser is lenient: it ignores content after the first value and coerces any value to
a string. A stored record must be exactly one object, and each field must have its declared type.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    to_json,
    try_validate_utf8,
    when,
    xxhash64,
)

from careerlake.functions.values import finite_sql, evaluate_once, parse_number

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_SENTINEL_FIELD = "_seal"

# Before parsing, the string "a" is rewritten to "a|" and the number 1 to "|1". This avoids type
# coercion, so one bad field cannot fail the whole record, and the marker preserves the JSON type.
_TYPE_MARKER = "|"
_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_NUMBER_PATTERN = r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|NaN|-?Infinity)(?!\s*+:)"
_NEXT_SCALAR_PATTERN = rf'(?s)\G([^"0-9NI-]*+)(?:{_STRING_PATTERN}|{_NUMBER_PATTERN})'


def _serializable_field_sql(field: str, data_type: str) -> str:
    return finite_sql(field) if data_type == "double" else field


def encode(schema: Mapping[str, str], indented: bool = False) -> Column:
    """Serialize the columns in `schema` as a JSON object, omitting nulls, NaN and infinities."""
    fields = ", ".join(
        f"{_serializable_field_sql(field, data_type)} AS {field}"
        for field, data_type in schema.items()
    )
    options = {"ignoreNullFields": "true", "pretty": str(indented)}
    return to_json(expr(f"struct({fields})"), options)


def encoded_field_names(schema: Mapping[str, str]) -> Column:
    """Return the keys that `encode` writes as a comma-separated string."""
    name_exprs = (
        f"nvl2({_serializable_field_sql(field, data_type)}, '{field}', NULL)"
        for field, data_type in schema.items()
    )
    return expr(f"concat_ws(',', {', '.join(name_exprs)})")


def parse_json_object(content: Column, schema: Mapping[str, str]) -> Column:
    """Parse bytes into a struct for `get_typed_value`, or null unless they are one JSON object.

    The unquoted tokens `NaN`, `Infinity` and `-Infinity` are allowed. To detect trailing content,
    the object is parsed as the first item of an array whose second item is a sentinel. The sentinel
    holds a hash of the input, so the input cannot contain it.
    """
    text = try_validate_utf8(content.cast("string"))
    text = regexp_replace(text, _NEXT_SCALAR_PATTERN, f'$1"$2{_TYPE_MARKER}$3"')
    digest = xxhash64(content)
    wrapped = concat(
        lit('{"items":['), text, lit(f',{{"{_SENTINEL_FIELD}":'), digest, lit("}]}")
    )
    fields_ddl = (
        "".join(f"`{field}{_TYPE_MARKER}` string, " for field in schema)
        + f"{_SENTINEL_FIELD} bigint"
    )
    parsed = from_json(
        wrapped,
        f"items array<struct<{fields_ddl}>>, _error string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(document: Column) -> Column:
        items = document["items"]
        sentinel_matches = get(items, 1)[_SENTINEL_FIELD] == digest
        return when(document["_error"].isNull() & sentinel_matches, get(items, 0))

    return evaluate_once(parsed, unwrap_if_valid)


def get_typed_value(struct_col: str, field: str, data_type: str) -> Column:
    """Return a field as a `string`, `bigint` or finite `double`, or null on a type mismatch."""
    field_path = f"{struct_col}.`{field}{_TYPE_MARKER}`"
    if data_type == "string":
        return expr(
            f"IF(endswith({field_path}, '{_TYPE_MARKER}'), left({field_path}, length({field_path}) - 1), NULL)"
        )
    return when(
        col(field_path).startswith(_TYPE_MARKER),
        parse_number(f"substring({field_path}, 2)", data_type),
    )
