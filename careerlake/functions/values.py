"""Column helpers for numbers, arrays and literals."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    from_json,
    lit,
    rint,
    transform,
    try_element_at,
    when,
)

# Decimal places for comparing scores and similarities, so floating-point error never breaks a tie.
DECIMALS = 6

# Accepted numeric string formats. A plain cast would also accept `nan` or `1.5d`.
NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]++\z",
    "double": r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
}


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value`, evaluating `value` only once per row.

    Spark does not eliminate common subexpressions across conditional branches or lambda calls.
    """
    return transform(array(value), func)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive top-level column so downstream filters and projections do not recompute it.

    The optimizer inlines ordinary column expressions, but not the output of a generator.
    """
    return explode(array(value))


def finite(expr: str) -> Column:
    """Replace NaN and infinities with null in a named column or SQL expression."""
    return F.expr(finite_sql(expr))


def finite_sql(expr: str) -> str:
    """Return `finite` as a SQL string for use inside a larger expression."""
    return f"IF(abs(double({expr})) < double('inf'), {expr}, NULL)"


def parse_number(expr: str, data_type: str) -> Column:
    """Parse a string column as a `bigint` or finite `double`. Return null for invalid input."""
    cast_sql = f"try_cast({expr} AS {data_type})"
    return F.expr(
        f"IF({expr} RLIKE r'{NUMBER_PATTERNS[data_type]}', {finite_sql(cast_sql)}, NULL)"
    )


def descending_score_key(score: Column | str) -> Column:
    """Return the rounded, negated score, so that an ascending sort puts high scores first.

    Uses `rint` because Spark's `round` converts each value through a decimal string.
    """
    value = col(score) if isinstance(score, str) else score
    return 0 - rint(value * 10.0**DECIMALS) / 10.0**DECIMALS


def typed_literal(value, data_type: str) -> Column:
    """Convert a nested Python value of any size to a single literal of the given type."""
    return from_json(lit(json.dumps(value)), data_type)


def weighted_sum_sql(array_col: str, weights: Iterable[float], intercept: float) -> str:
    """Build SQL for the weighted sum of an array column's elements plus an intercept."""
    terms = (
        f"{array_col}[{i}] * double('{float(weight)}')"
        for i, weight in enumerate(weights)
    )
    return f"(double('{float(intercept)}') + {' + '.join(terms)})"


def search_sorted_right(sorted_array: Column, max_length: int, value: Column) -> Column:
    """Count the elements <= `value` in a sorted array of at most `max_length` elements.

    Uses binary search, so even a long array needs only a few comparisons per row.
    """
    steps = [2**power for power in reversed(range(max_length.bit_length()))]

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            next_index = index + step
            return when(
                try_element_at(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        return aggregate(typed_literal(steps, "array<int>"), lit(0), advance)

    return evaluate_once(value, binary_search)


def matching_condition_names(conditions: dict[str, str]) -> Column:
    """Return a sorted array of the names whose SQL condition is true."""
    names_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in sorted(conditions.items())
    )
    return F.expr(f"array_compact(array({names_sql}))")


def leader(left: str, right: str) -> Column:
    """Return `left` or `right` for the greater column, `tie` if equal, null if either is null."""
    return F.expr(
        f"CASE WHEN {left} > {right} THEN 'left' WHEN {left} < {right} THEN 'right' "
        f"WHEN {left} = {right} THEN 'tie' END"
    )
