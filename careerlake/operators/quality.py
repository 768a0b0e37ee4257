"""Validation rules, integrity checks, reconciliation, and data quality targets."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    trim,
    try_divide,
)

from careerlake.functions.times import (
    WEEK_SECONDS,
    timestamp_ntz_literal,
    seconds_between,
)
from careerlake.functions.values import DECIMALS, finite_sql, matching_condition_names
from careerlake.operators.changes import writes
from careerlake.operators.warehouse import YEARS_ACTIVE_PATTERN
from careerlake.schemas import AWARDS, DOUBLE_METRICS, PAGE_FIELDS

ACCURACY_TARGET = 0.995
COMPLETENESS_TARGET = 0.98

# Maps each award in the official list to the record field that holds its count.
OFFICIAL_AWARD_FIELDS = {"championship": "championships", "mvp": "mvp_awards"}


class QualityError(Exception):
    """Raised when a job's output fails its quality checks and must not be published."""


def range_rule(column: str, low: float, high: float) -> str:
    """Build a rule that checks a value against inclusive bounds. NaN and infinities fail."""
    return f"{column} BETWEEN {low!r}D AND {high!r}D"


def matches(column: str, pattern: str) -> str:
    """Build a rule that requires the entire string to match a regular expression."""
    return rf"{column} RLIKE r'\A(?:{pattern})\z'"


def positive_integer_rule(column: str) -> str:
    """Build a rule that requires a positive integer, for sources with numeric keys."""
    return matches(f"string({column})", "[1-9][0-9]*")


# A rule is a SQL predicate. It fails only when it evaluates to `false`, so null values pass.
RECORD_RULES = {
    "player_id_format": matches("player_id", "[a-z]+[0-9]+"),
    "true_shooting_range": range_rule("true_shooting_pct", 0.3, 0.7),
    "box_plus_minus_range": range_rule("box_plus_minus", -10, 15),
}

_FIRST_YEAR = "try_cast(left(years_active, 4) AS int)"
_LAST_YEAR = "try_cast(substring(years_active, 6) AS int)"
_SEASONS = f"(1L + {_LAST_YEAR} - {_FIRST_YEAR})"

# A record that fails one of these additional rules is suspect, but is still loaded.
PLAUSIBILITY_RULES = {
    **RECORD_RULES,
    "name_filled": "trim(name) != ''",
    "url_names_player": "endswith(url, '/' || player_id || '.html')",
    "position_format": matches("position", "[A-Z][a-z]+([ -][A-Z][a-z]+)?"),
    "years_format": f"years_active RLIKE r'{YEARS_ACTIVE_PATTERN}'",
    "first_year_range": range_rule(_FIRST_YEAR, 1946, 2100),
    "career_length_range": range_rule(_SEASONS, 1, 30),
    "games_range": range_rule("games_played", 1, 2000),
    "points_range": range_rule("points_per_game", 0, 55),
    "rebounds_range": range_rule("rebounds_per_game", 0, 30),
    "assists_range": range_rule("assists_per_game", 0, 20),
    "efficiency_range": range_rule("player_efficiency_rating", -20, 40),
    "win_shares_range": range_rule("win_shares", -20, 350),
    "win_shares_per_48_range": range_rule("win_shares_per_48", -0.5, 0.5),
    "value_over_replacement_range": range_rule("value_over_replacement", -20, 200),
    "awards_positive": f"least({', '.join(AWARDS)}) > 0",
    "awards_fit_career": f"greatest({', '.join(AWARDS)}) <= {_SEASONS}",
}

SCORE_RULE = range_rule(f"round(score, {DECIMALS})", 0, 100)

IS_VALID = "size(failed_rules) = 0"


def with_failed_rules(
    df: DataFrame, rules: Mapping[str, str] = RECORD_RULES
) -> DataFrame:
    """Add `failed_rules`, a sorted array of the names of the rules each row fails."""
    failed_rules = matching_condition_names(
        {name: f"NOT ({rule})" for name, rule in rules.items()}
    )
    return df.withColumn("failed_rules", failed_rules)


def filter_valid_rows(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(IS_VALID).drop("failed_rules")


def filter_invalid_rows(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(f"NOT {IS_VALID}")


def explode_violations(checked_df: DataFrame, key: str = "player_id") -> DataFrame:
    """Return one row per rule violation, with the key and `rule_name`."""
    return checked_df.select(key, explode("failed_rules").alias("rule_name"))


def count_by_value(df: DataFrame, column: str, values: Iterable[str]) -> dict[str, int]:
    """Count the rows for each expected value of a column, including zero counts."""
    count_exprs = (f"count_if({column} = '{value}') AS `{value}`" for value in values)
    return df.selectExpr(*count_exprs).first().asDict()


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, key: str = "player_id"
) -> DataFrame:
    """Return the non-null `child` keys missing from `parent`, with their `child_rows` counts."""
    child_keys = (
        child.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("child_rows"))
    )
    # An anti join would be pushed below the aggregation, where a hot key still has all its rows.
    parent_keys = parent.select(key, lit(True).alias("known"))
    return (
        child_keys.join(parent_keys, key, "left").filter("known IS NULL").drop("known")
    )


def find_key_violations(
    facts: DataFrame, dimension: DataFrame, key: str, one_to_one: bool
) -> DataFrame:
    """Return keys that violate uniqueness or have no matching dimension row."""
    counts = (
        facts.selectExpr(key, "1 AS facts", "0 AS members")
        .unionByName(dimension.selectExpr(key, "0 AS facts", "1 AS members"))
        .dropna(subset=key)
        .groupBy(key)
        .agg(F.sum("facts").alias("facts"), F.sum("members").alias("members"))
    )
    violations = counts.filter(
        "members != 1 OR facts > 1" if one_to_one else "members != 1"
    )
    return violations.selectExpr(
        f"'{key}' AS key", f"string({key}) AS value", "facts", "members"
    )


def normalize_award_name() -> Column:
    """Trim and lowercase the `award` column of a manually maintained list."""
    return lower(trim("award"))


def reconcile_records(
    records: DataFrame, official: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return `stored`, `official` and `status` for each key in either table and each count field.

    Null counts are treated as 0, as is the official count of a key missing from `official`.
    """
    stored = records.selectExpr(key, *(f"nvl({f}, 0) AS stored_{f}" for f in fields))
    stack_args = ", ".join(f"'{f}', stored_{f}, nvl({f}, 0)" for f in fields)
    compared = stored.join(official, key, "full").selectExpr(
        key, f"stack({len(fields)}, {stack_args}) AS (field, stored, official)"
    )
    status = """CASE WHEN stored IS NULL THEN 'missing' WHEN stored = official THEN 'match'
        WHEN official = 0 THEN 'extra' ELSE 'mismatch' END"""
    return compared.withColumn("status", expr(status))


def reconcile_awards(records: DataFrame, winners: DataFrame) -> DataFrame:
    """Reconcile stored award counts with a winners list, deduplicated by player, season and award."""
    fields = OFFICIAL_AWARD_FIELDS
    official = (
        winners.select("player_id", "season", normalize_award_name().alias("award"))
        .dropna()
        .filter(col("award").isin(*fields))
        .distinct()
        .groupBy("player_id")
        .agg(
            *(
                expr(f"count_if(award = '{award}') AS {fields[award]}")
                for award in fields
            )
        )
    )
    return reconcile_records(records, official, "player_id", list(fields.values()))


def _clean_field_sql(field: str, table: str) -> str:
    return (
        finite_sql(f"{table}.{field}")
        if field in DOUBLE_METRICS
        else f"{table}.{field}"
    )


def _unpivot_structs(totals: DataFrame, name_column: str) -> DataFrame:
    """Unpivot a single row of same-schema structs into one row each, labeled by column name."""
    return totals.unpivot([], totals.columns, name_column, "counts").select(
        name_column, "counts.*"
    )


def build_rule_report(
    df: DataFrame, rules: Mapping[str, str], key: str = "player_id"
) -> DataFrame:
    """Report each rule's checked and failed row counts, with the smallest failing key as an example."""
    rule_results = df.selectExpr(
        key, *(f"{rule} AS {name}" for name, rule in rules.items())
    )
    totals = rule_results.selectExpr(*(f"""struct(
                count({name}) AS checked,
                count_if(NOT {name}) AS failures,
                min(IF(NOT {name}, {key}, NULL)) AS example
            ) AS {name}""" for name in rules))
    report = _unpivot_structs(totals, "rule_name")
    return report.withColumn("failure_share", try_divide("failures", "checked"))


def compute_field_accuracy(
    stored: DataFrame,
    source: DataFrame,
    key: str = "player_id",
    fields: Sequence[str] = PAGE_FIELDS,
    target: float = ACCURACY_TARGET,
) -> DataFrame:
    """Compute per-field match counts and accuracy over the keys present in both tables."""

    def match_counts_sql(field: str) -> str:
        stored_value = _clean_field_sql(field, "stored")
        source_value = f"source.{field}"
        return f"""struct(
            count(*) AS compared,
            count_if({stored_value} <=> {source_value}) AS matches,
            count_if({stored_value} != {source_value}) AS mismatches,
            count_if({stored_value} IS NOT NULL AND {source_value} IS NULL) AS only_stored
        ) AS {field}"""

    joined = stored.alias("stored").join(source.alias("source"), key)
    report = _unpivot_structs(
        joined.selectExpr(*map(match_counts_sql, fields)), "field"
    ).selectExpr(
        "*",
        "compared - matches - mismatches - only_stored AS only_source",
        "try_divide(matches, compared) AS accuracy",
    )
    return report.withColumn("meets_target", col("accuracy") >= target)


def completeness(
    roster: DataFrame, records: DataFrame, target: float = COMPLETENESS_TARGET
) -> DataFrame:
    """Compute the share of the roster with a record, and each field's fill rate in those records."""
    joined = roster.alias("roster").join(
        records.alias("stored"), expr("roster.player_id = stored.player_id"), "left"
    )
    record_count = "count(stored.player_id)"
    totals = joined.selectExpr(
        f"struct(count(*) AS expected, {record_count} AS present) AS record",
        *(
            f"struct({record_count} AS expected, count({_clean_field_sql(field, 'stored')}) AS present) AS {field}"
            for field in PAGE_FIELDS
        ),
    )
    share = try_divide("present", "expected")
    report = _unpivot_structs(totals, "item")
    return report.withColumns({"share": share, "meets_target": share >= target})


def get_record_update_times(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each player's scrape and change log write timestamps as `updated_at`."""
    scrape_times = records.selectExpr("player_id", "scraped_at AS updated_at")
    return scrape_times.unionByName(
        writes(changes).selectExpr("player_id", "changed_at AS updated_at")
    )


def freshness(
    updates: DataFrame,
    as_of: datetime | str,
    group_cols: Sequence[str] = ("player_id",),
    max_age_seconds: int = WEEK_SECONDS,
) -> DataFrame:
    """Compute the age of each group's latest `updated_at` at `as_of`, and flag stale groups."""
    as_of_ts = timestamp_ntz_literal(as_of)
    updated_at = col("updated_at")
    past_updates = updates.filter(updated_at <= as_of_ts)
    latest = past_updates.groupBy(*group_cols).agg(
        F.max(updated_at).alias("updated_at")
    )
    with_age = latest.withColumn("age_seconds", seconds_between(updated_at, as_of_ts))
    return with_age.withColumn("is_stale", col("age_seconds") > max_age_seconds)


WAREHOUSE_TESTS = (
    *RECORD_RULES,
    "score_range",
    *(f"{field}_match" for field in OFFICIAL_AWARD_FIELDS.values()),
    "roster_reference",
)


def run_warehouse_tests(
    records: DataFrame, roster: DataFrame, official: DataFrame, scores: DataFrame
) -> DataFrame:
    """Run all `WAREHOUSE_TESTS` in a single query plan.

    Each failure keeps its own row with the `player_id`. A test's passing rows are aggregated into
    one row before the shuffle, and `checked` is the number of input rows each output row represents.
    """
    rule_results = records.selectExpr(
        "player_id", *(f"{r} AS {name}" for name, r in RECORD_RULES.items())
    )
    with_roster = records.join(
        roster.selectExpr("player_id", "true AS listed"), "player_id", "left"
    )
    test_results = (
        rule_results.unpivot("player_id", list(RECORD_RULES), "test_name", "holds")
        .union(
            scores.dropna(subset="score").selectExpr(
                "player_id", "'score_range'", SCORE_RULE
            )
        )
        .union(
            reconcile_awards(records, official).selectExpr(
                "player_id", "field || '_match'", "status = 'match'"
            )
        )
        .union(
            with_roster.selectExpr(
                "player_id", "'roster_reference'", "listed IS NOT NULL"
            )
        )
    )
    outcomes = test_results.selectExpr(
        "test_name",
        "holds IS FALSE AS failed",
        "IF(holds IS FALSE, player_id, NULL) AS player_id",
    )
    return outcomes.groupBy(*outcomes.columns).agg(count("*").alias("checked"))


def summarize_tests(
    results: DataFrame, test_names: Sequence[str] = WAREHOUSE_TESTS
) -> DataFrame:
    """Return one summary row per named test, including tests that checked no rows."""
    totals = results.selectExpr(*(f"""struct(
                nvl(sum(checked) FILTER (WHERE test_name = '{name}'), 0) AS checked,
                count_if(failed AND test_name = '{name}') AS failures
            ) AS {name}""" for name in test_names))
    return _unpivot_structs(totals, "test_name").withColumn(
        "passed", col("failures") == 0
    )
