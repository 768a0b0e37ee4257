"""Validate the records and measure them against the quality targets."""

from pyspark.sql import DataFrame, SparkSession

from careerlake.functions.times import DEFAULT_AS_OF
from careerlake.operators import extraction, quality
from careerlake.operators.extraction import BASE_URL
from careerlake.operators.joins import union_all
from careerlake.operators.scoring import BASELINE
from careerlake.plans.common import read_scored
from careerlake.sources.inputs import Inputs, read_pages, read_table, read_tables
from careerlake.sources.scratch import materialize
from careerlake.sources.store import Store

# Child table -> parent table that its `player_id` foreign key references.
PARENT_TABLES = {
    "bronze_players": "roster",
    "season_lines": "roster",
    "official_awards": "roster",
    "player_vectors": "bronze_players",
    "roster": "bronze_players",
}


def validate_rules(
    spark: SparkSession, inputs: Inputs, store_root: str | None = None
) -> DataFrame:
    """Validate the bronze records and return every rule violation.

    Writes valid records to `validated/players` and violations to `quality/violations`, and reports
    a violation count per rule.
    """
    store = Store(spark, store_root)
    checked = quality.with_failed_rules(read_table(spark, inputs, "bronze_players"))
    store.table("validated/players").replace(quality.filter_valid_rows(checked))
    violations = store.table("quality/violations").replace(
        quality.explode_violations(checked)
    )
    store.report(
        "validate_rules",
        **quality.count_by_value(violations, "rule_name", quality.RECORD_RULES),
    )
    return violations


def plausibility_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count records that fail the plausibility rules, a broader set than the blocking rules."""
    records = read_table(spark, inputs, "bronze_players")
    return quality.build_rule_report(records, quality.PLAUSIBILITY_RULES)


def referential_integrity(
    spark: SparkSession, inputs: Inputs, store_root: str | None = None
) -> DataFrame:
    """Find player IDs in each child table with no match in its parent. Writes `quality/orphans`."""

    def find_orphans(child: str, parent: str) -> DataFrame:
        orphans = quality.find_orphan_keys(
            read_table(spark, inputs, child), read_table(spark, inputs, parent)
        )
        return orphans.selectExpr(
            f"'{child}' AS child_table",
            "player_id",
            f"'{parent}' AS parent_table",
            "child_rows",
        )

    failures = union_all(
        find_orphans(child, parent) for child, parent in PARENT_TABLES.items()
    )
    return Store(spark, store_root).table("quality/orphans").replace(failures)


def reconcile_awards(
    spark: SparkSession, inputs: Inputs, store_root: str | None = None
) -> DataFrame:
    """Reconcile stored championship and MVP counts with the official list of winners.

    Writes `quality/awards` and reports the match rate of stored counts against the accuracy target.
    """
    store = Store(spark, store_root)
    records, official_awards = read_tables(
        spark, inputs, "bronze_players", "official_awards"
    )
    reconciled = store.table("quality/awards").replace(
        quality.reconcile_awards(records, official_awards)
    )
    summary = reconciled.filter("status != 'missing'").selectExpr(
        "count(*) AS compared",
        "avg(int(status = 'match')) AS accuracy",
        f"{quality.ACCURACY_TARGET}D AS target",
        "accuracy >= target AS meets_target",
    )
    store.report("reconcile_awards", **summary.first().asDict())
    return reconciled


def source_accuracy(
    spark: SparkSession, inputs: Inputs, base_url: str = BASE_URL
) -> DataFrame:
    """Compute the per-field match rate between stored records and their source pages."""
    roster = read_table(spark, inputs, "roster")
    source_records = extraction.player_records(
        roster, read_pages(spark, inputs), base_url
    )
    return quality.compute_field_accuracy(
        read_table(spark, inputs, "bronze_players"), source_records
    )


def completeness(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute roster coverage and the fill rate of each field."""
    roster, records = read_tables(spark, inputs, "roster", "bronze_players")
    return quality.completeness(roster, records)


def freshness(
    spark: SparkSession, inputs: Inputs, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the age of each player's latest data at `as_of` and flag missed weekly updates."""
    records, changes = read_tables(spark, inputs, "bronze_players", "record_changes")
    return quality.freshness(quality.get_record_update_times(records, changes), as_of)


def quality_test_run(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    scenario: str = BASELINE,
) -> DataFrame:
    """Run all schema and business rule tests and return a `passed` flag for each.

    Writes failing rows to `test_results` with their test name. The report records whether all
    tests passed, and the CLI exits with status 1 if any failed.
    """
    store = Store(spark, store_root)
    tables = read_tables(spark, inputs, "bronze_players", "roster", "official_awards")
    results = quality.run_warehouse_tests(*tables, read_scored(spark, inputs, scenario))
    results = materialize(results, "results")
    failures = results.filter("failed").select("player_id", "test_name")
    saved_failures = store.table("test_results").replace(
        failures.sortWithinPartitions("test_name")
    )
    failure_counts = quality.count_by_value(
        saved_failures, "test_name", quality.WAREHOUSE_TESTS
    )
    store.report(
        "quality_test_run",
        all_passed=not any(failure_counts.values()),
        failures=failure_counts,
    )
    return quality.summarize_tests(results)
