"""Resolve request outcomes, compute crawl metrics and schedule refetches."""

from pyspark.sql import DataFrame, SparkSession

from careerlake.functions.times import DEFAULT_AS_OF
from careerlake.operators import crawl
from careerlake.operators.crawl import MAX_ATTEMPTS
from careerlake.operators.extraction import BASE_URL
from careerlake.operators.ranking import with_row_number
from careerlake.sources.inputs import Inputs, read_table, read_tables
from careerlake.sources.scratch import materialize
from careerlake.sources.store import Store


def _read_request_outcomes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return crawl.resolve_request_outcomes(read_table(spark, inputs, "fetch_log"))


def fetch_outcomes(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Resolve each request and its retries to a final outcome: ok, not found or exhausted.

    Writes the outcomes to `raw/fetch_outcomes` and the fetched pages to `raw/fetched_pages`.
    """
    store = Store(spark, store_root)
    fetch_log_df = read_table(spark, inputs, "fetch_log")
    resolved_df = crawl.resolve_request_outcomes(fetch_log_df, max_attempts)
    outcomes_df = store.table("raw/fetch_outcomes").replace(resolved_df)
    store.table("raw/fetched_pages").replace(
        crawl.fetched_pages(fetch_log_df, outcomes_df)
    )
    return outcomes_df


def ingest_summary(
    spark: SparkSession, inputs: Inputs, base_url: str = BASE_URL
) -> DataFrame:
    """Count roster players by fetch outcome, with failures broken down by reason."""
    roster_df = read_table(spark, inputs, "roster")
    return crawl.count_ingest_outcomes(
        roster_df, _read_request_outcomes(spark, inputs), base_url
    )


def weekly_fetch_reliability(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the weekly success rate with the target, and count requests recovered by retries."""
    return crawl.compute_weekly_reliability(_read_request_outcomes(spark, inputs))


def retry_policy_audit(
    spark: SparkSession, inputs: Inputs, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """List premature, excessive or unnecessary retries, which can get the crawler blocked."""
    return crawl.find_retry_violations(
        read_table(spark, inputs, "fetch_log"), max_attempts
    )


def fetcher_pacing(
    spark: SparkSession, inputs: Inputs, min_delay: float = crawl.MIN_DELAY
) -> DataFrame:
    """Count each fetcher's minimum delay violations and report whether they led to blocking."""
    return crawl.compute_fetcher_pacing(
        read_table(spark, inputs, "fetcher_attempts"), min_delay
    )


def refetch_queue(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Build the next crawl queue: never-fetched players first, then the most stale.

    Writes the queue to `crawl/queue`.
    """
    roster_df, records_df = read_tables(spark, inputs, "roster", "bronze_players")
    due_df = crawl.find_players_due_for_fetch(
        roster_df, records_df, _read_request_outcomes(spark, inputs), as_of, base_url
    )
    queue_df = with_row_number(
        materialize(due_df, "due"), ["last_success", "player_id"], "queue_no"
    )
    return Store(spark, store_root).table("crawl/queue").replace(queue_df)


def page_versions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect content changes for each page, so that unchanged pages are not extracted again."""
    return crawl.build_page_versions(read_table(spark, inputs, "fetch_log"))


def approx_crawl_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the distinct pages attempted and fetched per week, and the cumulative total fetched."""
    return crawl.estimate_weekly_coverage(read_table(spark, inputs, "fetch_log"))
