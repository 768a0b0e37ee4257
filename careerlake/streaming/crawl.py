"""Streaming jobs over the fetch log: page extraction and crawl health monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from careerlake.functions.times import hour_start
from careerlake.operators import extraction
from careerlake.operators.crawl import (
    BLOCKED_CONDITION,
    ATTEMPT_KEY,
    ATTEMPT_ORDER,
    MAX_ATTEMPTS,
    NOT_FOUND_CONDITION,
    SUCCESS_CONDITION,
)
from careerlake.operators.extraction import BASE_URL
from careerlake.operators.joins import lookup, bloom_prefilter, union_all
from careerlake.operators.ranking import get_latest_rows
from careerlake.sources.inputs import Inputs, read_stream, read_table, spread
from careerlake.sources.store import Store
from careerlake.streaming.runner import (
    cached,
    ignore_batch_id,
    deduplicate_stream,
    run_stream,
)

HEALTH_MEASURES = {
    "attempts": "count(*)",
    "ok": f"count_if({SUCCESS_CONDITION})",
    "blocked": f"count_if({BLOCKED_CONDITION})",
    "not_found": f"count_if({NOT_FOUND_CONDITION})",
    "transport_errors": "count_if(status IS NULL)",
    "other_errors": f"count_if(NOT ({SUCCESS_CONDITION} OR {BLOCKED_CONDITION} OR {NOT_FOUND_CONDITION}))",
    "mean_elapsed_ms": "avg(elapsed_ms)",
    "late_lines": "count_if(logged_at > fetched_at + INTERVAL 1 HOUR)",
}

LINE_SCHEMA = (
    "request_id bigint, attempt int, url string, fetched_at timestamp_ntz, status int"
)
URL_STATUS_SCHEMA = (
    "url string, last_status int, last_fetched_at timestamp_ntz, last_ok_at timestamp_ntz, "
    "failures_since bigint"
)
_LINE_SORT_KEY = f"struct({', '.join(ATTEMPT_ORDER)})"


def stream_ingest_to_bronze(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    base_url: str = BASE_URL,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Extract records from crawled pages and upsert each player's latest record into bronze.

    The streaming state holds one extracted record per roster player and no raw HTML, so a
    late-arriving page is detected as stale without reading the bronze layer.
    """
    store = Store(spark, store_root)
    bronze = store.bronze()
    fetch_log = read_stream(spark, inputs, "fetch_log", files_per_batch)
    pages = fetch_log.filter(
        f"attempt BETWEEN 1 AND {MAX_ATTEMPTS} AND {SUCCESS_CONDITION}"
    )
    roster = extraction.with_urls(read_table(spark, inputs, "roster"), base_url)
    pages = bloom_prefilter(
        pages.select("url", "html", *ATTEMPT_ORDER), roster.select("url")
    )
    fields = extraction.extract_fields(
        spread(pages, read_table(spark, inputs, "fetch_log"))
    )
    latest = get_latest_rows(fields.join(roster, "url"), ["url"], ATTEMPT_ORDER)
    records = latest.withColumnRenamed("fetched_at", "scraped_at")
    run_stream(
        records, store, "ingest", ignore_batch_id(bronze.upsert), every, keep_versions
    )
    return bronze.records()


def stream_fetch_health(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Maintain `monitoring/fetch_health`: hourly errors, blocks, latency and late log lines."""
    store = Store(spark, store_root)
    columns = [*ATTEMPT_ORDER, "status", "elapsed_ms", "logged_at"]
    fetch_log = read_stream(spark, inputs, "fetch_log", files_per_batch, columns)
    hourly = (
        deduplicate_stream(fetch_log, ATTEMPT_KEY)
        .groupBy(hour_start("fetched_at"))
        .agg(*(expr(measure).alias(name) for name, measure in HEALTH_MEASURES.items()))
    )
    table = store.keyed_table(
        "monitoring/fetch_health", hourly.schema.toDDL(), ["hour_start"]
    )
    run_stream(
        hourly,
        store,
        "fetch_health",
        ignore_batch_id(table.upsert),
        every,
        keep_versions,
    )
    return table.read()


def stream_url_status(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Maintain `monitoring/url_status`: each URL's last success and its failure count since then.

    A late-arriving success can fall within a run of failures, so the individual log lines must be
    retained. They are stored as rows in `monitoring/open_lines` rather than as one state value,
    because the number of failures per URL is unbounded. Lines older than a URL's last success are
    no longer needed and are deleted. Each batch writes only the lines that it inserts or deletes.
    """
    store = Store(spark, store_root)
    open_lines = store.keyed_table("monitoring/open_lines", LINE_SCHEMA, ATTEMPT_KEY)
    statuses = store.keyed_table("monitoring/url_status", URL_STATUS_SCHEMA, ["url"])

    def write_batch(batch: DataFrame, _: int) -> None:
        existing = lookup(
            open_lines.read(), batch.select("url").distinct(), ["url"], "semi"
        )
        with cached(_mark_outdated(_mark_new(batch, existing))) as lines:
            open_lines.merge(lines.filter("is_new != deleted"))
            statuses.upsert(_aggregate_url_statuses(lines.filter("NOT deleted")))

    columns = [*ATTEMPT_ORDER, "url", "status"]
    stream = read_stream(spark, inputs, "fetch_log", files_per_batch, columns)
    run_stream(stream, store, "url_status", write_batch, every, keep_versions)
    return statuses.read()


def _mark_new(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Union and deduplicate both inputs, setting `is_new` on lines that are not in `existing`."""
    flagged = batch.withColumn("is_new", lit(True)), existing.withColumn(
        "is_new", lit(False)
    )
    return (
        union_all(flagged)
        .groupBy(*batch.columns)
        .agg(F.every("is_new").alias("is_new"))
    )


def _mark_outdated(lines: DataFrame) -> DataFrame:
    """Set `deleted` on the log lines that precede their URL's last success."""
    last_successes = (
        lines.filter(SUCCESS_CONDITION)
        .groupBy("url")
        .agg(expr(f"max({_LINE_SORT_KEY}) AS last_ok"))
    )
    return lookup(lines, last_successes, ["url"]).selectExpr(
        *lines.columns, f"nvl({_LINE_SORT_KEY} < last_ok, false) AS deleted"
    )


def _aggregate_url_statuses(open_lines: DataFrame) -> DataFrame:
    return open_lines.groupBy("url").agg(
        expr(f"max_by(status, {_LINE_SORT_KEY}) AS last_status"),
        expr("max(fetched_at) AS last_fetched_at"),
        expr(f"max(IF({SUCCESS_CONDITION}, fetched_at, NULL)) AS last_ok_at"),
        expr(f"count(*) - count_if({SUCCESS_CONDITION}) AS failures_since"),
    )
