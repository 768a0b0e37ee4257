"""Crawl log analysis: request outcomes, fetched pages and refetch scheduling."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    make_dt_interval,
)

from careerlake.functions.times import (
    WEEK_SECONDS,
    timestamp_ntz_literal,
    seconds_between,
    week_start,
)
from careerlake.functions.values import matching_condition_names
from careerlake.operators.extraction import BASE_URL, extract_fields, with_urls
from careerlake.operators.joins import lookup, bloom_prefilter
from careerlake.operators.ranking import get_latest_rows
from careerlake.operators.windows import SplitWindow, previous_non_null, collapse_runs
from careerlake.schemas import RECORD_FIELDS
from careerlake.sources.inputs import spread
from careerlake.sources.scratch import materialize

MAX_ATTEMPTS = 3
OUTCOMES = ("ok", "not_found", "exhausted")
RELIABILITY_TARGET = 0.995

# Fetcher delays in seconds. The minimum always applies; after a failure, so does an exponential
# backoff that doubles with each attempt.
MIN_DELAY = 3
ERROR_BACKOFF = 1
BLOCKED_BACKOFF = 2

# Predicates on a fetch log row. A null status (a transport error) matches none of them.
SUCCESS_CONDITION = "status BETWEEN 200 AND 399"
NOT_FOUND_CONDITION = "status = 404"
BLOCKED_CONDITION = "status = 403"

ATTEMPT_KEY = ["request_id", "attempt"]
ATTEMPT_ORDER = ["fetched_at", "request_id", "attempt"]

# 2 ** 14 buckets keep the standard error of distinct counts under 1%.
HLL_PRECISION = 14


def resolve_request_outcomes(
    fetch_log: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Resolve each request to `ok`, `not_found` or `exhausted`.

    The first success or 404 within `max_attempts` is terminal; any other response is retryable.
    `attempts` and `finished_at` come from the terminal attempt, or else the last within the limit.
    """
    within_limit = f"attempt BETWEEN 1 AND {max_attempts}"
    is_terminal = f"{within_limit} AND ({SUCCESS_CONDITION} OR {NOT_FOUND_CONDITION})"
    # Rank terminal attempts first (earliest first), then the rest within the limit (latest first).
    precedence = f"""CASE WHEN {is_terminal} THEN attempt
        WHEN {within_limit} THEN {2 * max_attempts + 1} - attempt END AS precedence"""
    ranked_attempts = fetch_log.selectExpr(
        "*", "bigint(length(html)) AS length", precedence
    )
    final_attempts = ranked_attempts.groupBy("request_id", "url").agg(
        *(
            expr(f"min_by({name}, precedence) AS {name}")
            for name in ("status", "attempt", "fetched_at", "length")
        )
    )
    return final_attempts.selectExpr(
        "request_id",
        "url",
        f"CASE WHEN {SUCCESS_CONDITION} THEN 'ok' WHEN {NOT_FOUND_CONDITION} THEN 'not_found' ELSE 'exhausted' END"
        " AS outcome",
        "nvl(attempt, 0) AS attempts",
        "fetched_at AS finished_at",
        f"IF({SUCCESS_CONDITION}, length, NULL) AS html_length",
    )


def fetched_pages(fetch_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the page fetched by each `ok` request in `outcomes`.

    The HTML is shuffled once, keyed by request and attempt, so frequently fetched URLs cause no skew.
    """
    ok_attempts = outcomes.filter("outcome = 'ok'").selectExpr(
        "request_id", "attempts AS attempt"
    )
    pages = fetch_log.filter(SUCCESS_CONDITION).select(
        *ATTEMPT_KEY, "url", "html", "fetched_at"
    )
    return (
        pages.dropDuplicates(ATTEMPT_KEY)
        .join(ok_attempts, ATTEMPT_KEY, "left_semi")
        .drop("attempt")
    )


def get_latest_records(
    roster: DataFrame, fetch_log: DataFrame, base_url: str = BASE_URL
) -> DataFrame:
    """Return each roster player's record from their latest `ok` request, timestamped `scraped_at`.

    The latest attempts are selected using only the narrow columns. Their pages are then filtered
    and parsed in the tasks that read them, so no HTML is shuffled or sorted.
    """
    successes = (
        resolve_request_outcomes(fetch_log).filter("outcome = 'ok'").drop("html_length")
    )
    latest_attempts = (
        get_latest_rows(successes, ["url"], ["finished_at", "request_id"])
        .join(with_urls(roster, base_url), "url")
        .selectExpr(
            "request_id",
            "attempts AS attempt",
            "url",
            "player_id",
            "name",
            "finished_at",
        )
    )
    latest_attempts = materialize(latest_attempts, "winning-lines")
    join_keys = [*ATTEMPT_KEY, "url"]
    pages = bloom_prefilter(
        fetch_log.filter(SUCCESS_CONDITION).select(*join_keys, "html"),
        latest_attempts.select(join_keys),
    )
    parsed = extract_fields(spread(pages, like=fetch_log)).dropDuplicates(join_keys)
    return parsed.join(latest_attempts, join_keys).selectExpr(
        *RECORD_FIELDS, "finished_at AS scraped_at"
    )


def count_ingest_outcomes(
    roster: DataFrame, outcomes: DataFrame, base_url: str = BASE_URL
) -> DataFrame:
    """Return a single row counting roster players by their best request outcome."""
    url_outcomes = outcomes.groupBy("url").agg(
        expr("any(outcome = 'ok') AS got"), expr("any(outcome = 'not_found') AS gone")
    )
    players = with_urls(roster, base_url).join(url_outcomes, "url", "left")
    return players.selectExpr(
        "count(*) AS total",
        "count_if(got) AS successful",
        "count_if(got IS NOT TRUE) AS failed",
        "count_if(NOT got AND gone) AS not_found",
        "count_if(NOT got AND NOT gone) AS exhausted",
        "count_if(got IS NULL) AS never_tried",
    )


def compute_weekly_reliability(
    outcomes: DataFrame, target: float = RELIABILITY_TARGET
) -> DataFrame:
    """Count each refresh week's requests by outcome and compare the success rate with `target`."""
    weekly_counts = (
        outcomes.filter("finished_at IS NOT NULL")
        .groupBy(week_start("finished_at"))
        .agg(
            count("*").alias("requests"),
            *(expr(f"count_if(outcome = '{name}') AS {name}") for name in OUTCOMES),
            expr("count_if(outcome = 'ok' AND attempts > 1) AS rescued"),
        )
    )
    weekly_rates = weekly_counts.withColumn("reliability", expr("ok / requests"))
    return weekly_rates.withColumn("meets_target", col("reliability") >= target)


def find_retry_violations(
    fetch_log: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return one row per attempt and retry policy rule that it violated."""
    attempts = fetch_log.select(*ATTEMPT_KEY, "url", "status", "fetched_at").distinct()
    backoff = f"IF({BLOCKED_CONDITION}, {BLOCKED_BACKOFF}, {ERROR_BACKOFF}) * pow(2, attempt - 1L)"
    previous_attempts = attempts.selectExpr(
        "request_id",
        "try_add(attempt, 1) AS attempt",
        "fetched_at AS previous_at",
        f"greatest({MIN_DELAY}, {backoff}) AS due_seconds",
    )
    terminal_by_request = fetch_log.filter(
        f"{SUCCESS_CONDITION} OR {NOT_FOUND_CONDITION}"
    ).groupBy("request_id")
    final_attempts = terminal_by_request.agg(F.min("attempt").alias("final_attempt"))
    violations = matching_condition_names(
        {
            "after_final_answer": "attempt > final_attempt",
            "beyond_limit": f"attempt > {max_attempts}",
            "previous_not_logged": "attempt > 1 AND previous_at IS NULL",
            "too_soon": "waited_seconds < due_seconds",
        }
    )
    waited_seconds = seconds_between(col("previous_at"), col("fetched_at"))
    return (
        lookup(
            attempts.join(previous_attempts, ATTEMPT_KEY, "left"),
            final_attempts,
            ["request_id"],
        )
        .withColumn("waited_seconds", waited_seconds)
        .select(
            *ATTEMPT_KEY,
            explode(violations).alias("violation"),
            "url",
            "waited_seconds",
        )
    )


def compute_fetcher_pacing(
    attempts: DataFrame, min_delay: float = MIN_DELAY
) -> DataFrame:
    """Count each fetcher's attempts, and those started within `min_delay` of the previous one.

    `blocked_when_hasty` and `blocked_otherwise` are the 403 rates of those attempts and of the rest,
    which show whether blocks are due to rate limiting. Rows with a null `fetcher_id` are dropped.
    """
    order_cols = ["started_at", *ATTEMPT_KEY]
    fetcher_attempts = attempts.dropna(subset="fetcher_id").select(
        "fetcher_id", *order_cols, "status"
    )
    window = SplitWindow(fetcher_attempts, ["fetcher_id"], order_cols)
    delays = window.over(
        fetcher_attempts.distinct(), before=previous_non_null(col("started_at"))
    ).selectExpr(
        "fetcher_id",
        "double(CAST(started_at - before AS DECIMAL(18, 6))) AS pause",
        f"nvl(pause < {min_delay}D, false) AS is_hasty",
        f"int(nvl({BLOCKED_CONDITION}, false)) AS blocked",
    )
    return delays.groupBy("fetcher_id").agg(
        count("*").alias("attempts"),
        count_if("is_hasty").alias("hasty"),
        F.min("pause").alias("shortest_pause"),
        expr("avg(blocked) FILTER (WHERE is_hasty) AS blocked_when_hasty"),
        expr("avg(blocked) FILTER (WHERE NOT is_hasty) AS blocked_otherwise"),
    )


def find_players_due_for_fetch(
    roster: DataFrame,
    records: DataFrame,
    outcomes: DataFrame,
    as_of: datetime | str,
    base_url: str = BASE_URL,
    max_age_seconds: int = WEEK_SECONDS,
) -> DataFrame:
    """Return players who, at `as_of`, have no successful fetch (`missing`) or an old one (`stale`)."""
    as_of_ts = timestamp_ntz_literal(as_of)
    stored_records = records.filter(col("scraped_at") <= as_of_ts).select(
        "player_id", "scraped_at"
    )
    latest_fetches = (
        outcomes.filter((col("outcome") == "ok") & (col("finished_at") <= as_of_ts))
        .groupBy("url")
        .agg(F.max("finished_at").alias("fetched_at"))
    )
    players = (
        with_urls(roster.select("player_id"), base_url)
        .filter("url IS NOT NULL")
        .join(stored_records, "player_id", "left")
        .join(latest_fetches, "url", "left")
        .withColumn("last_success", greatest("scraped_at", "fetched_at"))
    )
    is_stale = col("last_success") < as_of_ts - make_dt_interval(
        secs=lit(max_age_seconds)
    )
    return players.filter(isnull("last_success") | is_stale).selectExpr(
        "player_id",
        "url",
        "nvl2(last_success, 'stale', 'missing') AS reason",
        "last_success",
    )


def build_page_versions(fetch_log: DataFrame) -> DataFrame:
    """Return one row per run of consecutive fetches in which a URL served identical content.

    Pages are hashed map-side, so only digests are shuffled.
    """
    successes = fetch_log.filter(SUCCESS_CONDITION)
    digests = successes.filter("html IS NOT NULL").selectExpr(
        "url", *ATTEMPT_ORDER, "sha2(html, 256) AS sha256"
    )
    window = SplitWindow(successes, ["url"], ATTEMPT_ORDER)
    return collapse_runs(window, digests.distinct(), "sha256", "fetched_at").selectExpr(
        "url",
        "run_no AS version_no",
        "fetched_at AS first_seen",
        "last_at AS last_seen",
        "run_rows AS fetches",
        "sha256",
    )


def estimate_weekly_coverage(fetch_log: DataFrame) -> DataFrame:
    """Estimate the distinct URLs attempted and fetched per week, and fetched to date.

    The log is reduced to two HyperLogLog sketches per week. The cumulative count merges the
    sketches of successful fetches.
    """
    weekly_sketches = fetch_log.groupBy(week_start("fetched_at")).agg(
        expr(f"hll_sketch_agg(xxhash64(url), {HLL_PRECISION}) AS tried"),
        expr(
            f"hll_sketch_agg(IF({SUCCESS_CONDITION}, xxhash64(url), NULL), {HLL_PRECISION}) AS got"
        ),
    )
    # An unpartitioned window is safe here because there is only one row per week.
    cumulative_sketch = hll_union_agg("got").over(Window.orderBy("week_start"))
    return weekly_sketches.select(
        "week_start",
        hll_sketch_estimate("tried").alias("urls_tried"),
        hll_sketch_estimate("got").alias("urls_ok"),
        hll_sketch_estimate(cumulative_sketch).alias("urls_ok_to_date"),
    )
