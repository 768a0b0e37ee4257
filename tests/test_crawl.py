from careerlake.operators import crawl
from tests.support import (
    after,
    assert_same_rows,
    frame,
    record,
    collect_tuples,
    player_url,
)


def make_fetch_log_row(request_id, attempt, status, seconds=0.0, url="u", html="é😀"):
    return request_id, url, attempt, status, html, None, after(seconds=seconds), after()


def test_outcome_uses_first_terminal_response_within_three_attempts(spark):
    cases = [
        ({1: 200}, ("ok", 1, 2)),
        ({1: None, 2: None, 3: 304}, ("ok", 3, 2)),
        ({1: 404, 2: 200}, ("not_found", 1, None)),
        ({1: 403, 2: 403, 3: 403, 4: 200}, ("exhausted", 3, None)),
        ({2: 500}, ("exhausted", 2, None)),
        ({0: 200, 4: 200}, ("exhausted", 0, None)),
    ]
    log_rows = [
        make_fetch_log_row(i, *response)
        for i, (attempts, _) in enumerate(cases)
        for response in attempts.items()
    ]
    outcomes_df = crawl.resolve_request_outcomes(
        frame(spark, "fetch_log", log_rows * 2)
    ).orderBy("request_id")
    assert collect_tuples(outcomes_df.select("outcome", "attempts", "html_length")) == [
        c[1] for c in cases
    ]


def test_refresh_week_starts_on_monday_at_eight(spark):
    log_rows = [
        make_fetch_log_row(1, 1, 200, seconds=-1e-6),
        make_fetch_log_row(2, 1, 200),
        make_fetch_log_row(3, 1, 404, seconds=604_799.9),
    ]
    weekly_df = crawl.compute_weekly_reliability(
        crawl.resolve_request_outcomes(frame(spark, "fetch_log", log_rows))
    )
    expected = [(after(days=-7), 1.0, True), (after(), 0.5, False)]
    assert_same_rows(
        weekly_df.select("week_start", "reliability", "meets_target"), expected
    )


def test_freshness_includes_one_week_boundary_and_ignores_future_timestamps(spark):
    scrape_times = {
        "edge": after(),
        "old": after(microseconds=-1),
        "future": after(days=8),
    }
    roster_df = frame(
        spark,
        "roster",
        [(player_id, "n") for player_id in (*scrape_times, "fetched", "")],
    )
    records_df = frame(
        spark,
        "bronze_players",
        [record(p, scraped_at=ts) for p, ts in scrape_times.items()],
    )
    log_df = frame(
        spark, "fetch_log", [make_fetch_log_row(1, 1, 200, url=player_url("fetched"))]
    )
    due_df = crawl.find_players_due_for_fetch(
        roster_df, records_df, crawl.resolve_request_outcomes(log_df), after(days=7)
    )
    assert_same_rows(
        due_df.select("player_id", "reason"), [("old", "stale"), ("future", "missing")]
    )


def test_reverted_page_content_creates_new_version(spark):
    pages = ["a", "a", None, "A", "", "a"]
    log_rows = [
        make_fetch_log_row(i, 1, 200, seconds=i, html=html)
        for i, html in enumerate(pages)
    ]
    versions_df = crawl.build_page_versions(
        frame(spark, "fetch_log", log_rows + log_rows[:2])
    )
    assert_same_rows(
        versions_df.select("version_no", "fetches"), [(1, 2), (2, 1), (3, 1), (4, 1)]
    )


def test_detects_retry_policy_violations(spark):
    log_rows = [
        make_fetch_log_row(1, 1, 403),
        make_fetch_log_row(1, 2, 403, seconds=3),
        make_fetch_log_row(1, 3, 200, seconds=6.5),
    ]
    log_rows += [
        make_fetch_log_row(2, 1, 500),
        make_fetch_log_row(2, 2, 404, seconds=2.9),
        make_fetch_log_row(2, 4, 200, seconds=60),
    ]
    log_rows += [
        make_fetch_log_row(3, 1, None),
        make_fetch_log_row(3, 2, 500, seconds=3),
        make_fetch_log_row(3, 3, 200, seconds=6),
    ]
    violations_df = crawl.find_retry_violations(frame(spark, "fetch_log", log_rows * 2))
    assert sorted(collect_tuples(violations_df.drop("url"))) == [
        (1, 3, "too_soon", 3),
        (2, 2, "too_soon", 2),
        (2, 4, "after_final_answer", None),
        (2, 4, "beyond_limit", None),
        (2, 4, "previous_not_logged", None),
    ]
