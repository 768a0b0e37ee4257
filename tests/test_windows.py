"""Split windows match native Spark windows without sending a skewed group to a single task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, percentile

from careerlake.operators import ranking
from careerlake.operators.windows import (
    SLICE_COLUMN,
    SplitWindow,
    next_in_group,
    first_in_group,
    previous_non_null,
    collapse_runs,
    sum_after,
    sum_before,
)
from careerlake.sources.scratch import materialize
from tests.support import assert_same_rows, collect_tuples

ROWS = 12_000
ORDERED_WINDOW_SPEC = "PARTITION BY team ORDER BY at, id"


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: a third of the rows share one `team` and `at`, and many have a null `team`."""
    skewed_df = spark.range(ROWS).selectExpr(
        "id",
        "CASE WHEN id < 4000 THEN 'hot' WHEN id > 7000 THEN string(int(rand(1) * 900)) END AS team",
        "IF(id < 4000, 5, nullif(int(rand(2) * 50), 0)) AS at",
        "IF(rand(3) < 0.002, id, NULL) AS rare",
        "element_at(array(NULL, 0D, -0D, 1D, 1.0000001D, rand(4)), int(rand(5) * 6) + 1) AS score",
        "IF(id < 2000, 0, int(rand(6) * 1.3)) AS state",
    )
    return materialize(skewed_df, "rows")


def test_window_functions_match_native_window(rows):
    sparse_col = col("rare")
    actual = SplitWindow(rows, ["team"], ["at", "id"]).over(
        rows,
        total=sum_before(sparse_col),
        seen=previous_non_null(sparse_col),
        then=next_in_group(col("id")),
        rest=sum_after(sparse_col),
        start=first_in_group(col("id")),
    )
    preceding_window = (
        f"{ORDERED_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    expected = rows.selectExpr(
        "id",
        f"nvl(sum(rare) OVER ({preceding_window}), 0) AS total",
        f"last(rare, true) OVER ({preceding_window}) AS seen",
        f"lead(id) OVER ({ORDERED_WINDOW_SPEC}) AS then",
        f"nvl(sum(rare) OVER (PARTITION BY team), 0) - nvl(sum(rare) OVER ({ORDERED_WINDOW_SPEC}), 0) AS rest",
        f"first(id) OVER ({preceding_window}) AS start",
    )
    assert_same_rows(actual.select(*expected.columns), expected)


def test_splits_skewed_groups_into_small_slices(rows):
    numbered_df = SplitWindow(rows, ["team"], ["at", "id"]).over(
        rows, n=sum_before(lit(1))
    )
    assert (
        numbered_df.groupBy("team", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < ROWS / 12
    )


def test_distinct_removes_duplicates_and_keeps_sort_key_ties(rows):
    duplicated_df = rows.select("team", "at", "score", "state")
    actual = SplitWindow(duplicated_df, ["team"], ["at"]).distinct(duplicated_df)
    assert SLICE_COLUMN in actual.columns
    assert Counter(collect_tuples(actual.drop(SLICE_COLUMN))) == Counter(
        collect_tuples(duplicated_df.distinct())
    )


def test_collapse_runs_merges_across_slices(rows):
    actual = collapse_runs(SplitWindow(rows, ["team"], ["id"]), rows, "state", "id")
    over_clause = "OVER (PARTITION BY team ORDER BY id)"
    expected = (
        rows.selectExpr("*", f"NOT state <=> lag(state) {over_clause} AS new")
        .selectExpr(
            "*",
            f"count_if(new) {over_clause} AS run_no",
            f"lead(id) {over_clause} AS next",
        )
        .groupBy("team", "run_no")
        .agg(F.min("id"), count("*"), F.max("id"), max_by("next", "id"))
    )
    columns = ["team", "run_no", "id", "run_rows", "last_at", "ended_at"]
    assert_same_rows(actual.select(columns), expected)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_tied_scores_get_same_rank(rows, by):
    rank_expr = f"rank() OVER ({'PARTITION BY team' if by else ''} ORDER BY round(score, 6) DESC)"
    expected = rows.selectExpr("id", f"nvl2(score, {rank_expr}, NULL)")
    assert_same_rows(ranking.rank_by_score(rows, by).select("id", "place"), expected)


@pytest.mark.parametrize("k", [3, 2500])
def test_top_k_matches_row_number_for_small_and_large_k(rows, k):
    numbered_df = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY team ORDER BY -at, id) place"
    )
    actual = ranking.top_k(rows, ["team"], [-col("at"), "id"], k)
    assert_same_rows(actual, numbered_df.filter(f"place <= {k}"))


def test_quantiles_are_exact(rows):
    probabilities = {"least": 0.0, "most_of": 0.93, "greatest": 1.0}
    expected = rows.groupBy("team").agg(
        *(percentile("id", p) for p in probabilities.values())
    )
    assert_same_rows(
        ranking.exact_quantiles(rows, ["team"], "id", probabilities), expected
    )
