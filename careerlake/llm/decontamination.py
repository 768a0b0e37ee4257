"""Detect training documents that contain passages from benchmark items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from careerlake.functions.values import prevent_inlining
from careerlake.llm.postings import PositionalIndex, extract_terms
from careerlake.operators.joins import broadcast_if_small
from careerlake.sources.scratch import materialize, scratch_path

WINDOW_WORDS = 13


def build_benchmark_windows(
    benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct `width`-word n-gram as `phrase_id`, `terms` and its source `item_ids`.

    An item shorter than `width` produces a single window, and an item with no words produces none.
    """
    window_start = explode(expr(f"sequence(1, greatest(size(words) - {width} + 1, 1))"))
    windows = (
        benchmark.select(
            "item_id", prevent_inlining(extract_terms("text")).alias("words")
        )
        .filter("size(words) > 0")
        .withColumn("first", window_start)
        .groupBy(F.slice("words", col("first"), lit(width)).alias("terms"))
        .agg(collect_set("item_id").alias("item_ids"))
    )
    return materialize(
        windows.withColumn("phrase_id", monotonically_increasing_id()), "windows"
    )


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    min_hit_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Index `documents` (`doc_id`, `text`) and search them for `benchmark` (`item_id`, `text`).

    A word counts as a hit if it falls within a match of a benchmark window, allowing up to `slop`
    inserted words. Returns one row per document: `doc_id`, `n_words`, `n_hit`, `hit_spans` (the
    `start` and `end` word of each contiguous run of hits), the sorted matching `item_ids`, and
    `contaminated`, which is true if there are hits covering at least `min_hit_percent` of the words.

    A null or empty text has no words and is not contaminated. Documents with a null id are dropped,
    and those that share an id produce one row. Duplicate items count once, and an item with a null
    id produces hits but is not listed. An empty benchmark matches nothing, an empty corpus returns
    no rows, and other columns are ignored.
    """
    windows = build_benchmark_windows(benchmark, width)
    vocabulary = windows.select(explode("terms").alias("term"))
    path = scratch_path(documents.sparkSession, "postings")
    index = PositionalIndex.build(documents, path, vocabulary)
    return detect_contamination_from_index(index, windows, min_hit_percent, slop)


def detect_contamination_from_index(
    index: PositionalIndex, windows: DataFrame, min_hit_percent: int = 5, slop: int = 0
) -> DataFrame:
    """Like `detect_contamination`, given an existing index and `build_benchmark_windows` output."""
    matches = materialize(index.search(windows, slop), "matches")
    phrase_items = windows.select("phrase_id", explode("item_ids").alias("item_id"))
    matched_items = (
        matches.join(
            broadcast_if_small(phrase_items, octet_length("item_id")), "phrase_id"
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    report = (
        index.lengths()
        .join(_aggregate_hits(matches), "doc_id", "left")
        .join(matched_items, "doc_id", "left")
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "nvl(n_hit, 0) AS n_hit",
        "nvl(hit_spans, array()) AS hit_spans",
        "nvl(item_ids, array()) AS item_ids",
        f"nvl(100 * n_hit >= {min_hit_percent} * n_words, false) AS contaminated",
    )


def _aggregate_hits(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches, and count the words they cover."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            expr("sum(end - start) AS n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("hit_spans"),
        )
    )
