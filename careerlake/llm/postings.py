"""A positional inverted index over documents, with phrase and proximity search.

The index is partitioned by document, as in search engines: each task writes the posting lists for
its own input, so building it needs no shuffle and frequent words do not become hot keys. A search
shuffles the postings of each phrase's rarest terms, and prefilters the remaining postings to the
candidate documents. Implemented entirely in Spark SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    coalesce,
    col,
    expr,
    first,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    transform,
)

from careerlake.llm.corpus import ascii_lower
from careerlake.operators.joins import broadcast_if_small, bloom_prefilter
from careerlake.sources.scratch import materialize
from careerlake.sources.tables import FileFormat

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel term indexed after the last word of every document. Its position is the document length.
END_OF_TEXT = ""
SEED_TERMS = 2

_POSTINGS_SCHEMA = "term string, doc_id bigint, position int"
_POSTINGS_FORMAT = FileFormat("parquet", write_options={"compression": "zstd"})


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def extract_terms(text: Column | str) -> Column:
    """Tokenize a text into ASCII-lowercased index terms. Null gives an empty array."""
    return transform(_extract_words(text), ascii_lower)


def _join_terms(df: DataFrame, terms_df: DataFrame, how: str = "inner") -> DataFrame:
    return df.join(broadcast_if_small(terms_df, octet_length("term")), "term", how)


class PositionalIndex:
    """A persisted index with one row of `term`, `doc_id` and zero-based `position` per word."""

    def __init__(self, spark: SparkSession, path: str):
        self.postings = _POSTINGS_FORMAT.read(spark, _POSTINGS_SCHEMA, path)

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, vocabulary: DataFrame | None = None
    ) -> "PositionalIndex":
        """Index the full `text` of every document and write it to `path`, which must not exist.

        If the query terms are known in advance, pass them in the `term` column of `vocabulary` to
        index only those terms. Rows with a null `doc_id` are dropped. Rows that share a `doc_id`
        are indexed as one document, and each word keeps its position within its own row.
        """
        spark = documents.sparkSession
        words = array_append(_extract_words("text"), END_OF_TEXT)
        postings = (
            documents.dropna(subset="doc_id")
            .select(
                col("doc_id").cast("bigint"),
                posexplode(words).alias("position", "word"),
            )
            .select(ascii_lower(col("word")).alias("term"), "doc_id", "position")
        )
        if vocabulary is not None:
            allowed_terms = vocabulary.select("term").union(
                spark.range(1).select(lit(END_OF_TEXT))
            )
            postings = _join_terms(postings, allowed_terms.distinct(), "semi")
        # Sorting by a single numeric hash enables radix sort and still clusters postings by term.
        _POSTINGS_FORMAT.write(postings.sortWithinPartitions(F.hash("term")), path)
        return cls(spark, path)

    def lengths(self) -> DataFrame:
        """Return the `doc_id` and `n_words` of every indexed document."""
        end_markers = self.postings.filter(col("term") == END_OF_TEXT)
        return end_markers.groupBy("doc_id").agg(
            F.max("position").cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every occurrence of each phrase, given as a unique `phrase_id` and its `terms`.

        A match contains the terms in order, with at most `slop` intervening words in total.
        Returns the shortest match at each start position as `phrase_id`, `doc_id`, `start`, `end`
        (exclusive) and `gaps` (0 for an exact match). Empty phrases never match.
        """
        terms = materialize(self._rarest_first(phrases), "phrase-terms")
        candidates = materialize(
            self._intersect_seeds(terms, slop), "phrase-candidates"
        )
        hinted_terms = broadcast_if_small(terms, octet_length("term"))
        expected_postings = _explode_shifts(
            candidates.join(hinted_terms, "phrase_id"), slop
        ).withColumn("position", expr("start + offset + shift"))
        candidate_postings = bloom_prefilter(self.postings, candidates.select("doc_id"))
        matched_postings = expected_postings.join(
            candidate_postings, ["doc_id", "position", "term"], "semi"
        )
        return (
            matched_postings.groupBy("phrase_id", "doc_id", "start", "length")
            .agg(_min_total_gap(slop).alias("gaps"))
            .dropna(subset="gaps")
            .selectExpr(
                "phrase_id", "doc_id", "start", "start + length + gaps AS end", "gaps"
            )
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Explode phrases into terms with their `offset` and `rarity` rank (1 is the rarest).

        Phrases containing a term that is not in the index are dropped.
        """
        terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        query_postings = _join_terms(
            self.postings, terms.select("term").distinct(), "semi"
        )
        term_counts = materialize(query_postings.groupBy("term").count(), "term-counts")
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        return (
            _join_terms(terms, term_counts, "left")
            .withColumn("rarity", row_number().over(rarity_window))
            .withColumn("count", first("count").over(rarity_window))
            .dropna(subset="count")
            .drop("count")
        )

    def _intersect_seeds(self, terms: DataFrame, slop: int) -> DataFrame:
        """Find candidate starts by intersecting offset-adjusted postings of the rarest terms."""
        seed_postings = _join_terms(
            self.postings, terms.filter(col("rarity") <= SEED_TERMS)
        )
        start = expr("position - offset - shift AS start")
        return (
            _explode_shifts(seed_postings, slop)
            .groupBy("phrase_id", "doc_id", start, "length")
            .agg(expr("bit_count(bit_or(shiftleft(1, rarity))) AS agreeing"))
            .filter(f"start >= 0 AND agreeing = least(length, {SEED_TERMS})")
            .select("phrase_id", "doc_id", "start")
        )


def _explode_shifts(terms: DataFrame, slop: int) -> DataFrame:
    """Emit a row per allowed `shift` (0 to `slop`) of each term. The first term never shifts."""
    shifts = expr(f"explode(sequence(0, IF(offset = 0, 0, {slop})))")
    return terms.withColumn("shift", shifts if slop else lit(0))


def _min_total_gap(slop: int) -> Column:
    """Return the minimum total gap of an in-order match, or null if a term cannot be matched.

    Greedily picks each term's smallest shift that preserves the term order.
    """
    if not slop:
        return expr("IF(count(*) = length, 0, NULL)")
    return expr("""aggregate(
            sort_array(collect_list(struct(offset, shift))),
            named_struct('offset', -1, 'shift', 0),
            (done, next) ->
                IF(next.offset = done.offset + 1 AND next.shift >= done.shift, next, done),
            done -> IF(done.offset = length - 1, done.shift, NULL))""")
