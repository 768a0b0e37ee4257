"""Bayesian language identification from a document's text, declared language and host.

    posterior  ∝  P(text | language) · P(declared language | language) · P(language | host)

The text likelihood comes from a byte-trigram model, and the accuracy of declared languages is
estimated from the corpus. The host prior is the language distribution of the host's other texts,
smoothed hierarchically towards its domain, its top-level domain (TLD) and the whole corpus, with a
boost for the language associated with a country-code TLD. The likelihood dominates for long texts,
while the declared language and the prior decide short ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    desc,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from careerlake.functions.values import typed_literal, evaluate_once, prevent_inlining
from careerlake.llm import arrays
from careerlake.llm.corpus import host_suffix, deterministic_uniform, url_host
from careerlake.operators.joins import lookup
from careerlake.sources.scratch import materialize

UNDETERMINED = "und"
TRIGRAM_BITS = 16

# Country-code TLDs associated with each language, and the factor by which they boost its prior.
LANGUAGE_TLDS = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}
TLD_PRIOR_ODDS = 20.0

# Fraction of the trigrams in a known-language text that are modelled as uniform noise.
_NOISE_RATE = 0.05
# Each byte is part of three trigrams, and should count as evidence only once.
_TRIGRAM_OVERLAP = 3
_NUM_BUCKETS = 2**TRIGRAM_BITS

# Lowercases ASCII letters, leaves non-ASCII bytes unchanged and maps all other bytes to 0.
_LETTER_LOOKUP = np.array(
    [
        byte if byte >= 128 else (byte | 0x20) * chr(byte).isalpha()
        for byte in range(256)
    ],
    np.uint8,
)


def parse_primary_language(tag: Column | str) -> Column:
    """Return the primary language of a tag such as `en-GB`, or null if it has none."""
    code = lower(regexp_extract(tag, r"\A\s*([A-Za-z]{2,3})(?![A-Za-z0-9])", 1))
    return when(~code.isin("", UNDETERMINED), code)


def extract_page_evidence(
    pages: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Extract the visible `text`, `declared` language and `host` from `html` and `url`."""
    boilerplate_tags = "script|style|nav|aside|footer"
    markup_pattern = rf"(?is)<!--.*?(?:-->|\z)|<({boilerplate_tags})\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w++;"
    lang_tag = regexp_extract(
        "html", r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]++)""", 1
    )
    return pages.select(
        *passthrough_cols,
        regexp_replace("html", markup_pattern, " ").alias("text"),
        lang_tag.alias("declared"),
        url_host("url").alias("host"),
    )


def extract_document_evidence(
    documents: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Select `text`, `declared` (from `lang`) and `host` (from `source`) of extracted documents."""
    return documents.select(
        *passthrough_cols,
        "text",
        col("lang").alias("declared"),
        lower("source").alias("host"),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets."""
    data, offsets = arrays.flatten_bytes(texts)
    letters = np.insert(_LETTER_LOOKUP[data], offsets, 0).astype(np.uint32)
    codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    letter_indices = np.flatnonzero(letters[1:-1])
    text_offsets = np.searchsorted(letter_indices, offsets + np.arange(len(offsets)))
    return (
        arrays.hash_to_buckets(codes[letter_indices], TRIGRAM_BITS).astype(np.intp),
        text_offsets,
    )


@dataclass(frozen=True)
class TrigramLanguageModel:
    """Per-language log odds of each trigram bucket, relative to a uniform distribution.

    The last language, `UNDETERMINED`, is that uniform baseline. It scores highest for texts that
    match no other language.
    """

    languages: tuple[str, ...]
    log_odds: np.ndarray

    def likelihoods(self, text: Column | str) -> Column:
        """Return per-language likelihoods that sum to 1, or null if the text has no letters."""
        log_odds = self.log_odds

        @arrow_udf("array<double>")
        def compute_likelihoods(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(log_odds)))
            has_letters = np.zeros(len(texts), bool)
            for chunk in arrays.split_text_chunks(texts):
                buckets, offsets = _hash_trigrams(texts[chunk])
                has_letters[chunk] = np.diff(offsets) > 0
                for lang_index, weights in enumerate(log_odds[:-1]):
                    scores[chunk, lang_index] = arrays.row_sums(
                        weights[buckets], offsets, np.float32
                    )
            odds = np.exp(
                (scores - scores.max(axis=1, keepdims=True)) / _TRIGRAM_OVERLAP
            )
            normalized = arrays.matrix_to_list_array(
                odds / odds.sum(axis=1, keepdims=True)
            )
            return normalized.take(pa.array(np.arange(len(texts)), mask=~has_letters))

        return compute_likelihoods(text)


def fit_trigram_model(
    labelled_df: DataFrame,
    texts_per_language: int = 10_000,
    max_languages: int = 200,
    seed: int = 0,
) -> TrigramLanguageModel:
    """Fit a trigram model on `text` and `lang` for the `max_languages` most common languages.

    Languages with more than `texts_per_language` rows are downsampled to about that many, and
    texts are deduplicated. Rows with nulls are ignored. If no rows remain, the model contains only
    `UNDETERMINED`.
    """
    texts_df = labelled_df.select(
        "text", parse_primary_language("lang").alias("lang")
    ).dropna(subset="lang")
    lang_counts = (
        texts_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages)
    )
    languages = sorted(language for language, _ in lang_counts)
    fractions = typed_literal(
        {lang: texts_per_language / n for lang, n in lang_counts}, "map<string, double>"
    )
    lang_index = (
        array_position(typed_literal(languages, "array<string>"), col("lang")) - 1
    )
    sample_df = texts_df.filter(
        deterministic_uniform(seed, "text") < try_element_at(fractions, "lang")
    ).distinct()
    shape = (len(languages) + 1, _NUM_BUCKETS)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            buckets, offsets = _hash_trigrams(batch["text"])
            batch_counts = np.bincount(
                np.repeat(batch["number"], np.diff(offsets)) * _NUM_BUCKETS + buckets
            )
            flat_indices = np.flatnonzero(batch_counts)
            yield pa.record_batch(
                {"cell": flat_indices, "seen": batch_counts[flat_indices]}
            )

    indexed_df = sample_df.select("text", lang_index.alias("number"))
    counts_df = (
        indexed_df.mapInArrow(count_trigrams, "cell bigint, seen bigint")
        .groupBy("cell")
        .sum("seen")
    )
    flat_indices, totals = counts_df.toArrow().columns
    counts = np.zeros(shape)
    counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_odds = np.log(
        (1 - _NOISE_RATE) * _NUM_BUCKETS * frequencies + _NOISE_RATE
    ).astype(np.float32)
    log_odds[-1] = 0
    return TrigramLanguageModel((*languages, UNDETERMINED), log_odds)


def identify_languages(
    evidence: DataFrame,
    model: TrigramLanguageModel,
    key: str = "doc_id",
    min_confidence: float = 0.65,
    smoothing: float = 10.0,
) -> DataFrame:
    """Predict each row's language from its `text`, `declared` language tag and `host`.

    Returns `key`, `language`, its posterior `confidence`, `text_language` (from the text alone),
    `declared`, and `accepted` (true for a known language with at least `min_confidence`). At each
    level of the host prior, the parent level contributes a pseudocount of `smoothing` texts.

    Texts that are null, have no letters or match no known language are `UNDETERMINED` and not
    accepted. Null or unknown declared languages are ignored, and all null hosts are treated as one
    host. Ties are broken alphabetically. Every input row produces an output row and contributes to
    the priors, including duplicates and null keys. Other columns are ignored, and empty input gives
    an empty result.
    """
    scored_df = evidence.select(
        col(key).alias("key"),
        parse_primary_language("declared").alias("declared"),
        coalesce("host", lit("")).alias("host"),
        model.likelihoods("text").alias("likelihoods"),
    )
    scored_df = materialize(scored_df, "language-evidence")
    num_classes = len(model.languages)
    languages = typed_literal(model.languages, "array<string>")
    declared_index = nullif(array_position(languages, col("declared")), lit(0)).cast(
        "int"
    )
    agreement = try_element_at("likelihoods", declared_index)
    mean_agreement = (zeroifnull(F.sum(agreement)) + 1) / (F.count(agreement) + 2)
    corpus_counts, reliability = scored_df.agg(
        _elementwise_sum("likelihoods", num_classes), mean_agreement
    ).first()

    def declared_likelihood(lang: Column) -> Column:
        mismatch_prob = (1 - reliability) / max(num_classes - 1, 1)
        return when(lang == col("declared"), reliability).otherwise(mismatch_prob)

    joint = _elementwise_product(
        col("likelihoods"),
        transform(languages, declared_likelihood),
        _language_prior(corpus_counts, languages, smoothing),
    )
    enriched_df = lookup(
        scored_df, _count_languages_by_host(scored_df, num_classes), ["host"]
    )
    posterior_df = enriched_df.withColumn(
        "posterior", prevent_inlining(_normalize_weights(joint))
    )

    def argmax_language(scores_col: str) -> Column:
        index = array_position(scores_col, array_max(scores_col)).cast("int")
        return coalesce(try_element_at(languages, index), lit(UNDETERMINED))

    confidence = zeroifnull(array_max("posterior"))
    return posterior_df.select(
        col("key").alias(key),
        argmax_language("posterior").alias("language"),
        confidence.alias("confidence"),
        argmax_language("likelihoods").alias("text_language"),
        "declared",
        (
            (argmax_language("posterior") != UNDETERMINED)
            & (confidence >= min_confidence)
        ).alias("accepted"),
    )


def _elementwise_sum(column: str, num_classes: int) -> Column:
    return array(*(zeroifnull(F.sum(col(column)[i])) for i in range(num_classes)))


def _elementwise_product(first: Column, *others: Column) -> Column:
    return (
        zip_with(first, _elementwise_product(*others), lambda a, b: a * b)
        if others
        else first
    )


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return evaluate_once(
            total, lambda divisor: transform(values, lambda value: value / divisor)
        )

    return evaluate_once(weights, divide_by_sum)


def _count_languages_by_host(scored_df: DataFrame, num_classes: int) -> DataFrame:
    """Return per-language soft counts for each `host`, along with those of its domain and TLD."""
    hosts_df = scored_df.groupBy("host").agg(
        _elementwise_sum("likelihoods", num_classes).alias("host_counts")
    )
    parent_levels = {"domain": host_suffix("host", 2), "suffix": host_suffix("host")}
    counts_df = hosts_df = materialize(hosts_df.withColumns(parent_levels), "hosts")
    for level in parent_levels:
        level_df = hosts_df.groupBy(level).agg(
            _elementwise_sum("host_counts", num_classes).alias(f"{level}_counts")
        )
        counts_df = lookup(counts_df, level_df, [level])
    return materialize(counts_df.drop("domain"), "host-counts")


def _language_prior(
    corpus_counts: list[float], languages: Column, smoothing: float
) -> Column:
    """Return the leave-one-out prior P(language | host), smoothed from corpus down to host."""
    language_by_tld = {
        tld: lang for lang, tlds in LANGUAGE_TLDS.items() for tld in tlds.split()
    }
    tld_language = try_element_at(
        typed_literal(language_by_tld, "map<string, string>"), "suffix"
    )

    def update_prior(parent_prior: Column, counts: Column | str) -> Column:
        other_counts = zip_with(
            counts, "likelihoods", lambda total, own: F.abs(total - own)
        )
        return _normalize_weights(
            zip_with(
                other_counts, parent_prior, lambda count, prob: count + smoothing * prob
            )
        )

    uniform = array_repeat(lit(1 / len(corpus_counts)), len(corpus_counts))
    tld_boost = transform(
        languages, lambda lang: when(lang == tld_language, TLD_PRIOR_ODDS).otherwise(1)
    )
    prior = _normalize_weights(
        _elementwise_product(
            update_prior(uniform, typed_literal(corpus_counts, "array<double>")),
            tld_boost,
        )
    )
    for level in ("suffix", "domain", "host"):
        prior = update_prior(prior, f"{level}_counts")
    return prior
