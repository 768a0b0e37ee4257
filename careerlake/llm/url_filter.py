"""Allow or block URLs using host and path rules, falling back to a gradient-boosted tree model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    split,
    struct,
    try_divide,
    when,
)

from careerlake.llm.corpus import (
    host_suffix,
    deterministic_uniform,
    url_host,
    url_path,
    url_query,
)
from careerlake.operators.joins import lookup, union_all
from careerlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Words that mark a host name as advertising, adult content, gambling, drug sales or spam.
UNWANTED_HOST_WORDS = tuple(
    "ads adult bets betting casino pills poker porn spam xxx".split()
)

# Pseudo-count for smoothing each suffix's block rate towards the global block rate.
SUFFIX_SMOOTHING = 20
TRAINING_ROWS_PER_TASK = 25_000


def _entropy_sql(text: str) -> str:
    char_freq = f"(1 - length(replace({text}, sign)) / length({text}))"
    distinct_chars = f"array_remove(array_distinct(split({text}, '')), '')"
    return f"aggregate({distinct_chars}, 0d, (bits, sign) -> bits - nvl({char_freq} * log2({char_freq}), 0))"


def _digit_ratio_sql(text: str) -> str:
    return f"regexp_count({text}, '[0-9]') / greatest(length({text}), 1)"


FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "query_length": "length(query)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "url_digit_ratio": _digit_ratio_sql("url"),
    "host_digit_ratio": _digit_ratio_sql("host"),
    "url_entropy": _entropy_sql("url"),
    "host_entropy": _entropy_sql("host"),
    "parameters": "regexp_count(query, '[^&]+')",
    "extension_length": r"length(regexp_extract(path, r'\.([^./]*+)\z'))",
    "suffix_length": "length(suffix)",
    "suffix_urls": "log1p(nvl(suffix_urls, 0))",
    "suffix_block_lift": "nvl(suffix_block_lift, 1)",
}


@dataclass(frozen=True)
class UrlModel:
    """Host suffix statistics and the GBT model. `trees` is None unless training saw both classes."""

    suffixes: DataFrame
    trees: GBTClassificationModel | None
    block_rate: float


def _parts(urls: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return urls.select(
        *extra_cols,
        coalesce("url", lit("")).alias("url"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        url_query("url").alias("query"),
    ).withColumn("suffix", host_suffix("host"))


def _with_features(url_parts: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    feature_array = array(*(expr(f"double({sql})") for sql in FEATURES.values()))
    return lookup(url_parts, suffix_stats, ["suffix"]).withColumn(
        "features", array_to_vector(feature_array)
    )


def label_by_host_words(
    urls: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Generate weak labels for unlabelled URLs: `blocked` if the host contains any of `words`."""
    host_words = split(url_host("url"), "[^a-z]+")
    return urls.select(
        "url", arrays_overlap(host_words, lit(list(words))).alias("blocked")
    )


def fit_url_model(
    labelled: DataFrame,
    max_per_label: int = 100_000,
    trees: int = 20,
    depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train a model on `url` and `blocked`, after dropping duplicates and rows with nulls.

    Suffix statistics use all rows. The trees are fitted on a seeded, stratified sample of at most
    `max_per_label` URLs per label, weighted to restore the original class distribution.
    """
    valid_rows = (
        labelled.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    examples = materialize(_parts(valid_rows, "blocked"), "labelled-urls")
    label_counts = dict(examples.groupBy("blocked").count().collect())
    block_rate = label_counts.get(True, 0) / max(sum(label_counts.values()), 1)
    observed = count_if("blocked") + SUFFIX_SMOOTHING * block_rate
    expected = (F.count("*") + SUFFIX_SMOOTHING) * block_rate
    suffix_stats = examples.groupBy("suffix").agg(
        F.count("*").alias("suffix_urls"),
        try_divide(observed, expected).alias("suffix_block_lift"),
    )
    suffix_stats = materialize(suffix_stats, "suffixes")
    if len(label_counts) < 2:
        return UrlModel(suffix_stats, None, block_rate)

    sample = union_all(
        examples.filter(col("blocked") == label)
        .filter(deterministic_uniform(seed, "url") < 2 * max_per_label / count)
        .orderBy(deterministic_uniform(seed, "url"), "url")
        .limit(max_per_label)
        .withColumn("weight", lit(max(count / max_per_label, 1.0)))
        for label, count in label_counts.items()
    )
    sample_size = sum(min(count, max_per_label) for count in label_counts.values())
    num_partitions = 1 + sample_size // TRAINING_ROWS_PER_TASK
    train_df = _with_features(
        sample.repartition(num_partitions), suffix_stats
    ).selectExpr("features", "weight", "double(blocked) AS label")
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, weightCol="weight", seed=seed
    )
    gbt_model = classifier.fit(
        materialize(train_df, "url-features").coalesce(num_partitions)
    )
    return UrlModel(suffix_stats, gbt_model, block_rate)


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    """Return the `rule` and `verdict` of the longest rule matching `host` and `path`, or null."""
    candidates = [lit(None).cast("struct<rule: string, verdict: string>")]
    for rule, verdict in sorted(
        rules.items(), key=lambda item: (len(item[0]), item[1], item[0])
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"The verdict of {rule!r} is neither {ALLOW!r} nor {BLOCK!r}"
            )
        host, slash, path = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host.lower()}")
        is_match &= col("path").startswith(slash + path)
        decision = struct(lit(rule).alias("rule"), lit(verdict).alias("verdict"))
        candidates.append(when(is_match, decision))
    return coalesce(*reversed(candidates))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str],
    key: str = "page_id",
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url` by the longest matching rule, falling back to the model.

    A rule such as `example.org/fr/` matches that host and its subdomains when the path starts with
    `/fr/`. Block rules win ties on length. The model blocks above `threshold`. Returns `key`,
    `host`, `path`, `rule`, `verdict` and the model's `block_probability`.

    A URL that is null or has no `://` has an empty host and path, and is classified by the model.
    Rows are classified independently, so keys need not be unique. Other columns are ignored, and
    empty input produces empty output.
    """
    url_parts = _parts(pages, col(key).alias("key"))
    probability = lit(model.block_rate)
    if model.trees:
        url_parts = model.trees.transform(_with_features(url_parts, model.suffixes))
        probability = vector_to_array("probability")[1]
    model_verdict = when(probability > threshold, BLOCK).otherwise(ALLOW)
    return url_parts.withColumn("decision", _match_longest_rule(rules)).select(
        col("key").alias(key),
        "host",
        "path",
        "decision.rule",
        coalesce("decision.verdict", model_verdict).alias("verdict"),
        probability.alias("block_probability"),
    )
