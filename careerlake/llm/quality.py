"""Classify text quality using weak supervision instead of manual labels.

Overlapping heuristic labeling functions vote on every document. A label model estimates their
accuracy from their agreement, and its posteriors are used as soft labels to train a linear scorer
on hashed features. The scorer also covers documents on which the labeling functions abstain.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, expr, when

from careerlake.llm import arrays
from careerlake.llm.corpus import deterministic_uniform
from careerlake.llm.label_model import ABSTAIN, GOOD, JUNK, LabelModel
from careerlake.llm.text_features import FEATURE_BITS, SIGNALS, HashedWords

# Each labeling function is a (junk, good) pair of SQL predicates on `SIGNALS`, checked in that
# order. They are designed for languages that separate words with spaces.
LABELING_FUNCTIONS = {
    "symbols": ("symbol_share > 0.08", "symbol_share < 0.03"),
    "capitals": ("capital_share > 0.4", "capital_share < 0.2"),
    "exclamations": ("exclaimed_word_share > 0.25", "exclaimed_word_share < 0.1"),
    "plain_words": ("plain_word_share < 0.7", "plain_word_share > 0.8"),
    "letterless_words": (
        "letterless_word_share > 0.25",
        "letterless_word_share < 0.15",
    ),
    "word_length": (
        "mean_word_bytes NOT BETWEEN 3 AND 12",
        "mean_word_bytes BETWEEN 4 AND 8",
    ),
    "stop_words": ("words >= 30 AND stop_word_share < 0.04", "stop_word_share > 0.12"),
    "stutter": ("stutter_share > 0.3", "stutter_share < 0.1"),
    "repeated_pairs": ("seen_pair_share > 0.5", "seen_pair_share < 0.3"),
}
# Ratios are unreliable on shorter texts, so every labeling function abstains.
MIN_WORDS_TO_VOTE = 8

_EPOCHS = 3
_MIN_STEPS = 300
_BATCH_ROWS = 64
_LEARNING_RATE = 1.0

LabelingFunctions = Mapping[str, tuple[str, str]]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model, plus the linear scorer's weights (one per hash bucket) and bias."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words."""
        weights, bias = self.weights, self.bias

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for chunk in arrays.split_text_chunks(texts):
                words = HashedWords(texts[chunk])
                buckets, values, offsets = words.hashed_features()
                log_odds = bias + arrays.row_sums(
                    weights[buckets] * values, offsets, np.float64
                )
                scores[chunk] = _sigmoid(log_odds) * (words.counts > 0)
            return pa.array(scores)

        return score_texts(text)


def with_quality_scores(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a `quality` score for each `text`, and an `accepted` flag for `quality >= threshold`.

    Rows are scored independently without a shuffle, so duplicates get equal scores and nulls in
    other columns have no effect. Existing `quality` and `accepted` columns are overwritten.
    """
    scored_df = documents.withColumn("quality", model.score("text"))
    return scored_df.withColumn("accepted", col("quality") >= threshold)


def fit_quality_model(
    documents: DataFrame,
    labeling_functions: LabelingFunctions = LABELING_FUNCTIONS,
    sample_rows: int = 20_000,
    sample_words: int = 5_000_000,
    seed: int = 0,
) -> QualityModel:
    """Fit the label model on the votes for every `text`, and the scorer on a sample of the texts.

    The sample has at most `sample_rows` distinct texts, or fewer if their expected word count would
    exceed `sample_words`. Texts without words are ignored. If there is no training data, the model
    accepts every text with at least one word.
    """
    texts_df = documents.select("text")
    vote_patterns = (
        _with_votes(texts_df, labeling_functions)
        .groupBy("votes")
        .agg(count("*"), F.sum("words"))
    )
    # Safe to collect: there are at most 3 ** len(labeling_functions) vote patterns.
    vote_patterns = sorted(vote_patterns.collect())
    votes = np.array([row[0] for row in vote_patterns]).reshape(
        -1, len(labeling_functions)
    )
    doc_counts, word_counts = (
        np.array([row[1:] for row in vote_patterns]).reshape(-1, 2).T
    )
    label_model = LabelModel.fit(votes, doc_counts, junk_kinds=len(labeling_functions))

    fraction = min(
        sample_rows / max(doc_counts.sum(), 1), sample_words / max(word_counts.sum(), 1)
    )
    sample_df = texts_df.withColumn("draw", deterministic_uniform(seed, "text")).filter(
        col("draw") < float(fraction)
    )
    features_df = _with_votes(
        sample_df.distinct(), labeling_functions, with_features=True
    )
    return _build_quality_model(
        label_model, features_df.orderBy("draw").limit(sample_rows)
    )


def _build_quality_model(label_model: LabelModel, sample_df: DataFrame) -> QualityModel:
    """Train the scorer on the bounded sample in one task, so only the weights reach the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if input_batches := list(batches):
            table = pa.Table.from_batches(input_batches)
            votes, _ = arrays.flat_values(table["votes"].combine_chunks())
            weights, bias = _fit_scorer(
                table, label_model.posterior(votes.reshape(len(table), -1))
            )
            yield pa.record_batch({"weights": [weights.tobytes()], "bias": [bias]})

    fitted = (
        sample_df.coalesce(1)
        .mapInArrow(fit_partition, "weights binary, bias double")
        .collect()
    )
    if not fitted:
        return QualityModel(label_model, np.zeros(2**FEATURE_BITS, np.float32), 0.0)
    return QualityModel(
        label_model, np.frombuffer(fitted[0].weights, np.float32), fitted[0].bias
    )


def _with_votes(
    texts_df: DataFrame,
    labeling_functions: LabelingFunctions,
    with_features: bool = False,
) -> DataFrame:
    """Replace `text` with its word count, `votes` and, optionally, its hashed features.

    Rows without words are dropped.
    """

    def compute_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            words = HashedWords(batch["text"])
            columns = {name: batch[name] for name in passthrough_cols} | words.signals()
            if with_features:
                buckets, values, offsets = words.hashed_features()
                columns["buckets"] = arrays.to_list_array(buckets, offsets)
                columns["values"] = arrays.to_list_array(values, offsets)
            yield pa.record_batch(columns)

    passthrough_fields = texts_df.drop("text").dtypes
    passthrough_cols = [name for name, _ in passthrough_fields]
    feature_fields = (
        [("buckets", "array<int>"), ("values", "array<float>")] if with_features else []
    )
    output_fields = [
        *passthrough_fields,
        *((name, "double") for name in SIGNALS),
        *feature_fields,
    ]
    votes = (
        when(col("words") < MIN_WORDS_TO_VOTE, ABSTAIN)
        .when(expr(junk_condition), JUNK)
        .when(expr(good_condition), GOOD)
        .otherwise(ABSTAIN)
        for junk_condition, good_condition in labeling_functions.values()
    )
    signals_df = texts_df.mapInArrow(
        compute_signals, ", ".join(map(" ".join, output_fields))
    ).filter("words > 0")
    return signals_df.withColumn("votes", array(*votes)).drop(*SIGNALS[1:])


def _fit_scorer(sample: pa.Table, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels with AdaGrad. Assumes the sample is in random order."""
    num_features = 2**FEATURE_BITS
    weights = np.zeros(num_features + 1)
    sum_squared_grads = np.ones(num_features + 1)
    buckets, offsets = arrays.flat_values(sample["buckets"].combine_chunks())
    values, _ = arrays.flat_values(sample["values"].combine_chunks())
    batch_starts = range(0, len(targets), _BATCH_ROWS)
    for step in range(
        max(_MIN_STEPS, _EPOCHS * len(batch_starts)) if batch_starts else 0
    ):
        start = batch_starts[step % len(batch_starts)]
        row_offsets = offsets[start : start + _BATCH_ROWS + 1]
        batch_buckets = buckets[row_offsets[0] : row_offsets[-1]]
        batch_values = values[row_offsets[0] : row_offsets[-1]]
        row_offsets = row_offsets - row_offsets[0]
        log_odds = weights[num_features] + arrays.row_sums(
            weights[batch_buckets] * batch_values, row_offsets, np.float64
        )
        errors = _sigmoid(log_odds) - targets[start : start + _BATCH_ROWS]
        gradient = np.bincount(
            batch_buckets,
            batch_values * np.repeat(errors, np.diff(row_offsets)),
            num_features + 1,
        )
        gradient[num_features] = errors.sum()
        sum_squared_grads += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(sum_squared_grads)
    return weights[:num_features].astype(np.float32), float(weights[num_features])
