"""Quality filter tests. Inline junk texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from careerlake.llm import quality
from careerlake.llm.corpus import read_corpus
from careerlake.llm.label_model import LabelModel
from careerlake.llm.text_features import HashedWords
from tests.llm.support import edge_case_documents, generate_prose, table
from tests.support import assert_same_rows, read_input, collect_tuples


@pytest.fixture(scope="module")
def model(spark, data_root):
    return quality.fit_quality_model(
        read_corpus(spark, str(data_root / "sf0.01"), "documents")
    )


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    good_accuracies, junk_accuracies = np.array(
        [[0.98, 0.95, 0.6, 0.55, 0.7], [0.9, 0.8, 0.6, 0.5, 0.3]]
    )
    labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((100_000, 5)) < np.where(
        labels == 1, good_accuracies, junk_accuracies
    )
    votes = np.where(is_correct, labels, -labels) * (rng.random((100_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True), junk_kinds=1)
    assert model.shares[0] == pytest.approx(0.7, abs=0.02)
    assert model.accuracies[0] == pytest.approx(good_accuracies, abs=0.02)
    assert model.accuracies[1] == pytest.approx(junk_accuracies, abs=0.03)
    is_good = labels.ravel() == 1
    majority_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert np.mean((model.posterior(votes) > 0.5) == is_good) > majority_accuracy + 0.05


def test_label_model_detects_rare_junk_class_and_ignores_single_false_positive():
    pattern_counts = {"++++++": 8000, "----++": 1500, "++++--": 300, "+++++-": 200}
    votes = np.array(
        [[1 if sign == "+" else -1 for sign in pattern] for pattern in pattern_counts]
    )
    model = LabelModel.fit(votes, np.array([*pattern_counts.values()]), junk_kinds=6)
    assert model.posterior(votes) == pytest.approx([1, 0, 0, 1], abs=0.1)


def test_signals_match_hand_computed_values():
    signals = HashedWords(
        pa.array(["The the cat, | NO! the cat,", None, "cat"])
    ).signals()
    first_row = {name: values[0] for name, values in signals.items()}
    assert first_row == pytest.approx(
        {
            "words": 7,
            "mean_word_bytes": 3,
            "symbol_share": 2 / 21,
            "capital_share": 3 / 17,
            "plain_word_share": 5 / 7,
            "letterless_word_share": 1 / 7,
            "exclaimed_word_share": 1 / 7,
            "stop_word_share": 3 / 7,
            "stutter_share": 1 / 7,
            "seen_pair_share": 1 / 7,
        }
    )
    assert (
        signals["words"].tolist() == [7, 0, 1]
        and not signals["stutter_share"][1:].any()
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a a", "a", None, " ", generate_prose(0, 50), "é"]
    buckets, values, offsets = HashedWords(pa.array(texts)).hashed_features()
    for text, start, end in zip(texts, offsets, offsets[1:]):
        unbatched = HashedWords(pa.array([text], pa.string())).hashed_features()
        assert np.array_equal(unbatched[0], buckets[start:end])
        assert np.array_equal(unbatched[1], values[start:end])


def test_held_out_predictions_match_human_labels(spark, data_root, model):
    input_dir = str(data_root / "sf0.1")
    scored_df = quality.with_quality_scores(
        read_corpus(spark, input_dir, "documents"), model
    )
    accepted_by_id = dict(collect_tuples(scored_df.select("doc_id", "accepted")))
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        doc_ids = [
            r["doc_id"]
            for r in read_input(input_dir, "labels")
            if r["quality"] == label
        ]
        assert (
            np.mean([accepted_by_id[doc_id] == label for doc_id in doc_ids])
            >= min_recall
        )


def test_scores_edge_case_rows_independently(spark, model):
    junk_rows = [
        (20, "BUY!! NOW!! " * 40),
        (21, "spam " * 90),
        (22, generate_prose(1, 80).replace(" ", "### ")),
    ]
    rows = [row for row in edge_case_documents() if row[0] not in (5, 6)] + junk_rows
    documents_df = table(spark, "documents", rows)
    scored_df = quality.with_quality_scores(documents_df, model)
    assert scored_df.columns == documents_df.columns
    expected = [(doc_id, doc_id not in (1, 2, 3, 20, 21, 22)) for doc_id, _ in rows]
    assert_same_rows(scored_df.select("doc_id", "accepted"), expected)


@pytest.mark.parametrize("count", [0, 1, 300])
def test_accepts_all_documents_in_clean_corpus(spark, count):
    documents_df = table(
        spark, "documents", [(n, generate_prose(n, 1 + 7 * n)) for n in range(300)]
    )
    model = quality.fit_quality_model(documents_df.limit(count), sample_rows=100)
    assert (
        quality.with_quality_scores(documents_df, model).filter("accepted").count()
        == 300
    )
