"""Language identification tests. Inline pages, hosts and texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from careerlake.llm import jobs, language
from careerlake.llm.corpus import read_corpus
from tests.llm.support import table
from tests.support import (
    assert_same_rows,
    collect_dicts,
    frame,
    read_input,
    collect_tuples,
)

EVIDENCE_SCHEMA = "doc_id bigint, text string, declared string, host string"
# The two training texts share only the word `taxi`, which is equally frequent in both.
ENGLISH = "the show of with which " * 3
GERMAN = "und der zug kommt bald " * 3


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH + "taxi", "en-GB"),
        (2, GERMAN + "taxi", "DE"),
        (3, None, "de"),
        (4, "x"),
    ]
    return language.fit_trigram_model(table(spark, "documents", rows))


def detect_languages_by_id(spark, model, rows) -> dict:
    result_df = language.identify_languages(frame(spark, EVIDENCE_SCHEMA, rows), model)
    return {row["doc_id"]: row for row in collect_dicts(result_df)}


def test_identifies_held_out_texts_without_declared_language(spark, data_root):
    train_dir, test_dir = (str(data_root / name) for name in ("sf0.01", "sf0.1"))
    model = language.fit_trigram_model(read_corpus(spark, train_dir, "documents"), 100)
    undeclared_df = read_corpus(spark, test_dir, "documents").withColumn(
        "lang", lit("")
    )
    result_df = language.identify_languages(
        language.extract_document_evidence(undeclared_df, "doc_id"), model
    )
    labels = {row["doc_id"]: row["lang"] for row in read_input(test_dir, "documents")}
    is_correct = [
        row["accepted"] and row["language"] == labels[row["doc_id"]]
        for row in collect_dicts(result_df)
    ]
    assert len(is_correct) == len(labels) and np.mean(is_correct) >= 0.97


def test_each_evidence_type_resolves_ambiguous_text(spark, model):
    rows = [
        (None, GERMAN, "de", "a.zug.example"),
        (None, ENGLISH, "en", "a.show.example"),
    ] * 60
    rows += [
        (None, ENGLISH, "en", "expats.zug.example"),
        (None, GERMAN, "de", "x.example"),
    ] * 25
    cases = {
        ("taxi", "de-AT", "new.example"): "de",
        ("taxi", "en", "other.example"): "en",
        ("taxi", None, "shop.de"): "de",
        ("taxi", None, "shop.uk:8080"): "en",
        ("taxi", None, "a.zug.example"): "de",
        ("taxi", None, "b.zug.example"): "de",
        ("taxi", None, "b.show.example"): "en",
        ("taxi", None, "expats.zug.example"): "en",
        (ENGLISH, "de", "a.zug.example"): "en",
    }
    rows += [(i, *case) for i, case in enumerate(cases)] + [
        (99, "taxi", "xx", "lone.test")
    ]
    predictions = detect_languages_by_id(spark, model, rows)
    assert [predictions[i]["language"] for i in range(len(cases))] == list(
        cases.values()
    )
    assert [
        predictions[i] for i in range(len(cases)) if not predictions[i]["accepted"]
    ] == []
    assert (
        not predictions[99]["accepted"] and 0.4 < predictions[99]["confidence"] < 0.65
    )


def test_assigns_language_code_to_edge_case_rows(spark, model):
    rows = [
        (1, None, "en", "s"),
        (2, "", "en"),
        (3, "12 + 3!", "en"),
        (4, "Другой язык", "en"),
    ]
    rows += [
        (5, GERMAN * 30_000),
        (6, ENGLISH, "?", ""),
        (6, ENGLISH, "?", ""),
        (None, ENGLISH),
    ]
    evidence_df = language.extract_document_evidence(
        table(spark, "documents", rows), "doc_id", "key", "count"
    )
    result_df = language.identify_languages(evidence_df, model).select(
        "doc_id", "language", "accepted"
    )
    expected = [(doc_id, "und", False) for doc_id in (1, 2, 3, 4)] + [(5, "de", True)]
    assert_same_rows(
        result_df, expected + [(doc_id, "en", True) for doc_id in (6, 6, None)]
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = language.fit_trigram_model(table(spark, "documents", [(1, ENGLISH)]))
    assert (
        detect_languages_by_id(spark, model, [(1, ENGLISH, "en", "h")])[1]["language"]
        == "und"
    )


def test_extracts_visible_text_declared_language_and_host_from_page(spark):
    html = """<HTML id=x LANG='fr-CA'><script>a="<p>"</script><nav>b</nav>Un<!-- c -->&amp;<p>mot"""
    rows = [
        (1, "http://A.fr/x", html),
        (2, None, "<p lang=de>a<style>b"),
        (3, "", None),
    ]
    evidence = collect_tuples(
        language.extract_page_evidence(table(spark, "pages", rows))
    )
    actual = [(text and text.split(), *rest) for text, *rest in evidence]
    assert actual == [
        (["Un", "mot"], "fr-CA", "a.fr"),
        (["a"], "", ""),
        (None, None, ""),
    ]


def test_job_covers_all_documents_and_pages(spark, sample):
    rows = collect_dicts(jobs.text_languages(spark, sample))
    for id_col, table_name in (("doc_id", "documents"), ("page_id", "pages")):
        table_rows = [row for row in rows if row[id_col] is not None]
        assert sorted(row[id_col] for row in table_rows) == sorted(
            r[id_col] for r in read_input(sample, table_name)
        )
        combined_accuracy, text_accuracy = (
            np.mean([row[column] == row["declared"] for row in table_rows])
            for column in ("language", "text_language")
        )
        assert combined_accuracy >= text_accuracy >= 0.93
