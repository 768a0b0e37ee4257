"""Corpus pipeline tests. The junk texts, duplicates and benchmark item are synthetic."""

import pytest

import corpus_pipeline
from careerlake.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from tests.llm.support import (
    BYTE_BPE,
    reference_encode,
    edge_case_documents,
    generate_prose,
    table,
    write_corpus,
)
from tests.support import assert_same_rows, collect_tuples

BENCHMARK_ITEM = generate_prose(-1, 30)
CLEAN_DOCS = [
    (100 + n, generate_prose(100 + n, 20 + 9 * n), "en", f"source{n % 3}")
    for n in range(60)
]
BAD_DOCS = [
    (200, "FREE!! PRIZES!! " * 50, "en", "source0"),
    (201, None, "en", "source0"),
    (
        202,
        generate_prose(2, 90).translate(dict(zip(range(97, 123), range(0x3B1, 0x3CB)))),
        None,
        None,
    ),
    (203, CLEAN_DOCS[0][1], "en", "source1"),
    (204, CLEAN_DOCS[59][1].replace(" ", "\n", 5), "en", "source1"),
    (205, f"{generate_prose(5, 100)} {BENCHMARK_ITEM}", "en", "source2"),
]
# This document is retained because its benchmark overlap is below the contamination threshold.
DILUTED_CONTAMINATION_DOC = (
    206,
    f"{generate_prose(6, 900)} {BENCHMARK_ITEM}",
    "en",
    "source2",
)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    documents = [*CLEAN_DOCS, *BAD_DOCS, DILUTED_CONTAMINATION_DOC]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        corpus_dir, documents=documents, benchmark=[(1, BENCHMARK_ITEM)]
    )


def test_packs_only_clean_documents_without_losing_tokens(spark, corpus):
    token_counts_df = corpus_pipeline.run(spark, corpus).groupBy("doc_id").sum("length")
    expected_docs = [*CLEAN_DOCS, DILUTED_CONTAMINATION_DOC]
    ids = reference_encode(BYTE_BPE, [row[1] for row in expected_docs], 0)
    assert_same_rows(
        token_counts_df,
        [(row[0], len(doc_tokens)) for row, doc_tokens in zip(expected_docs, ids)],
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", [4, 7, 7, 8]),
        ("language", [4, 7, 7, 8]),
        ("near_duplicates", [1, 4, 7, 8]),
        ("decontamination", [1, 2, 3, 4, 7, 7]),
    ],
)
def test_filter_stage_handles_edge_case_rows(spark, corpus, name, kept):
    rows = [row for row in edge_case_documents() if row[0] not in (5, 6, -9)] + [
        (8, BENCHMARK_ITEM)
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, table(spark, "documents", rows), corpus
    )
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert sorted(collect_tuples(result_df)) == [
        (doc_id, dict(rows)[doc_id], None, None, None) for doc_id in kept
    ]


def test_retains_text_when_first_copy_is_dropped_for_duplicate_id(spark, corpus):
    min_text, max_text = sorted([generate_prose(1, 50), generate_prose(2, 50)])
    documents_df = table(
        spark, "documents", [(1, min_text), (1, max_text), (2, max_text)]
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, documents_df, corpus)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(1, min_text), (2, max_text)]
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark, corpus, capsys):
    documents_df = read_corpus(spark, corpus, "documents")
    corpus_pipeline.drop_near_duplicates(spark, documents_df, corpus).explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Exchange hashpartitioning" not in plan


def test_empty_corpus_produces_empty_output(spark, no_corpus):
    assert corpus_pipeline.run(spark, no_corpus).isEmpty()
