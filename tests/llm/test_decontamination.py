"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from careerlake.llm import decontamination, jobs
from careerlake.llm.postings import PositionalIndex, extract_terms
from careerlake.operators import joins
from tests.llm.support import edge_case_documents, generate_prose, table, write_corpus
from tests.support import assert_same_rows, collect_dicts, frame, read_input


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_overlap(data_dir: str) -> list[tuple]:
    ngram_index = {}
    for item in read_input(data_dir, "benchmark"):
        words = split_words(item["text"])
        for i in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[i : i + 13]), set()).add(item["item_id"])
    rows = set()
    for document in read_input(data_dir, "documents"):
        words = split_words(document["text"])
        hit_positions = set()
        item_ids = set()
        for width in set(map(len, ngram_index)):
            for i in range(len(words) - width + 1):
                if matched_ids := ngram_index.get(tuple(words[i : i + width])):
                    hit_positions.update(range(i, i + width))
                    item_ids |= matched_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        rows.add(
            (
                document["doc_id"],
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                contaminated,
            )
        )
    return [row for row in rows if row[0] is not None]


def test_benchmark_overlap_matches_brute_force(spark, sample):
    expected = brute_force_overlap(sample)
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.benchmark_overlap(spark, sample), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_handles_edge_case_documents_and_benchmark_items(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    words = [f"n{i}" for i in range(20)]
    ngram = " ".join(words[2:15])
    items = [(10, " ".join(words)), (9, ngram), (9, ngram), (1, None), (2, "?!")]
    items += [(3, "ONE"), (None, "Émile Zola"), (5, "la " * 15), (6, "ünï σοφος")]
    items += [(7, "a\u00a0B\u2003c")]
    documents = edge_case_documents() + [
        (20, ngram.upper().replace(" ", "_,\n") + " w" * 247),
        (21, ngram + " w" * 248),
        (22, " ".join(words[:12] + ["w"] + words[12:])),
        (23, "la " * 40),
        (24, "ÉMILE ZOLA and émile zola"),
        (24, "ÉMILE ZOLA and émile zola"),
    ]
    data_dir = write_corpus(tmp_path, documents=documents, benchmark=items)
    expected = brute_force_overlap(data_dir)
    assert {row[0] for row in expected if row[-1]} == {-9, 6, 20, 23, 24}
    assert_same_rows(jobs.benchmark_overlap(spark, data_dir), expected)


def test_merges_hits_into_spans_and_allows_slop(spark):
    documents = table(
        spark, "documents", [(1, "a b c d x x x b y c d"), (2, "d c b a")]
    )
    benchmark = table(spark, "benchmark", [(5, "a b c d")])
    report = decontamination.detect_contamination(documents, benchmark, width=3, slop=1)
    first, second = collect_dicts(report.sort("doc_id"))
    assert first["hit_spans"] == [{"start": 0, "end": 4}, {"start": 7, "end": 11}]
    assert (first["n_hit"], first["item_ids"]) == (8, [5])
    assert (second["hit_spans"], second["item_ids"], second["contaminated"]) == (
        [],
        [],
        False,
    )


def test_empty_benchmark_produces_no_hits(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, generate_prose(1, 30)), (2, None)])
    assert_same_rows(
        jobs.benchmark_overlap(spark, data_dir), brute_force_overlap(data_dir)
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_returns_all_phrase_and_proximity_matches(
    spark, tmp_path, slop
):
    rng = random.Random(slop)
    texts = [rng.choices("aabbcde", k=rng.randrange(25)) for _ in range(30)]
    phrases = [rng.choices("abcdez", k=rng.randrange(5)) for _ in range(40)]
    expected = []
    for phrase_id, phrase in enumerate(phrases):
        for doc_id, text in enumerate(texts):
            for start in (i for i, word in enumerate(text) if [word] == phrase[:1]):
                candidate_positions = range(
                    start + 1, min(start + len(phrase) + slop, len(text))
                )
                for positions in combinations(candidate_positions, len(phrase) - 1):
                    if [text[i] for i in positions] == phrase[1:]:
                        end = (start, *positions)[-1] + 1
                        expected.append(
                            (phrase_id, doc_id, start, end, end - start - len(phrase))
                        )
                        break

    path = str(tmp_path / "index")
    PositionalIndex.build(
        table(spark, "documents", enumerate(map(" ".join, texts))), path
    )
    queries = frame(
        spark, "phrase_id int, text string", enumerate(map(" ".join, phrases))
    )
    matches = PositionalIndex(spark, path).search(
        queries.withColumn("terms", extract_terms("text")), slop
    )
    assert_same_rows(matches, expected)
    assert matches.agg(F.max("gaps")).first()[0] == slop
