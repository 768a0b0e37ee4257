import re
import zlib
from collections import Counter
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from careerlake.llm import jobs, packing, packing_plan
from careerlake.sources import scratch
from tests.brute_force import group_by
from tests.llm.support import (
    BYTE_BPE,
    reference_encode,
    edge_case_documents,
    generate_prose,
    table,
)
from tests.support import assert_same_rows, collect_dicts, read_input
from tests.test_plans import configured


def check_sequence_lengths(pieces: list[dict], window: int) -> list[int]:
    """Assert that sequence IDs and piece offsets are contiguous, and return sequence lengths."""
    sequences = group_by(
        sorted(pieces, key=lambda p: p["offset"]), lambda p: p["sequence_id"]
    )
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_pieces in sequences.values():
        *offsets, end = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [
            piece["offset"] for piece in sequence_pieces
        ] == offsets and end <= window
    return [
        sum(piece["length"] for piece in sequence_pieces)
        for sequence_pieces in sequences.values()
    ]


def test_enumerates_all_exact_fit_combinations_up_to_max_depth():
    candidates = (
        c for n in (1, 2, 3) for c in combinations_with_replacement(range(12, 0, -1), n)
    )
    expected = [combination for combination in candidates if sum(combination) == 12]
    assert sorted(packing_plan.iter_exact_fit_combinations(12, 3, 12)) == sorted(
        expected
    )


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    histogram = np.random.default_rng(seed).integers(0, 10 ** (seed + 2), 41)
    histogram[0] = 0
    exact_fits = packing_plan.iter_exact_fit_combinations(40, 3, 40)
    combinations = np.array([c + (0,) * (3 - len(c)) for c in exact_fits])
    matrix = np.array([np.bincount(c, minlength=41)[1:] for c in combinations]).T
    counts = packing_plan.nonnegative_least_squares(combinations, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ counts)
    assert (
        counts.min() >= 0
        and neg_gradient.max() <= 0.05
        and abs(neg_gradient[counts > 0]).max() < 1e-3
    )


def test_nnls_finds_perfect_packing_missed_by_best_fit():
    histogram = np.bincount([51, 27, 27, 26, 23, 23, 23], minlength=101) * 10**10
    counts, remaining = packing_plan.solve_combination_counts(histogram, depth=4)
    assert (
        counts == {(51, 26, 23): 10**10, (27, 27, 23, 23): 10**10}
        and not remaining.any()
    )
    assert packing_plan.pack_best_fit_decreasing(histogram).total() > 2.2 * 10**10


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 16), max_size=60), st.sampled_from([0, 2, 16]))
def test_plan_places_every_piece_without_overlap(lengths, max_padding):
    histogram = np.bincount(np.array(lengths, int), minlength=17)
    ranks, positions = [], []
    for run in packing_plan.plan_runs(histogram, 3, max_padding):
        for i in range(run.end - run.first):
            start = (
                run.position
                + i // run.together * run.stride
                + i % run.together * run.length
            )
            ranks.append((run.length, run.first + i))
            positions += range(start, start + run.length)
            assert max_padding < 16 or start % 16 + run.length <= 16
    assert sorted(ranks) == [
        (n, rank) for n in range(17) for rank in range(histogram[n])
    ]
    assert len(set(positions)) == len(positions)
    token_counts = Counter(position // 16 for position in positions)
    assert all(
        token_counts[sequence_id] >= 16 - max_padding
        for sequence_id in range(len(token_counts) - 1)
    )


def test_every_token_belongs_to_exactly_one_piece(spark, sample):
    documents = read_input(sample, "documents")
    pieces = collect_dicts(jobs.packed_pieces(spark, sample))
    pieces_by_doc = group_by(
        sorted(pieces, key=lambda p: p["start"]), lambda p: p["doc_id"]
    )
    assert len(pieces_by_doc) == len(documents)
    for document, ids in zip(
        documents, reference_encode(BYTE_BPE, [d["text"] for d in documents], 0)
    ):
        offset = 0
        for piece in pieces_by_doc[document["doc_id"]]:
            piece_tokens = np.array(ids[offset : offset + piece["length"]], "<u4")
            assert (piece["start"], piece["doc_tokens"]) == (offset, len(ids))
            assert piece["ids_crc32"] == zlib.crc32(piece_tokens)
            offset += piece["length"]
        assert offset == len(ids)
    assert np.mean(check_sequence_lengths(pieces, 1024)) > 0.99 * 1024


def test_edge_cases_and_duplicates_round_trip_through_sequences(spark):
    rows = edge_case_documents() + [
        (100 + n, generate_prose(1, 20)) for n in range(400)
    ]
    documents_df = table(spark, "documents", rows)
    pieces_df = packing.pack_documents(documents_df, BYTE_BPE, 0, window=64)
    pieces = collect_dicts(pieces_df)
    assert np.mean(check_sequence_lengths(pieces, 64)) > 62
    repacked_df = packing.pack_documents(
        documents_df.repartition(3), BYTE_BPE, 0, window=64
    )
    assert_same_rows(repacked_df, pieces_df)

    sequences = {
        s["sequence_id"]: s
        for s in collect_dicts(packing.assemble_sequences(pieces_df, -1, 64))
    }
    tokens = Counter(
        (
            p["doc_id"],
            p["start"] + i,
            sequences[p["sequence_id"]]["input_ids"][p["offset"] + i],
        )
        for p in pieces
        for i in range(p["length"])
    )
    ids = reference_encode(BYTE_BPE, [text for _, text in rows], 0)
    expected = [
        (row[0], *pair)
        for row, doc_tokens in zip(rows, ids)
        for pair in enumerate(doc_tokens)
    ]
    assert tokens == Counter(expected)


def test_token_ids_are_not_shuffled_sorted_or_broadcast(spark, capsys):
    documents_df = table(
        spark, "documents", [(n, generate_prose(n, 20)) for n in range(20)]
    )
    packing.pack_documents(documents_df, BYTE_BPE, 0, window=16).explain("formatted")
    operator_inputs = re.findall(
        r"\) (?:\w*Exchange|Sort)\nInput.*", capsys.readouterr().out
    )
    assert operator_inputs and not any("ids#" in columns for columns in operator_inputs)


def test_packing_is_independent_of_file_layout(spark, tmp_path, monkeypatch):
    rows = [
        (None, generate_prose(0, 30)),
        (1, None),
        (2, ""),
        *((n, generate_prose(n, n)) for n in range(3, 20)),
    ]
    documents_df = table(spark, "documents", rows * 2)
    single_file_df = packing.pack_documents(
        documents_df.coalesce(1), BYTE_BPE, 0, window=16
    )

    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "a b+é%20"))
    empty_partitions_df = documents_df.repartitionById(
        12, expr("int(doc_id % 3 * 4 + 1)")
    )
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "5"}):
        multi_file_df = packing.pack_documents(
            empty_partitions_df, BYTE_BPE, 0, window=16
        )
    assert_same_rows(multi_file_df, single_file_df)


@pytest.mark.parametrize(("words", "padding"), [(2, 5), (3, 0), (7, 0)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, words, padding):
    pieces_df = packing.pack_documents(
        table(spark, "documents", [(1, " a" * words)]), BYTE_BPE, 0, 8
    )
    (sequence,) = collect_dicts(packing.assemble_sequences(pieces_df, -1, 8))
    assert sequence["input_ids"] == [257] * words + [0] + [-1] * padding
    assert (sequence["doc_ids"], sequence["lengths"]) == ([1], [words + 1])


@pytest.mark.parametrize("end_id", [2**16 - 1, 2**16])
def test_token_ids_are_always_returned_as_uint32(spark, end_id):
    documents_df = table(spark, "documents", [(1, " a" * 10)])
    pieces_df = packing.pack_documents(documents_df, BYTE_BPE, end_id, 8).orderBy(
        "start"
    )
    ids = np.frombuffer(
        b"".join(piece["ids"] for piece in collect_dicts(pieces_df)), "<u4"
    )
    assert ids.tolist() == [257] * 10 + [end_id]
