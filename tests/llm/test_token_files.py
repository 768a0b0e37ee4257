import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from careerlake.llm import arrays, jobs, token_files
from tests.llm.support import (
    WORD_BPE,
    reference_encode,
    edge_case_documents,
    generate_prose,
    table,
)
from tests.support import assert_same_rows, collect_dicts, read_input


def expected_rows(documents: list[tuple], end_id: int, digest=bytes) -> list[tuple]:
    sorted_docs = sorted(
        documents, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    ids = reference_encode(WORD_BPE, [text for _, text in sorted_docs], end_id)
    starts = accumulate(map(len, ids), initial=0)
    return [
        (doc_id, start, len(doc_tokens), digest(np.array(doc_tokens, "<u4")))
        for (doc_id, _), start, doc_tokens in zip(sorted_docs, starts, ids)
    ]


def test_corpus_round_trips_through_token_files(spark, sample):
    documents = [
        (row["doc_id"], row["text"]) for row in read_input(sample, "documents")
    ]
    assert_same_rows(
        jobs.token_export(spark, sample), expected_rows(documents, 2, zlib.crc32)
    )


@pytest.mark.parametrize(("end_id", "width"), [(2, np.uint16), (70_000, np.uint32)])
def test_edge_case_rows_round_trip_across_files_and_batches(
    spark, tmp_path, monkeypatch, end_id, width
):
    monkeypatch.setattr(token_files, "TOKENS_PER_BATCH", 100)
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 500)
    # The text `#!` contains end ID 2 as a regular token, and 15 words fill a sequence exactly.
    rows = [
        *edge_case_documents(),
        (20, "#! #?"),
        (-20, "a " * 15),
        (7, "another text"),
    ]
    rows += [(200 - n, generate_prose(n, n)) for n in range(90)]
    output_dir = tmp_path / "my [tokens]"
    documents_df = table(spark, "documents", rows)
    manifest_df = token_files.write_token_files(
        documents_df, str(output_dir), WORD_BPE, end_id, 16, 2000
    )
    # Simulate a partial file left behind by a failed task attempt.
    (output_dir / "tokens-00000000-00000000-lost.arrow").write_bytes(b"half a file")
    expected = expected_rows(rows, end_id)
    assert_same_rows(token_files.read_documents(spark, str(output_dir)), expected)

    dataset = token_files.TokenDataset(output_dir, open_files=2)
    unmasked = []
    for ids, mask in dataset:
        assert (len(ids), len(mask), ids.dtype) == (16, 16, width)
        unmasked.append(ids[mask.to_numpy(zero_copy_only=False)])
    assert len(dataset) == len(unmasked)
    assert 3 < sum(len(ids) < 16 for ids in unmasked) <= manifest_df.count()
    assert bytes(np.concatenate(unmasked, dtype="<u4")) == b"".join(
        row[3] for row in expected
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(documents_df, str(output_dir), WORD_BPE, end_id)


def test_invalid_utf8_bytes_become_replacement_characters(spark, tmp_path):
    # Synthetic text containing an invalid UTF-8 byte.
    malformed_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(x'61FF62') AS text"
    )
    token_files.write_token_files(malformed_df, str(tmp_path), WORD_BPE, 2)
    result_df = token_files.read_documents(spark, str(tmp_path))
    assert_same_rows(result_df, expected_rows([(0, "a\ufffdb")], 2))


def test_random_access_is_zero_copy(spark, tmp_path):
    documents_df = table(spark, "documents", [(1, generate_prose(1, 5000))])
    (entry,) = collect_dicts(
        token_files.write_token_files(documents_df, str(tmp_path), WORD_BPE, 2)
    )
    allocated_before = pa.total_allocated_bytes()
    token_file = token_files.TokenFile(tmp_path / entry["file"])
    (ids, mask), (_, last_mask) = token_file[3], token_file[-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert not ids.flags.owndata and not ids.flags.writeable
    assert (mask.true_count, last_mask.true_count) == (1024, entry["tokens"] % 1024)
