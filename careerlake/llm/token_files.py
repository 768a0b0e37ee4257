"""Store a tokenized corpus as Arrow stream files of fixed-length sequences and attention masks.

Token ids are concatenated in `doc_id` order and packed into sequences, so a document may span
several sequences. Documents never span files, and only a file's last sequence is padded. Columns:

- `input_ids`: a fixed-size list of unsigned integers, 16 bits wide if the vocabulary allows;
- `attention_mask`: a fixed-size list of booleans, false on padding;
- `doc_ids` and `doc_ends`: the documents that end in the sequence, and their exclusive end offsets.

A `manifest` Parquet table in the same folder lists the files in order. Each task attempt writes to
unique file names and readers use only listed files, so failed or retried tasks cannot corrupt the
dataset.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careerlake.llm import arrays
from careerlake.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    select_token_id_dtype,
    make_document_encoder,
    prepare_for_encoding,
)
from careerlake.operators.windows import SplitWindow, sum_before
from careerlake.sources.filesystem import Folder
from careerlake.sources.scratch import materialize
from careerlake.sources.tables import PARQUET
from careerlake.sources.task_files import open_location

MANIFEST_DIR = "manifest"
TOKENS_PER_BATCH = 2**20

_FILE_STATS_SCHEMA = "file string, tokens bigint, sequences bigint"
_MANIFEST_SCHEMA = f"{_FILE_STATS_SCHEMA}, first_token bigint, first_sequence bigint"
_DOCUMENT_TOKENS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# A batch of documents: (document ids, flattened token ids, per-document offsets into the token ids).
TokenizedDocuments = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 1024,
    tokens_per_file: int = 2**27,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, write the token files and return the manifest.

    The manifest has one row per `file`, with its `tokens` and `sequences` counts and, as
    `first_token` and `first_sequence`, the cumulative counts of all preceding files.
    `tokens_per_file` is a soft limit: the writer rolls over to a new file shortly after reaching it.
    Raises `FileExistsError` if `folder` already contains a manifest.

    Each row is one document. Null ids sort first, rows with duplicate ids are ordered by text, and a
    null or empty text is encoded as just `end_id`. Other columns are ignored, and empty input
    produces an empty manifest.
    """
    spark = documents.sparkSession
    output_dir = Folder(spark, folder)
    if output_dir.contains(MANIFEST_DIR):
        raise FileExistsError(output_dir.child(MANIFEST_DIR))
    uri = output_dir.uri
    encode = make_document_encoder(spark, tokenizer_path, end_id)
    token_id_type = pa.from_numpy_dtype(select_token_id_dtype(tokenizer_path, end_id))
    schema = pa.schema(
        {
            "input_ids": pa.list_(token_id_type, sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
    )

    def encode_with_file_index(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, TokenizedDocuments]]:
        num_tokens = 0
        for batch in arrays.rebatch_by_text_size(batches):
            token_ids, offsets = encode(batch["text"])
            yield num_tokens // tokens_per_file, (batch["doc_id"], token_ids, offsets)
            num_tokens += len(token_ids)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_location(uri)
        fs.create_dir(base_path)
        for file_index, chunks in groupby(
            encode_with_file_index(batches), lambda item: item[0]
        ):
            file_name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:08d}-{uuid4().hex}.arrow"
            num_tokens = num_sequences = 0
            with (
                fs.open_output_stream(f"{base_path}/{file_name}") as sink,
                pa.ipc.new_stream(sink, schema) as writer,
            ):
                for batch in _iter_sequence_batches(
                    (chunk for _, chunk in chunks), schema
                ):
                    writer.write_batch(batch)
                    num_tokens += batch["attention_mask"].flatten().true_count
                    num_sequences += len(batch)
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "tokens": [num_tokens],
                    "sequences": [num_sequences],
                }
            )

    partitioned_df = prepare_for_encoding(documents).repartitionByRange("doc_id")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    file_stats = materialize(
        sorted_df.mapInArrow(write_partition, _FILE_STATS_SCHEMA), "token-files"
    )
    stats_with_offsets = SplitWindow(file_stats, [], ["file"]).over(
        file_stats,
        first_token=sum_before(col("tokens")),
        first_sequence=sum_before(col("sequences")),
    )
    manifest = stats_with_offsets.select(
        *file_stats.columns, "first_token", "first_sequence"
    )
    return PARQUET.write(manifest, output_dir.child(MANIFEST_DIR))


def _iter_sequence_batches(
    chunks: Iterable[TokenizedDocuments], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack documents into record batches. All but the last have the same number of sequences."""
    seq_len = schema.field("input_ids").type.list_size
    batch_tokens = max(1, TOKENS_PER_BATCH // seq_len) * seq_len
    doc_ids, token_ids, doc_ends = (
        pa.array([], pa.int64()),
        np.zeros(0, TOKEN_ID_DTYPE),
        np.zeros(0, np.int64),
    )

    def pop_batch(num_tokens: int) -> pa.RecordBatch:
        nonlocal doc_ids, token_ids, doc_ends
        num_sequences = -(-num_tokens // seq_len)
        list_offsets = np.searchsorted(
            doc_ends, seq_len * np.arange(num_sequences + 1), side="right"
        )
        num_docs = list_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(
                np.pad(token_ids[:num_tokens], (0, -num_tokens % seq_len)), seq_len
            ),
            pa.FixedSizeListArray.from_arrays(
                np.arange(num_sequences * seq_len) < num_tokens, seq_len
            ),
            arrays.to_list_array(doc_ids[:num_docs], list_offsets),
            arrays.to_list_array((doc_ends[:num_docs] - 1) % seq_len + 1, list_offsets),
        ]
        doc_ids, token_ids, doc_ends = (
            doc_ids[num_docs:],
            token_ids[num_tokens:],
            doc_ends[num_docs:] - num_tokens,
        )
        return pa.record_batch(columns, schema.names).cast(schema)

    for chunk_doc_ids, chunk_token_ids, offsets in chunks:
        doc_ids = pa.concat_arrays([doc_ids, chunk_doc_ids])
        doc_ends = np.concatenate([doc_ends, len(token_ids) + offsets[1:]])
        token_ids = np.concatenate([token_ids, chunk_token_ids])
        while len(token_ids) >= batch_tokens:
            yield pop_batch(batch_tokens)
    if len(token_ids):
        yield pop_batch(len(token_ids))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return PARQUET.read(
        spark, _MANIFEST_SCHEMA, Folder(spark, folder).child(MANIFEST_DIR)
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    uri = Folder(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_location(uri)
        for batch in batches:
            for entry in batch.to_pylist():
                with fs.open_input_stream(f"{base_path}/{entry['file']}") as source:
                    yield from _iter_document_batches(
                        pa.ipc.open_stream(source), entry["first_token"]
                    )

    manifest = read_manifest(spark, folder)
    partitioned_by_file = manifest.repartitionByRange(max(1, manifest.count()), "file")
    return partitioned_by_file.mapInArrow(read_partition, _DOCUMENT_TOKENS_SCHEMA)


def _iter_document_batches(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    pending_ids = np.zeros(0, TOKEN_ID_DTYPE)
    for batch in batches:
        doc_ends, list_offsets = arrays.flat_values(batch["doc_ends"])
        doc_ends = doc_ends + batch[
            "input_ids"
        ].type.list_size * arrays.offsets_to_row_indices(list_offsets)
        offsets = np.concatenate([[0], len(pending_ids) + doc_ends])
        token_ids = np.concatenate(
            [pending_ids, batch["input_ids"].flatten().to_numpy()], dtype=TOKEN_ID_DTYPE
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": arrays.to_binary_array(token_ids, offsets),
            }
        )
        pending_ids = token_ids[offsets[-1] :]
        start = start + offsets[-1]


class TokenFile:
    """Zero-copy random access to the sequences in a local, memory-mapped file."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(str(path))))
        self._length = sum(map(len, self._batches))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and bit-packed attention mask as views of the file."""
        batch_index, row = divmod(range(self._length)[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


class TokenDataset:
    """Random access to all sequences in a local folder. Files are memory-mapped lazily."""

    def __init__(self, folder: str, open_files: int = 1024):
        manifest = (
            pq.read_table(f"{folder}/{MANIFEST_DIR}")
            .sort_by("first_sequence")
            .to_pydict()
        )
        self._paths = [f"{folder}/{file_name}" for file_name in manifest["file"]]
        self._firsts = manifest["first_sequence"]
        self._length = sum(manifest["sequences"])
        self._open = lru_cache(open_files)(TokenFile)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        index = range(self._length)[index]
        file_index = bisect_right(self._firsts, index) - 1
        return self._open(self._paths[file_index])[index - self._firsts[file_index]]
