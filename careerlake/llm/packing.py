"""Pack tokenized documents into fixed-length training sequences with little padding."""

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from careerlake.llm import arrays
from careerlake.llm.packing_plan import PlacementRun, plan_runs
from careerlake.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    select_token_id_dtype,
    make_document_encoder,
    prepare_for_encoding,
)
from careerlake.operators.windows import SplitWindow, sum_before
from careerlake.sources.scratch import materialize
from careerlake.sources.task_files import open_location

DEFAULT_SEQUENCE_LENGTH = 1024

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = DEFAULT_SEQUENCE_LENGTH,
    depth: int = 3,
    max_padding_ratio: float = 1 / 32,
) -> DataFrame:
    """Split each `text` into pieces of at most `window` tokens and assign them to sequences.

    Returns one row per piece: `doc_id`, `start` (token offset within the document), `length`, `ids`
    (little-endian uint32), `doc_tokens`, `sequence_id` and `offset`. Sequences are numbered from 0,
    and their pieces are contiguous from offset 0. Sequences with similar piece lengths get adjacent
    IDs, so shuffle them before training.

    Documents are split only at multiples of `window`, except that the last piece may be split once
    more if it cannot be packed with at most `max_padding_ratio` padding. A ratio of 1 disables this
    extra split. The least squares solver considers about `window ** (depth - 1) / 12` combinations
    of lengths.

    Every row is treated as a document, including duplicates and rows with a null ID. A null or
    empty text is encoded as just `eos_id`, other columns are ignored, and empty input gives an
    empty result. The result does not depend on partitioning: pieces of equal length are placed in
    order of `doc_id` and `start`.
    """
    id_dtype = select_token_id_dtype(tokenizer_path, eos_id)
    pieces = _tokenize_and_split(documents, tokenizer_path, eos_id, window, id_dtype)
    # Add a surrogate key so that pieces from duplicate rows can be distinguished.
    pieces = pieces.withColumn("serial", monotonically_increasing_id())
    pieces = materialize(pieces, "pieces", "zstd")
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    runs = plan_runs(histogram, depth, int(max_padding_ratio * window))
    return _assign_positions(pieces, runs, window, id_dtype)


def _upcast_token_ids(batch: pa.RecordBatch, id_dtype: np.dtype) -> pa.RecordBatch:
    """Upcast token IDs from their storage type, `id_dtype`, to `TOKEN_ID_DTYPE` on read."""
    if id_dtype == TOKEN_ID_DTYPE:
        return batch
    data, offsets = arrays.flatten_bytes(batch["ids"])
    ids = arrays.to_binary_array(
        data.view(id_dtype).astype(TOKEN_ID_DTYPE), offsets // id_dtype.itemsize
    )
    return batch.set_column(batch.schema.get_field_index("ids"), "ids", ids)


def _tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int,
    id_dtype: np.dtype,
) -> DataFrame:
    encode = make_document_encoder(documents.sparkSession, tokenizer_path, eos_id)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            ids, doc_offsets = encode(batch["text"])
            token_counts = np.diff(doc_offsets)
            piece_counts = -(-token_counts // window)
            doc_indices = arrays.offsets_to_row_indices(
                arrays.sizes_to_offsets(piece_counts)
            )
            starts = window * arrays.concat_ranges(0, piece_counts)
            piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "ids": arrays.to_binary_array(
                        ids.astype(id_dtype, copy=False), piece_offsets
                    ),
                    "doc_tokens": token_counts[doc_indices],
                }
            )

    return prepare_for_encoding(documents).mapInArrow(split_into_pieces, _PIECES_SCHEMA)


def _assign_positions(
    pieces: DataFrame, runs: list[PlacementRun], window: int, id_dtype: np.dtype
) -> DataFrame:
    """Rank the pieces of each length and compute their positions from the matching placement run.

    Token IDs are excluded from the ranking and the join, so they are never shuffled or sorted.
    """
    columns = np.array(runs, np.int64).reshape(-1, len(PlacementRun._fields)).T
    # Safe to broadcast: the plan has only a few combinations per length, up to the window size.
    plan_df = broadcast(
        pieces.sparkSession.createDataFrame(
            pa.table(list(columns), PlacementRun._fields)
        )
    )
    length_window = SplitWindow(
        pieces, ["length"], ["doc_id", "start", "doc_tokens", "serial"]
    )
    position_expr = "position + (nth DIV together) * stride + nth % together * length"
    sequence_ids_expr = f"sequence(at DIV {window}, (at + length - 1) DIV {window})"
    positions_df = (
        length_window.over(pieces, rank=sum_before(lit(1)))
        .join(plan_df, "length")
        .filter("rank >= first AND rank < end")
        .withColumn("nth", expr("rank - first"))
        .selectExpr("serial", f"{position_expr} AS at")
    )
    positioned_df = _read_pieces_with_positions(pieces, positions_df, window, id_dtype)
    id_bytes = TOKEN_ID_DTYPE.itemsize
    segments_df = positioned_df.withColumn(
        "sequence_id", explode(expr(sequence_ids_expr))
    ).withColumns(
        {
            "low": expr(f"greatest(at, sequence_id * {window}) - at"),
            "high": expr(f"least(at + length, (sequence_id + 1) * {window}) - at"),
        }
    )
    return segments_df.selectExpr(
        "doc_id",
        "start + low AS start",
        "high - low AS length",
        f"substring(ids, int({id_bytes} * low + 1), int({id_bytes} * (high - low))) AS ids",
        "doc_tokens",
        "sequence_id",
        f"(at + low) % {window} AS offset",
    )


def _read_pieces_with_positions(
    pieces: DataFrame, positions_df: DataFrame, window: int, id_dtype: np.dtype
) -> DataFrame:
    """Read the materialized pieces and attach each one's position, `at`, matched on `serial`.

    A join would shuffle every token ID, and the positions are too large to broadcast. Instead, each
    task receives the file paths and positions for one written partition, and streams those files
    in `serial` order.
    """
    batch_size = max(1, arrays.CHUNK_BYTES // (window * TOKEN_ID_DTYPE.itemsize))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (input_batches := list(batches)):
            return
        sorted_table = pa.Table.from_batches(input_batches).sort_by("serial")
        positions = sorted_table["at"].drop_null().combine_chunks()
        for uri in sorted_table["file_path"].drop_null().to_pylist():
            for batch in _iter_parquet_batches(unquote(uri), batch_size):
                yield _upcast_token_ids(batch, id_dtype).append_column(
                    "at", positions[: len(batch)]
                )
                positions = positions[len(batch) :]

    paths_df = pieces.filter("_metadata.row_index = 0").select(
        "serial", "_metadata.file_path"
    )
    # `monotonically_increasing_id` stores the partition ID in the upper 31 bits.
    partition_id = shiftright("serial", 33).cast("int")
    num_partitions = 1 + (pieces.agg(F.max(partition_id)).first()[0] or 0)
    partitioned_df = positions_df.unionByName(
        paths_df, allowMissingColumns=True
    ).repartitionById(num_partitions, partition_id)
    return partitioned_df.mapInArrow(
        read_partition, f"{pieces.schema.toDDL()}, at bigint"
    )


def _iter_parquet_batches(uri: str, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Stream a Parquet file from inside a task, without loading a whole row group into memory."""
    filesystem, path = open_location(uri)
    with filesystem.open_input_file(path) as source:
        parquet_file = pq.ParquetFile(
            source, buffer_size=arrays.CHUNK_BYTES, pre_buffer=False
        )
        yield from parquet_file.iter_batches(batch_size, use_threads=False)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one row per training sequence.

    Returns `sequence_id`, `input_ids`, and the `doc_ids` and `lengths` of its pieces, from which
    attention masks can be derived. A sequence is padded to `window` unless its length is a power of
    two. Pieces that fill a whole sequence bypass the shuffle.
    """

    @arrow_udf("array<int>")
    def pad_sequences(sequences: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_bytes(sequences)
        lengths = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
        padded_offsets = arrays.sizes_to_offsets(
            np.where(np.bitwise_count(lengths) == 1, lengths, window)
        )
        ids = np.full(padded_offsets[-1], pad_id, np.int32)
        ids[arrays.concat_ranges(padded_offsets[:-1], lengths)] = data.view(
            TOKEN_ID_DTYPE
        )
        return arrays.to_list_array(ids, padded_offsets)

    piece = struct("offset", "doc_id", "length", "ids")
    is_full = col("length") == window
    full_df = pieces.filter(is_full).select("sequence_id", array(piece).alias("parts"))
    partial_groups = pieces.filter(~is_full).groupBy("sequence_id")
    sequences_df = full_df.union(partial_groups.agg(sort_array(collect_list(piece))))
    concatenated_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences_df.select(
        "sequence_id",
        pad_sequences(concatenated_ids).alias("input_ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )
