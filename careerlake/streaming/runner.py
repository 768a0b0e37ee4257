"""Helpers for running Structured Streaming queries that write to the store."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careerlake.sources.store import Store


def run_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    save: Callable[[DataFrame, int], object],
    every: str | None = None,
    keep_versions: int | None = None,
) -> None:
    """Run a streaming query in update mode, calling `save` on each micro-batch.

    Without `every`, this processes the available input and returns. With a trigger interval such
    as `1 minute` it runs indefinitely. Offsets and state are checkpointed in `checkpoints/<name>`,
    so the next run resumes from there. It may replay the last batch, so `save` must be idempotent.
    With `keep_versions`, each table retains only that many of the old versions written by this run.
    """

    def save_and_prune(batch: DataFrame, batch_id: int) -> None:
        save(batch, batch_id)
        if keep_versions is not None:
            store.prune(keep_versions)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", store.path(f"checkpoints/{name}"))
        .foreachBatch(save_and_prune)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def ignore_batch_id(
    write: Callable[[DataFrame], object],
) -> Callable[[DataFrame, int], object]:
    """Adapt an idempotent write, which needs no batch id, to the `foreachBatch` signature."""
    return lambda batch, _: write(batch)


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by `key` with no watermark. State never expires, so rows may be arbitrarily late.

    Spark shuffles all rows of a key to one task, so each Arrow batch is first deduplicated
    map-side to limit skew.
    """
    key = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch while it is written to several tables, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
