"""Aggregate a tall table into a small matrix of product sums or pairwise correlations."""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, max_by, struct

from careerlake.functions.kernels import (
    merge_moments,
    to_matrix,
    compute_pairwise_moments,
)


def sum_over_batches(
    df: DataFrame,
    shape: tuple[int, ...],
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
) -> np.ndarray:
    """Sum the arrays of a fixed `shape` that `batch_fn` computes from each Arrow batch.

    Each task computes a partial sum and a shuffle combines them, so the size of the collected
    result depends only on `shape`, not on the number of rows or tasks.
    """

    def sum_partition(batches):
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(batch)
        (nonzero_indices,) = np.nonzero(total.ravel())
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "entry bigint, value double")
    entries = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[entries["entry"].to_numpy()] = entries["value"].to_numpy()
    return result


def compute_moments(
    df: DataFrame, array_col: str, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and the uncentered second-moment matrix of an array column."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.insert(to_matrix(batch[array_col]), 0, 1.0, axis=1)
        return augmented.T @ augmented

    sums = sum_over_batches(
        df.select(array_col), (size + 1, size + 1), compute_gram_matrix
    )
    means = sums / max(sums[0, 0], 1)
    return means[0, 1:], means[1:, 1:]


def compute_pairwise_correlations(df: DataFrame, array_col: str) -> DataFrame:
    """Compute the Pearson correlation for each index pair `a` < `b` of an array column.

    Each pair uses only the rows where both values are present, and reports their count as
    `shared`. Pairs with no such rows are omitted. `correlation` is null if either side is constant.
    """
    single_block = df.selectExpr(
        "0 AS first_a", "0 AS first_b", f"{array_col} AS xs", f"{array_col} AS ys"
    )
    return compute_block_correlations(single_block).drop("both_low")


def compute_block_correlations(
    blocks: DataFrame, low_threshold: float = 0
) -> DataFrame:
    """Blockwise `compute_pairwise_correlations`, for rows too wide to process in one piece.

    Each row holds a pair of blocks: `xs` starting at index `first_a` and `ys` starting at
    `first_b`. Rows of the same block pair should be contiguous within a partition. `both_low`
    counts the rows where both values are at or below `low_threshold`.
    """

    def split_by_block_pair(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            offsets = np.stack([batch["first_a"], batch["first_b"]], axis=1)
            for offset_pair in np.unique(offsets, axis=0):
                block_rows = batch.filter((offsets == offset_pair).all(axis=1))
                yield tuple(offset_pair), to_matrix(block_rows["xs"]), to_matrix(
                    block_rows["ys"]
                )

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (first_a, first_b), chunks in groupby(
            split_by_block_pair(batches), lambda chunk: chunk[0]
        ):
            total, both_low = None, 0
            for _, xs, ys in chunks:
                moments = compute_pairwise_moments(xs, ys)
                total = moments if total is None else merge_moments(total, moments)
                both_low += (xs <= low_threshold).T.astype(float) @ (
                    ys <= low_threshold
                )
            a, b = np.indices(total[0].shape) + np.reshape(
                [first_a, first_b], (2, 1, 1)
            )
            pair_stats = np.stack([a, b, *total, both_low])[:, (a < b) & (total[0] > 0)]
            yield pa.record_batch(
                list(np.ascontiguousarray(pair_stats)), names=column_names
            )

    column_names = ["a", "b", "n", "x", "y", "xx", "yy", "xy", "both_low"]
    partial_moments = blocks.mapInArrow(
        compute_partition_moments, ", ".join(f"{name} double" for name in column_names)
    )

    # Shift each partition's means to a common origin per pair before summing the moments.
    origin = max_by(struct("x", "y"), "n").over(Window.partitionBy("a", "b"))
    shifted = partial_moments.withColumn("origin", origin).selectExpr(
        "*", "x - origin.x AS dx", "y - origin.y AS dy"
    )
    totals = shifted.groupBy("a", "b").agg(
        expr("sum(n) AS n"),
        expr("sum(n * dx) AS x"),
        expr("sum(n * dy) AS y"),
        expr("sum(xx + n * dx * dx) AS xx"),
        expr("sum(yy + n * dy * dy) AS yy"),
        expr("sum(xy + n * dx * dy) AS xy"),
        expr("bigint(sum(both_low)) AS both_low"),
    )
    raw_correlation = expr(
        "try_divide(xy - x * y / n, sqrt(xx - x * x / n) * sqrt(yy - y * y / n))"
    )
    correlation = (raw_correlation / greatest(F.abs(raw_correlation), lit(1.0))).alias(
        "correlation"
    )
    index_cols = (col(name).cast("int") for name in ("a", "b"))
    return totals.select(
        *index_cols, expr("bigint(n) AS shared"), correlation, "both_low"
    )
