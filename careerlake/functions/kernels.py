"""Small NumPy routines that tasks run on one bounded batch of rows.

The module travels inside each task, so executors do not need this package installed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from careerlake.functions.values import DECIMALS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_MATRIX_ENTRIES = 2**22
DOMINANCE_CHUNK_SIZE = 1024


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix of doubles, with NaN for null."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(lists), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_dot_product_chunks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of `left @ right.T`, a bounded number at a time, with the index of the first."""
    step = max(1, MAX_MATRIX_ENTRIES // len(right))
    for start in range(0, len(left), step):
        yield start, left[start : start + step] @ right.T


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """The columns of each row's `k` highest scores, rounded, with ties to the left. Unordered."""
    columns = scores.shape[1]
    keys = np.rint(scores * -(10.0**DECIMALS))
    keys += np.arange(columns) / (2 * columns)
    return np.argpartition(keys, min(k, columns) - 1, axis=1)[:, :k].copy()


def top_k_dot_products(
    left: np.ndarray, right: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `left`, the `best_columns` of its products with `right`, and their values."""
    indexes, values = [], []
    for _, products in iter_dot_product_chunks(left, right):
        indexes.append(top_k_indices(products, k))
        values.append(np.take_along_axis(products, indexes[-1], axis=1))
    return np.concatenate(indexes), np.concatenate(values)


def find_nearest_centers(
    points: np.ndarray, centers: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each point's `count` centers with the highest dot product, best first, and those products."""
    nearest, products = [], []
    for _, negated in iter_dot_product_chunks(points, -centers):
        if count == 1:
            chosen = negated.argmin(axis=1, keepdims=True)
        else:
            chosen = np.argpartition(negated, count - 1, axis=1)[:, :count]
            order = np.take_along_axis(negated, chosen, axis=1).argsort(axis=1)
            chosen = np.take_along_axis(chosen, order, axis=1)
        nearest.append(chosen)
        products.append(-np.take_along_axis(negated, chosen, axis=1))
    return np.concatenate(nearest), np.concatenate(products)


def find_nearest_cells(
    points: np.ndarray,
    centers: np.ndarray,
    directions: np.ndarray,
    count: int,
    radius: float,
) -> np.ndarray:
    """Each point's `count` nearest cells, its own first, with -1 for those that it can skip.

    A point's region is that of the nearest of `centers`, and its cell there is the one of
    `directions` in which it lies from that center. Other cells are as near as the borders towards
    them. Of two partners within `radius`, one is within half of it from their regions' border.
    """

    def of_chunk(chunk: np.ndarray) -> np.ndarray:
        regions, closeness = find_nearest_centers(
            chunk, centers, min(count, len(centers))
        )
        spans = np.linalg.norm(centers[regions] - centers[regions[:, :1]], axis=2)
        to_region = ((closeness[:, :1] - closeness) / np.maximum(spans, 1e-12))[
            :, :, None
        ]
        along = (chunk[:, None] - centers[regions]) @ directions.T
        behind = along.max(axis=2, keepdims=True) - along
        costs = to_region**2 + behind**2 / 2
        costs[(to_region > radius / 2) | (behind > 2 * radius)] = np.inf
        costs = costs.reshape(len(chunk), -1)
        best = costs.argsort(axis=1, kind="stable")[:, :count]
        nth_region, direction = np.divmod(best, len(directions))
        cells = (
            np.take_along_axis(regions, nth_region, axis=1) * len(directions)
            + direction
        )
        return np.where(np.take_along_axis(costs, best, axis=1) < np.inf, cells, -1)

    per_point = min(count, len(centers)) * max(directions.shape)
    step = max(1, MAX_MATRIX_ENTRIES // per_point)
    return np.concatenate(
        [of_chunk(points[at : at + step]) for at in range(0, len(points), step)]
    )


def union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Given the least node that each node is connected to, add the edges `left` - `right`."""
    while (apart := root[left] != root[right]).any():
        left = root[left[apart]]
        right = root[right[apart]]
        root = root.copy()
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def compute_pareto_tiers(points: np.ndarray, tiers: int) -> np.ndarray:
    """The dominance tier of each of some distinct points, or 0 beyond the first `tiers`."""
    strength = sum(np.unique(column, return_inverse=True)[1] for column in points.T)
    remaining = np.argsort(-strength)
    tier_of = np.zeros(len(points), dtype=np.int32)
    for tier in range(1, tiers + 1):
        beaten = is_dominated(points[remaining], points[remaining])
        tier_of[remaining[~beaten]] = tier
        remaining = remaining[beaten]
    return tier_of


def is_dominated(points: np.ndarray, rivals: np.ndarray) -> np.ndarray:
    """Whether some rival is at least as high as a point everywhere and higher somewhere.

    In each column, the rivals that reach a point are a tail of their sorted order. Those tails are
    kept as bit sets, so 64 rivals are compared at once. It is fastest with strong rivals first.
    """
    beaten = np.zeros(len(points), dtype=bool)
    own_bits = np.packbits(np.eye(DOMINANCE_CHUNK_SIZE, dtype=bool), axis=1).view(
        np.uint64
    )
    for start in range(0, len(rivals), DOMINANCE_CHUNK_SIZE):
        some = rivals[start : start + DOMINANCE_CHUNK_SIZE]
        (exposed,) = np.nonzero(~beaten & (points <= some.max(axis=0)).all(axis=1))
        as_high, higher = ~np.uint64(0), np.uint64(0)
        for own, theirs in zip(points[exposed].T, some.T):
            order = np.argsort(theirs)
            tails = np.zeros((len(some) + 1, own_bits.shape[1]), np.uint64)
            tails[:-1] = np.bitwise_or.accumulate(own_bits[order[::-1]])[::-1]
            as_high = as_high & tails[np.searchsorted(theirs[order], own, "left")]
            higher = higher | tails[np.searchsorted(theirs[order], own, "right")]
        beaten[exposed] = (as_high & higher).any(axis=1)
    return beaten


def compute_pairwise_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Six matrices over the column pairs of two tables, each pair on the rows where neither is NaN.

    They are the number of rows, both means, both sums of squared deviations and the sum of their
    products. A side that never varies has deviations of exactly 0.
    """

    def centered(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        present = ~np.isnan(table)
        middle = np.sort(table, axis=0)[
            present.sum(axis=0) // 2, np.arange(table.shape[1])
        ]
        return (
            np.where(present, table - middle, 0),
            present.astype(float),
            np.nan_to_num(middle),
        )

    (x, has_x, x0), (y, has_y, y0) = centered(left), centered(right)
    n = has_x.T @ has_y
    mean_x = x.T @ has_y / np.maximum(n, 1)
    mean_y = has_x.T @ y / np.maximum(n, 1)
    xx = (x * x).T @ has_y - n * mean_x**2
    yy = has_x.T @ (y * y) - n * mean_y**2
    xy = x.T @ y - n * mean_x * mean_y
    moments = np.stack([n, x0[:, None] + mean_x, y0 + mean_y, xx, yy, xy])
    # The rare pair whose rows lie far from its columns' medians has lost digits, and is redone.
    is_unsure = (100 * xx < n * mean_x**2) | (100 * yy < n * mean_y**2)
    for a, b in np.argwhere(is_unsure & (n < len(left))):
        shared = has_x[:, a] * has_y[:, b] > 0
        moments[:, a, b] = compute_pairwise_moments(
            left[shared, a, None], right[shared, b, None]
        ).ravel()
    return moments


def merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The `pair_moments` of two sets of rows together, by the formula of Chan et al. (1979)."""
    share = second[0] / np.maximum(first[0] + second[0], 1)
    start = np.where(first[0] > 0, first[1:3], second[1:3])
    dx, dy = second[1:3] - start
    total = first + second
    total[1:3] = start + share * np.stack([dx, dy])
    total[3:] += first[0] * share * np.stack([dx * dx, dy * dy, dx * dy])
    return total
