"""BK-trees over 64-bit values under Hamming distance (Burkhard and Keller, 1973).

Each edge is keyed by the distance between parent and child, and every node in the child's subtree
is at that same distance from the parent. A tree is stored as two arrays in breadth-first order:
`nodes` holds the values, and `edges` holds one bitmask per node, with bit `d - 1` set if the node
has a child at distance `d`. Multiple trees are stored contiguously, and are built and searched
together one level at a time.
"""

from collections.abc import Iterator

import numpy as np

from careerlake.llm.arrays import split_by_size, concat_ranges, offsets_to_row_indices

HASH_BITS = 64
MAX_VISITS_AT_ONCE = 2**21

# Entry `d` masks the edge bits for all distances up to and including `d`.
_LOW_BIT_MASKS = np.array(
    [2**distance - 1 for distance in range(HASH_BITS + 1)], np.uint64
)


def build_trees(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build one tree per row of `values`, and return the `nodes` and `edges` arrays.

    Rows are delimited by `offsets`. Each must be non-empty and contain distinct unsigned values.
    """
    tree_ids = offsets_to_row_indices(offsets)
    edges = np.zeros(len(values), np.uint64)
    levels = [offsets[:-1]]
    pending = np.delete(np.arange(len(values)), levels[0])
    parent = offsets[tree_ids[pending]]
    rank = np.arange(len(values))
    while len(pending):
        distance = np.bitwise_count(values[pending] ^ values[parent])
        branch = rank[parent] * (HASH_BITS + 1) + distance
        _, first_idx, branch = np.unique(branch, return_index=True, return_inverse=True)
        children = pending[first_idx]
        np.bitwise_or.at(
            edges, parent[first_idx], np.uint64(1) << (distance[first_idx] - 1)
        )
        rank[children] = np.arange(len(children))
        levels.append(children)
        pending = np.delete(pending, first_idx)
        parent = np.delete(children[branch], first_idx)
    order = np.concatenate(levels)
    order = order[np.argsort(tree_ids[order], kind="stable")]
    return values[order], edges[order]


def search_trees(
    nodes: np.ndarray,
    edges: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    query_offsets: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each tree with its row of queries, yielding (query, node) indices within `radius`.

    By the triangle inequality, at a node `d` bits from the query, only the edges from `d - radius`
    to `d + radius` can lead to a match.
    """
    child_counts = np.bitwise_count(edges).astype(np.int64)
    first_child = (
        np.cumsum(child_counts) - child_counts + offsets_to_row_indices(offsets) + 1
    )
    tree_ids = offsets_to_row_indices(query_offsets)
    for batch in split_by_size(np.diff(offsets)[tree_ids], MAX_VISITS_AT_ONCE):
        query_idx = np.arange(batch.start, batch.stop)
        node_idx = offsets[tree_ids[batch]]
        while len(query_idx):
            distance = np.bitwise_count(queries[query_idx] ^ nodes[node_idx]).astype(
                np.int64
            )
            yield query_idx[distance <= radius], node_idx[distance <= radius]
            edge_bits = edges[node_idx]
            n_skipped = np.bitwise_count(
                edge_bits & _LOW_BIT_MASKS[np.maximum(distance - radius - 1, 0)]
            )
            n_to_visit = np.bitwise_count(
                edge_bits & _LOW_BIT_MASKS[np.minimum(distance + radius, HASH_BITS)]
            )
            n_to_visit -= n_skipped
            query_idx = np.repeat(query_idx, n_to_visit)
            node_idx = concat_ranges(first_child[node_idx] + n_skipped, n_to_visit)
