"""Approximate nearest neighbor search for all players, using an inverted file (IVF) index.

Vectors are clustered into regions around centroids sampled from the data, so dense areas get more
regions. When there would be too many regions to scan, each is subdivided into cells, so the cost of
assigning a vector grows only with the square root of the cell count. Each query probes only its
nearest cells. The number of cells to probe is calibrated on a sample with exact ground truth.
Identical vectors are deduplicated into a single query, and oversized cells are split into tiles.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, size, xxhash64

from careerlake.functions.kernels import (
    to_matrix,
    top_k_dot_products,
    union_components,
    find_nearest_cells,
    find_nearest_centers,
    iter_dot_product_chunks,
    normalize_rows,
)
from careerlake.functions.values import DECIMALS
from careerlake.operators.components import find_connected_components
from careerlake.operators.joins import lookup, union_all
from careerlake.operators.matrices import sum_over_batches
from careerlake.operators.ranking import top_k
from careerlake.operators.similarity import (
    NUM_NEIGHBORS,
    find_neighbor_candidates,
    select_top_neighbors,
)
from careerlake.sources.scratch import materialize

TARGET_RECALL = 0.97
DUPLICATE_COSINE_THRESHOLD = 0.995

# Comparing a vector with this many others costs about as much as shuffling it to their cell.
CELL_ROWS = 2048

# Up to this many cells, the index has a single level with one cell per region.
SINGLE_LEVEL_CELLS = 1024
TRAINING_ROWS_PER_REGION = 64
CALIBRATION_PROBES = 256
MIN_VISITS = 4

# A task holds about this many cell members, and as many queries, in memory at a time.
TILE_ROWS = 65_536

_SEARCH_RESULT_SCHEMA = "searcher string, found array<struct<order double, neighbor_id string, similarity double>>"


@dataclass(frozen=True)
class CellIndex:
    """Region `centers`, the `directions` that subdivide them, and the probe count (`visits`)."""

    centers: np.ndarray
    directions: np.ndarray
    visits: int

    @property
    def cells(self) -> int:
        return len(self.centers) * len(self.directions)

    def visiting(self, visits: int) -> "CellIndex":
        return replace(self, visits=min(visits, self.cells))


def fit_index(
    vectors_df: DataFrame, k: int, recall: float, close_enough: float
) -> CellIndex:
    """Fit an index on distinct vectors and tune its probe count to reach `recall` at `k`.

    A vector whose neighbors all have a cosine similarity of at least `close_enough` lies in a dense
    cluster where neighbors are interchangeable. It is excluded from calibration, which avoids an
    all-pairs comparison within a very large cluster.
    """
    num_vectors = vectors_df.count()
    num_cells = math.ceil(max(math.sqrt(num_vectors) / 2, num_vectors / CELL_ROWS, 1))
    num_regions = min(num_cells, max(SINGLE_LEVEL_CELLS, math.isqrt(num_cells)))
    sample_size = num_regions + CALIBRATION_PROBES
    sample_rows = (
        vectors_df.sample(
            fraction=min(1.0, 2 * sample_size / max(num_vectors, 1)), seed=0
        )
        .orderBy(xxhash64("player_id"))
        .limit(sample_size)
        .select("player_id", "embedding")
        .collect()
    )
    sample = normalize_rows(np.array([row.embedding for row in sample_rows] or [[1.0]]))
    if num_vectors <= k + 1:
        return CellIndex(sample[:1], sample[:1], 1)
    training_df = vectors_df.sample(
        fraction=min(1.0, TRAINING_ROWS_PER_REGION * num_regions / num_vectors), seed=1
    )
    centers = _update_centroids(training_df, sample[:num_regions])
    index = CellIndex(
        centers,
        _sample_residual_directions(
            sample, centers, math.ceil(num_cells / num_regions)
        ),
        1,
    )
    queries, neighbors = _find_ground_truth_pairs(
        vectors_df, sample_rows[num_regions:], k, close_enough
    )
    return _calibrate_index(index.visiting(MIN_VISITS), queries, neighbors, recall)


def _sample_residual_directions(
    sample: np.ndarray, centers: np.ndarray, count: int
) -> np.ndarray:
    """Sample random unit directions from the span of the residuals to the nearest centroids."""
    residuals = sample - centers[find_nearest_centers(sample, centers, 1)[0][:, 0]]
    r_factor = np.linalg.qr(residuals, mode="r")
    return normalize_rows(
        np.random.default_rng(0).normal(size=(count, len(r_factor))) @ r_factor + 1e-12
    )


def _update_centroids(vectors_df: DataFrame, centers: np.ndarray) -> np.ndarray:
    """Run one spherical k-means iteration, which makes cells more compact and reduces probing."""
    centers_bc = vectors_df.sparkSession.sparkContext.broadcast(centers)

    def sum_by_cluster(batch: pa.RecordBatch) -> np.ndarray:
        points = normalize_rows(to_matrix(batch["embedding"]))
        sums = np.zeros_like(centers_bc.value)
        np.add.at(
            sums, find_nearest_centers(points, centers_bc.value, 1)[0][:, 0], points
        )
        return sums

    sums = sum_over_batches(
        vectors_df.select("embedding"), centers.shape, sum_by_cluster
    )
    return normalize_rows(np.where(sums.any(axis=1, keepdims=True), sums, centers))


def _find_ground_truth_pairs(
    vectors_df: DataFrame, query_rows: list[Row], k: int, close_enough: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row-aligned query and exact neighbor matrices, skipping queries in dense clusters."""
    ground_truth_df = select_top_neighbors(
        find_neighbor_candidates(vectors_df, query_rows, k + 1), k
    )
    neighbors_df = vectors_df.selectExpr("player_id AS neighbor_id", "embedding")
    # Safe to collect: at most k rows for each of the CALIBRATION_PROBES queries.
    pairs = neighbors_df.join(broadcast(ground_truth_df), "neighbor_id").collect()
    eligible_ids = {pair.player_id for pair in pairs if pair.similarity < close_enough}
    pairs, embeddings = [
        pair for pair in pairs if pair.player_id in eligible_ids
    ], dict(query_rows)
    queries = [embeddings[pair.player_id] for pair in pairs]
    return np.array(queries), np.array([pair.embedding for pair in pairs])


def _calibrate_index(
    index: CellIndex, queries: np.ndarray, neighbors: np.ndarray, recall: float
) -> CellIndex:
    """Increase the probe count until the index reaches `recall` on the ground truth pairs."""

    def get_nearest_cells(points: np.ndarray, count: int) -> np.ndarray:
        return find_nearest_cells(
            normalize_rows(points), index.centers, index.directions, count, math.inf
        )

    if not len(queries):
        return index
    neighbor_cells = get_nearest_cells(neighbors, 1)
    trial_index = index
    unique_queries, inverse = np.unique(queries, axis=0, return_inverse=True)
    while True:
        trial_index = trial_index.visiting(4 * trial_index.visits)
        hits = (
            (
                get_nearest_cells(unique_queries, trial_index.visits)[inverse]
                == neighbor_cells
            )
            .sum(axis=0)
            .cumsum()
        )
        if hits[-1] >= recall * len(neighbor_cells):
            required_probes = (
                int(np.searchsorted(hits, recall * len(neighbor_cells))) + 1
            )
            return index.visiting(max(required_probes, index.visits))


def _assign_cells(points_df: DataFrame, index: CellIndex, radius: float) -> DataFrame:
    """Add `cells`: each point's own cell and, if `searches` is true, the other cells it probes."""
    index_bc = points_df.sparkSession.sparkContext.broadcast(
        (index.centers, index.directions)
    )
    num_probes = index.visits

    def assign_batches(batches):
        for batch in batches:
            for is_query, num_cells in ((True, num_probes), (False, 1)):
                if len(subset := batch.filter(pc.equal(batch["searches"], is_query))):
                    unit_vectors = normalize_rows(to_matrix(subset["embedding"]))
                    cells = find_nearest_cells(
                        unit_vectors, *index_bc.value, num_cells, radius
                    )
                    offsets = np.append(0, (cells >= 0).sum(axis=1).cumsum()).astype(
                        np.int32
                    )
                    cell_lists = pa.ListArray.from_arrays(offsets, cells[cells >= 0])
                    yield subset.append_column("cells", cell_lists)

    return points_df.mapInArrow(
        assign_batches, f"{points_df.schema.toDDL()}, cells array<bigint>"
    )


def _group_into_tiles(
    points_df: DataFrame, index: CellIndex, tile_rows: int, radius: float = math.inf
) -> GroupedData:
    """Group points into bounded-size tiles that pair each query with all members of its cells.

    `is_member` distinguishes a cell's members from the queries (visitors) that probe it. Both sides
    are hash-partitioned into blocks, and each pair of member and query blocks forms one tile.
    """
    assigned_df = materialize(_assign_cells(points_df, index, radius), "routed")
    members_df = assigned_df.selectExpr(
        "player_id", "embedding", "true AS is_member", "cells[0] AS cell"
    )
    queries_df = assigned_df.filter("searches").selectExpr(
        "player_id", "embedding", "false AS is_member", "explode(cells) AS cell"
    )
    cell_rows_df = members_df.unionByName(queries_df)
    block_counts_df = cell_rows_df.groupBy("cell").agg(
        expr(f"ceil(count_if(is_member) / {tile_rows}) AS member_blocks"),
        expr(f"ceil(count_if(NOT is_member) / {tile_rows}) AS visitor_blocks"),
    )
    probed_cells_df = materialize(
        block_counts_df.filter("member_blocks * visitor_blocks > 0"), "cells"
    )
    joined_df = cell_rows_df.join(probed_cells_df, "cell")
    replicated_df = joined_df.selectExpr(
        *cell_rows_df.columns,
        "pmod(xxhash64(player_id), IF(is_member, member_blocks, visitor_blocks)) AS own",
        "explode(sequence(0, IF(is_member, visitor_blocks, member_blocks) - 1)) AS other",
    )
    tiled_df = replicated_df.selectExpr(
        *cell_rows_df.columns,
        "IF(is_member, own, other) AS member_block",
        "IF(is_member, other, own) AS visitor_block",
    )
    return tiled_df.groupBy("cell", "member_block", "visitor_block")


def _with_fingerprint(vectors_df: DataFrame) -> DataFrame:
    """Add `fingerprint`, a 128-bit hash of the embedding."""
    fingerprint = expr(
        "struct(xxhash64(embedding) AS high, xxhash64(1, embedding) AS low)"
    )
    return vectors_df.withColumn("fingerprint", fingerprint)


def _select_representatives(vectors_df: DataFrame, max_copies: int) -> DataFrame:
    """Keep up to `max_copies` players per embedding, marking the first as its query (`searches`)."""
    ranked_df = top_k(
        _with_fingerprint(vectors_df), ["fingerprint"], ["player_id"], max_copies
    )
    return materialize(
        ranked_df.withColumn("searches", col("place") == 1).drop("place"), "vectors"
    )


def _map_to_representatives(
    vectors_df: DataFrame, representatives_df: DataFrame
) -> DataFrame:
    """Map each `player_id` to the representative (`searcher`) of its embedding."""
    queries_df = representatives_df.filter("searches").selectExpr(
        "fingerprint", "player_id AS searcher"
    )
    players_df = _with_fingerprint(vectors_df).select("player_id", "fingerprint")
    return lookup(players_df, queries_df, ["fingerprint"]).drop("fingerprint")


def find_approximate_neighbors(
    vectors_df: DataFrame,
    k: int = NUM_NEIGHBORS,
    recall: float = TARGET_RECALL,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find `k` approximate nearest neighbors for each valid vector, at about the given `recall`.

    Cosine similarities are exact. Queries with too few candidates are retried with more probes.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        members = tile.filter(pc.field("is_member")).sort_by("player_id")
        queries = tile.filter(~pc.field("is_member"))
        unit_vectors = (
            normalize_rows(to_matrix(side["embedding"])) for side in (queries, members)
        )
        top_indices, cosines = top_k_dot_products(*unit_vectors, k + 1)
        neighbor_ids = members["player_id"].combine_chunks().take(top_indices.ravel())
        candidates = pa.StructArray.from_arrays(
            [0 - cosines.ravel().round(DECIMALS), neighbor_ids, cosines.ravel()],
            ["order", "neighbor_id", "similarity"],
        )
        offsets = np.arange(
            0, top_indices.size + 1, top_indices.shape[1], dtype=np.int32
        )
        candidate_lists = pa.ListArray.from_arrays(offsets, candidates)
        return pa.table({"searcher": queries["player_id"], "found": candidate_lists})

    # Ties are broken by id, so only the first k + 1 copies of a vector can be neighbors.
    points_df = _select_representatives(vectors_df, k + 1)
    index = fit_index(
        points_df.filter("searches"), k, recall, close_enough=1 - 10.0**-DECIMALS / 2
    )
    search_df = points_df.drop("fingerprint")
    result_dfs = []
    while True:
        # Each query gets one candidate list per tile that it probes.
        per_tile_df = _group_into_tiles(search_df, index, tile_rows).applyInArrow(
            search_tile, _SEARCH_RESULT_SCHEMA
        )
        top_candidates = expr(
            f"slice(sort_array(flatten(collect_list(found))), 1, {k + 1}) AS found"
        )
        neighbors_df = materialize(
            per_tile_df.groupBy("searcher").agg(top_candidates), "neighbors"
        )
        is_final = (size("found") > k) | (index.visits == index.cells)
        result_dfs.append(neighbors_df.filter(is_final))
        retry_df = neighbors_df.filter(~is_final).selectExpr(
            "searcher AS player_id", "true AS searches"
        )
        if retry_df.isEmpty():
            break
        search_df = points_df.select("player_id", "embedding").join(
            retry_df, "player_id", "left"
        )
        search_df = search_df.fillna({"searches": False})
        index = index.visiting(4 * index.visits)

    exclude_self_sql = (
        f"slice(filter(found, other -> other.neighbor_id != player_id), 1, {k})"
    )
    return (
        lookup(
            _map_to_representatives(vectors_df, points_df),
            union_all(result_dfs),
            ["searcher"],
        )
        .selectExpr("player_id", f"posexplode({exclude_self_sql}) AS (at, other)")
        .selectExpr(
            "player_id", "at + 1 AS place", "other.neighbor_id", "other.similarity"
        )
    )


def find_near_duplicate_groups(
    vectors_df: DataFrame,
    threshold: float = DUPLICATE_COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group valid vectors into connected components with cosine similarity at least `threshold`.

    Edges may be missed, but there are no false positives. Each tile emits a spanning forest rather
    than every matching pair, so a large near-duplicate cluster yields at most one row per member.
    """

    def build_spanning_edges(tile: pa.Table) -> pa.Table:
        ids, nodes = np.unique(tile["player_id"].to_numpy(), return_inverse=True)
        is_member = tile["is_member"].to_numpy()
        unit_vectors = normalize_rows(to_matrix(tile["embedding"]))
        query_nodes = nodes[~is_member]
        member_nodes = nodes[is_member]
        roots = np.arange(len(ids))
        for start, cosines in iter_dot_product_chunks(
            unit_vectors[~is_member], unit_vectors[is_member]
        ):
            query_idx, member_idx = np.nonzero(cosines.round(DECIMALS) >= threshold)
            roots = union_components(
                roots, query_nodes[start + query_idx], member_nodes[member_idx]
            )
        (child_nodes,) = np.nonzero(roots != np.arange(len(ids)))
        player_ids = pa.array(ids, pa.string())
        return pa.table(
            {
                "node": player_ids.take(child_nodes),
                "root": player_ids.take(roots[child_nodes]),
            }
        )

    points_df = _select_representatives(vectors_df, 1)
    radius = math.sqrt(2 * (1 - threshold + 10.0**-DECIMALS))
    index = fit_index(points_df, NUM_NEIGHBORS, recall, close_enough=threshold)
    tiles = _group_into_tiles(points_df.drop("fingerprint"), index, tile_rows, radius)
    roots_df = find_connected_components(
        tiles.applyInArrow(build_spanning_edges, "node string, root string")
    )
    members_df = lookup(
        _map_to_representatives(vectors_df, points_df),
        roots_df.toDF("searcher", "root"),
        ["searcher"],
    )
    group_id = coalesce("root", "searcher").alias("group_id")
    groups_df = materialize(members_df.select("player_id", group_id), "groups")
    sizes_df = groups_df.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup(groups_df, sizes_df, ["group_id"])
