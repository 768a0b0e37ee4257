"""Group near-duplicate embeddings using an inverted file index with product quantization (IVF-PQ).

Exact duplicates are collapsed before the search. Each distinct vector is stored as a PQ code in its
nearest inverted list, and probes as many lists as the target recall requires. Distance table
lookups on the codes prune nearly all candidates, and the rest are verified by exact cosine
similarity.

Neighbouring lists are searched together as a bundle, so a vector is shuffled once per bundle rather
than once per probed list. Oversized bundles are split into blocks, and tasks emit link counts and a
spanning forest instead of the full edge list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, first, posexplode, size

from careerlake.functions.kernels import (
    MAX_MATRIX_ENTRIES,
    to_matrix,
    union_components,
    normalize_rows,
)
from careerlake.functions.values import prevent_inlining
from careerlake.llm import arrays
from careerlake.llm.corpus import deduplicate_by_id, deterministic_uniform
from careerlake.llm.quantizer import BRANCHING_FACTOR, CODEBOOK_SIZE, Quantizer
from careerlake.operators.components import find_connected_components
from careerlake.operators.joins import broadcast_if_small, lookup
from careerlake.sources.scratch import materialize

COSINE_THRESHOLD = 0.93

# Only vectors with the same label and dimension are compared.
_SCOPE_KEYS = ["label", "width"]
_BUNDLE_KEYS = [*_SCOPE_KEYS, "bundle"]
# A bundle has more queries than members, so query blocks are larger by this factor.
_QUERIES_PER_MEMBER = 4
# Tolerance for rounding error in single-precision distances.
_SIMILARITY_TOLERANCE = 1e-3


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = 0.99,
    list_size: int = 2048,
    block_size: int = 8192,
    max_sample_size: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Link embeddings that share a label and have a cosine similarity of at least `threshold`.

    Takes `vec_id`, `embedding` and `label`. Returns `vec_id`, `n_links` (the number of vectors it
    links to), `component_id` (the minimum id in its connected component) and `kept` (whether it has
    that id). There are no false positives. The probe count is tuned to achieve `recall` for pairs
    exactly at the threshold, and recall is higher for more similar pairs. The quantizer is fitted
    on at most `max_sample_size` vectors, but every vector is indexed and searched. Each label gets
    enough inverted lists to average at most `list_size` vectors per list, and a task searches up to
    about `block_size` members at a time.

    A vector has no links if it is null, empty or all zeros, has a null or non-finite element, or
    has a null label. Vectors of different dimensions are never linked. Rows with a null id are
    dropped, and the minimum row is kept for a duplicate id. Other columns are ignored, and empty
    input returns no rows.
    """
    vectors = _with_digests(embeddings)
    digests = materialize(vectors.select("vec_id", "digest"), "vector-digests")
    valid_vectors = vectors.dropna(subset="digest").withColumn(
        "width", size("embedding")
    )
    distinct_vectors = valid_vectors.groupBy("digest", *_SCOPE_KEYS).agg(
        F.min("vec_id").cast("bigint").alias("node"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    distinct_vectors = materialize(distinct_vectors, "distinct-vectors")

    scope_stats = materialize(
        _compute_scope_stats(distinct_vectors, list_size, block_size), "scopes"
    )
    n_vectors, max_depth = scope_stats.agg(
        expr("nvl(sum(count), 1)"), expr("nvl(max(depth), 1)")
    ).first()
    sample = _sample_unit_vectors(distinct_vectors, n_vectors, max_sample_size, seed)
    rng = np.random.default_rng(seed)
    quantizer = Quantizer.fit(sample, max_depth, rng)
    probes_by_depth = {
        depth: quantizer.probes_needed(sample, depth, threshold, recall, rng)
        for depth in range(1, max_depth + 1)
    }

    index = materialize(
        _build_index(
            lookup(distinct_vectors, scope_stats, _SCOPE_KEYS),
            quantizer,
            probes_by_depth,
        ),
        "vector-index",
    )
    search_results = materialize(
        _search_index(index, quantizer, threshold, block_size), "vector-links"
    )
    components = find_connected_components(search_results.select("node", "root"))
    link_counts = search_results.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (
        distinct_vectors.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "digest", "copies - 1 + nvl(links, 0) AS links", "nvl(root, node) AS root"
        )
    )
    # Invalid vectors bypass the join to avoid skew on the null join key.
    valid_rows = lookup(digests.dropna(subset="digest"), groups, ["digest"])
    invalid_rows = digests.filter("digest IS NULL").selectExpr("vec_id", "0L", "vec_id")
    result = valid_rows.selectExpr(
        "vec_id", "links AS n_links", "root AS component_id"
    ).union(invalid_rows)
    return result.withColumn("kept", expr("vec_id = component_id"))


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add a 128-bit `digest` of label and vector, null for invalid rows."""
    deduplicated = deduplicate_by_id(
        embeddings.select("vec_id", "label", "embedding"), "vec_id"
    )
    is_valid = """label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('inf'))"""
    digest = "struct(xxhash64(0, label, embedding) AS high, xxhash64(1, label, embedding) AS low)"
    return deduplicated.withColumn(
        "digest", prevent_inlining(expr(f"IF({is_valid}, {digest}, NULL)"))
    )


def _compute_scope_stats(
    distinct_vectors: DataFrame, list_size: int, block_size: int
) -> DataFrame:
    """Compute each scope's vector `count`, quantizer `depth` and `span` (lists per bundle).

    The span is a power of two, which keeps sibling lists together. It is chosen so that an average
    bundle fills at most half a block and only oversized bundles are split.
    """
    depth = f"int(greatest(ceil(log({BRANCHING_FACTOR}, count / {list_size})), 1))"
    max_span = f"{block_size} / 2 * pow({BRANCHING_FACTOR}, depth) / count"
    return (
        distinct_vectors.groupBy(*_SCOPE_KEYS)
        .count()
        .withColumn("depth", expr(depth))
        .withColumn("span", expr(f"shiftleft(1L, int(log2(greatest({max_span}, 1))))"))
    )


def _rescale_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and prevents overflow when squaring."""
    matrix = to_matrix(embeddings)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _sample_unit_vectors(
    distinct_vectors: DataFrame, n_vectors: int, max_size: int, seed: int
) -> np.ndarray:
    """Sample up to `max_size` unit vectors of the most common dimension.

    Returns a single placeholder vector if the sample is empty.
    """
    sample_key = deterministic_uniform(seed, "node")
    sampled_df = (
        distinct_vectors.filter(sample_key < 2 * max_size / n_vectors)
        .orderBy(sample_key, "node")
        .limit(max_size)
    )
    sample = sampled_df.select("width", "embedding").toArrow()
    if not len(sample):
        return np.ones((1, 1))
    has_modal_width = pc.equal(sample["width"], pc.mode(sample["width"])[0]["mode"])
    return normalize_rows(_rescale_vectors(sample["embedding"].filter(has_modal_width)))


def _build_index(
    vectors: DataFrame, quantizer: Quantizer, probes_by_depth: dict[int, int]
) -> DataFrame:
    """Add the `lists` each vector probes, its own first, and its PQ `code` and `error` in that list."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = np.stack(
                [batch["width"].to_numpy(), batch["depth"].to_numpy()], axis=1
            )
            for key in np.unique(group_keys, axis=0):
                group = batch.filter((group_keys == key).all(axis=1))
                depth = key[1]
                unit_vectors = normalize_rows(_rescale_vectors(group["embedding"]))
                list_ids = quantizer.nearest_lists(
                    unit_vectors, depth, probes_by_depth[depth]
                )
                codes, errors = quantizer.encode(
                    quantizer.residuals(unit_vectors, depth, list_ids[:, 0])
                )
                yield (
                    group.append_column("lists", arrays.matrix_to_list_array(list_ids))
                    .append_column(
                        "code", arrays.matrix_to_list_array(codes.view(np.int8))
                    )
                    .append_column("error", pa.array(errors))
                )

    input_df = vectors.select(
        *_SCOPE_KEYS, "depth", "span", "node", "copies", "embedding"
    )
    added_fields_ddl = "lists array<bigint>, code array<tinyint>, error float"
    return input_df.mapInArrow(
        encode_batches, f"{input_df.schema.toDDL()}, {added_fields_ddl}"
    )


def _assign_grid_cells(index: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector to every bundle it probes, keeping only the `lists` in that bundle.

    Each bundle is a grid of query blocks (rows) by member blocks (columns). A vector has `is_query`
    set in every cell of its row. In its own bundle it is also a member, with a non-null `code`, in
    every cell of its column.
    """
    bundles = expr("array_distinct(transform(lists, list -> list DIV span))")
    bundle_probes = index.select("*", posexplode(bundles).alias("nth", "bundle"))
    block_counts = bundle_probes.groupBy(*_BUNDLE_KEYS).agg(
        expr(f"greatest(ceil(count_if(nth = 0) / {block_size}), 1) AS member_blocks"),
        expr(f"ceil(count(*) / {_QUERIES_PER_MEMBER * block_size}) AS query_blocks"),
    )
    oversized_bundles = materialize(
        block_counts.filter("member_blocks * query_blocks > 1"), "crowded-bundles"
    )
    grid_row = "pmod(xxhash64(node), query_blocks)"
    grid_col = "pmod(xxhash64(node, 1), member_blocks)"
    query_cells = f"transform(sequence(0, member_blocks - 1), c -> {grid_row} * member_blocks + c)"
    member_cells = (
        f"transform(sequence(0, query_blocks - 1), r -> r * member_blocks + {grid_col})"
    )
    target_cells = f"array_union({query_cells}, IF(nth = 0, {member_cells}, array()))"
    return (
        lookup(bundle_probes, broadcast_if_small(oversized_bundles), _BUNDLE_KEYS)
        .fillna({"member_blocks": 1, "query_blocks": 1})
        .withColumn("lists", expr("filter(lists, list -> list DIV span = bundle)"))
        .withColumn("cell", explode(expr(target_cells)))
        .withColumn("is_query", expr(f"cell DIV member_blocks = {grid_row}"))
        .withColumn(
            "code",
            expr(f"IF(nth = 0 AND cell % member_blocks = {grid_col}, code, NULL)"),
        )
        .drop("span", "nth", "member_blocks", "query_blocks")
    )


def _search_index(
    index: DataFrame, quantizer: Quantizer, threshold: float, block_size: int
) -> DataFrame:
    """Compare each list's members with its queries.

    Returns `node` with its partial `links` count and component `root` per cell. A pair is evaluated
    only with the lower node id as the query, so no link is counted twice.
    """

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        nodes = cell["node"].to_numpy()
        copies = cell["copies"].to_numpy()
        link_counts = np.zeros(len(cell), np.int64)
        roots = np.arange(len(cell))
        for left, right in _iter_linked_rows(cell, quantizer, threshold):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = union_components(roots, left, right)
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[roots]}
        ).filter(link_counts > 0)

    grouped = _assign_grid_cells(index, block_size).groupBy(*_BUNDLE_KEYS, "cell")
    return grouped.applyInArrow(search_cell, "node bigint, links bigint, root bigint")


def _iter_candidate_blocks(
    cell: pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (list id, member rows, query rows) for each list in a cell, in bounded query batches."""
    list_ids, offsets = arrays.flat_values(cell["lists"].combine_chunks())
    row_indices = arrays.offsets_to_row_indices(offsets)
    is_query = cell["is_query"].to_numpy()
    member_rows = np.flatnonzero(cell["code"].is_valid().to_numpy())
    member_list_ids = list_ids[offsets[member_rows]]
    for list_id in np.unique(member_list_ids):
        members = member_rows[member_list_ids == list_id]
        queries = row_indices[list_ids == list_id]
        queries = queries[is_query[queries]]
        batch_size = max(1, MAX_MATRIX_ENTRIES // max(len(members), CODEBOOK_SIZE))
        for start in range(0, len(queries), batch_size):
            yield list_id, members[members > queries[start]], queries[
                start : start + batch_size
            ]


def _iter_linked_rows(
    cell: pa.Table, quantizer: Quantizer, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of linked (member, query) row indices, where the query precedes the member."""
    vectors = _rescale_vectors(cell["embedding"])
    errors = cell["error"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    depth = cell["depth"][0].as_py()
    for list_id, members, queries in _iter_candidate_blocks(cell):
        residuals = quantizer.residuals(
            vectors[queries] / norms[queries], depth, list_id
        )
        codes = pc.list_flatten(cell["code"].take(members)).to_numpy().view(np.uint8)
        codes = codes.reshape(len(members), len(quantizer.codebooks))

        # A member's `error` bounds its quantization error, so this cutoff drops no link in the list.
        max_distance = (
            np.sqrt(2 - 2 * threshold) + errors[members, None] + _SIMILARITY_TOLERANCE
        )
        is_candidate = quantizer.squared_distances(residuals, codes) <= max_distance**2
        is_candidate &= queries < members[:, None]
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        members = members[row_mask]
        queries = queries[col_mask]
        is_candidate = is_candidate[np.ix_(row_mask, col_mask)]
        cosines = (
            vectors[members] @ vectors[queries].T / (norms[members] * norms[queries].T)
        )
        member_idx, query_idx = np.nonzero(is_candidate & (cosines >= threshold))
        yield members[member_idx], queries[query_idx]
