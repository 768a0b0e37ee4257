"""Cluster near-duplicate documents using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated before searching. When the 64 bits are split into blocks, two
fingerprints within Hamming distance `radius` differ in at most `radius` blocks, so fingerprints are
bucketed by every combination of blocks that leaves out `radius` of them (Manku et al., "Detecting
Near-Duplicates for Web Crawling", 2007). Each bucket is split into shards of bounded size, with one
BK-tree per shard. The search is exact, but tasks emit only the edges needed to keep each component
connected.
"""

from collections.abc import Iterator
from itertools import batched, combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    struct,
)
from xxhash import xxh64_intdigest

from careerlake.functions.kernels import union_components
from careerlake.llm import arrays
from careerlake.llm.bk_tree import HASH_BITS, build_trees, search_trees
from careerlake.operators.components import find_connected_components
from careerlake.operators.joins import broadcast_if_small, lookup
from careerlake.sources.scratch import materialize

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
HASH_SEED = 42
SHARD_SIZE = 2048

_SHINGLE_BATCH_SIZE = 2**15
_BUCKET_KEYS = ["mask", "key"]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    bit_counts = np.zeros(HASH_BITS, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8)).reshape(
            -1, HASH_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer. Null or blank text hashes to 0.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes. Text shorter than `shingle_words` forms a single shingle.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_bytes(texts)
        raw_texts = (data[start:end].tobytes() for start, end in pairwise(offsets))
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in raw_texts],
            pa.int64(),
        )

    return simhash_udf(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the minimum id in the connected component.

    Two documents are connected if their fingerprints differ in at most `radius` bits. There is one
    output row per input row, including duplicates. Null and empty texts have fingerprint 0 and are
    matched like any other. `component_id` is null only if every id in the component is null. Other
    columns are ignored, and empty input produces empty output.
    """
    fingerprints_df = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    clustered_df = _with_roots(
        distinct_df, find_hamming_components(distinct_df, radius, shard_size)
    )
    component_ids = clustered_df.groupBy("root").agg(
        F.min("least").alias("component_id")
    )
    labeled_df = lookup(clustered_df, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints_df, labeled_df, ["fingerprint"])


def find_hamming_components(
    distinct_df: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Map each distinct `fingerprint` (`node`) to the minimum of its connected component (`root`).

    The first pass searches each shard against its own tree. The second finds cross-shard edges in
    oversized buckets. By then such a bucket is usually dominated by one large component, and only
    fingerprints outside that component need to probe the other shards. Those shards' trees are
    broadcast if small enough, and are otherwise shuffle-joined to their probes.
    """
    trees = materialize(_build_shard_trees(distinct_df, radius, shard_size), "bk-trees")
    roots = find_connected_components(
        _find_links(trees.withColumn("probes", col("nodes")), radius)
    )
    multi_shard_trees = trees.filter("shards > 1")
    if multi_shard_trees.isEmpty():
        return roots

    members = multi_shard_trees.select(
        *_BUCKET_KEYS, "shard", "shards", explode("nodes").alias("fingerprint")
    )
    members = materialize(_with_roots(members, roots), "crowded-fingerprints")
    component_sizes = members.groupBy(*_BUCKET_KEYS, "root").count()
    largest = component_sizes.groupBy(*_BUCKET_KEYS).agg(
        F.max(struct("count", "root")).alias("greatest")
    )
    probes = (
        lookup(
            members,
            broadcast_if_small(materialize(largest, "greatest-groups")),
            _BUCKET_KEYS,
        )
        .filter("root != greatest.root")
        .groupBy(*_BUCKET_KEYS, "shards", col("shard").alias("home"))
        .agg(collect_list("fingerprint").alias("probes"))
        .withColumn(
            "shard", expr("explode(array_remove(sequence(0, shards - 1), home))")
        )
    )
    target_trees = broadcast_if_small(
        multi_shard_trees.drop("shards"), 16 * size("nodes")
    )
    queries_df = probes.join(target_trees, [*_BUCKET_KEYS, "shard"])
    return find_connected_components(roots.union(_find_links(queries_df, radius)))


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined_df = df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))


def build_bucket_masks(
    num_fingerprints: int, radius: int, bucket_size: int
) -> list[int]:
    """Build bitmasks such that any two fingerprints within `radius` are equal under at least one.

    Larger inputs get more masks, each keeping more bits, so that the typical bucket stays small.
    """
    num_blocks = radius + 1
    while num_blocks < 2 * radius and num_fingerprints > bucket_size * 2 ** (
        HASH_BITS - HASH_BITS * radius / num_blocks
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, HASH_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(selected) for selected in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard_trees(
    distinct_df: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return one row per bucket and `shard`, with the `nodes` and `edges` of its BK-tree."""
    masks = lit(build_bucket_masks(distinct_df.count(), radius, shard_size // 4)).cast(
        "array<bigint>"
    )
    bucketed_df = distinct_df.select(
        "fingerprint", explode(masks).alias("mask")
    ).withColumn("key", expr("fingerprint & mask"))
    shard_counts = bucketed_df.groupBy(*_BUCKET_KEYS).agg(
        ceil(count("*") / shard_size).alias("shards")
    )
    oversized_buckets = broadcast_if_small(
        materialize(shard_counts.filter("shards > 1"), "crowded-buckets")
    )
    shards_df = (
        lookup(bucketed_df, oversized_buckets, _BUCKET_KEYS)
        .fillna({"shards": 1})
        .groupBy(
            *_BUCKET_KEYS,
            "shards",
            expr("pmod(xxhash64(mask, fingerprint), shards) AS shard")
        )
        .agg(collect_list("fingerprint").alias("values"))
    )

    @arrow_udf("struct<nodes: array<bigint>, edges: array<bigint>>")
    def build_trees_udf(fingerprint_lists: pa.Array) -> pa.Array:
        values, offsets = arrays.flat_values(fingerprint_lists)
        tree_arrays = build_trees(values.view(np.uint64), offsets)
        columns = [
            arrays.to_list_array(array.view(np.int64), offsets) for array in tree_arrays
        ]
        return pa.StructArray.from_arrays(columns, ["nodes", "edges"])

    trees = shards_df.withColumn("tree", build_trees_udf("values"))
    return trees.select(*_BUCKET_KEYS, "shards", "shard", "tree.*")


def _find_links(queries_df: DataFrame, radius: int) -> DataFrame:
    """Search each row's tree for its `probes` and return a spanning forest of the matches."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (nodes, tree_offsets), (edges, _), (probes, probe_offsets) = map(
                arrays.flat_values, batch
            )
            values, vertex_ids = np.unique(
                np.concatenate([probes, nodes]), return_inverse=True
            )
            roots = np.arange(len(values))
            nodes, edges, probes = (
                array.view(np.uint64) for array in (nodes, edges, probes)
            )
            for probe_idx, node_idx in search_trees(
                nodes, edges, tree_offsets, probes, probe_offsets, radius
            ):
                roots = union_components(
                    roots, vertex_ids[probe_idx], vertex_ids[len(probes) + node_idx]
                )
            non_roots = np.flatnonzero(roots != np.arange(len(values)))
            yield pa.record_batch(
                {"node": values[non_roots], "root": values[roots[non_roots]]}
            )

    trees_and_probes = queries_df.select("nodes", "edges", "probes")
    return trees_and_probes.mapInArrow(search_partition, "node bigint, root bigint")
