import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from careerlake.llm import bk_tree, jobs, simhash
from careerlake.operators import joins
from tests import brute_force
from tests.llm.support import edge_case_documents, generate_prose, table
from tests.support import assert_same_rows, frame, read_input, collect_tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(values: list[int], radius: int = 4) -> list[list[int]]:
    array = np.array([value % 2**64 for value in values], np.uint64)
    return np.argwhere(np.bitwise_count(array[:, None] ^ array) <= radius).tolist()


def generate_clustered_values(
    seed: int, count: int, bits: range = range(64)
) -> list[int]:
    """Generate distinct 64-bit values, most within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(count):
        flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randrange(1, 7)))
        values.append(rng.choice(values) ^ flip_mask)
    return list(dict.fromkeys(values))


@pytest.mark.parametrize("radius", [0, 1, 4, 64])
def test_bk_tree_radius_search_matches_brute_force(monkeypatch, radius):
    monkeypatch.setattr(bk_tree, "MAX_VISITS_AT_ONCE", 5000)
    trees = [
        generate_clustered_values(0, 300),
        [7],
        [0, 2**64 - 1],
        generate_clustered_values(1, 40),
    ]
    values = np.array(sum(trees, []), np.uint64)
    offsets = np.cumsum([0, *map(len, trees)])
    nodes, edges = bk_tree.build_trees(values, offsets)
    actual = [
        pair
        for probe, node in bk_tree.search_trees(
            nodes, edges, offsets, values, offsets, radius
        )
        for pair in zip(values[probe].tolist(), nodes[node].tolist())
    ]
    expected = [
        (tree[a], tree[b])
        for tree in trees
        for a, b in brute_force_close_pairs(tree, radius)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("fingerprints", "masks"), [(10**5, 5), (10**8, 15), (3 * 10**10, 35)]
)
def test_any_four_bit_difference_is_excluded_by_some_bucket_mask(fingerprints, masks):
    bucket_masks = np.array(simhash.build_bucket_masks(fingerprints, 4, 512)).view(
        np.uint64
    )
    differences = np.array(
        [sum(1 << b for b in c) for c in combinations(range(40, 64), 4)], "u8"
    )
    assert (
        len(bucket_masks) == masks
        and (differences[:, None] & bucket_masks == 0).any(axis=1).all()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_skewed_buckets_preserve_matches_across_shards(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    varying_bits = [bit for bit in range(64) if bit % 5]
    values = (
        np.array(generate_clustered_values(2, 900, varying_bits), np.uint64)
        .view(np.int64)
        .tolist()
    )
    roots = brute_force.connected_components(
        values, [(values[a], values[b]) for a, b in brute_force_close_pairs(values)]
    )
    assert 10 < len(set(roots.values())) < len(values) / 2
    fingerprints_df = frame(spark, "fingerprint bigint", [(value,) for value in values])
    result_df = simhash.find_hamming_components(fingerprints_df, 4, shard_size=16)
    assert_same_rows(result_df, [pair for pair in roots.items() if pair[0] != pair[1]])


def test_simhash_groups_match_brute_force(spark, sample):
    documents = read_input(sample, "documents")
    ids, fingerprints = zip(
        *((row["doc_id"], reference_fingerprint(row["text"])) for row in documents)
    )
    groups = brute_force.connected_components(
        ids, [(ids[a], ids[b]) for a, b in brute_force_close_pairs(fingerprints)]
    )
    assert len(set(groups.values())) < len(set(fingerprints)) < len(ids)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    ]
    assert_same_rows(jobs.simhash_groups(spark, sample), expected)


def test_assigns_group_to_every_edge_case_row(spark):
    rows = [
        *edge_case_documents(),
        (30, generate_prose(4, 60_000) + " more"),
        (31, "ONE\n"),
    ]
    actual = collect_tuples(
        simhash.find_near_duplicate_groups(table(spark, "documents", rows))
    )
    groups = {2: 1, 3: 1, 30: 4, 31: -9}
    expected = [
        (doc_id, reference_fingerprint(text), groups.get(doc_id, doc_id))
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(doc_id, value % 2**64, group) for doc_id, value, group in actual], expected
    )
