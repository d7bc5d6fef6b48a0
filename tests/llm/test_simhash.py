"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from starmart.llm import queries
from starmart.llm.pigeonhole import (
    allocate_thresholds,
    bit_matrix,
    group_bits,
    optimal_partition_count,
)
from starmart.llm.simhash import build_similarity_edges
from tests.llm.corpora import row_multiset, read_texts


def reference_simhash(text):
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_hamming_distance(nodes, distance):
    return [
        (a, b)
        for a in nodes
        for b in nodes
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in read_texts(corpus)
    ]
    nodes = {fingerprint for _, fingerprint in fingerprints}
    components = reference_components(nodes, pairs_within_hamming_distance(nodes, 2))
    expected = Counter()
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        expected[doc_id, f"{fingerprint:016x}", min(member_ids, default=None)] += 1
    assert row_multiset(queries.near_duplicate_groups(spark, corpus)) == expected


@pytest.mark.parametrize(
    "distance, bucket_entries", [(0, 256), (2, 256), (2, 60), (4, 256)]
)
def test_edges_preserve_components_with_skewed_fingerprints(
    spark, as_if_large, distance, bucket_entries
):
    rng, nodes = random.Random(distance), set()
    for _ in range(400):
        # Many fingerprints share 44 bits, which creates a hot key in some bit partitions.
        fingerprint = rng.getrandbits(20 if rng.random() < 0.6 else 64)
        for _ in range(rng.randint(1, 5)):
            nodes.add(fingerprint - 2**63)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
    fingerprints_df = spark.createDataFrame(
        [(node,) for node in nodes], "fingerprint long"
    )
    edges = build_similarity_edges(fingerprints_df, distance, bucket_entries).collect()
    assert reference_components(nodes, edges) == reference_components(
        nodes, pairs_within_hamming_distance(nodes, distance)
    )


def test_thresholds_minimise_cost_without_false_negatives():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all() and len(
        np.unique(thresholds)
    ) > 2
    for row in range(40):
        allocations = (
            allocation
            for allocation in product(range(5), repeat=3)
            if sum(allocation) == 4
        )
        min_cost = min(
            costs[range(3), allocation, row].sum() for allocation in allocations
        )
        assert costs[range(3), thresholds[:, row] + 1, row].sum() == pytest.approx(
            min_cost
        )


def test_correlated_bits_share_a_partition():
    bits = bit_matrix(
        np.random.default_rng(0).integers(2**64, size=3000, dtype=np.uint64)
    )
    bits[:, 1::4] = bits[:, [1]]
    partitions = group_bits(bits.T.astype(int) @ bits, len(bits), 3)
    assert sorted(sum(partitions, [])) == list(range(64))
    assert any(set(range(1, 64, 4)) <= set(partition) for partition in partitions)


def test_bit_partition_count_decreases_with_corpus_size():
    assert [optimal_partition_count(10**power, 2) for power in (3, 7, 11)] == [3, 3, 2]
