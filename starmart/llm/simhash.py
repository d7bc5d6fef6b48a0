"""Near-duplicate detection with SimHash, finding all fingerprint pairs within a Hamming distance.

Fingerprints are deduplicated first. Each distinct fingerprint is indexed by its value on every bit
partition, and probes each partition within the radius allocated by ``pigeonhole``. Probes and index
entries are shuffled into buckets, where candidate pairs are verified. Oversized buckets are split
recursively by applying the pigeonhole principle to their unused bits, which preserves every match
and bounds the number of fingerprints that a task compares pairwise.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, count
from xxhash import xxh64_intdigest

from starmart.llm.arrays import offsets_to_segment_ids, concat_ranges, run_offsets
from starmart.llm.corpus import row_key, text_or_empty
from starmart.llm.pigeonhole import (
    PIECE_BITS,
    SearchPlan,
    bit_matrix,
    group_bits,
    bit_mask,
    optimal_partition_count,
    pieces_of,
    project,
)
from starmart.llm.storage import materialize
from starmart.llm.tasks import Batches, Columns, map_batches, map_partitions
from starmart.operators.frames import union_all
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup_join

HASH_SEED = 42
# A bucket with more entries than this is split before its fingerprints are compared.
MAX_BUCKET_ENTRIES = 256
_SHINGLE_BATCH_SIZE = 2**16 - 1
_ENTRY_SCHEMA = (
    "mask long, value long, fingerprint long, indexed boolean, probes boolean"
)
_BUCKET_KEYS = ["mask", "value"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_entries: int = MAX_BUCKET_ENTRIES,
) -> DataFrame:
    """Cluster documents transitively connected by fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in
    the cluster), ``kept`` (whether the row has that id) and the ``row`` key.

    Null texts and texts without words have fingerprint zero and are matched normally. A null id is
    kept only if its cluster has no other id. Duplicate rows get the same result. Empty input
    produces empty output.
    """
    fingerprints = materialize(simhash(docs, shingle_words))
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("row.doc_id").alias("first_id"))
    )
    edges = build_similarity_edges(
        distinct_df.select("fingerprint"), max_distance, max_bucket_entries
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    root = coalesce("root", "fingerprint")
    members = materialize(
        distinct_df.join(roots, "fingerprint", "left").withColumn("root", root)
    )
    components = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = lookup_join(members, components, "root").select(
        "fingerprint", "component_id"
    )
    is_canonical = col("component_id").eqNullSafe(col("row.doc_id"))
    return lookup_join(fingerprints, labels, "fingerprint").select(
        "row.doc_id", "fingerprint", "component_id", is_canonical.alias("kept"), "row"
    )


def simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``row`` key and 64-bit SimHash ``fingerprint`` of each document.

    A bit is set if it is set in the XXH64 of more than half of the word shingles, counting
    duplicates. ASCII letters are lowercased first. A text with too few words is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        fingerprints = b"".join(
            _fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        )
        return {"row": batch["row"], "fingerprint": np.frombuffer(fingerprints, "<i8")}

    texts_df = docs.select(row_key(), text_or_empty().cast("binary").alias("text"))
    return map_batches(
        texts_df,
        fingerprint_batch,
        "row struct<doc_id: long, variant: long>, fingerprint long",
    )


def build_similarity_edges(
    distinct_df: DataFrame,
    max_distance: int,
    max_bucket_entries: int = MAX_BUCKET_ENTRIES,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs within ``max_distance``.

    Tasks reduce their verified pairs to star graphs, so a dense cluster produces few edges.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    plan = distinct_df.sparkSession.sparkContext.broadcast(
        _build_search_plan(distinct_df, max_distance)
    )
    entries = materialize(
        map_partitions(
            distinct_df, partial(_generate_bucket_entries, plan=plan), _ENTRY_SCHEMA
        )
    )
    finalized_dfs = []
    can_split = 64 - bit_count("mask") > max_distance
    has_probes = F.max("probes").alias("probed")
    while True:
        bucket_sizes = entries.groupBy(*_BUCKET_KEYS).agg(
            count("*").alias("size"), has_probes
        )
        oversized_buckets = materialize(
            bucket_sizes.filter((col("size") > max_bucket_entries) & can_split)
        )
        if oversized_buckets.isEmpty():
            break
        finalized_dfs.append(
            lookup_join(entries, oversized_buckets, _BUCKET_KEYS, "anti")
        )
        entries_to_split = lookup_join(
            entries, oversized_buckets.filter("probed"), _BUCKET_KEYS, "semi"
        )
        entries = materialize(
            map_partitions(
                entries_to_split,
                partial(_split_buckets, ways=max_distance + 1),
                _ENTRY_SCHEMA,
            )
        )
    buckets = (
        union_all([*finalized_dfs, entries])
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
    )
    return map_partitions(
        buckets, partial(_verify_candidates, distance=max_distance), "a long, b long"
    )


def _fingerprint(text: bytes, width: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(width, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += bit_matrix(hash_batch).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()


def _build_search_plan(distinct_df: DataFrame, distance: int) -> SearchPlan:
    """Build a search plan from all fingerprints, collecting only a few fixed-size count tables."""

    def count_cooccurrences(bits: np.ndarray) -> np.ndarray:
        augmented = np.pad(bits.astype(np.float64), ((0, 0), (0, 1)), constant_values=1)
        return (augmented.T @ augmented).astype(np.int64)

    cooccurrences = _aggregate_counts(distinct_df, count_cooccurrences, (65, 65))
    total = int(cooccurrences[64, 64])
    partitions = group_bits(
        cooccurrences[:64, :64], total, optimal_partition_count(total, distance)
    )
    pieces = list(chain.from_iterable(map(pieces_of, partitions)))

    def build_histograms(bits: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(project(bits, p), minlength=1 << PIECE_BITS) for p in pieces]
        )

    histograms = _aggregate_counts(
        distinct_df, build_histograms, (len(pieces), 1 << PIECE_BITS)
    )
    return SearchPlan.of(distance, total, partitions, histograms)


def _aggregate_counts(
    distinct_df: DataFrame,
    count_func: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_func`` to each batch's bit matrix and sum the resulting count tables."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        table = sum(
            count_func(bit_matrix(_column_as_uint64(batch, "fingerprint")))
            for batch in batches
        )
        cells = np.flatnonzero(table)
        yield {"cell": cells, "count": np.ravel(table)[cells]}

    totals_df = (
        map_partitions(distinct_df, count_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    cells, counts = (column.to_numpy() for column in totals_df.toArrow().columns)
    table = np.zeros(shape, np.int64)
    table.ravel()[cells] = counts
    return table


def _generate_bucket_entries(batches: Batches, plan: Broadcast) -> Iterator[Columns]:
    """Yield index entries, which may also probe their own bucket, and neighbouring-bucket probes."""
    for batch in batches:
        fingerprints = _column_as_uint64(batch, "fingerprint")
        probes_own_bucket = {
            bit_mask(bits): np.zeros(len(fingerprints), bool)
            for bits in plan.value.partitions
        }
        for mask, rows, flip_mask in plan.value.probes(fingerprints):
            if flip_mask:
                yield _build_entry_columns(
                    mask,
                    (fingerprints[rows] ^ flip_mask) & mask,
                    fingerprints[rows],
                    False,
                    True,
                )
            else:
                probes_own_bucket[mask][rows] = True
        for mask, is_probe in probes_own_bucket.items():
            yield _build_entry_columns(
                mask, fingerprints & mask, fingerprints, True, is_probe
            )


def _split_buckets(batches: Batches, ways: int) -> Iterator[Columns]:
    """Split buckets on ``ways`` disjoint subsets of unused bits. Matches agree on at least one."""
    for batch in batches:
        masks = _column_as_uint64(batch, "mask")
        for mask in np.unique(masks).tolist():
            entries = batch.filter(masks == mask)
            fingerprints = _column_as_uint64(entries, "fingerprint")
            values = _column_as_uint64(entries, "value")
            flags = [
                entries[name].to_numpy(zero_copy_only=False)
                for name in ("indexed", "probes")
            ]
            unused_bits = [bit for bit in range(64) if not mask >> bit & 1]
            for split_mask in (bit_mask(unused_bits[i::ways]) for i in range(ways)):
                yield _build_entry_columns(
                    mask | split_mask,
                    values | fingerprints & split_mask,
                    fingerprints,
                    *flags,
                )


def _build_entry_columns(
    mask: int,
    values: np.ndarray,
    fingerprints: np.ndarray,
    is_indexed: ArrayLike,
    is_probe: ArrayLike,
) -> Columns:
    return {
        "mask": np.full(len(fingerprints), mask, np.uint64).view(np.int64),
        "value": values.view(np.int64),
        "fingerprint": fingerprints.view(np.int64),
        "indexed": np.full(len(fingerprints), is_indexed),
        "probes": np.full(len(fingerprints), is_probe),
    }


def _verify_candidates(batches: Batches, distance: int) -> Iterator[Columns]:
    for batch in _align_batches_to_buckets(batches):
        fingerprints = batch["fingerprint"].to_numpy()
        bucket_ids = offsets_to_segment_ids(
            run_offsets(*(batch[name].to_numpy() for name in _BUCKET_KEYS))
        )
        index_rows, probe_rows = (
            np.flatnonzero(batch[name]) for name in ("indexed", "probes")
        )
        starts, ends = np.searchsorted(
            bucket_ids[index_rows], [bucket_ids[probe_rows], bucket_ids[probe_rows] + 1]
        )
        a = np.repeat(fingerprints[probe_rows], ends - starts)
        b = fingerprints[index_rows][concat_ranges(starts, ends - starts)]
        # Each matching pair is found in both directions, so keep only one.
        is_match = (a > b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= distance)
        yield _to_star_edges(a[is_match], b[is_match])


def _align_batches_to_buckets(batches: Batches) -> Batches:
    """Carry each sorted batch's last bucket into the next, so that no bucket spans batches."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        last_bucket_start = run_offsets(
            *(batch[name].to_numpy() for name in _BUCKET_KEYS)
        )[-2]
        yield batch.slice(0, last_bucket_start)
        carryover = [batch.slice(last_bucket_start)]
    yield from carryover


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> Columns:
    """Return edges linking each node directly to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[root] != nodes
    return {"a": nodes[is_leaf], "b": nodes[root[is_leaf]]}


def _column_as_uint64(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy().view(np.uint64)
