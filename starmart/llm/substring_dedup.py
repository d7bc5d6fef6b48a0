"""Remove passages duplicated from earlier documents, using fixed-size blocks as anchors.

Each document is split into blocks of half a window, so any duplicate window contains a complete
block of its source. These blocks are the anchors, and every rolling block in the corpus probes them.
Further comparison is limited to the hits: each is extended in both directions up to the window
size, and windows that match an earlier document are merged into maximal spans.

An anchor can have hits in millions of documents, so hits are never compared pairwise. Extended
windows are grouped by a 128-bit fingerprint and compared with the smallest id in their group.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.arrays import (
    coverage_mask,
    from_list_array,
    group_rows,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    mix64,
    segment_sums,
    to_list_array,
    window_hashes,
)
from starmart.llm.corpus import row_key, text_or_empty
from starmart.llm.parcels import PARCEL_SCHEMA, Sharding
from starmart.llm.storage import materialize
from starmart.llm.tasks import Columns, map_batches
from starmart.llm.words import Words

# A block that occurs more often than this in one batch counts as a hit without a lookup, and only
# one occurrence is sent to its hash shard. This prevents shard skew from common passages.
CROWD = 4
_SPANS_SCHEMA = "spans array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, sharding: Sharding | None = None
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Windows are matched against the original input, before any removal. Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as half-open ranges of word
    positions, and the remaining ``text`` with its words joined by single spaces.

    Null texts are treated as empty, and texts shorter than a window keep all their words.
    Duplicates within a document or between rows with the same id are preserved. Rows with a null
    id have no ordering and are excluded from matching. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts_df = docs.select(row_key(), text_or_empty()).select("row.*", "text")
    spans = _find_repeated_spans(
        texts_df.filter("doc_id IS NOT NULL"), window, sharding
    )
    docs_with_spans = texts_df.join(spans, ["doc_id", "variant"], "left").drop(
        "variant"
    )
    return map_batches(
        docs_with_spans,
        _remove_spans,
        f"doc_id long, n_words long, n_removed long, {_SPANS_SCHEMA}, text string",
    )


def _find_repeated_spans(
    docs: DataFrame, window: int, sharding: Sharding | None
) -> DataFrame:
    sharding = sharding or Sharding.for_texts(docs)
    block = (window + 1) // 2
    # The matches resolved within a batch depend on its rows, so retries must get the same batches.
    sort_keys = ["doc_id", "variant"]

    send_probes = partial(_send_probes, block=block, sharding=sharding)
    probes = map_batches(
        docs.sortWithinPartitions(*sort_keys), send_probes, PARCEL_SCHEMA
    )
    anchor_matches = sharding.receive(
        probes, partial(_match_anchors, block=block, sharding=sharding), PARCEL_SCHEMA
    )
    hits = sharding.receive(
        anchor_matches, _collect_hit_positions, "doc_id long, positions array<int>"
    )
    docs_with_hits = docs.join(materialize(hits), "doc_id")

    extend_hits = partial(_extend_hits, block=block, window=window, sharding=sharding)
    candidates = map_batches(
        docs_with_hits.sortWithinPartitions(*sort_keys), extend_hits, PARCEL_SCHEMA
    )
    duplicates = sharding.receive(
        candidates, partial(_compare_windows, sharding=sharding), PARCEL_SCHEMA
    )
    merge_windows = partial(_merge_windows, window=window)
    return materialize(
        sharding.receive(
            duplicates, merge_windows, f"doc_id long, variant long, {_SPANS_SCHEMA}"
        )
    )


def _send_probes(batch: pa.RecordBatch, block: int, sharding: Sharding) -> Columns:
    """Send every rolling block to its shard. Those at multiples of ``block`` are the anchors."""
    words = Words(batch["text"])
    starts, doc_indices = words.windows(block)
    hashes = window_hashes(words.hashes(), block)[starts]
    positions = (starts - words.offsets[doc_indices]).astype(np.int32)
    representatives, group_ids = group_rows(hashes)
    anchors = np.flatnonzero(positions % block == 0)
    representatives[group_ids[anchors]] = anchors
    is_hot_key = np.bincount(group_ids)[group_ids] > CROWD
    needs_lookup = ~is_hot_key
    needs_lookup[representatives] = True
    records = {"doc_id": batch["doc_id"].to_numpy()[doc_indices], "position": positions}
    return _send_by_hash(
        sharding,
        hashes,
        {"key": hashes.astype(np.uint32)},
        records,
        needs_lookup,
        is_hot_key,
    )


def _match_anchors(_: int, records: Columns, block: int, sharding: Sharding) -> Columns:
    """Emit a shard's probes that match an anchor other than themselves, plus those anchors."""
    representatives, group_ids = group_rows(records["key"])
    has_anchor = np.zeros(len(representatives), bool)
    has_anchor[group_ids[records["position"] % block == 0]] = True
    is_hit = (has_anchor & (np.bincount(group_ids) > 1))[group_ids]
    return _send_to_document_shard(sharding, records, is_hit, "doc_id")


def _extend_hits(
    batch: pa.RecordBatch, block: int, window: int, sharding: Sharding
) -> Columns:
    """Emit every window containing a hit. Duplicates found within the batch skip the lookup."""
    words = Words(batch["text"])
    hits, hit_offsets = from_list_array(batch["positions"])
    doc_indices = offsets_to_segment_ids(hit_offsets)
    n_windows = np.maximum(words.counts[doc_indices] - window + 1, 0)
    start_bounds = [
        words.offsets[doc_indices] + np.clip(hits + shift, 0, n_windows)
        for shift in (block - window, 1)
    ]
    starts = np.flatnonzero(coverage_mask(*start_bounds, len(words)))
    doc_indices = offsets_to_segment_ids(words.offsets)[starts]
    hash_high, hash_low = (
        window_hashes(words.hashes(seed), window)[starts] for seed in (1, 2)
    )
    records = {
        "doc_id": batch["doc_id"].to_numpy()[doc_indices],
        "variant": batch["variant"].to_numpy()[doc_indices],
        "position": (starts - words.offsets[doc_indices]).astype(np.int32),
    }
    is_duplicate = _has_earlier_occurrence(hash_high, hash_low, records["doc_id"])
    return _send_by_hash(
        sharding,
        hash_high,
        {"high": hash_high, "low": hash_low},
        records,
        ~is_duplicate,
        is_duplicate,
    )


def _compare_windows(_: int, records: Columns, sharding: Sharding) -> Columns:
    is_duplicate = _has_earlier_occurrence(
        records["high"], records["low"], records["doc_id"]
    )
    return _send_to_document_shard(sharding, records, is_duplicate, "doc_id", "variant")


def _has_earlier_occurrence(
    hash_high: np.ndarray, hash_low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    representatives, group_ids = group_rows(hash_high, hash_low)
    min_doc_ids = doc_ids[representatives]
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _send_by_hash(
    sharding: Sharding,
    hashes: np.ndarray,
    keys: Columns,
    records: Columns,
    needs_lookup: np.ndarray,
    is_resolved: np.ndarray,
) -> Columns:
    """Shard records that need a lookup by hash. Resolved ones pass through, sharded by document."""
    indices = np.concatenate(
        [np.flatnonzero(needs_lookup), np.flatnonzero(is_resolved)]
    )
    is_passthrough = np.arange(len(indices)) >= np.count_nonzero(needs_lookup)
    columns = {name: values[indices] for name, values in records.items()}
    columns |= {
        name: values[indices] * ~is_passthrough for name, values in keys.items()
    }
    shard_keys = np.concatenate(
        [hashes[needs_lookup], mix64(records["doc_id"][is_resolved])]
    )
    return sharding.send(shard_keys, {**columns, "settled": is_passthrough})


def _send_to_document_shard(
    sharding: Sharding, records: Columns, is_match: np.ndarray, *keys: str
) -> Columns:
    """Send newly matched and previously resolved positions to their document's shard."""
    matches = {
        name: records[name][is_match | records["settled"]]
        for name in (*keys, "position")
    }
    return sharding.send(mix64(matches["doc_id"]), matches)


def _group_by_document(
    records: Columns, *keys: str
) -> tuple[Columns, np.ndarray, np.ndarray]:
    """Return the document keys, the sorted positions and each document's offsets into them."""
    order, _ = group_rows(*(records[name] for name in (*keys, "position")))
    offsets = run_offsets(*(records[key][order] for key in keys))
    doc_keys = {key: records[key][order[offsets[:-1]]] for key in keys}
    return doc_keys, records["position"][order], offsets


def _collect_hit_positions(_: int, records: Columns) -> Columns:
    doc_keys, positions, offsets = _group_by_document(records, "doc_id")
    return {**doc_keys, "positions": to_list_array(positions, offsets)}


def _merge_windows(_: int, records: Columns, window: int) -> Columns:
    """Merge each document's overlapping or adjacent duplicate windows into spans."""
    doc_keys, starts, offsets = _group_by_document(records, "doc_id", "variant")
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = np.diff(starts) > window
    is_boundary[offsets] = True
    split_points = np.flatnonzero(is_boundary)
    bounds = [starts[split_points[:-1]], starts[split_points[1:] - 1] + window]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return {
        **doc_keys,
        "spans": to_list_array(spans, np.searchsorted(split_points, offsets)),
    }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    spans = batch["spans"].flatten()
    span_offsets = lengths_to_offsets(
        batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    doc_starts = words.offsets[offsets_to_segment_ids(span_offsets)]
    is_removed = coverage_mask(
        *(doc_starts + bound.to_numpy() for bound in spans.flatten()), len(words)
    )
    n_removed = segment_sums(is_removed, words.offsets, np.int64)
    remaining_words = to_list_array(
        words.strings().filter(~is_removed),
        lengths_to_offsets(words.counts - n_removed),
    )
    text = pc.binary_join(remaining_words, pa.scalar(b" ", pa.large_binary()))
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "spans": to_list_array(spans, span_offsets),
        "text": text.view(pa.large_string()),
    }
