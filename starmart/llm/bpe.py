"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

``merge_word`` folds the ranked merges over the bytes of a word, looking up ranks in a literal map.
It runs on distinct words only. A bounded number of the most frequent words are encoded once into a
lookup table shared by all tasks. The remaining words are encoded inline, once per document, so
document text is never shuffled. Python tasks only pre-tokenise text and assemble token ids.
"""

import base64
import heapq
import json
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    bit_count,
    call_function,
    coalesce,
    col,
    concat_ws,
    flatten,
    floor,
    from_json,
    getbit,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.arrays import (
    from_list_array,
    group_rows,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_list_array,
)
from starmart.llm.corpus import doc_id, text_or_empty
from starmart.llm.storage import load_table, materialize
from starmart.llm.tasks import BATCH_BYTES, Columns, map_batches
from starmart.llm.words import is_plain_word, split_at_word_boundaries
from starmart.scratch import new_scratch_path

Ranks = Mapping[bytes, int]

# Standard byte-level BPE pre-tokenisation: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Limits on the number and byte length of the words in the shared lookup table.
MAX_SHARED_WORDS = 600_000
MAX_SHARED_WORD_BYTES = 32
# The fold's bitmask uses one bit per byte of a word. Longer words are rare and merged with a heap.
MAX_FOLD_WORD_BYTES = 61
# A merge is packed into 31 bits: 6 each for its start and its size, and the rest for its rank.
MAX_TOKENS = 1 << 19
_RANK_MAP_BUCKETS = 1 << 14


@lru_cache(maxsize=4)
def load_ranks(path: str) -> Ranks:
    """Read a rank file: one line per token, with its bytes in base64 and its rank.

    Ranks must follow the order in which BPE learned the tokens, so that a merge never enables a
    lower-ranked merge. This is validated because the single-pass fold in rank order relies on it.
    """
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} is not byte-level: some bytes have no rank")
    if len(ranks) > MAX_TOKENS or sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError(
            f"the ranks in {path} must count up from 0, to at most {MAX_TOKENS}"
        )
    for token, rank in ranks.items():
        ids, merge_ranks = _merge_by_heap(token, ranks)
        if ids == [rank] and max(merge_ranks, default=rank) > rank:
            raise ValueError(f"{path} ranks {token!r} before one of its parts")
    return ranks


def encode_documents(
    docs: DataFrame, ranks: Ranks, max_shared_words: int = MAX_SHARED_WORDS
) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` of each input row, without special tokens.

    ``max_shared_words`` limits the lookup table size and does not affect the result. Null or empty
    text produces no token ids, and invalid UTF-8 is replaced with U+FFFD. Null and duplicate
    document ids are passed through. Empty input produces empty output.
    """
    texts = docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
    lookup_table = _most_frequent_words(texts, max_shared_words).withColumn(
        "ids", merge_word(col("word"), ranks)
    )
    lookup_path = new_scratch_path(docs.sparkSession, "words")
    materialize(lookup_table, lookup_path)
    shared = docs.sparkSession.sparkContext.broadcast((lookup_path, ranks))
    schema = "doc_id long, runs array<array<int>>, gaps array<int>, words array<binary>"
    partially_encoded = map_batches(
        texts, partial(_encode_known_words, shared=shared), schema
    )

    def fill_gaps(word_ids: Column) -> Column:
        return zip_with("runs", "gaps", lambda run, gap: coalesce(word_ids[gap], run))

    missing_ids = transform("words", lambda word: merge_word(word, ranks))
    return partially_encoded.select(
        "doc_id", flatten(_let(missing_ids, fill_gaps)).alias("ids")
    )


def decode_ids(ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. An out-of-vocabulary id fails the job."""
    tokens = [
        base64.b64encode(token).decode() for token in sorted(ranks, key=ranks.get)
    ]
    vocab = from_json(lit(json.dumps(tokens)), "array<binary>")
    # concat_ws accepts arrays of strings but not of binaries. The casts preserve every byte.
    decoded = concat_ws("", transform(ids, lambda i: vocab[i].cast("string"))).cast(
        "binary"
    )
    has_unknown_id = (array_min(ids) < 0) | (array_max(ids) >= len(tokens))
    return when(has_unknown_id, raise_error("an id has no token")).otherwise(decoded)


def merge_word(word: Column, ranks: Ranks) -> Column:
    """Encode a binary word of at most ``MAX_FOLD_WORD_BYTES`` bytes as token ids.

    Every substring in the vocabulary is a candidate merge. Candidates are sorted by rank and
    position, then folded over a bitmask of the word's token boundaries. A merge applies if it spans
    exactly two current tokens, and clears the boundary between them.
    """
    length = F.length(word)
    one = lit(1).cast("long")

    def fold_merges(rank_map: Column, word_hex: Column) -> Column:
        def lookup_rank(start: Column, size: Column) -> Column:
            token_hex = substring(
                word_hex, _shift_left_one(start).bitwiseOR(1), _shift_left_one(size)
            )
            return rank_map[xxhash64(token_hex).bitwiseAND(_RANK_MAP_BUCKETS - 1)][
                token_hex
            ]

        def find_merges_at(start: Column) -> Column:
            def pack_merge(size: Column) -> Column:
                return (
                    shiftleft(lookup_rank(start, size), 12) + shiftleft(start, 6) + size
                )

            return transform(sequence(lit(2), length - start), pack_merge)

        def apply_merge(mask: Column, merge: Column) -> Column:
            start = shiftright(merge, 6).bitwiseAND(63)
            size = merge.bitwiseAND(63)
            inner_bits = mask.bitwiseAND(_shift_left(_shift_left(one, size) - 2, start))
            is_aligned = (getbit(mask, start) == 1) & (getbit(mask, start + size) == 1)
            return when(
                is_aligned & (bit_count(inner_bits) == 1), mask - inner_bits
            ).otherwise(mask)

        def to_token_ids(mask: Column) -> Column:
            def get_token_id(start: Column) -> Column:
                next_bits = call_function("shiftright", mask, start + 1)
                return lookup_rank(
                    start, bit_count(next_bits.bitwiseXOR(next_bits - 1))
                )

            starts = F.filter(
                sequence(lit(0), length - 1), lambda i: getbit(mask, i) == 1
            )
            return transform(starts, get_token_id)

        merges = flatten(transform(sequence(lit(0), length - 2), find_merges_at))
        initial_mask = _shift_left(one, length + 1) - 1
        merged_ids = aggregate(
            sort_array(array_compact(merges)), initial_mask, apply_merge, to_token_ids
        )
        whole_word_id = lookup_rank(lit(0), length)
        return when(whole_word_id.isNull(), merged_ids).otherwise(array(whole_word_id))

    return zip_with(
        array(_rank_map(ranks)), array(F.hex(word).cast("binary")), fold_merges
    )[0]


def _shift_left_one(value: Column) -> Column:
    return shiftleft(value, 1)


def _shift_left(value: Column, bits: Column) -> Column:
    return call_function("shiftleft", value, bits)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however many times ``body`` references it."""
    return transform(array(value), body)[0]


def _rank_map(ranks: Ranks) -> Column:
    """Build a literal that maps hex-encoded tokens to ranks.

    Spark map lookups are linear scans, so the entries are split into small hash buckets.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(_RANK_MAP_BUCKETS)]
    for token, rank in ranks.items():
        if token:
            key = token.hex().upper()
            buckets[xxhash.xxh64_intdigest(key.encode(), 42) % len(buckets)][key] = rank
    literal = from_json(lit(json.dumps(buckets)), "array<map<string, int>>")
    return literal.cast("array<map<binary, int>>")


def _most_frequent_words(docs: DataFrame, max_words: int) -> DataFrame:
    """Return up to ``max_words`` of the most frequent words that occur more than once."""
    schema = "word binary, count long"
    counts = map_batches(
        docs.select("text"), _count_words, schema, "text", 2 * BATCH_BYTES
    )
    totals = (
        counts.groupBy("word").agg(F.sum("count").alias("count")).filter("count > 1")
    )
    # Use 8 log-scale frequency bins per doubling of the count, each split into 16 hash buckets.
    bucket = floor(8 * log2("count")) * 16 + pmod(xxhash64("word"), 16)
    bucketed = materialize(totals.select("word", bucket.alias("lot")))
    min_bucket, running_count = None, 0
    for bucket_id, num_words in sorted(
        bucketed.groupBy("lot").count().collect(), reverse=True
    ):
        running_count += num_words
        min_bucket = bucket_id if running_count <= max_words else min_bucket
    return bucketed.filter(col("lot") >= lit(min_bucket)).select("word")


def _pretokenize(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """Apply the split pattern to each distinct space-delimited chunk.

    Returns the words of the distinct chunks, each chunk's offset into those words, the chunk
    indices in text order, and each text's offset into those indices.
    """
    chunks, offsets = split_at_word_boundaries(texts)
    is_plain = is_plain_word(chunks.dictionary)
    chunks_to_split = (
        chunks.dictionary.filter(~is_plain).cast(pa.large_string()).to_pylist()
    )
    matches = pa.array(
        map(SPLIT_PATTERN.findall, chunks_to_split), pa.list_(pa.string())
    ).cast(pa.list_(pa.binary()))
    unsplit = to_list_array(
        chunks.dictionary.cast(pa.binary()), np.arange(len(is_plain) + 1)
    )
    indices = np.where(
        is_plain, np.arange(len(is_plain)), len(is_plain) + np.cumsum(~is_plain) - 1
    )
    chunk_words = pa.concat_arrays([unsplit, matches]).take(indices)
    words = chunk_words.flatten().dictionary_encode()
    chunk_offsets = chunk_words.offsets.to_numpy()
    return words, chunk_offsets, chunks.indices.to_numpy(), offsets


def _count_words(batch: pa.RecordBatch) -> Columns:
    words, chunk_offsets, chunk_indices, _ = _pretokenize(batch["text"])
    counts = np.bincount(
        words.indices, np.bincount(chunk_indices)[offsets_to_segment_ids(chunk_offsets)]
    ).astype(np.int64)
    is_short = pc.binary_length(words.dictionary).to_numpy() <= MAX_SHARED_WORD_BYTES
    return {"word": words.dictionary.filter(is_short), "count": counts[is_short]}


def _encode_known_words(batch: pa.RecordBatch, shared: Broadcast) -> Columns:
    """Encode each text as ``runs`` of known ids, with ``gaps`` indexing its unencoded ``words``."""
    lookup_path, ranks = shared.value
    words, chunk_offsets, chunk_indices, offsets = _pretokenize(batch["text"])
    chunk_sizes = np.diff(chunk_offsets)[chunk_indices]
    word_indices = words.indices.to_numpy()[
        concat_ranges(chunk_offsets[chunk_indices], chunk_sizes)
    ]
    text_offsets = lengths_to_offsets(chunk_sizes)[offsets]

    known_ids = _lookup_word_ids(words.dictionary, load_table(lookup_path), ranks)
    ids, id_offsets = from_list_array(known_ids.take(word_indices))
    gaps = np.flatnonzero(
        known_ids.is_null().to_numpy(zero_copy_only=False)[word_indices]
    )
    text_indices = np.searchsorted(text_offsets, gaps, side="right") - 1
    representatives, group_ids = group_rows(text_indices, word_indices[gaps])
    word_offsets = np.searchsorted(
        text_indices[representatives], np.arange(len(batch) + 1)
    )
    boundaries = np.unique(np.concatenate([text_offsets, gaps, gaps + 1]))
    gap_word_indices = np.full(len(boundaries) - 1, -1)
    gap_word_indices[np.searchsorted(boundaries, gaps)] = (
        group_ids - word_offsets[text_indices]
    )
    run_offsets = np.searchsorted(boundaries, text_offsets)
    return {
        "doc_id": batch["doc_id"],
        "runs": to_list_array(to_list_array(ids, id_offsets[boundaries]), run_offsets),
        "gaps": to_list_array(
            pa.array(gap_word_indices, mask=gap_word_indices < 0), run_offsets
        ),
        "words": to_list_array(
            words.dictionary.take(word_indices[gaps][representatives]), word_offsets
        ),
    }


def _lookup_word_ids(
    words: pa.Array, lookup_table: pa.Table, ranks: Ranks
) -> pa.ListArray:
    """Return the token ids of each word, or null for words that Spark still needs to encode."""
    indices = (
        pc.index_in(words, lookup_table["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
        .copy()
    )
    long_word_indices = np.flatnonzero(
        pc.binary_length(words).to_numpy() > MAX_FOLD_WORD_BYTES
    )
    indices[long_word_indices] = len(lookup_table) + np.arange(len(long_word_indices))
    long_word_ids = [
        [ranks[word]] if word in ranks else _merge_by_heap(word, ranks)[0]
        for word in words.take(long_word_indices).to_pylist()
    ]
    all_ids = pa.concat_arrays(
        [*lookup_table["ids"].chunks, pa.array(long_word_ids, lookup_table["ids"].type)]
    )
    return all_ids.take(pa.array(indices, mask=indices < 0))


def _merge_by_heap(word: bytes, ranks: Ranks) -> tuple[list[int], list[int]]:
    """Encode a word of any length in O(n log n). Return its token ids and applied merge ranks."""
    # Doubly linked list of tokens: ends maps start to end (None inside a token), starts maps back.
    ends: list[int | None] = [*range(1, len(word) + 1), None]
    starts = [None, *range(len(word))]
    heap: list[tuple[int, int, int, int]] = []
    merge_ranks = []

    def push_candidate(left: int | None) -> None:
        right = None if left is None else ends[ends[left]]
        if right and word[left:right] in ranks:
            heapq.heappush(heap, (ranks[word[left:right]], left, ends[left], right))

    for left in range(len(word)):
        push_candidate(left)
    while heap:
        rank, left, middle, right = heapq.heappop(heap)
        if ends[left] == middle and ends[middle] == right:
            ends[left], ends[middle], starts[right] = right, None, left
            merge_ranks.append(rank)
            push_candidate(left)
            push_candidate(starts[left])
    return [
        ranks[word[start:end]] for start, end in enumerate(ends) if end
    ], merge_ranks
