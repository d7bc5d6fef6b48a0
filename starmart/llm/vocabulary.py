"""Count word frequencies in a corpus and encode the corpus as word ids.

The vocabulary grows with the corpus, so it is sharded and never broadcast. Documents are grouped
into packs, and each pack looks up each of its distinct words once. This also limits skew: even the
most frequent word sends at most one record per pack to its shard.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from starmart.llm.arrays import lengths_to_offsets
from starmart.llm.corpus import doc_id, text_or_empty
from starmart.llm.parcels import (
    PARCEL_SCHEMA,
    ShardedLookup,
    Sharding,
    deserialize_columns,
    serialize_columns,
)
from starmart.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    iter_rows,
    map_partitions,
    rebatch,
)
from starmart.llm.words import Words

# ``documents``, ``tokens`` and ``words`` are serialized tables. Tokens are indices into the words.
PACK_SCHEMA = "pack long, documents binary, tokens binary, words binary"
# Words are never empty, so the empty string is a safe end-of-document sentinel.
END_TOKEN = b""


class Pack(NamedTuple):
    """A deserialized pack with word ids assigned.

    ``ids`` and ``counts`` describe its distinct words, sorted by id. Unknown words have id 0.
    ``tokens`` are indices into those arrays, and ``offsets`` delimit the tokens of each document.
    """

    number: int
    documents: dict
    offsets: np.ndarray
    tokens: np.ndarray
    ids: np.ndarray
    counts: np.ndarray


def pack_documents(docs: DataFrame, is_training: Column) -> DataFrame:
    """Split texts into ASCII-lowercased words plus an end token, and group them into packs."""
    texts_df = docs.select(
        doc_id(), text_or_empty(), is_training.eqNullSafe(True).alias("trains")
    )
    return map_partitions(texts_df, _build_packs, PACK_SCHEMA)


def build_vocabulary(packs: DataFrame, sharding: Sharding) -> DataFrame:
    """Build the training vocabulary: one row per shard, with words sorted by descending count."""

    def send_word_counts(pack: pa.RecordBatch) -> Columns:
        words = deserialize_columns(pack["words"])
        in_training = words["count"] > 0
        records = {
            "word": words["word"].filter(in_training),
            "count": words["count"][in_training],
        }
        return sharding.send(_hash_words(records["word"]), records)

    word_counts = map_partitions(
        packs.select("words"),
        lambda batches: map(send_word_counts, iter_rows(batches)),
        PARCEL_SCHEMA,
    )
    return sharding.receive(
        word_counts,
        _count_shard_words,
        "shard long, words binary, types long, tokens long",
    )


def assign_word_ids(
    packs: DataFrame, vocabulary: DataFrame, service: ShardedLookup
) -> DataFrame:
    """Replace the words in materialized packs with their vocabulary ids and counts."""

    def build_requests(pack: pa.RecordBatch) -> Columns:
        words = deserialize_columns(pack["words"])["word"]
        records = {"word": words, "slot": np.arange(len(words), dtype=np.int32)}
        return service.ask(pack["pack"][0].as_py(), _hash_words(words), records)

    pack_words = packs.select("pack", "words")
    requests = map_partitions(
        pack_words,
        lambda batches: map(build_requests, iter_rows(batches)),
        PARCEL_SCHEMA,
    )
    lookup_ids = partial(_lookup_word_ids, shards=service.sharding.shards)
    return service.consult(
        packs, requests, vocabulary, lookup_ids, _remap_tokens, PACK_SCHEMA
    )


def open_pack(row: pa.RecordBatch) -> Pack:
    """Deserialize a row produced by ``assign_word_ids``."""
    documents = deserialize_columns(row["documents"])
    words = deserialize_columns(row["words"])
    tokens = deserialize_columns(row["tokens"])["token"]
    offsets = lengths_to_offsets(documents["length"])
    return Pack(
        row["pack"][0].as_py(), documents, offsets, tokens, words["id"], words["count"]
    )


def _build_packs(batches: Batches) -> Iterator[Columns]:
    first_pack_id = TaskContext.get().partitionId() << 32
    for pack_id, batch in enumerate(
        rebatch(batches, batch_bytes=2 * BATCH_BYTES), first_pack_id
    ):
        words = Words(pc.ascii_lower(batch["text"]))
        encoded = words.strings().dictionary_encode()
        distinct_words = pa.concat_arrays(
            [encoded.dictionary, pa.array([END_TOKEN], pa.large_binary())]
        )
        tokens = np.insert(
            encoded.indices.to_numpy(), words.offsets[1:], len(distinct_words) - 1
        )
        is_training = batch["trains"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            tokens[np.repeat(is_training, words.counts + 1)],
            minlength=len(distinct_words),
        )
        documents = {
            "doc_id": batch["doc_id"].fill_null(0),
            "id_is_null": batch["doc_id"].is_null(),
            "trains": is_training,
            "length": words.counts + 1,
        }
        yield {
            "pack": [pack_id],
            "documents": [serialize_columns(documents)],
            "tokens": [serialize_columns({"token": tokens})],
            "words": [serialize_columns({"word": distinct_words, "count": counts})],
        }


def _hash_words(words: pa.Array) -> np.ndarray:
    tokenized = Words(words)
    hashes = np.zeros(len(words), np.uint64)
    hashes[tokenized.counts > 0] = tokenized.hashes()
    return hashes


def _count_shard_words(shard: int, records: Columns) -> Columns:
    totals = (
        pa.table(records)
        .group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
    )
    ranked = totals.sort_by([("count_sum", "descending"), ("word", "ascending")])
    return {
        "shard": [shard],
        "words": [
            serialize_columns({"word": ranked["word"], "count": ranked["count_sum"]})
        ],
        "types": [len(ranked)],
        "tokens": [records["count"].sum()],
    }


def _lookup_word_ids(asked: Columns, own: pa.Table, shards: int) -> Columns:
    """Look up the ids and counts of the requested words in one vocabulary shard.

    Ids interleave the ranks of all shards, so frequent words get small ids without a global sort.
    """
    shard_vocabulary = deserialize_columns(own["words"])
    ranks = (
        pc.index_in(asked["word"], shard_vocabulary["word"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    in_vocabulary = ranks >= 0
    return {
        "pack": asked["pack"][in_vocabulary],
        "slot": asked["slot"][in_vocabulary],
        "id": 1 + ranks[in_vocabulary] * shards + own["shard"][0].as_py() % shards,
        "count": shard_vocabulary["count"][ranks[in_vocabulary]],
    }


def _remap_tokens(pack: pa.RecordBatch, answers: Columns) -> Columns:
    word_ids, counts = np.zeros(
        (2, len(deserialize_columns(pack["words"])["count"])), np.int64
    )
    if answers:
        word_ids[answers["slot"]], counts[answers["slot"]] = (
            answers["id"],
            answers["count"],
        )
    word_ids, first_indices, inverse_indices = np.unique(
        word_ids, return_index=True, return_inverse=True
    )
    tokens = inverse_indices.astype(np.int32)[
        deserialize_columns(pack["tokens"])["token"]
    ]
    return {
        **dict(zip(pack.column_names, pack.columns)),
        "tokens": [serialize_columns({"token": tokens})],
        "words": [serialize_columns({"id": word_ids, "count": counts[first_indices]})],
    }
