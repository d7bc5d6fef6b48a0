"""Train a word trigram model on a full corpus and score documents with it.

The model is not pruned, so it grows with the corpus and is never loaded on a single machine. It is
sharded by the first two words of each trigram into tries of bounded size, each stored as a file in
the model folder. During scoring, each pack of documents sends its distinct trigrams to the tasks
that memory-map those files, then interpolates the quantised values they return.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, zeroifnull

from starmart.llm.arrays import group_rows, mix64, segment_sums
from starmart.llm.corpus import text_or_empty
from starmart.llm.ngram_trie import ONE, PROBABILITIES, ZERO, Trie, reserved_count
from starmart.llm.parcels import PARCEL_SCHEMA, ShardedLookup, Sharding
from starmart.llm.storage import map_file, materialize, stored_briefly, write_file
from starmart.llm.tasks import Columns, iter_rows, map_partitions
from starmart.llm.vocabulary import (
    Pack,
    build_vocabulary,
    assign_word_ids,
    open_pack,
    pack_documents,
)
from starmart.operators.frames import union_all
from starmart.sources.files import Folder

# Word pairs with a count above this are also sharded by the third word to avoid skew.
FREQUENT_PAIR_THRESHOLD = 250_000
# Frequent pairs are broadcast, so the threshold is raised until at most this many can exceed it.
MAX_FREQUENT_PAIRS = 1_000_000
# Number of scoring passes. Each pass releases its shuffle files before the next one starts.
NUM_PASSES = 2

_TRIGRAM_COLUMNS = ("first", "second", "third")
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class TrigramModel:
    """Handle to a model in a shared folder, with its total and distinct training token counts."""

    folder: str
    sharding: Sharding
    tokens: int
    types: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrigramModel":
        """Load the model that ``train_and_score`` saved to ``folder``."""
        metadata = json.loads(Folder(spark, folder).read_text("model.json"))
        return cls(
            folder,
            Sharding(**metadata["sharding"]),
            metadata["tokens"],
            metadata["types"],
        )


def train_and_score(
    docs: DataFrame,
    is_train: Column,
    folder: str,
    sharding: Sharding | None = None,
    frequent_pair_threshold: int = FREQUENT_PAIR_THRESHOLD,
) -> DataFrame:
    """Train on documents matching ``is_train``, save to a new folder, and score all documents.

    Tokens are the words, with A-Z lowercased, plus one end token. Returns one row per input row:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    and two log10 probabilities of the text: ``base_score`` under an add-one unigram model and
    ``score`` under the trigram model.

    Null or empty text yields only the end token, and a null ``is_train`` is treated as false. IDs
    only label the rows and may be null or duplicated. Every occurrence of a duplicate row counts.
    Both scores are 0 if there are no training documents. Empty input produces empty output.
    """
    sharding = sharding or Sharding.for_texts(docs.select(text_or_empty()))
    with stored_briefly(pack_documents(docs, is_train)) as raw_packs:
        vocabulary = materialize(
            build_vocabulary(raw_packs, sharding), f"{folder}/vocabulary"
        )
        packs = materialize(
            assign_word_ids(raw_packs, vocabulary, ShardedLookup(sharding))
        )
    totals = vocabulary.agg(
        *[zeroifnull(F.sum(name)) for name in ("tokens", "types")]
    ).first()
    model = TrigramModel(folder, sharding, *totals)

    threshold = max(frequent_pair_threshold, model.tokens // MAX_FREQUENT_PAIRS)
    count_candidates = partial(_count_candidates, threshold=threshold)
    pairs = _map_packs(packs, count_candidates, "first long, second long, count long")
    pairs = pairs.groupBy("first", "second").agg(F.sum("count").alias("count"))
    frequent = _broadcast_frequent_pairs(
        materialize(pairs.where(col("count") > threshold), f"{folder}/frequent")
    )

    count_trigrams = partial(_count_trigrams, sharding=sharding, frequent=frequent)
    trigrams = _map_packs(packs, count_trigrams, PARCEL_SCHEMA)
    build_trie = partial(_build_trie, folder=folder, frequent=frequent)
    trie_index = materialize(
        sharding.receive(trigrams, build_trie, "shard long, name string"),
        f"{folder}/index",
    )
    Folder(docs.sparkSession, folder).create_text(
        "model.json", json.dumps(asdict(model))
    )
    return _score_packs(packs, model, ShardedLookup(sharding), trie_index, frequent)


def score_documents(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Score new documents with a saved model, as in ``train_and_score``, marking all as held out."""
    vocabulary, frequent, trie_index = (
        docs.sparkSession.read.parquet(f"{model.folder}/{subfolder}")
        for subfolder in ("vocabulary", "frequent", "index")
    )
    required_shards = Sharding.for_texts(docs.select(text_or_empty())).shards
    service = ShardedLookup(
        model.sharding, ceil(required_shards / model.sharding.shards)
    )
    with stored_briefly(pack_documents(docs, lit(False))) as raw_packs:
        packs = materialize(assign_word_ids(raw_packs, vocabulary, service))
    return _score_packs(
        packs, model, service, trie_index, _broadcast_frequent_pairs(frequent)
    )


def _score_packs(
    packs: DataFrame,
    model: TrigramModel,
    service: ShardedLookup,
    trie_index: DataFrame,
    frequent: Broadcast,
) -> DataFrame:
    num_passes = min(NUM_PASSES, service.sharding.shards * service.copies)
    results = []
    lookup_fn = partial(_lookup_trigrams, folder=model.folder)
    score_fn = partial(_interpolate, model=model)
    for pass_index in range(num_passes):
        pass_packs = packs.where(pmod(F.hash("pack"), num_passes) == pass_index)
        requests = _map_packs(
            pass_packs,
            partial(_request_trigrams, service=service, frequent=frequent),
            PARCEL_SCHEMA,
        )
        results.append(
            materialize(
                service.consult(
                    pass_packs,
                    requests,
                    trie_index,
                    lookup_fn,
                    score_fn,
                    _SCORES_SCHEMA,
                )
            )
        )
    return union_all(results)


def _map_packs(
    packs: DataFrame, fn: Callable[[Pack], Columns], schema: str
) -> DataFrame:
    return map_partitions(
        packs, lambda batches: map(fn, map(open_pack, iter_rows(batches))), schema
    )


def _broadcast_frequent_pairs(frequent: DataFrame) -> Broadcast:
    counts = frequent.toArrow().to_pandas().set_index(["first", "second"])["count"]
    return frequent.sparkSession.sparkContext.broadcast(counts)


def _trigrams(pack: Pack) -> list[np.ndarray]:
    """Return the previous, current and next tokens, padding each document with the end token."""
    end_positions = pack.offsets[1:] - 1
    next_tokens = np.roll(pack.tokens, -1)
    next_tokens[end_positions] = pack.tokens[end_positions]
    return [np.roll(pack.tokens, 1), pack.tokens, next_tokens]


def _training_trigrams(pack: Pack) -> list[np.ndarray]:
    is_train = np.repeat(pack.documents["trains"], np.diff(pack.offsets))
    return [tokens[is_train] for tokens in _trigrams(pack)]


def _pair_counts(
    frequent: pd.Series, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the corpus count of each pair, or zero if the pair is not frequent."""
    counts = np.zeros(len(first), np.int64)
    candidates = np.flatnonzero(np.isin(first, frequent.index.levels[0]))
    if len(candidates):
        pairs = pd.MultiIndex.from_arrays([first[candidates], second[candidates]])
        counts[candidates] = np.append(frequent.to_numpy(), 0)[
            frequent.index.get_indexer(pairs)
        ]
    return counts


def _shard_hashes(ids: list[np.ndarray], frequent: Broadcast) -> np.ndarray:
    """Hash each trigram's shard key: its first two words, salted by the third for frequent pairs."""
    first, second, third = ids
    salt = third * (_pair_counts(frequent.value, first, second) > 0)
    return mix64(mix64(first) + (second + (salt << 24)).astype(np.uint64))


def _count_candidates(pack: Pack, threshold: int) -> Columns:
    """Count candidate pairs. A pair can only be frequent if both of its words are frequent."""
    first, second, _ = _training_trigrams(pack)
    is_frequent = pack.counts > threshold
    is_candidate = is_frequent[first] & is_frequent[second]
    first = first[is_candidate]
    second = second[is_candidate]
    unique_indices, group_ids = group_rows(first, second)
    ids = {
        "first": pack.ids[first[unique_indices]],
        "second": pack.ids[second[unique_indices]],
    }
    return {**ids, "count": np.bincount(group_ids)}


def _count_trigrams(pack: Pack, sharding: Sharding, frequent: Broadcast) -> Columns:
    trigrams = _training_trigrams(pack)
    unique_indices, group_ids = group_rows(*trigrams)
    ids = [pack.ids[tokens[unique_indices]] for tokens in trigrams]
    counts = {
        "count": np.bincount(group_ids),
        "first_count": pack.counts[trigrams[0][unique_indices]],
    }
    return sharding.send(
        _shard_hashes(ids, frequent), dict(zip(_TRIGRAM_COLUMNS, ids), **counts)
    )


def _build_trie(
    shard: int, records: Columns, folder: str, frequent: Broadcast
) -> Columns:
    trigrams, unique_indices, group_ids = _distinct_trigrams(records)
    trie = Trie.build(
        trigrams,
        np.bincount(group_ids, records["count"]),
        records["first_count"][unique_indices],
        _pair_counts(frequent.value, *trigrams[:2]),
    )
    return {
        "shard": [shard],
        "name": [write_file(f"{folder}/tries", ".trie", trie.to_buffer())],
    }


def _distinct_trigrams(
    records: Columns,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    ids = [records[name] for name in _TRIGRAM_COLUMNS]
    unique_indices, group_ids = group_rows(*ids)
    return [column[unique_indices] for column in ids], unique_indices, group_ids


def _request_trigrams(
    pack: Pack, service: ShardedLookup, frequent: Broadcast
) -> Columns:
    trigrams = _trigrams(pack)
    unique_indices, _ = group_rows(*trigrams)
    ids = [pack.ids[tokens[unique_indices]] for tokens in trigrams]
    slots = np.flatnonzero((ids[0] > 0) & (ids[1] > 0)).astype(np.int32)
    ids = [column[slots] for column in ids]
    return service.ask(
        pack.number,
        _shard_hashes(ids, frequent),
        dict(zip(_TRIGRAM_COLUMNS, ids), slot=slots),
    )


def _lookup_trigrams(asked: Columns, own: pa.Table, folder: str) -> Columns:
    trie = Trie.from_buffer(map_file(f"{folder}/tries", own["name"][0].as_py()))
    trigrams, _, group_ids = _distinct_trigrams(asked)
    bigram, backoff, trigram = (codes[group_ids] for codes in trie.look_up(*trigrams))
    found = bigram != ZERO
    codes = np.stack([bigram, backoff, trigram, np.zeros_like(bigram)], axis=1).view(
        "<i4"
    )[:, 0]
    return {
        "pack": asked["pack"][found],
        "slot": asked["slot"][found],
        "codes": codes[found],
    }


def _interpolate(row: pa.RecordBatch, answers: Columns, model: TrigramModel) -> Columns:
    pack = open_pack(row)
    prev_tokens, tokens, next_tokens = _trigrams(pack)
    unique_indices, slots = group_rows(prev_tokens, tokens, next_tokens)
    codes = np.tile(
        np.array([ZERO, ONE, ZERO, 0], np.uint8).view("<i4"), len(unique_indices)
    )
    if answers:
        codes[answers["slot"]] = answers["codes"]
    bigram, backoff, trigram, _ = codes[slots].view(np.uint8).reshape(-1, 4).T
    # The trigram ending at a token was looked up at the previous position, so shift by one.
    # The first token of each document has no trigram.
    backoff = np.roll(backoff, 1)
    trigram = np.roll(trigram, 1)
    backoff[pack.offsets[:-1]], trigram[pack.offsets[:-1]] = ONE, ZERO

    unigram = (pack.counts + 1) / (model.tokens + model.types + 1)
    reserved = reserved_count(pack.counts)
    word_backoff = reserved / (pack.counts + reserved)
    probs = PROBABILITIES[bigram] + word_backoff[prev_tokens] * unigram[tokens]
    probs = np.minimum(PROBABILITIES[trigram] + PROBABILITIES[backoff] * probs, 1)
    return {
        "doc_id": pa.array(pack.documents["doc_id"], mask=pack.documents["id_is_null"]),
        "held_out": ~pack.documents["trains"],
        "n_tokens": np.diff(pack.offsets),
        "n_known": segment_sums((pack.counts > 0)[tokens], pack.offsets, np.int64),
        "train_tokens": np.full(len(pack.offsets) - 1, model.tokens),
        "base_score": segment_sums(np.log10(unigram)[tokens], pack.offsets),
        "score": segment_sums(np.log10(probs), pack.offsets),
    }
