"""A quality classifier based on random-indexing word vectors (Kanerva et al., 2000).

An index vector is a sparse vector of random signs derived from a hash, so every word has one
without a lookup table. A word vector has three components: the index vector of its spelling, the
index vector of its shape (such as "capitalised, ends in a comma"), and its context vector, which is
the sum of its neighbours' index vectors across the corpus. Word vectors are mean-pooled per
document, and a small neural network maps the result to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, xxhash64

from starmart.llm.arrays import (
    from_list_array,
    offsets_to_segment_ids,
    mix64,
    segment_sums,
)
from starmart.llm.corpus import doc_id, text_or_empty
from starmart.llm.network import Network, fit_network
from starmart.llm.storage import materialize
from starmart.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    rebatch,
    make_text_udf,
)
from starmart.llm.words import Words

TRAINING_ROWS = 20_000
# Vocabulary size for context vectors. Out-of-vocabulary words have only their two index vectors.
CONTEXT_WORDS = 4096
DIMENSIONS, NONZEROS = 64, 4

# Character class of each byte, for word shape features. Each punctuation mark is its own class.
_CLASSES = np.arange(256, dtype=np.uint64)
_CLASSES[ord("a") : ord("z") + 1] = _CLASSES[0x80:] = ord("a")
_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class WordVectors:
    """Vocabulary hashes and their context vectors, with a final zero row for unknown words."""

    words: np.ndarray
    contexts: np.ndarray


@dataclass(frozen=True)
class QualityClassifier:
    """Word vectors and the network that scores the mean-pooled document features."""

    vectors: WordVectors
    network: Network

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Null text is scored as empty."""
        return make_text_udf(_score, self, "score double")(text)["score"]


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    context_words: int = CONTEXT_WORDS,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Context vectors for the ``context_words`` most frequent words are unsupervised and aggregated
    over all documents. The network is trained on a deterministic sample of at most
    ``training_rows`` labels. Only those ids are broadcast, and one vector is collected for each.

    Other label values, null ids and labels with no matching document are ignored. Examples are
    deduplicated by text and label, and an id with several texts uses the lexicographically largest.
    If there are no training examples, every score is 0.5.
    """
    valid_labels = (
        labels.select(doc_id(), col("label").cast("int"))
        .where("label IN (0, 1)")
        .dropna()
    )
    shuffled = valid_labels.distinct().orderBy(xxhash64("doc_id", lit(seed)), "label")
    sampled_labels = broadcast(shuffled.limit(training_rows))
    texts = docs.select(doc_id(), text_or_empty()).join(sampled_labels, "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    sample = materialize(texts.drop("doc_id").distinct())

    vectors = _fit_word_vectors(docs.select(text_or_empty()), context_words)
    pool_udf = make_text_udf(
        lambda t, v: {"mean": list(_pool_features(t, v))}, vectors, "mean array<float>"
    )
    sort_key = xxhash64("text", "label").alias("order")
    examples = sample.select(
        sort_key, "label", pool_udf(col("text"))["mean"].alias("features")
    )
    examples = examples.toArrow().sort_by("order")
    n_features = _pool_features(pa.array([""]), vectors).shape[1]
    features = from_list_array(examples["features"].combine_chunks())[0].reshape(
        -1, n_features
    )
    return QualityClassifier(
        vectors, fit_network(features, examples["label"].to_numpy(), seed)
    )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return ``doc_id`` (passed through, not a key), ``score`` and ``predicted`` for each row."""
    scored = docs.select(doc_id(), classifier.score(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _fit_word_vectors(texts: DataFrame, context_words: int) -> WordVectors:
    def count_words(batch: pa.RecordBatch) -> Columns:
        hashes, counts = np.unique(Words(batch["text"]).hashes(), return_counts=True)
        return {"word": hashes.view(np.int64), "count": counts}

    counts = (
        map_batches(texts, count_words, "word long, count long")
        .groupBy("word")
        .sum("count")
    )
    top_words = counts.orderBy(desc("sum(count)"), "word").limit(context_words)
    vocab = top_words.toArrow()["word"].to_numpy().view(np.uint64)
    partial_sums = map_partitions(
        texts, partial(_sum_neighbours, known=vocab), "cell long, value long"
    )
    cells, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    contexts = np.zeros((len(vocab) + 1, DIMENSIONS), np.float32)
    contexts.ravel()[cells.to_numpy()] = values.to_numpy()
    return WordVectors(
        vocab, contexts / np.maximum(np.linalg.norm(contexts, axis=1), 1)[:, None]
    )


def _sum_neighbours(batches: Batches, known: np.ndarray) -> Iterator[Columns]:
    sums = np.zeros((len(known), DIMENSIONS), np.int64)
    vocab_index = pd.Index(known)
    for batch in rebatch(batches):
        words = Words(batch["text"])
        hashes, (left, _) = words.hashes(), words.windows(2)
        rows = vocab_index.get_indexer(hashes)
        for word, neighbour in ((left, left + 1), (left + 1, left)):
            in_vocab = rows[word] >= 0
            sums += _sum_index_vectors(
                hashes[neighbour[in_vocab]], rows[word[in_vocab]], len(known)
            )
    cells = np.flatnonzero(sums)
    yield {"cell": cells, "value": sums.ravel()[cells]}


def _sum_index_vectors(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum index vectors by row. Each leading byte of a hash selects a dimension and a sign."""
    counts = np.zeros(n_rows * 2 * DIMENSIONS, np.int64)
    base = rows * 2 * DIMENSIONS
    for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T[:NONZEROS]:
        counts += np.bincount(base + byte % (2 * DIMENSIONS), minlength=len(counts))
    return (counts[0::2] - counts[1::2]).reshape(n_rows, DIMENSIONS)


def _pool_features(texts: pa.Array, vectors: WordVectors) -> np.ndarray:
    """Return each text's mean word vector, plus summary features that complement it.

    These are the norm of each component of the mean (which grows with repetition), the fractions of
    words with the same spelling or shape hash as the previous word, and the log word count.
    """
    words = Words(texts)
    text_ids = offsets_to_segment_ids(words.offsets)
    word_counts = np.maximum(words.counts, 1)
    word_hashes = words.hashes()
    length_bucket = np.frexp(words.ends - words.starts)[1].astype(np.uint64)
    boundary_classes = (
        _CLASSES[words.data[words.starts]] << 8 | _CLASSES[words.data[words.ends - 1]]
    )
    shape_hashes = mix64(boundary_classes << 8 | length_bucket)

    vocab_ids = pd.Index(vectors.words).get_indexer(word_hashes)
    context_sums = [
        vectors.contexts[ids].sum(axis=0)
        for ids in np.split(vocab_ids, words.offsets[1:-1])
    ]
    index_sums = [
        _sum_index_vectors(h, text_ids, len(texts)) / NONZEROS**0.5
        for h in (word_hashes, shape_hashes)
    ]
    means = [
        sums / word_counts[:, None] for sums in (*index_sums, np.array(context_sums))
    ]
    has_previous = np.append(False, text_ids[1:] == text_ids[:-1])[: len(text_ids)]
    repeat_masks = [
        has_previous & (hashes == np.roll(hashes, 1))
        for hashes in (word_hashes, shape_hashes)
    ]
    norms = [np.linalg.norm(mean, axis=1) for mean in means]
    stats = [
        *norms,
        *(segment_sums(mask, words.offsets) / word_counts for mask in repeat_masks),
    ]
    return np.column_stack([*means, *stats, np.log10(word_counts) / 4]).astype(
        np.float32
    )


def _score(texts: pa.Array, classifier: QualityClassifier) -> Columns:
    return {
        "score": classifier.network.probabilities(
            _pool_features(texts, classifier.vectors)
        )
    }
