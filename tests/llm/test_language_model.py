"""Tests for Elias-Fano encoding and the trigram model that uses it for storage."""

from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from starmart.llm import queries
from starmart.llm.elias_fano import EliasFano
from starmart.llm.language_model import TrigramModel, score_documents, train_and_score
from starmart.llm.ngram_trie import PROBABILITIES, quantise, reserved_count
from starmart.llm.parcels import Sharding
from tests.compare import assert_same_table
from tests.llm.corpora import (
    to_dataframe,
    row_multiset,
    run_reference_sql,
    in_fold,
    random_text,
    read_documents,
)


def build_trigram_scorer(training_texts):
    """Return a reference trigram scoring function built from raw n-gram counts."""
    counts = Counter()
    for text in training_texts:
        tokens = [b"", *text.encode().lower().split(), b""]
        counts.update([*zip(tokens[1:]), *zip(tokens, tokens[1:])])
        counts.update(zip(tokens, tokens[1:], tokens[2:]))
    unigram_total = 1 + sum(
        count + 1 for ngram, count in counts.items() if len(ngram) == 1
    )

    def round_to_quantised(value):
        return value and PROBABILITIES[quantise(np.array(value))]

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / unigram_total
        reserved = reserved_count(counts[ngram[:-1]])
        total = counts[ngram[:-1]] + reserved
        backoff = (
            round_to_quantised(reserved / total)
            if len(ngram) == 3
            else reserved / total
        )
        return round_to_quantised(
            counts[ngram] / total
        ) + backoff * compute_probability(ngram[1:])

    def score(text):
        tokens = (b"", *text.encode().lower().split(), b"")
        ngrams = (tokens[max(end - 2, 0) : end + 1] for end in range(1, len(tokens)))
        return sum(log10(min(compute_probability(ngram), 1)) for ngram in ngrams)

    return score


@settings(deadline=None, database=None)
@given(
    st.sets(st.integers(0, 300) | st.integers(0, 2**61), min_size=1),
    st.integers(0, 2**62),
)
def test_elias_fano_supports_random_access_and_search(values, probe):
    sorted_values = sorted(values)
    encoded = EliasFano.of(np.array(sorted_values))
    targets = [probe, *sorted_values, *(v + 1 for v in sorted_values)]
    assert encoded.at(np.arange(len(sorted_values))).tolist() == sorted_values
    assert encoded.find(np.array(targets)).tolist() == [
        sorted_values.index(value) if value in values else -1 for value in targets
    ]


def test_elias_fano_uses_under_12_bits_per_value():
    encoded = EliasFano.of(np.arange(100_000) * 256)
    assert 8 * sum(array.nbytes for array in encoded) / 100_000 < 12


def test_quantisation_error_is_bounded():
    values = np.geomspace(1e-6, 1, 1000)
    assert np.abs(np.log10(PROBABILITIES[quantise(values)] / values)).max() < 0.04


def test_base_scores_match_reference_sql(spark, corpus):
    documents = read_documents(corpus)
    held_out = pa.array(
        [in_fold(i, 2, 7) for i in documents["doc_id"].to_pylist()], pa.bool_()
    )
    expected = run_reference_sql(
        "unigram_scores", documents.append_column("held_out", held_out)
    )
    scores = queries.trigram_scores(spark, corpus).toArrow()
    assert_same_table(scores.drop_columns("score"), expected)
    assert all(-np.inf < score <= 0 for score in scores["score"].to_pylist())


def test_scores_match_reference_regardless_of_sharding(
    spark, as_if_large, tmp_path, monkeypatch
):
    texts = [
        f"{random_text(n % 50, n % 37)} of the {random_text(n, 5)} Of The"
        for n in range(150)
    ] + [""] * 9
    docs_df = to_dataframe(spark, list(enumerate(texts))).repartition(4)
    model_dir = str(tmp_path / "model")
    expected = list(
        map(build_trigram_scorer(text for n, text in enumerate(texts) if n % 4), texts)
    )

    scores_df = train_and_score(
        docs_df, col("doc_id") % 4 > 0, model_dir, Sharding(5, fan_out=3), 4
    )
    assert [
        row.score for row in scores_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected)
    assert spark.read.parquet(f"{model_dir}/frequent").count() > 1

    # Use a shard size small enough to force replication of every shard of the saved model.
    monkeypatch.setattr("starmart.llm.parcels.SHARD_BYTES", 2000)
    rescored_df = score_documents(docs_df, TrigramModel.load(spark, model_dir))
    assert [
        row.score for row in rescored_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected)


def test_scores_are_zero_without_training_documents(spark, tmp_path):
    docs_df = to_dataframe(spark, [(1, "some words"), (2, None)])
    scores_df = train_and_score(docs_df, lit(None), str(tmp_path / "model"))
    assert row_multiset(scores_df, "held_out", "n_known", "base_score", "score") == {
        (True, 0, 0.0, 0.0): 2
    }
