"""Tests for the document quality classifier."""

from collections import Counter

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.corpus import read_table
from starmart.llm.network import best_temperature, fit_network
from starmart.llm.quality import fit_classifier, score_quality
from tests.llm.corpora import to_dataframe, row_multiset, in_fold, read_texts


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).uniform(-1, 1, (3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    probabilities = fit_network(points[:2000], labels[:2000]).probabilities(
        points[2000:]
    )
    assert np.mean((probabilities > 0.5) == labels[2000:]) > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert best_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_scores_every_document(spark, corpus):
    rows = queries.quality_scores(spark, corpus).collect()
    expected = Counter(
        (doc_id, in_fold(doc_id, 1, 3)) for doc_id, _ in read_texts(corpus)
    )
    assert Counter((row.doc_id, row.held_out) for row in rows) == expected
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_held_out_labels_are_predicted(spark, medium):
    held_out_df = queries.quality_scores(spark, medium).filter("held_out")
    rows = held_out_df.join(read_table(spark, medium, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.quality == 1]) > 0.97
    assert np.mean([row.predicted for row in rows if row.quality == 0]) < 0.15
    assert np.mean([row.score - row.quality for row in rows]) == pytest.approx(
        0, abs=0.05
    )


@pytest.mark.parametrize(
    "label, low, high", [(None, 0.5, 0.5), (0, 0, 0.1), (1, 0.9, 1)]
)
def test_handles_single_class_or_null_labels(spark, label, low, high):
    docs_df = to_dataframe(spark, [(1, "some words"), (2, None)])
    labels_df = spark.createDataFrame([(1, label)], "doc_id long, label int")
    scores = row_multiset(
        score_quality(docs_df, fit_classifier(docs_df, labels_df)), "score"
    )
    assert all(low <= score <= high for (score,) in scores)
