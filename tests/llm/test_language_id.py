"""Tests for language identification."""

from collections import Counter

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.corpus import read_table
from starmart.llm.kneser_ney import ALPHABET_SIZE, CharacterModel, suffix_hashes
from starmart.llm.language_id import fit_identifier, identify_languages
from tests.llm.corpora import (
    SYLLABLES,
    to_dataframe,
    row_multiset,
    in_fold,
    random_text,
    read_texts,
)


def train_character_model(text):
    ngrams = np.lib.stride_tricks.sliding_window_view(np.array(list(map(ord, text))), 3)
    model = CharacterModel.fit(*np.unique(ngrams, axis=0, return_counts=True))

    def predict_next_char_probs(context):
        ngrams = np.column_stack(
            [np.tile(list(map(ord, context)), (ALPHABET_SIZE, 1)), range(ALPHABET_SIZE)]
        )
        return model.probabilities(suffix_hashes(ngrams))

    return predict_next_char_probs


@pytest.mark.parametrize("context", ["th", "qh", "qq"])
def test_probabilities_sum_to_one(context):
    assert train_character_model(random_text(1, 500))(context).sum() == pytest.approx(1)


def test_unseen_context_prefers_higher_continuation_count():
    probs = train_character_model("qu " * 50 + "ax bx cx dx")("zz")
    assert probs[ord("x")] > probs[ord("u")]


def test_every_document_gets_a_prediction(spark, corpus):
    rows = queries.language_predictions(spark, corpus).collect()
    assert Counter(
        (row.doc_id, row.held_out, row.lang_pred == "und") for row in rows
    ) == Counter(
        (doc_id, in_fold(doc_id, 0, 5), not any(map(str.isalpha, text)))
        for doc_id, text in read_texts(corpus)
    )
    assert all(
        0 <= row.score <= 1 and row.rejected >= (row.lang_pred == "und") for row in rows
    )


def test_holdout_has_high_accuracy_and_low_rejection_rate(spark, medium):
    predictions = queries.language_predictions(spark, medium).filter("held_out")
    rows = predictions.join(read_table(spark, medium), "doc_id").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.95
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_rejects_unknown_languages_with_small_training_sample(spark):
    train_rows = [
        (n, random_text(n, 150, lang), lang)
        for n in range(200)
        for lang in ("en", "de")
    ]
    identifier = fit_identifier(
        to_dataframe(spark, train_rows), training_characters=100_000
    )
    texts = [random_text(-1, 100, lang) for lang in SYLLABLES] + ["привет " * 20]
    rows = sorted(
        identify_languages(
            to_dataframe(spark, list(enumerate(texts))), identifier
        ).collect()
    )
    assert [row.lang_pred for row in rows[:2]] == ["en", "de"]
    assert [(row.rejected, row.score < 0.5) for row in rows] == [
        (n > 1, n > 1) for n in range(4)
    ]


def test_unlabeled_corpus_rejects_only_texts_without_letters(spark):
    docs = to_dataframe(spark, [(1, "words"), (2, "123")])
    predictions = identify_languages(docs, fit_identifier(docs))
    assert row_multiset(predictions) == {
        (1, "und", 0.0, False, None): 1,
        (2, "und", 0.0, True, None): 1,
    }


def test_language_ties_are_broken_alphabetically(spark):
    docs = to_dataframe(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert row_multiset(
        identify_languages(docs, fit_identifier(docs)), "lang_pred"
    ) == {("a",): 2}
