"""Tests for the corpus pipeline."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from starmart.llm.corpus import DOCUMENT_COLUMNS, read_table
from tests.llm.corpora import row_multiset, random_text, read_texts, write_corpus


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_returns_unmodified_subset_of_edge_case_documents(
    spark, odd_corpus, name
):
    docs_df = read_table(spark, odd_corpus)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus)
    row_counts = row_multiset(result_df)
    assert result_df.dtypes == docs_df.select(*DOCUMENT_COLUMNS).dtypes
    assert row_counts and set(row_counts) <= set(
        row_multiset(docs_df, *DOCUMENT_COLUMNS)
    )
    text_counts = Counter(text or "" for _, text, *_ in row_counts.elements())
    if name == "exact_dedup":
        assert text_counts == Counter({text for _, text in read_texts(odd_corpus)})
    if name == "simhash_near_dedup":
        assert max(text_counts.values()) == 1


def test_pipeline_applies_all_stages(spark, tmp_path):
    texts = {n: random_text(n, 300) for n in range(40)}
    texts |= {50: None, 51: "1 2 3", 52: texts[0], 53: texts[1].upper()}
    rows = [(doc_id, text, "en", "only") for doc_id, text in texts.items()]
    corpus_dir = write_corpus(
        tmp_path, [*rows, (54, random_text(1, 300, "de"), None, "only")]
    )
    result = corpus_pipeline.run(spark, corpus_dir).collect()
    copy_counts = Counter(row.doc_id for row in result)
    assert set(copy_counts) == {*range(1, 40), 52}
    assert Counter(copy_counts.values()) == {1: 20, 2: 20}
    for row in result:
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
