"""Tests for substring deduplication."""

import random

import pytest

from starmart.llm import queries
from starmart.llm.parcels import Sharding
from starmart.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_table
from tests.llm.corpora import (
    to_dataframe,
    run_reference_sql,
    random_text,
    read_documents,
    words_of,
)


def reference_substring_dedup(texts, window):
    seen = set()
    for words in map(words_of, texts):
        windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        duplicate_positions = {
            i + n for i, w in enumerate(windows) if w in seen for n in range(window)
        }
        seen.update(windows)
        yield " ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )


def test_repeated_passages_match_reference_sql(spark, corpus):
    expected = run_reference_sql("repeated_passages", read_documents(corpus))
    assert_same_table(queries.repeated_passages(spark, corpus).toArrow(), expected)


@pytest.mark.parametrize("window", [1, 6, 13])
def test_removes_duplicates_at_any_offset_across_shards(spark, as_if_large, window):
    rng = random.Random(window)
    texts = [random_text(n, 80) for n in range(60)]
    for i in range(300):
        source_words = words_of(rng.choice(texts))
        start = rng.randrange(20)
        passage = " ".join(source_words[start : start + window + rng.randint(-1, 2)])
        texts.append(
            f"{random_text(1000 + i, i % 9)} {passage} {random_text(-i, i % 4)}"
        )
    docs_df = to_dataframe(spark, list(enumerate(texts))).repartition(5)
    deduplicated_df = remove_repeated_passages(
        docs_df, window, Sharding(11, fan_out=3)
    ).orderBy("doc_id")
    assert [row.text for row in deduplicated_df.collect()] == list(
        reference_substring_dedup(texts, window)
    )


def test_long_duplicate_passage_is_merged_into_one_span(spark):
    passage = random_text(1, 100)
    docs_df = to_dataframe(spark, [(1, passage), (2, f"1 2 3 {passage} 4 {passage}")])
    (row,) = remove_repeated_passages(docs_df).filter("doc_id = 2").collect()
    assert ([tuple(span) for span in row.spans], row.text) == (
        [(3, 103), (104, 204)],
        "1 2 3 4",
    )
