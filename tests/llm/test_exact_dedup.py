"""Tests for block-based exact deduplication."""

from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from starmart.llm import queries
from starmart.llm.exact_dedup import find_exact_duplicates
from tests.compare import assert_same_table
from tests.llm.corpora import to_dataframe, run_reference_sql, read_documents


def test_duplicate_groups_match_reference_sql(spark, corpus):
    expected = run_reference_sql("exact_copies", read_documents(corpus))
    assert_same_table(queries.exact_copies(spark, corpus).toArrow(), expected)


@pytest.mark.parametrize("digests", [2**62, 2])
def test_distinguishes_texts_with_shared_blocks(
    spark, as_if_large, monkeypatch, digests
):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: original_xxhash64(*columns) % digests
    )
    texts = [
        "".join(letters) for size in range(8) for letters in product("ab", repeat=size)
    ]
    groups = find_exact_duplicates(
        to_dataframe(spark, list(enumerate(texts * 2))), block_bytes=2
    )
    actual = sorted(tuple(row) for row in groups.drop("row").collect())
    num_texts = len(texts)
    assert actual == [
        (n, num_texts + n % num_texts, 2, n >= num_texts) for n in range(2 * num_texts)
    ]
