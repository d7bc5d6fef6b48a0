"""Tests for mixing sources according to target weights."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from starmart.llm import queries
from starmart.llm.corpus import read_table
from starmart.llm.mixing import apply_mix, mix_sources
from tests.llm.corpora import to_dataframe, row_multiset, read_documents, words_of


def compute_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while weights:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 2 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 2 * sizes[source]
            )
    return targets


def test_sampled_source_sizes_are_within_tolerance_of_targets(spark, corpus):
    documents = read_documents(corpus).to_pylist()
    mix_rows = queries.source_mix(spark, corpus).collect()
    rows_by_source = defaultdict(list)
    assert Counter((row.doc_id, row.source, row.size) for row in mix_rows) == Counter(
        (row["doc_id"], row["source"], len(words_of(row["text"] or "")))
        for row in documents
    )
    for row in mix_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_targets(sizes).items():
        rows = rows_by_source[source]
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.copies - target // sizes[source] in (0, 1) and row.copies <= 2
            assert row.taken == row.copies * row.size


def test_mix_is_partition_independent_and_copy_counts_are_applied(spark, odd_corpus):
    docs_df = read_table(spark, odd_corpus)
    mix_df = mix_sources(docs_df, **queries.MIX)
    assert row_multiset(mix_df) == row_multiset(
        mix_sources(docs_df.repartition(7), **queries.MIX)
    )
    expected_copies = Counter(
        row.doc_id for row in mix_df.collect() for _ in range(row.copies)
    )
    assert (
        Counter(row.doc_id for row in apply_mix(docs_df, mix_df).collect())
        == expected_copies
    )


def test_sampling_prefers_high_quality_and_excludes_unweighted_sources(
    spark, as_if_large
):
    docs_df = to_dataframe(
        spark, [(n, "two words", None, "a" if n < 2000 else "b") for n in range(2500)]
    )
    quality = when(col("doc_id") % 2 == 0, 4).otherwise(1)
    mix_df = mix_sources(docs_df, {"a": 1}, volume=0.1, quality=quality)
    sampled_ids = [row.doc_id for row in mix_df.filter("copies > 0").collect()]
    assert len(sampled_ids) == 250 and max(sampled_ids) < 2000
    assert 0.7 < sum(doc_id % 2 == 0 for doc_id in sampled_ids) / 250 < 0.88


def test_sources_without_words_have_zero_target(spark):
    mix_df = mix_sources(
        to_dataframe(spark, [(1, None, None, "a"), (2, " ", None, None)]), **queries.MIX
    )
    assert row_multiset(mix_df, "source_size", "target", "taken") == {(0, 0.0, 0): 2}
