"""Tests for bottom-k MinHash sketches, using exact shingle sets as the reference."""

import pytest
from pyspark.sql.functions import col, lit

from starmart.llm import fingerprints as prints
from starmart.llm.corpus import read_table
from tests.llm.corpora import random_text, read_texts, words_of


def shingles(text):
    words = words_of(text or "")
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def collect_estimates(spark, pairs):
    texts = spark.createDataFrame(pairs, "a string, b string")
    a, b = col("a"), col("b")
    sketches = texts.select(
        prints.minhash_sketch(a).alias("a"), prints.minhash_sketch(b).alias("b")
    )
    rows = sketches.select(
        prints.estimate_jaccard(a, b), prints.estimate_containment(a, b)
    ).collect()
    return list(map(tuple, rows))


def test_sketches_estimate_distinct_shingle_count(spark, corpus):
    sketches = read_table(spark, corpus).select(
        "text", prints.minhash_sketch(col("text")).alias("own")
    )
    sketch, hex_by_text = col("own"), {}
    rows = sketches.select(
        "text", prints.to_hex(sketch), prints.estimate_distinct_shingles(sketch)
    ).collect()
    assert len(rows) == len(read_texts(corpus))
    for text, sketch_hex, estimate in rows:
        exact_count = len(shingles(text))
        assert len(sketch_hex) == 16 * min(exact_count, prints.SKETCH_SIZE)
        assert estimate == pytest.approx(
            exact_count, rel=0.35 * (exact_count >= prints.SKETCH_SIZE)
        )
        assert hex_by_text.setdefault(text or "", sketch_hex) == sketch_hex


def test_jaccard_and_containment_estimates_are_within_tolerance(spark):
    words = words_of(random_text(1, 3000))
    cases = [(size, size * shift // 5) for size in (60, 1000) for shift in range(6)]
    pairs = [
        (" ".join(words[:n]), " ".join(words[offset : offset + 2 * n]))
        for n, offset in cases
    ]
    for pair, estimates in zip(pairs, collect_estimates(spark, pairs)):
        a, b = map(shingles, pair)
        tolerance = 0.15 if len(b) >= prints.SKETCH_SIZE else 1e-12
        assert estimates == pytest.approx(
            (len(a & b) / len(a | b), len(a & b) / len(a)), abs=tolerance
        )


def test_estimates_for_empty_and_short_texts(spark):
    pairs = [(None, " "), ("", "a b"), ("a b", None), ("a  b", "a\nb"), ("a b", "b a")]
    assert collect_estimates(spark, pairs) == [(1, 1), (0, 1), (0, 0), (1, 1), (0, 0)]


def test_merged_sketches_of_overlapping_chunks_match_full_text(spark, as_if_large):
    words = words_of(random_text(2, 2000))
    rows = [
        ("parts", " ".join(words[start : start + 104])) for start in range(0, 2000, 100)
    ]
    rows += [("whole", " ".join(words)), (None, None)]
    chunks = spark.createDataFrame(rows, "book string, text string")
    sketches = chunks.withColumn("sketch", prints.minhash_sketch(col("text")))
    merged = dict(prints.merge_sketches_by_group(sketches, "book", "sketch").collect())
    halves = (
        prints.minhash_sketch(lit(" ".join(half)))
        for half in (words[:904], words[900:])
    )
    merged_halves = spark.range(1).select(prints.merge_sketches(*halves)).first()[0]
    assert merged == {"parts": merged_halves, "whole": merged_halves, None: []}
