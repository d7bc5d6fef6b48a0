"""Document fingerprints as bottom-k sketches: the k smallest hashes of a text's word shingles.

A sketch is an ascending array of distinct 63-bit hashes. It is a uniform sample of the shingles,
and all texts use the same hash function, so sketches can be compared and merged. A sketch with
fewer than k hashes covers every shingle of its text, and estimates from such sketches are exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from starmart.llm.arrays import concat_ranges, run_offsets, window_hashes
from starmart.llm.tasks import Columns, make_text_udf
from starmart.llm.words import Words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def minhash_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k MinHash sketch of a full text of any length.

    A text shorter than ``shingle_words`` is treated as one shingle. Null text and text without
    words produce an empty sketch. Duplicate shingles count once, and identical texts have
    identical sketches.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError("k must be at least 2, and shingle_words at least 1")
    return make_text_udf(_compute_sketches, (k, shingle_words), "hashes array<long>")(
        text
    )["hashes"]


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles.

    Merging the sketches of chunks that overlap by ``shingle_words - 1`` words yields the sketch of
    the full text.
    """
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by_group(
    df: DataFrame, group_col: str, sketch_col: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in ``sketch_col`` for each value of ``group_col``, including null.

    Spark keeps only the k smallest hashes in each task before the shuffle, so large groups are safe.
    """
    hashes = df.select(
        group_col, explode_outer(sketch_col).alias(sketch_col)
    ).distinct()
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(asc_nulls_last(sketch_col))
    )
    bottom_k = hashes.select(group_col, sketch_col, rank.alias("_rank")).filter(
        col("_rank") <= k
    )
    return bottom_k.groupBy(group_col).agg(
        sort_array(collect_list(sketch_col)).alias(sketch_col)
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both sketches are empty."""
    intersection_size = size(array_intersect(left, right))
    union_size = (
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - intersection_size
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also appear in ``reference``.

    Returns 1 if the query is empty, and null if the reference is so much larger that the sketches
    have no comparable hashes.
    """
    containment = try_divide(
        size(array_intersect(query, reference)),
        _count_comparable_hashes(query, reference, k),
    )
    return when(size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about 1 / sqrt(k)."""
    estimate = (k - 1) * 2.0**63 / (get(sketch, k - 1) + 1.0)
    return coalesce(estimate, size(sketch).cast("double"))


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))


def _count_comparable_hashes(sketch: Column, other: Column, k: int) -> Column:
    """Count the hashes in ``sketch`` that do not exceed the k-th hash of ``other``, if it has one."""
    return size(F.filter(sketch, lambda h: coalesce(h <= get(other, k - 1), lit(True))))


def _compute_sketches(texts: pa.Array, sizes: tuple[int, int]) -> Columns:
    (k, shingle_words), words = sizes, Words(texts)
    # Pad each text with zeros so that shingles do not cross document boundaries.
    starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(words) + shingle_words * len(texts), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    hashes = (window_hashes(padded, shingle_words) >> 1).view(np.int64)
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    sorted_hashes = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    return {
        "hashes": [
            doc_hashes[run_offsets(doc_hashes)[:-1][:k]] for doc_hashes in sorted_hashes
        ]
    }
