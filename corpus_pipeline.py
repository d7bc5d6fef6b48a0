"""Pipeline that turns raw documents into a deduplicated, mixed and tokenised training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the columns of ``documents``. Empty input produces empty output. See the
operator that each stage calls for how it handles nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.corpus import (
    DOCUMENT_COLUMNS,
    filter_kept_documents,
    read_table,
    text_or_empty,
)
from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.language_id import fit_identifier
from starmart.llm.mixing import apply_mix, mix_sources
from starmart.llm.queries import MIX, SIMHASH, encoded_with_digests
from starmart.llm.simhash import find_near_duplicates
from starmart.llm.storage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    prediction = fit_identifier(docs).classify(text_or_empty())
    return docs.select(*DOCUMENT_COLUMNS).filter(~prediction["rejected"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of identical texts, null and empty ones alike, keep one row: that with the largest id."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group, and drop duplicate rows."""
    return filter_kept_documents(docs, find_near_duplicates(docs, **SIMHASH))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mixing weights, emitting each document zero, one or two times."""
    return apply_mix(docs, mix_sources(docs, **MIX))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates, and add digests of the ids and decoded text."""
    return encoded_with_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared folder."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
