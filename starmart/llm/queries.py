"""Run each operator on a corpus folder with production settings, reporting one row per document.

A folder contains ``documents.parquet`` and, for quality scoring, ``labels.parquet``. Large results
are reported as digests so that runs can be compared. Files and models are written to scratch space;
call the operators directly to persist them.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    substring,
    to_json,
    transform,
)

from starmart.llm import bpe
from starmart.llm.corpus import read_table, row_key, text_or_empty
from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.language_id import fit_identifier, identify_languages
from starmart.llm.language_model import train_and_score
from starmart.llm.mixing import mix_sources
from starmart.llm.quality import fit_classifier, score_quality
from starmart.llm.simhash import find_near_duplicates
from starmart.llm.substring_dedup import remove_repeated_passages
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SIMHASH = {"shingle_words": 3, "max_distance": 2}
MIX = {"weights": (5, 2, 1), "volume": 1.5, "max_epochs": 2}


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_file_checksums(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token files, read them back and checksum each document."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(read_table(spark, folder), output_dir, tokenizer_file, end_id=0)
    tokens = read_token_files(spark, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    docs = read_table(spark, folder)
    digests = docs.select(
        row_key(), _sha256(text_or_empty()).alias("text_sha256")
    ).distinct()
    return find_exact_duplicates(docs).join(digests, "row").drop("row")


def trigram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on 6/7 of the corpus."""
    return train_and_score(
        read_table(spark, folder), ~_in_fold(2, 7), new_scratch_path(spark, "model")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality classifier trained on 2/3 of the labels."""
    docs = read_table(spark, folder)
    labels = read_table(spark, folder, "labels")
    train_labels = labels.filter(~_in_fold(1, 3)).select(
        "doc_id", col("quality").alias("label")
    )
    scored = score_quality(docs, fit_classifier(docs, train_labels))
    return scored.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def bpe_round_trips(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's BPE token ids and of the decoded bytes."""
    return encoded_with_digests(read_table(spark, folder), tokenizer_dir).drop("ids")


def encoded_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE ``ids``, token count, and digests of the ids and decoded bytes."""
    ranks = bpe.load_ranks(tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.encode_documents(docs, ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(_comma_separated(col("ids"))).alias("ids_sha256"),
        _sha256(bpe.decode_ids(col("ids"), ranks)).alias("decoded_sha256"),
        "ids",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word spans seen in an earlier document, and report word counts and text digests."""
    deduped = remove_repeated_passages(read_table(spark, folder), window=13)
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(col("text")).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Two documents are connected if their fingerprints are within Hamming distance 2.
    """
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = find_near_duplicates(read_table(spark, folder), **SIMHASH)
    return groups.select("doc_id", fingerprint_hex, "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words are sampled from each document for a mix 1.5 times the corpus size."""
    mix = mix_sources(read_table(spark, folder), **MIX)
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 4/5 of the corpus."""
    docs = read_table(spark, folder)
    predictions = identify_languages(docs, fit_identifier(docs.filter(~_in_fold(0, 5))))
    return predictions.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), *predictions.columns[1:]
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given holdout fold. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _sha256(value: Column) -> Column:
    return sha2(value.cast("binary"), 256)


def _comma_separated(numbers: Column) -> Column:
    """Join numbers with commas via JSON, which is several times faster than casting and joining."""
    wrapped = transform(array(to_json(numbers).cast("binary")), _strip_brackets)
    return wrapped[0]


def _strip_brackets(value: Column) -> Column:
    return substring(value, 2, length(value) - 2)
