"""Replay quarantined order lines and payments after manual correction."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from starmart.operators.cleaning import filter_accepted_rows, deduplicate
from starmart.operators.facts import build_fact_payments, build_fact_sales
from starmart.operators.frames import union_all
from starmart.plans.batches import get_completed_batches, received_before
from starmart.plans.etl import ensure_mart
from starmart.plans.mart import (
    FACT_AMOUNT_COLUMNS,
    SOURCE_BY_TABLE,
    MART_JOB,
    read_dimensions,
    extend_time_dimension,
)
from starmart.plans.validation import publish_checked
from starmart.rules import (
    TRANSACTION_RULES,
    CleanSource,
    rejects_table,
    replayed_table_name,
)
from starmart.schemas import EXTRACTS, DIMENSION_TABLE_BY_KEY
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.extracts import Source
from starmart.sources.layer import Layer, TableFiles
from starmart.sources.merging import (
    append_rows,
    lookup_join_null_safe,
    filter_by_batch_ids,
    read_file_diff,
)

CORRECTION_FEEDS = {
    "fact_sales": "line_correction",
    "fact_payments": "payment_correction",
}
REPLAY_CUTOFFS = (date(2025, 1, 1),)


def replay_rejects(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoffs: Sequence[date] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Move corrected order lines and payments from quarantine into the fact tables exactly once.

    Each correction includes a full copy of the rejected row. The earliest received correction that
    passes validation is loaded and persists across later full loads. Corrections are replayed in
    batches split at ``cutoffs``. If the target has no mart yet, the full ETL job runs first.

    Returns every row that was ever quarantined, with its ``status``: 'loaded', with its keys and
    amount; 'refused' if its corrections are invalid; or 'waiting'. Idempotent.
    """
    mart = ensure_mart(spark, source, target)
    clean = CleanSource.for_mart(source, mart)
    corrections = {fact: clean.raw(feed) for fact, feed in CORRECTION_FEEDS.items()}
    cutoff_filters = [lit(False), *map(received_before, sorted(cutoffs)), lit(True)]
    for before_start, before_end in zip(cutoff_filters, cutoff_filters[1:]):
        batch = {
            fact: df.filter(before_end & ~before_start)
            for fact, df in corrections.items()
        }
        replay_batch(mart, clean, batch)
    report = union_all(
        _get_replay_outcomes(mart, fact, df) for fact, df in corrections.items()
    )
    leading_columns = ("table_name", "received_at", "status", "src_seq", "record_id")
    return report.select(*leading_columns, *DIMENSION_TABLE_BY_KEY, "amount")


def replay_batch(
    mart: Layer, clean: CleanSource, corrections: Mapping[str, DataFrame]
) -> None:
    """Apply each fact's corrections, then publish fact and quarantine tables if they reconcile."""
    writers = {
        f: partial(_write_replayed_rows, mart, clean, f, df)
        for f, df in corrections.items()
    }
    results = run_concurrently(mart.spark, writers).values()
    tables = extend_time_dimension(
        mart, {name: files for result in results for name, files in result.items()}
    )
    replayed = {
        SOURCE_BY_TABLE[fact]: read_file_diff(
            mart.preview(tables), mart, replayed_table_name(SOURCE_BY_TABLE[fact])
        )
        for fact in corrections
    }
    corrected_rows = {feed: df.select("corrected.*") for feed, df in replayed.items()}
    original_rows = {feed: df.select("original.*") for feed, df in replayed.items()}
    publish_checked(mart, tables, corrected_rows, original_rows)


def _write_replayed_rows(
    mart: Layer, clean: CleanSource, fact: str, corrections: DataFrame
) -> dict[str, TableFiles]:
    """Append corrected rows to the fact table and replay log, and remove them from quarantine."""
    feed = SOURCE_BY_TABLE[fact]
    quarantine_table = rejects_table(feed)
    log_table = replayed_table_name(feed)
    columns = EXTRACTS[feed].names
    first_valid = _select_first_valid_corrections(corrections, feed)
    joined = materialize(
        lookup_join_null_safe(mart.read(quarantine_table), first_valid, columns)
    )
    corrected = col("values").withField("received_at", col("received_at"))
    replayed = (
        joined.filter("values IS NOT NULL")
        .select(
            struct(*columns).alias("original"), corrected.alias("corrected"), "src_seq"
        )
        .select("*", "corrected.*")
    )
    fact_rows = materialize(
        _build_fact_rows(mart, fact, clean.under_surviving_ids(replayed))
    )
    writers = {
        fact: partial(append_rows, mart, fact, fact_rows),
        log_table: partial(append_rows, mart, log_table, fact_rows),
        quarantine_table: partial(
            mart.rewrite, quarantine_table, joined.filter("values IS NULL")
        ),
    }
    return run_concurrently(mart.spark, writers)


def _select_first_valid_corrections(corrections: DataFrame, feed: str) -> DataFrame:
    """Return each row's original columns with the ``values`` of its first valid correction."""
    columns = EXTRACTS[feed].names
    valid = filter_accepted_rows(corrections, TRANSACTION_RULES[feed])
    first_valid = deduplicate(
        valid, [f"old_{c}" for c in columns], ["received_at", desc("src_seq")]
    )
    values = struct(*[column for column in columns if column != "received_at"])
    return first_valid.select(
        *_original_columns(feed), values.alias("values"), "src_seq"
    )


def _original_columns(feed: str) -> list[Column]:
    return [col(f"old_{column}").alias(column) for column in EXTRACTS[feed].names]


def _build_fact_rows(mart: Layer, fact: str, df: DataFrame) -> DataFrame:
    dims = read_dimensions(mart)
    lineage_columns = ["original", "corrected", "src_seq"]
    if fact == "fact_payments":
        return build_fact_payments(df, dims, lineage_columns)
    order_keys = filter_by_batch_ids(df, mart.read("order_keys"), "order_id")
    return build_fact_sales(
        df, order_keys, dims, get_completed_batches(mart, MART_JOB)[0], lineage_columns
    )


def _get_replay_outcomes(mart: Layer, fact: str, corrections: DataFrame) -> DataFrame:
    feed = SOURCE_BY_TABLE[fact]
    columns = EXTRACTS[feed].names
    replay_log = mart.read(replayed_table_name(feed))
    loaded = replay_log.select(
        "original.received_at",
        lit("loaded").alias("status"),
        "src_seq",
        col(columns[0]).alias("record_id"),
        *[key for key in DIMENSION_TABLE_BY_KEY if key in replay_log.columns],
        col(FACT_AMOUNT_COLUMNS[fact]).alias("amount"),
    )
    attempted = corrections.select(
        *_original_columns(feed), lit("refused").alias("status")
    ).distinct()
    quarantined = lookup_join_null_safe(
        mart.read(rejects_table(feed)), attempted, columns
    )
    quarantined = quarantined.select(
        "received_at", coalesce("status", lit("waiting")).alias("status")
    )
    return union_all([loaded, quarantined]).withColumn("table_name", lit(fact))
