"""Maintain the payment register, which holds the latest received record for each payment."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, year

from starmart.operators.cleaning import split_rejects
from starmart.operators.frames import fields, union_all
from starmart.plans.batches import BACKFILL_CUTOFFS, Batch, get_pending_batches
from starmart.rules import PAYMENT_RULES, rejects_table
from starmart.schemas import PAYMENT_REGISTER
from starmart.scratch import checkpoint
from starmart.session import run_concurrently
from starmart.sources.extracts import Source, extract_table
from starmart.sources.layer import Layer, create_layer, open_layer
from starmart.sources.merging import (
    append_rows,
    collect_file_paths,
    filter_by_batch_ids,
    replace_rows,
    with_file_path,
)

REGISTER = "payment_register"
# Deduplication keeps the maximum record by these columns. A total order makes merges commutative.
_PRECEDENCE = ("received_at", "amount", "payment_date", "customer_id")


def merge_payments(layer: Layer, batch: Batch) -> None:
    """Upsert a batch of payments into the register. Idempotent and independent of batch order.

    New payments are appended as new files; only files containing redelivered ones are rewritten.
    """
    if batch.is_loaded(layer):
        return
    create_layer(layer, {REGISTER: PAYMENT_REGISTER}, "year", "payment_id")
    accepted, rejected = split_rejects(batch.rows["payment"], PAYMENT_RULES)
    existing = filter_by_batch_ids(
        accepted, with_file_path(layer.scan(REGISTER)), "payment_id"
    )
    latest_payments = checkpoint(
        union_all(
            [existing, accepted.withColumn("first_received_at", col("received_at"))]
        )
        .groupBy("payment_id")
        .agg(
            F.max(struct(*_PRECEDENCE)).alias("winner"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("file").alias("file"),
        )
        .select(
            "payment_id", *fields("winner", _PRECEDENCE), "first_received_at", "file"
        )
        .withColumn("year", year("payment_date"))
    )
    stale_files = collect_file_paths(latest_payments)
    quarantine_table = rejects_table("payment_delivery")
    writers = batch.progress_writes(layer) | {
        REGISTER: lambda: replace_rows(
            layer, REGISTER, latest_payments, ["payment_id"], stale_files
        ),
        quarantine_table: lambda: append_rows(layer, quarantine_table, rejected),
    }
    layer.publish(run_concurrently(layer.spark, writers), **batch.notes(layer))


def update_payment_register(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoffs: Sequence[date] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Upsert all pending payment batches and return the updated register."""
    payments = extract_table(spark, source, "payment")
    layer = open_layer(spark, target)
    for batch in get_pending_batches(layer, "register", {"payment": payments}, cutoffs):
        merge_payments(layer, batch)
    return layer.read(REGISTER).drop("year")
