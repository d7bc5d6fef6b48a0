"""Ingestion streams that stage order lines and deduplicate payments."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.money import line_value, money_sum
from starmart.operators.cleaning import split_rejects
from starmart.operators.frames import union_all
from starmart.rules import LINE_RULES, PAYMENT_RULES, rejects_table
from starmart.schemas import PAYMENT_EXPORT
from starmart.session import run_concurrently
from starmart.sources.layer import Layer, TableFiles
from starmart.sources.merging import (
    append_rows,
    filter_by_batch_ids,
    collect_partition_values,
    anti_join_null_safe,
)
from starmart.streaming.sink import Sink

UNIQUE_PAYMENTS = "unique_payment"


def stage_order_lines(lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Append valid lines unchanged to ``order_line`` and quarantine the rest with a reason."""

    def write_batch(layer: Layer, batch: DataFrame) -> dict[str, TableFiles]:
        outputs = zip(
            ("order_line", rejects_table("order_line")),
            split_rejects(batch, LINE_RULES),
        )
        writes = {name: partial(append_rows, layer, name, df) for name, df in outputs}
        return run_concurrently(layer.spark, writes)

    return sink.start(lines, write_batch)


def arrival_report(staging: Layer) -> DataFrame:
    """Return the count and value of streamed lines by received date and status, for monitoring."""
    lines = union_all(
        staging.read(name) for name in ("order_line", rejects_table("order_line"))
    )
    status = coalesce("reject_reason", lit("accepted")).alias("status")
    return lines.groupBy(to_date("received_at").alias("received_date"), status).agg(
        count("*").alias("row_count"), money_sum(line_value()).alias("total")
    )


def deduplicate_payments(payments: DataFrame, sink: Sink) -> StreamingQuery:
    """Deduplicate an at-least-once payment feed and append new payments to ``unique_payment``.

    Duplicates share the same id, customer, date and amount. They may arrive months apart, so no
    watermark could safely evict state. Each batch is instead anti-joined against the target table,
    reading only the payment id ranges and year partitions that the batch covers.
    """

    def write_batch(layer: Layer, batch: DataFrame) -> dict[str, TableFiles]:
        accepted, rejected = split_rejects(batch, PAYMENT_RULES)
        quarantine_table = rejects_table("payment")
        writes = {
            UNIQUE_PAYMENTS: partial(_append_first_deliveries, layer, accepted),
            quarantine_table: partial(append_rows, layer, quarantine_table, rejected),
        }
        return run_concurrently(layer.spark, writes)

    return sink.start(payments, write_batch)


def _append_first_deliveries(layer: Layer, payments: DataFrame) -> TableFiles:
    year = F.year("payment_date").alias("year")
    new_payments = payments.select(*PAYMENT_EXPORT.names, year).distinct()
    if UNIQUE_PAYMENTS in layer:
        existing = layer.read(UNIQUE_PAYMENTS, collect_partition_values(payments, year))
        new_payments = anti_join_null_safe(
            new_payments,
            filter_by_batch_ids(payments, existing, "payment_id"),
            new_payments.columns,
        )
    return append_rows(layer, UNIQUE_PAYMENTS, new_payments, "year", "payment_id")
