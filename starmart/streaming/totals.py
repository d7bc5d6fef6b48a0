"""Running totals. No watermark is used, because sales and payments count however late they arrive.

Totals that need order headers are aggregated incrementally in the target table. A stream-static
join would shuffle every header for each batch, and could not salt a hot order. Instead, the stream
writes the cleaned master data once, along with the headers range-partitioned by order id. Each batch
reads only the ranges that contain its orders, and then runs the same code as the reports.
"""

from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.money import money_sum
from starmart.operators.cleaning import filter_accepted_rows
from starmart.operators.frames import union_all
from starmart.operators.sizing import estimate_size_bytes
from starmart.reports.receivables import account_totals
from starmart.reports.star import ExtractStar, Star, line_measures, summed_measures
from starmart.rules import PAYMENT_RULES, CleanSource
from starmart.scratch import cached
from starmart.session import run_concurrently
from starmart.sources.extracts import Source
from starmart.sources.layer import Layer, TableFiles
from starmart.sources.merging import (
    read_current_rows,
    filter_by_batch_ids,
    supersede_rows,
)
from starmart.streaming.sink import Sink, upsert_groups

DAILY_SALES = "daily_category_sales"
BALANCES = "customer_balance"
PAYMENT_WINDOWS = "payment_window"

_HEADERS = "lookup_headers"
# Maps each cleaned view that a stream may store as a lookup to its source master table.
_MASTERS = {
    "customers": "src_customer",
    "products": "src_product",
    "categories": "src_category",
}


def track_daily_category_sales(
    lines: DataFrame, source: Source, sink: Sink
) -> StreamingQuery:
    """Maintain line count, units and revenue by order date and category, using static ``source``."""
    keys = ["order_date", "category_id", "year"]
    _refresh_lookups(
        Layer(lines.sparkSession, sink.root), source, "products", "categories"
    )

    def merge_totals(updates: DataFrame, existing: DataFrame) -> DataFrame:
        return updates.unionByName(existing).groupBy(*keys).agg(*summed_measures())

    def write_batch(layer: Layer, batch: DataFrame) -> dict[str, TableFiles]:
        star = _build_batch_star(layer, batch)
        sales = star.with_product(star.sales, "category_id").withColumnRenamed(
            "date", "order_date"
        )
        updates = sales.groupBy(*keys).agg(*line_measures())
        return {
            DAILY_SALES: upsert_groups(
                layer, DAILY_SALES, updates, keys, "year", merge_totals
            )
        }

    return sink.start(lines, write_batch)


def track_customer_balances(
    lines: DataFrame, payments: DataFrame, source: Source, sink: Sink
) -> StreamingQuery:
    """Maintain each known customer's revenue, payments, balance and over-credit-limit flag.

    Each batch appends a new row version for its customers without rewriting other rows.
    """
    _refresh_lookups(Layer(lines.sparkSession, sink.root), source, "customers")

    def write_batch(layer: Layer, batch: DataFrame) -> dict[str, TableFiles]:
        star = _build_batch_star(layer, batch)
        totals = account_totals(star).join(star.customers, "customer_key")
        with cached(
            totals.select("customer_id", "revenue", "paid", "credit_limit")
        ) as updates:
            existing = (
                [read_current_rows(layer, BALANCES, updates)]
                if BALANCES in layer
                else []
            )
            balances = (
                union_all([updates, *(df.drop("credit_limit") for df in existing)])
                .groupBy("customer_id")
                .agg(
                    money_sum("revenue").alias("revenue"),
                    money_sum("paid").alias("paid"),
                    F.max("credit_limit").alias("credit_limit"),
                )
                .withColumn("balance", col("revenue") - col("paid"))
                .withColumn("over_limit", expr("(balance > credit_limit) IS TRUE"))
            )
            return {BALANCES: supersede_rows(layer, BALANCES, balances, "customer_id")}

    return sink.start(union_all([lines, payments]), write_batch)


def track_payment_windows(
    payments: DataFrame, sink: Sink, days: int = 7, grace_days: int = 14
) -> StreamingQuery:
    """Maintain totals over payment date windows that are ``days`` long and slide by one day.

    A payment received more than ``grace_days`` after its date counts only toward ``late_count``.
    The state has one row per calendar day.
    """
    is_late = datediff(to_date("received_at"), "payment_date") > grace_days
    windows = (
        filter_accepted_rows(payments, PAYMENT_RULES)
        .withColumn("days_in", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_sub("payment_date", "days_in").alias("window_start"))
        .agg(
            count_if(~is_late).alias("payment_count"),
            money_sum(when(~is_late, col("amount"))).alias("paid"),
            count_if(is_late).alias("late_count"),
        )
        .withColumn("year", year("window_start"))
    )
    return sink.upsert(windows, PAYMENT_WINDOWS, ["window_start"], partition_by="year")


def _refresh_lookups(layer: Layer, source: Source, *views: str) -> None:
    """Write the headers and cleaned ``views`` as lookups, unless the source files are unchanged."""
    clean_source = CleanSource(layer.spark, source)
    source_tables = map(clean_source.raw, ["order_header", *map(_MASTERS.get, views)])
    file_stats = [
        (sorted(df.inputFiles()), estimate_size_bytes(df)) for df in source_tables
    ]
    fingerprint = sha256(repr(file_stats).encode()).hexdigest()
    if isinstance(source, (str, Layer)) and layer.notes.get("lookups") == fingerprint:
        return
    headers = clean_source.raw("order_header").repartitionByRange("order_id", "src_seq")
    writes = {
        f"lookup_{v}": partial(layer.write, f"lookup_{v}", getattr(clean_source, v))
        for v in views
    }
    writes[_HEADERS] = partial(layer.write, _HEADERS, headers, cluster_by="order_id")
    layer.publish(run_concurrently(layer.spark, writes), lookups=fingerprint)


def _build_batch_star(layer: Layer, batch: DataFrame) -> Star:
    """Build a star schema from one batch's lines and payments and the stored lookup tables."""
    headers = filter_by_batch_ids(batch, layer.read(_HEADERS), "order_id")
    # Lines have no payment_id and payments no order_id, so validation rules split a mixed batch.
    tables = {"order_header": headers, "order_line": batch, "payment": batch}
    clean_source = CleanSource(batch.sparkSession, tables)
    for view in _MASTERS:
        if f"lookup_{view}" in layer:
            setattr(clean_source, view, layer.read(f"lookup_{view}"))
    return ExtractStar(clean_source)
