"""Run a streaming job on the feeds in a landing directory."""

from inspect import signature

from pyspark.sql import SparkSession

from starmart.sources.extracts import Source
from starmart.streaming import dimensions, orders, staging, totals
from starmart.streaming.feeds import read_feed
from starmart.streaming.sink import Sink

# Stream name -> (job, input feeds, whether the job also needs the static source tables).
STREAMS = {
    "staging": (staging.stage_order_lines, ["order_line"], False),
    "unique-payments": (staging.deduplicate_payments, ["payment"], False),
    "daily-sales": (totals.track_daily_category_sales, ["order_line"], True),
    "balances": (totals.track_customer_balances, ["order_line", "payment"], True),
    "payment-windows": (totals.track_payment_windows, ["payment"], False),
    "order-matching": (
        orders.match_lines_to_headers,
        ["order_line", "order_header"],
        False,
    ),
    "order-runs": (orders.close_order_runs, ["order_line"], False),
    "products": (dimensions.maintain_products, ["product_update"], True),
    "customer-history": (
        dimensions.maintain_customer_history,
        ["customer_update"],
        True,
    ),
}


def run_stream(
    spark: SparkSession,
    name: str,
    landing: str,
    target: str,
    source: Source | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    disorder: str = orders.WATERMARK_DELAY,
    salts: int = orders.NUM_SALTS,
) -> None:
    """Run a stream over the Parquet files that arrive in ``<landing>/<table>``.

    The streams are staging, unique-payments, payment-windows, order-matching and order-runs, and,
    given a ``source`` of static tables, daily-sales, balances, products and customer-history. With
    a trigger ``interval`` such as "1 minute" the stream keeps running; without one it processes the
    available data and returns. The two order streams use ``disorder`` as the watermark delay and
    write late rows to ``late_order_line`` and ``late_order_header``. In order-matching, an order
    that is a hot key in a batch is salted more than ``salts`` ways.
    """
    if name not in STREAMS:
        raise ValueError(f"there is no stream {name}; choose from {', '.join(STREAMS)}")
    job, tables, needs_source = STREAMS[name]
    if needs_source and source is None:
        raise ValueError(f"the stream {name} needs a source")
    feeds = [read_feed(spark, landing, table, files_per_batch) for table in tables]
    source_args = [source] if needs_source else []
    all_options = {"disorder": disorder, "salts": salts}
    options = {
        key: value
        for key, value in all_options.items()
        if key in signature(job).parameters
    }
    job(*feeds, *source_args, Sink(target, interval), **options).awaitTermination()
