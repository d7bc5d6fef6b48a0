"""Incremental batch loads that keep a mart's fact tables up to date without a full rebuild.

The ``order_keys`` table stores each order's latest sequence number with its customer and date keys.
It is used to key lines whose header arrived earlier, and to distinguish corrections from stale,
out-of-order headers.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from starmart.errors import ConflictError
from starmart.operators.cleaning import split_rejects
from starmart.operators.facts import (
    build_fact_payments,
    build_fact_sales,
    resolve_order_keys,
    with_date_keys,
)
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join
from starmart.operators.key_filter import KeyFilter
from starmart.plans.batches import (
    BACKFILL_CUTOFFS,
    Batch,
    get_pending_batches,
    progress_table_name,
)
from starmart.plans.mart import (
    FACT_FEEDS,
    MART_JOB,
    SALES_DIMENSIONS,
    MartLoad,
    add_days,
    create_facts,
    open_mart,
    read_dimensions,
)
from starmart.plans.validation import publish_checked
from starmart.rules import TRANSACTION_RULES, get_latest_headers, rejects_table
from starmart.schemas import FACT_SALES, FACT_TABLES, ORDER_KEYS
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.extracts import Source
from starmart.sources.layer import Layer, TableFiles
from starmart.sources.merging import (
    Partitions,
    append_rows,
    collect_file_paths,
    filter_by_batch_ids,
    replace_files,
    replace_rows,
    read_for_rewrite,
    with_file_path,
)

_HEADER_COLUMNS = ("customer_id", "customer_sk", "date_sk", "year")


def update_mart(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoffs: Sequence[date] = (),
) -> DataFrame:
    """Incrementally merge new headers, lines and payments into both fact tables.

    Run it whenever rows arrive, between full loads or instead of them. The rows are loaded in
    batches that end at the ``cutoffs``. Returns the validation report of the last batch.
    """
    mart = _load_pending_batches(source, open_mart(spark, target), FACT_TABLES, cutoffs)
    return mart.read("validation_report")


def update_fact_sales(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoffs: Sequence[date] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Incrementally merge new headers and lines into the sales fact table.

    Missing dimensions are loaded first, then the rows in batches that end at the ``cutoffs``.
    Returns the fact table, where ``last_batch`` is the batch that last changed each row.
    """
    mart = _load_pending_batches(
        source, open_mart(spark, target), ["fact_sales"], cutoffs
    )
    return mart.read("fact_sales").select(*FACT_SALES.names, "last_batch")


def load_batch(mart: Layer, batch: Batch) -> None:
    """Merge one batch into the facts and the time dimension, and publish it if validation passes.

    New rows are appended as new files. An existing file is rewritten only if it contains lines
    whose header the batch inserts or updates. Reloading a batch is a no-op.
    """
    if batch.is_loaded(mart):
        return
    # Materialize the batch's rows so that the many steps using them do not each rescan the feed.
    materialize_tasks = {
        feed: partial(materialize, df) for feed, df in batch.rows.items()
    }
    incoming = run_concurrently(mart.spark, materialize_tasks)
    writes = batch.progress_writes(mart)
    accepted = {}
    date_sources = []
    for feed, df in incoming.items():
        accepted[feed], rejected = split_rejects(df, TRANSACTION_RULES[feed])
        writes[rejects_table(feed)] = partial(
            append_rows, mart, rejects_table(feed), rejected
        )
    if "order_line" in accepted:
        changed = materialize(_get_changed_orders(mart, accepted["order_header"]))
        writes |= _plan_sales_writes(
            mart, batch.number, changed, accepted["order_line"]
        )
        date_sources.append(changed)
    if "payment" in accepted:
        payments = build_fact_payments(accepted["payment"], read_dimensions(mart))
        writes["fact_payments"] = partial(append_rows, mart, "fact_payments", payments)
        date_sources.append(with_date_keys(accepted["payment"], "payment_date"))
    writes["dim_time"] = partial(add_days, mart, date_sources)
    publish_checked(
        mart, run_concurrently(mart.spark, writes), incoming, **batch.notes(mart)
    )


def _load_pending_batches(
    source: Source, mart: Layer, fact_tables: Collection[str], cutoffs: Sequence[date]
) -> Layer:
    load = MartLoad(source, mart)
    if not all(map(mart.is_loaded, SALES_DIMENSIONS)):
        load.ensure_dimensions(SALES_DIMENSIONS)
        load.publish()
    for fact in fact_tables:
        if (
            mart.is_loaded(fact)
            and progress_table_name(MART_JOB, FACT_FEEDS[fact][0]) not in mart
        ):
            raise ConflictError(
                f"{mart.root} has no record of what {fact} holds; load it anew"
            )
    feeds = {
        feed: load.clean.raw(feed) for fact in fact_tables for feed in FACT_FEEDS[fact]
    }
    for batch in get_pending_batches(
        create_facts(mart, fact_tables), MART_JOB, feeds, cutoffs
    ):
        load_batch(mart, batch)
    return mart


def _plan_sales_writes(
    mart: Layer, number: int, changed: DataFrame, lines: DataFrame
) -> dict[str, Callable[[], TableFiles]]:
    old_locations = changed.select("old_year", "file").distinct().collect()
    old_years = {year for year, _ in old_locations}
    stale_files = {file for _, file in old_locations if file}
    changed = changed.select(*ORDER_KEYS.names)
    return {
        "fact_sales": partial(_merge_sales, mart, number, lines, changed, old_years),
        "order_keys": partial(
            replace_rows, mart, "order_keys", changed, ["order_id"], stale_files
        ),
    }


def _get_changed_orders(mart: Layer, headers: DataFrame) -> DataFrame:
    """Resolve keys for new or updated orders. ``old_year`` is their lines' current partition."""
    existing = filter_by_batch_ids(
        headers, with_file_path(mart.scan("order_keys")), "order_id"
    ).select(
        "order_id",
        "file",
        col("src_seq").alias("old_seq"),
        col("year").alias("old_year"),
    )
    changed = (
        get_latest_headers(headers)
        .join(existing, "order_id", "left")
        .filter("old_seq IS NULL OR src_seq > old_seq")
    )
    return resolve_order_keys(
        changed, mart.read("dim_customer"), headers, keep=["file", "old_year"]
    )


def _merge_sales(
    mart: Layer,
    number: int,
    lines: DataFrame,
    changed: DataFrame,
    old_years: Partitions,
) -> TableFiles:
    """Append the new lines, and rewrite the files that contain lines of ``changed`` orders."""
    existing_orders = filter_by_batch_ids(lines, mart.read("order_keys"), "order_id")
    orders = existing_orders.join(changed, "order_id", "anti").unionByName(changed)
    sales = build_fact_sales(lines, orders, read_dimensions(mart), number)

    candidates = with_file_path(mart.read("fact_sales", old_years))
    matched_lines = materialize(
        filter_by_batch_ids(changed, candidates, "order_id").select("order_id", "file")
    )
    stale_files = collect_file_paths(matched_lines)
    if stale_files:
        new_keys = struct(*_HEADER_COLUMNS, lit(number).alias("last_batch"))
        order_filter = KeyFilter(matched_lines, ["order_id"])
        corrections, _ = order_filter.split(
            changed.select("order_id", new_keys.alias("_new"))
        )
        column_updates = {
            name: when(isnull("_new"), col(name)).otherwise(col(f"_new.{name}"))
            for name in (*_HEADER_COLUMNS, "last_batch")
        }
        affected, unaffected = order_filter.split(
            read_for_rewrite(mart, "fact_sales", stale_files)
        )
        joined = lookup_join(affected, corrections, "order_id", census=matched_lines)
        sales = union_all(
            [sales, unaffected, joined.withColumns(column_updates).drop("_new")]
        )
    return replace_files(mart, "fact_sales", sales, stale_files)
