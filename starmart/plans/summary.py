"""Build and incrementally refresh the monthly product sales summary table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, max_by, when, year

from starmart.functions.dates import month_start
from starmart.functions.money import line_value, money_sum
from starmart.operators.cleaning import filter_accepted_rows
from starmart.operators.facts import join_order_lines
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join
from starmart.operators.key_filter import KeyFilter
from starmart.operators.sizing import in_bounded_tasks
from starmart.plans.batches import Batch, get_pending_batches
from starmart.rules import HEADER_RULES, LINE_RULES, get_latest_headers
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.extracts import Source, extract_table
from starmart.sources.layer import Layer, open_layer
from starmart.sources.merging import (
    collect_file_paths,
    filter_by_batch_ids,
    collect_partition_values,
    replace_files,
    read_for_rewrite,
    with_file_path,
    anti_join_null_safe,
)

SUMMARY = "monthly_product_sales"
CHANGES = "monthly_product_sales_changes"
FIRST_CUTOFF = date(2025, 6, 15)

_GROUP_KEYS = ["month", "product_id"]


def build_summary(layer: Layer, batch: Batch) -> None:
    """Write the initial summary from the first batch of lines and headers, partitioned by year."""
    headers = get_latest_headers(batch.rows["order_header"])
    order_months = headers.select("order_id", month_start("order_date").alias("month"))
    summary = (
        join_order_lines(
            filter_accepted_rows(batch.rows["order_line"], LINE_RULES),
            order_months,
            bounded=True,
        )
        .groupBy(*_GROUP_KEYS)
        .agg(count("*").alias("line_count"), money_sum(line_value()).alias("revenue"))
        .transform(in_bounded_tasks, *_GROUP_KEYS)
        .withColumn("year", year("month"))
    )
    writers = batch.progress_writes(layer) | {
        SUMMARY: lambda: layer.write(SUMMARY, summary, "year")
    }
    layer.publish(run_concurrently(layer.spark, writers), **batch.notes(layer))


def refresh_summary(layer: Layer, batch: Batch) -> None:
    """Apply the next batch's deltas to the summary, rewriting only the affected files.

    Changed groups are also written to a separate changes table with their ``action``.
    """
    deltas = materialize(_compute_deltas(batch))
    key_filter = KeyFilter(deltas, _GROUP_KEYS)
    years = collect_partition_values(deltas, year("month"))
    existing, _ = key_filter.split(with_file_path(layer.read(SUMMARY, years)))
    changes_with_paths = materialize(_apply_deltas(deltas, existing))
    stale_files = collect_file_paths(changes_with_paths)
    changes = changes_with_paths.drop("file")
    upserts = changes.filter(col("action") != "deleted").withColumn(
        "year", year("month")
    )
    unchanged = _get_unchanged_groups(
        read_for_rewrite(layer, SUMMARY, stale_files), changes, key_filter
    )
    replacement_rows = unchanged.union(upserts.select(*unchanged.columns))
    writers = batch.progress_writes(layer) | {
        SUMMARY: lambda: replace_files(layer, SUMMARY, replacement_rows, stale_files),
        CHANGES: lambda: layer.write(CHANGES, changes),
    }
    layer.publish(run_concurrently(layer.spark, writers), **batch.notes(layer))


def refresh_sales_summary(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_cutoff: date = FIRST_CUTOFF,
) -> DataFrame:
    """Refresh the monthly product summary and return each group with the latest refresh's action.

    If the target has no summary, one is first built as of ``first_cutoff``. The ``action`` is
    'inserted', 'updated', 'deleted' (with measures of 0) or 'unchanged'. Idempotent.
    """
    layer = open_layer(spark, target)
    feeds = {
        name: extract_table(spark, source, name)
        for name in ("order_header", "order_line")
    }
    for batch in get_pending_batches(layer, "summary", feeds, [first_cutoff]):
        process_batch = refresh_summary if SUMMARY in layer else build_summary
        process_batch(layer, batch)
    summary = layer.read(SUMMARY).drop("year").withColumn("action", lit("unchanged"))
    if CHANGES not in layer:
        return summary
    changes = layer.read(CHANGES)
    return _get_unchanged_groups(
        summary, changes, KeyFilter(changes, _GROUP_KEYS)
    ).unionByName(changes)


def _get_unchanged_groups(
    summary: DataFrame, changes: DataFrame, key_filter: KeyFilter
) -> DataFrame:
    """Return the groups not in ``changes``, shuffling only candidates that pass ``key_filter``."""
    candidates, unaffected = key_filter.split(summary)
    return unaffected.unionByName(anti_join_null_safe(candidates, changes, _GROUP_KEYS))


def _compute_deltas(batch: Batch) -> DataFrame:
    """Compute per-group deltas from new lines and from old lines whose order changed month."""
    headers, lines = (
        batch.loaded_before[feed]
        .withColumn("is_old", lit(True))
        .unionByName(batch.rows[feed].withColumn("is_old", lit(False)))
        for feed in ("order_header", "order_line")
    )
    is_old, lines = col("is_old"), filter_accepted_rows(lines, LINE_RULES)
    batch_order_ids = union_all(
        df.filter(~is_old).select("order_id") for df in (headers, lines)
    )
    month = month_start("order_date")
    order_months = materialize(
        filter_by_batch_ids(batch_order_ids, headers.filter(is_old), "order_id")
        .unionByName(filter_accepted_rows(headers.filter(~is_old), HEADER_RULES))
        .groupBy("order_id")
        .agg(
            max_by(month, "src_seq").alias("month"),
            max_by(month, when(is_old, col("src_seq"))).alias("old_month"),
        )
    )
    new_lines = lookup_join(lines.filter(~is_old), order_months, "order_id").withColumn(
        "sign", lit(1)
    )
    month_changes = order_months.filter("NOT (month <=> old_month)")
    adjustments = lookup_join(
        lines.filter(is_old), month_changes, "order_id", "inner"
    ).selectExpr(
        "product_id",
        "quantity",
        "unit_price",
        "stack(2, old_month, -1, month, 1) AS (month, sign)",
    )
    return (
        adjustments.unionByName(new_lines.select(*adjustments.columns))
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("sign").alias("line_count"),
            money_sum(line_value() * col("sign")).alias("revenue"),
        )
        .filter("line_count != 0 OR revenue != 0")
    )


def _apply_deltas(deltas: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the updated measures and the action for each group that has a delta."""
    combined = union_all(
        [
            deltas.withColumn("is_delta", lit(True)),
            existing.withColumn("is_delta", lit(False)),
        ]
    )
    action = when(F.min("is_delta"), "inserted").when(
        F.sum("line_count") == 0, "deleted"
    )
    return (
        combined.groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("line_count").alias("line_count"),
            money_sum("revenue").alias("revenue"),
            when(F.max("is_delta"), action.otherwise("updated")).alias("action"),
            F.max("file").alias("file"),
        )
        .filter(isnotnull("action"))
    )
