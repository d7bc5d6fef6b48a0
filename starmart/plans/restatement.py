"""Restate customer history in a published mart and re-key the affected facts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starmart.functions.money import money_sum
from starmart.operators.facts import rekey_customers
from starmart.operators.frames import union_all
from starmart.operators.history import merge_states, restate_history
from starmart.operators.joins import lookup_join
from starmart.operators.key_filter import KeyFilter
from starmart.plans.etl import ensure_mart
from starmart.plans.mart import FACT_AMOUNT_COLUMNS, read_customer_states
from starmart.plans.validation import publish_checked
from starmart.rules import CleanSource
from starmart.schemas import CUSTOMER, CUSTOMER_STATES
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.extracts import Source
from starmart.sources.layer import Layer, TableFiles
from starmart.sources.merging import (
    collect_file_paths,
    replace_files,
    read_for_rewrite,
    with_file_path,
)

# Tables that reference a customer version by surrogate key.
_KEYED_TABLES = (*FACT_AMOUNT_COLUMNS, "fact_till_payments", "order_keys")


def restate_customer_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge ``customer_update`` into the history, including late-arriving and backdated changes.

    Retained versions keep their surrogate keys, and each sale and payment is re-keyed to the
    version now valid on its date. If the target has no mart, one is first built from the extracts
    alone. Returns the re-keyed row count and amount per fact, old key and new key. Idempotent.
    """
    mart = ensure_mart(spark, source, target)
    changes = CleanSource.for_mart(source, mart).customer_changes
    changed_rows = restate(
        mart, merge_states([read_customer_states(mart), changes], CUSTOMER)
    )
    totals = union_all(
        changed_rows[fact]
        .groupBy(lit(fact).alias("table_name"), "old_customer_sk", "customer_sk")
        .agg(count("*").alias("row_count"), money_sum(amount_column).alias("total"))
        for fact, amount_column in FACT_AMOUNT_COLUMNS.items()
    )
    return totals.join(mart.read(CUSTOMER.table), "customer_sk").select(
        *totals.columns[:3], "customer_id", "valid_from", "row_count", "total"
    )


def restate(
    mart: Layer,
    states: DataFrame,
    merges: DataFrame | None = None,
    **extra_tables: DataFrame
) -> dict[str, DataFrame]:
    """Publish the history derived from ``states``, the re-keyed facts and any ``extra_tables``.

    The facts of each ``customer_id`` in ``merges`` are reassigned to its ``survivor_id``. Only
    files containing changed keys are rewritten, and facts of unaffected customers are copied
    without a shuffle. Returns the rows whose key changed, by table, with their ``old_customer_sk``.
    """
    existing_dim = mart.read(CUSTOMER.table)
    tables = mart.write_all({CUSTOMER_STATES: states, **extra_tables})
    history = restate_history(
        existing_dim, mart.preview(tables).read(CUSTOMER_STATES), CUSTOMER
    )
    tables |= mart.write_all({CUSTOMER.table: history})
    history = mart.preview(tables).read(CUSTOMER.table)
    affected_customers = materialize(
        _get_affected_customers(existing_dim, history, merges)
    )
    changed_rows = {}
    customer_filter = KeyFilter(affected_customers, ["customer_id"])

    def rekey_table(name: str) -> TableFiles:
        candidates, _ = customer_filter.split(with_file_path(mart.scan(name)))
        rekeyed = materialize(
            rekey_customers(
                lookup_join(candidates, affected_customers, "customer_id"), history
            )
        )
        changed_rows[name] = rekeyed.filter("customer_sk != old_customer_sk")
        stale_files = collect_file_paths(changed_rows[name])
        _, unaffected = customer_filter.split(read_for_rewrite(mart, name, stale_files))
        replacement_rows = rekeyed.filter(col("file").isin(stale_files)).select(
            *unaffected.columns
        )
        return replace_files(
            mart, name, unaffected.union(replacement_rows), stale_files
        )

    writers = {
        name: partial(rekey_table, name) for name in _KEYED_TABLES if name in mart
    }
    publish_checked(mart, tables | run_concurrently(mart.spark, writers))
    return changed_rows


def _get_affected_customers(
    before: DataFrame, after: DataFrame, merges: DataFrame | None
) -> DataFrame:
    """Return the customers whose versions changed, with the ``survivor_id`` of merged customers."""
    version_columns = ["customer_id", "customer_sk", "valid_from", "valid_to"]
    unmatched = (
        union_all([before, after]).groupBy(*version_columns).count().filter("count = 1")
    )
    changed = unmatched.select("customer_id").distinct()
    if merges is None:
        return changed.withColumn("survivor_id", col("customer_id"))
    return changed.join(merges, "customer_id", "left")
