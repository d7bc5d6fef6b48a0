"""Streaming jobs that update the product and customer dimensions from their change feeds.

Changes may be late, duplicated or out of order. Each batch appends rows that supersede the earlier
rows of the affected members, without rewriting other members.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.cleaning import get_latest_records
from starmart.operators.dimensions import (
    build_dim_customer,
    build_dim_product,
    fill_missing_keys,
    next_key,
)
from starmart.operators.history import states_to_versions
from starmart.rules import CleanSource, clean_changes, clean_members
from starmart.schemas import CUSTOMER, CUSTOMER_STATES, PRODUCT, Dimension
from starmart.scratch import checkpoint
from starmart.session import run_concurrently
from starmart.sources.extracts import Source
from starmart.sources.layer import Layer, TableFiles
from starmart.sources.merging import read_current_rows, supersede_rows
from starmart.streaming.sink import Sink


def maintain_products(updates: DataFrame, source: Source, sink: Sink) -> StreamingQuery:
    """Upsert product changes into ``dim_product``, after an initial load from ``source``.

    Each row stores the ``src_seq`` of its last update, so late-arriving older updates are ignored.
    Existing products keep their surrogate keys, and new ones get keys above the current maximum.
    """
    initial_layer = Layer(updates.sparkSession, sink.root)
    if PRODUCT.table not in initial_layer:
        dim_df = build_dim_product(CleanSource(initial_layer.spark, source).products)
        initial_df = dim_df.withColumn("src_seq", lit(None).cast("long"))
        initial_layer.publish(
            _replace_member_rows(
                initial_layer, {PRODUCT.table: initial_df}, "product_id"
            )
        )

    def write_batch(layer: Layer, batch_df: DataFrame) -> dict[str, TableFiles]:
        current_df = read_current_rows(layer, PRODUCT.table, batch_df)
        stored_df = current_df.selectExpr(
            "product_id", "product_sk", "src_seq AS stored_seq"
        )
        upserts_df = (
            clean_members(batch_df, PRODUCT)
            .join(stored_df, "product_id", "left")
            .filter("stored_seq IS NULL OR src_seq > stored_seq")
        )
        tables = {
            PRODUCT.table: _assign_keys(layer, upserts_df, PRODUCT, ["product_id"])
        }
        return _replace_member_rows(layer, tables, "product_id")

    return sink.start(updates, write_batch)


def maintain_customer_history(
    changes: DataFrame, source: Source, sink: Sink
) -> StreamingQuery:
    """Apply SCD Type 2 changes to ``dim_customer``, after an initial load from ``source``.

    A backdated change can turn a later no-op change into a version, so all states are kept in
    ``customer_state``. Each batch rebuilds its customers' versions from those states. A version
    whose ``valid_from`` is unchanged keeps its surrogate key.
    """
    initial_layer = Layer(changes.sparkSession, sink.root)
    if CUSTOMER.table not in initial_layer:
        customers_df = CleanSource(initial_layer.spark, source).customers
        initial_tables = {
            CUSTOMER.table: build_dim_customer(customers_df),
            CUSTOMER_STATES: customers_df.withColumn(
                "effective_date", lit(None).cast("date")
            ),
        }
        initial_layer.publish(
            _replace_member_rows(initial_layer, initial_tables, "customer_id")
        )

    def write_batch(layer: Layer, batch_df: DataFrame) -> dict[str, TableFiles]:
        old_states_df, old_versions_df = (
            read_current_rows(layer, name, batch_df)
            for name in (CUSTOMER_STATES, CUSTOMER.table)
        )
        all_states_df = old_states_df.unionByName(
            clean_changes(batch_df, CUSTOMER).drop("received_at")
        )
        states_df = checkpoint(
            get_latest_records(all_states_df, ["customer_id", "effective_date"])
        )
        version_key = ["customer_id", "valid_from"]
        keys_df = old_versions_df.select("customer_sk", *version_key)
        versions_df = states_to_versions(states_df, CUSTOMER).join(
            keys_df, version_key, "left"
        )
        dim_df = _assign_keys(layer, versions_df, CUSTOMER, version_key)
        tables = {CUSTOMER_STATES: states_df, CUSTOMER.table: dim_df}
        return _replace_member_rows(layer, tables, "customer_id")

    return sink.start(changes, write_batch)


def _replace_member_rows(
    layer: Layer, tables: dict[str, DataFrame], key: str
) -> dict[str, TableFiles]:
    """Append rows to each table concurrently, superseding all stored rows with the same ``key``."""
    writes = {
        name: partial(supersede_rows, layer, name, tables[name], key) for name in tables
    }
    return run_concurrently(layer.spark, writes)


def _assign_keys(
    layer: Layer, df: DataFrame, dimension: Dimension, order_by: list[str]
) -> DataFrame:
    """Assign missing surrogate keys. The next key is published with the batch to prevent reuse."""
    sk, df = dimension.surrogate_key, checkpoint(df)
    first_key = layer.notes.get("next_key") or next_key(
        layer.read(dimension.table), dimension
    )
    layer.notes["next_key"] = first_key + df.filter(isnull(sk)).count()
    return fill_missing_keys(df, sk, order_by, first_key)
