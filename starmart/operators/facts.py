"""Build the two fact tables. Lookups preserve row counts; unmatched rows get the unknown key -1."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nullif, year

from starmart.functions.dates import date_key, date_from_key
from starmart.functions.money import line_total
from starmart.operators.history import clamp_to_history_start
from starmart.operators.joins import lookup_join, as_of_join
from starmart.operators.sizing import fits_broadcast
from starmart.schemas import (
    DIMENSION_TABLE_BY_KEY,
    ORDER_KEYS,
    STORED_PAYMENTS,
    STORED_SALES,
    UNKNOWN_KEY,
)

# The dimensions that a fact table references, by table name.
Dimensions = Mapping[str, DataFrame]


def join_order_lines(
    lines: DataFrame,
    headers: DataFrame,
    census: DataFrame | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Left join order lines to ``headers``, which must have one row per order."""
    return lookup_join(lines, headers, "order_id", census=census, bounded=bounded)


def lookup_key(rows: DataFrame, dim: DataFrame, on: str, sk: str) -> DataFrame:
    """Add the surrogate key ``sk`` by looking up the natural key ``on`` in ``dim``."""
    keys = dim.filter(isnotnull(on)).groupBy(on).agg(F.max(sk).alias(sk))
    return lookup_join(rows, keys, on).fillna({sk: UNKNOWN_KEY})


def lookup_key_as_of(
    rows: DataFrame,
    dim: DataFrame,
    on: str,
    date: str,
    sk: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the surrogate key of the version valid on each row's ``date``.

    On a change date, the new version matches. Versions must not overlap; if they might, apply
    ``resolve_overlaps`` first.
    """
    return as_of_join(rows, dim, on, date, [sk], census).fillna({sk: UNKNOWN_KEY})


def with_date_keys(rows: DataFrame, date: str) -> DataFrame:
    """Add ``date_sk`` (the unknown key for null dates) and the ``year`` partition column."""
    date_sk = coalesce(date_key(date), lit(UNKNOWN_KEY))
    return rows.withColumns({"date_sk": date_sk, "year": year(date)})


def with_customer_and_date_keys(
    rows: DataFrame, dim_customer: DataFrame, date: str, census: DataFrame | None = None
) -> DataFrame:
    """Add ``customer_sk``, ``date_sk`` and ``year`` based on each row's customer ID and date.

    A row with a null date matches no version, so it also gets the unknown customer key.
    """
    dated = with_date_keys(rows, date).withColumn("_day", clamp_to_history_start(date))
    keyed = lookup_key_as_of(
        dated, dim_customer, "customer_id", "_day", "customer_sk", census
    )
    return keyed.drop("_day")


def product_keys(dims: Dimensions) -> DataFrame:
    """Map product IDs to product and category keys, so sales can resolve both in one lookup."""
    products = dims["dim_product"].filter(isnotnull("product_id"))
    keyed = lookup_key(products, dims["dim_category"], "category_id", "category_sk")
    return keyed.select("product_id", "product_sk", "category_sk")


def resolve_order_keys(
    headers: DataFrame,
    dim_customer: DataFrame,
    census: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Resolve customer and date keys once per order header, which is cheaper than per line.

    Pass a ``census`` table, such as the raw headers, to sample for hot customer keys without
    computing ``headers`` twice.
    """
    keyed = with_customer_and_date_keys(headers, dim_customer, "order_date", census)
    return keyed.select(*ORDER_KEYS.names, *keep)


def build_fact_sales(
    lines: DataFrame,
    orders: DataFrame,
    dims: Dimensions,
    batch: int = 1,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one row per accepted line with four dimension keys, quantity, price and line total.

    ``orders`` must already have its keys resolved. ``keep`` lists extra line columns to retain.
    """
    products = product_keys(dims)
    orders = orders.drop("src_seq")
    # Do the broadcast join after the shuffle. Both branches leave an order's lines co-located.
    if fits_broadcast(products):
        keyed = lookup_join(join_order_lines(lines, orders), products, "product_id")
    else:
        keyed = join_order_lines(
            lookup_join(lines, products, "product_id"), orders, census=lines
        )
    return (
        keyed.fillna(UNKNOWN_KEY, subset=list(DIMENSION_TABLE_BY_KEY))
        .withColumns({"line_total": line_total(), "last_batch": lit(batch)})
        .select(*STORED_SALES.names, *keep)
    )


def build_fact_payments(
    payments: DataFrame, dims: Dimensions, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one row per accepted payment with its customer key, date key and amount."""
    keyed = with_customer_and_date_keys(payments, dims["dim_customer"], "payment_date")
    return keyed.select(*STORED_PAYMENTS.names, *keep)


def resolve_unknown_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Backfill unknown product and category keys that the ``product_keys`` lookup now resolves.

    The previous keys are added as ``old_product_sk`` and ``old_category_sk``. Known keys are
    preserved, so historical sales keep their category when a product is recategorized.
    """
    key_columns = ("product_sk", "category_sk")
    renamed = fact.withColumnsRenamed({name: f"old_{name}" for name in key_columns})
    resolved_keys = {
        name: coalesce(nullif(f"old_{name}", lit(UNKNOWN_KEY)), name, f"old_{name}")
        for name in key_columns
    }
    return lookup_join(renamed, products, "product_id").withColumns(resolved_keys)


def rekey_customers(rows: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Recompute ``customer_sk`` for stored rows, using ``survivor_id`` as the customer ID if set.

    The previous key is added as ``old_customer_sk``.
    """
    remapped = (
        rows.withColumnRenamed("customer_sk", "old_customer_sk")
        .withColumn("customer_id", coalesce("survivor_id", "customer_id"))
        .withColumn("_date", date_from_key(col("date_sk")))
    )
    rekeyed = with_customer_and_date_keys(remapped, dim_customer, "_date")
    return rekeyed.select(*rows.drop("survivor_id").columns, "old_customer_sk")
