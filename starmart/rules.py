"""Business rules for validating and cleaning raw order system data for the mart.

Batch loads, streams and reports all use this module, so they apply the same rules.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from starmart.operators.cleaning import (
    filter_accepted_rows,
    clean_text,
    correct_values,
    get_latest_records,
    reject_reason,
    split_rejects,
)
from starmart.operators.dimensions import collect_distinct_dates
from starmart.operators.joins import lookup_join
from starmart.schemas import CATEGORY, CUSTOMER, PRODUCT, UNKNOWN_TEXT, Dimension
from starmart.sources.extracts import Source, extract_table
from starmart.sources.layer import Layer
from starmart.sources.merging import lookup_join_null_safe

# Validation rules in evaluation order. Each maps a reject reason to the condition a row must meet.
LINE_RULES = {
    "missing_order_id": "order_id IS NOT NULL",
    "bad_quantity": "quantity > 0",
    "bad_unit_price": "unit_price >= 0",
}
PAYMENT_RULES = {
    "missing_payment_id": "payment_id IS NOT NULL",
    "missing_payment_date": "payment_date IS NOT NULL",
    "missing_amount": "amount IS NOT NULL",
}
HEADER_RULES = {"missing_order_id": "order_id IS NOT NULL"}

MERGES_TABLE = "customer_merges"
MASTER_TABLES = {
    "src_customer": CUSTOMER,
    "src_product": PRODUCT,
    "src_category": CATEGORY,
}
TRANSACTION_RULES = {
    "order_header": HEADER_RULES,
    "order_line": LINE_RULES,
    "payment": PAYMENT_RULES,
}
_BOUNDS = {"credit_limit": (0, None)}


def rejects_table(name: str) -> str:
    """Return the name of the table that stores a source table's rejected rows."""
    return f"rejected_{name}"


def replayed_table_name(name: str) -> str:
    """Return the name of the table that logs a source table's corrected and replayed rejects."""
    return f"replayed_{name}"


def split_master_rows(
    df: DataFrame, dimension: Dimension
) -> tuple[DataFrame, DataFrame]:
    """Split master data into rows with and without a natural key, cleaning string keys first."""
    key = dimension.natural_key
    if dimension.is_text(key):
        df = clean_text(df, [key])
    return split_rejects(df, {f"missing_{key}": f"{key} IS NOT NULL"})


def clean_attributes(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Clean strings, default missing labels to UNKNOWN and clamp negative credit limits to 0."""
    bounds = {
        name: limits for name, limits in _BOUNDS.items() if name in dimension.attributes
    }
    defaults = dict.fromkeys(dimension.labels, UNKNOWN_TEXT)
    text_columns = [name for name in dimension.attributes if dimension.is_text(name)]
    return correct_values(
        clean_text(df, text_columns), bounds=bounds, defaults=defaults
    )


def get_latest_members(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest record for each natural key, without cleaning its attributes."""
    accepted, _ = split_master_rows(df, dimension)
    return get_latest_records(accepted, [dimension.natural_key])


def clean_members(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest record for each natural key, with cleaned attributes."""
    return clean_attributes(get_latest_members(df, dimension), dimension)


def clean_changes(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Clean a change feed, dropping records without a natural key."""
    accepted, _ = split_master_rows(df, dimension)
    return clean_attributes(accepted, dimension)


def get_latest_headers(headers: DataFrame) -> DataFrame:
    """Return the latest valid header for each order, as corrections supersede earlier records."""
    return get_latest_records(filter_accepted_rows(headers, HEADER_RULES), ["order_id"])


class CleanSource:
    """Cleaned views of a source's tables. Tables are opened lazily.

    ``merges`` maps each merged ``customer_id`` to its ``survivor_id``. The mapping is applied on
    read to all of those customers' orders and payments, including historical ones.
    ``replayed`` maps table names to the ``original`` and ``corrected`` values of rejected rows.
    The corrected values replace the originals on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        merges: DataFrame | None = None,
        replayed: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._source = source
        self._merges = merges
        self._replayed = replayed or {}
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def for_mart(cls, source: Source, mart: Layer) -> "CleanSource":
        """Wrap ``source`` with the merges and corrections in ``mart`` so later loads keep them."""
        log_tables = {name: replayed_table_name(name) for name in TRANSACTION_RULES}
        replayed = {
            name: mart.read(table)
            for name, table in log_tables.items()
            if table in mart
        }
        return cls(
            mart.spark,
            source,
            mart.read(MERGES_TABLE) if MERGES_TABLE in mart else None,
            replayed,
        )

    def raw(self, name: str) -> DataFrame:
        """Return a source table with corrections and merges applied, but before cleaning."""
        if name not in self._opened:
            self._opened[name] = self._merged(name, self._corrected(name))
        return self._opened[name]

    def rejected(self, name: str) -> DataFrame:
        """Return the rows of a source table that fail validation, with their ``reject_reason``."""
        if name in MASTER_TABLES:
            return split_master_rows(self.raw(name), MASTER_TABLES[name])[1]
        return split_rejects(self.raw(name), TRANSACTION_RULES[name])[1]

    @cached_property
    def customers(self) -> DataFrame:
        """One cleaned row per customer."""
        return clean_members(self.raw("src_customer"), CUSTOMER)

    @cached_property
    def customer_changes(self) -> DataFrame:
        """The cleaned rows of the customer change feed."""
        return clean_changes(self.raw("customer_update"), CUSTOMER)

    @cached_property
    def products(self) -> DataFrame:
        """One cleaned row per product."""
        return clean_members(self.raw("src_product"), PRODUCT)

    @cached_property
    def categories(self) -> DataFrame:
        """One cleaned row per category."""
        return clean_members(self.raw("src_category"), CATEGORY)

    @cached_property
    def headers(self) -> DataFrame:
        """The latest header per order, with its customer, date and source sequence number."""
        return get_latest_headers(self.raw("order_header")).drop("received_at")

    @cached_property
    def lines(self) -> DataFrame:
        """Valid order lines. Duplicates are kept because lines have no unique key."""
        return filter_accepted_rows(self.raw("order_line"), LINE_RULES)

    @cached_property
    def payments(self) -> DataFrame:
        """Valid payments, including duplicates and refunds."""
        return filter_accepted_rows(self.raw("payment"), PAYMENT_RULES)

    @cached_property
    def dates(self) -> DataFrame:
        """Distinct order and payment dates."""
        return collect_distinct_dates(
            (self.headers, "order_date"), (self.payments, "payment_date")
        )

    def under_surviving_ids(
        self, df: DataFrame, unless: Column | bool = False
    ) -> DataFrame:
        """Remap each merged ``customer_id`` to its survivor, except where ``unless`` is true."""
        if self._merges is None or "customer_id" not in df.columns:
            return df
        joined = lookup_join(df, self._merges, "customer_id")
        resolved_id = coalesce(when(~lit(unless), col("survivor_id")), "customer_id")
        return joined.withColumn("customer_id", resolved_id).select(*df.columns)

    def _corrected(self, name: str) -> DataFrame:
        df = extract_table(self.spark, self._source, name)
        if name not in self._replayed:
            return df
        accepted, rejected = split_rejects(df, TRANSACTION_RULES[name])
        corrections = self._replayed[name].select("original.*", "corrected").distinct()
        values = coalesce("corrected", struct(*df.columns)).alias("values")
        corrected = lookup_join_null_safe(rejected, corrections, df.columns).select(
            values
        )
        return accepted.unionByName(corrected.select("values.*"))

    def _merged(self, name: str, df: DataFrame) -> DataFrame:
        if self._merges is not None and name == "src_customer":
            return lookup_join(df, self._merges, "customer_id", "anti")
        # Leave rejected payments unchanged so corrections can still match their original values.
        is_rejected = name == "payment" and reject_reason(PAYMENT_RULES).isNotNull()
        return self.under_surviving_ids(df, unless=is_rejected)
