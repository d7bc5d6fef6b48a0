"""A common star schema interface for reports, backed by a published mart or by raw extracts.

Facts reference customers and products by surrogate key in a mart and by natural key in extracts.
A key with no matching dimension row represents the unknown member.

To avoid join skew, reports either aggregate by key before a plain join, reducing a hot customer or
product to a few rows, or add attributes through the skew-aware ``with_`` methods.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first, lit, struct, when

from starmart.errors import MissingTableError
from starmart.functions.dates import date_from_key
from starmart.functions.money import line_value, money_sum
from starmart.operators.dimensions import known_members
from starmart.operators.facts import join_order_lines
from starmart.operators.history import (
    dimension_as_of,
    build_member_states,
    states_to_versions,
    clamp_to_history_start,
)
from starmart.operators.joins import lookup_join, as_of_join
from starmart.operators.ordering import assign_surrogate_keys
from starmart.operators.sizing import estimate_scan_partitions, dealt_out
from starmart.rules import CleanSource
from starmart.schemas import CATEGORY, CUSTOMER, PRODUCT
from starmart.sources.extracts import Source
from starmart.sources.layer import Layer

# Date of the last accounting close, and the default as-of date for reports.
LAST_CLOSE_DATE = date(2025, 12, 31)

_CUSTOMER_COLUMNS = ("customer_id", *CUSTOMER.attributes)
_PRODUCT_COLUMNS = ("product_id", *PRODUCT.attributes)
_COMMON_FACT_COLUMNS = ("customer_key", "date", "year")


def line_measures() -> list[Column]:
    """Return the ``line_count``, ``quantity`` and ``revenue`` aggregates for order lines."""
    return [
        count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        money_sum("line_total").alias("revenue"),
    ]


def summed_measures() -> list[Column]:
    """Return aggregates that roll up rows already aggregated with ``line_measures``."""
    return [
        F.sum("line_count").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        money_sum("revenue").alias("revenue"),
    ]


class Star(ABC):
    """Sales and payment facts with their customer and product dimensions."""

    @property
    @abstractmethod
    def lines(self) -> DataFrame:
        """One row per sales line: order_id, product_key, quantity, unit_price and line_total."""

    @property
    @abstractmethod
    def sales(self) -> DataFrame:
        """The ``lines`` with the customer_key, date and year of their order."""

    @property
    @abstractmethod
    def payments(self) -> DataFrame:
        """One row per payment: payment_id, customer_key, date, year and amount."""

    @property
    @abstractmethod
    def products(self) -> DataFrame:
        """One row per product_key, with the product's id and attributes."""

    @property
    @abstractmethod
    def categories(self) -> DataFrame:
        """One row per known category, with its category_id and description."""

    @property
    @abstractmethod
    def customers(self) -> DataFrame:
        """One row per customer_key, with the customer's id and last loaded attributes."""

    @property
    @abstractmethod
    def current_customers(self) -> DataFrame:
        """One row per customer_key, with the id and attributes after all known changes."""

    @property
    @abstractmethod
    def customer_surrogates(self) -> DataFrame:
        """The customer_sk of each customer_key, as stored or as an initial load would assign it."""

    @abstractmethod
    def with_customer_on_date(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add customer attributes as of each row's date, or nulls if there is no match."""

    @abstractmethod
    def order_totals(self, *product_columns: str) -> DataFrame:
        """Aggregate lines by order and ``product_columns``, with customer_key, date and year."""

    @cached_property
    def catalogue(self) -> DataFrame:
        """The ``products``, with category_id set to null if it is not in ``categories``."""
        known_categories = self.categories.groupBy("category_id").agg(
            lit(True).alias("is_listed")
        )
        joined = lookup_join(self.products, known_categories, "category_id")
        return joined.withColumn(
            "category_id", when(col("is_listed"), col("category_id"))
        )

    def with_product(
        self, sales: DataFrame, *columns: str, how: str = "left"
    ) -> DataFrame:
        """Add ``catalogue`` columns using a skew-aware join on product_key."""
        if not columns:
            return sales
        products = self.catalogue if "category_id" in columns else self.products
        lookup_df = products.select("product_key", *columns)
        return lookup_join(
            sales, lookup_df, "product_key", how, census=self.lines, bounded=True
        )

    def with_customer(
        self, sales: DataFrame, *columns: str, how: str = "left"
    ) -> DataFrame:
        """Add ``customers`` columns using a skew-aware join on customer_key."""
        lookup_df = self.customers.select("customer_key", *columns)
        return lookup_join(
            sales, lookup_df, "customer_key", how, census=self._customer_census
        )

    def customer_orders(self, *product_columns: str) -> DataFrame:
        """Return the ``order_totals`` of known customers, with their customer_id."""
        return self.with_customer(
            self.order_totals(*product_columns), "customer_id", how="inner"
        )

    def customer_payments(self) -> DataFrame:
        """Return the ``payments`` of known customers, with their customer_id."""
        customer_ids = self.customers.select("customer_key", "customer_id")
        return lookup_join(self.payments, customer_ids, "customer_key", "inner")

    @property
    @abstractmethod
    def _customer_census(self) -> DataFrame:
        """A cheap scan used to detect skewed customer keys in the orders."""


class ExtractStar(Star):
    """A star schema view over raw extracts. Tables are read on demand and nothing is persisted."""

    def __init__(self, clean_source: CleanSource):
        self._clean = clean_source

    @cached_property
    def lines(self) -> DataFrame:
        lines = self._clean.lines.withColumnRenamed("product_id", "product_key")
        columns = ["order_id", "product_key", "quantity", "unit_price"]
        return lines.select(*columns, line_value().alias("line_total"))

    @cached_property
    def sales(self) -> DataFrame:
        # Compute the wide line_total after the join so that only its inputs are shuffled.
        joined = join_order_lines(self.lines, self._headers, bounded=True)
        return joined.withColumn("line_total", line_value())

    @cached_property
    def payments(self) -> DataFrame:
        return self._clean.payments.selectExpr(
            "payment_id",
            "customer_id AS customer_key",
            "payment_date AS date",
            "year(payment_date) AS year",
            "amount",
        )

    @cached_property
    def products(self) -> DataFrame:
        return self._clean.products.selectExpr(
            "product_id AS product_key", *_PRODUCT_COLUMNS
        )

    @cached_property
    def categories(self) -> DataFrame:
        return self._clean.categories

    @cached_property
    def customers(self) -> DataFrame:
        return self._clean.customers.selectExpr(
            "customer_id AS customer_key", *_CUSTOMER_COLUMNS
        )

    @cached_property
    def current_customers(self) -> DataFrame:
        current = dimension_as_of(self._history)
        return current.selectExpr("customer_id AS customer_key", *_CUSTOMER_COLUMNS)

    @cached_property
    def customer_surrogates(self) -> DataFrame:
        keys = self.customers.select("customer_key")
        return assign_surrogate_keys(keys, ["customer_key"], "customer_sk")

    def with_customer_on_date(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        versions = self._history.withColumnRenamed("customer_id", "customer_key")
        dated = df.withColumn("_day", clamp_to_history_start("date"))
        key_scan = self._customer_census
        return as_of_join(
            dated, versions, "customer_key", "_day", columns, key_scan
        ).drop("_day")

    def order_totals(self, *product_columns: str) -> DataFrame:
        lines = self.with_product(self.lines, *product_columns)
        totals = lines.groupBy("order_id", *product_columns).agg(*line_measures())
        num_partitions = estimate_scan_partitions(totals, self._headers)
        headers = dealt_out(self._headers, num_partitions, "order_id")
        return dealt_out(totals, num_partitions, "order_id").join(
            headers, "order_id", "left"
        )

    @cached_property
    def _customer_census(self) -> DataFrame:
        headers = self._clean.raw("order_header")
        return headers.selectExpr(
            "IF(order_date IS NULL, NULL, customer_id) AS customer_key"
        )

    @cached_property
    def _headers(self) -> DataFrame:
        """Order headers. As in the mart, orders with a null date map to the unknown customer."""
        return self._clean.headers.selectExpr(
            "order_id",
            "IF(order_date IS NULL, NULL, customer_id) AS customer_key",
            "order_date AS date",
            "year(order_date) AS year",
        )

    @cached_property
    def _history(self) -> DataFrame:
        states = build_member_states(
            self._clean.customers, self._clean.customer_changes, CUSTOMER
        )
        return states_to_versions(states, CUSTOMER)


class MartStar(Star):
    """A published mart. Its facts already include customer and date, so no header join is needed."""

    def __init__(self, mart: Layer):
        if not mart.is_loaded("dim_customer"):
            raise MissingTableError(f"no load has been published to {mart.root} yet")
        self._mart = mart

    @cached_property
    def lines(self) -> DataFrame:
        return self.sales.drop(*_COMMON_FACT_COLUMNS)

    @cached_property
    def sales(self) -> DataFrame:
        columns = [
            "order_id",
            "product_sk AS product_key",
            "quantity",
            "unit_price",
            "line_total",
        ]
        return self._fact("fact_sales").selectExpr(*columns, *_COMMON_FACT_COLUMNS)

    @cached_property
    def payments(self) -> DataFrame:
        return self._fact("fact_payments").select(
            "payment_id", *_COMMON_FACT_COLUMNS, "amount"
        )

    @cached_property
    def products(self) -> DataFrame:
        products = known_members(self._mart.read("dim_product"), PRODUCT)
        return products.selectExpr("product_sk AS product_key", *_PRODUCT_COLUMNS)

    @cached_property
    def categories(self) -> DataFrame:
        return known_members(self._mart.read("dim_category"), CATEGORY)

    @cached_property
    def customers(self) -> DataFrame:
        """All customer versions with the current attributes, to match reports on extracts."""
        latest_first = Window.partitionBy("customer_id").orderBy(desc("valid_from"))
        current_values = {
            name: first(name).over(latest_first) for name in CUSTOMER.attributes
        }
        return self._by_key(self._versions.withColumns(current_values))

    @cached_property
    def current_customers(self) -> DataFrame:
        return self.customers

    @cached_property
    def customer_surrogates(self) -> DataFrame:
        return self._versions.selectExpr("customer_sk", "customer_sk AS customer_key")

    def with_customer_on_date(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        versions = self._by_key(self._versions).select("customer_key", *columns)
        return lookup_join(df, versions, "customer_key", census=self._customer_census)

    def order_totals(self, *product_columns: str) -> DataFrame:
        sales = self.with_product(self.sales, *product_columns)
        return sales.groupBy("order_id", *product_columns, *_COMMON_FACT_COLUMNS).agg(
            *line_measures()
        )

    @cached_property
    def _customer_census(self) -> DataFrame:
        return self.sales

    @cached_property
    def _versions(self) -> DataFrame:
        return known_members(self._mart.read("dim_customer"), CUSTOMER)

    @staticmethod
    def _by_key(versions: DataFrame) -> DataFrame:
        return versions.selectExpr("customer_sk AS customer_key", *_CUSTOMER_COLUMNS)

    def _fact(self, name: str) -> DataFrame:
        keys = {
            "customer_key": col("customer_sk"),
            "date": date_from_key(col("date_sk")),
        }
        return self._mart.read(name).withColumns(keys)


class BookedStar(MartStar):
    """An as-booked view of a mart, joined on the surrogate keys stored with each fact.

    A sale keeps the customer version valid on its date and the category assigned at load time.
    """

    @cached_property
    def customers(self) -> DataFrame:
        return self._by_key(self._versions)

    @cached_property
    def current_customers(self) -> DataFrame:
        return MartStar(self._mart).customers

    @cached_property
    def products(self) -> DataFrame:
        fact_keys = self.sales.select("product_key", "product_key.*").distinct()
        products = known_members(self._mart.read("dim_product"), PRODUCT).drop(
            "category_id"
        )
        joined = lookup_join(
            fact_keys.join(products, "product_sk"), self.categories, "category_sk"
        )
        return joined.select("product_key", *_PRODUCT_COLUMNS)

    def _fact(self, name: str) -> DataFrame:
        fact_df = super()._fact(name)
        composite_key = struct("product_sk", "category_sk")
        return (
            fact_df.withColumn("product_sk", composite_key)
            if name == "fact_sales"
            else fact_df
        )


def open_star(spark: SparkSession, source: Source, as_booked: bool = False) -> Star:
    """Open ``source`` as a mart if it contains a fact table, otherwise as raw extracts."""
    layer = Layer(spark, source) if isinstance(source, str) else source
    if isinstance(layer, Layer) and ("fact_sales" in layer or "fact_payments" in layer):
        return BookedStar(layer) if as_booked else MartStar(layer)
    return ExtractStar(CleanSource(spark, source))
