"""Jobs that load or update one dimension.

Each returns the table as written. If the dimension already exists in the target, its members keep
their surrogate keys.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.dimensions import build_dim_time, upsert_dimension
from starmart.operators.frames import union_all
from starmart.plans.mart import MartLoad, open_mart
from starmart.rules import CleanSource, clean_members
from starmart.schemas import CATEGORY, PRODUCT, SRC_PRODUCT, Dimension
from starmart.scratch import checkpoint
from starmart.sources.extracts import Source, extract_table
from starmart.sources.layer import Layer, empty_table


def load_dim_customer(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load cleaned, deduplicated customers, keyed in id order and ready for SCD Type 2 history."""
    return _load(source, open_mart(spark, target), "dim_customer")


def load_dim_product(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the products: code, name, supplier, category and list price, keyed in code order."""
    return _load(source, open_mart(spark, target), "dim_product")


def load_dim_category(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the categories with normalized string ids, including those that have no products."""
    return _load(source, open_mart(spark, target), "dim_category")


def load_dim_time(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the time dimension with every distinct order and payment date."""
    return _load(source, open_mart(spark, target), "dim_time")


def dense_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Build a date spine spanning all orders and payments, for reports that show inactive days."""
    return build_dim_time(CleanSource(spark, source).dates, dense=True)


def upsert_products(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert ``product_update`` into the product dimension, and report each member's ``action``.

    If the dimension is missing, it is loaded from ``src_product`` first. Idempotent.
    """
    updates = extract_table(spark, source, "product_update")
    return _upsert(_ensure_dimension(spark, source, target, PRODUCT), updates, PRODUCT)


def upsert_categories(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert ``category_update`` into the category dimension, and report each member's ``action``.

    If the dimension is missing, it is loaded from ``src_category`` first. Idempotent.
    """
    updates = extract_table(spark, source, "category_update")
    return _upsert(
        _ensure_dimension(spark, source, target, CATEGORY), updates, CATEGORY
    )


def infer_products(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Add inferred members for sold products not in the dimension, and report each ``action``.

    Later loads key those sales to the inferred member instead of the unknown member. When the
    product arrives, it updates the placeholder and keeps its key. If the dimension is missing, it
    is loaded from ``src_product`` first. Idempotent.
    """
    mart = _ensure_dimension(spark, source, target, PRODUCT)
    sold_ids = CleanSource(spark, source).lines.select("product_id").distinct()
    missing_ids = sold_ids.join(mart.read(PRODUCT.table), "product_id", "anti")
    return _upsert(
        mart, union_all([empty_table(spark, SRC_PRODUCT), missing_ids]), PRODUCT
    )


def _load(source: Source, mart: Layer, table_name: str) -> DataFrame:
    load = MartLoad(source, mart)
    load.load_dimensions([table_name])
    return load.publish().read(table_name)


def _ensure_dimension(
    spark: SparkSession, source: Source, target: str | None, dimension: Dimension
) -> Layer:
    mart = open_mart(spark, target)
    if not mart.is_loaded(dimension.table):
        _load(source, mart, dimension.table)
    return mart


def _upsert(mart: Layer, updates: DataFrame, dimension: Dimension) -> DataFrame:
    members = clean_members(updates, dimension)
    merged = checkpoint(
        upsert_dimension(mart.read(dimension.table), members, dimension)
    )
    mart.save(dimension.table, merged.drop("action"))
    return merged
