"""Jobs that load one fact table and its required dimensions, or repair its keys afterwards."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from starmart.operators.dimensions import upsert_dimension
from starmart.operators.facts import product_keys, resolve_unknown_products
from starmart.operators.ordering import assign_surrogate_keys
from starmart.plans.mart import SALES_DIMENSIONS, MartLoad, open_mart, read_dimensions
from starmart.plans.validation import publish_checked
from starmart.rules import clean_members
from starmart.schemas import CATEGORY, FACT_TABLES, PRODUCT, UNKNOWN_KEY, Dimension
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.extracts import Source, extract_table
from starmart.sources.layer import Layer, TableFiles
from starmart.sources.merging import (
    collect_file_paths,
    replace_files,
    read_for_rewrite,
    with_file_path,
)


def load_fact_sales(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write one row per accepted order line, partitioned by year, plus rejects with their reason.

    Existing dimensions are left unchanged. Missing dimensions are loaded first.
    """
    return _load_fact(source, open_mart(spark, target), "fact_sales", SALES_DIMENSIONS)


def load_fact_payments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write one row per accepted payment, partitioned by year, plus rejects with their reason.

    An existing customer dimension is left unchanged. If it is missing, it is loaded first.
    """
    return _load_fact(
        source, open_mart(spark, target), "fact_payments", ["dim_customer"]
    )


def number_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a consecutive, deterministic ``line_sk`` to each distinct order id and line number."""
    natural_key = ["order_id", "line_number"]
    distinct_keys = (
        extract_table(spark, source, "order_line")
        .select(*natural_key)
        .dropna()
        .distinct()
    )
    return assign_surrogate_keys(distinct_keys, natural_key, "line_sk")


def absorb_late_members(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert late-arriving products and categories, and re-key the unresolved sales they match.

    Only affected files are rewritten, and all tables are published together if validation passes.
    If the fact table is missing, it is loaded first. Returns changed rows with old and new keys.
    """
    mart = open_mart(spark, target)
    if "fact_sales" not in mart:
        _load_fact(source, mart, "fact_sales", SALES_DIMENSIONS)

    def upsert_members(dimension: Dimension, extract_name: str) -> TableFiles:
        members = clean_members(extract_table(spark, source, extract_name), dimension)
        merged = upsert_dimension(mart.read(dimension.table), members, dimension)
        return mart.rewrite(dimension.table, merged)

    update_extracts = ((PRODUCT, "product_update"), (CATEGORY, "category_update"))
    tables = run_concurrently(
        spark,
        {
            dim.table: partial(upsert_members, dim, extract_name)
            for dim, extract_name in update_extracts
        },
    )
    products = product_keys(read_dimensions(mart.preview(tables)))

    old_keys = ["old_product_sk", "old_category_sk"]
    new_keys = ["product_sk", "category_sk"]
    fact = with_file_path(mart.scan("fact_sales"))
    has_unknown_key = f"product_sk = {UNKNOWN_KEY} OR category_sk = {UNKNOWN_KEY}"
    resolved = materialize(
        resolve_unknown_products(fact.filter(has_unknown_key), products)
    )
    changed = resolved.filter(array(*old_keys) != array(*new_keys))
    stale_files = collect_file_paths(changed)
    already_resolved = read_for_rewrite(mart, "fact_sales", stale_files).filter(
        f"({has_unknown_key}) IS NOT TRUE"
    )
    repaired = resolved.filter(col("file").isin(stale_files)).select(
        *already_resolved.columns
    )
    tables["fact_sales"] = replace_files(
        mart, "fact_sales", already_resolved.union(repaired), stale_files
    )
    publish_checked(mart, tables)
    return changed.select(
        "order_id", "line_number", "product_id", "line_total", *old_keys, *new_keys
    )


def _load_fact(
    source: Source, mart: Layer, table_name: str, dimensions: Sequence[str]
) -> DataFrame:
    load = MartLoad(source, mart)
    load.ensure_dimensions(dimensions)
    load.load_facts([table_name])
    load.add_days()
    return load.publish().read(table_name).select(*FACT_TABLES[table_name].names)
