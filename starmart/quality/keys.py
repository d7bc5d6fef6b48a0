"""Key audits: referential integrity and consistency of the stored dimension history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from starmart.operators.frames import union_all
from starmart.operators.validation import check_dimension_keys
from starmart.rules import CleanSource
from starmart.schemas import CUSTOMER
from starmart.sources.extracts import Source, extract_table


def missing_references(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orphaned foreign keys in the source, with the number of rows referencing each.

    A load maps these rows to the unknown member. All order lines and payments are checked, even
    those a load would reject. For headers and products, only the latest record is checked.
    """
    clean_source = CleanSource(spark, source)
    read_raw = clean_source.raw
    references = {
        "order_line.order_id": (read_raw("order_line"), read_raw("order_header")),
        "order_line.product_id": (read_raw("order_line"), read_raw("src_product")),
        "order_header.customer_id": (clean_source.headers, read_raw("src_customer")),
        "payment.customer_id": (read_raw("payment"), read_raw("src_customer")),
        "src_product.category_id": (clean_source.products, clean_source.categories),
    }
    return union_all(
        _find_orphan_keys(name, *tables) for name, tables in references.items()
    )


def audit_customer_history(spark: SparkSession, source: Source) -> DataFrame:
    """Count the inherited customer dimension's duplicate keys, invalid flags, overlaps and gaps."""
    return check_dimension_keys(
        extract_table(spark, source, "stored_customer_dim"), CUSTOMER
    )


def _find_orphan_keys(
    reference: str, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    key = reference.split(".")[1]
    key_counts = (
        child_df.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("row_count"))
    )
    return key_counts.join(parent_df.select(key).distinct(), key, "anti").select(
        lit(reference).alias("reference"),
        col(key).cast("string").alias("missing_id"),
        "row_count",
    )
