"""Jobs that each run one cleaning step and report its row-level effect on the source data."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, equal_null, isnotnull, isnull, struct

from starmart.operators.cleaning import (
    filter_accepted_rows,
    clean_text,
    conform_to_schema,
    correct_values,
    get_latest_records,
    split_rejects,
)
from starmart.operators.frames import union_all
from starmart.rules import HEADER_RULES, LINE_RULES, rejects_table
from starmart.schemas import CUSTOMER, DATED_ORDER_LINE, UNKNOWN_TEXT
from starmart.sources.extracts import Source, extract_table
from starmart.sources.layer import open_layer

# Maps each order line column to its name in the branch system.
BRANCH_COLUMNS = {
    "order_id": "order_ref",
    "line_number": "line_no",
    "product_id": "product_code",
    "quantity": "qty",
    "unit_price": "price",
    "order_date": "sold_on",
}
# Maps known country misspellings to the correct spelling.
COUNTRY_SPELLINGS = {
    "Baldorenia": "Valdorenia",
    "Teraluna": "Teraluña",
    "Norvesia": "Norvessia",
}
CREDIT_LIMIT_BOUNDS = (0, 25_000)


def conform_branch_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Cast the branch lines' string columns. ``bad_values`` counts values that became null."""
    lines = extract_table(spark, source, "branch_line")
    lines = lines.withColumn("_raw", struct(*BRANCH_COLUMNS.values()))
    typed = conform_to_schema(
        lines, DATED_ORDER_LINE, BRANCH_COLUMNS, keep=["row_id", "_raw"]
    )
    cast_failures = (
        isnotnull(f"_raw.{raw_name}") & isnull(name)
        for name, raw_name in BRANCH_COLUMNS.items()
    )
    return typed.withColumn("bad_values", _count_true(cast_failures)).drop("_raw")


def tidy_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize the name and location of every customer row, and flag the rows that ``changed``."""
    text_columns = CUSTOMER.labels
    customers = extract_table(spark, source, "src_customer").withColumn(
        "_raw", struct(*text_columns)
    )
    is_changed = struct(*text_columns) != col("_raw")
    return clean_text(customers).select(
        "customer_id", "src_seq", *text_columns, is_changed.alias("changed")
    )


def correct_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Fix misspelled countries, clamp credit limits and fill missing text in every customer row.

    ``corrections`` counts the values changed by these rules, excluding text normalization.
    """
    attributes = CUSTOMER.attributes
    normalized = clean_text(extract_table(spark, source, "src_customer"))
    corrected = correct_values(
        normalized.withColumn("_tidied", struct(*attributes)),
        replace={"country": COUNTRY_SPELLINGS},
        bounds={"credit_limit": CREDIT_LIMIT_BOUNDS},
        defaults=dict.fromkeys(CUSTOMER.labels, UNKNOWN_TEXT),
    )
    correction_count = _count_true(
        ~equal_null(name, f"_tidied.{name}") for name in attributes
    )
    return corrected.select(
        "customer_id", "src_seq", *attributes, correction_count.alias("corrections")
    )


def deduplicate_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Keep the latest header for each order, and count its duplicates in ``dropped_rows``."""
    headers = filter_accepted_rows(
        extract_table(spark, source, "order_header"), HEADER_RULES
    )
    dropped_count = (count("*") - 1).alias("dropped_rows")
    return get_latest_records(headers.drop("received_at"), ["order_id"], dropped_count)


def quarantine_order_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write accepted and rejected order lines separately; return both with ``reject_reason``."""
    accepted, rejected = split_rejects(
        extract_table(spark, source, "order_line"), LINE_RULES
    )
    outputs = {"accepted_order_line": accepted, rejects_table("order_line"): rejected}
    layer = open_layer(spark, target)
    layer.publish(layer.write_all(outputs))
    return union_all(layer.read(name) for name in outputs).drop("received_at")


def _count_true(conditions: Iterable[Column]) -> Column:
    return sum(condition.cast("int") for condition in conditions)
