"""Jobs for sales and payments that bypass the order system: branch lines and till receipts.

Each channel has its own fact table with the same columns and keys as the main one. The two can
therefore be unioned, and rebuilding the main facts from the order system does not affect these.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.functions.money import line_total
from starmart.operators.cleaning import conform_to_schema, split_rejects
from starmart.operators.facts import build_fact_payments, product_keys, with_date_keys
from starmart.operators.joins import lookup_join
from starmart.plans.cleaning import BRANCH_COLUMNS
from starmart.plans.mart import MartLoad, open_mart
from starmart.rules import LINE_RULES, rejects_table
from starmart.schemas import DATED_ORDER_LINE, FACT_SALES, PAYMENT_EXPORT, UNKNOWN_KEY
from starmart.scratch import materialize
from starmart.sources.extracts import Source
from starmart.sources.payment_files import QUARANTINE_TABLE, parse_payment_lines

# A manually entered quantity and price can each fit their type while their product overflows.
BRANCH_RULES = LINE_RULES | {
    "total_too_large": "quantity * unit_price < 10000000000000000"
}


def load_branch_sales(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Cast the raw branch lines and write them to ``fact_branch_sales``, partitioned by year.

    The branch resends lines under new row ids, so lines are deduplicated by value. The feed has no
    customer ids. Invalid lines are stored with their raw text and a reject reason.
    """
    load = MartLoad(source, open_mart(spark, target))
    dims = load.ensure_dimensions(["dim_product", "dim_category"])
    raw = load.clean.raw("branch_line")
    typed = materialize(
        conform_to_schema(raw, DATED_ORDER_LINE, BRANCH_COLUMNS, keep=raw.columns)
    )
    accepted, rejected = split_rejects(typed, BRANCH_RULES)
    lines = accepted.select(*DATED_ORDER_LINE.names).distinct()
    fact = (
        lookup_join(lines, product_keys(dims), "product_id", census=accepted)
        .transform(with_date_keys, "order_date")
        .fillna(UNKNOWN_KEY, subset=["product_sk", "category_sk"])
        .withColumns(
            {"customer_sk": lit(UNKNOWN_KEY).cast("long"), "line_total": line_total()}
        )
        .select(*FACT_SALES.names)
    )
    load.add(load.mart.write_all({rejects_table("branch_line"): rejected}))
    return _publish_fact(load, "fact_branch_sales", fact)


def load_till_payments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Parse the till exports and write them to ``fact_till_payments``, partitioned by year.

    Exports overlap, so lines are deduplicated by value. Invalid lines are quarantined with their
    raw text and source file name.
    """
    load = MartLoad(source, open_mart(spark, target))
    dims = load.ensure_dimensions(["dim_customer"])
    parsed = materialize(parse_payment_lines(load.clean.raw("payment_csv")))
    is_loaded = col("status") == "loaded"
    payments = parsed.filter(is_loaded).select(*PAYMENT_EXPORT.names).distinct()
    fact = build_fact_payments(load.clean.under_surviving_ids(payments), dims)
    load.add(load.mart.write_all({QUARANTINE_TABLE: parsed.filter(~is_loaded)}))
    return _publish_fact(load, "fact_till_payments", fact)


def _publish_fact(load: MartLoad, table_name: str, fact: DataFrame) -> DataFrame:
    """Add the fact table's dates to the time dimension and publish both together."""
    load.add({table_name: load.mart.write(table_name, fact, partition_by="year")})
    load.add_days()
    return load.publish().read(table_name).drop("customer_id")
