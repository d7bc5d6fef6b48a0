"""Financial audits of the source: late arrivals, duplicate payments, price outliers and sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    last_day,
    least,
    lit,
    row_number,
    struct,
    to_date,
    when,
    xxhash64,
)

from starmart.functions.dates import month_start
from starmart.functions.money import line_value, money_sum
from starmart.operators.distributions import exact_percentiles
from starmart.operators.facts import join_order_lines
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import add_previous_values
from starmart.rules import CleanSource
from starmart.schemas import PAYMENT_EXPORT
from starmart.scratch import materialize
from starmart.sources.extracts import Source


def month_close_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Report the row count and amount that arrived after month end, per fact and month.

    This is the difference between a report run at month end and the final figures.
    """
    clean = CleanSource(spark, source)
    sales = join_order_lines(clean.lines, clean.headers).select(
        lit("sales"), "order_date", line_value(), to_date("received_at")
    )
    payments = clean.payments.select(
        lit("payments"), "payment_date", "amount", to_date("received_at")
    )
    is_late = col("received_on") > last_day("date")
    return (
        sales.union(payments)
        .toDF("fact", "date", "amount", "received_on")
        .filter(isnotnull("date"))
        .groupBy("fact", month_start("date").alias("month"))
        .agg(
            count("*").alias("row_count"),
            money_sum("amount").alias("total"),
            count_if(is_late).alias("late_count"),
            money_sum(when(is_late, col("amount"))).alias("late_total"),
            F.max(when(is_late, datediff("received_on", "date"))).alias(
                "max_delay_days"
            ),
        )
    )


def duplicate_payments(
    spark: SparkSession, source: Source, within_days: int = 3
) -> DataFrame:
    """Find payments repeating a customer and amount under another ID within ``within_days`` days.

    Redelivered payments count once, and refunds are excluded.
    """
    payments = (
        CleanSource(spark, source)
        .payments.filter("customer_id IS NOT NULL AND amount > 0")
        .select(*PAYMENT_EXPORT.names)
        .distinct()
    )
    sort_columns = ["payment_date", "payment_id"]
    return (
        add_previous_values(
            payments,
            sort_columns,
            order_by=sort_columns,
            partition_by=["customer_id", "amount"],
        )
        .withColumn("days_apart", datediff("payment_date", "previous_payment_date"))
        .filter("payment_id != previous_payment_id")
        .filter(col("days_apart") <= within_days)
        .drop("previous_payment_date")
    )


def price_outliers(
    spark: SparkSession, source: Source, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below their product's exact median.

    Zero-priced lines are excluded, as are products with too few lines for a reliable median.
    """
    lines = CleanSource(spark, source).lines.filter(
        "product_id IS NOT NULL AND unit_price > 0"
    )
    medians = exact_percentiles(
        lines, "unit_price", {"median_price": 50}, ["product_id"]
    )
    reference_prices = materialize(medians.filter(col("row_count") >= min_lines))
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(lines, reference_prices, "product_id", "inner")
        .select("order_id", "line_number", "product_id", price, median)
        .withColumn("direction", direction)
        .filter(isnotnull("direction"))
    )


def order_audit_sample(
    spark: SparkSession, source: Source, per_month: int = 50, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of orders, uniform within each month, with sampling weights.

    Orders are ranked by a seeded hash of their ID, so the sample is deterministic regardless of row
    order or partitioning. Only each partition's lowest hashes are shuffled.
    """
    # Wrap the month in a struct to make the join null-safe for undated orders.
    stratum = struct(month_start("order_date").alias("month")).alias("stratum")
    orders = CleanSource(spark, source).headers.select("order_id", stratum)
    sample_window = Window.partitionBy("stratum").orderBy(
        xxhash64(lit(seed), "order_id"), "order_id"
    )
    sampled = orders.withColumn("lot", row_number().over(sample_window)).filter(
        col("lot") <= per_month
    )
    stratum_sizes = orders.groupBy("stratum").agg(count("*").alias("month_orders"))
    weight = col("month_orders") / least("month_orders", lit(per_month))
    return sampled.join(stratum_sizes, "stratum").select(
        "order_id", "stratum.month", "month_orders", weight.alias("weight")
    )
