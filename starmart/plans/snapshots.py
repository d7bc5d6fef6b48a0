"""Snapshot tables for month-end customer balances and order settlement status.

The two fact tables store transactions, so a point-in-time query has to aggregate all earlier rows.
These jobs precompute the results, partitioned by year. ``source`` is a published mart or raw tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    when,
    year,
)

from starmart.functions.dates import month_range, month_start
from starmart.functions.money import money_sum, amount_or_zero
from starmart.operators.allocation import allocate_oldest_first
from starmart.operators.sizing import estimate_scan_partitions, dealt_out
from starmart.reports.receivables import account_totals, receivable_orders, receipts
from starmart.reports.star import LAST_CLOSE_DATE, open_star
from starmart.scratch import materialize
from starmart.sources.extracts import Source
from starmart.sources.layer import open_layer

MONTHLY_BALANCES = "monthly_customer_balance"
ORDER_SETTLEMENTS = "order_settlement"

_FLOW_COLUMNS = ("revenue", "paid")


def load_monthly_balances(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    through: date = LAST_CLOSE_DATE,
) -> DataFrame:
    """Write each known customer's opening balance, revenue, payments and closing balance by month.

    Each customer has a row for every month from its first sale or payment to the month of
    ``through``. Inactive months carry the balance forward, so each month's rows sum to the total
    owed by known customers.
    """
    star = open_star(spark, source)
    customer_window = Window.partitionBy("customer_id").orderBy("active_month")
    next_active_month = lead("active_month").over(customer_window)
    fill_until = coalesce(add_months(next_active_month, -1), lit(through))
    net_change = col("revenue") - col("paid")
    is_active = col("month") == col("active_month")
    monthly_totals = account_totals(star, month_start("date").alias("active_month"))
    # Forward-filling inactive months multiplies the rows after the last shuffle has been sized.
    num_partitions = estimate_scan_partitions(monthly_totals)
    balances = (
        monthly_totals.filter(col("active_month") <= through)
        .transform(dealt_out, num_partitions, "customer_key")
        .join(dealt_out(star.customers, num_partitions, "customer_key"), "customer_key")
        .transform(dealt_out, num_partitions, "customer_id")
        .groupBy("customer_id", "active_month")
        .agg(*[money_sum(column).alias(column) for column in _FLOW_COLUMNS])
        .withColumns(
            {
                "closing_balance": F.sum(net_change).over(customer_window),
                "quiet_until": fill_until,
            }
        )
        .withColumn(
            "month", explode(month_range(col("active_month"), col("quiet_until")))
        )
        .withColumns(
            {
                column: amount_or_zero(when(is_active, col(column)))
                for column in _FLOW_COLUMNS
            }
        )
        .withColumns(
            {
                "opening_balance": col("closing_balance") - net_change,
                "year": year("month"),
            }
        )
        .select(
            "customer_id",
            "month",
            "opening_balance",
            *_FLOW_COLUMNS,
            "closing_balance",
            "year"
        )
    )
    return open_layer(spark, target).save(
        MONTHLY_BALANCES, balances, partition_by="year"
    )


def load_order_settlements(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the paid amount and payment dates for each receivable order of a known customer.

    Receipts are allocated to the oldest orders first (FIFO). ``settled_on`` is the date of the
    receipt that settled the order, or null while it is open. ``days_to_settle`` is 0 if prepaid.
    """
    star = open_star(spark, source)
    orders = materialize(receivable_orders(star))
    payments_by_order = (
        allocate_oldest_first(orders, receipts(star))
        .groupBy("order_id")
        .agg(
            F.sum("allocated").alias("paid"),
            count("*").alias("receipt_count"),
            F.min("payment_date").alias("first_paid_on"),
            F.max("payment_date").alias("last_paid_on"),
        )
    )
    is_settled = col("paid") == col("revenue")
    days_to_settle = greatest(datediff("last_paid_on", "order_date"), lit(0))
    settlements = (
        orders.withColumnsRenamed(
            {"id": "order_id", "date": "order_date", "amount": "revenue"}
        )
        .join(payments_by_order, "order_id", "left")
        .withColumns(
            {
                "paid": amount_or_zero("paid"),
                "settled_on": when(is_settled, col("last_paid_on")),
                "days_to_settle": when(is_settled, days_to_settle),
                "year": year("order_date"),
            }
        )
        .fillna({"receipt_count": 0})
        .drop("last_paid_on")
    )
    return open_layer(spark, target).save(
        ORDER_SETTLEMENTS, settlements, partition_by="year"
    )
