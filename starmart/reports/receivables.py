"""Accounts receivable reports: balances, ledgers, credit limit breaches and aging.

The two facts have different grains, so they are unioned and aggregated rather than joined.
Windows run over one row per customer and day, so partition size is bounded by the date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    greatest,
    last_day,
    lead,
    least,
    lit,
    max_by,
    when,
)

from starmart.functions.dates import month_start
from starmart.functions.money import money_sum, safe_divide
from starmart.operators.allocation import allocate_oldest_first
from starmart.operators.calendar import fill_months
from starmart.operators.frames import union_all
from starmart.reports.star import LAST_CLOSE_DATE, Star, open_star
from starmart.sources.extracts import Source

# Aging buckets as inclusive (min_days, max_days) ranges. None means no upper bound.
AGING_BUCKETS = {
    "days_0_30": (0, 30),
    "days_31_60": (31, 60),
    "days_61_90": (61, 90),
    "days_over_90": (91, None),
}


def sales_vs_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's revenue, payments, balance and current credit limit.

    Totals span all customer versions. Unknown customers share one row with a null ``customer_id``.
    """
    star = open_star(spark, source)
    return (
        account_totals(star)
        .join(star.current_customers, "customer_key", "left")
        .groupBy("customer_id", "credit_limit")
        .agg(*_account_measures())
        .selectExpr(
            "customer_id",
            "revenue",
            "paid",
            "revenue - paid AS balance",
            "credit_limit",
        )
    )


def customer_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's daily revenue, payments and running balance."""
    ledger = daily_account_totals(open_star(spark, source)).withColumn(
        "balance", _running_balance()
    )
    return ledger.select("customer_id", "date", "revenue", "paid", "balance")


def credit_limit_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """Return runs of consecutive ledger days with a balance above the credit limit then in effect.

    ``cleared_on`` is the customer's next ledger day, or null if the breach is ongoing.
    """
    star = open_star(spark, source)
    daily_totals = star.with_customer_on_date(
        daily_account_totals(star), ["credit_limit"]
    )
    date_window = Window.partitionBy("customer_id").orderBy("date")
    in_breach = coalesce(col("excess") > 0, lit(False))
    return (
        daily_totals.withColumn("excess", _running_balance() - col("credit_limit"))
        # Gaps and islands: the running count of days within the limit is constant during a breach.
        .withColumn("run", count_if(~in_breach).over(date_window))
        .withColumn("next_date", lead("date").over(date_window))
        .filter(in_breach)
        .groupBy("customer_id", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("ledger_days"),
            F.max("excess").alias("peak_excess"),
            max_by("next_date", "date").alias("cleared_on"),
        )
        .drop("run")
    )


def payment_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate on-account payments to orders, oldest order first (FIFO).

    A receipt may be allocated to orders dated after it. Refunds are not allocated.
    """
    star = open_star(spark, source)
    return allocate_oldest_first(receivable_orders(star), receipts(star))


def receivables_aging(
    spark: SparkSession, source: Source, as_of: date = LAST_CLOSE_DATE
) -> DataFrame:
    """Return each customer's unpaid revenue on ``as_of`` by aging bucket. Payments apply FIFO."""
    daily_totals = daily_account_totals(open_star(spark, source)).filter(
        col("date") <= as_of
    )
    window = Window.partitionBy("customer_id")
    total_paid = greatest(F.sum("paid").over(window), lit(0))
    unpaid = least(
        "revenue", F.sum("revenue").over(window.orderBy("date")) - total_paid
    )
    age = datediff(lit(as_of), "date")
    bucket_totals = [
        money_sum(
            when(age.between(lower, upper) if upper else age >= lower, col("unpaid"))
        )
        for lower, upper in AGING_BUCKETS.values()
    ]
    return (
        daily_totals.withColumn("unpaid", unpaid)
        .filter("unpaid > 0")
        .groupBy("customer_id")
        .agg(
            money_sum("unpaid").alias("outstanding"),
            *[total.alias(name) for name, total in zip(AGING_BUCKETS, bucket_totals)],
            F.min("date").alias("oldest_open_date"),
        )
    )


def days_sales_outstanding(spark: SparkSession, source: Source) -> DataFrame:
    """Return month-end days sales outstanding (DSO) per country, based on that month's revenue."""
    star = open_star(spark, source)
    monthly_totals = account_totals(star, month_start("date").alias("month"))
    with_country = monthly_totals.join(star.customers, "customer_key")
    series = fill_months(with_country, "country", ["revenue", "paid"])
    month_window = Window.partitionBy("country").orderBy("month")
    receivables = F.sum(col("revenue") - col("paid")).over(month_window)
    dso = safe_divide(col("receivables"), col("revenue")) * dayofmonth(
        last_day("month")
    )
    return series.withColumn("receivables", receivables).withColumn(
        "days_outstanding", dso
    )


def receivable_orders(star: Star) -> DataFrame:
    """Return known customers' orders with positive revenue as (customer_id, id, date, amount)."""
    orders = star.customer_orders().filter("revenue > 0")
    return orders.selectExpr(
        "customer_id", "order_id AS id", "date", "revenue AS amount"
    )


def receipts(star: Star) -> DataFrame:
    """Return known customers' payments as (customer_id, id, date, amount), excluding refunds."""
    return (
        star.customer_payments()
        .filter("amount > 0")
        .groupBy("customer_id", col("payment_id").alias("id"), "date")
        .agg(money_sum("amount").alias("amount"))
    )


def account_totals(star: Star, *period: Column | str) -> DataFrame:
    """Sum ``revenue`` and ``paid`` by customer key and, if given, by ``period``."""
    sales = star.order_totals().select("customer_key", "date", "revenue")
    payments = star.payments.selectExpr("customer_key", "date", "amount AS paid")
    return (
        union_all([sales, payments])
        .groupBy("customer_key", *period)
        .agg(*_account_measures())
    )


def daily_account_totals(star: Star) -> DataFrame:
    """Sum ``revenue`` and ``paid`` per known customer for each day with a sale or payment."""
    customer_ids = star.customers.select("customer_key", "customer_id")
    return account_totals(star, "date").join(customer_ids, "customer_key")


def _account_measures() -> list[Column]:
    return [money_sum(name).alias(name) for name in ("revenue", "paid")]


def _running_balance() -> Column:
    date_window = Window.partitionBy("customer_id").orderBy("date")
    return F.sum(col("revenue") - col("paid")).over(date_window)
