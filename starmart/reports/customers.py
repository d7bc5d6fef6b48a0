"""Sales by customer and location, order values, RFM scores and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, max_by

from starmart.functions.dates import month_start, calendar_months_between
from starmart.functions.money import money_sum, safe_divide
from starmart.functions.text import fill_unknown
from starmart.operators.distributions import exact_percentiles
from starmart.reports.star import LAST_CLOSE_DATE, Star, open_star, summed_measures
from starmart.scratch import checkpoint
from starmart.sources.extracts import Source


def sales_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders, lines, units and revenue per customer, with the first and last order dates.

    Undated sales and sales to unknown customers are grouped in one row with a null ``customer_id``.
    """
    star = open_star(spark, source)
    orders = star.order_totals()
    totals_by_key = orders.groupBy("customer_key").agg(
        count("*").alias("order_count"),
        *summed_measures(),
        F.min("date").alias("first_order"),
        F.max("date").alias("last_order"),
    )
    return (
        totals_by_key.join(star.customers, "customer_key", "left")
        .groupBy("customer_id")
        .agg(
            fill_unknown(max_by("name", "last_order")).alias("name"),
            F.sum("order_count").alias("order_count"),
            *summed_measures(),
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
        )
    )


def sales_by_place_at_sale(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales by the customer's country and city as of the order date (point-in-time)."""
    star = open_star(spark, source)
    orders_with_location = star.with_customer_on_date(
        star.order_totals(), ["country", "city"]
    )
    location_cols = [fill_unknown(name).alias(name) for name in ("country", "city")]
    return orders_with_location.groupBy(*location_cols).agg(*summed_measures())


def order_value_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact median, 90th and 99th percentile and maximum order value per month."""
    orders = (
        open_star(spark, source).order_totals().withColumn("month", month_start("date"))
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99, "max_value": 100}
    return exact_percentiles(
        orders, "revenue", percentiles, ["month"], count="order_count"
    )


def customer_rfm(
    spark: SparkSession, source: Source, as_of: date = LAST_CLOSE_DATE
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and revenue, by exact quintile.

    Scores depend on how many customers rank strictly lower, so ties get the same score.
    """
    buyers = checkpoint(compute_rfm_metrics(open_star(spark, source), as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("revenue"),
    }
    values = buyers.unpivot(
        [], [m.alias(score) for score, m in metrics.items()], "score", "merit"
    )
    quintiles = {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    scores = dict.fromkeys(metrics, lit(1))
    # A value exceeds the first quintile cutoff if and only if at least 20% of customers rank lower.
    for cutoffs in exact_percentiles(values, "merit", quintiles, ["score"]).collect():
        scores[cutoffs.score] += sum(
            (metrics[cutoffs.score] > cutoffs[q]).cast("int") for q in quintiles
        )
    return buyers.withColumns(scores)


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly active customers, revenue and retention per first-purchase-month cohort."""
    star = open_star(spark, source)
    activity = (
        star.order_totals()
        .groupBy("customer_key", month_start("date").alias("month"))
        .agg(money_sum("revenue").alias("revenue"))
        .join(star.customers.select("customer_key", "customer_id"), "customer_key")
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy(
            "customer_id",
            "cohort",
            calendar_months_between("cohort", "month").alias("months_since"),
        )
        .agg(money_sum("revenue").alias("revenue"))
    )
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        activity.groupBy("cohort", "months_since")
        .agg(
            count("*").alias("active_customers"), money_sum("revenue").alias("revenue")
        )
        .select(
            "cohort",
            "months_since",
            "active_customers",
            cohort_size.alias("cohort_size"),
            "revenue",
        )
        .withColumn(
            "retention", safe_divide(col("active_customers"), col("cohort_size"))
        )
    )


def compute_rfm_metrics(star: Star, as_of: date) -> DataFrame:
    """Return recency_days, order_count and revenue per customer with sales through ``as_of``."""
    totals_by_key = (
        star.order_totals()
        .filter(col("date") <= as_of)
        .groupBy("customer_key")
        .agg(
            F.max("date").alias("date"), count("*").alias("orders"), *summed_measures()
        )
    )
    return (
        totals_by_key.join(star.customers, "customer_key")
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("date")).alias("recency_days"),
            F.sum("orders").alias("order_count"),
            money_sum("revenue").alias("revenue"),
        )
    )
