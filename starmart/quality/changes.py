"""Source change checks: daily row volumes, corrected orders and customer extract diffs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    dayofweek,
    lead,
    lit,
    min_by,
    size,
    sort_array,
    to_date,
    when,
)

from starmart.functions.money import line_value, amount_or_zero
from starmart.operators.cleaning import filter_accepted_rows, get_latest_records
from starmart.operators.frames import union_all
from starmart.operators.history import diff_members
from starmart.operators.joins import lookup_join
from starmart.rules import HEADER_RULES, CleanSource
from starmart.schemas import CUSTOMER
from starmart.scratch import materialize
from starmart.sources.extracts import Source, extract_table
from starmart.sources.layer import existing_layer

FEEDS = ("order_header", "order_line", "payment")


def arrival_volumes(
    spark: SparkSession, source: Source, weeks: int = 5, factor: int = 2
) -> DataFrame:
    """Compare each feed's daily row count to a baseline to detect missing or duplicate deliveries.

    Reconciling staging with the mart cannot detect a file that never arrived. ``usual_count`` is
    the median for the same weekday over the previous ``weeks`` weeks, or null until there is enough
    history. ``status`` is 'silent' if no rows arrived, 'low' or 'high' if the count is off by more
    than a factor of ``factor``, and 'normal' otherwise.
    """
    weekday_window = Window.partitionBy("table_name", dayofweek("received_date"))
    prior_counts = collect_list("row_count").over(
        weekday_window.orderBy("received_date").rowsBetween(-weeks, -1)
    )
    median = when(
        size(prior_counts) == weeks, sort_array(prior_counts)[(weeks - 1) // 2]
    )
    row_count = col("row_count")
    baseline = col("usual_count")
    status = (
        when((row_count == 0) & (baseline > 0), "silent")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .when(baseline.isNotNull(), "normal")
    )
    daily_counts = union_all(
        _count_rows_per_day(name, extract_table(spark, source, name)) for name in FEEDS
    )
    return (
        _fill_missing_days(daily_counts)
        .withColumn("usual_count", median)
        .withColumn("status", status)
    )


def corrected_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose customer or order date differs between their first and latest header.

    ``revenue`` is the amount reassigned to another customer or period since it was first reported.
    """
    clean_source = CleanSource(spark, source)
    headers = filter_accepted_rows(clean_source.raw("order_header"), HEADER_RULES).drop(
        "received_at"
    )
    first_values = [
        min_by(c, "src_seq").alias(f"first_{c}") for c in ("customer_id", "order_date")
    ]
    corrected_headers = materialize(
        get_latest_records(headers, ["order_id"], *first_values)
        .filter(
            "NOT (customer_id <=> first_customer_id AND order_date <=> first_order_date)"
        )
        .drop("src_seq")
    )
    order_totals = (
        lookup_join(
            clean_source.lines, corrected_headers.select("order_id"), "order_id", "semi"
        )
        .groupBy("order_id")
        .agg(count("*").alias("line_count"), F.sum(line_value()).alias("revenue"))
    )
    corrections = corrected_headers.join(order_totals, "order_id", "left").fillna(
        {"line_count": 0}
    )
    return corrections.withColumn("revenue", amount_or_zero("revenue"))


def customer_extract_diff(
    spark: SparkSession, source: Source, mart: str | None = None
) -> DataFrame:
    """Diff the customer extract against the stored dimension before merging it.

    Uses the dimension in ``mart`` if given, otherwise the inherited one. A merge never deletes
    customers, so only this check reports those missing from the source (as 'lost').
    """
    if mart is None:
        clean_source = CleanSource(spark, source)
        return diff_members(
            clean_source.raw("stored_customer_dim"), clean_source.customers, CUSTOMER
        )
    mart_layer = existing_layer(spark, mart)
    source_customers = CleanSource.for_mart(source, mart_layer).customers
    return diff_members(mart_layer.read("dim_customer"), source_customers, CUSTOMER)


def _count_rows_per_day(table_name: str, feed: DataFrame) -> DataFrame:
    day = to_date("received_at").alias("day")
    return feed.groupBy(lit(table_name).alias("table_name"), day).count()


def _fill_missing_days(daily_counts: DataFrame) -> DataFrame:
    """Zero-fill each feed from its first day to the last day of any feed, exposing stale feeds."""
    daily_counts = materialize(daily_counts)
    next_day = lead("day").over(Window.partitionBy("table_name").orderBy("day"))
    return (
        daily_counts.withColumn("last_day", daily_counts.agg(F.max("day")).scalar())
        .withColumn("quiet_until", coalesce(date_sub(next_day, 1), "last_day"))
        .selectExpr("*", "explode(sequence(0, datediff(quiet_until, day))) AS days_on")
        .selectExpr(
            "table_name",
            "date_add(day, days_on) AS received_date",
            "IF(days_on = 0, count, 0) AS row_count",
        )
    )
