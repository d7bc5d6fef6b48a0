"""Sales and payments over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    isnotnull,
    lag,
    lit,
    row_number,
    year,
)

from starmart.functions.dates import GRAINS, calendar_parts, date_key, month_start
from starmart.functions.money import line_value, money_sum, safe_divide
from starmart.operators.calendar import fill_months
from starmart.operators.frames import union_all
from starmart.reports.star import Star, line_measures, open_star, summed_measures
from starmart.schemas import UNKNOWN_KEY, UNKNOWN_TEXT
from starmart.sources.extracts import Source

CUSTOMER_LEVELS = ("customer_id", "city", "country")
PRODUCT_LEVELS = ("product_id", "supplier", "category_id")
_LABELS = ("city", "country", "supplier")


def sales_by_period(
    spark: SparkSession,
    source: Source,
    grain: str = "month",
    by: Sequence[str] = (),
    years: Sequence[int] = (),
    as_booked: bool = False,
) -> DataFrame:
    """Aggregate sales per year, quarter, month or day, grouped ``by`` customer and product levels.

    The levels are customer_id, city, country, product_id, supplier and category_id. Each grain
    includes its parent grains, and the grain 'all' aggregates over all time. Undated sales get a
    null period and sales of unknown members their own group, so totals reconcile with the fact
    table. If ``years`` is given, only those partitions of a mart are read.

    Current customer and product attributes are used by default. With ``as_booked``, a mart's sales
    are attributed to the customer version and category stored on each fact row instead.
    """
    star = open_star(spark, source, as_booked)
    _check_levels(grain, by, CUSTOMER_LEVELS + PRODUCT_LEVELS)
    customer_levels = [level for level in by if level in CUSTOMER_LEVELS]
    product_levels = [level for level in by if level in PRODUCT_LEVELS]
    period_cols = calendar_parts("date", grain)
    sales = _filter_years(
        star.sales if product_levels else star.order_totals(), years
    ).withColumns(period_cols)
    if not product_levels:
        totals = _aggregate_by_customer(
            star, sales, period_cols, customer_levels, summed_measures()
        )
    elif not customer_levels:
        totals = sales.groupBy(*period_cols, "product_key").agg(*line_measures())
        totals = totals.join(star.catalogue, "product_key", "left")
    else:
        keys = [*period_cols, *product_levels, "customer_key"]
        totals = (
            star.with_product(sales, *product_levels)
            .groupBy(*keys)
            .agg(*line_measures())
        )
        totals = star.with_customer(totals, *customer_levels)
    return _label_unknown(totals, by).groupBy(*period_cols, *by).agg(*summed_measures())


def payments_by_period(
    spark: SparkSession,
    source: Source,
    grain: str = "month",
    by: Sequence[str] = (),
    years: Sequence[int] = (),
    as_booked: bool = False,
) -> DataFrame:
    """Aggregate payments per payment year, quarter, month or day, grouped ``by`` customer levels.

    Uses current customer attributes or, with ``as_booked``, a mart's version on each payment date.
    """
    star = open_star(spark, source, as_booked)
    _check_levels(grain, by, CUSTOMER_LEVELS)
    period_cols = calendar_parts("date", grain)
    payments = _filter_years(star.payments, years).withColumns(period_cols)
    totals = _aggregate_by_customer(
        star, payments, period_cols, by, _payment_measures()
    )
    return _reaggregate_payments(_label_unknown(totals, by), [*period_cols, *by])


def sales_by_year_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return lines, units and revenue per year and product category (the mart's main report)."""
    return sales_by_period(spark, source, "year", by=["category_id"])


def sales_by_month_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return lines, units and revenue per month and customer country."""
    return sales_by_period(spark, source, "month", by=["country"])


def payments_by_quarter_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and sum of payments received per quarter and customer country."""
    return payments_by_period(spark, source, "quarter", by=["country"])


def summarize_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the payments fact table to one row per customer key and date key."""
    star = open_star(spark, source)
    daily_groups = star.payments.groupBy(
        "customer_key", date_key("date").alias("date_sk")
    )
    totals = daily_groups.agg(*_payment_measures()).join(
        star.customer_surrogates, "customer_key", "left"
    )
    return _reaggregate_payments(
        totals.fillna({"customer_sk": UNKNOWN_KEY}), ["customer_sk", "date_sk"]
    )


def time_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up daily sales and payments, with month, quarter and year subtotals and a grand total.

    Undated sales have null date parts at every level; ``level`` distinguishes them from the total.
    """
    star = open_star(spark, source)
    sales = star.order_totals().selectExpr(
        "date", "line_count AS row_count", "revenue AS total"
    )
    payments = star.payments.selectExpr("date", "1 AS row_count", "amount AS total")
    return union_all([_roll_up("sales", sales), _roll_up("payments", payments)])


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales and exact order counts for all eight groupings of year, country and category.

    ``rolled_up`` is a bitmask of the aggregated dimensions: 4 for year, 2 for country and 1 for
    category. An order has one year and country but can span categories. Counting it once per
    category and once overall makes order counts additive, so the cube runs on a small aggregate.
    """
    star = open_star(spark, source)
    is_first_in_order = (
        row_number().over(Window.partitionBy("order_id").orderBy("category_id")) == 1
    )
    order_categories = star.order_totals("category_id").withColumn(
        "is_first", is_first_in_order
    )
    count_exprs = [
        count("*").alias("category_orders"),
        count_if("is_first").alias("orders"),
    ]
    totals = _aggregate_by_customer(
        star,
        order_categories,
        ["year", "category_id"],
        ["country"],
        count_exprs + summed_measures(),
    )
    dimensions = ["year", "country", "category_id"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("category_orders", "orders")
    ] + summed_measures()
    return (
        _label_unknown(totals, dimensions)
        .groupBy(*dimensions)
        .agg(*sum_exprs)
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *sum_exprs)
        .withColumn(
            "order_count", expr("IF(rolled_up % 2 = 1, orders, category_orders)")
        )
        .select(
            "rolled_up", *dimensions, "order_count", "line_count", "quantity", "revenue"
        )
    )


def category_monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per category and month, with year-to-date totals and year-over-year growth.

    Each category covers every month from the first to the last sale overall, with gaps zero-filled.
    """
    star = open_star(spark, source)
    dated_sales = star.sales.filter(isnotnull("date")).withColumn(
        "month", month_start("date")
    )
    # Aggregate directly by category, so each task holds few groups regardless of product count.
    category_sales = star.with_product(dated_sales, "category_id").withColumn(
        "revenue", line_value()
    )
    monthly_revenue = fill_months(category_sales, "category_id", ["revenue"])
    category_window = Window.partitionBy("category_id").orderBy("month")
    ytd_window = Window.partitionBy("category_id", year("month")).orderBy("month")
    return monthly_revenue.withColumns(
        {
            "year_to_date": F.sum("revenue").over(ytd_window),
            "year_before": lag("revenue", 12).over(category_window),
        }
    ).withColumn(
        "growth", safe_divide(col("revenue") - col("year_before"), col("year_before"))
    )


def _check_levels(grain: str, levels: Sequence[str], allowed: Sequence[str]) -> None:
    if grain == "all" and not levels:
        raise ValueError("the grain 'all' needs a level to split by")
    if not set(levels) <= set(allowed):
        raise ValueError(
            f"cannot split by {list(levels)}; choose from {', '.join(allowed)}"
        )


def _filter_years(facts: DataFrame, years: Sequence[int]) -> DataFrame:
    return facts.filter(col("year").isin(*years)) if years else facts


def _payment_measures() -> list[Column]:
    return [count("*").alias("payment_count"), money_sum("amount").alias("paid")]


def _reaggregate_payments(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    payment_count = F.sum("payment_count").alias("payment_count")
    return totals.groupBy(*keys).agg(payment_count, money_sum("paid").alias("paid"))


def _aggregate_by_customer(
    star: Star,
    facts: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    measures: list[Column],
) -> DataFrame:
    """Aggregate by ``keys``; given ``levels``, also group by customer and join those attributes."""
    if not levels:
        return facts.groupBy(*keys).agg(*measures)
    totals = facts.groupBy(*keys, "customer_key").agg(*measures)
    return totals.join(
        star.customers.select("customer_key", *levels), "customer_key", "left"
    )


def _label_unknown(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    return df.fillna({level: UNKNOWN_TEXT for level in levels if level in _LABELS})


def _roll_up(fact_name: str, rows: DataFrame) -> DataFrame:
    # A rollup of empty input has no rows. This placeholder preserves only the grand total row.
    placeholder = rows.sparkSession.sql("SELECT 0 AS row_count")
    sum_exprs = [
        F.sum("row_count").alias("row_count"),
        money_sum("total").alias("total"),
    ]
    level = lit([*reversed(GRAINS), "total"])[bit_count(grouping_id())]
    return (
        union_all([rows.groupBy("date").agg(*sum_exprs), placeholder])
        .withColumns(calendar_parts("date"))
        .rollup(*GRAINS)
        .agg(level.alias("level"), *sum_exprs)
        .filter("row_count > 0 OR level = 'total'")
        .select(lit(fact_name).alias("fact"), "level", *GRAINS, "row_count", "total")
    )
