"""Sales by product, supplier and category."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    unix_date,
    when,
)

from starmart.functions.money import (
    line_value,
    money_sum,
    amount_or_zero,
    prorate,
    safe_divide,
)
from starmart.functions.text import fill_unknown
from starmart.operators.ordering import add_running_totals
from starmart.operators.sizing import estimate_scan_partitions, dealt_out
from starmart.reports.star import (
    LAST_CLOSE_DATE,
    Star,
    line_measures,
    open_star,
    summed_measures,
)
from starmart.scratch import checkpoint
from starmart.sources.extracts import Source

# A product gets the first class whose threshold exceeds the revenue % of all products ranked above.
ABC_THRESHOLDS = {"A": 80, "B": 95}
# Number of salt buckets used to pre-aggregate each product and period, to mitigate skew.
SALTS_PER_GROUP = 64


def sales_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders, lines, units and revenue per product id. Unknown products share one row."""
    star = open_star(spark, source)
    return (
        star.with_product(star.lines, "product_id")
        .groupBy("product_id")
        .agg(count_distinct("order_id").alias("order_count"), *line_measures())
        .join(star.products.select("product_id", "name"), "product_id", "left")
        .withColumn("name", fill_unknown("name"))
        .select(
            "product_id", "name", "order_count", "line_count", "quantity", "revenue"
        )
    )


def sales_by_supplier(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each supplier's sales with their value at list price to measure discounting.

    ``realisation`` is revenue as a share of list value. Products without a positive list price are
    excluded from the comparison but included in the sales totals.
    """
    star = open_star(spark, source)
    totals_by_price = star.lines.groupBy("product_key", "unit_price").agg(
        *line_measures()
    )
    has_list_price = col("sale_price") > 0
    list_value = money_sum(when(has_list_price, col("quantity") * col("sale_price")))
    return (
        star.with_product(totals_by_price, "supplier", "sale_price")
        .groupBy(fill_unknown("supplier").alias("supplier"))
        .agg(
            *summed_measures(),
            list_value.alias("list_value"),
            expr("sum(IF(unit_price < sale_price, line_count, 0))").alias(
                "discounted_lines"
            ),
            safe_divide(F.sum(when(has_list_price, col("revenue"))), list_value).alias(
                "realisation"
            ),
        )
    )


def sales_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales per category with its description, including categories with no sales.

    Sales with an unknown category share one row. ``products_sold`` counts only catalogue products.
    """
    star = open_star(spark, source)
    category_sales = (
        star.lines.groupBy("product_key")
        .agg(*line_measures())
        .join(star.catalogue, "product_key", "left")
        .groupBy("category_id")
        .agg(count("product_id").alias("products_sold"), *summed_measures())
    )
    return (
        star.categories.select("category_id", "description")
        .join(category_sales, "category_id", "full")
        .withColumns(
            {
                "description": fill_unknown("description"),
                "revenue": amount_or_zero("revenue"),
            }
        )
        .fillna(0, subset=["products_sold", "line_count", "quantity"])
    )


def product_daily_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return units per product and sale date, with rolling totals over 7 and 28 calendar days."""
    star = open_star(spark, source)
    products = dealt_out(
        star.products, estimate_scan_partitions(star.sales), "product_key"
    )
    daily_totals = product_totals(star, "date").join(products, "product_key")
    product_window = Window.partitionBy("product_key").orderBy(unix_date("date"))
    rolling_sums = [
        F.sum("quantity")
        .over(product_window.rangeBetween(1 - days, 0))
        .alias(f"quantity_{days}d")
        for days in (7, 28)
    ]
    return daily_totals.select("product_id", "date", "quantity", *rolling_sums)


def top_products_per_category(
    spark: SparkSession, source: Source, top: int = 5
) -> DataFrame:
    """Return the top products by revenue per category and year, with their revenue share."""
    group_keys = ["year", "category_id"]
    yearly_sales = _yearly_totals(open_star(spark, source)).filter(
        isnotnull("category_id")
    )
    # Rank separately from the totals so Spark applies the top-N limit before and after the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("revenue"), "product_id")
    ranked = yearly_sales.withColumn("position", row_number().over(rank_window))
    totals = yearly_sales.groupBy(*group_keys).agg(money_sum("revenue").alias("total"))
    return (
        ranked.filter(col("position") <= top)
        .join(totals, group_keys)
        .withColumn("share", safe_divide(col("revenue"), col("total")))
        .select(*group_keys, "position", "product_id", "revenue", "share")
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all catalogue products by revenue and classify them as A, B or C by cumulative share."""
    star = open_star(spark, source)
    product_revenue = star.lines.groupBy("product_key").agg(
        money_sum("line_total").alias("revenue")
    )
    catalogue = star.products.join(product_revenue, "product_key", "left").select(
        "product_id", amount_or_zero("revenue").alias("revenue")
    )
    ranked = add_running_totals(
        catalogue,
        {"position": lit(1), "cumulative_revenue": col("revenue")},
        order_by=[desc("revenue"), "product_id"],
    )
    total_revenue = col("final_cumulative_revenue")
    preceding_revenue = col("cumulative_revenue") - col("revenue")
    class_exprs = [
        when(preceding_revenue * 100 < total_revenue * pct, name)
        for name, pct in ABC_THRESHOLDS.items()
    ]
    abc_class = coalesce(*class_exprs, lit("C")).alias("abc_class")
    return ranked.select(
        "product_id", "position", "revenue", "cumulative_revenue", abc_class
    )


def price_volume_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each category's year-over-year revenue change into price and volume effects.

    For products sold in both years, ``volume_effect`` is the change in units at the prior year's
    average price and ``price_effect`` is the remainder. Adding ``new_revenue`` and subtracting
    ``lost_revenue``, which cover products sold in only one of the years, gives the total change.
    """
    yearly_sales = _yearly_totals(open_star(spark, source))
    first_year, last_year = yearly_sales.agg(F.min("year"), F.max("year")).first()
    group_keys = ["category_id", "product_id"]
    current_and_prior = yearly_sales.selectExpr(
        *group_keys,
        """stack(2, year, quantity, revenue, NULL, NULL, year + 1, NULL, NULL, quantity, revenue)
           AS (year, quantity, revenue, old_quantity, old_revenue)""",
    )
    measures = ("quantity", "revenue", "old_quantity", "old_revenue")
    quantity, revenue, old_quantity, old_revenue = map(col, measures)
    return (
        current_and_prior.filter(
            (col("year") > first_year) & (col("year") <= last_year)
        )
        .groupBy("year", *group_keys)
        .agg(*[F.max(name).alias(name) for name in measures])
        .withColumn(
            "volume", prorate(old_revenue, quantity - old_quantity, old_quantity)
        )
        .groupBy("year", "category_id")
        .agg(
            money_sum("volume").alias("volume_effect"),
            money_sum(revenue - old_revenue - col("volume")).alias("price_effect"),
            money_sum(when(old_revenue.isNull(), revenue)).alias("new_revenue"),
            money_sum(when(revenue.isNull(), old_revenue)).alias("lost_revenue"),
        )
    )


def dormant_products(
    spark: SparkSession, source: Source, as_of: date = LAST_CLOSE_DATE, months: int = 6
) -> DataFrame:
    """Return catalogue products never sold, or not sold in the ``months`` through ``as_of``."""
    star = open_star(spark, source)
    product_sales = (
        star.sales.filter(col("date") <= as_of)
        .groupBy("product_key")
        .agg(F.max("date").alias("last_sold"), F.sum("quantity").alias("quantity"))
    )
    cutoff_date = add_months(date_add(lit(as_of), 1), -months)
    return (
        star.products.join(product_sales, "product_key", "left")
        .filter(isnull("last_sold") | (col("last_sold") < cutoff_date))
        .withColumn("idle_days", datediff(lit(as_of), "last_sold"))
        .select("product_id", "last_sold", "idle_days", "quantity")
        .fillna({"quantity": 0})
    )


def product_totals(star: Star, period: Column | str) -> DataFrame:
    """Aggregate sales measures by product key and ``period``, excluding undated sales."""
    dated_sales = star.sales.filter(isnotnull("date"))
    num_partitions = estimate_scan_partitions(dated_sales)
    if not num_partitions:
        return dated_sales.groupBy("product_key", period).agg(*line_measures())
    # There can be nearly as many groups as rows, so size both shuffles in proportion to the input.
    salt = pmod(spark_partition_id(), SALTS_PER_GROUP).alias("_piece")
    salted_sales = dated_sales.select(
        "product_key", period, salt, "quantity", "unit_price"
    )
    group_keys = salted_sales.columns[:2]
    return (
        salted_sales.repartition(num_partitions, *group_keys, "_piece")
        .withColumn("line_total", line_value())
        .groupBy(*group_keys, "_piece")
        .agg(*line_measures())
        .repartition(num_partitions, "product_key")
        .groupBy(*group_keys)
        .agg(*summed_measures())
    )


def _yearly_totals(star: Star) -> DataFrame:
    """Checkpoint yearly units and revenue per catalogue product; both callers read them twice."""
    totals = product_totals(star, "year").join(star.catalogue, "product_key")
    return checkpoint(
        totals.select("year", "category_id", "product_id", "quantity", "revenue")
    )
