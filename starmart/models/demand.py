"""Demand models: next-month product forecasts, next-year category forecasts and price elasticity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    ln,
    map_from_entries,
    max_by,
    median,
    min_by,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from starmart.functions.dates import month_start, calendar_months_between
from starmart.models import CUTOFF
from starmart.reports.products import product_totals
from starmart.reports.star import Star, open_star
from starmart.scratch import checkpoint
from starmart.sources.extracts import Source

# Weight of each adjacent month in a month's seasonal baseline.
SEASON_SMOOTHING = 0.15
# Below this variance, prices are effectively constant and the slope is undefined.
MIN_PRICE_VARIANCE = 1e-9


def product_demand_smoothing(
    spark: SparkSession, source: Source, alpha: float = 0.3
) -> DataFrame:
    """Forecast each product's units for next month by simple exponential smoothing.

    Each series is zero-filled from the product's first sale to the latest month with any sales.
    With one value per month, it is short enough to aggregate as an array inside the JVM.
    """
    star = open_star(spark, source)
    totals = product_totals(star, month_start("date").alias("month"))
    monthly_sales = totals.join(star.products, "product_key")
    history = checkpoint(
        monthly_sales.groupBy("product_id").agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            _monthly_units_map("month").alias("sold"),
        )
    )

    def get_units(offset: Column) -> Column:
        return coalesce(try_element_at("sold", add_months("first", offset)), lit(0.0))

    def make_state(level: Column, error: Column) -> Column:
        return struct(level.alias("level"), error.alias("error"))

    def update_state(state: Column, offset: Column) -> Column:
        residual = get_units(offset) - state.level
        return make_state(state.level + alpha * residual, state.error + F.abs(residual))

    history = history.withColumn("latest", history.agg(F.max("last")).scalar())
    elapsed_months = calendar_months_between("first", "latest")
    initial_state = make_state(get_units(lit(0)), lit(0.0))
    final_state = aggregate(
        sequence(lit(0), elapsed_months), initial_state, update_state
    )
    return history.withColumn("end", final_state).select(
        "product_id",
        (elapsed_months + 1).alias("months"),
        col("end.level").alias("forecast"),
        try_divide("end.error", elapsed_months).alias("mean_absolute_error"),
    )


def category_demand_forecast(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast and actual units per category for the twelve months from ``cutoff``.

    A month's seasonal baseline is its median over earlier years, smoothed with adjacent months. The
    forecast scales it by the median ratio of last year's monthly sales to their baselines. Medians
    make the forecast robust to outlier orders. ``cutoff`` must be the first day of a month.
    """
    offset = col("offset")
    quantity = col("quantity")
    monthly_stats = (
        _category_series(open_star(spark, source), cutoff)
        .groupBy(
            "category_id", add_months(lit(cutoff), pmod(offset, 12)).alias("month")
        )
        .agg(
            median(when(offset < 0, quantity)).alias("typical"),
            F.sum(when(offset.between(-12, -1), quantity)).alias("last_year"),
            F.sum(when(offset >= 0, quantity)).alias("actual_quantity"),
        )
    )
    by_category = Window.partitionBy("category_id")
    by_month = by_category.orderBy("month")
    prev_median = coalesce(
        lag("typical").over(by_month), max_by("typical", "month").over(by_category)
    )
    next_median = coalesce(
        lead("typical").over(by_month), min_by("typical", "month").over(by_category)
    )
    baseline = (1 - 2 * SEASON_SMOOTHING) * col("typical") + SEASON_SMOOTHING * (
        prev_median + next_median
    )
    growth = median((col("last_year") + 1) / (col("season") + 1)).over(by_category)
    forecast = (col("season") * growth).alias("forecast_quantity")
    with_baseline = monthly_stats.withColumn("season", baseline)
    return with_baseline.select("category_id", "month", "actual_quantity", forecast)


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a per-category OLS regression of log quantity on log price relative to list price.

    The list price only adds a constant offset to a product's log prices. Order lines are therefore
    aggregated to per-product moments before any join, and the moments are then pooled by category.
    """
    star = open_star(spark, source)
    log_price = ln("unit_price")
    log_units = ln("quantity")
    product_moments = (
        star.lines.filter("unit_price > 0")
        .groupBy("product_key")
        .agg(
            count("*").alias("lines"),
            avg(log_price).alias("log_price"),
            avg(log_units).alias("y"),
            var_pop(log_price).alias("variance"),
            covar_pop(log_price, log_units).alias("covariance"),
        )
        .join(
            star.catalogue.filter("sale_price > 0 AND category_id IS NOT NULL"),
            "product_key",
        )
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("lines") * value) / F.sum("lines")

    x = col("log_price") - ln("sale_price")
    y = col("y")
    variance = weighted_mean(col("variance") + x * x) - weighted_mean(
        x
    ) * weighted_mean(x)
    covariance = weighted_mean(col("covariance") + x * y) - weighted_mean(
        x
    ) * weighted_mean(y)
    slope = when(variance >= MIN_PRICE_VARIANCE, covariance / variance)
    return product_moments.groupBy("category_id").agg(
        F.sum("lines").alias("line_count"),
        slope.alias("elasticity"),
        (weighted_mean(y) - slope * weighted_mean(x)).alias("intercept"),
    )


def _category_series(star: Star, cutoff: date) -> DataFrame:
    """Return zero-filled monthly units per category, indexed by month ``offset`` from the cutoff.

    Only categories with sales before the cutoff are included, each with at least 12 prior months.
    """
    monthly_sales = (
        product_totals(
            star, calendar_months_between(lit(cutoff), "date").alias("offset")
        )
        .join(star.catalogue.filter(isnotnull("category_id")), "product_key")
        .groupBy("category_id", "offset")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return (
        monthly_sales.groupBy("category_id")
        .agg(F.min("offset").alias("first"), _monthly_units_map("offset").alias("sold"))
        .filter("first < 0")
        .withColumn("offset", explode(sequence(least("first", lit(-12)), lit(11))))
        .withColumn("quantity", coalesce(try_element_at("sold", "offset"), lit(0)))
    )


def _monthly_units_map(month: str) -> Column:
    """Collect a series into a month-to-quantity map, bounded in size by the number of months."""
    return map_from_entries(collect_list(struct(month, "quantity")))
