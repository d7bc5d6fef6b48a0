"""Approximations of expensive aggregates, using mergeable sketches of bounded size."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
)

from starmart.functions.dates import month_start
from starmart.reports.star import Star, open_star
from starmart.rules import CleanSource
from starmart.schemas import MONEY
from starmart.sources.extracts import Source
from starmart.sources.layer import open_layer

# 2^13 HyperLogLog registers: 8 KB per sketch at most, and a standard error of about 1.2%.
SKETCH_LOG2_REGISTERS = 13
# A KLL sketch of this size typically has a rank error below 0.01%.
QUANTILE_SKETCH_SIZE = 16_384
PERCENTILES = (25, 50, 75, 95, 99)
# Counters per potential heavy hitter. Keeps the count error below 7% of the share threshold.
COUNTERS_PER_TOP_PRODUCT = 50
# Number of input partitions whose sketches one task merges before the final merge.
MERGE_FAN_IN = 256


def approx_distinct_buyers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate each category's distinct buyers per month, per year and over all time.

    Distinct counts are not additive, but sketches can be merged. One sketch per category and month
    is saved to the ``buyer_sketches`` table, and all estimates use those without rescanning sales.
    """
    sketches = build_buyer_sketches(open_star(spark, source))
    return estimate_buyers(open_layer(spark, target).save("buyer_sketches", sketches))


def build_buyer_sketches(star: Star) -> DataFrame:
    """Return the exact line count and an HLL sketch of known customers per category and month."""
    return (
        star.customer_orders("category_id")
        .groupBy("category_id", month_start("date").alias("month"))
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_agg("customer_id", SKETCH_LOG2_REGISTERS).alias("sketch"),
        )
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Merge monthly buyer sketches into estimates at the 'month', 'year' and 'all' levels."""
    periods_expr = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL)"
    return (
        sketches.selectExpr("*", f"{periods_expr} AS (level, period_start)")
        .groupBy("category_id", "level", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def approx_line_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quartiles and the 95th and 99th percentile of each category's line totals.

    Each estimate is an actual line total with a rank error of at most 0.1%.
    """
    star = open_star(spark, source)
    cents = (col("line_total") * 100).cast("long")
    sketches = _group_for_partial_merge(
        star.with_product(star.lines, "category_id"), "category_id"
    ).agg(
        count("*").alias("lines"),
        kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    probabilities = lit([percent / 100 for percent in PERCENTILES])
    quantiles = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch"), probabilities
    )
    return (
        sketches.groupBy("category_id")
        .agg(F.sum("lines").alias("line_count"), quantiles.alias("cents"))
        .withColumn("percent", lit(list(PERCENTILES)))
        .select("category_id", "line_count", inline(arrays_zip("percent", "cents")))
        .withColumn("line_total", (col("cents") * Decimal("0.01")).cast(MONEY))
        .select("category_id", "percent", "line_count", "line_total")
    )


def approx_top_products(
    spark: SparkSession, source: Source, share: float = 0.005
) -> DataFrame:
    """Find products on at least ``share`` of order lines, using a single-pass top-k sketch.

    The threshold is 10% below ``share``. This margin exceeds the sketch's error bound, so there are
    no false negatives, but products just under ``share`` may also be returned. Products missing
    from the catalogue are included, so this reads raw or staged lines rather than a mart.
    """
    threshold = 0.9 * share
    max_tracked = math.ceil(COUNTERS_PER_TOP_PRODUCT / share)
    lines = CleanSource(spark, source).lines.filter(isnotnull("product_id"))
    sketches = _group_for_partial_merge(lines).agg(
        count("*").alias("lines"),
        expr(f"approx_top_k_accumulate(product_id, {max_tracked})").alias("sketch"),
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {math.ceil(2 / threshold)})"
    return (
        # Without a grouping key, Spark would also try to merge in partitions that have no sketch.
        sketches.groupBy(lit("all"))
        .agg(F.sum("lines").alias("total_lines"), expr(top_k_expr).alias("top"))
        .selectExpr("inline(top) AS (product_id, line_estimate)", "total_lines")
        .filter(col("line_estimate") >= threshold * col("total_lines"))
    )


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and partition id range, so that no single task merges all sketches."""
    partition_group = floor(spark_partition_id() / MERGE_FAN_IN)
    return df.withColumn("_run", partition_group).groupBy(*keys, "_run")
