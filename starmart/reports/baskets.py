"""Market basket analysis. A basket is the set of distinct catalogue products in one order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from starmart.operators.baskets import Baskets
from starmart.operators.graphs import page_rank
from starmart.operators.joins import lookup_join
from starmart.reports.star import open_star
from starmart.scratch import materialize
from starmart.sources.extracts import Source

MIN_SHARED_BASKETS = 3


def basket_pairs(
    spark: SparkSession, source: Source, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return frequent product pairs with their lift and their confidence in each direction."""
    baskets = Baskets(_basket_rows(spark, source), min_baskets)
    pairs = materialize(baskets.frequent_pairs())
    item_counts = baskets.item_counts()
    with_count_a = lookup_join(pairs, item_counts.toDF("item_a", "count_a"), "item_a")
    return lookup_join(
        with_count_a, item_counts.toDF("item_b", "count_b"), "item_b", census=pairs
    ).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "basket_count",
        "basket_count / count_a AS confidence_a",
        "basket_count / count_b AS confidence_b",
        f"basket_count / count_a * {baskets.count} / count_b AS lift",
    )


def frequent_baskets(
    spark: SparkSession, source: Source, min_baskets: int = 5, min_share: float = 0.0005
) -> DataFrame:
    """Return all frequent itemsets of two or more products, as candidates for bundles."""
    baskets = Baskets(_basket_rows(spark, source), min_baskets, min_share)
    return baskets.frequent_sets().select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        "basket_count",
    )


def product_copurchase_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank products by PageRank on the co-purchase graph, weighted by shared basket count."""
    edges = Baskets(_basket_rows(spark, source), MIN_SHARED_BASKETS).frequent_pairs()
    ranks = page_rank(edges.toDF("a", "b", "weight"), iterations, damping)
    return ranks.withColumnRenamed("node", "product_id")


def _basket_rows(spark: SparkSession, source: Source) -> DataFrame:
    star = open_star(spark, source)
    matched_lines = star.with_product(star.lines, "product_id", how="inner")
    return matched_lines.selectExpr("order_id AS basket", "product_id AS item")
