"""Per-customer product recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from starmart.models import CUTOFF
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import add_running_totals
from starmart.reports.star import Star, open_star
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.extracts import Source

# Popularity weight of a buyer in the last twelve months. Earlier buyers have weight 1.
RECENT_BUYER_WEIGHT = 10
# Number of purchased products at which a customer's preferences weigh as much as the global prior.
PRIOR_PURCHASES = 30
# Key of the group of all products. It cannot collide with a category, since blank text is null.
_GLOBAL_GROUP = ""
_RANKS_PER_CHUNK = 10_000


def product_recommendations(
    spark: SparkSession, source: Source, count: int = 10, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend the top ``count`` products that each buyer had not purchased before ``cutoff``.

    A product's score is its global popularity times a boost for the customer's relative affinity
    for its category. Within a product group (``shelf``: a category or the whole catalogue), the
    ranking is thus the same for all customers. If a customer has purchased n products in a group,
    only its top n + ``count`` are candidates, so the result is exact without a cross join of
    customers and products.
    """
    purchases = materialize(_weighted_purchases(open_star(spark, source), cutoff))
    group_key = explode(array_compact(array("category_id", lit(_GLOBAL_GROUP))))
    group_purchases = purchases.withColumn("shelf", group_key)
    jobs = {
        "ranked": lambda: materialize(_rank_products(group_purchases)),
        "slots": lambda: materialize(
            _candidate_ranks(_compute_boosts(group_purchases, purchases.count()), count)
        ),
    }
    ranked_products, candidate_ranks = run_concurrently(spark, jobs).values()
    by_score = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        lookup_join(candidate_ranks, ranked_products, ["shelf", "rank"], "inner")
        .groupBy("customer_id", "product_id")
        .agg(F.max(col("popularity") * col("boost")).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "anti")
        .withColumn("position", row_number().over(by_score))
        .filter(col("position") <= count)
        .select("customer_id", "position", "product_id", "score")
    )


def _rank_products(group_purchases: DataFrame) -> DataFrame:
    """Compute each product's ``popularity`` and its ``rank`` within each of its groups."""
    popularity = group_purchases.groupBy("shelf", "product_id").agg(
        F.sum("weight").alias("popularity")
    )
    by_popularity = [desc("popularity"), "product_id"]
    ranked = add_running_totals(popularity, {"rank": lit(1)}, by_popularity, ["shelf"])
    return ranked.select(*popularity.columns, "rank")


def _compute_boosts(group_purchases: DataFrame, total_purchases: int) -> DataFrame:
    """Compute the purchase count (``bought``) and affinity ``boost`` per customer and group."""
    customer_counts = group_purchases.groupBy("customer_id", "shelf").agg(
        F.count("*").alias("bought")
    )
    group_counts = group_purchases.groupBy("shelf").agg(
        F.count("*").alias("bought_by_all")
    )
    prior_count = PRIOR_PURCHASES * col("bought_by_all") / total_purchases
    boost = when(col("shelf") == _GLOBAL_GROUP, 1.0).otherwise(
        1 + col("bought") / prior_count
    )
    return lookup_join(
        customer_counts, group_counts, "shelf", census=group_purchases
    ).withColumn("boost", boost)


def _candidate_ranks(boosts: DataFrame, count: int) -> DataFrame:
    """Generate one row per candidate rank, in chunks to spread large customers across tasks."""
    max_rank = col("bought") + count
    chunk_start = explode(sequence(lit(1), max_rank, lit(_RANKS_PER_CHUNK)))
    chunks = boosts.withColumn("start", chunk_start).repartition(
        "customer_id", "shelf", "start"
    )
    ranks = sequence("start", least(col("start") + _RANKS_PER_CHUNK - 1, max_rank))
    return chunks.select("customer_id", "shelf", "boost", explode(ranks).alias("rank"))


def _weighted_purchases(star: Star, cutoff: date) -> DataFrame:
    """Return distinct known (customer, product) pairs before ``cutoff``, weighted by recency."""
    purchases = materialize(
        star.sales.filter(col("date") < cutoff)
        .groupBy("customer_key", "product_key")
        .agg(F.max("date").alias("date"))
    )
    customers = star.customers.select("customer_key", "customer_id")
    products = star.products.select("product_key", "product_id", "category_id")
    customer_purchases = lookup_join(purchases, customers, "customer_key", "inner")
    is_recent = F.max("date") >= add_months(lit(cutoff), -12)
    return (
        lookup_join(
            customer_purchases, products, "product_key", "inner", census=purchases
        )
        .groupBy("customer_id", "product_id", "category_id")
        .agg(when(is_recent, RECENT_BUYER_WEIGHT).otherwise(1).alias("weight"))
    )
