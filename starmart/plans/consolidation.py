"""Merge duplicate customers in an existing mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from starmart.functions.money import amount_or_zero
from starmart.operators.frames import union_all
from starmart.operators.history import merge_states
from starmart.operators.joins import lookup_join
from starmart.plans.etl import ensure_mart
from starmart.plans.mart import read_customer_states
from starmart.plans.restatement import restate
from starmart.quality.duplicates import group_customers
from starmart.rules import MERGES_TABLE, CleanSource
from starmart.schemas import CUSTOMER, FACT_TABLES
from starmart.scratch import materialize
from starmart.sources.extracts import Source
from starmart.sources.layer import Layer


def consolidate_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge each group of duplicate customers into its lowest id, and re-key both fact tables.

    If the target has no mart, one is built first with the full customer history. Returns the
    resulting customer versions with their sales and payment totals. Idempotent.
    """
    mart = ensure_mart(spark, source, target, change_feed=True)
    groups = group_customers(CleanSource.for_mart(source, mart).raw("src_customer"))
    merges = groups.filter("customer_id != group_id")
    merge_customers(mart, merges.selectExpr("customer_id", "group_id AS survivor_id"))
    return _describe_versions(mart)


def merge_customers(mart: Layer, merges: DataFrame) -> None:
    """Merge each ``customer_id`` into its ``survivor_id`` in the dimension and all fact tables.

    The survivor keeps its initial state and inherits the dated changes of all group members; the
    latest change per day is used. The merge mapping is also published, and later loads apply it.
    """
    merges = materialize(merges)
    if merges.isEmpty():
        return
    states = (
        lookup_join(read_customer_states(mart), merges, "customer_id")
        .filter("survivor_id IS NULL OR effective_date IS NOT NULL")
        .withColumn("customer_id", coalesce("survivor_id", "customer_id"))
    )
    restate(
        mart,
        merge_states([states], CUSTOMER),
        merges,
        **{MERGES_TABLE: _combine_with_previous_merges(mart, merges)}
    )


def _combine_with_previous_merges(mart: Layer, merges: DataFrame) -> DataFrame:
    """Union with the previous merges, remapping any whose survivor is now itself being merged."""
    if MERGES_TABLE not in mart:
        return merges
    previous_merges = lookup_join(
        mart.read(MERGES_TABLE), merges.toDF("survivor_id", "next_id"), "survivor_id"
    )
    return merges.unionByName(
        previous_merges.selectExpr(
            "customer_id", "coalesce(next_id, survivor_id) AS survivor_id"
        )
    )


def _describe_versions(mart: Layer) -> DataFrame:
    facts = union_all(mart.read(name) for name in FACT_TABLES)
    totals = facts.groupBy("customer_sk").agg(
        count("line_total").alias("line_count"),
        F.sum("line_total").alias("revenue"),
        count("amount").alias("payment_count"),
        F.sum("amount").alias("paid"),
    )
    return (
        mart.read("dim_customer")
        .join(totals, "customer_sk", "left")
        .fillna(0, subset=["line_count", "payment_count"])
        .withColumns({name: amount_or_zero(name) for name in ("revenue", "paid")})
    )
