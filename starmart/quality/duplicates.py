"""Detection of duplicate customers stored under different ids in the order system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, lit, lower

from starmart.functions.text import normalize_whitespace
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.matching import match_within_one_edit
from starmart.rules import get_latest_members
from starmart.schemas import CUSTOMER
from starmart.scratch import checkpoint, materialize
from starmart.sources.extracts import Source, extract_table


def customer_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group each customer with its likely duplicates.

    Two customers match if they share a city and country and their names are within edit distance 1,
    ignoring case and extra whitespace. Groups are the connected components of these matches.
    ``group_id`` is the lowest customer id in the group.
    """
    groups = materialize(group_customers(extract_table(spark, source, "src_customer")))
    sizes = groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(groups, sizes, "group_id").select(
        "customer_id", "group_id", "group_size"
    )


def group_customers(raw_customers: DataFrame) -> DataFrame:
    """Map each ``customer_id`` to a ``group_id``, or to itself if name, city or country is null."""
    name, city, country = (
        lower(normalize_whitespace(column)) for column in ("name", "city", "country")
    )
    # Normalized text contains no tabs, so a tab is a safe delimiter.
    blocking_key = concat(city, lit("\t"), country)
    customers = materialize(
        get_latest_members(raw_customers, CUSTOMER).select(
            "customer_id", blocking_key.alias("block"), name.alias("name")
        )
    )
    match_keys = ["block", "name"]
    names = checkpoint(
        customers.dropna().groupBy(*match_keys).agg(F.min("customer_id").alias("id"))
    )
    components = connected_components(match_within_one_edit(names)).withColumnRenamed(
        "node", "id"
    )
    groups = materialize(
        names.join(components, "id", "left").select(
            *match_keys, coalesce("root", "id").alias("root")
        )
    )
    return lookup_join(customers, groups, match_keys).select(
        "customer_id", coalesce("root", "customer_id").alias("group_id")
    )
