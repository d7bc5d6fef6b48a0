"""Suggested corrections inferred from the data. No stored table is modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lower

from starmart.functions.text import normalize_whitespace
from starmart.operators.distributions import exact_percentiles
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join
from starmart.operators.matching import match_within_one_edit
from starmart.operators.ordering import assign_surrogate_keys
from starmart.rules import MASTER_TABLES, CleanSource, get_latest_members
from starmart.scratch import materialize
from starmart.sources.extracts import Source, extract_table

# Columns whose values are shared by many members, so a misspelling splits a group in every report.
GROUPING_COLUMNS = {
    "src_customer": ["country"],
    "src_product": ["supplier", "category_id"],
}


def spelling_suggestions(
    spark: SparkSession, source: Source, factor: int = 5
) -> DataFrame:
    """Find countries, suppliers and category ids that are likely typos of a more frequent value.

    ``suggestion`` is the most frequent spelling within edit distance 1 of ``value``, ignoring case,
    provided that at least ``factor`` times as many members use it. Once confirmed, the pairs can be
    passed to ``correct_values`` as replacements.
    """
    value_counts = (
        union_all(
            _grouping_values(spark, source, table_name)
            for table_name in GROUPING_COLUMNS
        )
        .groupBy("column_name", "value")
        .agg(count("*").alias("member_count"))
        .withColumns({"block": col("column_name"), "name": lower("value")})
    )
    most_common_first = [desc("member_count"), "value", "block"]
    spellings = materialize(
        assign_surrogate_keys(value_counts, most_common_first, "id")
    )
    suggestions = spellings.selectExpr(
        "id AS best_id", "value AS suggestion", "member_count AS suggestion_count"
    )
    matched = lookup_join(
        spellings, _min_id_within_one_edit(spellings), ["block", "name"]
    )
    return (
        lookup_join(matched, suggestions, "best_id")
        .filter("suggestion != value")
        .filter(col("suggestion_count") >= factor * col("member_count"))
        .select(
            "column_name", "value", "member_count", "suggestion", "suggestion_count"
        )
    )


def price_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a price for each order line rejected only for a missing or negative unit price.

    ``basis`` is 'median' (the exact median of the product's positive selling prices) or, as a
    fallback, 'list' (its positive list price). Lines with neither are omitted.
    """
    clean_source = CleanSource(spark, source)
    rejected_lines = materialize(
        clean_source.rejected("order_line").filter("reject_reason = 'bad_unit_price'")
    )
    product_ids = rejected_lines.select("product_id").distinct()
    priced_lines = lookup_join(
        clean_source.lines.filter("unit_price > 0"), product_ids, "product_id", "semi"
    )
    median_prices = exact_percentiles(
        priced_lines, "unit_price", {"median": 50}, ["product_id"]
    )
    list_prices = clean_source.products.filter("sale_price > 0").join(
        product_ids, "product_id", "semi"
    )
    prices = materialize(
        median_prices.join(list_prices, "product_id", "full").selectExpr(
            "product_id",
            "coalesce(median, sale_price) AS suggested_price",
            "IF(median IS NULL, 'list', 'median') AS basis",
        )
    )
    columns = ["order_id", "line_number", "product_id", "quantity", "unit_price"]
    return lookup_join(rejected_lines, prices, "product_id").select(
        *columns, "suggested_price", "basis"
    )


def _min_id_within_one_edit(spellings: DataFrame) -> DataFrame:
    """Return ``best_id`` per block and name: the lowest id within one edit, including its own."""
    names = materialize(spellings.groupBy("block", "name").agg(F.min("id").alias("id")))
    min_matches = (
        match_within_one_edit(names)
        .groupBy(col("a").alias("id"))
        .agg(F.min("b").alias("other"))
    )
    best_id = coalesce("other", "id").alias("best_id")
    return materialize(
        names.join(min_matches, "id", "left").select("block", "name", best_id)
    )


def _grouping_values(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Unpivot each member's grouping columns to ``column_name`` and a normalized ``value``."""
    members = get_latest_members(
        extract_table(spark, source, table_name), MASTER_TABLES[table_name]
    )
    values = members.unpivot([], GROUPING_COLUMNS[table_name], "column_name", "value")
    return values.withColumn("value", normalize_whitespace("value")).dropna()
