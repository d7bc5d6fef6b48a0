"""Reports on the mart's catalog views, joined by surrogate key as SQL users would query them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from starmart.functions.money import money_sum
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join
from starmart.schemas import DIMENSION_TABLE_BY_KEY

# The dimension attribute to look up for each surrogate key, in join order. Categories are joined
# last so that their string ids are not shuffled by the other joins.
_ATTRIBUTES = {
    "date_sk": "year",
    "customer_sk": "country",
    "product_sk": "product_id",
    "category_sk": "category_id",
}
_LEVELS = ("year", "country", "category_id")


def totals_in_catalog(spark: SparkSession, namespace: str) -> DataFrame:
    """Return each fact's row count, total and distinct products by year, country and category.

    Only tables in ``namespace`` are read, so the result reflects what analysts currently see.
    """
    # Reuse the dimensions for both facts: resolving a view lists its files and infers their schema.
    dims = {
        key: spark.table(f"{namespace}.{DIMENSION_TABLE_BY_KEY[key]}").select(
            key, attribute
        )
        for key, attribute in _ATTRIBUTES.items()
    }
    fact_totals = []
    for table_name, amount_col in (
        ("fact_sales", "line_total"),
        ("fact_payments", "amount"),
    ):
        df = fact_df = spark.table(f"{namespace}.{table_name}").drop("year")
        for key in (key for key in _ATTRIBUTES if key in fact_df.columns):
            df = lookup_join(df, dims[key], key, "inner", census=fact_df)
        product_count = (
            count_distinct("product_id") if "product_id" in df.columns else lit(0)
        )
        totals = df.groupBy(*[level for level in _LEVELS if level in df.columns]).agg(
            count("*").alias("row_count"),
            money_sum(amount_col).alias("total"),
            product_count.alias("product_count"),
        )
        fact_totals.append(totals.select(lit(table_name).alias("table_name"), "*"))
    return union_all(fact_totals)
