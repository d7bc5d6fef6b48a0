"""Data profiling of the raw source tables, for review before relying on a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping,
    length,
    lit,
    when,
)

from starmart.functions.money import line_value, money_sum
from starmart.functions.text import normalize_whitespace
from starmart.operators.frames import strings_to_dataframe, union_all
from starmart.rules import CleanSource
from starmart.schemas import SOURCE_TABLES
from starmart.sources.extracts import Source, extract_table


def profile_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every source table column for nulls, exact cardinality, skew and whitespace issues.

    ``top_value_count`` is the number of rows with the most frequent value. ``untidy_count`` and
    ``max_length`` are null for non-string columns.
    """
    tables = {name: extract_table(spark, source, name) for name in SOURCE_TABLES}
    return union_all(
        profile_table(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def rejects_by_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and total amount of rows a load would reject, by source table and reason."""
    clean_source = CleanSource(spark, source)
    rejects = union_all(
        clean_source.rejected(name).withColumn("table_name", lit(name))
        for name in SOURCE_TABLES
    )
    return rejects.groupBy("table_name", "reject_reason").agg(
        count("*").alias("row_count"),
        money_sum(coalesce(line_value(), "amount")).alias("total"),
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Profile all columns of a table in one scan, using per-column value counts."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    column_name = coalesce(*[when(grouping(name) == 0, name) for name in df.columns])
    value_counts = (
        df.groupingSets([[name] for name in df.columns], *df.columns)
        .agg(column_name.alias("_column"), count("*").alias("_rows"))
        .select(
            col("_column").alias("column_name"),
            col("_rows").alias("rows"),
            expr(" AND ".join(f"`{name}` IS NULL" for name in df.columns)).alias(
                "is_null"
            ),
            coalesce(*string_cols, lit(None).cast("string")).alias("text"),
        )
    )
    # Zero-count null placeholders affect no metric, but ensure an empty table's columns are listed.
    column_names_df = strings_to_dataframe(df.sparkSession, "column_name", df.columns)
    placeholders = column_names_df.selectExpr("*", "0 AS rows", "true AS is_null")
    row_count = col("rows")
    is_null = col("is_null")
    is_string = col("column_name").isin(string_cols)
    is_unnormalized = ~normalize_whitespace("text").eqNullSafe(col("text"))
    return (
        union_all([value_counts, placeholders])
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_null, row_count)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(is_null, 0).otherwise(row_count)).alias("top_value_count"),
            when(is_string, F.sum(when(is_unnormalized, row_count).otherwise(0))).alias(
                "untidy_count"
            ),
            when(is_string, coalesce(F.max(length("text")), lit(0))).alias(
                "max_length"
            ),
        )
    )
