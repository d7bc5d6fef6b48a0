"""Small helpers for shaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, struct

from starmart.errors import MissingColumnError


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the input"
) -> None:
    """Raise MissingColumnError listing missing columns, which would otherwise be read as null."""
    present = {column.lower() for column in df.columns}
    missing = [column for column in columns if column.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table_name} lacks the columns {', '.join(missing)}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def strings_to_dataframe(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame from a short list of strings, such as column names."""
    return spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


def unpivot_rows(
    df: DataFrame, rows: Iterable[Mapping[str, Column | str]]
) -> DataFrame:
    """Unpivot each row of ``df`` into one row per mapping of names to expressions or literals.

    Checks compute all their metrics in one aggregation and unpivot that row into a report, so
    they scan the input once and produce rows even when it is empty.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in r.items()]) for r in rows
    ]
    return df.select(inline(array(*structs)))


def fields(struct_column: str, names: Iterable[str]) -> list[Column]:
    """Return the named fields of a struct column as top-level columns."""
    return [col(f"{struct_column}.{name}").alias(name) for name in names]
