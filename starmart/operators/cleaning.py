"""Configurable schema enforcement, text cleaning, value correction, deduplication and validation."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    isnotnull,
    lit,
    max_by,
    row_number,
    when,
)
from pyspark.sql.types import StringType, StructType

from starmart.functions.parsing import parse
from starmart.functions.text import normalize_whitespace
from starmart.operators.frames import require_columns


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    mapping: Mapping[str, str] | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Select, rename and cast columns to ``schema``. Columns in ``keep`` come first, unchanged.

    ``mapping`` maps target column names to source column names where they differ. Invalid values
    become null; a missing source column raises MissingColumnError.
    """
    source_columns = [(mapping or {}).get(name, name) for name in schema.names]
    require_columns(df, source_columns)
    cast_columns = []
    for target, source in zip(schema, df.select(*source_columns).schema):
        value = col(source.name)
        is_string = isinstance(source.dataType, StringType)
        typed = (
            parse(value, target.dataType)
            if is_string
            else value.try_cast(target.dataType)
        )
        cast_columns.append(typed.alias(target.name))
    return df.select(*keep, *cast_columns)


def clean_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Normalize whitespace in ``columns``, which defaults to all string columns."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
    return df.withColumns({name: normalize_whitespace(name) for name in columns})


def correct_values(
    df: DataFrame,
    replace: Mapping[str, Mapping[Any, Any]] | None = None,
    bounds: Mapping[str, tuple[Any, Any]] | None = None,
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Replace known bad values, then clamp to (low, high) bounds, then fill nulls.

    Each argument is keyed by column. A bound of None means no limit, and clamping preserves nulls.
    """
    replace, bounds, defaults = replace or {}, bounds or {}, defaults or {}
    corrected = {}
    for name in {*replace, *bounds, *defaults}:
        value = col(name)
        if replace.get(name):
            pairs = [lit(item) for pair in replace[name].items() for item in pair]
            needs_replacement = value.isin(*replace[name])
            value = when(needs_replacement, create_map(*pairs)[value]).otherwise(value)
        low, high = bounds.get(name, (None, None))
        if low is not None:
            value = when(value < low, low).otherwise(value)
        if high is not None:
            value = when(value > high, high).otherwise(value)
        if name in defaults:
            value = coalesce(value, lit(defaults[name]))
        corrected[name] = value.cast(df.schema[name].dataType)
    return df.withColumns(corrected)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key in the given order, using the other columns as tiebreakers.

    Spark also applies the rank filter before the shuffle, so a skewed key shuffles only one row
    from each input partition.
    """
    tiebreakers = [name for name in df.columns if name not in keys]
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by, *tiebreakers))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``src_seq`` per key, plus any per-key ``aggregates``.

    Rows with the same sequence number are duplicates, so no tiebreaker is needed and an aggregation
    can replace ``deduplicate``, avoiding its sort.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_values = [max_by(name, "src_seq").alias(name) for name in value_columns]
    return df.groupBy(*keys).agg(*latest_values, *aggregates)


def reject_reason(rules: Mapping[str, str]) -> Column:
    """Return the name of the first rule (a SQL predicate) that is false or null, else null."""
    violations = [
        when(expr(f"({rule}) IS NOT TRUE"), name) for name, rule in rules.items()
    ]
    return coalesce(*violations)


def filter_accepted_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return rows that pass every rule, using a plain AND to allow Parquet predicate pushdown."""
    return df.filter(" AND ".join(f"({rule})" for rule in rules.values()))


def split_rejects(
    df: DataFrame, rules: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected). Rejected rows get a ``reject_reason`` column."""
    rejected = df.withColumn("reject_reason", reject_reason(rules))
    return filter_accepted_rows(df, rules), rejected.filter(isnotnull("reject_reason"))
