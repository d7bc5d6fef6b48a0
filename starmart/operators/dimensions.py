"""Build the four dimensions from cleaned master data, one row per natural key."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from starmart.functions.dates import calendar_parts, date_key, date_from_key
from starmart.operators.frames import fields, union_all
from starmart.operators.ordering import OrderBy, assign_surrogate_keys
from starmart.schemas import (
    BEGINNING_OF_TIME,
    CATEGORY,
    CUSTOMER,
    PRODUCT,
    TIME,
    UNKNOWN_KEY,
    UNKNOWN_TEXT,
    Dimension,
)
from starmart.scratch import checkpoint

_INITIAL_SCD2_VALUES = {
    "is_current": True,
    "valid_from": BEGINNING_OF_TIME,
    "valid_to": None,
}


def with_unknown_member(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Append the unknown member (key -1), referenced by facts with no matching member."""
    values = {
        dimension.surrogate_key: UNKNOWN_KEY,
        **dict.fromkeys(dimension.labels, UNKNOWN_TEXT),
        **_INITIAL_SCD2_VALUES,
    }
    row = [
        lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in members.schema
    ]
    return members.unionByName(
        members.sparkSession.range(0, 1, numPartitions=1).select(*row)
    )


def known_members(dim: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the dimension without its unknown member."""
    return dim.filter(~col(dimension.surrogate_key).eqNullSafe(UNKNOWN_KEY))


def next_key(dim: DataFrame, dimension: Dimension) -> int:
    """Return the smallest positive surrogate key greater than all existing keys."""
    return max(dim.agg(F.max(dimension.surrogate_key)).first()[0] or 0, 0) + 1


def fill_missing_keys(
    df: DataFrame, sk: str, order_by: OrderBy, start: int
) -> DataFrame:
    """Assign consecutive keys from ``start`` to rows where ``sk`` is null. Reads ``df`` twice."""
    keyed = assign_surrogate_keys(df.filter(isnull(sk)).drop(sk), order_by, sk, start)
    return df.filter(isnotnull(sk)).unionByName(keyed)


def build_dimension(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Initial load: assign keys from 1 in natural key order and add the unknown member."""
    columns = [
        name for name in dimension.schema.names if name != dimension.surrogate_key
    ]
    keyed = assign_surrogate_keys(
        members.select(*columns), [dimension.natural_key], dimension.surrogate_key
    )
    return with_unknown_member(keyed, dimension)


def upsert_dimension(
    existing: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Apply an SCD Type 1 upsert: overwrite existing attributes and insert new members.

    New members get the next surrogate keys and existing keys never change. Members absent from
    ``members`` are retained. An ``action`` column marks rows 'inserted', 'updated' or 'unchanged'.
    """
    sk = dimension.surrogate_key
    key = dimension.natural_key
    attributes = dimension.attributes
    members = members.select(key, *attributes)
    old, new = struct(*attributes), col("_new")
    action = when(new != old, "updated").otherwise("unchanged")
    merged = (
        existing.join(members.select(key, old.alias("_new")), key, "left")
        .select(sk, key, coalesce(new, old).alias("_now"), action.alias("action"))
        .select(sk, key, *fields("_now", attributes), "action")
    )
    new_members = members.join(existing, key, "anti")
    inserted = assign_surrogate_keys(
        new_members, [key], sk, next_key(existing, dimension)
    )
    return merged.unionByName(inserted.withColumn("action", lit("inserted")))


def build_dim_customer(customers: DataFrame) -> DataFrame:
    """Build the initial customer dimension: one current version each, from BEGINNING_OF_TIME."""
    scd2_columns = {
        name: lit(value).cast(CUSTOMER.schema[name].dataType)
        for name, value in _INITIAL_SCD2_VALUES.items()
    }
    return build_dimension(customers.withColumns(scd2_columns), CUSTOMER)


def build_dim_product(
    products: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build the product dimension, preserving the surrogate keys of ``existing`` if given."""
    return _build_or_upsert(products, existing, PRODUCT)


def build_dim_category(
    categories: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build the category dimension, preserving the surrogate keys of ``existing`` if given."""
    return _build_or_upsert(categories, existing, CATEGORY)


def collect_distinct_dates(*sources: tuple[DataFrame, str]) -> DataFrame:
    """Return the distinct non-null dates across (table, date column) pairs, as ``date``."""
    dates = union_all(df.select(col(name).alias("date")) for df, name in sources)
    return dates.filter(isnotnull("date")).distinct()


def collect_dates_from_keys(tables: Iterable[DataFrame]) -> DataFrame:
    """Convert the distinct ``date_sk`` values of stored tables to a ``date`` column."""
    keys = union_all(table.select("date_sk") for table in tables).distinct()
    return keys.select(date_from_key(col("date_sk")).alias("date")).dropna()


def build_dim_time(dates: DataFrame, dense: bool = False) -> DataFrame:
    """Build the time dimension from distinct dates.

    If ``dense``, include every day in the date range and flag the input dates as ``observed``.
    """
    if dense:
        dates = _fill_calendar(checkpoint(dates))
    members = dates.withColumns({"date_sk": date_key("date"), **calendar_parts("date")})
    columns = TIME.schema.names + (["observed"] if dense else [])
    return with_unknown_member(members.select(*columns), TIME)


def _fill_calendar(dates: DataFrame) -> DataFrame:
    bounds = dates.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    offsets = bounds.select(
        "first", explode(sequence(lit(0), datediff("last", "first")))
    )
    calendar = offsets.select(date_add("first", "col").alias("date"))
    observed = dates.withColumn("observed", lit(True))
    return calendar.join(observed, "date", "left").fillna({"observed": False})


def _build_or_upsert(
    members: DataFrame, existing: DataFrame | None, dimension: Dimension
) -> DataFrame:
    if existing is None:
        return build_dimension(members, dimension)
    return upsert_dimension(existing, members, dimension).drop("action")
