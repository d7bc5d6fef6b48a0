"""Date keys, the calendar hierarchy and month arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    dayofmonth,
    lit,
    make_date,
    quarter,
    sequence,
    timestamp_seconds,
    transform,
    trunc,
    when,
)

GRAINS = ("year", "quarter", "month", "day")


def date_key(date: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer, so facts can derive their time key without a join."""
    return F.year(date) * 10_000 + F.month(date) * 100 + dayofmonth(date)


def date_from_key(key: Column) -> Column:
    """Convert a yyyyMMdd key to a date, or to null for the unknown member."""
    year = (key / 10_000).cast("int")
    month = (key / 100).cast("int") % 100
    return when(key > 0, make_date(year, month, key % 100))


def calendar_parts(date: Column | str, grain: str = "day") -> dict[str, Column]:
    """Return date parts keyed by level, from year down to ``grain``. Empty for grain 'all'."""
    if grain == "all":
        return {}
    if grain not in GRAINS:
        raise ValueError(f"grain must be 'all' or one of {GRAINS}, not {grain!r}")
    levels = GRAINS[: GRAINS.index(grain) + 1]
    extractors = (F.year, quarter, F.month, dayofmonth)
    return {level: extract(date) for level, extract in zip(levels, extractors)}


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_range(start: Column, end: Column) -> Column:
    """Return an array of the first day of each month from ``start`` to ``end``, inclusive."""
    offsets = sequence(lit(0), calendar_months_between(start, end))
    return transform(offsets, lambda offset: add_months(month_start(start), offset))


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Interpret a timezone-naive timestamp as UTC, so DST changes cannot affect a watermark."""
    since_epoch = timestamp_ntz - lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_seconds(since_epoch.cast("decimal(18,6)"))
