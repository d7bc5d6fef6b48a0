"""Exact decimal arithmetic on amounts. Only ratios are floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    signum,
    try_divide,
    when,
)

from starmart.schemas import MONEY, MONEY_TOTAL


def line_value(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Multiply quantity by unit price, returning a decimal wide enough for any order line."""
    return col(quantity) * col(unit_price)


def line_total(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Return the line value as ``MONEY`` for facts. Overflow raises even with ANSI mode off."""
    value = line_value(quantity, unit_price)
    overflow = raise_error(
        concat(lit("line total is too large: "), value.cast("string"))
    )
    return coalesce(value.try_cast(MONEY), when(value.isNotNull(), overflow))


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, ignoring nulls. An empty sum is 0."""
    return amount_or_zero(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, as wide decimals keep only six places. Return null for a zero divisor."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def prorate(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Compute ``amount * weight / total_weight``, rounded once to cents, half away from zero.

    Both weights must be integers, with ``total_weight > 0``. Decimal division keeps only six places
    and can cause double-rounding errors, so this uses integer cents and a remainder.
    """
    cents = (amount * 100).cast("decimal(38,0)") * weight
    remainder = cents % total_weight
    half_or_more = F.abs(remainder) * 2 >= total_weight
    adjustment = when(half_or_more, signum(remainder).cast("int")).otherwise(0)
    return (((cents - remainder) / total_weight + adjustment) / 100).cast(MONEY_TOTAL)
