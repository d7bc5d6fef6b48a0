"""Strict conversion of text to numbers and dates.

Spark's casts are lenient: they accept ``1e3`` as a decimal and ``2024-3`` as a date. In a ledger
such values are data entry errors, so the text must match a pattern below before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

_FORMAT_PATTERNS = {
    IntegralType: "[+-]?[0-9]+",
    DecimalType: r"[+-]?[0-9]+(\.[0-9]+)?",
    DateType: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parse(text: Column, data_type: DataType) -> Column:
    """Convert text to ``data_type``, or to null if it is malformed or out of range.

    Spaces around a number or date are ignored. Decimals are rounded half away from zero.
    """
    for type_class, pattern in _FORMAT_PATTERNS.items():
        if isinstance(data_type, type_class):
            trimmed = trim(text)
            return when(trimmed.rlike(rf"\A{pattern}\z"), trimmed.try_cast(data_type))
    return text.try_cast(data_type)
