"""Cleaning functions for descriptive text columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_replace, trim

from starmart.schemas import UNKNOWN_TEXT

# Space, tab, carriage return, line feed and no-break space.
WHITESPACE_PATTERN = "[ \t\r\n\u00a0]+"


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace, trim, and convert blanks to null. Case and accents are preserved."""
    return nullif(trim(regexp_replace(text, WHITESPACE_PATTERN, " ")), lit(""))


def fill_unknown(text: Column | str) -> Column:
    """Replace null text with the label of the unknown member."""
    return coalesce(text, lit(UNKNOWN_TEXT))
