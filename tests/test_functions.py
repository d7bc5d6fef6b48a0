"""Test column expressions. The malformed strings used here are synthetic."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit, unix_micros
from pyspark.sql.types import DateType, IntegerType

from starmart.functions.dates import (
    calendar_parts,
    date_key,
    date_from_key,
    month_range,
    ntz_to_utc_timestamp,
)
from starmart.functions.money import line_total, prorate, safe_divide
from starmart.functions.parsing import parse
from starmart.functions.text import normalize_whitespace
from starmart.schemas import MONEY
from starmart.session import session_settings
from tests.tables import collect_sorted_rows, table


def evaluate(spark, data_type, values, expression):
    """Map each value of a column ``x`` to the expression's result."""
    df = table(spark, f"x {data_type}", [(value,) for value in values])
    return dict(collect_sorted_rows(df.select("x", expression)))


def test_normalize_whitespace_only_affects_supported_characters(spark):
    expected = {
        " a \t\r\n\xa0b ": "a b",
        "\xa0\t": None,
        "": None,
        None: None,
        "É\u2003e\u0301\x0b": "É\u2003e\u0301\x0b",
    }
    assert evaluate(spark, "string", expected, normalize_whitespace("x")) == expected


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            IntegerType(),
            {" +007 ": 7, "-2147483648": -(2**31), "0" * 50 + "1": 1},
            ["3.0", "1e3", "１２", "\t7", "7\n", "", "2147483648"],
        ),
        (
            MONEY,
            {
                "1.005": "1.01",
                "-1.005": "-1.01",
                "2.99499" + "9" * 60: "2.99",
                "7": "7.00",
            },
            [".5", "5.", "1,5", "1e3", "NaN", "9999999999999999.995", "9" * 60],
        ),
        (
            DateType(),
            {" 2024-02-29": "2024-02-29"},
            ["2023-02-29", "2024-2-9", "2024-02", "0000-01-01", "2024-02-29 00:00"],
        ),
    ],
)
def test_parse_enforces_strict_formats(spark, data_type, good, bad):
    expected = good | dict.fromkeys(bad)
    assert evaluate(spark, "string", expected, parse(col("x"), data_type)) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_line_total_is_exact_and_fails_on_overflow(spark, ansi):
    schema = "quantity int, unit_price decimal(18,2)"
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        lines = table(spark, schema, [(3, "29.99"), (None, "1.00")])
        assert collect_sorted_rows(lines.select(line_total())) == [("89.97",), (None,)]
        with pytest.raises(PySparkException, match="line total is too large"):
            table(spark, schema, [(2, "9000000000000000.00")]).select(
                line_total()
            ).collect()


def test_prorate_rounds_half_up_without_double_rounding(spark):
    cases = [
        ("0.01", -1, 2, "-0.01"),
        ("0.01", 1, 2, "0.01"),
        ("1.00", 49_999_999, 10_000_000_000, "0.00"),
        ("10.00", 1, 3, "3.33"),
        ("10.00", 2, 3, "6.67"),
    ]
    df = table(
        spark, "a decimal(38,2), part long, whole long", [case[:3] for case in cases]
    )
    assert (
        collect_sorted_rows(df.select("*", prorate(df.a, df.part, df.whole))) == cases
    )


def test_safe_divide_returns_null_for_zero_divisor(spark):
    assert evaluate(spark, "int", [0, 4], safe_divide(lit(1), col("x"))) == {
        0: None,
        4: 0.25,
    }


def test_converts_between_dates_and_date_keys(spark):
    dates = {
        -1: None,
        10101: "0001-01-01",
        20240229: "2024-02-29",
        99991231: "9999-12-31",
    }
    assert evaluate(spark, "int", dates, date_from_key(col("x"))) == dates
    assert evaluate(spark, "date", ["2024-02-29"], date_key("x")) == {
        "2024-02-29": 20240229
    }


def test_calendar_parts_includes_coarser_grains(spark):
    assert list(calendar_parts("x", "month")) == ["year", "quarter", "month"]
    with pytest.raises(ValueError, match="grain"):
        calendar_parts("x", "week")


def test_month_range_crosses_year_boundary(spark):
    date_range = table(spark, "a date, b date", [("2023-12-31", "2024-02-01")])
    months = date_range.select(explode(month_range(date_range.a, date_range.b)))
    assert collect_sorted_rows(months) == [
        ("2023-12-01",),
        ("2024-01-01",),
        ("2024-02-01",),
    ]


def test_ntz_to_utc_timestamp_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 31, 2, 30, 0, 1)
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Madrid"}):
        df = table(spark, "x timestamp_ntz", [(dst_gap_time,)])
        micros = df.select(unix_micros(ntz_to_utc_timestamp(df.x))).first()[0]
    assert (
        micros == int(dst_gap_time.replace(tzinfo=timezone.utc).timestamp()) * 10**6 + 1
    )
