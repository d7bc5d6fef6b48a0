"""Tests for the cleaning operators. All malformed values are synthetic."""

import pytest
from pyspark.sql.functions import count, desc
from pyspark.sql.types import StructType

from starmart.errors import MissingColumnError
from starmart.operators.cleaning import (
    clean_text,
    conform_to_schema,
    correct_values,
    deduplicate,
    get_latest_records,
    split_rejects,
)
from tests.tables import collect_sorted_rows, table


def test_conform_renames_casts_and_nulls_invalid_values(spark):
    raw_df = table(
        spark, "n long, qty string, big long", [(1, "12", 5), (2, "many", 2**40)]
    )
    schema = StructType.fromDDL("quantity int, big int")
    conformed_df = conform_to_schema(raw_df, schema, {"quantity": "qty"}, keep=["n"])
    assert conformed_df.dtypes == [("n", "bigint"), ("quantity", "int"), ("big", "int")]
    assert collect_sorted_rows(conformed_df) == [(1, 12, 5), (2, None, None)]


def test_conform_fails_on_a_missing_column(spark):
    with pytest.raises(MissingColumnError, match="qty"):
        conform_to_schema(
            spark.range(1), StructType.fromDDL("quantity int"), {"quantity": "qty"}
        )


def test_clean_text_defaults_to_all_string_columns(spark):
    raw_df = table(spark, "a string, b string, n int", [(" x ", "\t", 1)])
    assert collect_sorted_rows(clean_text(raw_df)) == [("x", None, 1)]
    assert collect_sorted_rows(clean_text(raw_df, ["b"])) == [(" x ", None, 1)]


def test_corrections_replace_then_clamp_then_fill(spark):
    raw_df = table(
        spark, "n int, a int, b int", [(1, 999, None), (2, None, -5), (3, 4, 50)]
    )
    rules = {
        "replace": {"a": {999: -1}},
        "bounds": {"a": (0, 10), "b": (0, None)},
        "defaults": {"a": 77},
    }
    assert collect_sorted_rows(correct_values(raw_df, **rules)) == [
        (1, 0, None),
        (2, 77, 0),
        (3, 4, 50),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplicate_breaks_ties_deterministically(spark, partitions):
    rows = [(1, 2, "z"), (1, 2, "b"), (1, 1, "a"), (2, 1, "c"), (2, 1, "c")]
    raw_df = table(spark, "key int, rank int, text string", rows).repartition(
        partitions
    )
    assert collect_sorted_rows(deduplicate(raw_df, ["key"], [desc("rank")])) == [
        (1, 2, "b"),
        (2, 1, "c"),
    ]


def test_get_latest_records_preserves_nulls(spark):
    raw_df = table(
        spark, "key int, text string, src_seq long", [(1, "old", 1), (1, None, 2)]
    )
    assert collect_sorted_rows(get_latest_records(raw_df, ["key"], count("*"))) == [
        (1, None, 2, 2)
    ]


def test_reject_reason_is_first_false_or_null_rule(spark):
    raw_df = table(spark, "a int, b int", [(1, 1), (0, 0), (None, 1), (1, None)])
    accepted_df, rejected_df = split_rejects(
        raw_df, {"bad_a": "a > 0", "bad_b": "b > 0"}
    )
    assert collect_sorted_rows(accepted_df) == [(1, 1)]
    assert collect_sorted_rows(rejected_df) == [
        (0, 0, "bad_a"),
        (1, None, "bad_b"),
        (None, 1, "bad_a"),
    ]
