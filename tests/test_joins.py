"""Test that lookup joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import concat, expr, rand, spark_partition_id

from starmart.operators.joins import Salting, lookup_join, as_of_join
from starmart.operators.sizing import fits_broadcast
from starmart.session import session_settings
from tests.compare import assert_same_rows
from tests.tables import collect_sorted_rows, table

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return rows where a third are duplicates with key 7 and a quarter of the rest have null keys."""
    key = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 4 = 0 THEN NULL ELSE id % 500 END AS key"
    )
    day = "IF(id % 50 = 1, NULL, date_add(DATE '2024-01-01', int(IF(id % 3 = 0, 5, id % 40))))"
    return spark.range(0, NUM_ROWS, 1, 32).selectExpr(key, f"{day} AS day")


@pytest.fixture
def names(spark):
    return spark.range(400).selectExpr("id AS key", "concat('n', id) AS name")


@pytest.fixture
def versions(spark, names):
    intervals = """stack(3, DATE '2024-01-03', DATE '2024-01-06', DATE '2024-01-06',
        DATE '2024-01-20', DATE '2024-01-25', CAST(NULL AS date)) AS (valid_from, valid_to)"""
    return names.selectExpr("key", intervals).withColumn(
        "label", concat("key", "valid_from")
    )


def max_partition_share(df):
    return (
        max(count for _, count in df.groupBy(spark_partition_id()).count().collect())
        / NUM_ROWS
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(either_size, skewed, names, how):
    assert_same_rows(
        lookup_join(skewed, names, "key", how), skewed.join(names, "key", how)
    )


def test_as_of_join_matches_range_join(either_size, skewed, versions):
    join_condition = (
        "r.key = v.key AND valid_from <= day AND (valid_to IS NULL OR day < valid_to)"
    )
    expected = skewed.alias("r").join(versions.alias("v"), expr(join_condition), "left")
    actual = as_of_join(skewed, versions, "key", "day", ["label"])
    assert_same_rows(actual, expected.select("r.key", "day", "label"))


def test_salts_only_hot_keys_including_null(as_if_large, spark, skewed):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert collect_sorted_rows(
            Salting.measure(skewed, ["key"]).hot, "_key.key"
        ) == [(7,), (None,)]
        assert Salting.measure(spark.range(NUM_ROWS), ["id"]).hot is None


def test_salted_joins_reduce_partition_skew(
    as_if_large, spark, skewed, names, versions
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert max_partition_share(skewed.join(names, "key", "left")) > 1 / 3
        assert max_partition_share(lookup_join(skewed, names, "key")) < 1 / 6
        matched = as_of_join(skewed, versions, "key", "day", ["label"]).dropna()
        assert max_partition_share(matched) < 1 / 6


def test_salts_are_deterministic_regardless_of_row_order(as_if_large, skewed):
    salting = Salting.measure(skewed, ["key"])
    reordered = skewed.sortWithinPartitions(rand())
    assert salting.hot is not None
    assert_same_rows(salting.scatter(reordered), salting.scatter(skewed))


def test_fits_broadcast_respects_session_threshold(spark):
    small_df = table(spark, "key int", [(1,)])
    assert fits_broadcast(small_df)
    assert not fits_broadcast(spark.range(10**9))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not fits_broadcast(small_df)
