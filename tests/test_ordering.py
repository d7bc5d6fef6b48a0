"""Test distributed row numbers, running totals and previous values against window functions."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lit, spark_partition_id

from starmart.operators.allocation import allocate_oldest_first
from starmart.operators.distributions import exact_percentiles
from starmart.operators.ordering import (
    assign_surrogate_keys,
    add_previous_values,
    add_running_totals,
)
from starmart.session import session_settings
from tests.compare import assert_same_rows
from tests.tables import collect_sorted_rows, table

NUM_ROWS = 6000


@pytest.fixture
def grouped(spark):
    """Return rows with two thirds in one group, some null group keys and a mostly null ``note``."""
    return spark.range(0, NUM_ROWS, 1, 5).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 40 WHEN id % 5 = 0 THEN NULL ELSE id % 90 END AS g",
        "xxhash64(id) AS at",
        "CAST(id % 13 - 6 AS decimal(18,2)) AS amount",
        "IF(id % 2500 < 2, id, NULL) AS note",
    )


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_surrogate_keys_follow_sort_order_for_any_partitioning(
    as_if_large, spark, partitions
):
    texts = ["B", "a", "Á", "ｚ", "🌱", *map(str, range(200))]
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        df = table(spark, "text string", [(text,) for text in texts]).repartition(7)
        actual = assign_surrogate_keys(df, ["text"], "sk", start=2**40)
    assert collect_sorted_rows(actual) == list(enumerate(sorted(texts), start=2**40))


@pytest.mark.parametrize("partition_by", [["g"], []])
def test_running_totals(either_size, grouped, partition_by):
    window = Window.partitionBy(*partition_by)
    expected = grouped.withColumns(
        {
            "total": F.sum("amount").over(window.orderBy(desc("at"))),
            "final_total": F.sum("amount").over(window),
        }
    )
    actual = add_running_totals(
        grouped, {"total": col("amount")}, [desc("at")], partition_by
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_previous_values_carry_across_all_null_partitions(either_size, grouped):
    window = (
        Window.partitionBy("g").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    )
    columns = ["amount", "note"]
    previous_cols = {
        f"previous_{c}": last(c, ignorenulls=True).over(window) for c in columns
    }
    expected = grouped.withColumns(previous_cols)
    assert_same_rows(add_previous_values(grouped, columns, ["at"], ["g"]), expected)


def test_skewed_group_is_split_across_partitions(as_if_large, grouped):
    totals = add_running_totals(grouped, {"total": lit(1)}, ["at"], ["g"]).filter(
        "total > 0"
    )
    partition_sizes = totals.groupBy(spark_partition_id()).count()
    assert max(count for _, count in partition_sizes.collect()) < NUM_ROWS * 0.4


def test_exact_percentiles_use_nearest_rank_and_count_duplicates(either_size, grouped):
    values = defaultdict(list)
    for row in grouped.collect():
        values[row.g].append(row.amount)
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = {
        group: [
            len(v),
            *(sorted(v)[math.ceil(len(v) * p / 100) - 1] for p in percentiles.values()),
        ]
        for group, v in values.items()
    }
    actual = exact_percentiles(grouped, "amount", percentiles, ["g"]).collect()
    assert {group: stats for group, *stats in actual} == expected


def test_allocation_matches_sequential_fifo(either_size, spark, monkeypatch):
    # Sample every row so that customer 1 is detected as a hot key in this small input and split.
    monkeypatch.setattr("starmart.operators.joins.SAMPLE_FRACTION", 1.0)
    rng = random.Random(3)

    def generate_entries(count):
        customers = [1, 1, 1, 2, 3, count]
        days = [f"2024-01-0{day}" for day in range(1, 6)]
        return sorted(
            (rng.choice(customers), rng.choice(days), n, rng.randint(1, 6))
            for n in range(count)
        )

    orders = generate_entries(150)
    receipts = generate_entries(140)
    balances = {order: order[3] for order in orders}
    expected = []
    for customer, payment_date, payment_id, remaining in receipts:
        for order in orders:
            allocated = min(remaining, balances[order]) if order[0] == customer else 0
            if allocated:
                expected.append(
                    (customer, order[2], order[1], payment_id, payment_date, allocated)
                )
                remaining, balances[order] = (
                    remaining - allocated,
                    balances[order] - allocated,
                )

    schema = "customer_id long, date date, id long, amount long"
    actual = allocate_oldest_first(
        table(spark, schema, orders), table(spark, schema, receipts)
    )
    assert collect_sorted_rows(actual) == sorted(expected)
