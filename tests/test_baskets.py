"""Tests for frequent itemset mining against brute force at different bulk basket thresholds."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starmart.operators.baskets import Baskets
from starmart.scratch import materialize
from tests.tables import collect_sorted_rows, table


def random_baskets():
    rng = random.Random(5)
    sizes = [rng.randint(1, 5) for _ in range(40)] + [8, 9, 10, 10, 12, 13]
    return [sorted(rng.sample(range(18), size)) for size in sizes]


@pytest.mark.parametrize("max_rows", [100, 6, 1])
def test_frequent_itemsets_match_brute_force(spark, max_rows):
    basket_items = random_baskets()
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    counts = Counter(
        itemset
        for items in basket_items
        for size in range(1, len(items) + 1)
        for itemset in combinations(items, size)
    )
    with_duplicates_df = table(spark, "basket long, item long", rows + rows[::7])
    baskets = Baskets(with_duplicates_df, min_baskets=3, max_rows=max_rows)
    assert baskets.count == len(basket_items)
    assert collect_sorted_rows(baskets.item_counts()) == [
        (item, counts[item,]) for item in range(18)
    ]
    expected = sorted((list(s), n) for s, n in counts.items() if len(s) > 1 and n >= 3)
    assert collect_sorted_rows(baskets.frequent_sets()) == expected


def test_full_catalogue_baskets_are_counted_without_enumerating_all_pairs(spark):
    catalogue_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    items_df = catalogue_df.union(
        table(spark, "basket long, item long", [(2, 5), (2, 9)])
    )
    assert collect_sorted_rows(Baskets(items_df, min_baskets=3).frequent_pairs()) == [
        (5, 9, 3)
    ]


def test_duplicate_baskets_are_mined_once(spark):
    items_df = spark.range(100_000).selectExpr("id DIV 5 AS basket", "id % 5 AS item")
    itemsets = Baskets(items_df, min_baskets=5).frequent_sets().collect()
    assert [row.basket_count for row in itemsets] == [20_000] * (2**5 - 5 - 1)


def test_large_itemset_shared_by_distinct_baskets_is_mined_once(spark):
    items_df = spark.range(160_000).selectExpr(
        "id DIV 16 AS basket", "IF(id % 16 = 15, id, id % 16)"
    )
    itemsets_df = Baskets(
        items_df.toDF("basket", "item"), min_baskets=5
    ).frequent_sets()
    assert collect_sorted_rows(itemsets_df.groupBy("basket_count").count()) == [
        (10_000, 2**15 - 15 - 1)
    ]


def test_single_bulk_basket_does_not_materialize_all_pairs(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("starmart.operators.baskets.materialize", materialize_and_count)
    regular_df = spark.range(6000).selectExpr(
        "id DIV 30 AS basket", "pmod(hash(id), 1500) AS item"
    )
    items_df = regular_df.union(spark.range(513).selectExpr("-1L", "id"))
    assert not Baskets(items_df, min_baskets=3).frequent_pairs().isEmpty()
    assert max(row_counts) == 6513


def test_min_share_is_applied_without_rounding_error(spark):
    items_df = spark.range(100).selectExpr(
        "id AS basket", "explode(IF(id < 7, array(1, 2), array(3)))"
    )
    baskets = Baskets(items_df.toDF("basket", "item"), min_baskets=2, min_share=0.07)
    assert baskets.support == 7
    assert collect_sorted_rows(baskets.frequent_pairs()) == [(1, 2, 7)]
