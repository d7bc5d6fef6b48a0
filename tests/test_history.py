"""Test dimension surrogate keys and SCD Type 2 history across repeated loads."""

import random
from datetime import date, timedelta

from starmart.operators.dimensions import build_dim_customer
from starmart.operators.facts import lookup_key
from starmart.operators.history import apply_scd2, dimension_as_of, resolve_overlaps
from starmart.plans.dimensions import upsert_categories, upsert_products
from starmart.plans.history import merge_customer_history, repair_customer_history
from starmart.schemas import CUSTOMER
from tests.compare import assert_same_rows
from tests.tables import collect_sorted_rows, table

MEMBERS = "customer_id long, name string, city string, country string, credit_limit decimal(18,2)"


def test_scd2_change_expires_current_version_and_inserts_new_one(spark):
    initial = [(n, "Shop", "Lima", "Perú", None) for n in (1, 2, 3, 4)]
    updates = [
        (1, "Shop", "Cali", "Perú", None),
        (2, "Shop", "Lima", "Perú", None),
        (4, "Shop", "Lima", "Perú", "200.00"),
        (5, "Shop", "Lima", "Perú", None),
    ]
    initial = table(spark, MEMBERS, initial)
    updates = table(spark, MEMBERS, updates)
    effective_date = date(2024, 3, 1)
    dim, rejected = apply_scd2(
        build_dim_customer(initial), updates, CUSTOMER, effective_date
    )
    assert rejected.isEmpty()
    assert collect_sorted_rows(
        dim, "customer_sk", "customer_id", "is_current", "valid_from", "valid_to"
    ) == [
        (-1, None, True, "1900-01-01", None),
        (1, 1, False, "1900-01-01", "2024-03-01"),
        (2, 2, True, "1900-01-01", None),
        (3, 3, True, "1900-01-01", None),
        (4, 4, False, "1900-01-01", "2024-03-01"),
        (5, 1, True, "2024-03-01", None),
        (6, 4, True, "2024-03-01", None),
        (7, 5, True, "1900-01-01", None),
    ]
    for as_of, expected_sk in (
        (effective_date - timedelta(1), 1),
        (effective_date, 5),
        (None, 5),
    ):
        assert (
            dimension_as_of(dim, as_of).filter("customer_id = 1").first().customer_sk
            == expected_sk
        )

    assert_same_rows(apply_scd2(dim, updates, CUSTOMER, date(2025, 1, 1))[0], dim)
    unchanged, rejected = apply_scd2(dim, initial, CUSTOMER, effective_date)
    assert_same_rows(unchanged, dim)
    assert collect_sorted_rows(rejected, "customer_id") == [(1,), (4,)]


def test_dimension_merges_are_idempotent(spark, odd, tmp_path):
    for job in (upsert_products, upsert_categories):
        first = job(spark, odd, str(tmp_path))
        second = job(spark, odd, str(tmp_path))
        assert_same_rows(second.drop("action"), first.drop("action"))
        assert collect_sorted_rows(second.select("action").distinct()) == [
            ("unchanged",)
        ]
    first = merge_customer_history(spark, odd, str(tmp_path))
    assert_same_rows(merge_customer_history(spark, odd, str(tmp_path)), first)


def test_overlaps_resolve_to_highest_surrogate_key_per_day(spark):
    rng = random.Random(2)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(80)]
    versions = [
        (sk, rng.choice([1, 1, 1, 2, 3]), rng.choice(days), rng.choice([None, *days]))
        for sk in range(120)
    ]
    schema = "customer_sk long, customer_id long, valid_from date, valid_to date"
    resolved = resolve_overlaps(table(spark, schema, versions), CUSTOMER).collect()

    def get_active_keys(rows, customer_id, day):
        active_rows = [row for row in rows if row[2] <= day < (row[3] or date.max)]
        return sorted(
            sk for sk, natural_key, *_ in active_rows if natural_key == customer_id
        )

    for customer_id in (1, 2, 3):
        for day in days:
            assert (
                get_active_keys(resolved, customer_id, day)
                == get_active_keys(versions, customer_id, day)[-1:]
            )


def test_duplicate_natural_key_does_not_fan_out_facts(spark):
    dim = table(spark, "sk long, code string", [(1, "a"), (2, "a"), (-1, None)])
    facts = table(spark, "code string", [("a",), ("b",), (None,)])
    assert collect_sorted_rows(lookup_key(facts, dim, "code", "sk")) == [
        ("a", 2),
        ("b", -1),
        (None, -1),
    ]
