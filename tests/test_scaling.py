"""Tests that jobs shuffle only the rows they change and keep tasks small as the input grows."""

import pytest

from starmart.operators import key_filter, sizing
from starmart.operators.facts import build_fact_sales
from starmart.plans import restatement
from starmart.plans.consolidation import merge_customers
from starmart.plans.facts import absorb_late_members, load_fact_sales
from starmart.plans.incremental import update_fact_sales
from starmart.plans.mart import load_mart, open_mart, read_dimensions
from starmart.plans.snapshots import load_monthly_balances
from starmart.plans.summary import SUMMARY, refresh_sales_summary
from starmart.reports.periods import category_monthly_growth
from starmart.reports.products import product_daily_trend, top_products_per_category
from starmart.session import session_settings
from starmart.sources import merging
from tests.costs import record_writes, count_shuffled_rows
from tests.tables import sample_extracts, collect_sorted_rows, table, write_extracts

AT = "2024-06-01 12:00:00"
LATER = "2026-01-01 00:00:00"
NUM_LINES = 1000


@pytest.fixture
def tables(monkeypatch):
    """Build two-line orders where only order 0 belongs to customer 2 or has an unknown product."""
    monkeypatch.setattr(merging, "REWRITE_TASK_BYTES", 100)
    return sample_extracts() | {
        "order_header": [
            (n, 1 if n else 2, "2024-03-01", n, AT) for n in range(NUM_LINES // 2)
        ],
        "order_line": [
            (n // 2, n % 2, 10 if n > 1 else 99, 1, "2.00", AT)
            for n in range(NUM_LINES)
        ],
    }


@pytest.fixture
def tasks(spark, odd, monkeypatch):
    """Size tasks so the order lines alone need more tasks than cores, and yield the task count."""
    num_tasks = spark.sparkContext.defaultParallelism + 8
    size_bytes = sizing.estimate_size_bytes(
        spark.read.parquet(f"{odd}/order_line.parquet")
    )
    monkeypatch.setattr(sizing, "BOUNDED_TASK_BYTES", size_bytes // num_tasks)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield num_tasks


def test_late_arriving_product_does_not_shuffle_facts(
    spark, tables, tmp_path, as_if_large, monkeypatch
):
    late_products = [(99, "Cubo", None, "TOOLS", "5", 9)]
    source = write_extracts(tmp_path, **tables, product_update=late_products)
    target = f"{tmp_path}/dw"
    load_fact_sales(spark, source, target)
    writes = record_writes(monkeypatch)
    assert absorb_late_members(spark, source, target).count() == 2
    assert count_shuffled_rows(writes["fact_sales"], "line_total") == 0
    assert (
        open_mart(spark, target).read("fact_sales").filter("product_sk > 0").count()
        == NUM_LINES
    )


@pytest.mark.parametrize("words", [1, key_filter.FILTER_WORDS])
def test_key_filter_has_no_false_negatives(spark, words, monkeypatch):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    filter_keys = [(-3,), (7,), (None,)]
    all_keys = [*((n,) for n in range(-100, 100)), (None,)]
    id_filter = key_filter.KeyFilter(table(spark, "id long", filter_keys), ["id"])
    candidates_df, excluded_df = id_filter.split(table(spark, "id int", all_keys))
    assert (
        set(filter_keys) <= set(collect_sorted_rows(candidates_df))
        and candidates_df.count() < 30
    )
    assert collect_sorted_rows(candidates_df.union(excluded_df)) == all_keys


def test_customer_merge_shuffles_only_affected_facts(
    spark, tables, tmp_path, as_if_large, monkeypatch
):
    load_fact_sales(spark, write_extracts(tmp_path, **tables), f"{tmp_path}/dw")
    mart = open_mart(spark, f"{tmp_path}/dw")
    writes = record_writes(monkeypatch)
    merge_customers(mart, table(spark, "customer_id long, survivor_id long", [(2, 1)]))
    assert count_shuffled_rows(writes["fact_sales"], "line_total") <= 4
    assert collect_sorted_rows(
        mart.read("fact_sales").groupBy("customer_sk").count()
    ) == [(1, NUM_LINES)]


def test_summary_refresh_shuffles_only_changed_groups(
    spark, tables, tmp_path, as_if_large, monkeypatch
):
    lines = [(1, n, n, 1, "2.00", AT) for n in range(NUM_LINES)] + [
        (1, 0, 0, 1, "2.00", LATER)
    ]
    source = write_extracts(tmp_path, **tables | {"order_line": lines})
    writes = record_writes(monkeypatch)
    action_counts_df = refresh_sales_summary(spark, source).groupBy("action").count()
    assert collect_sorted_rows(action_counts_df) == [
        ("unchanged", NUM_LINES - 1),
        ("updated", 1),
    ]
    assert count_shuffled_rows(writes[SUMMARY], "revenue") == 1


def test_header_correction_shuffles_only_affected_order(
    spark, tables, tmp_path, as_if_large, monkeypatch
):
    load_fact_sales(
        spark, write_extracts(tmp_path / "first", **tables), f"{tmp_path}/dw"
    )
    tables["order_header"].append((7, 3, "2025-03-02", NUM_LINES, LATER))
    source = write_extracts(tmp_path / "second", **tables)
    writes = record_writes(monkeypatch)
    fact_df = update_fact_sales(spark, source, f"{tmp_path}/dw", [])
    assert collect_sorted_rows(fact_df.groupBy("year").count()) == [
        (2024, NUM_LINES - 2),
        (2025, 2),
    ]
    assert count_shuffled_rows(writes["fact_sales"], "line_total") == 2


def test_broadcast_product_keys_are_not_shuffled_with_order_lines(
    spark, tables, tmp_path
):
    source = write_extracts(tmp_path, **tables)
    load_fact_sales(spark, source, f"{tmp_path}/dw")
    mart = open_mart(spark, f"{tmp_path}/dw")
    lines_df = spark.read.parquet(f"{source}/order_line.parquet")
    fact_df = build_fact_sales(
        lines_df, mart.read("order_keys").hint("merge"), read_dimensions(mart)
    )
    assert count_shuffled_rows(fact_df, "quantity") == NUM_LINES
    assert count_shuffled_rows(fact_df, "product_sk") == 0


def test_backdated_change_rekeys_only_affected_facts_once(
    spark, tables, tmp_path, monkeypatch
):
    change = (2, "Huerta", "Quito", "Ecuador", None, 99, "2024-01-01", LATER)
    source = write_extracts(tmp_path, **tables, customer_update=[change])
    target = f"{tmp_path}/dw"
    load_mart(source, open_mart(spark, target))
    rekey_inputs = []
    original_rekey = restatement.rekey_customers

    def rekey_spy(rows, history):
        rekey_inputs.append(rows)
        return original_rekey(rows, history)

    monkeypatch.setattr(restatement, "rekey_customers", rekey_spy)
    report_df = restatement.restate_customer_history(spark, source, target)
    assert collect_sorted_rows(
        report_df.filter("table_name = 'fact_sales'"), "row_count"
    ) == [(2,)]
    assert [df.count() for df in rekey_inputs if "line_total" in df.columns] == [2]
    assert open_mart(spark, target).read("fact_sales").count() == NUM_LINES
