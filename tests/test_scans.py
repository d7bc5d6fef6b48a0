"""Tests that jobs avoid redundant scans of large tables, regardless of the input data."""

import pytest
from starmart.plans.incremental import update_mart
from starmart.plans.maintenance import register_views
from starmart.plans.mart import load_mart, open_mart
from starmart.reports.published import totals_in_catalog
from starmart.rules import TRANSACTION_RULES, rejects_table
from starmart.schemas import FACT_TABLES, MART_TABLES
from starmart.sources.extracts import extract_table
from tests.compare import assert_same_rows
from tests.costs import with_read_counter
from tests.tables import sample_extracts, collect_sorted_rows, table, write_extracts

LATER = "2025-02-01 09:00:00"


def test_incremental_batch_scans_each_feed_at_most_twice(spark, tmp_path, as_if_large):
    tables = sample_extracts()
    target = f"{tmp_path}/dw"
    load_mart(write_extracts(tmp_path / "first", **tables), open_mart(spark, target))
    # Synthetic data: null IDs, duplicate rows, a corrected header and no new payments.
    headers = [
        (102, 2, "2025-01-20", 6),
        (105, None, None, 7),
        (None, 1, "2025-01-21", 8),
    ]
    lines = [
        (105, None, None, 1, "8.00"),
        (None, 1, 10, 1, "8.00"),
        (102, 3, 10, None, None),
    ]
    tables["order_header"] += [(*row, LATER) for row in headers * 2]
    tables["order_line"] += [(*row, LATER) for row in lines * 2]
    source = write_extracts(tmp_path / "second", **tables)
    feeds = {}
    read_counters = {}
    for feed in TRANSACTION_RULES:
        feeds[feed], read_counters[feed] = with_read_counter(
            extract_table(spark, source, feed)
        )

    update_mart(spark, feeds, target)
    updated_mart = open_mart(spark, target)
    rebuilt_mart = load_mart(source, open_mart(spark, None))
    for name in (*FACT_TABLES, *map(rejects_table, feeds)):
        assert_same_rows(
            *(
                mart.read(name).drop("last_batch")
                for mart in (updated_mart, rebuilt_mart)
            )
        )
    assert [read_counters[feed].value / len(tables[feed]) for feed in feeds] == [
        2,
        2,
        1,
    ]


def test_catalog_totals_open_each_view_once(spark, tmp_path, monkeypatch):
    # Synthetic data: a duplicate order line with no header or product, and no payments.
    lines = [
        (100, 1, 10, 2, "10.00", LATER),
        *[(999, None, None, 1, "7.00", LATER)] * 2,
    ]
    source = write_extracts(
        tmp_path, **sample_extracts() | {"order_line": lines, "payment": []}
    )
    register_views(spark, load_mart(source, open_mart(spark, None)).root, "overview")
    opened_views, original_table = [], spark.table

    def table_spy(name):
        opened_views.append(name)
        return original_table(name)

    monkeypatch.setattr(spark, "table", table_spy)
    assert collect_sorted_rows(totals_in_catalog(spark, "overview")) == [
        ("fact_sales", 2023, "Colombia", "TOOLS", 1, "20.00", 1),
        ("fact_sales", None, "UNKNOWN", None, 2, "14.00", 0),
    ]
    assert sorted(opened_views) == sorted(f"overview.{name}" for name in MART_TABLES)
