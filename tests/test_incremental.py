"""Test that incremental loads match a rebuild, are idempotent and rewrite only affected files."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.errors import ConflictError, ValidationError
from starmart.plans import incremental
from starmart.plans.batches import get_pending_batches, received_before
from starmart.plans.facts import absorb_late_members, load_fact_sales
from starmart.plans.incremental import load_batch, update_fact_sales
from starmart.plans.mart import MART_JOB
from starmart.plans.register import REGISTER, update_payment_register
from starmart.plans.summary import SUMMARY, refresh_sales_summary
from starmart.schemas import ORDER_HEADER, ORDER_LINE, PAYMENT, SOURCE_TABLES
from starmart.session import session_settings
from starmart.sources.extracts import extract_table
from starmart.sources.layer import Layer
from starmart.sources.merging import read_file_diff
from tests.compare import assert_same_rows, query_rows
from tests.tables import sample_extracts, collect_sorted_rows, table, write_extracts

EARLIER = "2024-06-01 12:00:00"
LATER = "2026-01-01 00:00:00"


def make_out_of_order_delivery(spark, folder):
    """Build an initial delivery where lines lag behind headers and the latest days arrive early."""
    tables = {name: extract_table(spark, folder, name) for name in SOURCE_TABLES}
    cutoffs = {
        "order_header": "2025-06-15 00:30",
        "order_line": "2024-06-01",
        "payment": "2024-06-01",
    }
    arrives_early = ~received_before(date(2025, 12, 31))
    return tables | {
        n: tables[n].filter(received_before(cutoffs[n]) | arrives_early)
        for n in cutoffs
    }


@pytest.fixture
def shop_mart(spark, tmp_path):
    source = write_extracts(tmp_path / "source", **sample_extracts())
    target = f"{tmp_path}/mart"
    load_fact_sales(spark, source, target)
    return Layer(spark, target)


@pytest.fixture
def late_batch(spark, shop_mart):
    stale_header = (100, 4, "2021-01-01", 0, LATER)
    headers = [
        stale_header,
        (999, 2, "2024-05-05", 6, LATER),
        (101, 4, "2025-01-01", 7, LATER),
    ]
    lines = [
        (104, 1, 12, 1, "8", LATER),
        (101, 3, 12, 1, "8", LATER),
        (1, 1, 1, 0, "1", LATER),
    ]
    feeds = {
        "order_header": table(spark, ORDER_HEADER, headers),
        "order_line": table(spark, ORDER_LINE, lines),
    }
    (batch,) = get_pending_batches(shop_mart, MART_JOB, feeds)
    return batch


def test_late_and_corrected_headers_rekey_stored_lines(spark, shop_mart, late_batch):
    for _ in range(2):
        load_batch(Layer(spark, shop_mart.root), late_batch)

    mart = Layer(spark, shop_mart.root)
    columns = ("order_id", "line_number", "customer_sk", "year", "last_batch")
    assert collect_sorted_rows(mart.read("fact_sales"), *columns) == [
        (100, 1, 1, 2023, 1),
        (100, 2, 1, 2023, 1),
        (101, 1, 4, 2025, 2),
        (101, 3, 4, 2025, 2),
        (102, 1, 1, 2024, 1),
        (102, 2, 1, 2024, 1),
        (103, 1, -1, 2024, 1),
        (104, 1, 3, 2024, 2),
        (999, 1, 2, 2024, 2),
    ]
    assert read_file_diff(mart, shop_mart, "fact_sales").filter("year = 2023").isEmpty()
    assert mart.read("rejected_order_line").count() == 2
    new_days = mart.read("dim_time").subtract(shop_mart.read("dim_time"))
    assert collect_sorted_rows(new_days, "date") == [("2024-05-05",), ("2025-01-01",)]


def test_batch_with_row_count_mismatch_is_not_published(
    spark, shop_mart, late_batch, monkeypatch
):
    original = incremental.build_fact_sales
    monkeypatch.setattr(
        incremental, "build_fact_sales", lambda *args: original(*args).limit(1)
    )
    with pytest.raises(ValidationError, match="fact_sales row_count"):
        load_batch(Layer(spark, shop_mart.root), late_batch)
    assert Layer(spark, shop_mart.root).tables == shop_mart.tables


def test_single_correction_rewrites_only_affected_files(spark, tmp_path, as_if_large):
    tables = sample_extracts()
    target = f"{tmp_path}/mart"
    tables["order_header"] = [(n, 1, "2024-03-01", n, EARLIER) for n in range(1000)]
    tables["order_line"] = [
        (n // 2, n % 2, 10, 1, "2.00", EARLIER) for n in range(2000)
    ]
    tables["payment"] = [(n, 1, "2024-03-01", "1.00", EARLIER) for n in range(1000)]
    initial_source = write_extracts(tmp_path / "first", **tables)
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        load_fact_sales(spark, initial_source, target)
        update_payment_register(spark, initial_source, target, cutoffs=[])
    before = Layer(spark, target)

    tables["order_header"].append((500, 2, "2024-03-02", 2000, LATER))
    tables["payment"].append((500, 1, "2024-03-01", "9.00", LATER))
    updated_source = write_extracts(tmp_path / "second", **tables)
    assert (
        update_fact_sales(spark, updated_source, target, [])
        .filter("customer_sk = 2")
        .count()
        == 2
    )
    register = update_payment_register(spark, updated_source, target, cutoffs=[])
    assert collect_sorted_rows(register.agg(F.sum("amount"))) == [("1008.00",)]
    for name in ("fact_sales", "order_keys", REGISTER):
        assert 0 < read_file_diff(Layer(spark, target), before, name).count() <= 100


def test_rekeying_preserves_fact_rows_and_is_idempotent(spark, odd, tmp_path):
    before = load_fact_sales(spark, odd, str(tmp_path))
    changed = absorb_late_members(spark, odd, str(tmp_path))
    after = Layer(spark, str(tmp_path)).read("fact_sales").select(*before.columns)
    keys = ("product_sk", "category_sk")
    assert_same_rows(after.drop(*keys), before.drop(*keys))
    assert after.exceptAll(before).count() == changed.count() > 0
    assert absorb_late_members(spark, odd, str(tmp_path)).isEmpty()


def test_new_row_in_already_loaded_range_raises_conflict(spark, tmp_path):
    rows = [(n, 1, "2024-03-01", "1.00", f"2024-06-01 1{n}:00:00") for n in range(3)]
    update_payment_register(
        spark, {"payment": table(spark, PAYMENT, rows[::2])}, str(tmp_path), []
    )
    with pytest.raises(
        ConflictError, match="payment has 3 rows .* of which 2 were loaded"
    ):
        update_payment_register(
            spark, {"payment": table(spark, PAYMENT, rows)}, str(tmp_path)
        )


def test_incremental_summary_refresh_matches_full_rebuild(spark, odd, tmp_path):
    for source in (make_out_of_order_delivery(spark, odd), odd, odd):
        refresh_sales_summary(
            spark, source, str(tmp_path), first_cutoff=date(2024, 1, 1)
        )
    layer = Layer(spark, str(tmp_path))
    expected = query_rows(
        """SELECT date_trunc('month', order_date)::DATE, product_id, count(*), sum(line_total)
           FROM sales GROUP BY ALL""",
        odd,
    )
    assert Counter(map(tuple, layer.read(SUMMARY).drop("year").collect())) == Counter(
        expected
    )
    assert layer.version == 3
