"""Tests that streaming output matches batch output regardless of how input is split or replayed."""

import os
import shutil
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from starmart.errors import ConflictError
from starmart.plans.dimensions import upsert_products
from starmart.plans.history import replay_customer_history
from starmart.schemas import CUSTOMER, EXTRACTS, PRODUCT
from starmart.session import session_settings
from starmart.sources.layer import Layer
from starmart.sources.layout import VERSION_COLUMN
from starmart.sources.merging import read_file_diff
from starmart.streaming import orders, staging, totals
from starmart.streaming.feeds import read_feed
from starmart.streaming.runner import run_stream
from starmart.streaming.sink import Sink
from tests.compare import assert_same_rows, query_rows
from tests.tables import arrow_table, edge_case_extracts, collect_sorted_rows

TABLES = edge_case_extracts(seed=1)
NOON = datetime(2024, 3, 30, 12)


class StreamHarness:
    """Manages a landing directory and the stream that reads it. Each run restarts the query."""

    def __init__(self, spark, folder, source):
        self.spark, self.source = spark, source
        self.landing = folder / "landing"
        self.target = folder / "target"
        self._files = 0

    def deliver(self, table, rows):
        self._files += 1
        path = self.landing / table / f"{self._files}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        temp_file = self.landing / "unfinished"
        pq.write_table(arrow_table(EXTRACTS[table], rows), temp_file)
        os.utime(temp_file, (self._files, self._files))
        temp_file.rename(path)

    def deliver_in_order(self, table):
        rows = sorted(TABLES[table], key=lambda row: row[-1])
        for start in range(0, len(rows), len(rows) // 3):
            self.deliver(table, rows[start : start + len(rows) // 3])

    def heartbeat(self, table, event_time=datetime(2030, 1, 1)):
        self.deliver(table, [(*[None] * (len(EXTRACTS[table]) - 1), event_time)])

    def run(self, name, **options):
        run_stream(
            self.spark,
            name,
            str(self.landing),
            str(self.target),
            self.source,
            **options,
        )

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between publish and commit."""
        commits_dir = self.target / "_checkpoint" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()

    def run_with_crash(self, name, *tables):
        """Stream the tables in two unordered halves, simulating a crash that replays the first."""
        for half in (0, 1):
            for table in tables:
                self.deliver(table, TABLES[table][half::2])
            self.run(name)
            if not half:
                self.forget_last_commit()

    def read(self, table):
        return (
            Layer(self.spark, str(self.target)).read(table).drop("year", VERSION_COLUMN)
        )

    def assert_table(self, table, sql):
        actual = Counter(map(tuple, self.read(table).collect()))
        assert actual and actual == Counter(query_rows(sql, self.source))


@pytest.fixture
def stream(spark, tmp_path, odd):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Europe/Madrid",
    }
    with session_settings(spark, settings):
        yield StreamHarness(spark, tmp_path, odd)


def test_every_line_is_staged_or_quarantined_exactly_once(spark, stream):
    stream.run_with_crash("staging", "order_line")
    stream.assert_table("order_line", "SELECT * EXCLUDE (line_total) FROM lines")
    report = staging.arrival_report(Layer(spark, str(stream.target))).collect()
    assert sum(row.row_count for row in report) == len(TABLES["order_line"])
    assert len({row.status for row in report}) == 4


def test_payments_are_deduplicated_across_batches(stream):
    stream.run_with_crash("unique-payments", "payment")
    stream.deliver("payment", [(None, 1, None, None, NOON)])
    stream.deliver("payment", TABLES["payment"])
    stream.run("unique-payments", files_per_batch=1)
    sql = "SELECT DISTINCT * EXCLUDE (received_at) FROM payments"
    stream.assert_table(staging.UNIQUE_PAYMENTS, sql)


def test_running_stream_ingests_new_files(spark, stream):
    rows = TABLES["order_line"]
    stream.deliver("order_line", rows[:100])
    feed_df = read_feed(spark, str(stream.landing), "order_line")
    query = staging.stage_order_lines(
        feed_df, Sink(str(stream.target), interval="200 milliseconds")
    )
    try:
        query.processAllAvailable()
        stream.deliver("order_line", rows[100:])
        query.processAllAvailable()
    finally:
        query.stop()
    stream.assert_table("order_line", "SELECT * EXCLUDE (line_total) FROM lines")


def test_restart_without_checkpoint_raises_conflict(stream):
    stream.deliver("order_line", TABLES["order_line"])
    stream.run("staging")
    copy_path = stream.target.with_name("copy")
    stream.target = shutil.copytree(
        stream.target, copy_path, ignore=shutil.ignore_patterns("_check*")
    )
    with pytest.raises(ConflictError, match="is gone"):
        stream.run("staging")


def test_daily_sales_do_not_double_count_replayed_batch(stream):
    stream.run_with_crash("daily-sales", "order_line")
    sql = """SELECT order_date, category_id, count(*), sum(quantity), sum(line_total)
             FROM sales GROUP BY ALL"""
    stream.assert_table(totals.DAILY_SALES, sql)


def test_balances_are_correct_after_crash_recovery(stream):
    stream.run_with_crash("balances", "order_line", "payment")
    sql = """SELECT customer_id, sum(revenue), sum(paid), credit_limit, sum(revenue - paid) AS owed,
                    (owed > credit_limit) IS TRUE
             FROM ledger JOIN customers USING (customer_id) GROUP BY customer_id, credit_limit"""
    stream.assert_table(totals.BALANCES, sql)
    assert len(list((stream.target / "lookup_headers").iterdir())) == 1


def test_payment_windows_count_late_payments_separately(stream):
    stream.run_with_crash("payment-windows", "payment")
    sql = """SELECT payment_date - n::INT, count(*) FILTER (NOT late), sum(if(late, 0, amount)),
                    count(*) FILTER (late)
             FROM (SELECT *, unnest(range(7)) AS n, received_at::DATE > payment_date + 14 AS late
                   FROM payments)
             GROUP BY 1"""
    stream.assert_table(totals.PAYMENT_WINDOWS, sql)


@pytest.mark.parametrize("salts", [1, 3])
def test_lines_join_headers_received_within_one_day(spark, stream, salts):
    feeds = []
    for table in ("order_line", "order_header"):
        stream.deliver_in_order(table)
        stream.heartbeat(table)
        feeds.append(
            read_feed(spark, str(stream.landing), table, files_per_batch=salts)
        )
    orders.match_lines_to_headers(
        *feeds, Sink(str(stream.target)), salts=salts
    ).awaitTermination()
    sql = """SELECT l.order_id, line_number, line_total, src_seq, customer_id, order_date
             FROM lines l LEFT JOIN (SELECT DISTINCT * FROM order_header) h
               ON h.order_id = l.order_id
              AND abs(epoch_us(h.received_at) - epoch_us(l.received_at)) <= 86400e6"""
    stream.assert_table(orders.MATCHED_LINES, sql)


def test_join_buffers_only_rows_near_watermark(spark, stream):
    event_times = {day: NOON + timedelta(days=day) for day in range(100)}
    stream.deliver(
        "order_line", [(n, 1, 1, 1, "5.00", ts) for n, ts in event_times.items()]
    )
    stream.deliver(
        "order_header", [(n, 1, None, n, ts) for n, ts in event_times.items()]
    )
    feeds = [
        read_feed(spark, str(stream.landing), table)
        for table in ("order_line", "order_header")
    ]
    query = orders.match_lines_to_headers(*feeds, Sink(str(stream.target)))
    query.awaitTermination()
    assert (
        sum(s.numRowsUpdated for p in query.recentProgress for s in p.stateOperators)
        == 0
    )
    assert collect_sorted_rows(stream.read("waiting_order_line"), "order_id") == [
        (98,),
        (99,),
    ]
    assert collect_sorted_rows(stream.read("waiting_order_header"), "order_id") == [
        (97,),
        (98,),
        (99,),
    ]
    assert collect_sorted_rows(stream.read(orders.MATCHED_LINES), "src_seq") == [
        (n,) for n in event_times
    ]


def test_cross_batch_join_emits_matches_once_with_inclusive_bounds(stream):
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    first_header = (1, 1, None, 10, NOON)
    stream.deliver("order_line", [(n, 1, 1, 1, "5.00", NOON) for n in (1, 2, 3)])
    stream.deliver("order_header", [first_header])
    stream.deliver(
        "order_line",
        [(1, 2 + n, 1, 1, "5.00", NOON + day + n * microsecond) for n in (0, 1)],
    )
    later_headers = [
        (2, 1, None, 20, NOON + day),
        (3, 1, None, 30, NOON + day + microsecond),
    ]
    stream.deliver("order_header", [first_header, *later_headers])
    stream.heartbeat("order_line")
    stream.heartbeat("order_header")
    stream.run("order-matching", files_per_batch=1)
    matched = collect_sorted_rows(
        stream.read(orders.MATCHED_LINES), "order_id", "line_number", "src_seq"
    )
    assert matched == [(1, 1, 10), (1, 2, 10), (1, 3, None), (2, 1, 20), (3, 1, None)]
    assert stream.read("waiting_order_line").isEmpty()


def test_order_sessions_match_reference_implementation(stream):
    stream.deliver_in_order("order_line")
    stream.run("order-runs", files_per_batch=1)
    stream.forget_last_commit()
    stream.heartbeat("order_line")
    stream.run("order-runs")

    sessions = defaultdict(list)
    sql = "SELECT order_id, received_at, line_total FROM lines"
    for order_id, event_time, line_total in sorted(query_rows(sql, stream.source)):
        session_start, count, total = event_time, 0, 0
        if sessions[order_id] and event_time - sessions[order_id][-1][2] <= timedelta(
            minutes=30
        ):
            _, session_start, _, count, total = sessions[order_id].pop()
        sessions[order_id].append(
            (order_id, session_start, event_time, count + 1, total + line_total)
        )
    expected = Counter(
        session for order_sessions in sessions.values() for session in order_sessions
    )
    assert Counter(map(tuple, stream.read(orders.ORDER_SESSIONS).collect())) == expected


def test_session_is_emitted_only_when_closed_and_gap_is_inclusive(stream):
    for minutes in (0, 30):
        stream.deliver(
            "order_line", [(1, 1, 1, 1, "5.00", NOON + timedelta(minutes=minutes))]
        )
    stream.run("order-runs", files_per_batch=1)
    assert stream.read(orders.ORDER_SESSIONS).isEmpty()
    stream.heartbeat("order_line", NOON + timedelta(hours=3))
    stream.run("order-runs")
    assert collect_sorted_rows(
        stream.read(orders.ORDER_SESSIONS), "line_count", "revenue"
    ) == [(2, "10.00")]


def test_sessionization_quarantines_late_sales_across_restarts(stream):
    def deliver_sales(*sales):
        rows = [
            (order_id, 1, 1, 1, "5.00", NOON + timedelta(minutes=offset))
            for order_id, offset in sales
        ]
        stream.deliver("order_line", rows)

    deliver_sales((0, 600))
    deliver_sales((1, 660))
    deliver_sales((2, 0))
    stream.run("order-runs", files_per_batch=1)
    # The watermark is at minute 600. Order 4's last session extends past it; order 3's does not.
    deliver_sales((3, 570), (4, 400), (4, 560), (4, 580))
    stream.run("order-runs")
    stream.forget_last_commit()
    stream.heartbeat("order_line")
    stream.run("order-runs")
    sessions = collect_sorted_rows(
        stream.read(orders.ORDER_SESSIONS), "order_id", "line_count"
    )
    assert sessions == [(0, 1), (1, 1), (4, 2)]
    assert collect_sorted_rows(stream.read("late_order_line"), "order_id") == [
        (2,),
        (3,),
        (4,),
    ]

    stream.target = stream.target.with_name("second")
    stream.run("order-runs", files_per_batch=1, disorder="12 hours")
    assert stream.read(orders.ORDER_SESSIONS).count() == 6


def test_every_line_is_matched_or_quarantined_across_restarts(stream):
    for minute_offsets in ([600], [0, 540, 541]):
        event_times = {
            offset: NOON + timedelta(minutes=offset) for offset in minute_offsets
        }
        stream.deliver(
            "order_line", [(n, 1, 1, 1, "5.00", ts) for n, ts in event_times.items()]
        )
        stream.deliver(
            "order_header", [(n, 1, None, n, ts) for n, ts in event_times.items()]
        )
        stream.run("order-matching", salts=2)
    stream.forget_last_commit()
    stream.heartbeat("order_line")
    stream.heartbeat("order_header")
    stream.run("order-matching", salts=2)
    matched = collect_sorted_rows(
        stream.read(orders.MATCHED_LINES), "order_id", "src_seq"
    )
    assert matched == [(541, 541), (600, 600)]
    for feed in ("order_line", "order_header"):
        assert collect_sorted_rows(
            stream.read(orders.late_table_name(feed)), "order_id"
        ) == [(0,), (540,)]


def test_small_batch_writes_only_changed_dimension_rows(spark, stream):
    snapshots = []
    for seq in (1000, 1001):
        stream.deliver("product_update", [(1, f"pot {seq}", None, None, None, seq)])
        stream.run("products")
        snapshots.insert(0, Layer(spark, str(stream.target)))
    assert collect_sorted_rows(read_file_diff(*snapshots, "dim_product"), "name") == [
        ("pot 1001",)
    ]


def test_out_of_order_product_updates_match_batch_upsert(spark, stream):
    stream.run_with_crash("products", "product_update")
    dim_df = stream.read("dim_product")
    batch_df = upsert_products(spark, stream.source)
    columns = PRODUCT.schema.names
    assert_same_rows(dim_df.select(*columns[1:]), batch_df.select(*columns[1:]))
    assert_same_rows(dim_df.select("product_sk"), batch_df.select("product_sk"))
    existing_products_df = batch_df.filter("action != 'inserted'").select(*columns)
    assert existing_products_df.subtract(dim_df.select(*columns)).isEmpty()


def test_backdated_customer_changes_update_history_and_preserve_surrogate_keys(
    spark, stream
):
    versions_by_sk = {}
    for batch_index in range(3):
        stream.deliver("customer_update", TABLES["customer_update"][batch_index::3])
        stream.run("customer-history")
        if batch_index == 0:
            stream.forget_last_commit()
        dim_df = stream.read("dim_customer")
        for customer_sk, *version in collect_sorted_rows(
            dim_df, "customer_sk", "customer_id", "valid_from"
        ):
            assert versions_by_sk.setdefault(customer_sk, version) == version
    columns = CUSTOMER.schema.names[1:]
    rebuilt_df = replay_customer_history(spark, stream.source)
    assert_same_rows(
        stream.read("dim_customer").select(*columns), rebuilt_df.select(*columns)
    )
    first_versions = [
        version for version in versions_by_sk.values() if version[1] == "1900-01-01"
    ]
    assert len(first_versions) == rebuilt_df.filter("is_current").count()
