"""Test that estimates meet their error bounds and samples are unbiased and reproducible."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starmart.quality.audits import order_audit_sample
from starmart.reports.estimates import (
    PERCENTILES,
    approx_distinct_buyers,
    approx_line_quantiles,
    approx_top_products,
)
from starmart.sources.extracts import extract_table
from tests.compare import query_rows
from tests.tables import collect_sorted_rows


@pytest.fixture(params=["medium", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers(spark, folder):
    exact = query_rows(
        """SELECT category_id, level, start::DATE, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, unnest(['month', 'year', 'all']) AS level,
                        unnest([date_trunc('month', order_date), date_trunc('year', order_date)])
                            AS start
                 FROM sales WHERE customer_sk IS NOT NULL)
           GROUP BY ALL""",
        folder,
    )
    estimates = {
        row[:4]: row.buyers for row in approx_distinct_buyers(spark, folder).collect()
    }
    assert estimates == {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=2) for row in exact
    }


def test_approx_line_quantiles(spark, folder):
    sql = "SELECT category_id, list_sort(list(line_total)) FROM sales GROUP BY ALL"
    totals = dict(query_rows(sql, folder))
    result = approx_line_quantiles(spark, folder).collect()
    assert Counter(row[:2] for row in result) == Counter(
        (c, p) for c in totals for p in PERCENTILES
    )
    for category, percentile, count, value in result:
        sorted_totals = totals[category]
        tolerance = 0.001 * count + 1
        min_rank = bisect_left(sorted_totals, value) + 1
        max_rank = bisect_right(sorted_totals, value)
        assert count == len(sorted_totals) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_line_quantiles_beyond_sketch_capacity(spark, empty):
    lines = spark.range(1, 1_000_001, 1, 6).selectExpr(
        "id AS order_id",
        "1 AS line_number",
        "1 AS product_id",
        "1 AS quantity",
        "CAST(id AS decimal(18,2)) AS unit_price",
        "localtimestamp() AS received_at",
    )
    master_tables = {
        name: extract_table(spark, empty, name)
        for name in ("src_product", "src_category")
    }
    result = approx_line_quantiles(
        spark, {"order_line": lines, **master_tables}
    ).collect()
    assert [float(row.line_total) for row in result] == pytest.approx(
        [percentile * 10_000 for percentile in PERCENTILES], abs=1000
    )


def test_approx_top_products(either_size, spark, folder):
    sql = "SELECT product_id, count(*) FROM lines WHERE product_id IS NOT NULL GROUP BY ALL"
    assert_heavy_hitters(
        approx_top_products(spark, folder), dict(query_rows(sql, folder))
    )


def test_approx_top_products_beyond_sketch_capacity(spark):
    lines = spark.range(0, 300_000, 1, 6).selectExpr(
        "id AS order_id",
        "1 AS line_number",
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 251 = 1 THEN -2 ELSE id END AS product_id",
        "1 AS quantity",
        "1.00 AS unit_price",
        "localtimestamp() AS received_at",
    )
    exact_counts = dict(
        lines.groupBy("product_id").count().toPandas().to_numpy().tolist()
    )
    assert_heavy_hitters(
        approx_top_products(spark, {"order_line": lines}), exact_counts
    )


def assert_heavy_hitters(result, exact_counts):
    total = sum(exact_counts.values())
    rows = result.collect()
    assert {row.product_id for row in rows} >= {
        p for p, n in exact_counts.items() if n >= 0.005 * total
    }
    for product, estimate, total_lines in rows:
        assert total_lines == total and exact_counts[product] >= 0.004 * total
        assert abs(estimate - exact_counts[product]) <= 0.001 * total


def test_audit_sample_is_uniform_within_months_and_weighted(spark, folder):
    sql = "SELECT date_trunc('month', order_date)::DATE, list_sort(list(order_id)) FROM headers"
    orders = dict(query_rows(f"{sql} GROUP BY ALL", folder))
    sample = order_audit_sample(spark, folder).collect()
    sample_sizes = Counter(month for _, month in {row[:2] for row in sample})
    assert sample_sizes == {month: min(len(ids), 50) for month, ids in orders.items()}
    assert all(
        n == len(orders[m]) and weight == n / sample_sizes[m]
        for _, m, n, weight in sample
    )
    centered_ranks = [
        (orders[month].index(key) + 0.5) / n - 0.5 for key, month, n, _ in sample
    ]
    assert abs(sum(centered_ranks)) <= 1.5 * len(centered_ranks) ** 0.5


def test_audit_sample_depends_on_seed_not_partitioning(spark, medium):
    shuffled = {
        "order_header": extract_table(spark, medium, "order_header").repartition(7)
    }
    sample = collect_sorted_rows(order_audit_sample(spark, medium))
    assert collect_sorted_rows(order_audit_sample(spark, shuffled)) == sample
    assert collect_sorted_rows(order_audit_sample(spark, medium, seed=1)) != sample
