"""Test that reports return the same results from a published mart and its source extracts."""

import inspect
import re
from collections import Counter

import pytest

from starmart.models import categories, demand, late_payment, recommendations
from starmart.models.customers import churn_scores
from starmart.plans import snapshots
from starmart.plans.mart import load_mart
from starmart.quality.changes import customer_extract_diff
from starmart.reports import (
    baskets,
    customers,
    estimates,
    periods,
    products,
    receivables,
)
from starmart.sources.layer import open_layer
from tests.compare import assert_same_table, query_rows
from tests.parallel import run_selected
from tests.tables import edge_case_extracts, collect_sorted_rows, write_extracts

MODULES = (baskets, customers, demand, periods, products, receivables, snapshots)
HISTORY_DEPENDENT_REPORTS = {
    customers.sales_by_place_at_sale,
    receivables.sales_vs_payments,
    receivables.credit_limit_breaches,
}
# These depend on customer identity, not attributes, so SCD2 versions must not affect the results.
CROSS_VERSION_REPORTS = {
    customers.customer_rfm,
    customers.cohort_retention,
    receivables.customer_ledger,
    receivables.payment_allocation,
    receivables.receivables_aging,
    snapshots.load_monthly_balances,
    snapshots.load_order_settlements,
}
REPORTS_WITHOUT_REFERENCE_SQL = [
    estimates.approx_distinct_buyers,
    estimates.approx_line_quantiles,
    churn_scores,
    late_payment.late_payment_risk,
    recommendations.product_recommendations,
    demand.category_demand_forecast,
    categories.product_category_imputation,
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write edge-case extracts whose change feed adds no customers, so both marts have the same set."""
    tables = edge_case_extracts(seed=2)
    customer_ids = {row[0] for row in tables["src_customer"]}
    tables["customer_update"] = [
        row for row in tables["customer_update"] if row[0] in customer_ids
    ]
    return write_extracts(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture(scope="module")
def mart(spark, source):
    return load_mart(source, open_layer(spark, None)).root


@pytest.fixture(scope="module")
def with_history(spark, source):
    return load_mart(source, open_layer(spark, None), change_feed=True).root


@pytest.fixture(scope="module")
def on_both(request, spark, source, with_history):
    def run(job):
        return [job(spark, location).toArrow() for location in (with_history, source)]

    return run_selected(request, "job", run)


@pytest.fixture(scope="module")
def on_mart(request, spark, mart, with_history):
    def run(report):
        uses_history = report in HISTORY_DEPENDENT_REPORTS | CROSS_VERSION_REPORTS
        return report(spark, with_history if uses_history else mart).toArrow()

    return run_selected(request, "report", run)


@pytest.mark.parametrize(
    "job", REPORTS_WITHOUT_REFERENCE_SQL, ids=lambda job: job.__name__
)
def test_models_and_estimates_match_on_mart_and_extracts(job, on_both):
    assert_same_table(*on_both[job].result())


def test_sales_by_period_groups_by_attributes_and_filters_years(spark, source, mart):
    expected = query_rows(
        """SELECT year(order_date), quarter(order_date), coalesce(supplier, 'UNKNOWN'),
                  coalesce(city, 'UNKNOWN'), count(*), sum(quantity), sum(line_total)
           FROM sales LEFT JOIN customers USING (customer_sk) LEFT JOIN products USING (product_sk)
           WHERE year(order_date) = 2024 GROUP BY ALL""",
        source,
    )
    for location in (source, mart):
        result = periods.sales_by_period(
            spark, location, "quarter", ["supplier", "city"], [2024]
        )
        assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_customer_diff_against_source_and_empty_extracts(spark, source, mart, empty):
    assert customer_extract_diff(spark, source, mart).isEmpty()
    expected = query_rows(
        "SELECT customer_id, customer_sk, 'lost', NULL FROM customers", source
    )
    assert collect_sorted_rows(customer_extract_diff(spark, empty, mart)) == sorted(
        expected
    )


def test_year_filter_prunes_fact_partitions(spark, mart, capsys):
    for report in (periods.sales_by_period, periods.payments_by_period):
        report(spark, mart, years=[2024]).explain("formatted")
        assert re.search(
            r"PartitionFilters: \[.*year#\d+ = 2024", capsys.readouterr().out
        )


def test_rejects_unknown_grouping_attribute(spark, mart):
    with pytest.raises(ValueError, match="cannot split by"):
        periods.payments_by_period(spark, mart, by=["supplier"])
