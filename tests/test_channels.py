"""Tests that channel fact tables and inferred products stay consistent with the existing mart."""

import pytest

from starmart.plans.channels import load_branch_sales, load_till_payments
from starmart.plans.dimensions import infer_products, upsert_products
from starmart.plans.facts import load_fact_sales
from starmart.sources.layer import Layer
from tests.tables import sample_extracts, collect_sorted_rows, table, write_extracts


@pytest.fixture
def shop(tmp_path):
    # These branch and till records, including the malformed ones, are synthetic.
    branch_rows = [
        (1, "7", "1", "10", "2", "11.50", "2022-08-01", None),
        (2, " 7", "1", "010", "2", "11.5", "2022-08-01", "sent again"),
        (3, "7", "2", "55", "1", "3", "1/8/2022", None),
        (4, "7", "3", "10", "two", "3", "2022-08-01", None),
        (5, "7", "4", "10", "1000", "9999999999999999", "2022-08-01", None),
    ]
    till_lines = [
        "50,2,2022-09-09,4",
        '50,2,2022-09-09,"4.00"',
        "51,77,2022-09-09,1",
        "52,2",
    ]
    return write_extracts(
        tmp_path / "source",
        **sample_extracts(),
        branch_line=branch_rows,
        payment_csv=[
            (row_id, "till.csv", line) for row_id, line in enumerate(till_lines)
        ],
        product_update=[(99, "Regadera", "Forja Sur", "TOOLS", "5.00", 9)],
    )


def test_branch_lines_are_deduplicated_and_rejects_keep_raw_values(
    spark, shop, tmp_path
):
    fact_df = load_branch_sales(spark, shop, f"{tmp_path}/mart")
    assert collect_sorted_rows(
        fact_df, "line_number", "product_sk", "date_sk", "line_total"
    ) == [
        (1, 1, 20220801, "23.00"),
        (2, -1, -1, "3.00"),
    ]
    rejected_df = Layer(spark, f"{tmp_path}/mart").read("rejected_branch_line")
    assert collect_sorted_rows(rejected_df, "row_id", "qty", "reject_reason") == [
        (4, "two", "bad_quantity"),
        (5, "1000", "total_too_large"),
    ]


def test_inferred_product_joins_to_sales_and_keeps_surrogate_key_on_upsert(
    spark, shop, tmp_path
):
    mart_dir = f"{tmp_path}/mart"

    def collect_changes(result_df):
        return collect_sorted_rows(
            result_df.filter("action != 'unchanged'"), "product_sk", "name", "action"
        )

    assert collect_changes(infer_products(spark, shop, mart_dir)) == [
        (4, "UNKNOWN", "inserted")
    ]
    assert collect_changes(infer_products(spark, shop, mart_dir)) == []
    inferred_product_sales_df = load_fact_sales(spark, shop, mart_dir).filter(
        "unit_price = 5"
    )
    assert collect_sorted_rows(inferred_product_sales_df, "product_sk") == [(4,)]
    assert collect_changes(upsert_products(spark, shop, mart_dir)) == [
        (4, "Regadera", "updated")
    ]
