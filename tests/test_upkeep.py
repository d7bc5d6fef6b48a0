"""Tests that jobs run in sequence on one mart leave it consistent and queryable through SQL."""

import pytest

from starmart.plans.dimensions import upsert_products
from starmart.plans.facts import (
    absorb_late_members,
    load_fact_payments,
    load_fact_sales,
)
from starmart.plans.history import replay_customer_history
from starmart.plans.incremental import update_mart
from starmart.plans.maintenance import obsolete_folders
from starmart.plans.mart import open_mart
from starmart.plans.replay import replay_rejects
from starmart.plans.restatement import restate_customer_history
from starmart.reports.periods import sales_by_period
from tests.tables import sample_extracts, write_extracts

AT = "2024-06-01 12:00:00"
LATER = "2025-02-01 09:00:00"


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write the sample extracts with a 1 April update for customer 1 that is initially a no-op."""
    noop_update = (
        1,
        "Vivero Sol",
        "Medellín",
        "Colombia",
        "1000.00",
        8,
        "2024-04-01",
        AT,
    )
    return write_extracts(
        tmp_path_factory.mktemp("shop"),
        **sample_extracts(),
        customer_update=[noop_update],
    )


@pytest.fixture(scope="module")
def later_shop(tmp_path_factory):
    """Write later extracts with new rows, header and dimension updates, and manual corrections."""
    tables = sample_extracts()
    tables["order_header"].append((102, 2, "2025-01-20", 6, LATER))
    tables["order_line"].append((104, 1, 12, 1, "8.00", LATER))
    tables["payment"].append((6, 1, "2025-01-30", "55.00", LATER))
    bad_line = tables["order_line"][3]
    bad_payment = tables["payment"][4]
    return write_extracts(
        tmp_path_factory.mktemp("later"),
        **tables,
        product_update=[
            (99, "Cubo", None, "TOOLS", "5", 9),
            (11, "Lima", None, "HERBS", "9", 8),
        ],
        customer_update=[
            (1, "Vivero Sol", "Cali", "Colombia", "1000.00", 9, "2024-01-01", LATER),
            (9, "Huerta", "Quito", "Ecuador", None, 10, "2024-12-01", LATER),
        ],
        line_correction=[
            (*bad_line, 101, 2, 10, 0, "12.00", 1, "2024-07-01 09:00:00"),
            (*bad_line, 101, 2, 10, 2, "12.00", 2, "2024-08-01 09:00:00"),
            (*bad_line, 101, 2, 10, 9, "12.00", 3, LATER),
        ],
        payment_correction=[(*bad_payment, 5, 2, "2022-02-02", "6.00", 1, LATER)],
    )


def test_fact_load_does_not_modify_dimensions(spark, later_shop, tmp_path):
    target = str(tmp_path)
    dim_names = ("dim_customer", "dim_product")
    upsert_products(spark, later_shop, target)
    replay_customer_history(spark, later_shop, target)
    tables_before = open_mart(spark, target).tables
    for load_fact in (load_fact_sales, load_fact_payments):
        load_fact(spark, later_shop, target)
        assert all(
            open_mart(spark, target).tables[name] == tables_before[name]
            for name in dim_names
        )
