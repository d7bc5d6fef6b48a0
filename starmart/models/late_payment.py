"""Late payment risk, scored as of the order date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    least,
    lit,
    log1p,
    unix_date,
    when,
)

from starmart.functions.money import money_sum
from starmart.models import CUTOFF
from starmart.models.logistic import fit_probability
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import add_running_totals
from starmart.reports.star import Star, open_star
from starmart.scratch import checkpoint, materialize
from starmart.sources.extracts import Source

LAST_SCORED_DAY = date(2025, 10, 31)


def late_payment_risk(
    spark: SparkSession,
    source: Source,
    cutoff: date = CUTOFF,
    through: date = LAST_SCORED_DAY,
    term_days: int = 60,
) -> DataFrame:
    """Score the risk that orders from ``cutoff`` to ``through`` are not settled in ``term_days``.

    Receipts are applied to a customer's oldest orders first. The model is trained on all orders due
    before ``cutoff``, using only the order value and the account history up to the previous day.
    ``late`` is the observed outcome, limited to the available data, and is included for evaluation.
    """
    training_cutoff = cutoff - timedelta(days=term_days)
    date_filter = col("date") <= through
    orders = checkpoint(
        _labelled_orders(open_star(spark, source), date_filter, term_days)
    )
    probability = fit_probability(
        orders.filter(col("date") < training_cutoff), _features(), "late"
    )
    return orders.filter(col("date") >= cutoff).select(
        "order_id", "late", probability.alias("late_probability")
    )


def _labelled_orders(star: Star, date_filter: Column, term_days: int) -> DataFrame:
    """Return the orders matching ``date_filter`` with their account history and ``late`` label."""
    day_keys = ["customer_id", "date"]
    billable_orders = star.customer_orders().filter("revenue > 0")
    orders = materialize(billable_orders.select(*day_keys, "order_id", "revenue"))
    receipts = star.customer_payments().filter("amount > 0").select(*day_keys, "amount")
    accounts = materialize(
        _account_history(orders, receipts, term_days).filter(date_filter)
    )
    with_totals = add_running_totals(
        orders.filter(date_filter), {"queued": col("revenue")}, ["order_id"], day_keys
    )
    is_late = col("billed_before") + col("queued") > col("paid_by_term")
    return lookup_join(with_totals, accounts, day_keys, census=orders).select(
        "order_id", "revenue", *accounts.columns, is_late.alias("late")
    )


def _account_history(
    orders: DataFrame, receipts: DataFrame, term_days: int
) -> DataFrame:
    """Compute each customer's account state as of the start of each order date.

    ``paid_by_term`` is the only forward-looking column. To avoid leakage, it is used only for the
    label and for the lateness of order dates that were already due.
    """
    by_day = Window.partitionBy("customer_id").orderBy(unix_date("date"))

    def aggregate_through(day_offset: int, aggregate: Column) -> Column:
        return aggregate.over(
            by_day.rangeBetween(Window.unboundedPreceding, day_offset)
        )

    def sum_through(day_offset: int, amount_col: str) -> Column:
        return coalesce(aggregate_through(day_offset, F.sum(amount_col)), lit(0))

    prev_day_offset, due_offset = -1, -term_days - 1
    last_receipt_date = aggregate_through(
        prev_day_offset, F.max(when(col("paid") > 0, col("date")))
    )
    balances = {
        "billed_before": sum_through(prev_day_offset, "billed"),
        "due_before": sum_through(due_offset, "billed"),
        "paid_before": sum_through(prev_day_offset, "paid"),
        "paid_long_ago": sum_through(due_offset, "paid"),
        "paid_by_term": sum_through(term_days, "paid"),
        "days_since_receipt": datediff("date", last_receipt_date),
    }
    has_orders = col("billed") > 0
    was_late = has_orders & (col("billed_before") + col("billed") > col("paid_by_term"))
    lateness_counts = {
        "days_due": aggregate_through(due_offset, count_if(has_orders)),
        "days_late": aggregate_through(due_offset, count_if(was_late)),
    }
    return (
        union_all([orders, receipts])
        .groupBy("customer_id", "date")
        .agg(money_sum("revenue").alias("billed"), money_sum("amount").alias("paid"))
        .withColumns(balances)
        .withColumns(lateness_counts)
        .filter(has_orders)
    )


def _features() -> list[Column]:
    """Build the features, scaling balances by order value to make buyers of any size comparable."""

    def as_double(expression: str) -> Column:
        return expr(expression).cast("double")

    order_value = as_double("revenue")
    balance = as_double("billed_before - paid_before")
    overdue = as_double("due_before - paid_before")
    recent_payments = as_double("paid_before - paid_long_ago")
    return [
        log1p(order_value),
        asinh(balance / order_value),
        asinh(overdue / order_value),
        asinh((balance + order_value) / (recent_payments + order_value)),
        (overdue > 0).cast("double"),
        (balance < 0).cast("double"),
        (balance + order_value <= 0).cast("double"),
        as_double("days_late + 0.5") / as_double("days_due + 1"),
        log1p("days_due"),
        log1p(least("days_since_receipt", lit(365))),
    ]
