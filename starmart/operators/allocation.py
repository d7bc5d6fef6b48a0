"""First-in, first-out (FIFO) allocation of receipts to orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from starmart.operators.frames import union_all
from starmart.operators.joins import Salting
from starmart.operators.ordering import add_previous_values, add_running_totals
from starmart.scratch import materialize


def allocate_oldest_first(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Allocate each customer's receipts to their orders, with both sorted by date and id.

    Both inputs have ``customer_id``, ``id``, ``date`` and a positive ``amount``. Running totals map
    each order and receipt to an interval of cumulative amount, and an allocation is the overlap of
    an order interval and a receipt interval. Each overlap begins at the start of an interval, so
    one sorted sweep over the start points finds them all, without joining orders to receipts.

    This takes one shuffle by customer. Only customers too large for one task are split into slices.
    """
    entries = materialize(
        union_all(
            df.select("customer_id", "id", "date", "amount", lit(side).alias("side"))
            for side, df in (("order", orders), ("receipt", receipts))
        )
    )
    skewed, regular = Salting.measure(entries, ["customer_id"]).split(entries)
    allocations = _allocate(regular, sliced=False)
    return (
        allocations
        if skewed is None
        else allocations.unionByName(_allocate(skewed, sliced=True))
    )


def _allocate(entries: DataFrame, sliced: bool) -> DataFrame:
    entries = entries if sliced else entries.repartition("customer_id")
    intervals = add_running_totals(
        entries, {"end": col("amount")}, ["date", "id"], ["customer_id", "side"], sliced
    )
    sides = ["order", "receipt"]
    entry = struct("id", "date", "end")
    start_points = intervals.select(
        "customer_id",
        "side",
        (col("end") - col("amount")).alias("start"),
        *[when(col("side") == side, entry).alias(side) for side in sides],
    )
    return (
        add_previous_values(
            start_points, sides, ["start", "side"], ["customer_id"], sliced
        )
        .withColumns({side: coalesce(side, f"previous_{side}") for side in sides})
        .selectExpr(
            "customer_id",
            "order.id AS order_id",
            "order.date AS order_date",
            "receipt.id AS payment_id",
            "receipt.date AS payment_date",
            "least(order.end, receipt.end) - start AS allocated",
        )
        .filter("order_id IS NOT NULL AND payment_id IS NOT NULL AND allocated > 0")
    )
