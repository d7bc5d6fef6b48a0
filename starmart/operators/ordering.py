"""Row numbers, running totals and previous values over groups of any size.

A standard window sends a whole group to one task. These operators range-partition the rows into
slices instead, so a large group spans many tasks. Each slice is computed independently and then
adjusted with carry-over values from the other slices, which take at most two rows per slice.

Range bounds are resampled on every evaluation, so the slices are checkpointed before use.
If every group is known to fit in one task, pass ``sliced=False`` to avoid this overhead.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from starmart.scratch import checkpoint

OrderBy = Sequence[Column | str]

_SLICE, _GROUP = "_slice", "_group"
# monotonically_increasing_id stores the row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def assign_surrogate_keys(
    df: DataFrame, order_by: OrderBy, key_column: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive surrogate keys, ordered by a unique natural key.

    The keys do not depend on how the input is ordered or partitioned. This takes one shuffle and
    collects one row count per slice.
    """
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced = checkpoint(
        ordered.withColumns({_SLICE: spark_partition_id(), "_at": position})
    )
    preceding_slices = range(sliced.rdd.getNumPartitions() - 1)
    row_counts = (
        dict(sliced.groupBy(_SLICE).count().collect()) if preceding_slices else {}
    )
    offsets = accumulate(
        (row_counts.get(slice_id, 0) for slice_id in preceding_slices), initial=start
    )
    key = expr(f"array({', '.join(map(str, offsets))})[{_SLICE}] + _at")
    return sliced.select(key.alias(key_column), *df.columns)


def add_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: OrderBy,
    partition_by: Sequence[str] = (),
    sliced: bool = True,
) -> DataFrame:
    """Add a running total per group for each named, non-null expression in ``values``.

    ``final_<name>`` is the total for the whole group; it is only computed if used.
    ``order_by`` must be unique within a group, so aggregate tied rows first.
    """
    windows = (_SlicedWindows if sliced else _UnslicedWindows)(
        df, order_by, partition_by
    )
    subtotals, carryovers, totals = {}, {}, {}
    for name, value in values.items():
        subtotal_col = f"_own_{name}"
        preceding_col = f"_earlier_{name}"
        others_col = f"_others_{name}"
        subtotals[subtotal_col] = F.sum(value)
        carryovers[preceding_col] = F.sum(subtotal_col).over(
            windows.across.rowsBetween(*_PRECEDING_FRAME)
        )
        carryovers[others_col] = F.sum(subtotal_col).over(
            windows.across.rowsBetween(*_UNBOUNDED_FRAME)
        ) - col(subtotal_col)
        for output_col, frame, carryover_col in (
            (name, _CUMULATIVE_FRAME, preceding_col),
            (f"final_{name}", _UNBOUNDED_FRAME, others_col),
        ):
            slice_sum = F.sum(value).over(windows.within.rowsBetween(*frame))
            totals[output_col] = slice_sum + coalesce(carryover_col, lit(0))
    return (
        windows.carrying(subtotals, carryovers)
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def add_previous_values(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    sliced: bool = True,
) -> DataFrame:
    """Add ``previous_<column>``: the column's last non-null value in the group's preceding rows.

    ``order_by`` is ascending and must be unique within a group.
    """
    windows = (_SlicedWindows if sliced else _UnslicedWindows)(
        df, order_by, partition_by
    )
    last_values = {}
    carryovers = {}
    previous_values = {}
    for name in columns:
        last_col = f"_own_{name}"
        preceding_col = f"_earlier_{name}"
        last_values[last_col] = max_by(name, when(isnotnull(name), struct(*order_by)))
        carryovers[preceding_col] = last(last_col, ignorenulls=True).over(
            windows.across.rowsBetween(*_PRECEDING_FRAME)
        )
        previous_in_slice = last(name, ignorenulls=True).over(
            windows.within.rowsBetween(*_PRECEDING_FRAME)
        )
        previous_values[f"previous_{name}"] = coalesce(previous_in_slice, preceding_col)
    return (
        windows.carrying(last_values, carryovers)
        .withColumns(previous_values)
        .select(*df.columns, *previous_values)
    )


class _UnslicedWindows:
    """Drop-in replacement for ``_SlicedWindows`` with one slice per group and no carry-over."""

    def __init__(self, df: DataFrame, order_by: OrderBy, partition_by: Sequence[str]):
        self._rows = df
        self.within = self.across = Window.partitionBy(*partition_by).orderBy(*order_by)

    def carrying(
        self, _: Mapping[str, Column], carryovers: Mapping[str, Column]
    ) -> DataFrame:
        """Return the rows with null carry-over columns."""
        return self._rows.withColumns(dict.fromkeys(carryovers, lit(None)))


class _SlicedWindows:
    """Window specs over rows that are range-partitioned into ordered slices.

    ``within`` is the window over a group's rows in one slice. ``across`` is the window over a
    group's partial aggregates, with one row per slice.
    """

    def __init__(self, df: DataFrame, order_by: OrderBy, partition_by: Sequence[str]):
        partitioned = df.repartitionByRange(*partition_by, *order_by)
        if not partition_by:
            partitioned = partitioned.withColumn("_all", lit(True))
            partition_by = ["_all"]
        self._rows = checkpoint(partitioned.withColumn(_SLICE, spark_partition_id()))
        self._group = struct(*partition_by)
        self.within = Window.partitionBy(_SLICE, *partition_by).orderBy(*order_by)
        self.across = Window.partitionBy(_GROUP).orderBy(_SLICE)

    def carrying(
        self, partial_aggs: Mapping[str, Column], carryovers: Mapping[str, Column]
    ) -> DataFrame:
        """Join each row to its group's ``carryovers``, window expressions over ``partial_aggs``.

        A group that continues into another slice is the first group in that slice, so both
        broadcasts have at most two rows per slice. All other groups get null carry-over values.
        """
        num_slices = self._rows.rdd.getNumPartitions()
        if num_slices <= 1:
            return self._rows.withColumns(dict.fromkeys(carryovers, lit(None)))
        join_keys = [_SLICE, _GROUP]
        df = self._rows.withColumn(_GROUP, self._group)
        first_groups = (
            df.groupBy(_SLICE).agg(F.min(_GROUP).alias(_GROUP)).select(_GROUP)
        )
        carryover_df = (
            df.join(broadcast(first_groups), _GROUP, "semi")
            .groupBy(*join_keys)
            .agg(*[agg_expr.alias(name) for name, agg_expr in partial_aggs.items()])
            .withColumns(dict(carryovers))
        )
        return df.join(broadcast(carryover_df), join_keys, "left").repartitionById(
            num_slices, _SLICE
        )
