"""Event-time tracking for streams that keep state in tables rather than in Spark's state store.

Timestamps are strings so that they can be published in a layer's notes with a batch's tables.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    when,
)

from starmart.sources.layer import Layer, TableFiles
from starmart.sources.layout import parse_partition_value
from starmart.sources.merging import append_rows

# The latest ``received_at`` of each feed, plus the global ``watermark``.
Clock = Mapping[str, str]

_MIN_EVENT_TIME = "0000-01-01"


def get_clock_time(clock: Clock, name: str = "watermark") -> Column:
    """Return a clock entry as a timestamp literal, defaulting to the minimum event time."""
    return lit(clock.get(name, _MIN_EVENT_TIME)).cast("timestamp_ntz")


def advance_clock(
    clock: Clock, batch_df: DataFrame, feeds: Sequence[str], watermark_delay: str
) -> Clock:
    """Return the clock after a batch with a ``feed`` column. All rows count, including heartbeats.

    The watermark lags the slowest feed by ``watermark_delay`` and never decreases.
    """
    timestamps = {}
    for name in feeds:
        max_received_at = F.max(when(col("feed") == name, col("received_at")))
        timestamps[name] = greatest(max_received_at, get_clock_time(clock, name))
    candidate_watermark = array_min(array(*timestamps.values())) - lit(
        watermark_delay
    ).cast("interval")
    timestamps["watermark"] = greatest(candidate_watermark, get_clock_time(clock))
    agg_exprs = [
        timestamp.cast("string").alias(name) for name, timestamp in timestamps.items()
    ]
    return batch_df.agg(*agg_exprs).first().asDict()


def time_slot(moment: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time slot containing a ``timestamp_ntz`` value."""
    epoch_seconds = (moment - lit("1970-01-01").cast("timestamp_ntz")).cast("long")
    return floor(epoch_seconds / width.total_seconds())


@dataclass(frozen=True)
class Backlog:
    """A state ``table`` that buffers a feed's rows until the watermark is ``kept_for`` past them.

    It is partitioned by time slot, so expiry drops whole partitions without rewriting data.
    """

    table: str
    kept_for: timedelta
    slot_width: timedelta

    def is_waiting(self, clock: Clock) -> Column:
        """Return a predicate for rows still within the retention period as of ``clock``."""
        return coalesce(
            col("received_at") > get_clock_time(clock) - self.kept_for, lit(False)
        )

    def along_with(self, layer: Layer, rows: DataFrame, clock: Clock) -> DataFrame:
        """Union the unexpired buffered rows with a batch's ``rows``, flagged by ``is_new``."""
        new_df = rows.withColumn("is_new", lit(True))
        if self.table not in layer:
            return new_df
        buffered_df = layer.read(self.table).filter(self.is_waiting(clock)).drop("slot")
        return new_df.unionByName(buffered_df.withColumn("is_new", lit(False)))

    def write(self, layer: Layer, rows: DataFrame, clock: Clock) -> TableFiles:
        """Append unexpired rows and drop expired slots. The caller must publish the result."""
        if self.table in layer:
            cutoff_expr = time_slot(
                get_clock_time(clock) - self.kept_for, self.slot_width
            )
            (cutoff_slot,) = (
                layer.spark.range(0, 1, numPartitions=1).select(cutoff_expr).first()
            )
            files = layer.tables[self.table]
            expired = [
                folder
                for folder in files.folders
                if parse_partition_value(folder) < cutoff_slot
            ]
            layer = layer.preview({self.table: files.without(expired)})
        slot = time_slot(col("received_at"), self.slot_width)
        unexpired_df = rows.filter(self.is_waiting(clock)).withColumn("slot", slot)
        return append_rows(layer, self.table, unexpired_df, "slot")
