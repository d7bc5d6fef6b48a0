"""Incremental batches of the feed rows that a job has not loaded yet.

A job keeps a progress table for each feed. For each arrival day it records the loaded row count and
a watermark: the latest ``received_at`` loaded. A row is new if it is past its day's watermark. One
feed may therefore lag behind another, and days may arrive in any order or even be future-dated.
Progress is published atomically with the data, so a restart neither loses nor duplicates rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, to_date, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.errors import ConflictError
from starmart.schemas import FEED_PROGRESS
from starmart.session import run_concurrently
from starmart.sources.layer import Layer, TableFiles, empty_table
from starmart.sources.merging import append_rows

BACKFILL_CUTOFFS = (date(2024, 6, 1), date(2025, 6, 1))


def received_before(moment: date | str) -> Column:
    """Return a predicate for rows received before the start of a day or an ISO timestamp string."""
    return col("received_at") < lit(str(moment)).cast("timestamp_ntz")


def progress_table_name(job: str, feed: str) -> str:
    """Return the name of the table that tracks a job's progress on a feed."""
    return f"{job}_{feed}_progress"


def compute_progress(df: DataFrame) -> DataFrame:
    """Compute the daily row counts and watermarks to record after loading all of ``df``."""
    return df.groupBy(to_date("received_at").alias("day")).agg(
        count("*").alias("row_count"), F.max("received_at").alias("last_received_at")
    )


@dataclass(frozen=True)
class Batch:
    """An incremental batch: the new rows, previously loaded rows and progress records per feed."""

    job: str
    number: int
    rows: Mapping[str, DataFrame]
    loaded_before: Mapping[str, DataFrame]
    progress: Mapping[str, DataFrame]

    def is_loaded(self, layer: Layer) -> bool:
        """Return whether this batch has already been loaded into the layer."""
        max_batch, skipped = get_completed_batches(layer, self.job)
        return self.number <= max_batch and self.number not in skipped

    def progress_writes(self, layer: Layer) -> dict[str, Callable[[], TableFiles]]:
        """Return the deferred progress table writes to publish with the batch's rows."""
        tables = {
            progress_table_name(self.job, feed): df
            for feed, df in self.progress.items()
        }
        return {
            name: partial(append_rows, layer, name, df) for name, df in tables.items()
        }

    def notes(self, layer: Layer) -> dict:
        """Return the completion metadata to publish with the batch's rows."""
        max_batch, skipped = get_completed_batches(layer, self.job)
        pending = {*skipped, *range(max_batch + 1, self.number)} - {self.number}
        return build_completion_metadata(
            self.job, max(max_batch, self.number), sorted(pending)
        )


def build_completion_metadata(
    job: str, max_batch: int, skipped: Sequence[int] = ()
) -> dict:
    """Build metadata marking a job's batches up to ``max_batch`` as loaded, except ``skipped``."""
    return {f"{job}_batches": [max_batch, list(skipped)]}


def get_pending_batches(
    layer: Layer, job: str, feeds: Mapping[str, DataFrame], cutoffs: Sequence[date] = ()
) -> list[Batch]:
    """Split a job's pending rows into batches at the ``cutoffs`` it has not passed yet.

    A job that has never run gets at least one batch. Raises ConflictError if rows were added to or
    removed from an already loaded time range, since those rows cannot be identified.
    """
    scans = {
        name: partial(_get_feed_spans, layer, job, name, df)
        for name, df in feeds.items()
    }
    spans = run_concurrently(layer.spark, scans)
    max_batch, _ = get_completed_batches(layer, job)
    new_days, loaded_days = (
        [
            span.day
            for feed_spans in spans.values()
            for span in feed_spans
            if span.is_new == is_new
        ]
        for is_new in (True, False)
    )
    if max_batch and not new_days:
        return []
    last_loaded_day = max(loaded_days, default=date.min)
    last_new_day = max(new_days, default=date.min)
    boundaries = sorted(
        {cutoff for cutoff in cutoffs if last_loaded_day < cutoff <= last_new_day}
    )

    def get_batch_index(span: Row) -> int:
        return (
            sum(span.day >= boundary for boundary in boundaries) if span.is_new else -1
        )

    def build_batch(index: int) -> Batch:
        rows, loaded_before, progress = {}, {}, {}
        for name, feed in feeds.items():
            rows[name] = feed.where(
                _build_span_predicate(
                    spans[name], lambda span: get_batch_index(span) == index
                )
            )
            loaded_before[name] = feed.where(
                _build_span_predicate(
                    spans[name], lambda span: get_batch_index(span) < index
                )
            )
            batch_spans = [
                span.asDict() for span in spans[name] if get_batch_index(span) == index
            ]
            arrow_table = pa.Table.from_pylist(
                batch_spans, to_arrow_schema(FEED_PROGRESS)
            )
            progress[name] = layer.spark.createDataFrame(
                arrow_table, FEED_PROGRESS
            ).coalesce(1)
        return Batch(job, max_batch + 1 + index, rows, loaded_before, progress)

    return [build_batch(index) for index in range(len(boundaries) + 1)]


def get_completed_batches(layer: Layer, job: str) -> tuple[int, list[int]]:
    """Return a job's highest loaded batch number and any lower numbers not yet loaded."""
    return layer.notes.get(f"{job}_batches", (0, []))


def _get_feed_spans(layer: Layer, job: str, name: str, feed: DataFrame) -> list[Row]:
    """Return a feed's time spans in order, with at most one loaded and one new span per day."""
    progress_table = progress_table_name(job, name)
    progress = (
        layer.read(progress_table)
        if progress_table in layer
        else empty_table(layer.spark, FEED_PROGRESS)
    )
    watermarks = progress.groupBy("day").agg(
        F.max("row_count").alias("loaded"), F.max("last_received_at").alias("mark")
    )
    spans = (
        feed.select("received_at", to_date("received_at").alias("day"))
        .join(broadcast(watermarks), "day", "left")
        .groupBy("day", "loaded", expr("(received_at <= mark) IS NOT TRUE AS is_new"))
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            count("*").alias("size"),
        )
        .withColumn("row_count", col("size") + zeroifnull("loaded"))
        .collect()
    )
    for span in spans:
        if not span.is_new and span.size != span.loaded:
            raise ConflictError(
                f"{name} has {span.size} rows in the part of {span.day} of which {span.loaded} "
                f"were loaded; {layer.root} needs a full load"
            )
    return sorted(spans, key=lambda span: span.first_received_at)


def _build_span_predicate(
    spans: Sequence[Row], span_filter: Callable[[Row], bool]
) -> str:
    """Build a pushdown predicate for the selected spans, merging adjacent ones into one range."""
    runs = (
        list(run) for is_selected, run in groupby(spans, span_filter) if is_selected
    )
    range_template = "received_at BETWEEN TIMESTAMP_NTZ '{}' AND TIMESTAMP_NTZ '{}'"
    ranges = (
        range_template.format(run[0].first_received_at, run[-1].last_received_at)
        for run in runs
    )
    return " OR ".join(ranges) or "false"
