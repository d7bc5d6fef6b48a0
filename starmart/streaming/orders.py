"""Event-time order streams: joining lines to headers, and sessionizing lines.

Both expect their feeds to be ordered by ``received_at``, within the watermark delay ``disorder``.
The watermark evicts old state, so it holds hours of data rather than the full history. Rows that
exceed the delay cannot be processed and are written to ``late_<table>`` with their batch's results.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    session_window,
    spark_partition_id,
    struct,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starmart.errors import ConflictError
from starmart.functions.dates import ntz_to_utc_timestamp
from starmart.functions.money import line_total, line_value, money_sum
from starmart.operators.cleaning import filter_accepted_rows
from starmart.operators.frames import union_all
from starmart.operators.joins import Salting
from starmart.rules import LINE_RULES, TRANSACTION_RULES
from starmart.scratch import materialize
from starmart.session import session_settings, run_concurrently
from starmart.sources.layer import Layer, TableFiles
from starmart.sources.merging import append_rows
from starmart.streaming.backlog import Backlog, advance_clock, get_clock_time, time_slot
from starmart.streaming.feeds import with_arrival_watermark
from starmart.streaming.sink import Sink

MATCHED_LINES = "matched_order_line"
ORDER_SESSIONS = "order_run"
WATERMARK_DELAY = "1 hour"
NUM_SALTS = 4
# Time slot width, as a multiple of the join window. Only headers near a boundary fall in two slots.
SPANS_PER_SLOT = 8

_HEADER_COLUMNS = ("src_seq", "customer_id", "order_date")


def match_lines_to_headers(
    lines: DataFrame,
    headers: DataFrame,
    sink: Sink,
    within: timedelta = timedelta(hours=24),
    disorder: str = WATERMARK_DELAY,
    salts: int = NUM_SALTS,
) -> StreamingQuery:
    """Join each valid line to every header of its order received at most ``within`` apart from it.

    An unmatched line is written once with null header columns. Each micro-batch uses a batch join
    and buffers only the rows near the watermark, in ``waiting_<table>``. A stream-stream join would
    first put every row of the batch into the state store. An order that is a hot key in a batch is
    salted more than ``salts`` ways. ``within`` cannot change once the stream has run.
    """
    feeds = {"order_line": lines, "order_header": headers}
    # Retain headers longer than any line they can match, to tell if an expiring line had a match.
    ttls = {"order_line": within, "order_header": 2 * within}
    backlogs = {
        n: Backlog(f"waiting_{n}", ttls[n], SPANS_PER_SLOT * within) for n in feeds
    }

    def write_batch(layer: Layer, batch: DataFrame) -> dict[str, TableFiles]:
        old_clock = layer.notes.get("clock", {})
        new_clock = layer.notes["clock"] = advance_clock(
            old_clock, batch, list(feeds), disorder
        )
        is_late = coalesce(col("received_at") <= get_clock_time(old_clock), lit(False))
        writes, join_inputs = {}, []
        for name, backlog in backlogs.items():
            incoming = batch.filter(col("feed") == name).select(*feeds[name].columns)
            accepted = filter_accepted_rows(incoming, TRANSACTION_RULES[name])
            late = accepted.filter(is_late)
            on_time = accepted.filter(~is_late)
            writes[late_table_name(name)] = partial(
                append_rows, layer, late_table_name(name), late
            )
            writes[backlog.table] = partial(backlog.write, layer, on_time, new_clock)
            join_inputs.append(backlog.along_with(layer, on_time, old_clock))
        matched = _find_new_matches(
            *join_inputs, backlogs["order_line"].is_waiting(new_clock), within, salts
        )
        writes[MATCHED_LINES] = partial(append_rows, layer, MATCHED_LINES, matched)
        return run_concurrently(layer.spark, writes)

    target_layer = Layer(lines.sparkSession, sink.root)
    if MATCHED_LINES in target_layer and "clock" not in target_layer.notes:
        raise ConflictError(
            f"{sink.root} has no record of its waiting rows; use a new target"
        )
    tagged_feeds = (df.withColumn("feed", lit(name)) for name, df in feeds.items())
    return sink.start(union_all(tagged_feeds), write_batch)


def close_order_runs(
    lines: DataFrame,
    sink: Sink,
    silence: str = "30 minutes",
    disorder: str = WATERMARK_DELAY,
) -> StreamingQuery:
    """Sessionize each order's valid lines and write the totals of each closed session.

    A session closes after a gap longer than ``silence``. Subsequent lines start a new session.
    """
    sessions = (
        filter_accepted_rows(
            with_arrival_watermark(lines, "line_at", disorder), LINE_RULES
        )
        .groupBy("order_id", session_window("line_at", silence))
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            count("*").alias("line_count"),
            money_sum(line_value()).alias("revenue"),
        )
        .drop("session_window")
    )
    # Merge sessions locally so that a hot order shuffles its sessions rather than all its lines.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    with session_settings(lines.sparkSession, local_merge_conf):
        return _write_results_and_late_rows(
            sessions,
            ORDER_SESSIONS,
            {"order_line": lines},
            sink,
            partial(_find_late_session_rows, silence),
        )


def late_table_name(feed: str) -> str:
    """Return the name of the table that stores a feed's late-arriving rows."""
    return f"late_{feed}"


def _find_new_matches(
    lines: DataFrame,
    headers: DataFrame,
    is_waiting: Column,
    within: timedelta,
    salts: int,
) -> DataFrame:
    """Return matches involving a new line or header, plus lines that expire unmatched.

    The join key includes a time slot as well as the order id, so a line is never compared with
    headers that are weeks away.
    """
    received_at = col("received_at")
    to_slot = partial(time_slot, width=SPANS_PER_SLOT * within)
    slotted_lines = lines.withColumns(
        {"slot": to_slot(received_at), "is_waiting": is_waiting}
    )
    slotted_headers = (
        headers.groupBy("order_id", *_HEADER_COLUMNS, received_at)
        .agg(F.min("is_new").alias("is_new_header"))
        .withColumns({"opens": received_at - within, "closes": received_at + within})
        .withColumn(
            "slot", explode(sequence(to_slot(col("opens")), to_slot(col("closes"))))
        )
        .drop("received_at")
    )
    salting = Salting.measure(slotted_lines, ["order_id"], salts)
    join_condition = received_at.between(col("opens"), col("closes"))
    for key in (*salting.keys, "slot"):
        join_condition &= col(f"line.{key}") == col(f"header.{key}")
    return (
        salting.scatter(slotted_lines)
        .alias("line")
        .join(
            salting.replicate(slotted_headers).alias("header"), join_condition, "left"
        )
        .filter("IF(is_new_header IS NULL, NOT is_waiting, is_new OR is_new_header)")
        .select(
            "line.order_id",
            "line_number",
            line_total().alias("line_total"),
            *_HEADER_COLUMNS,
        )
    )


def _write_results_and_late_rows(
    results: DataFrame,
    table: str,
    feeds: Mapping[str, DataFrame],
    sink: Sink,
    find_late_rows: Callable[[DataFrame, Column], DataFrame],
) -> StreamingQuery:
    """Write final results along with the rows that the stateful operators dropped as late.

    Spark only counts dropped rows, so a copy of each feed bypasses those operators. Given the rows
    behind the watermark, ``find_late_rows`` selects the ones that were actually dropped.
    """
    bypass_streams = [
        filter_accepted_rows(df, TRANSACTION_RULES[name]).select(
            struct("*", spark_partition_id().alias("split")).alias(name)
        )
        for name, df in feeds.items()
    ]

    def write_batch(layer: Layer, batch: DataFrame) -> dict[str, TableFiles]:
        watermark = timestamp_millis(lit(sink.watermark(layer)))
        event_time = ntz_to_utc_timestamp(
            coalesce(*[f"{name}.received_at" for name in feeds])
        )
        materialized = materialize(
            batch.filter(isnotnull("result") | (event_time <= watermark))
        )
        unpacked = {
            name: materialized.select(name).dropna().select(f"{name}.*")
            for name in batch.columns
        }
        outputs = {
            late_table_name(name): find_late_rows(unpacked[name], watermark).drop(
                "split"
            )
            for name in feeds
        }
        outputs[table] = unpacked["result"]
        writes = {
            name: partial(append_rows, layer, name, df) for name, df in outputs.items()
        }
        return run_concurrently(layer.spark, writes)

    return sink.start(
        union_all([results.select(struct("*").alias("result")), *bypass_streams]),
        write_batch,
    )


def _find_late_session_rows(
    silence: str, behind: DataFrame, watermark: Column
) -> DataFrame:
    """Return the lines dropped because their partition-local session ended by the watermark."""
    session_keys = ["split", "order_id"]
    cutoffs = (
        behind.groupBy(
            *session_keys,
            session_window(ntz_to_utc_timestamp(col("received_at")), silence),
        )
        .agg(F.max("received_at").alias("until"))
        .groupBy(*session_keys)
        .agg(
            F.max(when(col("session_window.end") <= watermark, col("until"))).alias(
                "until"
            )
        )
    )
    return (
        behind.join(cutoffs, session_keys)
        .filter("received_at <= until")
        .select(*behind.columns)
    )
