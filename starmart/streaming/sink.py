"""Streaming sink that manages output tables and checkpoints, and writes each batch exactly once."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.errors import ConflictError
from starmart.scratch import cached
from starmart.sources.files import Folder
from starmart.sources.layer import Layer, TableFiles
from starmart.sources.merging import (
    collect_file_paths,
    collect_partition_values,
    replace_rows,
    with_file_path,
    semi_join_null_safe,
)

# Writes one batch's tables to the layer, and returns them for publishing.
BatchWriter = Callable[[Layer, DataFrame], dict[str, TableFiles]]


@dataclass(frozen=True)
class Sink:
    """The output layer and checkpoint at ``root``, owned exclusively by one stream.

    With a trigger ``interval`` such as "1 minute" the stream keeps running; without one it
    processes the available data and stops.
    """

    root: str
    interval: str | None = None

    def start(
        self, stream: DataFrame, write_batch: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Start a stream that publishes each ``write_batch`` output together with its batch id.

        Writes are idempotent: Spark replays the last batch after a crash, and a batch whose id was
        already published leaves all tables unchanged.
        """
        layer = Layer(stream.sparkSession, self.root)
        checkpoint_dir = f"{self.root}/_checkpoint"
        if (
            "stream_batch" in layer.notes
            and not Folder(layer.spark, checkpoint_dir).names()
        ):
            raise ConflictError(
                f"{checkpoint_dir} is gone, so new batches would pass for replayed ones"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= layer.notes.get("stream_batch", -1):
                # Stateful operators commit their state only if the batch is computed.
                batch.write.format("noop").mode("append").save()
                return
            layer.publish(write_batch(layer, batch), stream_batch=batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        return writer.option("checkpointLocation", checkpoint_dir).start()

    def watermark(self, layer: Layer) -> int:
        """Return the late-event watermark, in epoch milliseconds, for the batch being written.

        Spark identifies late rows using the watermark in the previous batch's offset log.
        """
        if "stream_batch" not in layer.notes:
            return 0
        offset_log = Folder(layer.spark, f"{self.root}/_checkpoint/offsets")
        _, metadata, *_ = offset_log.read_text(
            str(layer.notes["stream_batch"])
        ).splitlines()
        return json.loads(metadata)["batchWatermarkMs"]

    def upsert(
        self, aggregates: DataFrame, table: str, keys: Sequence[str], partition_by: str
    ) -> StreamingQuery:
        """Start a streaming aggregation and upsert each batch's updated groups into ``table``."""

        def write_batch(layer: Layer, batch: DataFrame) -> dict[str, TableFiles]:
            files = upsert_groups(
                layer, table, batch, keys, partition_by, lambda updates, _: updates
            )
            return {table: files}

        return self.start(aggregates, write_batch, mode="update")


def upsert_groups(
    layer: Layer,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    partition_by: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> TableFiles:
    """Upsert ``merge_fn(updates, existing)``, replacing the existing rows with matching keys.

    The keys must determine the ``partition_by`` column. Files without a match are not rewritten.
    """
    if table not in layer:
        return layer.write(table, updates, partition_by)
    with cached(updates):
        target_df = with_file_path(
            layer.read(table, collect_partition_values(updates, partition_by))
        )
        existing = semi_join_null_safe(target_df, updates, keys)
        merged = merge_fn(updates, existing.drop("file"))
        return replace_rows(
            layer, table, merged, keys, collect_file_paths(existing), removed=updates
        )
