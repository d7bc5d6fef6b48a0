"""Shuffle word-level records in compressed batches.

A Spark row costs several times as much as the hash and position it holds, and a corpus has one such
record per word. Tasks therefore serialize the records for each target shard into a small Parquet
table, called a parcel, and Spark shuffles the parcels. The shard count scales with the corpus
size, so a shard always fits in a task's memory.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)

from starmart.llm.arrays import run_offsets, mix64
from starmart.llm.tasks import Columns, make_batch_builder, iter_rows, map_batches

PARCEL_SCHEMA = "shard long, parcel binary"
# Bytes of input text per shard: about 1.5 million words.
SHARD_BYTES = 10 * 2**20
_PRIME = 2**31 - 19


def serialize_columns(columns: Columns | pa.Table) -> bytes:
    """Serialize equal-length columns to compressed Parquet bytes."""
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    encodings = {
        f.name: "BYTE_STREAM_SPLIT" for f in table.schema if pa.types.is_integer(f.type)
    }
    pq.write_table(
        table,
        sink,
        compression="zstd",
        compression_level=1,
        column_encoding=encodings,
        use_dictionary=False,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def deserialize_columns(parcels: pa.Array | pa.ChunkedArray | list[pa.Scalar]) -> dict:
    """Deserialize and concatenate one or more parcels.

    Primitive columns are returned as numpy arrays, and all others as Arrow arrays.
    """
    files = (pq.ParquetFile(pa.BufferReader(parcel.as_buffer())) for parcel in parcels)
    table = pa.concat_tables(file.read(use_threads=False) for file in files)
    return {
        name: (
            column.to_numpy()
            if pa.types.is_primitive(column.type)
            else column.combine_chunks()
        )
        for name, column in zip(table.column_names, table.columns)
    }


@dataclass(frozen=True)
class Sharding:
    """A hash partitioning scheme that routes records to a fixed number of shards.

    A batch is split into at most about ``fan_out`` parcels, since tiny parcels save nothing. With
    more shards than that, the shuffle is multi-stage: records are first routed to a range of shards
    and then repartitioned within it.
    """

    shards: int
    fan_out: int = 512

    @classmethod
    def for_texts(cls, df: DataFrame) -> "Sharding":
        """Choose the shard count from the total byte size of the ``text`` column."""
        total_bytes = df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
        return cls(total_bytes // SHARD_BYTES + 1)

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a shard, leaving its low 32 bits free for other uses."""
        return ((hashes >> 32) * np.uint64(self.shards) >> 32).astype(np.int64)

    def send(self, hashes: np.ndarray, records: Columns) -> Columns:
        """Hash-partition records into ``PARCEL_SCHEMA`` rows. Runs inside a task."""
        return self.send_to(self.shard_of(hashes), records)

    def send_to(self, shards: np.ndarray, records: Columns) -> Columns:
        """Partition records into ``PARCEL_SCHEMA`` rows, given each record's target shard."""
        return _bundle_by_shard(shards, records, self._strides()[0])

    def receive(
        self, parcels: DataFrame, func: Callable[[int, Columns], Columns], schema: str
    ) -> DataFrame:
        """Shuffle the parcels and call ``func(shard, records)`` on each non-empty shard."""
        to_batch = make_batch_builder(parcels.sparkSession, schema)

        def process_shard(key: tuple, group: pa.Table) -> pa.Table:
            return pa.table(
                to_batch(func(key[0].as_py(), deserialize_columns(group["parcel"])))
            )

        return self.deliver(parcels).applyInArrow(process_shard, schema)

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Run any intermediate shuffle stages and group the parcels by target shard."""
        strides = self._strides()
        for stride, next_stride in zip(strides, strides[1:]):
            # Salt by source partition to spread each range over as many groups as it has shards.
            salted = parcels.withColumn("lane", spark_partition_id() % stride)
            shuffled = salted.repartition("shard", "lane").sortWithinPartitions("shard")
            parcels = map_batches(
                shuffled,
                partial(_forward_parcels, stride=next_stride),
                PARCEL_SCHEMA,
                "parcel",
            )
        return parcels.groupBy("shard")

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.shards:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


@dataclass(frozen=True)
class ShardedLookup:
    """Routes lookup requests from document packs to a sharded table, and the responses back.

    If the packs hold more text than the table was sharded for, each shard is served by ``copies``
    replicas, so that the requests to any one replica still fit in a task's memory.
    """

    sharding: Sharding
    copies: int = 1

    @property
    def _desks(self) -> Sharding:
        return replace(self.sharding, shards=self.sharding.shards * self.copies)

    def ask(self, pack_id: int, hashes: np.ndarray, records: Columns) -> Columns:
        """Partition one pack's lookup requests into ``PARCEL_SCHEMA`` rows. Runs inside a task."""
        replica = int(mix64(np.array([pack_id]))[0]) % self.copies
        shards = self.sharding.shard_of(hashes) + replica * self.sharding.shards
        return self._desks.send_to(
            shards, {**records, "pack": np.full(len(hashes), pack_id)}
        )

    def consult(
        self,
        packs: DataFrame,
        requests: DataFrame,
        table: DataFrame,
        lookup_fn: Callable[[Columns, pa.Table], Columns],
        merge_fn: Callable[[pa.RecordBatch, Columns], Columns],
        schema: str,
    ) -> DataFrame:
        """Call ``lookup_fn(requests, shard_rows)``, then ``merge_fn(pack, responses)``.

        Responses must include a ``pack`` column. ``merge_fn`` is called for every pack, and may
        receive no columns at all if the pack has no responses.
        """
        replicas, spark = self._desks, packs.sparkSession
        to_parcels = make_batch_builder(spark, PARCEL_SCHEMA)
        to_result = make_batch_builder(spark, schema)

        def serve_requests(parcels: pa.Table, shard_rows: pa.Table) -> pa.Table:
            if not (parcels.num_rows and shard_rows.num_rows):
                return pa.table({})
            responses = lookup_fn(deserialize_columns(parcels["parcel"]), shard_rows)
            return pa.table(
                to_parcels(
                    replicas.send_to(
                        _response_shard(responses["pack"], replicas), responses
                    )
                )
            )

        def merge_responses(parcels: pa.Table, pack_rows: pa.Table) -> pa.Table:
            responses = (
                deserialize_columns(parcels["parcel"]) if parcels.num_rows else {}
            )
            results = []
            for pack in iter_rows(pack_rows.to_batches()):
                mask = responses.get("pack") == pack["pack"][0].as_py()
                results.append(
                    to_result(
                        merge_fn(pack, {k: v[mask] for k, v in responses.items()})
                    )
                )
            return pa.Table.from_batches(results)

        replica_shards = sequence(
            "shard", lit(replicas.shards - 1), lit(self.sharding.shards)
        )
        table_by_shard = table.withColumn("shard", explode(replica_shards)).groupBy(
            "shard"
        )
        responses = (
            replicas.deliver(requests)
            .cogroup(table_by_shard)
            .applyInArrow(serve_requests, PARCEL_SCHEMA)
        )
        packs_by_shard = packs.withColumn(
            "shard", _response_shard(col("pack"), replicas)
        ).groupBy("shard")
        return (
            replicas.deliver(responses)
            .cogroup(packs_by_shard)
            .applyInArrow(merge_responses, schema)
        )


def _response_shard(
    pack_id: np.ndarray | Column, sharding: Sharding
) -> np.ndarray | Column:
    """Return the shard for a pack's responses, using plain arithmetic so numpy and Spark agree."""
    return pack_id % _PRIME * 1_583_458_089 % _PRIME % sharding.shards


def _bundle_by_shard(shards: np.ndarray, records: Columns, stride: int) -> Columns:
    buckets = shards // stride
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), stable=True
    )
    table = pa.table(
        {**records, "_shard": shards} if stride > 1 else dict(records)
    ).take(order)
    offsets = run_offsets(buckets[order])
    return {
        "shard": buckets[order[offsets[:-1]]],
        "parcel": [
            serialize_columns(table.slice(start, end - start))
            for start, end in zip(offsets, offsets[1:])
        ],
    }


def _forward_parcels(batch: pa.RecordBatch, stride: int) -> Columns:
    records = deserialize_columns(batch["parcel"])
    return _bundle_by_shard(records.pop("_shard"), records, stride)
