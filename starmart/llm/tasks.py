"""Run NumPy code in Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import starmart
from starmart.llm.arrays import lengths_to_offsets, run_offsets
from starmart.scratch import new_scratch_path
from starmart.sources.files import Folder

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]

# Target text size per batch. Intermediate arrays use about twenty times as much memory.
BATCH_BYTES = 4 * 2**20
# Batch size that keeps arrays in the CPU cache, used when larger batches offer no benefit.
_CACHED_BYTES = 2**20
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 64

_shipped_to: set[str] = set()
_ship_lock = Lock()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns keyed by name."""
    build_batch = make_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of whole rows with about ``batch_bytes`` in ``size_column``."""
    return map_partitions(
        df,
        lambda batches: map(func, rebatch(batches, size_column, batch_bytes)),
        schema,
    )


def make_text_udf(
    func: Callable[[pa.Array, Any], Columns], model: Any, schema: str
) -> Callable[[Column], Column]:
    """Create a UDF that returns ``func(texts, model)`` as a struct, treating null texts as empty.

    The model is broadcast, so its size must not grow with the corpus.
    """
    spark = SparkSession.active()
    build_batch = make_batch_builder(spark, schema)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf(StructType.fromDDL(schema))
    def process_texts(texts: pa.Array) -> pa.Array:
        batches = rebatch(
            iter([pa.record_batch({"text": texts})]), batch_bytes=_CACHED_BYTES
        )
        results = [
            build_batch(func(batch["text"], broadcast_model.value)) for batch in batches
        ]
        return pa.concat_batches(results).to_struct_array()

    return lambda text: process_texts(coalesce(text, lit("")))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Yield each row as a single-row batch."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def rebatch(
    batches: Batches, size_column: str = "text", batch_bytes: int = BATCH_BYTES
) -> Batches:
    """Regroup rows into batches that exceed ``batch_bytes`` by less than their last row's size."""
    buffer: list[pa.RecordBatch] = []
    total_bytes = current_batch_id = 0
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[size_column]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        byte_offsets = total_bytes + lengths_to_offsets(row_sizes)
        batch_ids = byte_offsets[:-1] // batch_bytes
        total_bytes = byte_offsets[-1]
        split_points = run_offsets(batch_ids)
        for start, end in zip(split_points, split_points[1:]):
            if buffer and batch_ids[start] != current_batch_id:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_batch_id = batch_ids[start]
    if buffer:
        yield pa.concat_batches(buffer)


def make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that tasks use to convert columns to a record batch of a Spark schema."""
    _ship_library(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )

    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return lambda columns: pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip file so executors can import it without installing it."""
    package_dir = Path(starmart.__file__).parent
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_to or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = new_scratch_path(spark, "code")
        Folder(spark, folder).create("starmart-tasks.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder}/starmart-tasks.zip")
        _shipped_to.add(spark.sparkContext.applicationId)
