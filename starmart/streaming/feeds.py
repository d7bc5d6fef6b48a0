"""Streaming feeds: per-table landing directories where producers move completed Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starmart.functions.dates import ntz_to_utc_timestamp
from starmart.schemas import EXTRACTS


def read_feed(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files under ``<landing_dir>/<name>`` with their declared schema, oldest first."""
    reader = spark.readStream.schema(EXTRACTS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing_dir}/{name}")


def with_arrival_watermark(
    feed_df: DataFrame, event_time_column: str, watermark_delay: str
) -> DataFrame:
    """Derive ``event_time_column`` from ``received_at`` and watermark it by ``watermark_delay``.

    Every row advances event time, even one that the job later filters out. A producer can therefore
    send a heartbeat, a row with only ``received_at``, to flush results while the feed is idle.
    """
    watermarked_df = feed_df.withColumn(
        event_time_column, ntz_to_utc_timestamp(col("received_at"))
    ).withWatermark(event_time_column, watermark_delay)
    # Besides reporting progress, observe() stops later filters being pushed below the watermark.
    return watermarked_df.observe(event_time_column, count("*").alias("rows"))
