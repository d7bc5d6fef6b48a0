"""Ingestion of CSV payment exports from the shop tills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, regexp_extract, translate, when

from starmart.functions.parsing import parse
from starmart.schemas import PAYMENT_EXPORT
from starmart.sources.layer import open_layer

HEADER = ",".join(PAYMENT_EXPORT.names)
LOADED_TABLE = "till_payment"
QUARANTINE_TABLE = "rejected_till_payment"

# A field is either fully double-quoted or contains no quotes. Spark's CSV reader would silently
# repair stray quotes, but such malformed lines must be quarantined.
_FIELD_PATTERN = '("[^"]*"|[^",]*)'
_LINE_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(PAYMENT_EXPORT)) + r"\z"


def parse_payment_lines(lines_df: DataFrame) -> DataFrame:
    """Add typed payment columns and a ``status`` to each ``raw_line``, skipping blanks and headers.

    The status is 'malformed' unless the line has exactly four fields, 'rejected' if its id, date
    or amount is missing or invalid, and 'loaded' otherwise.
    """
    line = col("raw_line")
    parsed_columns = {
        column.name: parse(
            translate(regexp_extract(line, _LINE_PATTERN, position), '"', ""),
            column.dataType,
        )
        for position, column in enumerate(PAYMENT_EXPORT, start=1)
    }
    is_valid = isnotnull("payment_id") & isnotnull("payment_date") & isnotnull("amount")
    status = when(is_valid, "loaded").when(line.rlike(_LINE_PATTERN), "rejected")
    return (
        lines_df.filter(~line.isin("", HEADER))
        .withColumns(parsed_columns)
        .withColumn("status", status.otherwise("malformed"))
    )


def ingest_payment_files(
    spark: SparkSession, files: str, target: str | None = None
) -> DataFrame:
    """Load till payment exports into staging, and return every stored record with its status.

    Valid payments go to a typed table. Other lines are quarantined with their raw text and source
    file name, so that they can be corrected and resent.
    """
    raw_df = spark.read.schema("raw_line string").text(files)
    parsed_df = parse_payment_lines(raw_df.select("raw_line", "_metadata.file_name"))
    is_loaded = col("status") == "loaded"
    outputs = {
        LOADED_TABLE: parsed_df.filter(is_loaded).select(*PAYMENT_EXPORT.names),
        QUARANTINE_TABLE: parsed_df.filter(~is_loaded),
    }
    staging = open_layer(spark, target)
    staging.publish(staging.write_all(outputs))
    loaded_df = staging.read(LOADED_TABLE).select(lit("loaded").alias("status"), "*")
    return loaded_df.unionByName(
        staging.read(QUARANTINE_TABLE).select(*loaded_df.columns)
    )
