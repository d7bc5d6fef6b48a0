"""Shared helpers for document tables, implemented using only the DataFrame API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    floor,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from starmart.llm.storage import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A sample grows by about 1/_SAMPLE_STEPS per step, until the next step would exceed its budget.
_SAMPLE_STEPS = 64


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Build a composite key of id and text hash, to distinguish rows with null or duplicate ids."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("variant")).alias("row")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, deduplicated by ``row`` key."""
    keyed = docs.select(row_key(), struct(*DOCUMENT_COLUMNS).alias("document"))
    deduped = keyed.groupBy("row").agg(F.max("document").alias("document"))
    return deduped.join(decisions.filter("kept").select("row"), "row", "semi").select(
        "document.*"
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    value: Column,
    output_col: str,
    order_by: Sequence[Column | str],
    *group_by: str,
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value`` over the preceding rows of each group.

    Rows are range-partitioned and materialized, so a large group spans many tasks. Each partition
    computes its own prefix sum and adds the subtotals of the preceding partitions.
    """
    partition_key = struct(spark_partition_id().alias("_slice"), *group_by)
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn("_part", partition_key)
    )
    preceding = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(
        *[f"_part.{column}" for column in group_by]
    ).orderBy("_part._slice")
    local_window = Window.partitionBy("_part").orderBy(*order_by)
    partition_offsets = (
        partitioned.groupBy("_part")
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            "_part",
            F.sum("_subtotal")
            .over(group_window.rowsBetween(*preceding))
            .alias("_carry"),
        )
    )
    total = zeroifnull("_carry") + zeroifnull(
        F.sum(value).over(local_window.rowsBetween(*preceding))
    )
    return partitioned.join(partition_offsets, "_part").select(
        *df.columns, total.alias(output_col)
    )


def bounded_sample(
    df: DataFrame, label_col: str, key_col: str, cost: Column, budget: int
) -> DataFrame:
    """Return a deterministic hash-based sample of distinct (label, key) rows within a cost budget.

    The budget is split equally across labels. Each label keeps its first sampling step even if that
    exceeds its share. Only one cutoff per label is broadcast, and classifiers have few labels.
    """
    uniform = (shiftrightunsigned(xxhash64(key_col), 11) + 1) / 2.0**53
    bucketed = df.withColumn("_step", floor(log(uniform) * _SAMPLE_STEPS))
    deduped = bucketed.select(
        label_col, "_step", xxhash64(key_col), cost.alias("_cost")
    ).distinct()
    step_costs = deduped.groupBy(label_col, "_step").agg(F.sum("_cost")).collect()
    label_budget = budget / max(len({label for label, _, _ in step_costs}), 1)
    running_costs, cutoffs = {}, {}
    for label, step, step_cost in sorted(step_costs):
        running_costs[label] = running_costs.get(label, 0) + step_cost
        if label not in cutoffs or running_costs[label] <= label_budget:
            cutoffs[label] = step
    if not cutoffs:
        return df.select(label_col, key_col)
    cutoff_map = create_map(*[lit(item) for pair in cutoffs.items() for item in pair])
    return (
        bucketed.filter(col("_step") <= cutoff_map[col(label_col)])
        .select(label_col, key_col)
        .distinct()
    )
