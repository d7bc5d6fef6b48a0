"""Helpers that measure shuffles, scans, reads and writes for scalability tests."""

from pyspark import Accumulator
from pyspark.sql import DataFrame

from starmart.session import session_settings
from starmart.sources.layer import Layer


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows written by shuffles whose schema includes ``column``."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in list(node.schema().names()):
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def count_scans(df: DataFrame, table: str) -> int:
    """Count the scans of ``table`` in the optimized plan of ``df``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    plans = (leaves.apply(i) for i in range(leaves.size()))
    scans = (plan.relation() for plan in plans if plan.nodeName() == "LogicalRelation")
    return sum(
        any(f"/{table}/" in file for file in scan.inputFiles()) for scan in scans
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator counting how many subsequent jobs read in total."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def record_writes(monkeypatch) -> dict[str, DataFrame]:
    """Patch ``Layer.write`` to record the last DataFrame written to each table in any layer."""
    written, original_write = {}, Layer.write

    def spy_write(layer, name, df, *args, **kwargs):
        written[name] = df
        return original_write(layer, name, df, *args, **kwargs)

    monkeypatch.setattr(Layer, "write", spy_write)
    return written
