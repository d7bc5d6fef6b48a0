"""Exact percentiles over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starmart.operators.ordering import add_running_totals


def exact_percentiles(
    df: DataFrame,
    column: str,
    percentiles: Mapping[str, int],
    partition_by: Sequence[str],
    count: str = "row_count",
) -> DataFrame:
    """Compute the row ``count`` and exact nearest-rank percentiles of ``column`` per group.

    Spark's built-in exact percentiles collect all values of a group in one task. This uses a
    cumulative count over a histogram instead, where a frequent value takes only one row.
    """
    histogram = df.groupBy(*partition_by, column).count()
    cumulative = add_running_totals(
        histogram, {"rows": col("count")}, [column], partition_by
    )
    running_count = col("rows")
    total_count = col("final_rows")
    percentile_exprs = [
        F.min(when(running_count * 100 >= total_count * percentile, col(column))).alias(
            name
        )
        for name, percentile in percentiles.items()
    ]
    return cumulative.groupBy(*partition_by).agg(
        F.sum("count").alias(count), *percentile_exprs
    )
