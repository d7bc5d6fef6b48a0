"""Gap filling for monthly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit

from starmart.functions.dates import month_range
from starmart.operators.frames import union_all
from starmart.scratch import checkpoint


def fill_months(df: DataFrame, series_col: str, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` by ``series_col`` and ``month``, filling missing months with 0.

    Every series covers the same range, from the earliest to the latest month in the input.
    """
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in measures]
    totals = checkpoint(df.groupBy(series_col, "month").agg(*sums))
    months = totals.agg(month_range(F.min("month"), F.max("month"))).scalar()
    all_series = totals.select(series_col).distinct().withColumn("months", months)
    date_spine = all_series.select(series_col, explode("months").alias("month"))
    return union_all([totals, date_spine]).groupBy(series_col, "month").agg(*sums)
