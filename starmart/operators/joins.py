"""Lookup joins that handle skewed join keys.

A lookup table within Spark's broadcast threshold is joined directly: Spark broadcasts it and no
shuffle is needed. Above the threshold the rows are shuffled, and a hot key would overload one task.
Adaptive query execution cannot split such a join when the lookup table comes directly from an
aggregation, as deduplicated tables do, so this module detects hot keys by sampling and salts them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from starmart.operators.frames import fields, union_all
from starmart.operators.sizing import (
    estimate_scan_partitions,
    dealt_out,
    fits_broadcast,
    get_shuffle_partitions,
)

SALT = "_salt"
SAMPLE_FRACTION = 0.01
# A key with fewer sampled rows than this is too small to need salting, regardless of its share.
MIN_SAMPLED_ROWS = 20
# A hot key is split into salt buckets this many times smaller than an average partition, since
# several buckets can hash to the same partition.
SALTS_PER_PARTITION = 8
# A broadcast join compares each row with every version of its key, so use it only up to this many.
MAX_BROADCAST_VERSIONS = 32


@dataclass(frozen=True)
class Salting:
    """Salting plan for the hot keys in ``columns``; ``hot`` is None if there are none.

    ``hot`` has fewer rows than there are shuffle partitions, which bounds its broadcast size.
    """

    columns: Sequence[str]
    hot: DataFrame | None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        salts_per_partition: int = SALTS_PER_PARTITION,
    ) -> "Salting":
        """Detect keys larger than an average shuffle partition and compute their salt counts.

        The sample only affects partitioning. It never changes the result of a join.
        """
        if fits_broadcast(df):
            return cls(columns, None)
        sample = df.select(struct(*columns).alias("_key")).sample(
            SAMPLE_FRACTION, seed=0
        )
        counts = sample.groupBy("_key").count()
        avg_partition_rows = counts.agg(
            F.sum("count") / get_shuffle_partitions(df)
        ).scalar()
        salt_count = ceil(salts_per_partition * col("count") / avg_partition_rows).cast(
            "int"
        )
        skewed = counts.filter(
            col("count") > greatest(avg_partition_rows, lit(MIN_SAMPLED_ROWS))
        )
        hot = skewed.select("_key", salt_count.alias("_salts"))
        # Collect the salt counts once so that both sides of the join use the same values.
        collected = hot.toArrow()
        return cls(
            columns,
            (
                df.sparkSession.createDataFrame(collected, hot.schema)
                if collected
                else None
            ),
        )

    @property
    def keys(self) -> list[str]:
        """The columns to shuffle on."""
        return [*self.columns] if self.hot is None else [*self.columns, SALT]

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts.

        The salt hashes the input partition ID, which spreads even exact duplicates, and the first
        non-key integer column. Unlike a random salt, it is deterministic across task retries.
        """
        if self.hot is None:
            return df
        non_key_schema = df.drop(*self.columns).schema
        int_columns = [
            field.name
            for field in non_key_schema
            if isinstance(field.dataType, IntegralType)
        ]
        salt = pmod(F.hash(spark_partition_id(), *int_columns[:1]), "_salts")
        return self._with_salt_count(df).withColumn(SALT, salt).drop("_salts")

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        if self.hot is None:
            return lookup
        salt = explode(sequence(lit(0), col("_salts") - 1))
        return self._with_salt_count(lookup).withColumn(SALT, salt).drop("_salts")

    def split(self, df: DataFrame) -> tuple[DataFrame | None, DataFrame]:
        """Split into (hot-key rows, other rows). The first is None if there are no hot keys."""
        if self.hot is None:
            return None, df
        joined = self._with_salt_count(df)
        return joined.filter("_salts > 1").drop("_salts"), joined.filter(
            "_salts = 1"
        ).drop("_salts")

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Join the salted ``df`` to the replicated ``lookup``, using ``num_partitions`` if given."""
        salted = dealt_out(self.scatter(df), num_partitions, *self.keys)
        replicated = dealt_out(self.replicate(lookup), num_partitions, *self.keys)
        return salted.join(replicated, self.keys, how).drop(SALT)

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        joined = df.join(
            broadcast(self.hot), struct(*self.columns) == col("_key"), "left"
        )
        return joined.drop("_key").fillna({"_salts": 1})


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table (left, inner, semi or anti).

    Hot keys are sampled from ``df``. If it is expensive to compute, pass as ``census`` a cheaper
    table with the same key distribution, such as its source scan. If ``bounded``, the partition
    count scales with input size, which leaves headroom for a large aggregation in the same stage.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(lookup, join_keys, how)
    salting = Salting.measure(df if census is None else census, join_keys)
    return salting.join(
        df, lookup, how, estimate_scan_partitions(df, lookup) if bounded else None
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    on: str,
    date_column: str,
    columns: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add ``columns`` from the version with ``valid_from <= date_column < valid_to``, or nulls.

    A null ``valid_to`` is open-ended, and a key's versions must not overlap. If there are too many
    versions to broadcast, overall or for one key, they are unioned with the rows and forward-filled
    in date order. That costs one shuffle and compares each row with at most one version.
    """
    version = struct(col("valid_to").alias("_until"), *columns)
    timeline = versions.filter(isnotnull(on)).select(
        col(on).alias("_member"),
        col("valid_from").alias("_from"),
        version.alias("_version"),
    )
    valid_to = col("_version._until")
    not_expired = valid_to.isNull() | (col(date_column) < valid_to)
    if fits_broadcast(timeline) and _has_short_histories(timeline):
        has_started = (col(on) == col("_member")) & (col("_from") <= col(date_column))
        joined = df.join(timeline, has_started & not_expired, "left")
        return joined.select(*df.columns, *fields("_version", columns))

    salting = Salting.measure(df if census is None else census, [on])
    start_events = timeline.withColumnsRenamed(
        {"_member": on, "_from": date_column}
    ).filter(not_expired)
    events = union_all([salting.scatter(df), salting.replicate(start_events)])
    fill_window = (
        Window.partitionBy(*salting.keys)
        .orderBy(date_column, "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.withColumn("_is_row", isnull("_version"))
        .withColumn("_version", last("_version", ignorenulls=True).over(fill_window))
        .filter("_is_row")
        .withColumn("_version", when(not_expired, col("_version")))
        .select(*df.columns, *fields("_version", columns))
    )


def _has_short_histories(timeline: DataFrame) -> bool:
    return (
        timeline.groupBy("_member")
        .count()
        .filter(f"count > {MAX_BROADCAST_VERSIONS}")
        .isEmpty()
    )
