"""Table size and partition count estimates from query plan statistics, without running a job."""

from pyspark.sql import DataFrame

# On-disk bytes per task for compute-heavy work, such as pair generation or iterative algorithms.
HEAVY_TASK_BYTES = 4 * 2**20
# Scanned bytes per task for a stage that holds several sorts and aggregates in memory at once.
BOUNDED_TASK_BYTES = 8 * 2**20
# Spark's default size for a table without statistics, such as one in an external database.
_UNKNOWN_BYTES = 2**63 - 1


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def estimate_heavy_partitions(stored_df: DataFrame) -> int:
    """Estimate partitions for compute-heavy work on a stored table, which AQE over-coalesces."""
    num_cores = stored_df.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(stored_df),
        max(num_cores, estimate_size_bytes(stored_df) // HEAVY_TASK_BYTES),
    )


def estimate_scan_partitions(*tables: DataFrame) -> int | None:
    """Estimate a partition count that gives each task a fixed number of bytes from ``tables``.

    AQE sizes tasks by compressed shuffle bytes, which expand many times over in sorts and
    aggregates, so this uses input file sizes. Returns None unless there are more tasks than cores.
    """
    num_partitions = sum(map(_scanned_bytes, tables)) // BOUNDED_TASK_BYTES
    return (
        num_partitions
        if num_partitions > tables[0].sparkSession.sparkContext.defaultParallelism
        else None
    )


def dealt_out(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if a partition count is given; otherwise return ``df`` unchanged."""
    return df.repartition(partitions, *keys) if partitions else df


def in_bounded_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` as needed to keep task size bounded as the input grows."""
    return dealt_out(df, estimate_scan_partitions(df), *keys)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a stored table this is its file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _scanned_bytes(df: DataFrame) -> int:
    """Sum the input file sizes of ``df``. The optimizer's join estimate would multiply them."""
    java_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = (java_leaves.apply(index) for index in range(java_leaves.size()))
    scans = (leaf for leaf in leaves if leaf.nodeName() == "LogicalRelation")
    sizes = (int(scan.computeStats().sizeInBytes()) for scan in scans)
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)
