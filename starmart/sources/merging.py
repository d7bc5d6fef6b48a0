"""Incremental appends and upserts whose cost scales with the change rather than the table size."""

import math
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    lit,
    log2,
    percentile_approx,
    signum,
    spark_partition_id,
    struct,
)

from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join
from starmart.operators.sizing import fits_broadcast, estimate_size_bytes
from starmart.sources.layer import Layer, TableFiles, get_latest_versions
from starmart.sources.layout import FILE_PATH_EXPR, VERSION_COLUMN, load_of, parse_tier

Partitions = Collection[int | None]

# This many appended loads in a tier are compacted into one load in the next tier. This keeps the
# directory count low, and a row is rewritten once each time the batch count grows by this factor.
LOADS_PER_TIER = 8
# On-disk bytes per rewrite task. The rows take about ten times as much memory during the sort.
REWRITE_TASK_BYTES = 16 * 2**20
# Caps the size of a rewrite's query plan. Beyond it, tasks grow up to the session's split size.
MAX_REWRITE_SCANS = 16


def collect_partition_values(rows: DataFrame, column: Column | str) -> set[int | None]:
    """Collect a partition column's distinct values. Only a few years reach the driver."""
    return {value for (value,) in rows.select(column).distinct().collect()}


def with_file_path(df: DataFrame) -> DataFrame:
    """Add a ``file`` column with the source file path of each row in a scan."""
    file_path = expr(FILE_PATH_EXPR) if df.inputFiles() else lit(None).cast("string")
    return df.withColumn("file", file_path)


def collect_file_paths(rows: DataFrame) -> list[str]:
    """Collect the distinct non-null paths in the ``file`` column, sorted."""
    return sorted(file for (file,) in rows.select("file").dropna().distinct().collect())


def filter_by_batch_ids(
    batch_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``stored_df`` whose integer id occurs in the batch.

    A large table is first filtered to the batch's id ranges. That predicate is pushed down to the
    scan, which skips non-matching files and row groups of a clustered table.
    """
    ids = batch_df.select(key).dropna()
    if not fits_broadcast(stored_df):
        stored_df = stored_df.filter(_build_id_range_predicate(ids, key))
    return lookup_join(stored_df, ids.distinct(), key, "semi")


def read_current_rows(layer: Layer, name: str, batch_df: DataFrame) -> DataFrame:
    """Read the latest rows of a versioned table for the keys in a batch."""
    key = layer.tables[name].cluster_by
    return get_latest_versions(
        filter_by_batch_ids(batch_df, layer.scan(name), key), key
    ).drop(VERSION_COLUMN)


def semi_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that match ``other`` on ``keys``, using null-safe equality."""
    return lookup_join_null_safe(rows, other.select(*keys), keys, "semi")


def anti_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that do not match ``other`` on ``keys``, using null-safe equality."""
    return lookup_join_null_safe(rows, other.select(*keys), keys, "anti")


def lookup_join_null_safe(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` with the join keys wrapped in a struct, so that nulls compare equal."""
    key = struct(*keys).alias("_row_key")
    lookup_df = table.select("*", key).drop(*keys)
    return lookup_join(rows.select("*", key), lookup_df, "_row_key", how).drop(
        "_row_key"
    )


def append_rows(
    layer: Layer,
    name: str,
    rows: DataFrame,
    partition_by: str | None = None,
    cluster_by: str | None = None,
) -> TableFiles:
    """Append rows to a table, creating it if needed. The caller must publish the result."""
    if name not in layer:
        return layer.write(name, rows, partition_by, cluster_by)
    return _compact_small_loads(layer, name, layer.append(name, rows))


def supersede_rows(layer: Layer, name: str, rows: DataFrame, key: str) -> TableFiles:
    """Append rows that supersede all earlier rows with the same ``key`` (merge-on-read).

    The caller must publish the result, which also commits the version number in the layer's notes.
    """
    version = layer.notes[f"{name}_version"] = layer.notes.get(f"{name}_version", 0) + 1
    return append_rows(
        layer, name, rows.withColumn(VERSION_COLUMN, lit(version)), cluster_by=key
    )


def read_for_rewrite(layer: Layer, name: str, stale: Collection[str]) -> DataFrame:
    """Read the ``stale`` files in tasks small enough to rewrite them without a shuffle."""
    rows = layer.scan(name, stale)
    files = sorted(stale)
    # Spark distributes each scan across all cores.
    bytes_per_scan = REWRITE_TASK_BYTES * layer.spark.sparkContext.defaultParallelism
    num_scans = min(
        math.ceil(estimate_size_bytes(rows) / bytes_per_scan), MAX_REWRITE_SCANS
    )
    if num_scans < 2:
        return rows
    step = math.ceil(len(files) / num_scans)
    return union_all(
        layer.scan(name, files[i : i + step]) for i in range(0, len(files), step)
    )


def replace_files(
    layer: Layer, name: str, rows: DataFrame, stale: Collection[str]
) -> TableFiles:
    """Replace the ``stale`` files with ``rows``, unshuffled. The caller must publish the result."""
    files = replace(layer.tables[name], dropped=[*layer.tables[name].dropped, *stale])
    snapshot = layer.preview({name: files})
    folders = {file.rpartition("/")[0] for file in stale}
    retained = files.without(
        [folder for folder in folders if not snapshot.files_in(name, folder)]
    )
    return append_rows(layer.preview({name: retained}), name, rows)


def replace_rows(
    layer: Layer,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    stale: Collection[str],
    removed: DataFrame | None = None,
) -> TableFiles:
    """Upsert ``rows`` on ``keys``. If given, ``removed`` supplies the keys to delete instead.

    ``stale`` lists the files containing the affected rows, and only these are rewritten. A large
    rewrite is range-partitioned by id, so that the next change touches fewer files.
    """
    if stale:
        stored_df = layer.scan(name, stale)
        unchanged_df = anti_join_null_safe(
            stored_df, rows if removed is None else removed, keys
        )
        rows = unchanged_df.unionByName(rows.select(*unchanged_df.columns))
        if not fits_broadcast(stored_df):
            rows = cluster_rows(rows, layer.tables[name])
    return replace_files(layer, name, rows, stale)


def read_file_diff(layer: Layer, other: Layer, name: str) -> DataFrame:
    """Read a table's files that are in the ``layer`` snapshot but not in ``other``."""
    if name not in other:
        return layer.scan(name)
    table_files = layer.tables[name]
    other_files = other.tables[name]
    folders = [
        folder for folder in table_files.folders if folder not in other_files.folders
    ]
    restored = set(other_files.dropped) - set(table_files.dropped)
    files = [
        file for file in restored if file.rpartition("/")[0] in table_files.folders
    ]
    return layer.scan(name, [*folders, *files])


def cluster_rows(rows: DataFrame, layout: TableFiles) -> DataFrame:
    """Repartition rows for evenly sized files, by range of the clustering key if there is one."""
    keys = [key for key in (layout.partition_by, layout.cluster_by) if key]
    if not layout.cluster_by:
        return rows.hint("rebalance", *keys)
    # Salt with the input partition id so that even a heavily duplicated key is spread across files.
    salted_df = rows.withColumn("_origin", spark_partition_id())
    return salted_df.repartitionByRange(*keys, "_origin").drop("_origin")


def _compact_small_loads(
    layer: Layer, name: str, files: TableFiles, tier: int = 0
) -> TableFiles:
    tier_folders = [folder for folder in files.folders if parse_tier(folder) == tier]
    if len(set(map(load_of, tier_folders))) < LOADS_PER_TIER:
        return files
    rows = layer.preview({name: files}).scan(name, tier_folders)
    if VERSION_COLUMN in rows.columns:
        rows = get_latest_versions(rows, files.cluster_by)
    snapshot = layer.preview({name: files.without(tier_folders)})
    compacted = snapshot.append(name, cluster_rows(rows, files), tier=tier + 1)
    return _compact_small_loads(layer, name, compacted, tier + 1)


def _build_id_range_predicate(ids: DataFrame, key: str) -> str:
    """Build a predicate covering all ids, with one range per log2 bucket around their median."""
    median = ids.agg(percentile_approx(key, 0.5, 100)).scalar()
    offset = col(key).cast("double") - median
    bucket = signum(offset) * ceil(log2(F.abs(offset) + 1))
    ranges = (
        ids.withColumn("_band", bucket)
        .groupBy("_band")
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return (
        " OR ".join(f"{key} BETWEEN {low} AND {high}" for _, low, high in ranges)
        or "false"
    )
