"""Layer maintenance: backup, restore, compaction, retention and SQL view registration."""

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.backup import restore_layer, snapshot_layer
from starmart.sources.catalog import build_view_metadata
from starmart.sources.files import Folder
from starmart.sources.layer import Layer, existing_layer
from starmart.sources.layout import load_of
from starmart.sources.merging import cluster_rows


def back_up(spark: SparkSession, layer: str, backup: str) -> DataFrame:
    """Copy a layer's published tables to a backup folder and return the backup manifest."""
    return snapshot_layer(existing_layer(spark, layer), backup)


def restore(spark: SparkSession, backup: str, layer: str) -> None:
    """Restore a backup into a layer, provided that its tables match its manifest."""
    restore_layer(backup, Layer(spark, layer))


def register_views(spark: SparkSession, layer: str, namespace: str) -> None:
    """Register a view in ``namespace`` for each published table. Later loads update the views."""
    stored_layer = existing_layer(spark, layer)
    stored_layer.publish({}, **build_view_metadata(stored_layer, namespace))


def compact(spark: SparkSession, layer: str, table: str) -> None:
    """Compact a table into a small number of evenly sized files, clustered by ID range.

    This is optional because batch loads compact their own small files. After a full load, it
    reduces the number of files that corrections rewrite. Do not run it while another job is
    writing to the layer.
    """
    stored_layer = Layer(spark, layer)
    clustered = cluster_rows(stored_layer.read(table), stored_layer.tables[table])
    stored_layer.publish({table: stored_layer.rewrite(table, clustered)})


def obsolete_folders(spark: SparkSession, layer: str) -> list[str]:
    """List the load folders referenced by neither the published tables nor the latest draft.

    They are safe to delete once all queries started before the last load have finished, provided
    no job is writing to the layer. Deletion is left to the storage administrator.
    """
    published = existing_layer(spark, layer)
    draft = Layer(spark, layer, series="draft")
    tables = [*published.tables.items(), *draft.tables.items()]
    referenced_loads = {
        (name, load_of(folder)) for name, files in tables for folder in files.folders
    }
    return [
        f"{published.root}/{name}/{load}"
        for name in sorted(dict(tables))
        for load in Folder(spark, f"{published.root}/{name}").names()
        if (name, load) not in referenced_loads
    ]
