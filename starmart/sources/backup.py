"""Backup and restore for storage layers."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from starmart.errors import CorruptBackupError
from starmart.operators.frames import union_all
from starmart.session import run_concurrently
from starmart.sources.layer import Layer, TableFiles

MANIFEST = "backup_manifest"


def count_rows(layer: Layer, table_names: Iterable[str]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
    return union_all(
        layer.read(name).select(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in table_names
    )


def snapshot_layer(layer: Layer, path: str) -> DataFrame:
    """Copy the layer's published tables to ``path`` and return the manifest stored with them."""
    backup = Layer(layer.spark, path)
    copies = _copy_tables(layer, backup, layer.tables)
    manifest = backup.write(MANIFEST, count_rows(layer, layer.tables))
    backup.publish({**copies, MANIFEST: manifest}, layer_notes=layer.notes)
    return backup.read(MANIFEST)


def restore_layer(path: str, layer: Layer) -> None:
    """Restore ``layer`` using only the backup at ``path``.

    The restored tables are published only if their row counts match the manifest.
    """
    backup = Layer(layer.spark, path)
    expected_counts = dict(backup.read(MANIFEST).collect())
    copies = _copy_tables(backup, layer, expected_counts)
    counts = dict(count_rows(layer.preview(copies), expected_counts).collect())
    mismatched = sorted(
        name for name in expected_counts if counts[name] != expected_counts[name]
    )
    if mismatched:
        raise CorruptBackupError(
            f"row counts differ from the manifest in {', '.join(mismatched)}"
        )
    layer.publish(copies, **backup.notes["layer_notes"])


def _copy_tables(
    source: Layer, target: Layer, table_names: Iterable[str]
) -> dict[str, TableFiles]:
    def copy_table(name: str) -> TableFiles:
        layout = source.tables[name]
        return target.write(
            name, source.read(name), layout.partition_by, layout.cluster_by
        )

    return run_concurrently(
        source.spark, {name: partial(copy_table, name) for name in table_names}
    )
