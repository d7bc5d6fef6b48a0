"""A layer of the warehouse, such as staging or the mart: Parquet tables published atomically.

Plain Parquet cannot be overwritten safely while it is being read. Every write therefore goes to a
new directory, and a small versioned manifest lists the directories that make up each table::

    <root>/_published/0000000007.json
    <root>/fact_sales/load=<id>/year=2025/part-....parquet

Readers use the latest manifest, so they never see a partial load. Nothing is deleted.
"""

import copy
import json
import logging
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from starmart.errors import ConflictError, MissingTableError
from starmart.scratch import new_scratch_path
from starmart.session import run_concurrently
from starmart.sources.catalog import register_layer
from starmart.sources.files import Folder
from starmart.sources.layout import (
    VERSION_COLUMN,
    new_load_dir_name,
    parse_partition_value,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableFiles:
    """A table's manifest entry: JSON schema, optional integer partition column and directories.

    Each file is sorted by the id column ``cluster_by``, if set. The ``dropped`` files have been
    replaced by others and are logically deleted from their directories.
    """

    schema: dict[str, Any]
    partition_by: str | None
    folders: list[str]
    cluster_by: str | None = None
    dropped: list[str] = field(default_factory=list)

    def dropped_from(self, *folders: str) -> list[str]:
        """Return the dropped files in the given directories."""
        return [file for file in self.dropped if file.rpartition("/")[0] in folders]

    def without(self, folders: Collection[str]) -> "TableFiles":
        """Return a copy that excludes the given directories."""
        remaining = [folder for folder in self.folders if folder not in folders]
        return replace(self, folders=remaining, dropped=self.dropped_from(*remaining))


def get_latest_versions(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with the latest version for each key of a versioned table."""
    version_rank = rank().over(Window.partitionBy(key).orderBy(desc(VERSION_COLUMN)))
    return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


class Layer:
    """A snapshot of the tables under ``root``, as of this object's creation or last publish.

    ``series`` selects the manifest series; a job can stage unfinished work in a series of its
    own. ``notes`` holds metadata published with the tables, such as the last batch loaded.
    """

    def __init__(self, spark: SparkSession, root: str, series: str = "published"):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = 0
        self.tables: dict[str, TableFiles] = {}
        self.notes: dict[str, Any] = {}
        self._manifests = Folder(spark, f"{self.root}/_{series}")
        manifests = [name for name in self._manifests.names() if name.endswith(".json")]
        if manifests:
            manifest = json.loads(self._manifests.read_text(manifests[-1]))
            self.version = int(manifests[-1].removesuffix(".json"))
            self.tables = {
                name: TableFiles(**files) for name, files in manifest["tables"].items()
            }
            self.notes = manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def is_loaded(self, name: str) -> bool:
        """Return whether the table has been written to, rather than only created."""
        return name in self.tables and bool(self.tables[name].folders)

    def schema(self, name: str) -> StructType:
        """Return the schema of a published table."""
        if name not in self.tables:
            raise MissingTableError(f"{self.root} has no table {name}")
        return StructType.fromJson(self.tables[name].schema).toNullable()

    def read(
        self, name: str, partitions: Collection[int | None] | None = None
    ) -> DataFrame:
        """Read a published table, or only the given partitions of it."""
        is_versioned = VERSION_COLUMN in self.schema(name).names
        files = self.tables[name]
        folders = [
            f
            for f in files.folders
            if partitions is None or parse_partition_value(f) in partitions
        ]
        df = self.scan(name, folders)
        return get_latest_versions(df, files.cluster_by) if is_versioned else df

    def scan(
        self, name: str, relative_paths: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or the given directories and files, including superseded row versions."""
        schema = self.schema(name)
        files = self.tables[name]
        base_path = f"{self.root}/{name}"
        paths = []
        for entry in files.folders if relative_paths is None else relative_paths:
            paths += (
                self.files_in(name, entry) if files.dropped_from(entry) else [entry]
            )
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*[f"{base_path}/{path}" for path in paths]).select(
            *schema.names
        )

    def files_in(self, name: str, folder: str) -> list[str]:
        """List the data files in one of a table's directories, excluding dropped files."""
        entries = Folder(self.spark, f"{self.root}/{name}/{folder}").names()
        data_files = {
            f"{folder}/{entry}" for entry in entries if entry.endswith(".parquet")
        }
        return sorted(data_files.difference(self.tables[name].dropped))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        cluster_by: str | None = None,
        tier: int | None = None,
    ) -> TableFiles:
        """Write a full table. Readers do not see it until the result is passed to ``publish``."""
        load_dir = new_load_dir_name(tier)
        path = f"{self.root}/{name}/{load_dir}"
        if cluster_by:
            df = df.sortWithinPartitions(*filter(None, [partition_by, cluster_by]))
        df.write.options(**_get_write_options(df)).parquet(
            path, partitionBy=partition_by
        )
        folders = [load_dir]
        if partition_by:
            entries = Folder(self.spark, path).names()
            folders = [
                f"{load_dir}/{entry}"
                for entry in entries
                if entry.startswith(partition_by)
            ]
        return TableFiles(df.schema.jsonValue(), partition_by, folders, cluster_by)

    def rewrite(self, name: str, df: DataFrame, tier: int | None = None) -> TableFiles:
        """Rewrite a published table, preserving its schema, partitioning and clustering."""
        files = self.tables[name]
        conformed_df = df.to(self.schema(name))
        return self.write(
            name, conformed_df, files.partition_by, files.cluster_by, tier
        )

    def write_all(
        self, tables: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> dict[str, TableFiles]:
        """Write several full tables concurrently."""
        writes = {
            name: partial(self.write, name, df, partition_by)
            for name, df in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def append(
        self,
        name: str,
        df: DataFrame,
        replacing: Collection[int | None] = (),
        tier: int = 0,
    ) -> TableFiles:
        """Append rows to a published table, overwriting the partitions in ``replacing``."""
        retained = self.tables[name]
        if replacing:
            retained = retained.without(
                [f for f in retained.folders if parse_partition_value(f) in replacing]
            )
        return replace(
            retained, folders=retained.folders + self.rewrite(name, df, tier).folders
        )

    def preview(self, tables: Mapping[str, TableFiles]) -> "Layer":
        """Return a snapshot with ``tables`` applied, for validating them before publishing."""
        snapshot = copy.copy(self)
        snapshot.tables = {**self.tables, **tables}
        return snapshot

    def publish(self, tables: Mapping[str, TableFiles], **notes: Any) -> None:
        """Atomically commit the given tables and notes. Other tables are unchanged.

        The layer's SQL views, if any, are refreshed immediately. Raises ConflictError if another
        job has published since this object was created.
        """
        changed = ", ".join(tables) or "notes"
        tables, notes = {**self.tables, **tables}, {**self.notes, **notes}
        manifest = {
            "tables": {name: asdict(f) for name, f in tables.items()},
            "notes": notes,
        }
        try:
            self._manifests.create_text(
                f"{self.version + 1:010d}.json", json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConflictError(
                f"another job has published to {self.root} meanwhile"
            ) from error
        self.version, self.tables, self.notes = self.version + 1, tables, notes
        log.info("Published version %d of %s: %s", self.version, self.root, changed)
        if self.root in notes.get("views", {}):
            register_layer(self, notes["views"][self.root])

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write and publish one table, then read it back."""
        self.publish({name: self.write(name, df, partition_by)})
        return self.read(name)


def open_layer(spark: SparkSession, root: str | None) -> Layer:
    """Open the layer at ``root``, or a new scratch layer for a trial run if no root is given."""
    return Layer(spark, root or new_scratch_path(spark, "layer"))


def existing_layer(spark: SparkSession, root: str) -> Layer:
    """Open a layer that must already have tables."""
    layer = Layer(spark, root)
    if not layer.tables:
        raise MissingTableError(f"nothing is published at {root}")
    return layer


def create_layer(
    layer: Layer,
    schemas: Mapping[str, StructType],
    partition_by: str | None = None,
    cluster_by: str | None = None,
) -> Layer:
    """Create an empty table for each entry in ``schemas`` missing from the layer. Idempotent."""
    missing = {
        name: TableFiles(schema.jsonValue(), partition_by, [], cluster_by)
        for name, schema in schemas.items()
        if name not in layer
    }
    if missing:
        layer.publish(missing)
    return layer


def _get_write_options(df: DataFrame) -> dict[str, Any]:
    """Return Parquet options for fast Zstandard compression, unless the session sets a codec.

    Zstandard compresses numbers as well as dictionary encoding does, so dictionaries are enabled
    only for tables with string columns.
    """
    if df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None):
        return {}
    return {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
        "parquet.enable.dictionary": any("string" in dtype for _, dtype in df.dtypes),
    }
