"""Naming conventions for a table's directories and files: ``load=<id>/year=2025/part-...``."""

import re
import uuid

# In a table with this column, a key's rows with the highest version supersede its other rows.
VERSION_COLUMN = "row_version"
# SQL expression for a row's source file path, relative to the table root.
FILE_PATH_EXPR = "concat('load=', substring_index(_metadata.file_path, '/load=', -1))"
# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def new_load_dir_name(tier: int | None) -> str:
    """Generate a unique load directory name. Appends have a compaction ``tier``, starting at 0."""
    return f"load={'' if tier is None else f't{tier}'}x{uuid.uuid4().hex}"


def load_of(path: str) -> str:
    """Return the load directory of a table-relative path."""
    return path.split("/")[0]


def parse_tier(path: str) -> int | None:
    """Parse the compaction tier from a table-relative path, or return None if it has none."""
    match = re.match(r"load=t(\d+)x", path)
    return int(match[1]) if match else None


def parse_partition_value(folder: str) -> int | None:
    """Parse the partition value from a partition directory name."""
    value = folder.rsplit("=", 1)[1]
    return None if value == _NULL_PARTITION else int(value)
