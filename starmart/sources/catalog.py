"""Expose a layer's tables to SQL users as catalog views."""

from functools import partial
from typing import TYPE_CHECKING

from starmart.schemas import MART_TABLES
from starmart.session import run_concurrently
from starmart.sources.layout import (
    FILE_PATH_EXPR,
    VERSION_COLUMN,
    parse_partition_value,
)

if TYPE_CHECKING:
    from starmart.sources.layer import Layer


def build_view_metadata(layer: "Layer", namespace: str | None) -> dict:
    """Return metadata that, once published, makes every load of the layer refresh its views.

    It is keyed by the layer's root path, so a copy or restored backup never overwrites the views.
    """
    return {"views": {layer.root: namespace}} if namespace else {}


def register_layer(layer: "Layer", namespace: str) -> None:
    """Create ``namespace`` in the catalog with one view per table, such as ``dm.fact_sales``.

    Views of the star schema omit internal maintenance columns. This operation is idempotent.
    """
    layer.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": namespace}
    )

    def register_view(name: str) -> None:
        view = f"{_quote_identifier(namespace)}.{_quote_identifier(name)}"
        layer.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {_build_view_query(layer, name)}"
        )

    run_concurrently(
        layer.spark, {name: partial(register_view, name) for name in layer.tables}
    )


def _build_view_query(layer: "Layer", name: str) -> str:
    """Build a table's view query, with partition values as literals to allow partition pruning."""
    files = layer.tables[name]
    schema = layer.schema(name)

    def build_projection(literals: dict[str, int | None]) -> str:
        return ", ".join(
            (
                f"CAST({_sql_literal(literals[f.name])} AS {f.dataType.simpleString()}) {_quote_identifier(f.name)}"
                if f.name in literals
                else _quote_identifier(f.name)
            )
            for f in schema
        )

    selects = [f"SELECT {build_projection(dict.fromkeys(schema.names))} WHERE false"]
    for folder in files.folders:
        literals = (
            {files.partition_by: parse_partition_value(folder)}
            if files.partition_by
            else {}
        )
        path = _quote_identifier(f"{layer.root}/{name}/{folder}")
        dropped_files = ", ".join(f"'{file}'" for file in files.dropped_from(folder))
        where_clause = (
            f" WHERE {FILE_PATH_EXPR} NOT IN ({dropped_files})" if dropped_files else ""
        )
        selects.append(
            f"SELECT {build_projection(literals)} FROM parquet.{path}{where_clause}"
        )
    subquery = f"({' UNION ALL '.join(selects)})"
    if VERSION_COLUMN in schema.names:
        rank_expr = f"rank() OVER (PARTITION BY {files.cluster_by} ORDER BY {VERSION_COLUMN} DESC)"
        subquery = f"(SELECT *, {rank_expr} AS _age FROM {subquery}) WHERE _age = 1"
    return f"SELECT {', '.join(map(_quote_identifier, MART_TABLES.get(name, schema).names))} FROM {subquery}"


def _sql_literal(value: int | None) -> str:
    return "NULL" if value is None else str(value)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
