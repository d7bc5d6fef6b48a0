"""Reference SQL definitions of each job's output.

Each query is in the ``sql`` folder of its job's package and runs on DuckDB against the raw tables.
The queries favour clarity over scalability, and the tests compare the Spark jobs' results against
them.
"""

from importlib import resources


def build_sql_statement(package: str, name: str) -> str:
    """Build the complete statement for ``<package>/sql/<name>.sql``, including the shared views."""
    return with_shared_views(read_sql(package, name))


def with_shared_views(query: str) -> str:
    """Prepend the views for cleaned sources, initial-load dimensions and facts to a query."""
    return f"{read_sql('starmart', 'cleaned_sources')}\nSELECT * FROM (\n{query}\n)"


def read_sql(package: str, name: str) -> str:
    """Read ``<package>/sql/<name>.sql`` without adding the shared views."""
    return resources.files(package).joinpath(f"sql/{name}.sql").read_text("utf-8")
