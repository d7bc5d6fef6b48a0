"""Parallel extraction from the relational source database over JDBC.

Spark's built-in JDBC partitioning uses equal-width ranges between the minimum and maximum id, so
one outlier or hot key sends most rows to a single connection. To avoid that skew, this module first
counts each range's rows in the database, splits oversized ranges, and then balances the ranges
across connections.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# A partition exceeds the average size by at most one range, so ranges are this many times smaller.
RANGES_PER_PARTITION = 3


@dataclass(frozen=True)
class Database:
    """A JDBC source.

    ``slices`` is the number of connections that read one table in parallel. ``tables`` maps an
    extract's name to its table where the two differ. ``options`` are passed to Spark's JDBC reader
    (user, password and so on). The options and the URL are excluded from the repr.
    """

    url: str = field(repr=False)
    slices: int = 8
    tables: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self, spark: SparkSession, name: str, slice_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table, partitioned on the integer columns ``slice_by`` if any are given.

        Ties in the first column are split on the next. Row counts only determine the boundaries:
        the ranges are open-ended and cover nulls, so each row is read exactly once.
        """
        table = self.tables.get(name, name)
        df = self._load(spark, table)
        source_names = {column.lower(): column for column in df.columns}
        columns = [
            f'"{source_names[column]}"' for column in slice_by if column in source_names
        ]
        if not columns or self.slices < 2:
            return df
        row_counts = self._light_ranges(spark, table, columns)
        return (
            self._load(
                spark, table, _build_partition_predicates(row_counts, self.slices)
            )
            if len(row_counts) > 1
            else df
        )

    def _light_ranges(
        self, spark: SparkSession, table: str, columns: list[str]
    ) -> dict[str, int]:
        """Split ranges until each is small or unsplittable, and return row counts by predicate."""
        row_counts = {}
        pending = [_Range()]
        max_rows = None
        while pending:
            ranges, pending = pending, []
            stats = self._measure(spark, table, columns, ranges)
            for range_no, key_range in enumerate(ranges):
                count, bounds = stats.get(range_no, (0, ()))
                if max_rows is None:
                    max_rows = count / (self.slices * RANGES_PER_PARTITION)
                # Target half the limit so that uniformly distributed ids need only one split.
                subranges = (
                    key_range.cut(columns, bounds, int(2 * count / max_rows))
                    if count > max_rows
                    else []
                )
                pending += subranges
                if not subranges:
                    row_counts[key_range.condition] = count
        return row_counts

    def _measure(
        self,
        spark: SparkSession,
        table: str,
        columns: list[str],
        ranges: list["_Range"],
    ) -> dict[int, tuple[int, Sequence]]:
        """Compute each non-empty range's row count and per-column min and max in one scan."""
        cases = " ".join(
            f"WHEN {key_range.condition} THEN {n}" for n, key_range in enumerate(ranges)
        )
        subquery = f"SELECT CASE {cases} ELSE -1 END AS range_no, {', '.join(columns)} FROM {table}"
        bound_exprs = [
            f"MIN({c}) AS low_{n}, MAX({c}) AS high_{n}" for n, c in enumerate(columns)
        ]
        # COUNT(*) overflows at 2^31 rows in some databases.
        aggregates = ", ".join(
            ["SUM(CAST(1 AS DECIMAL(19))) AS row_total", *bound_exprs]
        )
        query = f"SELECT range_no, {aggregates} FROM ({subquery}) numbered GROUP BY range_no"
        results = self._load(spark, f"({query}) ranges").collect()
        return {
            int(range_no): (int(count), bounds) for range_no, count, *bounds in results
        }

    def _load(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )


@dataclass(frozen=True)
class _Range:
    """Per-column bounds: ``above`` is exclusive and ``up_to`` is inclusive. Nulls sort first."""

    above: Mapping[str, int] = field(default_factory=dict)
    up_to: Mapping[str, int] = field(default_factory=dict)

    @property
    def condition(self) -> str:
        """The range as a SQL predicate."""
        lower = [f"{column} > {value}" for column, value in self.above.items()]
        upper = [
            f"({name} <= {value} OR {name} IS NULL)"
            for name, value in self.up_to.items()
        ]
        return " AND ".join(lower + upper) or "1 = 1"

    def cut(
        self, columns: Sequence[str], bounds: Sequence, num_ranges: int
    ) -> list["_Range"]:
        """Split into equal-width subranges on the first non-constant column, or return none."""
        for column, min_value, max_value in zip(columns, bounds[::2], bounds[1::2]):
            low, high = math.ceil(min_value or 0), math.ceil(max_value or 0)
            if low < high:
                splits = sorted(
                    {low + (high - low) * n // num_ranges for n in range(1, num_ranges)}
                )
                starts = [
                    self.above,
                    *({**self.above, column: value} for value in splits),
                ]
                ends = [
                    *({**self.up_to, column: value} for value in splits),
                    self.up_to,
                ]
                return [_Range(start, end) for start, end in zip(starts, ends)]
        return []


def _build_partition_predicates(
    row_counts: Mapping[str, int], num_partitions: int
) -> list[str]:
    """Build one predicate per partition, assigning ranges largest first to the least loaded."""
    sizes = [0] * num_partitions
    predicates = [[] for _ in range(num_partitions)]
    for predicate in sorted(row_counts, key=row_counts.get, reverse=True):
        least_loaded = sizes.index(min(sizes))
        sizes[least_loaded] += max(row_counts[predicate], 1)
        predicates[least_loaded].append(f"({predicate})")
    return [" OR ".join(assigned) or "1 = 0" for assigned in predicates]
