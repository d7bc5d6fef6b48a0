"""Load the star schema from staging."""

from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from starmart.functions.money import money_sum
from starmart.operators.dimensions import (
    build_dim_category,
    build_dim_customer,
    build_dim_product,
    build_dim_time,
    collect_dates_from_keys,
)
from starmart.operators.facts import (
    build_fact_payments,
    build_fact_sales,
    resolve_order_keys,
)
from starmart.operators.frames import union_all
from starmart.operators.history import (
    apply_scd2,
    build_member_states,
    merge_states,
    replay_history,
    restate_history,
    versions_to_states,
)
from starmart.plans.batches import (
    build_completion_metadata,
    compute_progress,
    progress_table_name,
)
from starmart.rules import CleanSource, rejects_table, split_master_rows
from starmart.schemas import (
    CUSTOMER,
    CUSTOMER_STATES,
    DIMENSION_TABLES,
    FACT_TABLES,
    DIMENSION_TABLE_BY_KEY,
    MART_TABLES,
    MONEY_TOTAL,
    ORDER_KEYS,
    AUXILIARY_FACTS,
    STORED_PAYMENTS,
    STORED_SALES,
    UNKNOWN_KEY,
)
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.extracts import Source
from starmart.sources.layer import Layer, TableFiles, create_layer, open_layer
from starmart.sources.merging import read_file_diff

FACT_AMOUNT_COLUMNS = {"fact_sales": "line_total", "fact_payments": "amount"}
# Maps each mart table to the source table whose rejected rows are written alongside it.
SOURCE_BY_TABLE = {
    "dim_customer": "src_customer",
    "dim_product": "src_product",
    "dim_category": "src_category",
    "dim_time": "order_header",
    "fact_sales": "order_line",
    "fact_payments": "payment",
}
# The input feeds of each fact table, and the job name used to track the mart's load progress.
FACT_FEEDS = {
    "fact_sales": ("order_header", "order_line"),
    "fact_payments": ("payment",),
}
MART_JOB = "mart"
SALES_DIMENSIONS = ("dim_customer", "dim_product", "dim_category")


class MartLoad:
    """A star schema load, staged as a draft that readers cannot see until it is published.

    Existing dimensions keep their surrogate keys, and changed customers get a new SCD Type 2
    version from ``effective_date``. With ``change_feed``, and in every later load of that mart,
    versions use the dates in ``customer_update`` instead. Fact tables are rebuilt along with the
    supporting tables needed to maintain them. If ``load_id`` is set, each completed step is
    recorded so that an interrupted load can be resumed with the same ID.
    """

    def __init__(
        self,
        source: Source,
        mart: Layer,
        effective_date: date | None = None,
        load_id: str | None = None,
        change_feed: bool = False,
    ):
        self.clean = CleanSource.for_mart(source, mart)
        self.mart = mart
        self.effective_date = effective_date or date.today()
        self.change_feed = change_feed or CUSTOMER_STATES in mart
        self._draft = Layer(mart.spark, mart.root, series="draft")
        self._load_id = load_id
        self._finished: dict[str, TableFiles] = {}
        if load_id and self._draft.notes.get("load_id") == load_id:
            self._finished = {
                name: self._draft.tables[name] for name in self._draft.notes["done"]
            }

    def load_dimensions(self, names: Iterable[str] = DIMENSION_TABLES) -> None:
        """Write the given dimensions concurrently."""
        self._load({name: partial(self._write_dimension, name) for name in names})

    def ensure_dimensions(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load any of the given dimensions that are missing and return all available dimensions."""
        self.load_dimensions(name for name in names if not self.mart.is_loaded(name))
        return read_dimensions(self.preview())

    def load_facts(self, names: Iterable[str] = FACT_TABLES) -> None:
        """Write fact tables partitioned by year, resolving keys against the draft's dimensions."""
        writers = {
            "fact_sales": self._write_sales,
            "fact_payments": self._write_payments,
        }
        self._load({name: writers[name] for name in names})

    def add(self, tables: dict[str, TableFiles]) -> None:
        """Record written tables as part of this load."""
        self._finished |= tables
        if self._load_id:
            self._draft.publish(
                tables, load_id=self._load_id, done=list(self._finished)
            )

    def add_days(self) -> None:
        """Extend the time dimension with the dates of the facts written by this load."""
        self.add(extend_time_dimension(self.mart, self._finished))

    def preview(self) -> Layer:
        """Return the mart as it would be if this load were published now."""
        return self.mart.preview(self._finished)

    def publish(self, **notes: Any) -> Layer:
        """Atomically publish all tables written by this load."""
        if "fact_sales" in self._finished:
            notes |= build_completion_metadata(MART_JOB, 1)
        self.mart.publish(self._finished, **notes)
        return self.mart

    def _load(self, writers: Mapping[str, Callable[[], dict[str, TableFiles]]]) -> None:
        pending = {
            name: write for name, write in writers.items() if name not in self._finished
        }
        reject_writers = {
            SOURCE_BY_TABLE[name]: partial(self._write_rejects, SOURCE_BY_TABLE[name])
            for name in pending
        }
        feeds = [feed for name in pending for feed in FACT_FEEDS.get(name, ())]
        progress_writers = {
            f"{feed} progress": partial(self._write_progress, feed) for feed in feeds
        }
        results = run_concurrently(
            self.mart.spark, pending | reject_writers | progress_writers
        )
        if results:
            self.add(
                {
                    name: files
                    for tables in results.values()
                    for name, files in tables.items()
                }
            )

    def _write_rejects(self, name: str) -> dict[str, TableFiles]:
        return self.mart.write_all({rejects_table(name): self.clean.rejected(name)})

    def _write_progress(self, feed: str) -> dict[str, TableFiles]:
        progress = compute_progress(self.clean.raw(feed))
        return self.mart.write_all({progress_table_name(MART_JOB, feed): progress})

    def _write_dimension(self, name: str) -> dict[str, TableFiles]:
        clean = self.clean
        existing_dim = self.mart.read(name) if self.mart.is_loaded(name) else None
        if name == "dim_product":
            tables = {name: build_dim_product(clean.products, existing_dim)}
        elif name == "dim_category":
            tables = {name: build_dim_category(clean.categories, existing_dim)}
        elif name == "dim_time":
            # The sales fact and validation reuse these headers, so deduplicate them only once.
            clean.headers = materialize(clean.headers)
            tables = {name: build_dim_time(self._dates())}
        elif self.change_feed:
            return self._write_history(existing_dim)
        elif existing_dim is None:
            tables = {name: build_dim_customer(clean.customers)}
        else:
            merged, rejected = apply_scd2(
                existing_dim, clean.customers, CUSTOMER, self.effective_date
            )
            tables = {name: merged, "refused_customer_change": rejected}
        return self.mart.write_all(tables)

    def _write_history(self, existing_dim: DataFrame | None) -> dict[str, TableFiles]:
        states = build_member_states(
            self.clean.customers, self.clean.customer_changes, CUSTOMER
        )
        if existing_dim is not None:
            states = merge_states([read_customer_states(self.mart), states], CUSTOMER)
        _, rejected = split_master_rows(self.clean.raw("customer_update"), CUSTOMER)
        tables = {CUSTOMER_STATES: states, rejects_table("customer_update"): rejected}
        written = self.mart.write_all(tables)
        states = self.mart.preview(written).read(CUSTOMER_STATES)
        build_history = (
            replay_history
            if existing_dim is None
            else partial(restate_history, existing_dim)
        )
        return written | self.mart.write_all(
            {"dim_customer": build_history(states, CUSTOMER)}
        )

    def _dates(self) -> DataFrame:
        """Return the source dates plus those of stored facts that this load does not rebuild."""
        auxiliary_facts = [
            self.mart.read(name) for name in AUXILIARY_FACTS if name in self.mart
        ]
        dates = self.clean.dates
        return (
            dates.union(collect_dates_from_keys(auxiliary_facts)).distinct()
            if auxiliary_facts
            else dates
        )

    def _write_sales(self) -> dict[str, TableFiles]:
        clean = self.clean
        dims = read_dimensions(self.preview())
        order_keys = resolve_order_keys(
            clean.headers, dims["dim_customer"], clean.raw("order_header")
        )
        written = {
            "order_keys": self.mart.write("order_keys", order_keys, "year", "order_id")
        }
        fact = build_fact_sales(
            clean.lines, self.mart.preview(written).read("order_keys"), dims
        )
        return written | {
            "fact_sales": self.mart.write("fact_sales", fact, "year", "order_id")
        }

    def _write_payments(self) -> dict[str, TableFiles]:
        fact = build_fact_payments(self.clean.payments, read_dimensions(self.preview()))
        return {
            "fact_payments": self.mart.write(
                "fact_payments", fact, "year", "payment_id"
            )
        }


def open_mart(spark: SparkSession, target: str | None) -> Layer:
    """Open the mart at ``target``, which may be the mart itself or the ETL job's warehouse root."""
    nested_mart = target and Layer(spark, f"{target}/mart")
    return (
        nested_mart if nested_mart and nested_mart.tables else open_layer(spark, target)
    )


def create_mart(mart: Layer) -> Layer:
    """Create the six star schema tables with their declared schemas if they do not exist."""
    return create_facts(create_layer(mart, DIMENSION_TABLES), FACT_TABLES)


def create_facts(mart: Layer, names: Collection[str]) -> Layer:
    """Create empty fact tables if they do not exist, partitioned by year and sorted by ID."""
    if "fact_sales" in names:
        schemas = {"fact_sales": STORED_SALES, "order_keys": ORDER_KEYS}
        create_layer(mart, schemas, "year", "order_id")
    if "fact_payments" in names:
        create_layer(mart, {"fact_payments": STORED_PAYMENTS}, "year", "payment_id")
    return mart


def read_customer_states(mart: Layer) -> DataFrame:
    """Read the customer state history, deriving it from ``dim_customer`` if it is not stored."""
    if CUSTOMER_STATES in mart:
        return mart.read(CUSTOMER_STATES)
    return versions_to_states(mart.read("dim_customer"), CUSTOMER)


def extend_time_dimension(
    mart: Layer, tables: dict[str, TableFiles]
) -> dict[str, TableFiles]:
    """Return ``tables`` plus a time dimension extended with the dates of their new rows."""
    draft = mart.preview(tables)
    dated_tables = [name for name in tables if "date_sk" in draft.schema(name).names]
    return tables | {
        "dim_time": add_days(
            mart, [read_file_diff(draft, mart, n) for n in dated_tables]
        )
    }


def add_days(mart: Layer, dated: Iterable[DataFrame]) -> TableFiles:
    """Write the time dimension, extended with the dates referenced by ``date_sk`` in ``dated``."""
    existing = [mart.read("dim_time")] if "dim_time" in mart else []
    return mart.write(
        "dim_time", build_dim_time(collect_dates_from_keys([*dated, *existing]))
    )


def read_dimensions(layer: Layer) -> dict[str, DataFrame]:
    """Return the layer's dimensions, keyed by table name."""
    return {name: layer.read(name) for name in DIMENSION_TABLES if name in layer}


def load_mart(
    staging: Source,
    mart: Layer,
    effective_date: date | None = None,
    change_feed: bool = False,
) -> Layer:
    """Load the dimensions, then the facts, and publish them together with the rejected rows."""
    load = MartLoad(staging, create_mart(mart), effective_date, change_feed=change_feed)
    load.load_dimensions()
    load.load_facts()
    return load.publish()


def build_mart(
    spark: SparkSession,
    staging: Source,
    target: str | None = None,
    effective_date: date | None = None,
) -> DataFrame:
    """Load the mart and return each table's row count, unknown-key row count and total amount."""
    mart = load_mart(staging, open_mart(spark, target), effective_date)
    return describe_mart(mart).drop("key_sum")


def describe_mart(mart: Layer) -> DataFrame:
    """Return each mart table's row count, unknown-key row count, total amount and sum of keys."""
    return union_all(_describe_table(name, mart.read(name)) for name in MART_TABLES)


def yearly_totals(mart: Layer, *group_columns: str) -> DataFrame:
    """Return the row count and total amount of both fact tables by year and ``group_columns``."""
    return union_all(
        mart.read(name)
        .groupBy(lit(name).alias("table_name"), "year", *group_columns)
        .agg(count("*").alias("row_count"), money_sum(amount_column).alias("total"))
        for name, amount_column in FACT_AMOUNT_COLUMNS.items()
    )


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    keys = [column for column in df.columns if column in DIMENSION_TABLE_BY_KEY]
    total = (
        money_sum(FACT_AMOUNT_COLUMNS[name])
        if name in FACT_AMOUNT_COLUMNS
        else lit(None)
    )
    return df.select(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count_if(lit(UNKNOWN_KEY).isin(*map(col, keys))).alias("unknown_rows"),
        total.cast(MONEY_TOTAL).alias("total"),
        zeroifnull(F.sum(sum(col(key).cast("long") for key in keys))).alias("key_sum"),
    )
