"""Helpers for building small test tables. All names, IDs and malformed values are synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.schemas import EXTRACTS

Rows = Sequence[Sequence]

_TEXT_PARSERS = {
    "decimal": Decimal,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table from rows. Decimals, dates and timestamps may be given as strings."""

    def parse_value(value, field):
        parser = _TEXT_PARSERS.get(field.dataType.typeName())
        return parser(value) if parser and isinstance(value, str) else value

    records = [
        {f.name: parse_value(v, f) for v, f in zip(row, schema, strict=True)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    """Build a DataFrame from rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted rows, nulls last, with decimals and dates as strings for concise assertions."""

    def format_value(value):
        return str(value) if isinstance(value, (Decimal, date)) else value

    rows = (df.select(*columns) if columns else df).collect()
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [tuple(map(format_value, row)) for row in rows]


def write_extracts(folder: Path, num_files: int = 3, **tables: Rows) -> str:
    """Write each source table as ``num_files`` Parquet files. Omitted tables are written empty."""
    for name, schema in EXTRACTS.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for file_index in range(num_files):
            part = arrow_table(schema, tables.get(name, [])[file_index::num_files])
            pq.write_table(
                part, folder / f"{name}.parquet" / f"part-{file_index}.parquet"
            )
    return str(folder)


def sample_extracts() -> dict[str, list[tuple]]:
    """Return extracts small enough to verify by hand, with one of each common data quality issue."""
    timestamp = "2024-06-01 12:00:00"
    return {
        "src_customer": [
            (1, "  Vivero   Sol ", "Medellín", "Colombia", "1000.00", 1),
            (2, "Flora Norte", "Madrid", "España", "400.00", 2),
            (2, "Flora Norte", "Madrid", "España", "500.00", 3),
            (3, "Jardín Azul", " ", None, "-50.00", 4),
            (4, "Casa Verde", "Lima", "Perú", None, 5),
            (None, "No id", "Lima", "Perú", None, 6),
        ],
        "src_category": [
            ("HERBS", None, 1),
            ("TOOLS", "Hand tools", 2),
            ("TREES", "Trees", 3),
        ],
        "src_product": [
            (10, "Pala", "Forja Sur", "TOOLS", "12.00", 1),
            (11, "Limonero", "Viveros Sur", "TREES", "30.00", 2),
            (12, "Rastrillo", None, "TOOLS", "8.00", 3),
        ],
        "order_header": [
            (100, 1, "2023-12-31", 1, timestamp),
            (101, 2, "2024-02-29", 2, timestamp),
            (102, 1, "2024-03-01", 3, timestamp),
            (103, 9, "2024-04-01", 4, timestamp),
            (104, 3, "2024-04-02", 5, timestamp),
        ],
        "order_line": [
            (100, 1, 10, 2, "10.00", timestamp),
            (100, 2, 11, 1, "30.00", timestamp),
            (101, 1, 11, 3, "29.99", timestamp),
            (101, 2, 10, -2, "12.00", timestamp),
            (102, 1, 10, 5, "12.00", timestamp),
            (102, 2, 99, 1, "5.00", timestamp),
            (103, 1, 10, 1, "12.00", timestamp),
            (999, 1, 10, 1, "7.00", timestamp),
        ],
        "payment": [
            (1, 1, "2024-01-15", "50.00", timestamp),
            (2, 1, "2024-01-15", "10.00", timestamp),
            (3, 2, "2024-02-29", "89.97", timestamp),
            (4, 4, "2024-05-05", "25.00", timestamp),
            (5, 2, None, "5.00", timestamp),
        ],
    }


class _EdgeCaseGenerator(random.Random):
    """Generate low-cardinality values so that ties, boundary cases and collisions are common.

    A third of all IDs are the hot key 1. The unknown member key, -1, also occurs as a regular ID.
    """

    TURNING_DAYS = (
        "2021-12-31 2023-02-28 2023-12-31 2024-02-29 2024-06-01 2025-01-01 2025-06-01 2025-06-15 "
        "2025-07-01 2025-10-02 2025-11-01 2025-12-01 2025-12-31"
    ).split()
    CATEGORIES = [
        "POTS",
        "Pots",
        " POTS\t",
        "SOIL",
        "ÁRIDOS",
        "🌱",
        "ｚ",
        "HAND  TOOLS",
        " ",
        "NEW",
    ]
    NUMBERS = (
        "7|+7|-7|007| 12 |3.0|1.005|-1.005|2.994999|.5|5.|1e3|1,5|n/a||１２|\t7|2147483648|"
        "9223372036854775807|9223372036854775808|9999999999999999.995|9999999999999999.99"
    ).split("|")
    DATES = (
        "2024-02-29| 2024-02-29 |2023-02-29|2024-2-9|2024-02|0000-01-01|2024-02-29 00:00|29/2/2024|"
    ).split("|")

    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def id(self, id_limit):
        return self.maybe(1 if self.random() < 1 / 3 else self.randrange(-1, id_limit))

    def day(self):
        return date.fromisoformat(self.choice(self.TURNING_DAYS)) + timedelta(
            self.randint(-2, 2)
        )

    def moment(self):
        offset = timedelta(
            minutes=self.choice([0, 0, 30, 60]), microseconds=self.choice([0, 0, 1])
        )
        return datetime.combine(self.day(), time()) + offset

    def money(self):
        cents = self.choice(
            [-500, 0, 1, 100, 100, 300, 301, 333, 1000, 99_999, 2_500_001]
        )
        return self.maybe(Decimal(cents) / 100)

    def text(self, *words):
        template = self.choice(["{}", "{}", " {}\r\n", "\xa0{} ", " "])
        return self.maybe(template.format(self.choice(words)))

    def customer(self, id_limit):
        name = self.text(
            "Sol", "Sal", "SOL", "Sola", "Luna  Azul", "Luna Azu", "🌱a", "🌱"
        )
        country = self.text("Valdorenia", "Baldorenia", "UNKNOWN")
        return self.id(id_limit), name, self.text("Alto", "alto"), country, self.money()

    def product(self, id_limit):
        name = self.text("clay pot", "soil mix", "hoe")
        supplier = self.text("Acme", "Best")
        product_id = self.id(id_limit)
        category = self.maybe(self.choice(self.CATEGORIES))
        return product_id, name, supplier, category, self.money()

    def category(self, count):
        return self.maybe(self.choice(self.CATEGORIES[:count])), self.text(
            "Old range", "New range"
        )

    def line(self):
        quantity = self.maybe(self.choice([-1, 0, 1, 1, 2, 3, 7, 2**31 - 1]))
        line_number = self.maybe(self.randint(1, 4))
        return (
            self.id(130),
            line_number,
            self.id(22),
            quantity,
            self.money(),
            self.moment(),
        )

    def version(self):
        valid_from = self.choice([date(1900, 1, 1), self.day(), self.day()])
        valid_to = self.choice([None, valid_from, self.day(), self.day()])
        return *self.customer(12), self.random() < 0.5, valid_from, valid_to

    def export_line(self):
        ids = self.choices(self.NUMBERS, k=2)
        values = [*ids, self.choice(self.DATES), self.choice(self.NUMBERS)]
        templates = ["{}"] * 12 + ['"{}"'] * 6 + ['"{}', ' "{}"', "{},"]
        line = ",".join(self.choice(templates).format(value) for value in values)
        return self.choice(
            [line] * 9 + [None, "", "payment_id,customer_id,payment_date,amount"]
        )

    def branch_values(self):
        values = [
            *self.choices([*self.NUMBERS, "7\n"], k=5),
            self.choice(self.DATES),
            "remark",
        ]
        return [self.maybe(value) for value in values]

    def correction(self, rows, seq):
        return *self.choice(rows), *self.choice(rows)[:-1], seq, self.moment()

    def rows(self, count, row_factory):
        rows = [row_factory(seq) for seq in self.sample(range(1, 3 * count), count)]
        return self.sample(rows + self.choices(rows, k=count // 5), count + count // 5)


def edge_case_extracts(seed: int) -> dict[str, Rows]:
    """Generate all extracts with frequent nulls, duplicates, hot keys and boundary values."""
    gen = _EdgeCaseGenerator(seed)
    tables = {
        "src_customer": gen.rows(40, lambda seq: (*gen.customer(20), seq)),
        "src_product": gen.rows(40, lambda seq: (*gen.product(18), seq)),
        "src_category": gen.rows(15, lambda seq: (*gen.category(9), seq)),
        "order_header": gen.rows(
            250,
            lambda seq: (
                gen.id(120),
                gen.id(26),
                gen.maybe(gen.day()),
                seq,
                gen.moment(),
            ),
        ),
        "order_line": gen.rows(1000, lambda _: gen.line()),
        "payment": gen.rows(
            400,
            lambda _: (
                gen.id(200),
                gen.id(26),
                gen.maybe(gen.day()),
                gen.money(),
                gen.moment(),
            ),
        ),
        "customer_update": gen.rows(
            90, lambda seq: (*gen.customer(24), seq, gen.day(), gen.moment())
        ),
        "product_update": gen.rows(25, lambda seq: (*gen.product(21), seq)),
        "category_update": gen.rows(10, lambda seq: (*gen.category(10), seq)),
        "stored_customer_dim": gen.rows(60, lambda sk: (sk, *gen.version())),
        "payment_csv": [
            (row_id, "till.csv", gen.export_line()) for row_id in range(600)
        ],
        "branch_line": [(row_id, *gen.branch_values()) for row_id in range(200)],
    }
    for name, source_table in (
        ("line_correction", "order_line"),
        ("payment_correction", "payment"),
    ):
        tables[name] = gen.rows(
            400, partial(gen.correction, tables[source_table][:300])
        )
    return tables
