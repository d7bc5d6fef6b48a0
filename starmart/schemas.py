"""Schema definitions for the order system's extracts and the star schema built from them."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

UNKNOWN_KEY = -1
UNKNOWN_TEXT = "UNKNOWN"
# The valid_from of a member's first version, so facts that predate the warehouse still match it.
BEGINNING_OF_TIME = date(1900, 1, 1)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE, _TIME = DateType(), TimestampNTZType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + _build_schema(**types).fields)


SRC_CUSTOMER = _build_schema(
    customer_id=_LONG,
    name=_TEXT,
    city=_TEXT,
    country=_TEXT,
    credit_limit=MONEY,
    src_seq=_LONG,
)
SRC_PRODUCT = _build_schema(
    product_id=_LONG,
    name=_TEXT,
    supplier=_TEXT,
    category_id=_TEXT,
    sale_price=MONEY,
    src_seq=_LONG,
)
SRC_CATEGORY = _build_schema(category_id=_TEXT, description=_TEXT, src_seq=_LONG)
ORDER_HEADER = _build_schema(
    order_id=_LONG,
    customer_id=_LONG,
    order_date=_DATE,
    src_seq=_LONG,
    received_at=_TIME,
)
_LINE = _build_schema(
    order_id=_LONG, line_number=_INT, product_id=_LONG, quantity=_INT, unit_price=MONEY
)
ORDER_LINE = extend_schema(_LINE, received_at=_TIME)
DATED_ORDER_LINE = extend_schema(_LINE, order_date=_DATE)
PAYMENT_EXPORT = _build_schema(
    payment_id=_LONG, customer_id=_LONG, payment_date=_DATE, amount=MONEY
)
PAYMENT = extend_schema(PAYMENT_EXPORT, received_at=_TIME)
CUSTOMER_UPDATE = extend_schema(SRC_CUSTOMER, effective_date=_DATE, received_at=_TIME)
PAYMENT_CSV = _build_schema(row_id=_LONG, file_name=_TEXT, raw_line=_TEXT)
BRANCH_LINE = _build_schema(
    row_id=_LONG,
    order_ref=_TEXT,
    line_no=_TEXT,
    product_code=_TEXT,
    qty=_TEXT,
    price=_TEXT,
    sold_on=_TEXT,
    remark=_TEXT,
)

DIM_CUSTOMER = _build_schema(
    customer_sk=_LONG,
    customer_id=_LONG,
    name=_TEXT,
    city=_TEXT,
    country=_TEXT,
    credit_limit=MONEY,
    is_current=BooleanType(),
    valid_from=_DATE,
    valid_to=_DATE,
)
DIM_PRODUCT = _build_schema(
    product_sk=_LONG,
    product_id=_LONG,
    name=_TEXT,
    supplier=_TEXT,
    category_id=_TEXT,
    sale_price=MONEY,
)
DIM_CATEGORY = _build_schema(category_sk=_LONG, category_id=_TEXT, description=_TEXT)
DIM_TIME = _build_schema(
    date_sk=_INT, date=_DATE, year=_INT, quarter=_INT, month=_INT, day=_INT
)
FACT_SALES = _build_schema(
    order_id=_LONG,
    line_number=_INT,
    customer_sk=_LONG,
    product_sk=_LONG,
    category_sk=_LONG,
    date_sk=_INT,
    quantity=_INT,
    unit_price=MONEY,
    line_total=MONEY,
    year=_INT,
)
FACT_PAYMENTS = _build_schema(
    payment_id=_LONG, customer_sk=_LONG, date_sk=_INT, amount=MONEY, year=_INT
)

# Stored facts also keep their natural keys so that surrogate keys can be resolved again later.
STORED_SALES = extend_schema(
    FACT_SALES, customer_id=_LONG, product_id=_LONG, last_batch=_INT
)
STORED_PAYMENTS = extend_schema(FACT_PAYMENTS, customer_id=_LONG)
ORDER_KEYS = _build_schema(
    order_id=_LONG,
    src_seq=_LONG,
    customer_id=_LONG,
    customer_sk=_LONG,
    date_sk=_INT,
    year=_INT,
)
PAYMENT_REGISTER = extend_schema(PAYMENT, first_received_at=_TIME, year=_INT)
FEED_PROGRESS = _build_schema(day=_DATE, row_count=_LONG, last_received_at=_TIME)


def _build_correction_schema(schema: StructType) -> StructType:
    """Build a correction schema: the original row as ``old_`` columns, then the new values."""
    old_fields = [StructField(f"old_{field.name}", field.dataType) for field in schema]
    new_fields = [field for field in schema if field.name != "received_at"]
    return extend_schema(
        StructType(old_fields + new_fields), src_seq=_LONG, received_at=_TIME
    )


SOURCE_TABLES = {
    "src_customer": SRC_CUSTOMER,
    "src_product": SRC_PRODUCT,
    "src_category": SRC_CATEGORY,
    "order_header": ORDER_HEADER,
    "order_line": ORDER_LINE,
    "payment": PAYMENT,
}
# All supported job inputs: source tables, change feeds and extracts from auxiliary systems.
EXTRACTS = {
    **SOURCE_TABLES,
    "customer_update": CUSTOMER_UPDATE,
    "product_update": SRC_PRODUCT,
    "category_update": SRC_CATEGORY,
    "stored_customer_dim": DIM_CUSTOMER,
    "payment_csv": PAYMENT_CSV,
    "branch_line": BRANCH_LINE,
    "line_correction": _build_correction_schema(ORDER_LINE),
    "payment_correction": _build_correction_schema(PAYMENT),
}
DIMENSION_TABLES = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_category": DIM_CATEGORY,
    "dim_time": DIM_TIME,
}
FACT_TABLES = {"fact_sales": FACT_SALES, "fact_payments": FACT_PAYMENTS}
MART_TABLES = {**DIMENSION_TABLES, **FACT_TABLES}
# Optional fact tables, loaded from systems other than the order system.
AUXILIARY_FACTS = ("fact_branch_sales", "fact_till_payments")
# Table of all known customer states, including those that did not create a new SCD2 version.
CUSTOMER_STATES = "customer_state"
# Maps each surrogate key column to the dimension table it references.
DIMENSION_TABLE_BY_KEY = {
    schema.names[0]: name for name, schema in DIMENSION_TABLES.items()
}


@dataclass(frozen=True)
class Dimension:
    """A dimension's keys and attributes. ``labels`` are string columns that default to UNKNOWN."""

    table: str
    schema: StructType
    surrogate_key: str
    natural_key: str
    attributes: tuple[str, ...]
    labels: tuple[str, ...]

    def is_text(self, column: str) -> bool:
        """Return whether ``column`` is a string column."""
        return self.schema[column].dataType == _TEXT


CUSTOMER = Dimension(
    table="dim_customer",
    schema=DIM_CUSTOMER,
    surrogate_key="customer_sk",
    natural_key="customer_id",
    attributes=("name", "city", "country", "credit_limit"),
    labels=("name", "city", "country"),
)
PRODUCT = Dimension(
    table="dim_product",
    schema=DIM_PRODUCT,
    surrogate_key="product_sk",
    natural_key="product_id",
    attributes=("name", "supplier", "category_id", "sale_price"),
    labels=("name", "supplier"),
)
CATEGORY = Dimension(
    table="dim_category",
    schema=DIM_CATEGORY,
    surrogate_key="category_sk",
    natural_key="category_id",
    attributes=("description",),
    labels=("description",),
)
TIME = Dimension(
    table="dim_time",
    schema=DIM_TIME,
    surrogate_key="date_sk",
    natural_key="date",
    attributes=("year", "quarter", "month", "day"),
    labels=(),
)
