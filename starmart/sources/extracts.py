"""A common interface for reading order system tables from any supported source."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, IntegralType, NullType

from starmart.errors import LossyTypeError, MissingTableError
from starmart.operators.frames import require_columns
from starmart.schemas import EXTRACTS
from starmart.sources.database import Database
from starmart.sources.layer import Layer

# A directory of <table>.parquet extracts, a staging layer or its path, a database, or DataFrames.
Source = str | Layer | Database | Mapping[str, DataFrame]

_INTEGER_DIGITS = {"byte": 3, "short": 5, "integer": 10, "long": 19}
_OTHER_WIDENINGS = {
    ("char", "string"),
    ("varchar", "string"),
    ("date", "timestamp_ntz"),
}


def extract_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table and conform it to its declared schema without changing any values.

    Narrower types are widened. Other mismatches raise LossyTypeError, since a cast could be lossy.
    """
    schema = EXTRACTS[name]
    df = _read_source_table(spark, source, name)
    require_columns(df, schema.names, name)
    if df.schema == schema:
        return df
    for actual, expected in zip(df.select(*schema.names).schema, schema):
        if not _is_lossless_cast(actual.dataType, expected.dataType):
            raise LossyTypeError(
                f"{name}.{expected.name} is {actual.dataType.simpleString()}, "
                f"which does not fit {expected.dataType.simpleString()} without loss"
            )
    return df.to(schema)


def _is_lossless_cast(from_type: DataType, to_type: DataType) -> bool:
    if from_type == to_type or isinstance(from_type, NullType):
        return True
    if not all(
        isinstance(dtype, (IntegralType, DecimalType)) for dtype in (from_type, to_type)
    ):
        return (from_type.typeName(), to_type.typeName()) in _OTHER_WIDENINGS
    (from_digits, from_scale), (to_digits, to_scale) = _digits(from_type), _digits(
        to_type
    )
    # An integer type cannot represent every value that has its maximum number of digits.
    return (
        from_digits <= to_digits - isinstance(to_type, IntegralType)
        and from_scale <= to_scale
    )


def _digits(dtype: DataType) -> tuple[int, int]:
    """Return the maximum number of digits before and after the decimal point."""
    if isinstance(dtype, DecimalType):
        return dtype.precision - dtype.scale, dtype.scale
    return _INTEGER_DIGITS[dtype.typeName()], 0


def _read_source_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    if isinstance(source, Layer):
        return source.read(name)
    if isinstance(source, Database):
        integer_columns = [
            f.name for f in EXTRACTS[name] if isinstance(f.dataType, IntegralType)
        ]
        return source.read(spark, name, slice_by=integer_columns)
    if isinstance(source, Mapping):
        if name not in source:
            raise MissingTableError(f"no table {name} was given")
        return source[name]
    layer = Layer(spark, source)
    if layer.tables:
        return layer.read(name)
    try:
        return spark.read.parquet(f"{layer.root}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingTableError(f"{layer.root} has no table {name}") from error
