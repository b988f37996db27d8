"""Strict parsing of numeric strings. Malformed input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Spark's casts accept whitespace, exponents and "NaN", so validate the format first.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``, returning null on overflow. Leading zeros are allowed."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and an optional fractional part as a double."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
