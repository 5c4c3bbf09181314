"""Strict number parsing. Spark's own casts also accept forms such as `NaN`, `1d` and ` 7 `."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from footfall.functions.columns import ColumnOrName, as_column

INTEGER = r"^[+-]?\d+\z"
DECIMAL = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse digits with an optional sign; return null on invalid input or overflow."""
    text = as_column(text)
    return when(text.rlike(INTEGER), text.try_cast(data_type))


def parse_decimal(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a decimal number; return null if invalid.

    A sign, decimal point, exponent and surrounding spaces are all optional.
    """
    text = as_column(text)
    return when(text.rlike(DECIMAL), text.try_cast(data_type))
