"""Strict parsing of numeric strings. Invalid input becomes null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring_index, when
from pyspark.sql.types import DataType, DecimalType

# Spark's own cast also accepts NaN, Infinity, hexadecimal and type suffixes such as "1d".
_NUMBER_PATTERN = r"\A *[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)? *\z"
_EXACT_DECIMAL_TYPE = DecimalType(38, 18)


def parse_double(text: Column) -> Column:
    """Parse a double, returning null for invalid or non-finite values."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse an exact decimal, rounding half away from zero; null on overflow."""
    # Handle extreme exponents using the double value: rescaling 1e-999999999 exactly takes hours.
    magnitude = F.abs(parse_double(text))
    return when(magnitude < 1e-40, lit(0).cast(data_type)).when(
        magnitude < 1e40, text.try_cast(data_type)
    )


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integer of ``data_type``, truncating any fractional part; null on overflow."""
    has_no_exponent = text.rlike(r"\A *[+-]?\d+(?:\.\d+)? *\z")
    integer_part = substring_index(text, ".", 1)
    return when(has_no_exponent, integer_part.try_cast(data_type)).otherwise(
        parse_decimal(text, _EXACT_DECIMAL_TYPE).try_cast(data_type)
    )
