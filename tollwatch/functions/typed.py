"""Parsing of string columns into the data types declared by a schema."""

from pyspark.sql import Column
from pyspark.sql.types import DataType

from tollwatch.functions.numbers import parse_double, parse_integer
from tollwatch.functions.times import HOME_ZONE, parse_time
from tollwatch.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP


def parse_as(text: Column, data_type: DataType, zone: str = HOME_ZONE) -> Column:
    """Parse ``text`` as ``data_type``; null if invalid. Strings are returned unchanged."""
    if data_type == STRING:
        return text
    if data_type == DOUBLE:
        return parse_double(text)
    if data_type in (INT, LONG):
        return parse_integer(text, data_type)
    if data_type == TIMESTAMP:
        return parse_time(text, zone)
    raise TypeError(f"no text format is defined for {data_type.simpleString()}")
