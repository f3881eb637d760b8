"""Strict CSV line parsing.

Spark's CSV reader tolerates unescaped quotes, which can silently shift fields. These functions
detect lines with invalid quoting so that they can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or all spaces, ignoring a trailing carriage return."""
    return line.rlike(r"\A *+\r?\z")


def is_badly_quoted(line: Column) -> Column:
    """Check for invalid quoting: a field with quotes must be fully quoted, inner quotes doubled."""
    return line.contains('"') & ~line.rlike(_VALID_LINE_PATTERN)


def starts_with_field(line: Column, value: str) -> Column:
    """Check whether the first field of a correctly quoted line equals ``value``."""
    return line.rlike(rf'\A("?)\Q{value}\E\1(?:,|\r?\z)')


def strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into an array of unquoted fields."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted_fields = transform(raw_fields, _unquote)
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def field_at(fields: Column | str, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return nullif(get(fields, index), lit(""))


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
