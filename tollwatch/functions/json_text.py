"""Strict parsing of JSON objects on top of ``from_json``."""

import secrets
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from tollwatch.schemas import STRING, record

_SENTINEL = f"seal_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Matches the end of a field name followed by a number that the parser would reformat. A quote
# after a letter or digit always closes a string, so this cannot match inside one.
_INEXACT_NUMBER_PATTERN = (
    r'"(?<=\w")[ \t\r\n]*+:[ \t\r\n]*+'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++|(?=[eE]))(?:[eE][+-]?\d++)?|-0)(?=\s*+[,}])"
)


def parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse ``text`` into a struct of strings or a map; null unless it is one valid JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array and followed by a sentinel object, which is reached only if there is none. The
    array's key and the sentinel value are random, so the input cannot spoof them.
    """
    field = schema.names[0] if isinstance(schema, StructType) else "end"

    def unwrap_envelope(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        has_sentinel = (size(items) == 2) & (
            get(items, 1)[field].cast(STRING) == _SENTINEL
        )
        return when(parsed["corrupt"].isNull() & has_sentinel, get(items, 0))

    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{field}":"{_SENTINEL}"}}]}}')
    )
    envelope_schema = record(**{_SENTINEL: ArrayType(schema)}, corrupt=STRING)
    return _bind_once(
        from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS), unwrap_envelope
    )


def fields_as_written(text: Column, names: Collection[str]) -> Column:
    """Extract the named top-level fields as a struct of strings; null if the JSON is malformed.

    Floating-point literals are quoted before parsing, so they are never converted to a double:
    ``1.50`` stays ``1.50``, and monetary amounts can be rounded exactly.
    """
    return _fields(regexp_replace(text, _INEXACT_NUMBER_PATTERN, '":"$1"'), names)


def text_fields(
    text: Column, names: Collection[str], verbatim: Collection[str]
) -> Column:
    """Extract fields like ``fields_as_written``, guaranteeing exact numbers only for ``verbatim``.

    Other fields may be converted through a double. Quoting is as expensive as parsing, so it is
    applied only to the rare object where a ``verbatim`` field looks like a reformatted number.
    """

    def reparse_if_inexact(fields: Column) -> Column:
        values = array(*(fields[name] for name in verbatim))
        joined = array_join(values, "")
        maybe_inexact = (
            joined.contains(".")
            | joined.contains("Infinity")
            | array_contains(values, "0")
        )
        return when(maybe_inexact, fields_as_written(text, names)).otherwise(fields)

    return _bind_once(_fields(text, names), reparse_if_inexact)


def _fields(text: Column, names: Collection[str]) -> Column:
    return parse_object(text, record(**dict.fromkeys(names, STRING)))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return get(transform(array(value), func), 0)
