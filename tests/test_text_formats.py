"""Tests for the strict text parsers, using synthetic and deliberately corrupted input."""

import csv
import json
import random
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, records
from tollwatch.functions.csv_text import (
    is_badly_quoted,
    is_blank,
    split_fields,
    starts_with_field,
    strip_trailing_cr,
)
from tollwatch.functions.json_text import fields_as_written, text_fields
from tollwatch.functions.numbers import parse_decimal, parse_double, parse_integer
from tollwatch.functions.times import parse_time
from tollwatch.schemas import MONEY_DECIMAL, INT, LONG, STRING, record


@pytest.fixture
def read(spark):
    """Return a helper that maps each input string to a column function's result for it."""

    def apply(column_fn, texts) -> dict:
        df = create_df(spark, ({"text": text} for text in texts), record(text=STRING))
        results = df.select("text", column_fn(col("text")).alias("value"))
        return {row["text"]: row["value"] for row in records(results)}

    return apply


def test_parse_double(read):
    valid = {"1.50": 1.5, " -2 ": -2.0, "+1E3": 1000.0, "007": 7.0, "1e-999": 0.0}
    invalid = [
        "n/d",
        "1,50",
        "NaN",
        "Infinity",
        "1e999",
        "1.",
        ".5",
        "1d",
        "0x1",
        "1\n",
        "١",
    ]
    cases = valid | dict.fromkeys([*invalid, "", None])
    assert read(parse_double, cases) == cases


def test_parse_integer_truncates_fraction_and_returns_null_on_overflow(read):
    cases = {
        "12.7": 12,
        " -0.9 ": 0,
        "+5": 5,
        "1.25e2": 125,
        "-19e-1": -1,
        "2147483647.9999999999999999999999": 2**31 - 1,
        "-2147483648": -(2**31),
        "1e-999999999": 0,
    } | dict.fromkeys(["2147483648", "1e10", "1e999999999", "abc", "00:01:30"])
    assert read(lambda text: parse_integer(text, INT), cases) == cases
    long_cases = {"9223372036854775807": 2**63 - 1, "9223372036854775808": None}
    assert read(lambda text: parse_integer(text, LONG), long_cases) == long_cases


def test_parse_decimal_rounds_exact_value_to_cents(read):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0.00499999999999999999999": Decimal("0.00"),
        " 1.5e1 ": Decimal("15.00"),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "1e300": None,
    }
    assert read(lambda text: parse_decimal(text, MONEY_DECIMAL), cases) == cases


def test_parse_time(read):
    valid = {
        "2025-04-01T07:00:00+02:00": "2025-04-01T05:00:00Z",
        "2025-04-01T07:00:00.5+0200": "2025-04-01T05:00:00.500Z",
        "2025-04-01 07:00:00": "2025-04-01T05:00:00Z",
        "2025-04-01T05:00:00.123999999Z": "2025-04-01T05:00:00.123Z",
        "2025-04-01T00:00:00-18:00": "2025-04-01T18:00:00Z",
        "1969-12-31T23:59:59.9995Z": "1969-12-31T23:59:59.999Z",
        "2025-03-30T02:30:00": "2025-03-30T01:30:00Z",
        "2025-10-26T02:30:00.25": "2025-10-26T00:30:00.250Z",
    }
    invalid = [
        "junk",
        "12:00",
        "2025-04-01",
        "2025-02-30T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "2025-04-01T24:00:00Z",
        "2025-04-01T23:59:60Z",
        "2025-04-01T00:00:00+18:01",
        "2025-04-01T00:00:00+01:60",
        "2025-04-01T00:00:00+02",
        "2025-04-01T00:00:00.1234567890Z",
        " 2025-04-01T00:00:00Z",
        "2025-04-01T00:00:00Z\n",
    ]
    cases = {
        text: datetime.fromisoformat(timestamp) for text, timestamp in valid.items()
    }
    cases |= dict.fromkeys(invalid)
    assert read(parse_time, cases) == cases


def test_csv_fields_and_bad_quoting(read):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""\r': ["a,b", 'say "hi"', ""],
        'back\\slash,"\\"': ["back\\slash", "\\"],
        " a , b\r\r": [" a ", " b\r"],
    }
    assert read(lambda line: split_fields(strip_trailing_cr(line)), cases) == cases
    malformed = ['x"y,z', '"open', '"a"b', ' "a"', '"a" ,b', '"""', '"a"\r\r']
    quoting_cases = dict.fromkeys(cases, False) | dict.fromkeys(malformed, True)
    assert read(is_badly_quoted, quoting_cases) == quoting_cases
    header_cases = {
        "id,a": True,
        '"id"\r': True,
        "id ,a": False,
        '"id,a"': False,
        "a,id": False,
    }
    assert (
        read(lambda line: starts_with_field(line, "id"), header_cases) == header_cases
    )
    blank_cases = {"": True, "  \r": True, "\t": False, "\r ": False, ",": False}
    assert read(is_blank, blank_cases) == blank_cases


def test_csv_round_trip_of_random_fields(read):
    rng = random.Random(1)

    def encode_field(field: str) -> str:
        skip_quotes = not {",", '"'} & set(field) and rng.random() < 0.7
        return field if skip_quotes else '"' + field.replace('"', '""') + '"'

    rows = [
        ["".join(rng.choices('a, "\\é𝄞', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    rows.append(['x"' * 50_000, "end"])
    cases = {",".join(map(encode_field, row)): row for row in rows}
    assert all(next(csv.reader([line])) == row for line, row in cases.items())
    assert read(split_fields, cases) == cases


JSON_READERS = [
    partial(fields_as_written, names=["a", "b"]),
    partial(text_fields, names=["a", "b"], verbatim=["a", "b"]),
]


@pytest.mark.parametrize("reader", JSON_READERS)
def test_json_fields_are_read_verbatim(read, reader):
    cases = {
        '{"a":1.50,"b":123456789012345678901}': {
            "a": "1.50",
            "b": "123456789012345678901",
        },
        ' {"a" : -0, "b":1E+3}\n': {"a": "-0", "b": "1E+3"},
        '{"a":": 1.50,","b":"x\\": 2.50}"}': {"a": ": 1.50,", "b": 'x": 2.50}'},
        '{"A":"x","n":{"a":1.0},"b":""}': {"a": None, "b": ""},
        '{"a":-0}': {"a": "-0", "b": None},
        '{"a":-1e999}': {"a": "-1e999", "b": None},
        '{"corrupt":"x"}': {"a": None, "b": None},
    }
    malformed = [
        "",
        "null",
        "[]",
        '[{"a":1}]',
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        "{'a':1}",
        None,
    ]
    malformed += [
        '{}],"x":[1',
        '{}],"envelope_end":true} junk',
        '{},{"a":"end"}]} junk',
    ]
    cases |= dict.fromkeys(
        [*malformed, '{"a":NaN}', '{"a":01.5}', '{"a":1e}', '{"z":"\\q"}']
    )
    assert read(reader, cases) == cases


@pytest.mark.parametrize("reader", JSON_READERS)
def test_json_reader_matches_stdlib_on_corrupted_objects(read, reader):
    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_with_stdlib(text: str) -> dict | None:
        try:
            value = json.loads(
                text, parse_int=str, parse_float=str, parse_constant=reject_constant
            )
        except ValueError:
            return None
        return (
            {name: value.get(name) for name in "ab"}
            if isinstance(value, dict)
            else None
        )

    rng = random.Random(2)
    valid_json = (
        '{"a": -10.50e1, "nested": {"k": [1.0, true, null]}, "b": "x\\"\\u00e9: 1.0,"}'
    )
    texts = set()
    for _ in range(3000):
        position = rng.randrange(len(valid_json) + 1)
        noise = rng.choice(["", *'{}[]",:\\ \t\f01.e-'])
        texts.add(
            valid_json[:position] + noise + valid_json[position + rng.randrange(3) :]
        )
    assert read(reader, texts) == {t: parse_with_stdlib(t) for t in texts}
