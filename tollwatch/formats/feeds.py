"""Normalize the CSV, legacy and switch record feeds to a common call schema."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tollwatch.formats.call_lines import (
    calls_from_lines,
    classify_lines,
    legacy_calls_from_lines,
)
from tollwatch.formats.switch_records import decode_switch_records, switch_calls
from tollwatch.schemas import CALL_SCHEMA, conform

FEEDS = ("csv", "legacy", "wide")


def union_feeds(
    lines: DataFrame, legacy_lines: DataFrame, switch_records: DataFrame
) -> DataFrame:
    """Conform each feed to the call schema and union them, with the source name in ``feed``."""
    decoded_feeds = (
        calls_from_lines(classify_lines(lines)),
        legacy_calls_from_lines(classify_lines(legacy_lines, headers=False)),
        switch_calls(decode_switch_records(switch_records)),
    )
    tagged_feeds = (
        conform(calls, CALL_SCHEMA).withColumn("feed", lit(name))
        for name, calls in zip(FEEDS, decoded_feeds)
    )
    return reduce(DataFrame.unionByName, tagged_feeds)
