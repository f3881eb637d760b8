"""User-defined rules written in Spark SQL."""

import re
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tollwatch.operators.event_time import with_watermark
from tollwatch.schemas import ALERT_SCHEMA, CALL_TIME_COL, conform

_TRAILING_SEMICOLON = re.compile(r";(?:\s|--[^\n']*+)*\Z")
_TYPE_FAMILIES = (StringType, NumericType, (TimestampType, TimestampNTZType))


@dataclass(frozen=True)
class SqlRule:
    """A SQL query over the ``calls`` table that returns rows in the alert schema.

    ``rule_name`` is always set to the rule's name and may be omitted, and ``timestamp`` is accepted
    as an alias for ``alert_timestamp``. The SQL runs as a subquery, so it cannot be a DDL or DML
    statement. This is not a sandbox: only run rules from users who are authorized to read
    everything the session can.

    A rule that groups by a tumbling window on ``time_col`` should set ``window`` to its size. The
    job then buffers each window's calls until it closes and runs the query on them as a batch, with
    full SQL support including ``COUNT(DISTINCT ...)``. Otherwise the query runs directly on the
    stream, with a watermark on ``time_col``, and is limited to what Structured Streaming supports.
    """

    name: str
    text: str
    time_col: str = CALL_TIME_COL
    window: timedelta | None = None

    def __post_init__(self):
        if not self.name.strip():
            raise ValueError("a rule needs a name")
        if not self.text.strip():
            raise ValueError(f"rule {self.name} has no text")
        if self.window is not None and self.window <= timedelta(0):
            raise ValueError(f"the window of rule {self.name} must be positive")

    @classmethod
    def from_file(
        cls, name: str, path: str | Path, window: timedelta | None = None
    ) -> "SqlRule":
        return cls(name, Path(path).read_text(encoding="utf-8"), window=window)

    def alerts(self, calls: DataFrame) -> DataFrame:
        """Run the query and cast its result to the alert schema.

        Raises ``ValueError`` if the query is invalid or its schema is incompatible.
        """
        body = (
            _TRAILING_SEMICOLON.sub("", self.text).replace("{", "{{").replace("}", "}}")
        )
        query = f"WITH calls AS (SELECT * FROM {{source}}) SELECT * FROM (\n{body}\n)"
        try:
            result = calls.sparkSession.sql(
                query, source=with_watermark(calls, self.time_col)
            )
        except AnalysisException as error:
            raise ValueError(
                f"rule {self.name} is not a valid query: {error}"
            ) from error
        normalized = result.toDF(*map(str.lower, result.columns)).withColumnRenamed(
            "timestamp", "alert_timestamp"
        )
        alerts = normalized.withColumn("rule_name", lit(self.name))
        if mismatches := _find_schema_mismatches(alerts.schema):
            raise ValueError(
                f"rule {self.name} does not yield alerts: {'; '.join(mismatches)}"
            )
        return conform(alerts, ALERT_SCHEMA)


def _find_schema_mismatches(schema: StructType) -> list[str]:
    mismatches = [
        f"{name} is missing" for name in ALERT_SCHEMA.names if name not in schema.names
    ]
    for field in schema:
        if field.name not in ALERT_SCHEMA.names:
            mismatches.append(f"{field.name} is not an alert column")
        elif schema.names.count(field.name) > 1:
            mismatches.append(f"{field.name} is repeated")
        elif not _is_compatible_type(field.dataType, ALERT_SCHEMA[field.name].dataType):
            mismatches.append(f"{field.name} cannot be {field.dataType.simpleString()}")
    return mismatches


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == NullType() or any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in _TYPE_FAMILIES
    )
