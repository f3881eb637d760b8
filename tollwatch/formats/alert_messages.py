"""Encode and decode alert messages, and validate them against the alert table's constraints."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tollwatch.formats.payloads import ISO_TIMESTAMP_FORMAT, JsonPayload
from tollwatch.functions.numbers import parse_decimal
from tollwatch.operators.latest import get_position_columns
from tollwatch.schemas import (
    ALERT_SCHEMA,
    ALERT_REQUIRED_COLUMNS,
    ALERT_MAX_LENGTHS,
    MONEY_DECIMAL,
    INT,
    MESSAGE_SCHEMA,
    STORED_ALERT_SCHEMA,
    STRING,
    conform,
    record,
)

ALERT_PAYLOAD = JsonPayload(ALERT_SCHEMA, {"alert_timestamp": "timestamp"}, zone="UTC")
REJECTED_ALERT_SCHEMA = record(
    MESSAGE_SCHEMA,
    msg_partition=INT,
    xdrid=STRING,
    violations=ArrayType(record(field_name=STRING, reason=STRING)),
)


def encode_alerts(
    alerts: DataFrame, time_format: str = ISO_TIMESTAMP_FORMAT, keyed: bool = False
) -> DataFrame:
    """Encode each alert as a message.

    With ``keyed``, the record ID is the message key, so updates to a record stay in order on a
    partitioned topic.
    """
    key = col("xdrid") if keyed else lit(None).cast(STRING)
    return alerts.select(
        key.alias("msg_key"), ALERT_PAYLOAD.encode(time_format).alias("msg_value")
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Decode well-formed messages into alerts without validating table constraints."""
    decoded = ALERT_PAYLOAD.decode(messages, "msg_value")
    return decoded.where(isnotnull("payload")).select(*ALERT_SCHEMA.names)


def check_alerts(messages: DataFrame) -> DataFrame:
    """Add alert columns in the table's types and any constraint ``violations`` to each message.

    Valid messages have null ``violations`` and a null ``msg_value``, as the raw text is no longer
    needed. Unparseable numbers and timestamps become null, which is not itself a violation.
    ``processing_time`` is the broker timestamp, so replaying a topic rebuilds the same table.
    """

    def build_violation(field_name: str, reason: str) -> Column:
        return struct(lit(field_name).alias("field_name"), lit(reason).alias("reason"))

    decimal_amount = parse_decimal(col("payload.val_euro"), MONEY_DECIMAL)
    failure_conditions = {
        (name, "missing"): isnull(name) for name in ALERT_REQUIRED_COLUMNS
    }
    for name, max_length in ALERT_MAX_LENGTHS.items():
        failure_conditions[name, "too_long"] = length(name) > max_length
    failure_conditions["val_euro", "out_of_range"] = (
        isnotnull("val_euro") & decimal_amount.isNull()
    )
    check_results = array(
        *(
            when(failed, build_violation(*check))
            for check, failed in failure_conditions.items()
        )
    )
    violations = when(
        isnull("payload"), array(build_violation("msg_value", "malformed"))
    ).when(reduce(or_, failure_conditions.values()), array_compact(check_results))
    output_columns = {
        "val_euro": decimal_amount,
        "processing_time": col("broker_time"),
        "msg_value": when(isnotnull("violations"), col("msg_value")),
    }
    decoded = ALERT_PAYLOAD.decode(messages, "msg_value", exact_numbers=True)
    return (
        decoded.withColumn("violations", violations)
        .withColumns(output_columns)
        .drop("payload")
    )


def valid_alerts(checked: DataFrame) -> DataFrame:
    """Return the alerts that passed validation, with their message position columns."""
    columns = [*get_position_columns(checked), *STORED_ALERT_SCHEMA.names]
    return checked.where(isnull("violations")).select(*columns)


def rejected_alerts(checked: DataFrame) -> DataFrame:
    """Return the original messages that failed validation, with all their violations."""
    return conform(checked.where(isnotnull("violations")), REJECTED_ALERT_SCHEMA)


def explode_violations(rejected: DataFrame) -> DataFrame:
    """Explode rejected messages into one row per violation."""
    return rejected.select("msg_offset", inline("violations"), "xdrid")
