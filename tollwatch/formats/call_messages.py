"""Encode, decode and validate call topic messages."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tollwatch.formats.payloads import JsonPayload
from tollwatch.operators.latest import get_position_columns
from tollwatch.schemas import (
    BROKER_TIME_COL,
    CALL_TIME_COL,
    CALLED_COL,
    CALLER_COL,
    INGEST_TIME_COL,
    INGESTED_CALL_SCHEMA,
    INT,
    LEGACY_CALL_SCHEMA,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)

CALL_PAYLOAD = JsonPayload(
    INGESTED_CALL_SCHEMA,
    {"economic_unit_value": "economicUnitValue", INGEST_TIME_COL: "@timestamp"},
)
LEGACY_PAYLOAD = JsonPayload(
    record(LEGACY_CALL_SCHEMA, store_time=TIMESTAMP),
    {
        CALLER_COL: "caller",
        CALLED_COL: "called",
        CALL_TIME_COL: "timestamp",
        "store_time": "@timestamp",
    },
    zone="UTC",
)
REJECTED_MESSAGE_SCHEMA = record(MESSAGE_SCHEMA, msg_partition=INT, reason=STRING)

# Columns displayed when inspecting a source, in the order familiar to rule authors.
INSPECTED_COLUMNS = (
    "event_type",
    "kafka_timestamp",
    "carrier_out",
    "ingest_timestamp",
    "tenant",
    "economic_unit_value",
    "selling_dest",
    "paese_destinazione",
    "event_timestamp",
    "routing_dest",
    "duration",
    "val_euro",
    "raw_called_number",
    "raw_caller_number",
    "carrier_in",
    "xdrid",
    "other_party_country",
)


def encode_calls(calls: DataFrame) -> DataFrame:
    """Encode parsed call lines as messages keyed by record ID, with offsets in read order."""
    return _messages(calls, col("xdrid"), CALL_PAYLOAD)


def encode_legacy_calls(calls: DataFrame) -> DataFrame:
    """Encode calls as unkeyed messages in the legacy payload format."""
    timestamped_calls = calls.withColumn(
        "store_time", coalesce(CALL_TIME_COL, "read_at")
    )
    return _messages(timestamped_calls, lit(None).cast(STRING), LEGACY_PAYLOAD)


def decode_call_messages(
    messages: DataFrame, long_durations: bool = False
) -> DataFrame:
    """Add typed call columns to each message; ``payload`` is null for malformed messages.

    ``kafka_timestamp`` comes from the broker, not from the payload field of the same name.
    Durations are parsed as 64-bit rather than 32-bit integers if ``long_durations`` is set.
    """
    column_types = {
        field.name: field.dataType
        for field in INGESTED_CALL_SCHEMA
        if field.name != BROKER_TIME_COL
    }
    if long_durations:
        column_types["duration"] = LONG
    decoded = replace(CALL_PAYLOAD, schema=record(**column_types)).decode(
        messages, "msg_value"
    )
    return decoded.withColumn(BROKER_TIME_COL, col("broker_time"))


def decode_calls(messages: DataFrame, long_durations: bool = False) -> DataFrame:
    """Decode well-formed messages into the call records used as input to rules."""
    decoded = decode_call_messages(messages, long_durations)
    columns = [*get_position_columns(messages), *INGESTED_CALL_SCHEMA.names]
    return decoded.where(isnotnull("payload")).select(*columns)


def decode_legacy_calls(messages: DataFrame) -> DataFrame:
    """Decode well-formed legacy messages into calls, including their ``store_time``."""
    decoded = LEGACY_PAYLOAD.decode(messages, "msg_value")
    return decoded.where(isnotnull("payload")).select(*LEGACY_PAYLOAD.schema.names)


def inspect_calls(calls: DataFrame) -> DataFrame:
    """Select the columns that rule authors use to inspect a source."""
    return calls.select(*INSPECTED_COLUMNS)


def reject_reason(required_columns: Mapping[str, str]) -> Column:
    """Return the rejection reason for a decoded message, or null if it is valid.

    ``required_columns`` maps each column the consumer requires to a label. The reason is the first
    that applies out of ``no_value``, ``malformed``, ``missing_<label>`` and ``bad_<label>``.
    """
    reason = when(isnull("msg_value"), "no_value").when(isnull("payload"), "malformed")
    for column, label in required_columns.items():
        raw_value = col("payload")[CALL_PAYLOAD.spelling.get(column, column)]
        reason = reason.when(raw_value.isNull(), f"missing_{label}").when(
            isnull(column), f"bad_{label}"
        )
    return reason


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the original messages that event-time rules would silently drop, with the reason."""
    reason = reject_reason({CALL_TIME_COL: "time"}).alias("reason")
    return (
        decode_call_messages(messages)
        .select(*MESSAGE_SCHEMA.names, reason)
        .dropna(subset="reason")
    )


def _messages(calls: DataFrame, key: Column, payload: JsonPayload) -> DataFrame:
    return calls.select(
        col("line_id").alias("msg_offset"),
        key.alias("msg_key"),
        payload.encode().alias("msg_value"),
        col("read_at").alias("broker_time"),
    )
