"""The alert table and the window alert store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, struct, xxhash64

from tollwatch.operators.latest import ARRIVAL_SCHEMA, arrival, get_latest_per_key
from tollwatch.schemas import (
    CALLER_COL,
    LONG,
    STORED_ALERT_SCHEMA,
    STRING,
    TIMESTAMP,
    WINDOW_ALERT_SCHEMA,
    record,
)
from tollwatch.stores.keyed import KeyedTable

RECORD_KEY = ("xdrid",)
RULE_AND_RECORD_KEY = ("rule_name", "xdrid")

_MIN_OFFSET = -(2**63)
_VERSIONED_ALERT_SCHEMA = record(
    STORED_ALERT_SCHEMA,
    version=record(
        arrival=ARRIVAL_SCHEMA,
        event_time=TIMESTAMP,
        raw_caller_number=STRING,
        content=LONG,
    ),
    first_insert=record(arrival=ARRIVAL_SCHEMA, processing_time=TIMESTAMP),
)


def with_alert_versions(alerts: DataFrame) -> DataFrame:
    """Add ``version`` to select the latest alert and ``first_insert`` to track the earliest.

    Alerts published together share an offset. Ties are broken by the latest event time, then
    the highest caller number, and finally a content hash to keep the result deterministic.
    """
    content_hash = xxhash64(*STORED_ALERT_SCHEMA.names).alias("content")
    arrival_order = arrival(alerts, broker_time="processing_time").alias("arrival")
    return alerts.select(
        *STORED_ALERT_SCHEMA.names,
        struct(arrival_order, "event_time", CALLER_COL, content_hash).alias("version"),
        struct(arrival_order, "processing_time").alias("first_insert"),
    )


def as_initial_versions(alerts: DataFrame) -> DataFrame:
    """Version the rows of an existing table so that any message supersedes them."""
    return with_alert_versions(alerts.withColumn("msg_offset", lit(_MIN_OFFSET)))


def merge_alert_versions(versions: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return the latest version for each key, preserving the earliest ``first_insert``."""
    return get_latest_per_key(versions, key, ["version"], ["first_insert"])


def as_stored_alerts(merged_alerts: DataFrame) -> DataFrame:
    """Project merged alerts to the stored schema, using the first insert's ``processing_time``."""
    first_insert_time = col("first_insert.processing_time")
    return merged_alerts.withColumn("processing_time", first_insert_time).select(
        *STORED_ALERT_SCHEMA.names
    )


class AlertTable:
    """Stores one alert per key. A later alert overwrites all columns except ``processing_time``.

    With ``RECORD_KEY``, one rule's alert overwrites another's for the same call;
    ``RULE_AND_RECORD_KEY`` keeps both.
    """

    def __init__(self, path: str, key: tuple[str, ...] = RECORD_KEY):
        self.key = key
        self.table = KeyedTable(
            path,
            _VERSIONED_ALERT_SCHEMA,
            key,
            ("version",),
            ("first_insert",),
            sort_by=("event_time",),
        )

    def seed(self, alerts: DataFrame) -> None:
        """Import the rows of an existing table. Any message with the same key supersedes them."""
        self.table.upsert(as_initial_versions(alerts))

    def upsert(self, alerts: DataFrame) -> None:
        """Upsert validated alerts. Each must include its source message's ``msg_offset``."""
        self.table.upsert(with_alert_versions(alerts))

    def read(self, spark: SparkSession) -> DataFrame:
        return as_stored_alerts(self.table.read(spark))

    def versions(self, spark: SparkSession) -> DataFrame:
        """Return all stored versions, for ``merge_alert_versions``. Supports predicate pushdown."""
        return self.table.versions(spark)

    def maintain(self, spark: SparkSession) -> None:
        """Compact the table after 10% growth, since uncompacted data slows down reads."""
        self.table.compact(spark, growth=0.1)


class WindowAlertStore:
    """Stores one alert per caller and window start. The latest write replaces the entire row.

    Overlapping windows can have the same maximum record id, which would cause key collisions
    in the alert table.
    """

    def __init__(self, path: str):
        schema = record(WINDOW_ALERT_SCHEMA, written_at=TIMESTAMP)
        self.table = KeyedTable(
            path, schema, ("caller", "window_start"), ("written_at",)
        )

    def upsert(self, alerts: DataFrame) -> None:
        self.table.upsert(alerts.withColumn("written_at", current_timestamp()))

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).select(*WINDOW_ALERT_SCHEMA.names)

    def maintain(self, spark: SparkSession) -> None:
        """Compact the store if it has doubled in size since its last compaction."""
        self.table.maintain(spark)
