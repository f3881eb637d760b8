"""The call store, deduplicated by record id and day."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tollwatch.functions.times import as_utc, utc_day
from tollwatch.operators.filters import filter_time_range, filter_by_values
from tollwatch.operators.latest import get_latest_per_key
from tollwatch.schemas import (
    CALL_TIME_COL,
    DATE,
    INGEST_TIME_COL,
    LANDED_CALL_SCHEMA,
    LEGACY_CALL_SCHEMA,
    LONG,
    STRING,
    conform,
    record,
)
from tollwatch.scratch import materialize
from tollwatch.stores.appended import AppendTable, Batch
from tollwatch.stores.keyed import KeyedTable

STORED_CALL_SCHEMA = record(record(store_day=DATE), LANDED_CALL_SCHEMA)
REJECTED_CALL_SCHEMA = record(LANDED_CALL_SCHEMA, reason=STRING)
_KEY_COLUMNS = ("store_day", "xdrid")
_VERSION_COLUMNS = ("msg_offset",)


class CallStore:
    """Stores calls partitioned by the UTC day of ``time_col`` (ingest time or event time).

    Within a partition, calls are deduplicated by id, keeping the highest offset. Ids are not
    deduplicated across days. Legacy calls have no id and are keyed by ``legacy_line`` instead.
    """

    def __init__(self, path: str, time_col: str = INGEST_TIME_COL):
        self.time_col = time_col
        schema = record(STORED_CALL_SCHEMA, legacy_line=LONG)
        key = (*_KEY_COLUMNS, "legacy_line")
        self.table = KeyedTable(
            path,
            schema,
            key,
            _VERSION_COLUMNS,
            day_col="store_day",
            sort_by=(time_col,),
        )

    def upsert(self, calls: DataFrame) -> None:
        """Upsert the calls that have a timestamp and either an id or a ``legacy_line``."""
        self.table.upsert(self._versions_of(calls))

    def from_legacy(self, calls: DataFrame) -> DataFrame:
        """Prepare legacy calls for upsert, using ``read_at`` when the event time is null."""
        timestamp = coalesce(CALL_TIME_COL, "read_at")
        return calls.withColumns(
            {self.time_col: timestamp, "legacy_line": col("line_id")}
        )

    def changes(self, calls: DataFrame) -> DataFrame:
        """Preview ``upsert`` as a changelog: ``sign`` is -1 for retractions and 1 for additions."""
        updates = self._versions_of(calls)
        before_df = materialize(self.table.lookup(updates))
        after_df = self.table.resolve(before_df.union(updates))
        return before_df.withColumn("sign", lit(-1)).union(
            after_df.withColumn("sign", lit(1))
        )

    def load(self, calls: DataFrame, quarantine: str, batch: Batch) -> None:
        """Upsert a batch, writing invalid calls and their reject reasons to ``quarantine``."""
        calls_with_reason = calls.withColumn(
            "reason", call_reject_reason(self.time_col)
        )
        AppendTable(quarantine, REJECTED_CALL_SCHEMA).append(
            calls_with_reason.dropna(subset="reason"), batch
        )
        self.upsert(calls)

    def read(
        self,
        spark: SparkSession,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> DataFrame:
        return self.table.read(spark, first_day, last_day).drop("legacy_line")

    def search(
        self, spark: SparkSession, start: datetime, end: datetime, **filters: str | None
    ) -> DataFrame:
        """Return calls from ``start`` to ``end`` matching ``filters``; see ``filter_by_values``."""
        calls = self.read(spark, as_utc(start).date(), as_utc(end).date())
        return filter_by_values(
            filter_time_range(calls, self.time_col, start, end), **filters
        )

    def maintain(self, spark: SparkSession) -> None:
        """Compact the daily partitions that have doubled in size since their last compaction."""
        self.table.maintain(spark)

    def _versions_of(self, calls: DataFrame) -> DataFrame:
        dated_df = conform(
            calls.withColumn("store_day", utc_day(self.time_col)), self.table.schema
        )
        has_key = isnotnull("xdrid") | isnotnull("legacy_line")
        return dated_df.where(has_key & isnotnull(self.time_col))


def call_reject_reason(time_col: str) -> Column:
    """Return the reject reason for a parsed call missing its id or ``time_col``, otherwise null."""
    return when(isnull("xdrid"), "missing_id").when(isnull(time_col), "missing_time")


def open_legacy_store(path: str) -> AppendTable:
    """Open the legacy call store, which is append-only because there is no id to upsert on."""
    return AppendTable(
        path, record(record(store_day=DATE), LEGACY_CALL_SCHEMA), ("store_day",)
    )


def with_store_day(calls: DataFrame, time_col: str = INGEST_TIME_COL) -> DataFrame:
    """Drop calls with a null id or timestamp and add the ``store_day`` partition column."""
    valid_calls = calls.where(isnotnull("xdrid") & isnotnull(time_col))
    return valid_calls.withColumn("store_day", utc_day(time_col))


def as_stored_calls(calls: DataFrame, time_col: str = INGEST_TIME_COL) -> DataFrame:
    """Filter and deduplicate ``calls`` as the store would, without writing them."""
    return get_latest_per_key(
        with_store_day(calls, time_col), _KEY_COLUMNS, _VERSION_COLUMNS
    )
