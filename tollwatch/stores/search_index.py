"""OpenSearch stores for calls and window alerts, using the opensearch-hadoop Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, date_format, unix_millis

from tollwatch.formats.call_messages import CALL_PAYLOAD
from tollwatch.operators.filters import filter_time_range, filter_by_values
from tollwatch.schemas import INGEST_TIME_COL, WINDOW_ALERT_SCHEMA, conform
from tollwatch.stores.calls import STORED_CALL_SCHEMA, as_stored_calls

_WINDOW_ALERT_FIELD_MAPPING = {
    "rule_name": "rule",
    "economic_unit_value": "economicUnitValue",
}


@dataclass(frozen=True)
class SearchCluster:
    """An OpenSearch connection: cluster nodes and extra connector options such as credentials."""

    nodes: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def index(self, documents: DataFrame, resource: str, id_col: str) -> None:
        """Index documents, fully replacing any existing document with the same id."""
        write_options = {
            "opensearch.mapping.id": id_col,
            "opensearch.write.operation": "index",
        }
        self._connect(documents.write).options(**write_options).mode("append").save(
            resource
        )

    def scan(self, spark: SparkSession, resource: str) -> DataFrame:
        """Read documents, one task per shard."""
        return self._connect(spark.read).load(resource)

    def _connect(self, reader_or_writer):
        node_options = {"opensearch.nodes": self.nodes}
        return reader_or_writer.format("opensearch").options(
            **self.options, **node_options
        )


@dataclass(frozen=True)
class CallIndex:
    """OpenSearch equivalent of ``CallStore``: one index per day, one document per record id."""

    cluster: SearchCluster
    prefix: str = "calls"
    time_col: str = INGEST_TIME_COL

    def upsert(self, calls: DataFrame) -> None:
        """Index the latest version of each call in a batch. Batches must arrive in topic order."""
        latest_df = conform(as_stored_calls(calls, self.time_col), STORED_CALL_SCHEMA)
        documents = latest_df.withColumn(
            "index_day", date_format("store_day", "yyyy.MM.dd")
        )
        self.cluster.index(
            documents.withColumnsRenamed(dict(CALL_PAYLOAD.spelling)),
            f"{self.prefix}-{{index_day}}",
            "xdrid",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        documents = self.cluster.scan(spark, f"{self.prefix}-*")
        return conform(
            _rename_index_fields(documents, CALL_PAYLOAD.spelling), STORED_CALL_SCHEMA
        )

    def search(
        self, spark: SparkSession, start: datetime, end: datetime, **filters: str | None
    ) -> DataFrame:
        """Return calls from ``start`` to ``end`` matching ``filters``; see ``filter_by_values``."""
        return filter_by_values(
            filter_time_range(self.read(spark), self.time_col, start, end), **filters
        )

    def maintain(self, spark: SparkSession) -> None:
        """No-op: OpenSearch manages its own storage."""


@dataclass(frozen=True)
class WindowAlertIndex:
    """OpenSearch equivalent of ``WindowAlertStore``: one document per caller and window start."""

    cluster: SearchCluster
    name: str = "window-alerts"

    def upsert(self, alerts: DataFrame) -> None:
        alert_id = concat_ws("_", "caller", unix_millis("window_start"))
        documents = conform(alerts, WINDOW_ALERT_SCHEMA).withColumn(
            "alert_id", alert_id
        )
        self.cluster.index(
            documents.withColumnsRenamed(_WINDOW_ALERT_FIELD_MAPPING),
            self.name,
            "alert_id",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        documents = self.cluster.scan(spark, self.name)
        return conform(
            _rename_index_fields(documents, _WINDOW_ALERT_FIELD_MAPPING),
            WINDOW_ALERT_SCHEMA,
        )

    def maintain(self, spark: SparkSession) -> None:
        """No-op: OpenSearch manages its own storage."""


def _rename_index_fields(
    documents: DataFrame, field_mapping: Mapping[str, str]
) -> DataFrame:
    return documents.withColumnsRenamed(
        {index_field: column for column, index_field in field_mapping.items()}
    )
