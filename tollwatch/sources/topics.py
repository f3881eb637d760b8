"""Message topics backed by Kafka or by a directory of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, unix_micros

from tollwatch import files
from tollwatch.schemas import MESSAGE_SCHEMA, PARTITION_COL
from tollwatch.sources.tables import stream_parquet
from tollwatch.stores.appended import AppendTable, Batch

StartingOffsets = Literal["earliest", "latest"]


class Topic(Protocol):
    """A topic with the columns ``msg_offset``, ``msg_key``, ``msg_value`` and ``broker_time``."""

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Stream messages for the job using ``checkpoint``; ``start`` applies to its first run."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Append messages. The key and value columns are required; ``broker_time`` is optional."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with exactly-once publishing from any number of jobs.

    An existing ``msg_offset`` column is preserved. Without one, all messages in a batch share
    the same offset: the publish time in nanoseconds.
    """

    path: str
    max_files: int | None = None

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        files.ensure_exists(spark, self.path)
        messages = stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.max_files)
        if start == "earliest":
            return messages
        last_offset = self._last_offset_before(spark, checkpoint)
        return (
            messages
            if last_offset is None
            else messages.where(col("msg_offset") > last_offset)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return AppendTable(self.path, MESSAGE_SCHEMA).read(spark)

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        now = current_timestamp()
        defaults = {"msg_offset": unix_micros(now) * 1000, "broker_time": now}
        missing_cols = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        AppendTable(self.path, MESSAGE_SCHEMA).append(
            messages.withColumns(missing_cols), batch
        )

    def _last_offset_before(self, spark: SparkSession, checkpoint: str) -> int | None:
        """Return the latest offset as of the job's first run, persisted under ``checkpoint``."""
        offset_path = f"{checkpoint}/start_offset"
        if not files.exists(spark, offset_path):
            max_offset_df = self.read(spark).agg(
                F.max("msg_offset").alias("msg_offset")
            )
            files.create_dir_atomically(spark, offset_path, max_offset_df.write.parquet)
        return spark.read.parquet(offset_path).first().msg_offset


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector, with at-least-once publishing.

    Messages are read with their ``msg_partition``, and jobs order them across partitions by
    broker timestamp. The topic should therefore be configured with ``LogAppendTime``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        return self._messages(spark.readStream.option("startingOffsets", start))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._messages(spark.read)

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        if "msg_offset" in messages.columns:
            # The broker assigns new offsets, so messages with the same key must be sent in order.
            partition_key = coalesce("msg_key", col("msg_offset").cast("string"))
            messages = messages.repartition(partition_key).sortWithinPartitions(
                "msg_offset"
            )
        column_mapping = {
            "msg_key": "key",
            "msg_value": "value",
            "broker_time": "timestamp",
        }
        available_cols = [name for name in column_mapping if name in messages.columns]
        records = messages.select(*available_cols).withColumnsRenamed(column_mapping)
        self._connect(records.write).option("topic", self.name).mode("append").save()

    def _messages(self, reader) -> DataFrame:
        records = self._connect(reader).option("subscribe", self.name).load()
        return records.select(
            col("offset").alias("msg_offset"),
            col("key").cast("string").alias("msg_key"),
            col("value").cast("string").alias("msg_value"),
            col("timestamp").alias("broker_time"),
            col("partition").alias(PARTITION_COL),
        )

    def _connect(self, reader_or_writer):
        server_options = {"kafka.bootstrap.servers": self.servers}
        return reader_or_writer.format(self.connector).options(
            **self.options, **server_options
        )


def open_topic(
    address: str, options: Mapping[str, str] | None = None, per_batch: int | None = None
) -> Topic:
    """Open a topic from a ``kafka://host:port/name`` URL or a directory path.

    ``options`` are passed to the Kafka connector. ``per_batch`` limits the size of each
    micro-batch, in messages for Kafka or in files for a directory.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(address, per_batch)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, not {address}")
    rate_limit_options = {"maxOffsetsPerTrigger": str(per_batch)} if per_batch else {}
    return KafkaTopic(servers, name, {**(options or {}), **rate_limit_options})
