"""Helpers for starting streaming queries and composing their sinks."""

import json
from collections.abc import Callable
from concurrent.futures import Future
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tollwatch import files
from tollwatch.functions.times import SECOND, format_interval
from tollwatch.scratch import is_local, temporary_tables
from tollwatch.session import default_settings
from tollwatch.stores.appended import Batch

Sink = Callable[[DataFrame, Batch], None]
TriggerInterval = timedelta | None

DEFAULT_TRIGGER_INTERVAL = 5 * SECOND
BATCHES_PER_MAINTENANCE = 100

_STATE_STORE_CONFIG = {
    # Keep state off-heap and upload only each batch's changelog to the checkpoint.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a high-volume caller's calls into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class Store(Protocol):
    """A keyed table, backed by Parquet or an external service, that a job upserts into."""

    def upsert(self, rows: DataFrame, /) -> None: ...

    def read(self, spark: SparkSession) -> DataFrame: ...

    def maintain(self, spark: SparkSession) -> None: ...


class Job(StreamingQuery):
    """A streaming query that tracks the number of late rows dropped by the watermark.

    Spark retains progress only for recent batches, so each nonzero count is persisted in the
    checkpoint directory when the next batch starts and when the job ends.
    """

    def __init__(self, query: StreamingQuery, spark: SparkSession, checkpoint: str):
        super().__init__(query._jsq)
        self._spark = spark
        self._ledger = _late_counts_path(checkpoint)

    def late_groups(self) -> int:
        """Count the calls or partial aggregates dropped across all runs; each is at least one call."""
        self.note_late_groups()
        marker_paths = files.glob_paths(self._spark, f"{self._ledger}/*")
        return sum(int(path.rsplit("=", 1)[1]) for path in marker_paths)

    def note_late_groups(self) -> None:
        """Persist the dropped row count of the last completed batch. This is idempotent."""
        for progress in reversed(self._jsq.recentProgress()):
            metrics = json.loads(progress.json())
            # Skip the progress updates reported while the query is idle.
            if "addBatch" in metrics["durationMs"]:
                if count := sum(
                    op["numRowsDroppedByWatermark"] for op in metrics["stateOperators"]
                ):
                    marker_path = (
                        f"{self._ledger}/batch={metrics['batchId']},groups={count}"
                    )
                    files.ensure_exists(self._spark, marker_path)
                return

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        terminated = super().awaitTermination(timeout)
        self.note_late_groups()
        return terminated

    def stop(self) -> None:
        super().stop()
        self.note_late_groups()


def record_late_calls(
    late_calls: DataFrame, checkpoint: str, batch: Batch, label: str = "calls"
) -> None:
    """Record how many calls a job's custom watermark dropped, so ``Job.late_groups`` includes them."""
    if count := late_calls.count():
        marker_path = (
            f"{_late_counts_path(checkpoint)}/batch={batch.number},{label}={count}"
        )
        files.ensure_exists(late_calls.sparkSession, marker_path)


def _late_counts_path(checkpoint: str) -> str:
    return f"{checkpoint}/late"


def start(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Job:
    """Start a query that passes each micro-batch of ``stream`` to ``sink``.

    After a failure, the last batch is replayed with the same job ID and batch number. The
    library's sinks handle replays idempotently.
    """
    spark = stream.sparkSession
    # The job ID is stored in the checkpoint and is only available once the query has started.
    job_future: Future[Job] = Future()

    def process_batch(rows: DataFrame, batch_number: int) -> None:
        job = job_future.result()
        job.note_late_groups()
        with temporary_tables():
            sink(rows, Batch(job.id, batch_number))

    trigger = (
        {"processingTime": format_interval(every)} if every else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    settings = dict(_STATE_STORE_CONFIG)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        query = writer.start(checkpointLocation=checkpoint)
    job_future.set_result(Job(query, spark, checkpoint))
    return job_future.result()


def fan_out(*sinks: Sink) -> Sink:
    """Return a sink that caches each batch and passes it to all ``sinks`` in order."""

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        rows.persist()
        try:
            for sink in sinks:
                sink(rows, batch)
        finally:
            rows.unpersist()

    return process_batch


def materialize_batch(rows: DataFrame, batch: Batch) -> None:
    """Force full evaluation of a batch.

    Use before a sink that may not read every row, since Spark commits state only if all are read.
    """
    rows.write.format("noop").mode("append").save()


def with_transform(transform: Callable[[DataFrame], DataFrame], sink: Sink) -> Sink:
    """Return a sink that applies ``transform`` to each batch before passing it to ``sink``."""
    return lambda rows, batch: sink(transform(rows), batch)


def upsert_into(store: Store) -> Sink:
    """Return a sink that upserts into ``store`` and periodically runs compaction between batches."""

    def upsert_batch(rows: DataFrame, batch: Batch) -> None:
        store.upsert(rows)
        if (batch.number + 1) % BATCHES_PER_MAINTENANCE == 0:
            store.maintain(rows.sparkSession)

    return upsert_batch


def print_rows(rows: DataFrame, batch: Batch) -> None:
    """Print the first rows of each batch. Intended as a debugging sink."""
    print(f"Batch {batch.number}")
    rows.show(truncate=False)


class Pipeline:
    """Streaming jobs that are connected by topics and started and stopped together.

    With ``every=None``, each stage finishes before the next starts, so a single run processes all
    available input end to end.
    """

    def __init__(
        self,
        *stages: Callable[..., StreamingQuery],
        every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
    ):
        self.queries: list[StreamingQuery] = []
        try:
            for stage in stages:
                self.queries.append(stage(every=every))
                if every is None:
                    self.queries[-1].awaitTermination()
        except BaseException:
            self.stop()
            raise

    def catch_up(self) -> None:
        """Block until every stage has processed all available input."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until any stage terminates, stop the others, and raise its error if it failed."""
        try:
            while not any(query.awaitTermination(1) for query in self.queries):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
