"""Parquet-backed state for jobs whose hot keys are too large for Spark's per-key state.

Each batch only appends to the state and reads the part it needs, and can be safely replayed.
"""

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, unix_micros
from pyspark.sql.types import StructType

from tollwatch import files
from tollwatch.functions.times import to_micros
from tollwatch.operators.event_time import WATERMARK_DELAY
from tollwatch.schemas import (
    CALL_TIME_COL,
    LONG,
    conform,
    create_empty_df,
    record,
    create_single_row_df,
)
from tollwatch.stores.appended import Batch
from tollwatch.stores.snapshots import SnapshotTable

MIN_WATERMARK = -(2**62)


class WatermarkUpdate(NamedTuple):
    """The watermark before and after a batch, in epoch microseconds."""

    before: int
    after: int


class Watermark:
    """A persisted watermark: the maximum call time seen so far, minus ``delay``."""

    def __init__(self, path: str, delay: timedelta):
        self._marks = SnapshotTable(path, record(mark=LONG))
        self._delay = to_micros(delay)

    def advance(self, calls: DataFrame, batch: Batch) -> WatermarkUpdate:
        spark = calls.sparkSession
        saved_row = self._marks.read(spark, as_of=batch.number - 1).first()
        prev_watermark = saved_row.mark if saved_row else MIN_WATERMARK
        max_time = F.max(unix_micros(CALL_TIME_COL))
        new_watermark = calls.agg(
            greatest(max_time - self._delay, lit(prev_watermark))
        ).first()[0]
        if new_watermark > prev_watermark:
            self._marks.write(
                create_single_row_df(spark, mark=new_watermark), batch.number
            )
        return WatermarkUpdate(prev_watermark, new_watermark)


class CallBuffer:
    """Track a job's watermark and buffer the calls still needed at that watermark.

    Spark advances its watermark only after a batch, so an entire backlog ends up in its state.
    This watermark advances within the batch, and only calls matching ``needed(watermark)`` are
    saved. Those calls must be at most ``span`` behind the watermark, which is in epoch
    microseconds. Each batch adds one directory, named after its number and resulting watermark.
    """

    def __init__(
        self,
        path: str,
        needed: Callable[[int], Column],
        span: timedelta,
        time_col: str = CALL_TIME_COL,
        delay: timedelta = WATERMARK_DELAY,
    ):
        self._path = path
        self._needed = needed
        self._time_col = time_col
        self._span = to_micros(span)
        self._delay = to_micros(delay)
        self._own_batches: set[int] = set()

    def watermark(self, spark: SparkSession, batch_number: int) -> int:
        """Return the watermark at the start of the given batch."""
        return max(self._marks(spark, batch_number).values(), default=MIN_WATERMARK)

    def advance(
        self, calls: DataFrame, batch: Batch
    ) -> tuple[DataFrame, WatermarkUpdate]:
        """Buffer calls for later batches; return the previously buffered calls and the watermark update."""
        spark = calls.sparkSession
        watermarks = self._marks(spark, batch.number)
        prev_watermark = max(watermarks.values(), default=MIN_WATERMARK)
        max_time = calls.agg(F.max(unix_micros(self._time_col))).first()[0]
        new_watermark = (
            prev_watermark
            if max_time is None
            else max(prev_watermark, max_time - self._delay)
        )
        batch_dir = self._folder(batch.number, new_watermark)
        if (
            max_time is not None
            and max_time >= new_watermark - self._span
            and not files.exists(spark, batch_dir)
        ):
            files.create_dir_atomically(
                spark, batch_dir, calls.where(self._needed(new_watermark)).write.parquet
            )
            self._own_batches.add(batch.number)

        active_dirs = []
        for batch_number, watermark in watermarks.items():
            if watermark + self._delay >= prev_watermark - self._span:
                active_dirs.append(self._folder(batch_number, watermark))
            elif batch_number in self._own_batches:
                # Expired directories from previous runs are not deleted.
                fs, expired_dir = files.resolve_hadoop_path(
                    spark, self._folder(batch_number, watermark)
                )
                fs.delete(expired_dir, True)
                self._own_batches.remove(batch_number)
        reader = spark.read.schema(calls.schema)
        buffered_calls = (
            reader.parquet(*active_dirs)
            if active_dirs
            else create_empty_df(spark, calls.schema)
        )
        return buffered_calls.where(self._needed(prev_watermark)), WatermarkUpdate(
            prev_watermark, new_watermark
        )

    def _folder(self, batch_number: int, watermark: int) -> str:
        return f"{self._path}/batch_{batch_number:010d}_{watermark}"

    def _marks(self, spark: SparkSession, batch_number: int) -> dict[int, int]:
        """Return the watermarks saved by earlier batches, keyed by batch number."""
        path_parts = (
            path.rsplit("_", 2)
            for path in files.glob_paths(spark, f"{self._path}/batch_*")
        )
        return {
            int(number): int(watermark)
            for _, number, watermark in path_parts
            if int(number) < batch_number
        }


class TimePartitionedLog:
    """A log partitioned by time bucket, with each row tagged with the ``batch_no`` that wrote it.

    A replayed batch appends its rows again, so readers must deduplicate before aggregating.
    """

    def __init__(self, path: str, schema: StructType):
        self._path = path
        self._schema = record(schema, batch_no=LONG)
        self._own_slots: set[int] = set()

    def append(self, df: DataFrame, partition_expr: Column, batch: Batch) -> None:
        """Append rows, sorted by the schema's first column so filters on it can skip Parquet pages."""
        spark = df.sparkSession
        existing_partitions = self._slots(spark)
        tagged_df = df.withColumns(
            {"batch_no": lit(batch.number), "slot": partition_expr}
        )
        rebalanced_df = conform(tagged_df, record(self._schema, slot=LONG)).hint(
            "rebalance", "slot"
        )
        writer = rebalanced_df.sortWithinPartitions("slot", self._schema.names[0]).write
        writer.mode("append").partitionBy("slot").parquet(self._path)
        self._own_slots |= self._slots(spark) - existing_partitions

    def read(
        self, spark: SparkSession, partition_filter: Callable[[int], bool]
    ) -> DataFrame:
        """Read the partitions matching ``partition_filter``, without listing files in the others."""
        paths = [
            self._folder(partition)
            for partition in self._slots(spark)
            if partition_filter(partition)
        ]
        if not paths:
            return create_empty_df(spark, self._schema)
        return spark.read.schema(self._schema).parquet(*paths)

    def forget(self, spark: SparkSession, is_expired: Callable[[int], bool]) -> None:
        """Delete expired partitions created by this instance. Partitions from previous runs are kept."""
        for partition in set(filter(is_expired, self._own_slots)):
            fs, partition_dir = files.resolve_hadoop_path(
                spark, self._folder(partition)
            )
            fs.delete(partition_dir, True)
            self._own_slots.remove(partition)

    def _folder(self, partition: int | str) -> str:
        return f"{self._path}/slot={partition}"

    def _slots(self, spark: SparkSession) -> set[int]:
        return {
            int(path.rsplit("=", 1)[1])
            for path in files.glob_paths(spark, self._folder("*"))
        }
