"""Replay landed historical data in arrival order, for backfills and what-if runs."""

import math
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tollwatch import files
from tollwatch.functions.times import utc_day
from tollwatch.scratch import create_scratch_dir
from tollwatch.session import default_settings
from tollwatch.sources.tables import stream_parquet

# Let each task write up to this many daily partitions concurrently, avoiding a sort and spill.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Small row groups limit each open writer's buffer and allow fine-grained input splits.
_ROW_GROUP_BYTES = 4 * 2**20


def split_by_offset(df: DataFrame, num_splits: int) -> Iterator[DataFrame]:
    """Split ``df`` into up to ``num_splits`` consecutive ``msg_offset`` ranges.

    Each split is a range filter, so scans can use data skipping.
    """
    min_offset, max_offset = df.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    if min_offset is None:
        return
    stride = (max_offset - min_offset) // num_splits + 1
    for start in range(min_offset, max_offset + 1, stride):
        yield df.where(
            col("msg_offset").between(start, min(start + stride - 1, max_offset))
        )


class DailyReplayFeed:
    """Replays historical data into ``folder``, one UTC day of ``arrival_col`` at a time."""

    def __init__(self, history: DataFrame, arrival_col: str):
        self._spark = history.sparkSession
        self._schema = history.schema
        scratch_dir = create_scratch_dir(self._spark, "deliveries")
        self._waiting = f"{scratch_dir}/waiting"
        self.folder = f"{scratch_dir}/delivered"
        dated_df = history.withColumn("delivery", utc_day(arrival_col))
        writer = dated_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        with default_settings(self._spark, _CONCURRENT_WRITER_SETTINGS):
            writer.partitionBy("delivery").parquet(self._waiting)
        files.ensure_exists(self._spark, self.folder)
        self.days = [
            date.fromisoformat(path.rsplit("=", 1)[1])
            for path in files.glob_paths(self._spark, f"{self._waiting}/delivery=*")
        ]

    def stream(self) -> DataFrame:
        return stream_parquet(self._spark, self.folder, self._schema)

    def deliver(self, day: date) -> DataFrame:
        """Move the partition for one of ``days`` into the stream's input and return its rows."""
        target_dir = f"{self.folder}/{day}"
        files.rename(self._spark, f"{self._waiting}/delivery={day}", target_dir)
        return self._spark.read.schema(self._schema).parquet(target_dir)


def replay_feeds(feeds: Sequence[DailyReplayFeed], num_batches: int) -> Iterator[date]:
    """Replay the feeds together in date order, in up to ``num_batches`` batches of days.

    Yields the last day of each batch once the batch has been delivered.
    """
    days = sorted({day for feed in feeds for day in feed.days})
    days_per_batch = math.ceil(len(days) / num_batches)
    for day_number, day in enumerate(days, start=1):
        for feed in feeds:
            if day in feed.days:
                feed.deliver(day)
        if day_number % days_per_batch == 0 or day_number == len(days):
            yield day
