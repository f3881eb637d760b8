"""Append-only Parquet tables with exactly-once batch writes."""

import uuid
from bisect import bisect_left
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollwatch import files
from tollwatch.schemas import conform, create_empty_df


class Batch(NamedTuple):
    """A micro-batch identifier that is stable across retries."""

    job: str
    number: int

    @classmethod
    def single(cls) -> "Batch":
        """Create a unique identifier for a non-streaming write."""
        return cls(uuid.uuid4().hex, 0)


@dataclass(frozen=True)
class AppendTable:
    """A table that atomically commits each non-empty batch to its own directory."""

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        spark = df.sparkSession
        batch = batch or Batch.single()
        if self.holds(spark, batch):
            # A stateful query commits its state only if the replayed batch is fully evaluated.
            df.write.format("noop").mode("append").save()
            return
        with files.staging_folder(spark, self.path) as staging_dir:
            staged_path = f"{staging_dir}/content"
            conform(df, self.schema).write.partitionBy(*self.partition_by).parquet(
                staged_path
            )
            if not spark.read.schema(self.schema).parquet(staged_path).isEmpty():
                files.rename(spark, staged_path, self._folder(batch))

    def holds(self, spark: SparkSession, batch: Batch) -> bool:
        merged = _list_batches(spark, self._merged)
        return _is_merged(batch, merged) or files.exists(spark, self._folder(batch))

    def read(self, spark: SparkSession) -> DataFrame:
        if merged := _list_batches(spark, self._merged):
            unmerged_df = self._scan(spark, self.path, self._unmerged(spark, merged))
            return self._scan(spark, self._merged, merged).union(unmerged_df)
        if not files.exists(spark, self.path):
            return create_empty_df(spark, self.schema)
        return (
            spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)
        )

    def compact(self, spark: SparkSession) -> None:
        """Merge the batches added since the last compaction into one directory per job.

        Readers then skip the original directories, which ``superseded_folders`` lists. Streams do
        not read merged directories, so for a topic, delete only batches that all consumers have
        already processed.
        """
        unmerged = self._unmerged(spark, _list_batches(spark, self._merged))
        for _, batches in groupby(unmerged, key=lambda batch: batch.job):
            if len(job_batches := list(batches)) > 1:
                df = self._scan(spark, self.path, job_batches).hint(
                    "rebalance", *self.partition_by
                )
                writer = df.write.partitionBy(*self.partition_by)
                files.create_dir_atomically(
                    spark, self._folder(job_batches[-1], self._merged), writer.parquet
                )

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List the batch directories superseded by compaction, for a retention job to delete."""
        merged = _list_batches(spark, self._merged)
        return [
            self._folder(b)
            for b in _list_batches(spark, self.path)
            if _is_merged(b, merged)
        ]

    @property
    def _merged(self) -> str:
        return f"{self.path}/_merged"

    def _unmerged(self, spark: SparkSession, merged: list[Batch]) -> list[Batch]:
        return [
            batch
            for batch in _list_batches(spark, self.path)
            if not _is_merged(batch, merged)
        ]

    def _scan(self, spark: SparkSession, root: str, batches: list[Batch]) -> DataFrame:
        if not batches:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", root)
        return reader.parquet(*(self._folder(b, root) for b in batches)).select(
            *self.schema.names
        )

    def _folder(self, batch: Batch, root: str | None = None) -> str:
        return f"{root or self.path}/batch={batch.job}-{batch.number:010d}"


def _list_batches(spark: SparkSession, root: str) -> list[Batch]:
    """List the batches under ``root``, sorted by job and batch number."""
    names = (
        path.rsplit("/batch=", 1)[1]
        for path in files.glob_paths(spark, f"{root}/batch=*")
    )
    return sorted(
        Batch(job, int(number)) for job, number in (n.rsplit("-", 1) for n in names)
    )


def _is_merged(batch: Batch, merged: list[Batch]) -> bool:
    """Return whether ``batch`` was merged. Each merged directory is named after its last batch."""
    index = bisect_left(merged, batch)
    return index < len(merged) and merged[index].job == batch.job
