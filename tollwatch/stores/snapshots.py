"""Snapshot tables that are fully replaced on each write, such as a live report."""

from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollwatch import files
from tollwatch.schemas import conform, create_empty_df


class SnapshotTable:
    """A table stored as versioned snapshots. Readers always see a complete snapshot.

    The last ``keep`` versions written by this instance are retained for in-flight reads.
    Versions from previous runs are never deleted.
    """

    def __init__(self, path: str, schema: StructType, keep: int = 12):
        self.path = path
        self.schema = schema
        self._keep = keep
        self._written: deque[str] = deque()
        self._companions: dict[str, SnapshotTable] = {}

    def companion(self, name: str, schema: StructType) -> "SnapshotTable":
        """Return a sidecar table for writer state, stored in a subdirectory hidden from readers."""
        return self._companions.setdefault(
            name, SnapshotTable(f"{self.path}/_{name}", schema)
        )

    def versions(self, spark: SparkSession) -> list[int]:
        paths = files.glob_paths(spark, f"{self.path}/version-*")
        return [int(path.rsplit("-", 1)[1]) for path in paths]

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write a snapshot as ``version`` (default: the next one), unless it already exists."""
        spark = df.sparkSession
        existing_versions = self.versions(spark)
        if version in existing_versions:
            return
        path = self._folder(
            max(existing_versions, default=-1) + 1 if version is None else version
        )
        files.create_dir_atomically(spark, path, conform(df, self.schema).write.parquet)
        self._written.append(path)
        if len(self._written) > self._keep:
            fs, oldest_path = files.resolve_hadoop_path(spark, self._written.popleft())
            fs.delete(oldest_path, True)

    def read(self, spark: SparkSession, as_of: int | None = None) -> DataFrame:
        """Return the latest snapshot (up to ``as_of``, if given), or an empty DataFrame if none."""
        versions = [v for v in self.versions(spark) if as_of is None or v <= as_of]
        if not versions:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(self._folder(max(versions)))

    def _folder(self, version: int) -> str:
        return f"{self.path}/version-{version:010d}"
