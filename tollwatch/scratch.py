"""Intermediate tables, stored in the cluster's shared checkpoint directory.

Materialized tables survive executor loss, truncate the lineage of iterative jobs and have a
known size. Only directories created by this module are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tollwatch import files

_scoped_tables: ContextVar[list["ScratchTable"] | None] = ContextVar(
    "scoped_tables", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), required outside local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tollwatch-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique shared directory that is deleted when the application exits."""
    path = f"{get_scratch_root(spark)}/tollwatch-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


class ScratchTable:
    """A DataFrame materialized as Parquet in a new scratch directory.

    ``rows`` scans the written data. ``count`` is the row count, restricted to rows matching the
    ``counting`` predicate if given. It is observed during the write, avoiding a second pass.
    """

    def __init__(self, rows: DataFrame, counting: Column | None = None):
        self._spark = rows.sparkSession
        self._folder = create_scratch_dir(self._spark, "table")
        if (scope := _scoped_tables.get()) is not None:
            scope.append(self)
        self._written = Observation()
        count_expr = F.count("*") if counting is None else count_if(counting)
        rows.observe(self._written, count_expr.alias("count")).write.mode(
            "append"
        ).parquet(self._folder)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._folder)

    @property
    def count(self) -> int:
        return self._written.get["count"]

    @property
    def size_in_bytes(self) -> int:
        return files.size_in_bytes(self._spark, self._folder)

    def drop(self) -> None:
        """Delete the table's files. Call only once ``rows`` will no longer be read."""
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that scans it."""
    return ScratchTable(rows).rows


@contextmanager
def temporary_tables() -> Iterator[list[ScratchTable]]:
    """On exit, drop the scratch tables created in the block, e.g. during one micro-batch.

    Yields the list of tracked tables. Remove a table from the list to retain it.
    """
    tables: list[ScratchTable] = []
    token = _scoped_tables.set(tables)
    try:
        yield tables
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.drop()
