"""Scratch output tables for plans whose job accepts a generic sink."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tollwatch.scratch import create_scratch_dir
from tollwatch.stores.appended import AppendTable
from tollwatch.streaming.runner import start


def written(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new table and read it back."""
    table = AppendTable(
        create_scratch_dir(df.sparkSession, label), df.schema, partition_by
    )
    table.append(df)
    return table.read(df.sparkSession)


def run_and_read_output(
    spark: SparkSession,
    start_query: Callable[..., StreamingQuery],
    schema: StructType,
    label: str,
) -> DataFrame:
    """Run ``start_query(sink, checkpoint)`` on all available input and read its new output table."""
    work_dir = create_scratch_dir(spark, label)
    table = AppendTable(f"{work_dir}/output", schema)
    start_query(table.append, f"{work_dir}/checkpoint", every=None).awaitTermination()
    return table.read(spark)


def drain_stream(stream: DataFrame, label: str) -> DataFrame:
    """Run ``stream`` on all available input and return its output as a batch DataFrame."""
    return run_and_read_output(
        stream.sparkSession, partial(start, stream), stream.schema, label
    )
