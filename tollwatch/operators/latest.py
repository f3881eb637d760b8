"""Deduplication of replayed and corrected records, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tollwatch.schemas import (
    BROKER_TIME_COL,
    INT,
    LONG,
    PARTITION_COL,
    TIMESTAMP,
    record,
)

ARRIVAL_SCHEMA = record(broker_time=TIMESTAMP, msg_partition=INT, msg_offset=LONG)


def arrival(df: DataFrame, broker_time: str = BROKER_TIME_COL) -> Column:
    """Build a struct that identifies each row's message and sorts in arrival order.

    Rows without a topic partition sort by offset. Otherwise the broker timestamp takes precedence,
    because offsets are not comparable across partitions.
    """
    partition = col(PARTITION_COL) if PARTITION_COL in df.columns else lit(None)
    timestamp = when(partition.isNotNull(), col(broker_time))
    return struct(timestamp, partition, "msg_offset").cast(ARRIVAL_SCHEMA)


def get_position_columns(df: DataFrame) -> list[str]:
    """Return the names of the message offset column and, if present, the topic partition column."""
    return (
        ["msg_offset", PARTITION_COL] if PARTITION_COL in df.columns else ["msg_offset"]
    )


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    min_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``version_cols``.

    Columns in ``min_cols`` take their minimum across all versions instead. This uses an
    aggregation, so hot keys are reduced before the shuffle and unused columns are pruned.
    """
    version = struct(*version_cols) if len(version_cols) > 1 else col(version_cols[0])
    agg_exprs = [
        (F.min(name) if name in min_cols else max_by(name, version)).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def get_latest_wide_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key using a window function.

    This is about twice as fast as ``get_latest_per_key`` when many string columns are kept. Spark
    limits each key to its first row in every task before the shuffle, so hot keys cause no skew.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, version_cols))
    return df.withColumn("age", row_number().over(window)).where("age = 1").drop("age")


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Keep the row with the highest offset for each record id. Drop calls with a null id."""
    return get_latest_per_key(
        calls.where(isnotnull("xdrid")), ["xdrid"], ["msg_offset"]
    )
