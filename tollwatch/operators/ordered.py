"""Running aggregates over groups of any size.

A window function sends a whole group to one task. These operators instead range-partition the rows
into slices of roughly equal size, so a hot key spans many slices and only one partial aggregate per
slice has to be combined across them.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    spark_partition_id,
    zeroifnull,
)

from tollwatch.operators.joins import join_null_safe
from tollwatch.scratch import materialize

SLICE_COL = "slice_no"

_COMBINERS = {
    F.sum: lambda prefix, local: zeroifnull(prefix) + zeroifnull(local),
    F.max: greatest,
}


def assign_ordered_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition rows evenly and add ``slice_no``, non-decreasing along ``order_cols``.

    Ties are broken by input partition id, so even large runs of duplicates are split. Range
    boundaries are resampled on every action, so a plan that reads the result twice must
    materialize it first.
    """
    tagged = df.withColumn(SLICE_COL, spark_partition_id())
    return tagged.repartitionByRange(*order_cols, SLICE_COL).withColumn(
        SLICE_COL, spark_partition_id()
    )


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice id for per-slice windows. Hashing would send several to one task."""
    num_partitions = int(sliced.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sliced.repartitionById(num_partitions, col(SLICE_COL))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates per ``keys``, ordered by ``order_cols`` with ties in arbitrary order.

    ``aggregates`` maps each new column to ``(F.sum, value)`` or ``(F.max, value)``. Over an empty
    frame, the sum is 0 and the maximum is null. Null keys form a group, and ``keys`` may be empty.
    """
    sliced = materialize(assign_ordered_slices(df, [*keys, *order_cols]))
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        sliced.groupBy(SLICE_COL, *keys)
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        .select(
            SLICE_COL,
            *keys,
            count("*").over(preceding_slices).alias("slices_before"),
            *(
                agg_fn(col(name)).over(preceding_slices).alias(f"carried_{name}")
                for name, (agg_fn, _) in aggregates.items()
            ),
        )
        .where("slices_before > 0")
    )
    within_slice = (
        Window.partitionBy(SLICE_COL, *keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    # Only a slice's first key can span earlier slices, so at most one row per slice is broadcast.
    joined = join_null_safe(
        repartition_by_slice(sliced), broadcast(prefix_aggs), [SLICE_COL, *keys], "left"
    )
    return joined.select(
        *df.columns,
        *(
            _COMBINERS[agg_fn](
                col(f"carried_{name}"), agg_fn(value).over(within_slice)
            ).alias(name)
            for name, (agg_fn, value) in aggregates.items()
        ),
    )
