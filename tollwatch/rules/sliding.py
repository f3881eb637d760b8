"""The distinct-number rule over a sliding window with no fixed alignment."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tollwatch.functions.times import MINUTE, floor_time, shift_time
from tollwatch.operators.filters import filter_not_null
from tollwatch.schemas import CALL_TIME_COL, CALLED_COL, CALLER_COL


def detect_sliding_bursts(
    calls: DataFrame, lookback: timedelta = 2 * MINUTE, more_than: int = 20
) -> DataFrame:
    """Find call times where a caller dialled over ``more_than`` distinct numbers in ``lookback``.

    The lookback window includes its end and excludes its start. To avoid comparing calls pairwise,
    time is split into buckets of length ``lookback``. Within a bucket, a number is counted until
    its last call from the previous bucket expires, and again from its first call in the current
    one. These +1 and -1 deltas are summed per timestamp, so the running sum covers at most one
    bucket's timestamps regardless of the caller's call volume.
    """

    def build_delta(timestamp: Column, change: Column, is_call: bool = False) -> Column:
        return struct(
            timestamp.alias("at"), change.alias("change"), lit(is_call).alias("is_call")
        )

    valid_calls = filter_not_null(calls, CALLER_COL, CALLED_COL, CALL_TIME_COL)
    events = array(
        struct(col(CALL_TIME_COL).alias("at"), lit(False).alias("expires")),
        struct(
            shift_time(CALL_TIME_COL, lookback).alias("at"), lit(True).alias("expires")
        ),
    )
    bounds_per_number = (
        valid_calls.select(CALLER_COL, CALLED_COL, inline(events))
        .groupBy(CALLER_COL, CALLED_COL, floor_time("at", lookback).alias("bucket"))
        .agg(
            F.min(when(~col("expires"), col("at"))).alias("first_call"),
            F.max(when(col("expires"), col("at"))).alias("expiry"),
        )
    )
    first_call = col("first_call")
    expiry = col("expiry")
    has_gap = coalesce(first_call > expiry, lit(True))
    delta_array = array(
        build_delta(when(expiry.isNotNull(), col("bucket")), lit(1)),
        build_delta(when(has_gap, expiry), lit(-1)),
        build_delta(when(has_gap, first_call), lit(1)),
    )
    deltas = filter_not_null(
        bounds_per_number.select(CALLER_COL, inline(delta_array)), "at"
    )
    call_times = valid_calls.select(
        CALLER_COL, inline(array(build_delta(col(CALL_TIME_COL), lit(0), True)))
    )
    net_deltas = (
        deltas.unionByName(call_times)
        .groupBy(CALLER_COL, "at")
        .agg(F.sum("change").alias("change"), F.max("is_call").alias("is_call"))
    )
    running_window = Window.partitionBy(CALLER_COL, floor_time("at", lookback)).orderBy(
        "at"
    )
    return (
        net_deltas.withColumn(
            "distinct_called_count", F.sum("change").over(running_window)
        )
        .where(col("is_call") & (col("distinct_called_count") > more_than))
        .select(CALLER_COL, col("at").alias("event_time"), "distinct_called_count")
    )
