"""Forecast hourly traffic per inbound carrier, as a baseline to detect spikes and feed outages."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from tollwatch.functions.times import EPOCH, HOUR, floor_time, utc_midnight
from tollwatch.operators.filters import filter_not_null
from tollwatch.schemas import CALL_TIME_COL
from tollwatch.scratch import materialize


def forecast_hourly_calls(
    calls: DataFrame, day: date, history_days: int = 7
) -> DataFrame:
    """Return forecast and actual call counts per carrier and UTC hour of ``day``.

    The forecast averages two estimates from the previous ``history_days``: the carrier's own median
    for that hour, and its share of the network-wide median. Medians are robust to past spikes, and
    the network estimate reduces variance for low-volume carriers.
    """
    first_hour = (utc_midnight(day) - EPOCH) // HOUR
    hour_offset = (unix_seconds(floor_time(CALL_TIME_COL, HOUR)) / 3600).cast(
        "long"
    ) - first_hour
    counts = materialize(
        filter_not_null(calls, "carrier_in", CALL_TIME_COL)
        .groupBy(
            "carrier_in",
            floor(hour_offset / 24).alias("day"),
            pmod(hour_offset, lit(24)).alias("hour"),
        )
        .agg(F.count("*").alias("calls"))
    )
    recent_calls = when(col("day").between(-history_days, -1), col("calls"))
    median_calls = _median_over_days(recent_calls, history_days)

    carrier_stats = counts.groupBy("carrier_in", "hour").agg(
        median_calls.alias("own_typical"),
        F.sum(when(col("day") == 0, col("calls"))).alias("actual_count"),
    )
    network_counts = counts.groupBy("day", "hour").agg(F.sum("calls").alias("calls"))
    network_medians = network_counts.groupBy("hour").agg(
        median_calls.alias("network_typical")
    )
    total_recent_calls = counts.select(F.sum(recent_calls)).scalar()
    carrier_shares = (
        counts.where("day < 0")
        .groupBy("carrier_in")
        .agg(F.sum(recent_calls).alias("recent_calls"))
        .withColumn("share", try_divide("recent_calls", total_recent_calls))
    )
    pooled_estimate = zeroifnull(col("share") * col("network_typical"))
    return (
        carrier_shares.withColumn(
            "hour", explode(sequence(lit(0).cast("long"), lit(23)))
        )
        .join(carrier_stats, ["carrier_in", "hour"], "left")
        # Safe to broadcast: there is at most one row for each of the 24 hours.
        .join(broadcast(network_medians), "hour", "left")
        .select(
            "carrier_in",
            timestamp_seconds((col("hour") + first_hour) * 3600).alias("hour_start"),
            zeroifnull("actual_count").alias("actual_count"),
            ((zeroifnull("own_typical") + pooled_estimate) / 2).alias("forecast_count"),
        )
    )


def _median_over_days(count: Column, days: int) -> Column:
    """Aggregate daily counts (at most one per day) to their median, treating missing days as 0."""
    descending = sort_array(collect_list(count), asc=False)
    middle = (
        zeroifnull(get(descending, index)) for index in ((days - 1) // 2, days // 2)
    )
    return sum(middle) / 2
