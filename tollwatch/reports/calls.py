"""Time-series panels for calls, including empty buckets."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_seconds,
    zeroifnull,
)

from tollwatch.functions.times import (
    EPOCH,
    HOME_ZONE,
    MINUTE,
    as_utc,
    floor_time,
    local_day,
    local_midnight,
    to_micros,
)
from tollwatch.operators.filters import filter_not_null, filter_time_range
from tollwatch.operators.ranking import get_top_per_group
from tollwatch.schemas import (
    CALL_TIME_COL,
    DOUBLE,
    INGEST_TIME_COL,
    LONG,
    TIMESTAMP,
    record,
)
from tollwatch.scratch import ScratchTable, materialize

# Supported chart bucket intervals in minutes, from one minute to thirty days.
BUCKET_INTERVALS_MINUTES = (1, 5, 10, 30, 60, 180, 360, 720, 1440, 10080, 43200)

SUMMARY_SCHEMA = record(
    bucket_start=TIMESTAMP,
    total_value=DOUBLE,
    avg_value=DOUBLE,
    total_duration=LONG,
    avg_duration=DOUBLE,
    call_count=LONG,
)
_TOTAL_COLUMNS = ["call_count", "total_value", "total_duration"]


@dataclass(frozen=True)
class TimeAxis:
    """A chart's inclusive time range, split into epoch-aligned buckets of ``time_col``."""

    start: datetime
    end: datetime
    interval: timedelta
    time_col: str = INGEST_TIME_COL

    @classmethod
    def fitting(
        cls,
        start: datetime,
        end: datetime,
        max_points: int = 1000,
        time_col: str = INGEST_TIME_COL,
    ) -> "TimeAxis":
        """Return the axis with the smallest interval that yields at most ``max_points`` buckets.

        Falls back to the largest supported interval if none fits.
        """
        axes = [
            cls(start, end, minutes * MINUTE, time_col)
            for minutes in BUCKET_INTERVALS_MINUTES
        ]
        return next(
            (axis for axis in axes if len(axis.buckets) <= max_points), axes[-1]
        )

    @property
    def buckets(self) -> range:
        """The bucket indices, relative to the epoch."""
        first, last = (
            (as_utc(bound) - EPOCH) // self.interval for bound in (self.start, self.end)
        )
        return range(first, last + 1)

    def start_of(self, bucket_index: Column) -> Column:
        return timestamp_micros(
            bucket_index.cast("long") * to_micros(self.interval)
        ).alias("bucket_start")

    def place(self, calls: DataFrame) -> DataFrame:
        """Filter calls to the time range and add a ``bucket_start`` column."""
        calls_in_range = filter_time_range(calls, self.time_col, self.start, self.end)
        return calls_in_range.withColumn(
            "bucket_start", floor_time(self.time_col, self.interval)
        )


def summary_columns() -> list[Column]:
    """Return aggregates for total and mean value and duration (ignoring nulls), and call count."""
    return [
        zeroifnull(F.sum("val_euro")).alias("total_value"),
        avg("val_euro").alias("avg_value"),
        zeroifnull(F.sum("duration")).alias("total_duration"),
        avg("duration").alias("avg_duration"),
        count("*").alias("call_count"),
    ]


def build_histogram(calls: DataFrame, axis: TimeAxis, *aggregates: Column) -> DataFrame:
    """Aggregate calls into one row per axis bucket, with null aggregates for empty buckets."""
    buckets = calls.sparkSession.range(axis.buckets.start, axis.buckets.stop)
    aggregated = axis.place(calls).groupBy("bucket_start").agg(*aggregates)
    return buckets.select(axis.start_of(col("id"))).join(
        aggregated, "bucket_start", "left"
    )


def summary(calls: DataFrame, axis: TimeAxis) -> DataFrame:
    """Compute ``summary_columns`` per bucket. Empty buckets have zero totals and null means."""
    return build_histogram(calls, axis, *summary_columns()).fillna(0, _TOTAL_COLUMNS)


def value_and_duration(calls: DataFrame, axis: TimeAxis) -> DataFrame:
    """Return the total value and total duration per bucket."""
    return summary(calls, axis).select("bucket_start", "total_value", "total_duration")


def sum_value_by_top_groups(
    calls: DataFrame,
    group_col: str,
    axis: TimeAxis,
    k: int = 10,
    names_from: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` non-null ``group_col`` groups per bucket, with their total value.

    Groups are ranked by call count and then by name, never by value. If ``names_from`` is given,
    buckets with fewer than ``k`` groups are padded with its group names at a count of 0. It is
    only read if a bucket needs padding.
    """

    def rank_groups(totals: DataFrame) -> DataFrame:
        ranked = get_top_per_group(totals, "bucket_start", group_col, "call_count", k)
        return ranked.select(
            "bucket_start", "place", group_col, "call_count", "total_value"
        )

    bucketed_calls = filter_not_null(axis.place(calls), group_col)
    top_groups = ScratchTable(
        rank_groups(
            bucketed_calls.groupBy("bucket_start", group_col).agg(*summary_columns())
        )
    )
    if names_from is None or top_groups.count == k * len(axis.buckets):
        return top_groups.rows

    # Zero-count groups are ranked by name alone, so only the first k can appear in the result.
    names = (
        filter_not_null(names_from, group_col)
        .select(group_col)
        .distinct()
        .orderBy(group_col)
        .limit(k)
    )
    buckets = explode(sequence(lit(axis.buckets[0]), lit(axis.buckets[-1])))
    zero_count_groups = names.withColumn("bucket", buckets).select(
        axis.start_of(col("bucket")), group_col
    )
    return rank_groups(
        top_groups.rows.unionByName(zero_count_groups, allowMissingColumns=True)
        .groupBy("bucket_start", group_col)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("call_count", "total_value")
            )
        )
    )


def traffic_by_local_day(calls: DataFrame, zone: str = HOME_ZONE) -> DataFrame:
    """Return totals per calendar day in ``zone``, from the first call date to the last.

    ``day_hours`` is the length of the day, which differs from 24 on DST transitions.
    """
    dated_calls = filter_not_null(calls, CALL_TIME_COL).withColumn(
        "local_day", local_day(CALL_TIME_COL, zone)
    )
    daily_totals = materialize(dated_calls.groupBy("local_day").agg(*summary_columns()))
    date_spine = daily_totals.agg(
        sequence(F.min("local_day"), F.max("local_day")).alias("days")
    ).select(explode("days").alias("local_day"))
    start, end = (local_midnight(date_add("local_day", n), zone) for n in (0, 1))
    hours = ((unix_seconds(end) - unix_seconds(start)) / 3600).cast("int")
    return (
        date_spine.join(daily_totals, "local_day", "left")
        .select(
            "local_day",
            start.alias("day_start"),
            hours.alias("day_hours"),
            *_TOTAL_COLUMNS
        )
        .fillna(0, _TOTAL_COLUMNS)
    )


def traffic_history(calls: DataFrame, max_points: int = 1000) -> DataFrame:
    """Return call count and value over the full history, in buckets sized to fit ``max_points``.

    Calls are scanned once and pre-aggregated per minute. Those totals determine the bucket
    interval and are then rolled up to it.
    """
    minute_totals = materialize(
        filter_not_null(calls, CALL_TIME_COL)
        .groupBy(floor_time(CALL_TIME_COL, MINUTE).alias("minute"))
        .agg(count("*").alias("call_count"), F.sum("val_euro").alias("total_value"))
    )
    time_bounds = minute_totals.agg(
        *(unix_seconds(agg_func("minute")) for agg_func in (F.min, F.max))
    ).first()
    start, end = (
        EPOCH + timedelta(seconds=epoch_seconds or 0) for epoch_seconds in time_bounds
    )
    axis = TimeAxis.fitting(start, end, max_points, time_col="minute")
    total_cols = ["call_count", "total_value"]
    series = build_histogram(
        minute_totals, axis, *(F.sum(name).alias(name) for name in total_cols)
    ).select(
        "bucket_start",
        lit(axis.interval // MINUTE).alias("interval_minutes"),
        *total_cols
    )
    return series.fillna(0, total_cols).where(lit(time_bounds[0] is not None))
