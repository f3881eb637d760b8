"""Caller behaviour analysis: daily profiles, call concurrency and sequential dialling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lead,
    length,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tollwatch.functions.times import (
    MINUTE,
    floor_time,
    local_hour,
    shift_time,
    utc_day,
)
from tollwatch.operators.filters import filter_not_null
from tollwatch.operators.latest import deduplicate_calls
from tollwatch.operators.ordered import (
    SLICE_COL,
    assign_ordered_slices,
    repartition_by_slice,
)
from tollwatch.rules.presets import BURST_WINDOW
from tollwatch.schemas import (
    CALL_TIME_COL,
    CALLED_COL,
    CALLER_COL,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    record,
)
from tollwatch.scratch import materialize

DAILY_PROFILE_SCHEMA = record(
    raw_caller_number=STRING,
    call_day=DATE,
    call_count=LONG,
    distinct_called_count=LONG,
    country_count=LONG,
    total_value=DOUBLE,
    total_duration=LONG,
    short_count=LONG,
    night_count=LONG,
    peak_distinct_called=LONG,
)


def is_short_call() -> Column:
    """Match calls of at most five seconds, which suggest a probe or one-ring call, not a conversation."""
    return col("duration").between(0, 5)


def is_night_call() -> Column:
    """Match calls that start between 00:00 and 06:00 in the home time zone."""
    return local_hour(CALL_TIME_COL) < 6


def daily_profiles(calls: DataFrame) -> DataFrame:
    """Aggregate deduplicated calls into one profile per caller and UTC day."""
    group_cols = [CALLER_COL, "call_day"]
    deduped = materialize(
        filter_not_null(deduplicate_calls(calls), CALLER_COL, CALL_TIME_COL).select(
            CALLER_COL,
            utc_day(CALL_TIME_COL).alias("call_day"),
            CALL_TIME_COL,
            CALLED_COL,
            "paese_destinazione",
            "val_euro",
            "duration",
        )
    )
    daily_totals = deduped.groupBy(*group_cols).agg(
        count("*").alias("call_count"),
        count_distinct("paese_destinazione").alias("country_count"),
        zeroifnull(F.sum("val_euro")).alias("total_value"),
        zeroifnull(F.sum("duration")).alias("total_duration"),
        count_if(is_short_call()).alias("short_count"),
        count_if(is_night_call()).alias("night_count"),
    )
    # Each collected set holds at most one day of windows. Only its first element adds to the daily count.
    distinct_counts = (
        filter_not_null(deduped, CALLED_COL)
        .groupBy(*group_cols, CALLED_COL)
        .agg(collect_set(floor_time(CALL_TIME_COL, BURST_WINDOW)).alias("windows"))
        .select(*group_cols, posexplode("windows").alias("position", "window_start"))
        .groupBy(*group_cols, "window_start")
        .agg(count("*").alias("numbers"), count_if(col("position") == 0).alias("new"))
        .groupBy(*group_cols)
        .agg(
            F.sum("new").alias("distinct_called_count"),
            F.max("numbers").alias("peak_distinct_called"),
        )
    )
    return (
        daily_totals.join(distinct_counts, group_cols, "left")
        .fillna(0)
        .select(*DAILY_PROFILE_SCHEMA.names)
    )


def find_concurrency_peaks(calls: DataFrame, more_than: int = 3) -> DataFrame:
    """Return callers whose concurrent calls exceed ``more_than``, with the time they first peak.

    Uses a sweep line: +1 per call start and -1 per call end, with ends first on ties. Each timeline
    slice yields a net change and a local peak, which are combined per caller with a prefix sum.
    """
    start_micros = unix_micros(CALL_TIME_COL)
    end_micros = start_micros + col("duration").cast("long") * 1_000_000
    events = array(
        struct(start_micros.alias("at"), lit(1).alias("change")),
        struct(end_micros.alias("at"), lit(-1).alias("change")),
    )
    valid_calls = filter_not_null(
        deduplicate_calls(calls), CALLER_COL, CALL_TIME_COL
    ).where("duration > 0")
    timeline = assign_ordered_slices(
        valid_calls.select(CALLER_COL, inline(events)), [CALLER_COL, "at", "change"]
    )

    slice_window = Window.partitionBy(CALLER_COL, SLICE_COL).orderBy("at")
    peak = F.max(struct("level", (-col("at")).alias("earliness"))).alias("peak")
    slice_stats = (
        repartition_by_slice(timeline)
        .withColumn("level", F.sum("change").over(slice_window))
        .groupBy(CALLER_COL, SLICE_COL)
        .agg(
            peak,
            F.sum("change").alias("net"),
            count_if(col("change") > 0).alias("starts"),
        )
    )
    prefix_sum = F.sum("net").over(
        Window.partitionBy(CALLER_COL).orderBy(SLICE_COL)
    ) - col("net")
    return (
        slice_stats.withColumns(
            {"level": prefix_sum + col("peak.level"), "at": -col("peak.earliness")}
        )
        .groupBy(CALLER_COL)
        .agg(peak, F.sum("starts").alias("call_count"))
        .select(
            CALLER_COL,
            col("peak.level").alias("peak_calls"),
            timestamp_micros(-col("peak.earliness")).alias("peak_time"),
            "call_count",
        )
        .where(col("peak_calls") > more_than)
    )


def find_sequential_runs(
    calls: DataFrame, min_length: int = 5, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return runs of successive calls in which a caller dials consecutive numbers.

    The first pass finds runs within each slice of a caller's calls. Only runs at a slice boundary
    can continue into the next slice, so the second pass merges at most two runs per slice.
    """
    numeric_calls = (
        filter_not_null(calls, CALLER_COL, CALL_TIME_COL)
        .where(col(CALLED_COL).rlike(r"\A[0-9]{1,18}\z"))
        .select(
            CALLER_COL,
            col(CALL_TIME_COL).alias("first_call"),
            col(CALLED_COL).alias("first_number"),
        )
        .distinct()
    )
    single_call_runs = repartition_by_slice(
        assign_ordered_slices(numeric_calls, numeric_calls.columns)
    ).withColumns(
        {
            "last_call": col("first_call"),
            "last_number": col("first_number"),
            "run_length": lit(1).cast("long"),
        }
    )
    meets_min_length = col("run_length") >= min_length
    slice_runs = _merge_adjacent_runs(
        single_call_runs, [CALLER_COL, SLICE_COL], max_gap
    ).where(col("at_edge") | meets_min_length)
    interior_run_key = when(~col("at_edge"), struct("first_call", "first_number"))
    runs = _merge_adjacent_runs(
        slice_runs.withColumn("finished", interior_run_key),
        [CALLER_COL, "finished"],
        max_gap,
    )
    return runs.where(meets_min_length).drop("finished", "at_edge")


def _merge_adjacent_runs(
    runs: DataFrame, group_cols: list[str], max_gap: timedelta
) -> DataFrame:
    """Merge each run into the previous one in its group if it continues the sequence within ``max_gap``."""
    run_window = Window.partitionBy(*group_cols).orderBy("first_call", "first_number")
    prev_number, prev_call_time, prev_slice = (
        lag(name).over(run_window) for name in ("last_number", "last_call", SLICE_COL)
    )
    is_same_run = (
        (length("first_number") == length(prev_number))
        & (col("first_number").cast("long") == prev_number.cast("long") + 1)
        & (col("first_call") <= shift_time(prev_call_time, max_gap))
    )
    if SLICE_COL not in group_cols:
        # Don't merge the two boundary runs of the same slice: other runs may lie between them.
        is_same_run &= prev_slice != col(SLICE_COL)
    is_boundary = prev_call_time.isNull() | lead("first_call").over(run_window).isNull()
    return (
        runs.withColumns(
            {"opens": when(is_same_run, 0).otherwise(1), "at_edge": is_boundary}
        )
        .withColumn("run_no", F.sum("opens").over(run_window))
        .groupBy(*group_cols, "run_no")
        .agg(
            F.min("first_call").alias("first_call"),
            F.max("last_call").alias("last_call"),
            F.min("first_number").alias("first_number"),
            F.max("last_number").alias("last_number"),
            F.sum("run_length").alias("run_length"),
            F.max("at_edge").alias("at_edge"),
        )
        .drop("run_no")
    )
