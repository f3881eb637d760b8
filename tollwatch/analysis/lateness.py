"""Analysis of ingestion lag, late data dropped by watermarks, and traffic gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lead,
    lit,
    struct,
    unix_micros,
    unix_millis,
    when,
    zeroifnull,
)

from tollwatch.functions.times import (
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    shift_time,
    utc_day,
)
from tollwatch.operators.event_time import WATERMARK_DELAY
from tollwatch.operators.filters import filter_not_null
from tollwatch.operators.latest import get_latest_per_key
from tollwatch.operators.ordered import with_running_aggregates
from tollwatch.operators.percentiles import (
    nearest_rank_percentile,
    rank_distinct_values,
)
from tollwatch.rules.presets import BURST_DISTINCT_THRESHOLD, BURST_WINDOW
from tollwatch.schemas import BROKER_TIME_COL, CALL_TIME_COL, CALLED_COL, CALLER_COL
from tollwatch.scratch import materialize


def find_late_calls(
    calls: DataFrame,
    window_size: timedelta = BURST_WINDOW,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return calls that arrive after their window closes, assuming the watermark advances per record.

    This is the worst case. A streaming job advances it between micro-batches, so it drops at most these.
    """
    output_cols = ["msg_offset", "xdrid", CALLER_COL, "carrier_in", CALL_TIME_COL]
    return (
        _with_event_time_progress(calls.select(*output_cols), window_size)
        .select(
            *output_cols,
            "window_end",
            shift_time("latest_seen", -watermark_delay).alias("watermark_time"),
        )
        .where("window_end <= watermark_time")
        .distinct()
    )


def sweep_watermark_delays(
    calls: DataFrame,
    delays: Sequence[int] = (0, 5, 30, 120, 600, 3600, 86400),
    window_size: timedelta = BURST_WINDOW,
    more_than: int = BURST_DISTINCT_THRESHOLD,
) -> DataFrame:
    """Count worst-case dropped calls and lost alerts for each watermark delay, given in seconds."""
    arrivals = calls.select(
        "msg_offset", CALLER_COL, CALLED_COL, CALL_TIME_COL
    ).distinct()
    lateness_micros = unix_micros("latest_seen") - unix_micros("window_end")
    is_on_time = {delay: col("overdue") < to_micros(delay * SECOND) for delay in delays}
    dropped_cols = {delay: f"dropped_{delay}" for delay in delays}
    number_stats = (
        _with_event_time_progress(arrivals, window_size)
        .withColumn("overdue", lateness_micros)
        .groupBy(CALLER_COL, "window_end", CALLED_COL)
        .agg(
            count("*").alias("calls"),
            *(
                count_if(~is_on_time[delay]).alias(dropped_cols[delay])
                for delay in delays
            ),
            F.min("overdue").alias("overdue"),
        )
    )
    has_both_numbers = isnotnull(CALLER_COL) & isnotnull(CALLED_COL)
    window_stats = number_stats.groupBy(CALLER_COL, "window_end").agg(
        *(F.sum(name).alias(name) for name in ("calls", *dropped_cols.values())),
        (count_if(has_both_numbers) > more_than).alias("flagged"),
        *(
            (count_if(has_both_numbers & is_on_time[d]) > more_than).alias(
                f"flagged_{d}"
            )
            for d in delays
        ),
    )

    def summarize_delay(delay: int) -> Column:
        dropped_count = zeroifnull(F.sum(dropped_cols[delay]))
        alert_count = count_if(f"flagged_{delay}")
        return struct(
            lit(delay).alias("delay_seconds"),
            dropped_count.alias("dropped_count"),
            (zeroifnull(F.sum("calls")) - dropped_count).alias("kept_count"),
            alert_count.alias("alert_count"),
            (count_if("flagged") - alert_count).alias("lost_alert_count"),
        )

    return window_stats.agg(array(*map(summarize_delay, delays)).alias("all")).select(
        inline("all")
    )


def compute_lag_percentiles(
    calls: DataFrame, lag_threshold: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Compute exact percentiles of call-to-broker lag per inbound carrier and UTC arrival day."""
    group_cols = ["carrier_in", "arrival_day"]
    lags = filter_not_null(calls, CALL_TIME_COL).select(
        "msg_offset",
        "carrier_in",
        utc_day(BROKER_TIME_COL).alias("arrival_day"),
        (unix_millis(BROKER_TIME_COL) - unix_millis(CALL_TIME_COL)).alias("lag"),
    )
    delayed_count = when(
        col("lag") > to_micros(lag_threshold) // 1000, col("copies")
    ).otherwise(0)
    return (
        rank_distinct_values(lags.distinct(), group_cols, "lag")
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("call_count"),
            *(
                nearest_rank_percentile("lag", percent).alias(f"p{percent}_ms")
                for percent in (50, 95, 99)
            ),
            F.max("lag").alias("max_ms"),
            F.sum(delayed_count).alias("delayed_count"),
        )
    )


def find_traffic_gaps(calls: DataFrame, suspect_threshold: float = 20) -> DataFrame:
    """Return the most significant gap (whole minutes with no calls) per inbound carrier and UTC day.

    Gaps are ranked by ``expected_calls``, the carrier's usual share of all traffic during the gap,
    so low-traffic periods rank low. Gaps with at least ``suspect_threshold`` expected calls are flagged
    as unlikely to be random. ``silent_until`` is null if the gap lasts to the end of the data.
    """
    carrier_counts = materialize(
        filter_not_null(calls, "carrier_in")
        .groupBy("carrier_in", floor_time(BROKER_TIME_COL, MINUTE).alias("minute"))
        .agg(count("*").alias("own_calls"))
    )
    total_calls = carrier_counts.select(F.sum("own_calls")).scalar()
    network_counts = carrier_counts.groupBy("minute").agg(
        F.sum("own_calls").alias("calls")
    )
    running_counts = with_running_aggregates(
        network_counts, [], ["minute"], {"so_far": (F.sum, col("calls"))}
    )

    # Each carrier has one row per minute, so partition size does not depend on call volume.
    carrier_window = Window.partitionBy("carrier_in")
    ordered_window = carrier_window.orderBy("minute")
    count_at_gap_end = lead(col("so_far") - col("calls")).over(ordered_window)
    calls_during_gap = (coalesce(count_at_gap_end, total_calls) - col("so_far")).cast(
        "double"
    )
    gaps = (
        carrier_counts.join(running_counts, "minute")
        .select(
            "carrier_in",
            utc_day("minute").alias("arrival_day"),
            shift_time("minute", MINUTE).alias("silent_from"),
            lead("minute").over(ordered_window).alias("silent_until"),
            (
                calls_during_gap * F.sum("own_calls").over(carrier_window) / total_calls
            ).alias("expected_calls"),
        )
        .where("expected_calls > 0")
    )
    top_gaps = get_latest_per_key(
        gaps, ["carrier_in", "arrival_day"], ["expected_calls", "silent_from"]
    )
    return top_gaps.withColumn("is_suspect", col("expected_calls") >= suspect_threshold)


def _with_event_time_progress(calls: DataFrame, window_size: timedelta) -> DataFrame:
    """Add ``window_end`` and ``latest_seen``, the running maximum call time in offset order."""
    aggregates = {"latest_seen": (F.max, col(CALL_TIME_COL))}
    arrivals = with_running_aggregates(
        filter_not_null(calls, CALL_TIME_COL), [], ["msg_offset"], aggregates
    )
    return arrivals.withColumn(
        "window_end", shift_time(floor_time(CALL_TIME_COL, window_size), window_size)
    )
