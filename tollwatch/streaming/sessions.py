"""Session window detection that emits one alert per burst of calls, regardless of its duration."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    session_window,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tollwatch.functions.times import (
    HOUR,
    MINUTE,
    format_interval,
    to_micros,
    shift_time,
)
from tollwatch.operators.event_time import (
    SHIFTED_TIME_COL,
    WATERMARK_DELAY,
    get_time_shift,
    filter_after_watermark,
    with_shifted_time,
)
from tollwatch.operators.filters import filter_not_null
from tollwatch.operators.joins import join_skewed_groups
from tollwatch.rules.presets import BURST_DISTINCT_THRESHOLD
from tollwatch.schemas import (
    CALL_TIME_COL,
    CALLED_COL,
    CALLER_COL,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    record,
)
from tollwatch.stores.appended import Batch
from tollwatch.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    Sink,
    fan_out,
    start,
)
from tollwatch.streaming.state import TimePartitionedLog

LOG_PARTITION_INTERVAL = HOUR
NUM_SHARDS = 4096

SESSION = record(
    raw_caller_number=STRING,
    first_call=TIMESTAMP,
    last_call=TIMESTAMP,
    call_count=LONG,
    distinct_called_count=LONG,
    val_euro=DOUBLE,
)
_DIALS = record(
    lane=INT,
    raw_caller_number=STRING,
    raw_called_number=STRING,
    time=LONG,
    calls=LONG,
    val_euro=DOUBLE,
)


def start_session_alerts(
    calls: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    gap: timedelta = 2 * MINUTE,
    more_than: int = BURST_DISTINCT_THRESHOLD,
    delay: timedelta = WATERMARK_DELAY,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Emit each closed session with over ``more_than`` distinct called numbers to ``sink``.

    A session closes after ``gap`` of inactivity. An autodialer's session can last for days, so
    Spark's state store holds only its bounds. Calls are logged in the checkpoint directory,
    partitioned by hour and sorted by a hash of the caller. When a session with over ``more_than``
    on-time calls closes, all its metrics are computed from the matching range of the log. A late
    call is therefore counted if it falls within a session that is still open.
    """
    call_log = TimePartitionedLog(f"{checkpoint}/dials", _DIALS)
    shard = pmod(F.hash(CALLER_COL), lit(NUM_SHARDS))
    call_time = unix_micros(shift_time(SHIFTED_TIME_COL, -get_time_shift()))
    sessions = (
        filter_after_watermark(
            with_shifted_time(calls, delay=delay), isnotnull(CALLER_COL)
        )
        .groupBy(CALLER_COL, session_window(SHIFTED_TIME_COL, format_interval(gap)))
        .agg(
            F.min(call_time).alias("first"),
            F.max(call_time).alias("last"),
            count("*").alias("on_time"),
        )
        .where(col("on_time") > more_than)
        .select(CALLER_COL, "first", "last")
    )

    def log_calls(batch_df: DataFrame, batch: Batch) -> None:
        call_totals = (
            filter_not_null(batch_df, "time")
            .groupBy(shard.alias("lane"), CALLER_COL, CALLED_COL, "time")
            .agg(count("*").alias("calls"), F.sum("val_euro").alias("val_euro"))
        )
        call_log.append(call_totals, _bucket("time", LOG_PARTITION_INTERVAL), batch)

    def emit_alerts(batch_df: DataFrame, batch: Batch) -> None:
        closed_sessions = filter_not_null(batch_df, "first").select(*sessions.columns)
        partitions, shards, min_time, max_time = (
            closed_sessions.withColumn("slot", _spanned_buckets(LOG_PARTITION_INTERVAL))
            .agg(collect_set("slot"), collect_set(shard), F.min("first"), F.max("last"))
            .first()
        )
        if partitions:
            logged_calls = call_log.read(
                batch_df.sparkSession, set(partitions).__contains__
            ).where(
                f"lane IN ({', '.join(map(str, shards))}) AND time BETWEEN {min_time} AND {max_time}"
            )
            session_metrics = _aggregate_sessions(closed_sessions, logged_calls, gap)
            sink(session_metrics.where(col("distinct_called_count") > more_than), batch)

    valid_calls = filter_not_null(calls, CALLER_COL, CALL_TIME_COL)
    call_events = valid_calls.select(
        CALLER_COL, CALLED_COL, unix_micros(CALL_TIME_COL).alias("time"), "val_euro"
    )
    combined = sessions.unionByName(call_events, allowMissingColumns=True)
    return start(combined, fan_out(log_calls, emit_alerts), checkpoint, every)


def _bucket(time_col: str, width: timedelta) -> Column:
    return expr(
        f"({time_col} - pmod({time_col}, {to_micros(width)})) DIV {to_micros(width)}"
    )


def _spanned_buckets(width: timedelta) -> Column:
    return explode(sequence(_bucket("first", width), _bucket("last", width)))


def _aggregate_sessions(
    sessions: DataFrame, logged_calls: DataFrame, gap: timedelta
) -> DataFrame:
    """Compute each session's metrics from the logged calls.

    An equi-join is sufficient because a caller's sessions never share a bucket of width ``gap``.
    """
    session_buckets = sessions.withColumn("bucket", _spanned_buckets(gap))
    return (
        join_skewed_groups(
            logged_calls.withColumn("bucket", _bucket("time", gap)),
            session_buckets,
            [CALLER_COL, "bucket"],
        )
        .where("time BETWEEN first AND last")
        .dropDuplicates([*sessions.columns, CALLED_COL, "time", "batch_no"])
        .groupBy(CALLER_COL, timestamp_micros("first"), timestamp_micros("last"))
        .agg(F.sum("calls"), count_distinct(CALLED_COL), F.sum("val_euro"))
        .toDF(*SESSION.names)
    )
