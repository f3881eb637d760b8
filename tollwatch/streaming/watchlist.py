"""Detect callers who continue making calls after an alert."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tollwatch.functions.times import DAY, to_micros, shift_time
from tollwatch.operators.filters import filter_not_null
from tollwatch.operators.joins import semi_join
from tollwatch.operators.ordered import with_running_aggregates
from tollwatch.schemas import (
    CALL_TIME_COL,
    CALLER_COL,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    create_empty_df,
    record,
)
from tollwatch.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    Sink,
    start,
    with_transform,
)

_CALL = record(
    msg_offset=LONG,
    xdrid=STRING,
    raw_caller_number=STRING,
    event_timestamp=TIMESTAMP,
    val_euro=DOUBLE,
)
WATCHED_CALL = record(_CALL, alert_xdrid=STRING, rule_name=STRING, alert_time=TIMESTAMP)


def join_calls_to_latest_alert(
    calls: DataFrame, alerts: DataFrame, within: timedelta = DAY
) -> DataFrame:
    """Return calls made at most ``within`` after an alert on their caller, with the latest such alert.

    This as-of join sorts calls and alerts into one timeline per caller and forward-fills the latest
    alert, avoiding a many-to-many join between a caller's calls and alerts.
    """
    valid_calls = filter_not_null(calls, CALLER_COL, CALL_TIME_COL).select(*_CALL.names)
    min_time, max_time = valid_calls.agg(
        *(unix_micros(agg_fn(CALL_TIME_COL)) for agg_fn in (F.min, F.max))
    ).first()
    if min_time is None:
        return create_empty_df(calls.sparkSession, WATCHED_CALL)

    time_bounds = (
        timestamp_micros(lit(micros))
        for micros in (min_time - to_micros(within), max_time)
    )
    alert_struct = expr(
        "struct(event_time AS alert_time, xdrid AS alert_xdrid, rule_name) AS raised"
    )
    recent_alerts = (
        filter_not_null(alerts, CALLER_COL)
        .where(col("event_time").between(*time_bounds))
        .select(CALLER_COL, col("event_time").alias(CALL_TIME_COL), alert_struct)
    )
    timeline = semi_join(valid_calls, recent_alerts.select(CALLER_COL)).unionByName(
        recent_alerts, allowMissingColumns=True
    )
    # Calls sort first on timestamp ties, so an alert matches only strictly later calls.
    tagged_df = timeline.withColumn("is_alert", isnotnull("raised"))
    return (
        with_running_aggregates(
            tagged_df,
            [CALLER_COL],
            [CALL_TIME_COL, "is_alert"],
            {"alert": (F.max, col("raised"))},
        )
        .where(
            ~col("is_alert")
            & (col(CALL_TIME_COL) <= shift_time("alert.alert_time", within))
        )
        .select(*_CALL.names, "alert.*")
        .select(*WATCHED_CALL.names)
    )


def start_watchlist(
    calls: DataFrame,
    alerts: Callable[[SparkSession], DataFrame],
    sink: Sink,
    checkpoint: str,
    *,
    within: timedelta = DAY,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Stream the calls matched by ``join_calls_to_latest_alert`` to ``sink``, including late calls.

    ``alerts`` reads the alert table. It is called for every batch to pick up new alerts.
    """

    def join_alerts(batch_df: DataFrame) -> DataFrame:
        return join_calls_to_latest_alert(
            batch_df, alerts(batch_df.sparkSession), within
        )

    return start(
        calls.select(*_CALL.names), with_transform(join_alerts, sink), checkpoint, every
    )
