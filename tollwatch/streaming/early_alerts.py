"""High-frequency calling alerts, emitted as soon as a call crosses the threshold."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tollwatch.functions.times import floor_time, to_micros
from tollwatch.operators.event_time import WATERMARK_DELAY
from tollwatch.operators.filters import filter_not_null
from tollwatch.operators.joins import semi_join
from tollwatch.operators.latest import arrival
from tollwatch.rules.presets import BURST_DISTINCT_THRESHOLD, BURST_WINDOW
from tollwatch.schemas import (
    BROKER_TIME_COL,
    CALL_TIME_COL,
    CALLED_COL,
    CALLER_COL,
    LONG,
    STRING,
    TIMESTAMP,
    record,
)
from tollwatch.scratch import materialize
from tollwatch.stores.appended import Batch
from tollwatch.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    Sink,
    fan_out,
    start,
)
from tollwatch.streaming.state import TimePartitionedLog, Watermark

EARLY_ALERT = record(
    raw_caller_number=STRING,
    window_start=TIMESTAMP,
    msg_offset=LONG,
    xdrid=STRING,
    raw_called_number=STRING,
    detected_at=TIMESTAMP,
)
_FIRST_DIAL = record(
    raw_caller_number=STRING, window_start=TIMESTAMP, raw_called_number=STRING
)


def start_early_alerts(
    calls: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    size: timedelta = BURST_WINDOW,
    more_than: int = BURST_DISTINCT_THRESHOLD,
    delay: timedelta = WATERMARK_DELAY,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Emit one alert per caller and window to ``sink``, in the batch that crosses the threshold.

    The state is a log in the checkpoint directory with the first ``more_than + 1`` distinct called
    numbers per caller and open window. Each batch ranks only the callers it contains and appends
    their new numbers. A per-key stateful function would shuffle all calls from a high-volume caller
    to one task; here each task reduces them to those first few before the shuffle, avoiding skew.
    """
    watermark = Watermark(f"{checkpoint}/watermark", delay)
    state_log = TimePartitionedLog(f"{checkpoint}/open_windows", _FIRST_DIAL)
    group_keys = [CALLER_COL, "window_start"]
    window_end = unix_micros("window_start") + to_micros(size)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        batch_watermark = watermark.advance(batch_df, batch)
        first_dials = materialize(
            batch_df.where(window_end > batch_watermark.before)
            .groupBy(*group_keys, CALLED_COL)
            .agg(F.min("dial").alias("dial"))
        )
        state_df = state_log.read(spark, lambda end: end > batch_watermark.before)
        prior_dials = semi_join(
            state_df.where(col("batch_no") < batch.number),
            first_dials.select(*group_keys),
        )

        arrival_order = Window.partitionBy(*group_keys).orderBy("is_new", "dial")
        ranked_new_dials = materialize(
            first_dials.unionByName(prior_dials, allowMissingColumns=True)
            .groupBy(*group_keys, CALLED_COL)
            .agg((count("batch_no") == 0).alias("is_new"), F.min("dial").alias("dial"))
            .withColumn("number_no", row_number().over(arrival_order))
            .where(col("is_new") & (col("number_no") <= more_than + 1))
        )
        alerts = ranked_new_dials.where(col("number_no") == more_than + 1).select(
            *group_keys,
            "dial.arrival.msg_offset",
            "dial.xdrid",
            CALLED_COL,
            "dial.detected_at",
        )
        sink(alerts, batch)
        state_log.append(
            ranked_new_dials.where(window_end > batch_watermark.after),
            window_end,
            batch,
        )
        state_log.forget(spark, lambda end: end <= batch_watermark.before)

    detected_at = col(BROKER_TIME_COL).alias("detected_at")
    dials = filter_not_null(calls, CALLER_COL, CALLED_COL, CALL_TIME_COL).select(
        CALLER_COL,
        floor_time(CALL_TIME_COL, size).alias("window_start"),
        CALLED_COL,
        CALL_TIME_COL,
        struct(arrival(calls).alias("arrival"), "xdrid", detected_at).alias("dial"),
    )
    return start(dials, fan_out(process_batch), checkpoint, every)
