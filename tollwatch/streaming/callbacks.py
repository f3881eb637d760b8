"""One-ring (Wangiri) fraud detection: very short calls that lure victims into calling back."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    unix_micros,
    when,
)

from tollwatch.functions.times import MINUTE, floor_time, to_micros, shift_time
from tollwatch.operators.event_time import (
    SHIFTED_TIME_COL,
    WATERMARK_DELAY,
    get_time_shift,
    filter_after_watermark,
    with_shifted_time,
)
from tollwatch.operators.joins import BloomFilter
from tollwatch.operators.latest import get_position_columns
from tollwatch.schemas import (
    CALL_TIME_COL,
    CALLED_COL,
    CALLER_COL,
    DOUBLE,
    LONG,
    PARTITION_COL,
    STRING,
    TIMESTAMP,
    record,
)
from tollwatch.scratch import ScratchTable, materialize
from tollwatch.stores.appended import Batch
from tollwatch.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    Job,
    Sink,
    record_late_calls,
    start,
)
from tollwatch.streaming.state import CallBuffer

DEDUP_SALT_BUCKETS = 256
CALLBACK_SCHEMA = record(
    ring_offset=LONG,
    callback_offset=LONG,
    suspect_number=STRING,
    victim_number=STRING,
    ring_time=TIMESTAMP,
    callback_time=TIMESTAMP,
    callback_value=DOUBLE,
)


def start_callbacks(
    calls: DataFrame,
    sink: Sink,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
    within: timedelta = 30 * MINUTE,
    ring_seconds: int = 2,
    delay: timedelta = WATERMARK_DELAY,
) -> Job:
    """Emit each ``one_ring_callbacks`` pair to ``sink`` once, when its second call arrives.

    Only calls that can still match are kept in state, regardless of the batch's event-time range.
    """
    event_time = unix_micros(CALL_TIME_COL)
    find_pairs = partial(one_ring_callbacks, within=within, ring_seconds=ring_seconds)
    expires_at = event_time + when(
        _is_short_call(ring_seconds), to_micros(within)
    ).otherwise(0)
    call_buffer = CallBuffer(
        f"{checkpoint}/held",
        lambda watermark: _is_not_self_call() & (expires_at > watermark),
        within,
        delay=delay,
    )

    def process_batch(df: DataFrame, batch: Batch) -> None:
        batch_df = materialize(df)
        buffered_df, (prev_watermark, _) = call_buffer.advance(batch_df, batch)
        record_late_calls(
            batch_df.where(_is_not_self_call() & (event_time <= prev_watermark)),
            checkpoint,
            batch,
        )
        pairs_df = find_pairs(
            buffered_df.union(batch_df.where(event_time > prev_watermark))
        )
        # Pairs of two buffered calls were already emitted; exclude them even if one is redelivered.
        sink(
            (
                pairs_df
                if buffered_df.isEmpty()
                else pairs_df.exceptAll(find_pairs(buffered_df))
            ),
            batch,
        )

    columns = [
        *get_position_columns(calls),
        CALLER_COL,
        CALLED_COL,
        CALL_TIME_COL,
        "duration",
        "val_euro",
    ]
    return start(calls.select(*columns), process_batch, checkpoint, every)


def one_ring_callbacks(
    calls: DataFrame,
    within: timedelta = 30 * MINUTE,
    ring_seconds: int = 2,
    delay: timedelta = WATERMARK_DELAY,
    splits: int = 16,
) -> DataFrame:
    """Join each one-ring call to all of its callbacks, on a batch or streaming DataFrame.

    On a stream, a call is evicted from state once the watermark rules out further matches. The
    join key includes a time bucket to avoid comparing all calls between two busy numbers. To
    mitigate skew, callbacks are also salted across ``splits`` keys, and the rings, which are rare,
    are replicated to each.

    On a stream, Spark first writes every call of a micro-batch to state; ``start_callbacks``
    avoids this.
    """
    shifted_df = with_shifted_time(calls, delay=delay)
    party_cols = ["suspect_number", "victim_number"]
    partition = col(PARTITION_COL) if PARTITION_COL in calls.columns else lit(0)
    ring_time = col("ring_time")
    callback_time = col("callback_time")
    ring_bucket = floor_time(ring_time, within)
    rings = (
        filter_after_watermark(
            shifted_df, _is_not_self_call() & _is_short_call(ring_seconds)
        )
        .select(partition, "msg_offset", CALLER_COL, CALLED_COL, SHIFTED_TIME_COL)
        .toDF("ring_partition", "ring_offset", *party_cols, "ring_time")
        .transform(_partially_deduplicate)
        .withColumn(
            "bucket", explode(array(ring_bucket, shift_time(ring_bucket, within)))
        )
    )
    callbacks = (
        filter_after_watermark(shifted_df, _is_not_self_call())
        .select(
            partition,
            "msg_offset",
            CALLED_COL,
            CALLER_COL,
            SHIFTED_TIME_COL,
            "val_euro",
        )
        .toDF(
            "callback_partition",
            "callback_offset",
            *party_cols,
            "callback_time",
            "callback_value",
        )
        .transform(_partially_deduplicate)
        .withColumn("bucket", floor_time(callback_time, within))
    )
    if not calls.isStreaming:
        rings, callbacks = _prefilter_join_inputs(
            rings, callbacks, [*party_cols, "bucket"]
        )
    rings = rings.withColumn("split", explode(sequence(lit(0), lit(splits - 1))))
    callbacks = callbacks.withColumn(
        "split", pmod(F.hash("callback_offset"), lit(splits))
    )
    join_keys = (*party_cols, "bucket", "split")
    key_conditions = [col(f"ring.{key}") == col(f"back.{key}") for key in join_keys]
    time_conditions = [
        callback_time > ring_time,
        callback_time <= ring_time + lit(within),
    ]
    return (
        rings.alias("ring")
        .join(callbacks.alias("back"), key_conditions + time_conditions)
        .select(
            "ring_offset",
            "callback_offset",
            *(f"ring.{column}" for column in party_cols),
            # Only one event-time column may remain to drive state eviction for the pairs.
            shift_time(ring_time, -get_time_shift()).alias("ring_time"),
            "callback_time",
            "callback_value",
            "ring_partition",
            "callback_partition",
        )
        .distinct()
        .drop("ring_partition", "callback_partition")
        .withColumn("callback_time", shift_time(callback_time, -get_time_shift()))
    )


def _is_not_self_call() -> Column:
    return col(CALLER_COL) != col(CALLED_COL)


def _is_short_call(ring_seconds: int) -> Column:
    return col("duration").between(0, ring_seconds)


def _prefilter_join_inputs(
    rings: DataFrame, callbacks: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate both sides of the join and drop most unmatched rows using Bloom filters."""

    def prefilter(other_side: ScratchTable, df: DataFrame) -> DataFrame:
        return (
            BloomFilter(other_side.rows.select(*join_keys), other_side.count)
            .possible(df)
            .distinct()
        )

    all_rings = ScratchTable(rings)
    candidate_callbacks = ScratchTable(prefilter(all_rings, callbacks))
    return prefilter(candidate_callbacks, all_rings.rows), candidate_callbacks.rows


def _partially_deduplicate(calls: DataFrame) -> DataFrame:
    """Deduplicate a stream within salt buckets, keeping at most one copy of a call per bucket.

    An unsalted streaming ``distinct`` would shuffle all duplicates of a call to a single task.
    """
    if not calls.isStreaming:
        return calls
    salt = pmod(spark_partition_id(), lit(DEDUP_SALT_BUCKETS))
    return calls.withColumn("lane", salt).distinct().drop("lane")
