"""Streaming jobs that load a topic into a keyed store.

The sinks in a loader's ``also`` argument receive each batch's valid rows just before the upsert, so
a live report can still read the row versions being replaced.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from tollwatch.formats.alert_messages import (
    REJECTED_ALERT_SCHEMA,
    check_alerts,
    rejected_alerts,
    valid_alerts,
)
from tollwatch.formats.call_lines import (
    REJECTED_LINE_SCHEMA,
    badly_quoted_lines,
    classify_lines,
    legacy_calls_from_lines,
)
from tollwatch.formats.call_messages import (
    REJECTED_MESSAGE_SCHEMA,
    decode_call_messages,
    reject_reason,
)
from tollwatch.schemas import LANDED_CALL_SCHEMA
from tollwatch.sources.call_files import LineSource
from tollwatch.sources.topics import Topic
from tollwatch.stores.appended import AppendTable, Batch
from tollwatch.stores.calls import REJECTED_CALL_SCHEMA, CallStore, call_reject_reason
from tollwatch.stores.search_index import CallIndex
from tollwatch.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    Sink,
    Store,
    fan_out,
    start,
    with_transform,
    upsert_into,
)


def start_call_loader(
    spark: SparkSession,
    source: Topic | DataFrame,
    store: CallStore | CallIndex,
    checkpoint: str,
    *,
    quarantine: str,
    legacy: LineSource | None = None,
    also: Sequence[Sink] = (),
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Upsert calls into ``store`` from the call topic (earliest offset) or a stream of landed calls.

    Invalid records are written to ``quarantine`` with a rejection reason. Calls from the
    three-column ``legacy`` files are loaded into the same store, which must then be a
    ``CallStore``. Legacy lines with malformed quoting are written to ``<quarantine>_lines``.
    """
    if legacy and not isinstance(store, CallStore):
        raise ValueError("a search index needs record ids, which legacy calls lack")
    is_rejected = isnotnull("reason")
    if isinstance(source, DataFrame):
        dead_letters = AppendTable(quarantine, REJECTED_CALL_SCHEMA)
        checked_df = source.withColumn("reason", call_reject_reason(store.time_col))
    else:
        dead_letters = AppendTable(quarantine, REJECTED_MESSAGE_SCHEMA)
        checked_df = (
            decode_call_messages(source.stream(spark, checkpoint))
            .withColumn(
                "reason", reject_reason({"xdrid": "id", store.time_col: "time"})
            )
            .withColumn("msg_value", when(is_rejected, col("msg_value")))
            .drop("payload")
        )
    if legacy:
        # Read both sources in one query because the store does not support concurrent writers.
        lines = legacy.stream(spark).select(struct("*").alias("line"))
        checked_df = checked_df.unionByName(lines, allowMissingColumns=True)

    def process_legacy_lines(batch_df: DataFrame, batch: Batch) -> DataFrame:
        numbered_lines = legacy.number(
            batch_df.where("line IS NOT NULL").select("line.*")
        )
        lines = classify_lines(numbered_lines, headers=False)
        AppendTable(f"{quarantine}_lines", REJECTED_LINE_SCHEMA).append(
            badly_quoted_lines(lines), batch
        )
        return store.from_legacy(legacy_calls_from_lines(lines))

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        dead_letters.append(batch_df.where(is_rejected), batch)
        calls = batch_df.where(~is_rejected & isnotnull("xdrid")).select(
            *LANDED_CALL_SCHEMA.names
        )
        if legacy:
            calls = calls.unionByName(
                process_legacy_lines(batch_df, batch), allowMissingColumns=True
            )
        for sink in (*also, upsert_into(store)):
            sink(calls, batch)

    return start(checked_df, fan_out(load_batch), checkpoint, every)


def alert_message_sink(quarantine: str, *sinks: Sink) -> Sink:
    """Return a sink that routes valid alerts to ``sinks`` and invalid messages to ``quarantine``."""
    router = fan_out(
        with_transform(
            rejected_alerts, AppendTable(quarantine, REJECTED_ALERT_SCHEMA).append
        ),
        *(with_transform(valid_alerts, sink) for sink in sinks),
    )
    return with_transform(check_alerts, router)


def start_alert_loader(
    spark: SparkSession,
    topic: Topic,
    table: Store,
    checkpoint: str,
    *,
    quarantine: str,
    also: Sequence[Sink] = (),
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Upsert valid alerts from the alert topic into ``table`` and quarantine invalid ones."""
    sink = alert_message_sink(quarantine, *also, upsert_into(table))
    return start(topic.stream(spark, checkpoint), sink, checkpoint, every)
