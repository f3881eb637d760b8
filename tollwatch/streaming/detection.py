"""Streaming jobs that evaluate rules against calls and emit alerts."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    timestamp_micros,
)

from tollwatch.formats.alert_messages import encode_alerts
from tollwatch.formats.call_messages import decode_calls
from tollwatch.formats.payloads import ISO_TIMESTAMP_FORMAT
from tollwatch.functions.times import EPOCH, shift_time
from tollwatch.operators.event_time import get_time_shift
from tollwatch.rules.row_rule import RowRule
from tollwatch.rules.rule_set import Rule, validate_rule_names, run_rules
from tollwatch.rules.sql_rule import SqlRule
from tollwatch.rules.window_rule import WindowRule
from tollwatch.schemas import (
    ALERT_SCHEMA,
    CALLER_COL,
    TIMESTAMP,
    conform,
    create_empty_df,
)
from tollwatch.scratch import materialize
from tollwatch.sources.topics import StartingOffsets, Topic
from tollwatch.stores.appended import Batch
from tollwatch.streaming.open_windows import OpenWindows
from tollwatch.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    Job,
    Sink,
    Store,
    start,
    with_transform,
    upsert_into,
)
from tollwatch.streaming.state import MIN_WATERMARK


def create_alert_sink(
    topic: Topic, time_format: str = ISO_TIMESTAMP_FORMAT, keyed: bool = False
) -> Sink:
    """Return a sink that publishes alerts as JSON messages; see ``encode_alerts``."""
    return with_transform(
        partial(encode_alerts, time_format=time_format, keyed=keyed), topic.publish
    )


def store_window_alerts(store: Store) -> Sink:
    """Return a sink that upserts a per-caller rule's windows, keyed by caller and window start."""
    return with_transform(
        lambda df: df.withColumnRenamed(CALLER_COL, "caller"), upsert_into(store)
    )


def start_window_rule(
    calls: DataFrame,
    rule: WindowRule,
    sink: Sink,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Job:
    """Emit each flagged window to ``sink`` once, when it closes; see ``WindowRule.windows``.

    Only calls in open windows are buffered. A rule with ``skip_replays`` instead keeps its windows
    in Spark's state store, along with the ids used for deduplication.
    """
    if rule.skip_replays:
        return start(
            rule.accumulate(calls),
            with_transform(rule.conclude, sink),
            checkpoint,
            every,
        )
    window_state = OpenWindows(rule, checkpoint)
    schema = rule.windows(calls).schema

    def process_batch(df: DataFrame, batch: Batch) -> None:
        flagged_df = window_state.close(materialize(df), batch)
        sink(
            (
                create_empty_df(df.sparkSession, schema)
                if flagged_df is None
                else flagged_df
            ),
            batch,
        )

    return start(calls, process_batch, checkpoint, every)


def start_rules(
    calls: DataFrame,
    rules: Sequence[Rule],
    sink: Sink,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Job:
    """Evaluate all ``rules`` and emit their alerts to ``sink``.

    The rules share the checkpoint, so the list must stay the same across restarts. Use
    ``CatalogJob`` to add and remove rules dynamically.
    """
    if len(rules) == 1 and isinstance(rules[0], WindowRule):
        alert_sink = with_transform(partial(conform, schema=ALERT_SCHEMA), sink)
        return start_window_rule(calls, rules[0], alert_sink, checkpoint, every)
    try:
        if buffered_rules := list(filter(_is_windowed_sql_rule, rules)):
            return _start_with_buffered_calls(
                calls, rules, buffered_rules, sink, checkpoint, every
            )
        return start(run_rules(calls, rules), sink, checkpoint, every)
    except AnalysisException as error:
        hint = "a rule cannot run on a stream; if it groups by time, declare its window"
        raise ValueError(f"{hint}: {error}") from error


def start_alert_job(
    spark: SparkSession,
    rules: Sequence[Rule],
    call_topic: Topic,
    alert_topic: Topic,
    checkpoint: str,
    *,
    time_format: str = ISO_TIMESTAMP_FORMAT,
    keyed: bool = False,
    start_at: StartingOffsets = "earliest",
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Job:
    """Run ``rules`` over the call topic and publish their alerts, skipping malformed calls."""
    calls = decode_calls(call_topic.stream(spark, checkpoint, start_at))
    sink = create_alert_sink(alert_topic, time_format, keyed)
    return start_rules(calls, rules, sink, checkpoint, every)


def start_window_alert_job(
    spark: SparkSession,
    rule: WindowRule,
    call_topic: Topic,
    store: Store,
    checkpoint: str,
    *,
    start_at: StartingOffsets = "latest",
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Job:
    """Run a per-caller rule over the call topic and upsert its flagged windows into ``store``."""
    calls = decode_calls(
        call_topic.stream(spark, checkpoint, start_at), long_durations=True
    )
    return start_window_rule(calls, rule, store_window_alerts(store), checkpoint, every)


def starting_watermark(
    spark: SparkSession, job: Job, rule: WindowRule, checkpoint: str
) -> Column:
    """Return the starting watermark of the first batch in ``recentProgress``, or null if unset."""
    if not rule.skip_replays:
        first_batch_id = min(
            (progress.batchId for progress in job.recentProgress), default=0
        )
        watermark_micros = OpenWindows(rule, checkpoint).held.watermark(
            spark, first_batch_id
        )
        return timestamp_micros(nullif(lit(watermark_micros), lit(MIN_WATERMARK)))
    watermarks = (
        progress.eventTime.get("watermark") for progress in job.recentProgress
    )
    shifted_watermark = lit(next(filter(None, watermarks), None)).cast(TIMESTAMP)
    return shift_time(nullif(shifted_watermark, lit(EPOCH)), -get_time_shift(rule.step))


def _is_windowed_sql_rule(rule: Rule) -> bool:
    if isinstance(rule, WindowRule):
        return not rule.skip_replays
    return isinstance(rule, SqlRule) and rule.window is not None


def _start_with_buffered_calls(
    calls: DataFrame,
    rules: Sequence[Rule],
    buffered_rules: Sequence[SqlRule | WindowRule],
    sink: Sink,
    checkpoint: str,
    every: TriggerInterval,
) -> Job:
    """Start a single query that evaluates ``buffered_rules`` and row rules per micro-batch.

    The remaining rules run on the stream itself, and their alerts are unioned with the calls.
    """
    spark = calls.sparkSession
    # Buffered rules do not run until a window closes, so validate them now to fail fast.
    validate_rule_names(rules)
    for rule in buffered_rules:
        rule.alerts(
            create_empty_df(spark, calls.schema) if isinstance(rule, SqlRule) else calls
        )
    window_states = [OpenWindows(rule, checkpoint) for rule in buffered_rules]
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
    stream = calls
    if streaming_rules := [
        rule for rule in rules if rule not in (*buffered_rules, *row_rules)
    ]:
        streaming_alerts = run_rules(calls, streaming_rules).select(
            struct(*ALERT_SCHEMA.names).alias("alert")
        )
        stream = stream.unionByName(streaming_alerts, allowMissingColumns=True)

    def process_batch(df: DataFrame, batch: Batch) -> None:
        batch_df, alert_dfs = materialize(df), []
        if streaming_rules:
            alert_dfs.append(batch_df.where(isnotnull("alert")).select("alert.*"))
            batch_df = batch_df.where(isnull("alert")).drop("alert")
        alert_dfs += [rule.alerts(batch_df) for rule in row_rules]
        window_results = (state.close(batch_df, batch) for state in window_states)
        alert_dfs += [
            conform(flagged_df, ALERT_SCHEMA)
            for flagged_df in window_results
            if flagged_df is not None
        ]
        sink(
            reduce(
                DataFrame.union,
                alert_dfs or [create_empty_df(df.sparkSession, ALERT_SCHEMA)],
            ),
            batch,
        )

    return start(stream, process_batch, checkpoint, every)
