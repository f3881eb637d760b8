"""End-to-end pipelines, each started and stopped with a single call.

``base_dir`` holds the checkpoints, quarantine tables and ledger for a pipeline's stages, plus
directory-backed topics if none are provided. Restarting with the same directory resumes a pipeline.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from tollwatch.rules.presets import high_frequency_caller, top_callers
from tollwatch.rules.rule_set import Rule
from tollwatch.sources.call_files import LineSource
from tollwatch.sources.topics import FolderTopic, Topic
from tollwatch.stores.calls import CallStore
from tollwatch.stores.search_index import CallIndex
from tollwatch.stores.snapshots import SnapshotTable
from tollwatch.streaming.detection import start_alert_job, start_window_alert_job
from tollwatch.streaming.ingest import start_ingest
from tollwatch.streaming.live_reports import refresh_call_summary
from tollwatch.streaming.loaders import start_alert_loader, start_call_loader
from tollwatch.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    Pipeline,
    Store,
)


def start_detection_pipeline(
    spark: SparkSession,
    source: LineSource,
    table: Store,
    base_dir: str,
    *,
    rules: Sequence[Rule] = (),
    call_topic: Topic | None = None,
    alert_topic: Topic | None = None,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Pipeline:
    """Start a pipeline that ingests call files, applies the rules and loads alerts into ``table``.

    If ``rules`` is empty, the high-frequency caller rule is used.
    """
    call_topic = call_topic or FolderTopic(f"{base_dir}/call_topic")
    alert_topic = alert_topic or FolderTopic(f"{base_dir}/alert_topic")
    return Pipeline(
        _ingest_stage(spark, source, call_topic, base_dir),
        _detection_stage(spark, rules, call_topic, alert_topic, base_dir),
        _alert_loader_stage(spark, alert_topic, table, base_dir),
        every=every,
    )


def start_reporting_pipeline(
    spark: SparkSession,
    source: LineSource,
    store: CallStore,
    report: SnapshotTable,
    base_dir: str,
    *,
    call_topic: Topic | None = None,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Pipeline:
    """Start a pipeline that ingests call files into ``store`` and maintains a per-minute summary."""
    call_topic = call_topic or FolderTopic(f"{base_dir}/call_topic")
    load_calls = _call_loader_stage(spark, call_topic, store, base_dir)
    return Pipeline(
        _ingest_stage(spark, source, call_topic, base_dir),
        partial(load_calls, also=[refresh_call_summary(store, report)]),
        every=every,
    )


def start_consumers(
    spark: SparkSession,
    call_topic: Topic,
    alert_topic: Topic,
    call_store: CallStore | CallIndex,
    window_alert_store: Store,
    alert_store: Store,
    base_dir: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Pipeline:
    """Start all jobs downstream of the call topic: both loaders and both burst rules."""
    window_alert_stage = partial(
        start_window_alert_job, spark, top_callers(), call_topic, window_alert_store
    )
    return Pipeline(
        _call_loader_stage(spark, call_topic, call_store, base_dir),
        partial(
            window_alert_stage,
            f"{base_dir}/checkpoints/window_alerts",
            start_at="earliest",
        ),
        _detection_stage(spark, (), call_topic, alert_topic, base_dir),
        _alert_loader_stage(spark, alert_topic, alert_store, base_dir),
        every=every,
    )


def _ingest_stage(
    spark: SparkSession, source: LineSource, topic: Topic, base_dir: str
) -> partial:
    output_paths = {
        "quarantine": f"{base_dir}/rejected_lines",
        "ledger": f"{base_dir}/ledger",
    }
    return partial(
        start_ingest,
        spark,
        source,
        topic,
        f"{base_dir}/checkpoints/ingest",
        **output_paths,
    )


def _detection_stage(
    spark: SparkSession,
    rules: Sequence[Rule],
    call_topic: Topic,
    alert_topic: Topic,
    base_dir: str,
) -> partial:
    rules = rules or [high_frequency_caller(exact_money=True)]
    checkpoint = f"{base_dir}/checkpoints/rules"
    return partial(
        start_alert_job, spark, rules, call_topic, alert_topic, checkpoint, keyed=True
    )


def _call_loader_stage(
    spark: SparkSession, topic: Topic, store: CallStore | CallIndex, base_dir: str
) -> partial:
    checkpoint = f"{base_dir}/checkpoints/call_loader"
    quarantine = f"{base_dir}/rejected_calls"
    return partial(
        start_call_loader, spark, topic, store, checkpoint, quarantine=quarantine
    )


def _alert_loader_stage(
    spark: SparkSession, topic: Topic, table: Store, base_dir: str
) -> partial:
    checkpoint = f"{base_dir}/checkpoints/alert_loader"
    quarantine = f"{base_dir}/rejected_alerts"
    return partial(
        start_alert_loader, spark, topic, table, checkpoint, quarantine=quarantine
    )
