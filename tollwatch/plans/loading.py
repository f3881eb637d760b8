"""Plans that load the call store and the alert table, including the end-to-end pipelines."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tollwatch.formats.alert_messages import REJECTED_ALERT_SCHEMA, explode_violations
from tollwatch.functions.times import MINUTE
from tollwatch.operators.filters import filter_time_range
from tollwatch.plans.dashboards import ALERT_RANGE, CALL_RANGE
from tollwatch.reports.alerts import PANELS_SCHEMA, build_top_alert_panels
from tollwatch.reports.calls import SUMMARY_SCHEMA, TimeAxis
from tollwatch.reports.dashboards import (
    ALERTS_DASHBOARD_SCHEMA,
    CALLS_DASHBOARD_SCHEMA,
    build_alerts_dashboard,
    build_calls_dashboard,
)
from tollwatch.schemas import (
    BROKER_TIME_COL,
    CALL_SCHEMA,
    CALL_TIME_COL,
    INGEST_TIME_COL,
    LONG,
    STORED_ALERT_SCHEMA,
    record,
)
from tollwatch.scratch import create_scratch_dir
from tollwatch.sources.call_files import LineArchive
from tollwatch.sources.replay import DailyReplayFeed, replay_feeds, split_by_offset
from tollwatch.sources.tables import read_table, table_path
from tollwatch.sources.topics import FolderTopic
from tollwatch.stores.alerts import RULE_AND_RECORD_KEY, AlertTable
from tollwatch.stores.appended import AppendTable, Batch
from tollwatch.stores.calls import CallStore
from tollwatch.stores.retention import expire_calls, traffic_by_tier
from tollwatch.stores.snapshots import SnapshotTable
from tollwatch.streaming.live_reports import (
    refresh_alert_panels,
    refresh_alerts_dashboard,
    refresh_calls_dashboard,
)
from tollwatch.streaming.loaders import (
    alert_message_sink,
    start_alert_loader,
    start_call_loader,
)
from tollwatch.streaming.paths import start_detection_pipeline, start_reporting_pipeline
from tollwatch.streaming.runner import Sink, upsert_into

BACKFILL_BATCHES = 3
RETENTION_DAY = date(2025, 4, 27)


def call_topic_to_daily_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the call topic into a store partitioned by ingest date and return the stored calls."""
    work_dir = create_scratch_dir(spark, "call-loader")
    topic = FolderTopic(table_path(data_dir, "call_messages"))
    store = CallStore(f"{work_dir}/store")
    start_call_loader(
        spark,
        topic,
        store,
        f"{work_dir}/checkpoint",
        quarantine=f"{work_dir}/quarantine",
        every=None,
    ).awaitTermination()
    columns = [
        "store_day",
        "msg_offset",
        *CALL_SCHEMA.names,
        "event_type",
        INGEST_TIME_COL,
    ]
    return store.read(spark).select(*columns)


def call_store_by_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a store partitioned by event date in batches and return the stored calls."""
    work_dir = create_scratch_dir(spark, "call-backfill")
    store = CallStore(f"{work_dir}/store", time_col=CALL_TIME_COL)
    batches = split_by_offset(
        read_table(spark, data_dir, "call_records"), BACKFILL_BATCHES
    )
    for batch_id, calls in enumerate(batches):
        store.load(calls, f"{work_dir}/quarantine", Batch("backfill", batch_id))
    return store.read(spark).select("store_day", "msg_offset", *CALL_SCHEMA.names)


def call_store_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a store partitioned by day, then query two days of calls to a satellite network."""
    store = CallStore(create_scratch_dir(spark, "call-store"))
    store.upsert(read_table(spark, data_dir, "call_records"))
    matching_calls = store.search(spark, *CALL_RANGE, paese_destinazione="ORBISAT NET")
    return matching_calls.select("store_day", INGEST_TIME_COL, *CALL_SCHEMA.names)


def call_store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the call store, roll up calls older than 30 days and return traffic by storage tier."""
    work_dir = create_scratch_dir(spark, "retention")
    store = CallStore(f"{work_dir}/store")
    summary_path = f"{work_dir}/summary"
    store.upsert(read_table(spark, data_dir, "call_records"))
    expire_calls(spark, store, summary_path, RETENTION_DAY, keep_days=30)
    return traffic_by_tier(spark, store, summary_path)


def serve_calls_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five call panels while loading current and legacy calls into one store."""
    work_dir = create_scratch_dir(spark, "calls-dashboard")
    store = CallStore(f"{work_dir}/store")
    panels = SnapshotTable(f"{work_dir}/panels", CALLS_DASHBOARD_SCHEMA)
    axis = TimeAxis(*CALL_RANGE, 10 * MINUTE)
    call_feed = DailyReplayFeed(
        read_table(spark, data_dir, "call_records"), BROKER_TIME_COL
    )
    legacy_feed = DailyReplayFeed(
        read_table(spark, data_dir, "legacy_csv_lines"), "read_at"
    )
    panels.write(build_calls_dashboard(spark, store, axis))
    for _ in replay_feeds([call_feed, legacy_feed], BACKFILL_BATCHES):
        start_call_loader(
            spark,
            call_feed.stream(),
            store,
            f"{work_dir}/checkpoint",
            quarantine=f"{work_dir}/quarantine",
            legacy=LineArchive(legacy_feed.folder),
            also=[refresh_calls_dashboard(store, panels, axis)],
            every=None,
        ).awaitTermination()
    return panels.read(spark)


def serve_alerts_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all four alert panels while loading alerts, with details filtered to one route."""
    work_dir = create_scratch_dir(spark, "alerts-dashboard")
    table = AlertTable(f"{work_dir}/table")
    panels = SnapshotTable(f"{work_dir}/panels", ALERTS_DASHBOARD_SCHEMA)
    topic, (start, end) = FolderTopic(f"{work_dir}/alert_topic"), ALERT_RANGE
    route_filters = {"carrier_out": "Brivolink", "selling_dest": "Velmoria Cell"}
    refresh_sink = refresh_alerts_dashboard(
        table, panels, span=end - start, until=end, **route_filters
    )
    start_query = partial(
        start_alert_loader,
        spark,
        topic,
        table,
        f"{work_dir}/checkpoint",
        also=[refresh_sink],
    )
    table.seed(read_table(spark, data_dir, "call_alerts"))
    panels.write(build_alerts_dashboard(table.read(spark), start, end, **route_filters))
    for messages in split_by_offset(
        read_table(spark, data_dir, "alert_messages"), BACKFILL_BATCHES
    ):
        topic.publish(messages, Batch.single())
        start_query(quarantine=f"{work_dir}/quarantine", every=None).awaitTermination()
    return panels.read(spark)


def alert_topic_to_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the alert topic into a copy of the alert table and return the stored alerts."""
    work_dir = create_scratch_dir(spark, "alert-loader")
    table = AlertTable(f"{work_dir}/table")
    _load_alert_topic(spark, data_dir, table, work_dir)
    return table.read(spark)


def alert_topic_to_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the three top-five panels while loading the alert topic, then return them."""
    work_dir = create_scratch_dir(spark, "alert-dashboard")
    table = AlertTable(f"{work_dir}/table")
    panels = SnapshotTable(f"{work_dir}/panels", PANELS_SCHEMA)
    existing_alerts, (start, end) = (
        read_table(spark, data_dir, "call_alerts"),
        ALERT_RANGE,
    )
    refresh_sink = refresh_alert_panels(table, panels, span=end - start, until=end)
    panels.write(
        build_top_alert_panels(
            filter_time_range(existing_alerts, "event_time", start, end)
        )
    )
    _load_alert_topic(spark, data_dir, table, work_dir, refresh_sink)
    return panels.read(spark)


def alert_upsert_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the alert messages into a copy of the alert table keyed by rule and record ID."""
    work_dir = create_scratch_dir(spark, "alerts-per-rule")
    table = AlertTable(f"{work_dir}/table", key=RULE_AND_RECORD_KEY)
    table.seed(read_table(spark, data_dir, "call_alerts"))
    sink = alert_message_sink(f"{work_dir}/quarantine", upsert_into(table))
    batches = split_by_offset(
        read_table(spark, data_dir, "alert_messages"), BACKFILL_BATCHES
    )
    for batch_id, messages in enumerate(batches):
        sink(messages, Batch("backfill", batch_id))
    return table.read(spark)


def alert_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the alert messages into valid and rejected tables and return every violation."""
    work_dir = create_scratch_dir(spark, "alert-validation")
    valid_table = AppendTable(
        f"{work_dir}/valid", record(STORED_ALERT_SCHEMA, msg_offset=LONG)
    )
    rejected_table = AppendTable(f"{work_dir}/rejected", REJECTED_ALERT_SCHEMA)
    sink = alert_message_sink(rejected_table.path, valid_table.append)
    sink(read_table(spark, data_dir, "alert_messages"), Batch.single())
    return explode_violations(rejected_table.read(spark))


def csv_to_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end detection pipeline on the call files and return the stored alerts."""
    work_dir = create_scratch_dir(spark, "detection-path")
    source = LineArchive(table_path(data_dir, "call_csv_lines"))
    table = AlertTable(f"{work_dir}/table")
    start_detection_pipeline(spark, source, table, work_dir, every=None)
    return table.read(spark).drop("processing_time")


def csv_to_live_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end reporting pipeline on the call files and return the per-minute summary."""
    work_dir = create_scratch_dir(spark, "reporting-path")
    source = LineArchive(table_path(data_dir, "call_csv_lines"))
    store = CallStore(f"{work_dir}/store")
    report = SnapshotTable(f"{work_dir}/report", SUMMARY_SCHEMA)
    start_reporting_pipeline(spark, source, store, report, work_dir, every=None)
    return report.read(spark)


def _load_alert_topic(
    spark: SparkSession, data_dir: str, table: AlertTable, work_dir: str, *also: Sink
) -> None:
    table.seed(read_table(spark, data_dir, "call_alerts"))
    start_alert_loader(
        spark,
        FolderTopic(table_path(data_dir, "alert_messages")),
        table,
        f"{work_dir}/checkpoint",
        quarantine=f"{work_dir}/quarantine",
        also=also,
        every=None,
    ).awaitTermination()
