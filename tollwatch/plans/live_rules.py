"""Plans that run rules as streaming jobs. Windows still open at end of input emit no alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tollwatch.formats.alert_messages import decode_alerts
from tollwatch.formats.payloads import ISO_TIMESTAMP_FORMAT, SQL_TIMESTAMP_FORMAT
from tollwatch.functions.times import EPOCH, MINUTE, utc_midnight
from tollwatch.operators.metrics import maximum, total, sum_or_zero
from tollwatch.plans.outputs import run_and_read_output
from tollwatch.rules import presets
from tollwatch.rules.catalog import CATALOG_ALERT_SCHEMA, RULE_COLUMNS
from tollwatch.rules.rule_set import Rule
from tollwatch.rules.window_rule import WindowRule
from tollwatch.schemas import BROKER_TIME_COL, CALLER_COL
from tollwatch.scratch import create_scratch_dir
from tollwatch.session import default_settings
from tollwatch.sources.replay import DailyReplayFeed
from tollwatch.sources.tables import read_table, stream_table, table_path
from tollwatch.sources.topics import FolderTopic
from tollwatch.stores.alerts import WindowAlertStore
from tollwatch.stores.appended import AppendTable
from tollwatch.streaming.callbacks import CALLBACK_SCHEMA, start_callbacks
from tollwatch.streaming.catalog_job import BACKLOG_SETTINGS, CatalogJob
from tollwatch.streaming.deliveries import DeliveryJob
from tollwatch.streaming.detection import (
    create_alert_sink,
    start_alert_job,
    start_rules,
    start_window_alert_job,
    start_window_rule,
    store_window_alerts,
)
from tollwatch.streaming.early_alerts import EARLY_ALERT, start_early_alerts
from tollwatch.streaming.sessions import SESSION, start_session_alerts
from tollwatch.streaming.watchlist import WATCHED_CALL, start_watchlist


def high_frequency_caller_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main fraud rule on the call topic and return the published alerts."""
    return _run_and_read_published_alerts(
        spark, data_dir, presets.high_frequency_caller()
    )


def copy_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every call message as an alert to exercise the alert pipeline at full volume."""
    return _run_and_read_published_alerts(spark, data_dir, presets.copy_rule())


def copy_rule_broker_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every call message as an alert, using broker time and the SQL timestamp format."""
    return _run_and_read_published_alerts(
        spark, data_dir, presets.copy_rule(BROKER_TIME_COL), SQL_TIMESTAMP_FORMAT
    )


def user_sql_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL rule on the call topic, publishing alerts for numbers dialled by many callers."""
    return _run_and_read_published_alerts(spark, data_dir, presets.shared_target())


def top_callers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the short-burst rule on the call topic, writing to a copy of the window alert store."""
    work_dir = create_scratch_dir(spark, "top-callers")
    store = WindowAlertStore(f"{work_dir}/store")
    store.upsert(read_table(spark, data_dir, "window_alerts"))
    start_window_alert_job(
        spark,
        presets.top_callers(),
        FolderTopic(table_path(data_dir, "call_messages")),
        store,
        f"{work_dir}/checkpoint",
        start_at="earliest",
        every=None,
    ).awaitTermination()
    return store.read(spark)


def rule_set_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three rules that share one alert topic and return the published alerts."""
    work_dir = create_scratch_dir(spark, "rule-set")
    topic = FolderTopic(f"{work_dir}/alert_topic")
    rules = [
        presets.copy_rule(),
        presets.high_frequency_caller(),
        presets.high_frequency_caller(2 * MINUTE, more_than=3, name="top_callers"),
    ]
    calls = stream_table(spark, data_dir, "call_records")
    start_rules(
        calls, rules, create_alert_sink(topic), f"{work_dir}/checkpoint", None
    ).awaitTermination()
    return decode_alerts(topic.read(spark))


def stream_rule_with_late_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the high-frequency rule, restarting for each daily batch and dropping late calls."""
    call_feed = DailyReplayFeed(
        read_table(spark, data_dir, "call_records"), BROKER_TIME_COL
    )
    rule = presets.distinct_number_rule(details=presets.volume())
    job = DeliveryJob(
        call_feed.stream(), rule, create_scratch_dir(spark, "delivery-job")
    )
    for day in call_feed.days:
        job.process(day, call_feed.deliver(day))
    return job.alerts.read(spark).drop("window_end", "rule_name")


def stream_sql_window_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both SQL burst rules, restarting for each daily batch, and return their alerts."""
    work_dir = create_scratch_dir(spark, "sql-rules")
    topic = FolderTopic(f"{work_dir}/alert_topic")
    rules = presets.sql_burst_rules()
    call_feed = DailyReplayFeed(
        read_table(spark, data_dir, "call_records"), BROKER_TIME_COL
    )
    start_query = partial(
        start_rules, call_feed.stream(), rules, create_alert_sink(topic)
    )
    for day in call_feed.days:
        call_feed.deliver(day)
        start_query(f"{work_dir}/checkpoint", every=None).awaitTermination()
    return decode_alerts(topic.read(spark))


def stream_rule_on_broker_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the short-burst rule on broker time, for feeds with unreliable event timestamps."""
    rule = presets.distinct_number_rule(
        "top_callers",
        2 * MINUTE,
        more_than=3,
        details=presets.volume(),
        time_col=BROKER_TIME_COL,
    )
    return _run_window_rule(spark, data_dir, rule)


def stream_rule_without_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the high-frequency rule on a deduplicated stream so replays do not inflate its sums."""
    rule = presets.distinct_number_rule(details=presets.volume(), skip_replays=True)
    return _run_window_rule(spark, data_dir, rule)


def stream_hopping_alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the high-frequency rule with a two-minute window slide and return the stored alerts."""
    work_dir = create_scratch_dir(spark, "hopping-rule")
    store = WindowAlertStore(f"{work_dir}/store")
    detail_metrics = {
        "val_euro": sum_or_zero("val_euro"),
        "duration": total("duration"),
        "xdrid": maximum("xdrid"),
    }
    rule = presets.distinct_number_rule(
        slide=2 * MINUTE, where=isnotnull(CALLER_COL), details=detail_metrics
    )
    calls = stream_table(spark, data_dir, "call_records")
    sink = store_window_alerts(store)
    start_window_rule(
        calls, rule, sink, f"{work_dir}/checkpoint", every=None
    ).awaitTermination()
    populated_cols = [
        "caller",
        "window_start",
        "window_end",
        *rule.measures,
        *detail_metrics,
    ]
    return store.read(spark).select(*populated_cols)


def stream_early_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit high-frequency alerts on the eleventh distinct number, before the window closes."""
    start_query = partial(
        start_early_alerts, stream_table(spark, data_dir, "call_records")
    )
    return run_and_read_output(spark, start_query, EARLY_ALERT, "early-alerts")


def stream_caller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with more than ten dialled numbers. A gap of over two minutes ends a session."""
    start_query = partial(
        start_session_alerts, stream_table(spark, data_dir, "call_records")
    )
    return run_and_read_output(spark, start_query, SESSION, "sessions")


def stream_calls_of_alerted_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls made within a day of an alert on their caller, joined to that alert."""
    calls = stream_table(spark, data_dir, "call_records")
    read_alerts = partial(read_table, data_dir=data_dir, name="call_alerts")
    start_query = partial(start_watchlist, calls, read_alerts)
    return run_and_read_output(spark, start_query, WATCHED_CALL, "watchlist")


def stream_one_ring_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match very short calls to callbacks made within 30 minutes."""
    start_query = partial(
        start_callbacks, stream_table(spark, data_dir, "call_records")
    )
    return run_and_read_output(spark, start_query, CALLBACK_SCHEMA, "callbacks")


def stream_rule_redeploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the calls against version 1 of the catalog rules, then redeploy halfway through.

    The current catalog takes effect from the middle day. Some rules are updated, added or
    disabled, while unchanged rules are unaffected.
    """
    work_dir = create_scratch_dir(spark, "redeploy")
    catalog = read_table(spark, data_dir, "detection_rules")
    calls = read_table(spark, data_dir, "call_records").select(
        BROKER_TIME_COL, *RULE_COLUMNS
    )
    call_feed = DailyReplayFeed(calls, BROKER_TIME_COL)
    alert_table = AppendTable(f"{work_dir}/alerts", CATALOG_ALERT_SCHEMA)
    job = CatalogJob(
        call_feed.stream(), alert_table.append, f"{work_dir}/checkpoint", every=None
    )

    midpoint = len(call_feed.days) // 2
    for day in call_feed.days[:midpoint]:
        call_feed.deliver(day)
    with default_settings(spark, BACKLOG_SETTINGS):
        job.deploy(
            catalog.where("rule_version = 1"), effective=EPOCH
        ).awaitTermination()
        if remaining_days := call_feed.days[midpoint:]:
            for day in remaining_days:
                call_feed.deliver(day)
            job.deploy(
                catalog, effective=utc_midnight(remaining_days[0])
            ).awaitTermination()
    return alert_table.read(spark)


def stream_scheduled_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each catalog rule version according to the deployment history and return the alerts."""
    work_dir = create_scratch_dir(spark, "scheduled-rules")
    alert_table = AppendTable(f"{work_dir}/alerts", CATALOG_ALERT_SCHEMA)
    calls = stream_table(spark, data_dir, "call_records")
    with default_settings(spark, BACKLOG_SETTINGS):
        CatalogJob(
            calls, alert_table.append, f"{work_dir}/checkpoint", every=None
        ).follow(
            read_table(spark, data_dir, "detection_rules"),
            read_table(spark, data_dir, "rule_deployments"),
        ).awaitTermination()
    return alert_table.read(spark)


def _run_and_read_published_alerts(
    spark: SparkSession,
    data_dir: str,
    rule: Rule,
    time_format: str = ISO_TIMESTAMP_FORMAT,
) -> DataFrame:
    work_dir = create_scratch_dir(spark, "rule-job")
    call_topic = FolderTopic(table_path(data_dir, "call_messages"))
    alert_topic = FolderTopic(f"{work_dir}/alerts")
    start_alert_job(
        spark,
        [rule],
        call_topic,
        alert_topic,
        f"{work_dir}/checkpoint",
        time_format=time_format,
        every=None,
    ).awaitTermination()
    return decode_alerts(alert_topic.read(spark))


def _run_window_rule(spark: SparkSession, data_dir: str, rule: WindowRule) -> DataFrame:
    calls = stream_table(spark, data_dir, "call_records")
    schema = rule.windows(calls).drop("window_end", "rule_name").schema
    return run_and_read_output(
        spark, partial(start_window_rule, calls, rule), schema, "window-rule"
    )
