"""Tests for streaming rule jobs, run one input batch at a time with a restart between batches."""

import json
import random
from collections import Counter
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import unix_micros

from tests.support import (
    Feed,
    assert_same_rows,
    at,
    burst,
    call,
    call_message,
    create_df,
    make_catalog_rule,
    count_shuffled_rows,
    values,
    measure_execution_memory,
    write_tables,
    measure_output_bytes,
)
from tollwatch.formats.payloads import SQL_TIMESTAMP_FORMAT
from tollwatch.functions.times import EPOCH, MINUTE, SECOND
from tollwatch.plans import live_rules
from tollwatch.rules import presets
from tollwatch.rules.catalog import (
    CATALOG_ALERT_SCHEMA,
    INVALID_RULE_SCHEMA,
    run_catalog,
)
from tollwatch.rules.rule_set import run_rules
from tollwatch.rules.sql_rule import SqlRule
from tollwatch.schemas import (
    ALERT_SCHEMA,
    BROKER_TIME_COL,
    CALLED_COL,
    CALLER_COL,
    LANDED_CALL_SCHEMA,
    MESSAGE_SCHEMA,
    RULE_DEPLOYMENT_SCHEMA,
    SAVED_RULE_SCHEMA,
    STORED_ALERT_SCHEMA,
)
from tollwatch.sources.replay import DailyReplayFeed
from tollwatch.sources.tables import stream_parquet
from tollwatch.sources.topics import FolderTopic
from tollwatch.stores.alerts import AlertTable, WindowAlertStore
from tollwatch.stores.appended import AppendTable, Batch
from tollwatch.stores.snapshots import SnapshotTable
from tollwatch.streaming.callbacks import (
    CALLBACK_SCHEMA,
    one_ring_callbacks,
    start_callbacks,
)
from tollwatch.streaming.catalog_job import CatalogJob
from tollwatch.streaming.deliveries import DeliveryJob
from tollwatch.streaming.detection import (
    start_alert_job,
    start_rules,
    start_window_alert_job,
    start_window_rule,
)
from tollwatch.streaming.early_alerts import EARLY_ALERT, start_early_alerts
from tollwatch.streaming.runner import start
from tollwatch.streaming.sessions import SESSION, start_session_alerts
from tollwatch.streaming.state import CallBuffer
from tollwatch.streaming.watchlist import WATCHED_CALL, start_watchlist


def make_heartbeat_call(seconds: float) -> dict:
    """Build a placeholder call whose only purpose is to advance the watermark."""
    return call(seconds, None, None, duration=None)


def read_buffered_call_times(spark, checkpoint: Path) -> list:
    """Return the event times of a job's buffered calls, asserting it uses no Spark state store."""
    assert not (checkpoint / "state").exists()
    buffered = spark.read.option("recursiveFileLookup", True).parquet(
        f"{checkpoint}/held"
    )
    return values(buffered, "event_timestamp")


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path / "feed")


@pytest.fixture
def restarted(spark, feed, tmp_path, configure):
    """Wrap ``job(sink, checkpoint)`` in a callable that adds calls to the feed and runs it once."""
    configure("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")

    class RestartingJobRunner:
        def __init__(self, job, schema):
            self.job = job
            self.table = AppendTable(f"{tmp_path}/output", schema)

        def __call__(self, *calls, crash=False):
            def sink(df, batch):
                self.table.append(df, batch)
                if crash and not self.table.read(spark).isEmpty():
                    raise OSError("lost before the commit")

            if calls:
                feed.add(calls)
            self.query = self.job(sink, f"{tmp_path}/checkpoint", every=None)
            self.query.awaitTermination()
            return self.table.read(spark)

        def state_rows(self) -> int:
            return sum(
                state.numRowsTotal for state in self.query.lastProgress.stateOperators
            )

    return RestartingJobRunner


def test_window_survives_restarts_and_drops_late_calls_once_closed(feed, restarted):
    rule = presets.high_frequency_caller(2 * MINUTE, more_than=1)
    run = restarted(partial(start_rules, feed.stream, [rule]), ALERT_SCHEMA)
    assert run(call(110, called="1"), make_heartbeat_call(124.999)).count() == 0
    assert values(run(call(30, called="2"), make_heartbeat_call(125)), "val_euro") == [
        2.0
    ]
    assert values(run(*burst(60, range(5))), "val_euro") == [2.0]
    assert run.query.late_groups() == 5


def test_late_calls_are_counted_over_all_batches_and_runs(
    spark, feed, restarted, configure
):
    configure("spark.sql.streaming.numRecentProgressUpdates", "2")
    per_file_stream = stream_parquet(
        spark, str(feed.folder), LANDED_CALL_SCHEMA, max_files=1
    )
    run = restarted(
        partial(start_rules, per_file_stream, [presets.top_callers()]), ALERT_SCHEMA
    )
    run(make_heartbeat_call(9999))
    for number in range(3):
        feed.add([call(0, called=str(number))])
    run()
    run(call(0))
    assert run.query.late_groups() == 4


def test_crash_after_write_does_not_duplicate_alerts_or_lose_state(feed, restarted):
    rule = presets.high_frequency_caller(MINUTE, more_than=1)
    run = restarted(partial(start_rules, feed.stream, [rule]), ALERT_SCHEMA)
    with pytest.raises(Exception, match="lost before the commit"):
        run(*burst(0, range(2)), call(70, called="1"), crash=True)
    assert values(
        run(call(80, called="2"), make_heartbeat_call(200)), "event_time"
    ) == [at(1), at(80)]


def test_filtered_out_calls_still_advance_watermark(feed, restarted):
    run = restarted(
        partial(start_rules, feed.stream, [presets.top_callers()]), ALERT_SCHEMA
    )
    assert run(*burst(0, range(4)), make_heartbeat_call(125)).count() == 1


def test_streaming_alerts_match_batch_for_every_rule_type(spark, feed, restarted):
    rules = [presets.route_spend(), presets.shared_target(), presets.costly_call("XA")]
    calls = [call(i, str(i % 5), val_euro=20.0 + i) for i in range(8)] + [
        call(4000),
        call(None),
    ]
    streamed = restarted(partial(start_rules, feed.stream, rules), ALERT_SCHEMA)(*calls)
    assert set(values(streamed, "rule_name")) == {rule.name for rule in rules}
    assert_same_rows(
        streamed.toArrow(), run_rules(create_df(spark, calls), rules).toArrow()
    )


def test_deduplication_state_survives_restart_and_expires_with_window(feed, restarted):
    rule = replace(presets.high_frequency_caller(more_than=2), skip_replays=True)
    run = restarted(partial(start_rules, feed.stream, [rule]), ALERT_SCHEMA)
    originals = burst(0, range(3))
    run(*originals)
    replays = [
        {**row, "msg_offset": row["msg_offset"] + 99, "val_euro": 9.0}
        for row in originals
    ]
    assert values(run(*replays, make_heartbeat_call(605)), "val_euro") == [3.0]
    assert run.state_rows() == 1


def test_early_alert_is_emitted_once_on_triggering_call(
    spark, feed, restarted, tmp_path
):
    run = restarted(partial(start_early_alerts, feed.stream, more_than=2), EARLY_ALERT)
    assert run(*burst(100, [1, 2, 1])).count() == 0
    triggering_call = call(90, called="3")
    earlier_call = call(10, called="4")
    with pytest.raises(Exception, match="lost before the commit"):
        run(earlier_call, triggering_call, crash=True)
    assert values(run(), "msg_offset") == [triggering_call["msg_offset"]]
    run(*burst(200, range(5, 9)), call(605, "other"))
    assert run(*burst(0, range(3), "too late")).count() == 1
    latest_partition = max((tmp_path / "checkpoint" / "open_windows").glob("slot=*"))
    assert values(spark.read.parquet(str(latest_partition)), CALLER_COL) == ["other"]


def test_early_alerts_log_each_number_once_and_evict_closed_windows(
    spark, feed, tmp_path
):
    alerts = AppendTable(f"{tmp_path}/alerts", EARLY_ALERT)
    log = f"{tmp_path}/work/open_windows"
    query = start_early_alerts(
        feed.stream, alerts.append, f"{tmp_path}/work", every=SECOND / 10
    )

    def process_and_read_log(*calls: dict) -> list:
        feed.add(calls)
        query.processAllAvailable()
        return values(spark.read.parquet(log), CALLER_COL, CALLED_COL, "batch_no")

    try:
        process_and_read_log(call(0, "a", "1"), call(0, "b", "1"))
        logged = process_and_read_log(call(1, "a", "1"), call(2, "a", "2"))
        assert logged == [("a", "1", 0), ("a", "2", 1), ("b", "1", 0)]
        process_and_read_log(call(700, "c", "1"))
        assert process_and_read_log(call(701, "c", "1")) == [("c", "1", 2)]
    finally:
        query.stop()


def test_session_closes_when_inactivity_exceeds_gap(feed, restarted):
    run = restarted(partial(start_session_alerts, feed.stream, more_than=2), SESSION)
    assert (
        run(
            call(0, called="1"), call(120, called="2"), *burst(0, [1] * 9, "one")
        ).count()
        == 0
    )
    assert (
        run(
            call(240, called="3"), call(240, called="1"), make_heartbeat_call(364.999)
        ).count()
        == 0
    )
    closed_sessions = run(call(360.001, called="4"), make_heartbeat_call(365))
    assert values(closed_sessions, *SESSION.names) == [
        ("100", at(0), at(240), 4, 3, 4.0)
    ]
    assert run(make_heartbeat_call(9999)).count() == 1


def test_late_calls_are_included_in_all_open_session_aggregates(feed, restarted):
    run = restarted(partial(start_session_alerts, feed.stream), SESSION)
    run(*(call(100 * n) for n in range(11)))
    with pytest.raises(Exception, match="lost before the commit"):
        run(*burst(1, range(20)), make_heartbeat_call(9999), crash=True)
    assert values(run(), "call_count", "distinct_called_count", "val_euro") == [
        (31, 21, 31.0)
    ]


def test_invalid_window_rule_is_rejected_before_job_starts(spark, feed, tmp_path):
    rule = SqlRule("faulty", "SELECT max(xdrid) AS xdrid FROM calls", window=MINUTE)
    with pytest.raises(ValueError, match="tenant is missing"):
        start_rules(feed.stream, [rule], print, str(tmp_path))
    rule_without_window = replace(presets.shared_target(), window=None)
    with pytest.raises(ValueError, match="declare its window"):
        start_rules(feed.stream, [rule_without_window], print, str(tmp_path))
    assert not spark.streams.active


def test_duration_sum_overflow_does_not_fail_job(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    store = WindowAlertStore(f"{tmp_path}/store")
    calls = [
        *burst(0, [1, 1], "unflagged", duration=2**63 - 1),
        *burst(0, [1, 1, 2, 3, 4], "overflows", duration=2**63 - 1),
        *burst(0, [1, 1], "cancels", duration=2**63 - 1),
        *burst(0, [2, 3, 4], "cancels", duration=-(2**62)),
    ]
    topic.publish(
        create_df(
            spark, map(call_message, [*calls, make_heartbeat_call(125)]), MESSAGE_SCHEMA
        ),
        Batch.single(),
    )
    job = partial(start_window_alert_job, spark, presets.top_callers(), topic, store)
    job(f"{tmp_path}/checkpoint", start_at="earliest", every=None).awaitTermination()
    actual = values(store.read(spark), "caller", "duration")
    assert actual == [("cancels", 2**62 - 2), ("overflows", None)]


def test_skewed_join_key_is_spread_across_partitions(spark, feed, restarted, tmp_path):
    pairs = one_ring_callbacks(feed.stream)
    calls = [
        call(0, "suspect", "victim", duration=1),
        *burst(1, ["suspect"] * 200, "victim"),
    ]
    assert restarted(partial(start, pairs), pairs.schema)(*calls).count() == 200
    operators = spark.read.format("state-metadata").load(f"{tmp_path}/checkpoint")
    join_id = operators.where("operatorName = 'symmetricHashJoin'").first().operatorId
    reader = spark.read.format("statestore").options(
        operatorId=join_id, joinSide="right"
    )
    partition_sizes = Counter(
        values(reader.load(f"{tmp_path}/checkpoint"), "partition_id")
    )
    assert len(partition_sizes) >= 4 and max(partition_sizes.values()) < 100


def test_callback_join_matches_in_any_arrival_order_and_evicts_state(feed, restarted):
    pairs = one_ring_callbacks(feed.stream)
    run = restarted(partial(start, pairs), pairs.schema)
    ring = call(0, "suspect", "a", duration=2)
    early_callback = call(4, "b", "suspect")
    feed.add([ring, early_callback])
    run(ring, call(0, "a", "suspect"), early_callback)
    actual = run(
        early_callback,
        call(1, "suspect", "b", duration=0),
        call(2, "suspect", "b", duration=3),
        call(1800, "a", "suspect"),
        call(1800.001, "a", "suspect"),
        make_heartbeat_call(9999),
    )
    assert values(actual, "victim_number", "callback_time") == [
        ("a", at(1800)),
        ("b", at(4)),
    ]
    assert run.state_rows() == 0


def test_watchlist_attaches_latest_preceding_alert(spark, feed, restarted):
    rows = [
        {
            "xdrid": xdrid,
            "raw_caller_number": "100",
            "event_time": time,
            "rule_name": "rule",
        }
        for xdrid, time in [("1", at(0)), ("2", at(60)), ("3", at(60)), ("4", None)]
    ]
    alerts = create_df(spark, rows, STORED_ALERT_SCHEMA)
    run = restarted(
        partial(start_watchlist, feed.stream, lambda _: alerts), WATCHED_CALL
    )
    run(call(86460), call(86460.001), call(70, "unwatched"))
    late = call(60)
    assert values(
        run(call(0), late, late, call(None)), "event_timestamp", "alert_xdrid"
    ) == [
        (at(60), "1"),
        (at(60), "1"),
        (at(86460), "3"),
    ]


def test_running_watchlist_picks_up_new_alerts(spark, feed, tmp_path):
    table = AlertTable(f"{tmp_path}/table")
    watched = AppendTable(f"{tmp_path}/out", WATCHED_CALL)
    query = start_watchlist(
        feed.stream,
        table.read,
        watched.append,
        f"{tmp_path}/checkpoint",
        every=SECOND / 10,
    )
    try:
        for caller in ("first", "second"):
            alert = {"xdrid": caller, CALLER_COL: caller, "event_time": at(0)}
            table.seed(create_df(spark, [alert], STORED_ALERT_SCHEMA))
            feed.add([call(60, "first"), call(60, "second")])
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(watched.read(spark), CALLER_COL) == ["first", "first", "second"]


def test_rule_versions_follow_deployment_schedule_across_crash(
    spark, feed, restarted, tmp_path
):
    v1 = make_catalog_rule("rule", slide_seconds=20)
    v2 = make_catalog_rule("rule", rule_version=2, metric="calls", slide_seconds=20)
    invalid = [make_catalog_rule(str(n), metric=None) for n in range(150)]
    deployments = [
        (v1, at(-20)),
        (v2, at(1)),
        (v1, None),
        *((rule, at(0)) for rule in invalid),
    ]
    schedule = [
        {
            "deployment_id": deployment_id,
            "rule_id": rule["rule_id"],
            "deployed_at": deployed_at,
        }
        for deployment_id, (rule, deployed_at) in enumerate(deployments)
    ]

    def start_job(sink, checkpoint, every):
        catalog = create_df(spark, [v1, v2, *invalid], SAVED_RULE_SCHEMA)
        job = CatalogJob(feed.stream, sink, checkpoint, every)
        return job.follow(catalog, create_df(spark, schedule, RULE_DEPLOYMENT_SCHEMA))

    run = restarted(start_job, CATALOG_ALERT_SCHEMA)
    with pytest.raises(Exception, match="lost before the commit"):
        run(*burst(30, [1, 2, 2]), make_heartbeat_call(45), crash=True)
    # This call arrives after the first window has closed, while the others are still open.
    alerts = run(call(35, called="3"), make_heartbeat_call(999))
    assert values(alerts, "window_start", "rule_version", "metric_value") == [
        (at(-20), 1, 2),
        (at(0), 1, 3),
        (at(20), 2, 4),
    ]
    report = SnapshotTable(f"{tmp_path}/checkpoint/invalid_rules", INVALID_RULE_SCHEMA)
    assert values(report.read(spark), "reason") == ["unknown_metric"] * 150


def test_catalog_alerts_are_independent_of_micro_batch_boundaries(
    spark, feed, tmp_path
):
    rules = [
        make_catalog_rule(
            f"{metric} {slide}", metric=metric, slide_seconds=slide, threshold=2
        )
        for metric in ("calls", "distinct_called")
        for slide in (None, 15)
    ]
    rng = random.Random(0)
    catalog = create_df(spark, rules, SAVED_RULE_SCHEMA)
    calls = [call(5 * n, rng.choice("ab"), rng.choice("1234")) for n in range(40)]
    for batch in (calls[:7], calls[7:16], [*calls[16:], make_heartbeat_call(999)]):
        feed.add(batch)
    per_file_stream = stream_parquet(
        spark, str(feed.folder), LANDED_CALL_SCHEMA, max_files=1
    )
    alerts = AppendTable(f"{tmp_path}/alerts", CATALOG_ALERT_SCHEMA)
    job = CatalogJob(
        per_file_stream, alerts.append, f"{tmp_path}/checkpoint", every=None
    )
    job.deploy(catalog, EPOCH).awaitTermination()
    expected = run_catalog(create_df(spark, calls), catalog)
    assert_same_rows(alerts.read(spark).toArrow(), expected.toArrow())


def test_redeploy_does_not_affect_unchanged_rules(spark, feed, tmp_path):
    unchanged = make_catalog_rule("steady")
    retired = make_catalog_rule("retired")
    changed = make_catalog_rule("changed")
    updates = [
        make_catalog_rule("retired", rule_version=2, is_active=False),
        make_catalog_rule("changed", rule_version=2, metric="calls"),
        make_catalog_rule("new"),
    ]
    alerts = AppendTable(f"{tmp_path}/alerts", CATALOG_ALERT_SCHEMA)
    make_job = partial(
        CatalogJob, feed.stream, alerts.append, f"{tmp_path}/checkpoint", every=None
    )

    feed.add([*burst(0, range(2)), call(70, called="1")])
    make_job().deploy(
        create_df(spark, [unchanged, retired, changed], SAVED_RULE_SCHEMA), EPOCH
    ).awaitTermination()
    feed.add([call(80, called="2"), *burst(120, range(2))])
    catalog = create_df(
        spark, [unchanged, retired, changed, *updates], SAVED_RULE_SCHEMA
    )
    make_job().deploy(catalog, effective=at(75)).awaitTermination()
    feed.add([make_heartbeat_call(185)])
    make_job().resume().awaitTermination()

    assert values(alerts.read(spark), "window_start", "rule_name", "rule_version") == [
        *(
            (at(start), name, 1)
            for start in (0, 60)
            for name in ("changed", "retired", "steady")
        ),
        (at(120), "changed", 2),
        (at(120), "new", 1),
        (at(120), "steady", 1),
    ]


def test_each_delivery_reports_its_late_calls(spark, tmp_path):
    next_day = {"kafka_timestamp": at(86400)}
    history = [
        *burst(0, range(2)),
        call(700, called="1"),
        *burst(10, [7, 7, 7], **next_day),
        call(610, called="2", **next_day),
        call(86400),
    ]
    replay = DailyReplayFeed(create_df(spark, history), BROKER_TIME_COL)
    rule = presets.distinct_number_rule(more_than=1, details=presets.volume())
    job = DeliveryJob(replay.stream(), rule, str(tmp_path))
    for day in replay.days:
        job.process(day, replay.deliver(day))
    first_day = date(2025, 3, 27)
    second_day = date(2025, 3, 28)
    assert values(
        job.alerts.read(spark), "window_start", "call_count", "emitted_on"
    ) == [
        (at(0), 2, first_day),
        (at(600), 2, second_day),
    ]
    report = values(job.report.read(spark), "delivery", "call_count", "late_count")
    assert report == [(first_day, 3, 0), (second_day, 5, 3)]


def test_starting_at_latest_offset_skips_backlog_only_on_first_run(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    store = WindowAlertStore(f"{tmp_path}/store")
    for calls in (
        burst(0, range(4), "before"),
        [*burst(0, range(4), "after"), make_heartbeat_call(125)],
    ):
        topic.publish(
            create_df(spark, map(call_message, calls), MESSAGE_SCHEMA), Batch.single()
        )
        start_window_alert_job(
            spark,
            presets.top_callers(),
            topic,
            store,
            f"{tmp_path}/checkpoint",
            every=None,
        ).awaitTermination()
    assert values(store.read(spark), "caller") == ["after"]


def test_two_jobs_share_alert_topic_and_tolerate_malformed_messages(spark, tmp_path):
    calls = FolderTopic(f"{tmp_path}/calls")
    alerts = FolderTopic(f"{tmp_path}/alerts")
    # The malformed message is synthetic test data.
    messages = [
        call_message(call(0)),
        {"msg_offset": 0, "msg_value": "{", "broker_time": at(0)},
    ]
    calls.publish(create_df(spark, messages, MESSAGE_SCHEMA), Batch.single())
    job = partial(
        start_alert_job, spark, call_topic=calls, alert_topic=alerts, every=None
    )
    broker_time_rules = [presets.copy_rule(BROKER_TIME_COL)]
    for _ in range(2):
        job([presets.copy_rule()], checkpoint=f"{tmp_path}/a").awaitTermination()
        job(
            broker_time_rules,
            checkpoint=f"{tmp_path}/b",
            time_format=SQL_TIMESTAMP_FORMAT,
        ).awaitTermination()
    published = map(json.loads, values(alerts.read(spark), "msg_value"))
    assert sorted((alert["event_time"], alert[CALLED_COL]) for alert in published) == [
        ("2025-03-27 10:00:01.000", "200"),
        ("2025-03-27T10:00:00.000Z", "200"),
    ]


def test_callback_job_buffers_only_calls_that_can_still_match(
    spark, feed, restarted, tmp_path
):
    run = restarted(partial(start_callbacks, feed.stream), CALLBACK_SCHEMA)
    expired = [
        *burst(-9000, range(50), "suspect", duration=1),
        call(-8000, "7", "suspect"),
    ]
    pending = [call(-100, "suspect", "a", duration=2), call(3, "a", "suspect")]
    with pytest.raises(Exception, match="lost before the commit"):
        run(
            *expired, call(-50), *pending, *pending, call(4, "b", "suspect"), crash=True
        )
    assert read_buffered_call_times(spark, tmp_path / "checkpoint") == [
        at(s) for s in (-100, -100, 3, 3, 4)
    ]
    actual = run(
        *pending,
        call(1, "suspect", "b", duration=0),
        call(1700, "a", "suspect"),
        call(1700.001, "a", "suspect"),
    )
    assert values(actual, "victim_number", "callback_time") == [
        ("7", at(-8000)),
        ("a", at(3)),
        ("a", at(1700)),
        ("b", at(4)),
    ]
    assert run.query.late_groups() == 1


def test_call_buffer_evicts_expired_calls_without_restart(spark, tmp_path):
    event_micros = unix_micros("event_timestamp")
    buffer = CallBuffer(
        f"{tmp_path}/held", lambda watermark: event_micros > watermark, MINUTE
    )
    for batch_id, seconds in enumerate((0, 1000, 1001)):
        buffer.advance(create_df(spark, [call(seconds)]), Batch("job", batch_id))
    assert read_buffered_call_times(spark, tmp_path) == [at(1000), at(1001)]


def test_sliding_windows_close_in_order_and_share_buffered_calls(
    spark, feed, restarted, tmp_path
):
    rule = presets.distinct_number_rule(size=3 * MINUTE, slide=MINUTE, more_than=1)
    run = restarted(
        partial(start_window_rule, feed.stream, rule), rule.windows(feed.stream).schema
    )
    run(call(-900), *burst(0, range(2)), make_heartbeat_call(65))
    assert read_buffered_call_times(spark, tmp_path / "checkpoint") == [
        at(0),
        at(1),
        at(65),
    ]
    # This call arrives after the first window has closed, while the others are still open.
    alerts = run(call(2, called="2"), make_heartbeat_call(185))
    counts = values(alerts, "window_start", "distinct_called_count")
    assert counts == [(at(-120), 2), (at(-60), 3), (at(0), 3)]


def test_low_volume_callers_are_filtered_before_sliding_window_expansion(spark):
    rule = presets.distinct_number_rule(slide=7 * SECOND)
    low_volume = [
        row for caller in range(200) for row in burst(0, range(10), f"quiet{caller}")
    ]
    calls = create_df(spark, [*low_volume, *burst(595, range(11), None)])
    results = []
    assert (
        count_shuffled_rows(
            spark, lambda: results.append(rule.windows(calls).toArrow())
        )
        < 5000
    )
    rule_without_prefilter = replace(rule, having="distinct_called_count > 10")
    assert results[0].num_rows > 80
    assert_same_rows(results[0], rule_without_prefilter.windows(calls).toArrow())


def test_each_rule_closes_and_evicts_its_own_windows(spark, feed, restarted, tmp_path):
    short_rule = presets.high_frequency_caller(2 * MINUTE, more_than=3, name="short")
    rules = [
        presets.copy_rule(),
        presets.high_frequency_caller(name="long"),
        short_rule,
    ]
    run = restarted(partial(start_rules, feed.stream, rules), ALERT_SCHEMA)
    with pytest.raises(Exception, match="lost before the commit"):
        run(*burst(0, range(11)), *burst(603, range(3)), call(None), crash=True)
    assert Counter(values(run(), "rule_name")) == {
        "simple_copy_rule": 15,
        "long": 1,
        "short": 1,
    }
    assert read_buffered_call_times(spark, tmp_path / "checkpoint") == sorted(
        [at(603), at(604), at(605)] * 2
    )
    alerts = run(call(610, called="3"), make_heartbeat_call(725))
    assert Counter(values(alerts, "rule_name")) == {
        "simple_copy_rule": 17,
        "long": 1,
        "short": 2,
    }


def test_replay_deduplication_is_applied_per_rule(feed, restarted):
    counting_rule = presets.high_frequency_caller(more_than=2, name="counting")
    rules = [counting_rule, replace(counting_rule, name="skipping", skip_replays=True)]
    run = restarted(partial(start_rules, feed.stream, rules), ALERT_SCHEMA)
    alerts = run(*burst(0, range(3)) * 2, make_heartbeat_call(605))
    assert values(alerts, "rule_name", "val_euro") == [
        ("counting", 6.0),
        ("skipping", 3.0),
    ]


def test_redeployed_rules_materialize_only_candidate_groups(spark, feed, tmp_path):
    alerts = AppendTable(f"{tmp_path}/alerts", CATALOG_ALERT_SCHEMA)
    written_counts = []

    def sink(df, batch):
        written_counts.append(spark.read.parquet(*df.inputFiles()).count())
        alerts.append(df, batch)

    job = CatalogJob(feed.stream, sink, f"{tmp_path}/checkpoint", every=None)
    for version, seconds in ((1, 0), (2, 120)):
        low_volume = [call(seconds, f"quiet{number}") for number in range(1000)]
        feed.add(
            [*low_volume, *burst(seconds, range(2)), make_heartbeat_call(seconds + 65)]
        )
        catalog = create_df(
            spark, [make_catalog_rule("rule", rule_version=version)], SAVED_RULE_SCHEMA
        )
        job.deploy(catalog, at(seconds)).awaitTermination()
    assert values(alerts.read(spark), "window_start", "rule_version") == [
        (at(0), 1),
        (at(120), 2),
    ]
    assert max(written_counts) < 100


def test_replay_partitions_history_by_day_without_execution_memory(spark):
    calls = [call(i % 9 * 86400) for i in range(90)]
    history = create_df(spark, calls).coalesce(1)
    replays = []
    assert (
        measure_execution_memory(
            spark, lambda: replays.append(DailyReplayFeed(history, BROKER_TIME_COL))
        )
        == 0
    )
    delivered = [values(replays[0].deliver(day), "xdrid") for day in replays[0].days]
    assert delivered == [[row["xdrid"] for row in calls[day::9]] for day in range(9)]


def test_replay_delivers_all_calls_when_days_exceed_open_file_limit(spark):
    calls = [call(i % 20 * 86400) for i in range(60)]
    replay = DailyReplayFeed(create_df(spark, calls).coalesce(1), BROKER_TIME_COL)
    delivered = [values(replay.deliver(day), "xdrid") for day in replay.days]
    assert delivered == [[row["xdrid"] for row in calls[day::20]] for day in range(20)]


def test_catalog_replay_prunes_unused_columns(spark, tmp_path):
    # Synthetic notes of random hex digits: 800 KB of incompressible data.
    notes = (random.Random(seed).randbytes(2000).hex() for seed in range(200))
    calls = [
        *(call(0, called=str(i), op35=note) for i, note in enumerate(notes)),
        make_heartbeat_call(86400),
    ]
    data_dir = write_tables(
        tmp_path, call_records=calls, detection_rules=[make_catalog_rule("rule")]
    )
    actual = []

    def run():
        alerts = live_rules.stream_rule_redeploy(spark, data_dir)
        actual.extend(values(alerts, "window_start", "metric_value"))

    assert 0 < measure_output_bytes(spark, run) < 200_000
    assert actual == [(at(0), 200)]
