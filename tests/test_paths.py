"""Tests for loaders, live reports and end-to-end pipelines. Malformed input is synthetic."""

from decimal import Decimal
from pathlib import Path

from tests.support import (
    make_alert_message,
    at,
    burst,
    call,
    call_message,
    make_csv_line,
    create_df,
    make_catalog_rule,
    values,
    write_tables,
)
from tollwatch.cli import main
from tollwatch.formats.alert_messages import REJECTED_ALERT_SCHEMA
from tollwatch.formats.call_messages import REJECTED_MESSAGE_SCHEMA
from tollwatch.functions.times import SECOND
from tollwatch.reports.alerts import PANELS_SCHEMA
from tollwatch.reports.calls import SUMMARY_SCHEMA
from tollwatch.reports.dashboards import ALERTS_DASHBOARD_SCHEMA, CALLS_DASHBOARD_SCHEMA
from tollwatch.rules import presets
from tollwatch.schemas import LINE_SCHEMA, MESSAGE_SCHEMA
from tollwatch.sources.call_files import CsvFolder, LineArchive
from tollwatch.sources.topics import FolderTopic
from tollwatch.stores.alerts import AlertTable, WindowAlertStore
from tollwatch.stores.appended import AppendTable, Batch
from tollwatch.stores.calls import CallStore
from tollwatch.stores.snapshots import SnapshotTable
from tollwatch.streaming import runner
from tollwatch.streaming.live_reports import refresh_alert_panels
from tollwatch.streaming.loaders import start_alert_loader
from tollwatch.streaming.paths import start_detection_pipeline, start_reporting_pipeline


def write_inbox_file(inbox, name: str, lines: list[str]) -> None:
    inbox.mkdir(exist_ok=True)
    (inbox / "incomplete").write_text("\n".join(lines))
    (inbox / "incomplete").rename(inbox / name)


def run_once(base_dir, *commands: str) -> None:
    """Run each CLI command on all available input, replacing ``@`` with ``base_dir``."""
    for index, command in enumerate(commands):
        args = [*command.split(), "--once", "--work", f"@/work/{index}"]
        main([arg.replace("@", str(base_dir)) for arg in args])


def test_detection_pipeline_resumes_and_runs_continuously(spark, tmp_path):
    inbox = tmp_path / "inbox"
    table = AlertTable(f"{tmp_path}/table")
    call_lines = [
        make_csv_line(i, called=str(i), val_euro="0.095", xdrid=f"id{i}")
        for i in range(11)
    ]
    overlong_caller_lines = [make_csv_line(i, "9" * 21, str(i)) for i in range(11)]
    write_inbox_file(inbox, "1.csv", call_lines[:6] + overlong_caller_lines)
    pipeline_args = (spark, CsvFolder(str(inbox)), table, str(tmp_path))
    start_detection_pipeline(*pipeline_args, every=None)
    assert table.read(spark).count() == 0

    pipeline = start_detection_pipeline(*pipeline_args, every=SECOND / 5)
    try:
        write_inbox_file(inbox, "2.csv", [*call_lines[6:], make_csv_line(605)])
        pipeline.catch_up()
    finally:
        pipeline.stop()
    assert not any(query.isActive for query in pipeline.queries)
    assert values(table.read(spark), "xdrid", "val_euro") == [("id9", Decimal("1.05"))]
    assert table.read(spark).first().processing_time is not None
    assert (
        AppendTable(f"{tmp_path}/rejected_alerts", REJECTED_ALERT_SCHEMA)
        .read(spark)
        .count()
        == 1
    )


def test_live_summary_moves_reingested_call_to_new_bucket(spark, tmp_path):
    archive = AppendTable(f"{tmp_path}/archive", LINE_SCHEMA)
    store = CallStore(f"{tmp_path}/store")
    report = SnapshotTable(f"{tmp_path}/report", SUMMARY_SCHEMA)

    def run_pipeline(*ingest_events: tuple[int, str]) -> list:
        lines = [
            {
                "line_id": second,
                "read_at": at(second),
                "line_text": make_csv_line(0, xdrid=xdrid),
            }
            for second, xdrid in ingest_events
        ]
        archive.append(create_df(spark, lines, LINE_SCHEMA))
        source = LineArchive(archive.path)
        start_reporting_pipeline(
            spark, source, store, report, str(tmp_path), every=None
        )
        return values(report.read(spark), "bucket_start", "call_count")

    assert run_pipeline((-86400, "a"), (0, "a"), (1, "")) == [
        (at(-86400), 1),
        (at(0), 1),
    ]
    assert run_pipeline((60, "a"), (61, "b")) == [(at(-86400), 1), (at(60), 2)]
    rejected_df = AppendTable(
        f"{tmp_path}/rejected_calls", REJECTED_MESSAGE_SCHEMA
    ).read(spark)
    assert values(rejected_df, "reason") == ["missing_id"]


def test_panels_reflect_alert_table_updates(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(runner, "BATCHES_PER_MAINTENANCE", 2)
    topic = FolderTopic(f"{tmp_path}/topic")
    table = AlertTable(f"{tmp_path}/table")
    panels = SnapshotTable(f"{tmp_path}/panels", PANELS_SCHEMA)
    extra_sinks = [runner.print_rows, refresh_alert_panels(table, panels, until=at(0))]
    for offset, carrier in enumerate(["first carrier", "second carrier"]):
        message = make_alert_message(
            offset, "a", carrier_in=carrier, event_time=at(0).isoformat()
        )
        topic.publish(create_df(spark, [message], MESSAGE_SCHEMA), Batch.single())
        start_alert_loader(
            spark,
            topic,
            table,
            f"{tmp_path}/checkpoint",
            quarantine=f"{tmp_path}/quarantine",
            also=extra_sinks,
            every=None,
        ).awaitTermination()
        inbound_df = panels.read(spark).where("panel = 'carrier_in'")
        assert values(inbound_df, "group_value", "alert_count") == [(carrier, 1)]
        assert carrier in capsys.readouterr().out
    assert len(table.table.superseded_folders(spark)) == 1


def test_cli_jobs_can_be_chained(spark, tmp_path):
    call_lines = [make_csv_line(i, called=str(i)) for i in range(11)]
    write_inbox_file(tmp_path / "in", "calls.csv", [*call_lines, make_csv_line(605)])
    run_once(
        tmp_path,
        "ingest-calls --input @/in --call-topic @/calls",
        "detect --call-topic @/calls --alert-topic @/alerts --rule high-frequency",
        "detect-bursts --call-topic @/calls --store @/bursts --start earliest",
        "load-calls --call-topic @/calls --store @/store --by-call-day",
        "load-alerts --alert-topic @/alerts --table @/table",
    )
    assert CallStore(f"{tmp_path}/store").read(spark).count() == 12
    assert WindowAlertStore(f"{tmp_path}/bursts").read(spark).count() == 1
    assert values(AlertTable(f"{tmp_path}/table").read(spark), "duration") == [660]


def test_cli_runs_monitoring_jobs(spark, tmp_path):
    calls = [
        *burst(0, range(11), duration=1),
        call(20, "3", "100"),
        call(9999, "quiet"),
    ]
    write_tables(
        tmp_path,
        call_records=calls,
        call_messages=map(call_message, calls),
        detection_rules=[make_catalog_rule("saved")],
        caller_reviews=[
            {
                "review_id": n,
                "raw_caller_number": caller,
                "is_fraud": n == 0,
                "reviewed_at": at(0),
            }
            for n, caller in enumerate(["100", "3", "quiet"])
        ],
    )
    path_args = ["--data", str(tmp_path), "--models", f"{tmp_path}/models"]
    main(["train", *path_args, "--held-out-from", "2025-04-01"])
    topic = "--call-topic @/call_messages.parquet"
    catalog = "--catalog @/detection_rules.parquet"
    run_once(
        tmp_path,
        f"watch early-alerts {topic} --output @/early",
        f"deploy-catalog {topic} {catalog} --output @/saved --effective 2025-01-01",
        f"score {topic} --models @/models --alert-topic @/scored",
    )
    for output in ("early", "saved", "scored"):
        assert spark.read.parquet(f"{tmp_path}/{output}").count() == 1


def test_cli_runs_sql_rules_dashboards_and_retention(spark, tmp_path):
    calls = [*burst(0, range(11), carrier_in="A"), call(605)]
    write_tables(tmp_path, call_messages=map(call_message, calls))
    write_inbox_file(
        tmp_path / "legacy", "old.csv", ["1,2,2025-03-27 10:00:00"] * 2 + ['"1,2']
    )
    rule_path = Path(presets.__file__).with_name("high_frequency_caller.sql")
    topic = "--call-topic @/call_messages.parquet"
    date_range = "--since 2025-03-27 --until 2025-03-28"
    run_once(
        tmp_path,
        f"detect {topic} --alert-topic @/alerts --window-rule mine {rule_path} 600 --per-batch 1",
        f"load-alerts --alert-topic @/alerts --table @/table --panels @/live/alerts {date_range}",
        f"load-calls {topic} --store @/store --legacy-input @/legacy --panels @/live/calls {date_range}",
    )
    for command in (
        f"serve-dashboards --table @/table --store @/store --output @/served {date_range} --carrier-in A",
        "expire --store @/store --summary @/summary --today 2025-03-29 --keep-days 1",
    ):
        main(command.replace("@", str(tmp_path)).split())

    for folder in ("live", "served"):
        alert_panels_df = SnapshotTable(
            f"{tmp_path}/{folder}/alerts", ALERTS_DASHBOARD_SCHEMA
        ).read(spark)
        assert values(
            alert_panels_df.where("panel = 'details'"), "rule_name", "duration"
        ) == [("mine", 660)]
        call_panels_df = SnapshotTable(
            f"{tmp_path}/{folder}/calls", CALLS_DASHBOARD_SCHEMA
        ).read(spark)
        nonempty_buckets = values(
            call_panels_df.where("call_count > 0"), "bucket_start", "call_count"
        )
        assert nonempty_buckets == [(at(0), 13), (at(600), 1)]
    assert values(spark.read.parquet(f"{tmp_path}/summary"), "call_count") == [14]
    assert spark.read.parquet(f"{tmp_path}/work/2/quarantine_lines").count() == 1


def test_topic_and_store_handle_sentinel_dates(spark, tmp_path):
    sentinels = {"first": "0001-01-01T00:00:00", "last": "9999-12-31T23:59:59-05:00"}
    lines = [
        make_csv_line(0, xdrid=xdrid, event_timestamp=ts)
        for xdrid, ts in sentinels.items()
    ]
    store = CallStore(f"{tmp_path}/store", time_col="event_timestamp")
    for index, file_lines in enumerate(
        [lines, [*lines, make_csv_line(0, xdrid="usual")]]
    ):
        write_inbox_file(tmp_path / "in", f"{index}.csv", file_lines)
        run_once(
            tmp_path,
            "ingest-calls --input @/in --call-topic @/calls",
            "load-calls --call-topic @/calls --store @/store --by-call-day",
        )
        store.maintain(spark)
    days_df = store.read(spark).selectExpr("xdrid", "string(store_day) AS day")
    assert values(days_df, "xdrid", "day") == [
        ("first", "0000-12-31"),
        ("last", "+10000-01-01"),
        ("usual", "2025-03-27"),
    ]
    assert values(store.search(spark, at(0), at(1)), "xdrid") == ["usual"]
