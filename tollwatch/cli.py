"""The command line: ``python -m tollwatch <command>``, or this file under ``spark-submit``.

A topic is ``kafka://host:port/name`` or a folder. The alert table is a ``jdbc:`` URL or a folder.
The call store and the window alert store are ``opensearch://nodes/index`` or a folder.
"""

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tollwatch import plans
from tollwatch.formats.call_messages import decode_calls, inspect_calls
from tollwatch.formats.payloads import ISO_TIMESTAMP_FORMAT, SQL_TIMESTAMP_FORMAT
from tollwatch.functions.times import DAY, MINUTE, SECOND, as_utc
from tollwatch.models.classifier import train_and_score
from tollwatch.reports import dashboards
from tollwatch.reports.alerts import PANEL_COLUMNS
from tollwatch.reports.calls import SUMMARY_SCHEMA, TimeAxis
from tollwatch.rules import presets
from tollwatch.rules.catalog import CATALOG_ALERT_SCHEMA
from tollwatch.rules.rule_set import Rule
from tollwatch.rules.sql_rule import SqlRule
from tollwatch.schemas import (
    BROKER_TIME_COL,
    CALL_TIME_COL,
    INGEST_TIME_COL,
    SAVED_RULE_SCHEMA,
)
from tollwatch.session import build_session
from tollwatch.sources.call_files import CsvFolder, read_switch_records
from tollwatch.sources.tables import read_table
from tollwatch.sources.topics import Topic, open_topic
from tollwatch.stores.addresses import (
    open_alert_table,
    open_call_store,
    open_window_alert_store,
)
from tollwatch.stores.alerts import RECORD_KEY, RULE_AND_RECORD_KEY
from tollwatch.stores.appended import AppendTable
from tollwatch.stores.calls import CallStore, open_legacy_store
from tollwatch.stores.retention import expire_calls
from tollwatch.stores.snapshots import SnapshotTable
from tollwatch.streaming import detection, ingest, live_reports, loaders, paths, runner
from tollwatch.streaming.callbacks import CALLBACK_SCHEMA, start_callbacks
from tollwatch.streaming.catalog_job import CatalogJob
from tollwatch.streaming.early_alerts import EARLY_ALERT, start_early_alerts
from tollwatch.streaming.scoring import start_scoring
from tollwatch.streaming.sessions import SESSION, start_session_alerts
from tollwatch.streaming.watchlist import WATCHED_CALL, start_watchlist

RULES: dict[str, Callable[[], Rule]] = {
    "high-frequency": lambda: presets.high_frequency_caller(exact_money=True),
    "route-spend": presets.route_spend,
    "shared-target": presets.shared_target,
    "copy": presets.copy_rule,
    "copy-on-broker-time": lambda: presets.copy_rule(BROKER_TIME_COL),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, on the active session if there is one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tollwatch").setLevel(logging.INFO)
    if options.command is list_plans:
        list_plans()
    else:
        options.command(
            SparkSession.getActiveSession() or build_session(options.master), options
        )


def ingest_calls(spark: SparkSession, options: Namespace) -> None:
    """Publish the calls of arriving CSV files to the call topic."""
    source = _files(options)
    topic = _open_target_topic(options.call_topic, options)
    ledger = f"{options.work}/ledger"
    ingest.start_ingest(
        spark, source, topic, ledger=ledger, **_get_loader_kwargs(options)
    ).awaitTermination()


def ingest_legacy(spark: SparkSession, options: Namespace) -> None:
    """Deliver the calls of three-column files to the call topic and a daily store."""
    ingest.start_legacy_ingest(
        spark,
        _files(options),
        _open_target_topic(options.call_topic, options),
        open_legacy_store(options.store),
        ledger=f"{options.work}/ledger",
        **_get_loader_kwargs(options),
    ).awaitTermination()


def ingest_switch(spark: SparkSession, options: Namespace) -> None:
    """Append the calls of arriving JSON switch records to a table."""
    records = read_switch_records(spark, options.input, stream=True)
    sink = ingest.switch_record_sink(options.store, f"{options.work}/quarantine")
    runner.start(records, sink, **_get_job_kwargs(options)).awaitTermination()


def inspect_topic(spark: SparkSession, options: Namespace) -> None:
    """Show the call topic as rules see it."""
    shown = inspect_calls(_calls(spark, options))
    runner.start(
        shown, runner.print_rows, **_get_job_kwargs(options)
    ).awaitTermination()


def detect(spark: SparkSession, options: Namespace) -> None:
    """Run rules over the call topic and publish their alerts."""
    detection.start_alert_job(
        spark,
        _load_rules(options),
        _open_source_topic(options.call_topic, options),
        _open_target_topic(options.alert_topic, options),
        start_at=options.start,
        time_format=SQL_TIMESTAMP_FORMAT if options.sql_times else ISO_TIMESTAMP_FORMAT,
        keyed=True,
        **_get_job_kwargs(options),
    ).awaitTermination()


def detect_bursts(spark: SparkSession, options: Namespace) -> None:
    """Run the short-burst rule over the call topic into the window alert store."""
    topic = _open_source_topic(options.call_topic, options)
    store = open_window_alert_store(options.store)
    detection.start_window_alert_job(
        spark,
        presets.top_callers(),
        topic,
        store,
        start_at=options.start,
        **_get_job_kwargs(options),
    ).awaitTermination()


def watch(spark: SparkSession, options: Namespace) -> None:
    """Append early alerts, dialling sessions or one-ring callbacks to a table."""
    calls = _calls(spark, options)
    if options.pattern == "callbacks":
        job = partial(start_callbacks, calls)
        schema = CALLBACK_SCHEMA
    elif options.pattern == "sessions":
        job = partial(start_session_alerts, calls)
        schema = SESSION
    else:
        job = partial(start_early_alerts, calls)
        schema = EARLY_ALERT
    job(
        AppendTable(options.output, schema).append, **_get_job_kwargs(options)
    ).awaitTermination()


def watch_alerted(spark: SparkSession, options: Namespace) -> None:
    """Append the calls of callers with a recent alert to a table."""
    alerts = open_alert_table(options.table).read
    sink = AppendTable(options.output, WATCHED_CALL).append
    start_watchlist(
        _calls(spark, options), alerts, sink, **_get_job_kwargs(options)
    ).awaitTermination()


def deploy_catalog(spark: SparkSession, options: Namespace) -> None:
    """Put a table of saved rules in force, and append their alerts to a table."""
    sink = AppendTable(options.output, CATALOG_ALERT_SCHEMA).append
    catalog = spark.read.schema(SAVED_RULE_SCHEMA).parquet(options.catalog)
    job = CatalogJob(_calls(spark, options), sink, **_get_job_kwargs(options))
    job.deploy(catalog, options.effective).awaitTermination()


def train(spark: SparkSession, options: Namespace) -> None:
    """Train and save the fraud model from landed calls and verdicts."""
    calls = read_table(spark, options.data, "call_records")
    reviews = read_table(spark, options.data, "caller_reviews")
    train_and_score(calls, reviews, options.held_out_from, options.models)


def score(spark: SparkSession, options: Namespace) -> None:
    """Score the callers on the call topic with the saved model, and publish high scores."""
    sink = detection.create_alert_sink(
        _open_target_topic(options.alert_topic, options), keyed=True
    )
    start_scoring(
        _calls(spark, options), options.models, sink, **_get_job_kwargs(options)
    ).awaitTermination()


def load_calls(spark: SparkSession, options: Namespace) -> None:
    """Upsert the call topic, and any legacy files, into the daily call store."""
    topic = _open_source_topic(options.call_topic, options)
    store = open_call_store(options.store, _get_store_time_column(options))
    also = []
    if options.panels:
        if not (isinstance(store, CallStore) and options.since and options.until):
            raise SystemExit("--panels needs --since, --until and a store in a folder")
        panels = SnapshotTable(options.panels, dashboards.CALLS_DASHBOARD_SCHEMA)
        also.append(
            live_reports.refresh_calls_dashboard(
                store, panels, _build_time_axis(options)
            )
        )
    legacy = options.legacy_input and CsvFolder(options.legacy_input, options.per_batch)
    query = loaders.start_call_loader(
        spark, topic, store, legacy=legacy, also=also, **_get_loader_kwargs(options)
    )
    query.awaitTermination()


def load_alerts(spark: SparkSession, options: Namespace) -> None:
    """Upsert the alert topic into the alert table."""
    topic = _open_source_topic(options.alert_topic, options)
    table = open_alert_table(options.table, _get_alert_key(options))
    also = [runner.print_rows] if options.debug else []
    if options.panels:
        panels = SnapshotTable(options.panels, dashboards.ALERTS_DASHBOARD_SCHEMA)
        start, end = _get_time_range(options)
        view = {
            "span": end - start,
            "until": options.until,
            **_get_alert_filters(options),
        }
        also.append(live_reports.refresh_alerts_dashboard(table, panels, **view))
    query = loaders.start_alert_loader(
        spark, topic, table, also=also, **_get_loader_kwargs(options)
    )
    query.awaitTermination()


def serve_dashboards(spark: SparkSession, options: Namespace) -> None:
    """Write the panels of the alert table, the call store or both, for a range and filters."""
    if not options.table and not options.store:
        raise SystemExit("give --table, --store or both")
    if options.table:
        alerts = open_alert_table(options.table, _get_alert_key(options)).read(spark)
        panels = dashboards.build_alerts_dashboard(
            alerts, *_get_time_range(options), **_get_alert_filters(options)
        )
        SnapshotTable(
            f"{options.output}/alerts", dashboards.ALERTS_DASHBOARD_SCHEMA
        ).write(panels)
    if options.store:
        store = open_call_store(options.store, _get_store_time_column(options))
        panels = dashboards.build_calls_dashboard(
            spark, store, _build_time_axis(options)
        )
        SnapshotTable(
            f"{options.output}/calls", dashboards.CALLS_DASHBOARD_SCHEMA
        ).write(panels)


def expire(spark: SparkSession, options: Namespace) -> None:
    """Replace the call store's old days by daily totals."""
    today = options.today or datetime.now(UTC).date()
    expire_calls(
        spark, CallStore(options.store), options.summary, today, options.keep_days
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the batches of an output, quarantine or folder topic, and list the spent folders."""
    schema = spark.read.parquet(options.table).drop("batch").schema
    table = AppendTable(options.table, schema)
    table.compact(spark)
    print(*table.superseded_folders(spark), sep="\n")


def detection_path(spark: SparkSession, options: Namespace) -> None:
    """Run ingest, rules and the alert loader together."""
    source = _files(options)
    table = open_alert_table(options.table)
    paths.start_detection_pipeline(
        spark,
        source,
        table,
        options.work,
        rules=_load_rules(options),
        every=_every(options),
    ).wait()


def reporting_path(spark: SparkSession, options: Namespace) -> None:
    """Run ingest, the call loader and the live summary together."""
    source = _files(options)
    store = CallStore(options.store)
    report = SnapshotTable(options.report, SUMMARY_SCHEMA)
    paths.start_reporting_pipeline(
        spark, source, store, report, options.work, every=_every(options)
    ).wait()


def run_plan(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made plan over a folder of landed tables."""
    available = find_plans()
    if options.name not in available:
        raise SystemExit(f"there is no plan named {options.name}; see list-plans")
    result = available[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def list_plans() -> None:
    """List the ready-made plans."""
    for name, plan in find_plans().items():
        print(f"{name}: {_get_docstring_summary(plan)}")


def find_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of ``tollwatch.plans`` that take a session and a data folder."""
    found = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            public = inspect.isfunction(member) and not name.startswith("_")
            if public and list(inspect.signature(member).parameters) == [
                "spark",
                "data_dir",
            ]:
                found[name] = member
    return found


def _every(options: Namespace) -> runner.TriggerInterval:
    return None if options.once else options.every * SECOND


def _get_job_kwargs(options: Namespace) -> dict:
    return {"checkpoint": f"{options.work}/checkpoint", "every": _every(options)}


def _get_loader_kwargs(options: Namespace) -> dict:
    return {**_get_job_kwargs(options), "quarantine": f"{options.work}/quarantine"}


def _calls(spark: SparkSession, options: Namespace) -> DataFrame:
    topic = _open_source_topic(options.call_topic, options)
    return decode_calls(topic.stream(spark, _get_job_kwargs(options)["checkpoint"]))


def _open_source_topic(address: str, options: Namespace) -> Topic:
    return open_topic(address, dict(options.broker_option), options.per_batch)


def _open_target_topic(address: str, options: Namespace) -> Topic:
    return open_topic(address, dict(options.broker_option))


def _files(options: Namespace) -> CsvFolder:
    return CsvFolder(options.input, options.per_batch)


def _get_time_range(options: Namespace) -> tuple[datetime, datetime]:
    end = as_utc(options.until) if options.until else datetime.now(UTC)
    return as_utc(options.since) if options.since else end - 365 * DAY, end


def _build_time_axis(options: Namespace) -> TimeAxis:
    if options.bucket_minutes:
        return TimeAxis(
            *_get_time_range(options),
            options.bucket_minutes * MINUTE,
            _get_store_time_column(options),
        )
    return TimeAxis.fitting(
        *_get_time_range(options), time_col=_get_store_time_column(options)
    )


def _get_store_time_column(options: Namespace) -> str:
    return CALL_TIME_COL if options.by_call_day else INGEST_TIME_COL


def _get_alert_key(options: Namespace) -> tuple[str, ...]:
    return RULE_AND_RECORD_KEY if options.per_rule else RECORD_KEY


def _get_alert_filters(options: Namespace) -> dict[str, str]:
    return {column: getattr(options, column) for column in PANEL_COLUMNS}


def _load_rules(options: Namespace) -> list[Rule]:
    written = [SqlRule.from_file(name, path) for name, path in options.sql_rule]
    written += [
        SqlRule.from_file(name, path, float(seconds) * SECOND)
        for name, path, seconds in options.window_rule
    ]
    standard = options.rule or ([] if written else ["high-frequency"])
    return [RULES[name]() for name in standard] + written


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tollwatch", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function: Callable, *locations: str) -> ArgumentParser:
        added = commands.add_parser(
            function.__name__.replace("_", "-"), help=_get_docstring_summary(function)
        )
        added.set_defaults(command=function)
        for location in locations:
            added.add_argument(f"--{location}", required=True)
        return added

    def job(function: Callable, *locations: str) -> ArgumentParser:
        added = command(function, *locations)
        added.add_argument(
            "--work", required=True, help="folder for checkpoint and quarantine"
        )
        added.add_argument(
            "--every", type=float, default=5, help="seconds between batches"
        )
        added.add_argument("--once", action="store_true", help="catch up, then stop")
        added.add_argument(
            "--per-batch", type=int, help="most messages, or files, in one batch"
        )
        added.add_argument(
            "--broker-option",
            action="append",
            nargs=2,
            metavar=("NAME", "VALUE"),
            default=[],
        )
        return added

    def with_range(added: ArgumentParser) -> ArgumentParser:
        added.add_argument(
            "--since", type=datetime.fromisoformat, help="by default a year back"
        )
        added.add_argument(
            "--until", type=datetime.fromisoformat, help="included; by default now"
        )
        return added

    def on_calls(added: ArgumentParser) -> ArgumentParser:
        added.add_argument(
            "--bucket-minutes", type=float, help="by default fitted to the range"
        )
        added.add_argument(
            "--by-call-day",
            action="store_true",
            help="file calls by their own day, not by ingest",
        )
        return added

    def on_alerts(added: ArgumentParser) -> ArgumentParser:
        added.add_argument(
            "--per-rule", action="store_true", help="key by rule and record id"
        )
        for column in PANEL_COLUMNS:
            added.add_argument(
                f"--{column.replace('_', '-')}", default="", help="filters details"
            )
        return added

    def rule_job(function: Callable, *locations: str) -> ArgumentParser:
        added = job(function, *locations)
        added.add_argument("--rule", action="append", choices=RULES, default=[])
        added.add_argument(
            "--sql-rule", action="append", nargs=2, metavar=("NAME", "FILE"), default=[]
        )
        added.add_argument(
            "--window-rule",
            action="append",
            nargs=3,
            metavar=("NAME", "FILE", "SECONDS"),
            default=[],
            help="a SQL rule that groups by a tumbling window of that length",
        )
        return added

    job(ingest_calls, "input", "call-topic")
    job(ingest_legacy, "input", "call-topic", "store")
    job(ingest_switch, "input", "store")
    job(inspect_topic, "call-topic")
    detector = rule_job(detect, "call-topic", "alert-topic")
    detector.add_argument("--start", choices=("earliest", "latest"), default="earliest")
    detector.add_argument(
        "--sql-times",
        action="store_true",
        help="publish times with a space and no offset",
    )
    job(detect_bursts, "call-topic", "store").add_argument(
        "--start", choices=("earliest", "latest"), default="latest"
    )
    job(watch, "call-topic", "output").add_argument(
        "pattern", choices=("early-alerts", "sessions", "callbacks")
    )
    job(watch_alerted, "call-topic", "table", "output")
    job(deploy_catalog, "call-topic", "catalog", "output").add_argument(
        "--effective",
        type=datetime.fromisoformat,
        help="call time of the change; by default now",
    )
    command(train, "data", "models").add_argument(
        "--held-out-from",
        type=datetime.fromisoformat,
        required=True,
        help="test on later verdicts",
    )
    job(score, "call-topic", "models", "alert-topic")
    calls = on_calls(with_range(job(load_calls, "call-topic", "store")))
    calls.add_argument(
        "--legacy-input", help="folder of three-column files to store as well"
    )
    calls.add_argument(
        "--panels", help="folder in which to keep the calls dashboard current"
    )
    served = on_alerts(on_calls(with_range(command(serve_dashboards, "output"))))
    served.add_argument("--table", help="the alert table")
    served.add_argument("--store", help="the call store")
    command(compact, "table")
    retention = command(expire, "store", "summary")
    retention.add_argument("--keep-days", type=int, default=30)
    retention.add_argument(
        "--today", type=date.fromisoformat, help="by default the date in UTC"
    )
    alerts = on_alerts(with_range(job(load_alerts, "alert-topic", "table")))
    alerts.add_argument(
        "--panels", help="folder in which to keep the alerts dashboard current"
    )
    alerts.add_argument("--debug", action="store_true", help="also print the alerts")
    rule_job(detection_path, "input", "table")
    job(reporting_path, "input", "store", "report")
    plan = command(run_plan, "data")
    plan.add_argument("name")
    plan.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    command(list_plans)
    return parser


if __name__ == "__main__":
    main()
