"""Tests for the ingest jobs using real files. Malformed lines and records are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest

from tests.support import at, make_csv_line, create_df, records, values
from tollwatch.formats.call_lines import (
    REJECTED_LINE_SCHEMA,
    classify_lines,
    line_faults,
)
from tollwatch.formats.call_messages import (
    dead_letters,
    decode_calls,
    decode_legacy_calls,
)
from tollwatch.formats.switch_records import SWITCH_CALL_SCHEMA, profile_fields
from tollwatch.schemas import (
    CALL_SCHEMA,
    CALLER_COL,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    SWITCH_RECORD_SCHEMA,
)
from tollwatch.sources.call_files import (
    CsvFolder,
    read_calls,
    read_legacy_calls,
    read_switch_records,
)
from tollwatch.sources.topics import FolderTopic
from tollwatch.stores.appended import AppendTable, Batch
from tollwatch.stores.calls import open_legacy_store
from tollwatch.streaming.ingest import (
    read_ledger,
    start_ingest,
    start_legacy_ingest,
    switch_record_sink,
)

HEADER = ",".join(CALL_SCHEMA.names)


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


@pytest.fixture
def job(tmp_path) -> dict:
    paths = {
        name: f"{tmp_path}/{name}" for name in ("checkpoint", "quarantine", "ledger")
    }
    return {**paths, "every": None}


def test_read_calls_maps_columns_by_position_and_drops_headers_on_any_line(
    spark, inbox
):
    lines = [
        make_csv_line(0, "007", tenant="", duration="12.7", val_euro="abc", xdrid="1")
        + "\r",
        HEADER,
        "  ",
        make_csv_line(1, tenant='"North, ""A"""', xdrid="2") + ",extra",
        "Short,2.5",
    ]
    (inbox / "a.csv").write_text("\n".join(lines))
    (inbox / "ignored.txt").write_text(make_csv_line(2))
    columns = [
        "xdrid",
        "tenant",
        CALLER_COL,
        "duration",
        "op35",
        "event_timestamp",
        "val_euro",
    ]
    assert values(read_calls(spark, str(inbox)), *columns) == [
        (None, "Short", None, None, "", None, 2.5),
        ("1", None, "007", 12, "", at(0), None),
        ("2", 'North, "A"', "100", 60, "", at(1), 1.0),
    ]


def test_ingest_resumes_with_new_files_only(spark, inbox, tmp_path, job):
    topic = FolderTopic(f"{tmp_path}/topic")
    (inbox / "first file.csv").write_text(
        f'{HEADER}\n{make_csv_line(0, xdrid="1")}\nx"y\n\n'
    )
    start_ingest(spark, CsvFolder(str(inbox)), topic, **job).awaitTermination()
    (inbox / "a+b.csv").write_text(
        f"{make_csv_line(1, xdrid='2')}\n{make_csv_line(2, xdrid='1')}\n"
    )
    for _ in range(2):
        start_ingest(spark, CsvFolder(str(inbox)), topic, **job).awaitTermination()

    messages = records(topic.read(spark).orderBy("msg_offset"))
    assert [message["msg_key"] for message in messages] == ["1", "2", "1"]
    payload = json.loads(messages[0]["msg_value"])
    assert payload["event_timestamp"] == "2025-03-27T10:00:00.000Z"
    assert (payload["event_type"], payload["economicUnitValue"]) == (
        "call_record",
        None,
    )
    assert datetime.fromisoformat(payload["@timestamp"]) == messages[0]["broker_time"]

    rejected_df = AppendTable(job["quarantine"], REJECTED_LINE_SCHEMA).read(spark)
    assert values(rejected_df, "file_name", "line_no", "line_text") == [
        ("first file.csv", 3, 'x"y')
    ]
    count_cols = [
        "line_count",
        "blank_lines",
        "bad_lines",
        "header_lines",
        "call_lines",
    ]
    assert values(
        read_ledger(spark, job["ledger"]), "file_name", "read_count", *count_cols
    ) == [
        ("a+b.csv", 1, 2, 0, 0, 0, 2),
        ("first file.csv", 1, 4, 1, 1, 1, 1),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, inbox, configure):
    configure("spark.sql.files.maxPartitionBytes", "100")
    for name in ("a.csv", "b.csv"):
        (inbox / name).write_text("\n".join(map(str, range(1, 201))))
    source = CsvFolder(str(inbox))
    assert source.read(spark).select("block_start").distinct().count() > 3
    lines = records(source.number(source.read(spark)).orderBy("line_id"))
    assert [line["line_no"] for line in lines] == [*range(1, 201)] * 2
    assert all(line["line_text"] == str(line["line_no"]) for line in lines)


def test_legacy_ingest_recovers_from_failure_between_sink_writes(
    spark, inbox, tmp_path, job
):
    class FailingStore:
        def append(self, df, batch):
            raise OSError("disk full")

    (inbox / "old.csv").write_text(
        "caller,called,timestamp\n01,02,2025-03-27 23:30:00\n"
    )
    source = CsvFolder(str(inbox))
    topic = FolderTopic(f"{tmp_path}/topic")
    with pytest.raises(Exception, match="disk full"):
        start_legacy_ingest(
            spark, source, topic, FailingStore(), **job
        ).awaitTermination()
    store = open_legacy_store(f"{tmp_path}/store")
    start_legacy_ingest(spark, source, topic, store, **job).awaitTermination()

    expected = [("01", datetime(2025, 3, 27, 23, 30, tzinfo=UTC)), ("caller", None)]
    direct_read_df = read_legacy_calls(spark, str(inbox))
    for calls_df in (
        store.read(spark),
        decode_legacy_calls(topic.read(spark)),
        direct_read_df,
    ):
        assert values(calls_df, "raw_caller_number", "event_timestamp") == expected
    assert values(store.read(spark), "store_day")[0] == date(2025, 3, 27)
    assert values(topic.read(spark), "msg_key") == [None, None]
    assert direct_read_df.columns == CALL_SCHEMA.names
    assert (inbox / "old.csv").exists()


def test_switch_records_are_projected_or_quarantined(spark, inbox, tmp_path):
    valid_record = {
        "xdr_id": 999999999999999999,
        "timestamp": "2025-03-27T12:00:00.000+0200",
        "op1": 5,
    }
    (inbox / "whole.json").write_text(json.dumps(valid_record, indent=2))
    (inbox / "cut.json").write_text('{\n  "xdr_id": 1,')
    sink = switch_record_sink(f"{tmp_path}/calls", f"{tmp_path}/quarantine")
    sink(read_switch_records(spark, str(inbox)), Batch.single())
    calls_df = AppendTable(f"{tmp_path}/calls", SWITCH_CALL_SCHEMA).read(spark)
    assert values(calls_df, "xdrid", "event_timestamp", "op35") == [
        ("9" * 18, at(0), "")
    ]
    rejected_df = AppendTable(f"{tmp_path}/quarantine", SWITCH_RECORD_SCHEMA).read(
        spark
    )
    assert values(rejected_df, "file_name") == ["cut.json"]


def test_field_profile_counts_each_value_type(spark):
    payloads = [
        '{"a":"\\u00e9𝄞","b":1e400}',
        '{"a":null,"b":[1]}',
        '{"a":2.5,"A":true}',
        "{}",
        "{",
    ]
    df = create_df(
        spark,
        ({"file_name": "f", "record_json": text} for text in payloads),
        SWITCH_RECORD_SCHEMA,
    )
    profile_df = profile_fields(df)
    assert values(profile_df, *profile_df.columns) == [
        ("A", 3, 0, 0, 0, 1, None),
        ("a", 1, 1, 1, 1, 0, 2),
        ("b", 2, 0, 0, 1, 1, None),
    ]


def test_line_faults_reports_all_validation_errors(spark):
    lines = [
        make_csv_line(0),
        HEADER,
        '"open',
        "A,x,1e12",
        make_csv_line(0, event_timestamp=" now") + ",",
    ]
    rows = (
        {"line_id": i, "line_no": i, "line_text": line} for i, line in enumerate(lines)
    )
    faults_df = line_faults(classify_lines(create_df(spark, rows, LINE_SCHEMA)))
    assert values(faults_df, "line_id", "fault", "raw_value") == [
        (2, "bad_quoting", None),
        (3, "bad_duration", "1e12"),
        (3, "bad_val_euro", "x"),
        (3, "missing_event_timestamp", None),
        (3, "missing_xdrid", None),
        (3, "too_few_fields", None),
        (4, "bad_event_timestamp", " now"),
        (4, "too_many_fields", None),
    ]


def test_message_decoding_is_permissive_and_dead_letters_include_reason(spark):
    valid_payload = {
        "xdrid": 7,
        "duration": "3000000000",
        "val_euro": " 2.5 ",
        "event_timestamp": "2025-03-27 11:00:00",
        "kafka_timestamp": "2001-01-01T00:00:00Z",
    }
    payloads = [
        json.dumps(valid_payload),
        None,
        '{"xdrid":',
        "{}",
        '{"event_timestamp":17}',
    ]
    rows = (
        {"msg_offset": i, "msg_value": p, "broker_time": at(9)}
        for i, p in enumerate(payloads)
    )
    messages_df = create_df(spark, rows, MESSAGE_SCHEMA)
    columns = [
        "msg_offset",
        "xdrid",
        "duration",
        "event_timestamp",
        "kafka_timestamp",
        "val_euro",
    ]
    assert values(decode_calls(messages_df), *columns) == [
        (0, "7", None, at(0), at(9), 2.5),
        (3, None, None, None, at(9), None),
        (4, None, None, None, at(9), None),
    ]
    assert (
        values(decode_calls(messages_df, long_durations=True), "duration")[-1]
        == 3_000_000_000
    )
    assert values(dead_letters(messages_df), "msg_offset", "reason") == [
        (1, "no_value"),
        (2, "malformed"),
        (3, "missing_time"),
        (4, "bad_time"),
    ]
