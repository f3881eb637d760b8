import json
import shutil
from datetime import date
from decimal import Decimal
from urllib.parse import urlparse

import pytest

from tests.support import make_alert_message, at, call, create_df, records, values
from tollwatch.cli import main
from tollwatch.formats.alert_messages import (
    check_alerts,
    decode_alerts,
    encode_alerts,
    explode_violations,
    rejected_alerts,
    valid_alerts,
)
from tollwatch.formats.payloads import ISO_TIMESTAMP_FORMAT, SQL_TIMESTAMP_FORMAT
from tollwatch.rules.presets import copy_rule
from tollwatch.schemas import (
    CALL_TIME_COL,
    LONG,
    MESSAGE_SCHEMA,
    STORED_ALERT_SCHEMA,
    WINDOW_ALERT_SCHEMA,
    record,
)
from tollwatch.sources.replay import split_by_offset
from tollwatch.stores.alerts import RULE_AND_RECORD_KEY, AlertTable, WindowAlertStore
from tollwatch.stores.appended import AppendTable, Batch
from tollwatch.stores.calls import REJECTED_CALL_SCHEMA, CallStore
from tollwatch.stores.snapshots import SnapshotTable

DAY = 86400
ID_SCHEMA = record(id=LONG)


def parse_valid_alerts(spark, *messages):
    return valid_alerts(check_alerts(create_df(spark, messages, MESSAGE_SCHEMA)))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0, 2)])
def test_call_store_upsert_is_idempotent_and_order_independent(spark, tmp_path, order):
    batches = [
        [call(0, xdrid="a", tenant="first"), call(1, xdrid="b", tenant="only")],
        [call(2, xdrid="a", tenant=None)],
        [call(DAY, xdrid="a", tenant="next day")],
    ]
    store = CallStore(str(tmp_path))
    for batch_index in order:
        store.upsert(create_df(spark, batches[batch_index]))
    assert values(store.read(spark), "store_day", "xdrid", "tenant") == [
        (date(2025, 3, 27), "a", None),
        (date(2025, 3, 27), "b", "only"),
        (date(2025, 3, 28), "a", "next day"),
    ]


def test_load_preserves_other_partitions_and_quarantines_once(spark, tmp_path):
    store = CallStore(f"{tmp_path}/store", time_col=CALL_TIME_COL)
    store.upsert(create_df(spark, [call(0)]))
    partition_dir = tmp_path / "store" / "store_day=2025-03-27"
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in partition_dir.rglob("*")
    }
    late_batch = create_df(spark, [call(-DAY), call(None), call(0, xdrid=None)])
    for _ in range(2):
        store.load(late_batch, f"{tmp_path}/quarantine", Batch("load", 1))
    assert {
        path: path.stat().st_mtime_ns for path in partition_dir.rglob("*")
    } == original_mtimes
    assert store.read(spark).count() == 2
    rejected = AppendTable(f"{tmp_path}/quarantine", REJECTED_CALL_SCHEMA).read(spark)
    assert values(rejected, "reason") == ["missing_id", "missing_time"]


def test_search_prunes_partitions_and_excludes_superseded_versions(spark, tmp_path):
    store = CallStore(str(tmp_path))
    calls = [
        call(0, xdrid="moved", tenant="A"),
        call(1, xdrid="moved", tenant="B"),
        call(2, xdrid="found", tenant="A"),
        call(3, xdrid="padded", tenant="A "),
        call(DAY, xdrid="later", tenant="A"),
    ]
    store.upsert(create_df(spark, calls))
    matches = store.search(spark, at(0), at(60), tenant="A", carrier_in="")
    assert values(matches, "xdrid") == ["found"]
    assert all("store_day=2025-03-27" in path for path in matches.inputFiles())


def test_compaction_drops_superseded_versions_and_preserves_results(spark, tmp_path):
    store = CallStore(str(tmp_path))
    old_call = call(0, xdrid="a")
    new_call = call(1, xdrid="a")
    next_day_call = call(DAY, xdrid="a")
    store.upsert(create_df(spark, [old_call, new_call, new_call]))
    store.table.compact(spark)
    assert spark.read.parquet(*store.read(spark).inputFiles()).count() == 1
    store.table.compact(spark)
    assert len(store.table.superseded_folders(spark)) == 1

    store.upsert(create_df(spark, [old_call, next_day_call]))
    expected = [new_call["msg_offset"], next_day_call["msg_offset"]]
    assert values(store.read(spark), "msg_offset") == expected
    store.table.compact(spark, growth=10)
    assert len(store.table.superseded_folders(spark)) == 2
    assert values(store.read(spark), "msg_offset") == expected


def test_offset_batches_cover_every_row_once(spark):
    rows = [call(0, msg_offset=offset) for offset in (-5, 0, 1, 1, 7, 2**62)]
    batches = [
        values(batch, "msg_offset")
        for batch in split_by_offset(create_df(spark, rows), 3)
    ]
    assert len(batches) == 3
    assert sum(batches, []) == [-5, 0, 1, 1, 7, 2**62]
    assert not list(split_by_offset(create_df(spark, []), 3))


def test_alert_upsert_overwrites_fields_but_preserves_first_processing_time(
    spark, tmp_path
):
    table = AlertTable(str(tmp_path))
    existing_alert = {
        "xdrid": "old",
        "rule_name": "manual",
        "tenant": "A",
        "processing_time": at(999),
    }
    table.seed(create_df(spark, [existing_alert], STORED_ALERT_SCHEMA))
    older_batch = parse_valid_alerts(
        spark, make_alert_message(1, "new", "first", tenant="A")
    )
    newer_batch = parse_valid_alerts(
        spark,
        make_alert_message(2, "new", "second"),
        make_alert_message(3, "old", "third"),
    )
    table.upsert(newer_batch)
    table.maintain(spark)
    for batch in (older_batch, newer_batch, older_batch):
        table.upsert(batch)
    assert values(
        table.read(spark), "xdrid", "rule_name", "tenant", "processing_time"
    ) == [
        ("new", "second", None, at(1)),
        ("old", "third", None, at(999)),
    ]


def test_rule_and_record_key_keeps_one_alert_per_rule(spark, tmp_path):
    table = AlertTable(str(tmp_path), RULE_AND_RECORD_KEY)
    table.upsert(
        parse_valid_alerts(
            spark,
            make_alert_message(1, "a", "first"),
            make_alert_message(2, "a", "second"),
        )
    )
    assert values(table.read(spark), "rule_name") == ["first", "second"]


def test_alert_upsert_breaks_offset_ties_by_latest_event_time(spark, tmp_path):
    same_offset_messages = [
        make_alert_message(
            1, "a", event_time="2025-03-27 10:00:00", raw_caller_number="9"
        ),
        make_alert_message(
            1, "a", event_time="2025-03-27 11:00:00", raw_caller_number="2"
        ),
        make_alert_message(
            1, "a", event_time="2025-03-27 11:00:00", raw_caller_number=None
        ),
    ]
    table = AlertTable(str(tmp_path))
    table.upsert(parse_valid_alerts(spark, *same_offset_messages))
    assert values(table.read(spark), "raw_caller_number") == ["2"]


def test_every_constraint_violation_is_reported(spark):
    # The invalid messages are synthetic test data.
    messages = [
        make_alert_message(
            1, "𝄞" * 36, "", val_euro=1.005, duration="long", event_time="soon"
        ),
        make_alert_message(
            2, "x" * 37, None, raw_caller_number="1" * 20 + " ", val_euro=-99999999.995
        ),
        {"msg_offset": 3, "msg_value": '{"xdrid":"cut"', "broker_time": at(3)},
    ]
    checked_alerts = check_alerts(create_df(spark, messages, MESSAGE_SCHEMA))
    valid_rows = values(
        valid_alerts(checked_alerts), "msg_offset", "val_euro", "duration", "event_time"
    )
    assert valid_rows == [(1, Decimal("1.01"), None, None)]
    violations = explode_violations(rejected_alerts(checked_alerts))
    assert values(violations, "msg_offset", "field_name", "reason") == [
        (2, "raw_caller_number", "too_long"),
        (2, "rule_name", "missing"),
        (2, "val_euro", "out_of_range"),
        (2, "xdrid", "too_long"),
        (3, "msg_value", "malformed"),
    ]


@pytest.mark.parametrize(
    ("time_format", "written"),
    [
        (ISO_TIMESTAMP_FORMAT, "2025-03-27T10:00:01.250Z"),
        (SQL_TIMESTAMP_FORMAT, "2025-03-27 10:00:01.250"),
    ],
)
def test_alerts_round_trip_through_json(spark, time_format, written):
    alerts = copy_rule().alerts(
        create_df(spark, [call(0.25, tenant='é "q"\n', val_euro=1e-7)])
    )
    messages = encode_alerts(alerts, time_format)
    payload = json.loads(messages.first().msg_value)
    assert (payload["timestamp"], payload["carrier_in"]) == (written, None)
    assert records(decode_alerts(messages)) == records(alerts)


def test_window_alert_upsert_replaces_entire_row(spark, tmp_path):
    store = WindowAlertStore(str(tmp_path))
    stale_alert = {
        "caller": "1",
        "window_start": at(0),
        "tenant": "stale",
        "distinct_called_count": 9,
    }
    other_window_alert = {**stale_alert, "window_start": at(120)}
    updated_alert = {"caller": "1", "window_start": at(0), "distinct_called_count": 4}
    store.upsert(
        create_df(spark, [stale_alert, other_window_alert], WINDOW_ALERT_SCHEMA)
    )
    store.upsert(create_df(spark, [updated_alert], WINDOW_ALERT_SCHEMA))
    assert values(store.read(spark), "distinct_called_count", "tenant") == [
        (4, None),
        (9, "stale"),
    ]


def test_appends_are_exactly_once_and_failed_or_empty_writes_leave_no_files(
    spark, tmp_path
):
    table = AppendTable(f"{tmp_path}/table", ID_SCHEMA)
    assert table.read(spark).count() == 0
    with pytest.raises(Exception, match="broken"):
        table.append(
            spark.range(9).selectExpr("if(id = 8, raise_error('broken'), id) AS id")
        )
    for batch in (Batch("a", 0), Batch("a", 0), Batch("b", 0)):
        table.append(spark.range(2), batch)
    table.append(spark.range(0), Batch("a", 1))
    assert values(table.read(spark), "id") == [0, 0, 1, 1]
    assert len(list((tmp_path / "table").iterdir())) == 2


def test_compacted_batches_are_read_once_and_skipped_on_replay(spark, tmp_path, capsys):
    table = AppendTable(str(tmp_path), ID_SCHEMA)
    for batch_id, job in enumerate("aaba"):
        table.append(spark.range(batch_id, batch_id + 1), Batch(job, batch_id))
    main(["compact", "--table", table.path])
    superseded_folders = capsys.readouterr().out.split()
    assert len(superseded_folders) == 3 and values(table.read(spark), "id") == [
        0,
        1,
        2,
        3,
    ]
    for folder in superseded_folders:
        shutil.rmtree(urlparse(folder).path)
    for batch_id in (3, 4, 5):
        table.append(spark.range(batch_id, batch_id + 1), Batch("a", batch_id))
    table.compact(spark)
    assert values(table.read(spark), "id") == list(range(6))


def test_snapshot_retention_only_deletes_versions_written_by_same_instance(
    spark, tmp_path
):
    SnapshotTable(str(tmp_path), ID_SCHEMA).write(spark.range(1))
    table = SnapshotTable(str(tmp_path), ID_SCHEMA, keep=2)
    for row_count in (2, 3, 4):
        table.write(spark.range(row_count))
    assert table.versions(spark) == [0, 2, 3]
    assert (table.read(spark).count(), table.read(spark, as_of=2).count()) == (4, 3)
