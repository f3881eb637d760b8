"""Tests for incremental reports, the shuffle cost of refreshes and store reads, and retention."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.support import (
    assert_same_rows,
    at,
    call,
    create_df,
    get_physical_plan,
    count_shuffled_rows,
    values,
)
from tollwatch.functions.times import HOUR, MINUTE
from tollwatch.operators.filters import filter_time_range
from tollwatch.reports.calls import SUMMARY_SCHEMA, TimeAxis
from tollwatch.reports.dashboards import (
    ALERTS_DASHBOARD_SCHEMA,
    CALLS_DASHBOARD_SCHEMA,
    build_alerts_dashboard,
    build_calls_dashboard,
)
from tollwatch.schemas import (
    LANDED_CALL_SCHEMA,
    LONG,
    STORED_ALERT_SCHEMA,
    conform,
    record,
)
from tollwatch.stores.alerts import AlertTable
from tollwatch.stores.appended import AppendTable, Batch
from tollwatch.stores.calls import CallStore
from tollwatch.stores.retention import expire_calls, traffic_by_tier
from tollwatch.stores.snapshots import SnapshotTable
from tollwatch.streaming.live_reports import (
    refresh_alerts_dashboard,
    refresh_call_summary,
    refresh_calls_dashboard,
)

DAY = 86400
INCOMING_ALERT_SCHEMA = record(STORED_ALERT_SCHEMA, msg_offset=LONG)


def generate_rows(spark, num_rows: int, schema, offset: int = 0):
    """Generate rows with unique IDs and timestamps within a one-hour range."""
    timestamp = timestamp_seconds(col("id") % 3600 + int(at(0).timestamp()))
    columns = dict.fromkeys(("event_time", "ingest_timestamp"), timestamp)
    columns |= {
        "xdrid": col("id"),
        "carrier_in": col("id") % 7,
        "msg_offset": lit(offset),
    }
    return conform(spark.range(num_rows, numPartitions=2).withColumns(columns), schema)


def test_alerts_dashboard_matches_full_recompute_as_alerts_and_time_range_change(
    spark, tmp_path
):
    rng = random.Random(1)
    table = AlertTable(f"{tmp_path}/table")
    panels = SnapshotTable(f"{tmp_path}/panels", ALERTS_DASHBOARD_SCHEMA)
    table.seed(generate_rows(spark, 600, STORED_ALERT_SCHEMA))
    # The first batch backdates so many recent alerts that the details panel must load older rows.
    batches = [range(120, 600), rng.choices(range(700), k=50), []]
    for batch_id, ids in enumerate(batches):
        rows = [
            {
                "xdrid": str(n),
                "event_time": at(-rng.randrange(3600)),
                "msg_offset": batch_id,
            }
            for n in ids
        ]
        alerts_df = create_df(spark, rows, INCOMING_ALERT_SCHEMA)
        end = at(600 + 900 * batch_id)
        for _ in range(2 if batch_id == 1 else 1):
            refresh_alerts_dashboard(table, panels, HOUR, end)(
                alerts_df, Batch("job", batch_id)
            )
            table.upsert(alerts_df)
        expected_df = build_alerts_dashboard(table.read(spark), end - HOUR, end)
        assert_same_rows(panels.read(spark).toArrow(), expected_df.toArrow())
        table.maintain(spark)


def test_calls_dashboard_retracts_superseded_calls(spark, tmp_path):
    store = CallStore(f"{tmp_path}/store")
    axis = TimeAxis(at(0), at(119), MINUTE)
    panels = SnapshotTable(f"{tmp_path}/panels", CALLS_DASHBOARD_SCHEMA)
    store.upsert(
        create_df(spark, [call(0, val_euro=0.1), call(DAY, carrier_out="elsewhere")])
    )
    outliers = [
        call(0, xdrid=str(n), val_euro=n, carrier_out="gone") for n in (1e13, 1e300)
    ]
    corrected = [
        call(60, xdrid=row["xdrid"], val_euro=None, carrier_out="new")
        for row in outliers
    ]
    for batch_id, rows in [
        (0, outliers),
        (1, corrected),
        (1, corrected),
        (2, outliers),
    ]:
        refresh_calls_dashboard(store, panels, axis)(
            create_df(spark, rows), Batch("job", batch_id)
        )
        store.upsert(create_df(spark, rows))
    panels_df = panels.read(spark)
    assert_same_rows(
        panels_df.toArrow(), build_calls_dashboard(spark, store, axis).toArrow()
    )
    summary = values(
        panels_df.where("panel = 'summary'"), "call_count", "total_value", "avg_value"
    )
    assert summary == [(1, 0.1, 0.1), (2, 0.0, None)]
    assert values(
        panels_df.where("place > 0"), "bucket_start", "place", "group_value"
    ) == [
        (at(0), 1, "elsewhere"),
        (at(0), 2, "new"),
        (at(60), 1, "new"),
        (at(60), 2, "elsewhere"),
    ]


@pytest.mark.parametrize("kind", ["alerts", "calls"])
def test_small_batch_shuffle_does_not_grow_with_store_size(spark, tmp_path, kind):
    def measure_shuffle(size: int) -> int:
        if kind == "alerts":
            store, schema = AlertTable(f"{tmp_path}/{size}"), INCOMING_ALERT_SCHEMA
            report = SnapshotTable(f"{tmp_path}/report{size}", ALERTS_DASHBOARD_SCHEMA)
            refresh = refresh_alerts_dashboard(store, report, until=at(DAY))
        else:
            store, schema = CallStore(f"{tmp_path}/{size}"), LANDED_CALL_SCHEMA
            report = SnapshotTable(f"{tmp_path}/report{size}", SUMMARY_SCHEMA)
            refresh = refresh_call_summary(store, report)
        store.upsert(generate_rows(spark, size, schema))
        refresh(generate_rows(spark, 0, schema), Batch("job", 0))
        return count_shuffled_rows(
            spark, lambda: refresh(generate_rows(spark, 50, schema, 1), Batch("job", 1))
        )

    assert measure_shuffle(50_000) <= 1.2 * measure_shuffle(5000) < 5000


def test_compacted_table_read_merges_only_changed_rows(spark, tmp_path):
    table = AlertTable(str(tmp_path))
    table.seed(generate_rows(spark, 36_000, STORED_ALERT_SCHEMA))
    table.maintain(spark)
    backdated_alert = {"xdrid": "0", "event_time": at(-1), "msg_offset": 1}
    table.upsert(create_df(spark, [backdated_alert], INCOMING_ALERT_SCHEMA))
    filtered_df = filter_time_range(table.read(spark), "event_time", at(0), at(59))
    assert "GreaterThanOrEqual(event_time" in get_physical_plan(filtered_df)
    assert count_shuffled_rows(spark, filtered_df.toArrow) < 100
    assert filtered_df.count() == 599


def test_expiry_preserves_totals_across_retries(spark, tmp_path, monkeypatch):
    store = CallStore(f"{tmp_path}/store")
    summary_path = f"{tmp_path}/summary"
    calls = [
        call(0, xdrid="a"),
        call(1, xdrid="a", val_euro=None),
        call(DAY),
        call(2 * DAY),
    ]
    store.upsert(create_df(spark, calls))

    def run_expiry() -> list:
        expire_calls(spark, store, summary_path, date(2025, 3, 31), keep_days=2)
        columns = ("store_day", "tier", "call_count", "total_value")
        return [
            row[1:]
            for row in values(traffic_by_tier(spark, store, summary_path), *columns)
        ]

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(AppendTable, "append", None)
        run_expiry()
    assert (
        run_expiry()
        == run_expiry()
        == [("summary", 1, 0.0), ("summary", 1, 1.0), ("live", 1, 1.0)]
    )
    assert values(store.read(spark), "store_day") == [date(2025, 3, 29)]
    store.upsert(create_df(spark, [call(2)]))
    assert run_expiry()[0] == ("summary", 2, 1.0)
