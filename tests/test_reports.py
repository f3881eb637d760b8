from datetime import UTC, date, datetime

from tests.support import at, call, create_df, values
from tollwatch.functions.times import DAY, MINUTE
from tollwatch.reports.alerts import (
    count_alerts,
    latest_alerts,
    build_top_alert_panels,
    get_top_alerts,
)
from tollwatch.reports.calls import (
    TimeAxis,
    summary,
    traffic_by_local_day,
    traffic_history,
    sum_value_by_top_groups,
)
from tollwatch.schemas import CALL_TIME_COL, STORED_ALERT_SCHEMA


def test_top_alerts_break_ties_by_byte_order_with_nulls_last(spark):
    carriers = ["b", "b", None, "a", "B", "é", "a "]
    alerts = create_df(
        spark, ({"carrier_in": name} for name in carriers), STORED_ALERT_SCHEMA
    )
    expected = list(enumerate(["b", "B", "a", "a ", "é", None], start=1))
    assert (
        values(get_top_alerts(alerts, "carrier_in", k=9), "place", "carrier_in")
        == expected
    )
    panel = build_top_alert_panels(alerts).where("panel = 'carrier_in'")
    assert values(panel, "place", "group_value") == expected[:5]
    assert values(count_alerts(alerts), "alert_count") == [7]


def test_latest_alerts_use_inclusive_bounds_and_skip_empty_filters(spark):
    rows = [
        {"xdrid": "early", "event_time": at(-0.001), "carrier_in": "A"},
        {"xdrid": "start", "event_time": at(0), "carrier_in": "A"},
        {"xdrid": "end 2", "event_time": at(60), "carrier_in": None},
        {"xdrid": "end 1", "event_time": at(60), "carrier_in": "a"},
        {"xdrid": "timeless", "event_time": None, "carrier_in": "A"},
    ]
    alerts = create_df(spark, rows, STORED_ALERT_SCHEMA)
    assert values(latest_alerts(alerts, at(0), at(60)), "xdrid") == [
        "end 1",
        "end 2",
        "start",
    ]
    assert values(latest_alerts(alerts, at(0), at(60), limit=1), "xdrid") == ["end 1"]
    assert values(latest_alerts(alerts, at(0), at(60), carrier_in="A"), "xdrid") == [
        "start"
    ]


def test_empty_buckets_have_zero_totals_and_null_means(spark):
    calls = [
        call(0, val_euro=3.0),
        call(59.999, val_euro=None),
        call(120, duration=None),
    ]
    calls.append(call(121))
    series = summary(
        create_df(spark, calls), TimeAxis(at(0), at(120), MINUTE, CALL_TIME_COL)
    )
    assert values(series, *series.columns) == [
        (at(0), 3.0, 3.0, 120, 60.0, 2),
        (at(60), 0.0, None, 0, None, 0),
        (at(120), 1.0, 1.0, 0, None, 1),
    ]


def test_top_groups_rank_by_call_count_not_value_and_fill_sparse_buckets(spark):
    tenants = ["C", "C", "B", "B", None, None, None]
    rows = [call(0, tenant=name) for name in tenants] + [
        call(0, tenant="A", val_euro=99.0)
    ]
    calls = create_df(spark, [*rows, call(60, tenant="C")])
    axis = TimeAxis(at(0), at(179), MINUTE, CALL_TIME_COL)
    columns = ["bucket_start", "place", "tenant", "call_count"]
    nonzero = [(at(0), 1, "B", 2), (at(0), 2, "C", 2), (at(60), 1, "C", 1)]
    zero_filled = [(at(60), 2, "A", 0), (at(120), 1, "A", 0), (at(120), 2, "B", 0)]
    assert (
        values(sum_value_by_top_groups(calls, "tenant", axis, k=2), *columns) == nonzero
    )
    assert (
        values(
            sum_value_by_top_groups(calls, "tenant", axis, k=2, names_from=calls),
            *columns
        )
        == nonzero + zero_filled
    )


def test_local_days_account_for_daylight_saving_time(spark):
    times = [
        datetime(2025, 10, 24, 22, tzinfo=UTC),
        datetime(2025, 10, 26, 23, tzinfo=UTC),
    ]
    days = traffic_by_local_day(
        create_df(spark, [call(0, event_timestamp=time) for time in times])
    )
    assert values(days, "local_day", "day_start", "day_hours", "call_count") == [
        (date(2025, 10, 25), times[0], 24, 1),
        (date(2025, 10, 26), times[0] + DAY, 25, 0),
        (date(2025, 10, 27), times[1], 24, 1),
    ]


def test_selects_smallest_bucket_interval_within_max_points(spark):
    assert TimeAxis.fitting(at(0), at(599), max_points=10).interval == MINUTE
    assert (
        TimeAxis.fitting(at(0), at(0) + 9999 * DAY, max_points=10).interval == 30 * DAY
    )
    history = traffic_history(
        create_df(spark, [call(0), call(600), call(None)]), max_points=10
    )
    assert values(history, "bucket_start", "interval_minutes", "call_count") == [
        (at(0), 5, 1),
        (at(300), 5, 0),
        (at(600), 5, 1),
    ]
