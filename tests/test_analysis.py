"""Test the analyses' large-input code paths on a small, dense dataset with ties, duplicates and nulls."""

import random

import pytest

from tests.support import (
    make_alert_message,
    assert_matches_sql,
    at,
    burst,
    call,
    create_df,
    values,
    write_tables,
)
from tollwatch.analysis.alerts import throttle_alerts
from tollwatch.analysis.call_graph import CallGraph
from tollwatch.analysis.callers import find_concurrency_peaks, find_sequential_runs
from tollwatch.analysis.lateness import find_traffic_gaps
from tollwatch.plans import audits, backfills, investigations, learning, live_rules
from tollwatch.schemas import STORED_ALERT_SCHEMA


@pytest.fixture(scope="module")
def dense_history(tmp_path_factory) -> str:
    rng = random.Random(6)

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def sample_caller():
        return maybe_null(rng.choice(["hot"] * 5 + ["", "é", "7", "8", "9"]))

    calls = []
    for i in range(900):
        event_seconds = i // 3 * 10 + rng.choice([0] * 8 + [-30, -700])
        calls.append(
            call(
                maybe_null(event_seconds),
                sample_caller(),
                maybe_null(str(rng.randrange(60))),
                duration=maybe_null(rng.choice([-1, 0, 2, 10, 30, 60, 2**31 - 1])),
                val_euro=maybe_null(rng.randrange(-100, 90_000) / 10_000),
                kafka_timestamp=at(i // 3 * 10 + rng.randrange(8)),
                carrier_in=maybe_null(rng.choice("AB")),
                selling_dest=maybe_null(rng.choice("AB")),
                paese_destinazione=maybe_null(rng.choice("AB")),
                xdrid=maybe_null(rng.choice([str(i)] * 5 + ["reused"])),
            )
        )
    calls += burst(9000, range(1000, 1300), "hot") + burst(
        9595, range(95, 107), "straddler"
    )
    for member_index in range(6):
        called_numbers = range(2000 + 10 * member_index, 2011 + 10 * member_index)
        calls += burst(
            20_000 + 700 * member_index, called_numbers, f"ring{member_index}"
        )
    calls += rng.choices(calls, k=60) + [calls[5]] * 300
    rng.shuffle(calls)

    alerts = [
        {
            "xdrid": str(alert_id),
            "raw_caller_number": sample_caller(),
            "rule_name": rng.choice("ab"),
            "event_time": maybe_null(at(rng.randrange(-200, 200) * 600)),
            "processing_time": at(0),
        }
        for alert_id in range(500)
    ]
    messages = [
        make_alert_message(
            offset, rng.choice(["1", "hot", str(offset)]), rng.choice("abc")
        )
        for offset in range(200)
    ]
    data_dir = tmp_path_factory.mktemp("dense")
    return write_tables(
        data_dir, call_records=calls, call_alerts=alerts, alert_messages=messages
    )


@pytest.mark.parametrize(
    "plan",
    [
        backfills.high_frequency_callers_backfill,
        backfills.hopping_rule_callers,
        backfills.sliding_rule_callers,
        audits.alert_call_reconciliation,
        audits.alert_overwrite_audit,
        audits.bursts_missed_by_tumbling,
        audits.ingest_lag_percentiles,
        audits.late_call_audit,
        audits.replay_inflation_audit,
        audits.rule_threshold_sweep,
        audits.watermark_delay_sweep,
        investigations.alert_cooldown,
        investigations.alert_evidence_calls,
        investigations.alert_risk_propagation,
        investigations.caller_daily_profiles,
        investigations.concurrent_call_peaks,
        investigations.fraud_cases,
        investigations.fraud_exposure_by_route,
        investigations.fraud_rings,
        investigations.hops_from_alerted_callers,
        investigations.sequential_dialling_runs,
        learning.destination_tariff_fit,
        live_rules.stream_caller_sessions,
        live_rules.stream_calls_of_alerted_callers,
    ],
)
def test_plan_matches_reference_sql(spark, as_if_large, dense_history, plan):
    assert assert_matches_sql(plan, spark, dense_history).num_rows > 0


def test_suppressed_alerts_do_not_extend_cooldown(spark):
    rows = [
        {
            "xdrid": xdrid,
            "raw_caller_number": "1",
            "rule_name": "r",
            "event_time": at(60 * minute),
        }
        for xdrid, minute in zip("bacdefg", [0, 0, 59, 60, 100, 119, 121])
    ]
    notified_df = throttle_alerts(create_df(spark, rows, STORED_ALERT_SCHEMA))
    assert values(notified_df, "xdrid", "suppressed_count") == [
        ("a", 2),
        ("d", 2),
        ("g", 0),
    ]


def test_back_to_back_calls_are_not_concurrent(spark):
    calls_df = create_df(spark, [call(0), call(30), call(60), call(70), call(130)])
    peaks_df = find_concurrency_peaks(calls_df, more_than=0)
    assert values(peaks_df, "peak_calls", "peak_time", "call_count") == [(3, at(70), 5)]


def test_runs_break_on_out_of_sequence_numbers_and_ignore_non_numeric_values(spark):
    calls = [
        *burst(0, [1, 2, 3, 9, 4, 5, 6], "interrupted"),
        *burst(0, ["08", "09", "withheld", "10", "11", "12"], "whole"),
        *burst(0, range(7, 13), "longer numbers"),
    ]
    runs_df = find_sequential_runs(create_df(spark, calls))
    assert values(runs_df, "raw_caller_number", "first_number", "run_length") == [
        ("whole", "08", 5)
    ]


def test_hops_traverse_entire_call_chain(spark):
    calls = [call(0, str(i), str(i + 1)) for i in range(8)] + [
        call(0, "x", "y"),
        call(0, "z", "z"),
    ]
    alerts_df = create_df(
        spark,
        ({"raw_caller_number": n} for n in ("2", "0", "z", None)),
        STORED_ALERT_SCHEMA,
    )
    hops_df = CallGraph(create_df(spark, calls), alerts_df).hops()
    expected = [
        ("0", 0, "0"),
        ("1", 1, "0"),
        *((str(n), n - 2, "2") for n in range(2, 9)),
    ]
    assert values(hops_df, *hops_df.columns) == expected


def test_flags_carrier_outages_but_not_low_traffic_periods(spark):
    call_minutes = {
        "steady": [*range(200), 800],
        "outage": [*range(50), *range(150, 200), 800],
        "gone": [0],
    }
    calls = [
        call(60 * m, carrier_in=carrier)
        for carrier in call_minutes
        for m in call_minutes[carrier]
    ]
    gaps_df = find_traffic_gaps(create_df(spark, [*calls, call(30_000)]))
    assert values(
        gaps_df, "carrier_in", "silent_from", "silent_until", "is_suspect"
    ) == [
        ("gone", at(60), None, False),
        ("outage", at(3000), at(9000), True),
    ]
