"""Tests that run plans on small synthetic datasets and check hand-computed results."""

from datetime import date

import pytest

from tests.support import at, burst, call, values, write_tables
from tollwatch.plans import audits, investigations, learning, screens

HOUR, DAY = 3600, 86400


@pytest.fixture
def result(spark, tmp_path):
    def run_plan(plan, calls: list[dict], **tables: list[dict]) -> list[tuple]:
        df = plan(spark, write_tables(tmp_path, call_records=calls, **tables))
        return values(df, *df.columns)

    return run_plan


def test_fraud_case_groups_consecutive_alerts_within_one_hour(result):
    calls = [
        *burst(0, range(11)),
        *burst(1200, range(100, 105)),
        *burst(600 + HOUR, [*range(5, 16), 5], val_euro=None),
        *burst(1800 + 2 * HOUR, range(11)),
    ]
    assert result(investigations.fraud_cases, calls) == [
        ("100", at(0), at(1200 + HOUR), 2, 23, 16, 11.0),
        ("100", at(1800 + 2 * HOUR), at(2400 + 2 * HOUR), 1, 11, 11, 11.0),
    ]


def test_spend_spike_uses_preceding_24_hours_as_baseline(result):
    spend = [(0, 240.0), (1, 60.0), (24, 75.0), (25, 50.0), (26, 30.0), (26, 20.01)]
    calls = [
        call(HOUR * hour, val_euro=value, paese_destinazione="X")
        for hour, value in spend
    ]
    assert result(investigations.destination_spend_spikes, calls) == [
        ("X", at(0), 1, 240.0, 0.0),
        ("X", at(26 * HOUR), 2, 50.01, 125.0),
    ]


def test_rule_overlap_compares_flagged_callers(result):
    calls = [
        *burst(0, range(21), "rapid", val_euro=11.0),
        *(call(50 * n, "slow", str(n)) for n in range(11)),
        *burst(0, range(4), "brief"),
        call(0, "dear", val_euro=10.5),
    ]
    assert result(audits.rule_overlap, calls) == [
        ("costly_call", "high_frequency_caller", 1, 1, 1, 1 / 3),
        ("costly_call", "rapid_dialler", 1, 1, 0, 1 / 2),
        ("costly_call", "top_callers", 1, 1, 1, 1 / 3),
        ("high_frequency_caller", "rapid_dialler", 1, 1, 0, 1 / 2),
        ("high_frequency_caller", "top_callers", 1, 1, 1, 1 / 3),
        ("rapid_dialler", "top_callers", 1, 0, 1, 1 / 2),
    ]


def test_longer_watermark_delay_keeps_late_call_that_completes_burst(result):
    calls = [
        *burst(0, range(10)),
        call(630, "other"),
        call(20, called="10"),
        call(-HOUR, "old"),
    ]
    assert result(audits.watermark_delay_sweep, calls) == [
        *((delay, 2, 11, 0, 1) for delay in (0, 5, 30)),
        *((delay, 1, 12, 1, 0) for delay in (120, 600, HOUR)),
        (DAY, 0, 13, 1, 0),
    ]


def test_learns_highest_threshold_with_best_f1(result):
    calls = [
        *burst(0, range(8), "fast fraud"),
        *(call(120 * n, "slow fraud", str(n)) for n in range(12)),
        *burst(0, range(3), "honest"),
    ]
    reviews = [
        {"review_id": n, "raw_caller_number": caller, "is_fraud": "fraud" in caller}
        for n, caller in enumerate(
            ["fast fraud", "slow fraud", "silent fraud", "honest"]
        )
    ]
    assert result(learning.learn_rule_threshold, calls, caller_reviews=reviews) == [
        (2, 0, 2, 1, 1, 2 / 3),
        (10, 4, 2, 0, 1, 0.8),
        (60, 7, 2, 0, 1, 0.8),
    ]


def test_approximate_plans_are_exact_on_small_input(result):
    route = {"paese_destinazione": "X", "selling_dest": "Y"}
    calls = [
        *burst(0, range(12), "a", **route),
        *burst(DAY, [*range(12), 0], "b", **route),
    ]
    calls[0]["duration"] = 900
    first_day = date(2025, 3, 27)
    second_day = date(2025, 3, 28)
    daily = result(screens.approx_daily_called_numbers, calls)
    assert daily == [("a", first_day, 12, 12), ("b", second_day, 13, 12)]
    weekly = result(screens.approx_weekly_callers_by_destination, calls)
    assert weekly == [("X", first_day, 1, 1), ("X", second_day, 1, 2)]
    most_called = dict(result(screens.approx_most_called_numbers, calls))
    assert most_called == {str(n): 2 for n in range(12)} | {"0": 3}
    assert result(screens.approx_call_value_quantiles, calls) == [
        ("Y", "duration", 25, 60.0, 60.0, 900.0),
        ("Y", "val_euro", 25, 1.0, 1.0, 1.0),
    ]
    assert result(screens.approx_lookalike_callers, calls) == [("a", "b", 12, 1.0)]
