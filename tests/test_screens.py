"""Compare approximate analyses with exact results computed in plain Python."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.support import T0, burst, call, create_df, records, values
from tollwatch.analysis import sketches
from tollwatch.analysis.lookalikes import find_similar_callers
from tollwatch.schemas import CALL_TIME_COL, CALLED_COL, CALLER_COL, COUNTRY_COL


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Generate more callers and numbers than sketches count exactly, plus null and empty values."""
    rng = random.Random(7)

    def generate_called_number() -> int:
        return (
            int(rng.paretovariate(0.7)) if rng.random() < 0.3 else rng.randrange(10**9)
        )

    calls = [
        call(
            rng.choice([0, 0, 0, 1, 2, 6, 7, 20]) * 86400,
            rng.choice(
                ["hot", str(rng.randrange(50)), *[f"c{rng.randrange(10**6)}"] * 2]
            ),
            str(generate_called_number()),
            paese_destinazione=rng.choice("AAAAAAAB"),
            selling_dest=rng.choice(["A", None]),
            val_euro=rng.choice([None, rng.lognormvariate(0, 2) - 1]),
            duration=rng.randrange(-1, 3600),
        )
        for _ in range(60_000)
    ]
    edge_cases = [
        call(None),
        call(0, None),
        call(0, called=None),
        call(0, "", "", paese_destinazione=""),
    ]
    return calls + edge_cases


@pytest.fixture(scope="module")
def calls(spark, rows):
    return create_df(spark, rows)


def group_distinct_values(rows, keys: list[str], value_col: str) -> dict[tuple, set]:
    groups = defaultdict(set)
    for row in rows:
        if all(row[name] is not None for name in (*keys, value_col, CALL_TIME_COL)):
            groups[(*(row[name] for name in keys), row[CALL_TIME_COL].date())].add(
                row[value_col]
            )
    return groups


def test_daily_called_numbers(calls, rows):
    exact = group_distinct_values(rows, [CALLER_COL], CALLED_COL)
    columns = [CALLER_COL, "call_day", "approx_distinct_called"]
    estimates = values(sketches.estimate_daily_called_numbers(calls), *columns)
    assert len(estimates) == len(exact)
    for caller, day, estimate in estimates:
        assert estimate == pytest.approx(len(exact[caller, day]), rel=0.1, abs=2)
    duplicated_calls = calls.union(calls).repartition(5)
    assert (
        values(sketches.estimate_daily_called_numbers(duplicated_calls), *columns)
        == estimates
    )


def test_bounded_sketches_estimate_callers_per_day_week_and_range(calls, rows):
    exact = group_distinct_values(rows, [COUNTRY_COL], CALLER_COL)
    daily_sketches = sketches.caller_sketches(calls)
    assert max(len(row["callers"]) for row in records(daily_sketches)) < 70_000
    columns = [COUNTRY_COL, "call_day", "day_callers", "week_callers"]
    estimates = values(
        sketches.estimate_trailing_week_callers(daily_sketches), *columns
    )
    assert len(estimates) == len(exact)
    for country, day, day_callers, week_callers in estimates:
        exact_week = set().union(
            *(exact.get((country, day - timedelta(n)), ()) for n in range(7))
        )
        assert day_callers == pytest.approx(len(exact[country, day]), rel=0.05)
        assert week_callers == pytest.approx(len(exact_week), rel=0.05)

    sketches_from_duplicates = sketches.caller_sketches(
        calls.union(calls).repartition(5)
    )
    assert (
        values(
            sketches.estimate_trailing_week_callers(sketches_from_duplicates), *columns
        )
        == estimates
    )
    last_day = T0.date() + timedelta(6)
    first_week = sketches.estimate_callers_between(daily_sketches, T0.date(), last_day)
    range_counts = dict(values(first_week, COUNTRY_COL, "callers"))
    assert [
        week_count for *key, _, week_count in estimates if key == ["A", last_day]
    ] == [range_counts["A"]]


def test_most_called_numbers(calls, rows):
    exact = Counter(row[CALLED_COL] for row in rows if row[CALLED_COL] is not None)
    total = exact.total()
    estimates = dict(
        values(
            sketches.find_most_called_numbers(calls), CALLED_COL, "approx_call_count"
        )
    )
    assert {
        number for number, count in exact.items() if count > total / 1000
    } <= estimates.keys()
    for number, estimate in estimates.items():
        assert exact[number] >= total / 2000
        assert abs(estimate - exact[number]) <= total / 2000


def test_value_quantiles(calls, rows):
    groups = records(sketches.estimate_value_quantiles(calls))
    assert len(groups) == 4
    for group in groups:
        group_values = (
            r[group["measure_name"]]
            for r in rows
            if r["selling_dest"] == group["selling_dest"]
        )
        sorted_values = sorted(value for value in group_values if value is not None)
        assert group["value_count"] == len(sorted_values)
        for percentile in (50, 95, 99):
            low, high = (
                (percentile / 100 + rank_error) * len(sorted_values)
                for rank_error in (-0.005, 0.005)
            )
            assert (
                group[f"p{percentile}"]
                in sorted_values[math.floor(low) - 1 : math.ceil(high)]
            )


def test_similar_callers_against_exact_jaccard_similarity(spark, as_if_large):
    rng = random.Random(8)
    called_sets = {f"near{i}": set(rng.sample(range(22), 15)) for i in range(25)}
    called_sets |= {f"twin{i}": set(range(100, 111)) for i in range(5)}
    called_sets |= {f"small{i}": set(range(100, 110)) for i in range(2)}
    called_sets |= {
        f"loner{i}": {0, *range(1000 * i + 1000, 1000 * i + 1012)} for i in range(30)
    }
    calls = [
        row
        for caller, numbers in called_sets.items()
        for row in burst(0, numbers, caller)
    ]
    calls += calls[:40] + burst(0, range(100, 111), None) + [call(0, "twin0", None)]
    exact = {
        (
            a,
            b,
            len(called_sets[a] & called_sets[b]),
            len(called_sets[a] & called_sets[b]) / len(called_sets[a] | called_sets[b]),
        )
        for a, b in combinations(
            sorted(name for name in called_sets if len(called_sets[name]) > 10), 2
        )
    }
    expected = {pair for pair in exact if pair[3] >= 0.5}
    pairs = find_similar_callers(create_df(spark, calls))
    actual = values(pairs, *pairs.columns)
    assert len(set(actual)) == len(actual) >= 0.97 * len(expected)
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected
