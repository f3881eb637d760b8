from dataclasses import replace

import pytest

from tests.support import (
    assert_same_rows,
    at,
    burst,
    call,
    create_df,
    get_physical_plan,
    records,
    get_sample_dir,
    make_catalog_rule,
    count_shuffled_rows,
    values,
)
from tollwatch.functions.times import MINUTE
from tollwatch.operators.metrics import distinct_count, mean
from tollwatch.rules import presets
from tollwatch.rules.catalog import (
    INVALID_RULE_SCHEMA,
    invalid_rules,
    report_invalid_rules,
    run_catalog,
)
from tollwatch.rules.row_rule import RowRule
from tollwatch.rules.rule_set import run_rules
from tollwatch.rules.sliding import detect_sliding_bursts
from tollwatch.rules.sql_rule import SqlRule
from tollwatch.rules.window_rule import WindowRule
from tollwatch.schemas import (
    ALERT_SCHEMA,
    BROKER_TIME_COL,
    CALLED_COL,
    CALLER_COL,
    SAVED_RULE_SCHEMA,
)
from tollwatch.sources.tables import read_table
from tollwatch.stores.snapshots import SnapshotTable

ROW_ALERT_SQL = """
    SELECT xdrid, tenant, val_euro, duration * 1000000000L AS duration, raw_caller_number,
        raw_called_number, kafka_timestamp AS `timestamp`, event_timestamp AS event_time,
        carrier_in, NULL AS carrier_out, selling_dest
    FROM calls
"""


def test_alerts_only_when_distinct_count_exceeds_threshold(spark):
    calls = [
        *burst(0, range(10), "ten"),
        *burst(0, range(11), "eleven"),
        *burst(0, range(11), None),
        *burst(0, [1] * 20, "repeats"),
        call(0, "ten", None),
        call(None, "ten", "99"),
    ]
    alerts = presets.high_frequency_caller().alerts(create_df(spark, calls))
    assert alerts.dtypes == [
        (field.name, field.dataType.simpleString()) for field in ALERT_SCHEMA
    ]
    assert values(alerts, CALLER_COL, CALLED_COL) == [
        (None, "multiple"),
        ("eleven", "multiple"),
    ]


def test_large_burst_produces_one_alert_per_window_rule(spark):
    calls = create_df(spark, burst(0, range(100), val_euro=0.25))
    columns = ["window_end", "distinct_called_count", "duration", "val_euro"]
    assert values(presets.high_frequency_caller().windows(calls), *columns) == [
        (at(600), 100, 6000, 25.0)
    ]
    assert values(presets.top_callers().windows(calls), *columns) == [
        (at(120), 100, 6000, 25.0)
    ]
    assert presets.copy_rule().alerts(calls).count() == 100


def test_max_is_per_column_and_sums_are_nullable(spark):
    overrides = {"val_euro": None, "duration": 2**31 - 1}
    calls = create_df(
        spark,
        [
            call(0, called="1", xdrid="9", carrier_in="Z", **overrides),
            call(5, called="2", xdrid="10", carrier_in="a", **overrides),
        ],
    )
    [alert] = records(presets.high_frequency_caller(more_than=1).alerts(calls))
    assert (alert["xdrid"], alert["carrier_in"], alert["event_time"]) == (
        "9",
        "a",
        at(5),
    )
    assert (alert["val_euro"], alert["duration"]) == (None, None)
    [window] = records(presets.top_callers(more_than=1).windows(calls))
    assert (window["val_euro"], window["duration"]) == (0.0, 2**32 - 2)


def test_hopping_window_detects_burst_across_window_boundary(spark):
    calls = create_df(spark, burst(118, range(4)))
    assert presets.top_callers().windows(calls).count() == 0
    hopping_windows = replace(presets.top_callers(), slide=MINUTE).windows(calls)
    assert values(hopping_windows, "window_start", "window_end") == [(at(60), at(180))]


def test_sliding_window_includes_end_and_excludes_start(spark):
    times = {"a": [30], "b": [100, 149.999], "c": [149.999, 150], "d": [150.001, 400]}
    calls = create_df(
        spark, [call(t, called=number) for number in times for t in times[number]]
    )
    assert values(detect_sliding_bursts(calls, more_than=2), "event_time") == [
        at(149.999),
        at(150.001),
    ]


def test_window_rule_supports_custom_keys_filter_measures_and_having(spark):
    rule = WindowRule(
        "short_calls_to_many",
        keys=("tenant",),
        size=MINUTE,
        where="duration > 0",
        measures={
            "callers": distinct_count(CALLER_COL),
            "numbers": distinct_count(CALLED_COL),
            "mean_duration": mean("duration"),
        },
        having="numbers > callers AND mean_duration < 10",
    )
    calls = [
        *burst(0, range(3), tenant="A", duration=4),
        call(0, "other", tenant="A", duration=0),
        *burst(0, range(3), tenant="B", duration=40),
    ]
    flagged_windows = rule.windows(create_df(spark, calls))
    assert values(flagged_windows, "tenant", "callers", "numbers", "mean_duration") == [
        ("A", 1, 3, 4.0)
    ]


def test_replays_inflate_sums_unless_deduplicated(spark):
    original_calls = burst(0, range(11))
    corrected_calls = [
        {**row, "msg_offset": row["msg_offset"] + 99, "val_euro": 5.0}
        for row in original_calls
    ]
    null_id_calls = [call(0, xdrid=None), call(0, xdrid=None)]
    calls = create_df(spark, corrected_calls + original_calls + null_id_calls * 2)
    rule = presets.high_frequency_caller()
    assert values(rule.alerts(calls), "val_euro") == [70.0]
    assert values(replace(rule, skip_replays=True).alerts(calls), "val_euro") == [13.0]


def test_row_rules_treat_null_comparisons_as_false(spark):
    calls = [
        call(0, xdrid="dear", val_euro=10.01, duration=None),
        call(
            None, xdrid="abroad", val_euro=None, duration=1800, other_party_country="XB"
        ),
        call(0, val_euro=10.0, duration=1800, other_party_country="XA"),
        call(0, duration=1800, other_party_country=None),
    ]
    rules = [
        presets.costly_call("XA"),
        RowRule("arrival", "xdrid = 'abroad'", BROKER_TIME_COL),
    ]
    assert values(
        run_rules(create_df(spark, calls), rules), "rule_name", "xdrid", "event_time"
    ) == [
        ("arrival", "abroad", at(1)),
        ("costly_call", "abroad", None),
        ("costly_call", "dear", at(0)),
    ]


def test_sql_rule_output_is_cast_to_alert_schema(spark, tmp_path):
    path = tmp_path / "rule.sql"
    path.write_text(
        f"{ROW_ALERT_SQL} WHERE raw_called_number RLIKE '^9{{2}}'; -- premium\n"
    )
    calls = [
        call(0, called="99", duration=1),
        call(1, called="99", duration=3),
        call(2),
    ]
    alerts = SqlRule.from_file("premium", path).alerts(create_df(spark, calls))
    assert alerts.dtypes == [
        (field.name, field.dataType.simpleString()) for field in ALERT_SCHEMA
    ]
    assert values(alerts, "alert_timestamp", "duration", "rule_name") == [
        (at(1), 1_000_000_000, "premium"),
        (at(2), None, "premium"),
    ]


@pytest.mark.parametrize(
    ("name", "text", "complaint"),
    [
        (" ", ROW_ALERT_SQL, "needs a name"),
        ("rule", "\n", "has no text"),
        ("rule", "SELECT xdrid FROM calls", "tenant is missing"),
        (
            "rule",
            ROW_ALERT_SQL.replace("tenant,", "tenant, op35,"),
            "op35 is not an alert column",
        ),
        (
            "rule",
            ROW_ALERT_SQL.replace("tenant,", "tenant, tenant,"),
            "tenant is repeated",
        ),
        (
            "rule",
            ROW_ALERT_SQL.replace("val_euro", "'1' AS val_euro"),
            "val_euro cannot be string",
        ),
        ("rule", "SELECT handset FROM calls", "not a valid query"),
        ("rule", "CREATE TEMPORARY VIEW planted AS SELECT 1", "not a valid query"),
    ],
)
def test_invalid_sql_rules_are_rejected(spark, name, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        SqlRule(name, text).alerts(create_df(spark, []))


def test_invalid_rule_definitions_are_rejected(spark):
    with pytest.raises(ValueError, match="slide"):
        presets.distinct_number_rule(size=MINUTE, slide=2 * MINUTE)
    with pytest.raises(ValueError, match="different names"):
        run_rules(create_df(spark, []), [presets.copy_rule(), presets.copy_rule()])


def test_catalog_runs_valid_rules_and_reports_invalid_rules(spark, caplog, tmp_path):
    rules = [
        make_catalog_rule("raised", threshold=0),
        make_catalog_rule("raised", rule_version=2, threshold=2),
        make_catalog_rule("retired", threshold=0),
        make_catalog_rule("retired", threshold=0, is_active=False),
        make_catalog_rule(
            "talk", metric="total_duration", threshold=100, slide_seconds=30
        ),
        make_catalog_rule(
            "tenant",
            metric="calls",
            threshold=0,
            filter_field="tenant",
            filter_value="",
        ),
        make_catalog_rule("blank", threshold=0, filter_field="tenant"),
        make_catalog_rule("unknown_group_field", group_field="handset"),
        make_catalog_rule("unknown_metric", metric=None),
        make_catalog_rule("unknown_filter_field", filter_field="op35"),
        make_catalog_rule("missing_threshold", threshold=None),
        make_catalog_rule("bad_window", window_seconds=0),
        make_catalog_rule("bad_slide", slide_seconds=45),
    ]
    catalog = create_df(spark, rules, SAVED_RULE_SCHEMA)
    calls = create_df(spark, [*burst(28, range(2)), call(30, called="2", tenant="")])
    assert values(
        run_catalog(calls, catalog), "rule_name", "window_start", "metric_value"
    ) == [
        ("raised", at(0), 3),
        ("talk", at(-30), 120),
        ("talk", at(0), 180),
        ("tenant", at(0), 1),
    ]
    reasons = values(invalid_rules(catalog), "rule_name", "reason")
    assert len(reasons) == 6
    assert all(name == reason for name, reason in reasons)
    report_invalid_rules(invalid_rules(catalog), str(tmp_path))
    assert "rule bad_slide is not run" in caplog.text


def test_every_invalid_rule_is_reported(spark, tmp_path):
    catalog = create_df(
        spark,
        (make_catalog_rule(str(n), threshold=None) for n in range(150)),
        SAVED_RULE_SCHEMA,
    )
    report_invalid_rules(invalid_rules(catalog), str(tmp_path))
    report = SnapshotTable(str(tmp_path), INVALID_RULE_SCHEMA).read(spark)
    assert values(report, "reason") == ["missing_threshold"] * 150


def test_calls_are_not_exploded_across_overlapping_windows(spark):
    daily_rule = make_catalog_rule(
        "daily", window_seconds=86400, slide_seconds=60, threshold=49
    )
    calls = create_df(spark, [call(1500 * n, called=str(n % 50)) for n in range(100)])
    actual = []

    def collect_alerts():
        actual.extend(
            values(
                run_catalog(calls, create_df(spark, [daily_rule], SAVED_RULE_SCHEMA)),
                "window_start",
            )
        )

    assert count_shuffled_rows(spark, collect_alerts) < 1000
    assert actual == [
        at(start)
        for start in range(-86400, 150_000, 60)
        if len({n % 50 for n in range(100) if start <= 1500 * n < start + 86400}) > 49
    ]


def test_route_spend_is_rounded(spark):
    calls = create_df(spark, burst(0, range(4), val_euro=30.00001))
    assert values(presets.route_spend().windows(calls), "val_euro") == [120.0]


@pytest.mark.parametrize("slide", [None, MINUTE])
def test_many_flagged_groups_use_one_extra_scan_and_no_shuffle_join(
    spark, request, slide
):
    rule = replace(presets.top_callers(), slide=slide)
    calls = read_table(spark, get_sample_dir("sf0.001"), "call_records")
    expected = rule.windows(calls).toArrow()
    request.getfixturevalue("as_if_large")
    actual = rule.windows(calls)
    plan = get_physical_plan(actual)
    assert plan.count("call_records.parquet") == 1
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert_same_rows(actual.toArrow(), expected)


def test_catalog_rules_shuffle_few_rows_for_groups_below_threshold(spark):
    rules = [
        make_catalog_rule("fixed", threshold=20),
        make_catalog_rule("hops", threshold=20, slide_seconds=20),
    ]
    non_alerting_calls = [
        row for caller in range(100) for row in burst(0, range(20), f"quiet{caller}")
    ]
    calls = create_df(spark, [*non_alerting_calls, *burst(0, range(21), "loud")])
    actual = []

    def collect_alerts():
        alerts = run_catalog(calls, create_df(spark, rules, SAVED_RULE_SCHEMA))
        actual.extend(values(alerts, "rule_name", "window_start", "metric_value"))

    assert count_shuffled_rows(spark, collect_alerts) < len(non_alerting_calls) / 2
    assert actual == [("fixed", at(0), 21), ("hops", at(-20), 21), ("hops", at(0), 21)]


def test_negative_duration_does_not_suppress_alerts_in_other_windows(spark):
    duration_rule = make_catalog_rule(
        "talk", metric="total_duration", threshold=100, slide_seconds=20
    )
    calls = create_df(spark, [call(45, duration=101), call(65, duration=-500)])
    alerts = run_catalog(calls, create_df(spark, [duration_rule], SAVED_RULE_SCHEMA))
    assert values(alerts, "window_start", "metric_value") == [(at(0), 101)]


@pytest.mark.parametrize("threshold", [0, -1])
def test_per_group_prefilter_is_skipped_when_every_call_triggers_an_alert(
    spark, threshold
):
    rules = create_df(
        spark,
        [make_catalog_rule("any", metric="calls", threshold=threshold)],
        SAVED_RULE_SCHEMA,
    )
    callers = [f"{number:04d}" for number in range(1000)]
    actual = []
    calls = create_df(spark, [call(0, caller) for caller in callers])

    def collect_alerts():
        actual.extend(values(run_catalog(calls, rules), "group_value", "metric_value"))

    assert count_shuffled_rows(spark, collect_alerts) < 2.1 * len(callers)
    assert actual == [(caller, 1) for caller in callers]
