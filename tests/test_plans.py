"""Tests for Spark physical plans and the CLI commands that list and run plans."""

import pytest

from tests.support import get_sample_dir
from tollwatch.cli import find_plans, main
from tollwatch.formats.call_messages import decode_calls
from tollwatch.plans import backfills, dashboards
from tollwatch.rules.presets import distinct_number_rule
from tollwatch.sources.tables import read_table

PLANS = find_plans()


@pytest.fixture
def explained(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_dashboards_use_predicate_pushdown_and_column_pruning(spark, explained):
    details_plan = explained(dashboards.alert_details(spark, get_sample_dir("sf0.001")))
    assert "EqualTo(carrier_in,Brivolink)" in details_plan
    assert "TakeOrderedAndProject" in details_plan
    series_plan = explained(
        dashboards.calls_value_and_duration(spark, get_sample_dir("sf0.001"))
    )
    assert "GreaterThanOrEqual(ingest_timestamp" in series_plan
    assert "op35" not in series_plan


def test_rank_limit_is_applied_before_shuffle(spark, explained):
    physical_plan = explained(
        dashboards.calls_value_by_country(spark, get_sample_dir("sf0.001"))
    )
    assert "row_number(), 10, Partial" in physical_plan


def test_rules_avoid_python_udfs_collect_aggregates_and_cross_joins(spark, explained):
    for plan in (backfills.rule_over_all_feeds, backfills.rule_catalog_run):
        physical_plan = explained(plan(spark, get_sample_dir("sf0.001")))
        for forbidden in ("Python", "collect_", "Cartesian", "NestedLoop"):
            assert forbidden not in physical_plan


def test_filters_do_not_duplicate_json_parsing(spark, explained):
    calls_df = decode_calls(
        read_table(spark, get_sample_dir("sf0.001"), "call_messages")
    )
    physical_plan = explained(
        distinct_number_rule(where="duration > 0").windows(calls_df)
    )
    [from_json_line] = [
        line for line in physical_plan.splitlines() if "from_json" in line
    ]
    assert from_json_line.startswith("Arguments: explode(")


def test_cli_lists_and_runs_plans(spark, tmp_path, capsys):
    main(["list-plans"])
    assert len(capsys.readouterr().out.splitlines()) == len(PLANS)
    output_path = f"{tmp_path}/output"
    main(
        [
            "run-plan",
            "alert_count",
            "--data",
            get_sample_dir("sf0.001"),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).first().alert_count > 0
