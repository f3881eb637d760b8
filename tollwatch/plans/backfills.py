"""Batch backfills that run detection rules over the full call history."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tollwatch.formats.feeds import FEEDS, union_feeds
from tollwatch.functions.times import MINUTE
from tollwatch.operators.metrics import count_where, maximum, total
from tollwatch.reports.alerts import get_top_alerts
from tollwatch.rules import presets
from tollwatch.rules.catalog import invalid_rules, report_invalid_rules, run_catalog
from tollwatch.rules.sliding import detect_sliding_bursts
from tollwatch.schemas import CALLER_COL, WINDOW_ALERT_SCHEMA
from tollwatch.scratch import create_scratch_dir
from tollwatch.sources.tables import read_table

HOME_COUNTRY = "XA"


def high_frequency_callers_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each caller and ten-minute window with more than ten distinct numbers."""
    rule = presets.high_frequency_caller(called_label="Multiple")
    return rule.alerts(read_table(spark, data_dir, "call_records"))


def top_carriers_of_flagged_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five inbound carriers with the most high-frequency alerts."""
    rule = replace(
        presets.high_frequency_caller(), details={"carrier_in": maximum("carrier_in")}
    )
    return get_top_alerts(
        rule.windows(read_table(spark, data_dir, "call_records")), "carrier_in"
    )


def top_callers_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a window alert per caller and two-minute window with over three distinct numbers."""
    windows = presets.top_callers().windows(read_table(spark, data_dir, "call_records"))
    return windows.withColumnRenamed(CALLER_COL, "caller").select(
        *WINDOW_ALERT_SCHEMA.names
    )


def tumbling_rule_route_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes with more than three calls and over 100 euros of spend in a one-hour window."""
    windows = presets.route_spend().windows(read_table(spark, data_dir, "call_records"))
    keys = ["carrier_out", "selling_dest", "window_start", "window_end"]
    return windows.select(
        "rule_name", *keys, "call_count", "caller_count", "val_euro", "xdrid"
    )


def hopping_rule_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the short-burst rule on hopping windows with a one-minute slide to miss fewer bursts."""
    rule = presets.distinct_number_rule(
        "top_callers",
        size=2 * MINUTE,
        slide=MINUTE,
        more_than=3,
        where=isnotnull(CALLER_COL),
        details={
            **presets.volume(),
            "duration": total("duration"),
            "xdrid": maximum("xdrid"),
        },
    )
    return rule.windows(read_table(spark, data_dir, "call_records")).drop("rule_name")


def sliding_rule_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each timestamp at which a caller has dialled over 20 numbers in the last two minutes."""
    return detect_sliding_bursts(read_table(spark, data_dir, "call_records"))


def row_rule_costly_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each call above 10 euros or international call of at least 30 minutes."""
    return presets.costly_call(HOME_COUNTRY).alerts(
        read_table(spark, data_dir, "call_records")
    )


def user_sql_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL rule that flags numbers called by more than three callers within an hour."""
    return presets.shared_target().alerts(read_table(spark, data_dir, "call_records"))


def rule_catalog_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all active rules in the catalog. Invalid rules are reported and skipped."""
    catalog = read_table(spark, data_dir, "detection_rules")
    report_invalid_rules(
        invalid_rules(catalog), create_scratch_dir(spark, "invalid-rules")
    )
    return run_catalog(read_table(spark, data_dir, "call_records"), catalog)


def rule_over_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the high-frequency rule on the union of the current, legacy and switch feeds."""
    tables = ("call_csv_lines", "legacy_csv_lines", "wide_records")
    calls = union_feeds(*(read_table(spark, data_dir, name) for name in tables))
    feed_counts = {f"{feed}_calls": count_where(col("feed") == feed) for feed in FEEDS}
    rule = presets.distinct_number_rule(
        measures=feed_counts, where=isnotnull(CALLER_COL)
    )
    return rule.windows(calls).drop("window_end", "rule_name")
