"""Plans for auditing and tuning the detection rules and the alert table."""

from pyspark.sql import DataFrame, SparkSession

from tollwatch.analysis import alerts, backtests, bursts, lateness
from tollwatch.formats.alert_messages import check_alerts, valid_alerts
from tollwatch.functions.times import MINUTE
from tollwatch.models.verdicts import compute_rule_accuracy
from tollwatch.rules.presets import distinct_number_rule
from tollwatch.rules.row_rule import RowRule
from tollwatch.sources.tables import read_table


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alert volume across six window sizes and five thresholds."""
    return backtests.sweep_thresholds(read_table(spark, data_dir, "call_records"))


def bursts_missed_by_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts that the high-frequency rule misses only because they span a window boundary."""
    return backtests.find_cross_window_bursts(
        read_table(spark, data_dir, "call_records")
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the callers flagged by four rules pairwise to identify redundant rules."""
    rules = [
        distinct_number_rule("high_frequency_caller"),
        distinct_number_rule("rapid_dialler", 2 * MINUTE, more_than=20),
        distinct_number_rule("top_callers", 2 * MINUTE, more_than=3),
        RowRule("costly_call", "val_euro > 10"),
    ]
    return backtests.compute_rule_overlap(
        read_table(spark, data_dir, "call_records"), rules
    )


def rule_accuracy_by_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against analysts' verdicts on callers."""
    reviews = read_table(spark, data_dir, "caller_reviews")
    return compute_rule_accuracy(read_table(spark, data_dir, "call_alerts"), reviews)


def late_call_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that a five-second watermark would drop if it advanced after every record."""
    return lateness.find_late_calls(read_table(spark, data_dir, "call_records"))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls and alerts lost at watermark delays from zero to one day, to tune the delay."""
    return lateness.sweep_watermark_delays(read_table(spark, data_dir, "call_records"))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feed freshness as exact percentiles of call-to-broker lag per carrier and day."""
    return lateness.compute_lag_percentiles(read_table(spark, data_dir, "call_records"))


def silent_carrier_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each inbound carrier's longest daily traffic gap, since feed outages hide fraud."""
    return lateness.find_traffic_gaps(read_table(spark, data_dir, "call_records"))


def replay_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency alerts whose totals are inflated by duplicate call deliveries."""
    return bursts.find_replay_inflated_bursts(
        read_table(spark, data_dir, "call_records")
    )


def alert_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often one rule's alert overwrites another's when upserting by record id alone."""
    incoming = valid_alerts(check_alerts(read_table(spark, data_dir, "alert_messages")))
    return alerts.count_upsert_overwrites(
        read_table(spark, data_dir, "call_alerts"), incoming
    )


def alert_call_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's stored alerts with a matching, mismatched or missing call record."""
    calls = read_table(spark, data_dir, "call_records")
    return alerts.reconcile_alerts(read_table(spark, data_dir, "call_alerts"), calls)
