"""Plans for the alerts dashboard and calls dashboard panels."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tollwatch.functions.times import HOUR, MINUTE
from tollwatch.operators.filters import filter_time_range, filter_overlapping_days
from tollwatch.operators.latest import deduplicate_calls
from tollwatch.reports.alerts import count_alerts, latest_alerts, get_top_alerts
from tollwatch.reports.calls import (
    TimeAxis,
    summary,
    traffic_by_local_day,
    traffic_history,
    value_and_duration,
    sum_value_by_top_groups,
)
from tollwatch.schemas import COUNTRY_COL, INGEST_TIME_COL
from tollwatch.sources.tables import read_table
from tollwatch.stores.calls import as_stored_calls

# Dashboard time ranges (inclusive): one year of alerts and two days of calls.
ALERT_RANGE = (datetime(2024, 4, 1, tzinfo=UTC), datetime(2025, 4, 1, tzinfo=UTC))
CALL_RANGE = (
    datetime(2025, 3, 27, tzinfo=UTC),
    datetime(2025, 3, 28, 23, 59, 59, 999_000, UTC),
)


def alerts_top_carrier_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inbound carriers by alert count in ``ALERT_RANGE``."""
    return get_top_alerts(_read_alerts_in_range(spark, data_dir), "carrier_in")


def alerts_top_carrier_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five outbound carriers by alert count in ``ALERT_RANGE``."""
    return get_top_alerts(_read_alerts_in_range(spark, data_dir), "carrier_out")


def alerts_top_selling_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five selling destinations by alert count in ``ALERT_RANGE``."""
    return get_top_alerts(_read_alerts_in_range(spark, data_dir), "selling_dest")


def alert_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 alerts in ``ALERT_RANGE`` for one inbound carrier."""
    alerts = read_table(spark, data_dir, "call_alerts")
    return latest_alerts(alerts, *ALERT_RANGE, carrier_in="Brivolink")


def alert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the alert table as a monitoring check."""
    return count_alerts(read_table(spark, data_dir, "call_alerts"))


def calls_value_and_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the value and duration of stored calls per minute."""
    return value_and_duration(
        _read_call_days_in_range(spark, data_dir), TimeAxis(*CALL_RANGE, MINUTE)
    )


def calls_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, means and counts of stored calls per ten-minute bucket."""
    return summary(
        _read_call_days_in_range(spark, data_dir), TimeAxis(*CALL_RANGE, 10 * MINUTE)
    )


def calls_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly call value for the top ten destination countries by call count."""
    return _hourly_value_by(spark, data_dir, COUNTRY_COL)


def calls_value_by_carrier_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly call value for the top ten outbound carriers by call count."""
    return _hourly_value_by(spark, data_dir, "carrier_out")


def calls_value_by_routing_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly call value for the top ten routing destinations by call count."""
    return _hourly_value_by(spark, data_dir, "routing_dest")


def calls_by_rome_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by calendar day in Rome, accounting for DST transitions."""
    return traffic_by_local_day(
        deduplicate_calls(read_table(spark, data_dir, "call_records"))
    )


def calls_auto_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full traffic history into buckets sized to fit 1,000 chart points."""
    return traffic_history(
        deduplicate_calls(read_table(spark, data_dir, "call_records"))
    )


def _read_alerts_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_time_range(
        read_table(spark, data_dir, "call_alerts"), "event_time", *ALERT_RANGE
    )


def _read_call_days_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored calls for the days in ``CALL_RANGE``. Other days cannot affect the result."""
    calls = read_table(spark, data_dir, "call_records")
    return as_stored_calls(filter_overlapping_days(calls, INGEST_TIME_COL, *CALL_RANGE))


def _hourly_value_by(spark: SparkSession, data_dir: str, group_col: str) -> DataFrame:
    all_calls = as_stored_calls(read_table(spark, data_dir, "call_records"))
    axis = TimeAxis(*CALL_RANGE, HOUR)
    return sum_value_by_top_groups(
        _read_call_days_in_range(spark, data_dir), group_col, axis, names_from=all_calls
    )
