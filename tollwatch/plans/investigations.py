"""Plans for fraud investigation over historical calls and alerts."""

from pyspark.sql import DataFrame, SparkSession

from tollwatch.analysis import alerts, bursts, callers, destinations
from tollwatch.analysis.call_graph import CallGraph
from tollwatch.plans.outputs import written
from tollwatch.sources.tables import read_table


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle notifications to one per caller and rule in any hour, counting suppressed alerts."""
    return alerts.throttle_alerts(read_table(spark, data_dir, "call_alerts"))


def alert_evidence_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls that contributed to each high-frequency alert, in dialling order."""
    return bursts.get_evidence_calls(read_table(spark, data_dir, "call_records"))


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each caller's consecutive high-frequency alerts into cases with exact totals."""
    return bursts.merge_bursts_into_cases(read_table(spark, data_dir, "call_records"))


def fraud_exposure_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the financial exposure per tenant and route."""
    return bursts.compute_exposure_by_route(read_table(spark, data_dir, "call_records"))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group high-frequency callers into fraud rings by shared called numbers."""
    return bursts.find_fraud_rings(read_table(spark, data_dir, "call_records"))


def caller_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each caller's daily behaviour profile to a table partitioned by day."""
    profiles = callers.daily_profiles(read_table(spark, data_dir, "call_records"))
    return written(profiles, "daily-profiles", "call_day")


def concurrent_call_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers with more than three concurrent calls, a sign of a hijacked line or a gateway."""
    return callers.find_concurrency_peaks(read_table(spark, data_dir, "call_records"))


def sequential_dialling_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers who scan a number range by dialling five or more consecutive numbers."""
    return callers.find_sequential_runs(read_table(spark, data_dir, "call_records"))


def destination_spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which spend on a destination country spikes above its recent baseline."""
    return destinations.find_spend_spikes(read_table(spark, data_dir, "call_records"))


def hops_from_alerted_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each number's nearest alerted caller in the call graph and the hop count."""
    return _load_call_graph(spark, data_dir).hops()


def alert_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each number by its proximity to alerted callers in the call graph."""
    return _load_call_graph(spark, data_dir).risk()


def _load_call_graph(spark: SparkSession, data_dir: str) -> CallGraph:
    calls = read_table(spark, data_dir, "call_records")
    return CallGraph(calls, read_table(spark, data_dir, "call_alerts"))
