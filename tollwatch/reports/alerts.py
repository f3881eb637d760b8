"""Dashboard panel queries over the alert table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from tollwatch.operators.filters import filter_time_range, filter_by_values
from tollwatch.operators.ranking import get_top_groups, get_top_per_group
from tollwatch.schemas import INT, LONG, STRING, record

PANEL_COLUMNS = ("carrier_in", "carrier_out", "selling_dest")
DETAIL_ROWS = 100
PANELS_SCHEMA = record(panel=STRING, place=INT, group_value=STRING, alert_count=LONG)


def count_alerts(alerts: DataFrame) -> DataFrame:
    """Return a single row with the alert count."""
    return alerts.agg(count("*").alias("alert_count"))


def get_top_alerts(alerts: DataFrame, group_col: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` values of ``group_col`` by alert count."""
    return get_top_groups(alerts, group_col, k, "alert_count")


def build_top_alert_panels(alerts: DataFrame, k: int = 5) -> DataFrame:
    """Compute ``get_top_alerts`` for both carriers and the selling destination in a single pass."""
    unpivoted = alerts.unpivot([], list(PANEL_COLUMNS), "panel", "group_value")
    counts = unpivoted.groupBy("panel", "group_value").agg(
        count("*").alias("alert_count")
    )
    return rank_panels(counts, k)


def rank_panels(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` group values per ``panel`` by precomputed ``alert_count``."""
    return get_top_per_group(counts, "panel", "group_value", "alert_count", k).select(
        *PANELS_SCHEMA.names
    )


def latest_alerts(
    alerts: DataFrame,
    start: datetime,
    end: datetime,
    limit: int = DETAIL_ROWS,
    carrier_in: str = "",
    carrier_out: str = "",
    selling_dest: str = "",
) -> DataFrame:
    """Return the latest ``limit`` matching alerts in the time range. Empty filters are ignored."""
    matching_alerts = filter_by_values(
        filter_time_range(alerts, "event_time", start, end),
        carrier_in=carrier_in,
        carrier_out=carrier_out,
        selling_dest=selling_dest,
    )
    return matching_alerts.orderBy(desc("event_time"), "xdrid").limit(limit)
