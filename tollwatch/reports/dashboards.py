"""Dashboards, each built as a single table whose ``panel`` column identifies a row's panel."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tollwatch.functions.times import as_utc, floor_time
from tollwatch.operators.filters import filter_time_range
from tollwatch.operators.ranking import get_top_per_group
from tollwatch.reports.alerts import (
    PANELS_SCHEMA,
    latest_alerts,
    build_top_alert_panels,
)
from tollwatch.reports.calls import TimeAxis
from tollwatch.reports.totals import (
    sum_deltas,
    call_delta_columns,
    summary_columns_from_totals,
)
from tollwatch.schemas import (
    COUNTRY_COL,
    DOUBLE,
    INT,
    LONG,
    STORED_ALERT_SCHEMA,
    STRING,
    TIMESTAMP,
    conform,
    record,
)
from tollwatch.scratch import ScratchTable, materialize
from tollwatch.stores.calls import CallStore
from tollwatch.stores.search_index import CallIndex

RANKED_COLUMNS = (COUNTRY_COL, "carrier_out", "routing_dest")
TOP_GROUP_COUNT = 10

ALERTS_DASHBOARD_SCHEMA = record(PANELS_SCHEMA, STORED_ALERT_SCHEMA)
PANEL_CELL_SCHEMA = record(panel=STRING, bucket_start=TIMESTAMP, group_value=STRING)
CALLS_DASHBOARD_SCHEMA = record(
    panel=STRING,
    bucket_start=TIMESTAMP,
    place=INT,
    group_value=STRING,
    call_count=LONG,
    total_value=DOUBLE,
    avg_value=DOUBLE,
    total_duration=LONG,
    avg_duration=DOUBLE,
)


def build_alerts_dashboard(
    alerts: DataFrame, start: datetime, end: datetime, **filters: str
) -> DataFrame:
    """Build the three top-five panels and the ``details`` panel of latest alerts for a time range.

    ``filters`` apply only to the details panel; see ``latest_alerts``.
    """
    top_panels = build_top_alert_panels(
        filter_time_range(alerts, "event_time", start, end)
    )
    return alerts_dashboard(top_panels, latest_alerts(alerts, start, end, **filters))


def alerts_dashboard(top_panels: DataFrame, recent_alerts: DataFrame) -> DataFrame:
    """Union the results of ``build_top_alert_panels`` and ``latest_alerts`` into one table."""
    recency_window = Window.partitionBy("panel").orderBy(
        desc("event_time"), "xdrid", "rule_name"
    )
    details = recent_alerts.withColumn("panel", lit("details"))
    details = details.withColumn("place", row_number().over(recency_window))
    return conform(top_panels, ALERTS_DASHBOARD_SCHEMA).union(
        conform(details, ALERTS_DASHBOARD_SCHEMA)
    )


def build_calls_dashboard(
    spark: SparkSession, store: CallStore | CallIndex, axis: TimeAxis
) -> DataFrame:
    """Build the five call panels. Out-of-range days are read only if a bucket needs padding."""
    calls_in_range = store.search(spark, axis.start, axis.end).withColumn(
        "sign", lit(1)
    )
    totals = materialize(
        sum_deltas(panel_terms(calls_in_range, axis), PANEL_CELL_SCHEMA.names)
    )
    names = store.read(spark).unpivot([], list(RANKED_COLUMNS), "panel", "group_value")
    return calls_dashboard(totals, names, axis)


def panel_terms(calls: DataFrame, axis: TimeAxis) -> DataFrame:
    """Explode each signed call into one row of ``call_delta_columns`` per panel cell it affects.

    Cells are keyed by ``PANEL_CELL_SCHEMA``. Out-of-range calls are kept with a null bucket, so
    the result still includes every group name in the store.
    """
    in_range = col(axis.time_col).between(as_utc(axis.start), as_utc(axis.end))
    cells = [
        struct(
            lit("summary").alias("panel"), lit(None).cast(STRING).alias("group_value")
        )
    ]
    cells += [
        struct(lit(column).alias("panel"), col(column).alias("group_value"))
        for column in RANKED_COLUMNS
    ]
    bucket = when(in_range, floor_time(axis.time_col, axis.interval)).alias(
        "bucket_start"
    )
    deltas = calls.select(array(*cells).alias("cells"), bucket, *call_delta_columns())
    return deltas.select(inline("cells"), "*").drop("cells")


def calls_dashboard(totals: DataFrame, names: DataFrame, axis: TimeAxis) -> DataFrame:
    """Build the panels for every bucket from the summed output of ``panel_terms``.

    Buckets with too few groups are padded with zero-count rows, using the ``group_value`` entries
    in ``names`` for the same ``panel`` in ascending order.
    """
    buckets = totals.sparkSession.range(axis.buckets.start, axis.buckets.stop)
    summary = (
        buckets.select(axis.start_of(col("id")))
        .join(totals.where("panel = 'summary'"), "bucket_start", "left")
        .withColumns(
            {"panel": lit("summary"), "place": lit(0), **summary_columns_from_totals()}
        )
    )
    series = summary.selectExpr(
        "'value_and_duration' AS panel",
        "bucket_start",
        "place",
        "total_value",
        "total_duration",
    )
    group_totals = totals.dropna(subset=["bucket_start", "group_value"]).withColumns(
        summary_columns_from_totals()
    )
    top_groups = ScratchTable(_rank_panel_cells(group_totals))
    ranked = top_groups.rows
    if top_groups.count < TOP_GROUP_COUNT * len(RANKED_COLUMNS) * len(axis.buckets):
        ranked = _rank_panel_cells(
            ranked.unionByName(
                _build_zero_count_groups(names, axis), allowMissingColumns=True
            )
        )
    summary_panel, series_panel, top_panels = (
        conform(df, CALLS_DASHBOARD_SCHEMA) for df in (summary, series, ranked)
    )
    return summary_panel.union(series_panel).union(top_panels)


def _rank_panel_cells(cells: DataFrame) -> DataFrame:
    aggregates = (
        zeroifnull(F.sum(name)).alias(name) for name in ("call_count", "total_value")
    )
    cell_totals = cells.groupBy(*PANEL_CELL_SCHEMA.names).agg(*aggregates)
    keyed_totals = cell_totals.withColumn("chart", struct("panel", "bucket_start"))
    return get_top_per_group(
        keyed_totals, "chart", "group_value", "call_count", TOP_GROUP_COUNT
    ).drop("chart")


def _build_zero_count_groups(names: DataFrame, axis: TimeAxis) -> DataFrame:
    """Build padding rows for each ranked panel and bucket.

    Zero-count groups are ranked by name alone, so only the first ``TOP_GROUP_COUNT`` can appear.
    """
    distinct_groups = (
        names.select("panel", "group_value", lit(0).alias("call_count"))
        .dropna()
        .distinct()
    )
    padding_groups = get_top_per_group(
        distinct_groups, "panel", "group_value", "call_count", TOP_GROUP_COUNT
    )
    buckets = explode(sequence(lit(axis.buckets[0]), lit(axis.buckets[-1])))
    return padding_groups.withColumn("bucket", buckets).select(
        "panel", axis.start_of(col("bucket")), "group_value"
    )
