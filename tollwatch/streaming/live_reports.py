"""Incrementally updated reports, each implemented as a sink for a loader's ``also`` argument.

Each batch looks up the row versions it replaces, subtracts them from the previous totals and adds
its own rows. The lookup scans the store but shuffles only the affected rows. The full store is
aggregated only when the previous batch has no saved totals, such as on a job's first batch.
"""

import hashlib
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tollwatch.functions.times import DAY, MINUTE, as_utc, floor_time
from tollwatch.operators.filters import filter_time_range
from tollwatch.operators.joins import semi_join
from tollwatch.reports.alerts import (
    DETAIL_ROWS,
    PANEL_COLUMNS,
    latest_alerts,
    rank_panels,
)
from tollwatch.reports.calls import TimeAxis
from tollwatch.reports.dashboards import (
    PANEL_CELL_SCHEMA,
    alerts_dashboard,
    calls_dashboard,
    panel_terms,
)
from tollwatch.reports.totals import (
    CALL_TOTALS_SCHEMA,
    sum_deltas,
    call_delta_columns,
    summary_columns_from_totals,
)
from tollwatch.schemas import LONG, STRING, TIMESTAMP, record, create_single_row_df
from tollwatch.scratch import ScratchTable, materialize
from tollwatch.stores.alerts import (
    AlertTable,
    as_stored_alerts,
    merge_alert_versions,
    with_alert_versions,
)
from tollwatch.stores.appended import Batch
from tollwatch.stores.calls import CallStore
from tollwatch.stores.database import DatabaseAlertTable
from tollwatch.stores.snapshots import SnapshotTable
from tollwatch.streaming.runner import Sink

Alerts = AlertTable | DatabaseAlertTable
YEAR = 365 * DAY
_PANEL_KEY = record(panel=STRING, group_value=STRING)


def refresh_call_summary(store: CallStore, report: SnapshotTable) -> Sink:
    """Return a sink that maintains a per-minute summary of all stored calls."""

    def to_deltas(calls: DataFrame) -> DataFrame:
        return calls.select(
            floor_time(store.time_col, MINUTE).alias("bucket_start"),
            *call_delta_columns(),
        )

    def refresh(calls: DataFrame, batch: Batch) -> None:
        state = _get_state_table(
            report,
            batch,
            record(record(bucket_start=TIMESTAMP), CALL_TOTALS_SCHEMA),
            "minutes",
        )
        report.write(
            _update_call_totals(store, calls, batch, state, to_deltas).withColumns(
                summary_columns_from_totals()
            )
        )

    return refresh


def refresh_calls_dashboard(
    store: CallStore, report: SnapshotTable, axis: TimeAxis
) -> Sink:
    """Return a sink that maintains all five call panels for a time range; see ``build_calls_dashboard``."""

    def refresh(calls: DataFrame, batch: Batch) -> None:
        state = _get_state_table(
            report, batch, record(PANEL_CELL_SCHEMA, CALL_TOTALS_SCHEMA), axis
        )
        totals = _update_call_totals(
            store, calls, batch, state, partial(panel_terms, axis=axis)
        )
        report.write(calls_dashboard(totals, totals, axis))

    return refresh


def refresh_alert_panels(
    table: Alerts,
    report: SnapshotTable,
    span: timedelta = YEAR,
    until: datetime | None = None,
) -> Sink:
    """Return a sink that maintains the top-five panels for the ``span`` ending at ``until``.

    Without ``until``, the range ends at the current time and advances with each batch.
    """

    def refresh(alerts: DataFrame, batch: Batch) -> None:
        counts, _ = _update_alert_counts(table, alerts, batch, report, span, until)
        report.write(rank_panels(counts))

    return refresh


def refresh_alerts_dashboard(
    table: Alerts,
    report: SnapshotTable,
    span: timedelta = YEAR,
    until: datetime | None = None,
    **filters: str,
) -> Sink:
    """Like ``refresh_alert_panels``, but include the filtered detail rows; see ``build_alerts_dashboard``."""

    def refresh(alerts: DataFrame, batch: Batch) -> None:
        counts, end = _update_alert_counts(table, alerts, batch, report, span, until)
        versions = table.versions(alerts.sparkSession).unionByName(
            with_alert_versions(alerts)
        )
        get_latest = partial(latest_alerts, start=end - span, end=end, **filters)
        details = get_latest(
            as_stored_alerts(
                _get_latest_alert_candidates(versions, table.key, get_latest)
            )
        )
        report.write(alerts_dashboard(rank_panels(counts), details))

    return refresh


def _get_state_table(
    report: SnapshotTable, batch: Batch, schema: StructType, state_key: object
) -> SnapshotTable:
    """Return the state table for this job and ``state_key``, which holds one version per batch."""
    name = hashlib.sha256(repr((batch.job, state_key)).encode()).hexdigest()[:16]
    return report.companion(name, schema)


def _update_call_totals(
    store: CallStore,
    calls: DataFrame,
    batch: Batch,
    state: SnapshotTable,
    to_deltas: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    spark = calls.sparkSession
    committed_batches = state.versions(spark)
    if batch.number not in committed_batches:
        if batch.number - 1 in committed_batches:
            baseline = state.read(spark)
        else:
            baseline = to_deltas(store.read(spark).withColumn("sign", lit(1)))
        keys = [
            name for name in state.schema.names if name not in CALL_TOTALS_SCHEMA.names
        ]
        state.write(
            sum_deltas(baseline.unionByName(to_deltas(store.changes(calls))), keys),
            batch.number,
        )
    return state.read(spark)


def _update_alert_counts(
    table: Alerts,
    alerts: DataFrame,
    batch: Batch,
    report: SnapshotTable,
    span: timedelta,
    until: datetime | None,
) -> tuple[DataFrame, datetime]:
    """Apply the batch and return the ``alert_count`` per panel and value, along with the range end."""
    spark = alerts.sparkSession
    state = _get_state_table(
        report, batch, record(_PANEL_KEY, rows=LONG), ("counts", span)
    )
    range_ends = _get_state_table(report, batch, record(end=STRING), ("ends", span))
    range_ends.write(
        create_single_row_df(spark, end=as_utc(until or datetime.now(UTC)).isoformat()),
        batch.number,
    )
    end = _resolve_range_end(spark, range_ends, batch.number)
    committed_batches = state.versions(spark)

    def to_deltas(df: DataFrame, until: datetime, sign: int) -> DataFrame:
        in_range = filter_time_range(df, "event_time", until - span, until)
        panel_values = in_range.unpivot([], list(PANEL_COLUMNS), *_PANEL_KEY.names)
        return panel_values.withColumn("rows", lit(sign))

    if batch.number not in committed_batches:
        if batch.number - 1 in committed_batches:
            baseline = state.read(spark)
            prev_end = _resolve_range_end(spark, range_ends, batch.number - 1)
        else:
            baseline = to_deltas(table.read(spark), end, 1)
            prev_end = end
        stored_versions = table.versions(spark)
        affected_keys = alerts.select(*table.key)
        if end != prev_end:
            # Also recount alerts that entered or left the range when its boundaries moved.
            low, high = sorted((prev_end, end))
            for interval in ((low, high), (low - span, high - span)):
                affected_keys = affected_keys.union(
                    filter_time_range(stored_versions, "event_time", *interval).select(
                        *table.key
                    )
                )
        old_alerts = materialize(
            merge_alert_versions(semi_join(stored_versions, affected_keys), table.key)
        )
        new_alerts = merge_alert_versions(
            old_alerts.unionByName(with_alert_versions(alerts)), table.key
        )
        deltas = baseline.union(to_deltas(old_alerts, prev_end, -1)).union(
            to_deltas(new_alerts, end, 1)
        )
        state.write(sum_deltas(deltas, _PANEL_KEY.names), batch.number)
    return state.read(spark).withColumnRenamed("rows", "alert_count"), end


def _resolve_range_end(
    spark: SparkSession, range_ends: SnapshotTable, batch_number: int
) -> datetime:
    return datetime.fromisoformat(
        range_ends.read(spark, as_of=batch_number).first().end
    )


def _get_latest_alert_candidates(
    versions: DataFrame, key_cols: tuple[str, ...], get_latest: Callable[..., DataFrame]
) -> DataFrame:
    """Return a superset of the latest current alerts, searching the most recent stored versions first."""
    for limit in (4 * DETAIL_ROWS, 400 * DETAIL_ROWS):
        candidates = ScratchTable(
            get_latest(versions, limit=limit).select(*key_cols, "version")
        )
        current = merge_alert_versions(
            semi_join(versions, candidates.rows.drop("version")), key_cols
        )
        confirmed = ScratchTable(
            current.join(candidates.rows, [*key_cols, "version"], "semi")
        )
        if confirmed.count >= DETAIL_ROWS or candidates.count < limit:
            return confirmed.rows
    return merge_alert_versions(versions, key_cols)
