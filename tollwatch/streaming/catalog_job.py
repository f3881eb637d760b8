"""A single streaming job for the rule catalog, in which rules are deployed, updated or disabled."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tollwatch.functions.times import SECOND, as_utc, to_micros
from tollwatch.operators.event_time import WATERMARK_DELAY
from tollwatch.operators.filters import filter_not_null
from tollwatch.operators.joins import broadcast_if_small
from tollwatch.rules.catalog import (
    PANE_SCHEMA,
    RULE_COLUMNS,
    find_windows_over_threshold,
    invalid_rules,
    floor_to_window_start,
    merge_panes,
    report_invalid_rules,
    build_rule_panes,
    get_runnable_rules,
    filter_valid_versions,
    with_invalid_reason,
)
from tollwatch.schemas import CALL_TIME_COL, SAVED_RULE_SCHEMA, TIMESTAMP, record
from tollwatch.stores.appended import Batch
from tollwatch.stores.snapshots import SnapshotTable
from tollwatch.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    Sink,
    fan_out,
    start,
)
from tollwatch.streaming.state import TimePartitionedLog, Watermark

DEPLOYMENT_SCHEMA = record(
    SAVED_RULE_SCHEMA, in_force_from=TIMESTAMP, in_force_until=TIMESTAMP
)
SLOT_SECONDS = 600
# Session settings for processing a backlog of files. Each call expands to one pane per rule, so at
# the default split size the aggregation exceeds task memory and spills to disk.
BACKLOG_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8m"}


class CatalogJob:
    """Evaluates all deployed rules in one query, which reads each call once.

    The state is a log of the panes that open windows still need, partitioned by expiry time. Its
    schema is independent of the deployed rules, so a deployment does not affect the open windows
    of other rules. A rule version evaluates the windows that start while it is in effect, so each
    window is evaluated exactly once. The ``invalid_rules`` table in the checkpoint directory lists
    the rules from the last deployment that cannot run.
    """

    def __init__(
        self,
        calls: DataFrame,
        sink: Sink,
        checkpoint: str,
        every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
    ):
        self._calls = calls.select(*RULE_COLUMNS)
        self._sink = sink
        self._checkpoint = checkpoint
        self._every = every
        self._watermark = Watermark(f"{checkpoint}/watermark", WATERMARK_DELAY)
        self._open_panes = TimePartitionedLog(f"{checkpoint}/panes", PANE_SCHEMA)
        self.deployments = SnapshotTable(f"{checkpoint}/deployments", DEPLOYMENT_SCHEMA)
        self.query: StreamingQuery | None = None

    def deploy(
        self, catalog: DataFrame, effective: datetime | None = None
    ) -> StreamingQuery:
        """Deploy the catalog's runnable rules as of event time ``effective`` (default: now).

        Previously deployed rules that are no longer runnable finish their open windows and then
        stop alerting. The query is stopped to record the change and resumes from its checkpoint.
        """
        effective_at = lit(as_utc(effective) if effective else datetime.now(UTC))
        history_df = self.deployments.read(self._calls.sparkSession)
        current_df = history_df.where(isnull("in_force_until"))
        runnable_df = get_runnable_rules(catalog)
        ended_df = history_df.where(isnotnull("in_force_until"))
        unchanged_df = current_df.join(runnable_df, "rule_id", "semi")
        removed_df = current_df.join(runnable_df, "rule_id", "anti").withColumn(
            "in_force_until", effective_at
        )
        added_df = runnable_df.join(current_df, "rule_id", "anti").withColumn(
            "in_force_from", effective_at
        )
        existing_df = ended_df.unionByName(unchanged_df).unionByName(removed_df)
        deployments = existing_df.unionByName(added_df, allowMissingColumns=True)
        return self._change(deployments, invalid_rules(catalog))

    def follow(self, catalog: DataFrame, schedule: DataFrame) -> StreamingQuery:
        """Deploy saved rule versions at the past and future event times in ``schedule``.

        The schedule has ``deployment_id``, ``rule_id`` and ``deployed_at`` columns and replaces all
        previous deployments. A version is in effect until the next deployment of its rule; ties go
        to the highest ``deployment_id``. An inactive or invalid version disables its rule. Rows
        with a null ``deployed_at`` or an unknown ``rule_id`` are ignored.
        """
        deployment_order = Window.partitionBy("rule_name").orderBy(
            "deployed_at", "deployment_id"
        )
        effective_range = {
            "in_force_from": col("deployed_at"),
            "in_force_until": lead("deployed_at").over(deployment_order),
        }
        deployments = (
            filter_not_null(schedule, "deployed_at")
            .join(catalog, "rule_id")
            .withColumns(effective_range)
        )
        validated_df = with_invalid_reason(deployments.where("is_active"))
        invalid_df = filter_not_null(validated_df, "reason").dropDuplicates(["rule_id"])
        return self._change(filter_valid_versions(validated_df), invalid_df)

    def resume(self) -> StreamingQuery:
        """Start the query with the most recently deployed rules."""
        self.query = start(
            self._calls, fan_out(self._evaluate), self._checkpoint, self._every
        )
        return self.query

    def stop(self) -> None:
        if self.query:
            self.query.stop()

    def _change(self, deployments: DataFrame, invalid_df: DataFrame) -> StreamingQuery:
        report_invalid_rules(invalid_df, f"{self._checkpoint}/invalid_rules")
        self.stop()
        self.deployments.write(deployments)
        return self.resume()

    def _evaluate(self, calls: DataFrame, batch: Batch) -> None:
        spark = calls.sparkSession
        prev_watermark, new_watermark = (
            micros // to_micros(SECOND)
            for micros in self._watermark.advance(calls, batch)
        )
        first_open = _last_closed(prev_watermark) + col("slide_seconds")
        deployments = broadcast_if_small(
            self.deployments.read(spark)
            .withColumn(
                "earliest",
                _last_window_start_before("in_force_from") + col("slide_seconds"),
            )
            .withColumn("latest", _last_window_start_before("in_force_until"))
            .where(
                isnull("latest") | (col("latest") >= greatest("earliest", first_open))
            )
        )
        rules = broadcast_if_small(
            deployments.select(*SAVED_RULE_SCHEMA.names).distinct()
        )
        closing_range = greatest("earliest", first_open), least(
            "latest", _last_closed(new_watermark)
        )
        new_panes = build_rule_panes(calls, deployments, *closing_range)

        def is_expired(expiry_slot: int) -> bool:
            return expiry_slot * SLOT_SECONDS <= prev_watermark

        first_start = greatest("first", first_open)
        last_start = least("last", _last_closed(new_watermark))
        state_df = self._open_panes.read(
            spark, lambda expiry_slot: not is_expired(expiry_slot)
        )
        closing_panes = state_df.where(
            (col("batch_no") < batch.number) & (first_start <= last_start)
        )
        prior_panes = (
            closing_panes.distinct()
            .drop("batch_no")
            .withColumns({"first": first_start, "last": last_start})
        )
        self._sink(
            find_windows_over_threshold(prior_panes.unionByName(new_panes), rules),
            batch,
        )

        next_open = greatest(
            "earliest", _last_closed(new_watermark) + col("slide_seconds")
        )
        recent_calls = calls.where(
            unix_seconds(CALL_TIME_COL) >= deployments.select(F.min(next_open)).scalar()
        )
        expiry_slot = ceil((col("last") + col("window_seconds")) / SLOT_SECONDS)
        open_panes = merge_panes(
            build_rule_panes(recent_calls, deployments, next_open, col("latest"))
        )
        self._open_panes.append(open_panes, expiry_slot, batch)
        self._open_panes.forget(spark, is_expired)


def _last_closed(watermark_seconds: int) -> Column:
    """Return the start of each rule's latest window that ends at or before the watermark."""
    return floor_to_window_start(
        lit(watermark_seconds).cast("long") - col("window_seconds")
    )


def _last_window_start_before(time_col: str) -> Column:
    return floor_to_window_start(
        unix_seconds(timestamp_micros(unix_micros(time_col) - 1))
    )
