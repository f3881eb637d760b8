"""Threshold rules over tumbling and hopping event-time windows."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from tollwatch.functions.times import format_interval, floor_time, shift_time
from tollwatch.operators.event_time import (
    SHIFTED_TIME_COL,
    WATERMARK_DELAY,
    get_time_shift,
    filter_after_watermark,
    with_shifted_time,
)
from tollwatch.operators.joins import BloomFilter, is_broadcastable, join_skewed_groups
from tollwatch.operators.latest import arrival
from tollwatch.operators.metrics import (
    DistinctCount,
    Metric,
    aggregate,
    as_column,
    merge_metrics,
    compute_partial_metrics,
)
from tollwatch.operators.screening import prefilter_heavy_groups
from tollwatch.schemas import ALERT_SCHEMA, CALL_TIME_COL, conform
from tollwatch.scratch import ScratchTable


@dataclass(frozen=True)
class ThresholdCondition:
    """The predicate ``measure > threshold``, structured so that a rule can prune groups early."""

    measure: str
    threshold: int


@dataclass(frozen=True, eq=False)
class WindowRule:
    """Groups calls by ``keys`` and window, and flags groups whose ``measures`` satisfy ``having``.

    Attributes:
        name: Reported as ``rule_name``.
        keys: Columns to group by. Null is treated as a regular key value.
        size: Window duration. Windows are epoch-aligned and end-exclusive.
        measures: Aggregates that ``having`` can reference.
        having: The alert condition, as a column, a SQL expression or a ``ThresholdCondition``.
        details: Additional aggregates that are only reported for flagged groups.
        labels: Constant columns added to the result.
        where: Filter applied to the input calls.
        slide: Interval between the starts of overlapping windows. Defaults to tumbling windows.
        time_col: The event-time column, either the call timestamp or the broker timestamp.
        delay: Watermark delay: how long a stream waits for late data before finalizing a window.
        skip_replays: Deduplicate redelivered calls, keeping only the first delivery.
    """

    name: str
    keys: tuple[str, ...]
    size: timedelta
    measures: Mapping[str, Metric]
    having: Column | str | ThresholdCondition
    details: Mapping[str, Metric] = field(default_factory=dict)
    labels: Mapping[str, str] = field(default_factory=dict)
    where: Column | str = "true"
    slide: timedelta | None = None
    time_col: str = CALL_TIME_COL
    delay: timedelta = WATERMARK_DELAY
    skip_replays: bool = False

    def __post_init__(self):
        if not self.name.strip():
            raise ValueError("a rule needs a name")
        if not timedelta(0) < self.step <= self.size:
            raise ValueError(
                "the window must be positive, and at least as long as its slide"
            )

    def alerts(self, calls: DataFrame) -> DataFrame:
        """Return the flagged groups in the alert schema. Sums that overflow their type are null."""
        return conform(self.windows(calls), ALERT_SCHEMA)

    def windows(self, calls: DataFrame) -> DataFrame:
        """Return one row per flagged group with keys, window bounds, measures, details and labels.

        In streaming mode, each row is emitted once, when the watermark reaches the end of its
        window. In batch mode, a rule with ``details`` or overlapping windows may run its first
        pass eagerly.
        """
        if calls.isStreaming:
            return self.conclude(self.accumulate(calls))
        if self._can_screen:
            return self._report(
                aggregate(self._busy_windows(calls), self._group, self._metrics)
            )
        # Few groups are flagged, so batch mode first finds them using only the columns the measures
        # need, then computes the wide detail aggregates for just those groups.
        windowed = self._windowed(calls)
        group_cols = self._group
        aggregated = aggregate(windowed, group_cols, self.measures)
        if not self.details:
            return self._report(aggregated)
        measures = struct(*self.measures).alias("measures")
        flagged = ScratchTable(self._flagged(aggregated).select(*group_cols, measures))
        if is_broadcastable(flagged):
            flagged_calls = join_skewed_groups(windowed, flagged, group_cols)
            group_details = aggregate(
                flagged_calls, [*group_cols, "measures"], self.details
            )
            return self._report(group_details.select("*", "measures.*"))
        # Too many flagged groups to broadcast. Instead of joining, use a Bloom filter to drop most
        # other calls before aggregating again. The ``having`` condition removes false positives.
        candidate_calls = BloomFilter(
            flagged.rows.select(*group_cols), flagged.count
        ).possible(windowed)
        return self._report(aggregate(candidate_calls, group_cols, self._metrics))

    def accumulate(self, calls: DataFrame) -> DataFrame:
        """Compute partial aggregates, the stateful stage of ``windows``.

        All rows of a window are emitted in the same micro-batch.
        """
        return compute_partial_metrics(
            self._windowed(calls), self._group, self._metrics
        )

    def conclude(self, partial_metrics: DataFrame) -> DataFrame:
        """Merge the partial aggregates from ``accumulate`` and return the flagged groups.

        This stage is stateless when applied to a micro-batch rather than the stream.
        """
        return self._report(merge_metrics(partial_metrics, self._group, self._metrics))

    @property
    def step(self) -> timedelta:
        """The interval between consecutive window starts."""
        return self.size if self.slide is None else self.slide

    @property
    def _group(self) -> list[str]:
        return ["window", *self.keys]

    @property
    def _metrics(self) -> dict[str, Metric]:
        return {**self.measures, **self.details}

    @property
    def _can_screen(self) -> bool:
        return (
            self.step < self.size
            and not self.skip_replays
            and isinstance(self.having, ThresholdCondition)
            and isinstance(self.measures.get(self.having.measure), DistinctCount)
        )

    def _busy_windows(self, calls: DataFrame) -> DataFrame:
        """Apply ``_windowed`` after pruning most groups with too few calls to exceed the threshold.

        Window starts are grouped into window-sized blocks. Each call contributes to two blocks,
        regardless of how many windows overlap, and is only expanded into the windows of blocks
        that pass the prefilter.
        """
        block_start = floor_time(self.time_col, self.size)
        filtered_calls = filter_after_watermark(
            calls, as_column(self.where), self.time_col
        )
        block_calls = filtered_calls.withColumn(
            "block", explode(array(shift_time(block_start, -self.size), block_start))
        )
        threshold = lit(self.having.threshold)
        candidate_calls = prefilter_heavy_groups(
            block_calls, [*self.keys, "block"], lit(1), threshold
        )
        window_start = shift_time("window.start", -get_time_shift(self.step))
        return self._windowed(candidate_calls).where(
            floor_time(window_start, self.size) == col("block")
        )

    def _windowed(self, calls: DataFrame) -> DataFrame:
        window = F.window(
            SHIFTED_TIME_COL, format_interval(self.size), format_interval(self.step)
        )
        windowed = with_shifted_time(
            calls, self.time_col, self.delay, self.step
        ).select("*", window)
        if self.skip_replays:
            windowed = _deduplicate_keep_first(windowed)
        return filter_after_watermark(windowed, as_column(self.where), self.time_col)

    def _flagged(self, groups: DataFrame) -> DataFrame:
        time_shift = get_time_shift(self.step)
        bounds = {
            f"window_{bound}": shift_time(f"window.{bound}", -time_shift)
            for bound in ("start", "end")
        }
        having = self.having
        if isinstance(having, ThresholdCondition):
            having = col(having.measure) > having.threshold
        return groups.withColumns(bounds).where(having)

    def _report(self, groups: DataFrame) -> DataFrame:
        labels = {**self.labels, "rule_name": self.name}
        return self._flagged(groups).select(
            *self.keys,
            "window_start",
            "window_end",
            *self._metrics,
            *(lit(value).alias(name) for name, value in labels.items()),
        )


def _deduplicate_keep_first(windowed: DataFrame) -> DataFrame:
    """Deduplicate by ID and call time (or by message if the ID is null), keeping the first row.

    ``dropDuplicates`` would keep an arbitrary row within a micro-batch. Aggregating by window keeps
    the earliest arrival and evicts an ID from state exactly when its window closes.
    """
    arrival_order = arrival(windowed)
    dedup_key = struct(unix_micros(CALL_TIME_COL), when(isnull("xdrid"), arrival_order))
    value_cols = [name for name in windowed.columns if name not in ("window", "xdrid")]
    return windowed.groupBy("window", "xdrid", dedup_key.alias("occurrence")).agg(
        *(min_by(name, arrival_order).alias(name) for name in value_cols)
    )
