"""Evaluate each window in batch mode when it closes, buffering only the calls in open windows."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_micros

from tollwatch.functions.times import to_micros
from tollwatch.operators.event_time import WATERMARK_DELAY
from tollwatch.rules.sql_rule import SqlRule
from tollwatch.rules.window_rule import WindowRule
from tollwatch.stores.appended import Batch
from tollwatch.streaming.runner import record_late_calls
from tollwatch.streaming.state import MIN_WATERMARK, CallBuffer


class OpenWindows:
    """Window state for a single rule, stored under the job's ``checkpoint``."""

    def __init__(self, rule: SqlRule | WindowRule, checkpoint: str):
        if isinstance(rule, WindowRule):
            size = rule.size
            step = rule.step
            delay = rule.delay
            self._where = rule.where
        else:
            size = rule.window
            step = rule.window
            delay = WATERMARK_DELAY
            self._where = "true"
        self._rule, self._checkpoint = rule, checkpoint
        self._size = to_micros(size)
        self._step = to_micros(step)
        self._time = unix_micros(rule.time_col)
        # Hash the rule name because it may not be safe to use in a path.
        self._name = f"rule-{sha256(rule.name.encode()).hexdigest()[:16]}"
        path = f"{checkpoint}/held/{self._name}"
        self.held = CallBuffer(path, self._in_open_window, size, rule.time_col, delay)

    def close(self, calls: DataFrame, batch: Batch) -> DataFrame | None:
        """Evaluate the rule on the windows closed by this batch, or return None if there are none.

        ``calls`` is read several times and should be materialized as a table.
        """
        buffered_calls, (prev_watermark, new_watermark) = self.held.advance(
            calls, batch
        )
        if prev_watermark > MIN_WATERMARK:
            late_calls = calls.where(self._in_closed_window(prev_watermark)).where(
                self._where
            )
            record_late_calls(late_calls, self._checkpoint, batch, self._name)
        if self._last_closed(new_watermark) == self._last_closed(prev_watermark):
            return None
        pending_calls = buffered_calls.union(
            calls.where(self._in_open_window(prev_watermark))
        )
        ready_calls = pending_calls.where(self._in_closed_window(new_watermark))
        if isinstance(self._rule, SqlRule):
            return self._rule.alerts(ready_calls)
        # With sliding windows, these calls also fall in windows that closed earlier or are still open.
        is_newly_closed = unix_micros("window_end").between(
            prev_watermark + 1, new_watermark
        )
        return self._rule.windows(ready_calls).where(is_newly_closed)

    def _last_closed(self, watermark: int) -> int:
        """Return the start of the latest window that ends at or before ``watermark``."""
        return (watermark - self._size) // self._step * self._step

    def _in_open_window(self, watermark: int) -> Column:
        return self._time >= self._last_closed(watermark) + self._step

    def _in_closed_window(self, watermark: int) -> Column:
        return self._time < self._last_closed(watermark) + self._size
