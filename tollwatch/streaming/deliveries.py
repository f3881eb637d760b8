"""Incremental evaluation of a window rule over a feed that arrives in daily deliveries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from tollwatch.functions.times import floor_time, shift_time
from tollwatch.rules.window_rule import WindowRule
from tollwatch.schemas import DATE, LONG, TIMESTAMP, record
from tollwatch.stores.appended import AppendTable, Batch
from tollwatch.streaming.detection import start_window_rule, starting_watermark
from tollwatch.streaming.runner import with_transform

DELIVERY_REPORT_SCHEMA = record(
    delivery=DATE, watermark=TIMESTAMP, call_count=LONG, late_count=LONG
)


class DeliveryJob:
    """Runs once per delivery: resumes from its checkpoint, processes the new calls and stops.

    ``alerts`` stores each flagged window once; ``emitted_on`` is the delivery date that closed it.
    ``report`` stores one row per delivery, with its starting watermark and late call count.
    """

    def __init__(self, calls: DataFrame, rule: WindowRule, base_path: str):
        self._calls = calls
        self._rule = rule
        self._checkpoint = f"{base_path}/checkpoint"
        alert_schema = record(rule.windows(calls).schema, emitted_on=DATE)
        self.alerts = AppendTable(f"{base_path}/alerts", alert_schema)
        self.report = AppendTable(f"{base_path}/report", DELIVERY_REPORT_SCHEMA)

    def process(self, day: date, delivery_df: DataFrame) -> None:
        """Process available input and report on ``delivery_df``, the stream's newly added calls."""
        rule = self._rule
        alert_sink = with_transform(
            lambda df: df.withColumn("emitted_on", lit(day)), self.alerts.append
        )
        query = start_window_rule(
            self._calls, rule, alert_sink, self._checkpoint, every=None
        )
        query.awaitTermination()

        watermark = starting_watermark(
            delivery_df.sparkSession, query, rule, self._checkpoint
        )
        last_window_end = shift_time(floor_time(rule.time_col, rule.step), rule.size)
        report_df = delivery_df.agg(
            lit(day).alias("delivery"),
            watermark.alias("watermark"),
            count(rule.time_col).alias("call_count"),
            count_if(last_window_end <= watermark).alias("late_count"),
        )
        self.report.append(report_df, Batch("delivery", day.toordinal()))
