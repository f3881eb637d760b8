"""Event-time watermarks and filters that preserve watermark progress."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from tollwatch.functions.times import DAY, SECOND, format_interval, shift_time
from tollwatch.schemas import CALL_TIME_COL

WATERMARK_DELAY = 5 * SECOND
SHIFTED_TIME_COL = "clock"


def with_watermark(
    calls: DataFrame, time_col: str = CALL_TIME_COL, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Set a watermark on ``time_col`` with the given ``delay``. Return batch input unchanged."""
    return (
        calls.withWatermark(time_col, format_interval(delay))
        if calls.isStreaming
        else calls
    )


def get_time_shift(step: timedelta = DAY) -> timedelta:
    """Return a shift of about 2,000 years, as a multiple of ``step`` to keep windows aligned."""
    return (2000 * 365 * DAY // step + 1) * step


def with_shifted_time(
    calls: DataFrame,
    time_col: str = CALL_TIME_COL,
    delay: timedelta = WATERMARK_DELAY,
    step: timedelta = DAY,
) -> DataFrame:
    """Add a watermarked ``SHIFTED_TIME_COL`` equal to ``time_col`` plus ``get_time_shift(step)``.

    Spark's watermark starts at the Unix epoch, so without the shift it would drop calls from a
    switch whose clock has been reset.
    """
    return with_watermark(
        calls.withColumn(SHIFTED_TIME_COL, shift_time(time_col, get_time_shift(step))),
        SHIFTED_TIME_COL,
        delay,
    )


def filter_after_watermark(
    df: DataFrame, condition: Column, time_col: str = CALL_TIME_COL
) -> DataFrame:
    """Filter ``with_shifted_time`` output to rows that have an event time and match ``condition``.

    Filtered-out rows still advance the watermark. Spark pushes a filter below the watermark unless
    it references the event time, and a rule that rarely matches would then keep its windows open
    until the next matching call.
    """
    if not df.isStreaming:
        return df.where(condition & col(time_col).isNotNull())
    return df.where(when(isnull(SHIFTED_TIME_COL), False).otherwise(condition))
