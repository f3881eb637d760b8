"""Dashboard and search filters. All support predicate pushdown to Parquet and JDBC scans."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tollwatch.functions.times import DAY, as_utc, utc_midnight


def filter_time_range(
    rows: DataFrame, time_col: str, start: datetime, end: datetime
) -> DataFrame:
    """Return rows between ``start`` and ``end`` inclusive, excluding null timestamps."""
    return rows.where(col(time_col).between(as_utc(start), as_utc(end)))


def filter_overlapping_days(
    rows: DataFrame, time_col: str, start: datetime, end: datetime
) -> DataFrame:
    """Return all rows from the UTC days that overlap the time range."""
    first_day, last_day = (
        utc_midnight(as_utc(timestamp).date()) for timestamp in (start, end)
    )
    return rows.where((col(time_col) >= first_day) & (col(time_col) < last_day + DAY))


def filter_by_values(rows: DataFrame, **filters: str | None) -> DataFrame:
    """Return rows whose columns exactly match the given strings. Empty filters are ignored."""
    for column, value in filters.items():
        if value:
            rows = rows.where(col(column) == lit(value))
    return rows


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down."""
    return rows.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
