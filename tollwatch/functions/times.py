"""Timestamp parsing and bucketing, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_trunc,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

# Time zone of the switches, used as the default for call timestamps without a UTC offset.
HOME_ZONE = "Europe/Rome"

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Spark's own cast also accepts partial timestamps, and would parse "12:00" as noon today.
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:?\d\d)"


def parse_time(text: Column, zone: str = HOME_ZONE) -> Column:
    """Parse an ISO-8601 or SQL-style timestamp, truncated to milliseconds; null if invalid.

    An explicit offset takes precedence over ``zone``. A local time in a DST gap or overlap uses
    the offset in effect before the transition.
    """
    text_with_zone = when(
        text.rlike(rf"{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_DATETIME_PATTERN}\z"), concat(text, lit(f" {zone}")))
    return date_trunc("millisecond", text_with_zone.try_cast("timestamp"))


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to ``timestamp``, regardless of DST transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def floor_time(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned bucket."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_micros(bucket_size)))
    )


def utc_day(timestamp: Column | str) -> Column:
    epoch_days = unix_seconds(floor_time(timestamp, DAY)) / DAY.total_seconds()
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return (pmod(unix_micros(timestamp), lit(to_micros(DAY))) / to_micros(HOUR)).cast(
        "int"
    )


def local_day(timestamp: Column | str, zone: str = HOME_ZONE) -> Column:
    return utc_day(from_utc_timestamp(timestamp, zone))


def local_hour(timestamp: Column | str, zone: str = HOME_ZONE) -> Column:
    return utc_hour(from_utc_timestamp(timestamp, zone))


def local_midnight(day: Column | str, zone: str = HOME_ZONE) -> Column:
    """Return the timestamp at which the calendar date ``day`` starts in ``zone``."""
    local_timestamp = timestamp_micros(unix_date(day).cast("long") * to_micros(DAY))
    return to_utc_timestamp(local_timestamp, zone)
