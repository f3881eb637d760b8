"""Spend spike detection per destination country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds, zeroifnull

from tollwatch.functions.times import HOUR, floor_time
from tollwatch.operators.filters import filter_not_null
from tollwatch.operators.latest import deduplicate_calls
from tollwatch.schemas import CALL_TIME_COL, COUNTRY_COL

# Compare hourly values in fixed-point units of 0.0001 euro so that sums are exact.
_UNITS_PER_EURO = 10_000


def find_spend_spikes(
    calls: DataFrame,
    lookback_hours: int = 24,
    factor: float = 6,
    value_threshold: float = 50,
) -> DataFrame:
    """Return hours where a country's spend exceeds ``value_threshold`` and ``factor`` times its trailing mean."""
    hourly_totals = (
        filter_not_null(deduplicate_calls(calls), COUNTRY_COL, CALL_TIME_COL)
        .groupBy(COUNTRY_COL, floor_time(CALL_TIME_COL, HOUR).alias("hour_start"))
        .agg(
            count("*").alias("call_count"), zeroifnull(F.sum("val_euro")).alias("value")
        )
        .withColumn("units", F.round(F.round("value", 4) * _UNITS_PER_EURO))
    )
    # Each country has one row per hour, so partition size does not depend on call volume.
    lookback_window = (
        Window.partitionBy(COUNTRY_COL)
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-lookback_hours * 3600, -1)
    )
    units = col("units")
    prior_units = col("prior_units")
    return (
        hourly_totals.withColumn(
            "prior_units", zeroifnull(F.sum(units).over(lookback_window))
        )
        .where(
            (units > value_threshold * _UNITS_PER_EURO)
            & (units * lookback_hours > prior_units * factor)
        )
        .select(
            COUNTRY_COL,
            "hour_start",
            "call_count",
            (units / _UNITS_PER_EURO).alias("hour_value"),
            (prior_units / _UNITS_PER_EURO).alias("prior_value"),
        )
    )
