"""Incremental call totals that support retractions.

Monetary amounts are summed as decimals, so retracting a replaced call leaves no rounding error.
The rare amounts that overflow the decimal type are summed separately as doubles, and that sum is
ignored once all of them have been retracted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, when, zeroifnull
from pyspark.sql.types import DecimalType

from tollwatch.schemas import DOUBLE, LONG, record

CALL_TOTALS_SCHEMA = record(
    rows=LONG,
    priced=LONG,
    value=DecimalType(38, 14),
    vast=LONG,
    vast_value=DOUBLE,
    timed=LONG,
    seconds=LONG,
)


def call_delta_columns() -> list[Column]:
    """Return a call's delta for each ``CALL_TOTALS_SCHEMA`` field. A ``sign`` of -1 retracts it."""
    sign = col("sign")
    decimal_value = col("val_euro").try_cast("decimal(28,14)")
    overflow_value = when(decimal_value.isNull(), col("val_euro"))
    deltas = (
        sign,
        when(isnotnull("val_euro"), sign),
        when(sign < 0, -decimal_value).otherwise(decimal_value),
        when(overflow_value.isNotNull(), sign),
        overflow_value * sign,
        when(isnotnull("duration"), sign),
        col("duration").cast("long") * sign,
    )
    return [delta.alias(name) for delta, name in zip(deltas, CALL_TOTALS_SCHEMA.names)]


def sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by ``keys`` and drop groups whose net ``rows`` count is zero."""
    sums = (F.sum(name).alias(name) for name in deltas.columns if name not in keys)
    return deltas.groupBy(*keys).agg(*sums).where(col("rows") != 0)


def summary_columns_from_totals() -> dict[str, Column]:
    """Derive total and mean value and duration, and call count, from ``CALL_TOTALS_SCHEMA``."""
    overflow_value = when(col("vast") > 0, col("vast_value"))
    total_value = zeroifnull(col("value").cast("double")) + zeroifnull(overflow_value)
    return {
        "total_value": total_value,
        "avg_value": try_divide(total_value, "priced"),
        "total_duration": zeroifnull("seconds"),
        "avg_duration": try_divide("seconds", "timed"),
        "call_count": zeroifnull("rows"),
    }
