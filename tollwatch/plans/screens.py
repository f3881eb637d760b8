"""Plans for approximate fraud screening with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from tollwatch.analysis import sketches
from tollwatch.analysis.lookalikes import find_similar_callers
from tollwatch.plans.outputs import written
from tollwatch.sources.tables import read_table


def approx_daily_called_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct numbers per caller and day to catch dialling too slow to trigger rules."""
    return sketches.estimate_daily_called_numbers(
        read_table(spark, data_dir, "call_records")
    )


def approx_weekly_callers_by_destination(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Store caller sketches per country and day, then estimate daily and weekly distinct callers."""
    daily_sketches = sketches.caller_sketches(
        read_table(spark, data_dir, "call_records")
    )
    return sketches.estimate_trailing_week_callers(
        written(daily_sketches, "caller-sketches")
    )


def approx_most_called_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: numbers that receive more than 0.1% of all calls."""
    return sketches.find_most_called_numbers(
        read_table(spark, data_dir, "call_records")
    )


def approx_call_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value and duration percentiles per selling destination for tuning row rules."""
    return sketches.estimate_value_quantiles(
        read_table(spark, data_dir, "call_records")
    )


def approx_lookalike_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers who dial similar sets of numbers, such as a fraudster using a new number."""
    return find_similar_callers(read_table(spark, data_dir, "call_records"))
