"""Low-cost screening queries using Spark's mergeable sketches: single pass, bounded state per group."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    shiftright,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tollwatch.functions.times import utc_day
from tollwatch.operators.filters import filter_not_null
from tollwatch.schemas import CALL_TIME_COL, CALLED_COL, CALLER_COL, COUNTRY_COL

# 2**13 hashes per sketch: 64 KB at most, and a standard error of 1.1%.
_SKETCH_BITS = 13


def estimate_daily_called_numbers(calls: DataFrame, sketch_bits: int = 11) -> DataFrame:
    """Estimate distinct called numbers per caller and UTC day to detect low-rate dialling.

    The count is exact up to ``2**sketch_bits`` numbers. Above that, the error is about 2% by default.
    """
    estimate = theta_sketch_estimate(_build_theta_sketch(CALLED_COL, sketch_bits))
    return (
        filter_not_null(calls, CALLER_COL, CALLED_COL, CALL_TIME_COL)
        .groupBy(CALLER_COL, utc_day(CALL_TIME_COL).alias("call_day"))
        .agg(count("*").alias("row_count"), estimate.alias("approx_distinct_called"))
    )


def caller_sketches(calls: DataFrame) -> DataFrame:
    """Build a theta sketch of callers per destination country and UTC day."""
    return (
        filter_not_null(calls, COUNTRY_COL, CALLER_COL, CALL_TIME_COL)
        .groupBy(COUNTRY_COL, utc_day(CALL_TIME_COL).alias("call_day"))
        .agg(_build_theta_sketch(CALLER_COL, _SKETCH_BITS).alias("callers"))
    )


def estimate_callers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct callers per country over an inclusive date range by merging daily sketches."""
    sketches_in_range = sketches.where(col("call_day").between(start_date, end_date))
    return sketches_in_range.groupBy(COUNTRY_COL).agg(
        _estimate_distinct_callers().alias("callers")
    )


def estimate_trailing_week_callers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct callers per country for each day and the seven-day window ending on that day."""
    daily_estimate = when(col("age") == 0, theta_sketch_estimate("callers"))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(COUNTRY_COL, date_add("call_day", "age").alias("call_day"))
        .agg(
            F.max(daily_estimate).alias("day_callers"),
            _estimate_distinct_callers().alias("week_callers"),
        )
        .where(isnotnull("day_callers"))
    )


def find_most_called_numbers(calls: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the heavy hitters: every number above ``min_share`` of all calls, and none below half of it.

    The frequent-items sketch has a maximum error of ``3.5 / max_items_tracked`` as a fraction of all
    calls. It is sized to keep this below ``min_share / 4``, and the cutoff is ``0.75 * min_share``.
    """
    max_items_tracked = round(16 / min_share)
    # Use a two-level tree aggregation so the final task doesn't merge one sketch per input partition.
    partial_sketches = (
        filter_not_null(calls, CALLED_COL)
        .select(CALLED_COL, shiftright(spark_partition_id(), 9).alias("branch"))
        .groupBy("branch")
        .agg(
            expr(f"approx_top_k_accumulate({CALLED_COL}, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("calls"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_items_tracked})"
    # Combining zero sketches fails. Group by a constant, which unlike a global aggregate skips empty input.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(expr(top_k_expr).alias("leaders"), F.sum("calls").alias("calls"))
        .select("calls", inline("leaders"))
        .where(col("count") > 0.75 * min_share * col("calls"))
        .select(col("item").alias(CALLED_COL), col("count").alias("approx_call_count"))
    )


def estimate_value_quantiles(calls: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate percentiles of call value and duration per selling destination."""
    measures = calls.unpivot(
        "selling_dest", ["val_euro", "duration"], "measure_name", "value"
    )
    percents = (50, 95, 99)
    quantiles = percentile_approx(
        "value", [p / 100 for p in percents], round(1 / rank_error)
    )
    return (
        filter_not_null(measures, "value")
        .groupBy("selling_dest", "measure_name")
        .agg(
            count("*").alias("value_count"),
            *(quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percents)),
        )
    )


def _build_theta_sketch(column: str, sketch_bits: int) -> Column:
    """Build a theta sketch of ``column``, hashing values first because the sketch ignores empty strings."""
    return theta_sketch_agg(xxhash64(column), sketch_bits)


def _estimate_distinct_callers() -> Column:
    return theta_sketch_estimate(theta_union_agg("callers", _SKETCH_BITS))
