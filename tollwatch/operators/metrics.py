"""Aggregates for both batch and streaming DataFrames, including exact distinct counts.

Streaming does not support ``count_distinct``, and a per-group set of values grows without bound for
the high-volume callers that rules target. Aggregation therefore runs in two stages. The first keeps
one small row per group and distinct value, which spreads a hot key across all tasks. The second
merges these partial results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be merged."""

    value: Column
    partial: Callable[[Column], Column]
    merge: Callable[[Column], Column]


@dataclass(frozen=True)
class DistinctCount:
    """An exact count of distinct non-null values."""

    value: Column


Metric = MergeableAggregate | DistinctCount


def as_column(value: Column | str) -> Column:
    """Convert a SQL expression string to a Column, or return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def distinct_count(value: Column | str) -> Metric:
    """Count distinct non-null values exactly, since an estimate could change a threshold check."""
    return DistinctCount(as_column(value))


def row_count() -> Metric:
    """Count rows, including duplicates."""
    return MergeableAggregate(lit(1), count, F.sum)


def count_where(condition: Column | str) -> Metric:
    """Count rows where ``condition`` is true."""
    return MergeableAggregate(as_column(condition), count_if, F.sum)


def total(value: Column | str) -> Metric:
    """Sum the values, returning null if all are null."""
    return MergeableAggregate(as_column(value), F.sum, F.sum)


def sum_or_zero(value: Column | str) -> Metric:
    """Sum the values, treating null as 0."""
    return total(zeroifnull(as_column(value)))


def try_sum_long(value: Column | str) -> Metric:
    """Sum 64-bit integers, returning null on overflow where ``total`` would fail."""
    return MergeableAggregate(
        as_column(value),
        lambda amount: F.sum(amount.cast("decimal(28,0)")),
        lambda partials: F.sum(partials).try_cast("long"),
    )


def rounded(agg: MergeableAggregate, decimals: int) -> Metric:
    """Round an aggregate's final value, with ties rounded away from zero."""
    return MergeableAggregate(
        agg.value, agg.partial, lambda partials: F.round(agg.merge(partials), decimals)
    )


def exact_sum(value: Column | str) -> Metric:
    """Sum doubles as decimals so that floating-point error cannot affect rounding to cents.

    Amounts that overflow the decimal type are summed as doubles.
    """

    def partial(amount: Column) -> Column:
        exact = amount.try_cast("decimal(28,14)")
        overflow = when(exact.isNull(), amount)
        return struct(F.sum(exact).alias("exact"), F.sum(overflow).alias("beyond"))

    def merge(partials: Column) -> Column:
        exact = F.sum(partials["exact"]).cast("double")
        overflow = F.sum(partials["beyond"])
        return coalesce(exact + overflow, exact, overflow)

    return MergeableAggregate(as_column(value), partial, merge)


def mean(value: Column | str) -> Metric:
    """Compute the mean, ignoring nulls."""
    return MergeableAggregate(
        as_column(value),
        lambda amount: struct(F.sum(amount).alias("sum"), count(amount).alias("count")),
        lambda partials: try_divide(F.sum(partials["sum"]), F.sum(partials["count"])),
    )


def maximum(value: Column | str) -> Metric:
    """Compute the maximum, ignoring nulls. Strings compare bytewise, so ``'9' > '10'``."""
    return MergeableAggregate(as_column(value), F.max, F.max)


def least(value: Column | str) -> Metric:
    """Compute the minimum, ignoring nulls."""
    return MergeableAggregate(as_column(value), F.min, F.min)


def compute_partial_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Metric]
) -> DataFrame:
    """Compute partial aggregates, with one row per group and distinct value (first stage)."""
    distinct_cols = [
        metric.value for metric in metrics.values() if isinstance(metric, DistinctCount)
    ]
    aggs = {
        name: metric
        for name, metric in metrics.items()
        if isinstance(metric, MergeableAggregate)
    }
    if not distinct_cols:
        return df.groupBy(*keys).agg(*_build_partial_aggregates(aggs, lit(True)))
    if len(distinct_cols) == 1:
        df = df.withColumns({"counted_no": lit(0), "counted_value": distinct_cols[0]})
    else:
        values = array(*(value.cast("string") for value in distinct_cols))
        df = df.select("*", posexplode(values).alias("counted_no", "counted_value"))
    # Each row appears once per distinct count. Aggregate only the first to avoid double counting.
    return df.groupBy(*keys, "counted_no", "counted_value").agg(
        *_build_partial_aggregates(
            aggs or {"counted_rows": row_count()}, col("counted_no") == 0
        )
    )


def merge_metrics(
    partials: DataFrame, keys: Sequence[str], metrics: Mapping[str, Metric]
) -> DataFrame:
    """Merge partial aggregates into one row per group, with a column per metric (second stage)."""
    distinct_names = [
        name for name, metric in metrics.items() if isinstance(metric, DistinctCount)
    ]

    def merge_metric(name: str) -> Column:
        if name not in distinct_names:
            return metrics[name].merge(col(name))
        return count(
            when(col("counted_no") == distinct_names.index(name), col("counted_value"))
        )

    return partials.groupBy(*keys).agg(
        *(merge_metric(name).alias(name) for name in metrics)
    )


def aggregate(
    df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Metric]
) -> DataFrame:
    """Run both aggregation stages. For streaming input, one key must be an event-time window."""
    return merge_metrics(compute_partial_metrics(df, keys, metrics), keys, metrics)


def _build_partial_aggregates(
    aggs: Mapping[str, MergeableAggregate], condition: Column
) -> list[Column]:
    return [
        agg.partial(when(condition, agg.value)).alias(name)
        for name, agg in aggs.items()
    ]
