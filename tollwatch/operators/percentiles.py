"""Exact percentiles over groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module keeps
them as distributed rows and ranks them with a running count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tollwatch.operators.filters import filter_not_null
from tollwatch.operators.ordered import with_running_aggregates


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one ranked row per group and distinct non-null value of ``value_col``.

    ``copies`` is the value's frequency, ``last_rank`` its cumulative frequency in ascending order,
    and ``group_size`` the number of non-null values in the group.
    """
    counts = (
        filter_not_null(df, value_col)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
    )
    # The size row has a null value, so it sorts first and the running max propagates the size.
    group_sizes = counts.groupBy(*keys).agg(F.sum("copies").alias("size"))
    ranked = with_running_aggregates(
        counts.unionByName(group_sizes, allowMissingColumns=True),
        keys,
        [value_col],
        {"last_rank": (F.sum, col("copies")), "group_size": (F.max, col("size"))},
    )
    return filter_not_null(ranked, value_col).drop("size")


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Build a nearest-rank percentile aggregate over the output of ``rank_distinct_values``."""
    return F.min(
        when(col("last_rank") * 100 >= col("group_size") * percent, col(value_col))
    )
