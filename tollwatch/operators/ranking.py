"""Top-k rankings with deterministic tie-breaking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    isnull,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def get_top_groups(df: DataFrame, column: str, k: int, count_col: str) -> DataFrame:
    """Return the ``k`` most frequent values of ``column``, with counts and a 1-based ``place``.

    Nulls form their own group. Ties are broken by ascending value, with nulls last.
    """
    sort_key = struct(
        (-col(count_col)).alias("fewer"),
        isnull(column).alias("absent"),
        column,
        count_col,
    )
    top_k = (
        df.groupBy(column)
        .agg(count("*").alias(count_col))
        .select(sort_key.alias("rank"))
        .orderBy("rank")
        .limit(k)
    )
    return (
        top_k.agg(sort_array(collect_list("rank")).alias("ranks"))
        .select(posexplode("ranks"))
        .select((col("pos") + 1).alias("place"), f"col.{column}", f"col.{count_col}")
    )


def get_top_per_group(
    counts: DataFrame, group_col: str, column: str, count_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows by count in each group, ranked as in ``get_top_groups``.

    Spark applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    window = Window.partitionBy(group_col).orderBy(
        desc(count_col), asc_nulls_last(column)
    )
    return counts.withColumn("place", row_number().over(window)).where(
        col("place") <= k
    )
