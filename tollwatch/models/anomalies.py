"""Anomaly detection on daily caller activity, to surface fraud that no rule covers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    element_at,
    greatest,
    lit,
    log1p,
    sqrt,
    unix_date,
    var_pop,
    when,
    zip_with,
)

from tollwatch.operators.joins import join_skewed_groups
from tollwatch.schemas import CALLER_COL
from tollwatch.scratch import materialize

FEATURES = (
    "call_count",
    "distinct_called_count",
    "peak_distinct_called",
    "country_count",
    "total_value",
    "short_count",
    "night_count",
)
# Added to the variance of each log-scaled feature, so that one extra call does not turn a caller
# with zero variance into an outlier.
_VARIANCE_SMOOTHING = 0.25


def score_anomalies(profiles: DataFrame, history_days: int = 28) -> DataFrame:
    """Score daily profiles by how many standard deviations they are above their baselines.

    ``peer_score`` compares a caller with all callers active that day. ``own_score`` compares it
    with its own active days in the previous ``history_days``, and is null if there are none. Each
    is the root mean square of the feature z-scores, with negative values clipped to zero.
    ``anomaly_score`` blends the two, weighting the caller's own history more as it grows, and
    ``main_signal`` names the feature that contributes most.
    """
    log_columns = (log1p(greatest(name, lit(0))).alias(name) for name in FEATURES)
    log_features = materialize(profiles.select(CALLER_COL, "call_day", *log_columns))
    peer_stats = log_features.groupBy("call_day").agg(
        *(avg(name).alias(f"{name}_mean") for name in FEATURES),
        *(var_pop(name).alias(f"{name}_variance") for name in FEATURES),
    )
    # Each caller has one row per day here, so call volume cannot skew the window partitions.
    by_day = Window.partitionBy(CALLER_COL).orderBy(unix_date("call_day"))
    lookback = by_day.rangeBetween(-history_days, -1)
    own = (
        _positive_z_score(name, avg(name).over(lookback), var_pop(name).over(lookback))
        for name in FEATURES
    )
    peer = (
        _positive_z_score(name, col(f"{name}_mean"), col(f"{name}_variance"))
        for name in FEATURES
    )
    z_scores = join_skewed_groups(log_features, peer_stats, ["call_day"]).select(
        CALLER_COL,
        "call_day",
        count("*").over(lookback).alias("history_days"),
        array(*own).alias("own"),
        array(*peer).alias("peer"),
    )

    active_days = col("history_days")
    own_weight = active_days / (2 * active_days + 2)
    blended = zip_with(
        "own", "peer", lambda own, peer: own_weight * own + (1 - own_weight) * peer
    )
    top_position = array_position("blended", array_max("blended")).cast("int")
    return z_scores.withColumn("blended", blended).select(
        CALLER_COL,
        "call_day",
        "history_days",
        when(active_days > 0, _root_mean_square("own")).alias("own_score"),
        _root_mean_square("peer").alias("peer_score"),
        _root_mean_square("blended").alias("anomaly_score"),
        when(
            array_max("blended") > 0, element_at(lit(list(FEATURES)), top_position)
        ).alias("main_signal"),
    )


def _positive_z_score(feature: str, mean: Column, variance: Column) -> Column:
    return greatest(
        (col(feature) - mean) / sqrt(variance + _VARIANCE_SMOOTHING), lit(0.0)
    )


def _root_mean_square(array_col: str) -> Column:
    return sqrt(
        aggregate(array_col, lit(0.0), lambda acc, x: acc + x * x) / len(FEATURES)
    )
