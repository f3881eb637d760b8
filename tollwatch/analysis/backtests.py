"""Backtests of detection rules with alternative windows and thresholds."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from tollwatch.functions.times import MINUTE, floor_time
from tollwatch.operators.filters import filter_not_null
from tollwatch.rules.presets import BURST_DISTINCT_THRESHOLD, BURST_WINDOW
from tollwatch.rules.rule_set import Rule, run_rules
from tollwatch.schemas import (
    CALL_TIME_COL,
    CALLED_COL,
    CALLER_COL,
    create_single_row_df,
)


def explode_values(values: Sequence[int]) -> Column:
    """Return a column expression that generates one row per parameter value."""
    return explode(expr(f"array({', '.join(str(int(value)) for value in values)})"))


def aggregate_caller_windows(
    calls: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Aggregate distinct called numbers, call count and value per caller and tumbling window.

    Windows are computed for each of ``window_sizes``, given in minutes.
    """
    minute = _epoch_minute()
    return (
        filter_not_null(calls, CALLER_COL, CALL_TIME_COL)
        .withColumn("window_minutes", explode_values(window_sizes))
        .withColumn("start", minute - pmod(minute, "window_minutes"))
        .groupBy(CALLER_COL, "window_minutes", "start")
        .agg(
            count_distinct(CALLED_COL).alias("numbers"),
            count("*").alias("call_count"),
            F.sum("val_euro").alias("val_euro"),
        )
    )


def sweep_thresholds(
    calls: DataFrame,
    window_sizes: Sequence[int] = (1, 2, 5, 10, 30, 60),
    thresholds: Sequence[int] = (3, 5, 10, 20, 50),
) -> DataFrame:
    """Compute the alert volume of the distinct-number rule for each window size and threshold."""
    param_cols = ["window_minutes", "threshold"]
    alert_volumes = (
        aggregate_caller_windows(calls, window_sizes)
        .withColumn("threshold", explode_values(thresholds))
        .where("numbers > threshold")
        .groupBy(*param_cols)
        .agg(
            count("*").alias("alert_count"),
            count_distinct(CALLER_COL).alias("caller_count"),
            F.sum("call_count").alias("call_count"),
            F.sum("val_euro").alias("val_euro"),
        )
    )
    grid = create_single_row_df(calls.sparkSession).withColumn(
        "window_minutes", explode_values(window_sizes)
    )
    grid = grid.withColumn("threshold", explode_values(thresholds))
    return grid.join(alert_volumes, param_cols, "left").fillna(0)


def find_cross_window_bursts(
    calls: DataFrame,
    window_minutes: int = BURST_WINDOW // MINUTE,
    more_than: int = BURST_DISTINCT_THRESHOLD,
) -> DataFrame:
    """Find bursts that are missed because they cross a tumbling window boundary.

    A boundary is reported when neither adjacent window exceeds the threshold but a sliding window
    across it does. Such a window contains a called number if it contains the number's last call
    before the boundary or its first call after it, so two offsets per number are enough to
    evaluate all sliding windows at once.
    """
    minute = _epoch_minute()
    window_start = minute - pmod(minute, lit(window_minutes))
    offset = minute - col("boundary")
    number_offsets = (
        filter_not_null(calls, CALLER_COL, CALLED_COL, CALL_TIME_COL)
        .withColumn(
            "boundary", explode(array(window_start, window_start + window_minutes))
        )
        .groupBy(CALLER_COL, "boundary", CALLED_COL)
        .agg(
            F.max(when(offset < 0, offset)).alias("last_before"),
            F.min(when(offset >= 0, offset)).alias("first_after"),
        )
    )
    sliding_counts = (
        expr(
            f"count_if(last_before >= {step - window_minutes} OR first_after < {step})"
        )
        for step in range(window_minutes + 1)
    )
    counts = col("counts")
    peak = array_max("counts")
    peak_start = col("boundary") - window_minutes + array_position(counts, peak) - 1
    return (
        number_offsets.groupBy(CALLER_COL, "boundary")
        .agg(array(*sliding_counts).alias("counts"))
        .where(
            (peak > more_than)
            & (greatest(counts[0], counts[window_minutes]) <= more_than)
        )
        .select(
            CALLER_COL,
            timestamp_seconds(col("boundary") * 60).alias("boundary_time"),
            counts[0].alias("before_count"),
            counts[window_minutes].alias("after_count"),
            timestamp_seconds(peak_start * 60).alias("best_start"),
            peak.alias("best_count"),
        )
    )


def compute_rule_overlap(calls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each pair of rules, count the callers flagged by both and by only one of them."""
    rule_names = sorted(rule.name for rule in rules)
    if len(rule_names) < 2:
        raise ValueError("it takes two rules to overlap")
    alerts = run_rules(filter_not_null(calls, CALLER_COL, CALL_TIME_COL), rules)
    flags = array(*(F.max(col("rule_name") == name) for name in rule_names))
    caller_flags = alerts.groupBy(CALLER_COL).agg(flags.alias("flags"))

    def compare_rules(index_a: int, index_b: int) -> Column:
        a = col("flags")[index_a]
        b = col("flags")[index_b]
        return struct(
            lit(rule_names[index_a]).alias("rule_a"),
            lit(rule_names[index_b]).alias("rule_b"),
            count_if(a & b).alias("both_count"),
            count_if(a & ~b).alias("only_a_count"),
            count_if(b & ~a).alias("only_b_count"),
            try_divide(count_if(a & b), count_if(a | b)).alias("overlap_share"),
        )

    pairs = array(
        *(compare_rules(*pair) for pair in combinations(range(len(rule_names)), 2))
    )
    return caller_flags.agg(pairs.alias("pairs")).select(inline("pairs"))


def _epoch_minute() -> Column:
    return (unix_seconds(floor_time(CALL_TIME_COL, MINUTE)) / 60).cast("long")
