"""Drill-down analyses that trace high-frequency alerts to their underlying calls."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tollwatch.functions.times import HOUR, floor_time, shift_time
from tollwatch.operators.components import connected_components
from tollwatch.operators.filters import filter_not_null
from tollwatch.operators.joins import join_skewed_groups, join_null_safe
from tollwatch.operators.latest import deduplicate_calls
from tollwatch.operators.metrics import Metric, maximum
from tollwatch.operators.ordered import with_running_aggregates
from tollwatch.rules.presets import (
    BURST_DISTINCT_THRESHOLD,
    BURST_WINDOW,
    distinct_number_rule,
)
from tollwatch.schemas import CALL_TIME_COL, CALLED_COL, CALLER_COL
from tollwatch.scratch import materialize

BURST_KEY = [CALLER_COL, "window_start"]
ROUTE_KEY = ["tenant", "carrier_out", "selling_dest"]


def find_bursts(
    calls: DataFrame, more_than: int = BURST_DISTINCT_THRESHOLD, **measures: Metric
) -> DataFrame:
    """Return the windows where the high-frequency rule flags a non-null caller, with ``measures``."""
    rule = distinct_number_rule(
        more_than=more_than, measures=measures, where=isnotnull(CALLER_COL)
    )
    return rule.windows(calls).select(*BURST_KEY, "window_end", *measures)


def join_burst_calls(bursts: DataFrame, calls: DataFrame) -> DataFrame:
    """Join ``calls`` to ``bursts`` on caller and window start."""
    valid_calls = filter_not_null(calls, CALLER_COL, CALL_TIME_COL)
    windowed_calls = valid_calls.withColumn(
        "window_start", floor_time(CALL_TIME_COL, BURST_WINDOW)
    )
    return join_skewed_groups(windowed_calls, bursts, BURST_KEY)


def get_evidence_calls(calls: DataFrame) -> DataFrame:
    """Return each alert's calls, numbered by call time, with a running count of distinct called numbers."""
    output_cols = ["msg_offset", "xdrid", CALLED_COL, CALL_TIME_COL, "val_euro"]
    order_cols = [CALL_TIME_COL, "msg_offset"]
    bursts = find_bursts(calls, alert_xdrid=maximum("xdrid"))
    evidence = materialize(
        join_burst_calls(bursts, calls)
        .select(*BURST_KEY, "alert_xdrid", *output_cols)
        .distinct()
    )
    first_occurrences = (
        filter_not_null(evidence, CALLED_COL)
        .groupBy(*BURST_KEY, CALLED_COL)
        .agg(F.min(struct(*order_cols)).alias("first"))
        .select("first.msg_offset", lit(1).alias("new_number"))
    )
    numbered_calls = with_running_aggregates(
        evidence.join(first_occurrences, "msg_offset", "left"),
        BURST_KEY,
        order_cols,
        {"call_no": (F.sum, lit(1)), "distinct_so_far": (F.sum, col("new_number"))},
    )
    return numbered_calls.select(
        *BURST_KEY, "alert_xdrid", "call_no", "distinct_so_far", *output_cols
    )


def merge_bursts_into_cases(calls: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Sessionize each caller's bursts into cases, merging bursts at most ``max_gap`` apart."""
    # A caller has at most one burst per window, so partition size is bounded by the time range.
    caller_window = Window.partitionBy(CALLER_COL).orderBy("window_start")
    window_start = col("window_start")
    is_same_case = window_start <= shift_time(
        lag("window_end").over(caller_window), max_gap
    )
    case_window = Window.partitionBy(CALLER_COL, "case_start")
    bursts = (
        find_bursts(calls)
        .withColumn("opening", when(is_same_case, None).otherwise(window_start))
        .withColumn("case_start", F.max("opening").over(caller_window))
        .withColumn("case_end", F.max("window_end").over(case_window))
        .withColumn("alert_count", count("*").over(case_window))
    )
    return (
        join_burst_calls(bursts, calls)
        .groupBy(CALLER_COL, "case_start", "case_end", "alert_count")
        .agg(
            count("*").alias("call_count"),
            count_distinct(CALLED_COL).alias("distinct_called_count"),
            _sum_or_zero("val_euro").alias("val_euro"),
        )
    )


def compute_exposure_by_route(calls: DataFrame) -> DataFrame:
    """Compute financial exposure per tenant and route, attributing each deduplicated call to its own route."""
    deduped = materialize(
        deduplicate_calls(calls).select(
            *ROUTE_KEY, CALLER_COL, CALLED_COL, CALL_TIME_COL, "val_euro"
        )
    )
    flagged_totals = (
        join_burst_calls(find_bursts(deduped), deduped)
        .groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("flagged_count"),
            _sum_or_zero("val_euro").alias("flagged_value"),
            count_distinct(CALLER_COL).alias("flagged_callers"),
        )
    )
    route_totals = deduped.groupBy(*ROUTE_KEY).agg(
        count("*").alias("call_count"), _sum_or_zero("val_euro").alias("total_value")
    )
    return join_null_safe(route_totals, flagged_totals, ROUTE_KEY, "inner")


def find_replay_inflated_bursts(calls: DataFrame) -> DataFrame:
    """Return bursts that contain duplicate calls, with both reported and deduplicated totals."""
    fallback_key = when(isnull("xdrid"), col("msg_offset"))
    per_call_totals = (
        join_burst_calls(find_bursts(calls), calls)
        .groupBy(*BURST_KEY, "xdrid", fallback_key)
        .agg(
            count("*").alias("copies"),
            F.sum("val_euro").alias("all_value"),
            F.sum("duration").alias("all_duration"),
            max_by("val_euro", "msg_offset").alias("last_value"),
            max_by("duration", "msg_offset").alias("last_duration"),
        )
    )
    return (
        per_call_totals.groupBy(*BURST_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("call_count"),
            _sum_or_zero("all_value").alias("reported_value"),
            _sum_or_zero("last_value").alias("true_value"),
            _sum_or_zero("all_duration").alias("reported_duration"),
            _sum_or_zero("last_duration").alias("true_duration"),
        )
        .where("row_count > call_count")
    )


def find_fraud_rings(calls: DataFrame) -> DataFrame:
    """Assign each flagged caller to a ring: a connected component linked by numbers called in bursts.

    Each caller of a number is linked only to that number's lowest caller rather than pairwise,
    so a popular number adds one edge per caller.
    """
    burst_calls = filter_not_null(
        join_burst_calls(find_bursts(calls), calls), CALLED_COL
    )
    call_pairs = materialize(burst_calls.select(CALLER_COL, CALLED_COL).distinct())
    targets = materialize(
        call_pairs.groupBy(CALLED_COL).agg(
            F.min(CALLER_COL).alias("owner"), count("*").alias("callers")
        )
    )
    edges = join_skewed_groups(call_pairs, targets.where("callers > 1"), [CALLED_COL])
    components = connected_components(edges.select(CALLER_COL, "owner")).toDF(
        CALLER_COL, "ring_id"
    )

    # Attribute each target only to its lowest caller, so a sum gives the ring's distinct target count.
    target_owners = targets.select(
        col("owner").alias(CALLER_COL), lit(1).alias("owned")
    )
    ring_members = materialize(
        target_owners.union(call_pairs.select(CALLER_COL, lit(0)))
        .groupBy(CALLER_COL)
        .agg(F.sum("owned").alias("owned"))
        .join(components, CALLER_COL, "left")
        .withColumn("ring_id", coalesce("ring_id", CALLER_COL))
    )
    ring_sizes = ring_members.groupBy("ring_id").agg(
        count("*").alias("ring_size"), F.sum("owned").alias("target_count")
    )
    return join_skewed_groups(ring_members, ring_sizes, ["ring_id"]).drop("owned")


def _sum_or_zero(column: str) -> Column:
    return zeroifnull(F.sum(column))
