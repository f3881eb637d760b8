"""Alert table audits and notification throttling."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tollwatch.functions.times import HOUR, shift_time
from tollwatch.operators.chains import find_reachable_nodes
from tollwatch.operators.filters import filter_not_null
from tollwatch.operators.joins import semi_join
from tollwatch.operators.latest import deduplicate_calls
from tollwatch.operators.ordered import with_running_aggregates
from tollwatch.schemas import CALL_TIME_COL, CALLED_COL, CALLER_COL
from tollwatch.scratch import materialize


def count_upsert_overwrites(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count overwrites per (old rule, new rule) pair when ``incoming`` is upserted by record id.

    ``incoming`` must contain valid alerts with their ``msg_offset``.
    """
    messages = materialize(incoming.select("xdrid", "msg_offset", "rule_name"))
    # Stored alerts have a null offset, so they sort before all incoming messages.
    versions = messages.unionByName(
        stored.select("xdrid", "rule_name"), allowMissingColumns=True
    )
    aggs = {"previous": (F.max, struct("msg_offset", "rule_name"))}
    return (
        with_running_aggregates(
            versions, ["xdrid"], ["msg_offset"], aggs, include_current=False
        )
        .where(isnotnull("previous"))
        .selectExpr("xdrid", "previous.rule_name AS old_rule", "rule_name AS new_rule")
        .groupBy("old_rule", "new_rule")
        .agg(
            count("*").alias("overwrite_count"),
            count_distinct("xdrid").alias("id_count"),
        )
    )


def reconcile_alerts(alerts: DataFrame, calls: DataFrame) -> DataFrame:
    """Count alerts per rule that match their latest call record, differ from it, or have none."""
    compare_cols = [CALLER_COL, CALLED_COL, "duration"]
    call = struct(*compare_cols, col(CALL_TIME_COL).alias("event_time")).alias("call")
    latest_calls = deduplicate_calls(semi_join(calls, alerts.select("xdrid"))).select(
        "xdrid", call
    )
    is_match = col("call") == struct(*compare_cols, "event_time")
    return (
        alerts.join(latest_calls, "xdrid", "left")
        .groupBy("rule_name")
        .agg(
            count("*").alias("alert_count"),
            count_if(isnull("call")).alias("no_call_count"),
            count_if(is_match).alias("match_count"),
            count_if(~is_match).alias("differ_count"),
        )
    )


def throttle_alerts(alerts: DataFrame, cooldown: timedelta = HOUR) -> DataFrame:
    """Suppress alerts within ``cooldown`` of the last notification for the same caller and rule.

    Each decision depends on the previous one. To avoid scanning a caller's alerts sequentially
    in one task, a running count links each alert to the first alert after its cooldown. An alert
    with no other alert in the preceding ``cooldown`` always triggers a notification, and the
    remaining notifications are the alerts reachable from those by following the links.
    """
    group_cols = [CALLER_COL, "rule_name"]
    alerts_by_time = (
        filter_not_null(alerts, CALLER_COL, "event_time")
        .groupBy(*group_cols, "event_time")
        .agg(F.min("xdrid").alias("xdrid"), count("*").alias("alerts"))
    )
    cooldown_bounds = array(
        struct(col("event_time").alias("at"), lit(True).alias("is_alert")),
        struct(
            shift_time("event_time", cooldown).alias("at"), lit(False).alias("is_alert")
        ),
    )
    is_alert = col("is_alert")
    running_counts = with_running_aggregates(
        alerts_by_time.select("*", inline(cooldown_bounds)),
        group_cols,
        ["at", "is_alert"],
        {
            "before": (F.sum, when(is_alert, col("alerts"))),
            "quiet_until": (F.max, when(is_alert, shift_time("at", cooldown))),
        },
        include_current=False,
    )
    is_after_gap = is_alert & coalesce(col("quiet_until") <= col("at"), lit(True))
    position = F.min("before")
    next_position = F.max("before")
    candidates = running_counts.groupBy("xdrid", *group_cols, "event_time").agg(
        (next_position - position - 1).alias("suppressed_count"),
        struct(*group_cols, position.alias("position")).alias("node"),
        struct(*group_cols, next_position.alias("position")).alias("next"),
        F.max(is_after_gap).alias("reached"),
    )
    return find_reachable_nodes(candidates)
