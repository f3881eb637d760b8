"""User-defined window rules stored as rows of a catalog table.

Rules are joined to the calls as data, so any number of rules share a single scan. Calls are
aggregated per pane (one slide interval of a rule) instead of being duplicated for each window.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    elt,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    try_mod,
    unix_seconds,
    when,
)

from tollwatch.operators.joins import broadcast_if_small
from tollwatch.operators.latest import get_latest_per_key
from tollwatch.operators.screening import prefilter_heavy_groups
from tollwatch.schemas import (
    CALL_TIME_COL,
    CALLED_COL,
    CALLER_COL,
    INT,
    LONG,
    SAVED_RULE_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)
from tollwatch.scratch import materialize
from tollwatch.stores.snapshots import SnapshotTable

GROUP_FIELDS = (CALLER_COL, CALLED_COL, "carrier_in", "carrier_out", "selling_dest")
FILTER_FIELDS = ("tenant", "carrier_in", "paese_destinazione", "service_type__desc")
DISTINCT_METRICS = {"distinct_called": CALLED_COL, "distinct_callers": CALLER_COL}
SUMMED_METRICS = {"calls": "1", "total_duration": "coalesce(duration, 0)"}
RULE_COLUMNS = sorted({CALL_TIME_COL, "duration", *GROUP_FIELDS, *FILTER_FIELDS})

CATALOG_ALERT_SCHEMA = record(
    rule_name=STRING,
    rule_version=INT,
    group_value=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    metric_value=LONG,
)
INVALID_RULE_SCHEMA = record(SAVED_RULE_SCHEMA, reason=STRING)
# One slide interval's contribution to the windows starting from ``first`` through ``last``,
# both in epoch seconds.
PANE_SCHEMA = record(
    rule_id=LONG,
    window_seconds=INT,
    slide_seconds=INT,
    group_value=STRING,
    counted_value=STRING,
    last=LONG,
    amount=LONG,
    first=LONG,
)

_UNBOUNDED_SECONDS = 2**62

_log = logging.getLogger(__name__)


def get_active_rules(catalog: DataFrame) -> DataFrame:
    """Return the latest version of each rule if it is active, with a ``reason`` if invalid."""
    latest_versions = get_latest_per_key(
        catalog, ["rule_name"], ["rule_version", "rule_id"]
    )
    return with_invalid_reason(latest_versions.where("is_active"))


def with_invalid_reason(versions: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each version's first validation failure, or null if valid."""

    def check(condition: Column, reason: str) -> Column:
        return when(condition, None).otherwise(reason)

    size = col("window_seconds")
    slide = coalesce("slide_seconds", "window_seconds")
    is_valid_filter = isnull("filter_field") | col("filter_field").isin(*FILTER_FIELDS)
    reason = coalesce(
        check(col("group_field").isin(*GROUP_FIELDS), "unknown_group_field"),
        check(col("metric").isin(*DISTINCT_METRICS, *SUMMED_METRICS), "unknown_metric"),
        check(is_valid_filter, "unknown_filter_field"),
        check(isnotnull("threshold"), "missing_threshold"),
        check(size > 0, "bad_window"),
        check((slide > 0) & (try_mod(size, slide) == 0), "bad_slide"),
    )
    return versions.withColumn("reason", reason)


def invalid_rules(catalog: DataFrame) -> DataFrame:
    """Return the active rules that fail validation, each with its ``reason``."""
    return get_active_rules(catalog).where(isnotnull("reason"))


def report_invalid_rules(invalid_df: DataFrame, path: str) -> None:
    """Write the output of ``invalid_rules`` as a new snapshot at ``path`` and log each rule."""
    report = SnapshotTable(path, INVALID_RULE_SCHEMA)
    report.write(invalid_df)
    for rule in report.read(invalid_df.sparkSession).toLocalIterator():
        _log.warning("rule %s is not run: %s", rule.rule_name, rule.reason)


def get_runnable_rules(catalog: DataFrame) -> DataFrame:
    """Return the rules that are both active and valid."""
    return filter_valid_versions(get_active_rules(catalog))


def filter_valid_versions(versions: DataFrame) -> DataFrame:
    """Keep the versions that pass ``with_invalid_reason``, defaulting slide to the window size."""
    valid_versions = versions.where(isnull("reason")).drop("reason")
    return valid_versions.withColumn(
        "slide_seconds", coalesce("slide_seconds", "window_seconds")
    )


def build_rule_panes(
    calls: DataFrame,
    rules: DataFrame,
    earliest_start: Column | None = None,
    latest_start: Column | None = None,
) -> DataFrame:
    """Return one ``PANE_SCHEMA`` row per call and matching runnable rule; see ``merge_panes``.

    ``earliest_start`` and ``latest_start`` are per-rule expressions that bound the window starts.
    """

    def build_case_expr(selector_col: str, cases: dict[str, str]) -> Column:
        branches = (
            when(col(selector_col) == name, expr(sql_expr))
            for name, sql_expr in cases.items()
        )
        return coalesce(*branches)

    # Explode each call into one join key per filter it matches, including the empty filter, so
    # rules can be matched with an equi-join. Calls with a null timestamp get no keys.
    call_filter_keys = array(
        lit(""), *(concat(lit(f"{name}="), name) for name in FILTER_FIELDS)
    )
    keyed_calls = calls.withColumn(
        "filter", explode(when(isnotnull(CALL_TIME_COL), call_filter_keys))
    )
    rule_filter_key = when(isnull("filter_field"), "").otherwise(
        concat("filter_field", lit("="), "filter_value")
    )
    rule_cols = {
        "filter": rule_filter_key,
        "group_no": array_position(lit(list(GROUP_FIELDS)), col("group_field")).cast(
            INT
        ),
        "earliest": coalesce(lit(earliest_start), lit(-_UNBOUNDED_SECONDS)),
        "latest": coalesce(lit(latest_start), lit(_UNBOUNDED_SECONDS)),
    }
    epoch_seconds = unix_seconds(CALL_TIME_COL)
    size = col("window_seconds")
    last_window_start = floor_to_window_start(epoch_seconds)
    pane = struct(
        "rule_id",
        "window_seconds",
        "slide_seconds",
        elt("group_no", *GROUP_FIELDS).alias("group_value"),
        build_case_expr("metric", DISTINCT_METRICS).alias("counted_value"),
        least(last_window_start, "latest").alias("last"),
        coalesce(build_case_expr("metric", SUMMED_METRICS), lit(0))
        .cast(LONG)
        .alias("amount"),
        greatest(last_window_start - size + col("slide_seconds"), "earliest").alias(
            "first"
        ),
    )
    return (
        keyed_calls.join(
            rules.withColumns(rule_cols).where("earliest <= latest"), "filter"
        )
        .where(
            (epoch_seconds >= col("earliest")) & (epoch_seconds < col("latest") + size)
        )
        # A generator stops the optimizer from copying these expressions into downstream filters.
        .select(inline(array(pane)))
        .where(isnotnull("group_value"))
    )


def merge_panes(panes: DataFrame) -> DataFrame:
    """Sum ``amount`` across otherwise identical panes, deduplicating the counted values."""
    keys = [name for name in PANE_SCHEMA.names if name != "amount"]
    return (
        panes.where("first <= last").groupBy(*keys).agg(F.sum("amount").alias("amount"))
    )


def floor_to_window_start(epoch_seconds: Column) -> Column:
    """Round ``epoch_seconds`` down to the nearest window start of the row's rule."""
    return epoch_seconds - pmod(epoch_seconds, "slide_seconds")


def find_windows_over_threshold(panes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one alert per rule, group and window whose merged panes exceed the threshold."""
    weight = col("amount") + isnotnull("counted_value").cast("int")
    candidate_panes = merge_panes(_prefilter_panes(panes, rules, weight))
    weighted_panes = materialize(candidate_panes.withColumn("weight", weight))
    tumbling_metrics = (
        weighted_panes.where("slide_seconds = window_seconds")
        .groupBy("rule_id", "group_value", "first", "last")
        .agg(F.sum("weight").alias("metric_value"))
    )
    return (
        tumbling_metrics.unionByName(
            _find_constant_metric_spans(
                weighted_panes.where("slide_seconds < window_seconds")
            )
        )
        .join(rules, "rule_id")
        .where("metric_value > threshold")
        .withColumn("start", explode(sequence("first", "last", "slide_seconds")))
        .select(
            "rule_name",
            "rule_version",
            "group_value",
            timestamp_seconds("start").alias("window_start"),
            timestamp_seconds(col("start") + col("window_seconds")).alias("window_end"),
            "metric_value",
        )
    )


def run_catalog(calls: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per runnable rule, group and window whose metric exceeds the threshold."""
    rules = broadcast_if_small(get_runnable_rules(catalog))
    return find_windows_over_threshold(build_rule_panes(calls, rules), rules)


def _prefilter_panes(panes: DataFrame, rules: DataFrame, weight: Column) -> DataFrame:
    """Prune panes to the typically few windows that could exceed their threshold.

    Window starts are grouped into window-sized blocks, so a pane contributes to at most two. The
    total weight of a block's panes, including duplicates, is an upper bound for any of its windows.
    """
    size = col("window_seconds")
    block_start = col("last") - pmod("last", size)
    spans_two_blocks = col("first") < block_start
    blocks = when(spans_two_blocks, array(block_start - size, block_start)).otherwise(
        array(block_start)
    )
    thresholds = rules.select("rule_id", "threshold")
    block_panes = panes.join(thresholds, "rule_id").withColumn("block", explode(blocks))
    clamped_bounds = {
        "first": greatest("first", "block"),
        "last": least("last", col("block") + size - col("slide_seconds")),
    }
    group_cols = ["rule_id", "group_value", "block"]
    return prefilter_heavy_groups(
        block_panes, group_cols, weight, col("threshold")
    ).withColumns(clamped_bounds)


def _find_constant_metric_spans(panes: DataFrame) -> DataFrame:
    """Return the spans of non-empty overlapping windows over which a group's metric is constant.

    A running sum adds each pane's weight at its first window and subtracts it after its last, so
    the cost is independent of how many windows overlap. Each sort handles one row per slide rather
    than one per call.
    """
    group_cols = ["rule_id", "slide_seconds", "group_value"]
    value_window = Window.partitionBy(*group_cols, "counted_value").orderBy("first")
    last_counted_start = F.max("last").over(
        value_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncounted_start = when(
        isnotnull("counted_value"), last_counted_start + col("slide_seconds")
    )
    deltas_expr = "stack(2, first, weight, 1, last + slide_seconds, -weight, -1) AS (first, rise, panes)"
    running_window = Window.partitionBy(*group_cols).orderBy("first")
    return (
        panes.withColumn("first", greatest("first", first_uncounted_start))
        .where("first <= last")
        .selectExpr(*group_cols, deltas_expr)
        .groupBy(*group_cols, "first")
        .agg(F.sum("rise").alias("rise"), F.sum("panes").alias("panes"))
        .withColumns(
            {
                "last": lead("first").over(running_window) - col("slide_seconds"),
                "metric_value": F.sum("rise").over(running_window),
                "panes": F.sum("panes").over(running_window),
            }
        )
        .where("panes > 0")
        .drop("slide_seconds", "rise", "panes")
    )
