"""Built-in rule presets. Use ``dataclasses.replace`` to customize them further."""

from datetime import timedelta
from pathlib import Path

from pyspark.sql.functions import col, isnotnull

from tollwatch.functions.times import HOUR, MINUTE
from tollwatch.operators.metrics import (
    Metric,
    distinct_count,
    exact_sum,
    maximum,
    rounded,
    row_count,
    total,
    sum_or_zero,
    try_sum_long,
)
from tollwatch.rules.row_rule import RowRule
from tollwatch.rules.sql_rule import SqlRule
from tollwatch.rules.window_rule import ThresholdCondition, WindowRule
from tollwatch.schemas import (
    BROKER_TIME_COL,
    CALL_SCHEMA,
    CALL_TIME_COL,
    CALLED_COL,
    CALLER_COL,
    STRING,
    WINDOW_ALERT_SCHEMA,
)

# The main fraud signal: the count of distinct numbers dialled in one window exceeds the threshold.
BURST_WINDOW = 10 * MINUTE
BURST_DISTINCT_THRESHOLD = 10


def distinct_number_rule(
    name: str = "high_frequency_caller",
    size: timedelta = BURST_WINDOW,
    more_than: int = BURST_DISTINCT_THRESHOLD,
    measures: dict[str, Metric] | None = None,
    **options,
) -> WindowRule:
    """Build a rule that flags callers whose windowed ``distinct_called_count`` is above ``more_than``.

    ``measures`` are additional metrics to report, and ``options`` are passed to ``WindowRule``.
    """
    return WindowRule(
        name,
        keys=(CALLER_COL,),
        size=size,
        measures={
            "distinct_called_count": distinct_count(CALLED_COL),
            **(measures or {}),
        },
        having=ThresholdCondition("distinct_called_count", more_than),
        **options,
    )


def volume() -> dict[str, Metric]:
    """Return the metrics for a group's call count and total value."""
    return {"call_count": row_count(), "val_euro": total("val_euro")}


def alert_summary_metrics(exact_money: bool = False) -> dict[str, Metric]:
    """Return the metrics that aggregate a group of calls into one alert.

    Each maximum is computed independently, so an alert can combine fields from different calls.
    """
    string_cols = ("xdrid", "tenant", "carrier_in", "carrier_out", "selling_dest")
    return {
        "val_euro": exact_sum("val_euro") if exact_money else total("val_euro"),
        "duration": total("duration"),
        "alert_timestamp": maximum(BROKER_TIME_COL),
        "event_time": maximum(CALL_TIME_COL),
        **{name: maximum(name) for name in string_cols},
    }


def high_frequency_caller(
    size: timedelta = BURST_WINDOW,
    more_than: int = BURST_DISTINCT_THRESHOLD,
    name: str = "high_frequency_caller",
    called_label: str = "multiple",
    exact_money: bool = False,
) -> WindowRule:
    """Build the main fraud rule. Set ``exact_money`` if alert amounts will be stored in cents."""
    return distinct_number_rule(
        name,
        size,
        more_than,
        details=alert_summary_metrics(exact_money),
        labels={CALLED_COL: called_label},
    )


def top_callers(size: timedelta = 2 * MINUTE, more_than: int = 3) -> WindowRule:
    """Build the short-burst rule with the window alert store's columns. Callers are not ranked."""
    string_cols = [
        c.name
        for c in WINDOW_ALERT_SCHEMA
        if c.dataType == STRING and c.name in CALL_SCHEMA.names
    ]
    return distinct_number_rule(
        f"Caller chiamati > {more_than} in {size / MINUTE:g} minuti",
        size,
        more_than,
        where=isnotnull(CALLER_COL),
        details={
            "val_euro": sum_or_zero("val_euro"),
            "economic_unit_value": sum_or_zero("economic_unit_value"),
            "duration": try_sum_long("duration"),
            **{name: maximum(name) for name in string_cols},
        },
    )


def route_spend(
    size: timedelta = HOUR, calls_above: int = 3, value_above: float = 100
) -> WindowRule:
    """Build a rule that flags outbound carrier and destination pairs with unusually high spend."""
    return WindowRule(
        "route_spend",
        keys=("carrier_out", "selling_dest"),
        size=size,
        where="duration > 0",
        measures={
            "call_count": row_count(),
            "val_euro": rounded(sum_or_zero("val_euro"), 4),
        },
        having=(col("call_count") > calls_above) & (col("val_euro") > value_above),
        details={"caller_count": distinct_count(CALLER_COL), "xdrid": maximum("xdrid")},
    )


def copy_rule(time_col: str = CALL_TIME_COL) -> RowRule:
    """Build a rule that emits an alert for every call, to load test the alert pipeline."""
    return RowRule("simple_copy_rule", time_col=time_col)


def costly_call(
    home_country: str, value_above: float = 10, min_duration_seconds: int = 1800
) -> RowRule:
    """Build a rule that flags expensive calls and long international calls."""
    is_international = col("other_party_country") != home_country
    is_long_international = is_international & (col("duration") >= min_duration_seconds)
    return RowRule(
        "costly_call", (col("val_euro") > value_above) | is_long_international
    )


def shared_target() -> SqlRule:
    """Load the rule that flags numbers with many callers. It is also a template for SQL rules."""
    return _load_sql_rule("shared_target", HOUR)


def sql_burst_rules() -> list[SqlRule]:
    """Load the main fraud rule and the short-burst rule as users write them in SQL."""
    return [
        _load_sql_rule("high_frequency_caller", BURST_WINDOW),
        _load_sql_rule("top_callers", 2 * MINUTE),
    ]


def _load_sql_rule(name: str, window: timedelta) -> SqlRule:
    return SqlRule.from_file(name, Path(__file__).with_name(f"{name}.sql"), window)
