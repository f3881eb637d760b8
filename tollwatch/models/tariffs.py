"""Tariff estimation from call charges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
)

from tollwatch.operators.filters import filter_not_null
from tollwatch.operators.joins import join_skewed_groups
from tollwatch.operators.latest import deduplicate_calls
from tollwatch.scratch import materialize


def fit_tariffs(
    calls: DataFrame,
    min_calls: int = 10,
    abs_tolerance: float = 1,
    rel_tolerance: float = 0.5,
) -> DataFrame:
    """Fit each destination's set-up fee and per-minute rate by least squares on deduplicated calls.

    ``misrated_count`` counts calls whose charge deviates from the expected charge by more than
    both ``abs_tolerance`` (in euros) and ``rel_tolerance`` (a fraction of the expected charge).
    Free calls, refunds and invalid durations are excluded because they do not reflect the tariff.
    """
    charged_calls = materialize(
        filter_not_null(deduplicate_calls(calls), "selling_dest")
        .where("val_euro > 0 AND duration BETWEEN 1 AND 86400")
        .select("selling_dest", "val_euro", (col("duration") / 60).alias("minutes"))
    )
    tariffs = (
        charged_calls.groupBy("selling_dest")
        .agg(
            count("*").alias("call_count"),
            regr_intercept("val_euro", "minutes").alias("setup_fee"),
            regr_slope("val_euro", "minutes").alias("rate_per_minute"),
            (F.min("minutes") < F.max("minutes")).alias("varied"),
        )
        .where(col("varied") & (col("call_count") >= min_calls))
        .drop("varied")
    )
    expected_charge = col("setup_fee") + col("rate_per_minute") * col("minutes")
    tolerance = greatest(lit(abs_tolerance), rel_tolerance * F.abs(expected_charge))
    is_misrated = F.abs(col("val_euro") - expected_charge) > tolerance
    return (
        join_skewed_groups(charged_calls, tariffs, ["selling_dest"])
        .groupBy(*tariffs.columns)
        .agg(count_if(is_misrated).alias("misrated_count"))
    )
