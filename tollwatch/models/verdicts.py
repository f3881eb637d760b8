"""Rule evaluation and threshold tuning against analysts' verdicts on callers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tollwatch.analysis.backtests import aggregate_caller_windows, explode_values
from tollwatch.operators.filters import filter_not_null
from tollwatch.operators.joins import semi_join
from tollwatch.operators.latest import get_latest_per_key
from tollwatch.schemas import CALLER_COL, create_single_row_df


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each caller's latest review with a non-null verdict."""
    return get_latest_per_key(
        filter_not_null(reviews, "is_fraud"), [CALLER_COL], ["review_id"]
    )


def compute_rule_accuracy(alerts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count each rule's flagged callers and score the rule against analysts' verdicts.

    ``precision`` is the fraction of flagged callers with a verdict who are confirmed as fraud.
    ``recall`` is the fraction of all confirmed fraudulent callers that the rule flagged. Each is
    null when its denominator is zero.
    """
    verdicts = get_latest_verdicts(reviews).select(CALLER_COL, "is_fraud")
    total_fraud_count = verdicts.select(count_if("is_fraud")).scalar()
    return (
        filter_not_null(alerts, CALLER_COL)
        .select("rule_name", CALLER_COL)
        .distinct()
        .join(verdicts, CALLER_COL, "left")
        .groupBy("rule_name")
        .agg(
            F.count("*").alias("flagged_callers"),
            F.count("is_fraud").alias("judged_callers"),
            count_if("is_fraud").alias("confirmed_callers"),
        )
        .withColumn("precision", try_divide("confirmed_callers", "judged_callers"))
        .withColumn("recall", try_divide("confirmed_callers", total_fraud_count))
    )


def find_best_thresholds(
    calls: DataFrame,
    reviews: DataFrame,
    window_sizes: Sequence[int] = (2, 10, 60),
    max_threshold: int = 100,
) -> DataFrame:
    """Find the distinct-number threshold with the best F1 score for each window size in minutes.

    Ties go to the highest threshold because it raises the fewest alerts.
    """
    verdicts = get_latest_verdicts(reviews)
    peaks = (
        aggregate_caller_windows(
            semi_join(calls, verdicts.select(CALLER_COL)), window_sizes
        )
        .groupBy(CALLER_COL, "window_minutes")
        .agg(F.max("numbers").alias("peak"))
    )
    # Peaks above max_threshold are equivalent, so cap them to keep the histogram small.
    histogram = (
        verdicts.withColumn("window_minutes", explode_values(window_sizes))
        .join(peaks, [CALLER_COL, "window_minutes"], "left")
        .withColumn("peak", least(zeroifnull("peak"), lit(max_threshold + 1)))
        .groupBy("window_minutes", "peak")
        .agg(
            count_if("is_fraud").alias("fraud"),
            count_if(~col("is_fraud")).alias("honest"),
        )
    )
    all_sizes = create_single_row_df(calls.sparkSession).withColumn(
        "window_minutes", explode_values(window_sizes)
    )
    is_flagged = col("peak") > col("threshold")
    outcomes = {
        "true_positives": when(is_flagged, col("fraud")),
        "false_positives": when(is_flagged, col("honest")),
        "false_negatives": when(~is_flagged, col("fraud")),
    }
    numerator = 2 * col("true_positives")
    f1_score = try_divide(
        numerator, numerator + col("false_positives") + col("false_negatives")
    )
    scored = (
        histogram.unionByName(all_sizes, allowMissingColumns=True)
        .withColumn("threshold", explode_values(range(max_threshold + 1)))
        .groupBy("window_minutes", "threshold")
        .agg(
            *(zeroifnull(F.sum(count)).alias(name) for name, count in outcomes.items())
        )
        .withColumn("f1_score", zeroifnull(f1_score))
    )
    return get_latest_per_key(scored, ["window_minutes"], ["f1_score", "threshold"])
