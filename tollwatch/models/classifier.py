"""A per-caller fraud classifier trained on analyst verdicts.

All features derive from sums and maxima over a caller's ten-minute windows. These aggregates are
mergeable, so a streaming job can incrementally maintain exactly the profile used in training.
"""

import logging
import math
import sys
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import MapType

from tollwatch.analysis.callers import is_night_call, is_short_call
from tollwatch.functions.times import as_utc
from tollwatch.models.verdicts import get_latest_verdicts
from tollwatch.operators.filters import filter_not_null
from tollwatch.operators.metrics import (
    MergeableAggregate,
    count_where,
    distinct_count,
    maximum,
    row_count,
    total,
)
from tollwatch.rules.presets import BURST_WINDOW
from tollwatch.rules.window_rule import WindowRule
from tollwatch.schemas import (
    CALLED_COL,
    CALLER_COL,
    DOUBLE,
    LONG,
    STRING,
    record,
    create_single_row_df,
)
from tollwatch.scratch import materialize
from tollwatch.stores.snapshots import SnapshotTable

MODEL_SCHEMA = record(intercept=DOUBLE, weights=MapType(STRING, DOUBLE))
EVALUATION_SCHEMA = record(
    callers=LONG,
    fraud_callers=LONG,
    precision=DOUBLE,
    recall=DOUBLE,
    area_under_roc=DOUBLE,
)

# Model features, as SQL expressions over a caller's profile.
FEATURES = {
    "volume": "log1p(calls)",
    "peak_numbers": "log1p(peak_numbers)",
    "calls_per_window": "ln(calls / windows)",
    "new_number_share": "numbers / calls",
    "short_share": "short_calls / calls",
    "night_share": "night_calls / calls",
    "spend": "log1p(spend)",
    "spend_per_call": "log1p(spend / calls)",
    "dearest_call": "log1p(dearest_call)",
}
# Summed charges can overflow to infinity, which breaks training. This cap never affects finite sums.
_MAX_FEATURE_VALUE = math.log1p(sys.float_info.max)

_log = logging.getLogger(__name__)


class CallerProfiler:
    """Builds caller profiles from calls, including any ``extra_aggregates`` for reporting."""

    def __init__(self, **extra_aggregates: MergeableAggregate):
        charge = greatest("val_euro", lit(0.0))
        self._folds = {
            "calls": row_count(),
            "short_calls": count_where(is_short_call()),
            "night_calls": count_where(is_night_call()),
            "spend": total(charge),
            "dearest_call": maximum(charge),
            **extra_aggregates,
        }
        measures = {"numbers": distinct_count(CALLED_COL), **self._folds}
        self.rule = WindowRule(
            "activity",
            (CALLER_COL,),
            BURST_WINDOW,
            measures,
            "true",
            where=isnotnull(CALLER_COL),
        )

    def profiles(self, calls: DataFrame) -> DataFrame:
        """Return one profile per caller with at least one timestamped call."""
        return self.merge(self.of_windows(self.rule.windows(calls)))

    def of_windows(self, windows: DataFrame) -> DataFrame:
        """Convert each of the rule's windows to a partial profile."""
        counts = ["1L AS windows", "numbers", "numbers AS peak_numbers"]
        return windows.selectExpr(CALLER_COL, *counts, *self._folds)

    def merge(self, profiles: DataFrame, *extra_aggregates: Column) -> DataFrame:
        """Merge partial profiles into one per caller, adding any ``extra_aggregates``."""
        return profiles.groupBy(CALLER_COL).agg(
            F.sum("windows").alias("windows"),
            F.sum("numbers").alias("numbers"),
            F.max("peak_numbers").alias("peak_numbers"),
            *(
                aggregate.merge(col(name)).alias(name)
                for name, aggregate in self._folds.items()
            ),
            *extra_aggregates,
        )


@dataclass(frozen=True)
class FraudModel:
    """A logistic regression model, scored with a column expression in batch and streaming jobs."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, profiles: DataFrame, reg_param: float = 0.02) -> "FraudModel":
        """Train on profiles labelled by ``is_fraud``. Scores are constant if a class is missing."""
        features = array(*map(_feature_column, FEATURES)).alias("signals")
        examples = materialize(profiles.select(features, "is_fraud"))
        n_fraud, n_legit = examples.agg(
            count_if("is_fraud"), count_if(~col("is_fraud"))
        ).first()
        if not n_fraud or not n_legit:
            return cls(
                math.log((n_fraud + 1) / (n_legit + 1)), dict.fromkeys(FEATURES, 0.0)
            )
        training = examples.select(
            array_to_vector(col("signals")).alias("features"),
            col("is_fraud").cast("double").alias("label"),
        )
        fitted = LogisticRegression(regParam=reg_param, maxIter=30, tol=1e-5).fit(
            training
        )
        # Round off floating-point noise caused by the order in which partitions were summed.
        weights = (round(float(weight), 6) for weight in fitted.coefficients.toArray())
        return cls(round(fitted.intercept, 6), dict(zip(FEATURES, weights)))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "FraudModel":
        """Load the given model version from ``path``, defaulting to the latest."""
        saved = SnapshotTable(path, MODEL_SCHEMA).read(spark, as_of=version).first()
        if saved is None:
            raise FileNotFoundError(f"no fraud model has been saved under {path}")
        return cls(saved.intercept, saved.weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the next version under ``path``."""
        weights = map_from_arrays(
            lit(list(self.weights)), lit(list(self.weights.values()))
        )
        row = create_single_row_df(
            spark, intercept=lit(self.intercept), weights=weights
        )
        SnapshotTable(path, MODEL_SCHEMA).write(row)

    def score(self) -> Column:
        """Return a profile's fraud probability, treating a missing profile as no activity."""
        terms = (self.weights[name] * _feature_column(name) for name in FEATURES)
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def latest_model_version(spark: SparkSession, path: str) -> int | None:
    """Return the latest model version under ``path``, or None if no model has been saved."""
    return max(SnapshotTable(path, MODEL_SCHEMA).versions(spark), default=None)


def build_labelled_profiles(
    calls: DataFrame, reviews: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Return every caller with its profile, latest verdict and ``split_name``.

    Verdicts at or after ``holdout_start`` form the test set; earlier ones form the training set.
    """
    verdict_time = col("reviewed_at")
    split = (
        when(verdict_time.isNull(), "unlabelled")
        .when(verdict_time < as_utc(holdout_start), "train")
        .otherwise("test")
    )
    return (
        filter_not_null(calls, CALLER_COL)
        .select(CALLER_COL)
        .distinct()
        .join(CallerProfiler().profiles(calls), CALLER_COL, "left")
        .join(get_latest_verdicts(reviews), CALLER_COL, "left")
        .withColumn("split_name", split)
    )


class EvaluationMetrics(NamedTuple):
    """Classification metrics measured against analyst verdicts. Undefined metrics are None."""

    callers: int
    fraud_callers: int
    precision: float | None
    recall: float | None
    area_under_roc: float | None


def quality(scored: DataFrame, threshold: float = 0.5) -> EvaluationMetrics:
    """Evaluate ``fraud_score`` against ``is_fraud``, with precision and recall at ``threshold``."""
    is_fraud = col("is_fraud")
    is_flagged = col("fraud_score") > threshold
    true_positives = count_if(is_fraud & is_flagged)
    callers, fraud_callers, precision, recall = scored.agg(
        count("*"),
        count_if(is_fraud),
        try_divide(true_positives, count_if(is_flagged)),
        try_divide(true_positives, count_if(is_fraud)),
    ).first()
    auc = None
    if 0 < fraud_callers < callers:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_score")
        auc = evaluator.evaluate(scored.withColumn("label", is_fraud.cast("double")))
    return EvaluationMetrics(callers, fraud_callers, precision, recall, auc)


def train_and_score(
    calls: DataFrame, reviews: DataFrame, holdout_start: datetime, model_path: str
) -> DataFrame:
    """Train a model, save it to ``model_path`` and return every caller with its ``fraud_score``.

    Evaluation metrics for the held-out callers are logged and saved under ``<model_path>/quality``.
    """
    spark = calls.sparkSession
    callers = materialize(build_labelled_profiles(calls, reviews, holdout_start))
    model = FraudModel.fit(callers.where("split_name = 'train'"))
    model.save(spark, model_path)
    scored = callers.select(
        CALLER_COL, "split_name", "is_fraud", model.score().alias("fraud_score")
    )
    metrics = quality(scored.where("split_name = 'test'"))
    _log.info("on held-out callers: %s", metrics)
    SnapshotTable(f"{model_path}/quality", EVALUATION_SCHEMA).write(
        create_single_row_df(spark, **metrics._asdict())
    )
    return scored


def _feature_column(name: str) -> Column:
    """Build a capped feature column. Callers with no timestamped calls have no profile and get 0."""
    return least(zeroifnull(expr(FEATURES[name])), lit(_MAX_FEATURE_VALUE))
