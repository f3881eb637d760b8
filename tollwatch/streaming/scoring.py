"""Streaming jobs for the fraud model: one scores callers and the other retrains the model."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tollwatch.models.classifier import CallerProfiler, FraudModel, latest_model_version
from tollwatch.operators.filters import filter_not_null
from tollwatch.rules.presets import alert_summary_metrics
from tollwatch.schemas import (
    ALERT_SCHEMA,
    CALLED_COL,
    CALLER_COL,
    CALLER_REVIEW_SCHEMA,
    DOUBLE,
    LANDED_CALL_SCHEMA,
    LONG,
    conform,
    create_empty_df,
    record,
)
from tollwatch.scratch import ScratchTable, materialize
from tollwatch.stores.appended import Batch
from tollwatch.stores.keyed import KeyedTable
from tollwatch.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    Sink,
    start,
    upsert_into,
)

SCORED_ALERT = record(ALERT_SCHEMA, fraud_score=DOUBLE, model_version=LONG)


def get_profile_table(spark: SparkSession, checkpoint: str) -> KeyedTable:
    """Return the caller profile table maintained by the scoring job that uses ``checkpoint``."""
    profile_schema = (
        CallerProfiler(**alert_summary_metrics())
        .profiles(create_empty_df(spark, LANDED_CALL_SCHEMA))
        .schema
    )
    schema = record(profile_schema, alerted_in=LONG, batch_no=LONG)
    return KeyedTable(f"{checkpoint}/profiles", schema, (CALLER_COL,), ("batch_no",))


def start_retraining(
    reviews: DataFrame,
    profiles_of: Callable[[DataFrame], DataFrame],
    models: str,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Retrain on all review labels whenever new ones arrive, and save the model under ``models``.

    ``profiles_of`` returns the current profiles of the given callers. Pass the ``lookup`` method of
    the table from ``get_profile_table`` to avoid rereading calls.
    """
    review_table = KeyedTable(
        f"{checkpoint}/verdicts", CALLER_REVIEW_SCHEMA, (CALLER_COL,), ("review_id",)
    )

    def retrain(new_reviews: DataFrame, batch: Batch) -> None:
        spark = new_reviews.sparkSession
        upsert_into(review_table)(new_reviews, batch)
        labels = review_table.read(spark).select(CALLER_COL, "is_fraud")
        FraudModel.fit(
            profiles_of(labels.select(CALLER_COL)).join(labels, CALLER_COL)
        ).save(spark, models)

    return start(filter_not_null(reviews, "is_fraud"), retrain, checkpoint, every)


def start_scoring(
    calls: DataFrame,
    models: str,
    sink: Sink,
    checkpoint: str,
    *,
    cutoff: float = 0.5,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Emit a ``fraud_model`` alert to ``sink`` the first time a caller scores above ``cutoff``.

    As a caller's windows close, they are merged into its stored profile, which is then scored with
    the latest model; other callers' profiles are unchanged. Until a model exists, profiles are
    updated but not scored. The alert summarizes the caller's calls so far and has the additional
    columns ``fraud_score`` and ``model_version``.
    """
    profiler = CallerProfiler(**alert_summary_metrics())
    profile_table = get_profile_table(calls.sparkSession, checkpoint)

    def score_batch(closed_windows: DataFrame, batch: Batch) -> None:
        spark = closed_windows.sparkSession
        updates = ScratchTable(
            profiler.merge(profiler.of_windows(profiler.rule.conclude(closed_windows)))
        )
        if not updates.count:
            return
        existing = materialize(profile_table.lookup(updates.rows))
        # On a replay, some profiles already include this batch's windows.
        pending_updates = updates.rows.join(
            existing.where(col("batch_no") == batch.number), CALLER_COL, "anti"
        )
        combined = existing.unionByName(pending_updates, allowMissingColumns=True)
        merged = profiler.merge(combined, F.min("alerted_in").alias("alerted_in"))

        if (version := latest_model_version(spark, models)) is not None:
            alert_batch_number = when(col("fraud_score") > cutoff, batch.number)
            merged = materialize(
                merged.withColumn(
                    "fraud_score", FraudModel.load(spark, models, version).score()
                )
                .withColumn("model_version", lit(version))
                .withColumn("alerted_in", coalesce("alerted_in", alert_batch_number))
            )
            constant_cols = {
                CALLED_COL: lit("multiple"),
                "rule_name": lit("fraud_model"),
            }
            alerts = merged.where(col("alerted_in") == batch.number).withColumns(
                constant_cols
            )
            sink(conform(alerts, SCORED_ALERT), batch)
        upsert_into(profile_table)(
            merged.withColumn("batch_no", lit(batch.number)), batch
        )

    return start(profiler.rule.accumulate(calls), score_batch, checkpoint, every)
