"""Plans for model training and scoring."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tollwatch.analysis.callers import daily_profiles
from tollwatch.models.anomalies import score_anomalies
from tollwatch.models.classifier import train_and_score
from tollwatch.models.forecast import forecast_hourly_calls
from tollwatch.models.segments import Segmentation, build_caller_features
from tollwatch.models.tariffs import fit_tariffs
from tollwatch.models.verdicts import find_best_thresholds
from tollwatch.schemas import BROKER_TIME_COL
from tollwatch.scratch import materialize, create_scratch_dir
from tollwatch.sources.replay import DailyReplayFeed, replay_feeds
from tollwatch.sources.tables import read_table
from tollwatch.sources.topics import FolderTopic
from tollwatch.stores.appended import AppendTable
from tollwatch.streaming.detection import create_alert_sink
from tollwatch.streaming.runner import Pipeline, fan_out
from tollwatch.streaming.scoring import (
    SCORED_ALERT,
    start_retraining,
    start_scoring,
    get_profile_table,
)

HOLDOUT_START = datetime(2025, 4, 8, tzinfo=UTC)
FORECAST_DAY = date(2025, 3, 31)
REPLAY_PARTS = 3


def learn_rule_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that best matches analyst verdicts for each of three window sizes."""
    calls = read_table(spark, data_dir, "call_records")
    return find_best_thresholds(calls, read_table(spark, data_dir, "caller_reviews"))


def fraud_caller_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the fraud model, evaluate it on a time-based holdout and score all callers."""
    calls = read_table(spark, data_dir, "call_records")
    reviews = read_table(spark, data_dir, "caller_reviews")
    return train_and_score(
        calls, reviews, HOLDOUT_START, create_scratch_dir(spark, "fraud-model")
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the call stream and publish high scores, retraining the model as verdicts arrive.

    Calls and verdicts are replayed in lockstep so that future data cannot leak into a model.
    """
    work_dir = create_scratch_dir(spark, "scoring")
    model_dir = f"{work_dir}/models"
    scoring_dir = f"{work_dir}/scoring"
    call_feed = DailyReplayFeed(
        read_table(spark, data_dir, "call_records"), BROKER_TIME_COL
    )
    review_feed = DailyReplayFeed(
        read_table(spark, data_dir, "early_reviews"), "reviewed_at"
    )
    alert_table = AppendTable(f"{work_dir}/scored_alerts", SCORED_ALERT)
    sink = fan_out(
        create_alert_sink(FolderTopic(f"{work_dir}/alert_topic")), alert_table.append
    )
    lookup_profiles = get_profile_table(spark, scoring_dir).lookup
    for _ in replay_feeds([call_feed, review_feed], REPLAY_PARTS):
        Pipeline(
            partial(start_scoring, call_feed.stream(), model_dir, sink, scoring_dir),
            partial(
                start_retraining,
                review_feed.stream(),
                lookup_profiles,
                model_dir,
                f"{work_dir}/retraining",
            ),
            every=None,
        )
    return alert_table.read(spark)


def caller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster callers into eight behaviour segments and save the feature scaling and centroids."""
    features = materialize(
        build_caller_features(read_table(spark, data_dir, "call_records"))
    )
    segmentation = Segmentation.fit(features)
    segmentation.save(spark, create_scratch_dir(spark, "segmentation"))
    return segmentation.assign(features)


def destination_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each destination's set-up fee and per-minute rate, and detect pricing outliers."""
    return fit_tariffs(read_table(spark, data_dir, "call_records"))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly call counts per inbound carrier on ``FORECAST_DAY``."""
    return forecast_hourly_calls(
        read_table(spark, data_dir, "call_records"), FORECAST_DAY
    )


def caller_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each daily profile by its deviation from the caller's own history and peers."""
    return score_anomalies(daily_profiles(read_table(spark, data_dir, "call_records")))
