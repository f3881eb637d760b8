"""Tests that evaluate the models on held-out data."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.support import (
    T0,
    Feed,
    at,
    burst,
    call,
    connect_duckdb,
    create_df,
    records,
    get_sample_dir,
    values,
    write_tables,
)
from tollwatch.analysis.callers import daily_profiles
from tollwatch.models.anomalies import score_anomalies
from tollwatch.models.classifier import CallerProfiler, FraudModel, quality
from tollwatch.models.forecast import forecast_hourly_calls
from tollwatch.models.segments import FEATURES, Segmentation, build_caller_features
from tollwatch.models.verdicts import get_latest_verdicts
from tollwatch.plans import learning
from tollwatch.schemas import CALLER_COL, CALLER_REVIEW_SCHEMA
from tollwatch.sources.tables import read_table
from tollwatch.stores.appended import AppendTable
from tollwatch.streaming import scoring
from tollwatch.streaming.scoring import (
    SCORED_ALERT,
    start_retraining,
    start_scoring,
    get_profile_table,
)

DAY = 86400


def make_review(
    review_id: int, caller: str, is_fraud: bool | None, reviewed_at=T0
) -> dict:
    return {
        "review_id": review_id,
        CALLER_COL: caller,
        "is_fraud": is_fraud,
        "reviewed_at": reviewed_at,
    }


@pytest.fixture(scope="module")
def population() -> list[dict]:
    """Return calls for 20 callers that dial in bursts and 20 that spread calls over the day."""
    rng = random.Random(9)
    calls = []
    for i in range(20):
        calls += burst(0, range(rng.randint(8, 20)), f"fraud{i}")
        calls += [
            call(3600 * n, f"honest{i}", str(n)) for n in range(rng.randint(1, 12))
        ]
    return calls


def test_classifier_ranks_held_out_callers(spark):
    scored_df = learning.fraud_caller_classifier(spark, get_sample_dir("sf0.01"))
    assert all(0 <= score <= 1 for score in values(scored_df, "fraud_score"))
    holdout_df = scored_df.where("split_name = 'test'")
    fraud_scores = np.array(values(holdout_df.where("is_fraud"), "fraud_score"))
    legitimate_scores = np.array(
        values(holdout_df.where("NOT is_fraud"), "fraud_score")
    )
    pairwise_auc = (fraud_scores[:, None] > legitimate_scores).mean()
    assert pairwise_auc > 0.9
    assert quality(holdout_df).area_under_roc == pytest.approx(pairwise_auc, abs=0.01)


def test_held_out_labels_do_not_leak_into_scores(spark, population, tmp_path_factory):
    def score_callers(holdout_label: bool) -> list:
        reviews = [make_review(i, f"fraud{i}", True) for i in range(10)]
        reviews += [make_review(10 + i, f"honest{i}", False) for i in range(10)]
        reviews += [
            make_review(30, "fraud0", None, learning.HOLDOUT_START),
            make_review(31, "absent", True),
        ]
        reviews += [make_review(32, "fraud1", holdout_label, learning.HOLDOUT_START)]
        calls = [
            *population,
            call(None, "timeless", None, val_euro=None),
            call(0, None),
        ]
        tables_dir = tmp_path_factory.mktemp("tables")
        data_dir = write_tables(tables_dir, call_records=calls, caller_reviews=reviews)
        scored_df = learning.fraud_caller_classifier(spark, data_dir)
        return values(scored_df, CALLER_COL, "split_name", "fraud_score")

    scores = score_callers(True)
    assert scores == score_callers(False)
    splits = {caller: split for caller, split, score in scores if score is not None}
    assert len(splits) == 41
    assert [splits[c] for c in ("fraud0", "fraud1", "timeless")] == [
        "train",
        "test",
        "unlabelled",
    ]


def test_training_includes_reviewed_caller_with_null_timestamps(
    spark, population, tmp_path
):
    reviews = [make_review(i, f"fraud{i}", True) for i in range(10)]
    reviews += [make_review(10 + i, f"honest{i}", False) for i in range(10)]
    reviews += [make_review(20, "timeless", False)]
    calls = [*population, call(None, "timeless")]
    data_dir = write_tables(tmp_path, call_records=calls, caller_reviews=reviews)
    scored_rows = records(learning.fraud_caller_classifier(spark, data_dir))
    by_caller = {row[CALLER_COL]: row for row in scored_rows}
    assert by_caller["timeless"]["split_name"] == "train"
    assert (
        0
        <= by_caller["timeless"]["fraud_score"]
        < 0.5
        < by_caller["fraud15"]["fraud_score"]
        <= 1
    )


def test_training_handles_spend_that_overflows_double(spark, population, tmp_path):
    reviews = [make_review(i, f"fraud{i}", True) for i in range(10)]
    reviews += [make_review(10 + i, f"honest{i}", False) for i in range(10)]
    # Synthetic corrupt charges: each is finite, but their sum overflows to infinity.
    calls = [*population, *burst(0, range(2), "fraud0", val_euro=1e308)]
    data_dir = write_tables(tmp_path, call_records=calls, caller_reviews=reviews)
    scores = dict(
        values(
            learning.fraud_caller_classifier(spark, data_dir), CALLER_COL, "fraud_score"
        )
    )
    assert len(scores) == 40
    assert all(
        0 <= scores[f"honest{i}"] < 0.5 < scores[f"fraud{i}"] <= 1 for i in range(20)
    )


def test_saved_model_scores_unseen_callers(spark, population, tmp_path):
    profiles_df = CallerProfiler().profiles(create_df(spark, population))
    model = FraudModel.fit(
        profiles_df.withColumn("is_fraud", col(CALLER_COL).startswith("fraud"))
    )
    with pytest.raises(FileNotFoundError):
        FraudModel.load(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    assert FraudModel.load(spark, str(tmp_path)) == model
    unseen_df = CallerProfiler().profiles(
        create_df(spark, [*burst(0, range(15), "new"), call(0, "quiet")])
    )
    assert values(unseen_df.where(model.score() > 0.5), CALLER_COL) == ["new"]


def test_stream_scoring_picks_up_retrained_models_and_alerts_once(
    spark, population, tmp_path
):
    review_source = Feed(spark, tmp_path / "verdicts", CALLER_REVIEW_SCHEMA)
    call_source = Feed(spark, tmp_path / "calls")
    model_dir = f"{tmp_path}/models"
    alert_table = AppendTable(f"{tmp_path}/alerts", SCORED_ALERT)
    profiles_df = CallerProfiler().profiles(create_df(spark, population))

    def retrain_and_score(new_reviews: list, new_calls: list) -> list:
        if new_reviews:
            review_source.add(new_reviews)
        start_retraining(
            review_source.stream,
            lambda callers_df: profiles_df,
            model_dir,
            f"{tmp_path}/a",
            every=None,
        ).awaitTermination()
        call_source.add(new_calls)
        start_scoring(
            call_source.stream,
            model_dir,
            alert_table.append,
            f"{tmp_path}/b",
            every=None,
        ).awaitTermination()
        return values(alert_table.read(spark), CALLER_COL, "rule_name", "val_euro")

    legitimate_reviews = [make_review(i, f"honest{i}", False) for i in range(20)]
    fraud_reviews = [make_review(20 + i, f"fraud{i}", True) for i in range(20)]
    assert (
        retrain_and_score(
            legitimate_reviews, [*burst(0, range(15), "new"), call(700, "quiet")]
        )
        == []
    )
    expected = [("new", "fraud_model", 30.0)]
    assert (
        retrain_and_score(
            fraud_reviews, [*burst(800, range(15), "new"), call(1400, "quiet")]
        )
        == expected
    )
    assert (
        retrain_and_score([], [*burst(1500, range(15), "new"), call(9000, "quiet")])
        == expected
    )


def test_scoring_writes_only_updated_profiles_and_is_idempotent_on_replay(
    spark, tmp_path
):
    call_source = Feed(spark, tmp_path / "calls")
    work_dir = tmp_path / "scoring"

    def run_scoring(*new_calls: dict) -> None:
        call_source.add(new_calls)
        query = start_scoring(
            call_source.stream,
            f"{tmp_path}/no_models",
            print,
            str(work_dir),
            every=None,
        )
        query.awaitTermination()

    def make_failing_sink(table):
        def sink(df, batch):
            table.upsert(df)
            raise OSError("lost before the commit")

        return sink

    run_scoring(call(0, "once"), call(0, "twice"), call(700, "twice"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="lost before"
    ):
        patch.setattr(scoring, "upsert_into", make_failing_sink)
        run_scoring(call(1400, None))
    profile_table = get_profile_table(spark, str(work_dir))
    assert values(profile_table.versions(spark), CALLER_COL) == [
        "once",
        "twice",
        "twice",
    ]
    run_scoring()
    assert values(profile_table.read(spark), CALLER_COL, "calls") == [
        ("once", 1),
        ("twice", 2),
    ]


def test_scoring_plan_switches_model_mid_stream_and_flags_fraud(spark):
    data_dir = get_sample_dir("sf0.01")
    alerts_df = learning.stream_model_scoring(spark, data_dir)
    assert len(set(values(alerts_df, "model_version"))) > 1
    assert len(set(values(alerts_df, CALLER_COL))) == alerts_df.count()
    labelled_df = alerts_df.join(
        get_latest_verdicts(read_table(spark, data_dir, "caller_reviews")), CALLER_COL
    )
    assert np.mean(values(labelled_df, "is_fraud")) > 0.8


def test_anomaly_plan_ranks_fraud_above_legitimate_callers(spark):
    data_dir = get_sample_dir("sf0.01")
    max_scores_df = (
        learning.caller_anomaly_scores(spark, data_dir)
        .groupBy(CALLER_COL)
        .max("anomaly_score")
    )
    labels_df = get_latest_verdicts(read_table(spark, data_dir, "caller_reviews"))
    assert (
        quality(
            max_scores_df.toDF(CALLER_COL, "fraud_score").join(labels_df, CALLER_COL)
        ).area_under_roc
        > 0.9
    )


def test_segments_explain_most_of_the_variance(spark):
    callers = records(learning.caller_segments(spark, get_sample_dir("sf0.01")))
    points = np.log1p([[caller[name] for name in FEATURES] for caller in callers])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([caller["segment"] for caller in callers])
    assert set(segments) == set(range(8))
    clusters = [points[segments == segment] for segment in range(8)]
    within_cluster_sse = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )
    assert within_cluster_sse <= 0.25 * (points**2).sum()


def test_saved_segmentation_assigns_identical_callers_to_same_segment(spark, tmp_path):
    calls = [
        call(0, "a"),
        call(0, "b"),
        call(None, "c", None, val_euro=-1.0),
        call(0, None),
    ]
    features_df = build_caller_features(create_df(spark, calls))
    segmentation = Segmentation.fit(features_df)
    segmentation.save(spark, str(tmp_path))
    segmented_df = Segmentation.load(spark, str(tmp_path)).assign(features_df)
    assert values(segmented_df, CALLER_COL, "segment", "spend") == [
        ("a", 1, 1.0),
        ("b", 1, 1.0),
        ("c", 0, 0.0),
    ]


def test_forecast_outperforms_previous_week_mean(spark):
    forecast = learning.hourly_traffic_forecast(
        spark, get_sample_dir("sf0.01")
    ).toArrow()
    with connect_duckdb(get_sample_dir("sf0.01")) as connection:
        connection.register("forecast", forecast)
        [(mismatch_count, forecast_error, baseline_error)] = connection.sql("""
            SELECT count(*) FILTER (actual <> actual_count), sum(abs(forecast_count - actual)),
                sum(abs(week / 7 - actual))
            FROM (
                SELECT f.*, count(*) FILTER (event_timestamp::DATE = hour_start::DATE) AS actual,
                    count(*) FILTER (hour_start::DATE - event_timestamp::DATE BETWEEN 1 AND 7)
                        AS week
                FROM forecast f LEFT JOIN call_records c
                    ON c.carrier_in = f.carrier_in AND hour(event_timestamp) = hour(hour_start)
                GROUP BY ALL
            )
            """).fetchall()
    assert mismatch_count == 0
    assert forecast_error < baseline_error


def test_forecast_ignores_past_spike_and_future_calls(spark):
    steady = [call(-DAY * n, carrier_in="A") for n in range(1, 8) for _ in range(4)]
    spike = burst(-DAY, range(500), carrier_in="A")
    future = burst(0, range(9), carrier_in="A") + [call(0, carrier_in="new")]
    edge_cases = [call(-30 * DAY, carrier_in="dormant"), call(-DAY), call(None)]
    forecast_df = forecast_hourly_calls(
        create_df(spark, steady + spike + future + edge_cases), T0.date()
    )
    assert values(forecast_df, "carrier_in") == ["A"] * 24 + ["dormant"] * 24
    nonzero_df = forecast_df.where("actual_count > 0 OR forecast_count != 0")
    assert values(nonzero_df, *nonzero_df.columns) == [("A", at(0), 9, 4.0)]


def test_hijacked_line_scores_higher_than_steady_high_volume_caller(spark):
    calls = [call(None), call(0, None), call(0, "refund", val_euro=-5.0)]
    for day in range(6):
        calls += [call(DAY * day, f"home{i}") for i in range(30)]
        calls += burst(DAY * day, range(40), "business")
        calls += burst(DAY * day, range(40 if day == 5 else 1), "hijacked")
    scores_df = score_anomalies(daily_profiles(create_df(spark, calls)))
    last_day_df = scores_df.where(col("call_day") == T0.date() + timedelta(5))
    hijacked, business, *residential = records(
        last_day_df.orderBy(desc("anomaly_score"))
    )
    assert (hijacked[CALLER_COL], business[CALLER_COL]) == ("hijacked", "business")
    assert hijacked["peer_score"] == business["peer_score"]
    assert business["own_score"] < 0.01 < 3 < hijacked["own_score"]
    assert all(row["anomaly_score"] < 0.01 for row in residential)
    assert set(values(scores_df.where("history_days = 0"), "own_score")) == {None}
