"""Tests that models outperform simple baselines on holdout data without data leakage."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.functions.text import is_product_url, extract_page
from footfall.functions.time import HOUR, floor_time
from footfall.metrics.series import MEMORY_RSS
from footfall.models import anomalies, forecast, outcomes, recommendations, segments
from footfall.sources.dataset import read_table
from tests.builders import (
    at,
    create_lake_df,
    collect_sorted_rows,
    create_samples_df,
    make_metric_series,
    create_serving_df,
)


@pytest.fixture(scope="module")
def events(spark, large_dir):
    return read_table(spark, large_dir, "serving_events")


@pytest.fixture(scope="module")
def cutoff(events):
    return outcomes.get_holdout_cutoff(events)


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


@pytest.mark.parametrize("predict", [outcomes.purchase_propensity, outcomes.churn_risk])
def test_outcome_models_are_calibrated_and_beat_baseline_without_leakage(
    events, cutoff, predict
):
    def get_predictions(events_df):
        result_df = predict(events_df, cutoff).toDF(
            "user", "rule", "happened", "chance"
        )
        return result_df.sort("user").toPandas()

    predictions = get_predictions(events)
    baseline_auc = area_under_curve(predictions.rule, predictions.happened)
    assert area_under_curve(predictions.chance, predictions.happened) > baseline_auc
    assert predictions.chance.mean() == pytest.approx(
        predictions.happened.mean(), abs=0.05
    )
    train_only_predictions = get_predictions(
        events.where(F.col("processed_at") <= cutoff)
    )
    assert list(train_only_predictions.chance) == pytest.approx(
        list(predictions.chance), abs=1e-9
    )


def test_outcome_models_fall_back_to_a_constant(spark):
    events_df = create_serving_df(
        {"event_type": "checkout", "processed_at": at()},
        {"event_type": "checkout", "processed_at": at(days=7)},
        {"user_id": "bob", "processed_at": at(-90)},
        {"user_id": "newcomer", "processed_at": at(1)},
    )
    assert outcomes.get_holdout_cutoff(events_df) == at()
    assert collect_sorted_rows(outcomes.purchase_propensity(events_df, at())) == [
        ("ann", 1, True, 0.5),
        ("bob", 0, False, 0.5),
    ]
    assert collect_sorted_rows(outcomes.churn_risk(events_df, at())) == [
        ("ann", 0, False, 0.5),
        ("bob", 90, True, 0.5),
    ]


def test_segments_converge_with_lower_inertia_than_volume_quintiles(events):
    users = segments.segment_users(events).toPandas()
    counts = users[list(segments.ACTIVITY_COUNTS)].to_numpy()
    features = (np.log1p(counts) - np.log1p(counts).mean(axis=0)) / np.log1p(
        counts
    ).std(axis=0)
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segment = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segment == users.segment).mean() >= 0.98
    quintiles = np.array_split(features[counts.sum(axis=1).argsort()], 5)
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum() for quintile in quintiles
    )
    assert ((features - centroids[users.segment]) ** 2).sum() < baseline_inertia


def test_users_with_identical_activity_share_a_segment(spark):
    result_df = segments.segment_users(create_serving_df({}, {"user_id": "bob"}))
    assert (
        collect_sorted_rows(result_df, "page_views", "checkouts", "segment")
        == [(1, 0, 0)] * 2
    )


def test_recommendation_hit_rate_beats_popularity_baseline(events, cutoff):
    def get_products_by_user(condition):
        views_df = events.where(is_product_url() & condition).select(
            "user_id", extract_page().alias("page")
        )
        return views_df.toPandas().groupby("user_id").page.agg(set)

    is_train = F.col("processed_at") <= cutoff
    train = get_products_by_user(is_train)
    holdout = get_products_by_user(~is_train)
    popular_products = list(train.explode().value_counts().index)
    predictions = (
        recommendations.recommend_products(events, cutoff).sort("position").toPandas()
    )
    model_hits = baseline_hits = 0
    for user_id, user_rows in predictions.groupby("user_id"):
        recommended = set(user_rows["product"])
        relevant = holdout.get(user_id, set()) - train[user_id]
        assert (
            list(user_rows.position) == list(range(1, 11))
            and user_rows.score.is_monotonic_decreasing
        )
        assert len(recommended - train[user_id]) == 10
        model_hits += bool(relevant & recommended)
        baseline_hits += bool(
            relevant
            & set(
                [page for page in popular_products if page not in train[user_id]][:10]
            )
        )
    assert set(predictions.user_id) == set(train.index)
    assert model_hits > 1.5 * baseline_hits


@pytest.mark.parametrize("tile_side", [1, recommendations.TILE_SIZE])
def test_recommends_only_unviewed_products_from_training_data(spark, tile_side):
    events_df = create_serving_df(
        {"page_url": "/p/a?x"},
        {"page_url": "/p/b", "session_id": ""},
        {"page_url": "/p/a", "user_id": "bob", "session_id": "s2"},
        {"page_url": "/p/future", "processed_at": at(days=2)},
    )
    result_df = recommendations.recommend_products(
        events_df, at(days=1), tile_side=tile_side
    )
    assert collect_sorted_rows(result_df, "user_id", "position", "product") == [
        ("bob", 1, "/p/b")
    ]


def test_forecast_beats_previous_week_baseline_without_leakage(events):
    holdout_start = forecast.get_holdout_week_start(events)

    def run_forecast(events_df):
        return (
            forecast.forecast_traffic(events_df, holdout_start)
            .sort("country", "hour_start")
            .toPandas()
        )

    predictions = run_forecast(events)
    absolute_errors = (
        predictions[["forecast", "week_before"]]
        .sub(predictions.actual, axis=0)
        .abs()
        .sum()
    )
    assert absolute_errors.forecast < absolute_errors.week_before
    assert predictions.forecast.min() >= 0
    assert predictions.forecast.sum() == pytest.approx(
        predictions.actual.sum(), rel=0.1
    )
    train_only_predictions = run_forecast(
        events.where(F.col("processed_at") < holdout_start)
    )
    assert list(train_only_predictions.forecast) == pytest.approx(
        list(predictions.forecast)
    )


def test_forecast_weights_full_history_with_exponential_decay(spark):
    country_times = [("oldest", at(weeks=-20)), ("older", at(weeks=-10))]
    events_df = create_serving_df(
        *(
            {"country": country, "event_time": ts, "processed_at": ts}
            for country, ts in country_times
        )
    )
    estimates_df = forecast._compute_base_estimates(
        forecast._count_hourly_events(events_df, at()), history_weeks=20
    )
    estimate_by_country = dict(
        collect_sorted_rows(
            estimates_df.where("week = 0 AND hour = 0"), "country", "usual"
        )
    )
    assert (
        0
        < estimate_by_country["oldest"]
        == pytest.approx(estimate_by_country["older"] * forecast.WEEKLY_DECAY**10)
    )


def test_forecast_includes_every_hour_with_actual_counts(spark, odd_dir):
    events_df = read_table(spark, odd_dir, "serving_events")
    holdout_start = at(days=7)
    hourly_counts_df = events_df.groupBy(
        "country", floor_time("event_time", HOUR).alias("hour")
    ).count()
    actual_counts = {
        (country, hour): count
        for country, hour, count in collect_sorted_rows(hourly_counts_df)
    }
    countries = collect_sorted_rows(
        events_df.where(F.col("processed_at") < holdout_start)
        .select("country")
        .distinct()
    )
    expected = [
        (
            country,
            hour,
            actual_counts.get((country, hour), 0),
            actual_counts.get((country, hour - timedelta(7)), 0),
        )
        for (country,) in countries
        for hour in (holdout_start + offset * HOUR for offset in range(168))
    ]
    assert (
        collect_sorted_rows(
            forecast.forecast_traffic(events_df, holdout_start).drop("forecast")
        )
        == expected
    )


def test_injected_bot_session_has_highest_anomaly_score(spark, small_dir):
    bot_events = [
        {"session_id": "robot", "page_url": f"/p/{i}", "event_time": at(i / 10)}
        for i in range(400)
    ]
    scored_df = anomalies.score_sessions(
        read_table(spark, small_dir, "lake_events").union(create_lake_df(*bot_events))
    )
    sessions = scored_df.toPandas().sort_values("score", ascending=False)
    assert sessions.session_id.iloc[0] == "robot" and sessions.is_anomalous.iloc[0]
    assert sessions.score.notna().all() and sessions.is_anomalous.mean() < 0.02


def test_container_anomalies_use_per_container_baselines(spark):
    rng = random.Random(7)

    def make_memory_series(baseline_bytes, spike_bytes, name):
        rss_by_second = {
            second: spike_bytes if 3541 <= second <= 3840 else baseline_bytes
            for second in range(0, 7200, 10)
        }
        return make_metric_series(
            MEMORY_RSS,
            {
                second: rss * rng.uniform(0.97, 1.03)
                for second, rss in rss_by_second.items()
            },
            name=name,
        )

    scored_df = anomalies.score_containers(
        create_samples_df(
            make_memory_series(1e8, 9e8, "small"), make_memory_series(9e8, 9e8, "large")
        )
    )
    anomalous_rows = collect_sorted_rows(
        scored_df.where("is_anomalous"), "name", "period_start", "main_signal"
    )
    assert anomalous_rows == [("small", at(3600), "rss_bytes")]
