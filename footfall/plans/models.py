"""Machine learning models trained on the dataset.

By default, predictive models hold out the last week and return its actuals alongside the
predictions. Pass the current time as `cutoff` or `week_start` to predict the coming week instead.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.models import anomalies, forecast, outcomes, recommendations, segments
from footfall.sources.dataset import read_table


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime | None = None,
    training_weeks: int = outcomes.TRAINING_WEEKS,
) -> DataFrame:
    """Predict each user's checkout probability for the week after the cutoff, alongside actuals."""
    events = read_table(spark, data_dir, "serving_events")
    cutoff = cutoff or outcomes.get_holdout_cutoff(events)
    return outcomes.purchase_propensity(events, cutoff, training_weeks)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime | None = None,
    training_weeks: int = outcomes.TRAINING_WEEKS,
) -> DataFrame:
    """Predict each user's churn risk for the week after the cutoff, alongside actuals."""
    events = read_table(spark, data_dir, "serving_events")
    return outcomes.churn_risk(
        events, cutoff or outcomes.get_holdout_cutoff(events), training_weeks
    )


def user_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Segment users by activity type and volume."""
    return segments.segment_users(read_table(spark, data_dir, "serving_events"), count)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None, count: int = 10
) -> DataFrame:
    """Recommend products for each user, training on activity up to the cutoff."""
    events = read_table(spark, data_dir, "serving_events")
    cutoff = cutoff or outcomes.get_holdout_cutoff(events)
    return recommendations.recommend_products(events, cutoff, count)


def traffic_forecast(
    spark: SparkSession, data_dir: str, week_start: datetime | None = None
) -> DataFrame:
    """Forecast one week of hourly event counts per country, alongside actuals."""
    events = read_table(spark, data_dir, "serving_events")
    return forecast.forecast_traffic(
        events, week_start or forecast.get_holdout_week_start(events)
    )


def session_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session for bot-like or abusive behaviour."""
    return anomalies.score_sessions(read_table(spark, data_dir, "lake_events"))


def container_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each container's five-minute windows against its CPU, memory and network baseline."""
    return anomalies.score_containers(read_table(spark, data_dir, "metric_samples"))
