"""Anomaly detection for sessions and containers, based on deviation from a fitted baseline."""

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import non_empty, extract_page
from footfall.functions.time import MINUTE, floor_time, seconds_between
from footfall.metrics.dashboard import compute_series_values
from footfall.metrics.series import (
    ALL_CONTAINERS,
    CPU_SECONDS,
    MEMORY_RSS,
    NETWORK_RECEIVED,
    NETWORK_SENT,
    filter_by_metrics,
)
from footfall.operators.joins import with_group_totals
from footfall.schemas import ADD_TO_CART, CHECKOUT, SEARCH
from footfall.sources.scratch import materialize

SESSION_FEATURES = (
    "events",
    "pages",
    "events_per_minute",
    "searches",
    "cart_additions",
    "checkouts",
)

# Added to each log feature's variance so a constant feature cannot make the covariance singular.
_VARIANCE_FLOOR = 0.05

# Maps each container signal to its metric and minimum meaningful change, in the signal's unit.
CONTAINER_SIGNALS = {
    "cpu_percent": (CPU_SECONDS, 1.0),
    "rss_bytes": (MEMORY_RSS, 1_000_000.0),
    "rx_per_second": (NETWORK_RECEIVED, 1000.0),
    "tx_per_second": (NETWORK_SENT, 1000.0),
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def _max_deviation(deviations: dict[str, Column]) -> Column:
    """Return the largest deviation as a struct of its `size` and `name`."""
    structs = (
        F.struct(v.alias("size"), F.lit(name).alias("name"))
        for name, v in deviations.items()
    )
    return F.greatest(*structs)


def build_session_features(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated events into per-session activity features."""
    duration_seconds = seconds_between(F.min("event_time"), F.max("event_time"))
    return (
        events.filter(non_empty("session_id"))
        .withColumn("page", extract_page())
        .select("session_id", "event_id", "user_id", "event_type", "event_time", "page")
        .distinct()
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("event_time").alias("started_at"),
            F.count("*").alias("events"),
            F.count_distinct("page").alias("pages"),
            (F.count("*") / F.greatest(duration_seconds / 60, F.lit(1))).alias(
                "events_per_minute"
            ),
            F.count_if(F.col("event_type") == SEARCH).alias("searches"),
            F.count_if(F.col("event_type") == ADD_TO_CART).alias("cart_additions"),
            F.count_if(F.col("event_type") == CHECKOUT).alias("checkouts"),
        )
    )


def _fit_gaussian(sessions: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and covariance of the log-transformed features in a single pass."""
    log_exprs = [f"log1p({name})" for name in SESSION_FEATURES]
    moments = [f"avg({x})" for x in log_exprs] + [
        f"avg({x} * {y})" for x in log_exprs for y in log_exprs
    ]
    values = np.array([value or 0.0 for value in sessions.selectExpr(*moments).first()])
    mean = values[: len(log_exprs)]
    second_moments = values[len(log_exprs) :].reshape(len(log_exprs), -1)
    return mean, second_moments - np.outer(mean, mean) + _VARIANCE_FLOOR * np.eye(
        len(log_exprs)
    )


def _centre_features(mean: np.ndarray) -> list[Column]:
    return [
        F.log1p(name) - float(centre) for name, centre in zip(SESSION_FEATURES, mean)
    ]


def _mahalanobis_distance(mean: np.ndarray, covariance: np.ndarray) -> Column:
    """Return the Mahalanobis distance of a session from a fitted distribution."""
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance))
    centred = _centre_features(mean)
    whitened = [
        sum(float(w) * value for w, value in zip(row, centred) if w)
        for row in whitening_matrix
    ]
    return F.sqrt(sum(component**2 for component in whitened))


def score_sessions(events: DataFrame, threshold: float = 4.5) -> DataFrame:
    """Return each session's features with an anomaly `score` and an `is_anomalous` flag.

    The score is the Mahalanobis distance from a Gaussian fitted to the sessions. The model is
    refitted without the first fit's outliers, so that heavy bot traffic does not skew the
    baseline. `main_feature` is the feature with the highest signed z-score.
    """
    sessions = materialize(build_session_features(events))
    inliers = sessions.filter(
        _mahalanobis_distance(*_fit_gaussian(sessions)) <= threshold
    )
    mean, covariance = _fit_gaussian(inliers)
    stddevs = np.sqrt(covariance.diagonal())
    z_scores = {
        n: x / float(s)
        for n, x, s in zip(SESSION_FEATURES, _centre_features(mean), stddevs)
    }
    return sessions.withColumn(
        "score", _mahalanobis_distance(mean, covariance)
    ).withColumns(
        {
            "is_anomalous": F.col("score") > threshold,
            "main_feature": _max_deviation(z_scores)["name"],
        }
    )


def score_containers(
    samples: DataFrame, period: timedelta = 5 * MINUTE, threshold: float = 5.0
) -> DataFrame:
    """Return container signals per period with an anomaly `score` and an `is_anomalous` flag.

    Each signal's baseline is its per-container median and interquartile range, which are robust
    to the incidents being detected. The score is the largest absolute robust z-score across
    signals, and `main_signal` is the signal that produced it.
    """
    container_keys = ["instance", "name"]
    metrics = [metric for metric, _ in CONTAINER_SIGNALS.values()]
    periods = materialize(
        ALL_CONTAINERS.choose(
            compute_series_values(filter_by_metrics(samples, *metrics))
        )
        .groupBy(*container_keys, "step_time")
        .agg(
            *[
                F.sum(F.when(F.col("metric") == metric, F.col("value"))).alias(signal)
                for signal, (metric, _) in CONTAINER_SIGNALS.items()
            ]
        )
        .groupBy(*container_keys, floor_time("step_time", period).alias("period_start"))
        .agg(*[F.avg(signal).alias(signal) for signal in CONTAINER_SIGNALS])
    )
    quartiles = [
        F.percentile_approx(signal, [0.25, 0.5, 0.75]).alias(f"usual_{signal}")
        for signal in CONTAINER_SIGNALS
    ]

    def robust_z_score(signal: str, min_scale: float) -> Column:
        q1, median, q3 = (F.col(f"usual_{signal}")[i] for i in range(3))
        scale = F.greatest(
            (q3 - q1) / _NORMAL_IQR, 0.05 * F.abs(median), F.lit(min_scale)
        )
        return F.abs(F.col(signal) - median) / scale

    max_deviation = _max_deviation(
        {
            s: robust_z_score(s, min_scale)
            for s, (_, min_scale) in CONTAINER_SIGNALS.items()
        }
    )
    return with_group_totals(periods, container_keys, *quartiles).select(
        *periods.columns,
        max_deviation["size"].alias("score"),
        (max_deviation["size"] > threshold).alias("is_anomalous"),
        max_deviation["name"].alias("main_signal"),
    )
