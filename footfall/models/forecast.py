"""Week-ahead forecasting of hourly traffic per country.

Three estimates are blended: the same hour last week, its exponentially weighted mean over all past
weeks, and a smoothed profile that pools daily and weekly seasonality across countries. High-traffic
countries are best predicted by their own recent history and low-traffic ones by the profile, so
each size class uses the weights with the lowest error on the week before the forecast.
"""

from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import HOUR, time_bucket_start, time_bucket
from footfall.operators.bounds import EPOCH, get_slot_number, get_time_span
from footfall.operators.joins import lookup
from footfall.sources.scratch import materialize

WEEK_HOURS = 168

# Exponential decay factor: each past week's weight relative to the following week.
WEEKLY_DECAY = 0.75

# Weekly event count above which a country's own daily seasonality outweighs the global profile.
SEASONALITY_PRIOR_EVENTS = 1000

_ESTIMATES = ("last_week", "usual", "pattern")
_WEIGHT_STEPS = 5


def get_holdout_week_start(events: DataFrame) -> datetime:
    """Return the start of the 168-hour period that ends with the hour of the latest batch."""
    latest_hour = get_slot_number(get_time_span(events, "processed_at").newest, HOUR)
    return EPOCH + (latest_hour - WEEK_HOURS + 1) * HOUR


def _compute_base_estimates(hourly_counts: DataFrame, history_weeks: int) -> DataFrame:
    """Compute the three estimates and `known` count per hour of weeks 0 (forecast) and -1."""
    week = F.col("week")
    lag_weeks = week - F.floor(F.col("offset") / WEEK_HOURS)
    observed_weeks = F.greatest(week + history_weeks, F.lit(1))
    decay_weight = (
        WEEKLY_DECAY ** (lag_weeks - 1)
        * (1 - WEEKLY_DECAY)
        / (1 - WEEKLY_DECAY**observed_weeks)
    )

    def sum_known_if(condition: Column, weight: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col("known") * weight).otherwise(0))

    estimates = (
        hourly_counts.withColumn("week", F.explode(F.lit([-1, 0])))
        .groupBy("country", "week", F.pmod("offset", F.lit(WEEK_HOURS)).alias("hour"))
        .agg(
            sum_known_if(lag_weeks == 0).alias("known"),
            sum_known_if(lag_weeks == 1).alias("last_week"),
            sum_known_if(lag_weeks.between(1, observed_weeks), decay_weight).alias(
                "usual"
            ),
        )
        .withColumns({"day": F.floor(F.col("hour") / 24), "clock": F.col("hour") % 24})
    )
    estimates = materialize(estimates)
    with_totals = estimates
    for name, keys in (("all", []), ("all_day", ["day"]), ("all_clock", ["clock"])):
        totals = estimates.groupBy("week", *keys).agg(F.sum("usual").alias(name))
        with_totals = lookup(with_totals, totals, ["week", *keys])
    weekly_total = F.sum("usual").over(Window.partitionBy("country", "week"))
    hour_of_day_total = F.sum("usual").over(
        Window.partitionBy("country", "week", "clock")
    )
    global_profile = F.try_divide("all_clock", "all")
    daily_profile = (hour_of_day_total + SEASONALITY_PRIOR_EVENTS * global_profile) / (
        weekly_total + SEASONALITY_PRIOR_EVENTS
    )
    seasonal_estimate = F.coalesce(
        weekly_total * daily_profile * F.try_divide("all_day", "all"), F.lit(0.0)
    )
    return with_totals.withColumns(
        {"pattern": seasonal_estimate, "size_class": F.floor(F.log10(weekly_total + 1))}
    )


def _blend_estimates(weights: Column) -> Column:
    return sum(weights[i] * F.col(name) for i, name in enumerate(_ESTIMATES))


def _fit_blend_weights(validation_week: DataFrame) -> DataFrame:
    """Grid search for the blend weights with the lowest absolute error per size class.

    Weights sum to 1, so that blending does not bias a country's weekly total.
    """
    steps = range(_WEIGHT_STEPS + 1)
    grid = [
        f"array({', '.join(f'{step / _WEIGHT_STEPS}D' for step in weights)})"
        for weights in product(steps, repeat=len(_ESTIMATES))
        if sum(weights) == _WEIGHT_STEPS
    ]
    return (
        validation_week.withColumn(
            "weights", F.explode(F.expr(f"array({', '.join(grid)})"))
        )
        .groupBy("size_class", "weights")
        .agg(
            F.round(
                F.sum(F.abs(_blend_estimates(F.col("weights")) - F.col("known"))), 3
            ).alias("error")
        )
        .groupBy("size_class")
        .agg(F.min(F.struct("error", "weights"))["weights"].alias("weights"))
    )


def _count_hourly_events(events: DataFrame, week_start: datetime) -> DataFrame:
    """Count events by country and `offset` in hours from `week_start`.

    `events` counts all rows, and `known` only those processed before `week_start`. Only countries
    with known events are kept, each padded with a zero-count row for every hour of the week.
    """
    offset = time_bucket("event_time", HOUR) - get_slot_number(week_start, HOUR)
    is_known = F.col("processed_at") < week_start
    counts = materialize(
        events.groupBy("country", offset.alias("offset")).agg(
            F.count_if(is_known).alias("known"), F.count("*").alias("events")
        )
    )
    countries = counts.filter(F.col("known") > 0).select("country").distinct()
    hour_offsets = F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)))
    zero_counts = countries.select("country", hour_offsets, F.lit(0), F.lit(0))
    return lookup(counts, countries, ["country"], "left_semi", null_safe=True).union(
        zero_counts
    )


def forecast_traffic(events: DataFrame, week_start: datetime) -> DataFrame:
    """Forecast a week of hourly traffic per country from rows processed before `week_start`.

    `actual` and `week_before` are for evaluation and count all rows, regardless of processing time.
    """
    start_hour = get_slot_number(week_start, HOUR)
    earliest_hour = get_slot_number(get_time_span(events, "processed_at").oldest, HOUR)
    history_weeks = (start_hour - earliest_hour) // WEEK_HOURS
    hourly_counts = _count_hourly_events(events, week_start)
    estimates = materialize(_compute_base_estimates(hourly_counts, history_weeks))
    validation_week = estimates.filter((F.col("week") == -1) & F.lit(history_weeks > 1))
    weights = F.coalesce("weights", F.lit([0.0, 1.0, 0.0]))
    forecast = lookup(
        estimates.filter(F.col("week") == 0),
        _fit_blend_weights(validation_week),
        ["size_class"],
        "left",
    ).select("country", "hour", _blend_estimates(weights).alias("forecast"))

    def count_events_in_week(week: int) -> Column:
        in_week = F.floor(F.col("offset") / WEEK_HOURS) == week
        return F.sum(F.when(in_week, F.col("events")).otherwise(0))

    observed = hourly_counts.groupBy(
        "country", F.pmod("offset", F.lit(WEEK_HOURS)).alias("hour")
    ).agg(
        count_events_in_week(0).alias("actual"),
        count_events_in_week(-1).alias("week_before"),
    )
    hour_start = time_bucket_start(F.col("hour") + start_hour, HOUR).alias("hour_start")
    return lookup(forecast, observed, ["country", "hour"], null_safe=True).select(
        "country", hour_start, "actual", "week_before", "forecast"
    )
