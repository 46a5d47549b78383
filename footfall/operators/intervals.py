"""Gap-based merging of timestamps and time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import to_micros, micros_between, time_bucket


def merge_periods(
    periods: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    count_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's periods (`started_at`, `ended_at`) that are at most `max_gap` apart.

    `count_cols` are summed, and `period_number` numbers each key's merged periods from 1. Periods
    that start in the same time bucket of width `max_gap` always merge, so they are pre-aggregated
    before the shuffle. The window then sees at most one row per bucket, even for a hot key.
    """
    aggregates = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(name).alias(name) for name in count_cols],
    ]
    window = Window.partitionBy(*keys).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = micros_between(prev_max_end, "started_at") <= to_micros(max_gap)
    period_number = F.sum("_opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        periods.groupBy(*keys, time_bucket("started_at", max_gap).alias("_slot"))
        .agg(*aggregates)
        .withColumn("_opens", F.when(within_gap, 0).otherwise(1))
        .withColumn("period_number", period_number.cast("int"))
        .groupBy(*keys, "period_number")
        .agg(*aggregates)
    )
