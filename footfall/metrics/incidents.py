"""Incident detection and analysis: outages, scrape gaps, restarts, memory pressure and load."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.labels import format_labels
from footfall.functions.time import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    seconds_between,
    time_bucket,
)
from footfall.metrics.series import (
    ALL_CONTAINERS,
    CPU_SECONDS,
    MEMORY_RSS,
    SCRAPE_SUCCEEDED,
    START_TIME,
    counter_increase,
    filter_by_metrics,
    pair_consecutive_samples,
    with_labels,
)
from footfall.operators.joins import lookup
from footfall.operators.ordered import (
    RunningAggregate,
    as_of_join,
    with_lag_or_lead,
    with_running_aggregates,
)
from footfall.sources.scratch import materialize

SCRAPE_INTERVAL = timedelta(seconds=10)


def compute_service_availability(samples: DataFrame) -> DataFrame:
    """Compute each service's scrape success rate, outage count and latest status.

    Consecutive failed scrapes count as one outage, regardless of duration.
    """
    scrapes = (
        filter_by_metrics(samples, SCRAPE_SUCCEEDED)
        .dropna()
        .select("labels", "ts", (F.col("value") == 0).alias("failed"))
        .distinct()
    )
    is_outage_start = F.col("failed") & ~F.col("failed_before").eqNullSafe(True)
    services = (
        with_lag_or_lead(scrapes, ["labels"], ["ts"], {"failed_before": "failed"})
        .groupBy("labels")
        .agg(
            F.count("*").alias("scrapes"),
            (F.count_if(~F.col("failed")) / F.count("*")).alias("availability"),
            F.count_if(is_outage_start).alias("outages"),
            F.max("ts").alias("last_scrape"),
            (~F.max_by("failed", "ts")).alias("is_up"),
        )
    )
    return with_labels(services, job="job", instance="instance").select(
        format_labels().alias("label_text"),
        "job",
        "instance",
        *services.drop("labels").columns
    )


def find_scrape_gaps(
    samples: DataFrame,
    gap_threshold: timedelta = timedelta(seconds=15),
    interval: timedelta = SCRAPE_INTERVAL,
) -> DataFrame:
    """Find gaps longer than `gap_threshold` in each series and estimate the `missed` scrapes."""
    gap_micros = micros_between("earlier.ts", "later.ts")
    return (
        pair_consecutive_samples(samples)
        .filter(gap_micros > to_micros(gap_threshold))
        .select(
            "metric",
            format_labels().alias("label_text"),
            F.col("earlier.ts").alias("gap_start"),
            F.col("later.ts").alias("gap_end"),
            seconds_between("earlier.ts", "later.ts").alias("gap_seconds"),
            (F.floor(gap_micros / to_micros(interval) + 0.5) - 1).alias("missed"),
        )
    )


def container_restarts(
    samples: DataFrame, look_back: timedelta = 5 * MINUTE
) -> DataFrame:
    """Detect restarts from start time increases, with the last prior RSS within `look_back`."""
    increase = F.col("later.value") - F.col("earlier.value")
    restarts = materialize(
        ALL_CONTAINERS.choose(
            pair_consecutive_samples(filter_by_metrics(samples, START_TIME)).filter(
                increase > 0
            )
        )
        .withColumns({"seen_at": F.col("later.ts"), "seconds_between_starts": increase})
        .select("labels", "name", "seen_at", "seconds_between_starts")
    )
    numbered_restarts = with_running_aggregates(
        restarts,
        ["labels"],
        ["seen_at"],
        {"restart_number": RunningAggregate(F.sum, F.lit(1))},
    )
    restarted_labels = restarts.select("labels").distinct()
    rss_samples = lookup(
        filter_by_metrics(samples, MEMORY_RSS).dropna(),
        restarted_labels,
        ["labels"],
        "left_semi",
    )
    sample = F.struct("ts", "value")
    joined = as_of_join(
        numbered_restarts,
        rss_samples,
        ["labels"],
        F.col("seen_at"),
        F.col("ts"),
        sample,
        strict=True,
    )
    is_recent = micros_between("matched.ts", "seen_at") <= to_micros(look_back)
    return joined.select(
        format_labels().alias("label_text"),
        "seen_at",
        "name",
        F.col("restart_number").cast("int"),
        "seconds_between_starts",
        F.when(is_recent, F.col("matched.value")).alias("rss_before"),
    )


def regress_cpu_on_traffic(samples: DataFrame, messages: DataFrame) -> DataFrame:
    """Fit an OLS regression of per-minute CPU seconds on message count for each container name."""
    cpu = (
        pair_consecutive_samples(filter_by_metrics(samples, CPU_SECONDS))
        .groupBy("labels", time_bucket("later.ts", MINUTE).alias("minute"))
        .agg(F.sum(counter_increase(F.col("earlier"), F.col("later"))).alias("cpu"))
        .transform(ALL_CONTAINERS.choose)
        .groupBy("name", "minute")
        .agg(F.sum("cpu").alias("cpu"))
    )
    traffic = messages.groupBy(time_bucket("msg_time", MINUTE).alias("minute")).agg(
        F.count("*").alias("traffic")
    )

    def variance(column: str) -> Column:
        return F.when(F.min(column) < F.max(column), F.var_pop(column))

    covariance = F.covar_pop("traffic", "cpu")
    slope = F.try_divide(covariance, variance("traffic"))
    correlation = F.try_divide(
        covariance, F.sqrt(variance("traffic") * variance("cpu"))
    )
    return (
        lookup(cpu, traffic, ["minute"], "left")
        .fillna(0, ["traffic"])
        .groupBy("name")
        .agg(
            F.count("*").alias("minutes"),
            slope.alias("slope"),
            (F.avg("cpu") - slope * F.avg("traffic")).alias("intercept"),
            correlation.alias("correlation"),
        )
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], window: WindowSpec, merge_condition: Column
) -> DataFrame:
    """Merge each run that satisfies `merge_condition` into the preceding run."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        runs.withColumn("opens", F.when(merge_condition, 0).otherwise(1))
        .withColumn("is_last", F.lead("started_at").over(window).isNull())
        .withColumn("run", F.sum("opens").over(cumulative_window))
        .groupBy(*keys, "run", "is_high")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.max("peak_bytes").alias("peak_bytes"),
            F.bool_or("is_last").alias("is_last"),
        )
    )


@dataclass(frozen=True)
class MemoryAlertRule:
    """An alert rule that fires when RSS stays above a `share` of the limit for `duration`.

    It is evaluated in two stages, within each hour and then across hours. This avoids sorting an
    entire series, and a late-arriving sample only requires its own hour to be reprocessed.
    """

    limit_bytes: int = 1 << 30
    share: float = 0.8
    duration: timedelta = MINUTE

    def hourly_runs(self, samples: DataFrame) -> DataFrame:
        """Group consecutive samples with the same `is_high` state into runs per series and hour.

        Keeps only each hour's first and last run, which may continue in another hour, and runs
        that trigger an alert on their own.
        """
        points = filter_by_metrics(samples, MEMORY_RSS).dropna().distinct()
        points = points.select(
            "labels",
            time_bucket("ts", HOUR).alias("hour"),
            (F.col("value") > self.limit_bytes * self.share).alias("is_high"),
            F.col("ts").alias("started_at"),
            F.col("ts").alias("ended_at"),
            F.col("value").alias("peak_bytes"),
        )
        window = Window.partitionBy("labels", "hour").orderBy("started_at")
        is_same_state = F.col("is_high") == F.lag("is_high").over(window)
        runs = _merge_adjacent_runs(points, ["labels", "hour"], window, is_same_state)
        should_keep = (F.col("run") == 1) | F.col("is_last") | self._is_alert()
        return runs.filter(should_keep).select(points.columns)

    def alerts(self, hourly_runs: DataFrame) -> DataFrame:
        """Return episodes that violate the rule, marked `ongoing` if no later sample exists."""
        window = Window.partitionBy("labels").orderBy("started_at")
        is_same_state = F.col("is_high") == F.lag("is_high").over(window)
        is_new_hour = F.col("hour") != F.lag("hour").over(window)
        episodes = _merge_adjacent_runs(
            hourly_runs, ["labels"], window, is_same_state & is_new_hour
        )
        return ALL_CONTAINERS.choose(episodes.filter(self._is_alert())).select(
            format_labels().alias("label_text"),
            "started_at",
            "name",
            "ended_at",
            "peak_bytes",
            F.col("is_last").alias("ongoing"),
        )

    def _is_alert(self) -> Column:
        meets_duration = micros_between("started_at", "ended_at") >= to_micros(
            self.duration
        )
        return F.col("is_high") & meets_duration
