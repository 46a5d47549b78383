"""Selection of metric series and their evaluation at fixed time steps.

A series is a metric with one set of labels. Its samples are first grouped into short time buckets
called cells. This deduplicates them and shuffles the long label string once per cell instead of
once per sample. All downstream operations work on cells.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.labels import format_labels, matches
from footfall.functions.time import (
    HOUR,
    MINUTE,
    to_micros,
    time_bucket_start,
    time_bucket,
)
from footfall.operators.bounds import get_time_span

CPU_SECONDS = "container_cpu_usage_seconds_total"
NETWORK_RECEIVED = "container_network_receive_bytes_total"
NETWORK_SENT = "container_network_transmit_bytes_total"
MEMORY_RSS = "container_memory_rss"
MEMORY_CACHE = "container_memory_cache"
START_TIME = "container_start_time_seconds"
SCRAPE_SUCCEEDED = "up"

SERIES_KEY = ("metric", "labels")
DASHBOARD_RANGE = 6 * HOUR

# A series is evaluated in independent blocks of this many steps.
_BLOCK_STEPS = 120


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Extract labels into columns, specified as column=label. Missing labels become null."""
    return df.select("*", F.json_tuple("labels", *labels.values()).alias(*labels))


@dataclass(frozen=True)
class ContainerSelector:
    """A filter that selects named containers by host and name regular expressions."""

    host: str = ".*"
    name: str = ".*"

    def choose(self, df: DataFrame) -> DataFrame:
        """Filter to the selected containers and add their `instance` and `name` columns."""
        is_selected = matches("instance", self.host) & matches("name", self.name)
        labelled = with_labels(df, instance="instance", name="name")
        return labelled.filter(is_selected & (F.col("name") != ""))

    def narrow(self, samples: DataFrame) -> DataFrame:
        """Prefilter samples to the selected containers to reduce downstream work.

        Skipped when all containers are selected, as parsing every label costs more than it saves.
        """
        return (
            samples
            if self == ContainerSelector()
            else self.choose(samples).select(samples.columns)
        )


ALL_CONTAINERS = ContainerSelector()


@dataclass(frozen=True)
class TimeGrid:
    """Evaluation times at every multiple t of `step`, each with the window [t - `look_back`, t]."""

    step: timedelta = MINUTE
    look_back: timedelta = 5 * MINUTE

    def __post_init__(self) -> None:
        if self.look_back < self.step or self.look_back % self.step:
            raise ValueError("the look-back must be a whole number of steps")

    def cell(self) -> Column:
        """Return a sample's cell index: 2n exactly on step n, 2n + 1 between steps n and n + 1.

        Both window bounds are inclusive, so every window consists of whole cells.
        """
        is_between_steps = F.pmod(F.unix_micros("ts"), F.lit(to_micros(self.step))) > 0
        return (2 * time_bucket("ts", self.step) + is_between_steps.cast("int")).alias(
            "cell"
        )

    def into_blocks(self, cells: DataFrame) -> DataFrame:
        """Explode each cell into one row per `block` whose windows contain it (usually one)."""
        blocks = F.sequence(
            *[F.floor(step / _BLOCK_STEPS) for step in self._steps_seeing()]
        )
        return cells.withColumn("block", F.explode(blocks)).repartition(
            *SERIES_KEY, "block"
        )

    def into_steps(self, cells: DataFrame) -> DataFrame:
        """Explode each cell into one row per `step_time` in its block whose window contains it."""
        first_step, last_step = self._steps_seeing()
        block_start = F.col("block") * _BLOCK_STEPS
        steps = F.sequence(
            F.greatest(first_step, block_start),
            F.least(last_step, block_start + _BLOCK_STEPS - 1),
        )
        exploded = cells.withColumn("step", F.explode(steps))
        return exploded.withColumn(
            "step_time", time_bucket_start(F.col("step"), self.step)
        )

    def _steps_seeing(self) -> tuple[Column, Column]:
        last_step = F.shiftright("cell", 1) + self.look_back // self.step
        return F.shiftright(F.col("cell") + 1, 1), last_step


MINUTE_GRID = TimeGrid()


def filter_by_metrics(samples: DataFrame, *metrics: str) -> DataFrame:
    """Filter samples to the given metrics."""
    return samples.filter(F.col("metric").isin(*metrics))


def bucket_samples(samples: DataFrame, cell: Column) -> DataFrame:
    """Collect sorted, distinct, non-null `samples` (`ts`, `value`) per series and `cell`."""
    return (
        samples.filter(F.col("value").isNotNull())
        # This aggregation sorts by its keys, and cell indexes compare much faster than label strings.
        .groupBy(cell.alias("cell"), *SERIES_KEY).agg(
            F.sort_array(F.collect_set(F.struct("ts", "value"))).alias("samples")
        )
    )


def _adjacent_pairs(samples: Column) -> Column:
    """Return the (`earlier`, `later`) pairs of adjacent samples in a sorted array."""
    pair_count = F.size(samples) - 1
    return F.arrays_zip(
        F.slice(samples, 1, pair_count).alias("earlier"),
        F.slice(samples, 2, pair_count).alias("later"),
    )


def pair_consecutive_samples(samples: DataFrame) -> DataFrame:
    """Return one (`earlier`, `later`) row per pair of consecutive non-null samples in a series.

    Pairs that cross a cell boundary come from a lag window over one small row per cell, so no task
    holds all the samples of a series.
    """
    cells = bucket_samples(samples, time_bucket("ts", 5 * MINUTE))
    within_cell_pairs = cells.select(
        *SERIES_KEY, F.inline(_adjacent_pairs(F.col("samples")))
    )
    window = Window.partitionBy(*SERIES_KEY).orderBy("cell")
    boundary_pairs = cells.select(
        *SERIES_KEY,
        F.lag(F.element_at("samples", -1)).over(window).alias("earlier"),
        F.element_at("samples", 1).alias("later"),
    )
    return within_cell_pairs.unionByName(
        boundary_pairs.filter(F.col("earlier").isNotNull())
    )


def counter_increase(earlier: Column, later: Column) -> Column:
    """Return a counter's increase between two samples, treating a decrease as a reset to zero."""
    before, after = earlier["value"], later["value"]
    return F.when(after < before, after).otherwise(after - before)


def _extrapolated_rate(look_back: timedelta) -> Column:
    """Return the per-second rate, extrapolated from the first and last samples to the window bounds.

    Extrapolation reaches a bound that is within 1.1 mean sample intervals; otherwise the series is
    assumed to start or end half an interval beyond its samples. Backward extrapolation stops
    where the counter would become negative.
    """
    first_ts, last_ts, window_end = (
        F.unix_micros(name) for name in ("first_ts", "last_ts", "step_time")
    )
    span = last_ts - first_ts
    interval_count = F.col("samples") - 1
    increase = F.col("rise")

    def extrapolate(distance: Column) -> Column:
        return F.when(10 * distance * interval_count < 11 * span, distance).otherwise(
            span / interval_count / 2
        )

    time_to_zero = F.when(
        (increase > 0) & (F.col("first_value") >= 0),
        span * F.col("first_value") / increase,
    )
    time_to_start = F.least(
        extrapolate(first_ts - (window_end - to_micros(look_back))), time_to_zero
    )
    return (
        increase
        * (span + time_to_start + extrapolate(window_end - last_ts))
        / span
        / look_back.total_seconds()
    )


def compute_counter_rates(
    samples: DataFrame, grid: TimeGrid = MINUTE_GRID
) -> DataFrame:
    """Compute each series' per-second `rate` at every step whose window has two or more samples."""
    cell_increase = F.aggregate(
        _adjacent_pairs(F.col("samples")),
        F.lit(0.0),
        lambda acc, pair: acc + counter_increase(pair["earlier"], pair["later"]),
    )
    cells = bucket_samples(samples, grid.cell()).select(
        *SERIES_KEY,
        "cell",
        F.size("samples").alias("samples"),
        F.element_at("samples", 1).alias("first"),
        F.element_at("samples", -1).alias("last"),
        cell_increase.alias("rise"),
    )
    window = Window.partitionBy(*SERIES_KEY, "block").orderBy("cell")
    cells_with_lag = grid.into_blocks(cells).withColumn(
        "before", F.lag("last").over(window)
    )
    look_back_start = F.unix_micros("step_time") - to_micros(grid.look_back)
    boundary_increase = F.when(
        F.unix_micros("before.ts") >= look_back_start,
        counter_increase(F.col("before"), F.col("first")),
    )
    return (
        grid.into_steps(cells_with_lag)
        .groupBy(*SERIES_KEY, "block", "step_time")
        .agg(
            F.sum("samples").alias("samples"),
            F.min("first.ts").alias("first_ts"),
            F.min_by("first.value", "cell").alias("first_value"),
            F.max("last.ts").alias("last_ts"),
            F.sum(F.col("rise") + boundary_increase.otherwise(0.0)).alias("rise"),
        )
        .filter(F.col("samples") >= 2)
        .select(
            *SERIES_KEY,
            "step_time",
            "samples",
            _extrapolated_rate(grid.look_back).alias("rate"),
        )
    )


def compute_gauge_values(samples: DataFrame, grid: TimeGrid = MINUTE_GRID) -> DataFrame:
    """Return each series' latest `value` per step, omitting steps where it is null (stale)."""
    cells = samples.groupBy(*SERIES_KEY, grid.cell()).agg(
        F.max_by("value", "ts").alias("value")
    )
    return (
        grid.into_steps(grid.into_blocks(cells))
        .groupBy(*SERIES_KEY, "block", "step_time")
        .agg(F.max_by("value", "cell").alias("value"))
        .filter(F.col("value").isNotNull())
        .drop("block")
    )


def select_samples(
    samples: DataFrame,
    metric: str = ".*",
    containers: ContainerSelector = ALL_CONTAINERS,
    time_range: timedelta = DASHBOARD_RANGE,
) -> DataFrame:
    """Return distinct non-null samples for matching metrics and containers in the latest range."""
    latest_ts = get_time_span(samples, "ts").newest
    recent_samples = samples.filter(
        (F.col("ts") >= latest_ts - time_range) & F.col("value").isNotNull()
    )
    selected_samples = containers.choose(
        recent_samples.filter(matches("metric", metric))
    )
    return (
        containers.choose(
            bucket_samples(selected_samples, time_bucket("ts", 5 * MINUTE))
        )
        .withColumn("label_text", format_labels())
        .select("*", F.inline("samples"))
        .select("metric", "label_text", "ts", "instance", "name", "value")
    )
