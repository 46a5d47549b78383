"""Queries for the container dashboard's graphs, legends, uptime table and filter options."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import DAY
from footfall.metrics.series import (
    ALL_CONTAINERS,
    CPU_SECONDS,
    DASHBOARD_RANGE,
    MEMORY_CACHE,
    MEMORY_RSS,
    MINUTE_GRID,
    NETWORK_RECEIVED,
    NETWORK_SENT,
    START_TIME,
    ContainerSelector,
    TimeGrid,
    compute_counter_rates,
    compute_gauge_values,
    filter_by_metrics,
    with_labels,
)
from footfall.operators.bounds import EPOCH, get_slot_number, get_time_span

# Maps the uptime table's descriptive columns to their source labels.
UPTIME_LABELS = {
    "registry_image": "image",
    "label": "container_label_com_docker_compose_project",
    "service": "container_label_com_docker_compose_service",
    "working_dir": "container_label_com_docker_compose_project_working_dir",
}


def _sum_metric(metric: str, column: str) -> Column:
    return F.sum(F.when(F.col("metric") == metric, F.col(column)))


def cpu_percent(
    samples: DataFrame,
    containers: ContainerSelector = ALL_CONTAINERS,
    grid: TimeGrid = MINUTE_GRID,
) -> DataFrame:
    """Compute total CPU usage per container name and step, as a percentage of one core."""
    counters = containers.narrow(filter_by_metrics(samples, CPU_SECONDS))
    return (
        containers.choose(compute_counter_rates(counters, grid))
        .groupBy("name", "step_time")
        .agg(F.count("*").alias("series"), (100 * F.sum("rate")).alias("cpu_percent"))
    )


def memory_usage(
    samples: DataFrame,
    containers: ContainerSelector = ALL_CONTAINERS,
    grid: TimeGrid = MINUTE_GRID,
) -> DataFrame:
    """Compute resident and cached memory in bytes per container name and step."""
    gauges = containers.narrow(filter_by_metrics(samples, MEMORY_RSS, MEMORY_CACHE))
    return (
        containers.choose(compute_gauge_values(gauges, grid))
        .groupBy("name", "step_time")
        .agg(
            _sum_metric(MEMORY_RSS, "value").alias("rss_bytes"),
            _sum_metric(MEMORY_CACHE, "value").alias("cache_bytes"),
        )
    )


def network_traffic(
    samples: DataFrame,
    containers: ContainerSelector = ALL_CONTAINERS,
    grid: TimeGrid = MINUTE_GRID,
) -> DataFrame:
    """Compute bytes received and sent per second for each container name and step."""
    counters = containers.narrow(
        filter_by_metrics(samples, NETWORK_RECEIVED, NETWORK_SENT)
    )
    return (
        containers.choose(compute_counter_rates(counters, grid))
        .groupBy("name", "step_time")
        .agg(
            _sum_metric(NETWORK_RECEIVED, "rate").alias("rx_per_second"),
            _sum_metric(NETWORK_SENT, "rate").alias("tx_per_second"),
        )
    )


def compute_series_values(
    samples: DataFrame, grid: TimeGrid = MINUTE_GRID
) -> DataFrame:
    """Compute each CPU, network and memory series' `value` at every step, in display units."""
    counters = filter_by_metrics(samples, CPU_SECONDS, NETWORK_RECEIVED, NETWORK_SENT)
    scale = F.when(F.col("metric") == CPU_SECONDS, 100).otherwise(1)
    rates = compute_counter_rates(counters, grid).withColumn(
        "value", F.col("rate") * scale
    )
    gauges = compute_gauge_values(
        filter_by_metrics(samples, MEMORY_RSS, MEMORY_CACHE), grid
    )
    return gauges.unionByName(rates.select(gauges.columns))


def graph_lines(
    samples: DataFrame,
    containers: ContainerSelector = ALL_CONTAINERS,
    time_range: timedelta = DASHBOARD_RANGE,
    grid: TimeGrid = MINUTE_GRID,
    end: datetime | None = None,
) -> DataFrame:
    """Return the data points of all five graphs over `time_range`, up to `end` floored to a step.

    If `end` is omitted, all samples are scanned to find the latest timestamp.
    """
    range_end = (
        EPOCH
        + get_slot_number(end or get_time_span(samples, "ts").newest, grid.step)
        * grid.step
    )
    range_start = range_end - time_range
    in_range = containers.narrow(
        samples.filter(F.col("ts").between(range_start - grid.look_back, range_end))
    )
    series_values = compute_series_values(in_range, grid).filter(
        F.col("step_time").between(range_start, range_end)
    )
    return (
        containers.choose(series_values)
        .groupBy("metric", "name", "step_time")
        .agg(F.sum("value").alias("value"))
    )


def graph_legends(
    samples: DataFrame,
    containers: ContainerSelector = ALL_CONTAINERS,
    time_range: timedelta = DASHBOARD_RANGE,
    grid: TimeGrid = MINUTE_GRID,
    end: datetime | None = None,
) -> DataFrame:
    """Compute the mean and maximum of each line returned by `graph_lines`.

    Missing points count as zero in CPU and memory graphs and are excluded in network graphs.
    """
    step_count = time_range // grid.step + 1
    allows_gaps = F.col("metric").isin(NETWORK_RECEIVED, NETWORK_SENT)
    point_count = F.when(allows_gaps, F.count("*")).otherwise(step_count)
    return (
        graph_lines(samples, containers, time_range, grid, end)
        .groupBy("metric", "name")
        .agg(
            (F.sum("value") / point_count).alias("mean_value"),
            F.greatest(F.max("value"), F.when(F.count("*") < point_count, 0.0)).alias(
                "max_value"
            ),
        )
    )


def uptime_table(
    samples: DataFrame,
    containers: ContainerSelector = ALL_CONTAINERS,
    grid: TimeGrid = MINUTE_GRID,
    end: datetime | None = None,
) -> DataFrame:
    """Compute uptime in days for containers running at `end` (default: the latest sample time)."""
    as_of = end or get_time_span(samples, "ts").newest
    running = (
        filter_by_metrics(samples, START_TIME)
        .filter(F.col("ts").between(as_of - grid.look_back, as_of))
        .groupBy("labels")
        .agg(F.max_by("value", "ts").alias("started"))
        .filter(F.col("started").isNotNull())
    )
    uptime_days = (as_of.timestamp() - F.col("started")) / DAY.total_seconds()
    return with_labels(containers.choose(running), **UPTIME_LABELS).select(
        "name", "instance", *UPTIME_LABELS, uptime_days.alias("running_days")
    )


def get_filter_options(samples: DataFrame) -> DataFrame:
    """Return the hosts that report container metrics and the named containers on each host."""
    label_sets = (
        samples.filter(F.col("metric").startswith("container"))
        .select("labels")
        .distinct()
    )
    options = F.array(F.lit(None), F.nullif(F.col("name"), F.lit("")))
    filter_type = F.when(F.col("container").isNull(), "host").otherwise("container")
    return (
        with_labels(label_sets, host="instance", name="name")
        .filter(F.col("host") != "")
        .select("host", F.explode(options).alias("container"))
        .distinct()
        .select(filter_type.alias("picker"), "host", "container")
    )
