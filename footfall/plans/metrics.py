"""Container monitoring."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.labels import format_labels
from footfall.metrics import archive, dashboard, incidents, series
from footfall.metrics.series import DASHBOARD_RANGE, ContainerSelector
from footfall.sources.dataset import read_table
from footfall.sources.scratch import scratch_folder


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def container_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    host: str = ".*",
    container: str = ".*",
    time_range: timedelta = DASHBOARD_RANGE,
    end: datetime | None = None,
) -> DataFrame:
    """Compute the legend values (mean and max) for each series in the five dashboard graphs."""
    return dashboard.graph_legends(
        _read_samples(spark, data_dir),
        ContainerSelector(host, container),
        time_range,
        end=end,
    )


def container_dashboard_lines(
    spark: SparkSession,
    data_dir: str,
    host: str = ".*",
    container: str = ".*",
    time_range: timedelta = DASHBOARD_RANGE,
    end: datetime | None = None,
) -> DataFrame:
    """Return the data points for each series in the five dashboard graphs."""
    return dashboard.graph_lines(
        _read_samples(spark, data_dir),
        ContainerSelector(host, container),
        time_range,
        end=end,
    )


def metric_select(
    spark: SparkSession,
    data_dir: str,
    metric: str = "container_memory_.*",
    host: str = ".*",
    container: str = "edge_.*|broker_.*|cache",
    time_range: timedelta = DASHBOARD_RANGE,
) -> DataFrame:
    """Select recent samples matching the metric, host and container regexes."""
    selector = ContainerSelector(host, container)
    return series.select_samples(
        _read_samples(spark, data_dir), metric, selector, time_range
    )


def metric_counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's per-second rate over a five-minute window, at one-minute steps."""
    counters = _read_samples(spark, data_dir).filter(F.col("metric").endswith("_total"))
    return series.compute_counter_rates(counters).select(
        "metric", format_labels().alias("label_text"), "step_time", "samples", "rate"
    )


def metric_cpu_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU usage as a percentage of one core, per container name and minute."""
    return dashboard.cpu_percent(_read_samples(spark, data_dir))


def metric_memory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resident and cached memory in bytes, per container name and minute."""
    return dashboard.memory_usage(_read_samples(spark, data_dir))


def metric_network_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bytes received and sent per second, per container name and minute."""
    return dashboard.network_traffic(_read_samples(spark, data_dir))


def metric_uptime_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List running containers with their labels and uptime in days."""
    return dashboard.uptime_table(_read_samples(spark, data_dir))


def metric_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the host and container options for the dashboard filters."""
    return dashboard.get_filter_options(_read_samples(spark, data_dir))


def metric_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to five-minute aggregates, then write and return them."""
    table = archive.archive_table(spark, scratch_folder(spark, "plan"))
    archive.archive_samples(table, _read_samples(spark, data_dir))
    return table.read()


def metric_scrape_gaps(
    spark: SparkSession, data_dir: str, longer_than: timedelta = timedelta(seconds=15)
) -> DataFrame:
    """Find scrape gaps: periods in which a series has no samples."""
    return incidents.find_scrape_gaps(_read_samples(spark, data_dir), longer_than)


def service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the availability and current status of each monitored service."""
    return incidents.compute_service_availability(_read_samples(spark, data_dir))


def container_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find container restarts and the memory usage just before each one."""
    return incidents.container_restarts(_read_samples(spark, data_dir))


def traffic_cpu_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each container's CPU usage on incoming message volume."""
    messages = read_table(spark, data_dir, "topic_messages")
    return incidents.regress_cpu_on_traffic(_read_samples(spark, data_dir), messages)
