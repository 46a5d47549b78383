"""Streaming memory alerts computed incrementally from metric samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from footfall.functions.labels import format_labels
from footfall.functions.time import HOUR, time_bucket
from footfall.maintenance.merge import replace_keys, read_rows_by_key
from footfall.metrics.incidents import MemoryAlertRule
from footfall.metrics.series import MEMORY_RSS, filter_by_metrics
from footfall.operators.joins import lookup
from footfall.schemas import METRIC_SAMPLE
from footfall.sources.scratch import materialized
from footfall.sources.stores import key_buckets
from footfall.sources.table import CommitMarker, PartitionColumn, Table
from footfall.streaming.runner import StreamRun, trim_history

_RUN_SCHEMA = """
    labels string, hour bigint, is_high boolean, started_at timestamp, ended_at timestamp,
    peak_bytes double
"""
_ALERT_SCHEMA = """
    label_text string, started_at timestamp, name string, ended_at timestamp, peak_bytes double,
    ongoing boolean
"""


def alert_table(spark: SparkSession, path: str) -> Table:
    """Get or create the output table for `start_memory_alerts`."""
    buckets = key_buckets(spark, "label_text")
    return Table.create(spark, path, DataType.fromDDL(_ALERT_SCHEMA), [buckets])


def start_memory_alerts(
    samples: DataFrame,
    alerts: Table,
    run: StreamRun,
    rule: MemoryAlertRule = MemoryAlertRule(),
) -> StreamingQuery:
    """Start a stream that tracks periods when containers stay near their memory limit.

    A late sample can extend or split an alert, so memory samples are stored in the checkpoint
    directory, partitioned by hour. Each batch appends its samples, recomputes the runs for the
    affected (series, hour) pairs, and rebuilds the alerts for those series only.
    """
    spark = samples.sparkSession
    hour_partition = PartitionColumn(
        "hour_number", "bigint", "floor(unix_seconds(ts) / 3600)"
    )
    sample_history = Table.create(
        spark, f"{run.checkpoint}/samples", METRIC_SAMPLE, [hour_partition]
    )
    buckets = [key_buckets(spark, "labels")]
    runs = Table.create(
        spark, f"{run.checkpoint}/runs", DataType.fromDDL(_RUN_SCHEMA), buckets
    )

    def process_batch(batch: DataFrame, mark: CommitMarker) -> None:
        if alerts.has(mark) or not (hours := sample_history.partitions_of(batch)):
            return
        sample_history.append(batch, mark)
        hour = time_bucket("ts", HOUR).alias("hour")
        key_columns = ["labels", "hour"]
        with materialized(batch.select("labels", hour).distinct()) as affected_keys:
            candidate_samples = sample_history.read(
                sample_history.parts_in(hours)
            ).select("*", hour)
            updated_runs = rule.hourly_runs(
                lookup(candidate_samples, affected_keys, key_columns, "left_semi")
            )
            replace_keys(runs, affected_keys, updated_runs, key_columns, mark)
            affected_series = affected_keys.select(
                format_labels().alias("label_text")
            ).distinct()
            updated_alerts = rule.alerts(
                read_rows_by_key(runs, affected_keys, "labels")
            )
            replace_keys(alerts, affected_series, updated_alerts, ["label_text"], mark)
        trim_history(runs, alerts)

    return run.start(
        filter_by_metrics(samples, MEMORY_RSS).filter(F.col("value").isNotNull()),
        process_batch,
    )
