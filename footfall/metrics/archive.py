"""Downsampling of metrics for long-term storage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from footfall.functions.labels import format_labels
from footfall.functions.time import MINUTE, time_bucket_start, time_bucket
from footfall.maintenance.merge import upsert
from footfall.metrics.series import bucket_samples
from footfall.sources.table import Table, by_day

_KEY = ("metric", "label_text", "bucket_start")
_SCHEMA = """
    metric string, label_text string, bucket_start timestamp, samples bigint,
    min_value double, max_value double, mean_value double, last_value double
"""


def downsample(samples: DataFrame, bucket_size: timedelta = 5 * MINUTE) -> DataFrame:
    """Aggregate deduplicated samples to count, min, max, mean and last per series and bucket."""
    values = F.col("samples.value")
    total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
    return bucket_samples(samples, time_bucket("ts", bucket_size)).select(
        "metric",
        format_labels().alias("label_text"),
        time_bucket_start(F.col("cell"), bucket_size).alias("bucket_start"),
        F.size(values).cast("long").alias("samples"),
        F.array_min(values).alias("min_value"),
        F.array_max(values).alias("max_value"),
        (total / F.size(values)).alias("mean_value"),
        F.element_at(values, -1).alias("last_value"),
    )


def archive_table(spark: SparkSession, path: str) -> Table:
    """Get or create the table that stores the output of `downsample`."""
    schema = DataType.fromDDL(_SCHEMA)
    return Table.create(spark, path, schema, [by_day("day", "bucket_start")], _KEY)


def archive_samples(
    archive: Table, samples: DataFrame, bucket_size: timedelta = 5 * MINUTE
) -> None:
    """Downsample `samples` and upsert them into the archive. They must cover complete buckets."""
    upsert(archive, downsample(samples, bucket_size), _KEY)
