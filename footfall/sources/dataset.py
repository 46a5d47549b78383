"""Read tables by name from a data directory containing a live warehouse or its exports.

A name resolves to the export `<name>.parquet` first, then to `<name>`. The latter is a versioned
`Table` for the three entries in `STORES`, and a plain Parquet directory for all others.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.sources.files import Location
from footfall.sources.stores import ALL_TIME, STORES, TimeRange
from footfall.sources.table import Table, TableError
from footfall.sources.topic import stream_files

TABLES = {
    "topic_messages": schemas.MESSAGE,
    "outbox_events": schemas.PAYLOAD,
    "user_profiles": schemas.USER,
    "user_signups": schemas.SIGNUP,
    "profile_changes": schemas.PROFILE_CHANGE,
    "lake_events": schemas.LAKE_EVENT,
    "serving_events": schemas.SERVING_EVENT,
    "metric_samples": schemas.METRIC_SAMPLE,
}

# Parquet files up to this size usually have a single row group, which only one task can read.
_UNSPLITTABLE_BYTES = 64 << 20


def _find_plain_parquet(
    spark: SparkSession, data_dir: str, name: str
) -> Location | None:
    """Return the location of a plain Parquet table, or None if it is a versioned `Table`."""
    export, table_dir = (
        Location(spark, data_dir) / entry for entry in (f"{name}.parquet", name)
    )
    if export.exists():
        return export
    if not table_dir.exists():
        raise TableError(f"there is no table {name} in {data_dir}")
    return None if name in STORES else table_dir


def read_table(
    spark: SparkSession, data_dir: str, name: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Read a table from the dataset. For event tables, `during` optionally filters by event time.

    The schema is supplied explicitly, so no data files are opened for schema inference.
    """
    if location := _find_plain_parquet(spark, data_dir, name):
        df = spark.read.schema(TABLES[name]).parquet(location.path)
        return df if during == ALL_TIME else df.filter(during.holds())
    return during.read(Table(spark, f"{data_dir}/{name}")).select(*TABLES[name].names)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a plain Parquet table from the dataset as a stream."""
    location = _find_plain_parquet(spark, data_dir, name)
    if not location:
        raise TableError(f"only an export of {name} can be replayed as a stream")
    return stream_files(location, TABLES[name])


def read_messages_for_parsing(
    spark: SparkSession, data_dir: str, stream: bool = False
) -> DataFrame:
    """Read topic messages, repartitioning across all cores if the input is too small to split.

    Parsing a message costs several times as much as shuffling it.
    """
    messages = (stream_table if stream else read_table)(
        spark, data_dir, "topic_messages"
    )
    if (
        _find_plain_parquet(spark, data_dir, "topic_messages").size()
        > _UNSPLITTABLE_BYTES
    ):
        return messages
    return messages.repartition(spark.sparkContext.defaultParallelism, "msg_offset")
