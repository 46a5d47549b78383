"""The daily summary table that dashboards read instead of the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from footfall.schemas import struct_of
from footfall.sources.table import CommitMarker, PartitionColumn, Table

_SUMMARISED_VERSION_KEY = "summarised_version"


def summary_table(spark: SparkSession, path: str) -> Table:
    """Get or create the table that stores the output of `build_daily_summary`."""
    schema = struct_of(
        event_date=DateType(),
        event_type=StringType(),
        country=StringType(),
        events=LongType(),
        users=LongType(),
        price_sum=DoubleType(),
    )
    return Table.create(
        spark, path, schema, [PartitionColumn("day", "date", "event_date")]
    )


def build_daily_summary(lake_df: DataFrame) -> DataFrame:
    """Count events and distinct users and sum prices per `event_date`, event type and country."""
    return lake_df.groupBy("event_date", "event_type", "country").agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.sum("price").alias("price_sum"),
    )


def refresh_summary(summary: Table, lake: Table) -> int:
    """Incrementally refresh the summary from the lake and return the number of days recomputed.

    Distinct user counts are not additive, so each day whose folders changed since the last refresh
    is recomputed in full. Other days are left as is. Comparing folders detects every write,
    regardless of row timestamps. The results and the commit marker are committed atomically.
    """
    current = lake.current()
    summarised = lake.version(summary.current().marks.get(_SUMMARISED_VERSION_KEY, 0))
    changed_days = {
        part.partition[:1] for part in set(current.parts) ^ set(summarised.parts)
    }
    lake_df = lake.scan(
        [part for part in current.parts if part.partition[:1] in changed_days]
    )
    marker = CommitMarker(_SUMMARISED_VERSION_KEY, current.number)
    summary.replace(
        summary.parts_in(changed_days), build_daily_summary(lake_df), "refresh", marker
    )
    return len(changed_days)
