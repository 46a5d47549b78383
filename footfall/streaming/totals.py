"""Running totals: events per type, traffic in sliding windows, and hourly revenue.

Client clocks can be days behind or years ahead, so these streams use no watermark: a single
future-dated event would cause all others to be dropped as late. Time-based totals are stored in
their output tables instead, where old days need no processing until a late event updates them.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from footfall.analytics.reports import event_counts
from footfall.functions.money import sum_or_zero
from footfall.functions.time import (
    HOUR,
    MINUTE,
    floor_time,
    shift_time,
    to_whole_seconds,
)
from footfall.maintenance.merge import add_to_totals
from footfall.operators.events import parse_messages, parse_messages_by_type
from footfall.operators.joins import lookup
from footfall.schemas import CHECKOUT
from footfall.sources.scratch import cached
from footfall.sources.table import CommitMarker, Table, by_day
from footfall.streaming.runner import StreamRun, trim_history, users_for

_COUNTED_VERSION_KEY = "counted_to"


def event_count_table(spark: SparkSession, path: str) -> Table:
    """Get or create the output table for `start_event_counts`."""
    return Table.create(
        spark, path, DataType.fromDDL("event_type string, events bigint")
    )


def start_event_counts(
    events: DataFrame, counts: Table, run: StreamRun
) -> StreamingQuery:
    """Start a stream that maintains event counts per type, to confirm that data is flowing."""

    def process_batch(batch: DataFrame, mark: CommitMarker) -> None:
        # Each batch contains the complete counts, so overwriting on replay is idempotent.
        counts.overwrite(batch)
        trim_history(counts)

    return run.start(event_counts(events), process_batch, mode="complete")


def start_store_counts(
    source_table: Table, counts: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain counts like `start_event_counts`, for the lake or serving table during ingestion.

    Only parts committed since the last count are read, so failed writes are never counted. If any
    counted parts were replaced or removed, the whole table is recounted.
    """

    def refresh_counts(*_: object) -> None:
        latest_version = source_table.current()
        counted_parts = set(
            source_table.version(
                counts.current().marks.get(_COUNTED_VERSION_KEY, 0)
            ).parts
        )
        if counted_parts.issubset(latest_version.parts):
            combined_counts = counts.read().union(
                event_counts(
                    source_table.read(set(latest_version.parts) - counted_parts)
                )
            )
            totals = combined_counts.groupBy("event_type").agg(
                F.sum("events").alias("events")
            )
        else:
            totals = event_counts(source_table.read(latest_version.parts))
        counts.overwrite(
            totals, CommitMarker(_COUNTED_VERSION_KEY, latest_version.number)
        )
        trim_history(counts)

    commits = source_table.spark.readStream.text(
        source_table.versions.path, pathGlobFilter="*.json"
    )
    return run.start(commits, refresh_counts)


def traffic_table(spark: SparkSession, path: str) -> Table:
    """Get or create the output table for `start_sliding_traffic`."""
    schema = DataType.fromDDL(
        "window_start timestamp, country string, event_type string, events bigint, price_sum double"
    )
    return Table.create(
        spark, path, schema, [by_day("day", "window_start")], ["window_start"]
    )


def start_sliding_traffic(
    messages: DataFrame,
    read_users: Callable[[], DataFrame],
    traffic: Table,
    run: StreamRun,
    length: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Maintain event counts and price sums per sliding window, country and event type."""
    durations = [
        f"{to_whole_seconds(duration)} seconds" for duration in (length, slide)
    ]

    def aggregate_batch(batch: DataFrame, users: DataFrame) -> DataFrame:
        return (
            lookup(batch, users.select("user_id", "country"), ["user_id"], "left")
            .groupBy(F.window("event_time", *durations), "country", "event_type")
            .agg(F.count("*").alias("events"), F.sum("price").alias("price_sum"))
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )

    def process_batch(batch: DataFrame, mark: CommitMarker) -> None:
        with users_for(batch, read_users()) as users, cached(
            aggregate_batch(batch, users)
        ) as increments:
            add_to_totals(
                traffic, increments, ["window_start", "country", "event_type"], mark
            )
        trim_history(traffic)

    fields = ["user_id", "event_type", "event_time", "price"]
    return run.start(parse_messages(messages, fields).select(fields), process_batch)


def revenue_table(spark: SparkSession, path: str) -> Table:
    """Get or create the table of hourly totals for `start_hourly_revenue`."""
    schema = DataType.fromDDL(
        "hour_start timestamp, checkouts bigint, revenue double,"
        " late_checkouts bigint, late_revenue double"
    )
    return Table.create(
        spark, path, schema, [by_day("day", "hour_start")], ["hour_start"]
    )


def corrections_table(spark: SparkSession, path: str) -> Table:
    """Get or create the table of late checkouts for `start_hourly_revenue`."""
    schema = DataType.fromDDL(
        "topic_partition bigint, msg_offset bigint, msg_time timestamp, event_id string,"
        " user_id string, event_time timestamp, hour_start timestamp, price double"
    )
    return Table.create(
        spark, path, schema, [by_day("msg_date", "msg_time")], ["msg_time"]
    )


def start_hourly_revenue(
    messages: DataFrame,
    revenue: Table,
    corrections: Table,
    run: StreamRun,
    grace: timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Maintain hourly revenue totals, finalizing each hour `grace` after it ends.

    Checkouts sent after the grace period are aggregated separately and also appended to
    `corrections`. Lateness is based on the message's send time, not on processing time.
    """
    is_late = F.col("msg_time") >= shift_time("hour_start", HOUR + grace)

    def process_batch(batch: DataFrame, mark: CommitMarker) -> None:
        with cached(batch):
            corrections.append(batch.filter(is_late), mark)
            increments = batch.groupBy("hour_start").agg(
                F.count_if(~is_late).alias("checkouts"),
                sum_or_zero(F.when(~is_late, F.col("price"))).alias("revenue"),
                F.count_if(is_late).alias("late_checkouts"),
                sum_or_zero(F.when(is_late, F.col("price"))).alias("late_revenue"),
            )
            add_to_totals(revenue, increments, ["hour_start"], mark)
        trim_history(revenue)

    checkouts = (
        parse_messages_by_type(
            messages, CHECKOUT, ["event_id", "user_id", "event_time", "price"]
        )
        .filter(F.col("event_time").isNotNull())
        .withColumn("hour_start", floor_time("event_time", HOUR))
        .select(corrections.current().schema.names)
    )
    return run.start(checkouts, process_batch)
