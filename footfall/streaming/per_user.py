"""Streaming updates to per-user tables: profiles, sessions and funnel stages.

Arbitrarily late events can change these tables, which Spark's session windows and timeouts cannot
express. Instead, each batch is merged with its users' existing rows using regular joins and
aggregations. The tables are hash-partitioned by user, and each batch reads and rewrites only the
affected partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from footfall.analytics.funnels import steps_reached
from footfall.analytics.sessions import (
    SESSION_COUNTS,
    SESSION_GAP,
    single_event_sessions,
)
from footfall.functions.time import DAY, shift_time, time_bucket, utc_day_sql
from footfall.maintenance.merge import replace_keys, read_rows_by_key
from footfall.maintenance.users import applied_changes_table, apply_changes
from footfall.operators.events import parse_messages
from footfall.operators.intervals import merge_periods
from footfall.operators.joins import lookup
from footfall.schemas import FUNNEL_STEPS
from footfall.sources.scratch import cached, materialized
from footfall.sources.stores import key_buckets
from footfall.sources.table import CommitMarker, Part, PartitionColumn, Table
from footfall.streaming.runner import StreamRun, trim_history

_ACTIVITY_COLUMNS = ("user_id", "event_type", "event_time")
_STEP_TIME_COLUMNS = ("viewed_at", "carted_at", "bought_at")


def _parse_activity(messages: DataFrame) -> DataFrame:
    events = parse_messages(messages, _ACTIVITY_COLUMNS).select(*_ACTIVITY_COLUMNS)
    return events.dropna(subset=["user_id", "event_time"])


def start_change_feed(
    changes: DataFrame, users: Table, run: StreamRun
) -> StreamingQuery:
    """Start a stream that applies each change feed batch to the user table."""
    applied_changes = applied_changes_table(users)

    def process_batch(batch: DataFrame, mark: CommitMarker) -> None:
        apply_changes(users, batch, mark)
        trim_history(users, applied_changes)

    return run.start(changes, process_batch)


def session_table(spark: SparkSession, path: str) -> Table:
    """Get or create the output table for `start_sessions`.

    The table is partitioned by session start day and end day (as epoch days) and by user bucket,
    so partition values alone identify the sessions a batch might affect.
    """
    schema = DataType.fromDDL(
        "user_id string, started_at timestamp, ended_at timestamp,"
        " events bigint, page_views bigint, checkouts bigint"
    )
    day_columns = [
        PartitionColumn("first_day", "int", f"unix_date({utc_day_sql('started_at')})"),
        PartitionColumn("last_day", "int", f"unix_date({utc_day_sql('ended_at')})"),
    ]
    partition_columns = [*day_columns, key_buckets(spark, "user_id")]
    return Table.create(
        spark, path, schema, partition_columns, ["user_id", "started_at"]
    )


def _find_parts_within_gap(
    sessions: Table, new_sessions: DataFrame, gap: timedelta
) -> list[Part]:
    """Return parts that share a new session's user bucket and cover days within `gap` of it."""
    parts = sessions.current().parts
    if not parts:
        return []
    day_bounds = time_bucket(shift_time("started_at", -gap), DAY), time_bucket(
        shift_time("ended_at", gap), DAY
    )
    bucket = F.expr(sessions.current().partition_by[-1].expression)
    affected_keys = (
        new_sessions.select(bucket, F.explode(F.sequence(*day_bounds)))
        .toDF("bucket", "day")
        .distinct()
    )
    days = F.explode(
        F.sequence(F.col("first").cast("long"), F.col("last").cast("long"))
    )
    partitions = new_sessions.sparkSession.createDataFrame(
        list({part.partition for part in parts}),
        "first string, last string, bucket string",
    )
    affected_partitions = partitions.withColumn("day", days).join(
        affected_keys, ["bucket", "day"], "left_semi"
    )
    return sessions.parts_in(
        set(
            map(
                tuple,
                affected_partitions.select(partitions.columns).distinct().collect(),
            )
        )
    )


def start_sessions(
    messages: DataFrame, sessions: Table, run: StreamRun, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Sessionize events per user, extending and merging sessions as events arrive in any order."""

    def merge_sessions(periods: DataFrame) -> DataFrame:
        return merge_periods(periods, ["user_id"], gap, SESSION_COUNTS).drop(
            "period_number"
        )

    def process_batch(batch: DataFrame, mark: CommitMarker) -> None:
        with cached(merge_sessions(single_event_sessions(batch))) as new_sessions:
            parts = _find_parts_within_gap(sessions, new_sessions, gap)
            merged = (
                merge_sessions(sessions.read(parts).unionByName(new_sessions))
                if parts
                else new_sessions
            )
            sessions.replace(parts, merged, "merge", mark)
        trim_history(sessions)

    return run.start(_parse_activity(messages), process_batch)


def funnel_table(spark: SparkSession, path: str) -> Table:
    """Get or create the output table for `start_funnel_stages`."""
    schema = DataType.fromDDL(
        "user_id string, stage int, viewed_at timestamp, carted_at timestamp,"
        " bought_at timestamp, last_seen timestamp"
    )
    return Table.create(
        spark, path, schema, [key_buckets(spark, "user_id")], ["user_id"]
    )


def funnel_evidence_table(spark: SparkSession, path: str) -> Table:
    """Get or create the table of events that can still affect a user's funnel stage."""
    schema = DataType.fromDDL("user_id string, event_type string, event_time timestamp")
    return Table.create(
        spark, path, schema, [key_buckets(spark, "user_id")], ["user_id"]
    )


def compute_funnel_stages(events: DataFrame) -> DataFrame:
    """Compute each user's funnel `stage`, the time they reached each step, and `last_seen`."""
    activity = events.select(
        "user_id", F.col("event_time").alias("reached_at"), F.lit(0).alias("step")
    )
    step_times = [
        F.max(F.when(F.col("step") == step, F.col("reached_at"))).alias(name)
        for step, name in enumerate(_STEP_TIME_COLUMNS, start=1)
    ]
    return (
        activity.unionByName(steps_reached(events))
        .groupBy("user_id")
        .agg(
            F.max("step").alias("stage"),
            *step_times,
            F.max("reached_at").alias("last_seen"),
        )
    )


def _compact_funnel_events(events: DataFrame) -> DataFrame:
    """Reduce events to the first and last per user and event type.

    Funnel steps after the first are only deduplicated, so all their distinct times are retained.
    """
    step_time = F.when(F.col("event_type").isin(*FUNNEL_STEPS[1:]), F.col("event_time"))
    time_bounds = F.array_distinct(F.array(F.min("event_time"), F.max("event_time")))
    return (
        events.groupBy("user_id", "event_type", step_time)
        .agg(time_bounds.alias("times"))
        .select("user_id", "event_type", F.explode("times").alias("event_time"))
    )


def _prune_funnel_events(events: DataFrame, stages: DataFrame) -> DataFrame:
    """Keep only the events needed to recompute `stages`, including after late arrivals.

    New events can only move a step's time earlier, so events after the one that reached the step
    can never affect it.
    """
    is_relevant = F.col("event_time") == F.col("last_seen")
    for event_type, time_column in zip(FUNNEL_STEPS, _STEP_TIME_COLUMNS):
        can_affect_step = F.col(time_column).isNull() | (
            F.col("event_time") <= F.col(time_column)
        )
        is_relevant |= (F.col("event_type") == event_type) & can_affect_step
    return (
        lookup(events, stages, ["user_id"])
        .filter(is_relevant)
        .select(*_ACTIVITY_COLUMNS)
        .distinct()
    )


def start_funnel_stages(
    messages: DataFrame, stages: Table, evidence: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert funnel stages for the users in each batch, leaving other users' rows unchanged.

    A late page view can make a previously received cart event qualify, so events that may still
    matter are stored as rows in `evidence`. A user's state never has to fit in a single value.
    """

    def process_batch(batch: DataFrame, mark: CommitMarker) -> None:
        if evidence.has(mark):
            return
        with (
            cached(batch),
            materialized(
                _compact_funnel_events(
                    batch.union(read_rows_by_key(evidence, batch, "user_id"))
                )
            ) as user_events,
            materialized(compute_funnel_stages(user_events)) as updated_stages,
        ):
            replace_keys(stages, updated_stages, updated_stages, ["user_id"], mark)
            replace_keys(
                evidence,
                updated_stages,
                _prune_funnel_events(user_events, updated_stages),
                ["user_id"],
                mark,
            )
        trim_history(stages, evidence)

    return run.start(_parse_activity(messages), process_batch)
