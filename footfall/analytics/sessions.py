"""Session analytics: sessionization, identity stitching, bounce rates and burst detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.text import non_empty, extract_page
from footfall.functions.time import (
    MINUTE,
    to_micros,
    seconds_between,
    shift_time,
    time_bucket,
)
from footfall.operators.intervals import merge_periods
from footfall.operators.joins import lookup
from footfall.operators.ordered import as_of_join, get_slice_duration
from footfall.schemas import CHECKOUT, PAGE_VIEW

SESSION_GAP = 30 * MINUTE
SESSION_COUNTS = ("events", "page_views", "checkouts")


def single_event_sessions(events: DataFrame) -> DataFrame:
    """Convert each event with a user ID and timestamp into a single-event session for merging."""
    return events.dropna(subset=["user_id", "event_time"]).select(
        "user_id",
        F.col("event_time").alias("started_at"),
        F.col("event_time").alias("ended_at"),
        F.lit(1).cast("long").alias("events"),
        F.col("event_type").eqNullSafe(PAGE_VIEW).cast("long").alias("page_views"),
        F.col("event_type").eqNullSafe(CHECKOUT).cast("long").alias("checkouts"),
    )


def user_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's deduplicated events, splitting on inactivity longer than `gap`.

    Client-provided session IDs are ignored because some clients generate a new one per event.
    """
    deduped = events.select(
        "user_id", "event_id", "event_type", "event_time"
    ).distinct()
    sessions = merge_periods(
        single_event_sessions(deduped), ["user_id"], gap, SESSION_COUNTS
    )
    return sessions.withColumnRenamed("period_number", "session_number")


def stitch_anonymous(events: DataFrame) -> DataFrame:
    """Attribute each anonymous event to the next identified user in its session.

    Adds `resolved_user_id` and a `stitched` flag for events attributed this way. Timestamp ties
    are broken by the smallest user ID.
    """
    df = events.select("event_id", "session_id", "event_type", "event_time", "user_id")
    identified = df.filter(F.isnotnull("user_id"))
    anonymous = df.filter(F.isnull("user_id"))
    join_keys = ["session_id", "event_time"]
    time = F.col("event_time")
    anonymous_keys = (
        anonymous.filter(non_empty("session_id")).select(join_keys).dropna().distinct()
    )
    payload = F.struct("event_time", "user_id")
    candidates = identified.filter(non_empty("session_id"))
    matches = as_of_join(
        anonymous_keys, candidates, ["session_id"], time, time, payload, ahead=True
    )
    attributed = lookup(anonymous, matches, join_keys, "left").select(
        *df.columns, "matched.user_id"
    )
    combined = identified.withColumn("resolved_user_id", F.col("user_id")).union(
        attributed
    )
    return combined.withColumn(
        "stitched", F.isnull("user_id") & F.isnotnull("resolved_user_id")
    )


def landing_page_bounce(events: DataFrame) -> DataFrame:
    """Summarize bounces (single-event sessions) and checkout conversions per landing page."""
    page_view = F.struct("event_time", "event_id", extract_page().alias("page"))
    return (
        events.filter(non_empty("session_id"))
        .groupBy("session_id")
        .agg(
            F.min(F.when(F.col("event_type") == PAGE_VIEW, page_view))["page"].alias(
                "landing_page"
            ),
            (F.min("event_id") == F.max("event_id")).alias("bounced"),
            F.bool_or(F.col("event_type") == CHECKOUT).alias("converted"),
            seconds_between(F.min("event_time"), F.max("event_time")).alias("seconds"),
        )
        .filter(F.col("landing_page").isNotNull())
        .groupBy("landing_page")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("bounced").alias("bounces"),
            F.count_if("converted").alias("converted"),
            (F.count_if("bounced") / F.count("*")).alias("bounce_rate"),
            F.avg("seconds").alias("mean_seconds"),
        )
    )


def burst_users(
    events: DataFrame, threshold: int = 30, span: timedelta = MINUTE
) -> DataFrame:
    """Find likely bots: users with at least `threshold` distinct events in a trailing `span`.

    Events are partitioned into time slices, each including the tail of the previous slice, to
    spread high-volume users across tasks. The rolling count is the difference of two cumulative
    sums, so unlike a sliding window frame its cost is independent of the events per window.
    """
    width = max(get_slice_duration(), span)
    event_slice = time_bucket("event_time", width)
    last_slice = time_bucket(shift_time("event_time", span), width)
    window = Window.partitionBy("user_id", "slice").orderBy("micros")
    running_count = F.sum("events").over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_count = F.sum("events").over(
        window.rangeBetween(Window.unboundedPreceding, -to_micros(span))
    )
    peak = F.max(F.struct("recent", (-F.col("micros")).alias("earliness")))
    return (
        events.select("user_id", "event_id", "event_time")
        .dropna(subset=["user_id", "event_time"])
        .distinct()
        .groupBy("user_id", "event_time")
        .agg(F.count("*").alias("events"))
        .withColumns({"micros": F.unix_micros("event_time"), "home": event_slice})
        .withColumn("slice", F.explode(F.sequence("home", last_slice)))
        .withColumn("recent", running_count - F.coalesce(expired_count, F.lit(0)))
        .filter(F.col("slice") == F.col("home"))
        .groupBy("user_id")
        .agg(
            peak["recent"].alias("peak_events"),
            F.timestamp_micros(-peak["earliness"]).alias("peak_at"),
            F.sum(F.when(F.col("recent") >= threshold, F.col("events"))).alias(
                "burst_events"
            ),
            F.sum("events").alias("events"),
        )
        .filter(F.col("peak_events") >= threshold)
    )
