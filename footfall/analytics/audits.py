"""Data quality audits for the topic, the lake and serving sinks, and traffic volume."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import (
    HOUR,
    MINUTE,
    micros_between,
    seconds_between,
    shift_time,
    time_bucket_start,
    time_bucket,
    utc_day,
)
from footfall.operators.bounds import get_slot_number, get_time_span
from footfall.operators.events import is_servable, to_serving
from footfall.operators.joins import lookup
from footfall.operators.ordered import with_lag_or_lead
from footfall.operators.ranking import exact_percentiles
from footfall.schemas import ADD_TO_CART, CHECKOUT, EVENT_TYPES, SEARCH
from footfall.sources.scratch import materialize

# Minimum and maximum valid price, inclusive.
PRICE_RANGE = (10, 1500)

_OFFSET_BUCKET_BITS = 14


def reconcile_sinks(lake: DataFrame, serving: DataFrame) -> DataFrame:
    """Return servable events whose row counts differ between the lake and the serving table."""
    key_columns = ("event_id", "user_id", "event_type", "event_time")
    status = (
        F.when(F.col("serving_rows") == 0, "missing_in_serving")
        .when(F.col("lake_rows") == 0, "missing_in_lake")
        .otherwise("count_differs")
    )
    return (
        to_serving(lake)
        .select(*key_columns, F.lit(True).alias("in_lake"))
        .union(to_serving(serving).select(*key_columns, F.lit(False)))
        .groupBy(*key_columns)
        .agg(
            F.count_if("in_lake").alias("lake_rows"),
            F.count_if(~F.col("in_lake")).alias("serving_rows"),
        )
        .filter(F.col("lake_rows") != F.col("serving_rows"))
        .withColumn("status", status)
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report offset gaps, out-of-order timestamps, duplicates and key skew per topic partition.

    Duplicate payloads are detected by SHA-256 digest to avoid shuffling the payloads themselves.
    """
    lagged = with_lag_or_lead(
        messages.select("topic_partition", "msg_offset", "msg_time"),
        ["topic_partition"],
        ["msg_offset"],
        {"offset_before": "msg_offset", "time_before": "msg_time"},
        slices=F.shiftright("msg_offset", _OFFSET_BUCKET_BITS),
    )
    offset_stats = lagged.groupBy("topic_partition").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        (F.max("msg_offset") - F.min("msg_offset") - F.count("*") + 1).alias(
            "missing_offsets"
        ),
        F.count_if(F.col("msg_offset") > F.col("offset_before") + 1).alias("holes"),
        F.count_if(F.col("msg_time") < F.col("time_before")).alias("out_of_order"),
    )

    def count_occurrences(column: str, group_key: Column) -> DataFrame:
        non_null = messages.filter(F.col(column).isNotNull())
        return non_null.groupBy("topic_partition", group_key).count()

    duplicates = (
        count_occurrences("msg_value", F.unhex(F.sha2("msg_value", 256)))
        .groupBy("topic_partition")
        .agg(F.sum(F.col("count") - 1).alias("resent"))
    )
    key_skew = (
        count_occurrences("msg_key", F.col("msg_key"))
        .groupBy("topic_partition")
        .agg(F.max("count").alias("top_key_messages"))
    )
    joined = offset_stats.join(duplicates, "topic_partition", "left").join(
        key_skew, "topic_partition", "left"
    )
    return joined.fillna(0, ["resent", "top_key_messages"])


def ingest_latency(lake: DataFrame) -> DataFrame:
    """Compute exact percentiles of ingestion latency, in microseconds, per processing day.

    Events timestamped after their batch are counted as `ahead` and excluded from the percentiles.
    """
    percents = (50, 95, 99)
    delays = lake.select(
        utc_day("processed_at").alias("processed_date"),
        "processed_at",
        micros_between("event_time", "processed_at").alias("delay"),
    )
    delay = F.col("delay")
    daily_stats = delays.groupBy("processed_date").agg(
        F.count("*").alias("events"),
        F.count_distinct("processed_at").alias("batches"),
        F.count_if(delay < 0).alias("ahead"),
        F.count_if((delay >= 0) & (delay < 1_000_000)).alias("sub_second"),
        F.max(F.when(delay >= 0, delay)).alias("max_us"),
    )
    percentiles = (
        exact_percentiles(
            delays.filter(delay >= 0), ["processed_date"], "delay", percents, 20
        )
        .groupBy("processed_date")
        .agg(
            *[
                F.max(F.when(F.col("percent") == p, delay)).alias(f"p{p}_us")
                for p in percents
            ]
        )
    )
    return daily_stats.join(percentiles, "processed_date", "left").select(
        *daily_stats.drop("max_us").columns,
        *[f"p{percent}_us" for percent in percents],
        "max_us",
    )


def ingest_stalls(lake: DataFrame, max_delay: timedelta = 15 * MINUTE) -> DataFrame:
    """Find gaps between consecutive batches that delayed events by more than `max_delay`.

    Idle periods are not stalls: a gap is reported only if the next batch contains events that
    occurred during the gap and more than `max_delay` before it ended.
    """
    batches = lake.select("processed_at").distinct()
    overdue_cutoff = shift_time("processed_at", -max_delay)
    batch_gaps = materialize(
        with_lag_or_lead(
            batches, [], ["processed_at"], {"stopped_at": "processed_at"}
        ).filter(F.col("stopped_at") < overdue_cutoff)
    )
    return (
        lookup(
            lake.filter(F.col("event_time") < overdue_cutoff),
            batch_gaps,
            ["processed_at"],
        )
        .filter(F.col("event_time") > F.col("stopped_at"))
        .groupBy("stopped_at", F.col("processed_at").alias("resumed_at"))
        .agg(
            F.count("*").alias("overdue_events"),
            F.max(seconds_between("event_time", "processed_at")).alias(
                "longest_wait_seconds"
            ),
        )
    )


def quality_checks(lake: DataFrame) -> DataFrame:
    """Count the stored events that violate each data quality rule, per processing day."""
    event_type = F.col("event_type")
    is_sale = event_type.isin(ADD_TO_CART, CHECKOUT)
    violations = {
        "missing_required": ~is_servable(),
        "unknown_user": F.col("user_id").isNotNull() & F.col("username").isNull(),
        "unknown_type": ~event_type.isin(*EVENT_TYPES),
        "bad_price": is_sale
        & (F.col("price").isNull() | ~F.col("price").between(*PRICE_RANGE)),
        "missing_category": is_sale & F.col("item_category").isNull(),
        "missing_query": (event_type == SEARCH)
        & (F.coalesce("search_query", F.lit("")) == ""),
        "future_time": F.col("event_time") > F.col("processed_at"),
    }
    return lake.groupBy(utc_day("processed_at").alias("processed_date")).agg(
        F.count("*").alias("events"),
        *[F.count_if(condition).alias(rule) for rule, condition in violations.items()],
    )


def traffic_anomalies(events: DataFrame, sensitivity: int = 5) -> DataFrame:
    """Compare hourly distinct event counts per type with the same hour of the previous seven days.

    An hour is a spike or a drop if it is more than `sensitivity` median absolute deviations from
    the median. Every hour in the `processed_at` range is evaluated, except for the first week.
    """
    baseline_days = 7
    first_hour, last_hour = (
        get_slot_number(ts, HOUR) for ts in get_time_span(events, "processed_at")
    )
    hourly_counts = events.groupBy(
        "event_type", time_bucket("event_time", HOUR).alias("hour")
    ).agg(F.count_distinct("event_id").alias("events"))
    hours = F.explode(F.sequence(F.lit(first_hour).cast("long"), F.lit(last_hour)))
    time_spine = events.select("event_type").distinct().withColumn("hour", hours)
    hour_window = Window.partitionBy("event_type", F.pmod("hour", F.lit(24))).orderBy(
        "hour"
    )

    def median(values: Column) -> Column:
        return F.sort_array(values)[baseline_days // 2]

    deviation = F.col("events") - F.col("expected")
    threshold = sensitivity * F.greatest("spread", F.lit(1))
    label = (
        F.when(deviation > threshold, "spike")
        .when(-deviation > threshold, "drop")
        .otherwise("normal")
    )
    return (
        lookup(
            time_spine, hourly_counts, ["event_type", "hour"], "left", null_safe=True
        )
        .fillna(0, ["events"])
        .withColumn(
            "before",
            F.collect_list("events").over(hour_window.rowsBetween(-baseline_days, -1)),
        )
        .filter(F.size("before") == baseline_days)
        .withColumn("expected", median(F.col("before")))
        .withColumn(
            "spread",
            median(F.transform("before", lambda n: F.abs(n - F.col("expected")))),
        )
        .withColumns(
            {"hour_start": time_bucket_start(F.col("hour"), HOUR), "verdict": label}
        )
        .select("event_type", "hour_start", "events", "expected", "spread", "verdict")
    )
