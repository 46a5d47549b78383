"""Audience analytics: retention, customer value and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.money import total_cents
from footfall.functions.text import non_empty
from footfall.functions.time import (
    DAY,
    to_micros,
    micros_between,
    start_of_week,
    utc_day,
)
from footfall.operators.bounds import get_time_span
from footfall.operators.graph import find_connected_components
from footfall.operators.joins import lookup, with_group_totals
from footfall.operators.ranking import exact_percentiles, top_per_group
from footfall.schemas import CHECKOUT
from footfall.sources.scratch import materialize

WEEK_DAYS = 7
MONTH_DAYS = 28


def cohort_retention(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the share of each weekly signup cohort that is active in each week since signup."""
    members = users.select(
        "user_id", start_of_week(utc_day("signup_timestamp")).alias("cohort_week")
    )
    members = members.dropna()
    cohort_sizes = members.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_users")
    )
    week_number = (F.date_diff("week", "cohort_week") / WEEK_DAYS).cast("int")
    active_counts = (
        events.select("user_id", start_of_week(utc_day("event_time")).alias("week"))
        .distinct()
        .join(members, "user_id")
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy("cohort_week", week_number.alias("week_number"))
        .agg(F.count("*").alias("active_users"))
    )
    retention = (F.col("active_users") / F.col("cohort_users")).alias("retention")
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "week_number", "cohort_users", "active_users", retention
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users, plus new users and stickiness.

    Each active day counts its user until that user's next active day. Users are pre-aggregated by
    day and gap to the next active day, so only those totals are exploded over the following days.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    gap_days = F.least(
        F.date_diff(F.lead("day").over(user_window), "day"), F.lit(MONTH_DAYS)
    )

    def sum_users_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("users")).otherwise(0))

    age = F.col("age")
    return (
        events.select("user_id", utc_day("event_time").alias("day"))
        .dropna()
        .distinct()
        .select(
            "day",
            gap_days.alias("wait"),
            F.lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "wait", "is_first")
        .agg(F.count("*").alias("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("wait") - 1)))
        .groupBy(F.date_add("day", age).alias("event_date"))
        .agg(
            sum_users_if(age == 0).alias("daily_users"),
            sum_users_if(age < WEEK_DAYS).alias("weekly_users"),
            F.sum("users").alias("monthly_users"),
            sum_users_if((age == 0) & F.col("is_first")).alias("new_users"),
        )
        .filter(F.col("daily_users") > 0)
        .withColumn("stickiness", F.col("daily_users") / F.col("monthly_users"))
    )


def time_to_first_purchase(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of whole days from signup to first checkout, by `is_premium`.

    The cohort is the users who signed up within the events' `processed_at` range. Users with no
    purchase by the end of that range count as at risk while observed, and then as `censored`.
    """
    start, end = get_time_span(events, "processed_at")
    signup = F.col("signup_timestamp")
    cohort = users.filter(signup.between(start, end) & F.lit(not events.isEmpty()))
    checkouts = events.filter(
        (F.col("event_type") == CHECKOUT) & (F.col("event_time") <= end)
    )
    first_purchases = (
        lookup(checkouts, cohort.select("user_id", signup), ["user_id"])
        .filter(F.col("event_time") >= signup)
        .groupBy("user_id")
        .agg(F.min("event_time").alias("bought_at"))
    )
    duration_us = micros_between(signup, F.coalesce("bought_at", F.lit(end)))
    day_window = Window.partitionBy("is_premium").orderBy("day_number")
    at_risk_window = day_window.rowsBetween(0, Window.unboundedFollowing)
    return (
        cohort.join(first_purchases, "user_id", "left")
        .groupBy(
            "is_premium",
            F.floor(duration_us / to_micros(DAY)).cast("int").alias("day_number"),
        )
        .agg(F.count("bought_at").alias("buyers"), F.count("*").alias("users"))
        .withColumn("at_risk", F.sum("users").over(at_risk_window))
        .select(
            *["is_premium", "day_number", "at_risk", "buyers"],
            (F.col("users") - F.col("buyers")).alias("censored"),
            (
                1 - F.product(1 - F.col("buyers") / F.col("at_risk")).over(day_window)
            ).alias("share"),
        )
        .withColumnRenamed("share", "purchased_share")
    )


def deduplicate_purchases(events: DataFrame) -> DataFrame:
    """Return checkout events, dropping duplicates caused by retries and replays."""
    checkouts = events.filter(F.col("event_type") == CHECKOUT)
    return checkouts.select("event_id", "user_id", "event_time", "price").distinct()


def value_scores(events: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 by quintile of recency, frequency and spend (RFM).

    A score depends only on how many of four exact percentiles the buyer exceeds, which avoids a
    global sort of the buyers.
    """
    buyers = materialize(
        deduplicate_purchases(events)
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_purchase"),
            F.count("*").alias("purchases"),
            total_cents("user_id").alias("spent_cents"),
        )
    )
    metrics = {
        "recency_score": F.unix_micros("last_purchase"),
        "frequency_score": F.col("purchases"),
        "spend_score": F.col("spent_cents"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    thresholds = exact_percentiles(
        metric_values, ["score"], "value", [20, 40, 60, 80]
    ).collect()

    def compute_score(name: str) -> Column:
        exceeded = [
            metrics[name] > row.value for row in thresholds if row.score == name
        ]
        return sum((condition.cast("int") for condition in exceeded), F.lit(1))

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def identity_clusters(
    events: DataFrame, max_users_per_identifier: int = 10
) -> DataFrame:
    """Cluster users linked, directly or transitively, by a shared session id or IP address.

    An identifier shared by more than `max_users_per_identifier` users is treated as a gateway and
    ignored. The cluster id is the smallest user id in the cluster.
    """
    identified_events = events.filter(F.col("user_id").isNotNull())
    identifiers = (
        identified_events.unpivot(
            "user_id", ["session_id", "ip_address"], "kind", "value"
        )
        .filter(non_empty("value"))
        .distinct()
    )
    # Keeping one user over the limit is enough to detect a gateway.
    edges = (
        top_per_group(
            identifiers,
            ["kind", "value"],
            ["user_id"],
            max_users_per_identifier + 1,
            "place",
        )
        .groupBy("kind", "value")
        .agg(F.collect_list("user_id").alias("sharers"))
        .filter(F.size("sharers").between(2, max_users_per_identifier))
        .select(
            F.array_min("sharers").alias("source"), F.explode("sharers").alias("target")
        )
    )
    components = materialize(
        find_connected_components(edges).withColumnRenamed("node", "user_id")
    )
    clusters = with_group_totals(
        components,
        ["component"],
        F.min("user_id").alias("smallest"),
        F.count("*").alias("size"),
    )
    return (
        identified_events.select("user_id")
        .distinct()
        .join(clusters, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("smallest", "user_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def sample_users(events: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all events for a deterministically sampled `fraction` of users.

    Sampling depends only on a hash of the user id and seed, so a larger fraction yields a superset
    of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    scaled_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), "user_id"), 11)
        / 2**53
    )
    return events.filter(F.col("user_id").isNotNull() & (scaled_hash < fraction))
