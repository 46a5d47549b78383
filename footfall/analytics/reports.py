"""Dashboard reports: activity by event type, location and time, spend, and top pages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import money
from footfall.functions.text import extract_page
from footfall.functions.time import floor_time
from footfall.operators.joins import lookup
from footfall.operators.ranking import top_per_group
from footfall.schemas import ADD_TO_CART, CHECKOUT, PAGE_VIEW
from footfall.sources.scratch import materialize


def filter_known_country(events: DataFrame) -> DataFrame:
    """Return events that matched a user profile with a non-null country."""
    return events.filter(F.col("country").isNotNull())


def filter_premium_users(serving: DataFrame) -> DataFrame:
    """Return serving rows for premium users, excluding unknown users."""
    return serving.filter(F.col("is_premium") == 1)


def event_counts(events: DataFrame) -> DataFrame:
    """Count events by type in a batch or streaming DataFrame."""
    return events.groupBy("event_type").agg(F.count("*").alias("events"))


def _summary_by_type(
    events: DataFrame, rounding: money.Rounding, count_alias: str, avg_price_alias: str
) -> DataFrame:
    return (
        events.groupBy("event_type", "user_id")
        .agg(F.count("*").alias("events"), *money.price_totals())
        .groupBy("event_type")
        .agg(
            F.sum("events").alias(count_alias),
            F.count("user_id").alias("unique_users"),
            money.mean_price(rounding, "event_type").alias(avg_price_alias),
        )
        .orderBy(F.desc(count_alias), "event_type")
    )


def event_summary(serving: DataFrame) -> DataFrame:
    """Return event count, distinct users and mean price (rounded half-even to cents) per type."""
    return _summary_by_type(
        serving, money.HALF_TO_EVEN, "total_events", "avg_item_price"
    )


def lake_summary(lake: DataFrame) -> DataFrame:
    """Return event count, distinct users and mean price (half cents away from zero) per type."""
    return _summary_by_type(lake, money.HALF_AWAY_FROM_ZERO, "event_count", "avg_price")


def geo_device(events: DataFrame) -> DataFrame:
    """Count events and distinct users per known country and device type, most events first."""
    return (
        filter_known_country(events)
        .groupBy("country", "device_type")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("active_users"),
        )
        .orderBy(F.desc("event_count"), "country", "device_type")
    )


def premium_spend(serving: DataFrame) -> DataFrame:
    """Return cart adds, checkouts and spend per premium username and email, highest spend first."""
    is_checkout = F.col("event_type") == CHECKOUT
    return (
        filter_premium_users(serving)
        .groupBy("username", "email")
        .agg(
            F.count_if(F.col("event_type") == ADD_TO_CART).alias("cart_additions"),
            F.count_if(is_checkout).alias("checkouts"),
            F.sum(F.when(is_checkout, F.col("price"))).alias("total_spent"),
        )
        .orderBy(F.desc_nulls_last("total_spent"), "username", "email")
    )


def _format_utc_minute(timestamp: Column) -> Column:
    """Format a timestamp in UTC at minute precision, regardless of the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_time = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    return F.regexp_replace(utc_time.cast("string"), r":\d\d\z", "")


def time_series(
    events: DataFrame, bucket: timedelta = timedelta(hours=1), zone: str = "+03:30"
) -> DataFrame:
    """Count events and distinct users per event type and local time bucket.

    `zone` is a UTC offset or a region ID. An hour repeated by a DST transition produces two
    buckets; buckets longer than an hour stay aligned to local time across the transition.
    """
    local_time = F.from_utc_timestamp("event_time", zone)
    local_start = floor_time(local_time, bucket)
    if bucket <= timedelta(hours=1):
        seconds_into_bucket = F.unix_seconds(local_time) - F.unix_seconds(local_start)
        start = F.timestamp_seconds(F.unix_seconds("event_time") - seconds_into_bucket)
    else:
        start = F.to_utc_timestamp(local_start, zone)
    return (
        events.groupBy(start.alias("bucket_start"), "event_type")
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
        .withColumn(
            "local_hour", _format_utc_minute(F.from_utc_timestamp("bucket_start", zone))
        )
        .select("bucket_start", "event_type", "local_hour", "events", "users")
    )


def revenue_cube(events: DataFrame) -> DataFrame:
    """Aggregate checkouts, buyers and revenue over a cube of country, device and item category.

    `level` is the grouping ID, with bits 4, 2 and 1 set when the respective dimension is rolled
    up. It distinguishes subtotals from null dimension values. Rows are pre-aggregated per buyer
    so the cube has fewer rows to expand.
    """
    dimensions = ("country", "device_type", "item_category")
    return (
        events.filter(F.col("event_type") == CHECKOUT)
        .groupBy(*dimensions, "user_id")
        .agg(F.count("*").alias("checkouts"), F.sum("price").alias("revenue"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("checkouts").alias("checkouts"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
        .select("level", *dimensions, "checkouts", "buyers", "revenue")
    )


def top_pages_by_country(events: DataFrame, count: int = 10) -> DataFrame:
    """Return each country's top `count` pages by views, with their share of its total views."""
    page_stats = materialize(
        filter_known_country(events)
        .filter(F.col("event_type") == PAGE_VIEW)
        .groupBy("country", extract_page().alias("page"))
        .agg(
            F.count_distinct("event_id").alias("views"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    country_totals = page_stats.groupBy("country").agg(
        F.sum("views").alias("all_views")
    )
    top_pages = top_per_group(
        page_stats, ["country"], [F.desc("views"), "page"], count, "page_rank"
    )
    share = F.try_divide("views", "all_views").alias("share")
    return lookup(top_pages, country_totals, ["country"]).select(
        "country", "page_rank", "page", "views", "users", share
    )
