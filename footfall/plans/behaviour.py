"""User behaviour analytics: sessions, funnels, navigation, attribution and audiences."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import (
    attribution,
    audience,
    funnels,
    navigation,
    sessions,
    sketches,
)
from footfall.analytics.clients import (
    BROWSER_PATTERN,
    PLATFORM_PATTERN,
    VERSION_PATTERN,
    browser_usage,
)
from footfall.functions.time import DAY
from footfall.plans.workspace import Workspace
from footfall.schemas import LAKE_EVENT
from footfall.sources.dataset import read_messages_for_parsing, read_table
from footfall.sources.table import Table


def user_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = sessions.SESSION_GAP
) -> DataFrame:
    """Sessionise each user's events by inactivity gap."""
    return sessions.user_sessions(read_table(spark, data_dir, "lake_events"), gap)


def landing_page_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session bounce and conversion metrics per landing page."""
    return sessions.landing_page_bounce(read_table(spark, data_dir, "serving_events"))


def stitch_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events, attributing anonymous ones to the user who later signs in that session."""
    return sessions.stitch_anonymous(read_table(spark, data_dir, "lake_events"))


def browser_platform_usage(
    spark: SparkSession,
    data_dir: str,
    browser: str = BROWSER_PATTERN,
    version: str = VERSION_PATTERN,
    platform: str = PLATFORM_PATTERN,
) -> DataFrame:
    """Compute traffic and checkout rate per browser, version and platform, extracted by regex."""
    return browser_usage(
        read_messages_for_parsing(spark, data_dir), browser, version, platform
    )


def burst_traffic_users(
    spark: SparkSession, data_dir: str, threshold: int = 30
) -> DataFrame:
    """Find likely bots by their peak event count in a sliding 60-second window."""
    return sessions.burst_users(read_table(spark, data_dir, "lake_events"), threshold)


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel per country and device, with a one-hour conversion window."""
    return funnels.funnel_by_segment(read_table(spark, data_dir, "serving_events"))


def cart_abandonment(
    spark: SparkSession, data_dir: str, within: timedelta = DAY
) -> DataFrame:
    """Compute the share and value of cart additions with no subsequent checkout."""
    return funnels.cart_abandonment(
        read_table(spark, data_dir, "serving_events"), within
    )


def search_term_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the add-to-cart conversion rate per search term."""
    return funnels.search_term_conversion(read_table(spark, data_dir, "serving_events"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-page transitions and the exit rate for each page."""
    return navigation.page_transitions(read_table(spark, data_dir, "serving_events"))


def paths_to_checkout(spark: SparkSession, data_dir: str, length: int = 3) -> DataFrame:
    """Find the page sequences that precede a session's first checkout."""
    return navigation.paths_to_checkout(
        read_table(spark, data_dir, "serving_events"), length
    )


def page_importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by their centrality in the navigation graph."""
    return navigation.page_importance(read_table(spark, data_dir, "serving_events"))


def page_conversion_probability(
    spark: SparkSession, data_dir: str, horizon: int = 20
) -> DataFrame:
    """Estimate the probability of reaching checkout from each page."""
    return navigation.conversion_probability(
        read_table(spark, data_dir, "serving_events"), horizon
    )


def products_viewed_together(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """For each product, return the products most often viewed in the same session."""
    return navigation.products_viewed_together(
        read_table(spark, data_dir, "serving_events"), count
    )


def referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute checkout revenue to referrers using first-touch and last-touch models."""
    return attribution.touch_attribution(read_table(spark, data_dir, "serving_events"))


def referrer_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of conversions that would be lost by removing each referrer."""
    return attribution.removal_effects(read_table(spark, data_dir, "serving_events"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each signup-week cohort."""
    return audience.cohort_retention(
        read_table(spark, data_dir, "user_profiles"),
        read_table(spark, data_dir, "lake_events"),
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users over rolling 1-day, 7-day and 28-day windows."""
    return audience.rolling_active_users(read_table(spark, data_dir, "lake_events"))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate new users' time to first checkout, treating non-buyers as censored."""
    return audience.time_to_first_purchase(
        read_table(spark, data_dir, "user_profiles"),
        read_table(spark, data_dir, "lake_events"),
    )


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return audience.value_scores(read_table(spark, data_dir, "serving_events"))


def identity_clusters(
    spark: SparkSession, data_dir: str, max_sharers: int = 10
) -> DataFrame:
    """Cluster accounts into households by shared sessions and IP addresses."""
    return audience.identity_clusters(
        read_table(spark, data_dir, "lake_events"), max_sharers
    )


def user_sample_extract(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write all events for a deterministic sample of users; return one row per sampled user."""
    workspace = Workspace(spark, data_dir)
    sort_columns = ["user_id", "event_time"]
    extract = Table.create(
        spark, workspace.path("extract"), LAKE_EVENT, order_by=sort_columns
    )
    extract.append(audience.sample_users(workspace.read("lake_events"), fraction, seed))
    by_user = extract.read().groupBy("user_id")
    return by_user.agg(
        F.count("*").alias("events"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and use them to estimate distinct users by day, week and overall."""
    workspace = Workspace(spark, data_dir)
    sketch_table = sketches.user_sketch_table(spark, workspace.path("user_sketches"))
    sketch_table.append(sketches.daily_user_sketches(workspace.read("lake_events")))
    return sketches.unique_users(sketch_table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cart and checkout price quantiles per category."""
    return sketches.price_quantiles(read_table(spark, data_dir, "lake_events"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shoppers shared by each pair of item categories."""
    return sketches.audience_overlap(read_table(spark, data_dir, "lake_events"))
