"""Streaming plans. Each runs a streaming query over the dataset and returns its output table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.time import MINUTE
from footfall.maintenance.users import with_last_change
from footfall.plans.workspace import Workspace
from footfall.streaming import alerts, heavy_hitters, matching, per_user, totals


def live_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of serving events per event type."""
    workspace = Workspace(spark, data_dir)
    counts = totals.event_count_table(spark, workspace.path("counts"))
    totals.start_event_counts(
        workspace.stream("serving_events"), counts, workspace.run()
    ).awaitTermination()
    return counts.read()


def stream_sliding_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per country and type in ten-minute windows sliding every five minutes."""
    workspace = Workspace(spark, data_dir)
    traffic = totals.traffic_table(spark, workspace.path("traffic"))
    messages = workspace.messages(stream=True)
    totals.start_sliding_traffic(
        messages, workspace.users, traffic, workspace.run()
    ).awaitTermination()
    return traffic.read()


def stream_late_routing(
    spark: SparkSession, data_dir: str, grace: timedelta = 10 * MINUTE
) -> DataFrame:
    """Aggregate hourly revenue, separately counting checkouts that arrive after the window closes."""
    workspace = Workspace(spark, data_dir)
    revenue = totals.revenue_table(spark, workspace.path("revenue"))
    corrections = totals.corrections_table(spark, workspace.path("corrections"))
    messages = workspace.messages(stream=True)
    query = totals.start_hourly_revenue(
        messages, revenue, corrections, workspace.run(), grace
    )
    query.awaitTermination()
    return revenue.read()


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream and return the key of each unique event."""
    workspace = Workspace(spark, data_dir)
    deduplicated_table = matching.message_table(spark, workspace.path("unique"))
    missing_id_table = matching.message_table(spark, workspace.path("without_id"))
    messages = workspace.messages(stream=True)
    matching.start_deduplication(
        messages, deduplicated_table, missing_id_table, workspace.run()
    ).awaitTermination()
    return deduplicated_table.read().select(*matching.EVENT_KEY)


def stream_cart_checkout_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cart additions to subsequent checkouts in the same session."""
    workspace = Workspace(spark, data_dir)
    matches = matching.match_table(spark, workspace.path("matches"))
    matching.start_cart_matching(
        workspace.messages(stream=True), matches, workspace.run()
    ).awaitTermination()
    return matches.read()


def users_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change feed to the user table and return the result."""
    workspace = Workspace(spark, data_dir)
    table = workspace.copy("user_profiles")
    per_user.start_change_feed(
        workspace.stream("profile_changes"), table, workspace.run()
    ).awaitTermination()
    return with_last_change(table)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the topic's events per user; return both closed and open sessions."""
    workspace = Workspace(spark, data_dir)
    sessions = per_user.session_table(spark, workspace.path("sessions"))
    per_user.start_sessions(
        workspace.messages(stream=True), sessions, workspace.run()
    ).awaitTermination()
    return sessions.read().drop("page_views")


def stream_funnel_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's funnel stage and last activity."""
    workspace = Workspace(spark, data_dir)
    stages = per_user.funnel_table(spark, workspace.path("stages"))
    evidence = per_user.funnel_evidence_table(spark, workspace.path("evidence"))
    messages = workspace.messages(stream=True)
    per_user.start_funnel_stages(
        messages, stages, evidence, workspace.run()
    ).awaitTermination()
    return stages.read()


def stream_memory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a container stayed near its memory limit."""
    workspace = Workspace(spark, data_dir)
    table = alerts.alert_table(spark, workspace.path("alerts"))
    alerts.start_memory_alerts(
        workspace.stream("metric_samples"), table, workspace.run()
    ).awaitTermination()
    return table.read()


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate the most frequent users, IP addresses, pages and search queries in the topic."""
    workspace = Workspace(spark, data_dir)
    counters = heavy_hitters.counter_table(spark, workspace.path("counters"))
    messages = workspace.messages(stream=True)
    heavy_hitters.start_counters(messages, counters, workspace.run()).awaitTermination()
    return heavy_hitters.find_heavy_hitters(counters.read(), share)
