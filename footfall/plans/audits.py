"""Data quality audits for the topic and the event stores."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import audits, drift
from footfall.functions.time import MINUTE
from footfall.sources.dataset import read_messages_for_parsing, read_table


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake with the serving table and return the mismatched events."""
    return audits.reconcile_sinks(
        read_table(spark, data_dir, "lake_events"),
        read_table(spark, data_dir, "serving_events"),
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, out-of-order messages, duplicates and key skew per topic partition."""
    return audits.audit_offsets(read_table(spark, data_dir, "topic_messages"))


def ingest_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lake's ingestion latency per day."""
    return audits.ingest_latency(read_table(spark, data_dir, "lake_events"))


def ingest_standstills(
    spark: SparkSession, data_dir: str, patience: timedelta = 15 * MINUTE
) -> DataFrame:
    """Find ingestion stalls: periods with pending events but no writes."""
    return audits.ingest_stalls(read_table(spark, data_dir, "lake_events"), patience)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in producer payloads."""
    return drift.payload_fields(read_messages_for_parsing(spark, data_dir))


def lake_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality violations in the lake per rule and day."""
    return audits.quality_checks(read_table(spark, data_dir, "lake_events"))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly volume per event type with a baseline from the previous week."""
    return audits.traffic_anomalies(read_table(spark, data_dir, "serving_events"))
