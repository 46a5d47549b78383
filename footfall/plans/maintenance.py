"""Table maintenance plans that run on working copies to preview their effects."""

import secrets
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics.profiles import profile_history
from footfall.functions.time import DAY, WEEK, start_of_week, utc_day
from footfall.maintenance import cleanup, compaction, export, lake, loads, rollup, users
from footfall.operators.bounds import get_time_span
from footfall.operators.joins import lookup
from footfall.plans.workspace import LOAD_TIME, Workspace
from footfall.schemas import LAKE_EVENT, PROFILE_COLUMNS, USER
from footfall.session import run_concurrently
from footfall.sources.scratch import materialize
from footfall.sources.stores import EVENT_DATE, TimeRange
from footfall.sources.table import Part, PartitionColumn, Table

_NUM_APPENDS = 4
_MONDAY = datetime.fromisoformat("2026-03-02T00:00:00+03:30")
_SECRET_SETTING = "spark.footfall.export.secret"


def _stage_batches(
    table: Table, df: DataFrame, batch_id: Column, num_batches: int
) -> list[list[Part]]:
    """Stage `df` as `num_batches` appends in a single pass, split by zero-based `batch_id`."""
    folders = [table.data.new_folder("write=append") for _ in range(num_batches)]
    write_ids = [folder.path.rsplit("=", 1)[1] for folder in folders]
    snapshot = table.current()
    partition_columns = (
        PartitionColumn("write", "string", "write"),
        *snapshot.partition_by,
    )
    tagged_df = df.withColumn(
        "write", F.get(F.lit(write_ids).cast("array<string>"), batch_id.cast("int"))
    )
    replace(snapshot, partition_by=partition_columns).write(tagged_df, table.data)
    return list(map(table.parts_on_disk, write_ids))


def _create_fragmented_copy(workspace: Workspace, name: str) -> Table:
    """Create a working copy with several files per partition, simulating a day of appends."""
    table = workspace.store(name)
    batch_id = F.pmod(F.xxhash64("event_id", "processed_at"), F.lit(_NUM_APPENDS))
    for parts in _stage_batches(table, workspace.read(name), batch_id, _NUM_APPENDS):
        table.commit("append", parts)
    return table


def serving_daily_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the serving table's small files; return each row with its data file."""
    serving_table = _create_fragmented_copy(
        Workspace(spark, data_dir), "serving_events"
    )
    compaction.compact_serving(serving_table, target_bytes)
    return serving_table.scan().select(
        *serving_table.current().schema.names, "data_file"
    )


def lake_compact_files(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the lake's small files; return statistics and file counts per partition."""
    table = _create_fragmented_copy(Workspace(spark, data_dir), "lake_events")
    partition_columns = table.current().partition_names
    files_before = (
        table.files()
        .groupBy(*partition_columns)
        .agg(F.count("*").alias("files_before"))
    )
    compaction.compact_lake(table, first_day, last_day, target_bytes)
    partition_stats = (
        table.scan()
        .groupBy(*partition_columns, "event_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("event_ids"),
            F.sum("price").alias("price_sum"),
        )
    )
    files_after = (
        table.files().groupBy(*partition_columns).agg(F.count("*").alias("files_after"))
    )
    joined_df = lookup(partition_stats, files_before, partition_columns, null_safe=True)
    return lookup(joined_df, files_after, partition_columns, null_safe=True).drop(
        "type_key"
    )


def lake_read_as_of(
    spark: SparkSession, data_dir: str, days_back: Sequence[int] = (0, 7, 14)
) -> DataFrame:
    """Count events and users per type as of `days_back` days before the lake's latest commit."""
    events = Workspace(spark, data_dir).copy("lake_events").read()
    last_commit = get_time_span(lake.get_commit_history(events), "committed_at").newest
    cutoffs = [
        F.struct(F.lit(days), F.lit(last_commit - days * DAY))
        for days in set(days_back)
    ]
    return (
        events.select("*", F.inline(F.array(*cutoffs)).alias("days_back", "as_of"))
        .transform(lake.as_of, F.col("as_of"))
        .groupBy("days_back", "event_type", "as_of")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.max("processed_at").alias("last_commit"),
        )
    )


def lake_read_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = _MONDAY,
    end: datetime = _MONDAY + WEEK,
) -> DataFrame:
    """Read lake events from `start` up to `end`, pruning date partitions outside the range."""
    return TimeRange(start, end).read(Workspace(spark, data_dir).copy("lake_events"))


def lake_pseudonymous_export(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Export pseudonymised lake events to a new directory and return the exported rows.

    The secret is read from `spark.footfall.export.secret`. If unset, a random secret is generated
    for the Spark session, so the export cannot be linked to exports from other sessions.
    """
    workspace = Workspace(spark, data_dir)
    if not spark.conf.get(_SECRET_SETTING, None):
        spark.conf.set(_SECRET_SETTING, secrets.token_hex(32))
    export_df = export.pseudonymise_events(
        workspace.read("lake_events"), spark.conf.get(_SECRET_SETTING)
    )
    export_df.write.parquet(target := target or workspace.path("export"))
    return spark.read.schema(export_df.schema).parquet(target)


def lake_retention(
    spark: SparkSession, data_dir: str, retention: timedelta = cleanup.RETENTION
) -> DataFrame:
    """Drop lake partitions past the retention period; return daily row counts before and after."""
    workspace = Workspace(spark, data_dir)
    table = workspace.copy("lake_events")
    cleanup.drop_days_before(table, cleanup.get_retention_cutoff(table, retention))
    before_df = workspace.read("lake_events").select(
        utc_day("event_time"), F.lit(False)
    )
    return (
        before_df.union(table.scan().select("event_date", F.lit(True)))
        .toDF("event_date", "is_after")
        .groupBy("event_date")
        .agg(
            F.count_if(~F.col("is_after")).alias("rows_before"),
            F.count_if("is_after").alias("rows_after"),
        )
        .withColumn("dropped", F.col("rows_after") == 0)
    )


def lake_snapshot_cleanup(
    spark: SparkSession, data_dir: str, keep: int = 2
) -> DataFrame:
    """Load the lake in weekly batches, compact it and expire old versions; list all versions."""
    workspace = Workspace(spark, data_dir)
    table = workspace.store("lake_events")
    events = workspace.read("lake_events")
    week = start_of_week(utc_day("processed_at"))
    weeks = sorted(
        week_start for (week_start,) in events.select(week).distinct().collect()
    )
    batch_id = F.array_position(F.lit(weeks).cast("array<date>"), week) - 1
    for parts in _stage_batches(table, events, batch_id, len(weeks)):
        table.commit("append", parts)
    if not compaction.compact_lake(table).partitions:
        table.commit("compact")
    cleanup.expire_versions(table, keep)

    def describe_version(version: int) -> DataFrame:
        operation = table.version(version).operation
        is_retained = version >= cleanup.get_oldest_retained_version(table)
        week_start = weeks[version - 1] if operation == "append" else None
        return table.read(
            cleanup.get_parts_at_version(table, version) if is_retained else []
        ).agg(
            F.lit(version).alias("version"),
            F.lit(operation).alias("operation"),
            F.lit(week_start).cast("date").alias("week_start"),
            F.lit(is_retained).alias("kept"),
            F.when(F.lit(is_retained), F.count("*")).alias("row_count"),
        )

    return reduce(
        DataFrame.union, map(describe_version, range(1, table.current().number + 1))
    )


def lake_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `user_agent` to the lake and append the outbox; read old and new files as one table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.copy("lake_events")
    loads.append_with_user_agent(
        table, workspace.read("outbox_events"), workspace.users()
    )
    return table.read().select(
        "event_id",
        "user_id",
        "country",
        "event_type",
        "event_time",
        "price",
        "user_agent",
    )


def lake_merge_backfill(
    spark: SparkSession, data_dir: str, processed_at: datetime = LOAD_TIME
) -> DataFrame:
    """Backfill missing lake events by replaying the topic; return the inserted rows."""
    workspace = Workspace(spark, data_dir)
    table = workspace.copy("lake_events")
    return loads.backfill_lake(
        table, workspace.messages(), workspace.users(), processed_at
    )


def lake_dedupe_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated copy of the lake."""
    workspace = Workspace(spark, data_dir)
    return lake.write_deduplicated_copy(
        spark, workspace.read("lake_events"), workspace.path("clean")
    ).read()


def lake_reenrich_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing user profiles in the lake; return all events with their profile columns."""
    workspace = Workspace(spark, data_dir)
    table = workspace.copy("lake_events")
    lake.fill_missing_profiles(table, workspace.users())
    return table.read().select(
        "event_id",
        "user_id",
        *PROFILE_COLUMNS,
        "event_type",
        "event_time",
        "processed_at",
    )


def serving_repair_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing serving events from the lake; return the inserted rows."""
    workspace = Workspace(spark, data_dir)
    return loads.repair_serving(
        workspace.copy("serving_events"), workspace.read("lake_events")
    )


def daily_rollup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup up to two days before the latest load, refresh twice and return it."""
    workspace = Workspace(spark, data_dir)
    events = workspace.read("lake_events")
    last_processed_at = get_time_span(events, "processed_at").newest
    summary = rollup.summary_table(spark, workspace.path("summary"))
    table = Table.create(spark, workspace.path("lake_events"), LAKE_EVENT, [EVENT_DATE])
    batch_id = sum(
        (F.col("processed_at") > last_processed_at - days * DAY).cast("int")
        for days in (2, 1)
    )
    for parts in _stage_batches(table, events, batch_id, 3):
        table.commit("append", parts)
        rollup.refresh_summary(summary, table)
    return summary.read()


def users_insert_if_absent(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Load signups into the user table; return all users, flagging new ones as `inserted`."""
    workspace = Workspace(spark, data_dir)
    table = workspace.copy("user_profiles")
    existing_write_ids = {part.write for part in table.current().parts}
    invalid_signups = users.invalid_signup_table(
        spark, workspace.path("invalid_signups")
    )
    users.insert_new_users(
        table, workspace.read("user_signups"), invalid_signups, loaded_at
    )
    is_inserted = ~F.col("write").isin(existing_write_ids)
    return table.scan().select(*USER.names, is_inserted.alias("inserted"))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the profile history with a validity interval per version (SCD Type 2)."""
    workspace = Workspace(spark, data_dir)
    versions = profile_history(workspace.users(), workspace.read("profile_changes"))
    sort_columns = ["user_id", "version"]
    table = Table.create(
        spark, workspace.path("history"), versions.schema, order_by=sort_columns
    )
    table.overwrite(versions)
    return table.read()


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted users from the user table and both event stores; return counts per table."""
    workspace = Workspace(spark, data_dir)
    deleted_user_ids = materialize(
        users.get_deleted_user_ids(workspace.read("profile_changes"))
    )

    def erase_from_table(name: str) -> DataFrame:
        table = workspace.copy(name)
        erasure = users.erase_users(table, deleted_user_ids)
        return table.read().agg(
            F.lit(name).alias("table_name"),
            F.lit(workspace.read(name).count()).cast("long").alias("rows_before"),
            F.lit(erasure.rows_removed).cast("long").alias("rows_removed"),
            F.lit(erasure.users_removed).cast("long").alias("users_removed"),
            F.count("*").alias("rows_after"),
        )

    table_names = ("user_profiles", "lake_events", "serving_events")
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(erase_from_table, name) for name in table_names]
        ),
    )
