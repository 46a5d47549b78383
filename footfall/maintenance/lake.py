"""Time travel, deduplication and profile backfills for the lake."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from footfall.operators.joins import lookup
from footfall.schemas import LAKE_EVENT, PROFILE_COLUMNS
from footfall.sources.stores import lake_table
from footfall.sources.table import Table

# Columns added during ingestion, in the sort order used to choose between duplicates.
_INGEST_COLUMNS = ("processed_at", *PROFILE_COLUMNS)
_EVENT_COLUMNS = tuple(name for name in LAKE_EVENT.names if name not in _INGEST_COLUMNS)


def get_commit_history(lake_rows: DataFrame) -> DataFrame:
    """Return the commit time and event count of each batch in the lake."""
    batches = lake_rows.groupBy(F.col("processed_at").alias("committed_at"))
    return batches.agg(F.count("*").alias("events"))


def as_of(lake_rows: DataFrame, moment: datetime | Column) -> DataFrame:
    """Return the rows committed at or before `moment`.

    Every row stores its batch timestamp, so this still works after compaction and version expiry.
    To see rows that have since been updated or deleted, read an earlier table version instead.
    """
    return lake_rows.filter(F.col("processed_at") <= moment)


def deduplicate_events(lake_rows: DataFrame) -> DataFrame:
    """Keep the earliest row for each event, with its number of occurrences in `copies`.

    Rows are duplicates if they have a non-null event id and match on all client-supplied columns.
    """
    has_id = F.col("event_id").isNotNull()
    deduplicated = (
        lake_rows.filter(has_id)
        .groupBy(*_EVENT_COLUMNS)
        .agg(
            F.min(F.struct(*_INGEST_COLUMNS)).alias("earliest"),
            F.count("*").alias("copies"),
        )
        .select(*_EVENT_COLUMNS, "earliest.*", "copies")
    )
    events_without_id = lake_rows.filter(~has_id).select(
        *LAKE_EVENT.names, F.lit(1).alias("copies")
    )
    return events_without_id.unionByName(deduplicated)


def write_deduplicated_copy(
    spark: SparkSession, lake_rows: DataFrame, path: str
) -> Table:
    """Write the output of `deduplicate_events` to `path`, using the lake's table layout."""
    target_table = lake_table(spark, path)
    target_table.add_column("copies", LongType())
    target_table.overwrite(deduplicate_events(lake_rows))
    return target_table


def fill_missing_profiles(lake: Table, users: DataFrame) -> int:
    """Backfill events whose profile columns are all null with the user's current profile, if any.

    Only folders containing such events are rewritten. Returns the number of folders rewritten.
    """
    is_profile_missing = reduce(
        and_, (F.col(name).isNull() for name in PROFILE_COLUMNS)
    )
    profiles = users.select("user_id", F.struct(*PROFILE_COLUMNS).alias("profile"))
    parts = lake.parts_holding(
        lookup(
            lake.scan().filter(is_profile_missing), profiles, ["user_id"], "left_semi"
        )
    )
    if parts:
        existing_df = lake.read(parts)
        backfilled_df = lookup(
            existing_df.filter(is_profile_missing), profiles, ["user_id"], "left"
        ).withColumns({name: F.col("profile")[name] for name in PROFILE_COLUMNS})
        lake.replace(
            parts,
            existing_df.filter(~is_profile_missing).unionByName(
                backfilled_df.drop("profile")
            ),
            "reenrich",
        )
    return len(parts)
