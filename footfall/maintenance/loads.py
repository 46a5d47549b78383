"""Batch jobs that add events to the stores: bulk loads, backfills and repairs."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from footfall.operators.events import (
    STORED_FIELDS,
    enrich,
    flatten_events,
    is_servable,
    parse_messages,
    get_rejected_messages,
    to_serving,
)
from footfall.operators.joins import lookup, prefilter_by_keys
from footfall.schemas import MESSAGE, MESSAGE_POSITION, SERVING_ORDER, struct_of
from footfall.sources.scratch import materialize
from footfall.sources.table import Table, by_day

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Counts of the messages loaded and rejected by a bulk load into the serving table."""

    loaded: int
    refused: int


def load_serving(
    serving: Table,
    messages: DataFrame,
    users: DataFrame,
    loaded_at: datetime | None = None,
) -> LoadResult:
    """Bulk-load messages into the serving table as sorted files with non-overlapping key ranges."""
    metrics = Observation()
    events = parse_messages(messages, STORED_FIELDS).select(
        *STORED_FIELDS, "msg_offset"
    )
    count_aggs = F.count_if(is_servable()).alias("loaded"), F.count_if(
        ~is_servable()
    ).alias("refused")
    # Range partitioning samples the data in a separate pass, so materialize to avoid parsing twice.
    parsed = materialize(events.observe(metrics, *count_aggs).filter(is_servable()))
    serving_df = to_serving(
        enrich(parsed, users, loaded_at, ["msg_offset"]), ["msg_offset"]
    )
    repartitioned_df = serving_df.repartitionByRange(*SERVING_ORDER, "msg_offset")
    serving.commit(
        "append", serving.stage(repartitioned_df, "append", distributed=True)
    )
    result = LoadResult(**metrics.get)
    log.info("loaded %s: %s", serving.path, result)
    return result


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Get or create the table that stores rejected messages with their raw bytes."""
    schema = StructType(
        [*MESSAGE, *struct_of(reason=StringType(), missing=StringType())]
    )
    return Table.create(
        spark, path, schema, [by_day("msg_date", "msg_time")], MESSAGE_POSITION
    )


def quarantine_rejected(quarantine: Table, messages: DataFrame) -> None:
    """Quarantine messages rejected by the serving table, skipping those already quarantined."""
    existing_positions = quarantine.read().select(*MESSAGE_POSITION)
    quarantine.append(
        get_rejected_messages(messages).join(
            existing_positions, list(MESSAGE_POSITION), "left_anti"
        )
    )


def backfill_lake(
    lake: Table,
    messages: DataFrame,
    users: DataFrame,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Insert the earliest message for each event id missing from the lake and return the new rows.

    A resent event may have a different timestamp, so ids are checked against the entire lake.
    """
    arrival_order = F.struct("msg_time", *MESSAGE_POSITION)
    fields = F.struct(*[field for field in STORED_FIELDS if field != "event_id"])
    missing_events = (
        parse_messages(messages, STORED_FIELDS)
        .filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min_by(fields, arrival_order).alias("event"))
        .join(lake.read().select("event_id").distinct(), "event_id", "left_anti")
        .select("event_id", "event.*")
    )
    return lake.read(lake.append(enrich(missing_events, users, processed_at)))


def repair_serving(serving: Table, lake_rows: DataFrame) -> DataFrame:
    """Append and return the servable lake rows whose event id is missing from the serving table.

    The stores are compared on event id only, and full rows are fetched just for the missing ids.
    """
    servable = to_serving(lake_rows)
    missing_ids = materialize(
        servable.select("event_id", F.lit(False).alias("served"))
        .union(serving.read().select("event_id", F.lit(True)))
        .groupBy("event_id")
        .agg(F.bool_or("served").alias("served"))
        .filter(~F.col("served"))
        .select("event_id")
    )
    missing_events = lookup(
        prefilter_by_keys(servable, missing_ids, "event_id"),
        missing_ids,
        ["event_id"],
        "left_semi",
    )
    return serving.read(serving.append(missing_events))


def append_with_user_agent(
    lake: Table, client_events: DataFrame, users: DataFrame
) -> None:
    """Add `user_agent` to the lake schema and append client events that include it."""
    lake.add_column("user_agent", StringType())
    lake.append(enrich(flatten_events(client_events), users, keep=["user_agent"]))
