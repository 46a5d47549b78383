"""Stateful streams for event deduplication and cart-to-checkout matching.

Both look up events by key in Spark's state store, so batch cost is independent of history size.
Neither sets a watermark, because a duplicate or matching event can arrive arbitrarily late.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructType

from footfall.functions.text import non_empty
from footfall.functions.time import MINUTE, to_micros, micros_between, time_bucket
from footfall.operators.events import parse_messages, parse_messages_by_type
from footfall.schemas import (
    ADD_TO_CART,
    CHECKOUT,
    LAKE_EVENT,
    MESSAGE,
    MESSAGE_POSITION,
)
from footfall.session import preferring
from footfall.sources.files import Location
from footfall.sources.scratch import cached
from footfall.sources.table import CommitMarker, Table, by_day
from footfall.streaming.runner import StreamRun

EVENT_KEY = ("event_id", "user_id", "event_type", "event_time")


def message_table(spark: SparkSession, path: str) -> Table:
    """Get or create a table of raw messages with their event key columns."""
    schema = StructType([*MESSAGE, *(LAKE_EVENT[name] for name in EVENT_KEY)])
    return Table.create(
        spark, path, schema, [by_day("msg_date", "msg_time")], MESSAGE_POSITION
    )


def start_deduplication(
    messages: DataFrame, unique: Table, without_id: Table, run: StreamRun
) -> StreamingQuery:
    """Deduplicate messages into `unique`, routing all those with no event id to `without_id`."""
    has_id = F.col("event_id").isNotNull()

    def process_batch(batch: DataFrame, mark: CommitMarker) -> None:
        with cached(batch):
            # Force evaluation so Spark saves state, even if both tables already have the batch.
            batch.count()
            unique.append(batch.filter(has_id), mark)
            without_id.append(batch.filter(~has_id), mark)

    # Messages without an id are also keyed by partition and offset, so they are never dropped.
    fallback_keys = {
        f"own_{name}": F.when(~has_id, F.col(name)) for name in MESSAGE_POSITION
    }
    events = parse_messages(messages, EVENT_KEY).withColumns(fallback_keys)
    return run.start(events.dropDuplicates([*EVENT_KEY, *fallback_keys]), process_batch)


def match_table(spark: SparkSession, path: str) -> Table:
    """Get or create the output table for `start_cart_matching`."""
    schema = DataType.fromDDL(
        "user_id string, session_id string, cart_id string, cart_time timestamp,"
        " checkout_id string, checkout_time timestamp"
    )
    return Table.create(
        spark, path, schema, [by_day("day", "checkout_time")], ["checkout_time"]
    )


def join_carts_to_checkouts(
    messages: DataFrame, within: timedelta, doubled: str = CHECKOUT
) -> DataFrame:
    """Join each add-to-cart event to every checkout up to `within` later in the same session.

    The join key includes a time bucket, which spreads a busy session across tasks and state rows
    and compares a cart only with checkouts in the same or next bucket. This requires replicating
    events of the `doubled` type into two buckets, so it should be the less frequent type.
    """
    if doubled not in (ADD_TO_CART, CHECKOUT):
        raise ValueError(
            f"doubled must be {ADD_TO_CART!r} or {CHECKOUT!r}, got {doubled!r}"
        )
    session_keys = ["user_id", "session_id"]
    fields = [*session_keys, "event_id", "event_time"]

    def prepare_join_side(
        event_type: str, prefix: str, bucket_offset: int
    ) -> DataFrame:
        events = parse_messages_by_type(messages, event_type, fields).select(fields)
        valid_events = events.filter(non_empty("session_id")).dropna()
        deduplicated = valid_events.dropDuplicates(fields).toDF(
            *session_keys, f"{prefix}_id", f"{prefix}_time"
        )
        bucket = time_bucket(f"{prefix}_time", within)
        if event_type == doubled:
            bucket = F.explode(F.array(bucket, bucket + bucket_offset))
        return deduplicated.withColumn("slot", bucket)

    carts = prepare_join_side(ADD_TO_CART, "cart", 1)
    checkouts = prepare_join_side(CHECKOUT, "checkout", -1)
    in_match_window = micros_between("cart_time", "checkout_time").between(
        1, to_micros(within)
    )
    return (
        carts.join(checkouts, [*session_keys, "slot"])
        .filter(in_match_window)
        .drop("slot")
    )


def _get_replicated_event_type(checkpoint: Location) -> str:
    """Return the event type the join replicates, pinning it in the checkpoint on first use.

    Checkpoints with existing state but no recorded type replicate add-to-cart events.
    """
    type_file = checkpoint / "doubled_type"
    if not type_file.exists():
        has_state = (checkpoint / "offsets").exists()
        type_file.publish((ADD_TO_CART if has_state else CHECKOUT).encode())
    return type_file.read_text()


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that reduce RocksDB's per-partition overhead, or none for other providers."""
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if provider and not provider.endswith(".RocksDBStateStoreProvider"):
        return {}
    return {
        # Open and commit one state store instead of four. Existing checkpoints keep their format.
        "spark.sql.streaming.join.stateFormatVersion": "3",
        # Otherwise each store preallocates 4 MB of disk, regardless of its size.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }


def start_cart_matching(
    messages: DataFrame, matches: Table, run: StreamRun, within: timedelta = 30 * MINUTE
) -> StreamingQuery:
    """Append each `join_carts_to_checkouts` match exactly once, regardless of arrival order."""

    def process_batch(batch: DataFrame, mark: CommitMarker) -> None:
        if matches.has(mark):
            # Force evaluation: Spark only saves state when the batch is computed.
            batch.count()
        matches.append(batch, mark)

    spark = messages.sparkSession
    pairs = join_carts_to_checkouts(
        messages, within, _get_replicated_event_type(Location(spark, run.checkpoint))
    )
    with preferring(spark, _state_store_settings(spark)):
        return run.start(pairs, process_batch)
