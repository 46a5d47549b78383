"""Streaming ingestion: parse messages, enrich with user profiles, and append to every sink."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.events import (
    STORED_FIELDS,
    enrich,
    is_servable,
    parse_messages,
    rejection_columns,
    to_serving,
)
from footfall.schemas import MESSAGE_POSITION
from footfall.session import run_concurrently
from footfall.sources.catalog import CatalogLake
from footfall.sources.database import DatabaseTable, append_serving_events
from footfall.sources.files import Location
from footfall.sources.scratch import cached
from footfall.sources.table import CommitMarker, Table
from footfall.streaming.runner import StreamRun, users_for

# A sink receives a batch and its commit marker. The batch contains enriched events with their
# message position and time. For non-servable messages, `refused` holds the raw bytes and the
# rejection reason.
Sink = Callable[[DataFrame, CommitMarker], object]

_MESSAGE_METADATA_COLUMNS = (*MESSAGE_POSITION, "msg_time")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SinkResult:
    """The outcome of an attempt to write one batch to one sink."""

    sink: str
    seconds: float
    error: Exception | None


# A monitor receives the same arguments as a sink, plus the batch start time and the sink results.
Monitor = Callable[[DataFrame, CommitMarker, datetime, Sequence[SinkResult]], None]


class SinkError(RuntimeError):
    """Raised when one or more sinks fail to write a batch. They are retried on restart."""


@dataclass(frozen=True)
class _SinkWithMetadata:
    """A sink with metadata used during ingestion. The defaults are safe for any plain function."""

    write: Sink
    # Whether the sink has already committed the batch with this marker.
    has: Callable[[CommitMarker], bool] = lambda mark: False
    # Whether the sink needs columns beyond the lake schema: message metadata or `refused`.
    needs_message: bool = True

    def __call__(self, events: DataFrame, mark: CommitMarker) -> object:
        return self.write(events, mark)


def lake_sink(lake: Table) -> Sink:
    """Return a sink that appends every event to a table, exactly once."""
    return _SinkWithMetadata(lake.append, lake.has, needs_message=False)


def serving_sink(serving: Table) -> Sink:
    """Return a sink that appends servable events to the serving table, exactly once."""

    def write(events: DataFrame, mark: CommitMarker) -> None:
        serving.append(to_serving(events), mark)

    return _SinkWithMetadata(write, serving.has, needs_message=False)


def quarantine_sink(quarantine: Table) -> Sink:
    """Return a sink that appends non-servable messages to a quarantine table, exactly once."""

    def write(events: DataFrame, mark: CommitMarker) -> None:
        rejected = events.filter(F.col("refused").isNotNull())
        quarantine.append(
            rejected.select(*_MESSAGE_METADATA_COLUMNS, "refused.*"), mark
        )

    return _SinkWithMetadata(write, quarantine.has)


def _with_success_markers(
    append: Callable[[DataFrame], None], marker_dir: Location
) -> Sink:
    """Wrap `append` in a sink that writes a success marker file after each completed batch.

    This prevents duplicates when a batch is replayed because another sink failed. A batch is only
    appended again if the stream stops between the append and the marker write.
    """

    def marker_path(mark: CommitMarker) -> Location:
        return marker_dir / mark.writer / str(mark.position)

    def write(events: DataFrame, mark: CommitMarker) -> None:
        if not marker_path(mark).exists():
            append(events)
            marker_path(mark).publish(b"")

    return _SinkWithMetadata(
        write, lambda mark: marker_path(mark).exists(), needs_message=False
    )


def database_sink(table: DatabaseTable, marker_dir: str) -> Sink:
    """Return a sink that appends servable events to a database, at least once."""
    return _with_success_markers(
        partial(append_serving_events, table), Location(table.spark, marker_dir)
    )


def catalog_sink(lake: CatalogLake, marker_dir: str) -> Sink:
    """Return an at-least-once sink that appends all events to a catalog table, created if absent."""
    lake.create()
    return _with_success_markers(lake.append, Location(lake.spark, marker_dir))


def _parse_batch(messages: DataFrame) -> DataFrame:
    """Parse messages into events, retaining the raw bytes only for rejected messages."""
    rejection_details = rejection_columns()
    rejection_struct = F.when(
        ~is_servable(), F.struct("msg_key", "msg_value", *rejection_details)
    ).alias("refused")
    return (
        parse_messages(messages)
        .withColumns(rejection_details)
        .select(*STORED_FIELDS, *_MESSAGE_METADATA_COLUMNS, rejection_struct)
    )


def _all_sinks_committed(
    sinks: Sequence[_SinkWithMetadata], mark: CommitMarker
) -> bool:
    """Return whether every sink has committed the batch.

    A failed check counts as uncommitted, so one broken sink does not block writes to the others.
    """
    try:
        return all(sink.has(mark) for sink in sinks)
    except Exception as error:
        log.warning(
            "a sink cannot tell whether it has batch %d: %s", mark.position, error
        )
        return False


def _write_to_sink(
    name: str, sink: Sink, events: DataFrame, mark: CommitMarker
) -> SinkResult:
    start_time = time.monotonic()
    try:
        sink(events, mark)
    except Exception as error:
        log.error("sink %s failed on batch %d: %s", name, mark.position, error)
        return SinkResult(name, time.monotonic() - start_time, error)
    return SinkResult(name, time.monotonic() - start_time, None)


def start_ingest(
    messages: DataFrame,
    read_users: Callable[[], DataFrame],
    sinks: Mapping[str, Sink],
    run: StreamRun,
    monitor: Monitor | None = None,
) -> StreamingQuery:
    """Start streaming `messages` into the named `sinks`.

    Users are reloaded for each batch, so profile changes apply only to later events. Late,
    duplicate and malformed messages are all retained. Each batch is computed once and written to
    all sinks concurrently. If one fails, the others still receive the batch; the stream then stops
    without committing it, and a restart writes it only to the sinks that are missing it.

    Unless a `monitor` is set, a replayed batch that all sinks have committed is skipped without
    being read. `messages` must therefore be stateless, since Spark only saves state when a batch
    is computed.
    """
    wrapped_sinks = [
        sink if isinstance(sink, _SinkWithMetadata) else _SinkWithMetadata(sink)
        for sink in sinks.values()
    ]
    extra_columns = (
        [*_MESSAGE_METADATA_COLUMNS, "refused"]
        if monitor or any(sink.needs_message for sink in wrapped_sinks)
        else []
    )

    def process_batch(batch: DataFrame, mark: CommitMarker) -> None:
        if not monitor and _all_sinks_committed(wrapped_sinks, mark):
            return
        started_at = datetime.now(UTC)
        with (
            users_for(batch, read_users()) as users,
            cached(enrich(batch, users, started_at, extra_columns)) as events,
        ):
            # The count also populates the cache, so the sinks do not each recompute the batch.
            if events.count() == 0:
                return
            write_tasks = [
                partial(_write_to_sink, name, sink, events, mark)
                for name, sink in sinks.items()
            ]
            results = run_concurrently(batch.sparkSession, write_tasks)
            if monitor:
                monitor(events, mark, started_at, results)
        if failures := [result for result in results if result.error]:
            names = ", ".join(result.sink for result in failures)
            raise SinkError(
                f"batch {mark.position} was refused by: {names}"
            ) from failures[0].error

    return run.start(
        _parse_batch(messages).select(*STORED_FIELDS, *extra_columns), process_batch
    )
