"""Per-batch ingestion progress log, used to monitor throughput and lag."""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from footfall.functions.time import seconds_between
from footfall.operators.events import is_servable
from footfall.sources.table import CommitMarker, Table, by_day
from footfall.sources.topic import get_offset_ranges
from footfall.streaming.ingest import SinkResult, Monitor

_LOG_SCHEMA = """
    stream string, batch_id bigint, sink string, outcome string, error string,
    started_at timestamp, messages bigint, servable bigint, enriched bigint,
    sink_seconds double, batch_seconds double, messages_per_second double,
    lag_seconds double, backlog_offsets bigint, next_offsets map<bigint, bigint>
"""


def progress_table(spark: SparkSession, path: str) -> Table:
    """Get or create the progress table, which has one row per batch attempt and sink."""
    schema = DataType.fromDDL(_LOG_SCHEMA)
    return Table.create(
        spark, path, schema, [by_day("day", "started_at")], ["started_at"]
    )


def _compute_batch_totals(events: DataFrame, finished_at: datetime) -> DataFrame:
    return events.agg(
        F.count("*").alias("messages"),
        F.count_if(is_servable()).alias("servable"),
        F.count("username").alias("enriched"),
        seconds_between(F.max("msg_time"), F.lit(finished_at)).alias("lag_seconds"),
    )


def _get_logged_offsets(log: Table, stream: str) -> dict[int, int]:
    """Return the last logged `next_offsets` per topic partition, for use after a restart."""
    stream_log = log.read().filter(F.col("stream") == stream)
    return stream_log.agg(F.max_by("next_offsets", "batch_id")).first()[0] or {}


def _sink_result_struct(delivery: SinkResult) -> Column:
    return F.struct(
        F.lit(delivery.sink).alias("sink"),
        F.lit("failed" if delivery.error else "written").alias("outcome"),
        F.lit(delivery.error and repr(delivery.error)).cast("string").alias("error"),
        F.lit(delivery.seconds).alias("sink_seconds"),
    )


def progress_monitor(
    log: Table, get_available_offsets: Callable[[], Mapping[int, range]]
) -> Monitor:
    """Return a monitor that logs every write attempt, including failures, to a `progress_table`.

    `lag_seconds` is the age of the batch's latest message when the batch finished.
    `backlog_offsets` is the number of offsets from `get_available_offsets` still unconsumed at that
    point, including those in partitions with no messages in the batch.
    """
    get_cached_offsets = cache(partial(_get_logged_offsets, log))

    def log_progress(
        events: DataFrame,
        mark: CommitMarker,
        started_at: datetime,
        results: Sequence[SinkResult],
    ) -> None:
        finished_at = datetime.now(UTC)
        batch_seconds = (finished_at - started_at).total_seconds()
        next_offsets = get_cached_offsets(mark.writer)
        for partition, consumed in get_offset_ranges(events).items():
            next_offsets[partition] = max(
                consumed.stop, next_offsets.get(partition, consumed.stop)
            )
        backlog = sum(
            len(
                range(
                    max(available.start, next_offsets.get(partition, available.start)),
                    available.stop,
                )
            )
            for partition, available in get_available_offsets().items()
        )
        batch_columns = {
            "backlog_offsets": F.lit(backlog),
            "next_offsets": F.map_from_arrays(
                F.lit(list(next_offsets)), F.lit(list(next_offsets.values()))
            ),
            "stream": F.lit(mark.writer),
            "batch_id": F.lit(mark.position),
            "started_at": F.lit(started_at),
            "batch_seconds": F.lit(batch_seconds),
            "messages_per_second": F.col("messages") / batch_seconds,
        }
        totals = _compute_batch_totals(events, finished_at).withColumns(batch_columns)
        log.append(
            totals.select("*", F.inline(F.array(*map(_sink_result_struct, results))))
        )

    return log_progress
