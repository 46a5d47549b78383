"""Helpers for running streaming queries that commit each batch to tables exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.maintenance.cleanup import expire_versions, get_oldest_retained_version
from footfall.operators.joins import is_small, prefilter_by_keys
from footfall.session import preferring
from footfall.sources.scratch import cached
from footfall.sources.table import CommitMarker, Table

BatchHandler = Callable[[DataFrame, CommitMarker], None]

# Number of versions retained for in-flight readers when a stream rewrites a table.
VERSIONS_KEPT = 10

# The state partition count is fixed on a stream's first run, when the cluster may still be small.
CLUSTER_STATE_PARTITIONS = 200

_STREAM_SETTINGS = {
    # State never expires, to allow for late events, so store it on disk and upload only changelogs.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Batches are only cached for seconds, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@contextmanager
def users_for(batch: DataFrame, users: DataFrame) -> Iterator[DataFrame]:
    """Yield the user table, prefiltered to the batch's users if large, to avoid a full shuffle."""
    if is_small(users):
        yield users
    else:
        with cached(batch):
            yield prefilter_by_keys(users, batch, "user_id")


def trim_history(*tables: Table) -> None:
    """Periodically expire old table versions to delete files replaced by later batches."""
    for table in tables:
        if (
            table.current().number - get_oldest_retained_version(table)
            >= 2 * VERSIONS_KEPT
        ):
            expire_versions(table, VERSIONS_KEPT)


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger interval for a streaming query.

    Without an `interval`, the query processes all available input and then stops.
    """

    checkpoint: str
    interval: timedelta | None = None

    def start(
        self, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start the query, calling `handler` with each batch and its commit marker.

        The marker includes the query id that Spark stores in the checkpoint. A batch replayed after
        a restart gets the same marker, while a stream with a new checkpoint is never mistaken for
        an earlier one.
        """
        spark = df.sparkSession

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(
                batch, CommitMarker(f"stream-{query_id or self.checkpoint}", batch_id)
            )

        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.interval.total_seconds()} seconds"
            )
        sc = spark.sparkContext
        min_partitions = (
            1 if sc.master.startswith("local") else CLUSTER_STATE_PARTITIONS
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(
                max(sc.defaultParallelism, min_partitions)
            )
        }
        with preferring(spark, _STREAM_SETTINGS | shuffle_settings):
            return writer.foreachBatch(process_batch).start()
