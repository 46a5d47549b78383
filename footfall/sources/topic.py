"""Event topic implementations backed by a Kafka-compatible broker or a Parquet directory."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.ordered import RunningAggregate, with_running_aggregates
from footfall.schemas import MESSAGE
from footfall.sources.files import Location
from footfall.sources.scratch import materialized

StartingOffsets = Literal["latest", "earliest"]

# Per-core limits on micro-batch size when processing a backlog.
BATCH_MESSAGES_PER_CORE = 1_000_000
BATCH_BYTES_PER_CORE = 128 << 20

_START_FILE = "start_offsets.json"


class Topic(Protocol):
    """A partitioned message log with the `schemas.MESSAGE` schema."""

    def publish(self, messages: DataFrame) -> None:
        """Append messages with `msg_key` and `msg_value` columns."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def subscribe(
        self, checkpoint_dir: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """Read the topic as a stream. `start` is ignored when resuming from a checkpoint."""

    def offsets_due(self, checkpoint_dir: str) -> dict[int, range]:
        """Return per-partition offset ranges covering all unconsumed messages up to the log end."""


def _validate_starting_offsets(start: str) -> None:
    if start not in ("latest", "earliest"):
        raise ValueError(f"start must be 'latest' or 'earliest', got {start!r}")


def stream_files(location: Location, schema: StructType, **options: str) -> DataFrame:
    """Stream a Parquet file or growing directory in micro-batches of bounded size."""
    reader = location.spark.readStream.schema(schema)
    if "maxFilesPerTrigger" not in options:
        num_cores = location.spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)
    return reader.options(**options).parquet(location.stream_pattern())


def get_offset_ranges(messages: DataFrame) -> dict[int, range]:
    """Return the offset range that `messages` span in each topic partition."""
    bounds_df = messages.groupBy("topic_partition").agg(
        F.min("msg_offset"), F.max("msg_offset")
    )
    return {
        partition: range(first, last + 1)
        for partition, first, last in bounds_df.collect()
    }


def _offset_for_partition(offsets_json: str) -> Column:
    """Look up the offset for each row's topic partition in a JSON map, or null if missing."""
    offset_map = F.from_json(F.lit(offsets_json), "map<string,bigint>")
    return F.try_element_at(offset_map, F.col("topic_partition").cast("string"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options`, such as `maxOffsetsPerTrigger`, are passed through to the connector.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def consumer_options(self, start: StartingOffsets) -> dict[str, str]:
        """Return the Kafka source options."""
        _validate_starting_offsets(start)
        num_cores = self.spark.sparkContext.defaultParallelism
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            # Keying by user ID skews the partitions, so let Spark split the large ones.
            "minPartitions": str(num_cores),
            "maxOffsetsPerTrigger": str(num_cores * BATCH_MESSAGES_PER_CORE),
            **self.options,
        }

    def producer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.producer_options()).save()

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.consumer_options("earliest")
        )
        return from_kafka_records(reader.load())

    def subscribe(
        self, checkpoint_dir: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.consumer_options(start)
        )
        return from_kafka_records(reader.load())

    def offsets_due(self, checkpoint_dir: str) -> dict[int, range]:
        """Return pending offsets from active queries' last progress, avoiding a broker request."""
        reports = (query.lastProgress for query in self.spark.streams.active)
        sources = (
            s
            for report in reports
            if report
            for s in json.loads(report.json)["sources"]
        )
        return {
            int(partition): range(
                source["endOffset"][self.name].get(partition, 0), latest_offset
            )
            for source in sources
            if isinstance(source.get("latestOffset"), dict)
            for partition, latest_offset in source["latestOffset"]
            .get(self.name, {})
            .items()
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory. Concurrent publishers are not supported.

    `options`, such as `maxBytesPerTrigger`, are passed through to Spark's file stream source.
    """

    spark: SparkSession
    path: str
    partitions: int = 8
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        Location(self.spark, self.path).ensure_folder()

    def publish(self, messages: DataFrame) -> None:
        """Append messages in input order, assigning contiguous offsets within each partition."""
        end_offsets = {
            p: offsets.stop for p, offsets in self._ranges(note=True).items()
        }
        indexed_df = messages.withColumn("arrival", F.monotonically_increasing_id())
        routing_key = F.when(F.isnull("msg_key"), F.col("arrival")).otherwise(
            F.xxhash64("msg_key")
        )
        df = indexed_df.withColumn(
            "topic_partition", F.pmod(routing_key, F.lit(self.partitions))
        )
        with materialized(df) as df:
            aggs = {"place": RunningAggregate(F.sum, F.lit(1))}
            chunk_id = F.shiftright("arrival", 20)
            ranked_df = with_running_aggregates(
                df, ["topic_partition"], ["arrival"], aggs, chunk_id
            )
            offset = (
                F.coalesce(_offset_for_partition(json.dumps(end_offsets)), F.lit(0))
                + F.col("place")
                - 1
            )
            now = F.current_timestamp()
            self.deliver(ranked_df.withColumns({"msg_offset": offset, "msg_time": now}))

    def deliver(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, offset and timestamp."""
        messages.select(*MESSAGE.names).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE).parquet(self.path)

    def subscribe(
        self, checkpoint_dir: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        _validate_starting_offsets(start)
        offsets_file = Location(self.spark, checkpoint_dir) / _START_FILE
        if not offsets_file.exists():
            skip_ranges = self._ranges() if start == "latest" else {}
            offsets_file.publish(
                json.dumps({p: r.stop for p, r in skip_ranges.items()}).encode()
            )
        stream_df = stream_files(
            Location(self.spark, self.path), MESSAGE, **self.options
        )
        start_offset = _offset_for_partition(offsets_file.read_text())
        return stream_df.filter(
            start_offset.isNull() | (F.col("msg_offset") >= start_offset)
        )

    def offsets_due(self, checkpoint_dir: str) -> dict[int, range]:
        start_offsets = json.loads(
            (Location(self.spark, checkpoint_dir) / _START_FILE).read_text()
        )
        return {
            partition: range(
                start_offsets.get(str(partition), offsets.start), offsets.stop
            )
            for partition, offsets in self._ranges().items()
        }

    def _ranges(self, note: bool = False) -> dict[int, range]:
        """Return each partition's offset range, scanning only files missing from the offset index.

        Set `note` to persist the updated index.
        """
        index_dir = Location(self.spark, self.path) / "_offsets"
        names = index_dir.find("*.json")
        data_files = self.read().inputFiles()
        indexed, entries = (
            json.loads((index_dir / names[-1]).read_text()) if names else ([], [])
        )
        ranges = {partition: range(*bounds) for partition, *bounds in entries}
        if new_files := [unquote(file) for file in set(data_files).difference(indexed)]:
            new_messages = self.spark.read.schema(MESSAGE).parquet(*new_files)
            for partition, new in get_offset_ranges(new_messages).items():
                old = ranges.get(partition, new)
                ranges[partition] = range(
                    min(old.start, new.start), max(old.stop, new.stop)
                )
        if new_files and note:
            entries = [
                (p, offsets.start, offsets.stop) for p, offsets in ranges.items()
            ]
            (index_dir / f"{len(names):08d}.json").publish(
                json.dumps([data_files, entries]).encode()
            )
        return ranges
