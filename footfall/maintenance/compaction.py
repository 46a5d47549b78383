"""Compact the small files created by appends into fewer sorted files, without changing any rows."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from footfall.operators.joins import lookup
from footfall.sources.stores import filter_parts_by_days
from footfall.sources.table import Part, Table, TableError

TARGET_FILE_BYTES = 256 << 20

# Maximum total file size of partitions that share a task. Their shuffle size is several times this.
SHARED_TASK_BYTES = 16 << 20

# A long compaction commits after about this many files per core, so a failure loses little work.
FILES_PER_CORE_AND_COMMIT = 8

log = logging.getLogger(__name__)


class _PartitionStats(NamedTuple):
    parts: list[Part]
    files: int
    size: int


@dataclass(frozen=True)
class CompactionResult:
    """Counts of the partitions, rows and files rewritten by a compaction."""

    partitions: int = 0
    rows: int = 0
    files_before: int = 0
    files_after: int = 0


def _get_partition_stats(table: Table, parts: Sequence[Part]) -> list[_PartitionStats]:
    """Group parts by partition and compute each partition's file count and size in bytes."""
    by_partition = defaultdict(list)
    for part in parts:
        by_partition[part.partition].append(part)
    partition_columns = [
        F.col(name).cast("string") for name in table.current().partition_names
    ]
    totals = (
        table.files(parts)
        .groupBy(*partition_columns)
        .agg(F.count("*"), F.sum("length"))
        .collect()
    )
    return [
        _PartitionStats(by_partition[tuple(values)], num_files, size)
        for *values, num_files, size in totals
    ]


def _flatten_parts(partitions: Sequence[_PartitionStats]) -> list[Part]:
    return [part for partition in partitions for part in partition.parts]


def _bin_pack_partitions(
    table: Table, partitions: Sequence[_PartitionStats], target_bytes: int
) -> DataFrame:
    """Repartition rows so each task gets one table partition or a size-limited group of them.

    Hash partitioning would put several of the largest in one task, regardless of the task count.
    """
    snapshot = table.current()
    cores = table.spark.sparkContext.defaultParallelism
    max_task_bytes = min(
        SHARED_TASK_BYTES, target_bytes, sum(p.size for p in partitions) / cores
    )
    assignments, task_id, task_bytes = [], 0, 0
    for partition in partitions:
        if task_bytes and task_bytes + partition.size > max_task_bytes:
            task_id, task_bytes = task_id + 1, 0
        task_bytes += partition.size
        assignments.append({"values": partition.parts[0].partition, "_task": task_id})
    schema = pa.schema({"values": pa.list_(pa.string()), "_task": pa.int32()})
    partition_columns = [
        F.get("values", index).cast(field.type).alias(field.name)
        for index, field in enumerate(snapshot.partition_by)
    ]
    tasks_df = table.spark.createDataFrame(pa.Table.from_pylist(assignments, schema))
    df = table.scan(_flatten_parts(partitions))
    tasks_df = F.broadcast(tasks_df.select(*partition_columns, "_task"))
    assigned_df = lookup(df, tasks_df, snapshot.partition_names, "left", null_safe=True)
    return assigned_df.repartitionById(task_id + 1, "_task").drop("_task")


def _repartition_for_compaction(
    table: Table, partitions: Sequence[_PartitionStats], target_bytes: int
) -> DataFrame:
    """Read the partitions, bin-packing the small ones and range-partitioning the large ones."""
    snapshot = table.current()
    small = [partition for partition in partitions if partition.size <= target_bytes]
    large = [partition for partition in partitions if partition.size > target_bytes]
    df = _bin_pack_partitions(table, small, target_bytes)
    if large:
        num_ranges = sum(partition.size for partition in large) // target_bytes
        # The hash is a tiebreaker that lets a range boundary split a long run of equal sort keys.
        range_keys = [
            *snapshot.partition_names,
            *snapshot.order_by,
            F.hash("data_file", "row_in_file"),
        ]
        df = df.union(
            table.scan(_flatten_parts(large)).repartitionByRange(
                num_ranges, *range_keys
            )
        )
    return df


def _checksum_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for the row count (`rows`) and an order-independent `checksum`."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return [
        F.count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(28,0)")).alias("checksum"),
    ]


def _batch_partitions(
    partitions: Sequence[_PartitionStats], limit_bytes: int
) -> Iterator[list[_PartitionStats]]:
    """Group partitions into batches, closing each batch as soon as it reaches `limit_bytes`."""
    batch, batch_bytes = [], 0
    for partition in partitions:
        batch.append(partition)
        batch_bytes += partition.size
        if batch_bytes >= limit_bytes or partition is partitions[-1]:
            yield batch
            batch, batch_bytes = [], 0


def _compaction_label(target_bytes: int) -> str:
    return f"compact-{target_bytes}"


def _rewrite_partitions(
    table: Table, partitions: Sequence[_PartitionStats], target_bytes: int
) -> CompactionResult:
    """Rewrite the partitions, verify the row count and checksum, and commit."""
    old_parts = _flatten_parts(partitions)
    input_metrics = Observation()
    checksum_aggs = _checksum_aggregates(table.current().schema.names)
    repartitioned_df = _repartition_for_compaction(
        table, partitions, target_bytes
    ).observe(input_metrics, *checksum_aggs)
    new_parts = table.stage(
        repartitioned_df, _compaction_label(target_bytes), distributed=True
    )
    if (staged_df := table.read(new_parts)).agg(
        *checksum_aggs
    ).first().asDict() != input_metrics.get:
        raise TableError(
            f"the compacted files of {table.path} differ; they were not committed"
        )
    table.commit("compact", new_parts, old_parts)
    files_before = sum(partition.files for partition in partitions)
    return CompactionResult(
        len(partitions),
        input_metrics.get["rows"],
        files_before,
        len(staged_df.inputFiles()),
    )


def _compact(
    table: Table,
    parts: Sequence[Part],
    target_bytes: int,
    should_compact: Callable[[_PartitionStats], bool],
) -> CompactionResult:
    if not table.current().partition_by:
        raise TableError(f"{table.path} has no partitions to compact")

    def is_already_compact(partition: _PartitionStats) -> bool:
        first, *others = partition.parts
        is_compaction_output = not others and first.write.startswith(
            f"{_compaction_label(target_bytes)}-"
        )
        return partition.files == 1 or is_compaction_output

    candidates = [
        p
        for p in _get_partition_stats(table, parts)
        if not is_already_compact(p) and should_compact(p)
    ]
    commit_bytes = (
        FILES_PER_CORE_AND_COMMIT
        * table.spark.sparkContext.defaultParallelism
        * target_bytes
    )
    batch_results = [
        astuple(_rewrite_partitions(table, batch, target_bytes))
        for batch in _batch_partitions(candidates, commit_bytes)
    ]
    result = CompactionResult(*map(sum, zip(*batch_results)))
    log.info("compacted %s: %s", table.path, result)
    return result


def compact_serving(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact the serving table into sorted files with non-overlapping key ranges.

    Only days appended to since their last compaction are rewritten. Their rows are read first, so
    an unreadable file fails the job, and are verified before the new files are committed.
    """
    return _compact(table, table.current().parts, target_bytes, lambda partition: True)


def compact_lake(
    table: Table,
    first_day: date | None = None,
    last_day: date | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> CompactionResult:
    """Compact the lake partitions whose average file size is at most half the target size.

    If no date range is given, events without a timestamp are included.
    """
    parts = filter_parts_by_days(table.current().parts, first_day, last_day)
    return _compact(
        table, parts, target_bytes, lambda p: p.size <= p.files * target_bytes / 2
    )
