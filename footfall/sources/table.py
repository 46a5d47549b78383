"""Partitioned Parquet tables with atomic commits.

Parquet directories cannot be swapped atomically, so data files are immutable. Each write goes to
a new directory, and a small version file then lists the table's partition directories:

    data/write=append-9f3c.../event_date=2026-03-01/type_key=click/part-....parquet
    versions/00000007.json

A job that fails before writing its version file leaves the table unchanged. The file also records
each writer's last committed position, which makes batch replays idempotent. For concurrent writers
or other engines, store the lake in a catalog table whose format supports them (`sources.catalog`).
"""

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from footfall.functions.time import utc_day_sql
from footfall.session import preferring
from footfall.sources.files import Location

_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_WRITE_PARTITION_FIELD = StructField("write", StringType())
_GLOB_CHARACTERS = frozenset("*?[]{}\\")


class TableError(RuntimeError):
    """Raised when a table or version is missing, or a change cannot be committed safely."""


class PartitionColumn(NamedTuple):
    """A partition column derived from a SQL expression that must produce path-safe values."""

    name: str
    type: str
    expression: str


def by_day(name: str, time_column: str) -> PartitionColumn:
    """Partition by the UTC date of a timestamp column."""
    return PartitionColumn(name, "date", utc_day_sql(time_column))


def by_bucket(key: str, num_buckets: int) -> PartitionColumn:
    """Partition by the hash of a column."""
    return PartitionColumn(
        "bucket", "int", f"cast(pmod(xxhash64({key}), {num_buckets}) as int)"
    )


def write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the preferred settings for partitioned writes."""
    settings = {
        # The default timestamp encoding has no statistics, which prevents data skipping by time.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Even a small batch writes one file per partition, so spread the work across cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    }
    return preferring(spark, settings)


class Part(NamedTuple):
    """One partition directory from a single write. Partition values are stored as strings."""

    write: str
    partition: tuple[str | None, ...]


class CommitMarker(NamedTuple):
    """A writer and its position, such as a stream and its batch ID, for idempotent commits."""

    writer: str
    position: int


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the newly created, empty table."""

    schema: StructType
    partition_by: tuple[PartitionColumn, ...]
    order_by: tuple[str, ...]
    added_columns: tuple[str, ...] = ()
    number: int = 0
    operation: str = "create"
    marks: Mapping[str, int] = field(default_factory=dict)
    parts: tuple[Part, ...] = ()

    @property
    def partition_names(self) -> list[str]:
        """The partition column names."""
        return [column.name for column in self.partition_by]

    def has(self, marker: CommitMarker | None) -> bool:
        """Return whether this version includes the commit identified by `marker`."""
        if marker is None or marker.writer not in self.marks:
            return False
        return self.marks[marker.writer] >= marker.position

    def to_json(self) -> str:
        """Serialize this version to JSON."""
        parts = [part._asdict() for part in self.parts]
        return json.dumps(
            vars(self) | {"schema": self.schema.jsonValue(), "parts": parts}
        )

    @classmethod
    def from_json(cls, text: str) -> "Version":
        """Deserialize a version from JSON."""
        raw = json.loads(text)
        parsed = {
            "schema": StructType.fromJson(raw["schema"]),
            "partition_by": tuple(
                PartitionColumn(*column) for column in raw["partition_by"]
            ),
            "order_by": tuple(raw["order_by"]),
            "added_columns": tuple(raw["added_columns"]),
            "parts": tuple(
                Part(p["write"], tuple(p["partition"])) for p in raw["parts"]
            ),
        }
        return cls(**raw | parsed)

    def write(
        self, df: DataFrame, output_dir: Location, distributed: bool = False
    ) -> None:
        """Write `df` to `output_dir` using the table's schema, partitioning and sort order.

        Rows are rebalanced by partition, so small partitions produce one file and large ones are
        split across tasks. Set `distributed` to keep the input's distribution. Columns added with
        `Table.add_column` default to null if omitted, so older writers remain compatible.
        """

        def build_cast_expr(name: str, data_type: DataType) -> str:
            is_omitted = name in self.added_columns and name not in df.columns
            value = "null" if is_omitted else f"`{name}`"
            return f"cast({value} as {data_type.simpleString()}) as `{name}`"

        partition_cols = self.partition_names
        output_df = df.selectExpr(
            *[build_cast_expr(column.name, column.dataType) for column in self.schema],
            *[f"{column.expression} as {column.name}" for column in self.partition_by],
        )
        if not distributed:
            output_df = output_df.hint("rebalance", *partition_cols)
        if partition_cols or self.order_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, *self.order_by)
        with write_settings(df.sparkSession):
            output_df.write.parquet(output_dir.path, "append", partition_cols)


class Table:
    """A versioned Parquet table. It stores its own metadata, so it can be opened by path alone."""

    def __init__(self, spark: SparkSession, path: str):
        if not _GLOB_CHARACTERS.isdisjoint(path):
            raise TableError(
                f"Spark would read {path} as a pattern and miss the table's files"
            )
        self.spark = spark
        self.path = path
        self.data = Location(spark, path) / "data"
        self.versions = Location(spark, path) / "versions"
        self._last_seen: Version | None = None

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[PartitionColumn] = (),
        order_by: Sequence[str] = (),
    ) -> "Table":
        """Open the table at `path`, creating it and its parent directories if missing."""
        table = cls(spark, path)
        if not table.exists():
            table._publish(
                Version(schema.toNullable(), tuple(partition_by), tuple(order_by))
            )
        elif table.current().schema[: len(schema)] != schema.toNullable():
            raise TableError(f"{path} holds a table with other columns")
        return table

    def exists(self) -> bool:
        """Return whether a table exists at this path."""
        return self.version_file(0).exists()

    def current(self) -> Version:
        """Return the latest version committed by any writer."""
        cached = self._last_seen
        number = cached.number if cached else -1
        stride = 1
        # Version numbers are contiguous, so exponential search avoids a directory listing.
        while stride:
            if self.version_file(number + stride).exists():
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number < 0:
            raise TableError(f"there is no table at {self.path}")
        if not cached or cached.number != number:
            cached = self._last_seen = self.version(number)
        return cached

    def version_file(self, number: int) -> Location:
        """Return the location of a version's metadata file."""
        return self.versions / f"{number:08d}.json"

    def version(self, number: int) -> Version:
        """Load a version by number. Its data may have been deleted; see `maintenance.cleanup`."""
        if not (file := self.version_file(number)).exists():
            raise TableError(f"{self.path} has no version {number}")
        return Version.from_json(file.read_text())

    def has(self, marker: CommitMarker | None) -> bool:
        """Return whether the change identified by `marker` has been committed."""
        return self.current().has(marker)

    def read(self, parts: Iterable[Part] | None = None) -> DataFrame:
        """Read the full table, or only the given `parts`."""
        version = self.current()
        return self._open("parquet", version.schema, version, parts).select(
            *version.schema.names
        )

    def scan(self, parts: Iterable[Part] | None = None) -> DataFrame:
        """Like `read`, but include the partition columns, `write`, `data_file` and `row_in_file`.

        Filters on the partition columns enable partition pruning.
        """
        version = self.current()
        return self._open("parquet", version.schema, version, parts).selectExpr(
            "*",
            "_metadata.file_path as data_file",
            "_metadata.row_index as row_in_file",
        )

    def files(self, parts: Iterable[Part] | None = None) -> DataFrame:
        """List each data file's `path`, `length` and partition columns without opening it."""
        schema = self.spark.read.load([], "binaryFile").schema
        return self._open("binaryFile", schema, self.current(), parts).drop("content")

    def partitions_of(self, df: DataFrame) -> set[tuple[str | None, ...]]:
        """Return the partitions that `df` would be written to."""
        exprs = [
            F.expr(column.expression).cast("string")
            for column in self.current().partition_by
        ]
        return {tuple(row) for row in df.select(*exprs).distinct().collect()}

    def parts_in(self, partitions: Collection[tuple[str | None, ...]]) -> list[Part]:
        """Return the current parts in the given partitions."""
        return [part for part in self.current().parts if part.partition in partitions]

    def parts_touched_by(self, df: DataFrame) -> list[Part]:
        """Return the current parts in the partitions that `df` would be written to."""
        return self.parts_in(self.partitions_of(df)) if self.current().parts else []

    def parts_holding(self, scanned_df: DataFrame) -> list[Part]:
        """Return the source parts of rows read with `scan`."""
        exprs = [F.col(name).cast("string") for name in self.current().partition_names]
        part_rows = scanned_df.select("write", *exprs).distinct().collect()
        return [Part(write_id, tuple(partition)) for write_id, *partition in part_rows]

    def parts_on_disk(self, write_id: str = "*") -> list[Part]:
        """List the parts in storage, including those that no version references."""
        segments = [
            f"write={write_id}",
            *[f"{name}=*" for name in self.current().partition_names],
        ]
        parts = []
        for part_dir in self.data.find("/".join(segments)):
            name, *values = [
                segment.split("=", 1)[1] for segment in part_dir.split("/")
            ]
            parts.append(
                Part(name, tuple(None if v == _NULL_FOLDER else v for v in values))
            )
        return parts

    def folders_of(self, parts: Iterable[Part]) -> list[Location]:
        """Return the directory of each part."""
        partition_cols = self.current().partition_names

        def get_part_dir(part: Part) -> Location:
            values = (
                _NULL_FOLDER if value is None else value for value in part.partition
            )
            segments = (
                f"{name}={value}" for name, value in zip(partition_cols, values)
            )
            return self.data / "/".join([f"write={part.write}", *segments])

        return [get_part_dir(part) for part in parts]

    def stage(self, df: DataFrame, label: str, distributed: bool = False) -> list[Part]:
        """Stage `df` with `Version.write`. Readers do not see the new parts until committed."""
        staging_dir = self.data.new_folder(f"write={label}")
        self.current().write(df, staging_dir, distributed)
        return self.parts_on_disk(staging_dir.path.rsplit("=", 1)[1])

    def commit(
        self,
        operation: str,
        added: Sequence[Part] = (),
        removed: Collection[Part] = (),
        marker: CommitMarker | None = None,
    ) -> None:
        """Commit a version that replaces the `removed` parts with the staged `added` parts.

        Concurrently appended parts are preserved. Raises `TableError` if another job has already
        replaced one of the `removed` parts or commits at the same time.
        """
        version = self.current()
        removed_parts = set(removed)
        if version.has(marker):
            return
        if not removed_parts.issubset(version.parts):
            raise TableError(f"{self.path} changed during {operation}; run it again")
        parts = (*(part for part in version.parts if part not in removed_parts), *added)
        markers = (
            {**version.marks, marker.writer: marker.position}
            if marker
            else version.marks
        )
        self._publish_after(version, operation, parts=parts, marks=markers)

    def append(self, df: DataFrame, marker: CommitMarker | None = None) -> list[Part]:
        """Append `df` unless `marker` is already committed, and return the new parts."""
        return self.replace((), df, "append", marker)

    def overwrite(
        self, df: DataFrame, marker: CommitMarker | None = None
    ) -> list[Part]:
        """Overwrite the entire table with `df`."""
        return self.replace(self.current().parts, df, "overwrite", marker)

    def replace(
        self,
        parts: Collection[Part],
        df: DataFrame,
        operation: str,
        marker: CommitMarker | None = None,
    ) -> list[Part]:
        """Replace `parts` with `df` unless `marker` is already committed."""
        if self.has(marker):
            return []
        staged_parts = self.stage(df, operation)
        if staged_parts or parts or marker:
            self.commit(operation, staged_parts, parts, marker)
        return staged_parts

    def add_column(self, name: str, data_type: DataType) -> None:
        """Add a column if missing. No files are rewritten; existing rows read it as null."""
        version = self.current()
        if name not in version.schema.names:
            schema = StructType([*version.schema, StructField(name, data_type)])
            added_columns = (*version.added_columns, name)
            self._publish_after(
                version, "add_column", schema=schema, added_columns=added_columns
            )
        elif version.schema[name].dataType != data_type:
            raise TableError(f"{self.path} has a column {name} of another type")

    def _open(
        self,
        file_format: str,
        schema: StructType,
        version: Version,
        parts: Iterable[Part] | None,
    ) -> DataFrame:
        part_fields = [
            StructField(c.name, DataType.fromDDL(c.type)) for c in version.partition_by
        ]
        reader = self.spark.read.schema(
            StructType([*schema, _WRITE_PARTITION_FIELD, *part_fields])
        )
        paths = [
            loc.path
            for loc in self.folders_of(version.parts if parts is None else parts)
        ]
        if not paths:
            return reader.parquet()
        # Cap partition discovery parallelism; Spark otherwise starts one task per directory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with preferring(self.spark, listing_settings):
            return reader.load(paths, file_format, basePath=self.data.path)

    def _publish(self, version: Version) -> None:
        try:
            self.version_file(version.number).publish(version.to_json().encode())
        except FileExistsError as error:
            raise TableError(
                f"another job has just changed {self.path}; run it again"
            ) from error
        self._last_seen = version

    def _publish_after(self, version: Version, operation: str, **changes) -> None:
        self._publish(
            replace(version, number=version.number + 1, operation=operation, **changes)
        )
