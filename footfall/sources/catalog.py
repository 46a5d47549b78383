"""Expose the lake as a named table in the Spark catalog, so that any SQL client can query it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.schemas import LAKE_EVENT
from footfall.sources.stores import ALL_TIME, EVENT_DATE, TYPE_KEY, TimeRange
from footfall.sources.table import TableError, write_settings

_PARTITION_COLUMNS = (EVENT_DATE, TYPE_KEY)
_PARTITION_COLUMN_NAMES = [column.name for column in _PARTITION_COLUMNS]


@dataclass(frozen=True)
class CatalogLake:
    """A lake table named `[catalog.]database.table`, stored in any `format` the catalog supports.

    Append atomicity depends on the format. If `location` is omitted, the catalog default is used.
    """

    spark: SparkSession
    name: str
    format: str = "parquet"
    location: str | None = None

    def create(self) -> None:
        """Create the database and table if they do not exist. Existing rows are preserved."""
        if database := self.name.rpartition(".")[0]:
            self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        column_defs = [
            LAKE_EVENT.toDDL(),
            *(f"{column.name} {column.type}" for column in _PARTITION_COLUMNS),
        ]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({', '.join(column_defs)})"
            f" USING {self.format} PARTITIONED BY ({', '.join(_PARTITION_COLUMN_NAMES)})"
            + (" LOCATION :location" if self.location else ""),
            {"name": self.name, "location": self.location},
        )

    def append(self, events: DataFrame) -> None:
        """Append lake events, partitioned by UTC event date and event type."""
        df = events.select(*LAKE_EVENT.names).withColumns(
            {column.name: F.expr(column.expression) for column in _PARTITION_COLUMNS}
        )
        rebalanced_df = df.select(self._table().columns).hint(
            "rebalance", *_PARTITION_COLUMN_NAMES
        )
        with write_settings(events.sparkSession):
            rebalanced_df.sortWithinPartitions(
                *_PARTITION_COLUMN_NAMES, "event_time"
            ).write.insertInto(self.name)
        # Streaming queries append through their own session, leaving this one's file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def read(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Read lake events in an event-time range, pruning date partitions outside it."""
        df, (first_day, last_day) = (
            self._table().filter(time_range.holds()),
            time_range.days(),
        )
        df = df.filter(F.col(EVENT_DATE.name) >= first_day) if first_day else df
        df = df.filter(F.col(EVENT_DATE.name) <= last_day) if last_day else df
        return df.select(*LAKE_EVENT.names)

    def _table(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            raise TableError(f"the catalog has no table {self.name}")
        return self.spark.table(self.name)
