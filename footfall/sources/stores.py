"""Definitions of the platform's lake, serving and user tables."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.schemas import LAKE_EVENT, SERVING_EVENT, SERVING_ORDER, USER
from footfall.sources.table import Part, PartitionColumn, Table, by_bucket, by_day

EVENT_DATE = by_day("event_date", "event_time")

# Event types are arbitrary client strings, but directory names must be non-empty and short, and
# may be case-insensitive. Use path-safe types as partition values directly and hash the rest.
TYPE_KEY = PartitionColumn(
    "type_key",
    "string",
    "if(length(event_type) between 1 and 64 and not event_type rlike '[^a-z0-9_]',"
    " event_type, concat('x-', md5(event_type)))",
)

BUCKET_SETTING = "spark.footfall.buckets"
BUCKETS = 8


def key_buckets(spark: SparkSession, key: str) -> PartitionColumn:
    """Return the hash partition column for a new table whose keyed updates rewrite buckets."""
    return by_bucket(key, int(spark.conf.get(BUCKET_SETTING, str(BUCKETS))))


def lake_table(spark: SparkSession, path: str) -> Table:
    """Open or create the full event history table, partitioned by UTC event date and type."""
    return Table.create(spark, path, LAKE_EVENT, [EVENT_DATE, TYPE_KEY], ["event_time"])


def serving_table(spark: SparkSession, path: str) -> Table:
    """Open or create the dashboard serving table, sorted by time, type and user.

    It is partitioned by date so that compaction can skip partitions with no new rows.
    """
    return Table.create(spark, path, SERVING_EVENT, [EVENT_DATE], SERVING_ORDER)


def user_table(spark: SparkSession, path: str) -> Table:
    """Open or create the table of current user profiles."""
    return Table.create(spark, path, USER, [key_buckets(spark, "user_id")], ["user_id"])


STORES = {
    "lake_events": lake_table,
    "serving_events": serving_table,
    "user_profiles": user_table,
}


def is_in_days(part: Part, start: date | None, end: date | None) -> bool:
    """Return whether a part's event date is in an inclusive range. Null dates never match."""
    if part.partition[0] is None:
        return False
    # Compare tuples because client timestamps can fall outside Python's supported year range.
    day = tuple(map(int, part.partition[0].rsplit("-", 2)))
    return (not start or start.timetuple()[:3] <= day) and (
        not end or day <= end.timetuple()[:3]
    )


def filter_parts_by_days(
    parts: Iterable[Part], start: date | None, end: date | None
) -> list[Part]:
    """Return the parts in an inclusive event date range, or all parts if both bounds are None."""
    return [
        part for part in parts if not (start or end) or is_in_days(part, start, end)
    ]


@dataclass(frozen=True)
class TimeRange:
    """A half-open event-time interval `[start, end)`. A bound of None means unbounded.

    Events with a null timestamp match only when both bounds are None.
    """

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if any(bound and not bound.tzinfo for bound in (self.start, self.end)):
            raise ValueError("the ends of a time range need a time zone")

    @classmethod
    def of_days(cls, first: date | None, last: date | None) -> "TimeRange":
        """Build a range covering whole UTC days from `first` to `last`, inclusive."""
        end_exclusive = last and last + timedelta(days=1)
        return cls(
            *(
                day and datetime.combine(day, time.min, UTC)
                for day in (first, end_exclusive)
            )
        )

    def days(self) -> tuple[date | None, date | None]:
        """Return the first and last UTC dates that the range overlaps."""
        first = self.start
        last = self.end and self.end - timedelta.resolution
        return (
            first and first.astimezone(UTC).date(),
            last and last.astimezone(UTC).date(),
        )

    def holds(self) -> Column:
        """Return a predicate matching rows whose `event_time` is in the range."""
        start_filter = F.col("event_time") >= self.start if self.start else F.lit(True)
        return (
            start_filter & (F.col("event_time") < self.end)
            if self.end
            else start_filter
        )

    def read(self, table: Table) -> DataFrame:
        """Read the events in this range, pruning other date partitions before listing files."""
        return table.read(
            filter_parts_by_days(table.current().parts, *self.days())
        ).filter(self.holds())


ALL_TIME = TimeRange()
