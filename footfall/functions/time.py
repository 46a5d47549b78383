"""Date and timestamp arithmetic, always in UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_COMPLETE_ISO_TIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_TIME_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_whole_seconds(duration: timedelta) -> int:
    """Convert a duration to seconds, raising ValueError unless it is a positive whole number."""
    if duration.microseconds or duration <= timedelta(0):
        raise ValueError(f"expected a positive whole number of seconds, got {duration}")
    return int(duration.total_seconds())


def shift_time(timestamp: Column | str, delta: timedelta) -> Column:
    """Add `delta` to `timestamp`, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(delta))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / 1_000_000


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the `width`-sized bucket containing `timestamp`, from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / to_whole_seconds(width))


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return F.timestamp_seconds(bucket.cast("long") * to_whole_seconds(width))


def floor_time(timestamp: Column | str, width: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `width`."""
    return time_bucket_start(time_bucket(timestamp, width), width)


def utc_day_sql(column: str) -> str:
    """Return the SQL expression for `utc_day`, for use in table definitions."""
    return f"date_from_unix_date(cast(floor(unix_seconds({column}) / 86400) as int))"


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(utc_day_sql(column))


def start_of_week(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, defaulting to UTC. Invalid input returns null.

    A plain cast would read "10:15" as that time today and apply the session time zone, so strings
    are normalized to one complete format first. Nearly all input is already in that format.
    """

    def group_or_default(group: int, default: str) -> Column:
        extracted = F.regexp_extract(text, _ISO_TIME_PATTERN, group)
        return F.when(extracted == "", default).otherwise(extracted)

    with_defaults = F.format_string(
        "%sT%s:%s:%s.%s%s",
        F.regexp_replace(text, _ISO_TIME_PATTERN, "$1-$2-$3"),
        group_or_default(4, "00"),
        group_or_default(5, "00"),
        group_or_default(6, "00"),
        group_or_default(7, "0"),
        group_or_default(8, "Z"),
    )
    normalized = F.when(text.rlike(_COMPLETE_ISO_TIME_PATTERN), text).when(
        text.rlike(_ISO_TIME_PATTERN), with_defaults
    )
    return normalized.try_cast("timestamp_ltz")
