"""Timestamp column bounds, collected to the driver so that filters on them can be pushed down."""

from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class TimeSpan(NamedTuple):
    """The earliest and latest timestamps of a time range."""

    oldest: datetime
    newest: datetime


def get_time_span(df: DataFrame, column: str) -> TimeSpan:
    """Return a timestamp column's min and max in UTC; both are the epoch if it is empty or all null."""
    bounds = df.agg(F.unix_micros(F.min(column)), F.unix_micros(F.max(column))).first()
    return TimeSpan(*(EPOCH + timedelta(microseconds=micros or 0) for micros in bounds))


def get_slot_number(timestamp: datetime, width: timedelta) -> int:
    """Return the bucket number that `functions.time.time_bucket` assigns to `timestamp`."""
    return (timestamp - EPOCH) // width
