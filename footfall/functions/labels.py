"""Helpers for metric series labels, which are stored as a JSON object with string values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_labels(column: str = "labels") -> Column:
    """Format labels as comma-separated key=value pairs, sorted by key."""
    entries = F.sort_array(F.map_entries(F.from_json(column, "map<string,string>")))
    return F.array_join(
        F.transform(entries, lambda e: F.concat(e.key, F.lit("="), e.value)), ","
    )


def matches(column: str, pattern: str) -> Column:
    """Check whether a label fully matches a regex, treating null as an empty string."""
    if pattern == ".*":
        return F.lit(True)
    return F.coalesce(column, F.lit("")).rlike(rf"\A(?s:{pattern})\z")
