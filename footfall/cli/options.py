"""Command registration and shared CLI options."""

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from footfall.cli.settings import Settings
from footfall.sources.database import CONNECTIONS
from footfall.sources.stores import TimeRange

# Maps each flag to its argparse keyword arguments.
Options = dict[str, dict]
Job = Callable[[Settings], object]

_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400}


class Command(NamedTuple):
    """A job and its CLI options. The job's docstring is used as the help text."""

    run: Job
    options: Options


class Commands(dict[str, Command]):
    """Registry of a module's commands, keyed by name."""

    def add(self, name: str, *option_groups: Options) -> Callable[[Job], Job]:
        """Return a decorator that registers a job under `name`."""

        def register(job: Job) -> Job:
            self[name] = Command(
                job, {k: v for group in option_groups for k, v in group.items()}
            )
            return job

        return register


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def time_range(text: str) -> TimeRange:
    """Parse a START/END time range. Either bound may be omitted."""
    start, separator, end = text.partition("/")
    if not separator:
        raise ValueError(f"a time range is START/END, got {text!r}")
    return TimeRange(*(instant(bound) if bound else None for bound in (start, end)))


def duration(text: str) -> timedelta:
    """Parse a duration such as 90s, 30m, 6h or 7d."""
    if text[-1:] not in _UNIT_SECONDS:
        raise ValueError(f"a duration ends in s, m, h or d, got {text!r}")
    return timedelta(seconds=float(text[:-1]) * _UNIT_SECONDS[text[-1]])


def option(flag: str, help_text: str, **kwargs: object) -> Options:
    """Define an option or positional argument."""
    return {flag: {"help": help_text, **kwargs}}


def required_option(flag: str, help_text: str, **kwargs: object) -> Options:
    """Define a required option."""
    return option(flag, help_text, required=True, **kwargs)


def table_or_database_options(
    name: str, default_table: str, needed: bool = True
) -> Options:
    """Define the options for a table stored at a path or in a relational database."""
    return (
        option(f"--{name}", f"path of the {name} table, or a JDBC URL", required=needed)
        | option(
            f"--{name}-table", "table name, with a JDBC URL", default=default_table
        )
        | option(
            f"--{name}-properties",
            "JSON file of JDBC properties, such as user and password",
        )
        | option(
            f"--{name}-connections",
            "most connections at once",
            type=int,
            default=CONNECTIONS,
        )
    )


TOPIC = (
    required_option(
        "--topic", "topic name, or a folder of messages if no servers are given"
    )
    | option("--servers", "Kafka bootstrap servers")
    | option(
        "--topic-option", "KEY=VALUE for Spark's source", action="append", default=[]
    )
)
USERS = table_or_database_options("users", "users")
SERVING = table_or_database_options("serving", "serving_events")
LAKE = required_option("--lake", "path of the lake table")
LAKE_PATH_OR_CATALOG = required_option(
    "--lake", "path of the lake table, or catalog:NAME for a catalog table"
)
TABLE = required_option("--table", "path of the table")
FIRST_DAY = option("--first-day", "leave out earlier UTC days", type=date.fromisoformat)
LAST_DAY = option("--last-day", "leave out later UTC days", type=date.fromisoformat)
INPUT = required_option("--input", "Parquet files with the rows to read")
OUTPUT = option(
    "--output", "write all rows as Parquet to this new folder instead of showing some"
)
