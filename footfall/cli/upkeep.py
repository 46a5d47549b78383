"""Commands for table loads, health checks, repairs and maintenance."""

from dataclasses import asdict
from datetime import timedelta

from footfall.cli.options import (
    FIRST_DAY,
    INPUT,
    LAKE,
    LAST_DAY,
    SERVING,
    TABLE,
    TOPIC,
    USERS,
    Commands,
    option,
    required_option,
)
from footfall.cli.settings import Settings
from footfall.maintenance import cleanup, compaction, health, lake, loads, rollup, users
from footfall.metrics import archive
from footfall.sources import stores
from footfall.sources.scratch import materialize
from footfall.sources.table import CommitMarker, TableError

_TARGET_FILE_SIZE = option(
    "--target-mb",
    "size of the new files",
    type=int,
    default=compaction.TARGET_FILE_BYTES >> 20,
)

commands = Commands()


@commands.add("health", USERS, SERVING)
def _health(given: Settings) -> dict:
    """Count rows in the user and serving tables; fail if either is unreadable."""
    readers = {"users": given.read_users, "serving": given.read_serving}
    return health.check_tables(
        list(readers), lambda name: (given.database_of(name) or readers[name]()).count()
    )


@commands.add(
    "import", option("kind", "which store", choices=stores.STORES), INPUT, TABLE
)
def _import(given: Settings) -> None:
    """Append an export to a lake, serving or user table. Idempotent per input path."""
    table = stores.STORES[given.kind](given.spark, given.table)
    table.append(given.read_input(), CommitMarker(f"import-{given.input}", 0))


@commands.add(
    "load-users",
    INPUT,
    TABLE,
    required_option("--invalid", "path of a table for bad signups"),
)
def _load_users(given: Settings) -> dict:
    """Insert signups into the user table without overwriting existing users."""
    table = stores.user_table(given.spark, given.table)
    invalid_table = users.invalid_signup_table(given.spark, given.invalid)
    return {
        "inserted": users.insert_new_users(
            table, given.read_input(), invalid_table
        ).count()
    }


@commands.add("load-serving", TOPIC, USERS, TABLE)
def _load_serving(given: Settings) -> loads.LoadResult:
    """Bulk-load the whole topic into a serving table."""
    table = stores.serving_table(given.spark, given.table)
    return loads.load_serving(table, given.open_topic().read(), given.read_users())


@commands.add("quarantine", TOPIC, TABLE)
def _quarantine(given: Settings) -> None:
    """Copy messages rejected by the serving table into a quarantine table."""
    table = loads.quarantine_table(given.spark, given.table)
    loads.quarantine_rejected(table, given.open_topic().read())


@commands.add("backfill", TOPIC, USERS, LAKE)
def _backfill(given: Settings) -> dict:
    """Replay the whole topic into the lake, inserting only missing events."""
    inserted = loads.backfill_lake(
        given.open(given.lake), given.open_topic().read(), given.read_users()
    )
    return {"inserted": inserted.count()}


@commands.add("repair-serving", TABLE, LAKE)
def _repair_serving(given: Settings) -> dict:
    """Backfill missing events from the lake into the serving table."""
    appended = loads.repair_serving(given.open(given.table), given.read(given.lake))
    return {"appended": appended.count()}


@commands.add("fill-profiles", LAKE, USERS)
def _fill_profiles(given: Settings) -> dict:
    """Backfill profiles for lake events whose users were unknown at ingestion time."""
    return {
        "folders": lake.fill_missing_profiles(
            given.open(given.lake), given.read_users()
        )
    }


@commands.add("clean-copy", LAKE, TABLE)
def _clean_copy(given: Settings) -> None:
    """Write a copy of the lake without duplicates caused by retries and replays."""
    if given.table.rstrip("/") == given.lake.rstrip("/"):
        raise ValueError("the copy needs a path of its own")
    lake.write_deduplicated_copy(given.spark, given.read(given.lake), given.table)


@commands.add("rollup", LAKE, TABLE)
def _rollup(given: Settings) -> dict:
    """Refresh a daily summary table from the lake."""
    summary_table = rollup.summary_table(given.spark, given.table)
    return {"days": rollup.refresh_summary(summary_table, given.open(given.lake))}


@commands.add("archive-metrics", INPUT, TABLE)
def _archive_metrics(given: Settings) -> None:
    """Archive metric samples as five-minute aggregates."""
    archive.archive_samples(
        archive.archive_table(given.spark, given.table), given.read_input()
    )


@commands.add("compact-serving", TABLE, _TARGET_FILE_SIZE)
def _compact_serving(given: Settings) -> compaction.CompactionResult:
    """Compact the serving table's small files into larger sorted files."""
    return compaction.compact_serving(given.open(given.table), given.target_mb << 20)


@commands.add("compact-lake", LAKE, FIRST_DAY, LAST_DAY, _TARGET_FILE_SIZE)
def _compact_lake(given: Settings) -> compaction.CompactionResult:
    """Compact small files within each lake partition."""
    table = given.open(given.lake)
    return compaction.compact_lake(
        table, given.first_day, given.last_day, given.target_mb << 20
    )


@commands.add(
    "retention",
    TABLE,
    option("--days", "days to keep", type=int, default=cleanup.RETENTION.days),
)
def _retention(given: Settings) -> cleanup.CleanupResult:
    """Drop days older than the retention period from an event table."""
    table = given.open(given.table)
    return cleanup.drop_days_before(
        table, cleanup.get_retention_cutoff(table, timedelta(given.days))
    )


@commands.add(
    "expire", TABLE, option("--keep", "versions to keep", type=int, default=2)
)
def _expire(given: Settings) -> dict:
    """Expire old table versions and list unreferenced folders."""
    table = given.open(given.table)
    cleanup.expire_versions(table, given.keep)
    return {"unneeded": cleanup.find_unreferenced_folders(table)}


@commands.add(
    "erase", INPUT, required_option("--tables", "paths of the tables", nargs="+")
)
def _erase(given: Settings) -> dict:
    """Erase users deleted in a change feed from the given tables; fail if their data remains."""
    deleted_ids = materialize(users.get_deleted_user_ids(given.read_input()))
    results = {
        path: users.erase_users(given.open(path), deleted_ids) for path in given.tables
    }
    if unpurged := [
        folder for result in results.values() for folder in result.folders_to_purge
    ]:
        message = (
            "erased rows remain in these unused folders; delete them and erase again:"
        )
        raise TableError("\n".join([message, *unpurged]))
    return {path: asdict(result) for path, result in results.items()}


@commands.add("history", TABLE)
def _history(given: Settings) -> list[dict]:
    """List a table's retained versions."""
    table = given.open(given.table)
    versions = range(
        cleanup.get_oldest_retained_version(table), table.current().number + 1
    )
    return [
        {"version": version, "operation": table.version(version).operation}
        for version in versions
    ]
