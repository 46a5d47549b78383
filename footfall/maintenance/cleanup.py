"""Data retention and cleanup of folders referenced only by old table versions.

Files are only ever deleted by the run that wrote them. Unreferenced folders from earlier runs are
listed by `find_unreferenced_folders`, to be removed with the storage system's own tools.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import functions as F

from footfall.operators.bounds import get_time_span
from footfall.sources.stores import is_in_days
from footfall.sources.table import Part, Table, TableError

RETENTION = timedelta(days=30)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanupResult:
    """Expired folders: those `removed`, and those `left` because an earlier run wrote them."""

    removed: list[str]
    left: list[str]


def _build_cleanup_result(table: Table, parts: Iterable[Part]) -> CleanupResult:
    result = CleanupResult([], [])
    for folder in table.folders_of(parts):
        (result.removed if folder.remove_if_own() else result.left).append(folder.path)
    if result.left:
        log.warning(
            "%s has %d unneeded folders from earlier runs", table.path, len(result.left)
        )
    return result


def _is_before(part: Part, cutoff: date) -> bool:
    return is_in_days(part, None, cutoff - timedelta(days=1))


def get_oldest_retained_version(table: Table) -> int:
    """Return the oldest version number that has not expired."""
    return max(
        (int(name.split(".")[0]) for name in table.versions.find("*.oldest")), default=0
    )


def get_parts_at_version(table: Table, version: int) -> list[Part]:
    """Return the parts for a time travel read of `version`, excluding days dropped by retention."""
    if version < get_oldest_retained_version(table):
        raise TableError(f"version {version} of {table.path} has expired")
    parts = list(table.version(version).parts)
    for max_version, cutoff, _ in (
        name.split(".") for name in table.versions.find("*.retained")
    ):
        if version <= int(max_version):
            parts = [
                part
                for part in parts
                if not _is_before(part, date.fromisoformat(cutoff))
            ]
    return parts


def _get_last_version_by_part(
    table: Table, first_version: int, last_version: int
) -> dict[Part, int]:
    """Map each part to the latest version in the inclusive range that references it."""
    files = [
        table.version_file(version).path
        for version in range(first_version, last_version + 1)
    ]
    schema = "number int, parts array<struct<write: string, partition: array<string>>>"
    references = table.spark.read.json(files, schema).select(
        "number", F.inline("parts")
    )
    last_versions = (
        references.groupBy("write", "partition").agg(F.max("number")).collect()
    )
    return {
        Part(write_id, tuple(partition)): version
        for write_id, partition, version in last_versions
    }


def expire_versions(table: Table, keep: int = 2) -> CleanupResult:
    """Expire all but the latest `keep` versions and clean up the folders left unreferenced."""
    if keep < 1:
        raise ValueError("the current version cannot be expired")
    previous_oldest = get_oldest_retained_version(table)
    new_oldest = table.current().number - keep + 1
    if new_oldest <= previous_oldest:
        return CleanupResult([], [])
    last_versions = _get_last_version_by_part(table, previous_oldest, new_oldest)
    (table.versions / f"{new_oldest}.oldest").publish(b"")
    return _build_cleanup_result(
        table,
        [
            p
            for p in table.parts_on_disk()
            if last_versions.get(p, new_oldest) < new_oldest
        ],
    )


def find_unreferenced_folders(table: Table) -> list[str]:
    """Return the folders that no retained version references.

    This includes uncommitted output from both failed and running jobs. Only act on the result
    while no job is writing to the table.
    """
    last_versions = _get_last_version_by_part(
        table, get_oldest_retained_version(table), table.current().number
    )
    return sorted(
        folder.path
        for folder in table.folders_of(table.parts_on_disk() - last_versions.keys())
    )


def get_retention_cutoff(table: Table, retention: timedelta = RETENTION) -> date:
    """Return the first day to retain, based on the latest batch time rather than client clocks."""
    return (get_time_span(table.read(), "processed_at").newest - retention).date()


def drop_days_before(table: Table, cutoff: date) -> CleanupResult:
    """Drop an event table's days before `cutoff`. Earlier versions stay readable without them.

    No data files are read or rewritten. Events without a timestamp are retained.
    """
    snapshot = table.current()
    if dropped := [part for part in snapshot.parts if _is_before(part, cutoff)]:
        table.commit("retention", removed=dropped)
    last_versions = _get_last_version_by_part(
        table, get_oldest_retained_version(table), snapshot.number
    )
    expired = [
        p for p in table.parts_on_disk() if p in last_versions and _is_before(p, cutoff)
    ]
    marker_file = table.versions / f"{snapshot.number}.{cutoff}.retained"
    if expired and not marker_file.exists():
        marker_file.publish(b"")
    return _build_cleanup_result(table, expired)
