"""Tests for lake time-range reads, catalog tables and pseudonymised exports."""

import hmac
import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from footfall.maintenance.export import pseudonymise_events
from footfall.plans import maintenance
from footfall.sources.catalog import CatalogLake
from footfall.sources.dataset import read_table
from footfall.sources.stores import TimeRange, lake_table
from footfall.sources.table import TableError
from tests.builders import at, create_lake_df, collect_sorted_rows

BOUNDARY_TIMESTAMPS = [
    None,
    at(-0.000001),
    at(),
    at(hours=12),
    at(-0.000001, days=1),
    at(days=1),
]


@pytest.fixture
def rows(spark):
    return create_lake_df(*({"event_time": ts} for ts in BOUNDARY_TIMESTAMPS))


def test_adjacent_time_ranges_have_no_gaps_or_overlap(spark, rows, tmp_path):
    lake = lake_table(spark, str(tmp_path))
    lake.append(rows)
    noon = at(hours=12).astimezone(timezone(timedelta(hours=13)))
    ranges = [
        (at(), noon),
        (noon, at(days=1)),
        (noon, noon),
        (None, at()),
        (None, None),
    ]
    actual = [
        [
            ts
            for (ts,) in collect_sorted_rows(
                TimeRange(*bounds).read(lake), "event_time"
            )
        ]
        for bounds in ranges
    ]
    assert actual == [
        BOUNDARY_TIMESTAMPS[2:3],
        BOUNDARY_TIMESTAMPS[3:5],
        [],
        BOUNDARY_TIMESTAMPS[1:2],
        BOUNDARY_TIMESTAMPS,
    ]
    with pytest.raises(ValueError, match="time zone"):
        TimeRange(datetime(2026, 3, 2))


def test_catalog_table_preserves_rows_and_prunes_date_partitions(spark, rows):
    lake = CatalogLake(spark, "shop.pruned")
    with pytest.raises(TableError, match="no table shop.pruned"):
        lake.read()
    for _ in range(2):
        lake.create()
        lake.append(rows)
    assert collect_sorted_rows(
        spark.table("shop.pruned"), *rows.columns
    ) == collect_sorted_rows(rows.union(rows))
    day_df = lake.read(TimeRange(at(), at(days=1)))
    assert day_df.count() == 6
    assert [Path(file).parts[-3] for file in day_df.inputFiles()] == [
        "event_date=2026-03-02"
    ] * 2


def test_pseudonyms_are_hmacs_with_per_column_keys(spark):
    # The secret is a dummy value.
    secret = "correct horse"
    names = ["ann", "Ann", "ann ", "é"]
    values = [*names, "", None]
    events_df = create_lake_df(
        *({"user_id": v, "session_id": v, "page_url": "/A#b?c"} for v in values)
    )

    def compute_pseudonym(column, value):
        key = hmac.digest(secret.encode(), column, "sha256")
        return hmac.digest(key, value.encode(), "sha256").hex()

    expected = [
        (compute_pseudonym(b"user_id", n), compute_pseudonym(b"session_id", n), "/A")
        for n in names
    ]
    actual = collect_sorted_rows(
        pseudonymise_events(events_df, secret), "user_key", "session_key", "page"
    )
    assert actual == [(None, None, "/A")] * 2 + sorted(expected)


def test_exports_are_deterministic_per_secret_and_exclude_identifiers(
    spark, odd_dir, settings
):
    def run_export(secret):
        settings({"spark.footfall.export.secret": secret})
        return collect_sorted_rows(maintenance.lake_pseudonymous_export(spark, odd_dir))

    first_export = run_export("one")
    lake_df = read_table(spark, odd_dir, "lake_events")
    assert (
        first_export == run_export("one") != run_export("another")
        and len(first_export) == lake_df.count()
    )
    pii_rows = collect_sorted_rows(lake_df, "user_id", "email", "ip_address")
    assert set().union(*first_export) & set().union(*pii_rows) <= {None, ""}
