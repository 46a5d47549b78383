"""Tests that maintenance jobs make only the intended changes and are idempotent."""

import shutil
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JError
from pyspark.sql import functions as F

from footfall import schemas
from footfall.maintenance import cleanup, compaction, loads, rollup
from footfall.maintenance.health import check_tables
from footfall.maintenance.lake import as_of, fill_missing_profiles
from footfall.maintenance.users import (
    erase_users,
    insert_new_users,
    invalid_signup_table,
)
from footfall.plans import maintenance as plans
from footfall.sources.dataset import read_table
from footfall.sources.stores import lake_table, serving_table, user_table
from footfall.sources.table import Table, TableError
from tests.builders import (
    at,
    create_df,
    create_lake_df,
    messages,
    payload,
    collect_sorted_rows,
    user,
    users,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def lake(spark, tmp_path):
    return lake_table(spark, str(tmp_path / "lake"))


@pytest.fixture
def serving(spark, tmp_path):
    return serving_table(spark, str(tmp_path / "serving"))


def list_data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def copy_table(table):
    return Table(table.spark, shutil.copytree(table.path, f"{table.path}-inherited"))


def assert_sorted_without_overlap(files):
    key_ranges = []
    for file in files:
        rows = (
            pq.ParquetFile(urlparse(file).path)
            .read(list(schemas.SERVING_ORDER))
            .to_pylist()
        )
        keys = [tuple(row[column] for column in schemas.SERVING_ORDER) for row in rows]
        assert keys == sorted(keys)
        key_ranges.append((keys[0], keys[-1]))
    assert all(
        previous[1] <= current[0] for previous, current in pairwise(sorted(key_ranges))
    )


@pytest.mark.parametrize("target_bytes", [12_000, compaction.TARGET_FILE_BYTES])
def test_serving_compaction_sorts_and_preserves_rows(
    spark, odd_dir, serving, target_bytes
):
    events_df = read_table(spark, odd_dir, "serving_events")
    for _ in range(5):
        serving.append(events_df)
    rows_before = collect_sorted_rows(serving.read())
    result = compaction.compact_serving(serving, target_bytes)
    assert result.rows == len(rows_before) and result.files_after < result.files_before
    assert (result.files_after > result.partitions) == (target_bytes == 12_000)
    assert collect_sorted_rows(serving.read()) == rows_before
    assert_sorted_without_overlap(serving.read().inputFiles())
    assert (
        compaction.compact_serving(serving, target_bytes)
        == compaction.CompactionResult()
    )


def test_compaction_splits_a_partition_of_identical_rows(lake):
    for _ in range(8):
        lake.append(create_lake_df(*[{"event_id": "same", "event_time": at()}] * 50))
    result = compaction.compact_lake(lake, target_bytes=15_000)
    assert 1 < result.files_after < result.files_before and lake.read().count() == 400


def test_compaction_limits_date_partitions_per_task_to_target_size(serving):
    event_times = [None, *(at(days=day) for day in range(23))]
    for _ in range(2):
        serving.append(create_lake_df(*({"event_time": ts} for ts in event_times)))
    partition_sizes = [
        size
        for _, size in serving.files().groupBy("event_date").sum("length").collect()
    ]
    assert 2 * min(partition_sizes) > max(partition_sizes)
    assert compaction.compact_serving(
        serving, max(partition_sizes)
    ) == compaction.CompactionResult(24, 48, 48, 24)
    task_ids = {Path(file).name.split("-")[1] for file in serving.read().inputFiles()}
    assert len(task_ids) == 24


def test_compaction_plan_output_matches_source_data(spark, odd_dir):
    compacted_events = plans.serving_daily_compaction(spark, odd_dir).toArrow()
    assert_same_rows(
        compacted_events.drop_columns("data_file"),
        run_sql(odd_dir, "FROM serving_events"),
    )
    assert_sorted_without_overlap(set(compacted_events["data_file"].to_pylist()))

    partition_stats = plans.lake_compact_files(spark, odd_dir).toArrow()
    expected_sql = """
        SELECT event_time::DATE AS event_date, event_type, count(*) AS row_count,
               count(DISTINCT event_id) AS event_ids, sum(price) AS price_sum,
               1::BIGINT AS files_after
        FROM lake_events GROUP BY ALL
    """
    assert_same_rows(
        partition_stats.drop_columns("files_before"), run_sql(odd_dir, expected_sql)
    )
    assert max(partition_stats["files_before"].to_pylist()) > 1


def test_lake_compaction_rewrites_only_fragmented_partitions_in_range(lake):
    for _ in range(2):
        lake.append(
            create_lake_df({}, {"event_time": at(days=1)}, {"event_time": None})
        )
    unfragmented_parts = lake.append(create_lake_df({"event_type": "click"}))
    assert compaction.compact_lake(
        lake, last_day=at().date()
    ) == compaction.CompactionResult(1, 2, 2, 1)
    assert compaction.compact_lake(lake) == compaction.CompactionResult(2, 4, 4, 2)
    assert compaction.compact_lake(lake) == compaction.CompactionResult()
    assert set(unfragmented_parts) < set(lake.current().parts)


def test_interrupted_compaction_preserves_committed_partitions(lake, monkeypatch):
    for _ in range(2):
        lake.append(create_lake_df({}, {"event_time": at(days=1)}))
    rows_before = collect_sorted_rows(lake.read())
    original_commit = lake.commit

    def commit_then_interrupt(*args):
        original_commit(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(compaction, "FILES_PER_CORE_AND_COMMIT", 0)
        patch.setattr(lake, "commit", commit_then_interrupt)
        compaction.compact_lake(lake)
    assert collect_sorted_rows(lake.read()) == rows_before
    assert compaction.compact_lake(lake) == compaction.CompactionResult(1, 2, 2, 1)
    assert collect_sorted_rows(lake.read()) == rows_before


def test_compaction_does_not_commit_files_with_changed_values(lake, monkeypatch):
    for _ in range(2):
        lake.append(create_lake_df({"username": "kim"}))
    version_before = lake.current()
    original_stage = lake.stage
    swapped_columns = {"username": F.col("email"), "email": F.col("username")}
    monkeypatch.setattr(
        lake,
        "stage",
        lambda df, label, **_: original_stage(df.withColumns(swapped_columns), label),
    )
    with pytest.raises(TableError, match="differ"):
        compaction.compact_lake(lake)
    assert lake.current() == version_before
    assert len(cleanup.find_unreferenced_folders(lake)) == 1


def test_corrupt_file_aborts_compaction_and_fails_health_check(lake, serving):
    for _ in range(2):
        lake.append(create_lake_df({}))
    files = list_data_files(lake)
    min(files).write_bytes(b"damaged on purpose")
    with pytest.raises(Py4JError):
        compaction.compact_lake(lake)
    assert list_data_files(lake) == files
    tables = {"lake": lake, "serving": serving}
    with pytest.raises(TableError, match="cannot read lake$"):
        check_tables(list(tables), lambda name: tables[name].read().count())


def test_version_expiry_deletes_only_files_unreferenced_by_retained_versions(lake):
    for _ in range(3):
        lake.append(create_lake_df({}))
    compaction.compact_lake(lake)
    assert cleanup.expire_versions(lake, keep=2) == cleanup.CleanupResult([], [])
    assert lake.read(cleanup.get_parts_at_version(lake, 3)).count() == 3
    with pytest.raises(TableError, match="version 2 .* has expired"):
        cleanup.get_parts_at_version(lake, 2)
    assert len(cleanup.expire_versions(lake, keep=1).removed) == 3
    assert cleanup.expire_versions(lake, keep=1) == cleanup.CleanupResult([], [])
    assert (len(list_data_files(lake)), lake.read().count()) == (1, 3)


def test_retention_drops_only_expired_date_partitions(lake):
    event_times = [at(-0.000001), at(), at(days=4000), None]
    lake.append(create_lake_df(*({"event_time": ts} for ts in event_times)))
    lake_copy = copy_table(lake)
    files = list_data_files(lake)
    cutoff = cleanup.get_retention_cutoff(lake, timedelta(days=1))

    cleanup.drop_days_before(lake, cutoff)
    assert list_data_files(lake) == {
        file for file in files if "2026-03-01" not in str(file)
    }
    assert cleanup.drop_days_before(lake, cutoff) == cleanup.CleanupResult([], [])

    result = cleanup.drop_days_before(lake_copy, cutoff)
    cleanup.expire_versions(lake_copy, keep=1)
    assert (
        not result.removed
        and result.left == cleanup.find_unreferenced_folders(lake_copy) != []
    )
    assert (
        collect_sorted_rows(lake_copy.read()) == collect_sorted_rows(lake.read())
        and len(list_data_files(lake_copy)) == 4
    )


def test_time_travel_after_retention_excludes_dropped_partitions(lake):
    for _ in range(2):
        lake.append(create_lake_df({"event_time": at(-1)}, {}))
    cleanup.drop_days_before(lake, at().date())
    lake.append(create_lake_df({"event_time": at(-1)}))
    assert [
        lake.read(cleanup.get_parts_at_version(lake, version)).count()
        for version in range(5)
    ] == [0, 1, 2, 2, 3]


def test_erasure_deletes_user_data_or_reports_folders_to_purge(spark, lake):
    lake.append(
        create_lake_df(
            {}, {"user_id": "ann "}, {"user_id": None}, {"event_type": "click"}
        )
    )
    unaffected_parts = lake.append(
        create_lake_df({"user_id": "bob", "event_type": "search"})
    )
    lake_copy = copy_table(lake)
    user_ids_df = spark.createDataFrame([("ann",)], ["user_id"])

    first_run = erase_users(lake, user_ids_df)
    second_run = erase_users(lake, user_ids_df)
    assert (
        first_run.rows_removed,
        first_run.users_removed,
        first_run.folders_to_purge,
    ) == (2, 1, [])
    assert second_run.rows_removed == 0 and set(unaffected_parts) < set(
        lake.current().parts
    )
    user_ids_on_disk = [
        pq.ParquetFile(file).read()["user_id"].to_pylist()
        for file in list_data_files(lake)
    ]
    assert set().union(*user_ids_on_disk) == {"ann ", None, "bob"}
    for _ in range(2):
        assert len(erase_users(lake_copy, user_ids_df).folders_to_purge) == 2


def test_as_of_reads_are_unaffected_by_later_appends_and_compaction(lake):
    for second in range(3):
        lake.append(create_lake_df({"processed_at": at(second)}))
    compaction.compact_lake(lake)
    cleanup.expire_versions(lake, keep=1)
    assert [as_of(lake.read(), at(second)).count() for second in (-1, 0, 1.5, 2)] == [
        0,
        1,
        2,
        3,
    ]


def test_profile_backfill_rewrites_only_affected_parts(lake):
    lake.append(create_lake_df({}, {"is_premium": True}))
    unaffected_parts = lake.append(
        create_lake_df({"user_id": "stranger", "event_type": "click"})
    )
    assert [fill_missing_profiles(lake, users(user("ann"))) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(lake.read(), "country") == [
        (None,),
        (None,),
        ("Norland",),
    ]
    assert set(unaffected_parts) < set(lake.current().parts)


def test_backfill_repair_and_quarantine_are_idempotent(spark, lake, serving, tmp_path):
    lake.append(create_lake_df({"event_id": "held", "event_time": at(days=-9)}))
    messages_df = messages(
        payload("held"), payload("new"), payload("new", page_url="/later"), None
    )
    assert [
        loads.backfill_lake(lake, messages_df, users()).count() for _ in range(2)
    ] == [1, 0]
    assert [loads.repair_serving(serving, lake.read()).count() for _ in range(2)] == [
        2,
        0,
    ]
    quarantine = loads.quarantine_table(spark, str(tmp_path / "quarantine"))
    for _ in range(2):
        loads.quarantine_rejected(quarantine, messages(payload(), b"\xff\x00"))
    assert collect_sorted_rows(quarantine.read(), "msg_value", "reason") == [
        (b"\xff\x00", "unreadable")
    ]


def test_bulk_load_is_sorted_and_row_counts_reconcile(
    spark, odd_dir, serving, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    messages_df = read_table(spark, odd_dir, "topic_messages")
    result = loads.load_serving(serving, messages_df, users())
    assert result.refused > 0
    assert (result.loaded, result.loaded + result.refused) == (
        serving.read().count(),
        messages_df.count(),
    )
    assert_sorted_without_overlap(serving.read().inputFiles())


def test_signup_load_is_idempotent(spark, tmp_path):
    table = user_table(spark, str(tmp_path / "users"))
    invalid_table = invalid_signup_table(spark, str(tmp_path / "invalid"))
    signup_rows = [
        user("ann", city=None, email="x" * 256),
        user("ann", city="", is_premium=None),
        user("ann"),
    ]
    signups_df = create_df(
        schemas.SIGNUP, [row | {"signup_id": i} for i, row in enumerate(signup_rows)]
    )
    assert [
        insert_new_users(table, signups_df, invalid_table).count() for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(table.read(), "city", "is_premium") == [("", False)]
    assert collect_sorted_rows(invalid_table.read(), "signup_id", "faults") == [
        (0, "email,city")
    ]


def test_summary_refresh_recomputes_only_days_with_new_rows(spark, lake, tmp_path):
    summary = rollup.summary_table(spark, str(tmp_path / "summary"))
    lake.append(create_lake_df({}, {"event_time": at(days=1)}))
    assert rollup.refresh_summary(summary, lake) == 2
    parts_before = set(summary.current().parts)
    # Simulate a backfill that starts before the last batch (older processed_at) but commits after it.
    backfill_row = {"processed_at": at()}
    lake.append(create_lake_df(backfill_row, backfill_row | {"event_time": None}))
    assert [rollup.refresh_summary(summary, lake) for _ in range(2)] == [2, 0]
    assert [part.partition for part in parts_before & set(summary.current().parts)] == [
        ("2026-03-03",)
    ]
    assert collect_sorted_rows(summary.read()) == collect_sorted_rows(
        rollup.build_daily_summary(lake.scan())
    )


def test_as_of_plan_reads_all_snapshots_in_one_scan(spark, odd_dir):
    plan = (
        plans.lake_read_as_of(spark, odd_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == 1


def test_compaction_reads_source_files_once(lake, monkeypatch):
    source_parts = [part for _ in range(2) for part in lake.append(create_lake_df({}))]
    open_spy = Mock(wraps=lake._open)
    monkeypatch.setattr(lake, "_open", open_spy)
    compaction.compact_lake(lake)
    scans = [
        parts
        for (file_format, _, _, parts), _ in open_spy.call_args_list
        if file_format == "parquet"
    ]
    assert scans == [source_parts, list(lake.current().parts)]
