"""Tests for table partitioning, atomic commits, idempotent writes and safe deletion."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from footfall.sources.files import Location
from footfall.sources.scratch import materialize, materialized
from footfall.sources.stores import lake_table, serving_table
from footfall.sources.table import CommitMarker, Part, Table, TableError
from tests.builders import at, create_lake_df, collect_sorted_rows


@pytest.fixture
def lake(spark, tmp_path):
    return lake_table(spark, str(tmp_path / "ware house" / "lake"))


def test_create_preserves_existing_rows_and_rejects_schema_mismatch(spark, lake):
    assert lake.read().count() == 0
    lake.append(create_lake_df({}))
    assert lake_table(spark, lake.path).read().count() == 1
    with pytest.raises(TableError, match="other columns"):
        serving_table(spark, lake.path)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(TableError, match="no table at"):
        Table(spark, str(tmp_path)).read()


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(TableError, match="as a pattern"):
        lake_table(spark, str(tmp_path / "lake[1]"))


def test_partitioning_by_event_type_and_date_round_trips_edge_cases(lake):
    event_types = [None, "", "click", "Click", "click\n", "007", "../a=b", "x" * 5000]
    event_types.append("__HIVE_DEFAULT_PARTITION__")
    event_times = [
        None,
        at(-0.000001),
        datetime(1, 1, 1, tzinfo=UTC),
        datetime(9999, 12, 31, tzinfo=UTC),
    ]
    events_df = create_lake_df(
        *({"event_type": t} for t in event_types),
        *({"event_time": t} for t in event_times),
    )
    parts = lake.append(events_df)
    assert collect_sorted_rows(lake.read()) == collect_sorted_rows(events_df)
    assert len(parts) == len(event_types) + len(event_times)
    assert {part.partition for part in parts} == lake.partitions_of(events_df)
    assert set(lake.parts_holding(lake.scan())) == set(parts)


def test_date_filter_prunes_partitions(lake):
    lake.append(create_lake_df({}, {"event_time": at(days=1)}))
    filtered_df = lake.scan().filter(F.col("event_date") == at().date())
    assert (
        "PartitionFilters: [isnotnull(event_date"
        in filtered_df._jdf.queryExecution().toString()
    )
    assert collect_sorted_rows(filtered_df, "event_id") == [("e0",)]


def test_staged_rows_are_invisible_until_committed(lake):
    parts = lake.stage(create_lake_df({}), "append")
    assert lake.read().count() == 0
    lake.commit("append", parts)
    assert (lake.read().count(), lake.read(lake.version(0).parts).count()) == (1, 0)


def test_retried_write_task_does_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    df = spark.range(0, 50_000, numPartitions=2)
    table = Table.create(spark, str(tmp_path), df.schema)
    staged_parts = table.stage(
        df.mapInArrow(fail_first_attempt, df.schema), "append", distributed=True
    )
    table.commit("append", staged_parts)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_commit_marker_makes_append_idempotent_per_writer(spark, lake):
    for writer, position in [("a", 0), ("a", 0), ("a", 1), ("a", 0), ("b", 0)]:
        Table(spark, lake.path).append(
            create_lake_df({}), CommitMarker(writer, position)
        )
    assert lake.read().count() == 3


def test_time_travel_to_every_version_of_long_history(spark, lake):
    parts = [Part(f"append-{i}", (None, None)) for i in range(130)]
    for part in parts:
        lake.commit("append", [part])
    reopened = Table(spark, lake.path)
    assert reopened.current() == lake.current()
    assert all(list(reopened.version(n).parts) == parts[:n] for n in range(131))
    with pytest.raises(TableError, match="no version 131"):
        reopened.version(131)


def test_rewrite_preserves_concurrent_append_and_rejects_conflicting_rewrite(
    spark, lake
):
    old_parts = lake.append(create_lake_df({"event_id": "old"}))
    rewritten_parts = lake.stage(create_lake_df({"event_id": "rewritten"}), "merge")
    Table(spark, lake.path).append(create_lake_df({"event_id": "meanwhile"}))
    lake.commit("merge", rewritten_parts, old_parts)
    with pytest.raises(TableError, match="changed during merge"):
        lake.replace(old_parts, create_lake_df({}), "merge")
    assert collect_sorted_rows(lake.read(), "event_id") == [
        ("meanwhile",),
        ("rewritten",),
    ]


def test_added_column_is_null_for_rows_written_with_old_schema(lake):
    old_parts = lake.append(create_lake_df({}))
    for _ in range(2):
        lake.add_column("user_agent", StringType())
    lake.append(create_lake_df({}).withColumn("user_agent", F.lit("")))
    lake.append(create_lake_df({}))
    assert collect_sorted_rows(lake.read(), "user_agent") == [(None,), (None,), ("",)]
    assert set(old_parts) < set(lake.current().parts)
    with pytest.raises(TableError, match="another type"):
        lake.add_column("user_agent", LongType())


def test_only_directories_created_by_current_run_can_be_removed(spark, tmp_path):
    existing_dir = Location(spark, str(tmp_path))
    work_dir = existing_dir.new_folder("work")
    work_dir.ensure_folder()
    assert not existing_dir.remove_if_own()
    assert not (work_dir / "..").remove_if_own()
    assert work_dir.remove_if_own()
    assert tmp_path.exists() and not Path(work_dir.path).exists()


def test_materialize_uses_configured_checkpoint_dir(spark, settings, tmp_path):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    with materialized(spark.range(3)) as df:
        assert df.count() == 3
    assert not list(tmp_path.rglob("*.parquet"))
    assert all(
        str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
    )
