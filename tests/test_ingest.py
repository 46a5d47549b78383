"""Tests for streaming ingestion, its sources and its sinks."""

import json
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall import schemas
from footfall.maintenance.loads import quarantine_table
from footfall.operators.events import get_rejected_messages
from footfall.plans.workspace import Workspace
from footfall.sources import database
from footfall.sources.scratch import cached
from footfall.sources.stores import lake_table, serving_table
from footfall.sources.table import Table
from footfall.sources.topic import FolderTopic, KafkaTopic, from_kafka_records
from footfall.streaming.ingest import (
    database_sink,
    lake_sink,
    quarantine_sink,
    serving_sink,
    start_ingest,
)
from footfall.streaming.progress import progress_monitor, progress_table
from footfall.streaming.runner import StreamRun
from tests.builders import (
    at,
    messages,
    payload,
    collect_sorted_rows,
    create_serving_df,
    user,
    users,
)


class IngestHarness:
    """Test harness that ingests a file-backed topic into the lake and serving tables."""

    def __init__(self, spark, base_dir):
        self.folder = base_dir
        self.topic = FolderTopic(
            spark, str(base_dir / "topic"), options={"maxFilesPerTrigger": "1"}
        )
        self.lake = lake_table(spark, str(base_dir / "lake"))
        self.serving = serving_table(spark, str(base_dir / "serving"))
        self.users = users(user("ann"), user("bob"))
        self.sent = 0

    def send(self, *values):
        self.topic.deliver(messages(*values, first_offset=self.sent).coalesce(1))
        self.sent += len(values)

    def ingest(self, checkpoint="checkpoint", start="earliest", monitor=None, **sinks):
        run = StreamRun(str(self.folder / checkpoint))
        sinks = {
            "lake": lake_sink(self.lake),
            "serving": serving_sink(self.serving),
        } | sinks
        stream = self.topic.subscribe(run.checkpoint, start)
        start_ingest(stream, lambda: self.users, sinks, run, monitor).awaitTermination()

    def offsets_due(self):
        return self.topic.offsets_due(str(self.folder / "checkpoint"))

    def counts(self):
        return self.lake.read().count(), self.serving.read().count()


@pytest.fixture
def platform(spark, tmp_path):
    return IngestHarness(spark, tmp_path)


@pytest.fixture
def database_url(spark, tmp_path):
    return database.embedded_database_url(spark, str(tmp_path))


@pytest.fixture
def cached_batches(monkeypatch):
    """Capture the enriched micro-batches that ingestion caches for its sinks."""
    batches = []

    def cached_spy(df):
        batches.append(df)
        return cached(df)

    monkeypatch.setattr("footfall.streaming.ingest.cached", cached_spy)
    return batches


def refuse(events, mark):
    raise ConnectionError("refused")


def test_writes_same_batch_to_both_tables_and_skips_empty_batches(platform):
    platform.send(payload(), payload(), None)
    platform.send()
    platform.ingest()
    platform.ingest()
    assert platform.counts() == (3, 2)
    assert platform.lake.current().number == platform.serving.current().number == 1
    combined_df = platform.lake.read().union(
        platform.serving.read().withColumn("is_premium", F.lit(None))
    )
    assert combined_df.select(F.unix_seconds("processed_at")).distinct().count() == 1


@pytest.mark.parametrize("failing, during", [("lake", (0, 1)), ("serving", (1, 0))])
def test_failed_sink_is_reported_and_catches_up_on_retry(platform, failing, during):
    platform.send(payload())
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match=f"batch 0 was refused by: {failing}"
        ):
            platform.ingest(**{failing: refuse})
        assert platform.counts() == during
    platform.ingest()
    assert platform.counts() == (1, 1)


def test_unreachable_table_does_not_block_other_sink(spark, platform):
    unreachable_table = Table(spark, str(platform.folder / "nowhere"))
    platform.send(payload())
    with pytest.raises(StreamingQueryException, match="batch 0 was refused by: lake"):
        platform.ingest(lake=lake_sink(unreachable_table))
    assert platform.counts() == (0, 1)


def test_replay_does_not_read_batch_committed_to_all_sinks(
    spark, platform, database_url
):
    quarantine = quarantine_table(spark, str(platform.folder / "quarantine"))
    jdbc_table = database.DatabaseTable(spark, database_url, "served")
    sinks = {
        "quarantine": quarantine_sink(quarantine),
        "database": database_sink(jdbc_table, str(platform.folder / "receipts")),
    }
    platform.send(payload(), payload(), payload(user_id=None), b"", None)
    with pytest.raises(StreamingQueryException, match="refused by: crash"):
        platform.ingest(crash=refuse, **sinks)
    # Deliberately corrupt the source file so that re-reading the batch would fail.
    (source_file,) = (platform.folder / "topic").glob("*.parquet")
    source_file.write_bytes(bytes(source_file.stat().st_size))
    platform.send(payload())
    platform.ingest(**sinks)
    assert platform.counts() == (6, 3)
    assert quarantine.read().count() == jdbc_table.count() == 3


def test_monitor_receives_replayed_batch_committed_to_all_sinks(platform):
    platform.send(payload(), None)
    with pytest.raises(StreamingQueryException, match="refused by: crash"):
        platform.ingest(crash=refuse)
    batch_sizes = []
    platform.ingest(monitor=lambda events, *_: batch_sizes.append(events.count()))
    assert batch_sizes == [2] and platform.counts() == (2, 1)


def test_batch_includes_message_columns_only_if_a_sink_may_need_them(
    platform, cached_batches
):
    for extra_sinks in ({}, {"own": lambda events, mark: None}):
        platform.send(payload(), payload(), payload(user_id=None), b"", None)
        platform.ingest(**extra_sinks)
    message_columns = ["topic_partition", "msg_offset", "msg_time", "refused"]
    assert [batch.columns for batch in cached_batches] == [
        schemas.LAKE_EVENT.names,
        schemas.LAKE_EVENT.names + message_columns,
    ]
    assert platform.counts() == (10, 4)


def test_every_message_is_served_or_quarantined_with_raw_payload(spark, platform):
    quarantine = quarantine_table(spark, str(platform.folder / "quarantine"))
    # The malformed payloads are synthetic.
    platform.send(
        payload(), b"\xff{", None, payload(timestamp="soon"), payload(user_id=None)
    )
    with pytest.raises(StreamingQueryException):
        platform.ingest(lake=refuse, quarantine=quarantine_sink(quarantine))
    platform.ingest(quarantine=quarantine_sink(quarantine))
    assert platform.counts() == (5, 1) and quarantine.read().count() == 4
    assert collect_sorted_rows(quarantine.read()) == collect_sorted_rows(
        get_rejected_messages(platform.topic.read())
    )


def test_each_batch_is_enriched_with_current_database_users(
    spark, platform, database_url
):
    table = database.DatabaseTable(spark, database_url, "users")
    database.seed_users(table, platform.users)
    platform.users = database.read_users(table)
    for event_id in ("before", "later"):
        platform.send(payload(event_id), payload("other", user_id="stranger"))
        platform.ingest()
        table.execute("""UPDATE users SET "city" = 'Westby'""")
    assert collect_sorted_rows(platform.lake.read(), "event_id", "city") == [
        ("before", "Osterby"),
        ("later", "Westby"),
        *[("other", None)] * 2,
    ]


def test_new_checkpoint_is_not_treated_as_replay(platform):
    platform.send(payload("first"))
    platform.ingest()
    platform.ingest("new checkpoint", "latest")
    for event_id in ("second", "third"):
        platform.send(payload(event_id))
        platform.ingest("new checkpoint", "latest")
    assert collect_sorted_rows(platform.lake.read(), "event_id") == [
        ("first",),
        ("second",),
        ("third",),
    ]


def test_progress_is_logged_for_every_attempt(spark, platform):
    progress_log = progress_table(spark, str(platform.folder / "progress"))
    monitor = progress_monitor(progress_log, platform.offsets_due)
    platform.send(payload(), payload(user_id="stranger"), None)
    other_partition_df = messages(payload(), payload(), first_offset=70).coalesce(1)
    platform.topic.deliver(
        other_partition_df.withColumn("topic_partition", F.lit(1).cast("long"))
    )
    platform.send(payload())
    with pytest.raises(StreamingQueryException):
        platform.ingest(monitor=monitor, serving=refuse)
    platform.ingest(monitor=monitor)
    platform.send(payload())
    platform.ingest(monitor=progress_monitor(progress_log, platform.offsets_due))
    columns = (
        "batch_id",
        "outcome",
        "messages",
        "servable",
        "enriched",
        "backlog_offsets",
    )
    assert collect_sorted_rows(
        progress_log.read().filter("sink = 'serving'"), *columns
    ) == [
        (0, "failed", 3, 2, 1, 3),
        (0, "written", 3, 2, 1, 3),
        (1, "written", 2, 2, 2, 1),
        (2, "written", 1, 1, 1, 0),
        (3, "written", 1, 1, 1, 0),
    ]
    assert (
        progress_log.read()
        .filter("sink_seconds > 0 AND sink_seconds <= batch_seconds")
        .count()
        == 10
    )


def test_database_sink_is_idempotent_when_another_sink_forces_replay(
    spark, platform, database_url
):
    table = database.DatabaseTable(spark, database_url, "served")
    sink = database_sink(table, str(platform.folder / "receipts"))
    long_url = "/é" * 40_000
    platform.send(payload(page_url=long_url, timestamp=at(0.7)), None)
    with pytest.raises(StreamingQueryException):
        platform.ingest(lake=refuse, serving=sink)
    platform.ingest(serving=sink)
    serving_df = database.read_serving_events(table)
    assert serving_df.dtypes == platform.serving.read().dtypes
    assert collect_sorted_rows(serving_df, "page_url", "event_time", "is_premium") == [
        (long_url, at(), 0)
    ]


@pytest.mark.parametrize("connections, ranges", [(1, 1), (3, 3), (50, 8)])
def test_every_user_is_read_exactly_once(spark, database_url, connections, ranges):
    user_ids = ["", "a", "a ", "A", "o'neil", "back\\slash", "é", "😀", "z"]
    users_df = users(
        *(
            user(user_id, signup_timestamp=at(0.000001), is_premium=None)
            for user_id in user_ids
        )
    )
    table = database.DatabaseTable(
        spark, database_url, "users", connections=connections
    )
    for _ in range(2):
        database.seed_users(table, users_df)
    assert collect_sorted_rows(database.read_users(table)) == collect_sorted_rows(
        users_df
    )
    assert len(table.key_ranges("user_id")) == ranges


def test_failed_seed_does_not_publish_partial_table(spark, database_url):
    table = database.DatabaseTable(spark, database_url, "users")
    valid_users = [user(f"u{i}") for i in range(20)]
    with pytest.raises(Py4JError):
        database.seed_users(table, users(*valid_users, user("broken", email=None)))
    assert not table.exists()
    database.seed_users(table, users(*valid_users))
    assert table.count() == 20


def test_serving_table_enforces_not_null_constraints(spark, database_url):
    table = database.DatabaseTable(spark, database_url, "served")
    database.seed_serving_events(table, create_serving_df({}))
    for column in (*schemas.SERVING_REQUIRED, "processed_at"):
        with pytest.raises(Py4JError, match="cannot accept a NULL"):
            table.execute(f'UPDATE served SET "{column}" = NULL')


def test_plans_read_jdbc_driver_and_connection_count_from_settings(
    spark, settings, tmp_path
):
    jdbc_options = {
        "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
        "connections": "3",
    }
    settings(
        {f"spark.footfall.database.{key}": value for key, value in jdbc_options.items()}
    )
    table = Workspace(spark, str(tmp_path)).database_table("served")
    event_times = [at(days=-9000), at(), at(hours=9), at(hours=20), at(days=9000)]
    input_df = create_serving_df(
        {"processed_at": at()}, *({"event_time": ts} for ts in event_times)
    )
    database.seed_serving_events(table, input_df)
    serving_df = database.read_serving_events(table)
    assert collect_sorted_rows(serving_df) == collect_sorted_rows(input_df)
    assert collect_sorted_rows(serving_df.groupBy(F.spark_partition_id()).count()) == [
        (0, 3),
        (1, 1),
        (2, 2),
    ]
    settings({"spark.footfall.database.driver": "org.example.Missing"})
    with pytest.raises(Py4JError, match="org.example.Missing"):
        Workspace(spark, str(tmp_path)).database_table("served").exists()


def test_unreadable_database_raises_and_repr_hides_credentials(spark):
    # The password is a dummy value.
    table = database.DatabaseTable(
        spark, "jdbc:nowhere:", "users", {"password": "opensesame"}
    )
    with pytest.raises(Py4JError):
        database.read_users(table)
    assert "opensesame" not in repr(table)


def test_kafka_options_and_record_conversion(spark):
    topic = KafkaTopic(
        spark, "broker.example:9092", "clicks", {"maxOffsetsPerTrigger": "5"}
    )
    expected_options = {
        "subscribe": "clicks",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5",
    }
    assert expected_options.items() <= topic.consumer_options("latest").items()
    assert topic.producer_options()["topic"] == "clicks"
    with pytest.raises(ValueError):
        topic.consumer_options("yesterday")
    kafka_df = spark.createDataFrame(
        [(b"k", b"v", "clicks", 3, 9, at())],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    assert from_kafka_records(kafka_df).schema == schemas.MESSAGE
    assert collect_sorted_rows(from_kafka_records(kafka_df)) == [
        (3, 9, at(), b"k", b"v")
    ]


def test_kafka_offsets_are_read_from_active_query_progress():
    source = {
        "endOffset": {"clicks": {"0": 5}},
        "latestOffset": {"clicks": {"0": 8, "1": 3}},
    }
    progress_json = json.dumps({"sources": [{"latestOffset": None}, source]})
    queries = [
        SimpleNamespace(lastProgress=p)
        for p in (None, SimpleNamespace(json=progress_json))
    ]
    session = SimpleNamespace(streams=SimpleNamespace(active=queries))
    topic = KafkaTopic(session, "broker.example:9092", "clicks")
    assert topic.offsets_due("checkpoint") == {0: range(5, 8), 1: range(3)}
