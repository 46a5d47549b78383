"""Check that streaming results match batch results despite out-of-order rows and replayed micro-batches."""

from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall.maintenance import cleanup, compaction
from footfall.maintenance.users import with_last_change
from footfall.plans.sql import load_statement
from footfall.sources.dataset import read_table
from footfall.sources.stores import serving_table, user_table
from footfall.streaming import alerts, heavy_hitters, matching, per_user, runner, totals
from footfall.streaming.runner import StreamRun
from tests.builders import at, messages, payload, collect_sorted_rows, create_serving_df
from tests.comparison import assert_same_rows, run_sql

NUM_CHUNKS = 3


class CrashingRun(StreamRun):
    """Fails after writing the first micro-batch, before Spark commits it to the checkpoint."""

    def start(self, stream_df, batch_handler, mode="append"):
        def write_then_crash(batch_df, commit_marker):
            batch_handler(batch_df, commit_marker)
            raise RuntimeError("crash")

        return super().start(stream_df, write_then_crash, mode)


class StreamHarness:
    """Sends input to a streaming query in chunks, restarting the query for each chunk."""

    def __init__(self, spark, data_dir, work_dir):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = work_dir
        self.numbers = count()

    def table(self, table_factory):
        return table_factory(
            self.spark, str(self.folder / f"table{next(self.numbers)}")
        )

    def read(self, table_name):
        return read_table(self.spark, self.data_dir, table_name)

    def send(self, df, start_query, *tables, crash=False):
        input_dir = str(self.folder / "inbox")
        checkpoint_dir = str(self.folder / "checkpoint")
        df.write.mode("append").parquet(input_dir)
        stream_df = self.spark.readStream.schema(df.schema).parquet(input_dir)
        if crash:
            with pytest.raises(StreamingQueryException, match="RuntimeError: crash"):
                start_query(
                    stream_df, *tables, CrashingRun(checkpoint_dir)
                ).awaitTermination()
        start_query(stream_df, *tables, StreamRun(checkpoint_dir)).awaitTermination()

    def scatter(self, table_name, start_query, *tables):
        """Send a table in hash-partitioned chunks, with a crash and replay on the second chunk."""
        df = self.read(table_name)
        for chunk_index in range(NUM_CHUNKS):
            in_chunk = (
                F.pmod(F.hash("_metadata.row_index"), F.lit(NUM_CHUNKS)) == chunk_index
            )
            self.send(df.filter(in_chunk), start_query, *tables, crash=chunk_index == 1)

    def check(self, actual_df, query_name):
        expected = run_sql(self.data_dir, load_statement(query_name))
        assert expected.num_rows > 0
        assert_same_rows(actual_df.toArrow(), expected)


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    return StreamHarness(spark, odd_dir, tmp_path)


def test_event_counts_and_version_retention(feed, monkeypatch):
    monkeypatch.setattr(runner, "VERSIONS_KEPT", 2)
    counts = feed.table(totals.event_count_table)
    feed.scatter("serving_events", totals.start_event_counts, counts)
    feed.check(counts.read(), "live_event_counts")
    assert len({file.parent for file in Path(counts.path).rglob("*.parquet")}) == 2


def test_store_counts_stay_correct_after_appends_compaction_and_retention(feed):
    store = feed.table(serving_table)
    counts = feed.table(totals.event_count_table)
    events_df = create_serving_df({}, {"event_type": "", "event_time": at(days=1)})

    def refresh_counts():
        run = StreamRun(str(feed.folder / "checkpoint"))
        totals.start_store_counts(store, counts, run).awaitTermination()
        return collect_sorted_rows(counts.read())

    store.append(events_df)
    assert refresh_counts() == [("", 1), ("page_view", 1)]
    store.stage(events_df, "append")
    store.append(events_df)
    assert refresh_counts() == [("", 2), ("page_view", 2)]
    compaction.compact_serving(store)
    assert refresh_counts() == [("", 2), ("page_view", 2)]
    cleanup.drop_days_before(store, at(days=1).date())
    assert refresh_counts() == [("", 2)]


def test_sliding_traffic(feed):
    traffic = feed.table(totals.traffic_table)
    read_users = partial(feed.read, "user_profiles")
    feed.scatter("topic_messages", totals.start_sliding_traffic, read_users, traffic)
    feed.check(traffic.read(), "stream_sliding_traffic")


def test_hourly_revenue_and_corrections(feed):
    revenue = feed.table(totals.revenue_table)
    corrections = feed.table(totals.corrections_table)
    feed.scatter("topic_messages", totals.start_hourly_revenue, revenue, corrections)
    feed.check(revenue.read(), "stream_late_routing")
    assert (
        corrections.read().count()
        == revenue.read().agg(F.sum("late_checkouts")).first()[0]
        > 0
    )


def test_cart_matching(feed):
    matches = feed.table(matching.match_table)
    feed.scatter("topic_messages", matching.start_cart_matching, matches)
    feed.check(matches.read(), "stream_cart_checkout_match")


def test_change_feed(feed):
    table = feed.table(user_table)
    table.append(feed.read("user_profiles"))
    feed.scatter("profile_changes", per_user.start_change_feed, table)
    feed.check(with_last_change(table), "users_apply_changes")


def test_sessions(feed):
    sessions = feed.table(per_user.session_table)
    feed.scatter("topic_messages", per_user.start_sessions, sessions)
    feed.check(sessions.read().drop("page_views"), "stream_user_sessions")


def test_late_event_merges_sessions_across_midnight_without_rewriting_other_partitions(
    feed,
):
    sessions = feed.table(per_user.session_table)

    def send_events(*minutes):
        messages_df = messages(
            *(payload(timestamp=at(minutes=minute)) for minute in minutes)
        )
        feed.send(messages_df, per_user.start_sessions, sessions)
        return set(sessions.current().parts)

    parts_before = send_events(-10, 50, 5000)
    parts_after = send_events(20)
    assert len(parts_before) == 3 and len(parts_before & parts_after) == 1
    assert collect_sorted_rows(sessions.read(), "started_at", "ended_at", "events") == [
        (at(minutes=-10), at(minutes=50), 3),
        (at(minutes=5000), at(minutes=5000), 1),
    ]


def test_funnel_stages(feed):
    stages = feed.table(per_user.funnel_table)
    evidence = feed.table(per_user.funnel_evidence_table)
    feed.scatter("topic_messages", per_user.start_funnel_stages, stages, evidence)
    feed.check(stages.read(), "stream_funnel_state")
    assert evidence.read().count() < feed.read("topic_messages").count() / 3


def test_memory_alerts(feed):
    table = feed.table(alerts.alert_table)
    feed.scatter("metric_samples", alerts.start_memory_alerts, table)
    feed.check(table.read(), "stream_memory_alerts")
