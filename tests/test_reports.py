"""Tests for report behavior not covered by the SQL comparisons: ordering, rounding and parameters."""

from datetime import UTC, datetime, timedelta

import pytest

from footfall.analytics import adhoc, audience, audits, funnels, reports
from tests.builders import at, create_lake_df, collect_sorted_rows, create_serving_df


def test_average_price_rounds_half_even_in_serving_and_half_up_in_lake(spark):
    prices_by_type = {
        "a": [0.25, 0.0],
        "b": [1.005],
        "c": [-0.135],
        "d": [None],
        "e": [1e19, 30.0, -1e19],
        "f": [0.0],
    }
    events_df = create_serving_df(
        *(
            {"event_type": t, "price": p}
            for t, prices in prices_by_type.items()
            for p in prices
        )
    )
    serving_rows = collect_sorted_rows(
        reports.event_summary(events_df), "event_type", "avg_item_price"
    )
    lake_rows = collect_sorted_rows(
        reports.lake_summary(events_df), "event_type", "avg_price"
    )
    assert [mean for _, mean in serving_rows] == [0.12, 1.0, -0.14, None, 10.0, 0.0]
    assert [mean for _, mean in lake_rows] == [0.13, 1.01, -0.14, None, 10.0, 0.0]


@pytest.mark.parametrize(
    "report, price, group",
    [
        (reports.event_summary, 1e300, "event_type 'checkout'"),
        (audience.value_scores, 1e17, "user_id 'ann'"),
        (audience.value_scores, 1e27, "user_id 'ann'"),
    ],
)
def test_price_overflow_error_identifies_group(spark, report, price, group):
    with pytest.raises(Exception, match=f"the prices of {group} are too large"):
        report(create_serving_df({"event_type": "checkout", "price": price})).collect()


def test_funnel_allows_repeated_steps_and_does_not_advance_on_tied_timestamps(spark):
    tied_event = {"user_id": "bob", "event_time": at()}
    result_df = funnels.funnel(
        create_serving_df({}, {}, tied_event, tied_event),
        ["page_view", "page_view", "x", "y"],
    )
    assert collect_sorted_rows(result_df, "step", "users", "conversion", "overall") == [
        (1, 2, None, 1.0),
        (2, 1, 0.5, 0.5),
        (3, 0, 0.0, 0.0),
        (4, 0, None, 0.0),
    ]


def test_time_series_handles_end_of_daylight_saving(spark):
    def make_utc_time(day, hour, minute=0):
        return datetime(2026, 10, day, hour, minute, tzinfo=UTC)

    def collect_buckets(**bucket_size):
        result_df = reports.time_series(
            events_df, timedelta(**bucket_size), "Europe/Berlin"
        )
        return collect_sorted_rows(result_df, "bucket_start", "local_hour", "events")

    events_df = create_serving_df(
        {"event_time": make_utc_time(25, 0, 30)},
        {"event_time": make_utc_time(25, 1, 30)},
    )
    assert collect_buckets(hours=1) == [
        (make_utc_time(25, hour), "2026-10-25 02:00", 1) for hour in (0, 1)
    ]
    assert collect_buckets(days=1) == [(make_utc_time(24, 22), "2026-10-25 00:00", 2)]


def test_ad_hoc_sql_preserves_order_braces_and_comments(spark):
    statement = """
        WITH mine AS (SELECT event_id || '{x}' AS id FROM lake_events)
        SELECT id FROM mine ORDER BY id DESC -- newest first
    ;"""
    result_df = adhoc.run_query(
        spark, statement, {"lake_events": create_lake_df({}, {})}
    )
    assert [row.id for row in result_df.collect()] == ["e1{x}", "e0{x}"]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE lake_events",
        "SET spark.sql.ansi.enabled = false",
        "WITH t AS (SELECT 1) INSERT INTO lake_events SELECT * FROM t",
        "SELECT 1; SELECT 2",
        "SELECT 1) INSERT INTO lake_events (SELECT 1",
        "SELECT TRANSFORM(user_id) USING 'cat' AS (x) FROM lake_events",
        "SELECT (SELECT reflect('java.lang.Math', 'abs', price) FROM lake_events)",
        "SELECT IDENTIFIER('java_' || 'method')('java.lang.Math', 'abs', 1)",
        "SELECT try_reflect('java.lang.Math', 'abs', 1)",
    ],
)
def test_ad_hoc_sql_requires_single_read_only_query(spark, statement):
    with pytest.raises(ValueError, match="read-only"):
        adhoc.run_query(spark, statement, {"lake_events": create_lake_df({})})


def test_ingest_gap_is_a_stall_only_if_events_were_backlogged(spark):
    # (event time, processing time) in minutes, covering an idle hour, a late event and a stall.
    minutes = [(0, 0), (59, 60), (30, 120), (130, 180), (130, 180), (165, 180)]
    events_df = create_lake_df(
        *(
            {"event_time": at(minutes=created), "processed_at": at(minutes=processed)}
            for created, processed in minutes
        )
    )
    assert collect_sorted_rows(audits.ingest_stalls(events_df)) == [
        (at(hours=2), at(hours=3), 2, 3000.0)
    ]
