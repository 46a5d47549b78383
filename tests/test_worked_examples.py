"""Check analyses on small inputs against manually calculated results."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pytest import approx

from footfall.metrics.series import CPU_SECONDS, MEMORY_RSS, START_TIME
from footfall.plans.catalog import PLANS
from footfall.sources.dataset import TABLES
from tests.builders import (
    arrow_table,
    at,
    make_profile_change,
    payload,
    collect_sorted_rows,
    make_metric_series,
    make_stored_event,
    user,
)

VIEW = "page_view"
SEARCH = "search"
CART = "add_to_cart"
BUY = "checkout"
HOUR, DAY = 3600, 86400
MONDAY = date(2026, 3, 2)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a plan on the given tables; `events` populates the lake and serving tables."""

    def run_plan(plan_name, events=(), **tables):
        event_rows = [make_stored_event(index, row) for index, row in enumerate(events)]
        for name, rows in {
            "lake_events": event_rows,
            "serving_events": event_rows,
            **tables,
        }.items():
            pq.write_table(
                arrow_table(TABLES[name], rows), tmp_path / f"{name}.parquet"
            )
        return collect_sorted_rows(PLANS[plan_name](spark, str(tmp_path)))

    return run_plan


def make_user_event(user_id, kind, second, **overrides):
    event_time = None if second is None else at(second)
    return {
        "user_id": user_id,
        "event_type": kind,
        "event_time": event_time,
    } | overrides


def make_session_events(session_id, *pages):
    """Build page view events one second apart for a session; "$" produces a checkout instead."""
    return [
        make_user_event(
            "ann",
            BUY if page == "$" else VIEW,
            second,
            session_id=session_id,
            page_url=page,
        )
        for second, page in enumerate(pages)
    ]


def make_message(offset, value=None, second=0, **overrides):
    position = {"topic_partition": 0, "msg_offset": offset}
    return position | {"msg_time": at(second), "msg_value": value} | overrides


def test_funnel_by_segment(run):
    journeys = {
        "just in time": [(VIEW, 0), (CART, 1), (BUY, HOUR)],
        "too late": [(VIEW, 0), (CART, HOUR), (BUY, HOUR + 1)],
        "tied": [(VIEW, 0), (CART, 0), (BUY, 1)],
        "second view": [
            (VIEW, 0),
            (VIEW, 9000),
            (CART, 9001),
            (BUY, 9002),
            (BUY, 9002),
        ],
    }
    events = [
        make_user_event(user_id, *step)
        for user_id, steps in journeys.items()
        for step in steps
    ]
    events += [
        make_user_event("tied", VIEW, -1, country=""),
        make_user_event("tied", CART, 5, country="no views"),
    ]
    assert run("funnel_by_segment", events) == [
        (None, None, 4, 3, 2, 0.5),
        ("", None, 1, 0, 0, 0),
    ]


def test_cart_abandonment(run):
    events = [
        make_user_event("ann", CART, 0, price=1.0),
        make_user_event("ann", BUY, DAY),
    ]
    events += [make_user_event("bob", CART, 0, price=2.0, event_id="resent")] * 2 + [
        make_user_event("bob", BUY, DAY + 1)
    ]
    events += [
        make_user_event("cy", CART, 9, price=None),
        make_user_event("cy", BUY, 9),
        make_user_event("cy", CART, 8, price=4.0),
    ]
    events += [make_user_event("cy", CART, -1, price=8.0, item_category="toys")]
    assert run("cart_abandonment", events) == [
        (date(2026, 3, 1), "toys", 1, 0, 0, 0),
        (MONDAY, None, 4, 2, 0.5, 2),
    ]


def test_search_term_conversion(run):
    queries = [
        (0, " CAFÉ\t\n Table"),
        (0, "café table"),
        (-1, "café table"),
        (1800, "cafe"),
    ]
    events = [
        make_user_event("ann", SEARCH, s, search_query=q, event_id="same")
        for s, q in queries
    ]
    events += [
        make_user_event("bob", SEARCH, 5, search_query=query)
        for query in ("cafe", " ", None)
    ]
    assert run(
        "search_term_conversion", [*events, make_user_event("ann", CART, 1800)]
    ) == [
        ("cafe", 2, 2, 0, 0),
        ("café table", 2, 1, 1, 0.5),
    ]


def test_referrer_attribution(run):
    touchpoints = [(-1, "x://old"), (0, "x://B:80/"), (0, "x://c")]
    touchpoints += [(7 * DAY, "x://z"), (7 * DAY, "x://y?")]
    events = [
        make_user_event("ann", VIEW, second, referrer=url)
        for second, url in touchpoints
    ]
    events += [make_user_event("ann", BUY, 7 * DAY, price=5.0, event_id="resent")] * 2
    events += [
        make_user_event("bob", BUY, 0, price=None, referrer="b"),
        make_user_event("bob", VIEW, 1, referrer="x://b"),
    ]
    assert run("referrer_attribution", events) == [
        ("(direct)", 1, 0, 1, 0),
        ("b", 1, 5, 0, 0),
        ("y", 0, 0, 1, 5),
    ]


def test_cohort_retention(run):
    signups = {"ann": at(), "quiet": at(7 * DAY - 1), "undated": None}
    profiles = [
        user(user_id, signup_timestamp=time) for user_id, time in signups.items()
    ]
    events = [
        make_user_event("ann", VIEW, second)
        for second in (-1, 0, 7 * DAY - 1, 14 * DAY, None)
    ]
    actual = run(
        "cohort_retention",
        [*events, make_user_event("undated", VIEW, 0)],
        user_profiles=profiles,
    )
    assert actual == [(MONDAY, 0, 2, 1, 0.5), (MONDAY, 2, 2, 1, 0.5)]


def test_active_users_rolling(run):
    user_days = [
        ("ann", 0),
        ("ann", 0),
        ("bob", 6),
        ("bob", 7),
        ("cy", 27),
        ("cy", 28),
        (None, 3),
    ]
    actual = run(
        "active_users_rolling",
        [make_user_event(user_id, VIEW, day * DAY) for user_id, day in user_days],
    )
    assert {(row[0] - MONDAY).days: row[1:] for row in actual} == {
        0: (1, 1, 1, 1, 1),
        6: (1, 2, 2, 1, 0.5),
        7: (1, 1, 2, 0, 0.5),
        27: (1, 1, 3, 1, 1 / 3),
        28: (1, 1, 2, 0, 0.5),
    }


def test_user_value_scores(run):
    events = [make_user_event("ann", BUY, 1, price=1.005, event_id="resent")] * 2
    events += [
        make_user_event("bob", BUY, 1, price=-0.125),
        make_user_event("bob", BUY, 0, price=None),
    ]
    events += [
        make_user_event("cy", BUY, 2, price=9e16),
        make_user_event("viewer", VIEW, 3),
    ]
    assert run("user_value_scores", events) == [
        ("ann", at(1), 1, 101, 1, 1, 2),
        ("bob", at(1), 2, -13, 1, 4, 1),
        ("cy", at(2), 1, 9 * 10**18, 4, 1, 4),
    ]


@pytest.mark.parametrize("slice_seconds", ["1", "1800"])
def test_burst_traffic_users(run, settings, slice_seconds):
    settings({"spark.footfall.slice.seconds": slice_seconds})
    events = [
        make_user_event(user_id, VIEW, -30)
        for user_id in ("robot", "slow")
        for _ in range(29)
    ]
    events += [
        make_user_event("robot", VIEW, 29.999999),
        make_user_event("robot", VIEW, 500),
        make_user_event("slow", VIEW, 30),
    ]
    events += [make_user_event("resender", VIEW, 0, event_id="same")] * 40
    assert run("burst_traffic_users", events) == [("robot", 30, at(29.999999), 1, 31)]


def test_traffic_anomalies(run):
    daily_counts = {
        "drop": [6] * 7 + [0],
        "edge": [0, 0, 0, 2, 4, 4, 4, 12],
        "spike": [0] * 7 + [6],
    }
    events = [
        make_user_event(
            "ann",
            event_type,
            day * DAY,
            processed_at=at(day * DAY),
            event_id=f"e{index}",
        )
        for event_type, counts in daily_counts.items()
        for day, count in enumerate(counts)
        for index in [*range(count)] * 2
    ]
    assert run("traffic_anomalies", events) == [
        ("drop", at(7 * DAY), 0, 6, 0, "drop"),
        ("edge", at(7 * DAY), 12, 2, 2, "normal"),
        ("spike", at(7 * DAY), 6, 0, 0, "spike"),
    ]


def test_topic_offset_audit(run):
    messages = [
        make_message(5, b"a", 9, msg_key=b"k"),
        make_message(6, b"a", 9, msg_key=b"k"),
    ]
    messages += [
        make_message(9, None, 8),
        make_message(11, None, 8),
        make_message(12, b"a", 10),
    ]
    actual = run(
        "topic_offset_audit",
        topic_messages=[*messages, make_message(0, b"a", topic_partition=1)],
    )
    assert actual == [(0, 5, 5, 12, 3, 2, 1, 2, 2), (1, 1, 0, 0, 0, 0, 0, 0, 0)]


def test_user_profile_history(run):
    changes = [
        make_profile_change(1, "ann"),
        *[make_profile_change(2, "ann", city="Westby")] * 2,
        make_profile_change(3, "ann", True),
    ]
    changes += [
        make_profile_change(4, "ann", city="Westby"),
        make_profile_change(5, "stranger", True),
    ]
    actual = run(
        "user_profile_history", user_profiles=[user("ann")], profile_changes=changes
    )
    assert sorted((*row[8:], row[4]) for row in actual) == [
        (1, None, at(2), False, "Osterby"),
        (2, at(2), at(3), False, "Westby"),
        (3, at(4), None, True, "Westby"),
    ]


def test_container_restarts(run):
    start_samples = make_metric_series(
        START_TIME, {0: 100.0, 10: None, 400: 150.0, 410: 120.0, 701: 121.0}
    )
    memory_samples = make_metric_series(MEMORY_RSS, {100: 7.0, 200: None, 400: 9.0})
    unnamed_samples = make_metric_series(START_TIME, {0: 1.0, 10: 2.0}, name="")
    assert run(
        "container_restarts",
        metric_samples=start_samples * 2 + memory_samples + unnamed_samples,
    ) == [
        ("name=web", at(400), "web", 1, 50, 7),
        ("name=web", at(701), "web", 2, 1, None),
    ]


def test_traffic_cpu_correlation(run):
    cpu_samples = (
        make_metric_series(CPU_SECONDS, {0: 10.0, 59: 11.0, 60: 14.0, 120: 5.0}) * 2
    )
    cpu_samples += make_metric_series(
        CPU_SECONDS, {0: 0.0, 1: 2.0, 61: 4.0}, name="steady"
    )
    messages = [
        make_message(offset, second=second)
        for offset, second in enumerate([60, 120, 179])
    ]
    assert run(
        "traffic_cpu_correlation", metric_samples=cpu_samples, topic_messages=messages
    ) == [
        ("steady", 2, 0, 2, None),
        ("web", 3, approx(2), approx(1), approx(1)),
    ]


def test_paths_to_checkout(run):
    events = make_session_events(
        "long", "/a", "/b", "/c?1", "/c#2", "/b", "$", "/late", "$"
    )
    events += (
        make_session_events("at once", "$")
        + make_session_events("at once", "/tied")
        + make_session_events("", "$")
        + make_session_events("no", "/a")
    )
    assert run("paths_to_checkout", events) == [("", 1, 0.5), ("/b > /c > /b", 1, 0.5)]


def test_page_conversion_probability(run):
    events = make_session_events(
        "won", "/a", "/a", "/b", "$", "/late"
    ) + make_session_events("lost", "/b", "/c")
    events += make_session_events(
        "far", *(f"/far/{distance}" for distance in range(21, 0, -1)), "$"
    )
    metrics_by_page = {
        page: metrics for page, *metrics in run("page_conversion_probability", events)
    }
    pages = "/a", "/b", "/c", "/far/20", "/far/21", "/late"
    assert list(map(metrics_by_page.get, pages)) == [
        [1, 0.5],
        [2, 0.5],
        [1, 0],
        [1, 1],
        [1, 0],
        None,
    ]


def test_landing_page_bounce(run):
    events = [
        row | {"event_id": "resent"}
        for row in make_session_events("bounce", "/a?x") * 2
    ]
    events += (
        make_session_events("buys", "$", "/a", "/b", "/c")
        + make_session_events("no view", "$")
        + make_session_events("", "/a")
    )
    assert run("landing_page_bounce", events) == [("/a", 2, 1, 1, 0.5, 1.5)]


def test_lake_quality_checks(run):
    valid_fields = {"username": "Ann", "item_category": "toys"}
    events = [
        make_user_event("ann", CART, DAY, price=price, **valid_fields)
        for price in (10.0, 1500.0, 9.99, None)
    ]
    events += [
        make_user_event(None, None, None),
        make_user_event("ann", "Checkout", DAY + 1),
    ]
    events += [
        make_user_event(None, BUY, 0, price=20.0),
        make_user_event("ann", SEARCH, 0, search_query="", **valid_fields),
    ]
    assert run("lake_quality_checks", events) == [
        (date(2026, 3, 3), 8, 2, 1, 1, 2, 1, 1, 1)
    ]


def test_ingest_latency_report(run):
    events = [make_user_event("ann", VIEW, DAY - delay) for delay in (-1, 0, 0.5, 1, 7)]
    events.append(make_user_event("ann", VIEW, None, processed_at=at()))
    assert run("ingest_latency_report", events) == [
        (MONDAY, 1, 1, 0, 0, None, None, None, None),
        (date(2026, 3, 3), 5, 1, 1, 2, 500_000, 7_000_000, 7_000_000, 7_000_000),
    ]


def test_metric_uptime_table(run):
    start_time = at(300 - DAY / 2).timestamp()
    samples = make_metric_series(
        START_TIME, {0: start_time}, image="web:1"
    ) * 2 + make_metric_series("up", {300: 1.0})
    samples += make_metric_series(START_TIME, {-1: start_time}, name="silent")
    samples += make_metric_series(START_TIME, {0: start_time, 10: None}, name="stopped")
    actual = run("metric_uptime_table", metric_samples=samples)
    assert actual == [("web", None, "web:1", None, None, None, 0.5)]


def test_metric_label_values(run):
    samples = make_metric_series(
        MEMORY_RSS, {0: None, 1: None}, instance="a"
    ) + make_metric_series(MEMORY_RSS, {0: 1.0})
    samples += make_metric_series(MEMORY_RSS, {0: 1.0}, instance="b", name="")
    samples += make_metric_series("Container_x", {0: 1.0}, instance="c")
    actual = run("metric_label_values", metric_samples=samples)
    assert actual == [
        ("container", "a", "web"),
        ("host", "a", None),
        ("host", "b", None),
    ]


def test_metric_scrape_gaps(run):
    samples = (
        make_metric_series(
            "up", {0: 1.0, 15: 1.0, 25: None, 40: 1.0, 55.5: 1.0}, job="x"
        )
        * 2
    )
    assert run("metric_scrape_gaps", metric_samples=samples) == [
        ("up", "job=x,name=web", at(15), at(40), 25, 2),
        ("up", "job=x,name=web", at(40), at(55.5), 15.5, 1),
    ]


def test_stitch_anonymous_events(run):
    events = [
        make_user_event(None, VIEW, second) for second in (0, 5, 6, 9 * DAY + 1, None)
    ]
    events += [
        make_user_event("bob", VIEW, 5),
        make_user_event("", VIEW, 5),
        make_user_event("cy", VIEW, 9 * DAY),
    ]
    events += [
        make_user_event(user_id, VIEW, 0, session_id="") for user_id in (None, "dee")
    ]
    actual = run("stitch_anonymous_events", events)
    assert [row[5] for row in actual] == [
        "",
        "",
        "cy",
        None,
        None,
        "bob",
        "",
        "cy",
        None,
        "dee",
    ]
    assert [row[6] for row in actual] == [True] * 3 + [False] * 7


def test_time_to_first_purchase(run):
    signups = {"ann": 0, "bob": 0, "cy": 0, "last": 3 * DAY, "earlier": -1}
    profiles = [
        user(user_id, signup_timestamp=at(second))
        for user_id, second in signups.items()
    ]
    events = [
        make_user_event("ann", BUY, DAY - 1, processed_at=at()),
        make_user_event("bob", BUY, -1),
    ]
    events += [
        make_user_event("bob", BUY, DAY),
        make_user_event("cy", BUY, 3 * DAY + 1, processed_at=at(3 * DAY)),
    ]
    assert run("time_to_first_purchase", events, user_profiles=profiles) == [
        (False, 0, 4, 1, 1, 0.25),
        (False, 1, 2, 1, 0, 0.625),
        (False, 3, 1, 0, 1, 0.625),
    ]


def test_browser_platform_usage(run):
    user_agent = "Fox/12.1 (Desk; x) Other/3 (y)"
    payloads = [payload(user_agent=user_agent, event_type=BUY)] * 2
    payloads += [payload(user_agent=user_agent, session_id="s2")]
    payloads += [
        payload(user_agent="Bot/v2 (+link)", session_id=""),
        payload(user_agent="(open"),
        None,
    ]
    actual = run(
        "browser_platform_usage",
        topic_messages=[make_message(*args) for args in enumerate(payloads)],
    )
    assert actual == [
        (None, None, None, 1, 1, 1, 0, 0),
        ("Bot", None, None, 1, 1, 0, 0, None),
        ("Fox", "12", "Desk", 3, 1, 2, 1, 0.5),
    ]
