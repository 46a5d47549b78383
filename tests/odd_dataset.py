"""Synthetic edge-case dataset: nulls, duplicates, ties, unusual strings and boundary timestamps.

Values are sampled from short lists and timestamps from a coarse grid, so ties and exact boundary
values occur often. The data is skewed: one user and one session account for a third of the events.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from footfall.metrics import series as metric_names
from footfall.schemas import ATTRIBUTES, PROFILE_COLUMNS, SERVING_REQUIRED
from footfall.sources.dataset import TABLES
from tests.builders import arrow_table, at, make_metric_series, user

USER_IDS = [
    "",
    "ann",
    "Ann",
    "ann ",
    "o'neil",
    "üwe",
    "😀",
    *[f"u{n}" for n in range(12)],
]
EVENT_TYPES = [
    *["page_view"] * 8,
    *["add_to_cart"] * 4,
    *["checkout", "search"] * 2,
    "click",
]
EDGE_CASE_EVENT_TYPES = [None, "", "Checkout", "a/b=c%20", "long " * 100]
PAGES = [
    "/",
    "",
    "/?q=1",
    "/#top",
    "/P/x",
    "/p/",
    "/p/\uffff",
    "/p/😀",
    "/p/a#b?c",
    "/p/a?b#c",
]
REFERRERS = [
    None,
    None,
    "",
    "no host",
    "x:///",
    "HTTP://A.example:1/",
    "s://b.example?u=s://c",
]
PRICES = [None, 0.0, 0.125, 1.005, -3.335, 9.99, 10.0, 1500.0, 1500.0001, 123456789.12]
EVENT_GAPS_SECONDS = [0, 0, 1, 60, 1799, 1800, 1800, 1801, 3600, 3601, 5400, 86399]
# Deliberately corrupted payloads.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[1]",
    b"7",
    b'{"event_id": "cut',
    b"\xff\xfe",
    b"{}",
    b"{} {}",
]


def _generate_profile(rng: random.Random, user_id: str | None) -> dict:
    return user(
        user_id,
        username=rng.choice(["kim", "Kim", "kim "]),
        email=rng.choice(["", "kim@mail.example"]),
        country=rng.choice(["Norland", "Norland", "norland", ""]),
        signup_timestamp=rng.choice([None, at(-0.000001), at(), at(days=8)]),
        is_premium=rng.choice([True, False, None]),
    )


def _generate_event(rng: random.Random) -> dict:
    def maybe_edge_case(edge_cases: list, default: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.03 else default

    user_id = "ann" if rng.random() < 0.33 else rng.choice(USER_IDS)
    day = rng.choice([0, 1, 7, 8])
    event_time = at(
        rng.choice(EVENT_GAPS_SECONDS)
        + rng.choice(EVENT_GAPS_SECONDS)
        + maybe_edge_case([0.000001, 0.9], 0),
        days=day,
    )
    edge_case_times = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
        datetime(2036, 1, 1, tzinfo=UTC),
    ]
    session_id = "busy" if rng.random() < 0.33 else f"{user_id}-{day}"
    return {
        "event_id": maybe_edge_case([None, ""], f"e{rng.randrange(3000)}"),
        "user_id": maybe_edge_case([None, "stranger"], user_id),
        "session_id": maybe_edge_case([None, ""], session_id),
        "event_type": maybe_edge_case(EDGE_CASE_EVENT_TYPES, rng.choice(EVENT_TYPES)),
        "page_url": maybe_edge_case(
            [None], rng.choice([*PAGES, *[f"/p/{n}" for n in range(8)]])
        ),
        "referrer": rng.choice(REFERRERS) if rng.random() < 0.3 else None,
        "ip_address": maybe_edge_case(
            [None, "", "busy"], f"192.0.2.{USER_IDS.index(user_id) // 3}"
        ),
        "event_time": maybe_edge_case(edge_case_times, event_time),
        "item_category": rng.choice([None, "", "toys", "Toys"]),
        "price": rng.choice(PRICES),
        "search_query": rng.choice(
            [None, "", " \t", "Red  Hat", " red\nhat ", "ÉTÉ", "a\u00a0b"]
        ),
    }


def _generate_client_event(rng: random.Random) -> dict:
    event = _generate_event(rng)
    event_time = event.pop("event_time")
    tz = timezone(timedelta(minutes=rng.choice([0, 210, -300])))
    if event_time:
        timestamp_str = rng.choice(
            [event_time.astimezone(tz), event_time.replace(tzinfo=None)]
        ).isoformat()
    else:
        timestamp_str = rng.choice([None, "", "soon", "2026-02-30T10:00:00Z"])
    attributes = {name: event.pop(name) for name in ATTRIBUTES.names}
    return event | {
        "user_agent": rng.choice([None, "", 'a "quoted"\nline \\']),
        "timestamp": timestamp_str,
        "attributes": attributes if rng.random() < 0.9 else None,
    }


def _messages(rng: random.Random) -> list[dict]:
    schema_drift_cases = [
        {"session_id": 17},
        {"attributes": "none"},
        {"attributes": [1, {"user_id": "inner"}]},
        {"attributes": {"price": "24.50", "item_category": "toys", "gift": True}},
        {"attributes": {"price": 24, "search_query": ["a", 1]}},
        {"Event_ID": "x", "extra": {"deep": None}},
    ]
    rows, offset = [], 2**14 - 300
    for _ in range(400):
        event = _generate_client_event(rng) | (
            rng.choice(schema_drift_cases) if rng.random() < 0.1 else {}
        )
        value = (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.07
            else json.dumps(event).encode()
        )
        for _ in range(rng.choice([1, 1, 1, 2])):
            offset += rng.choice([1, 1, 1, 2])
            rows.append(
                {
                    "topic_partition": rng.choice([0, 0, 0, 5]),
                    "msg_offset": offset,
                    "msg_time": at(
                        rng.choice([0, 4199, 4200, 7800]), days=rng.choice([0, 4, 8])
                    ),
                    "msg_key": event["user_id"] and event["user_id"].encode(),
                    "msg_value": value,
                }
            )
    return rows


def _generate_lake_rows(rng: random.Random) -> list[dict]:
    events = [_generate_event(rng) for _ in range(700)]
    events += [
        _generate_event(rng) | {"user_id": "u1", "event_time": at(1770 + 2 * n)}
        for n in range(33)
    ]
    rows = []
    for event in events + rng.sample(events, 100):
        profile = _generate_profile(rng, None) if rng.random() < 0.8 else {}
        processed_at = at(
            rng.choice([0, 1, 1.5, 90000]), days=rng.choice([0, 7, 8, 15, 30, 31])
        )
        enriched_event = event | {name: profile.get(name) for name in PROFILE_COLUMNS}
        rows += [enriched_event | {"processed_at": processed_at}] * rng.choice(
            [1, 1, 1, 1, 2]
        )
    return rows


def _generate_serving_rows(rng: random.Random, lake_rows: list[dict]) -> list[dict]:
    def to_serving_row(row: dict) -> dict:
        timestamps = {
            name: row[name].replace(microsecond=0)
            for name in ("event_time", "processed_at")
        }
        return (
            row
            | timestamps
            | {"is_premium": {True: 1, False: 0}.get(row["is_premium"])}
        )

    valid_rows = [
        row
        for row in lake_rows
        if all(row[name] is not None for name in SERVING_REQUIRED)
    ]
    return [to_serving_row(row) for row in rng.choices(valid_rows, k=len(valid_rows))]


def _generate_metric_samples(rng: random.Random) -> list[dict]:
    metric_deltas = {
        metric_names.CPU_SECONDS: [0, 0.5, 3, 3, -40],
        metric_names.NETWORK_RECEIVED: [0, 1000, 2500, -9000],
        metric_names.NETWORK_SENT: [0],
        metric_names.START_TIME: [0, 0, 0, 0, 0, 0, 90, -5],
        "other_total": [1],
    }
    gauge_values = {
        metric_names.MEMORY_RSS: [858993459.0, 858993460.0, 9e8, 9e8, 1e9, 1e9],
        metric_names.MEMORY_CACHE: [-5.0, -1.0],
        metric_names.SCRAPE_SUCCEEDED: [0.0, 1.0, 1.0],
    }
    label_sets = [
        {"name": "cache", "instance": "a"},
        {
            "name": "cache",
            "instance": "b",
            "a": "1",
            "a0": "x=y,z",
            "image": 'say "hi"',
        },
        {"name": "cache_2", "instance": ""},
        {"name": "edge_é"},
        {"name": "", "instance": "c"},
    ]
    rows = []
    for metric in (*metric_deltas, *gauge_values):
        for labels in label_sets:
            points = {}
            elapsed_seconds = rng.choice([3000, 24000])
            value = 5.0
            for _ in range(60):
                elapsed_seconds += rng.choice(
                    [10, 10, 10, 10, 5, 15, 15, 20, 25, 60, 300]
                )
                if metric in metric_deltas:
                    value += rng.choice(metric_deltas[metric])
                else:
                    value = rng.choice(gauge_values[metric])
                points[elapsed_seconds + rng.choice([0, 0, 0.001])] = (
                    value if rng.random() < 0.9 else None
                )
            rows += make_metric_series(metric, points, **labels)
    return rows + rng.sample(rows, 200)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    lake_rows = _generate_lake_rows(rng)
    signup_overrides = [
        {},
        {},
        {},
        {"city": None},
        {"device_type": "x" * 51},
        {"device_type": "😀" * 50},
    ]
    signup_user_ids = [*USER_IDS[-6:], None, "n" * 64, "n" * 65]
    changes = [
        _generate_profile(rng, rng.choice(["ann", "ann", *USER_IDS[-6:]]))
        | {"username": "kim", "email": "", "signup_timestamp": None, "is_premium": None}
        | {
            "change_id": 9000 * i - 50000,
            "changed_at": at(
                rng.choice(EVENT_GAPS_SECONDS), days=rng.choice([0, 1, 7])
            ),
            "is_deleted": rng.random() < 0.4,
        }
        for i in range(60)
    ]
    return {
        "topic_messages": _messages(rng),
        "outbox_events": [_generate_client_event(rng) for _ in range(40)] * 2,
        "user_profiles": [_generate_profile(rng, user_id) for user_id in USER_IDS[:-3]],
        "user_signups": [
            _generate_profile(rng, rng.choice(signup_user_ids))
            | rng.choice(signup_overrides)
            | {"signup_id": 50 - i}
            for i in range(40)
        ],
        "profile_changes": rng.sample(changes * 2, 90),
        "lake_events": lake_rows[20:],
        "serving_events": _generate_serving_rows(rng, lake_rows),
        "metric_samples": _generate_metric_samples(rng),
    }


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as Parquet. Tables missing from `tables` are written with no rows."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
