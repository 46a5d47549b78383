"""Test event encoding, parsing, enrichment and schema conformance. Corrupt payloads are synthetic."""

import json
from datetime import UTC, datetime

from pyspark.sql import functions as F

from footfall import schemas
from footfall.analytics.drift import payload_fields
from footfall.operators import events
from footfall.sources.dataset import read_table
from footfall.sources.topic import FolderTopic
from tests.builders import at, messages, payload, collect_sorted_rows, user, users


def parse_payloads(payloads, *fields):
    rows = collect_sorted_rows(
        events.parse_messages(messages(*payloads)), "msg_offset", *fields
    )
    return [row[1:] for row in rows]


def test_payload_must_be_single_valid_json_object(spark):
    malformed_payloads = [
        None,
        b"",
        b"  ",
        b"null",
        b'""',
        b"12",
        b"[]",
        b'[{"event_id": "a"}]',
        b'{"event_id": "a", "user_id": "cut',
        b'{"event_id": "a", "attributes": {"price": 1}',
        b'{"event_id": "a"} and more',
        b'{"event_id": "a"}}',
        b'{"event_id": "a"}]}',
        b'{"event_id": "a"}, {"event_id": "b"}',
        b'{"event_id": "a"},null]} junk',
        b'{"event_id": "a"}],"items":[{"event_id": "x"}',
        b'{"event_id": "a"},{}],"more":[1',
        b'{"event_id": "a",}',
        b"{'event_id': 'a'}",
        b'{"event_id": "a", "attributes": {"price": NaN}}',
        b'{"event_id": "a", "unknown": "bad \\q escape"}',
        b'{"event_id": "a", "user_id": "raw\nline"}',
        b'{"event_id": "\xff"}',
    ]
    assert parse_payloads(malformed_payloads, "unreadable", "event_id") == [
        (True, None)
    ] * len(malformed_payloads)


def test_invalid_field_becomes_null_without_affecting_other_fields(spark):
    cases = {
        b"{}": (None, None, None),
        b' {"EVENT_ID": "x", "event_id": ""}\n': ("", None, None),
        b'{"event_id": "first", "event_id": "last"}': ("last", None, None),
        b'{"event_id": 17, "fault": "x", "items": []}': ("17", None, None),
        b'{"event_id": [true, {"a": null}]}': ('[true,{"a":null}]', None, None),
        b'{"attributes": [{"event_id": "inner"}], "event_id": "e"}': ("e", None, None),
        payload(attributes='{"price": 1}'): ("e", None, None),
        payload(attributes={"price": "24.50", "search_query": "q"}): ("e", None, "q"),
        payload(attributes={"price": "NaN", "search_query": "q"}): ("e", None, "q"),
        payload(attributes={"price": {"search_query": "inner"}}): ("e", None, None),
        payload(attributes={"price": 24}): ("e", 24.0, None),
    }
    actual = parse_payloads(cases, "unreadable", "event_id", "price", "search_query")
    assert actual == [(False, *expected) for expected in cases.values()]


def test_numbers_in_string_fields_preserve_formatting(spark):
    numbers = "1.50 19.90 1e3 12345678.5 12345678901234567890.123 -0 1E+400 17".split()
    numbers += ['[1.50,{"a":1e3,"b":"2.50"}]']
    template = '{"event_id":%s,"user_id":"\\"7.0","attributes":{"price":2.50,"search_query": %s}}'
    payloads = [(template % (number, number)).encode() for number in numbers]
    actual = parse_payloads(payloads, "event_id", "search_query", "user_id", "price")
    assert actual == [(number, number, '"7.0', 2.5) for number in numbers]
    edge_cases = [b'{"attributes": 1, "event\\u005fid": 1.50}', b'{"event_id": 1.50.0}']
    assert parse_payloads(edge_cases, "unreadable", "event_id") == [
        (False, "1.50"),
        (True, None),
    ]


def test_parses_event_time_as_iso_8601(spark):
    def make_utc_timestamp(*time_parts):
        return datetime(2026, 1, 1, *time_parts, tzinfo=UTC)

    cases = {
        "2026-01-01T10:00:00.123456+03:30": make_utc_timestamp(6, 30, 0, 123456),
        "2026-01-01T10:00:00.1234569Z": make_utc_timestamp(10, 0, 0, 123456),
        "2026-01-01T10:00:00": make_utc_timestamp(10),
        "2026-01-01 10:00:00,5": make_utc_timestamp(10, 0, 0, 500000),
        "2026-01-01T10:00-05:00": make_utc_timestamp(15),
        "20260101T100000+0330": make_utc_timestamp(6, 30),
        "2026-01-01": make_utc_timestamp(),
    }
    invalid = [
        "",
        "10:15",
        "2026",
        "17/03/2026 10:15",
        "2026-02-30T10:00:00Z",
        "1767261600",
    ]
    actual = parse_payloads(
        [payload(timestamp=text) for text in [*cases, *invalid]], "event_time"
    )
    assert actual == [
        (event_time,) for event_time in [*cases.values(), *[None] * len(invalid)]
    ]


def test_event_type_filter_matches_unicode_escapes(spark):
    messages_df = messages(
        payload("plain", event_type="checkout"),
        b'{"event_id": "escaped", "event_type": "check\\u006fut"}',
        payload("mention", page_url="/checkout"),
        None,
    )
    checkouts_df = events.parse_messages_by_type(messages_df, "checkout", ["event_id"])
    assert collect_sorted_rows(checkouts_df, "event_id") == [("escaped",), ("plain",)]


def test_event_type_prefilter_uses_raw_bytes(spark):
    # The malformed payloads are synthetic.
    malformed_payloads = [
        None,
        b"",
        b"check",
        b'{"event_id": "\xff", "event_type": "checkout"}',
    ]
    valid_payload = '{"event_id": "é", "event_type": "checkout"}'.encode()
    checkouts_df = events.parse_messages_by_type(
        messages(*malformed_payloads, valid_payload, valid_payload),
        "checkout",
        ["event_id"],
    )
    assert collect_sorted_rows(checkouts_df, "event_id") == [("é",), ("é",)]
    plan = checkouts_df._jdf.queryExecution().analyzed().toString().lower()
    (filter_line,) = (line for line in plan.splitlines() if "contains(" in line)
    assert "cast(" not in filter_line


def test_filters_do_not_duplicate_json_parsing(spark, tiny_dir):
    def count_from_json_calls(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")

    events_df = events.parse_messages(read_table(spark, tiny_dir, "topic_messages"))
    assert count_from_json_calls(
        events_df.filter(events.is_servable())
    ) == count_from_json_calls(events_df)


def test_enrichment_keeps_unknown_users_and_serving_narrows_types(spark):
    messages_df = messages(
        payload("known", timestamp=at(0.9)),
        payload("near miss", user_id="ann ", timestamp="1969-12-31T23:59:59.5Z"),
        payload("anonymous", user_id=None),
    )
    enriched_df = events.enrich(
        events.parse_messages(messages_df), users(user("ann", is_premium=True)), at(5.5)
    )
    assert enriched_df.schema.toNullable() == schemas.LAKE_EVENT
    assert collect_sorted_rows(enriched_df, "event_id", "country") == [
        ("anonymous", None),
        ("known", "Norland"),
        ("near miss", None),
    ]
    assert collect_sorted_rows(
        events.to_serving(enriched_df), "is_premium", "event_time", "processed_at"
    ) == [
        (None, datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC), at(5)),
        (1, at(), at(5)),
    ]


def test_published_events_round_trip(spark, odd_dir, tmp_path):
    outbox_df = read_table(spark, odd_dir, "outbox_events")
    topic = FolderTopic(spark, str(tmp_path / "a topic"))
    for _ in range(3):
        topic.publish(events.encode_events(outbox_df.repartition(3)))

    published = topic.read().collect()
    decoded = [json.loads(message.msg_value) for message in published]
    source_rows = [row.asDict(recursive=True) for row in outbox_df.collect()]
    assert sorted(map(json.dumps, decoded)) == sorted(map(json.dumps, source_rows * 3))
    for message, event in zip(published, decoded):
        assert message.msg_key == (
            None if event["user_id"] is None else event["user_id"].encode()
        )
    for partition in {message.topic_partition for message in published}:
        offsets = sorted(
            m.msg_offset for m in published if m.topic_partition == partition
        )
        assert offsets == list(range(len(offsets)))
    partitions_per_key_df = (
        topic.read()
        .dropna()
        .groupBy("msg_key")
        .agg(F.count_distinct("topic_partition"))
    )
    assert {
        partition_count for _, partition_count in partitions_per_key_df.collect()
    } == {1}


def test_schema_drift_distinguishes_types_and_uses_last_duplicate_key(spark):
    messages_df = messages(
        b'{"a": "1", "b": 1e400, "c": "true", "d": false, "e": "{}", "q\\"": "\\\\", "": null}',
        b'{"a": [], "a": -1, "attributes": {"x": 1}, "attributes": {"price": {"deep": 1}}}',
        b'{"attributes": "{\\"x\\": 1}"}',
        b'{"ignored": 1',
    )
    assert collect_sorted_rows(
        payload_fields(messages_df), "field", "json_type", "messages", "in_schema"
    ) == [
        ("", "null", 1, False),
        ("a", "number", 1, False),
        ("a", "string", 1, False),
        ("attributes", "object", 1, True),
        ("attributes", "string", 1, True),
        ("attributes.price", "object", 1, True),
        ("b", "number", 1, False),
        ("c", "string", 1, False),
        ("d", "boolean", 1, False),
        ("e", "string", 1, False),
        ('q"', "string", 1, False),
    ]


def test_schema_drift_handles_long_escaped_strings(spark):
    messages_df = messages(json.dumps({"note": '"\\é' * 100_000}).encode())
    assert collect_sorted_rows(payload_fields(messages_df), "field", "json_type") == [
        ("note", "string")
    ]
