"""Event transformations: message encoding, parsing, enrichment and conforming for serving."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from footfall.functions import json
from footfall.functions.time import floor_time, parse_iso_time
from footfall.operators.joins import lookup
from footfall.schemas import (
    ATTRIBUTES,
    LAKE_EVENT,
    PAYLOAD,
    PROFILE_COLUMNS,
    SERVING_EVENT,
    SERVING_REQUIRED,
    struct_of,
)

# The flattened columns extracted from a payload.
EVENT_FIELDS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "page_url",
    "referrer",
    "user_agent",
    "ip_address",
    "timestamp_text",
    "event_time",
    *ATTRIBUTES.names,
)
STORED_FIELDS = tuple(field for field in EVENT_FIELDS if field in LAKE_EVENT.names)

_TYPED_FIELDS = ("event_time", "price")
_STRING_PAYLOAD_SCHEMA = struct_of(
    **{name: StringType() for name in PAYLOAD.names if name != "attributes"},
    attributes=struct_of(**dict.fromkeys(ATTRIBUTES.names, StringType())),
)


def _payload_field_name(field: str) -> str:
    if field in ATTRIBUTES.names:
        return "attributes"
    return "timestamp" if field in ("timestamp_text", "event_time") else field


def _extract_field(payload: Column, field: str) -> Column:
    value = payload[_payload_field_name(field)]
    if field in ATTRIBUTES.names:
        value = value[field]
    elif field == "event_time":
        value = parse_iso_time(value)
    return value.alias(field)


def _raw_field(field: str) -> Column:
    """Extract a field from `_payload`, preferring `_verbatim` for reparsed string fields."""
    parsed = _extract_field(F.col("_payload"), field)
    if field in _TYPED_FIELDS:
        return parsed
    verbatim = json.unquote_numbers(_extract_field(F.col("_verbatim"), field))
    return F.coalesce(verbatim, parsed).alias(field)


def _parse_verbatim(text: Column, fields: Sequence[str]) -> Column:
    """Reparse with numbers kept verbatim; null if no string field of `_payload` can contain one."""
    string_values = (
        _extract_field(F.col("_payload"), name)
        for name in fields
        if name not in _TYPED_FIELDS
    )
    needs_reparse = reduce(or_, map(json.may_be_reprinted, string_values), F.lit(False))
    return F.when(
        needs_reparse,
        json.parse_object_permissive(json.quote_numbers(text), _STRING_PAYLOAD_SCHEMA),
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Encode client events as UTF-8 JSON messages keyed by user, including null fields."""
    payload = F.to_json(F.struct(*PAYLOAD.names), {"ignoreNullFields": "false"})
    return events.select(
        F.col("user_id").cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten unencoded client events into the event columns that `parse_messages` produces."""
    payload = F.struct(*PAYLOAD.names)
    return events.select([_extract_field(payload, field) for field in EVENT_FIELDS])


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Parse batch or streaming messages, adding `unreadable` and the requested event `fields`.

    A payload that is not exactly one JSON object is flagged unreadable and all its fields are null.
    Otherwise, a type mismatch or invalid timestamp nulls only the affected field, and a number in
    a string field keeps its original formatting.

    A valid payload is normally parsed once. Payloads are reparsed only to distinguish syntax errors
    from type mismatches, to recover the valid fields, or to preserve number formatting.
    """
    payload_fields = {_payload_field_name(field) for field in fields}
    schema = StructType([field for field in PAYLOAD if field.name in payload_fields])
    text = json.decode_utf8("msg_value")
    valid_payload = json.object_if_valid(F.col("_typed"))
    is_well_formed = json.object_if_valid(F.col("_untyped")).isNotNull()
    recovered_payload = F.when(
        is_well_formed, json.parse_object_permissive(text, schema)
    )
    event = F.struct(F.isnull("_payload").alias("unreadable"), *map(_raw_field, fields))
    return (
        messages.withColumn("_typed", json.try_parse_object(text, schema))
        .withColumn(
            "_untyped",
            F.when(valid_payload.isNull(), json.try_parse_object(text, StructType())),
        )
        .withColumn("_payload", F.coalesce(valid_payload, recovered_payload))
        .withColumn("_verbatim", _parse_verbatim(text, fields))
        # The generator blocks predicate pushdown, which would duplicate the parse in later filters.
        .select(*messages.columns, F.inline(F.array(event)))
    )


def parse_messages_by_type(
    messages: DataFrame, event_type: str, fields: Sequence[str]
) -> DataFrame:
    """Like `parse_messages`, but return only events of `event_type`, which must be a plain word.

    A payload can only match if it contains the literal type name or a Unicode escape. Most
    payloads contain neither and are filtered out before parsing.
    """

    def payload_contains(substring: str) -> Column:
        # Spark searches binary values faster than strings.
        return F.contains("msg_value", F.lit(substring.encode()))

    candidates = messages.filter(payload_contains(event_type) | payload_contains("\\u"))
    parsed = parse_messages(candidates, ["event_type", *fields])
    return parsed.filter(F.col("event_type") == event_type)


def enrich(
    events: DataFrame,
    users: DataFrame,
    processed_at: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join parsed events to user profiles, returning the lake columns and then the `keep` columns.

    Events from unknown users are retained with a null profile. `processed_at` defaults to now.
    """
    profiles = users.select("user_id", *PROFILE_COLUMNS)
    processing_time = (
        F.current_timestamp() if processed_at is None else F.lit(processed_at)
    )
    return (
        lookup(events, profiles, ["user_id"], "left")
        .withColumn("processed_at", processing_time)
        .select(*LAKE_EVENT.names, *keep)
    )


def is_servable() -> Column:
    """Check that every column required by the serving table is non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in SERVING_REQUIRED))


def to_serving(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert servable lake rows to the serving schema: whole-second times, premium as 0 or 1."""
    second = timedelta(seconds=1)
    converted = {
        "is_premium": F.col("is_premium").cast("tinyint"),
        "event_time": floor_time("event_time", second),
        "processed_at": floor_time("processed_at", second),
    }
    return (
        events.filter(is_servable())
        .withColumns(converted)
        .select(*SERVING_EVENT.names, *keep)
    )


def rejection_columns() -> dict[str, Column]:
    """Return columns for the `reason` a parsed message is rejected and its `missing` fields."""
    reason = (
        F.when(F.col("unreadable"), "unreadable")
        .when(
            F.col("timestamp_text").isNotNull() & F.col("event_time").isNull(),
            "bad_time",
        )
        .otherwise("missing_field")
    )
    missing = F.concat_ws(
        ",", *[F.when(F.col(name).isNull(), name) for name in SERVING_REQUIRED]
    )
    return {"reason": reason, "missing": missing}


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that are not servable, with their `rejection_columns`."""
    parsed = parse_messages(messages, [*SERVING_REQUIRED, "timestamp_text"])
    rejection_cols = rejection_columns()
    return (
        parsed.filter(~is_servable())
        .withColumns(rejection_cols)
        .select(*messages.columns, *rejection_cols)
    )
