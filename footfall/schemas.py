"""Schemas and constraints for messages, events, users and metric samples."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PAGE_VIEW = "page_view"
CLICK = "click"
SEARCH = "search"
ADD_TO_CART = "add_to_cart"
CHECKOUT = "checkout"
EVENT_TYPES = (PAGE_VIEW, CLICK, SEARCH, ADD_TO_CART, CHECKOUT)
FUNNEL_STEPS = (PAGE_VIEW, ADD_TO_CART, CHECKOUT)

# User profile columns added to events during enrichment.
PROFILE_COLUMNS = ("username", "email", "country", "city", "device_type", "is_premium")

# The serving table rejects events with a null in any of these columns.
SERVING_REQUIRED = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "page_url",
    "ip_address",
    "event_time",
)
SERVING_ORDER = ("event_time", "event_type", "user_id")

# Required string columns of the user table and their maximum lengths in characters.
USER_TEXT_LIMITS = {
    "user_id": 64,
    "username": 100,
    "email": 255,
    "country": 100,
    "city": 100,
    "device_type": 50,
}

MESSAGE_POSITION = ("topic_partition", "msg_offset")

_TEXT = StringType()
_TIME = TimestampType()


def struct_of(**field_types: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _enriched_event_schema(premium_type: DataType) -> StructType:
    return struct_of(
        event_id=_TEXT,
        user_id=_TEXT,
        username=_TEXT,
        email=_TEXT,
        country=_TEXT,
        city=_TEXT,
        device_type=_TEXT,
        is_premium=premium_type,
        session_id=_TEXT,
        event_type=_TEXT,
        page_url=_TEXT,
        referrer=_TEXT,
        ip_address=_TEXT,
        event_time=_TIME,
        item_category=_TEXT,
        price=DoubleType(),
        search_query=_TEXT,
        processed_at=_TIME,
    )


MESSAGE = struct_of(
    topic_partition=LongType(),
    msg_offset=LongType(),
    msg_time=_TIME,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

ATTRIBUTES = struct_of(item_category=_TEXT, price=DoubleType(), search_query=_TEXT)

# Schema of the JSON payload that clients publish, with fields in serialisation order.
PAYLOAD = struct_of(
    event_id=_TEXT,
    user_id=_TEXT,
    session_id=_TEXT,
    event_type=_TEXT,
    page_url=_TEXT,
    referrer=_TEXT,
    user_agent=_TEXT,
    ip_address=_TEXT,
    timestamp=_TEXT,
    attributes=ATTRIBUTES,
)

LAKE_EVENT = _enriched_event_schema(BooleanType())
SERVING_EVENT = _enriched_event_schema(ByteType())

USER = struct_of(
    **dict.fromkeys(USER_TEXT_LIMITS, _TEXT),
    signup_timestamp=_TIME,
    is_premium=BooleanType()
)
SIGNUP = StructType([*struct_of(signup_id=LongType()), *USER])
PROFILE_CHANGE = StructType(
    [
        *struct_of(change_id=LongType(), changed_at=_TIME, is_deleted=BooleanType()),
        *USER,
    ]
)

METRIC_SAMPLE = struct_of(metric=_TEXT, labels=_TEXT, ts=_TIME, value=DoubleType())
