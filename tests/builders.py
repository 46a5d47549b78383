"""Test data builders. All users, addresses and payloads are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall import schemas

START = datetime(2026, 3, 2, tzinfo=UTC)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp at the given offset from `START`, a Monday at midnight UTC."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(schema: StructType, rows: list[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(schema, rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as sorted tuples, nulls first, with timestamps in UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_stored_event(index: int, values: dict) -> dict:
    return {
        "event_id": f"e{index}",
        "user_id": "ann",
        "session_id": "s1",
        "event_type": "page_view",
        "page_url": "/",
        "ip_address": "192.0.2.1",
        "event_time": at(index),
        "price": 0.0,
        "processed_at": at(days=1),
    } | values


def create_lake_df(*rows: dict) -> DataFrame:
    """Create a DataFrame of lake events, using defaults for omitted fields."""
    return create_df(
        schemas.LAKE_EVENT, [make_stored_event(i, row) for i, row in enumerate(rows)]
    )


def create_serving_df(*rows: dict) -> DataFrame:
    """Create a DataFrame of serving events, using defaults for omitted fields."""
    return create_df(
        schemas.SERVING_EVENT, [make_stored_event(i, row) for i, row in enumerate(rows)]
    )


def user(user_id: str | None, **values) -> dict:
    return {
        "user_id": user_id,
        "username": f"name of {user_id}",
        "email": f"{user_id}@mail.example",
        "country": "Norland",
        "city": "Osterby",
        "device_type": "Phone",
        "signup_timestamp": at(days=-7),
        "is_premium": False,
    } | values


def users(*rows: dict) -> DataFrame:
    return create_df(schemas.USER, list(rows))


def make_profile_change(
    change_id: int, user_id: str, is_deleted: bool = False, **values
) -> dict:
    metadata = {
        "change_id": change_id,
        "changed_at": at(change_id),
        "is_deleted": is_deleted,
    }
    return metadata | user(user_id, **values)


def payload(event_id: str | None = "e", **values) -> bytes:
    event = {
        "event_id": event_id,
        "user_id": "ann",
        "session_id": "s1",
        "event_type": "page_view",
        "page_url": "/",
        "ip_address": "192.0.2.1",
        "timestamp": at(),
    } | values
    return json.dumps(event, default=datetime.isoformat).encode()


def messages(*values: bytes | None, first_offset: int = 0) -> DataFrame:
    rows = [
        {
            "topic_partition": 0,
            "msg_offset": offset,
            "msg_time": at(offset),
            "msg_value": value,
        }
        for offset, value in enumerate(values, first_offset)
    ]
    return create_df(schemas.MESSAGE, rows)


def make_metric_series(
    metric: str, points: dict[float, float | None], **labels: str
) -> list[dict]:
    """Build the samples for one series. `points` maps seconds after `START` to values."""
    labels_json = json.dumps({"name": "web"} | labels)
    return [
        {"metric": metric, "labels": labels_json, "ts": at(s), "value": v}
        for s, v in points.items()
    ]


def create_samples_df(*all_series: list[dict]) -> DataFrame:
    return create_df(
        schemas.METRIC_SAMPLE, [sample for series in all_series for sample in series]
    )
