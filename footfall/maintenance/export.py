"""Export events for analysts with linkable user journeys but no names, emails or raw identifiers."""

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import non_empty, extract_page

_PSEUDONYM_COLUMNS = {
    "user_key": "user_id",
    "session_key": "session_id",
    "address_key": "ip_address",
}

# SHA-256 block size and the HMAC inner and outer pads (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def _hmac_sha256(column: str, secret: str) -> Column:
    """Compute the HMAC-SHA-256 of a column, using a per-column key derived from the secret."""
    key = hmac.digest(secret.encode(), column.encode(), "sha256").ljust(
        _BLOCK_BYTES, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (_INNER_PAD, _OUTER_PAD)
    )
    inner_digest = F.unhex(
        F.sha2(F.concat(inner_key, F.col(column).cast("binary")), 256)
    )
    return F.when(non_empty(column), F.sha2(F.concat(outer_key, inner_digest), 256))


def pseudonymise_events(lake_rows: DataFrame, secret: str) -> DataFrame:
    """Pseudonymise each row's user id, session id and IP address, and reduce its URL to the page.

    Pseudonyms are deterministic for a given secret, so exports of different periods can be joined.
    Null and empty values map to null. The derived keys appear in the query plan, so treat Spark's
    event log as being as sensitive as the secret.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    return lake_rows.select(
        "event_id",
        *[
            _hmac_sha256(column, secret).alias(name)
            for name, column in _PSEUDONYM_COLUMNS.items()
        ],
        *["country", "device_type", "is_premium", "event_type"],
        extract_page().alias("page"),
        *["event_time", "item_category", "price"],
    )
