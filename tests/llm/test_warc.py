"""Test WARC writing and reading, verifying output with an independent parser. All pages are synthetic."""

import base64
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from footfall.llm.warc import (
    deduplicate_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from footfall.llm.warc_records import parse_archive
from tests.llm.corpus import collect_sorted_by_id

HTML_WITH_WARC_HEADER = "<p>é\x00</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    (1, "https://a.example/", HTML_WITH_WARC_HEADER),
    (2, None, None),
    (3, "https://b.example/é x\r\nWARC-Type: revisit", HTML_WITH_WARC_HEADER),
    (4, "https://a.example/", ""),
    (5, "https://c.example/", "x" * (17 << 20)),
    (6, "https://d.example/", "twice"),
    (6, "https://d.example/", "twice"),
    (None, "https://e.example/", "twice"),
]


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_warc_records(archive_dir):
    """Yield each record's headers and block. Each gzip member must be empty or hold one complete record."""
    for remaining in (file.read_bytes() for file in archive_dir.glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(31)
            header_bytes, _, body = decompressor.decompress(remaining).partition(
                b"\r\n\r\n"
            )
            version, *lines = header_bytes.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            remaining = decompressor.unused_data
            if header_bytes or body:
                assert version == "WARC/1.1"
                assert body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
                yield headers, body[:-4]


def make_external_record(record_type, name, payload):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + (payload if record_type == "response" else b"")
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:x:{name}>\r\n"
        f"WARC-Date: 2020-01-01T00:00:00Z\r\nWARC-Target-URI:\r\n https://{name}.example/\r\n"
        f"WARC-Payload-Digest: sha1:{digest(payload)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, tmp_path):
    archive_dir = tmp_path / "warc"
    warc_date = datetime(2026, 1, 2, tzinfo=UTC)
    write_archives(
        create_pages_df(spark, PAGES).withColumn("digest", F.lit(1)),
        str(archive_dir),
        0,
        warc_date,
    )
    rows = collect_sorted_by_id(
        resolve_revisits(read_records(spark, str(archive_dir))), "page_id"
    )
    for row, (_, _, html), original_id in zip(
        rows, PAGES, [3, 4, *[None] * 5, 6], strict=True
    ):
        payload = (html or "").encode()
        assert (row.payload, row.payload_bytes) == (payload, len(payload))
        assert (row.payload_digest, row.refers_to) == (digest(payload), original_id)
        assert row.record_type == ("revisit" if original_id else "response")

    records = {
        headers.get("WARC-Page-ID"): (headers, block)
        for headers, block in read_warc_records(archive_dir)
    }
    (revisit, block), (response, _) = records["1"], records["3"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == response["WARC-Target-URI"]
    assert revisit["WARC-Refers-To-Date"] == "2026-01-02T00:00:00Z"
    assert (
        revisit["WARC-Block-Digest"] == f"sha1:{digest(block)}" and b"<p>" not in block
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [(n, "https://a.example/", "four" if n % 3 else "two") for n in range(300)]
    write_archives(create_pages_df(spark, rows), str(tmp_path / "warc"), least_bytes=4)
    record_types = {
        int(h["WARC-Page-ID"]): h["WARC-Type"]
        for h, _ in read_warc_records(tmp_path / "warc")
    }
    assert {
        page_id for page_id in range(300) if record_types[page_id] == "response"
    } == {*range(0, 300, 3), 299}


def test_deduplicates_payloads_in_external_archives(spark, tmp_path):
    record_types = {"i": "warcinfo", "a": "response", "b": "response", "c": "revisit"}
    content = b"".join(
        make_external_record(record_type, name, b"same")
        for name, record_type in record_types.items()
    )
    (tmp_path / "old.warc").write_bytes(content)
    deduplicate_archives(spark, str(tmp_path / "old.warc"), str(tmp_path / "new"))
    rows = collect_sorted_by_id(read_records(spark, str(tmp_path / "new")), "url")
    assert [(row.url, row.payload) for row in rows] == [
        ("https://a.example/", None),
        ("https://b.example/", None),
        ("https://c.example/", b"same"),
    ]
    assert all(
        row.record_id.startswith("<urn:uuid:") and row.date[:4] == "2020"
        for row in rows
    )


def test_missing_or_truncated_payloads_raise(spark, tmp_path):
    (tmp_path / "old.warc").write_bytes(
        make_external_record("revisit", "a", b"elsewhere")
    )
    with pytest.raises(ValueError, match="no response"):
        deduplicate_archives(spark, str(tmp_path / "old.warc"), str(tmp_path / "new"))
    with pytest.raises(ValueError, match="cut off"):
        list(
            parse_archive(make_external_record("response", "a", b"whole payload")[:-9])
        )
