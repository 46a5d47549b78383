"""Serialize and parse WARC 1.1 records (ISO 28500) that contain HTTP responses."""

import base64
import gzip
import io
import uuid
import zlib
from collections.abc import Iterator, Mapping
from hashlib import sha1
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# WARC extension field that stores the page id.
PAGE_ID_FIELD = "WARC-Page-ID"

# Non-alphanumeric printable ASCII characters that are allowed unescaped in a URI.
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_GZIP_MAGIC = b"\x1f\x8b"


def format_digest(digest: bytes) -> str:
    """Base32-encode a digest for use in WARC headers."""
    return base64.b32encode(digest).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header. Return `about:blank` if it is None or empty."""
    return quote(url, _URI_SAFE_CHARS) if url else "about:blank"


def record_id(page_id: int | None, uri: str, digest: str, date: str) -> str:
    """Derive a deterministic id from the capture, so any task can reference another's record."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {uri} {digest} {date}').urn}>"


def build_http_headers(payload_bytes: int) -> bytes:
    """Build the status line and headers of an HTML response with the given content length."""
    template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
    return template.format(payload_bytes).encode()


def gzip_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{format_digest(sha1(block).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block),
        level,
        wbits=31,
    )


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(fields, block)` per record of a plain or gzipped archive, lowercasing field names."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip():
            if line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(f"the record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def extract_payload(block: bytes) -> bytes:
    """Strip any HTTP headers and return the body without decoding it."""
    return block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
