"""Read and write deduplicated WARC archives, which store duplicate payloads as revisit records.

To find duplicates, only headers are shuffled by payload digest, with partial aggregation before the
shuffle. Skew therefore adds no cost, even if a third of all pages share a payload. All I/O goes
through Spark, so archives can be on any file system it supports, and a failed task leaves no
partial file.
"""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm import warc_records as records
from footfall.llm.batches import SLICE_BYTES, map_batches, make_sliced_udf
from footfall.operators.joins import lookup
from footfall.sources.files import Location
from footfall.sources.scratch import materialize, materialized

RECORDS_PER_ARCHIVE = 5000
GZIP_LEVEL = 3

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def _find_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Return each `capture` and `digest` that duplicates the payload of an `original` capture."""
    headers = pages.where(F.col("bytes") >= least_bytes).select("capture", "digest")
    with materialized(headers) as headers:
        originals = (
            headers.groupBy("digest")
            .agg(F.max("capture").alias("original"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
        )
        duplicates = lookup(headers, originals, ["digest"]).where("capture != original")
        return materialize(
            duplicates.select("capture", "digest", "original").distinct()
        )


def _record_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    uri = records.target_uri(capture["url"])
    return (
        records.record_id(capture["page_id"], uri, digest, capture["date"]),
        uri,
        capture["date"],
    )


def _serialize_record(payload: bytes | None, header: dict) -> bytes:
    digest = records.format_digest(header["digest"])
    original = header["original"]
    fields = {"WARC-Type": "revisit" if original else "response"}
    field_names = "WARC-Record-ID", "WARC-Target-URI", "WARC-Date"
    fields |= zip(field_names, _record_identity(header["capture"], digest))
    fields[records.PAGE_ID_FIELD] = header["capture"]["page_id"]
    fields["WARC-Payload-Digest"] = f"sha1:{digest}"
    if original:
        field_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= zip(field_names, _record_identity(original, digest))
        fields["WARC-Profile"] = records.REVISIT_PROFILE
    block = records.build_http_headers(header["bytes"]) + (payload or b"")
    return records.gzip_record(fields, block, GZIP_LEVEL)


def _format_records(
    payloads: pa.BinaryArray, headers: pa.StructArray
) -> pa.BinaryArray:
    """Serialize each record without its trailing zero byte, which the writer adds as a separator.

    Spark's text writer always appends a separator to each row. A gzip member ends with the most
    significant byte of its uncompressed size, which is zero below 16 MiB. Larger members are
    followed by an empty member so that the row still ends in zero.
    """
    members = map(_serialize_record, payloads.to_pylist(), headers.to_pylist())
    null_terminated = (
        member + gzip.compress(b"", mtime=0) if member[-1] else member
        for member in members
    )
    return pa.array([member[:-1] for member in null_terminated], pa.binary())


def _write_warc_files(
    pages: DataFrame, date: Column, payload: Column, path: str, least_bytes: int
) -> None:
    payload = F.coalesce(payload, F.lit(b""))
    key_columns = F.col("page_id").cast("long").alias("page_id"), F.make_valid_utf8(
        "url"
    ).alias("url")
    pages = pages.select(
        F.struct(*key_columns, date.alias("date")).alias("capture"),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.octet_length(payload).alias("bytes"),
        payload.alias("payload"),
    )
    with_originals = pages.join(
        _find_revisits(pages, least_bytes), ["capture", "digest"], "left"
    )
    response_payload = F.when(F.col("original").isNull(), F.col("payload"))
    header = F.struct("capture", "digest", "bytes", "original")
    serialized = with_originals.select(
        make_sliced_udf(_format_records, "binary")(response_payload, header).cast(
            "string"
        )
    )
    serialized.write.option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(
        path, "none", lineSep="\0"
    )

    folder = Location(pages.sparkSession, path)
    for name in folder.find("part-*.txt"):
        (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.warc.gz")


def write_archives(
    pages: DataFrame,
    path: str,
    least_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to `.warc.gz` files in a new folder.

    Among identical payloads of at least `least_bytes`, the highest `page_id` becomes the response
    and the others become revisits. Smaller payloads are always responses. Null ids sort lowest, and
    ties are broken by URL. Duplicate rows produce duplicate records. Null html becomes an empty
    payload, a null URL becomes `about:blank`, and other columns are ignored. `captured_at` defaults
    to now.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    _write_warc_files(
        pages, F.lit(date), F.col("html").cast("binary"), path, least_bytes
    )


def _record_to_row(archive_path: str, fields: dict[str, str], block: bytes) -> dict:
    row = {
        "archive": archive_path,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "date": fields.get("warc-date"),
        "page_id": (
            int(page_id)
            if (page_id := fields.get(records.PAGE_ID_FIELD.lower()))
            else None
        ),
        "url": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "")
        .rpartition(":")[2]
        .upper(),
    }
    if row["record_type"] == "response":
        payload = records.extract_payload(block)
        digest = records.format_digest(sha1(payload).digest())
        row |= {
            "payload_digest": digest,
            "payload_bytes": len(payload),
            "payload": payload,
        }
    return row


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the `.warc` and `.warc.gz` files in a folder.

    A response's digest and size are computed from its stored `payload`. A revisit has only the
    digest declared in its header. Each archive is read by one task; corrupt ones raise an error.
    """
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            for fields, block in records.parse_archive(archive["content"]):
                if fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_record_to_row(archive["path"], fields, block))
                    buffered_bytes += len(block)
                if buffered_bytes > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    return map_batches(
        files.select("path", "content"), parse_archives, from_arrow_schema(schema)
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Join each revisit to its response by digest, and set `refers_to` to the response's `page_id`.

    The revisit gets the response's `payload_bytes`, and its `payload` if that column is present. If
    several responses match, the highest `page_id` is used. If none match, these columns stay null.
    `records_df` is evaluated three times.
    """
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records_df.columns
    ]
    responses = records_df.where(F.col("record_type") == "response")
    originals = responses.groupBy("payload_digest").agg(
        F.max("page_id").alias("refers_to"),
        *(F.first(name).alias(name) for name in payload_columns),
    )
    revisits = records_df.where(F.col("record_type") == "revisit").drop(
        *payload_columns
    )
    resolved = lookup(revisits, originals, ["payload_digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, least_bytes: int = 0
) -> None:
    """Deduplicate the archives in `source` into a new folder, using the rules of `write_archives`.

    Ids, URLs, dates and payloads are preserved, and all other headers are regenerated. Raises
    ValueError if a revisit has no response in `source`, because its payload would be lost.
    """
    with materialized(read_records(spark, source)) as records_df:
        orphans = resolve_revisits(records_df.drop("payload")).where(
            F.col("payload_bytes").isNull()
        )
        if orphan := orphans.first():
            raise ValueError(
                f"no response in {source} for the revisit {orphan.record_id}"
            )
        _write_warc_files(
            resolve_revisits(records_df),
            F.col("date"),
            F.col("payload"),
            target,
            least_bytes,
        )
