"""Read and write web pages as WARC 1.1 archives, with payload deduplication.

Each record is a separate gzip member, which allows random access by offset. Executors stream the archives record by
record, and a file appears under its final name only once it is complete. A retried task writes the same file names.
"""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    date_format,
    first,
    lit,
    monotonically_increasing_id,
    sha1,
    sha2,
    struct,
    unhex,
)

from millwright.llm.corpus import text_or_empty
from millwright.operators.frames import union_by_name
from millwright.operators.joins import join_lookup, materialize_if_large
from millwright.sources import storage
from millwright.sources.folders import open_subtree_filesystem, whole_file
from millwright.sources.scratch import materialize

ARCHIVE_BYTES = 1 << 30
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP = zlib.MAX_WBITS | 16
_READ_BYTES = 64 << 10
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class WarcRecord:
    """A parsed WARC record. Header names are lowercased, and `payload` is the HTTP body."""

    offset: int
    length: int
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(
    pages: DataFrame,
    root: str,
    *,
    fetched_at: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to the new folder `root`, and return each `file_path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID is written as a response
    record and the others as revisit records that refer to it. Null IDs sort last, and among duplicate rows exactly one
    is the response. Null HTML becomes an empty payload. A null URL becomes `UNKNOWN_URL`, and spaces and other unsafe
    URL characters are percent-encoded. The date comes from the timestamp column named by `fetched_at`, falling back to
    `UNKNOWN_DATE`. Other columns are ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    storage.create_folder(spark, root)
    timestamp = col(fetched_at) if fetched_at else lit(None).cast("timestamp")
    date = date_format(
        convert_timezone(None, lit("UTC"), timestamp), "yyyy-MM-dd'T'HH:mm:ss'Z'"
    )
    capture = struct(
        col("page_id").isNull().alias("lacks_id"),
        col("page_id").cast("bigint").alias("page_id"),
        coalesce(date, lit(UNKNOWN_DATE)).alias("date"),
        coalesce("url", lit(UNKNOWN_URL)).alias("url"),
    )
    captures = pages.select(
        capture.alias("capture"), text_or_empty("html").cast("binary").alias("payload")
    )
    # Deduplicate on SHA-256, because the SHA-1 digest stored in WARC records is vulnerable to collision attacks.
    large_captures = captures.filter(
        F.length("payload") >= min_revisit_bytes
    ).withColumn("content", sha2("payload", 256))
    responses = large_captures.groupBy("content").agg(
        F.min("capture").alias("capture"), first("payload").alias("payload")
    )
    record_dfs = [responses.drop("content"), _find_revisits(large_captures)]
    if min_revisit_bytes > 0:
        small_captures = captures.filter(F.length("payload") < min_revisit_bytes)
        record_dfs.append(
            small_captures.withColumn("row_no", monotonically_increasing_id())
        )
    write_partition = partial(_write, storage.to_full_uri(spark, root), archive_bytes)
    return materialize(
        union_by_name(*record_dfs)
        .sortWithinPartitions("capture")
        .mapInArrow(write_partition, "file_path string")
    )


def read_records(stream: pa.NativeFile) -> Iterator[WarcRecord]:
    """Yield records from the stream's current position. Raises ValueError if the archive is corrupt or truncated."""
    offset, pending = stream.tell(), b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            try:
                chunks.append(decompressor.decompress(pending))
            except zlib.error as error:
                raise ValueError(f"the record at byte {offset} is damaged") from error
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        fields, body = _parse_headers(b"".join(chunks))
        block = body[: int(fields["content-length"])]
        is_http = fields.get("content-type", "").startswith("application/http")
        yield WarcRecord(
            offset, length, fields, *(_parse_headers(block) if is_http else ({}, block))
        )
        offset += length


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return all but the first capture per content hash, dropping payloads and adding the first as `original`."""
    digests = materialize(
        captures.select(
            "content",
            "capture",
            unhex(sha1("payload")).alias("sha1"),
            F.length("payload").alias("payload_bytes"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    first_capture = F.min(struct("capture", "row_no")).alias("first")
    groups = digests.groupBy("content").agg(first_capture, count("*").alias("copies"))
    return (
        join_lookup(
            digests,
            materialize_if_large(groups.filter(col("copies") > 1)),
            ["content"],
            row_id="row_no",
        )
        .filter(col("row_no") != col("first.row_no"))
        .select(
            "capture",
            "sha1",
            "payload_bytes",
            "row_no",
            col("first.capture").alias("original"),
        )
    )


def _write(
    uri: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem = open_subtree_filesystem(uri)
    partition_id = TaskContext.get().partitionId()
    slices = (
        batch.slice(start, _ROW_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _ROW_BATCH_SIZE)
    )
    rows = chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
    gzip_members = (zlib.compress(_serialize_record(row), wbits=_GZIP) for row in rows)
    for file_idx, first_member in enumerate(gzip_members):
        path = f"part-{partition_id:05d}-{file_idx:03d}.warc.gz"
        with whole_file(filesystem, path) as stream:
            for member in chain([first_member], gzip_members):
                stream.write(member)
                if stream.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"file_path": [path]})


def _serialize_record(row: dict) -> bytes:
    capture = row["capture"]
    original = row["original"]
    payload = row["payload"] or b""
    digest = (
        base64.b32encode(row["sha1"]).decode() if original else payload_digest(payload)
    )
    size = row["payload_bytes"] if original else len(payload)
    block = (
        _serialize_headers(
            "HTTP/1.1 200 OK",
            {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
        )
        + payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(capture, digest, row["row_no"]),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _encode_target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original, digest, None),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _encode_target_uri(capture: dict) -> str:
    return quote(capture["url"], safe=string.punctuation)


def _build_record_id(capture: dict, digest: str, row_no: int | None) -> str:
    name = f"{_encode_target_uri(capture)} {capture['date']} {capture['page_id']} {digest} {row_no}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _serialize_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body
