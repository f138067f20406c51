"""Read captured pages from WARC archives using the capture index."""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from millwright.llm.warc import payload_digest, read_records
from millwright.operators.frames import union_by_name
from millwright.operators.joins import join_lookup, materialize_if_large
from millwright.sources import storage
from millwright.sources.folders import open_subtree_filesystem
from millwright.sources.scratch import write_scratch

_PAGE = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "payload": pa.binary(),
    }
)
_BYTES_PER_TASK = 256 << 20
_BYTES_PER_BATCH = 16 << 20
_ROW_OVERHEAD_BYTES = 1024


def replay_captures(
    root: str, index: DataFrame, captures: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url`, `timestamp` and the full `payload` for `captures` of a stored `index` (default: all).

    A revisit record gets the payload of its original response, or null if that response is not in the index. A digest
    mismatch fails the job. Each task reads a contiguous range of the archives in order. Revisits of a very common
    payload are spread over several tasks, each of which reads it once. Empty `captures` returns no rows.
    """
    spark = index.sparkSession
    captures = index if captures is None else captures
    is_response = col("record_type") == "response"
    record_location = struct("file_path", "record_offset")
    responses = index.where(is_response).groupBy(
        "payload_digest", col("page_id").alias("refers_to")
    )
    response_locations = materialize_if_large(
        responses.agg(F.min(record_location).alias("place"))
    )
    resolved_df = union_by_name(
        captures.where(is_response).withColumn("place", record_location),
        join_lookup(
            captures.where(~is_response),
            response_locations,
            ["payload_digest", "refers_to"],
            "left",
            row_id=record_location,
        ),
    )
    salt = xxhash64(record_location).alias("draw")
    read_requests = write_scratch(
        resolved_df.select(
            "page_id",
            "url",
            "timestamp",
            "payload_bytes",
            "payload_digest",
            "place.*",
            salt,
        ),
        size=F.sum(zeroifnull("payload_bytes") + _ROW_OVERHEAD_BYTES),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        (read_requests.figures["size"] or 0) // _BYTES_PER_TASK,
    )
    sort_cols = ["file_path", "record_offset"]
    sorted_df = read_requests.rows.repartitionByRange(
        num_partitions, *sort_cols, "draw"
    ).sortWithinPartitions(*sort_cols)
    return sorted_df.mapInArrow(
        partial(_replay_batches, storage.to_full_uri(spark, root)),
        from_arrow_schema(_PAGE),
    )


def _replay_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages, batch_bytes = [], 0
    for page in _attach_payloads(
        uri, (capture for batch in batches for capture in batch.to_pylist())
    ):
        pages.append(page)
        batch_bytes += len(page.get("payload", b"")) + _ROW_OVERHEAD_BYTES
        if batch_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(pages, _PAGE)
            pages, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pages, _PAGE)


def _attach_payloads(uri: str, captures: Iterator[dict]) -> Iterator[dict]:
    filesystem = open_subtree_filesystem(uri)
    for path, file_captures in groupby(captures, itemgetter("file_path")):
        if path is None:
            yield from file_captures
            continue
        with filesystem.open_input_file(path) as stream:
            for (offset, digest), record_captures in groupby(
                file_captures, itemgetter("record_offset", "payload_digest")
            ):
                stream.seek(offset)
                record = next(read_records(stream), None)
                if record is None or payload_digest(record.payload) != digest:
                    raise ValueError(
                        f"{path} no longer holds the indexed payload at byte {offset}"
                    )
                yield from (
                    capture | {"payload": record.payload} for capture in record_captures
                )
