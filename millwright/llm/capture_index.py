"""Build a globally sorted index of WARC captures using an external merge sort.

Tasks read the archives and write captures as sorted runs, split into pages. Range partition bounds are chosen at
regular intervals from a uniform key sample. Each partition then streams its slice of every run through a loser tree.
The sort key includes the record location after the URL and timestamp, so even one URL's history can span partitions.
"""

import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    size,
    split,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from millwright.llm.arrays import (
    to_list_array,
    flatten_lists,
    counts_to_offsets,
    row_indices,
    find_runs,
)
from millwright.llm.warc import WarcRecord, payload_digest, read_records
from millwright.operators.ranking import with_rank
from millwright.session import get_shuffle_partitions
from millwright.sources import storage
from millwright.sources.folders import open_subtree_filesystem
from millwright.sources.scratch import write_scratch

# Entries per run. Each run is sorted in memory, and index partitions are about the same size.
RUN_ENTRIES = 50_000

_PAGE_ENTRIES = 64
_SAMPLES_PER_PART = 64
# Partition bounds are broadcast, so cap their number and truncate long URLs unless the URL fills a whole partition.
# The choice of bounds doesn't affect the sort order, and merge memory doesn't grow with partition size.
_MAX_PARTS = 200_000
_MAX_BOUND_CHARS = 512
_ENTRY = pa.struct(
    {
        "sort_key": pa.string(),
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file_path": pa.string(),
        "record_offset": pa.int64(),
        "record_length": pa.int64(),
    }
)
_PAGE = pa.schema({"run": pa.int64(), "entries": pa.list_(_ENTRY)})
_PARTITIONED_PAGE = pa.schema(
    [("index_part", pa.int32()), ("first_key", pa.string()), *_PAGE]
)
_LINE = pa.schema(
    [("index_part", pa.int64()), ("index_line", pa.int64()), *list(_ENTRY)[1:]]
)
_URL = re.compile(
    r"https?://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)\b)?([^/?#]*)([^?#]*)\??([^#]*)"
)


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style key that sorts a site's pages together, such as `org,example)/a?x=1&y=2`.

    Case, scheme, `www`, default ports, trailing slashes, query parameter order and the fragment are ignored.
    Non-HTTP URLs are only percent-encoded and lowercased.
    """
    normalized = quote(url, safe=string.punctuation).lower()
    if not (match := _URL.match(normalized)):
        return normalized
    host, port, path, query = match.groups()
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){path.rstrip('/') or '/'}{sorted_query}"


def index_captures(
    root: str, files: DataFrame, run_entries: int = RUN_ENTRIES
) -> DataFrame:
    """Index the archives at `root`/`file_path`, returning one row per response or revisit record.

    Ordering by `index_part` and `index_line` sorts rows by `url_key`, `timestamp` and record location (`file_path`,
    `record_offset` and `record_length`). `payload_bytes` and `payload_digest` are computed from the payload for
    responses and read from the headers for revisits. Empty input returns no rows, and a corrupt archive fails the job.
    """
    spark = files.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    build_runs = partial(
        _build_sorted_runs, storage.to_full_uri(spark, root), run_entries
    )
    pages_df = (
        files.select("file_path")
        .repartition(num_tasks)
        .mapInArrow(build_runs, from_arrow_schema(_PAGE))
    )
    pages = write_scratch(pages_df, entries=zeroifnull(F.sum(size("entries"))))

    num_entries = pages.figures["entries"]
    bounds = _sample_range_bounds(
        pages.rows,
        max(
            num_entries // _MAX_PARTS + 1,
            min(run_entries, num_entries // num_tasks + 1),
        ),
    )
    split_pages = partial(_split_pages_at_bounds, spark.sparkContext.broadcast(bounds))
    slices_df = pages.rows.mapInArrow(split_pages, from_arrow_schema(_PARTITIONED_PAGE))
    # Sort page slices by their first key so the merge can consume them as a stream.
    partitioned_df = slices_df.repartitionById(
        len(bounds) + 1, "index_part"
    ).sortWithinPartitions("first_key")
    return partitioned_df.mapInArrow(_merge_partition, from_arrow_schema(_LINE))


def capture_history(index_df: DataFrame, url: str) -> DataFrame:
    """Return all captures with the same canonical key as `url`, oldest first."""
    return index_df.where(col("url_key") == url_key(url)).orderBy(
        "index_part", "index_line"
    )


def merge_order(keys: Sequence, bounds: Sequence[int]) -> Iterator[int]:
    """Yield the indices of `keys` in ascending key order by k-way merging the sorted runs delimited by `bounds`.

    Uses a loser tree, where each internal node stores the run that lost the comparison there. Advancing the winning
    run repeats only the comparisons on its path to the root: log k comparisons for k runs.
    """
    cursors = list(bounds[:-1])
    ends = bounds[1:]
    num_runs = len(bounds) - 1

    def precedes(run: int, other: int) -> bool:
        return cursors[run] < ends[run] and (
            cursors[other] == ends[other] or keys[cursors[run]] < keys[cursors[other]]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if num_runs else 0
    for _ in keys:
        yield cursors[winner]
        cursors[winner] += 1
        node = num_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _sample_range_bounds(pages_df: DataFrame, partition_size: int) -> list[list[str]]:
    """Sample bounds about `partition_size` entries apart as [URL key, suffix]. Equal URL keys share one object."""
    stride = max(partition_size // _SAMPLES_PER_PART, 1)
    sample_df = pages_df.select(explode("entries.sort_key").alias("key")).where(
        xxhash64("key") % stride == 0
    )
    bounds_df = with_rank(sample_df, "rank", ["key"]).where(
        col("rank") % (partition_size // stride) == 0
    )
    key_parts = split("key", " ", 2)
    by_url = bounds_df.groupBy(key_parts[0].alias("url")).agg(
        collect_list(key_parts[1]).alias("rests")
    )
    url = when(size("rests") > 1, col("url")).otherwise(
        substring("url", 1, _MAX_BOUND_CHARS)
    )
    return sorted(
        [key, suffix]
        for key, suffixes in by_url.select(url, "rests").collect()
        for suffix in suffixes
    )


def _build_entry(path: str, record: WarcRecord) -> dict:
    def parse_int(fields: dict[str, str], name: str) -> int | None:
        return (
            int(fields[name])
            if re.fullmatch(r"-?[0-9]+", fields.get(name, ""))
            else None
        )

    fields = record.fields
    is_response = record.fields["warc-type"] == "response"
    url = fields.get("warc-target-uri", "")
    key = url_key(url)
    timestamp = re.sub("[^0-9]", "", fields.get("warc-date", ""))[:14]
    header_digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
    return {
        "sort_key": f"{key} {timestamp} {path} {record.offset:015d}",
        "url_key": key,
        "timestamp": timestamp,
        "url": url,
        "page_id": parse_int(fields, "page-id"),
        "record_type": fields["warc-type"],
        "refers_to": parse_int(fields, "refers-to-page-id"),
        "payload_bytes": (
            len(record.payload)
            if is_response
            else parse_int(record.http_fields, "content-length")
        ),
        "payload_digest": (
            payload_digest(record.payload) if is_response else header_digest
        ),
        "file_path": path,
        "record_offset": record.offset,
        "record_length": record.length,
    }


def _read_entries(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    filesystem = open_subtree_filesystem(uri)
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        with filesystem.open_input_file(path) as stream:
            for record in read_records(stream):
                if record.fields.get("warc-type") in ("response", "revisit"):
                    yield _build_entry(path, record)


def _build_sorted_runs(
    uri: str, run_entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_run_id = TaskContext.get().partitionId() << 32
    for run_id, entries in enumerate(
        batched(_read_entries(uri, batches), run_entries), first_run_id
    ):
        pages = batched(sorted(entries, key=itemgetter("sort_key")), _PAGE_ENTRIES)
        yield pa.RecordBatch.from_pylist(
            [{"run": run_id, "entries": page} for page in pages], _PAGE
        )


def _split_pages_at_bounds(
    bounds: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages in batches:
        entries, counts = flatten_lists(pages["entries"])
        keys = entries.field("sort_key")
        partition_ids = np.array(
            [bisect_right(bounds.value, key.split(" ", 1)) for key in keys.to_pylist()],
            np.int32,
        )
        page_indices = row_indices(counts).astype(np.int64)
        starts, lengths = find_runs(
            page_indices * (len(bounds.value) + 1) + partition_ids
        )
        columns = [
            partition_ids[starts],
            keys.take(starts),
            pages["run"].take(page_indices[starts]),
            to_list_array(entries, lengths),
        ]
        yield pa.record_batch(columns, schema=_PARTITIONED_PAGE)


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    num_lines = 0
    for merged in _merge_sorted_batches(batches):
        line_numbers = np.arange(num_lines, num_lines := num_lines + len(merged))
        yield pa.record_batch(
            [np.full(len(merged), partition_id), line_numbers, *merged.flatten()[1:]],
            schema=_LINE,
        )


def _merge_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.StructArray]:
    """Merge batches incrementally, yielding entries in sorted order.

    Entries that a later slice could still precede (less than one page per run) are carried over as an extra run.
    """
    pending = pa.array([], _ENTRY)
    for batch in batches:
        slices = batch.sort_by("run")
        entries, counts = flatten_lists(slices["entries"])
        run_starts, _ = find_runs(slices["run"].to_numpy())
        bounds = [
            *counts_to_offsets(counts)[run_starts].tolist(),
            len(entries),
            len(entries) + len(pending),
        ]
        entries = pa.concat_arrays([entries.cast(_ENTRY), pending])
        keys = entries.field("sort_key").to_pylist()
        order = list(merge_order(keys, bounds))
        merged = entries.take(order)
        cutoff = bisect_left(
            order, batch["first_key"][-1].as_py(), key=keys.__getitem__
        )
        yield merged[:cutoff]
        pending = merged[cutoff:]
    yield pending
