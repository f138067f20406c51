"""Split Parquet files that are too large for one micro-batch into row slices, and read the slices in place.

Both functions that take Arrow batches run on executors. Planning reads only the file footer.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq

from millwright.sources.folders import open_subtree_filesystem

# A row range within a row group, from `start` (inclusive) to `end` (exclusive).
_SLICE = pa.struct({"row_group": pa.int32(), "start": pa.int64(), "end": pa.int64()})
BATCH_PLAN_SCHEMA = pa.schema({"file_uri": pa.string(), "slices": pa.list_(_SLICE)})

# Each slice decodes its row group from the first row, so every additional split repeats some work.
_MAX_SLICES_PER_GROUP = 6
_ROWS_PER_CHUNK = 2000
_READ_BUFFER_BYTES = 1 << 20


def plan_batches(
    batch_bytes: int, slice_bytes: int, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one `BATCH_PLAN_SCHEMA` row per roughly `batch_bytes` of each file, given its `file_uri` and `file_size`."""
    for file in (row for record_batch in files for row in record_batch.to_pylist()):
        with _open_parquet_file(file["file_uri"]) as parquet_file:
            batches = slice_file(
                parquet_file.metadata, file["file_size"], batch_bytes, slice_bytes
            )
        plans = [{"file_uri": file["file_uri"], "slices": slices} for slices in batches]
        yield pa.RecordBatch.from_pylist(plans, BATCH_PLAN_SCHEMA)


def slice_file(
    footer: pq.FileMetaData, file_bytes: int, batch_bytes: int, slice_bytes: int
) -> list[list[dict]]:
    """Split a file into slices that cover every row exactly once, and return them grouped by batch.

    A batch exceeds `batch_bytes` by at most one slice. Row groups of up to `slice_bytes` are not split.
    """
    row_groups = [footer.row_group(index) for index in range(footer.num_row_groups)]
    weights = [
        max(row_group.total_byte_size, row_group.num_rows) for row_group in row_groups
    ]
    bytes_per_weight = file_bytes / max(sum(weights), 1)
    offset = 0.0
    assignments = []
    for index, (row_group, weight) in enumerate(zip(row_groups, weights, strict=True)):
        if not row_group.num_rows:
            continue
        group_bytes = weight * bytes_per_weight
        num_slices = min(
            row_group.num_rows,
            _MAX_SLICES_PER_GROUP,
            math.ceil(group_bytes / slice_bytes),
        )
        for start, end in pairwise(
            row_group.num_rows * i // num_slices for i in range(num_slices + 1)
        ):
            size = group_bytes * (end - start) / row_group.num_rows
            assignments.append(
                (
                    (offset + size / 2) // batch_bytes,
                    {"row_group": index, "start": start, "end": end},
                )
            )
            offset += size
    return [
        [row_slice for _, row_slice in batch]
        for _, batch in groupby(assignments, itemgetter(0))
    ]


def decode_slices(
    schema: pa.Schema, slices: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of each slice from its `file_uri`, reading only the columns in `schema`.

    As in Spark's native reader, column names are matched case-insensitively and missing columns are null.
    """
    for uri, file_slices in groupby(
        (row for batch in slices for row in batch.to_pylist()), itemgetter("file_uri")
    ):
        with _open_parquet_file(uri) as parquet_file:
            for bounds in file_slices:
                yield from _decode_slice(
                    parquet_file,
                    schema,
                    bounds["row_group"],
                    bounds["start"],
                    bounds["end"],
                )


def _decode_slice(
    parquet_file: pq.ParquetFile,
    schema: pa.Schema,
    row_group: int,
    start: int,
    end: int,
) -> Iterator[pa.RecordBatch]:
    names_by_lowercase = {
        name.lower(): name for name in parquet_file.schema_arrow.names
    }
    names = [names_by_lowercase.get(name.lower()) for name in schema.names]
    position = 0
    for chunk in parquet_file.iter_batches(
        _ROWS_PER_CHUNK, [row_group], list(filter(None, names)), use_threads=False
    ):
        offset = max(start - position, 0)
        num_rows = min(end - position, len(chunk)) - offset
        if num_rows > 0:
            columns = [
                chunk[name].slice(offset, num_rows) if name else pa.nulls(num_rows)
                for name in names
            ]
            yield pa.record_batch(columns, names=schema.names).cast(schema)
        position += len(chunk)
        if position >= end:
            return


@contextmanager
def _open_parquet_file(uri: str) -> Iterator[pq.ParquetFile]:
    folder, _, name = uri.rpartition("/")
    with open_subtree_filesystem(folder).open_input_file(unquote(name)) as stream:
        yield pq.ParquetFile(
            stream,
            buffer_size=_READ_BUFFER_BYTES,
            pre_buffer=False,
            coerce_int96_timestamp_unit="us",
        )
