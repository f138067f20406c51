"""Decode a DataFrame of Parquet files, any of which may be corrupt or have an unexpected schema.

Splits are planned from each file's footer. A file with a single split is decoded by the planning task. Larger files are
distributed by row group to other tasks, each of which reads only its own split. In both cases values are decoded once,
and unneeded columns are pruned. Corruption may only surface during decoding, so the rows are staged first, and those
from files that failed are then excluded from the result.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, isnotnull, isnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.model import Layer, to_ddl
from millwright.sources import storage
from millwright.sources.contents import (
    BLOCK_BYTES,
    REFERENCE,
    content_column,
    decoded_schema,
    open_content,
    to_shared_reference,
    split_contents,
)
from millwright.sources.folders import REFERENCE_TYPE
from millwright.sources.scratch import scratch_path, write_scratch

SPLIT_BYTES = 32 << 20

_ROWS_PER_CHUNK = 2000
# Estimated minimum size of a decoded value; its encoded size may be much smaller.
_BYTES_PER_VALUE = 8
_READ_BUFFER_BYTES = 1 << 20
_SPLIT = pa.struct({REFERENCE: REFERENCE_TYPE, "row_groups": pa.list_(pa.int32())})


def decode_parquet(
    files: DataFrame,
    layer: Layer,
    columns: Sequence[str] | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Replace each file's content with numbered chunks of `rows`, projected to `columns` of `layer` (default: all).

    The non-content columns of `files` must uniquely identify a file. Every file produces exactly one `chunk` 0. A file
    that fails returns no rows, and that chunk's `problem` is `unreadable` or `wrong_schema` (column names or order
    differ from the layer's, or values cannot be cast). Unselected columns are read only if their type differs.
    """
    spark = files.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(layer.types)))
    scratch_uri = storage.to_full_uri(spark, scratch_path(spark))
    decoder = _Decoder(
        schema,
        list(layer.stored_types),
        list(columns or layer.types),
        split_bytes,
        scratch_uri,
    )
    key_cols = files.drop(content_column(files)).columns
    output_schema = decoded_schema(files, decoder.output)
    is_late_failure = isnotnull("problem") & (col("chunk") > 0)
    planned = write_scratch(
        files.mapInArrow(decoder.plan, output_schema),
        splits=count("split"),
        late=count_if(is_late_failure),
    )
    chunks_df = planned.rows.where(isnull("split"))
    late_failure_count = planned.figures["late"]
    if planned.figures["splits"]:
        splits_df = (
            planned.rows.where(isnotnull("split"))
            .select(*key_cols, "split.*")
            .repartition(planned.figures["splits"])
        )
        decoded = write_scratch(
            splits_df.mapInArrow(decoder.decode, output_schema),
            late=count_if(is_late_failure),
        )
        chunks_df = chunks_df.unionByName(decoded.rows)
        late_failure_count = late_failure_count + decoded.figures["late"]
    if late_failure_count:
        failed_df = (
            chunks_df.where(is_late_failure)
            .groupBy(*key_cols)
            .agg(F.min("problem").alias("problem"))
        )
        error_chunks_df = failed_df.withColumns({"chunk": lit(0), "rows": array()})
        chunks_df = chunks_df.join(failed_df, key_cols, "left_anti").unionByName(
            error_chunks_df, allowMissingColumns=True
        )
    return chunks_df.drop("split")


def plan_splits(
    footer: pq.FileMetaData, column_indices: Sequence[int], split_bytes: int
) -> list[list[int]]:
    """Pack consecutive row groups into splits of at most `split_bytes`.

    Sizes are estimates for the decoded columns at `column_indices`. An oversized row group gets its own split.
    """
    splits, remaining_bytes = [], 0
    for group_index in range(footer.num_row_groups):
        group = footer.row_group(group_index)
        group_bytes = sum(
            max(
                group.column(i).total_uncompressed_size,
                group.num_rows * _BYTES_PER_VALUE,
            )
            for i in column_indices
        )
        if not splits or group_bytes > remaining_bytes:
            splits.append([])
            remaining_bytes = split_bytes
        splits[-1].append(group_index)
        remaining_bytes -= group_bytes
    return splits


class _Chunk(NamedTuple):
    """One decoder output row: decoded rows from a file, an error code, or a pending split."""

    number: int = 0
    rows: pa.StructArray | None = None
    problem: str | None = None
    split: dict | None = None


class _SchemaMismatchError(Exception):
    """Raised when a Parquet file does not match the layer's schema."""


@dataclass(frozen=True)
class _Decoder:
    """Plans and decodes splits on executors. `schema` has all layer columns, named `stored_names` in the files."""

    schema: pa.Schema
    stored_names: list[str]
    wanted: list[str]
    split_bytes: int
    scratch_uri: str

    @property
    def output(self) -> pa.Schema:
        rows_type = pa.list_(
            pa.struct([self.schema.field(name) for name in self.wanted])
        )
        return pa.schema(
            {
                "chunk": pa.int64(),
                "rows": rows_type,
                "problem": pa.string(),
                "split": _SPLIT,
            }
        )

    def plan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files, contents in map(split_contents, batches):
            yield from self._batches(files, map(self._read, contents))

    def decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for splits, references in map(split_contents, batches):
            chunks = map(self._read, references, splits["row_groups"].to_pylist())
            yield from self._batches(splits.drop_columns("row_groups"), chunks)

    def _read(
        self, content: pa.Scalar, row_groups: list[int] | None = None
    ) -> Iterator[_Chunk]:
        """Yield the decoded chunks of `row_groups`.

        Without `row_groups`, plan splits from the footer: decode a single split directly, or yield several as pending.
        """
        chunk_number = 0 if row_groups is None else (row_groups[0] + 1) << 32
        try:
            with open_content(content) as stream:
                parquet_file = pq.ParquetFile(
                    stream,
                    buffer_size=_READ_BUFFER_BYTES * (stream.size() > BLOCK_BYTES),
                )
                column_indices = self._positions(parquet_file.schema_arrow)
                splits = (
                    plan_splits(parquet_file.metadata, column_indices, self.split_bytes)
                    if row_groups is None
                    else []
                )
                for rows in (
                    self._rows(parquet_file, row_groups, column_indices)
                    if len(splits) <= 1
                    else ()
                ):
                    yield _Chunk(chunk_number, rows)
                    chunk_number += 1
        except _SchemaMismatchError:
            yield _Chunk(chunk_number, problem="wrong_schema")
        except (OSError, ValueError, NotImplementedError):
            yield _Chunk(chunk_number, problem="unreadable")
        else:
            if not chunk_number:
                yield _Chunk()
            if len(splits) > 1:
                reference = to_shared_reference(content, self.scratch_uri)
                yield from (
                    _Chunk(split={REFERENCE: reference, "row_groups": split})
                    for split in splits
                )

    def _positions(self, file_schema: pa.Schema) -> list[int]:
        """Return the indices of the selected columns, plus those whose type differs and whose cast must be checked."""
        if file_schema.names != self.stored_names:
            raise _SchemaMismatchError
        fields = enumerate(zip(self.schema, file_schema.types, strict=True))
        return [
            i
            for i, (field, stored_type) in fields
            if field.name in self.wanted or field.type != stored_type
        ]

    def _rows(
        self,
        parquet_file: pq.ParquetFile,
        row_groups: list[int] | None,
        column_indices: list[int],
    ) -> Iterator[pa.Array]:
        names = [self.stored_names[i] for i in column_indices]
        target_schema = pa.schema([self.schema[i] for i in column_indices])
        for batch in parquet_file.iter_batches(
            _ROWS_PER_CHUNK, row_groups, names, use_threads=False
        ):
            try:
                typed_batch = pa.record_batch(batch.columns, schema=target_schema)
            except (TypeError, ValueError, NotImplementedError) as error:
                raise _SchemaMismatchError from error
            yield typed_batch.select(self.wanted).to_struct_array()

    def _batches(
        self, files: pa.RecordBatch, chunks_by_file: Iterable[Iterable[_Chunk]]
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for file_index, chunks in enumerate(chunks_by_file):
            for chunk in chunks:
                buffer.append((file_index, *chunk))
                buffered_rows += len(chunk.rows or ())
                if buffered_rows >= _ROWS_PER_CHUNK:
                    yield self._batch(files, buffer)
                    buffer, buffered_rows = [], 0
        if buffer:
            yield self._batch(files, buffer)

    def _batch(self, files: pa.RecordBatch, buffer: list[tuple]) -> pa.RecordBatch:
        file_indices, chunk_numbers, rows, problems, splits = map(
            list, zip(*buffer, strict=True)
        )
        empty_rows = pa.array([], self.output.field("rows").type.value_type)
        offsets = pa.array(
            accumulate((len(chunk_rows or ()) for chunk_rows in rows), initial=0),
            pa.int32(),
        )
        row_lists = pa.ListArray.from_arrays(
            offsets, pa.concat_arrays([empty_rows, *filter(None, rows)])
        )
        added_columns = [
            pa.array(chunk_numbers, pa.int64()),
            row_lists,
            pa.array(problems, pa.string()),
            pa.array(splits, _SPLIT),
        ]
        return pa.record_batch(
            files.take(file_indices).columns + added_columns,
            names=files.schema.names + self.output.names,
        )
