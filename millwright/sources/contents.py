"""Access file contents in a DataFrame of files. Each row has either inline `file_bytes` or a `file_ref` to the file.

Inline bytes suit millions of small files and are hashed natively by Spark. References suit files of any size: a file is
opened only by the task that needs it, read in blocks, and never shuffled. File operators accept both representations.
"""

import hashlib
import shutil
import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length, struct
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from millwright.functions.files import (
    ZIP_END_BYTES,
    ZIP_END_SIGNATURE,
    ZIP_MAX_COMMENT_BYTES,
    content_hash,
)
from millwright.sources import storage
from millwright.sources.folders import (
    repartition_paths,
    is_path_available,
    open_subtree_filesystem,
    whole_file,
)
from millwright.sources.scratch import materialize

BYTES, REFERENCE = "file_bytes", "file_ref"
FILE_SCHEMA = "file_path string, modified_at timestamp, file_bytes binary"
BLOCK_BYTES = 4 << 20
# Maximum file size that `load_file_bytes` loads into a single binary value.
MAX_VALUE_BYTES = 256 << 20

_DIGEST = pa.struct({"size_bytes": pa.int64(), "sha256": pa.string()})
# Connecting to storage is slow, so tasks cache one file system per root.
_filesystem_cache: dict[str, fs.FileSystem] = {}


def content_column(files: DataFrame) -> str:
    """Return the name of the column that holds or references the contents of `files`."""
    return REFERENCE if REFERENCE in files.columns else BYTES


def file_digest(files: DataFrame) -> Column:
    """Return a struct column with each file's `size_bytes` and `sha256`. Both are null for an unreadable file."""
    if content_column(files) == BYTES:
        return struct(
            length(BYTES).cast("bigint").alias("size_bytes"),
            content_hash().alias("sha256"),
        )
    return arrow_udf(_digests, from_arrow_type(_DIGEST))(REFERENCE)


def is_zip_reference() -> Column:
    """Apply the `is_zip` check to a file reference, reading only the end of the file."""
    return arrow_udf(_check_zip_files, "boolean")(REFERENCE)


def load_file_bytes(files: DataFrame) -> DataFrame:
    """Replace file references with inline bytes, or null if a file is unreadable or exceeds `MAX_VALUE_BYTES`."""
    if content_column(files) == BYTES:
        return files
    return repartition_paths(files).mapInArrow(
        _load_batches, decoded_schema(files, pa.schema({BYTES: pa.binary()}))
    )


def copy_files(root: str, files: DataFrame) -> DataFrame:
    """Copy `files` to `root` in blocks, skipping existing paths, and return all attempted paths.

    Each file is written atomically, so task retries are safe. A read or write failure on one file does not stop the
    others; the caller detects it as a missing file when looking up the returned paths.
    """
    content_col = content_column(files)
    copy_fn = partial(_copy_batches, storage.to_full_uri(files.sparkSession, root))
    source_df = files if content_col == BYTES else repartition_paths(files)
    return materialize(
        source_df.select("file_path", content_col).mapInArrow(
            copy_fn, "file_path string"
        )
    )


def decoded_schema(files: DataFrame, added_schema: pa.Schema) -> StructType:
    """Return a decoder's output schema: the non-content columns of `files`, followed by `added_schema`."""
    metadata_fields = [
        field for field in files.schema if field.name != content_column(files)
    ]
    return StructType(metadata_fields + from_arrow_schema(added_schema).fields)


def split_contents(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.Array]:
    """Split a batch of files into its metadata columns and its content column. Runs on executors."""
    content_col = REFERENCE if REFERENCE in batch.schema.names else BYTES
    return batch.drop_columns(content_col), batch[content_col]


def open_content(content: pa.Scalar) -> pa.NativeFile:
    """Open inline bytes or a reference as a seekable file, raising `OSError` if unreadable. Runs on executors."""
    if not content.is_valid:
        raise FileNotFoundError("the file has no content")
    if not isinstance(content, pa.StructScalar):
        return pa.BufferReader(content.as_buffer())
    root = content["root"].as_py()
    if root not in _filesystem_cache:
        _filesystem_cache[root] = open_subtree_filesystem(root)
    stream = _filesystem_cache[root].open_input_file(content["path"].as_py())
    if stream.size() > BLOCK_BYTES:
        return stream
    # Buffer a small file in one request, rather than issuing a request each time a decoder seeks.
    with stream:
        return pa.BufferReader(stream.read_buffer())


def to_shared_reference(content: pa.Scalar, scratch_uri: str) -> dict:
    """Return a reference that other tasks can read, staging inline bytes under `scratch_uri`. Runs on executors."""
    if isinstance(content, pa.StructScalar):
        return content.as_py()
    path = f"files/{uuid.uuid4().hex}"
    with whole_file(open_subtree_filesystem(scratch_uri), path) as stream:
        return {
            "root": scratch_uri,
            "path": path,
            "size_bytes": stream.write(content.as_buffer()),
        }


def _digests(references: pa.Array) -> pa.Array:
    def compute_digest(reference: pa.Scalar) -> tuple:
        with suppress(OSError), open_content(reference) as stream:
            hasher = hashlib.sha256()
            while block := stream.read_buffer(BLOCK_BYTES):
                hasher.update(block)
            return stream.tell(), hasher.hexdigest()
        return None, None

    return pa.array(map(compute_digest, references), _DIGEST)


def _check_zip_files(references: pa.Array) -> pa.Array:
    def is_zip(reference: pa.Scalar) -> bool:
        with suppress(OSError), open_content(reference) as stream:
            stream.seek(max(stream.size() - ZIP_END_BYTES - ZIP_MAX_COMMENT_BYTES, 0))
            return (
                ZIP_END_SIGNATURE
                in stream.read()[: len(ZIP_END_SIGNATURE) - ZIP_END_BYTES]
            )
        return False

    return pa.array(map(is_zip, references), pa.bool_())


def _load_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_bytes(reference: pa.Scalar) -> bytes | None:
        with suppress(OSError), open_content(reference) as stream:
            return stream.read() if stream.size() <= MAX_VALUE_BYTES else None

    for metadata, references in map(split_contents, batches):
        buffer, buffered_bytes = [], 0
        for end, reference in enumerate(references, 1):
            buffer.append(read_bytes(reference))
            buffered_bytes += len(buffer[-1] or b"")
            if buffered_bytes >= BLOCK_BYTES or end == len(references):
                yield metadata[end - len(buffer) : end].append_column(
                    BYTES, pa.array(buffer, pa.binary())
                )
                buffer, buffered_bytes = [], 0


def _copy_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    target_fs = open_subtree_filesystem(uri)
    for paths, contents in map(split_contents, batches):
        for path, content in zip(paths["file_path"].to_pylist(), contents, strict=True):
            with suppress(OSError):
                if is_path_available(target_fs, path):
                    with open_content(content) as source, whole_file(
                        target_fs, path, replace=False
                    ) as target:
                        shutil.copyfileobj(source, target, BLOCK_BYTES)
        yield paths
