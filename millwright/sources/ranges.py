"""Compute file checksums by byte range.

A whole-file hash must be computed sequentially by a single task and only shows that two files differ. Byte ranges are
hashed independently, so a very large file can be read in parallel across the cluster and mismatches can be located.
"""

import hashlib
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from millwright.errors import require
from millwright.functions.files import content_hash
from millwright.sources.contents import (
    BLOCK_BYTES,
    BYTES,
    REFERENCE,
    content_column,
    open_content,
)
from millwright.sources.folders import repartition_paths

RANGE_BYTES = 64 << 20
RANGE_COLUMNS = ("file_path", "start_byte", "end_byte", "sha256")


def build_range_manifest(
    files_df: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Split each file into [`start_byte`, `end_byte`) ranges of up to `range_bytes` and return the `sha256` of each.

    Every file, even an empty one, has a range starting at 0. The hash is null if the range is unreadable or the file
    size has changed since listing. A file of unknown size has a single range whose `end_byte` is also null.
    Only file references are shuffled; inline content is hashed in the task that scans it.
    """
    require(range_bytes > 0, "a range must hold at least one byte")
    if content_column(files_df) == BYTES:
        return files_df.select("file_path", inline(_hash_inline_ranges(range_bytes)))
    ranges_df = files_df.select(
        "file_path",
        REFERENCE,
        inline(_range_bounds(col(f"{REFERENCE}.size_bytes"), range_bytes)),
    )
    digest = arrow_udf(_hash_referenced_ranges, "string")(
        REFERENCE, "start_byte", "end_byte"
    )
    return (
        repartition_paths(ranges_df).withColumn("sha256", digest).select(*RANGE_COLUMNS)
    )


def _range_bounds(size: Column, range_bytes: int) -> Column:
    def build_range(start: Column) -> Column:
        end = when(size.isNotNull(), least(start + range_bytes, size))
        return struct(start.alias("start_byte"), end.alias("end_byte"))

    zero = lit(0).cast("bigint")
    return transform(
        sequence(zero, greatest(size - 1, zero), lit(range_bytes).cast("bigint")),
        build_range,
    )


def _hash_inline_ranges(range_bytes: int) -> Column:
    def hash_ranges(content: Column) -> Column:
        def with_hash(bounds: Column) -> Column:
            position = bounds["start_byte"] + 1
            length = bounds["end_byte"] - bounds["start_byte"]
            chunk = substring(content, position.cast("int"), length.cast("int"))
            return bounds.withField("sha256", content_hash(chunk))

        return transform(_range_bounds(F.length(content), range_bytes), with_hash)

    # Bind the content to a lambda argument so it is extracted from the row once rather than once per range.
    return flatten(transform(array(BYTES), hash_ranges))


def _hash_referenced_ranges(
    references: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.Array:
    def hash_range(reference: pa.Scalar, start: int, end: int | None) -> str | None:
        with suppress(OSError), open_content(reference) as stream:
            if stream.size() == reference["size_bytes"].as_py():
                hasher = hashlib.sha256()
                for offset in range(start, end, BLOCK_BYTES):
                    hasher.update(
                        stream.read_at(min(BLOCK_BYTES, end - offset), offset)
                    )
                return hasher.hexdigest()
        return None

    return pa.array(
        map(hash_range, references, starts.to_pylist(), ends.to_pylist()), pa.string()
    )
