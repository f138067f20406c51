"""Column expressions that derive file metadata from relative paths and raw bytes."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    contains,
    greatest,
    length,
    lit,
    sha2,
    split_part,
    substring,
    substring_index,
)

# A ZIP ends with a 22-byte end-of-central-directory record that starts with this signature, plus an optional comment.
ZIP_END_SIGNATURE = b"PK\x05\x06"
ZIP_END_BYTES = 22
ZIP_MAX_COMMENT_BYTES = 65535


def file_name(path: Column | str = "file_path") -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def path_segment(position: int, path: Column | str = "file_path") -> Column:
    """Return the path segment at the 1-based `position`, or an empty string if out of range."""
    return split_part(path, lit("/"), lit(position))


def starts_with_any(prefixes: Iterable[str]) -> Column:
    """Return whether `file_path` starts with any of `prefixes`, in a form that allows Parquet predicate pushdown."""
    return reduce(operator.or_, map(col("file_path").startswith, prefixes), lit(False))


def is_lock_file(path: Column | str = "file_path") -> Column:
    """Return whether the path is a temporary lock file that a spreadsheet program creates for an open workbook."""
    return file_name(path).startswith("~$")


def is_zip(content: Column | str = "file_bytes") -> Column:
    """Return whether the content ends with a ZIP end-of-central-directory record; false if truncated or null."""
    max_start = length(content) - (ZIP_END_BYTES - 1)
    min_start = greatest(max_start - ZIP_MAX_COMMENT_BYTES, lit(1))
    tail = substring(content, min_start, max_start - min_start + len(ZIP_END_SIGNATURE))
    return contains(tail, lit(ZIP_END_SIGNATURE)).eqNullSafe(True)


def content_hash(content: Column | str = "file_bytes") -> Column:
    """Return the SHA-256 of the content as lowercase hex, or null for an unreadable file."""
    return sha2(content, 256)
