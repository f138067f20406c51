"""Order-independent fingerprints of tables and file sets.

Each row or file is hashed separately and the hashes are summed. Addition is commutative and associative,
so a fingerprint needs no sort, shuffles only a few numbers per task, and does not depend on partitioning.
Fingerprints are for change detection; they are not cryptographic signatures.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    isnull,
    lit,
    sha2,
    substring,
    when,
    xxhash64,
)

_HEX_DIGITS_PER_WORD = 16
_PARTIAL_SUMS = ("hash_sum_high", "hash_sum_low")


class Fingerprint(NamedTuple):
    """A table's row count and content hash."""

    row_count: int
    sha256: str


def fingerprint(rows: DataFrame) -> Fingerprint:
    """Eagerly compute a table's fingerprint in a single pass."""
    return Fingerprint(*rows.agg(F.count("*"), rows_fingerprint(rows.columns)).first())


def row_hash(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit row hash as two 64-bit words."""
    # xxhash64 skips nulls, so include null flags to distinguish (null, 'a') from ('a', null).
    null_flags = array(*map(isnull, columns))
    return [xxhash64(lit(seed), null_flags, *columns) for seed in (1, 2)]


def rows_fingerprint(columns: Sequence[str], condition: Column | None = None) -> Column:
    """Aggregate the multiset of rows, optionally filtered by `condition`, into a 64-character hex fingerprint."""
    return _aggregate_hashes(
        [
            word if condition is None else when(condition, word)
            for word in row_hash(columns)
        ]
    )


def partial_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return per-group partial aggregates that `merged_fingerprint` combines into the overall `rows_fingerprint`."""
    return [
        _sum_hash_word(word).alias(name)
        for word, name in zip(row_hash(columns), _PARTIAL_SUMS, strict=True)
    ]


def merged_fingerprint(row_count: Column) -> Column:
    """Merge the `partial_fingerprint` of all groups. `row_count` is the aggregate for their total row count."""
    return _finalize_fingerprint(row_count, [F.sum(name) for name in _PARTIAL_SUMS])


def files_fingerprint(
    path: Column | str = "file_path", sha256: Column | str = "sha256"
) -> Column:
    """Aggregate file paths and their content hashes into a 64-character hex fingerprint."""
    entry_hash = sha2(concat(coalesce(sha256, lit("unreadable")), lit(":"), path), 256)
    starts = range(1, 65, _HEX_DIGITS_PER_WORD)
    return _aggregate_hashes(
        [
            conv(substring(entry_hash, start, _HEX_DIGITS_PER_WORD), 16, 10)
            for start in starts
        ]
    )


def _aggregate_hashes(words: list[Column]) -> Column:
    return _finalize_fingerprint(
        F.count(words[0]), [_sum_hash_word(word) for word in words]
    )


def _sum_hash_word(word: Column) -> Column:
    return F.sum(word.cast("decimal(28,0)"))


def _finalize_fingerprint(count: Column, sums: list[Column]) -> Column:
    return sha2(concat_ws(":", count, *sums), 256)
