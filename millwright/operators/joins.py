"""Null-safe joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from millwright.operators.frames import estimate_size_bytes
from millwright.session import get_shuffle_partitions
from millwright.sources.scratch import materialize

# A key with at least this many rows is salted across several tasks. The session config overrides the default.
HOT_KEY_ROWS_CONF = "spark.millwright.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 1000
_MIN_HOT_KEY_CAPACITY = 1000
_MIN_SALT_BUCKETS = 64


def fits_broadcast(table: DataFrame) -> bool:
    """Whether `table` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize a derived table that is estimated too large to broadcast, so that joins use its actual size.

    Aggregates are often tiny even when their source is large, and broadcasting them avoids shuffling the
    other side of a join.
    """
    return table if fits_broadcast(table) else materialize(table)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys` with null-safe equality, keeping the key columns from `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: Column | str | None = None,
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a `lookup` with few rows per key. Supports inner, left, semi and anti joins.

    A small lookup is broadcast. Otherwise rows with hot keys are salted, and only those keys' lookup rows are
    replicated to every salt bucket. The salt is a hash of `row_id`, which allows predicate pushdown of later filters.
    Without `row_id` it is a hash of the source partition id, which also spreads exact duplicates. Unlike a random
    salt, both are stable across task retries. Pass precomputed `hot_key_hashes` as `hot_hashes` to avoid an extra scan.
    """
    if fits_broadcast(lookup):
        return null_safe_join(rows, broadcast(lookup), keys, how)
    hot_hashes = hot_key_hashes(rows, keys) if hot_hashes is None else hot_hashes
    if not hot_hashes:
        return null_safe_join(rows, lookup, keys, how)

    def get_salt_count(*key_columns: Column | str) -> Column:
        num_buckets = max(_MIN_SALT_BUCKETS, get_shuffle_partitions(rows.sparkSession))
        return (
            when(xxhash64(*key_columns).isin(list(hot_hashes)), num_buckets)
            .otherwise(1)
            .cast("bigint")
        )

    salt_source = spark_partition_id() if row_id is None else row_id
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(salt_source), get_salt_count(*keys))
    )
    typed_keys = [
        col(key).try_cast(rows.schema[key].dataType.simpleString()) for key in keys
    ]
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), get_salt_count(*typed_keys) - 1))
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def hot_key_hashes(
    rows: DataFrame, keys: Sequence[str], *, counted_in: str | None = None
) -> list[int]:
    """Return the `xxhash64` of each hot key. `counted_in` names a column of precomputed row counts per key.

    The result size is bounded by the cluster, not by the data. The limit is at least the number of shuffle
    partitions, so any key it excludes has fewer rows than an average partition.
    """
    spark = rows.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
    key_hash = xxhash64(*keys).alias("key_hash")
    key_counts = (
        rows.select(key_hash, col(counted_in).alias("count"))
        if counted_in
        else rows.groupBy(key_hash).count()
    )
    hot_keys = key_counts.filter(col("count") >= threshold).orderBy(
        desc("count"), "key_hash"
    )
    return [
        row.key_hash
        for row in hot_keys.limit(
            max(_MIN_HOT_KEY_CAPACITY, get_shuffle_partitions(spark))
        ).collect()
    ]
