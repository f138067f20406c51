"""DataFrame utilities shared by the other operators."""

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

# Below this many stored bytes per core, a scan may have fewer splits than the cluster has cores.
_SMALL_BYTES_PER_CORE = 4 << 20


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a small literal DataFrame. Unlike `createDataFrame`, it needs no Python worker and has a known size."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    literal_rows = from_json(lit(json.dumps(rows)), ArrayType(row_type))
    return spark.range(0, 1, numPartitions=1).select(inline(literal_rows))


def with_empty_groups(df: DataFrame, key: str, values: Iterable[object]) -> DataFrame:
    """Add one placeholder row per value with only `key` set, so that grouping by `key` includes every value."""
    placeholders = [{key: value} for value in values]
    return union_by_name(
        df,
        create_literal_df(df.sparkSession, placeholders, StructType([df.schema[key]])),
    )


def with_total_group(df: DataFrame, key: str) -> DataFrame:
    """Duplicate every row into a grand total group, with `is_total` true and a null `key`.

    The total group also gets a row of nulls, so that it exists even when the input is empty.
    """
    exploded = df.withColumn("is_total", explode(lit([False, True])))
    keyed = exploded.withColumn(key, when(~col("is_total"), col(key)))
    return with_empty_groups(keyed, "is_total", [True])


def with_global_aggregates(
    df: DataFrame, *aggregates: Column, of: DataFrame | None = None
) -> DataFrame:
    """Add an `overall` struct of global aggregates over `of` (default: `df`), using a scalar subquery."""
    source = df if of is None else of
    return df.withColumn("overall", source.agg(struct(*aggregates)).scalar())


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    After a plain `withColumn`, the optimizer inlines the expression into every filter that uses it.
    """
    aliased = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*aliased))))


def get_lake_key_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a file's or record's lake, or an empty list for a single-lake table."""
    return ["archive_id"] if "archive_id" in df.columns else []


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filtering and grouping."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(
    df: DataFrame, key: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores by an evenly distributed `key`, before expensive per-row work.

    A large input already has enough splits and is returned unchanged. The size of a join cannot be estimated,
    so for a join result pass a table of similar size as `like`.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimate_size_bytes(df if like is None else like)
        >= cores * _SMALL_BYTES_PER_CORE
    ):
        return df
    return df.repartition(cores, key)
