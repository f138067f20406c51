"""Read and write Parquet tables bucketed by order ID, so that two tables can be compared without a shuffle.

Spark only gets bucketing metadata from its catalog, so each read and write temporarily registers its directory as an
external table. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millwright.sources import storage

# Bucket count for new Silver snapshots and warehouses. If unset, they are not bucketed.
BUCKETS_SETTING = "spark.millwright.orderBuckets"


def get_order_bucket_count(spark: SparkSession) -> int:
    """Return the session's bucket count for new tables, or 0 if unset."""
    return int(spark.conf.get(BUCKETS_SETTING, "0"))


def write_bucketed(
    df: DataFrame, path: str, key: str, num_buckets: int, *partition_cols: str
) -> None:
    """Write a new table bucketed and sorted by `key`, with one file per bucket in each `partition_cols` partition."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temp_table_name(spark) as name:
        writer.saveAsTable(
            name,
            "parquet",
            partitionBy=partition_cols or None,
            path=storage.qualify_path(spark, path),
        )


def read_bucketed(
    spark: SparkSession,
    schema: str,
    path: str,
    key: str,
    num_buckets: int,
    *subdirs: str,
) -> DataFrame:
    """Read the bucketed files at `path` as one table, restricted to `subdirs` if any are given."""
    table_spec = f"({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
    location = storage.qualify_path(spark, path) + (
        "/{" + ",".join(subdirs) + "}" if subdirs else ""
    )
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} {table_spec} LOCATION {{files}}", files=location
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"millwright_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
