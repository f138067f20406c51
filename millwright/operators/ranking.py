"""Global row numbers and running sums, without shuffling the whole table into a single partition."""

import json
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from millwright.functions.money import sum_or_zero
from millwright.sources.scratch import materialize


def with_rank(
    df: DataFrame,
    rank_col: str,
    order_by: Sequence[Column | str],
    *,
    section: str | None = None,
    running_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number as `rank_col`, ordered by `order_by`, which must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row count of
    the preceding partitions. `running_sums` maps additional output columns to the columns that they accumulate.
    `section` names a non-null, low-cardinality string column; rows are ranked separately for each of its values.
    """
    sum_cols = running_sums or {}
    sectioned_df = df.withColumn("_section", col(section) if section else lit(""))
    sort_keys = ["_section", *order_by] if section else order_by
    # Range boundaries are resampled on every evaluation, so materialize to keep partition ids and positions stable.
    partitioned_df = materialize(
        sectioned_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    offset = _compute_partition_offsets(partitioned_df, sum_cols)
    running_window = Window.partitionBy("_slice", "_section").orderBy("_position")
    return partitioned_df.select(
        *df.columns,
        (offset["_position"] + col("_position")).alias(rank_col),
        *(
            (offset[target] + F.sum(source).over(running_window)).alias(target)
            for target, source in sum_cols.items()
        ),
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, sum_cols: Mapping[str, str]
) -> Column:
    """Return a row's position and running-sum offsets from the preceding partitions of its section.

    Collects one row per range partition and section to the driver, regardless of table size.
    """
    partition_stats = partitioned_df.groupBy("_section", "_slice").agg(
        count("*").alias("_size"),
        F.min("_position").alias("_position"),
        *(sum_or_zero(source).alias(target) for target, source in sum_cols.items()),
    )
    offsets = defaultdict(list)
    running_totals = defaultdict(Counter)
    for row in sorted(partition_stats.collect()):
        section_offsets, totals = (
            offsets[row["_section"]],
            running_totals[row["_section"]],
        )
        section_offsets += [None] * (row["_slice"] - len(section_offsets))
        section_offsets.append(
            {"_position": totals["_size"] - row["_position"] + 1}
            | {name: totals[name] for name in sum_cols}
        )
        totals.update({name: row[name] for name in ("_size", *sum_cols)})
    schema = MapType(
        StringType(), ArrayType(partition_stats.select("_position", *sum_cols).schema)
    )
    return from_json(lit(json.dumps(offsets, default=str)), schema)[col("_section")][
        col("_slice")
    ]


def rank_top_n(
    df: DataFrame, rank_col: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows by `order_by`, numbered from 1 in `rank_col`. Each task keeps only its local top N."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )
