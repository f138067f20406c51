"""Reproducibility checks: rebuild archived runs from their classified workbooks and compare with the stored layers.

A run is identified by its lake and `run_id`. `runs` always has only those key columns, and runs are kept separate.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, least, lit, sequence, when

from millwright.functions.digests import row_hash
from millwright.functions.money import money_sum, sum_or_zero
from millwright.functions.rules import all_of
from millwright.model import CLASSIFIED_WORKBOOK, Layer
from millwright.operators import archives
from millwright.operators.comparison import table_difference
from millwright.operators.frames import get_lake_key_columns, union_by_name
from millwright.operators.joins import join_lookup, materialize_if_large
from millwright.operators.sheets import extract_sheet_rows
from millwright.operators.silver import typed_rows
from millwright.sources.contents import content_column
from millwright.sources.scratch import materialize

# Duplicate rows are exploded in blocks of this size to bound the length of each array of copy numbers.
_COPIES_PER_BLOCK = 1 << 16


def rebuild_typed_rows(
    files: DataFrame, rejected_runs: DataFrame, year: int
) -> DataFrame:
    """Rebuild `typed_rows`, with run keys, from each run's classified workbook, excluding `rejected_runs`."""
    run_keys = [*get_lake_key_columns(files), "run_id"]
    workbooks = archives.run_workbooks(files, CLASSIFIED_WORKBOOK).select(
        *run_keys, "file_path", content_column(files)
    )
    rows = extract_sheet_rows(
        workbooks.join(rejected_runs, run_keys, "left_anti")
    ).withColumnRenamed("sheet_row", "row_no")
    return typed_rows(materialize(rows.drop("file_path")), year, within=run_keys)


def find_unusable_snapshots(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the `runs` with no accepted file in the `open_snapshots` output, along with the `reason`."""
    unusable_runs = runs.join(
        archives.admitted_runs(snapshots), runs.columns, "left_anti"
    )
    rejections = archives.refused_runs(snapshots).drop("file_path")
    return unusable_runs.join(rejections, runs.columns, "left").fillna(
        {"reason": "missing"}
    )


def find_unmatched_rows(
    rebuilt: DataFrame, stored: DataFrame, runs: DataFrame, layer: Layer
) -> DataFrame:
    """Return the rows of `runs` with no one-to-one match in the other table, labeled with their `side`.

    Row hashes are compared first, so only differing rows are shuffled with all their columns.
    """
    columns = [*runs.columns, *layer.types]
    hash_cols = ["hash_high", "hash_low"]
    hashes = dict(zip(hash_cols, row_hash(columns), strict=True))
    hashed_dfs = [df.select(*columns).withColumns(hashes) for df in (rebuilt, stored)]
    hash_diff = table_difference(*hashed_dfs, [*runs.columns, *hash_cols])
    unmatched_hashes = materialize_if_large(
        join_lookup(hash_diff, runs, runs.columns, "left_semi", hot_hashes=[]).select(
            *hash_cols
        )
    )
    row_diff = table_difference(
        *(
            join_lookup(df, unmatched_hashes, hash_cols, "left_semi")
            for df in hashed_dfs
        ),
        columns,
    )

    count_diff = col("left_rows") - col("right_rows")
    blocks = sequence(F.abs(count_diff), lit(1), lit(-_COPIES_PER_BLOCK))
    copy_numbers = sequence(lit(1), least("remaining", lit(_COPIES_PER_BLOCK)))
    exploded_df = row_diff.withColumn("remaining", explode(blocks)).withColumn(
        "copy", explode(copy_numbers)
    )
    return exploded_df.select(
        *columns, when(count_diff > 0, "rebuilt").otherwise("stored").alias("side")
    )


def union_layers(tables: Mapping[Layer, DataFrame]) -> DataFrame:
    """Union the per-layer tables, adding a `layer` name column and filling missing columns with null."""
    return union_by_name(
        *(df.withColumn("layer", lit(layer.name)) for layer, df in tables.items())
    )


def compute_reproduction_verdicts(
    runs: DataFrame,
    failing_rows: DataFrame,
    gold: DataFrame,
    differences: DataFrame,
    unusable_snapshots: DataFrame,
) -> DataFrame:
    """Return each run's failing row count, rebuilt totals and difference count per layer (null if unusable)."""
    run_keys = runs.columns
    combined_df = union_by_name(
        runs,
        failing_rows.select(*run_keys, "error"),
        gold.select(*run_keys, "order_count", "total_value"),
        differences.select(*run_keys, col("layer").alias("differing")),
        unusable_snapshots.select(*run_keys, col("layer").alias("unusable")),
    )
    diff_counts = {
        f"{name}_differences": when(
            count_if(combined_df.unusable == name) == 0,
            count_if(combined_df.differing == name),
        )
        for name in ("silver", "gold")
    }
    verdicts = combined_df.groupBy(*run_keys).agg(
        F.count("error").alias("failing_rows"),
        sum_or_zero("order_count").alias("order_count"),
        money_sum().alias("total_value"),
        *(count.alias(name) for name, count in diff_counts.items()),
    )
    return verdicts.withColumn(
        "reproduced", all_of(col(name) == 0 for name in ("failing_rows", *diff_counts))
    )
