"""Track each order's version history across the successive Silver runs of its lake."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lag, lead, max_by, struct

from millwright.functions.digests import partial_fingerprint
from millwright.functions.rules import first_failed_rule
from millwright.model import MONEY_TYPE, ORDER_COLUMNS
from millwright.operators.frames import get_lake_key_columns
from millwright.operators.joins import join_lookup
from millwright.operators.ranking import with_rank
from millwright.sources.scratch import materialize


def build_order_versions(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per order and maximal range of consecutive `runs` with unchanged data.

    A version starts at `first_run_id` with a `change`: added, corrected, or restored after a gap. `end_run_id` is the
    run after the version, if any, and the order is `withdrawn` if missing from that run. Rows without an id are
    ignored. An order's rows in each run are compared by hash, so only the hash and their total are shuffled.
    """
    lake_keys = get_lake_key_columns(snapshots)
    states = snapshots.filter(isnotnull("order_id")).groupBy(
        *lake_keys, "run_id", "order_id"
    )
    states = states.agg(
        struct(count("*").alias("rows"), *partial_fingerprint(ORDER_COLUMNS)).alias(
            "state"
        ),
        F.sum("total_value").cast(MONEY_TYPE).alias("total_value"),
    )
    sequenced = join_lookup(
        materialize(states),
        _with_run_sequence(runs),
        [*lake_keys, "run_id"],
        row_id="order_id",
    )

    order_window = Window.partitionBy(*lake_keys, "order_id").orderBy("run_no")
    gap_before, gap_after = (
        offset_fn("run_no").over(order_window) - col("run_no")
        for offset_fn in (lag, lead)
    )
    change_type = first_failed_rule(
        {
            "added": gap_before.isNull(),
            "restored": gap_before != -1,
            "corrected": lag("state").over(order_window) != col("state"),
        }
    )
    return (
        sequenced.withColumns(
            {
                "change": change_type,
                "withdrawn": isnotnull("next_run_id") & ~gap_after.eqNullSafe(1),
            }
        )
        .withColumn("version_no", count("change").over(order_window).cast("int"))
        .groupBy(*lake_keys, "order_id", "version_no")
        .agg(
            F.min("run_id").alias("first_run_id"),
            max_by("next_run_id", "run_no").alias("end_run_id"),
            count("*").alias("run_count"),
            *(
                F.max(name).alias(name)
                for name in ("change", "withdrawn", "total_value")
            ),
        )
    )


def join_version_rows(versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join the output of `build_order_versions` to its Silver rows. A duplicate id yields several rows per version."""
    renamed = snapshots.withColumnRenamed("run_id", "first_run_id")
    join_keys = [*get_lake_key_columns(snapshots), "order_id", "first_run_id"]
    return join_lookup(
        renamed, versions.withColumnRenamed("total_value", "version_value"), join_keys
    )


def _with_run_sequence(runs: DataFrame) -> DataFrame:
    """Add a `run_no` that is consecutive within each lake, and the `next_run_id` in the same lake."""
    lake_keys = get_lake_key_columns(runs)
    numbered = with_rank(runs, "run_no", [*lake_keys, "run_id"])
    next_runs = numbered.select(
        *lake_keys,
        (col("run_no") - 1).alias("run_no"),
        col("run_id").alias("next_run_id"),
    )
    return materialize(numbered.join(next_runs, [*lake_keys, "run_no"], "left"))
