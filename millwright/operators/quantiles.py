"""Exact medians, quartiles and top-n sums of order values, for groups of any size.

Spark's built-in `median` collects a group's values in one task and returns a floating-point result. This module
counts each distinct value, aggregates the counts into narrow buckets (the `band` column), and sorts only buckets
that contain a target position. No task sees more than a group's buckets or one bucket's distinct values.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    greatest,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from millwright.functions.rules import any_of
from millwright.model import MONEY_TYPE
from millwright.operators.joins import null_safe_join

# Maps a group's size to a 1-based position in that group, in ascending order of value.
Position = Callable[[Column], Column]

# Buckets are 0.2% wide, so fewer than 40,000 cover the full range of the money type.
_BUCKETS_PER_LOG_UNIT = 512


def at_fraction(numerator: int, denominator: int) -> Position:
    """Return the `Position` at `size * numerator / denominator`, rounded up."""
    return lambda size: call_function(
        "div", size * numerator + (denominator - 1), lit(denominator)
    )


def top_n_start(count: Position) -> Position:
    """Return the `Position` where a group's `count` largest values start, or position 1 if it has fewer."""
    return lambda size: greatest(size - count(size) + 1, lit(1))


MEDIAN_POSITIONS = {
    "lower_middle": at_fraction(1, 2),
    "upper_middle": top_n_start(at_fraction(1, 2)),
}


def median_value() -> Column:
    """Return the median as `MONEY_TYPE`, computed from the order statistics at `MEDIAN_POSITIONS`."""
    return ((col("lower_middle.value") + col("upper_middle.value")) / 2).cast(
        MONEY_TYPE
    )


def compute_medians(orders: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact `median_value` of each group."""
    return compute_order_statistics(orders, group_cols, MEDIAN_POSITIONS).select(
        *group_cols, median_value().alias("median_value")
    )


def compute_order_statistics(
    orders: DataFrame,
    group_cols: Sequence[str],
    positions: Mapping[str, Position],
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row per group, with a struct for each named position among its non-null `total_value`s.

    Each struct contains the `value` at that position, plus the `tail_count` and `tail_value` of all orders at or
    above that position. `weight_col` names a column with the number of orders that each row represents.
    """
    value = col("total_value")
    count = col("count")
    bucket = signum(value) * floor(log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    grouped_by_value = orders.filter(value.isNotNull()).groupBy(
        *group_cols, "total_value"
    )
    histogram = grouped_by_value.agg(F.sum(weight_col or lit(1)).alias("count"))
    bucketed_values = histogram.withColumns(
        {"band": bucket.cast("int"), "worth": value * count}
    )

    def contains_position(position: Column, count_below: Column) -> Column:
        return (count_below < position) & (position <= count_below + count)

    group_window = Window.partitionBy(*group_cols)
    buckets = bucketed_values.groupBy(*group_cols, "band").agg(
        F.sum(count).alias("count"), F.sum("worth").alias("worth")
    )
    buckets = buckets.withColumns(
        {
            "size": F.sum(count).over(group_window),
            **_window_offsets(group_window.orderBy("band"), "band"),
        }
    )
    target_positions = {
        name: position(col("size")) for name, position in positions.items()
    }
    target_buckets = buckets.filter(
        any_of(
            contains_position(pos, col("below_band"))
            for pos in target_positions.values()
        )
    )

    candidates = null_safe_join(
        bucketed_values, target_buckets.drop("count", "worth"), [*group_cols, "band"]
    )
    bucket_window = Window.partitionBy(*group_cols, "band").orderBy(value)
    count_below = col("below_band") + col("below_value")
    sum_above = col("above_band") + col("above_value")

    def build_statistic_agg(position: Column) -> Column:
        statistic = struct(
            value.alias("value"),
            (col("size") - position + 1).alias("tail_count"),
            (sum_above + value * (count_below + count - position + 1))
            .try_cast(MONEY_TYPE)
            .alias("tail_value"),
        )
        return F.max(when(contains_position(position, count_below), statistic))

    return (
        candidates.withColumns(_window_offsets(bucket_window, "value"))
        .groupBy(*group_cols)
        .agg(
            *(
                build_statistic_agg(position).alias(name)
                for name, position in target_positions.items()
            )
        )
    )


def _window_offsets(ascending_window: WindowSpec, suffix: str) -> dict[str, Column]:
    """Return window expressions for the order count before the current row and the total value after it."""
    running_window = ascending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ascending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        f"below_{suffix}": F.sum("count").over(running_window) - col("count"),
        f"above_{suffix}": F.sum("worth").over(full_window)
        - F.sum("worth").over(running_window),
    }
