"""Exact and approximate profiling of orders: column statistics, value distributions and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from millwright.functions.money import mean_value, order_totals, sum_or_zero
from millwright.model import MONEY_TYPE
from millwright.operators.frames import with_empty_groups
from millwright.operators.joins import join_lookup, null_safe_join, materialize_if_large
from millwright.operators.quantiles import (
    at_fraction,
    compute_medians,
    compute_order_statistics,
)

# The rank error of an approximate quantile is at most 1 / 10,000 of the group size.
_QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_SKETCH_LOG_REGISTERS = 14


def column_profile(df: DataFrame) -> DataFrame:
    """Return null and exact distinct counts per column, flagging constant columns and candidate keys.

    Columns are unpivoted to (name, string value) pairs and counted in one pass, which keeps shuffled rows narrow.
    """
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    value_counts = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_stats = (
        with_empty_groups(value_counts, "column_name", df.columns)
        .groupBy("column_name")
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(when(isnull("value"), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )
    return column_stats.withColumns(
        {
            "is_constant": (col("null_count") == 0) & (col("distinct_count") == 1),
            "is_candidate_key": col("distinct_count") == col("row_count"),
        }
    )


def value_distribution(
    orders: DataFrame, group_cols: Sequence[str] = ("order_year",)
) -> DataFrame:
    """Return each group's min, max, exact median and mean, with counts of null, zero and negative values."""
    value = col("total_value")
    stats = orders.groupBy(*group_cols).agg(
        *order_totals(),
        count_if(value.isNull()).alias("null_count"),
        count_if(value == 0).alias("zero_count"),
        count_if(value < 0).alias("negative_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    return null_safe_join(
        stats, compute_medians(orders, group_cols), group_cols, "left"
    ).select(
        *group_cols,
        "order_count",
        "null_count",
        "zero_count",
        "negative_count",
        "min_value",
        "median_value",
        mean_value().alias("mean_value"),
        "max_value",
        (mean_value() - col("median_value"))
        .cast(MONEY_TYPE)
        .alias("mean_minus_median"),
    )


def value_outliers(
    orders: DataFrame,
    group_cols: Sequence[str] = ("order_type", "sector"),
    iqr_factor: int = 3,
) -> DataFrame:
    """Return orders more than `iqr_factor` interquartile ranges above their group's upper quartile."""
    quartiles = compute_order_statistics(
        orders, group_cols, {"lower": at_fraction(1, 4), "upper": at_fraction(3, 4)}
    )
    lower = col("lower.value")
    upper = col("upper.value")
    fences = quartiles.select(
        *group_cols,
        lower.alias("lower_quartile"),
        upper.alias("upper_quartile"),
        (upper + (upper - lower) * iqr_factor)
        .try_cast(MONEY_TYPE)
        .alias("upper_fence"),
    )
    candidates = orders.select(
        *dict.fromkeys(["order_id", *group_cols, "asset_label", "total_value"])
    )
    orders_with_fences = join_lookup(
        candidates, materialize_if_large(fences), group_cols, row_id="order_id"
    )
    return orders_with_fences.filter(col("total_value") > col("upper_fence"))


def estimate_quantiles(
    orders: DataFrame,
    group_cols: Sequence[str] = ("order_year", "order_type", "sector"),
    percentiles: Sequence[int] = (50, 80, 95, 99),
) -> DataFrame:
    """Estimate percentiles per group in one pass with a mergeable sketch. Each estimate is an observed value."""
    estimates = percentile_approx(
        "total_value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("percentile"), "approx_value")
    return (
        orders.groupBy(*group_cols)
        .agg(count("*").alias("order_count"), estimates.alias("approx_value"))
        .select(*group_cols, "order_count", inline(pairs))
        .select(*group_cols, "percentile", "order_count", "approx_value")
    )


def estimate_distinct_counts(
    orders: DataFrame,
    columns: Sequence[str] = ("asset_label", "provider", "control_number"),
) -> DataFrame:
    """Estimate the distinct counts of `columns` per month, per year and overall.

    Only the monthly HyperLogLog sketches are built from the orders. Yearly and overall counts use their unions.
    """

    def build_sketch_agg(name: str) -> Column:
        # Hash values first so that empty strings are counted; the sketch would otherwise skip them.
        sketch = hll_sketch_agg(
            when(isnotnull(name), xxhash64(name)), _SKETCH_LOG_REGISTERS
        )
        return struct(count(name).alias("filled_count"), sketch.alias("sketch")).alias(
            name
        )

    keys = ["order_year", "order_month", "column_name"]
    monthly_sketches = orders.groupBy(*keys[:2]).agg(*map(build_sketch_agg, columns))
    return (
        monthly_sketches.unpivot(keys[:2], list(columns), "column_name", "month")
        .groupingSets([keys, ["order_year", "column_name"], ["column_name"]], *keys)
        .agg(
            F.sum("month.filled_count").alias("filled_count"),
            hll_sketch_estimate(hll_union_agg("month.sketch")).alias("approx_distinct"),
        )
    )
