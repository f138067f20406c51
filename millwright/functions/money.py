"""Exact sums, means and percentages without floating point. Results are rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from millwright.model import MONEY_TYPE

_CENT = Decimal("0.01")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def money_sum(value: Column | str = "total_value") -> Column:
    """Sum a monetary column exactly, returning 0 for empty or all-null input."""
    # Summing cents as 64-bit integers is about twice as fast as the wide decimals that `sum` would use.
    cents = ((col(value) if isinstance(value, str) else value) * 100).cast("bigint")
    return (sum_or_zero(cents) * _CENT).cast(MONEY_TYPE)


def order_totals() -> list[Column]:
    """Return the `order_count` and `total_value` aggregates for a group of orders."""
    return [count("*").alias("order_count"), money_sum().alias("total_value")]


def merged_totals() -> list[Column]:
    """Roll up `order_count` and `total_value` from pre-aggregated rows."""
    return [
        sum_or_zero("order_count").alias("order_count"),
        money_sum().alias("total_value"),
    ]


def conditional_totals(prefix: str, condition: Column) -> list[Column]:
    """Return the `<prefix>_count` and `<prefix>_value` aggregates for orders matching `condition`."""
    return [
        count_if(condition).alias(f"{prefix}_count"),
        money_sum(when(condition, col("total_value"))).alias(f"{prefix}_value"),
    ]


def mean_value() -> Column:
    """Return `total_value` / `order_count` as `MONEY_TYPE`, or null if there are no orders."""
    return try_divide("total_value", "order_count").cast(MONEY_TYPE)


def percent(part: Column, total: Column, result_type: str = "decimal(9,2)") -> Column:
    """Return `part` as a percentage of `total` to two decimal places, or null if `total` is zero."""
    # Higher-precision operands would reduce the quotient's scale enough to cause double rounding.
    ratio = try_divide(part.cast(MONEY_TYPE), total.cast(MONEY_TYPE))
    return (F.round(ratio, 4) * 100).try_cast(result_type)
