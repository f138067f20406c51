"""Asset recurrence analysis: monthly order counts per label and streaks of consecutive months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count_if,
    isnotnull,
    row_number,
    size,
)

from millwright.functions.codes import month_key
from millwright.functions.money import merged_totals
from millwright.model import MONTHS
from millwright.operators.kpis import aggregate_totals
from millwright.operators.labels import LABEL_KEYS


def build_recurrence_matrix(orders: DataFrame) -> DataFrame:
    """Pivot monthly order counts into columns `m01` to `m12`, with one row per sector and label."""
    monthly_counts = {
        f"m{month:02d}": count_if(col("order_month") == month) for month in MONTHS
    }
    matrix = orders.groupBy(*LABEL_KEYS).agg(
        *(count.alias(name) for name, count in monthly_counts.items()),
        F.count("*").alias("order_count"),
    )
    return matrix.withColumn(
        "active_months", size(array_remove(array(*monthly_counts), 0))
    )


def recurrence_streaks(orders: DataFrame, min_months: int = 2) -> DataFrame:
    """Find streaks of consecutive calendar months with orders per sector and label. Streaks can span years."""
    year = col("order_year")
    month = col("order_month")
    valid_orders = orders.filter(
        isnotnull("asset_label") & month.between(MONTHS[0], MONTHS[-1])
    )
    monthly_totals = aggregate_totals(
        valid_orders, *LABEL_KEYS, "order_year", "order_month"
    )
    # Gaps and islands: with one row per label and month, month index minus rank is constant within a streak.
    rank = row_number().over(Window.partitionBy(*LABEL_KEYS).orderBy(year, month))
    return (
        monthly_totals.withColumn("streak", year * len(MONTHS) + month - rank)
        .groupBy(*LABEL_KEYS, "streak")
        .agg(
            F.min(month_key(year, month)).alias("first_month"),
            F.max(month_key(year, month)).alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            *merged_totals(),
        )
        .filter(col("month_count") >= min_months)
        .drop("streak")
    )
