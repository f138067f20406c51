"""Data profiling queries for the orders table."""

from pyspark.sql import DataFrame, SparkSession

from millwright.model import ORDER_COLUMNS
from millwright.operators import profiles
from millwright.operators.frames import repartition_if_small
from millwright.queries import sql
from millwright.sources.tables import read_orders


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per column, flagging constant columns and candidate keys."""
    return profiles.column_profile(
        repartition_if_small(read_orders(spark, data_dir), "order_id")
    )


PROFILE_COLUMNS_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count, null_count = 0 AND distinct_count = 1 AS is_constant,
        distinct_count = row_count AS is_candidate_key
    FROM work_orders
    """ for name in ORDER_COLUMNS)


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, median, mean and skew of order values per year, with zero and negative counts."""
    return profiles.value_distribution(read_orders(spark, data_dir))


VALUE_DISTRIBUTION_SQL = f"""
SELECT *, (mean_value - median_value)::DECIMAL(18, 2) AS mean_minus_median FROM (
    SELECT order_year, count(*) AS order_count, count(*) - count(total_value) AS null_count,
        count(*) FILTER (total_value = 0) AS zero_count, count(*) FILTER (total_value < 0) AS negative_count,
        min(total_value) AS min_value, {sql.MEDIAN} AS median_value, {sql.MEAN} AS mean_value,
        max(total_value) AS max_value
    FROM work_orders GROUP BY 1
)
"""


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are high-value outliers for their type and sector."""
    return profiles.value_outliers(read_orders(spark, data_dir))


VALUE_OUTLIERS_SQL = """
SELECT order_id, order_type, sector, asset_label, total_value,
    nth_value(total_value, (size + 3) // 4) OVER sorted AS lower_quartile,
    nth_value(total_value, (3 * size + 3) // 4) OVER sorted AS upper_quartile,
    (upper_quartile + 3 * (upper_quartile - lower_quartile))::DECIMAL(18, 2) AS upper_fence
FROM (SELECT *, count(*) OVER (PARTITION BY order_type, sector) AS size FROM work_orders)
WINDOW sorted AS (
    PARTITION BY order_type, sector ORDER BY total_value ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY total_value > upper_fence
"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of order value per year, type and sector."""
    return profiles.estimate_quantiles(read_orders(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of assets, providers and control numbers per month, per year and overall."""
    return profiles.estimate_distinct_counts(read_orders(spark, data_dir))
