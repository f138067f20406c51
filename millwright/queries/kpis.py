"""KPI queries over all orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millwright.operators import kpis
from millwright.operators.maintenance import is_maintenance
from millwright.queries import sql
from millwright.sources.tables import read_orders

_MAINTENANCE_PORTION = sql.conditional_totals(
    "maintenance", "order_type = 'MANUTENÇÃO'"
)
_SHARES = f"""
{sql.percent("order_count", "sum(order_count) OVER peers")} AS count_pct,
{sql.percent("total_value", "sum(total_value) OVER peers")} AS value_pct
"""


def gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and value by month, type and sector on demand, without publishing the result."""
    return kpis.gold_totals(read_orders(spark, data_dir))


GOLD_TOTALS_SQL = f"""
SELECT order_year::BIGINT AS order_year, order_month::BIGINT AS order_month, month_name, order_type, sector,
    {sql.TOTALS}
FROM work_orders GROUP BY ALL
"""


def kpis_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall order count and the total, mean and exact median value, with maintenance subtotals."""
    return kpis.overall_kpis(read_orders(spark, data_dir))


KPIS_OVERALL_SQL = f"""
SELECT {sql.TOTALS}, {sql.MEAN} AS mean_value, {sql.MEDIAN} AS median_value, {_MAINTENANCE_PORTION}
FROM work_orders
"""


def kpis_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, total value and mean value per month, with maintenance subtotals."""
    return kpis.monthly_kpis(read_orders(spark, data_dir))


KPIS_BY_MONTH_SQL = f"""
SELECT order_year, order_month, month_name, {sql.TOTALS}, {sql.MEAN} AS mean_value, {_MAINTENANCE_PORTION}
FROM work_orders GROUP BY 1, 2, 3
"""


def kpis_by_type_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, total value, mean value and share of the grand total by order type and sector."""
    return kpis.type_sector_kpis(read_orders(spark, data_dir))


KPIS_BY_TYPE_SECTOR_SQL = f"""
SELECT *, {_SHARES}
FROM (SELECT order_type, sector, {sql.TOTALS}, {sql.MEAN} AS mean_value FROM work_orders GROUP BY 1, 2)
WINDOW peers AS ()
"""


def share_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all orders by type and by sector, and maintenance by sector, each as shares of its own total."""
    scopes = {
        "all": (lit(True), ["order_type", "sector"]),
        "maintenance": (is_maintenance(), ["sector"]),
    }
    return kpis.compute_dimension_shares(read_orders(spark, data_dir), scopes)


SHARE_BY_DIMENSION_SQL = f"""
SELECT *, {_SHARES} FROM (
    SELECT 'all' AS scope, 'order_type' AS dimension, order_type AS member, {sql.TOTALS} FROM work_orders GROUP BY 3
    UNION ALL SELECT 'all', 'sector', sector, {sql.TOTALS} FROM work_orders GROUP BY 3
    UNION ALL SELECT 'maintenance', 'sector', sector, {sql.TOTALS} FROM {sql.MAINTENANCE_ORDERS} GROUP BY 3
) WINDOW peers AS (PARTITION BY scope, dimension)
"""


def half_year_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each half-year's share of the annual order count and value."""
    return kpis.compute_half_year_shares(read_orders(spark, data_dir))


HALF_YEAR_SHARE_SQL = f"""
SELECT *, {_SHARES}
FROM (SELECT order_year, if(order_month <= 6, 1, 2) AS half_year, {sql.TOTALS} FROM work_orders GROUP BY 1, 2)
WINDOW peers AS (PARTITION BY order_year)
"""


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's peak month by order count and by total value."""
    return kpis.peak_months(read_orders(spark, data_dir))


PEAK_MONTHS_SQL = f"""
SELECT order_year, measure, order_month, order_count, total_value
FROM (
    SELECT order_year, order_month, {sql.TOTALS}, unnest(['orders', 'value']) AS measure
    FROM work_orders GROUP BY 1, 2
)
QUALIFY row_number() OVER (
    PARTITION BY order_year, measure ORDER BY if(measure = 'orders', order_count, total_value) DESC, order_month
) = 1
"""


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard KPI cards for each sector filter option, alongside the unfiltered total."""
    return kpis.dashboard_cards(read_orders(spark, data_dir))


DASHBOARD_CARDS_SQL = f"""
SELECT *, {sql.percent("total_value", "global_value")} AS global_pct FROM (
    SELECT sector, {sql.TOTALS}, {sql.MEAN} AS mean_value, {sql.MEDIAN} AS median_value, {_MAINTENANCE_PORTION},
        {sql.conditional_totals("development", "order_type = 'DESENVOLVIMENTO'")},
        {sql.conditional_totals("adaptation", "order_type = 'ADEQUAÇÃO'")},
        list_sum(list(total_value ORDER BY total_value DESC)[:10])::DECIMAL(18, 2) AS top_ten_value,
        (SELECT sum(total_value) FROM work_orders)::DECIMAL(18, 2) AS global_value
    FROM work_orders GROUP BY ROLLUP (sector) HAVING count(*) > 0
)
"""
