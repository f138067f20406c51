"""Queries for annual maintenance by month, documented case and nature."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import maintenance
from millwright.operators.kpis import aggregate_totals
from millwright.operators.tags import with_case_and_nature
from millwright.operators.totals import Totals
from millwright.plans import views
from millwright.queries import sql
from millwright.sources.tables import read_orders, read_table

_CONFIRMED = "nature IN ('CORRETIVA_CONFIRMADA', 'PREVENTIVA_CONFIRMADA')"


def _read_maintenance_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.filter_maintenance_orders(read_orders(spark, data_dir))


def _read_tagged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_case_and_nature(
        _read_maintenance_orders(spark, data_dir),
        read_table(spark, data_dir, "order_tags"),
    )


def maintenance_diagnosis(
    spark: SparkSession,
    data_dir: str,
    expected: Totals | None = None,
    expected_maintenance: Totals | None = None,
) -> DataFrame:
    """Publish the six maintenance views, and return the maintenance orders with their case and nature."""
    orders = read_orders(spark, data_dir)
    tags = read_table(spark, data_dir, "order_tags")
    return views.publish_maintenance_views(orders, tags, expected, expected_maintenance)


MAINTENANCE_DIAGNOSIS_SQL = f"SELECT * EXCLUDE order_type FROM {sql.TAGGED_ORDERS}"


def maintenance_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for all tagged maintenance orders and for those with a case or a confirmed nature."""
    return maintenance.summarize_population(_read_tagged_orders(spark, data_dir))


MAINTENANCE_POPULATION_SQL = f"""
SELECT count(*) AS row_count, count(DISTINCT order_id) AS distinct_ids,
    coalesce(sum(total_value), 0)::DECIMAL(18, 2) AS total_value,
    {sql.conditional_totals("linked", "documented_case <> 'SEM_VINCULO_DOCUMENTADO'")}, {sql.conditional_totals("confirmed", _CONFIRMED)}
FROM {sql.TAGGED_ORDERS}
"""


def maintenance_by_month_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate maintenance order count and value by month and sector, omitting empty groups."""
    return maintenance.month_sector_totals(_read_maintenance_orders(spark, data_dir))


MAINTENANCE_BY_MONTH_SECTOR_SQL = f"""
SELECT order_year, order_month, month_name, sector, {sql.TOTALS} FROM {sql.MAINTENANCE_ORDERS} GROUP BY ALL
"""


def maintenance_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate maintenance order count and value by sector for all twelve months, zero-filling gaps."""
    return maintenance.build_monthly_series(read_orders(spark, data_dir))


MAINTENANCE_MONTH_SERIES_SQL = f"""
SELECT sector, g.order_month::INT AS order_month, {sql.MONTHS}[g.order_month] AS month_name,
    count(order_id) AS order_count, coalesce(sum(total_value), 0)::DECIMAL(18, 2) AS total_value
FROM (SELECT sector, unnest(range(1, 13)) AS order_month FROM work_orders GROUP BY sector) g
LEFT JOIN {sql.MAINTENANCE_ORDERS} USING (sector, order_month) GROUP BY sector, g.order_month
"""


def totals_by_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate maintenance order count and value by documented case, including orders without a case."""
    return aggregate_totals(_read_tagged_orders(spark, data_dir), "documented_case")


TOTALS_BY_CASE_SQL = (
    f"SELECT documented_case, {sql.TOTALS} FROM {sql.TAGGED_ORDERS} GROUP BY 1"
)


def totals_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate maintenance order count and value by nature of work, including unassessed orders."""
    return aggregate_totals(_read_tagged_orders(spark, data_dir), "nature")


TOTALS_BY_NATURE_SQL = (
    f"SELECT nature, {sql.TOTALS} FROM {sql.TAGGED_ORDERS} GROUP BY 1"
)


def nature_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corrective and preventive maintenance KPIs per sector and overall."""
    return maintenance.nature_kpis(_read_tagged_orders(spark, data_dir))


NATURE_KPIS_SQL = f"""
SELECT is_total, if(is_total, 'TODOS_OS_SETORES', sector) AS sector,
    (row_number() OVER (ORDER BY is_total, sector))::INT AS report_row, * EXCLUDE (is_total, sector),
    {sql.percent("corrective_count", "confirmed_count", "DECIMAL(6, 2)")} AS corrective_pct
FROM (
    SELECT grouping(sector) = 1 AS is_total, sector, {sql.TOTALS},
        {sql.conditional_totals("corrective", "nature = 'CORRETIVA_CONFIRMADA'")},
        {sql.conditional_totals("preventive", "nature = 'PREVENTIVA_CONFIRMADA'")},
        count(*) FILTER (nature = 'PREVENTIVA_PROVAVEL_NAO_CONFIRMADA') AS probable_count,
        count(*) FILTER (nature = 'NAO_AVALIADA') AS unassessed_count,
        count(*) FILTER ({_CONFIRMED}) AS confirmed_count
    FROM {sql.TAGGED_ORDERS} GROUP BY ROLLUP (sector)
)
"""


def nature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count and value by nature, with the percentage of maintenance orders whose nature is confirmed."""
    return maintenance.nature_coverage(_read_tagged_orders(spark, data_dir))


NATURE_COVERAGE_SQL = f"""
SELECT *, {sql.percent("order_count", "sum(order_count) OVER ()")} AS count_pct,
    {sql.percent("sum(if(confirmed, order_count, 0)) OVER ()", "sum(order_count) OVER ()")} AS coverage_pct
FROM (SELECT nature, {_CONFIRMED} AS confirmed, {sql.TOTALS} FROM {sql.TAGGED_ORDERS} GROUP BY nature)
"""


def cross_check_groupings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each grouping of the maintenance orders, including by tag, against the overall totals."""
    return maintenance.cross_check_groupings(
        _read_maintenance_orders(spark, data_dir), _read_tagged_orders(spark, data_dir)
    )


CROSS_CHECK_GROUPINGS_SQL = "UNION ALL".join(
    f"""
    SELECT *, (order_count, total_value) IN (SELECT {sql.TOTALS} FROM {sql.MAINTENANCE_ORDERS}) AS agrees FROM (
        SELECT '{name}' AS grouping_name, count(*) AS group_count,
            coalesce(sum(order_count), 0)::BIGINT AS order_count,
            coalesce(sum(total_value), 0)::DECIMAL(18, 2) AS total_value
        FROM (SELECT {sql.TOTALS} FROM {sql.TAGGED_ORDERS} GROUP BY {keys})
    )
    """
    for name, keys in {
        "orders": "order_id",
        "label_sector": "sector, asset_label",
        "month_sector": "order_month, sector",
        "case": "documented_case",
        "nature": "nature",
    }.items()
)


def case_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each documented case with all maintenance orders sharing its asset labels, by month."""
    return maintenance.case_drilldown(
        _read_maintenance_orders(spark, data_dir), _read_tagged_orders(spark, data_dir)
    )


CASE_DRILLDOWN_SQL = f"""
WITH tagged AS {sql.TAGGED_ORDERS}, cases AS (
    SELECT DISTINCT documented_case AS name, asset_label FROM tagged WHERE name <> 'SEM_VINCULO_DOCUMENTADO'
)
SELECT *, {sql.percent("confirmed_value", "SELECT sum(total_value) FROM tagged")} AS confirmed_pct FROM (
    SELECT name AS documented_case, order_month, {sql.TOTALS},
        {sql.conditional_totals("confirmed", "t.documented_case = name")}, {sql.conditional_totals("other", "t.documented_case <> name")}
    FROM cases JOIN tagged t USING (asset_label) GROUP BY name, ROLLUP (order_month)
)
"""
