"""Maintenance queries by asset label."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import labels, recurrence
from millwright.operators.maintenance import filter_maintenance_orders
from millwright.plans import reports
from millwright.queries import sql
from millwright.sources.tables import read_orders, read_table
from millwright.sources.workspace import Workspace

_BY_LABEL = "sector, asset_label NULLS FIRST"
_LARGEST_FIRST = "ORDER BY total_value DESC, order_id"


def _read_maintenance_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_maintenance_orders(read_orders(spark, data_dir))


def label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all (sector, asset label) groups by maintenance order count."""
    return labels.rank_label_stats(_read_maintenance_orders(spark, data_dir))


LABEL_STATS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY order_count DESC, total_value DESC, {_BY_LABEL}) AS label_rank FROM (
    SELECT sector, asset_label, {sql.TOTALS}, {sql.MEAN} AS mean_value, max(total_value) AS max_value,
        count(DISTINCT order_month)::INT AS active_months
    FROM {sql.MAINTENANCE_ORDERS} GROUP BY 1, 2
)
"""


def top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 maintenance orders by value, with their descriptions."""
    return labels.top_orders(_read_maintenance_orders(spark, data_dir))


TOP_ORDERS_SQL = f"""
SELECT order_id, (row_number() OVER ({_LARGEST_FIRST}))::INT AS order_rank, sector, order_month, asset_label,
    total_value, defect_text, service_text, parts_text
FROM {sql.MAINTENANCE_ORDERS} QUALIFY order_rank <= 20
"""


def singleton_label_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return maintenance orders whose label occurs exactly once in its sector, ranked by descending value."""
    return labels.find_singleton_orders(_read_maintenance_orders(spark, data_dir))


SINGLETON_LABEL_ORDERS_SQL = f"""
SELECT order_id, row_number() OVER (ORDER BY total_value DESC, {_BY_LABEL}) AS order_rank, order_month, sector,
    asset_label, total_value, service_text, parts_text
FROM (
    SELECT * FROM {sql.MAINTENANCE_ORDERS} WHERE asset_label IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY sector, asset_label) = 1
)
"""


def label_value_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile maintenance order values per label, with an example order.

    Shows whether a label's cost comes from many small orders or a few large ones.
    """
    return reports.profile_labels(
        Workspace.at(spark, output), _read_maintenance_orders(spark, data_dir)
    ).rows


LABEL_VALUE_PROFILE_SQL = f"""
SELECT sector, asset_label, {sql.TOTALS}, {sql.MEAN} AS mean_value, {sql.MEDIAN} AS median_value,
    max(total_value) AS max_value, {sql.percent("sum(total_value)", "sum(sum(total_value)) OVER ()")} AS value_pct,
    first(order_id {_LARGEST_FIRST}) AS example_order_id, first(service_text {_LARGEST_FIRST}) AS example_text
FROM {sql.MAINTENANCE_ORDERS} GROUP BY 1, 2
"""


def label_frequency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label frequency distribution across all orders: how many labels occur once, twice and so on."""
    return labels.compute_label_frequencies(read_orders(spark, data_dir))


LABEL_FREQUENCY_PROFILE_SQL = f"""
SELECT orders AS orders_per_label, count(*) AS label_count, sum(orders)::BIGINT AS order_count,
    sum(value)::DECIMAL(18, 2) AS total_value, (sum(count(*)) OVER ())::BIGINT AS all_labels,
    {sql.percent("count(*)", "sum(count(*)) OVER ()")} AS label_pct
FROM (
    SELECT count(*) AS orders, sum(total_value) AS value FROM work_orders
    WHERE asset_label IS NOT NULL GROUP BY asset_label
) GROUP BY orders
"""


def priority_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist assets for investigation based on order frequency, total cost or a single high-value order."""
    return labels.priority_shortlist(
        _read_maintenance_orders(spark, data_dir),
        read_table(spark, data_dir, "order_tags"),
    )


PRIORITY_SHORTLIST_SQL = f"""
SELECT sector, asset_label,
    row_number() OVER (ORDER BY count(*) DESC, sum(total_value) DESC, {_BY_LABEL}) <= 20 AS by_frequency,
    row_number() OVER (ORDER BY sum(total_value) DESC, {_BY_LABEL}) <= 20 AS by_value,
    min(order_rank) <= 20 AS by_large_order, {sql.TOTALS},
    count(*) FILTER (nature = 'CORRETIVA_CONFIRMADA') AS corrective_count,
    count(*) FILTER (nature = 'NAO_AVALIADA') AS unassessed_count,
    first(order_id ORDER BY order_rank) AS largest_order_id
FROM (SELECT *, row_number() OVER ({_LARGEST_FIRST}) AS order_rank FROM {sql.TAGGED_ORDERS})
GROUP BY 1, 2 QUALIFY by_frequency OR by_value OR by_large_order
"""


def zscore_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each label by summing its z-scores for maintenance order count, total value and mean value."""
    return labels.zscore_index(_read_maintenance_orders(spark, data_dir))


_Z_SCORES = ", ".join(
    f"""if(min({metric}) OVER () = max({metric}) OVER (), 0,
        ({metric} - avg({metric}) OVER ()) / stddev_pop({metric}) OVER ()) AS {name}"""
    for name, metric in {
        "z_count": "order_count",
        "z_value": "total_value",
        "z_mean": "mean",
    }.items()
)
ZSCORE_INDEX_SQL = f"""
SELECT *, z_count + z_value + z_mean AS score FROM (
    SELECT * EXCLUDE mean, {_Z_SCORES} FROM (
        SELECT asset_label, {sql.TOTALS}, avg(total_value) AS mean
        FROM {sql.MAINTENANCE_ORDERS} WHERE asset_label IS NOT NULL GROUP BY 1
    )
)
"""


def monthly_recurrence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot maintenance order counts per sector and label into twelve monthly columns."""
    return recurrence.build_recurrence_matrix(_read_maintenance_orders(spark, data_dir))


MONTHLY_RECURRENCE_MATRIX_SQL = f"""
SELECT sector, asset_label,
    {", ".join(f"count(*) FILTER (order_month = {month}) AS m{month:02d}" for month in range(1, 13))},
    count(*) AS order_count, (count(DISTINCT order_month) FILTER (order_month BETWEEN 1 AND 12))::INT AS active_months
FROM {sql.MAINTENANCE_ORDERS} GROUP BY 1, 2
"""


def recurrence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's streaks of consecutive months with maintenance orders, across all years."""
    return recurrence.recurrence_streaks(
        filter_maintenance_orders(read_orders(spark, data_dir), year=None)
    )


RECURRENCE_STREAKS_SQL = f"""
SELECT sector, asset_label, min(month) AS first_month, max(month) AS last_month,
    count(DISTINCT month)::INT AS month_count, {sql.TOTALS}
FROM (
    SELECT *, order_year::INT * 100 + order_month AS month,
        order_year::INT * 12 + order_month - dense_rank() OVER (PARTITION BY sector, asset_label ORDER BY month) AS run
    FROM work_orders WHERE order_type = 'MANUTENÇÃO' AND asset_label IS NOT NULL AND order_month BETWEEN 1 AND 12
) GROUP BY sector, asset_label, run HAVING month_count > 1
"""
