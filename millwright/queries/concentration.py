"""Value concentration and Pareto analysis queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millwright.operators import concentration, parts
from millwright.operators.frames import union_by_name
from millwright.operators.labels import LABEL_KEYS
from millwright.operators.maintenance import filter_maintenance_orders
from millwright.queries import sql
from millwright.sources.tables import read_orders


def pareto_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of maintenance value by sector and asset label, ranked by descending value."""
    return concentration.compute_pareto_curve(
        filter_maintenance_orders(read_orders(spark, data_dir)), LABEL_KEYS
    )


PARETO_BY_LABEL_SQL = f"""
SELECT *, row_number() OVER down AS value_rank, (sum(total_value) OVER down)::DECIMAL(18, 2) AS cumulative_value,
    {sql.percent("sum(total_value) OVER down", "sum(total_value) OVER ()")} AS cumulative_pct
FROM (SELECT sector, asset_label, {sql.TOTALS} FROM {sql.MAINTENANCE_ORDERS} GROUP BY 1, 2)
WINDOW down AS (ORDER BY total_value DESC, sector, asset_label NULLS FIRST)
"""


def pareto_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of (sector, asset label) groups that account for 80% of maintenance value."""
    return concentration.pareto_cutoff(
        filter_maintenance_orders(read_orders(spark, data_dir)), LABEL_KEYS
    )


PARETO_CUTOFF_SQL = f"""
SELECT *, {sql.percent("reached_value", "total_value")} AS reached_pct FROM (
    SELECT count(*) AS group_count, coalesce(max(whole), 0)::DECIMAL(18, 2) AS total_value,
        min(value_rank) FILTER (reached) AS groups_needed,
        first(cumulative_value ORDER BY value_rank) FILTER (reached) AS reached_value
    FROM (
        SELECT *, sum(total_value) OVER () AS whole, whole > 0 AND cumulative_value >= whole * 0.8 AS reached
        FROM ({PARETO_BY_LABEL_SQL})
    )
)
"""


def order_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value share of the top 10 orders and the top 20% of orders, to test the 80/20 rule."""
    return concentration.order_concentration(read_orders(spark, data_dir))


ORDER_CONCENTRATION_SQL = "UNION ALL".join(
    f"""
    SELECT *, {sql.percent("selected_value", "total_value")} AS value_pct FROM (
        SELECT '{name}' AS selection, count(taken) AS order_count,
            coalesce(sum(taken), 0)::DECIMAL(18, 2) AS selected_value, min(taken) AS smallest_value,
            coalesce(sum(total_value), 0)::DECIMAL(18, 2) AS total_value
        FROM (
            SELECT total_value, if(row_number() OVER (ORDER BY total_value DESC) <= {size}, total_value, NULL) AS taken
            FROM work_orders
        )
    )
    """
    for name, size in {
        "top_ten": "10",
        "top_fifth": "(count(*) OVER () + 4) // 5",
    }.items()
)


def top_group_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative value share of the top 5 providers and the top 3 maintenance labels."""
    orders = read_orders(spark, data_dir)
    providers = concentration.get_top_groups(orders, ["provider"], 5)
    labels = concentration.get_top_groups(
        filter_maintenance_orders(orders), LABEL_KEYS, 3
    )
    return union_by_name(
        providers.withColumns({"ranking": lit("provider"), "member": col("provider")}),
        labels.withColumns({"ranking": lit("label"), "member": col("asset_label")}),
    ).select(
        "ranking", "group_rank", "sector", "member", "total_value", "cumulative_pct"
    )


TOP_GROUP_CONCENTRATION_SQL = f"""
SELECT ranking, (row_number() OVER down)::INT AS group_rank, sector, member, total_value,
    {sql.percent("sum(total_value) OVER down", "sum(total_value) OVER (PARTITION BY ranking)")} AS cumulative_pct
FROM (
    SELECT 'label' AS ranking, sector, asset_label AS member, {sql.TOTALS} FROM {sql.MAINTENANCE_ORDERS} GROUP BY 2, 3
    UNION ALL SELECT 'provider', NULL, provider, {sql.TOTALS} FROM work_orders GROUP BY 3
)
WINDOW down AS (PARTITION BY ranking ORDER BY total_value DESC, sector, member NULLS FIRST)
QUALIFY group_rank <= if(ranking = 'provider', 5, 3)
"""


def parts_term_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank spare parts by the total value of the orders that mention them."""
    return parts.parts_term_ranking(read_orders(spark, data_dir))


PARTS_TERM_RANKING_SQL = f"""
SELECT term, count(*) AS order_count, sum(total_value)::DECIMAL(18, 2) AS associated_value,
    row_number() OVER (ORDER BY sum(total_value) DESC, term) AS term_rank
FROM (
    SELECT DISTINCT order_id, total_value, upper({sql.trim_whitespace("piece")}) AS term
    FROM (SELECT *, unnest(regexp_split_to_array(parts_text, '[,;]')) AS piece FROM work_orders)
) WHERE term <> '' GROUP BY term
"""
