"""Queries that load, validate, publish and refresh the star schema."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwright.model import ORDER_COLUMNS
from millwright.operators import star
from millwright.operators.totals import Totals
from millwright.plans import catalog, views, warehouse
from millwright.queries import sql
from millwright.queries.quality import CHECK_ROW_CONSTRAINTS_SQL
from millwright.sources.tables import read_orders, read_table, read_table_as_stored
from millwright.sources.warehouse import Warehouse, read_star
from millwright.sources.workspace import Workspace

LOADABLE_ORDERS = f"(SELECT * FROM work_orders ANTI JOIN ({CHECK_ROW_CONSTRAINTS_SQL}) USING (order_id))"


def _open_workspace_and_warehouse(
    spark: SparkSession, output: str | None
) -> tuple[Workspace, Warehouse]:
    workspace = Workspace.at(spark, output)
    return workspace, Warehouse.of(workspace)


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the month dimension and the four label dimensions, with deterministic surrogate keys."""
    return star.list_dimension_members(read_orders(spark, data_dir))


BUILD_DIMENSIONS_SQL = """
SELECT 'month' AS dim_name, order_year::BIGINT * 100 + order_month AS member_key, month_name AS member_label,
    count(*) OVER (PARTITION BY member_key) > 1 AS conflict
FROM (SELECT DISTINCT order_year, order_month, month_name FROM work_orders)
UNION ALL
SELECT dim_name, row_number() OVER (PARTITION BY dim_name ORDER BY label), label, false
FROM (
    SELECT DISTINCT dim_name, label
    FROM (UNPIVOT work_orders ON sector, order_type, provider, asset_label INTO NAME dim_name VALUE label)
)
"""


def load_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Atomically load the orders into a new star schema and return the stored fact table."""
    silver_df = read_table_as_stored(spark, data_dir, "work_orders")
    fact_df = warehouse.load_warehouse(
        *_open_workspace_and_warehouse(spark, output), silver_df
    ).rows
    return fact_df.withColumn("month_key", col("month_key").cast("int"))


LOAD_WAREHOUSE_SQL = f"""
SELECT order_id, order_year::INT * 100 + order_month AS month_key,
    dense_rank() OVER (ORDER BY sector) AS sector_key, dense_rank() OVER (ORDER BY order_type) AS type_key,
    dense_rank() OVER (ORDER BY provider) AS provider_key, dense_rank() OVER (ORDER BY asset_label) AS asset_key,
    site, control_number, defect_text, service_text, parts_text, quantity, unit_price, total_value
FROM {LOADABLE_ORDERS}
"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether joining each dimension of the stored star schema would drop or duplicate fact rows."""
    return star.foreign_key_report(read_star(spark, data_dir))


CHECK_FOREIGN_KEYS_SQL = "UNION ALL".join(
    f"""
    SELECT *, orphan_rows = 0 AND repeated_keys = 0 AS passed FROM (
        WITH members(key) AS ({members_sql})
        SELECT '{name}' AS dim_name, count(*) AS fact_rows,
            count(*) FILTER ({key} NOT IN (FROM members)) AS orphan_rows,
            count(DISTINCT {key}) FILTER ({key} NOT IN (FROM members)) AS orphan_keys,
            (SELECT count(*) FROM (SELECT key FROM members GROUP BY key HAVING count(*) > 1)) AS repeated_keys,
            (SELECT count(*) FROM warehouse_fact f JOIN members m ON f.{key} = m.key) AS matched_rows
        FROM warehouse_fact
    )
    """
    for name, key, members_sql in [
        ("asset", "asset_key", "SELECT asset_key FROM warehouse_assets"),
        *(
            (
                name,
                key,
                f"SELECT code_key FROM warehouse_codes WHERE dim_name = '{name}'",
            )
            for name, key in [
                ("month", "month_key"),
                ("sector", "sector_key"),
                ("order_type", "type_key"),
                ("provider", "provider_key"),
            ]
        ),
    ]
)


def publish_kpi_views(
    spark: SparkSession, data_dir: str, expected: Totals | None = None
) -> DataFrame:
    """Publish a denormalized order view and three KPI views over the stored star schema, and return the order view."""
    return views.publish_kpi_views(read_star(spark, data_dir), expected)


PUBLISH_KPI_VIEWS_SQL = """
SELECT order_id, m.order_year, m.order_month, m.code_label AS month_name, s.code_label AS sector,
    p.code_label AS provider, t.code_label AS order_type, control_number, defect_text, asset_label, site,
    service_text, parts_text, quantity, unit_price, total_value
FROM warehouse_fact
JOIN warehouse_codes m ON m.dim_name = 'month' AND m.code_key = month_key
JOIN warehouse_codes s ON s.dim_name = 'sector' AND s.code_key = sector_key
JOIN warehouse_codes t ON t.dim_name = 'order_type' AND t.code_key = type_key
JOIN warehouse_codes p ON p.dim_name = 'provider' AND p.code_key = provider_key
JOIN warehouse_assets USING (asset_key)
"""


def publish_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None, database: str = ""
) -> DataFrame:
    """Publish the star schema, tags and ten persistent views, and summarize each view as read from another session.

    The default database name is derived from the workspace root, so two workspaces never share a database.
    """
    workspace = Workspace.at(spark, output)
    database = (
        database
        or f"work_orders_{hashlib.sha256(workspace.root.encode()).hexdigest()[:12]}"
    )
    silver_df = read_table_as_stored(spark, data_dir, "work_orders")
    tags_df = read_table(spark, data_dir, "order_tags")
    return catalog.publish_catalog(workspace, database, silver_df, tags_df).rows


# View name -> (source table, row count expression, tagged order count expression).
_VIEW_CONTENTS = {
    "orders": ("work_orders", "count(*)", "NULL"),
    "overall": ("work_orders", "1", "NULL"),
    "month": (
        "work_orders",
        "count(DISTINCT (order_year, order_month, month_name))",
        "NULL",
    ),
    "type_sector": ("work_orders", "count(DISTINCT (order_type, sector))", "NULL"),
    "maintenance": ("tagged", "count(*)", "NULL"),
    "cases": (
        "tagged",
        "count(*)",
        "count(*) FILTER (documented_case <> 'SEM_VINCULO_DOCUMENTADO')",
    ),
    "natures": ("tagged", "count(*)", "count(*) FILTER (nature <> 'NAO_AVALIADA')"),
    "label": ("tagged", "count(DISTINCT (sector, asset_label))", "NULL"),
    "month_sector": ("tagged", "count(DISTINCT (order_month, sector))", "NULL"),
    "nature_kpis": ("tagged", "count(DISTINCT sector) + 1", "NULL"),
}
_VIEW_SUMMARIES = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, {row_count} AS row_count, {sql.TOTALS}, {tagged_count} AS tagged_count FROM {table}"
    for name, (table, row_count, tagged_count) in _VIEW_CONTENTS.items()
)
PUBLISH_CATALOG_SQL = f"""
WITH loaded AS {LOADABLE_ORDERS} FROM (WITH work_orders AS (FROM loaded), tagged AS {sql.TAGGED_ORDERS} {_VIEW_SUMMARIES})
"""


def reconcile_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run stage SQL01: report every order, field and total that differs between the stored star schema and Silver."""
    stored_star = read_star(spark, data_dir)
    silver_df = read_orders(spark, data_dir)
    return warehouse.reconcile_warehouse(
        Workspace.at(spark, output), stored_star, silver_df
    ).rows


RECONCILE_WAREHOUSE_SQL = f"""
WITH flat AS ({PUBLISH_KPI_VIEWS_SQL}),
ids AS (SELECT order_id, count(*) AS copies FROM flat GROUP BY order_id),
cells AS (
    SELECT order_id, unnest({list(ORDER_COLUMNS)}) AS field,
        unnest([{", ".join(f"s.{name}::VARCHAR" for name in ORDER_COLUMNS)}]) AS silver_value,
        unnest([{", ".join(f"w.{name}::VARCHAR" for name in ORDER_COLUMNS)}]) AS warehouse_value
    FROM work_orders s JOIN flat w USING (order_id) JOIN ids USING (order_id) WHERE copies = 1
),
signed AS (SELECT *, 1 AS sign FROM work_orders UNION ALL SELECT *, -1 FROM flat),
members AS (
    SELECT unnest(['sector', 'order_type', 'month_name']) AS field, unnest([sector, order_type, month_name]) AS v, sign
    FROM signed
)
SELECT 'field_differs' AS rule, * FROM cells WHERE silver_value IS DISTINCT FROM warehouse_value
UNION ALL BY NAME SELECT 'missing_in_warehouse' AS rule, order_id FROM work_orders ANTI JOIN ids USING (order_id)
UNION ALL BY NAME SELECT 'missing_in_silver' AS rule, order_id FROM ids ANTI JOIN work_orders USING (order_id)
UNION ALL BY NAME SELECT 'repeated_in_warehouse' AS rule, order_id FROM ids WHERE copies > 1
UNION ALL BY NAME SELECT 'join_count' AS rule FROM flat
    HAVING count(*) <> count(DISTINCT order_id) OR count(*) <> (SELECT count(*) FROM warehouse_fact)
UNION ALL BY NAME SELECT 'sum_differs' AS rule FROM signed HAVING sum(sign * total_value) <> 0
UNION ALL BY NAME SELECT DISTINCT 'count_differs' AS rule, field FROM members GROUP BY field, v HAVING sum(sign) <> 0
"""


def refresh_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the current orders into a copy of the stale star schema and return the merge action for each order."""
    silver_df = read_orders(spark, data_dir)
    stale_star = read_star(spark, data_dir)
    return warehouse.refresh_warehouse(
        *_open_workspace_and_warehouse(spark, output), silver_df, copy_of=stale_star
    ).rows


REFRESH_WAREHOUSE_SQL = f"""
WITH wanted AS {LOADABLE_ORDERS},
flat AS (SELECT * FROM ({PUBLISH_KPI_VIEWS_SQL}) QUALIFY count(*) OVER (PARTITION BY order_id) = 1),
stored AS (SELECT order_id, count(*) AS copies, sum(total_value) AS old_value FROM warehouse_fact GROUP BY 1),
unchanged AS (FROM wanted INTERSECT FROM flat)
SELECT order_id,
    CASE WHEN copies IS NULL THEN 'insert' WHEN w.order_id IS NULL THEN 'delete'
        WHEN copies = 1 AND order_id IN (SELECT order_id FROM unchanged) THEN 'keep' ELSE 'update' END AS action,
    old_value::DECIMAL(18, 2) AS old_value, w.total_value AS new_value
FROM wanted w FULL JOIN stored USING (order_id)
"""
