"""Queries that compare the legacy yearly table with its revised version."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import versions
from millwright.queries import sql
from millwright.sources.tables import read_table

_ENTRIES = "UNION ALL".join(f"""
    SELECT {is_old} AS is_old, row_no, {sql.extract_order_code("order_id")} AS id, upper({sql.trim_to_null("order_type")}) AS kind,
        round(coalesce({sql.parse_amount("total_value")}, 0), 2) AS value,
        [{sql.normalize_text("month_name")}, {sql.normalize_text("asset_label")}, {sql.normalize_text("service_text")}] AS description
    FROM {sql.non_blank_rows(sheet)}
    """ for is_old, sheet in ((True, "legacy_sheet"), (False, "classified_sheet")))


def _read_legacy_and_classified(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("legacy_sheet", "classified_sheet")
    ]


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts, distinct IDs and total value of the legacy and revised tables, by order type and overall."""
    return versions.compare_versions(*_read_legacy_and_classified(spark, data_dir))


COMPARE_VERSIONS_SQL = f"""
SELECT *, new_rows - old_rows AS row_change, (new_value - old_value)::DECIMAL(18, 2) AS value_change,
    {sql.percent("new_value - old_value", "old_value", "DECIMAL(18, 2)")} AS value_change_pct
FROM (
    SELECT grouping(kind) = 1 AS is_total, kind AS order_type,
        count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows,
        count(DISTINCT id) FILTER (is_old) AS old_ids, count(DISTINCT id) FILTER (NOT is_old) AS new_ids,
        coalesce(sum(value) FILTER (is_old), 0)::DECIMAL(18, 2) AS old_value,
        coalesce(sum(value) FILTER (NOT is_old), 0)::DECIMAL(18, 2) AS new_value
    FROM ({_ENTRIES}) GROUP BY ROLLUP (kind)
)
"""


def version_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change from the legacy to the revised table into added, removed, merged and revalued orders."""
    return versions.version_bridge(
        *_read_legacy_and_classified(spark, data_dir),
        read_table(spark, data_dir, "order_tags"),
    )


_BRIDGED_IDS = f"""(
    SELECT coalesce(tag, id) AS merged_id, count(*) FILTER (is_old) AS olds, count(*) FILTER (NOT is_old) AS news,
        sum(if(is_old, value, 0)) AS was, sum(if(is_old, -value, value)) AS change,
        string_agg(DISTINCT id, ',' ORDER BY id) FILTER (id <> tag) AS merged_ids,
        CASE WHEN merged_id IS NULL THEN 'unidentified' WHEN olds = 0 THEN 'added' WHEN news = 0 THEN 'removed'
            WHEN olds > news THEN 'merged' WHEN olds < news THEN 'repeated' WHEN change <> 0 THEN 'revalued'
            ELSE 'unchanged' END AS component
    FROM ({_ENTRIES}) LEFT JOIN {sql.top_ranked_tag("merge")} ON order_id = if(is_old, id, NULL) GROUP BY 1
)"""
VERSION_BRIDGE_SQL = f"""
SELECT component, count(merged_id) AS id_count, sum(olds)::BIGINT AS old_rows, sum(news)::BIGINT AS new_rows,
    sum(news - olds)::BIGINT AS row_change, sum(change)::DECIMAL(18, 2) AS value_change
FROM {_BRIDGED_IDS} GROUP BY 1
"""


def version_bridge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version bridge at order level, with each order's component and old and new row count and value."""
    return versions.get_bridge_orders(
        *_read_legacy_and_classified(spark, data_dir),
        read_table(spark, data_dir, "order_tags"),
    )


VERSION_BRIDGE_ORDERS_SQL = f"""
SELECT merged_id AS order_id, component, merged_ids, olds AS old_rows, news AS new_rows,
    was::DECIMAL(18, 2) AS old_value, (was + change)::DECIMAL(18, 2) AS new_value, news - olds AS row_change,
    change::DECIMAL(18, 2) AS value_change
FROM {_BRIDGED_IDS} WHERE component <> 'unchanged'
"""


def match_legacy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match legacy rows that have a missing, duplicate or unknown ID to revised orders on month, asset and service."""
    return versions.match_unresolved_rows(*_read_legacy_and_classified(spark, data_dir))


MATCH_LEGACY_ORDERS_SQL = f"""
WITH entries AS ({_ENTRIES}), revised AS (SELECT * FROM entries WHERE NOT is_old AND id IS NOT NULL), doubtful AS (
    SELECT *, CASE WHEN id IS NULL THEN 'no_id' WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'repeated_id'
        WHEN id NOT IN (SELECT id FROM revised) THEN 'unknown_id' END AS reason
    FROM entries WHERE is_old
)
SELECT d.row_no, d.id AS legacy_id, reason, count(DISTINCT r.id) AS candidate_count,
    CASE WHEN count(DISTINCT r.id) = 1 THEN min(r.id) END AS matched_id
FROM doubtful d LEFT JOIN revised r ON d.description = r.description AND r.description[3] <> ''
WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""
