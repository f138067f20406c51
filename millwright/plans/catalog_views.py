"""The ten analytic views, defined in Spark SQL because a catalog can only persist views as SQL.

Placeholders in braces refer to tables or views in the same database; views are listed in dependency order. Medians and
ranks use narrow value buckets, as in `operators.quantiles`, so no window partition holds all orders or all labels.
"""

from millwright import model
from millwright.model import MONEY_TYPE, ORDER_COLUMNS


def _money_sql(expr: str) -> str:
    return f"CAST({expr} AS {MONEY_TYPE})"


def _totals_sql(
    count_alias: str = "order_count",
    value_alias: str = "total_value",
    condition: str = "true",
) -> str:
    sum_expr = _money_sql(f"coalesce(sum(total_value) FILTER (WHERE {condition}), 0)")
    return f"count_if({condition}) AS {count_alias}, {sum_expr} AS {value_alias}"


def _filtered_totals_sql(prefix: str, column: str, value: str) -> str:
    return _totals_sql(f"{prefix}_count", f"{prefix}_value", f"{column} = '{value}'")


def _percent_sql(numerator: str, denominator: str, precision: int = 9) -> str:
    return f"TRY_CAST(round(try_divide({_money_sql(numerator)}, {_money_sql(denominator)}), 4) * 100 AS decimal({precision},2))"


def _tag_join_sql(source_view: str, tag_kind: str, column: str, default: str) -> str:
    return f"""
        SELECT orders.*, coalesce(tag, '{default}') AS {column} FROM {{{source_view}}} orders LEFT JOIN (
            SELECT order_id, min(struct(tag_rank, tag_value)).tag_value AS tag
            FROM {{order_tags}} WHERE tag_kind = '{tag_kind}' GROUP BY order_id
        ) tags ON tags.order_id = orders.order_id
    """


_MEAN_SQL = _money_sql("try_divide(sum(total_value), count(*))") + " AS mean_value"
_MAINTENANCE_TOTALS_SQL = _filtered_totals_sql(
    "maintenance", "order_type", model.MAINTENANCE
)
_VALUE_BUCKET_SQL = (
    "CAST(signum(total_value) * floor(log1p(abs(total_value)) * 512) AS int) AS band"
)
_NATURE_TOTALS_SQL = f"""
    {_totals_sql()}, {_filtered_totals_sql("corrective", "nature", model.CORRECTIVE)},
    {_filtered_totals_sql("preventive", "nature", model.PREVENTIVE)},
    count_if(nature = '{model.PROBABLY_PREVENTIVE}') AS probable_count,
    count_if(nature = '{model.NOT_ASSESSED}') AS unassessed_count,
    count_if(nature IN ('{model.CORRECTIVE}', '{model.PREVENTIVE}')) AS confirmed_count
"""


def build_view_definitions(year: int) -> dict[str, str]:
    """Return the SQL definitions keyed by view name. The maintenance views are filtered to `year`."""
    joins = " ".join(
        f"JOIN {{dim_{dimension.name}}} USING ({dimension.key})"
        for dimension in model.DIMENSIONS
    )
    return {
        "orders": f"SELECT {', '.join(ORDER_COLUMNS)} FROM {{order_fact}} {joins}",
        "overall": f"""
            WITH counted AS (
                SELECT total_value, count(*) AS n, {_VALUE_BUCKET_SQL} FROM {{orders}} WHERE total_value IS NOT NULL GROUP BY 1
            ), bands AS (
                SELECT band, sum(n) AS size, sum(sum(n)) OVER (ORDER BY band) - sum(n) AS below,
                    sum(sum(n)) OVER () AS whole
                FROM counted GROUP BY band
            ), placed AS (
                SELECT total_value, n, whole, below + sum(n) OVER (PARTITION BY band ORDER BY total_value) AS reached
                FROM counted JOIN bands USING (band) WHERE whole BETWEEN 2 * below AND 2 * (below + size)
            )
            SELECT order_count, total_value, mean_value, (
                SELECT {_money_sql("(min(total_value) + max(total_value)) / 2")}
                FROM placed WHERE whole BETWEEN 2 * (reached - n) AND 2 * reached
            ) AS median_value, maintenance_count, maintenance_value
            FROM (SELECT {_totals_sql()}, {_MEAN_SQL}, {_MAINTENANCE_TOTALS_SQL} FROM {{orders}})
        """,
        "month": f"""
            SELECT order_year, order_month, month_name, {_totals_sql()}, {_MEAN_SQL}, {_MAINTENANCE_TOTALS_SQL}
            FROM {{orders}} GROUP BY order_year, order_month, month_name
        """,
        "type_sector": f"""
            SELECT *, {_percent_sql("order_count", "sum(order_count) OVER ()")} AS count_pct,
                {_percent_sql("total_value", "sum(total_value) OVER ()")} AS value_pct
            FROM (SELECT order_type, sector, {_totals_sql()}, {_MEAN_SQL} FROM {{orders}} GROUP BY order_type, sector)
        """,
        "maintenance": f"""
            SELECT * EXCEPT (order_type) FROM {{orders}}
            WHERE order_type = '{model.MAINTENANCE}' AND order_year = {year:d}
        """,
        "cases": _tag_join_sql("maintenance", "case", "documented_case", model.NO_CASE),
        "natures": _tag_join_sql("cases", "nature", "nature", model.NOT_ASSESSED),
        "label": f"""
            WITH labels AS (
                SELECT *, {_VALUE_BUCKET_SQL} FROM (
                    SELECT sector, asset_label, {_totals_sql()}, {_MEAN_SQL}, max(total_value) AS max_value,
                        CAST(count(DISTINCT order_month) AS int) AS active_months
                    FROM {{maintenance}} GROUP BY sector, asset_label
                )
            ), bands AS (
                SELECT order_count, band, sum(count(*)) OVER (ORDER BY order_count DESC, band DESC) - count(*) AS ahead
                FROM labels GROUP BY order_count, band
            )
            SELECT sector, asset_label, order_count, total_value, mean_value, max_value, active_months, ahead
                + row_number() OVER (PARTITION BY order_count, band ORDER BY total_value DESC, sector, asset_label)
                AS label_rank
            FROM labels JOIN bands USING (order_count, band)
        """,
        "month_sector": f"""
            SELECT order_year, order_month, month_name, sector, {_totals_sql()}
            FROM {{maintenance}} GROUP BY order_year, order_month, month_name, sector
        """,
        "nature_kpis": f"""
            SELECT is_total, sector, row_number() OVER (ORDER BY is_total, sector) AS report_row,
                * EXCEPT (is_total, sector), {_percent_sql("corrective_count", "confirmed_count", 6)} AS corrective_pct
            FROM (
                SELECT false AS is_total, sector, {_NATURE_TOTALS_SQL} FROM {{natures}} GROUP BY sector
                UNION ALL SELECT true, '{model.ALL_SECTORS}', {_NATURE_TOTALS_SQL} FROM {{natures}}
            )
        """,
    }
