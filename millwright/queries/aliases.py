"""Queries that apply, resolve and suggest asset label aliases."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import aliases, spelling
from millwright.operators.maintenance import filter_maintenance_orders
from millwright.queries import sql
from millwright.sources.tables import read_orders, read_table

_APPROVED = """(
    SELECT asset_label, first(standard_label ORDER BY map_version DESC, standard_label) AS alias
    FROM label_aliases WHERE review_status = 'APROVADO' AND standard_label IS NOT NULL GROUP BY 1
)"""


def apply_label_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank labels by maintenance value, before and after applying the approved aliases."""
    orders = filter_maintenance_orders(read_orders(spark, data_dir))
    return aliases.rank_original_and_aliased_labels(
        orders, read_table(spark, data_dir, "label_aliases")
    )


APPLY_LABEL_EQUIVALENCE_SQL = f"""
SELECT ranking, label AS asset_label, {sql.TOTALS}, count(DISTINCT typed) AS spelling_count,
    row_number() OVER (PARTITION BY ranking ORDER BY sum(total_value) DESC, label NULLS FIRST) AS value_rank
FROM (
    SELECT asset_label AS typed, total_value, unnest(['original', 'standard']) AS ranking,
        unnest([asset_label, coalesce(alias, asset_label)]) AS label
    FROM {sql.MAINTENANCE_ORDERS} LEFT JOIN {_APPROVED} USING (asset_label)
) GROUP BY 1, 2
"""


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each label in the alias table to its final name by following approved aliases, flagging cycles."""
    return aliases.resolve_chains(read_table(spark, data_dir, "label_aliases"))


RESOLVE_ALIAS_CHAINS_SQL = f"""
WITH RECURSIVE renamings AS (SELECT * FROM {_APPROVED} WHERE alias <> asset_label),
walks AS (
    SELECT DISTINCT asset_label AS start, asset_label AS here, [asset_label] AS seen FROM label_aliases
    UNION ALL
    SELECT start, alias, list_append(seen, alias) FROM walks JOIN renamings ON asset_label = here
    WHERE NOT list_contains(seen, alias)
)
SELECT start AS asset_label, max(here) FILTER (alias IS NULL) AS final_label,
    (max(len(seen) - 1) FILTER (alias IS NULL))::INT AS hops, final_label IS NULL AS cyclic
FROM walks LEFT JOIN renamings ON asset_label = here GROUP BY start
"""


def suggest_label_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match labels by edit distance and return candidate alias pairs for manual review."""
    return spelling.find_similar_labels(read_orders(spark, data_dir))


# DuckDB computes edit distance on bytes, so this SQL is only equivalent for labels that are ASCII without accents.
SUGGEST_LABEL_ALIASES_SQL = f"""
WITH labels AS (
    SELECT asset_label, count(*) AS orders, strip_accents({sql.normalize_text("asset_label")}) AS plain,
        regexp_replace(plain, '[^0-9]', '', 'g') AS digits
    FROM work_orders WHERE asset_label IS NOT NULL GROUP BY 1
)
SELECT a.asset_label AS label_a, b.asset_label AS label_b, levenshtein(a.plain, b.plain)::INT AS distance,
    a.orders AS orders_a, b.orders AS orders_b
FROM labels a JOIN labels b ON a.digits = b.digits AND a.asset_label < b.asset_label WHERE distance <= 2
"""
