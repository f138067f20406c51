"""Data quality checks from the manually classified sheet through to the warehouse load."""

from pyspark.sql import DataFrame, SparkSession

from millwright.model import ANNUAL_COLUMNS, CLASSIFIED_COLUMNS
from millwright.operators import classification, comparison, silver, totals
from millwright.plans import quality, source_stages
from millwright.queries import sql
from millwright.sources.scratch import materialize
from millwright.sources import storage
from millwright.sources.tables import (
    read_orders,
    read_table,
    read_table_as_stored,
    table_path,
)
from millwright.sources.workspace import Workspace

_SHEET_PAIR = ("annual_sheet", "classified_sheet")
_CELLS = ", ".join(ANNUAL_COLUMNS)


def _read_sheet_pair(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in _SHEET_PAIR]


def validate_classification(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage AB03: report invalid sectors and discrepancies between the classified and annual sheets."""
    annual, classified = (
        read_table_as_stored(spark, data_dir, name) for name in _SHEET_PAIR
    )
    return source_stages.validate_classification(
        Workspace.at(spark, output), annual, classified
    ).rows


VALIDATE_CLASSIFICATION_SQL = f"""
WITH ids AS (
    SELECT order_id, count(*) FILTER (side = 'a') AS in_annual, count(*) FILTER (side = 'c') AS in_classified
    FROM (SELECT order_id, 'a' AS side FROM annual_sheet UNION ALL SELECT order_id, 'c' FROM classified_sheet)
    GROUP BY order_id
), cells AS (
    SELECT c.order_id, c.row_no, unnest({list(ANNUAL_COLUMNS)}) AS field,
        unnest([{", ".join(f"a.{name}" for name in ANNUAL_COLUMNS)}]) AS old_value,
        unnest([{", ".join(f"c.{name}" for name in ANNUAL_COLUMNS)}]) AS new_value
    FROM ids i
    JOIN annual_sheet a ON a.order_id IS NOT DISTINCT FROM i.order_id
    JOIN classified_sheet c ON c.order_id IS NOT DISTINCT FROM i.order_id
    WHERE in_annual = 1 AND in_classified = 1
)
SELECT 'field_changed' AS rule, * FROM cells WHERE old_value IS DISTINCT FROM new_value
UNION ALL BY NAME SELECT 'bad_sector' AS rule, order_id, row_no FROM classified_sheet
    WHERE (lower({sql.trim_whitespace("sector")}) IN {sql.SECTORS}) IS NOT TRUE
UNION ALL BY NAME SELECT 'blank_id' AS rule, order_id, row_no FROM classified_sheet
    WHERE {sql.trim_to_null("order_id")} IS NULL
UNION ALL BY NAME SELECT 'repeated_in_annual' AS rule, order_id FROM ids WHERE in_annual > 1
UNION ALL BY NAME SELECT 'repeated_in_classified' AS rule, order_id FROM ids WHERE in_classified > 1
UNION ALL BY NAME SELECT 'unclassified' AS rule, order_id FROM ids WHERE in_classified = 0
UNION ALL BY NAME SELECT 'unknown_order' AS rule, order_id FROM ids WHERE in_annual = 0
UNION ALL BY NAME SELECT 'row_count' AS rule FROM ids HAVING sum(in_annual) <> sum(in_classified)
"""


def sample_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 classification findings and a count of those remaining."""
    return classification.first_findings(
        materialize(
            classification.classification_findings(*_read_sheet_pair(spark, data_dir))
        )
    )


SAMPLE_FINDINGS_SQL = f"""
SELECT (row_number() OVER (ORDER BY rule, order_id NULLS FIRST, field NULLS FIRST, row_no NULLS FIRST))::INT
    AS finding_no, *, greatest(count(*) OVER () - 100, 0) AS remaining
FROM ({VALIDATE_CLASSIFICATION_SQL}) QUALIFY finding_no <= 100
"""


def table_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose occurrence counts differ between the annual and classified sheets."""
    difference = comparison.table_difference(
        *_read_sheet_pair(spark, data_dir), ANNUAL_COLUMNS
    )
    return difference.toDF(*ANNUAL_COLUMNS, "annual_rows", "classified_rows")


TABLE_DIFFERENCE_SQL = f"""
SELECT {_CELLS}, count(*) FILTER (side = 'a') AS annual_rows, count(*) FILTER (side = 'c') AS classified_rows
FROM (SELECT {_CELLS}, 'a' AS side FROM annual_sheet UNION ALL SELECT {_CELLS}, 'c' FROM classified_sheet)
GROUP BY ALL HAVING annual_rows <> classified_rows
"""


def publish_silver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage AB04: publish valid rows and return every classified row, strictly cast or with its first error."""
    has_annual = storage.exists(spark, table_path(data_dir, "annual_sheet"))
    annual = (
        read_table_as_stored(spark, data_dir, "annual_sheet") if has_annual else None
    )
    classified = read_table_as_stored(spark, data_dir, "classified_sheet")
    return source_stages.publish_silver(
        Workspace.at(spark, output), annual, classified
    ).rows


PUBLISH_SILVER_SQL = f"""
WITH tidy AS (
    SELECT row_no, {", ".join(f"{sql.trim_to_null(name)} AS {name}" for name in CLASSIFIED_COLUMNS)} FROM classified_sheet
), typed AS (
    SELECT *, {sql.parse_strict_decimal("quantity", 3)} AS q, {sql.parse_strict_decimal("unit_price", 2)} AS p, {sql.parse_strict_decimal("total_value", 2)} AS t
    FROM tidy
), assessed AS (
    SELECT *, CASE
        WHEN regexp_full_match(order_id, {sql.ORDER_CODE_PATTERN}) IS NOT TRUE THEN 'bad_id'
        WHEN row_no > min(row_no) OVER (PARTITION BY order_id) THEN 'repeated_id'
        WHEN list_contains({sql.MONTHS}, month_name) IS NOT TRUE THEN 'bad_month'
        WHEN (sector IN {sql.SECTORS}) IS NOT TRUE THEN 'bad_sector'
        WHEN t IS NULL OR (q IS NULL) <> (quantity IS NULL) OR (p IS NULL) <> (unit_price IS NULL) THEN 'bad_number'
        WHEN (q IS NULL) <> (p IS NULL) THEN 'half_null'
        WHEN abs(q::DECIMAL(38, 3) * p - t) > 0.005 THEN 'arithmetic' END AS error
    FROM typed
)
SELECT row_no, error, order_id, 2022::SMALLINT AS order_year,
    list_position({sql.MONTHS}, month_name)::TINYINT AS order_month, month_name, sector, provider, order_type,
    control_number, defect_text, asset_label, site, service_text, parts_text,
    q AS quantity, p AS unit_price, t AS total_value
FROM assessed WHERE error IS NULL
UNION ALL BY NAME SELECT row_no, error, order_id FROM assessed WHERE error IS NOT NULL
"""


def check_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Silver values that violate warehouse constraints."""
    return silver.constraint_findings(read_orders(spark, data_dir))


_CONSTRAINTS = [
    *(
        ("missing", name, f"{name} IS NULL")
        for name in ("provider", "order_type", "asset_label", "site")
    ),
    (
        "bad_period",
        "order_month",
        f"list_position({sql.MONTHS}, month_name) IS DISTINCT FROM order_month",
    ),
    ("half_null", "quantity", "(quantity IS NULL) <> (unit_price IS NULL)"),
    (
        "product",
        "total_value",
        "abs(error) > 0.005 OR abs(error) = 0.005 AND total_value % 0.02 <> 0",
    ),
    *(("negative", name, f"{name} < 0") for name in ("quantity", "total_value")),
    *(
        ("too_long", name, f"length({name}) > {limit}")
        for name, limit in silver.MAX_LENGTHS.items()
    ),
]
CHECK_ROW_CONSTRAINTS_SQL = """
WITH orders AS (SELECT *, quantity::DECIMAL(38, 3) * unit_price - total_value AS error FROM work_orders)
""" + "\nUNION ALL ".join(
    f"SELECT order_id, '{rule}' AS rule, '{field}' AS field FROM orders WHERE {violation_condition}"
    for rule, field, violation_condition in _CONSTRAINTS
)


def quality_verdict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record pass/fail results for the classification, typing and load checks per rule, per stage and overall."""
    workspace = Workspace.at(spark, output)
    return quality.record_quality_results(
        workspace, *_read_sheet_pair(spark, data_dir), read_orders(spark, data_dir)
    ).rows


QUALITY_VERDICT_SQL = f"""
WITH declared AS (
    SELECT 'AB03' AS stage, unnest({list(classification.CLASSIFICATION_RULES)}) AS rule
    UNION ALL SELECT 'AB04', unnest({list(silver.TYPING_RULES)})
    UNION ALL SELECT 'LOAD', unnest({list(silver.CONSTRAINT_RULES)})
), found AS (
    SELECT 'AB03' AS stage, rule, 1 AS one FROM ({VALIDATE_CLASSIFICATION_SQL})
    UNION ALL SELECT 'AB04', error, 1 FROM ({PUBLISH_SILVER_SQL})
    UNION ALL SELECT 'LOAD', rule, 1 FROM ({CHECK_ROW_CONSTRAINTS_SQL})
)
SELECT stage, rule, count(one) AS finding_count, count(one) = 0 AS passed,
    sum(count(one)) OVER (PARTITION BY stage) = 0 AS stage_passed, sum(count(one)) OVER () = 0 AS run_passed
FROM declared LEFT JOIN found USING (stage, rule) GROUP BY stage, rule
"""


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Silver counts and sums, overall and by sector, month and type, for downstream reconciliation."""
    return totals.control_totals(read_orders(spark, data_dir))


CONTROL_TOTALS_SQL = "UNION ALL".join(
    f"""
    SELECT '{dimension}' AS dimension, {member} AS member, count(*) AS row_count,
        count(DISTINCT order_id) AS distinct_ids, coalesce(sum(total_value), 0)::DECIMAL(18, 2) AS total_value
    FROM work_orders {grouping}
    """
    for dimension, member, grouping in [
        ("all", "NULL", ""),
        *(
            (name, name, f"GROUP BY {name}")
            for name in ("sector", "month_name", "order_type")
        ),
    ]
)
