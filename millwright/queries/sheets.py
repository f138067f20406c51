"""Queries that parse and validate annual workbooks and manually entered sheet data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millwright.model import QUALITY_FOLDER
from millwright.operators import cleaning, sheets
from millwright.operators.frames import union_by_name
from millwright.queries import sql
from millwright.sources.tables import read_lake, read_table

_SHEETS = ("legacy_sheet", "annual_sheet", "classified_sheet")


def _read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.get_quality_workbooks(read_lake(spark, data_dir, QUALITY_FOLDER))


def read_sheet_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all tabular workbooks in the lake into one table, matching columns by header."""
    return sheets.extract_sheet_rows(_read_workbooks(spark, data_dir))


def check_header_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored annual or classified workbook has the expected worksheet, header and column count."""
    return sheets.check_sheet_layouts(_read_workbooks(spark, data_dir))


def profile_legacy_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct IDs and missing IDs in the legacy sheet, per month and overall."""
    return cleaning.profile_sheet(read_table(spark, data_dir, "legacy_sheet"))


PROFILE_LEGACY_SHEET_SQL = f"""
SELECT grouping(month) = 1 AS is_total, month AS month_name, count(*) AS row_count,
    count(DISTINCT id) AS distinct_ids, count(*) FILTER (id IS NULL) AS blank_ids
FROM (
    SELECT upper({sql.trim_to_null("month_name")}) AS month, upper({sql.trim_to_null("order_id")}) AS id
    FROM {sql.non_blank_rows("legacy_sheet")}
) GROUP BY ROLLUP (month)
"""


def parse_amount_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy sheet's numeric cells leniently and strictly, distinguishing missing from invalid values."""
    return cleaning.parse_numeric_cells(read_table(spark, data_dir, "legacy_sheet"))


PARSE_AMOUNT_CELLS_SQL = f"""
WITH cells AS (
    SELECT row_no, unnest(['quantity', 'unit_price', 'total_value']) AS field,
        unnest([quantity, unit_price, total_value]) AS raw
    FROM legacy_sheet
), parsed AS (SELECT *, {sql.trim_to_null("raw")} AS text, {sql.parse_amount("raw")} AS amount FROM cells)
SELECT row_no, field, amount,
    CASE WHEN text IS NULL THEN 'missing' WHEN amount IS NULL THEN 'invalid' END AS error,
    (CASE WHEN amount IS NULL THEN NULL WHEN field = 'quantity' THEN {sql.parse_strict_decimal("text", 3)}
        ELSE {sql.parse_strict_decimal("text", 2)} END)::DECIMAL(18, 3) AS exact_value,
    (CASE WHEN abs(amount) % 0.02 = 0.005 THEN amount - sign(amount) * 0.005 ELSE round(amount, 2) END)
        ::DECIMAL(18, 2) AS money_half_even,
    round(amount, 2)::DECIMAL(18, 2) AS money_half_up
FROM parsed
"""


def normalize_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the legacy sheet's IDs, months and text columns for storage and for comparison."""
    return cleaning.normalize_text_columns(read_table(spark, data_dir, "legacy_sheet"))


NORMALIZE_TEXT_CELLS_SQL = f"""
SELECT row_no, {sql.extract_order_code("order_id")} AS order_code,
    list_position({sql.MONTHS}, upper({sql.trim_whitespace("month_name")})) AS order_month, 202200 + order_month AS month_key,
    {sql.trim_to_null("asset_label")} AS asset_label, {sql.trim_to_null("service_text")} AS service_text,
    {sql.normalize_text("asset_label")} AS asset_folded, {sql.normalize_text("service_text")} AS service_folded
FROM legacy_sheet
"""


def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with duplicate IDs in each of the three yearly sheets, flagging exact duplicates."""
    return union_by_name(
        *(
            cleaning.find_duplicate_ids(read_table(spark, data_dir, name)).select(
                lit(name).alias("sheet"), "*"
            )
            for name in _SHEETS
        )
    )


DUPLICATE_ORDER_KEYS_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS sheet, row_no, id AS order_id, count(*) OVER same AS group_size,
        min(row_no) OVER same AS first_row_no, count(DISTINCT cells) OVER same = 1 AS identical
    FROM (
        SELECT row_no, upper({sql.trim_to_null("order_id")}) AS id, [*COLUMNS(* EXCLUDE (row_no, order_id))] AS cells
        FROM {name}
    ) WHERE id IS NOT NULL WINDOW same AS (PARTITION BY id) QUALIFY group_size > 1
    """ for name in _SHEETS)


def check_key_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classified rows with a malformed order ID, suggesting a corrected ID where possible."""
    return cleaning.find_malformed_ids(read_table(spark, data_dir, "classified_sheet"))


CHECK_KEY_FORMAT_SQL = f"""
SELECT row_no,
    CASE WHEN row_no NOT IN (SELECT row_no FROM {sql.non_blank_rows("classified_sheet")}) THEN 'blank_row'
        WHEN {sql.trim_to_null("order_id")} IS NULL THEN 'blank_id'
        WHEN regexp_full_match({sql.trim_whitespace("order_id")}, {sql.ORDER_CODE_PATTERN}) THEN 'padded_id'
        ELSE 'bad_id' END AS rule,
    order_id, {sql.extract_order_code("order_id")} AS suggested_id
FROM classified_sheet WHERE regexp_full_match(order_id, {sql.ORDER_CODE_PATTERN}) IS NOT TRUE
"""


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month and sector value in the classified sheet with its count, validity and suggested correction."""
    return cleaning.profile_domains(read_table(spark, data_dir, "classified_sheet"))


CHECK_DOMAINS_SQL = f"""
WITH typed AS (
    SELECT 'month_name' AS field, month_name AS value, row_no FROM classified_sheet
    UNION ALL SELECT 'sector', sector, row_no FROM classified_sheet
), domains AS (
    SELECT 'month_name' AS field, unnest({sql.MONTHS}) AS word
    UNION ALL SELECT 'sector', unnest(list_value{sql.SECTORS})
)
SELECT t.field, value, count(*) AS row_count, min(row_no) AS first_row_no,
    (value = word) IS TRUE AS allowed, nullif(word, value) AS suggested_value
FROM typed t LEFT JOIN domains d ON t.field = d.field AND {sql.normalize_text("value")} = lower(word)
GROUP BY t.field, value, word
"""
