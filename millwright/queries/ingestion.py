"""Ingestion queries for the landing zone and its spreadsheet forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwright.model import LANDING_FOLDER, REBUILD_STAGE
from millwright.operators import forms, landing, reconciliation
from millwright.plans import reports, source_stages
from millwright.queries import sql
from millwright.sources.scratch import materialize
from millwright.sources.tables import read_lake, read_table, read_table_as_stored
from millwright.sources.workspace import Workspace


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lake(spark, data_dir, LANDING_FOLDER)


def _read_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return forms.read_forms(_read_landing_files(spark, data_dir))


def scan_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landing workbook with its status, month and the order code parsed from its file name."""
    return landing.scan_landing(_read_landing_files(spark, data_dir))


SCAN_LANDING_FILES_SQL = (
    f"SELECT file_path, folder, status, order_month, file_code FROM {sql.LANDING_FILES}"
)


def inventory_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage AB00: compare each landing folder's workbook count with the legacy annual table."""
    files = _read_landing_files(spark, data_dir)
    legacy = read_table(spark, data_dir, "legacy_sheet")
    return source_stages.inventory_landing(
        Workspace.at(spark, output), files, legacy
    ).rows


INVENTORY_LANDING_SQL = f"""
SELECT *, valid_files - legacy_rows AS difference FROM (
    SELECT folder, order_month,
        count(*) FILTER (status = 'valid') AS valid_files,
        count(*) FILTER (status = 'valid' AND file_path ILIKE '%.xlsx') AS xlsx_files,
        count(*) FILTER (status = 'valid' AND file_path ILIKE '%.xlsm') AS xlsm_files,
        count(*) FILTER (status = 'temporary') AS temporary_files,
        count(*) FILTER (status = 'invalid') AS invalid_files,
        count(*) FILTER (status = 'valid' AND file_code IS NULL) AS uncoded_files
    FROM {sql.LANDING_FILES} GROUP BY ALL
) LEFT JOIN (
    SELECT list_position({sql.MONTHS}, upper({sql.trim_whitespace("month_name")})) AS order_month, count(*) AS legacy_rows
    FROM legacy_sheet GROUP BY ALL
) USING (order_month)
"""


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks with a duplicate file name or order code, and those whose file name has no code."""
    return landing.duplicate_files(materialize(scan_landing_files(spark, data_dir)))


DUPLICATE_FILES_SQL = f"""
WITH valid AS (SELECT *, lower({sql.FILE_NAME}) AS name FROM {sql.LANDING_FILES} WHERE status = 'valid')
SELECT 'name' AS kind, file_path, name AS group_key, count(*) OVER (PARTITION BY name) AS group_size
FROM valid QUALIFY group_size > 1
UNION ALL
SELECT 'code', file_path, file_code, count(*) OVER (PARTITION BY file_code) AS group_size
FROM valid WHERE file_code IS NOT NULL QUALIFY group_size > 1
UNION ALL
SELECT 'uncoded', file_path, NULL, NULL FROM valid WHERE file_code IS NULL
"""


def read_form_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw values of each form's non-empty header and line item cells."""
    return forms.form_cells(_read_landing_files(spark, data_dir))


def rebuild_annual(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage AB01: rebuild the annual table with one order per accepted form, quarantining invalid forms."""
    return source_stages.rebuild_annual(
        Workspace.at(spark, output), _read_landing_files(spark, data_dir)
    ).rows


def refresh_annual(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the annual table, parsing only new file contents, and report each form's outcome.

    The baseline is the latest extraction in `output`. If there is none, the replica's older forms are extracted first.
    """
    workspace = Workspace.at(spark, output)
    if not (baseline := workspace.latest_record(REBUILD_STAGE)):
        baseline = source_stages.rebuild_annual(
            workspace, read_table(spark, data_dir, "replica_files")
        ).record
    return source_stages.refresh_annual(
        workspace, _read_landing_files(spark, data_dir), baseline["run_id"]
    ).rows


def form_item_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each order's priced line items to their source file and sheet row."""
    return forms.item_lineage(_read_forms(spark, data_dir))


def quarantine_forms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine forms that fail extraction and report the first error in each."""
    return reports.quarantine_forms(
        Workspace.at(spark, output), _read_landing_files(spark, data_dir)
    ).rows


def audit_form_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all form findings: missing totals, unparseable numbers, miscalculated line totals and mismatched names."""
    return forms.form_findings(_read_forms(spark, data_dir))


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ignored, rejected and accepted files per month, and sum the value of the accepted ones."""
    return forms.extraction_summary(_read_forms(spark, data_dir))


def reconcile_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage AB02: reconcile the stored annual table with the forms and return mismatched rows, fields and ids."""
    parsed_forms = materialize(_read_forms(spark, data_dir))
    sheet = read_table_as_stored(spark, data_dir, "annual_sheet")
    findings = source_stages.reconcile_source(
        Workspace.at(spark, output), parsed_forms, sheet
    ).rows
    row_findings = findings.filter(col("rule").isin(*reconciliation.SHEET_RULES))
    return row_findings.select(
        "rule", "order_id", "row_no", "field", "expected", "actual"
    )


def reconcile_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare form counts with the annual table's row counts, per month and for the full year."""
    return reconciliation.compare_monthly_counts(
        _read_forms(spark, data_dir), read_table(spark, data_dir, "annual_sheet")
    )
