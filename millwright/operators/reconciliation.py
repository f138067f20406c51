"""Reconciliation of a stored annual table against its source forms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    upper,
    when,
)

from millwright.functions.amounts import amount, exceeds_tolerance
from millwright.functions.codes import is_order_code, month_number
from millwright.functions.rules import all_of, all_failed_rules, first_failed_rule
from millwright.functions.text import folded, trim_whitespace
from millwright.model import ANNUAL_COLUMNS, MONTHS, NUMBER_SCALES
from millwright.operators.forms import consolidate_items
from millwright.operators.frames import union_by_name, with_empty_groups
from millwright.operators.joins import join_lookup

SHEET_RULES = (
    "blank_row",
    "bad_id",
    "no_form",
    "field_differs",
    "not_in_sheet",
    "repeated_in_forms",
    "repeated_in_sheet",
)
ALL_MONTHS = 0

_COMPARED_FIELDS = [name for name in ANNUAL_COLUMNS if name != "order_id"]


def _get_source_forms(forms: DataFrame) -> DataFrame:
    """Return all forms with an order code, including those that extraction rejects because of their items."""
    return forms.filter(isnotnull("order_id"))


def _normalized_sheet_id() -> Column:
    normalized_id = upper(trim_whitespace("order_id"))
    return when(is_order_code(normalized_id), normalized_id)


def reconcile_sheet_with_forms(forms: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return all row, field and id discrepancies between the sheet and the forms.

    To allow for manual re-entry, strings may differ in case and whitespace, and numbers by half a cent. If
    several forms share an id, the last in path order is compared.
    """
    id_occurrences = union_by_name(
        _get_source_forms(forms).select("order_id", lit(True).alias("in_forms")),
        sheet.select(
            _normalized_sheet_id().alias("order_id"), lit(True).alias("in_sheet")
        ).dropna(),
    )
    form_count = count("in_forms")
    sheet_row_count = count("in_sheet")
    id_rules = {
        "not_in_sheet": sheet_row_count == 0,
        "repeated_in_forms": form_count > 1,
        "repeated_in_sheet": sheet_row_count > 1,
    }
    violations_by_id = id_occurrences.groupBy("order_id").agg(
        all_failed_rules(id_rules).alias("rules")
    )
    return union_by_name(
        _reconcile_rows(forms, sheet),
        violations_by_id.select(explode("rules").alias("rule"), "order_id"),
    )


def _reconcile_rows(forms: DataFrame, sheet: DataFrame) -> DataFrame:
    cells = array(*(col(name).cast("string") for name in _COMPARED_FIELDS))
    form_rows = consolidate_items(_get_source_forms(forms)).select(
        "order_id", "file_path", cells.alias("expected")
    )
    expected = form_rows.groupBy("order_id").agg(
        max_by("expected", "file_path").alias("expected")
    )
    sheet_rows = sheet.select(
        "row_no",
        coalesce(*ANNUAL_COLUMNS).isNull().alias("is_blank"),
        cells.alias("actual"),
        _normalized_sheet_id().alias("order_id"),
    )
    rule = first_failed_rule(
        {
            "blank_row": col("is_blank"),
            "bad_id": isnull("order_id"),
            "no_form": isnull("expected"),
        },
        otherwise="field_differs",
    )
    differences = F.filter(
        arrays_zip(lit(_COMPARED_FIELDS).alias("field"), "expected", "actual"),
        _is_mismatch,
    )
    return (
        join_lookup(sheet_rows, expected, ["order_id"], "left", row_id="row_no")
        .select(rule.alias("rule"), "order_id", "row_no", inline_outer(differences))
        .filter((col("rule") != "field_differs") | isnotnull("field"))
    )


def _is_mismatch(cell: Column) -> Column:
    expected, actual = cell.expected, cell.actual
    both_empty = concat_ws("", expected, actual) == ""
    numbers_match = both_empty | all_of(
        [~exceeds_tolerance(amount(expected), amount(actual))]
    )
    strings_match = folded(expected) == folded(actual)
    # Nearly all cells are identical, so check equality first to skip parsing and normalization.
    is_match = when(expected.eqNullSafe(actual), True).when(
        cell.field.isin(*NUMBER_SCALES), numbers_match
    )
    return ~is_match.otherwise(strings_match)


def compare_monthly_counts(forms: DataFrame, sheet: DataFrame) -> DataFrame:
    """Compare form and sheet row counts for months 1 to 12, with the annual total as month 0.

    Monthly counts include only sheet rows with a well-formed id; the annual total includes every row.
    """
    sheet_month = when(
        is_order_code(trim_whitespace("order_id")), month_number(upper("month_name"))
    )
    entries = union_by_name(
        _get_source_forms(forms).select("order_month", lit(1).alias("form")),
        sheet.select(sheet_month.alias("order_month"), lit(1).alias("sheet_row")),
    ).withColumn(
        "order_month", explode(array_compact(array("order_month", lit(ALL_MONTHS))))
    )
    return (
        with_empty_groups(entries, "order_month", [ALL_MONTHS, *MONTHS])
        .groupBy("order_month")
        .agg(count("form").alias("form_count"), count("sheet_row").alias("sheet_rows"))
        .withColumn("difference", col("form_count") - col("sheet_rows"))
    )
