"""Landing zone inventory, built from file paths and raw bytes without parsing any workbook."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    inline,
    isnotnull,
    isnull,
    last_day,
    lit,
    make_date,
    regexp_substr,
    struct,
    unix_seconds,
    upper,
    when,
)

from millwright.functions.codes import file_code, month_number
from millwright.functions.files import file_name, is_lock_file, is_zip, path_segment
from millwright.functions.rules import first_failed_rule
from millwright.functions.text import fold_case, trim_whitespace
from millwright.model import LANDING_FOLDER, REPORT_YEAR
from millwright.operators.frames import with_columns_evaluated_once
from millwright.operators.joins import join_lookup, materialize_if_large
from millwright.sources.contents import BYTES, content_column, is_zip_reference

VALID = "valid"
TEMPORARY = "temporary"
INVALID = "invalid"

_WORKBOOK_PATH_PATTERN = rf"(?s)^{LANDING_FOLDER}/[^/]+/.*\.(?i:xlsx|xlsm)\z"
_SECONDS_PER_DAY = 86400


def has_status(status: str) -> Column:
    """Return a predicate matching landing workbooks with the given status."""
    return col("status") == status


def get_landing_workbooks(files: DataFrame) -> DataFrame:
    """Return the workbooks in the landing zone's folders, with `folder`, `status` and `order_month` added.

    Order forms have no date field, so the month is parsed from the folder name's prefix, if that is 01 to 12.
    """
    folder = path_segment(LANDING_FOLDER.count("/") + 2)
    derived_cols = {
        "folder": folder,
        "status": first_failed_rule(
            {TEMPORARY: is_lock_file(), INVALID: ~col("is_zip")}, otherwise=VALID
        ),
        "order_month": regexp_substr(folder, lit("^(0[1-9]|1[0-2])")).cast("int"),
    }
    workbooks = files.filter(col("file_path").rlike(_WORKBOOK_PATH_PATTERN))
    return _with_is_zip(workbooks).withColumns(derived_cols).drop("is_zip")


def _with_is_zip(files: DataFrame) -> DataFrame:
    if content_column(files) == BYTES:
        return files.withColumn("is_zip", is_zip())
    return with_columns_evaluated_once(files, is_zip=is_zip_reference())


def get_monthly_workbooks(files: DataFrame) -> DataFrame:
    """Filter `get_landing_workbooks` to the workbooks in a monthly folder."""
    return get_landing_workbooks(files).filter(isnotnull("order_month"))


def scan_landing(files: DataFrame) -> DataFrame:
    """Return one row per landing workbook with its folder, status, month and the order code in its file name."""
    code = file_code(file_name()).alias("file_code")
    return get_landing_workbooks(files).select(
        "file_path", "folder", "status", "order_month", code
    )


def build_folder_inventory(scan: DataFrame, legacy_sheet: DataFrame) -> DataFrame:
    """Count each folder's workbooks by category and compare with the legacy table's row count for that month.

    For a month missing from the legacy table, `difference` is null rather than computed against zero.
    """
    is_valid = has_status(VALID)
    has_macros = col("file_path").rlike(r"(?i)\.xlsm\z")
    folder_counts = scan.groupBy("folder", "order_month").agg(
        count_if(is_valid).alias("valid_files"),
        count_if(is_valid & ~has_macros).alias("xlsx_files"),
        count_if(is_valid & has_macros).alias("xlsm_files"),
        count_if(has_status(TEMPORARY)).alias("temporary_files"),
        count_if(has_status(INVALID)).alias("invalid_files"),
        count_if(is_valid & isnull("file_code")).alias("uncoded_files"),
    )
    month = month_number(upper(trim_whitespace("month_name"))).alias("order_month")
    legacy_counts = legacy_sheet.groupBy(month).agg(count("*").alias("legacy_rows"))
    return folder_counts.join(broadcast(legacy_counts), "order_month", "left").select(
        *folder_counts.columns,
        "legacy_rows",
        (col("valid_files") - col("legacy_rows")).alias("difference"),
    )


def duplicate_files(scan: DataFrame) -> DataFrame:
    """Find valid workbooks with a duplicate file name, a duplicate order code or no order code.

    Each member of a duplicate group gets its own row, so there is no limit on group size.
    """
    group_keys = array(
        struct(lit("name").alias("kind"), fold_case(file_name()).alias("group_key")),
        struct(
            when(isnull("file_code"), "uncoded").otherwise("code").alias("kind"),
            col("file_code").alias("group_key"),
        ),
    )
    keyed_files = scan.filter(has_status(VALID)).select("file_path", inline(group_keys))
    group_sizes = keyed_files.groupBy("kind", "group_key").agg(
        count("group_key").alias("group_size")
    )
    duplicate_groups = materialize_if_large(group_sizes.filter(col("group_size") > 1))
    return (
        join_lookup(
            keyed_files,
            duplicate_groups,
            ["kind", "group_key"],
            "left",
            row_id="file_path",
        )
        .filter(isnotnull("group_size") | isnull("group_key"))
        .select("kind", "file_path", "group_key", "group_size")
    )


def get_arrivals(files: DataFrame) -> DataFrame:
    """Return the UTC `arrival_day`, `order_month` and `status` of each workbook in a monthly folder."""
    epoch_day = floor(unix_seconds("modified_at") / _SECONDS_PER_DAY).cast("int")
    arrival_day = date_from_unix_date(epoch_day).alias("arrival_day")
    return get_monthly_workbooks(files).select(arrival_day, "order_month", "status")


def count_daily_arrivals(arrivals: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Count batch or streaming `get_arrivals` rows by arrival day and order month.

    A valid workbook is late if it arrives after the end of its order month.
    """
    is_late = col("arrival_day") > last_day(
        make_date(lit(year), col("order_month"), lit(1))
    )
    return arrivals.groupBy("arrival_day", "order_month").agg(
        *(
            count_if(has_status(status)).alias(f"{status}_files")
            for status in (VALID, INVALID, TEMPORARY)
        ),
        count_if(has_status(VALID) & is_late).alias("late_files"),
    )
