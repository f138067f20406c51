"""Extract rows from Excel workbooks by header name and validate the sheet layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    get,
    inline,
    isnotnull,
    lit,
    size,
    transform,
    when,
)

from millwright.errors import require
from millwright.functions.files import is_lock_file, path_segment
from millwright.functions.text import fold_case, trim_whitespace
from millwright.model import (
    ANNUAL_COLUMNS,
    ANNUAL_SHEET_NAME,
    CLASSIFIED_HEADERS,
    QUALITY_FOLDER,
    REBUILD_STAGE,
    SOURCE_CHECK_STAGE,
)
from millwright.operators.frames import (
    repartition_if_small,
    with_columns_evaluated_once,
)
from millwright.sources.contents import content_column
from millwright.sources.workbooks import decode_tables


def get_quality_workbooks(files: DataFrame) -> DataFrame:
    """Return the `.xlsx` files in the data lake's quality folder, excluding lock files."""
    is_workbook = col("file_path").rlike(rf"(?s)^{QUALITY_FOLDER}/.*\.(?i:xlsx)\z")
    return files.filter(is_workbook & ~is_lock_file()).select(
        "file_path", content_column(files)
    )


def _normalize_header(text: Column) -> Column:
    normalized = fold_case(trim_whitespace(text))
    return when(normalized == "mes", CLASSIFIED_HEADERS["month_name"]).otherwise(
        normalized
    )


def extract_sheet_rows(workbooks: DataFrame) -> DataFrame:
    """Extract the data rows of each workbook's active sheet as strings, using the classified sheet schema.

    Columns are matched by header, regardless of position or case. Duplicate headers resolve to the leftmost
    column, and missing headers yield nulls. Each row retains its workbook's columns, except the file content.
    """
    metadata_cols = workbooks.drop(content_column(workbooks)).columns
    chunks = decode_tables(repartition_if_small(workbooks, "file_path"))
    chunks = with_columns_evaluated_once(
        chunks, keys=transform("header", _normalize_header)
    )
    expected_headers = lit(list(CLASSIFIED_HEADERS.values()))
    indexes = transform(
        expected_headers, lambda header: array_position("keys", header).cast("int") - 1
    )
    cells = [
        get("texts", get("indexes", index)).alias(name)
        for index, name in enumerate(CLASSIFIED_HEADERS)
    ]
    rows = with_columns_evaluated_once(chunks, indexes=indexes).select(
        *metadata_cols, "indexes", inline("rows")
    )
    return rows.select(*metadata_cols, "sheet_row", *cells)


def workbook_as_sheet(workbook: DataFrame) -> DataFrame:
    """Convert one workbook to a sheet for the source stages: `row_no`, then its columns in their original order.

    A column with an unknown or duplicate header is kept as `column_<position>`, so that the stages' schema
    checks can detect it.
    """
    chunks = decode_tables(workbook.select("file_path", content_column(workbook)))
    headers = (
        chunks.select("file_path", transform("header", _normalize_header).alias("keys"))
        .distinct()
        .take(2)
    )
    require(
        len(headers) == 1 and headers[0]["keys"] is not None,
        "expected exactly one readable workbook",
    )
    unmatched_headers = {header: name for name, header in CLASSIFIED_HEADERS.items()}
    names = [
        unmatched_headers.pop(key, f"column_{position}")
        for position, key in enumerate(headers[0]["keys"], 1)
    ]
    cells = [get("texts", index).alias(name) for index, name in enumerate(names)]
    return chunks.select(inline("rows")).select(
        col("sheet_row").cast("bigint").alias("row_no"), *cells
    )


def build_classification_template(annual: DataFrame) -> DataFrame:
    """Return an annual sheet in row order with the plant's headers and an empty sector column to fill in."""
    template = annual.orderBy("row_no").withColumn("sector", lit(None).cast("string"))
    return template.select(*CLASSIFIED_HEADERS).toDF(*CLASSIFIED_HEADERS.values())


def check_sheet_layouts(workbooks: DataFrame) -> DataFrame:
    """Validate the sheet names, header and row width of each stored annual (AB01) and classified (AB02) workbook."""
    stage, header = path_segment(2), col("header")
    is_classified = stage == SOURCE_CHECK_STAGE
    annual_header = lit([CLASSIFIED_HEADERS[name] for name in ANNUAL_COLUMNS])
    expected_header = when(
        is_classified, lit(list(CLASSIFIED_HEADERS.values()))
    ).otherwise(annual_header)
    without_sector = array_remove(header, CLASSIFIED_HEADERS["sector"])
    only_sector_added = (without_sector == annual_header) & (
        size(header) == len(CLASSIFIED_HEADERS)
    )

    chunks = decode_tables(
        repartition_if_small(
            workbooks.filter(stage.isin(REBUILD_STAGE, SOURCE_CHECK_STAGE)), "file_path"
        )
    )
    sheets = chunks.groupBy("file_path", "tab_names", "header").agg(
        F.sum(size("rows")).alias("data_rows"),
        F.sum(size(F.filter("rows", lambda row: size(row.texts) > size(header)))).alias(
            "wide_rows"
        ),
    )
    is_readable = isnotnull("tab_names")
    checks = {
        "sheets_ok": col("tab_names") == lit([ANNUAL_SHEET_NAME]),
        "header_ok": header == expected_header,
        "only_sector_added": when(is_classified, only_sector_added),
        "data_rows": col("data_rows"),
        "wide_rows": col("wide_rows"),
    }
    results = [when(is_readable, check).alias(name) for name, check in checks.items()]
    return sheets.select("file_path", is_readable.alias("readable"), *results)
