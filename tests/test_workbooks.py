"""Tests for parsing workbooks written by different applications. All files, including corrupt ones, are synthetic."""

import io
import tracemalloc
import zipfile

import pytest

from millwright.errors import Refused
from millwright.operators.sheets import workbook_as_sheet
from tests.support.tables import file_row
from tests.support.workbooks import table_cells, workbook

SHEET_XML_PATH = "xl/worksheets/sheet1.xml"


def test_workbook_as_sheet_derives_columns_from_header(tables):
    rows = [["Formulário", "mes", "nota", "mês"], ["a", "b", "c", "d"], [], [None, 7]]
    files_df = tables(
        "lake_files",
        [
            file_row("t.xlsx", workbook({"T": table_cells(rows)})),
            file_row("cut.xlsx", b"PK"),
        ],
    )
    sheet_df = workbook_as_sheet(files_df.filter("file_path = 't.xlsx'"))
    assert sheet_df.columns == [
        "row_no",
        "order_id",
        "month_name",
        "column_3",
        "column_4",
    ]
    assert sorted(sheet_df.collect()) == [
        (2, "a", "b", "c", "d"),
        (4, None, "7", None, None),
    ]
    with pytest.raises(Refused, match="one readable workbook"):
        workbook_as_sheet(files_df.filter("file_path = 'cut.xlsx'"))
