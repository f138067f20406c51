"""Synthetic plant data with consistent forms and sheets that pass validation at every stage."""

from pathlib import Path

from millwright.model import CLASSIFIED_HEADERS
from tests.support.tables import file_row, landing_file, sheet_row, write_table
from tests.support.workbooks import form, table_cells, workbook

# Order number -> (value, month, sector).
ORDERS = {1: ("10", 1, "geral"), 2: ("20.5", 1, "empanados"), 3: ("300", 7, "geral")}


def form_files() -> list[dict]:
    """Build one form file per order."""
    return [
        landing_file(
            f"OSMMQEQ{number}F2.xlsx", form(number, (1, "EIXO", value, value)), month
        )
        for number, (value, month, _) in ORDERS.items()
    ]


def sheet_rows() -> list[dict]:
    """Build one row per order, valid for the annual, classified and legacy sheets."""
    return [
        sheet_row(number, value, month, sector=sector)
        for number, (value, month, sector) in ORDERS.items()
    ]


def write_tree(root: Path, files: list[dict]) -> None:
    """Write the rows of a file table as a directory tree under `root`."""
    for row in files:
        path = root / row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["file_bytes"])


def write_plant(root: Path) -> None:
    """Write a data directory in the plant's layout: a tree of forms, the classified workbook and the legacy table."""
    rows = [[row[name] for name in CLASSIFIED_HEADERS] for row in sheet_rows()]
    classified_workbook = workbook(
        {"OS_2022": table_cells([list(CLASSIFIED_HEADERS.values()), *rows])}
    )
    write_tree(
        root, [*form_files(), file_row("classified_sheet.xlsx", classified_workbook)]
    )
    write_table(root, "legacy_sheet", sheet_rows())
