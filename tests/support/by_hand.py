"""Pure-Python reference implementation of the workbook jobs: one file at a time, sharing no logic with the library."""

import io
import re
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from xml.dom import minidom

from millwright.model import ANNUAL_COLUMNS, MONTH_NAMES
from tests.support.tables import read_stored_rows

ORDER_CODE_PATTERN = re.compile(r"OSM\.MQ/EQ-([0-9]+)F2", re.IGNORECASE)
HEADER_CELLS = {
    "provider": "A19",
    "order_type": "A24",
    "control_number": "A26",
    "defect_text": "C19",
    "asset_label": "F19",
    "site": "H19",
    "service_text": "A31",
}
MAPPED_CELLS = {
    "H2",
    *HEADER_CELLS.values(),
    *(f"{letter}{row}" for letter in "ABHJ" for row in range(36, 61)),
}
HALF_CENT = Decimal("0.005")


def parse_amount(text: str | None) -> Decimal | None:
    """Parse cell text as a decimal with six places, or return None if it is invalid or out of range."""
    text = (text or "").strip().replace(",", ".")
    if (
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        and abs(Decimal(text)) < 10**12
    ):
        return Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return None


def open_workbook(content: bytes | None) -> tuple[dict[str, dict], str] | None:
    """Return each tab's non-empty cells as address -> (text, is_numeric) and the active tab, or None if unreadable."""

    def find_elements(node, tag):
        return node.getElementsByTagName(tag)

    def extract_text(node, tag):
        elements = [
            element
            for element in find_elements(node, tag)
            if element.parentNode.tagName != "rPh"
        ]
        return "".join(
            child.data for element in elements for child in element.childNodes
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: minidom.parseString(archive.read(name))
            for name in archive.namelist()
            if name[:3] == "xl/"
        }
        workbook_xml = parts["xl/workbook.xml"]
        rels_xml = parts["xl/_rels/workbook.xml.rels"]
    except Exception:
        return None
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements(rels_xml, "Relationship")
    }
    shared_strings = [
        extract_text(item, "t")
        for item in find_elements(parts.get("xl/sharedStrings.xml", workbook_xml), "si")
    ]
    tabs = {}
    for sheet in find_elements(workbook_xml, "sheet"):
        cells = tabs[sheet.getAttribute("name")] = {}
        for cell in find_elements(
            parts["xl/" + targets[sheet.getAttribute("r:id")]], "c"
        ):
            cell_type = cell.getAttribute("t")
            text = extract_text(cell, "v") + extract_text(cell, "t")
            if text := shared_strings[int(text)] if cell_type == "s" else text:
                cells[cell.getAttribute("r")] = (text, cell_type in ("", "n"))
    return (
        tabs,
        list(tabs)[
            int(
                find_elements(workbook_xml, "workbookView")[0].getAttribute("activeTab")
            )
        ],
    )


def split_address(address: str) -> tuple[int, str]:
    """Split a cell address into its row number and column letters."""
    letters = address.rstrip("0123456789")
    return int(address[len(letters) :]), letters


@dataclass
class Workbook:
    """A parsed workbook from a monthly landing folder, with its validation results."""

    path: str
    modified_at: object
    month: int
    is_form: bool = False
    cells: dict = field(default_factory=dict)
    order_id: str | None = None
    items: list = field(default_factory=list)
    errors: list = field(default_factory=list)
    findings: list = field(default_factory=list)

    @property
    def accepted(self) -> bool:
        return self.is_form and not self.errors

    def text(self, address: str) -> str | None:
        return self.cells.get(address, (None,))[0]

    def as_order(self) -> dict:
        parts, quantity, price = (
            self.items[0][1:4] if len(self.items) == 1 else (None, None, None)
        )
        if len(self.items) > 1:
            parts = " | ".join(
                name or f"ITEM LINHA {row_no}" for row_no, name, *_ in self.items
            )
        total = sum((item[4] for item in self.items), Decimal("0.000000"))
        values = [
            MONTH_NAMES[self.month - 1],
            self.order_id,
            *map(self.text, HEADER_CELLS.values()),
        ]
        return dict(
            zip(ANNUAL_COLUMNS, [*values, parts, quantity, price, total], strict=True)
        )


@cache
def monthly_workbooks(data_dir: str, table: str = "lake_files") -> list[Workbook]:
    """Return all workbooks in the lake's monthly landing folders, sorted by path."""
    workbooks = []
    for row in sorted(
        read_stored_rows(data_dir, table), key=lambda row: row["file_path"]
    ):
        if path_match := re.fullmatch(
            r"datalake/00_landing/(0[1-9]|1[012])[^/]*/.*\.(?i:xls[xm])",
            row["file_path"],
        ):
            workbooks.append(
                workbook := Workbook(
                    row["file_path"], row["modified_at"], int(path_match[1])
                )
            )
            if not workbook.path.split("/")[-1].startswith("~$"):
                _validate_workbook(workbook, row["file_bytes"])
    return workbooks


def accepted_forms(data_dir: str) -> list[Workbook]:
    """Return the forms that have no validation errors."""
    return [workbook for workbook in monthly_workbooks(data_dir) if workbook.accepted]


def _validate_workbook(workbook: Workbook, content: bytes | None) -> None:
    workbook.is_form = zipfile.is_zipfile(io.BytesIO(content or b""))
    parsed = open_workbook(content)
    workbook.cells = parsed[0].get("OSM", {}) if parsed else {}
    code_match = ORDER_CODE_PATTERN.search(workbook.text("H2") or "")
    if not code_match:
        workbook.errors.append(
            (
                (
                    "no_workbook"
                    if not parsed
                    else "bad_id" if "OSM" in parsed[0] else "no_sheet"
                ),
                None,
            )
        )
        workbook.findings.append(
            ("unreadable" if workbook.is_form else "invalid_file", None)
        )
        return
    workbook.order_id = code_match[0].upper()
    for row_no in range(36, 61):
        _validate_row(workbook, row_no)
    if not workbook.items:
        workbook.errors.append(("no_items", None))
        workbook.findings.append(("no_items", None))
    filename_match = re.search(
        "OSMMQEQ([0-9]+)F2", workbook.path.split("/")[-1], re.IGNORECASE
    )
    if filename_match and filename_match[1] != code_match[1]:
        workbook.findings.append(("name_mismatch", None))


def _validate_row(workbook: Workbook, row_no: int) -> None:
    quantity, price, total = cells = [
        workbook.cells.get(f"{letter}{row_no}", ("", False)) for letter in "AHJ"
    ]
    if not total[0] or (total[1] and float(total[0]) == 0):
        if price[0] or quantity[1]:
            workbook.findings.append(("no_total", row_no))
        return
    amounts = [parse_amount(text) for text, _ in cells]
    if None in amounts:
        workbook.errors.append(
            (
                (
                    "invalid_number"
                    if cells[amounts.index(None)][0].strip()
                    else "missing_number"
                ),
                row_no,
            )
        )
        workbook.findings.append(("bad_number", row_no))
        return
    workbook.items.append((row_no, workbook.text(f"B{row_no}"), *amounts))
    if abs(amounts[0] * amounts[1] - amounts[2]) > HALF_CENT:
        workbook.errors.append(("arithmetic", row_no))
        workbook.findings.append(("arithmetic", row_no))


def sheet_findings(
    workbooks: list[Workbook], sheet_rows: list[dict]
) -> Iterator[tuple]:
    """Reconcile an annual sheet with the forms and yield the findings."""
    forms_by_order = defaultdict(list)
    sheet_counts = Counter()
    for workbook in workbooks:
        if workbook.order_id:
            forms_by_order[workbook.order_id].append(workbook)
    for row in sheet_rows:
        key = (row["order_id"] or "").strip().upper()
        if not ORDER_CODE_PATTERN.fullmatch(key):
            is_blank = all(row[column] is None for column in ANNUAL_COLUMNS)
            yield "blank_row" if is_blank else "bad_id", None, row[
                "row_no"
            ], None, None, None
            continue
        sheet_counts[key] += 1
        if key not in forms_by_order:
            yield "no_form", key, row["row_no"], None, None, None
            continue
        for column, expected in forms_by_order[key][-1].as_order().items():
            if not _field_matches(column, expected, row[column]):
                yield "field_differs", key, row["row_no"], column, (
                    None if expected is None else str(expected)
                ), row[column]
    for key in forms_by_order.keys() | sheet_counts.keys():
        rules = {
            "not_in_sheet": not sheet_counts[key],
            "repeated_in_forms": len(forms_by_order.get(key, ())) > 1,
            "repeated_in_sheet": sheet_counts[key] > 1,
        }
        yield from (
            (rule, key, None, None, None, None)
            for rule, is_violated in rules.items()
            if is_violated
        )


def _field_matches(column: str, expected: object, actual: str | None) -> bool:
    if column not in ("quantity", "unit_price", "total_value"):
        return (expected or "").casefold().split() == (actual or "").casefold().split()
    if expected is None or parse_amount(actual) is None:
        return expected is None and not actual
    return abs(expected - parse_amount(actual)) <= HALF_CENT
