"""Builders for test workbooks. A `str` cell is stored as text, and any other value as a number."""

import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """A cell given as the raw XML that follows its address attribute, such as `t="e"><v>#REF!</v>`."""


def build_zip(parts: Mapping[str, str]) -> bytes:
    """Build a ZIP archive from a mapping of file names to text. The output bytes are deterministic."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def workbook_parts(
    tabs: Mapping[str, Mapping[str, object]], active: int = 0
) -> dict[str, str]:
    """Build the XML parts of a workbook. Sheet files are numbered in reverse tab order."""
    shared_strings = []
    parts = {}
    sheets = []
    relationships = []
    for position, (name, cells) in enumerate(tabs.items(), 1):
        target = f"worksheets/sheet{len(tabs) + 1 - position}.xml"
        parts[f"xl/{target}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{_rows(cells, shared_strings)}</sheetData></worksheet>'
        )
        sheets.append(
            f'<sheet name={quoteattr(name)} sheetId="{position}" r:id="rId{position}"/>'
        )
        relationships.append(
            f'<Relationship Id="rId{position}" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="{target}"/>'
        )
    relationships.append(
        f'<Relationship Id="rId0" Type="{_DOCUMENT_RELS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    )
    shared_strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    return parts | {
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><bookViews><workbookView activeTab="{active}"/>'
            f"</bookViews><sheets>{''.join(sheets)}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }


def workbook(tabs: Mapping[str, Mapping[str, object]], active: int = 0) -> bytes:
    """Build a workbook from cell values keyed by tab name and address."""
    return build_zip(workbook_parts(tabs, active))


def form(
    order_number: object, *items: Sequence[object], tab: str = "OSM", **cells: object
) -> bytes:
    """Build a form with (quantity, description, price, total) items starting at row 36. `cells` override by address."""
    header = {
        "H2": f"Nº OSM.MQ/EQ-{order_number}F2",
        "A19": "OFICINA",
        "F19": "ESTEIRA",
        "H19": "F2",
        "A24": "MANUTENÇÃO",
    }
    item_cells = {
        f"{letter}{row_no}": value
        for row_no, item in enumerate(items, 36)
        for letter, value in zip("ABHJ", item, strict=True)
    }
    return workbook(
        {"CAPA": {"H2": "OSM.MQ/EQ-0F2"}, tab: header | item_cells | {"J61": 1} | cells}
    )


def table_cells(rows: Sequence[Sequence[object]]) -> dict[str, object]:
    """Convert rows to a mapping of cell addresses to values, starting at A1."""
    return {
        f"{chr(65 + i)}{row_no}": value
        for row_no, row in enumerate(rows, 1)
        for i, value in enumerate(row)
    }


def _rows(cells: Mapping[str, object], shared_strings: list[str]) -> str:
    rows = defaultdict(list)
    for address, value in cells.items():
        letters, row_no = re.fullmatch(r"([A-Z]+)(\d+)", address).groups()
        if isinstance(value, RawCell):
            body = value
        elif isinstance(value, str):
            shared_strings.append(value)
            body = f't="s"><v>{len(shared_strings) - 1}</v>'
        else:
            body = ">" if value is None else f"><v>{value}</v>"
        rows[int(row_no)].append(
            (len(letters), letters, f'<c r="{address}" {body}</c>')
        )
    return "".join(
        f'<row r="{row_no}">{"".join(xml for *_, xml in sorted(row))}</row>'
        for row_no, row in sorted(rows.items())
    )
