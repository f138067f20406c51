"""Check that queries with no SQL equivalent exactly match their Python reference implementations."""

import io
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from millwright.model import (
    ANNUAL_COLUMNS,
    CLASSIFIED_HEADERS,
    GOLD_LAYER,
    MONTH_NAMES,
    SECTORS,
    SILVER_LAYER,
)
from millwright.queries import catalog
from millwright.queries.ingestion import INVENTORY_LANDING_SQL
from millwright.queries.quality import PUBLISH_SILVER_SQL, VALIDATE_CLASSIFICATION_SQL
from millwright.sources.tables import SCHEMAS
from tests.support import by_hand
from tests.support.ahead import started_ahead
from tests.support.by_hand import accepted_forms, monthly_workbooks
from tests.support.compare import assert_rows, connect
from tests.support.tables import arrow_table, sha256, read_stored_rows

EXPECTED = {}


def expected(rows):
    EXPECTED[rows.__name__] = rows
    return rows


@expected
def read_form_cells(data_dir):
    for book in monthly_workbooks(data_dir):
        for address in book.cells.keys() & by_hand.MAPPED_CELLS:
            yield book.path, *by_hand.split_address(address), *book.cells[address]


@expected
def rebuild_annual(data_dir):
    return [
        (book.path, *book.as_order().values(), len(book.items))
        for book in accepted_forms(data_dir)
    ]


@expected
def refresh_annual(data_dir):
    snapshots = (
        monthly_workbooks(data_dir, table) for table in ("replica_files", "lake_files")
    )
    old_forms, new_forms = (
        {book.path: book for book in books if book.is_form} for books in snapshots
    )
    old_bytes, new_bytes = (
        {
            row["file_path"]: row["file_bytes"]
            for row in read_stored_rows(data_dir, table)
            if row["file_path"] in forms
        }
        for table, forms in (("replica_files", old_forms), ("lake_files", new_forms))
    )
    seen_contents = set(old_bytes.values())
    for path in old_forms.keys() | new_forms.keys():
        before, after = (
            book.as_order() if book and book.accepted else {}
            for book in (old_forms.get(path), new_forms.get(path))
        )
        if path not in new_forms:
            yield path, "removed", None, before.get("total_value"), *[None] * 5
            continue
        change_type = (
            "added"
            if path not in old_forms
            else "unchanged" if old_bytes[path] == new_bytes[path] else "changed"
        )
        order_fields = after and (
            after["order_id"],
            after["month_name"],
            len(new_forms[path].items),
            after["total_value"],
            None,
        )
        outcome = order_fields or (*[None] * 4, new_forms[path].errors[0][0])
        yield path, change_type, new_bytes[path] in seen_contents, before.get(
            "total_value"
        ), *outcome


@expected
def form_item_lineage(data_dir):
    return [
        (book.path, row, book.order_id, *rest)
        for book in accepted_forms(data_dir)
        for row, *rest in book.items
    ]


@expected
def quarantine_forms(data_dir):
    return [
        (book.path, *book.errors[0])
        for book in monthly_workbooks(data_dir)
        if book.is_form and book.errors
    ]


@expected
def audit_form_items(data_dir):
    return [
        (book.path, *finding)
        for book in monthly_workbooks(data_dir)
        for finding in book.findings
    ]


@expected
def extraction_summary(data_dir):
    id_counts = Counter(book.order_id for book in accepted_forms(data_dir))
    for month in range(1, 13):
        books = [book for book in monthly_workbooks(data_dir) if book.month == month]
        form_count, accepted = sum(book.is_form for book in books), [
            book for book in books if book.accepted
        ]
        items = [item for book in accepted for item in book.items]
        multi_item_count = sum(len(book.items) > 1 for book in accepted)
        duplicate_count = sum(id_counts[book.order_id] > 1 for book in accepted)
        counts = (
            len(books) - form_count,
            form_count - len(accepted),
            len(accepted),
            multi_item_count,
            duplicate_count,
            len(items),
        )
        yield month, *counts, sum(item[4] for item in items)


@expected
def reconcile_source(data_dir):
    return by_hand.sheet_findings(
        monthly_workbooks(data_dir), read_stored_rows(data_dir, "annual_sheet")
    )


@expected
def reconcile_monthly_counts(data_dir):
    sheet = read_stored_rows(data_dir, "annual_sheet")
    form_counts = Counter(
        book.month for book in monthly_workbooks(data_dir) if book.order_id
    )
    valid_id_rows = [
        row
        for row in sheet
        if by_hand.ORDER_CODE_PATTERN.fullmatch((row["order_id"] or "").strip())
    ]
    row_counts = Counter((row["month_name"] or "").upper() for row in valid_id_rows)
    counts = [
        (month, form_counts[month], row_counts[name])
        for month, name in enumerate(MONTH_NAMES, 1)
    ]
    return [
        (*row, row[1] - row[2])
        for row in [*counts, (0, form_counts.total(), len(sheet))]
    ]


@expected
def stream_form_upsert(data_dir):
    versions = defaultdict(list)
    for book in accepted_forms(data_dir):
        versions[book.order_id].append(book)
    for order_id, books in versions.items():
        book = max(books, key=lambda book: (book.modified_at, book.path))
        order = book.as_order()
        text_fields = order["month_name"], order["order_type"], order["asset_label"]
        yield order_id, book.path, book.modified_at, *text_fields, len(
            book.items
        ), order["total_value"], len(books)


@expected
def forms_to_gold_run(data_dir):
    sectors_by_order = defaultdict(list)
    groups = defaultdict(list)
    for row in read_stored_rows(data_dir, "classified_sheet"):
        sectors_by_order[row["order_id"]].append((row["sector"] or "").strip())
    id_counts = Counter(book.order_id for book in accepted_forms(data_dir))
    for book in accepted_forms(data_dir):
        order = book.as_order()
        sectors = sectors_by_order[book.order_id]
        scaled_values = [
            (order["quantity"] or 0) * 1000,
            (order["unit_price"] or 0) * 100,
            order["total_value"] * 100,
        ]
        if (
            id_counts[book.order_id] == len(sectors) == 1
            and sectors[0] in SECTORS
            and all(n % 1 == 0 for n in scaled_values)
        ):
            order_type = (order["order_type"] or "").strip() or None
            groups[
                2022, book.month, order["month_name"], order_type, sectors[0]
            ].append(order["total_value"])
    return [(*keys, len(values), sum(values)) for keys, values in groups.items()]


@expected
def forms_to_silver_run(data_dir):
    books = monthly_workbooks(data_dir)
    accepted = accepted_forms(data_dir)

    def format_cell(value):
        return f"{value.normalize():f}" if isinstance(value, Decimal) else value

    sheet = [
        {"row_no": row_no}
        | {name: format_cell(value) for name, value in book.as_order().items()}
        for row_no, book in enumerate(accepted, 2)
    ]
    with connect(data_dir) as connection:
        connection.register("rebuilt", arrow_table(sheet, SCHEMAS["annual_sheet"]))
        connection.execute(
            "CREATE OR REPLACE TEMP VIEW annual_sheet AS SELECT * FROM rebuilt"
        )
        (
            [(valid_count, uncoded_count)],
            [(finding_count,)],
            [(row_count, error_count)],
        ) = (
            connection.sql(statement).fetchall()
            for statement in (
                f"SELECT sum(valid_files), sum(uncoded_files) FROM ({INVENTORY_LANDING_SQL})",
                f"SELECT count(*) FROM ({VALIDATE_CLASSIFICATION_SQL})",
                f"SELECT count(*), count(error) FROM ({PUBLISH_SILVER_SQL})",
            )
        )
    legacy_rows = read_stored_rows(data_dir, "legacy_sheet")
    legacy_count = sum(
        any((row[name] or "").strip() for name in ANNUAL_COLUMNS) for row in legacy_rows
    )
    id_counts = Counter(book.order_id for book in accepted)
    ambiguous_count = sum(
        len(book.items) > 1 or id_counts[book.order_id] > 1 for book in accepted
    )
    stages = {
        "AB00": (valid_count, uncoded_count + (valid_count != legacy_count)),
        "AB01": (len(accepted), len(quarantine_forms(data_dir)) + ambiguous_count),
        "AB02": (
            len(accepted),
            len(list(by_hand.sheet_findings(books, sheet)))
            + len(audit_form_items(data_dir)),
        ),
        "AB03": (row_count, finding_count),
        "AB04": (row_count - error_count, error_count + bool(finding_count)),
    }
    for attempt in (1, 2):
        for stage, (count, problem_count) in stages.items():
            yield attempt, stage, (
                "REPROVADO" if problem_count else "APROVADO"
            ), count, problem_count, attempt == 2


def _read_stored_sheets(data_dir, folder):
    """Yield each workbook's path, sheet names, and active sheet header and rows (row number -> column index -> text)."""
    for file in read_stored_rows(data_dir, "lake_files"):
        if re.fullmatch(rf"{folder}/(.*/)?(?!~\$)[^/]*\.(?i:xlsx)", file["file_path"]):
            sheets, active_sheet = by_hand.open_workbook(file["file_bytes"]) or (
                {},
                None,
            )
            rows = defaultdict(dict)
            for address, (text, _) in sheets.get(active_sheet, {}).items():
                row_no, column_letter = by_hand.split_address(address)
                rows[row_no][ord(column_letter) - 65] = text
            header = rows.pop(1, {})
            yield file["file_path"], list(sheets), [
                header.get(i) for i in range(max(header, default=-1) + 1)
            ], rows


@expected
def read_sheet_tables(data_dir):
    for path, _, header, rows in _read_stored_sheets(data_dir, "quality"):
        header_keys = [
            re.sub("^mes$", "mês", (text or "").strip().casefold()) for text in header
        ]
        column_indices = [
            header_keys.index(name) if name in header_keys else None
            for name in CLASSIFIED_HEADERS.values()
        ]
        yield from (
            (path, row_no, *map(cells.get, column_indices))
            for row_no, cells in rows.items()
        )


@expected
def check_header_contract(data_dir):
    classified_header = list(CLASSIFIED_HEADERS.values())
    annual_header = classified_header[:7] + classified_header[8:]
    for path, sheet_names, header, rows in _read_stored_sheets(
        data_dir, "quality/AB0[12]"
    ):
        is_classified = path.startswith("quality/AB02/")
        adds_only_sector = (
            header.count("setor") == 1
            and [text for text in header if text != "setor"] == annual_header
        )
        header_checks = (
            (header == classified_header, adds_only_sector)
            if is_classified
            else (header == annual_header, None)
        )
        wide_row_count = sum(max(cells) >= len(header) for cells in rows.values())
        yield (
            (
                path,
                True,
                sheet_names == ["OS_2022"],
                *header_checks,
                len(rows),
                wide_row_count,
            )
            if sheet_names
            else (path, False, *[None] * 5)
        )


def _read_valid_snapshots(data_dir, layer):
    """Return the evidence and rows of each run whose `layer` file is approved and has a valid checksum and columns."""
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_stored_rows(data_dir, "lake_files")
    }
    snapshots = {}
    for row in read_stored_rows(data_dir, "run_evidence"):
        run_id = row["run_id"]
        path = layer.location(row["run_id"])
        try:
            body, table = (
                json.loads(row["body_json"]),
                pq.ParquetFile(io.BytesIO(files[path])).read(),
            )
            recorded_metadata = (
                row["stage"],
                body["status"],
                body["run_id"],
                body["parquet"],
                body["sha256_parquet"],
            )
        except (KeyError, TypeError, ValueError, OSError):
            continue
        metadata_matches = recorded_metadata == (
            layer.stage,
            "APROVADO",
            run_id,
            path,
            sha256(files[path]),
        )
        if metadata_matches and table.column_names == list(layer.stored_types):
            snapshots[run_id] = body, table.to_pylist()
    return snapshots


@expected
def read_approved_snapshots(data_dir):
    return [
        (run_id, *row.values())
        for run_id, (_, rows) in _read_valid_snapshots(data_dir, SILVER_LAYER).items()
        for row in rows
    ]


@expected
def check_control_totals(data_dir):
    def parse_total(value):
        number = by_hand.parse_amount(str(value))
        return (
            None if number is None else number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        )

    for run_id, (body, rows) in _read_valid_snapshots(data_dir, SILVER_LAYER).items():
        totals = [
            ("rows", None, body.get("linhas"), len(rows)),
            (
                "distinct_ids",
                None,
                body.get("os_distintas"),
                len({row["formulario_os"] for row in rows} - {None}),
            ),
            (
                "total_value",
                None,
                body.get("custo_total_brl"),
                sum(row["valor_total_brl"] for row in rows),
            ),
        ]
        for measure, field, column in (
            ("sector", "cardinalidade_setor", "setor"),
            ("month", "linhas_por_mes", "mes"),
        ):
            recorded_counts = body[field] if isinstance(body.get(field), dict) else {}
            actual_counts = Counter(
                row[column] for row in rows if row[column] is not None
            )
            totals += [
                (measure, key, recorded_counts.get(key), actual_counts.get(key))
                for key in recorded_counts.keys() | actual_counts.keys()
            ]
        matches = [
            actual is not None and parse_total(recorded) == actual
            for *_, recorded, actual in totals
        ]
        for (measure, member, recorded, actual), is_match in zip(
            totals, matches, strict=True
        ):
            yield run_id, measure, member, parse_total(recorded), actual, is_match, all(
                matches
            )


@expected
def recompute_gold_snapshots(data_dir):
    silver = _read_valid_snapshots(data_dir, SILVER_LAYER)
    gold = _read_valid_snapshots(data_dir, GOLD_LAYER)
    for run_id in silver.keys() & gold.keys():
        groups = defaultdict(list)
        for row in silver[run_id][1]:
            groups[
                row["ano"], row["mes_numero"], row["mes"], row["tipo"], row["setor"]
            ].append(row["valor_total_brl"])
        computed = {
            (*keys, len(values), sum(values)) for keys, values in groups.items()
        }
        stored = {tuple(row.values()) for row in gold[run_id][1]}
        mismatch_count = len({row[:5] for row in computed ^ stored})
        sums = [
            sum(row[i] for row in aggregates)
            for aggregates in (computed, stored)
            for i in (5, 6)
        ]
        yield run_id, *sums, mismatch_count, not mismatch_count


@pytest.fixture(scope="module")
def results(request, dataset):
    with started_ahead(
        request, lambda name: catalog()[name](*dataset).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_reference_implementation(results, dataset, name):
    expected_rows = list(EXPECTED[name](dataset[1]))
    assert expected_rows
    assert_rows(results[name].result(), expected_rows)
