"""A small synthetic dataset covering every input table, with far more data quality issues than real data.

It includes nulls in every nullable column, ties, negative totals, deliberately corrupted files and JSON, and in
most tables a skewed key that accounts for a third of the rows.
"""

import json
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from millwright.model import (
    ANNUAL_COLUMNS,
    CLASSIFIED_HEADERS,
    GOLD_KEYS,
    GOLD_LAYER,
    MONTH_NAMES,
    SECTORS,
    SILVER_LAYER,
    SOURCE_STAGES,
)
from tests.support.archives import edge_case_archives
from tests.support.tables import (
    NOON,
    code,
    file_row,
    landing_file,
    order,
    record,
    sha256,
    snapshot_bytes,
    write_table,
)
from tests.support.workbooks import RawCell, form, table_cells, workbook, build_zip

_HOT_LABEL = "CALDEIRA"
_LABELS = [
    None,
    "",
    "ESTEIRA 1",
    "Esteira  1",
    "ESTEIRA 2",
    "ESTERA 1",
    "FÔRNO",
    "forno\xa0",
    "FORNOS",
    "Z" * 201,
]
_LABELS += [f"MOTOR {number}" for number in range(30)]
_TYPES = ["MANUTENÇÃO"] * 6 + [
    "DESENVOLVIMENTO",
    "ADEQUAÇÃO",
    "Manutenção",
    "MANUTENC\u0327A\u0303O",
    " ",
    None,
]
_NUMBERS = [
    "1",
    "2,5",
    " 3 ",
    "0.125",
    "-0.135",
    "1.005",
    "1.500",
    "1e2",
    "+.5",
    "7.",
    "1E-7",
    "999999999999.99",
]
_NUMBERS += [
    "1e12",
    "1.234,56",
    "R$ 5",
    "NaN",
    "Infinity",
    "1d",
    "٣",
    "--1",
    "",
    "\xa0",
    None,
]
_TEXTS = [
    None,
    "",
    " ",
    "troca do eixo",
    "TROCA  DO\tEIXO\n",
    "TROCA DO ÊIXO",
    " SOLDA",
    "x" * 1001,
]
_STATUSES = ["APROVADO", "REPROVADO"]


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Generate every edge-case input table and write it to `folder`."""
    rng = Random(seed)
    orders = _generate_orders(rng)
    past_run_files, evidence = _generate_past_runs(rng)
    lake_files = (
        _generate_landing_files(rng) + _generate_stored_sheets() + past_run_files
    )
    annual_rows = _generate_sheet(rng)
    tables = {
        "work_orders": orders,
        "order_tags": _generate_tags(rng),
        "label_aliases": _generate_aliases(rng),
        "annual_sheet": annual_rows,
        "classified_sheet": _generate_classified_sheet(rng, annual_rows),
        "legacy_sheet": _generate_sheet(rng),
        "lake_files": lake_files,
        "replica_files": _generate_replica(rng, lake_files),
        "run_evidence": evidence,
        **_generate_warehouse(rng, orders),
        **edge_case_archives(rng),
    }
    for name, rows in tables.items():
        write_table(folder, name, rng.sample(rows, len(rows)))


def _generate_orders(rng: Random) -> list[dict]:
    orders = []
    for number in range(400):
        value = rng.choice(
            [
                "0",
                "-250.50",
                "0.01",
                "1.00",
                "1.01",
                "10",
                "10",
                "99999.99",
                rng.randrange(500),
            ]
        )
        row = order(
            number,
            value,
            rng.randint(1, 12),
            order_year=rng.choice([2021, 2022, 2022, 2022]),
            sector=rng.choice([*SECTORS, "Geral"]),
            provider=rng.choice(
                ["A", "B", "b", "C", "D", "É", "\U0001f527", "Ａ", None]
            ),
            order_type=rng.choice(_TYPES),
            asset_label=_HOT_LABEL if number % 3 == 0 else rng.choice(_LABELS),
            control_number=rng.choice([None, "", "1", "2"]),
            service_text=rng.choice(_TEXTS),
            parts_text=rng.choice(
                [None, "", "eixo; EIXO ,mola", "1,5 M | CABO", ";;", "\tMOLA\xa0"]
            ),
        )
        overrides = [
            {"order_month": 13},
            {"order_month": 0},
            {"month_name": "marco"},
            {"quantity": None},
            {"quantity": None, "unit_price": None},
            {"quantity": "-1"},
            {"quantity": "0.5", "unit_price": "0.25", "total_value": "0.12"},
            {"quantity": "0.5", "unit_price": "0.25", "total_value": "0.13"},
            {"order_id": code(number).lower()},
            {"site": None},
        ]
        orders.append(
            row | (overrides[number // 10 % len(overrides)] if number % 10 == 0 else {})
        )
    return [
        *orders,
        order(999, sector="sem manutenção", order_type=None, order_year=2020),
    ]


def _generate_tags(rng: Random) -> list[dict]:
    values_by_kind = {
        "case": ["CALDEIRA", "caldeira", "GÔNDOLAS", "SEM_VINCULO_DOCUMENTADO"],
        "nature": [
            "CORRETIVA_CONFIRMADA",
            "PREVENTIVA_CONFIRMADA",
            "PREVENTIVA_PROVAVEL_NAO_CONFIRMADA",
            "?",
        ],
        "merge": [code(number) for number in range(40, 60)],
        "Case": ["IGNORED"],
    }
    tags = []
    for number in range(300):
        kind = rng.choice(list(values_by_kind))
        order_id = code(
            5 if number % 3 == 0 else rng.randrange(100 if kind == "merge" else 420)
        )
        tag = {
            "tag_kind": kind,
            "tag_value": rng.choice(values_by_kind[kind]),
            "tag_rank": rng.randint(-1, 1),
        }
        tags.append({"order_id": order_id} | tag)
    return tags


def _generate_aliases(rng: Random) -> list[dict]:
    edges = [(f"chain {step}", f"chain {step + 1}") for step in range(20)]
    edges += [(f"ring {step}", f"ring {(step + 1) % 4}") for step in range(4)] + [
        ("spur", "ring 0"),
        ("self", "self"),
    ]
    edges += [(f"spoke {number}", "chain 9") for number in range(40)]
    rows = [
        {
            "asset_label": a,
            "standard_label": b,
            "map_version": 1,
            "review_status": "APROVADO",
        }
        for a, b in edges
    ]
    for _ in range(60):
        rows.append(
            {
                "asset_label": rng.choice(_LABELS[1:20]),
                "standard_label": rng.choice(_LABELS),
                "map_version": rng.choice([-(2**31), 1, 2]),
                "review_status": rng.choice(
                    ["APROVADO", "APROVADO", "aprovado", "PENDENTE", None]
                ),
            }
        )
    return rows + rows[:5]


def _generate_sheet(rng: Random) -> list[dict]:
    rows = []
    for number in range(150):
        row = order(
            1 if number >= 100 else number,
            "10",
            number % 12 + 1,
            service_text=rng.choice(_TEXTS),
        )
        overrides = [
            {
                "order_id": rng.choice(
                    [None, "", " ", "?", f" {code(number)}", code(number).lower()]
                )
            },
            {
                "order_id": rng.choice(
                    [f"nº {code(number)}", code(number + 1), code(number + 500)]
                )
            },
            {
                "month_name": rng.choice(
                    [None, "janeiro", " MARÇO", "MARCO", "JANEIRO,FEVEREIRO"]
                )
            },
            {
                rng.choice(["quantity", "unit_price", "total_value"]): _NUMBERS[
                    number % len(_NUMBERS)
                ]
            },
            {"total_value": rng.choice(["10.005", "10,006", "9.995", "10.00"])},
            {"order_type": rng.choice(_TYPES), "asset_label": " esteira"},
            dict.fromkeys(ANNUAL_COLUMNS, rng.choice([None, " "])),
        ]
        rows.append(row | {"row_no": 2 * number + 2} | rng.choice(overrides + [{}] * 7))
    return rows + [
        order(700 + i, row_no=900 + i, total_value=text)
        for i, text in enumerate(_NUMBERS)
    ]


def _generate_classified_sheet(rng: Random, annual_rows: list[dict]) -> list[dict]:
    sectors = [
        *SECTORS * 5,
        " geral\t",
        "PÃO DE QUEIJO",
        "pão  de queijo",
        "outro",
        "",
        None,
    ]
    overrides = [{}] * 9 + [
        {"site": "F2 "},
        {"defect_text": ""},
        {"provider": None, "quantity": "1.0"},
    ]
    rows = [
        row | {"sector": rng.choice(sectors)} | rng.choice(overrides)
        for row in annual_rows
        if rng.random() < 0.9
    ]
    duplicates = [row | {"row_no": row["row_no"] + 1001} for row in rows[:8]]
    return [*rows, *duplicates, order(888, row_no=5000, quantity=None)]


def _generate_landing_files(rng: Random) -> list[dict]:
    error_cell, uncached_formula = RawCell('t="e"><f>A1/0</f><v>#DIV/0!</v>'), RawCell(
        "><f>A36*H36</f>"
    )
    rich_text = RawCell(
        't="inlineStr"><is><r><t>EI</t></r><r><t xml:space="preserve">XO &amp; </t></r><rPh><t>x</t></rPh></is>'
    )
    valid_items = [(1, "EIXO", 10, 10)] * 6 + [
        ("2,5", rich_text, " 4 ", "10"),
        (3, None, 0.1, 0.30000000000000004),
    ]
    valid_items += [
        (0.5, "MOLA", 0.25, 0.13),
        (0, "BRINDE", 5, "0"),
        (0.0001, "PÓ", 100, 0.01),
        (-1, " ", 5, -5),
    ]
    unpriced_items = [
        (None, None, None, 0),
        ("OBS", "nota", None, None),
        (2, None, None, uncached_formula),
        (None, None, 5, 0.0),
    ]
    invalid_items = [
        (1, "X", 10, 10.006),
        (None, "X", 10, 10),
        (" ", "X", "dez", 10),
        (1, "X", "1.234,56", 5),
    ]
    invalid_items += [(1, "X", 10, error_cell), (1, "X", 1e12, 1e12)]
    files = []
    for number in range(150):
        order_number = 1 if number >= 100 else number
        items = rng.choices(
            valid_items * 4 + unpriced_items * 2 + invalid_items,
            k=rng.choice([1, 1, 1, 1, 2, 3]),
        )
        header = rng.choice(
            [{}] * 8
            + [
                {"A24": " ", "A26": 17},
                {"A24": None},
                {"H2": f"osm.mq/eq-0{order_number}f2"},
            ]
        )
        name_template = rng.choice(
            ["OSMMQEQ{}F2.xlsx"] * 5
            + ["osmmqeq-0{} f02.XLSM", "_OSMMQEQ0{}F2.xlsx", ".{}.xlsx"]
        )
        modified_at = NOON + timedelta(
            days=rng.choice([0, 16, 200, 400]), hours=rng.choice([0, 12, 13])
        )
        content = form(order_number, *items, **header)
        files.append(
            landing_file(
                f"{number}/{name_template.format(order_number)}",
                content,
                number % 11 + 1,
                modified_at,
            )
        )
    valid_form = form(500, valid_items[0])
    edge_case_files = {
        "~$OSMMQEQ1F2.xlsx": valid_form,
        "empty.xlsx": b"",
        "unreadable.xlsx": None,
        "cut.xlsx": valid_form[:-1],
        "plain.xlsm": b"not a workbook",
        "archive.xlsx": build_zip({"note.txt": "x"}),
        "torn.xlsx": build_zip({"xl/workbook.xml": "<workbook"}),
        "lower.xlsx": form(501, valid_items[0], tab="osm"),
        "nameless.xlsx": form(502, invalid_items[0], H2="sem código"),
        "itemless.xlsx": form(503),
        "full.xlsx": form(504, *[valid_items[0]] * 25),
        "OSMMQEQ500F2.xlsx.bak": valid_form,
    }
    misplaced_paths = [
        "OSMMQEQ500F2.xlsx",
        "13_EXTRA/OSMMQEQ500F2.xlsx",
        "00/a/b.xlsx",
        "1_JANEIRO/OSMMQEQ0F0.xlsx",
    ]
    files += [landing_file(name, content) for name, content in edge_case_files.items()]
    return files + [
        file_row(f"datalake/00_landing/{path}", valid_form) for path in misplaced_paths
    ]


def _generate_stored_sheets() -> list[dict]:
    classified_header = list(CLASSIFIED_HEADERS.values())
    annual_header = [heading for heading in classified_header if heading != "setor"]
    data = [
        ["MAIO", code(1), *"abcdefgh", 1, 2.5, 2.5],
        [],
        [None, " "],
        [*[None] * 14, "wide"],
        [""],
    ]
    headers = {
        "annual": annual_header,
        "classified": classified_header,
        "sector_last": [*annual_header, "setor"],
        "sector_twice": [*classified_header, "setor"],
        "gap": [None, *annual_header[1:]],
        "retyped": ["tipo", " MES\xa0", "Mês", "TIPO", "valor  total"],
        "headless": [],
    }
    workbooks = {
        name: workbook({"OS_2022": table_cells([header, *data])})
        for name, header in headers.items()
    }
    workbooks["two_tabs"] = workbook(
        {"Notas": {"A1": "x"}, "OS_2022": table_cells([annual_header, *data])}, active=1
    )
    workbooks["blank"] = workbook({"Plan1": {}})
    workbooks["long"] = workbook(
        {"OS_2022": table_cells([annual_header, *[["MAIO", "x"]] * 4100])}
    )
    workbooks |= {
        "cut": workbooks["annual"][:300],
        "unreadable": None,
        "~$lock": workbooks["annual"],
    }
    folders = ("AB01", "AB02", "other")
    return [
        file_row(f"quality/{folder}/run/{name}.XLSX", content)
        for name, content in workbooks.items()
        for folder in folders
    ]


def _generate_past_runs(rng: Random) -> tuple[list[dict], list[dict]]:
    files = [
        file_row(path, b"x")
        for path in (
            "README",
            "tmp/a.log",
            "datalake/Manutencao_2022/n.txt",
            "datalake/_a",
        )
    ]
    files += [file_row("datalake/A", b""), file_row("datalake/a", None)]
    evidence = []
    for number in range(120):
        run_id = f"2023{number:04d}"
        orders = [order(i, "5.25", i % 2 + 1) for i in range(number % 4)]
        orders += rng.choice(
            [[]] * 8 + [orders[:1], [order(9, order_id=None, sector=None)]]
        )
        group_counts = Counter(tuple(row[key] for key in GOLD_KEYS) for row in orders)
        gold_rows = [
            dict(
                zip(GOLD_KEYS, keys, strict=True),
                order_count=order_count,
                total_value=order_count * Decimal("5.25"),
            )
            for keys, order_count in group_counts.items()
        ]
        gold_rows = rng.choice(
            [gold_rows] * 6
            + [gold_rows[1:], [row | {"total_value": 1} for row in gold_rows]]
        )
        silver_bytes, gold_bytes = snapshot_bytes(SILVER_LAYER, orders), snapshot_bytes(
            GOLD_LAYER, gold_rows
        )
        silver_bytes = rng.choice([silver_bytes] * 15 + [gold_bytes, silver_bytes[:-9]])
        for layer, content in ((SILVER_LAYER, silver_bytes), (GOLD_LAYER, gold_bytes)):
            if rng.random() < 0.93:
                files.append(
                    file_row(
                        layer.location(run_id),
                        rng.choice([content] * 15 + [None, content + b"!"]),
                    )
                )
        evidence += [
            _corrupt_record(rng, row)
            for row in _generate_evidence_records(
                rng, run_id, orders, silver_bytes, gold_bytes
            )
        ]
    return files, [row for row in evidence if rng.random() < 0.98]


def _generate_evidence_records(
    rng: Random, run_id: str, orders: list[dict], silver_bytes: bytes, gold_bytes: bytes
) -> list[dict]:
    row_count = len(orders)
    total = str(sum(Decimal(row["total_value"]) for row in orders))
    sheet_hash = rng.choice("aab")
    classified_hash = rng.choice("cd")
    steps = [
        {"etapa": stage, "status": "CONCLUIDO_APROVADO", "concluido": True}
        for stage in SOURCE_STAGES
    ]
    step_overrides = [{}] * 4 + [
        {"status": "CONCLUIDO_COM_PENDENCIAS"},
        {"concluido": 0},
    ]
    steps[rng.choice([0, 0, 3])] |= rng.choice(step_overrides)
    comparison = {
        "sha256_origem": sheet_hash,
        "sha256_manual": classified_hash,
        "linhas_origem": row_count,
        "linhas_manual": row_count,
    }
    row_counts = dict.fromkeys(
        ["linhas_silver", "linhas_fato", "linhas_join", "os_distintas_sql"], row_count
    )
    sql_check = {
        "source_run": run_id,
        "soma_silver_brl": total,
        "soma_sql_brl": f"{Decimal(total):.3f}",
        **row_counts,
    }
    inventory = {
        "documentos_validos": row_count,
        "linhas_anual": rng.choice([row_count, 9, 9]),
        "erro_leitura_anual": "",
    }
    return [
        record(run_id, "AB00", rng.choice(_STATUSES), **inventory, nomes_repetidos={}),
        record(
            run_id, "AB01", linhas_geradas=row_count, valor_total_gerado=float(total)
        ),
        record(
            run_id,
            "AB02",
            documentos_landing=row_count,
            linhas_geradas=row_count,
            planilha_sha256=sheet_hash,
            erros=[],
        ),
        record(run_id, "AB03", **comparison, divergencias=[]),
        record(
            run_id,
            "AB04",
            linhas=row_count,
            os_distintas=row_count,
            custo_total_brl=total,
            cardinalidade_setor={"geral": row_count},
            linhas_por_mes=Counter(
                MONTH_NAMES[row["order_month"] - 1] for row in orders
            ),
            sha256_classificacao=classified_hash,
            parquet=SILVER_LAYER.location(run_id),
            sha256_parquet=sha256(silver_bytes),
        ),
        record(
            run_id,
            "GO01",
            source_run=run_id,
            os_registradas=row_count,
            valor_registrado_brl=total,
            parquet=GOLD_LAYER.location(run_id),
            sha256_parquet=sha256(gold_bytes),
        ),
        record(f"{run_id}_a", "SQL01", **sql_check, erro=None),
        record(
            f"{run_id}_b",
            "SQL01",
            rng.choice(_STATUSES),
            **sql_check,
            divergencias=rng.choice([[], [0]]),
        ),
        record(
            run_id,
            "ORIGEM",
            rng.choice(_STATUSES),
            entrada={
                "sha256": rng.choice("eeefgh") + run_id[-2],
                "arquivos_landing": row_count,
            },
            etapas=steps,
        ),
    ]


def _corrupt_record(rng: Random, row: dict) -> dict:
    text = row["body_json"]
    body = json.loads(row["body_json"])
    if rng.random() < 0.15:
        body[rng.choice(list(body))] = rng.choice(
            [None, "x", 77, 1.5, [], ["y", None], {"z": [1]}, True]
        )
        text = json.dumps(body)
    elif rng.random() < 0.04:
        text = rng.choice(
            [
                None,
                "",
                "null",
                "{}",
                text[:-1],
                f"[{text}]",
                f"{text} x",
                text.replace('"', "'"),
            ]
        )
    return row | {
        "body_json": text,
        "written_at": NOON + timedelta(minutes=rng.randrange(999)),
    }


def _generate_replica(rng: Random, lake_files: list[dict]) -> list[dict]:
    overrides = [{}] * 12 + [{"file_bytes": None}, {"file_bytes": b""}]
    replica_files = [
        row | rng.choice(overrides) for row in lake_files if rng.random() < 0.8
    ]
    return [
        *replica_files,
        file_row("DATALAKE/a", b"x"),
        file_row("datalake/only_here", b"x"),
    ]


def _generate_warehouse(rng: Random, orders: list[dict]) -> dict[str, list[dict]]:
    key_columns = {
        "sector": "sector_key",
        "order_type": "type_key",
        "provider": "provider_key",
        "asset_label": "asset_key",
    }
    surrogate_keys = {
        column: {
            label: key
            for key, label in enumerate(
                dict.fromkeys(row[column] for row in orders[20:]), 1
            )
        }
        for column in key_columns
    }
    codes = [
        {"code_key": key, "dim_name": column, "code_label": label}
        for column in ("sector", "order_type", "provider")
        for label, key in surrogate_keys[column].items()
        if label not in (None, "C")
    ]
    codes += [
        {"code_key": year * 100 + month, "dim_name": "month", "code_label": name}
        | {"order_year": year, "order_month": month}
        for year in (2021, 2022)
        for month, name in enumerate([*MONTH_NAMES[:10], "misnamed"], 1)
    ]
    codes += [row for row in codes if row["code_label"] in ("D", "MAIO")]
    assets = [
        {"asset_key": key, "asset_label": label}
        for label, key in surrogate_keys["asset_label"].items()
        if label is not None
    ]
    assets += [
        assets[5],
        assets[6] | {"asset_label": "OTHER"},
        {"asset_key": -1, "asset_label": _HOT_LABEL},
    ]
    overrides = [{}] * 12 + [
        {"total_value": "3"},
        {"service_text": "old"},
        {"asset_key": -1},
        {"asset_key": 777},
    ]
    fact_rows = [
        row
        | {
            key_column: surrogate_keys[column].get(row[column], 0)
            for column, key_column in key_columns.items()
        }
        | {"month_key": row["order_year"] * 100 + row["order_month"], "site": "F2"}
        | rng.choice(overrides)
        for row in orders[20:]
    ]
    base_rows = [
        row
        for row in fact_rows
        if (row["provider"], row["order_type"], row["asset_label"])
        == ("A", _TYPES[0], _HOT_LABEL)
    ]
    valid_row = base_rows[0] | {
        "month_key": 202201,
        "asset_key": surrogate_keys["asset_label"][_HOT_LABEL],
    }
    fact_rows += [valid_row] * 190 + [
        valid_row | {"order_id": code(5000)},
        base_rows[1] | {"type_key": 99},
    ]
    return {
        "warehouse_fact": fact_rows,
        "warehouse_codes": codes,
        "warehouse_assets": assets,
    }
