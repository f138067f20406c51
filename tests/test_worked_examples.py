"""Test queries on small synthetic datasets against manually calculated results."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from millwright.model import (
    ANNUAL_WORKBOOK,
    CLASSIFIED_WORKBOOK,
    CORRECTIVE,
    MONTH_NAMES,
    NO_CASE,
    PREVENTIVE,
    PROBABLY_PREVENTIVE,
    SOURCE_STAGES,
    NOT_ASSESSED,
)
from millwright.queries import catalog
from tests.support.ahead import started_ahead
from tests.support.compare import assert_rows
from tests.support.tables import (
    code,
    file_row,
    landing_file,
    order,
    record,
    sha256,
    sheet_row,
    write_table,
)
from tests.support.workbooks import form

G, E, M = "geral", "empanados", "MANUTENÇÃO"


def tag(number, kind, value, rank=1):
    return {
        "order_id": code(number),
        "tag_kind": kind,
        "tag_value": value,
        "tag_rank": rank,
    }


def alias(label, standard_label, version=1, status="APROVADO"):
    return {
        "asset_label": label,
        "standard_label": standard_label,
        "map_version": version,
        "review_status": status,
    }


def approval(run_id, source_hash, manual_hash, **fields):
    defaults = {
        "sha256_origem": source_hash,
        "sha256_manual": manual_hash,
        "linhas_origem": 3,
        "linhas_manual": 3,
    }
    return record(run_id, "AB03", **defaults | fields)


def source_run(run_id, fingerprint, status="APROVADO", stages=SOURCE_STAGES, **fields):
    steps = [
        {"etapa": stage, "status": "CONCLUIDO_APROVADO", "concluido": True}
        for stage in SOURCE_STAGES
    ]
    summary = record(
        run_id, "ORIGEM", status, entrada={"sha256": fingerprint}, etapas=steps
    )
    return [summary, *(record(run_id, stage, **fields) for stage in stages)]


# Seven 2022 maintenance orders totaling 1,000, one 2021 maintenance order, and two orders of other types.
PLANT_TABLES = {
    "work_orders": [
        order(1, "100", 1, asset_label="FORNO"),
        order(2, "150", 2, asset_label="FORNO"),
        order(3, "50", 2, asset_label="FORNO"),
        order(4, "300", 5, asset_label="BOMBA"),
        order(10, "300", 5, asset_label="FORNO", sector=E),
        order(6, "60", 7, asset_label="forno"),
        order(7, "40", 8, asset_label=None),
        order(8, "200", 12, asset_label="FORNO", order_year=2021),
        order(9, "700", 3, asset_label="BOMBA", order_type="DESENVOLVIMENTO"),
        order(5, "100", 3, sector=E, order_type="ADEQUAÇÃO"),
    ],
    "order_tags": [
        *(
            tag(1, "case", "QUEIMADOR"),
            tag(1, "case", "OUTRO", 2),
            tag(2, "case", "QUEIMADOR"),
        ),
        tag(9, "case", "OUTRO"),
        *(
            tag(1, "nature", CORRECTIVE),
            tag(1, "nature", PREVENTIVE),
            tag(2, "nature", CORRECTIVE),
        ),
        *(tag(4, "nature", PREVENTIVE), tag(6, "nature", PROBABLY_PREVENTIVE)),
    ],
}
# Two labels tied on total value: one order of 60, and three orders of 20.
TIE_TABLES = {
    "work_orders": [
        order(1, "60", asset_label="B"),
        *(order(n, "20", asset_label="A") for n in (2, 3, 4)),
    ]
}
# Order values range from 1 to 337.
FULL_YEAR_TABLES = {"work_orders": [order(n, n) for n in range(1, 338)]}
# 320 legacy rows become 337: 24 orders are added, 7 extra IDs are merged, and one order is revalued.
REVISION_TABLES = {
    "legacy_sheet": [
        *(sheet_row(n) for n in range(313)),
        *(sheet_row(900 + n, "4") for n in range(7)),
    ],
    "classified_sheet": [sheet_row(n, "25" if n == 100 else "10") for n in range(337)],
    "order_tags": [tag(900 + n, "merge", code(n // 2)) for n in range(7)],
}
AMBIGUOUS_MATCH_TABLES = {
    "legacy_sheet": [
        sheet_row(1, service_text="a"),
        sheet_row(2, order_id=None, service_text=" TROCA  do eixo"),
        sheet_row(77, service_text="solda"),
        *(sheet_row(n, order_id=code(5)) for n in (8, 9)),
    ],
    "classified_sheet": [
        sheet_row(n, service_text=text)
        for n, text in enumerate(["solda", "a", "troca do eixo", "Solda"])
    ],
}
ARRIVAL_TABLES = {
    "lake_files": [
        landing_file(
            "on_time.xlsx", form(1), 1, datetime(2022, 1, 31, 23, 59, tzinfo=UTC)
        ),
        *(
            landing_file(name, content, 1, datetime(2022, 2, 1, tzinfo=UTC))
            for name, content in {
                "late.xlsx": form(2),
                "cut.xlsx": b"PK",
                "~$late.xlsx": b"",
                "a.txt": b"",
            }.items()
        ),
    ]
}
ALIAS_TABLES = PLANT_TABLES | {
    "label_aliases": [
        *(
            alias("forno", "FORNO"),
            alias("forno", "X", 2, "PENDENTE"),
            alias("FORNO", "ZETA"),
            alias("FORNO", "BOMBA"),
        ),
        *(
            alias("A", "B"),
            alias("B", "A"),
            alias("C", "A"),
            alias("SAME", "SAME"),
            alias("OPEN", None),
        ),
    ]
}
SPELLINGS = ["Máquina 1", "Máquina 1", " MAQUINA  1", "maqina 1", "maquina 2", "mqn 1"]
TYPE_CAST_ROWS = [
    sheet_row(
        1,
        "0.125",
        quantity="1.500",
        unit_price="1.005",
        asset_label="\u00a0Forno \t Á ",
    ),
    sheet_row(
        2,
        "12,5",
        order_id=" osm.mq/eq-1f2 ",
        month_name=" janeiro",
        quantity=" ",
        unit_price="1.234,56",
    ),
    sheet_row(
        3,
        "NaN",
        order_id=None,
        month_name="MARCO",
        quantity="1e2",
        unit_price="-0.135",
        service_text=" ",
    ),
]
PADDED_CODE = f" {code(4)}"
EDITED_SHEET_TABLES = {
    "annual_sheet": [sheet_row(1), sheet_row(2), sheet_row(3)],
    "classified_sheet": [
        sheet_row(1, site="f2"),
        sheet_row(2, sector=" GERAL"),
        sheet_row(4, order_id=PADDED_CODE, sector="x"),
    ],
}
LANDING_FILES = [
    landing_file("OSMMQEQ1F2.xlsx", form(1)),
    landing_file("osmmqeq1f2.XLSX", form(1), 2),
    landing_file("OSMMQEQ001F2.xlsx", form(1)),
    landing_file("nota.xlsx", form(2)),
    landing_file("OSMMQEQ1F2.xlsx", b"no workbook", 3),
]
DIMENSION_KEYS = dict.fromkeys(
    ["month_key", "sector_key", "type_key", "provider_key", "asset_key"], 1
)
STAR_TABLES = {
    "warehouse_fact": [
        DIMENSION_KEYS,
        DIMENSION_KEYS | {"asset_key": 9},
        DIMENSION_KEYS | {"asset_key": 9, "provider_key": 2},
    ],
    "warehouse_assets": [{"asset_key": 1, "asset_label": "FORNO"}],
    "warehouse_codes": [
        {"code_key": key, "dim_name": dim_name, "code_label": "x"}
        for dim_name, keys in {
            "month": [1, 2],
            "sector": [1, 1],
            "order_type": [1, 5, 5],
            "provider": [1],
        }.items()
        for key in keys
    ],
}
# (archive ID, run ID) -> (annual workbook bytes, classified workbook bytes, expected validation status).
WORKBOOK_CASES = {
    (1, "same"): (b"a", b"A", "admitted"),
    (1, "crossed"): (b"a", b"B", "source_changed"),
    (1, "edited"): (b"a", b"C", "manual_changed"),
    (1, "new"): (b"c", b"C", "not_approved"),
    (1, "lost"): (None, b"A", "input_missing"),
    (2, "same"): (b"a", b"A", "not_approved"),
}
ARCHIVE_VALIDATION_TABLES = {
    "archive_files": [
        file_row(path_template % run_id, content) | {"archive_id": archive_id}
        for (archive_id, run_id), (
            source_bytes,
            manual_bytes,
            _,
        ) in WORKBOOK_CASES.items()
        for path_template, content in (
            (ANNUAL_WORKBOOK, source_bytes),
            (CLASSIFIED_WORKBOOK, manual_bytes),
        )
    ],
    "archive_evidence": [
        approval(run_id, sha256(source_bytes), sha256(source_bytes.upper()))
        | {"archive_id": 1}
        for run_id, source_bytes in {"r1": b"a", "r2": b"a", "r3": b"b"}.items()
    ],
}

EXAMPLES = {
    "kpis_overall": (PLANT_TABLES, [(10, 2000, 200, 125, 8, 1200)]),
    "label_stats": (
        PLANT_TABLES,
        [
            (G, "FORNO", 3, 300, 100, 150, 2, 1),
            (E, "FORNO", 1, 300, 300, 300, 1, 2),
            (G, "BOMBA", 1, 300, 300, 300, 1, 3),
            (G, "forno", 1, 60, 60, 60, 1, 4),
            (G, None, 1, 40, 40, 40, 1, 5),
        ],
    ),
    "top_orders": (
        PLANT_TABLES,
        [(code(number), rank) for rank, number in enumerate([10, 4, 2, 1, 6, 3, 7], 1)],
    ),
    "singleton_label_orders": (
        PLANT_TABLES,
        [(code(10), 1), (code(4), 2), (code(6), 3)],
    ),
    "pareto_cutoff": (PLANT_TABLES, [(5, 1000, 3, 900, 90)]),
    "totals_by_case": (PLANT_TABLES, [("QUEIMADOR", 2, 250), (NO_CASE, 5, 750)]),
    "totals_by_nature": (
        PLANT_TABLES,
        [
            (CORRECTIVE, 2, 250),
            (PREVENTIVE, 1, 300),
            (PROBABLY_PREVENTIVE, 1, 60),
            (NOT_ASSESSED, 3, 390),
        ],
    ),
    "maintenance_population": (PLANT_TABLES, [(7, 7, 1000, 2, 250, 3, 550)]),
    "nature_coverage": (
        PLANT_TABLES,
        [
            (CORRECTIVE, True, 2, 250, 28.57, 42.86),
            (PREVENTIVE, True, 1, 300, 14.29, 42.86),
            (PROBABLY_PREVENTIVE, False, 1, 60, 14.29, 42.86),
            (NOT_ASSESSED, False, 3, 390, 42.86, 42.86),
        ],
    ),
    "nature_kpis": (
        PLANT_TABLES,
        [
            (False, E, 1, 1, 300, 0, 0, 0, 0, 0, 1, 0, None),
            (False, G, 2, 6, 700, 2, 250, 1, 300, 1, 2, 3, 66.67),
            (True, "TODOS_OS_SETORES", 3, 7, 1000, 2, 250, 1, 300, 1, 3, 3, 66.67),
        ],
    ),
    "case_drilldown": (
        PLANT_TABLES,
        [
            ("QUEIMADOR", 1, 1, 100, 1, 100, 0, 0, 10),
            ("QUEIMADOR", 2, 2, 200, 1, 150, 1, 50, 15),
            ("QUEIMADOR", 5, 1, 300, 0, 0, 1, 300, 0),
            ("QUEIMADOR", None, 4, 600, 2, 250, 2, 350, 25),
        ],
    ),
    "priority_shortlist": (
        {
            "work_orders": [order(n, n, asset_label=f"L{n}") for n in range(10, 31)]
            + [order(1, 1), order(2, 1)]
        }
        | {"order_tags": [tag(2, "nature", CORRECTIVE)]},
        [
            (G, "ESTEIRA", True, False, False, 2, 2, 1, 1, code(1)),
            *(
                (G, f"L{n}", n > 11, True, True, 1, n, 0, 1, code(n))
                for n in range(11, 31)
            ),
        ],
    ),
    "recurrence_streaks": (PLANT_TABLES, [(G, "FORNO", 202112, 202202, 3, 4, 500)]),
    "share_by_dimension": (
        PLANT_TABLES,
        [
            ("all", "order_type", "MANUTENÇÃO", 8, 1200, 80, 60),
            ("all", "order_type", "DESENVOLVIMENTO", 1, 700, 10, 35),
            ("all", "order_type", "ADEQUAÇÃO", 1, 100, 10, 5),
            ("all", "sector", G, 8, 1600, 80, 80),
            ("all", "sector", E, 2, 400, 20, 20),
            ("maintenance", "sector", G, 6, 700, 85.71, 70),
            ("maintenance", "sector", E, 1, 300, 14.29, 30),
        ],
    ),
    "dashboard_cards": (
        PLANT_TABLES,
        [
            (None, 10, 2000, 200, 125, 8, 1200, 1, 700, 1, 100, 2000, 2000, 100),
            (G, 8, 1600, 200, 125, 7, 900, 1, 700, 0, 0, 1600, 2000, 80),
            (E, 2, 400, 200, 200, 1, 300, 0, 0, 1, 100, 400, 2000, 20),
        ],
    ),
    "pareto_by_label": (
        TIE_TABLES,
        [(G, "A", 3, 60, 1, 60, 50), (G, "B", 1, 60, 2, 120, 100)],
    ),
    "zscore_index": (
        TIE_TABLES,
        [("A", 3, 60, 1, 0, -1, 0), ("B", 1, 60, -1, 0, 1, 0)],
    ),
    "order_concentration": (
        FULL_YEAR_TABLES,
        [
            ("top_ten", 10, 3325, 328, 56953, 5.84),
            ("top_fifth", 68, 20638, 270, 56953, 36.24),
        ],
    ),
    "compare_versions": (
        REVISION_TABLES,
        [
            (*group, 320, 337, 320, 337, 3158, 3385, 17, 227, 7.19)
            for group in ((True, None), (False, "MANUTENÇÃO"))
        ],
    ),
    "version_bridge": (
        REVISION_TABLES,
        [
            ("added", 24, 0, 24, 24, 240),
            ("merged", 4, 11, 4, -7, -28),
            ("revalued", 1, 1, 1, 0, 15),
            ("unchanged", 308, 308, 308, 0, 0),
        ],
    ),
    "version_bridge_orders": (
        REVISION_TABLES,
        [
            *((code(n), "added", None, 0, 1, 0, 10, 1, 10) for n in range(313, 337)),
            *(
                (
                    code(n),
                    "merged",
                    f"{code(900 + 2 * n)},{code(901 + 2 * n)}",
                    3,
                    1,
                    18,
                    10,
                    -2,
                    -8,
                )
                for n in range(3)
            ),
            (code(3), "merged", code(906), 2, 1, 14, 10, -1, -4),
            (code(100), "revalued", None, 1, 1, 10, 25, 0, 15),
        ],
    ),
    "match_legacy_orders": (
        AMBIGUOUS_MATCH_TABLES,
        [
            (3, None, "no_id", 1, code(2)),
            (78, code(77), "unknown_id", 2, None),
            *((row_no, code(5), "repeated_id", 0, None) for row_no in (9, 10)),
        ],
    ),
    "stream_landing_arrivals": (
        ARRIVAL_TABLES,
        [(date(2022, 1, 31), 1, 1, 0, 0, 0), (date(2022, 2, 1), 1, 1, 1, 1, 1)],
    ),
    "gold_totals": (
        {
            "work_orders": [
                order(1, "0.10"),
                order(2, "0.20"),
                order(3, order_type=None),
                order(4, order_year=2021),
            ]
        },
        [
            (2022, 1, "JANEIRO", M, G, 2, 0.3),
            (2022, 1, "JANEIRO", None, G, 1, 10),
            (2021, 1, "JANEIRO", M, G, 1, 10),
        ],
    ),
    "half_year_share": (
        PLANT_TABLES,
        [
            (2021, 2, 1, 200, 100, 100),
            (2022, 1, 7, 1700, 77.78, 94.44),
            (2022, 2, 2, 100, 22.22, 5.56),
        ],
    ),
    "control_totals": (
        {
            "work_orders": [
                order(1),
                order(1, "5", 2),
                order(2, "-3", order_type=None, order_year=2021),
            ]
        },
        [
            *(("all", None, 3, 2, 12), ("sector", G, 3, 2, 12)),
            *(("month_name", "JANEIRO", 2, 2, 7), ("month_name", "FEVEREIRO", 1, 1, 5)),
            *(("order_type", M, 2, 1, 15), ("order_type", None, 1, 1, -3)),
        ],
    ),
    "build_dimensions": (
        {
            "work_orders": [
                *(
                    order(1, asset_label="b"),
                    order(2, asset_label="B", month_name="Janeiro"),
                ),
                *(
                    order(3, month=3, asset_label="Á", provider=None),
                    order(4, asset_label=None),
                ),
            ]
        },
        [
            *(
                ("sector", 1, G, False),
                ("order_type", 1, M, False),
                ("provider", 1, "OFICINA", False),
            ),
            *(("asset_label", key, label, False) for key, label in enumerate("BbÁ", 1)),
            *(("month", 202201, "JANEIRO", True), ("month", 202201, "Janeiro", True)),
            ("month", 202203, "MARÇO", False),
        ],
    ),
    "check_foreign_keys": (
        STAR_TABLES,
        [
            ("month", 3, 0, 0, 0, 3, True),
            ("sector", 3, 0, 0, 1, 6, False),
            ("order_type", 3, 0, 0, 1, 3, False),
            ("provider", 3, 1, 1, 0, 2, False),
            ("asset", 3, 2, 1, 0, 1, False),
        ],
    ),
    "maintenance_diagnosis": (
        {
            "work_orders": [order(1), order(2), order(3, order_type="Manutenção")],
            "order_tags": [
                tag(1, "case", "B"),
                tag(1, "case", "A"),
                tag(1, "case", "0", 2),
                tag(2, "CASE", "A"),
            ],
        },
        [
            (
                code(n),
                2022,
                1,
                "JANEIRO",
                G,
                "OFICINA",
                None,
                None,
                "ESTEIRA",
                "F2",
                None,
                "EIXO",
                1,
                10,
                10,
                *tags,
            )
            for n, tags in {1: ("A", NOT_ASSESSED), 2: (NO_CASE, NOT_ASSESSED)}.items()
        ],
    ),
    "maintenance_by_month_sector": (
        PLANT_TABLES,
        [
            *(
                (2022, 1, "JANEIRO", G, 1, 100),
                (2022, 2, "FEVEREIRO", G, 2, 200),
                (2022, 5, "MAIO", G, 1, 300),
            ),
            *(
                (2022, 5, "MAIO", E, 1, 300),
                (2022, 7, "JULHO", G, 1, 60),
                (2022, 8, "AGOSTO", G, 1, 40),
            ),
        ],
    ),
    "maintenance_month_series": (
        {
            "work_orders": [
                order(1),
                order(2),
                order(3, order_month=13),
                order(4, sector=E, order_year=2021),
            ]
        },
        [
            (
                sector,
                month,
                month_name,
                *((2, 20) if (sector, month) == (G, 1) else (0, 0)),
            )
            for sector in (G, E)
            for month, month_name in enumerate(MONTH_NAMES, 1)
        ],
    ),
    "cross_check_groupings": (
        PLANT_TABLES,
        [
            (grouping, count, 7, 1000, True)
            for grouping, count in {
                "orders": 7,
                "label_sector": 5,
                "month_sector": 6,
                "case": 2,
                "nature": 4,
            }.items()
        ],
    ),
    "label_value_profile": (
        PLANT_TABLES,
        [
            (G, "FORNO", 3, 300, 100, 100, 150, 30, code(2), None),
            (G, "BOMBA", 1, 300, 300, 300, 300, 30, code(4), None),
            (E, "FORNO", 1, 300, 300, 300, 300, 30, code(10), None),
            (G, "forno", 1, 60, 60, 60, 60, 6, code(6), None),
            (G, None, 1, 40, 40, 40, 40, 4, code(7), None),
        ],
    ),
    "label_frequency_profile": (
        PLANT_TABLES,
        [(1, 2, 2, 160, 4, 50), (2, 1, 2, 1000, 4, 25), (5, 1, 5, 800, 4, 25)],
    ),
    "top_group_concentration": (
        PLANT_TABLES,
        [
            ("provider", 1, None, "OFICINA", 2000, 100),
            ("label", 1, E, "FORNO", 300, 30),
            ("label", 2, G, "BOMBA", 300, 60),
            ("label", 3, G, "FORNO", 300, 90),
        ],
    ),
    "parts_term_ranking": (
        {
            "work_orders": [
                order(1, parts_text="eixo; EIXO ,óleo 1,5 L"),
                order(2, "5", parts_text="\u00a0Eixo,,a | b"),
                order(3, "99", parts_text=None),
            ]
        },
        [
            ("EIXO", 2, 15, 1),
            ("5 L", 1, 10, 2),
            ("ÓLEO 1", 1, 10, 3),
            ("A | B", 1, 5, 4),
        ],
    ),
    "profile_columns": (
        {"work_orders": [order(1, defect_text=""), order(2, "20", 2, site="f2")]},
        [
            *(
                (column, 2, 0, 2, False, True)
                for column in ("order_id", "order_month", "month_name", "site")
            ),
            *(
                (column, 2, 0, 2, False, True)
                for column in ("unit_price", "total_value")
            ),
            *(
                (column, 2, 0, 1, True, False)
                for column in ("order_year", "sector", "provider", "order_type")
            ),
            *(
                (column, 2, 0, 1, True, False)
                for column in ("asset_label", "parts_text", "quantity")
            ),
            *(
                (column, 2, 2, 0, False, False)
                for column in ("control_number", "service_text")
            ),
            ("defect_text", 2, 1, 1, False, False),
        ],
    ),
    "value_distribution": (
        {
            "work_orders": [
                *(
                    order(n, value)
                    for n, value in enumerate(["-0.05", "0", "0.01", "10"])
                ),
                *(
                    order(8, "-0.01", order_year=2021),
                    order(9, "-0.02", order_year=2021),
                ),
            ]
        },
        [
            (2022, 4, 0, 1, 1, -0.05, 0.01, 2.49, 10, 2.48),
            (2021, 2, 0, 0, 2, -0.02, -0.02, -0.02, -0.01, 0),
        ],
    ),
    "value_outliers": (
        {
            "work_orders": [
                *(order(n, n) for n in (1, 2, 3, 4, 5, 6, 18, 19)),
                order(99, 1000, sector=E),
            ]
        },
        [(code(19), M, G, "ESTEIRA", 19, 2, 6, 18)],
    ),
    "apply_label_equivalence": (
        ALIAS_TABLES,
        [
            *(("original", "FORNO", 4, 600, 1, 1), ("original", "BOMBA", 1, 300, 1, 2)),
            *(("original", "forno", 1, 60, 1, 3), ("original", None, 1, 40, 0, 4)),
            *(
                ("standard", "BOMBA", 5, 900, 2, 1),
                ("standard", "FORNO", 1, 60, 1, 2),
                ("standard", None, 1, 40, 0, 3),
            ),
        ],
    ),
    "resolve_alias_chains": (
        ALIAS_TABLES,
        [
            *(("forno", "BOMBA", 2, False), ("FORNO", "BOMBA", 1, False)),
            *((label, label, 0, False) for label in ("SAME", "OPEN")),
            *((label, None, None, True) for label in "ABC"),
        ],
    ),
    "suggest_label_aliases": (
        {
            "work_orders": [
                order(n, asset_label=label) for n, label in enumerate(SPELLINGS)
            ]
        },
        [
            (" MAQUINA  1", "Máquina 1", 0, 1, 2),
            (" MAQUINA  1", "maqina 1", 1, 1, 1),
            ("Máquina 1", "maqina 1", 1, 2, 1),
        ],
    ),
    "duplicate_files": (
        {"lake_files": LANDING_FILES},
        [
            *(
                ("name", file_record["file_path"], "osmmqeq1f2.xlsx", 2)
                for file_record in LANDING_FILES[:2]
            ),
            *(
                ("code", file_record["file_path"], "OSMMQEQ1F2", 3)
                for file_record in LANDING_FILES[:3]
            ),
            ("uncoded", LANDING_FILES[3]["file_path"], None, None),
        ],
    ),
    "profile_legacy_sheet": (
        {"legacy_sheet": [*TYPE_CAST_ROWS, {"row_no": 9, "site": "\t"}]},
        [(False, "JANEIRO", 2, 1, 0), (False, "MARCO", 1, 0, 1), (True, None, 3, 1, 1)],
    ),
    "parse_amount_cells": (
        {"legacy_sheet": TYPE_CAST_ROWS},
        [
            (2, "quantity", 1.5, None, 1.5, 1.5, 1.5),
            (2, "unit_price", 1.005, None, None, 1, 1.01),
            (2, "total_value", 0.125, None, None, 0.12, 0.13),
            (3, "quantity", None, "missing", None, None, None),
            (3, "unit_price", None, "invalid", None, None, None),
            (3, "total_value", 12.5, None, None, 12.5, 12.5),
            (4, "quantity", 100, None, 100, 100, 100),
            (4, "unit_price", -0.135, None, None, -0.14, -0.14),
            (4, "total_value", None, "invalid", None, None, None),
        ],
    ),
    "normalize_text_cells": (
        {"legacy_sheet": TYPE_CAST_ROWS},
        [
            (2, code(1), 1, 202201, "Forno \t Á", None, "forno á", ""),
            (3, code(1), 1, 202201, "ESTEIRA", None, "esteira", ""),
            (4, None, None, None, "ESTEIRA", None, "esteira", ""),
        ],
    ),
    "duplicate_order_keys": (
        {
            "legacy_sheet": TYPE_CAST_ROWS,
            "annual_sheet": [sheet_row(1), sheet_row(6, order_id=code(1).lower())],
            "classified_sheet": [
                sheet_row(1),
                sheet_row(2, order_id=" "),
                sheet_row(3, order_id=" "),
            ],
        },
        [
            *(("legacy_sheet", row_no, code(1), 2, 2, False) for row_no in (2, 3)),
            *(("annual_sheet", row_no, code(1), 2, 2, True) for row_no in (2, 7)),
        ],
    ),
    "check_key_format": (EDITED_SHEET_TABLES, [(5, "padded_id", PADDED_CODE, code(4))]),
    "check_domains": (
        EDITED_SHEET_TABLES,
        [
            *(
                ("month_name", "JANEIRO", 3, 2, True, None),
                ("sector", G, 1, 2, True, None),
            ),
            *(("sector", " GERAL", 1, 3, False, G), ("sector", "x", 1, 5, False, None)),
        ],
    ),
    "sample_findings": (
        EDITED_SHEET_TABLES,
        [
            (1, "bad_sector", PADDED_CODE, 5, None, None, None, 0),
            (2, "field_changed", code(1), 2, "site", "F2", "f2", 0),
            (3, "unclassified", code(3), None, None, None, None, 0),
            (4, "unknown_order", PADDED_CODE, None, None, None, None, 0),
        ],
    ),
    "table_difference": (
        {
            "annual_sheet": [sheet_row(1), sheet_row(1, row_no=9), sheet_row(2)],
            "classified_sheet": [
                sheet_row(1),
                sheet_row(1, row_no=7, defect_text=""),
                sheet_row(2, sector=E),
            ],
        },
        [
            (
                "JANEIRO",
                code(1),
                "OFICINA",
                M,
                None,
                defect,
                "ESTEIRA",
                "F2",
                None,
                "EIXO",
                "1",
                "10",
                "10",
                *counts,
            )
            for defect, counts in {None: (2, 1), "": (0, 1)}.items()
        ],
    ),
    "latest_approved_run": (
        {
            "run_evidence": [
                *(
                    approval("r1", "a", "b"),
                    approval("r2", "a", "b"),
                    approval("r3", "a", "b", status="REPROVADO"),
                ),
                *(
                    approval("r4", "a", "c", linhas_manual=2),
                    approval("r5", "a", "c", divergencias=["x"]),
                ),
                approval("r6", "a", None),
            ]
        },
        [("a", "b", 3, "r2"), ("a", "c", 2, None)],
    ),
    "equivalent_run": (
        {
            "run_evidence": [
                *source_run("r1", "f"),
                *source_run("r2", "f", "REPROVADO"),
                *source_run("r3", "f", stages=SOURCE_STAGES[:-1]),
                *source_run("r4", "g", erro_leitura_anual="locked"),
            ]
        },
        [("f", 3, "r2", "REPROVADO"), ("g", 1, None, None)],
    ),
    "check_silver_gate": (
        ARCHIVE_VALIDATION_TABLES,
        [
            (
                *run_key,
                sha256(source_bytes),
                sha256(manual_bytes),
                status,
                "r2" if status == "admitted" else None,
            )
            for run_key, (source_bytes, manual_bytes, status) in WORKBOOK_CASES.items()
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[list]:
        for table, rows in EXAMPLES[name][0].items():
            write_table(root / name, table, rows)
        result_rows = catalog()[name](spark, str(root / name)).collect()
        return [
            [float(value) if isinstance(value, Decimal) else value for value in row]
            for row in result_rows
        ]

    with started_ahead(request, run_example) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    expected = EXAMPLES[name][1]
    assert_rows([row[: len(expected[0])] for row in results[name].result()], expected)


def test_version_bridge_orders_sum_to_bridge_totals(spark, sample_dir):
    metric_cols = ("old_rows", "new_rows", "row_change", "value_change")
    orders_df, bridge_df = (
        catalog()[name](spark, sample_dir)
        for name in ("version_bridge_orders", "version_bridge")
    )
    changed_df = bridge_df.filter("component <> 'unchanged'").select(
        "component", *metric_cols
    )
    assert_rows(orders_df.groupBy("component").sum(*metric_cols), changed_df)
