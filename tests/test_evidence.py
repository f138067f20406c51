"""Evidence is parsed strictly, without precision loss. All records are synthetic and many are deliberately corrupt."""

import json
from decimal import Decimal

from millwright.model import SILVER_LAYER, SOURCE_STAGES
from millwright.operators.runs import summarize_evidence, compute_lineage_verdicts
from tests.support.compare import assert_rows
from tests.support.tables import file_row, record, sha256


def summarize_bodies(tables, bodies):
    rows = [
        record(str(i), "AB01") | {"body_json": body} for i, body in enumerate(bodies)
    ]
    return {
        bodies[int(row.run_id)]: row
        for row in summarize_evidence(tables("run_evidence", rows)).collect()
    }


def test_body_parses_if_and_only_if_it_is_a_single_json_object(tables):
    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    valid = '{"status": "APROVADO", "erros": [{"a": 1.5e3}, ": 2.5,"], "b\\"": {"linhas": -0.50}}'
    offsets = range(len(valid) + 1)
    bodies = [valid[:end] + valid[start:] for end in offsets for start in offsets]
    suffixes = [
        '],"x":[1',
        '],"bodies":[{},{}',
        '],"bodies":[{"seal":""},{}',
        "]}",
        ",{}",
        ",null",
        " \n",
        "x",
    ]
    bodies = list(
        {
            *bodies,
            *(valid + suffix for suffix in suffixes),
            "null",
            "[{}]",
            '"{}"',
            '{"a":01.5}',
            '{"a":1.}',
        }
    )
    assert set(summarize_bodies(tables, bodies)) == set(filter(is_json_object, bodies))


def test_numbers_are_parsed_without_precision_loss(tables):
    counts = {
        "120.0": 120,
        "12000000.0": 12_000_000,
        "1.2E3": 1200,
        "9007199254740993.0": 2**53 + 1,
        '"7"': 7,
    }
    counts |= dict.fromkeys(["1.5", "1e30", "true", '"many"', "[1]"])
    bodies = [
        f'{{"linhas_geradas": {count}, "valor_total_gerado": 1234567890123456.78}}'
        for count in counts
    ]
    summaries = summarize_bodies(tables, bodies)
    assert [summaries[body].row_count for body in bodies] == list(counts.values())
    assert {row.total_value for row in summaries.values()} == {
        Decimal("1234567890123456.78")
    }


def test_each_lineage_failure_maps_to_expected_verdict(tables):
    completed_stages = [
        {"etapa": stage, "status": "CONCLUIDO_APROVADO"} for stage in SOURCE_STAGES
    ]
    failed_stage = {"etapa": "AB02", "status": "CONCLUIDO_COM_PENDENCIAS"}
    base = {
        "ORIGEM": {"etapas": completed_stages},
        "AB00": {"documentos_validos": 3, "linhas_anual": 3},
        "AB01": {"linhas_geradas": 3},
        "AB02": {"documentos_landing": 3, "linhas_geradas": 3, "planilha_sha256": "a"},
        "AB03": {"linhas_manual": 3, "sha256_origem": "a", "sha256_manual": "b"},
        "AB04": {
            "linhas": 3,
            "os_distintas": 3,
            "sha256_classificacao": "b",
            "parquet": "silver",
        },
    }
    overrides = {
        "approved": {"ORIGEM": {"etapas": [failed_stage, *completed_stages[::-1]]}},
        "not_approved": {"ORIGEM": {"etapas": [*completed_stages, failed_stage]}},
        "incomplete": {"ORIGEM": {"etapas": completed_stages[1:]}},
        "waived": {"AB00": {"status": "REPROVADO", "linhas_anual": 4}},
        "inventory_failed": {
            "AB00": {
                "status": "REPROVADO",
                "linhas_anual": 4,
                "nomes_repetidos": {"a": []},
            }
        },
        "counts_differ": {"AB04": {"os_distintas": 2}},
        "hashes_differ": {"AB03": {"sha256_origem": "c"}},
        "silver_missing": {"AB04": {"parquet": "elsewhere"}},
    }
    for stage in SOURCE_STAGES:
        for field in base[stage].keys() - {"linhas_anual", "parquet"}:
            verdict = "hashes_differ" if "sha256" in field else "counts_differ"
            overrides |= {
                f"{verdict} {stage} {field} {value}": {stage: {field: value}}
                for value in (None, 7)
            }
    records = [
        record(run, stage, **base[stage] | overrides[run].get(stage, {}))
        for run in overrides
        for stage in base
    ]
    missing_stages = {f"incomplete {stage}": stage for stage in SOURCE_STAGES}
    for run, missing_stage in (missing_stages | {"not summarised": "ORIGEM"}).items():
        records += [
            record(run, stage, **fields)
            for stage, fields in base.items()
            if stage != missing_stage
        ]
    df = compute_lineage_verdicts(
        tables("run_evidence", records), tables("lake_files", [file_row("silver", b"")])
    )
    assert_rows(
        df,
        [
            (run, run.split()[0], run in ("approved", "waived"))
            for run in [*overrides, *missing_stages]
        ],
    )
