"""End-to-end pipeline tests covering run reuse, interruptions and restarts."""

import csv
import json
from pathlib import Path

import pytest

from millwright.cli import main
from millwright.model import SILVER_LAYER
from millwright.operators.runs import compute_lineage_verdicts
from millwright.plans.inputs import describe_inputs
from millwright.plans.silver_run import run_forms_to_silver
from tests.support.plant import form_files, sheet_rows, write_plant
from tests.support.tables import file_row, landing_file, write_table
from tests.support.workbooks import form

GOLD = [
    (2022, 1, "JANEIRO", "MANUTENÇÃO", "geral", 1, 10),
    (2022, 1, "JANEIRO", "MANUTENÇÃO", "empanados", 1, 20.5),
    (2022, 7, "JULHO", "MANUTENÇÃO", "geral", 1, 300),
]


def test_input_fingerprint_depends_on_workbooks_sheets_settings_and_code(
    tables, monkeypatch
):
    def hash_inputs(files, rows, year=2022):
        return describe_inputs(
            tables("lake_files", files), [tables("classified_sheet", rows)], year
        )["sha256"]

    files, rows = form_files(), sheet_rows()
    baseline_hash = hash_inputs(files, rows)
    assert (
        hash_inputs([*files[::-1], landing_file("~$open.xlsx", b"x")], rows[::-1])
        == baseline_hash
    )
    assert (
        hash_inputs([*files[1:], files[0] | {"file_bytes": b"x"}], rows)
        != baseline_hash
    )
    assert (
        hash_inputs(files, rows[1:]) != baseline_hash != hash_inputs(files, rows, 2023)
    )
    monkeypatch.setattr("millwright.plans.inputs.code_hash", lambda: "another release")
    assert hash_inputs(files, rows) != baseline_hash


def test_cli_runs_end_to_end_from_forms_to_passing_audit(spark, tmp_path, capsys):
    data_dir, output_dir, replica_dir = (
        str(tmp_path / name) for name in ("data", "output", "replica")
    )
    write_plant(Path(data_dir))

    def run_cli(*args):
        capsys.readouterr()
        return main([*args, "--workspace", output_dir])

    assert run_cli("forms-to-silver", "--data", data_dir) == 0
    run_id = json.loads(capsys.readouterr().out)["run_id"]
    assert run_cli("publish-gold", "--run", "unknown") == 2
    assert (
        run_cli("publish-gold", "--run", run_id)
        == run_cli("load-warehouse", "--run", run_id)
        == 0
    )
    assert run_cli("mirror", "--replica", replica_dir) == 0
    assert run_cli("audit", "--replica", replica_dir) == 1
    failed_checks = [
        check
        for check in json.loads(capsys.readouterr().out)["verificacoes"]
        if check["falhas"]
    ]
    assert [check["verificacao"] for check in failed_checks] == ["warehouse_ok"]
    assert (
        run_cli("reconcile-warehouse", "--run", run_id)
        == run_cli("mirror", "--replica", replica_dir)
        == 0
    )
    assert (
        run_cli("audit", "--replica", replica_dir) == 0
        and Path(replica_dir, "quality", "SQL01").exists()
    )
    assert run_cli("sql", "SELECT total_value FROM kpis_overall", "--run", run_id) == 0
    assert "330.50" in capsys.readouterr().out


def test_audit_covers_runs_without_summary(spark, tmp_path):
    write_plant(tmp_path / "data")
    path_args = [
        "--workspace",
        str(tmp_path / "output"),
        "--replica",
        str(tmp_path / "replica"),
    ]
    assert (
        main(["forms-to-gold", "--data", str(tmp_path / "data"), *path_args])
        == main(["audit", *path_args])
        == 0
    )
    next((tmp_path / "output" / SILVER_LAYER.folder).rglob("part-*")).write_bytes(
        b"corrupted for the test"
    )
    assert main(["audit", *path_args]) == 1


def test_cli_lists_queries_and_saves_results(spark, sample_dir, tmp_path, capsys):
    assert main(["list"]) == 0 and "kpis_overall" in capsys.readouterr().out
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "peak_months",
                "--data",
                sample_dir,
                "--save",
                output_dir,
                "--file-format",
                "csv",
            ]
        )
        == 0
    )
    assert "measure" in spark.read.csv(output_dir, header=True).columns


def test_cli_exports_sheet_for_classification(spark, tmp_path):
    part_description = ' BUCHA 3/4", INOX\n'
    write_table(
        tmp_path,
        "lake_files",
        [landing_file("a.xlsx", form(1, (2, part_description, "1,50", 3)))],
    )
    sheet_dir = tmp_path / "sheet"
    assert (
        main(
            [
                "rebuild",
                "--data",
                str(tmp_path),
                "--workspace",
                str(tmp_path / "out"),
                "--save",
                str(sheet_dir),
            ]
        )
        == 0
    )
    with next(sheet_dir.glob("*.csv")).open(encoding="utf-8", newline="") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert (
        row["setor"],
        row["peças e equipamentos necessários"],
        row["valor unit"],
    ) == ("", part_description, "1.5")
