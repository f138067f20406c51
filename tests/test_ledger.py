"""Evidence is parsed only once, and ledger audits match audits of the raw records. All records are synthetic."""

import os
from datetime import timedelta
from pathlib import Path

from millwright.operators import runs
from millwright.plans import ledger
from millwright.plans.ledger import refresh_workspace_ledger, refresh_table_ledger
from millwright.queries import catalog, sql_statements
from millwright.sources.storage import VersionStore
from tests.support.compare import assert_matches_sql, assert_rows, get_physical_plan
from tests.support.stops import stopped_at
from tests.support.tables import NOON, record, tree_state


def select_statuses(entries):
    return entries.rows.select("run_id", "stage", "body.status")


def test_ledger_audits_skip_json_parsing_and_match_reference_sql(
    spark, awkward_dir, tmp_path
):
    catalog()["compact_evidence"](spark, awkward_dir, str(tmp_path))
    files_before = tree_state(tmp_path)
    for name in (
        "scan_evidence",
        "latest_approved_run",
        "equivalent_run",
        "check_lineage",
    ):
        result_df = catalog()[name](spark, awkward_dir, str(tmp_path))
        assert "json" not in get_physical_plan(result_df).lower()
        assert_matches_sql(result_df, sql_statements()[name], awkward_dir)
    assert tree_state(tmp_path) == files_before


def test_audit_prunes_partitions_and_columns(workspace, tables):
    evidence_df = tables("run_evidence", [record("a", "AB03"), record("a", "AB04")])
    plan = get_physical_plan(
        runs.get_latest_approvals(
            refresh_table_ledger(workspace, "runs", evidence_df).rows
        )
    )
    assert "AB03" in plan.partition("PartitionFilters")[2].splitlines()[0]
    assert "etapas" not in plan.partition("ReadSchema")[2].splitlines()[0]


def test_refresh_parses_only_new_records_and_drops_deleted_records(
    workspace, tables, monkeypatch
):
    def refresh(*records):
        entries = refresh_table_ledger(
            workspace, "runs", tables("run_evidence", records)
        )
        assert_rows(
            select_statuses(entries).drop("status"),
            [(row["run_id"], row["stage"]) for row in records],
        )
        return entries

    monkeypatch.setattr(ledger, "_MAX_SEGMENTS", 2)
    source_records = [
        record("a", "AB00"),
        record("a", ""),
        record("a", "x/y=") | {"body_json": "{"},
    ]
    assert (
        refresh().parsed,
        refresh(*source_records).parsed,
        refresh(*source_records).parsed,
    ) == (0, 3, 0)
    with stopped_at(VersionStore, "publish"):
        refresh(*source_records, record("b", "AB00"))
    for run_id in "bc":
        source_records.append(record(run_id, "AB00"))
        entries = refresh(*source_records)
        assert entries.parsed == 1
    assert len({Path(path).parents[1] for path in entries.rows.inputFiles()}) == 2

    entries = refresh(
        source_records[2],
        record("a", "AB00", "REPROVADO") | {"written_at": NOON + timedelta(1)},
    )
    assert entries.parsed == 1
    assert_rows(
        select_statuses(entries), [("a", "x/y=", None), ("a", "AB00", "REPROVADO")]
    )
    monkeypatch.setattr(ledger, "code_hash", lambda _: "another-parser")
    assert refresh(source_records[2]).parsed == 1


def test_refresh_detects_modified_record_with_unchanged_timestamp(workspace, tables):
    for status, expected_parsed in (("APROVADO", 2), ("REPROVADO", 1)):
        evidence_df = tables(
            "run_evidence", [record("a", "AB00", status), record("b", "")]
        )
        entries = refresh_table_ledger(workspace, "runs", evidence_df)
        assert entries.parsed == expected_parsed
        assert_rows(
            select_statuses(entries), [("a", "AB00", status), ("b", "", "APROVADO")]
        )

    workspace.add_record("AB00", "a", True)
    refresh_workspace_ledger(workspace)
    path = Path(workspace.path("evidence/AB00/a.json"))
    mtime_ns = path.stat().st_mtime_ns
    path.write_text(path.read_text().replace("APROVADO", "REPROVADO"))
    os.utime(path, ns=(mtime_ns, mtime_ns))
    assert_rows(
        select_statuses(refresh_workspace_ledger(workspace)),
        [("a", "AB00", "REPROVADO")],
    )


def test_latest_record_skips_malformed_records_and_drafts(workspace):
    assert workspace.latest_record("AB00") is None and workspace.evidence().isEmpty()
    records = [workspace.add_record("AB00", run_id, True) for run_id in "21"]
    for name, text in {
        "3.json": "{",
        "4.json": "[]",
        "_draft-5.json": '{"run_id": "5"}',
        "notes": "{}",
    }.items():
        Path(workspace.path("evidence/AB00"), name).write_text(text)
    assert workspace.latest_record("AB00") == records[0]
    assert_rows(
        workspace.evidence().select("run_id", "stage"),
        [(run_id, "AB00") for run_id in "1234"],
    )


def test_workspace_refresh_skips_records_with_unchanged_size_and_mtime(workspace):
    workspace.add_record("AB00", "a", True)
    assert refresh_workspace_ledger(workspace).parsed == 1
    path = Path(workspace.path("evidence/AB00/a.json"))
    mtime_ns = path.stat().st_mtime_ns
    path.write_text("spoilt".ljust(path.stat().st_size))
    os.utime(path, ns=(mtime_ns, mtime_ns))
    workspace.add_record("AB01", "a", False)
    path.with_name("_draft-1.json").write_text("{}")
    assert_rows(
        select_statuses(refresh_workspace_ledger(workspace)),
        [("a", "AB00", "APROVADO"), ("a", "AB01", "REPROVADO")],
    )
    path.touch()
    assert_rows(
        select_statuses(refresh_workspace_ledger(workspace)),
        [("a", "AB00", None), ("a", "AB01", "REPROVADO")],
    )
