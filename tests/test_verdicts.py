"""Check data quality results on a small synthetic dataset against manually computed counts."""

from millwright.plans.quality import record_quality_results
from millwright.queries.quality import quality_verdict
from tests.support.compare import assert_rows
from tests.support.tables import code, order, sheet_row, write_table

# Order 1 is valid, 2 has changed fields, 3 has an invalid sector, 4 is missing, and 5 is duplicated. One id is blank.
ANNUAL = [sheet_row(number) for number in range(1, 6)]
CLASSIFIED = [
    sheet_row(1),
    sheet_row(2, site="f2", total_value="11"),
    sheet_row(3, sector="cozinha"),
    sheet_row(5),
    sheet_row(6, order_id=code(5)),
    sheet_row(7, order_id=" "),
]
EXPECTED_FINDINGS = {
    "AB03": {
        "bad_sector": 1,
        "blank_id": 1,
        "repeated_in_annual": 0,
        "repeated_in_classified": 1,
        "unclassified": 1,
        "unknown_order": 1,
        "field_changed": 2,
        "row_count": 1,
    },
    "AB04": {"bad_id": 1, "repeated_id": 1, "bad_sector": 1, "arithmetic": 1}
    | dict.fromkeys(["bad_month", "bad_number", "half_null"], 0),
    "LOAD": dict.fromkeys(
        ["missing", "bad_period", "half_null", "product", "negative", "too_long"], 0
    ),
}


def test_reports_all_checks_and_records_evidence_per_stage(spark, workspace, tmp_path):
    for name, rows in {
        "annual_sheet": ANNUAL,
        "classified_sheet": CLASSIFIED,
        "work_orders": [order(1)],
    }.items():
        write_table(tmp_path, name, rows)
    checks = [
        (stage, rule, count)
        for stage, counts in EXPECTED_FINDINGS.items()
        for rule, count in counts.items()
    ]
    assert len(checks) == 21
    expected = [
        (stage, rule, count, not count, stage == "LOAD", False)
        for stage, rule, count in checks
    ]
    assert_rows(quality_verdict(spark, str(tmp_path), workspace.root), expected)

    records = {
        stage: workspace.latest_record(stage)
        for stage in (*EXPECTED_FINDINGS, "VERDICT")
    }
    stage_results = [
        (record["status"], record["problemas"]) for record in records.values()
    ]
    assert stage_results == [
        ("REPROVADO", 8),
        ("REPROVADO", 4),
        ("APROVADO", 0),
        ("REPROVADO", 12),
    ]
    findings = [
        (stage, *entry.values())
        for stage in EXPECTED_FINDINGS
        for entry in records[stage]["divergencias"]
    ]
    assert_rows(findings, [check for check in checks if check[2]])


def test_warning_is_reported_without_failing_run(workspace, tables):
    sheets = (tables(name, ANNUAL) for name in ("annual_sheet", "classified_sheet"))
    result = record_quality_results(
        workspace,
        *sheets,
        tables("work_orders", [order(1, "-5")]),
        warnings=["negative"]
    )
    assert_rows(
        result.rows.filter("NOT passed"), [("LOAD", "negative", 1, False, True, True)]
    )
    assert (
        result.approved
        and workspace.record("LOAD", result.run_id)["status"] == "APROVADO"
    )
