"""Tests for the outputs and pass/fail conditions of the five source stages."""

import pytest

from millwright.errors import Refused
from millwright.model import SILVER_LAYER
from millwright.plans import quality
from tests.support.compare import assert_rows
from tests.support.plant import sheet_rows
from tests.support.tables import code, order


def rules(entries: list[dict]) -> dict[str, int]:
    return {entry["regra"]: entry["linhas"] for entry in entries}


def test_begin_rejects_path_traversal_and_id_of_interrupted_run(workspace):
    with pytest.raises(Refused, match="not a valid run id"):
        workspace.begin("AB00", "../elsewhere")
    workspace.begin("AB00", "r1")
    with pytest.raises(Refused, match="already exists"):
        workspace.begin("AB00", "r1")


def test_status_is_recorded_per_stage_and_warnings_are_non_blocking(workspace, tables):
    annual_df = tables("annual_sheet", sheet_rows())
    classified_df = tables(
        "classified_sheet", [row | {"sector": "Geral"} for row in sheet_rows()]
    )
    orders_df = tables("work_orders", [order(1, "-5")])
    result = quality.record_quality_results(
        workspace, annual_df, classified_df, orders_df, warnings=["negative"]
    )
    statuses = {
        stage: workspace.record(stage, result.run_id)["status"]
        for stage in ("AB03", "AB04", "LOAD")
    }
    assert (
        statuses == {"AB03": "APROVADO", "AB04": "REPROVADO", "LOAD": "APROVADO"}
        and not result.approved
    )
    assert_rows(
        result.rows.filter("NOT passed").select("rule", "finding_count"),
        [("bad_sector", 3), ("negative", 1)],
    )
