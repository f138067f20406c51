"""Check that each query with a reference SQL statement returns exactly the same columns, types and rows."""

import re

import pytest

from millwright.queries import catalog, sql_statements
from tests.support.ahead import started_ahead
from tests.support.compare import assert_matches_sql, connect, get_physical_plan

STATEMENTS = sql_statements()


@pytest.fixture(scope="module")
def comparisons(request, dataset):
    session, data_dir = dataset

    def compare_with_sql(name: str) -> None:
        result_df = catalog()[name](session, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )
        assert_matches_sql(result_df, STATEMENTS[name], data_dir)

    with started_ahead(request, compare_with_sql) as futures:
        yield futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    ("query", "column", "outcomes"),
    [
        ("validate_classification", "rule", 8),
        ("publish_silver", "error", 7),
        ("check_row_constraints", "rule", 6),
        ("version_bridge", "component", 7),
        ("match_legacy_orders", "reason", 3),
        ("reconcile_warehouse", "rule", 7),
        ("refresh_warehouse", "action", 4),
        ("replica_drift", "drift", 5),
        ("replica_drift_ranges", "drift", 5),
        ("check_snapshot_evidence", "verdict", 5),
        ("check_lineage", "verdict", 8),
    ],
)
def test_edge_case_tables_cover_outcomes_of_each_check(
    awkward_dir, query, column, outcomes
):
    with connect(awkward_dir) as connection:
        observed = connection.sql(
            f"SELECT DISTINCT {column} FROM ({STATEMENTS[query]}) WHERE {column} IS NOT NULL"
        )
        assert len(observed.fetchall()) == outcomes, observed.fetchall()
