"""Every query runs on empty tables and matches its reference SQL, if it has any."""

import pytest

from millwright.queries import catalog, sql_statements
from millwright.sources.tables import SCHEMAS
from tests.support.ahead import started_ahead
from tests.support.compare import assert_matches_sql
from tests.support.tables import write_table

pytestmark = pytest.mark.exhaustive


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(data_dir, table, [])

    def check_query(name: str) -> None:
        result_df = catalog()[name](spark, str(data_dir))
        if name in sql_statements():
            assert_matches_sql(
                result_df, sql_statements()[name], str(data_dir), may_be_empty=True
            )
        else:
            result_df.collect()

    with started_ahead(request, check_query) as futures:
        yield futures


@pytest.mark.parametrize("name", catalog())
def test_query_runs_on_empty_tables(outcomes, name):
    outcomes[name].result()
