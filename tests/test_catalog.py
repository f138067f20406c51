"""Catalog views persist across sessions and match the equivalent DataFrame operators."""

import uuid

import pytest

from millwright.errors import Refused
from millwright.plans.catalog import define_view, publish_catalog
from millwright.sources.tables import read_table
from tests.support.compare import assert_rows
from tests.support.tables import code, order, tree_state


@pytest.fixture
def database():
    return f"plant_{uuid.uuid4().hex}"


def test_views_reflect_table_changes_and_are_replaced_only_if_totals_reconcile(
    spark, workspace, tables, database
):
    def publish():
        return publish_catalog(workspace, database, silver_df, tags_df).rows.collect()

    def query_scalar(statement):
        return spark.newSession().sql(statement.format(database)).first()[0]

    silver_df = tables(
        "work_orders", [order(1, "1.00"), order(2, "1.01"), order(3, provider=None)]
    )
    tags_df = tables("order_tags", [])
    summary = publish()
    files_before = tree_state(workspace.path("catalogs"))
    assert_rows(
        workspace.table(workspace.latest_record("LOAD"), "quarantine").select(
            "order_id"
        ),
        [(code(3),)],
    )
    assert str(query_scalar("SELECT median_value FROM {}.overall")) == "1.01"

    define_view(spark, database, "month", "SELECT 1 AS spoilt FROM {orders}")
    spark.sql(f"DROP TABLE {database}.order_fact")
    assert_rows(publish(), summary)
    assert tree_state(workspace.path("catalogs")) == files_before

    spark.sql(
        f"INSERT INTO {database}.order_tags VALUES ('{code(1)}', 'nature', 'CORRETIVA_CONFIRMADA', 1)"
    )
    spark.sql(f"INSERT INTO {database}.order_fact SELECT * FROM {database}.order_fact")
    assert (
        query_scalar("SELECT corrective_count FROM {}.nature_kpis WHERE is_total") == 2
    )
    spark.sql(f"DROP VIEW {database}.orders")
    with pytest.raises(Refused, match="order_count=4"):
        publish()
    with pytest.raises(Refused, match=f"needs {database}.orders"):
        define_view(spark, database, "child", "SELECT * FROM {orders}")
    with pytest.raises(Refused, match="not a valid name"):
        publish_catalog(workspace, "a; DROP DATABASE b", silver_df, tags_df)
