"""End-to-end pipeline from typed orders, through a reconciled star schema, to the published KPI views."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from millwright import model
from millwright.functions.money import order_totals, conditional_totals
from millwright.operators.frames import union_by_name
from millwright.operators.maintenance import is_maintenance
from millwright.operators.silver import is_loadable
from millwright.operators.star import profile_fact_keys
from millwright.operators.totals import Totals
from millwright.plans import source_stages, views
from millwright.plans.inputs import Progress, inputs_hash
from millwright.plans.warehouse import (
    load_warehouse,
    reconcile_warehouse,
    refresh_warehouse,
)
from millwright.sources.snapshots import read_snapshot
from millwright.sources.warehouse import Warehouse
from millwright.sources.workspace import StageResult, Workspace

# Views included in the run report, keyed by their name in the report, followed by the report's columns.
_REPORTED_VIEWS = {
    "overall": "kpis_overall",
    "month": "kpis_by_month",
    "type_sector": "kpis_by_type_sector",
    "label": "maintenance_by_label",
    "nature": "maintenance_nature_kpis",
}
REPORT_COLUMNS = (
    *(
        "view_name",
        "order_year",
        "order_month",
        "order_type",
        "sector",
        "asset_label",
        "is_total",
    ),
    *(
        "order_count",
        "total_value",
        "mean_value",
        "median_value",
        "maintenance_count",
        "maintenance_value",
    ),
    *("value_pct", "corrective_count", "preventive_count", "corrective_pct"),
)


def run_silver_to_kpis(
    workspace: Workspace,
    orders: DataFrame,
    tags: DataFrame,
    *,
    force: bool = False,
    year: int = model.REPORT_YEAR,
) -> DataFrame:
    """Write orders to Silver, load and reconcile a per-run star schema, and publish all ten views on it.

    Orders that violate a constraint are quarantined without failing the run. A failed stage aborts the run before any
    view is published. A restart resumes after the last finished stage, unless the inputs or code changed or `force` is
    set. Views are session-scoped, so every invocation validates their totals and republishes them.

    Returns the union of the five summary views, labeled by `view_name`, with nulls in columns that a view lacks.
    """
    spark = workspace.spark
    progress = Progress.of(workspace, inputs_hash([orders, tags], year), force=force)
    warehouse = Warehouse(spark, workspace.path(f"warehouses/{progress.run_id}"))

    @cache
    def read_silver() -> DataFrame:
        return read_snapshot(workspace, model.SILVER_LAYER, progress.run_id).rows

    def write_silver() -> StageResult:
        return source_stages.store_silver(
            workspace, orders, progress.run_id, resume=True
        )

    def load() -> StageResult:
        # If a load was interrupted right after publishing, verify it by merging the same orders again.
        load_fn = refresh_warehouse if warehouse.ensure().number else load_warehouse
        return load_fn(workspace, warehouse, read_silver())

    def reconcile() -> StageResult:
        loadable_df = read_silver().filter(is_loadable())
        return reconcile_warehouse(
            workspace,
            warehouse.current().star(),
            loadable_df,
            source_run=progress.run_id,
        )

    progress.run(
        {
            model.SILVER_STAGE: write_silver,
            model.LOAD: load,
            model.WAREHOUSE_CHECK_STAGE: reconcile,
        }
    )
    expected_df = (
        read_silver()
        .filter(is_loadable())
        .agg(*order_totals(), *conditional_totals("maintenance", is_maintenance(year)))
    )
    totals, (star, _) = expected_df.first(), profile_fact_keys(
        warehouse.current().star()
    )
    views.publish_all_views(star, tags, Totals(*totals[:2]), Totals(*totals[2:]), year)
    report_dfs = (
        spark.table(view).withColumn("view_name", lit(name))
        for name, view in _REPORTED_VIEWS.items()
    )
    return union_by_name(*report_dfs).select(*REPORT_COLUMNS)
