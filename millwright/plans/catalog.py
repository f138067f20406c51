"""Publish the star schema and its views to a catalog database, so other sessions can query them by name.

Views are stored as SQL over the tables, so they reflect the table contents at query time. With a persistent metastore
they also outlive the application. Without one the data files remain, and republishing only re-registers them.
"""

import re
from collections.abc import Mapping
from functools import partial
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from millwright import model
from millwright.errors import require
from millwright.functions.money import order_totals, conditional_totals
from millwright.operators.maintenance import is_maintenance
from millwright.operators.silver import is_loadable
from millwright.operators.totals import Totals, measure_totals
from millwright.plans.catalog_views import build_view_definitions
from millwright.plans.warehouse import load_warehouse
from millwright.session import run_in_parallel
from millwright.sources import storage
from millwright.sources.warehouse import Warehouse, table_schema
from millwright.sources.workspace import StageResult, Workspace

TABLES = (
    "order_fact",
    *(f"dim_{dimension.name}" for dimension in model.DIMENSIONS),
    "order_tags",
)

# SQL overrides for views that cannot simply sum `order_count`: (orders per row, predicate for tagged orders).
_COVERAGE = {
    "orders": ("1", None),
    "maintenance": ("1", None),
    "cases": ("1", f"documented_case <> '{model.NO_CASE}'"),
    "natures": ("1", f"nature <> '{model.NOT_ASSESSED}'"),
    "nature_kpis": ("if(is_total, order_count, 0)", None),
}


def publish_catalog(
    workspace: Workspace,
    database: str,
    silver: DataFrame,
    tags: DataFrame,
    year: int = model.REPORT_YEAR,
) -> StageResult:
    """Write the star schema of loadable Silver orders and the tags to `database`, then create the views.

    Existing tables are left unchanged and views are replaced. No view is modified unless the new definitions reconcile
    with the Silver totals for both all orders and maintenance orders. Returns the output of `summarize_views`.
    """
    spark = workspace.spark
    require(
        re.fullmatch(r"[a-z]\w*", database, re.ASCII),
        f"{database!r} is not a valid name for a database",
    )
    stage = workspace.begin(model.CATALOG_STAGE)
    with workspace.recording_failure(model.CATALOG_STAGE, banco=database):
        definitions = build_view_definitions(year)
        loadable_df = silver.filter(is_loadable())
        silver_totals, _ = run_in_parallel(
            spark,
            loadable_df.agg(
                *order_totals(),
                *conditional_totals("maintenance", is_maintenance(year)),
            ).first,
            lambda: _ensure_tables(workspace, database, silver, tags),
        )
        expected = [Totals(*silver_totals[:2]), Totals(*silver_totals[2:])]
        candidate_dfs = (
            spark.sql(_inline_view(name, definitions, database))
            for name in ("orders", "natures")
        )
        actual = run_in_parallel(
            spark, *(partial(measure_totals, df) for df in candidate_dfs)
        )
        require(
            actual == expected,
            f"the tables of {database} have {actual}, not {expected}",
        )
        for name, definition in definitions.items():
            define_view(spark, database, name, definition)
        stage.save("views", summarize_views(spark.newSession(), database))
    summary_df = spark.read.parquet(workspace.path(stage.tables["views"]))
    return stage.finish(
        summary_df,
        True,
        banco=database,
        linhas_fato=silver_totals.order_count,
        soma_sql_brl=silver_totals.total_value,
    )


def define_view(spark: SparkSession, database: str, name: str, definition: str) -> None:
    """Create or replace a persistent view. Tables and views referenced in braces in `definition` must exist."""
    dependencies = {
        dependency: f"{database}.`{dependency}`"
        for dependency in _get_dependencies(definition)
    }
    for dependency, qualified_name in dependencies.items():
        require(
            spark.catalog.tableExists(qualified_name),
            f"the view {name} needs {database}.{dependency}",
        )
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.`{name}` AS {definition.format(**dependencies)}"
    )


def summarize_views(spark: SparkSession, database: str) -> DataFrame:
    """Query each view by name in `spark` and return its row count, order count, total value and tagged order count."""

    def build_summary_sql(name: str) -> str:
        order_count_expr, is_tagged = _COVERAGE.get(name, ("order_count", None))
        return f"""
            SELECT '{name}' AS view_name, count(*) AS row_count, coalesce(sum({order_count_expr}), 0) AS order_count,
                CAST(coalesce(sum(total_value) FILTER (WHERE {order_count_expr} > 0), 0) AS {model.MONEY_TYPE}) AS total_value,
                {f"count_if({is_tagged})" if is_tagged else "CAST(NULL AS bigint)"} AS tagged_count
            FROM {database}.`{name}`
        """

    return spark.sql(
        "UNION ALL".join(
            map(build_summary_sql, build_view_definitions(model.REPORT_YEAR))
        )
    )


def _get_dependencies(definition: str) -> set[str]:
    return {name for _, name, _, _ in Formatter().parse(definition) if name}


def _inline_view(name: str, definitions: Mapping[str, str], database: str) -> str:
    """Recursively expand a view into SQL that references only base tables."""
    if name not in definitions:
        return f"{database}.{name}"
    dependencies = {
        dependency: _inline_view(dependency, definitions, database)
        for dependency in _get_dependencies(definitions[name])
    }
    return f"({definitions[name].format(**dependencies)})"


def _ensure_tables(
    workspace: Workspace, database: str, silver: DataFrame, tags: DataFrame
) -> None:
    """Write any missing datasets to the database's dedicated warehouse and register them as external tables."""
    spark = workspace.spark
    root = workspace.path(f"catalogs/{database}")
    if all(spark.catalog.tableExists(f"{database}.{table}") for table in TABLES):
        return
    warehouse = Warehouse(spark, f"{root}/star")
    if not warehouse.ensure().number:
        load_warehouse(workspace, warehouse, silver)
    if not storage.exists(spark, f"{root}/order_tags"):
        staging_path = f"{root}/{storage.VersionStore(spark, root).new_location()}"
        tags.write.parquet(staging_path)
        storage.commit_path(spark, staging_path, f"{root}/order_tags")

    def create_object(ddl: str, path: str) -> None:
        location = storage.qualify_path(spark, path)
        spark.sql(f"CREATE {ddl} LOCATION {{location}}", location=location)

    def create_table(name: str, schema: str, path: str, layout: str = "") -> None:
        create_object(
            f"TABLE IF NOT EXISTS {database}.{name} ({schema}) USING parquet {layout}",
            path,
        )

    version = warehouse.current()
    bucket_clause = (
        f"CLUSTERED BY (order_id) SORTED BY (order_id) INTO {version.buckets} BUCKETS"
        if version.buckets
        else ""
    )
    create_object(f"DATABASE IF NOT EXISTS {database}", root)
    create_table(
        "order_fact",
        table_schema("fact"),
        version.path("fact"),
        f"PARTITIONED BY (month_key) {bucket_clause}",
    )
    spark.catalog.recoverPartitions(f"{database}.order_fact")
    for name in TABLES[1:-1]:
        create_table(name, table_schema(name), version.path(name))
    create_table("order_tags", tags.schema.toDDL(), f"{root}/order_tags")
