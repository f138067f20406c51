"""Command-line interface: `python -m millwright <command> ...`.

Jobs print their audit record. Exit codes: 0 if approved, 1 if validation fails, and 2 on a `Refused`.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from millwright import queries
from millwright.errors import Refused, require
from millwright.model import (
    FINAL_AUDIT_STAGE,
    LANDING_FOLDER,
    MIRROR_STAGE,
    QUALITY_FOLDER,
    REBUILD_STAGE,
    REPORT_YEAR,
    SILVER_LAYER,
)
from millwright.operators.forms import as_annual_sheet
from millwright.operators.frames import create_literal_df
from millwright.operators.maintenance import filter_maintenance_orders
from millwright.operators.sheets import build_classification_template, workbook_as_sheet
from millwright.operators.silver import is_loadable
from millwright.operators.totals import measure_totals
from millwright.plans import (
    catalog,
    gold,
    gold_run,
    kpi_run,
    lake,
    seals,
    silver_run,
    source_stages,
    views,
    warehouse,
)
from millwright.plans.ledger import refresh_workspace_ledger
from millwright.session import build_session
from millwright.sources import storage
from millwright.sources.folders import look_up_files, read_folder_tree
from millwright.sources.replicas import FolderReplica
from millwright.sources.scratch import scratch_scope
from millwright.sources.snapshots import read_snapshot
from millwright.sources.tables import (
    read_lake,
    read_table,
    read_table_as_stored,
    table_path,
)
from millwright.sources.warehouse import Warehouse
from millwright.sources.workspace import StageResult, Workspace

# Each command accepts the CLI arguments that match its function's parameter names.
_ARGUMENTS = {
    "name": {
        "choices": queries.catalog(),
        "metavar": "name",
        "help": "one of the queries that `list` shows",
    },
    "statement": {"help": "a Spark SQL query"},
    "--data": {"help": "folder of the input tables, or top of the lake's folder tree"},
    "--workspace": {"help": "folder for outputs and evidence"},
    "--run": {"help": "id of an approved Silver run, or of a seal, in the workspace"},
    "--replica": {"help": "top of the replica's folder tree"},
    "--database": {"help": "name of the database in the session's catalog"},
    "--year": {
        "type": int,
        "help": "the year that the forms, or the maintenance views, belong to",
    },
    "--force": {
        "action": "store_true",
        "help": "start a new run and reuse nothing, even if no input has changed",
    },
    "--save": {
        "help": "new folder for the whole result, instead of showing its first rows"
    },
    "--file-format": {
        "choices": ("parquet", "csv", "json"),
        "help": "format of the saved result",
    },
}
# Spreadsheet-compatible CSV options that preserve leading and trailing whitespace.
_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def query(
    spark: SparkSession,
    name: str,
    data: str,
    workspace: Workspace | None = None,
    save: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Run a predefined query and show or save its result."""
    query_fn = queries.catalog()[name]
    require(
        not workspace or "output" in inspect.signature(query_fn).parameters,
        f"{name} needs no workspace",
    )
    _save_or_show(
        (
            query_fn(spark, data, output=workspace.root)
            if workspace
            else query_fn(spark, data)
        ),
        save,
        file_format,
    )


def sql(
    statement: str,
    workspace: Workspace,
    run: str,
    data: str | None = None,
    year: int = REPORT_YEAR,
    save: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Query the warehouse and its views if totals match a Silver run. --data supplies tags for maintenance views."""
    spark = workspace.spark
    orders = _read_silver(workspace, run).filter(is_loadable())
    view = views.publish_kpi_views(
        Warehouse.of(workspace).current().star(), measure_totals(orders)
    )
    if data:
        expected_totals = measure_totals(orders), measure_totals(
            filter_maintenance_orders(orders, year)
        )
        views.publish_maintenance_views(
            view, read_table(spark, data, "order_tags"), *expected_totals, year
        )
    _save_or_show(spark.sql(statement), save, file_format)


def rebuild(
    workspace: Workspace, data: str, force: bool = False, save: str | None = None
) -> StageResult:
    """Rebuild the yearly table from the forms, and show it or save it as CSV for manual sector classification."""
    previous_record = None if force else workspace.latest_record(REBUILD_STAGE)
    result = source_stages.rebuild_annual(
        workspace,
        read_lake(workspace.spark, data, LANDING_FOLDER),
        earlier=previous_record,
    )
    _save_or_show(
        build_classification_template(as_annual_sheet(result.rows)), save, "csv"
    )
    return result


def forms_to_silver(
    workspace: Workspace, data: str, year: int = REPORT_YEAR, force: bool = False
) -> StageResult:
    """Run the five source stages, unless a run with the same inputs exists."""
    spark, legacy = workspace.spark, None
    with suppress(Refused):
        legacy = _read_yearly_sheet(
            spark, data, "legacy_sheet", needed=("order_id", "month_name")
        )
    files = read_lake(spark, data, LANDING_FOLDER)
    classified = _read_yearly_sheet(spark, data, "classified_sheet")
    return silver_run.run_forms_to_silver(
        workspace, files, legacy, classified, force=force, year=year
    )


def forms_to_gold(
    workspace: Workspace,
    data: str,
    replica: str,
    year: int = REPORT_YEAR,
    force: bool = False,
) -> StageResult:
    """Build, mirror and audit the Gold table from the forms, or resume an interrupted run."""
    files = read_lake(workspace.spark, data, LANDING_FOLDER)
    classified = _read_yearly_sheet(
        workspace.spark, data, "classified_sheet", needed=("order_id", "sector")
    )
    return gold_run.run_forms_to_gold(
        workspace, files, classified, FolderReplica(replica), force=force, year=year
    )


def publish_gold(workspace: Workspace, run: str) -> StageResult:
    """Aggregate an approved Silver run into Gold."""
    return gold.publish_gold(workspace, run)


def load_warehouse(workspace: Workspace, run: str) -> StageResult:
    """Load an approved Silver run into the workspace's empty warehouse."""
    return warehouse.load_warehouse(
        workspace, Warehouse.of(workspace), _read_silver(workspace, run)
    )


def refresh_warehouse(workspace: Workspace, run: str) -> StageResult:
    """Merge an approved Silver run into the workspace's warehouse."""
    return warehouse.refresh_warehouse(
        workspace, Warehouse.of(workspace), _read_silver(workspace, run)
    )


def reconcile_warehouse(workspace: Workspace, run: str) -> StageResult:
    """Reconcile the workspace's warehouse against an approved Silver run."""
    star = Warehouse.of(workspace).current().star()
    return warehouse.reconcile_warehouse(
        workspace, star, _read_silver(workspace, run), source_run=run
    )


def silver_to_kpis(
    workspace: Workspace,
    data: str,
    year: int = REPORT_YEAR,
    force: bool = False,
    save: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Build a reconciled star schema from typed orders and compute the KPIs, or resume an interrupted run."""
    orders, tags = (
        read_table(workspace.spark, data, name)
        for name in ("work_orders", "order_tags")
    )
    _save_or_show(
        kpi_run.run_silver_to_kpis(workspace, orders, tags, force=force, year=year),
        save,
        file_format,
    )


def publish_catalog(
    workspace: Workspace, run: str, data: str, database: str, year: int = REPORT_YEAR
) -> StageResult:
    """Publish an approved Silver run and the tags in --data to a database as tables and persistent views."""
    tags = read_table(workspace.spark, data, "order_tags")
    return catalog.publish_catalog(
        workspace, database, _read_silver(workspace, run), tags, year
    )


def mirror(workspace: Workspace, replica: str, data: str | None = None) -> StageResult:
    """Copy the workspace's snapshots and quality findings, or the lake in --data, to a replica and verify the copy."""
    return lake.mirror_lake(
        workspace,
        _read_lake(workspace, data),
        FolderReplica(replica),
        workspace.evidence(),
    )


def mirror_folder(workspace: Workspace, data: str, replica: str) -> StageResult:
    """Copy every file under --data, regardless of size, to a replica and verify the copy."""
    return lake.mirror_folder(workspace, data, replica)


def seal_folder(workspace: Workspace, data: str) -> StageResult:
    """Write a checksum manifest for all files under --data, hashing byte ranges in parallel even within one file."""
    return seals.write_checksum_manifest(workspace, data)


def verify_folder(workspace: Workspace, data: str, run: str) -> StageResult:
    """Verify original or copied files under --data against a checksum manifest and list mismatched byte ranges."""
    return seals.verify_folder(workspace, data, run)


def audit(workspace: Workspace, replica: str, data: str | None = None) -> StageResult:
    """Audit every run against its snapshots and their replica, then the lake against its last approved mirror."""
    stores = (
        read_folder_tree(workspace.spark, root, "datalake")
        for root in (workspace.root, replica)
    )
    run_audit = lake.final_audit(
        workspace, refresh_workspace_ledger(workspace).rows, *stores, unsummarised=True
    )
    mirror_audit = lake.audit_last_mirror(workspace, _read_lake(workspace, data))
    return (
        mirror_audit if run_audit.approved and not mirror_audit.approved else run_audit
    )


COMMANDS = (
    query,
    sql,
    rebuild,
    forms_to_silver,
    forms_to_gold,
    publish_gold,
    load_warehouse,
    refresh_warehouse,
    reconcile_warehouse,
    silver_to_kpis,
    publish_catalog,
    mirror,
    mirror_folder,
    seal_folder,
    verify_folder,
    audit,
)


def _read_yearly_sheet(
    spark: SparkSession, data: str, name: str, needed: Sequence[str] = ()
) -> DataFrame:
    """Read a yearly sheet from `<name>.parquet` in the data directory, falling back to `<name>.xlsx`."""
    if storage.exists(spark, table_path(data, name)):
        sheet = read_table_as_stored(spark, data, name)
    else:
        require(
            storage.exists(spark, f"{data}/{name}.xlsx"),
            f"{data} has neither {name}.parquet nor {name}.xlsx",
        )
        path_df = create_literal_df(
            spark, [{"file_path": f"{name}.xlsx"}], "file_path string"
        )
        sheet = workbook_as_sheet(look_up_files(data, path_df))
    require(set(needed) <= set(sheet.columns), f"{name} must have the columns {needed}")
    return sheet


def _read_lake(workspace: Workspace, data: str | None) -> DataFrame:
    """Read the lake at `data` if given; otherwise read the workspace's lake, excluding mirror and audit output."""
    if data:
        return read_lake(workspace.spark, data)
    stages = set(
        storage.list_names(workspace.spark, workspace.path(QUALITY_FOLDER))
    ) - {MIRROR_STAGE, FINAL_AUDIT_STAGE}
    return read_folder_tree(
        workspace.spark,
        workspace.root,
        "datalake",
        *(f"{QUALITY_FOLDER}/{s}" for s in stages),
    )


def _read_silver(workspace: Workspace, run: str) -> DataFrame:
    return read_snapshot(workspace, SILVER_LAYER, run).rows


def _save_or_show(df: DataFrame, save: str | None, file_format: str) -> None:
    if save:
        df.write.format(file_format).options(
            **(_CSV if file_format == "csv" else {})
        ).save(save)
    else:
        df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millwright", description="Work-order jobs and queries on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        parameters = inspect.signature(command).parameters
        for flag, settings in _ARGUMENTS.items():
            if parameter := parameters.get(flag.lstrip("-").replace("-", "_")):
                argument = subparser.add_argument(
                    flag, default=parameter.default, **settings
                )
                argument.required = parameter.default is parameter.empty
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = vars(_build_parser().parse_args(argv))
    if (command := options.pop("command")) is None:
        for name, query_fn in queries.catalog().items():
            print(f"{name:28} {query_fn.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("millwright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = spark
    if options["workspace"]:
        options["workspace"] = Workspace.at(spark, options["workspace"])
    try:
        with scratch_scope(spark):
            result = command(**options)
    except Refused as exc:
        print(f"refused: {exc}", file=sys.stderr)
        return 2
    if result is None:
        return 0
    print(json.dumps(result.record, ensure_ascii=False, indent=2))
    return 0 if result.approved else 1
