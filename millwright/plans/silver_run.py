"""Run the five source stages as one idempotent job that is skipped if its inputs were already processed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get_json_object, isnotnull, lit

from millwright import model
from millwright.operators.forms import as_annual_sheet
from millwright.operators.runs import summarize_evidence, find_reusable_runs
from millwright.plans import source_stages
from millwright.plans.inputs import describe_inputs
from millwright.session import run_in_parallel
from millwright.sources.workspace import (
    StageResult,
    Workspace,
    describe_error,
    new_run_id,
)


def run_forms_to_silver(
    workspace: Workspace,
    files: DataFrame,
    legacy_sheet: DataFrame | None,
    classified: DataFrame,
    *,
    force: bool = False,
    year: int = model.REPORT_YEAR,
) -> StageResult:
    """Run and summarize stages AB00 to AB04 under a new run id, or reuse a run with the same inputs.

    Failed checks do not abort the job, so a single run reports every problem. Only runs with complete evidence are
    reused, and a new run reads only forms that the previous run did not process; `force` disables all reuse. If a stage
    raises, the error is recorded in the summary and then re-raised.

    Returns the summary, with one row per stage: its status, row count, problem count and whether it was reused.
    """
    inputs = describe_inputs(
        files,
        [classified] if legacy_sheet is None else [classified, legacy_sheet],
        year,
    )
    if not force:
        matching_runs_df = find_reusable_runs(workspace.evidence()).filter(
            col("fingerprint") == inputs["sha256"]
        )
        if previous_run := matching_runs_df.filter(
            isnotnull("reusable_run_id")
        ).first():
            return _build_run_result(
                workspace, previous_run.reusable_run_id, reused=True
            )

    run_id = new_run_id()
    previous_extraction = (
        None if force else workspace.latest_record(model.REBUILD_STAGE)
    )
    errors = _run_stages(
        workspace, run_id, files, legacy_sheet, classified, year, previous_extraction
    )
    stage_summaries = [
        _summarize_stage(stage, workspace.record(stage, run_id))
        for stage in model.SOURCE_STAGES
    ]
    is_approved = all(
        summary["status"] == model.FINISHED_APPROVED for summary in stage_summaries
    )
    error_messages = [describe_error(error) for error in errors]
    workspace.add_record(
        model.SOURCE_SUMMARY_STAGE,
        run_id,
        is_approved,
        entrada=inputs,
        etapas=stage_summaries,
        erros=error_messages,
    )
    if errors:
        raise errors[0]
    return _build_run_result(workspace, run_id, reused=False)


def _run_stages(
    workspace: Workspace,
    run_id: str,
    files: DataFrame,
    legacy_sheet: DataFrame | None,
    classified: DataFrame,
    year: int,
    previous_extraction: dict | None,
) -> list[Exception]:
    """Run every stage whose input is available, in parallel where possible, and return any exceptions raised."""
    spark, errors = workspace.spark, []

    def try_stage(stage_fn: Callable, *args: object, **kwargs: object):
        try:
            return stage_fn(*args, **kwargs)
        except Exception as error:
            errors.append(error)
            return None

    def rebuild() -> tuple[DataFrame, DataFrame]:
        rebuilt = source_stages.rebuild_annual(
            workspace, files, run_id, earlier=previous_extraction
        )
        return workspace.table(rebuilt.record, "forms"), as_annual_sheet(rebuilt.rows)

    run_inventory = partial(
        try_stage,
        source_stages.inventory_landing,
        workspace,
        files,
        legacy_sheet,
        run_id,
    )
    _, rebuilt = run_in_parallel(spark, run_inventory, partial(try_stage, rebuild))
    forms_df, annual_df = rebuilt or (None, None)

    def reconcile() -> None:
        if rebuilt:
            try_stage(
                source_stages.reconcile_source, workspace, forms_df, annual_df, run_id
            )

    def validate_and_publish() -> None:
        if rebuilt:
            try_stage(
                source_stages.validate_classification,
                workspace,
                annual_df,
                classified,
                run_id,
            )
        try_stage(
            source_stages.publish_silver,
            workspace,
            annual_df,
            classified,
            run_id,
            checked_in=run_id,
            year=year,
        )

    run_in_parallel(spark, reconcile, validate_and_publish)
    return errors


def _summarize_stage(stage: str, record: dict | None) -> dict:
    statuses = {
        model.APPROVED: model.FINISHED_APPROVED,
        model.FAILED: model.FINISHED_WITH_FINDINGS,
    }
    status = statuses[record["status"]] if record else model.INCOMPLETE
    return {"etapa": stage, "status": status, "concluido": record is not None}


def _build_run_result(
    workspace: Workspace, run_id: str, *, reused: bool
) -> StageResult:
    records_df = workspace.evidence(run_id).filter(
        col("stage").isin(*model.SOURCE_STAGES)
    )
    problem_count = get_json_object("body_json", "$.problemas").cast("bigint")
    summary_df = summarize_evidence(
        records_df.withColumn("problem_count", problem_count), "problem_count"
    )
    report_df = summary_df.select(
        "stage", "status", "row_count", "problem_count", lit(reused).alias("reused")
    )
    return StageResult(report_df, workspace.record(model.SOURCE_SUMMARY_STAGE, run_id))
