"""Aggregate the data quality checks of several stages into one pass/fail result."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millwright import model
from millwright.operators import silver
from millwright.operators.classification import (
    CLASSIFICATION_RULES,
    classification_findings,
)
from millwright.operators.verdicts import StageChecks, compute_verdicts
from millwright.plans.source_stages import rule_counts
from millwright.sources.workspace import StageResult, Workspace


def record_quality_results(
    workspace: Workspace,
    annual: DataFrame,
    classified: DataFrame,
    orders: DataFrame,
    run_id: str | None = None,
    *,
    warnings: Collection[str] = (),
) -> StageResult:
    """Count the findings from the classification, type conversion and warehouse constraint checks.

    Appends one record per stage and one for the run. Rules listed in `warnings` do not cause a failure.
    """
    stage = workspace.begin(model.VERDICT, run_id)
    type_errors_df = (
        silver.typed_rows(classified).select(col("error").alias("rule")).dropna()
    )
    stage_checks = [
        StageChecks(
            model.CLASSIFICATION_CHECK_STAGE,
            CLASSIFICATION_RULES,
            classification_findings(annual, classified),
        ),
        StageChecks(model.SILVER_STAGE, silver.TYPING_RULES, type_errors_df),
        StageChecks(
            model.LOAD, silver.CONSTRAINT_RULES, silver.constraint_findings(orders)
        ),
    ]
    verdicts_df = stage.save("verdicts", compute_verdicts(stage_checks, warnings)).rows
    # Safe to collect: there is only one row per declared rule.
    results = verdicts_df.collect()
    for checks in stage_checks:
        stage_rows = [row for row in results if row.stage == checks.stage]
        counts = {row.rule: row.finding_count for row in stage_rows}
        fields = {
            "divergencias": rule_counts(counts),
            "problemas": sum(counts.values()),
        }
        workspace.add_record(
            checks.stage, stage.run_id, stage_rows[0].stage_passed, **fields
        )
    return stage.finish(
        verdicts_df,
        results[0].run_passed,
        problemas=sum(row.finding_count for row in results),
    )
