"""Aggregate validation findings into pass/fail verdicts."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, col, count, lit

from millwright.operators.frames import union_by_name, with_empty_groups


@dataclass(frozen=True)
class StageChecks:
    """A stage's validation rules and findings. Each finding names the violated rule in its `rule` column."""

    stage: str
    rules: Sequence[str]
    findings: DataFrame


def compute_verdicts(
    stages: Sequence[StageChecks], warning_rules: Collection[str] = ()
) -> DataFrame:
    """Return one row per declared rule, with its finding count and the rule, stage and run verdicts.

    Rules in `warning_rules` are reported, but do not fail their stage or the run.
    """
    stage_findings = [
        with_empty_groups(
            checks.findings.select("rule", lit(1).alias("finding")),
            "rule",
            checks.rules,
        ).withColumn("stage", lit(checks.stage))
        for checks in stages
    ]
    counts = (
        union_by_name(*stage_findings)
        .groupBy("stage", "rule")
        .agg(count("finding").alias("finding_count"))
    )
    passed = col("finding_count") == 0
    passed_or_warning = passed | col("rule").isin(*warning_rules)
    # These windows are cheap: their input has only one row per declared rule.
    return counts.withColumns(
        {
            "passed": passed,
            "stage_passed": bool_and(passed_or_warning).over(
                Window.partitionBy("stage")
            ),
            "run_passed": bool_and(passed_or_warning).over(Window.partitionBy()),
        }
    )
