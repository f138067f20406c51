"""Streaming jobs that run over a stored table until all input is processed. Reusing `output` resumes a run."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millwright.model import GOLD_KEYS
from millwright.queries import sql
from millwright.queries.kpis import GOLD_TOTALS_SQL
from millwright.sources.workspace import Workspace
from millwright.streaming import jobs
from millwright.streaming.backfill import stream_table


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    follow: Callable,
    table: str,
    needed: Sequence[str] = ("*",),
) -> DataFrame:
    stream_dir = Workspace.at(spark, output).path(f"streams/{follow.__name__}")
    return follow(
        stream_table(spark, data_dir, table, f"{stream_dir}/slices", needed), stream_dir
    ).result()


def stream_form_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a stream of new, late and corrected forms, and return the latest version of each order."""
    return _run_stream_to_completion(
        spark, data_dir, output, jobs.follow_forms, "lake_files"
    )


def stream_gold_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate order totals by month, type and sector."""
    return _run_stream_to_completion(
        spark,
        data_dir,
        output,
        jobs.follow_gold_totals,
        "work_orders",
        [*GOLD_KEYS, "total_value"],
    )


STREAM_GOLD_TOTALS_SQL = GOLD_TOTALS_SQL


def stream_landing_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally count valid, invalid, temporary and late workbooks by arrival day."""
    return _run_stream_to_completion(
        spark, data_dir, output, jobs.follow_arrivals, "lake_files"
    )


STREAM_LANDING_ARRIVALS_SQL = f"""
SELECT make_timestamp(epoch_us(modified_at))::DATE AS arrival_day, order_month,
    count(*) FILTER (status = 'valid') AS valid_files, count(*) FILTER (status = 'invalid') AS invalid_files,
    count(*) FILTER (status = 'temporary') AS temporary_files,
    if(year(arrival_day) * 100 + month(arrival_day) > 202200 + order_month, valid_files, 0) AS late_files
FROM {sql.LANDING_FILES} WHERE order_month IS NOT NULL GROUP BY 1, 2
"""


def stream_run_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each run's state (approved, failed or incomplete) and next stage from a stream of evidence records."""
    return _run_stream_to_completion(
        spark, data_dir, output, jobs.follow_runs, "run_evidence"
    )


STREAM_RUN_MONITOR_SQL = f"""
SELECT run_id, min(e.written_at) AS first_at, max(e.written_at) AS last_at, count(status)::INT AS documented_stages,
    (count(*) FILTER (status = 'REPROVADO'))::INT AS failed_stages,
    CASE {" ".join(f"WHEN count(status) FILTER (stage = 'AB0{n}') = 0 THEN 'AB0{n}'" for n in range(5))} END
        AS next_stage,
    CASE WHEN documented_stages < 5 THEN 'incomplete' WHEN failed_stages > 0 THEN 'failed' ELSE 'approved' END
        AS run_state
FROM run_evidence e LEFT JOIN (
    SELECT run_id, stage, body ->> 'status' AS status FROM {sql.EVIDENCE_RECORDS}
    WHERE (body ->> 'etapa') = stage AND status IN ('APROVADO', 'REPROVADO')
) USING (run_id, stage)
WHERE stage IN ('AB00', 'AB01', 'AB02', 'AB03', 'AB04') GROUP BY run_id
"""
