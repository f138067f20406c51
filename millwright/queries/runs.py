"""Queries over the evidence records of past runs.

Given an `output`, these queries read the evidence through that workspace's ledger, so that no record is parsed twice.
"""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import runs
from millwright.plans import lake
from millwright.plans.ledger import refresh_table_ledger
from millwright.queries import sql
from millwright.queries.sql import json_integer_field, is_json_field_empty
from millwright.sources.tables import read_lake, read_table
from millwright.sources.workspace import Workspace

_FIVE_STAGES = "['AB00', 'AB01', 'AB02', 'AB03', 'AB04']"
_RUNS = f"""(
    SELECT *,
        json_transform(origem -> 'etapas', '[{{"etapa": "VARCHAR", "status": "VARCHAR", "concluido": "JSON"}}]')
            AS steps,
        list_sort(list_distinct([coalesce(s.etapa, '') FOR s IN steps])) = {_FIVE_STAGES}
            AND list_count([ab00, ab01, ab02, ab03, ab04]) = 5 AS is_complete
    FROM (
        PIVOT (SELECT run_id, lower(stage) AS stage, body FROM {sql.EVIDENCE_RECORDS} WHERE stage = upper(stage))
        ON stage IN ('origem', 'ab00', 'ab01', 'ab02', 'ab03', 'ab04', 'go01') USING max(body) GROUP BY run_id
    ) WHERE origem IS NOT NULL
)"""


def _read_evidence(spark: SparkSession, data_dir: str, output: str | None) -> DataFrame:
    records = read_table(spark, data_dir, "run_evidence")
    return (
        refresh_table_ledger(Workspace.at(spark, output), "run_evidence", records).rows
        if output
        else records
    )


def compact_evidence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add new evidence to the workspace's typed ledger and return the ledger's record counts by stage."""
    return runs.count_records_by_stage(
        _read_evidence(spark, data_dir, Workspace.at(spark, output).root)
    )


COMPACT_EVIDENCE_SQL = f"""
SELECT stage, count(*) AS record_count, count(*) - count(body) AS damaged_count,
    count(*) FILTER (status = 'APROVADO') AS approved_count, count(*) FILTER (status = 'REPROVADO') AS failed_count,
    max(run_id) FILTER (status = 'APROVADO') AS approved_run_id
FROM run_evidence LEFT JOIN (SELECT run_id, stage, body, body ->> 'status' AS status FROM {sql.EVIDENCE_RECORDS})
    USING (run_id, stage)
GROUP BY stage
"""


def scan_evidence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the parseable evidence records from all stages as one typed table."""
    return runs.summarize_evidence(_read_evidence(spark, data_dir, output))


SCAN_EVIDENCE_SQL = f"""
SELECT run_id, stage, written_at, body ->> 'status' AS status, body ->> 'source_run' AS source_run,
    CASE stage WHEN 'AB00' THEN {json_integer_field("body", "documentos_validos")}
        WHEN 'AB01' THEN {json_integer_field("body", "linhas_geradas")}
        WHEN 'AB02' THEN {json_integer_field("body", "linhas_geradas")}
        WHEN 'AB03' THEN {json_integer_field("body", "linhas_manual")}
        WHEN 'AB04' THEN {json_integer_field("body", "linhas")}
        WHEN 'GO01' THEN {json_integer_field("body", "os_registradas")}
        WHEN 'SQL01' THEN {json_integer_field("body", "linhas_fato")}
        WHEN 'ORIGEM' THEN {json_integer_field("body", "entrada.arquivos_landing")} END AS row_count,
    TRY_CAST(CASE stage WHEN 'AB01' THEN body ->> 'valor_total_gerado' WHEN 'AB04' THEN body ->> 'custo_total_brl'
        WHEN 'GO01' THEN body ->> 'valor_registrado_brl' WHEN 'SQL01' THEN body ->> 'soma_sql_brl' END
        AS DECIMAL(18, 2)) AS total_value,
    (CASE WHEN json_type(findings) = 'ARRAY' THEN json_array_length(findings) END)::INT AS finding_count
FROM (
    SELECT *, CASE WHEN stage = 'AB02' THEN body -> 'erros'
        WHEN stage IN ('AB03', 'SQL01') THEN body -> 'divergencias' END AS findings
    FROM {sql.EVIDENCE_RECORDS}
)
"""


def latest_approved_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest classification approval that permits publishing Silver, per pair of input hashes."""
    return runs.get_latest_approvals(_read_evidence(spark, data_dir, output))


LATEST_APPROVED_RUN_SQL = f"""
SELECT body ->> 'sha256_origem' AS source_sha256, body ->> 'sha256_manual' AS manual_sha256, count(*) AS check_count,
    max(run_id) FILTER (
        (body ->> 'status') = 'APROVADO' AND {is_json_field_empty("body", "divergencias")}
        AND {json_integer_field("body", "linhas_origem")} = {json_integer_field("body", "linhas_manual")}
    ) AS approved_run_id
FROM {sql.EVIDENCE_RECORDS} WHERE stage = 'AB03' AND source_sha256 IS NOT NULL AND manual_sha256 IS NOT NULL GROUP BY 1, 2
"""


def equivalent_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest reusable run with complete evidence for each input fingerprint."""
    return runs.find_reusable_runs(_read_evidence(spark, data_dir, output))


EQUIVALENT_RUN_SQL = f"""
SELECT fingerprint, count(*) AS run_count, max(run_id) FILTER (reusable) AS reusable_run_id,
    last(status ORDER BY run_id) FILTER (reusable) AS reusable_status
FROM (
    SELECT run_id, origem ->> '$.entrada.sha256' AS fingerprint, origem ->> 'status' AS status,
        is_complete AND {is_json_field_empty("ab00", "erro_leitura_anual")} AND len(steps) = len([
            s FOR s IN steps IF s.concluido = 'true' AND s.status IN ('CONCLUIDO_APROVADO', 'CONCLUIDO_COM_PENDENCIAS')
        ]) AS reusable
    FROM {_RUNS}
) WHERE fingerprint IS NOT NULL GROUP BY fingerprint
"""


def check_lineage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check that row counts and hashes are consistent across all five stages of each run."""
    return runs.compute_lineage_verdicts(
        _read_evidence(spark, data_dir, output), read_lake(spark, data_dir)
    )


CHECK_LINEAGE_SQL = f"""
SELECT *, verdict IN ('waived', 'approved') AS passed FROM (SELECT run_id, CASE
    WHEN is_complete IS NOT TRUE THEN 'incomplete'
    WHEN len(steps) <> len([
        s FOR s, n IN steps
        IF s.status = 'CONCLUIDO_APROVADO' OR s.etapa = 'AB00' AND s.status = 'CONCLUIDO_COM_PENDENCIAS'
            OR list_contains([later.etapa FOR later IN steps[n + 1:]], s.etapa)
    ]) THEN 'not_approved'
    WHEN ((ab00 ->> 'status') = 'APROVADO' OR waived) IS NOT TRUE THEN 'inventory_failed'
    WHEN (n = {json_integer_field("ab01", "linhas_geradas")} AND n = {json_integer_field("ab02", "documentos_landing")}
        AND n = {json_integer_field("ab02", "linhas_geradas")} AND n = {json_integer_field("ab03", "linhas_manual")}
        AND n = {json_integer_field("ab04", "linhas")} AND n = {json_integer_field("ab04", "os_distintas")}
    ) IS NOT TRUE THEN 'counts_differ'
    WHEN ((ab02 ->> 'planilha_sha256') = (ab03 ->> 'sha256_origem')
        AND (ab03 ->> 'sha256_manual') = (ab04 ->> 'sha256_classificacao')) IS NOT TRUE THEN 'hashes_differ'
    WHEN ((ab04 ->> 'parquet') IN (SELECT file_path FROM lake_files)) IS NOT TRUE THEN 'silver_missing'
    WHEN waived THEN 'waived' ELSE 'approved' END AS verdict
FROM (
    SELECT *, {json_integer_field("ab00", "documentos_validos")} AS n, {json_integer_field("ab00", "linhas_anual")} AS legacy,
        (ab00 ->> 'status') = 'REPROVADO' AND legacy IS NOT NULL AND legacy IS DISTINCT FROM n
        AND {is_json_field_empty("ab00", "erro_leitura_anual")} AND {is_json_field_empty("ab00", "arquivos_invalidos")}
        AND {is_json_field_empty("ab00", "arquivos_sem_codigo")} AND {is_json_field_empty("ab00", "nomes_repetidos")}
        AND {is_json_field_empty("ab00", "codigos_repetidos")} AS waived
    FROM {_RUNS}
))
"""


def final_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage FINAL01: validate Silver, Gold, the replica and the warehouse against each run's evidence."""
    stores = read_lake(spark, data_dir), read_table(spark, data_dir, "replica_files")
    return lake.final_audit(
        Workspace.at(spark, output), _read_evidence(spark, data_dir, output), *stores
    ).rows


FINAL_AUDIT_SQL = f"""
WITH files AS (
    SELECT file_path, sha256(l.file_bytes) AS hash, l.file_bytes = r.file_bytes AS mirrored
    FROM lake_files l LEFT JOIN replica_files r USING (file_path)
), checked AS (
    SELECT body ->> 'source_run' AS run_id, last(body ORDER BY r.run_id) AS sql01
    FROM {sql.EVIDENCE_RECORDS} r WHERE stage = 'SQL01' AND (body ->> 'status') = 'APROVADO' GROUP BY 1
), runs AS (SELECT *, {json_integer_field("ab04", "linhas")} AS n FROM {_RUNS} LEFT JOIN checked USING (run_id))
SELECT run_id,
    ((ab04 ->> 'status') = 'APROVADO' AND s.hash IS NOT NULL AND n = {json_integer_field("ab04", "os_distintas")})
        IS TRUE AS silver_ok,
    ((go01 ->> 'status') = 'APROVADO' AND (go01 ->> 'source_run') = run_id AND g.hash IS NOT NULL
        AND n = {json_integer_field("go01", "os_registradas")}
        AND TRY_CAST(go01 ->> 'valor_registrado_brl' AS DECIMAL(38, 9))
            = TRY_CAST(ab04 ->> 'custo_total_brl' AS DECIMAL(38, 9))) IS TRUE AS gold_ok,
    (s.mirrored AND g.mirrored) IS TRUE AS replica_ok,
    ({is_json_field_empty("sql01", "divergencias")} AND {is_json_field_empty("sql01", "erro")}
        AND TRY_CAST(sql01 ->> 'soma_silver_brl' AS DECIMAL(38, 9))
            = TRY_CAST(sql01 ->> 'soma_sql_brl' AS DECIMAL(38, 9))
        AND n = {json_integer_field("sql01", "linhas_silver")} AND n = {json_integer_field("sql01", "linhas_fato")}
        AND n = {json_integer_field("sql01", "linhas_join")} AND n = {json_integer_field("sql01", "os_distintas_sql")})
        IS TRUE AS warehouse_ok,
    silver_ok AND gold_ok AND replica_ok AND warehouse_ok AS passed
FROM runs
LEFT JOIN files s ON s.file_path = (ab04 ->> 'parquet') AND s.hash = (ab04 ->> 'sha256_parquet')
LEFT JOIN files g ON g.file_path = (go01 ->> 'parquet') AND g.hash = (go01 ->> 'sha256_parquet')
"""


def run_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize each run's lineage, final audit result and reuse status from a single ledger."""
    root = Workspace.at(spark, output).root
    evidence = _read_evidence(spark, data_dir, root)
    files = read_lake(spark, data_dir)
    audit = lake.final_audit(
        Workspace.at(spark, root),
        evidence,
        files,
        read_table(spark, data_dir, "replica_files"),
    )
    return runs.summarize_run_health(
        runs.compute_lineage_verdicts(evidence, files),
        audit.rows,
        runs.find_reusable_runs(evidence),
    )


RUN_HEALTH_SQL = f"""
SELECT run_id, verdict AS lineage, silver_ok, gold_ok, replica_ok, warehouse_ok,
    reusable_run_id IS NOT NULL AS reusable, chains.passed AND audits.passed AS healthy
FROM ({CHECK_LINEAGE_SQL}) chains JOIN ({FINAL_AUDIT_SQL}) audits USING (run_id)
LEFT JOIN ({EQUIVALENT_RUN_SQL}) ON reusable_run_id = run_id
"""
