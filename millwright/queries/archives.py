"""Queries over the output files of past runs, in the lake and in other projects' archived lakes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millwright.model import GOLD_LAYER, SILVER_LAYER, Layer
from millwright.operators import archives
from millwright.operators.manifests import build_file_manifest
from millwright.plans import lake
from millwright.plans.reproduction import reproduce_runs
from millwright.queries import sql
from millwright.session import run_in_parallel
from millwright.sources import storage
from millwright.sources.tables import read_lake, read_table, table_path
from millwright.sources.workspace import Workspace

_APPROVED_RECORDS = f"""(
    SELECT * FROM {sql.EVIDENCE_RECORDS.replace("run_evidence", "archive_evidence")} WHERE (body ->> 'status') = 'APROVADO'
)"""


def _read_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_evidence")


def _open_layer_snapshots(
    spark: SparkSession, data_dir: str, layer: Layer, columns: Sequence[str]
) -> DataFrame:
    return archives.open_snapshots(
        read_lake(spark, data_dir, layer.folder),
        _read_evidence(spark, data_dir),
        layer,
        columns,
    )


def _read_archive_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("archive_files", "archive_evidence")
    ]


def check_snapshot_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each Silver and Gold file is approved and still matches its approved checksum."""
    return archives.snapshot_verdicts(
        build_file_manifest(read_lake(spark, data_dir)), _read_evidence(spark, data_dir)
    )


CHECK_SNAPSHOT_EVIDENCE_SQL = f"""
SELECT file_path, layer, f.run_id,
    CASE WHEN body IS NULL THEN 'no_evidence'
        WHEN (body ->> 'status') IS DISTINCT FROM 'APROVADO' THEN 'not_approved'
        WHEN (body ->> 'parquet') IS DISTINCT FROM file_path THEN 'wrong_path'
        WHEN (body ->> 'sha256_parquet') = sha256(file_bytes) THEN 'ok' ELSE 'wrong_hash' END AS verdict
FROM (
    SELECT *, string_split(file_path, '/')[3] AS run_id, CASE
        WHEN regexp_full_match(file_path, 'datalake/02_silver/[^/]+/os_2022_silver[.]parquet') THEN 'silver'
        WHEN regexp_full_match(file_path, 'datalake/03_gold/[^/]+/kpis_mes_tipo_setor[.]parquet') THEN 'gold'
    END AS layer FROM lake_files
) f LEFT JOIN {sql.EVIDENCE_RECORDS} r ON r.run_id = f.run_id AND r.stage = if(layer = 'silver', 'AB04', 'GO01')
WHERE layer IS NOT NULL
"""


def check_snapshot_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the columns and recorded row count of each Silver and Gold snapshot using only Parquet footers."""
    return archives.footer_verdicts(
        read_lake(spark, data_dir), _read_evidence(spark, data_dir)
    )


def read_approved_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the orders, with their run id, from every Silver snapshot that passes approval, hash and schema checks."""
    files = read_lake(spark, data_dir, SILVER_LAYER.folder)
    return lake.read_approved_snapshots(
        Workspace.at(spark, output), files, _read_evidence(spark, data_dir)
    ).rows


def check_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the control totals of each approved Silver snapshot and compare them with its evidence."""
    snapshots = _open_layer_snapshots(
        spark, data_dir, SILVER_LAYER, archives.RECOUNTED_COLUMNS
    )
    return archives.recount_snapshots(snapshots, _read_evidence(spark, data_dir))


def recompute_gold_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that aggregating Silver reproduces Gold for each run where both files are approved."""
    layers = run_in_parallel(
        spark,
        lambda: _open_layer_snapshots(
            spark, data_dir, SILVER_LAYER, archives.AGGREGATED_COLUMNS
        ),
        lambda: _open_layer_snapshots(
            spark, data_dir, GOLD_LAYER, list(GOLD_LAYER.types)
        ),
    )
    return archives.recompute_gold(*layers)


def check_silver_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each archived classified workbook can be promoted to Silver.

    A single approval must cover both the workbook and its annual table.
    """
    files, evidence = _read_archive_tables(spark, data_dir)
    return archives.silver_gate(build_file_manifest(files), evidence)


CHECK_SILVER_GATE_SQL = f"""
WITH copies AS (
    SELECT archive_id, sha256(file_bytes) AS manual_sha256,
        regexp_extract(file_path, '^quality/AB02/manual-([^/]+)/classificacao_setor_os_2022[.]xlsx$', 1) AS run_id
    FROM archive_files WHERE run_id <> ''
), pairs AS (
    SELECT c.*, sha256(file_bytes) AS source_sha256 FROM copies c LEFT JOIN archive_files f
        ON f.archive_id = c.archive_id AND file_path = 'quality/AB01/' || run_id || '/A-OS_2022_gerado.xlsx'
), approvals AS (
    SELECT archive_id, run_id AS check_id, body ->> 'sha256_origem' AS source, body ->> 'sha256_manual' AS manual
    FROM {_APPROVED_RECORDS}
    WHERE stage = 'AB03' AND source IS NOT NULL AND manual IS NOT NULL AND {sql.is_json_field_empty("body", "divergencias")}
        AND {sql.json_integer_field("body", "linhas_origem")} = {sql.json_integer_field("body", "linhas_manual")}
)
SELECT archive_id, run_id, source_sha256, manual_sha256,
    CASE WHEN source_sha256 IS NULL OR manual_sha256 IS NULL THEN 'input_missing'
        WHEN bool_or(source = source_sha256 AND manual = manual_sha256) THEN 'admitted'
        WHEN bool_or(manual = manual_sha256) THEN 'source_changed'
        WHEN bool_or(source = source_sha256) THEN 'manual_changed' ELSE 'not_approved' END AS verdict,
    max(check_id) FILTER (source = source_sha256 AND manual = manual_sha256) AS approved_run_id
FROM pairs LEFT JOIN approvals USING (archive_id) GROUP BY 1, 2, 3, 4
"""


def reproduce_archived_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check that each archived run's Silver and Gold can be reproduced from its approved classified workbook."""
    return reproduce_runs(
        Workspace.at(spark, output), *_read_archive_tables(spark, data_dir)
    ).rows


def silver_order_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track when each order was added, corrected, withdrawn or restored across each archive's approved Silver runs."""
    return lake.write_order_history(
        Workspace.at(spark, output), *_read_archive_tables(spark, data_dir)
    ).rows


def audit_last_mirror(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit each archive for files added, removed or changed since its last approved mirror, and for unapproved Silver.

    A data directory without archives is treated as one lake and compared with the last `mirror_lake` run in `output`.
    """
    workspace = Workspace.at(spark, output)
    if storage.exists(spark, table_path(data_dir, "archive_files")):
        return lake.audit_archived_mirrors(
            workspace, *_read_archive_tables(spark, data_dir)
        ).rows
    has_evidence = storage.exists(spark, table_path(data_dir, "run_evidence"))
    evidence = _read_evidence(spark, data_dir) if has_evidence else None
    return lake.audit_last_mirror(workspace, read_lake(spark, data_dir), evidence).rows


AUDIT_LAST_MIRROR_SQL = f"""
WITH files AS (
    SELECT archive_id, file_path, sha256(file_bytes) AS hash FROM archive_files WHERE {sql.IS_MIRRORED}
), mirrors AS (
    SELECT archive_id, max(run_id) AS mirror_run_id, arg_max(body, run_id) AS body
    FROM {_APPROVED_RECORDS} WHERE stage = 'AZ02' GROUP BY archive_id
), entries AS (
    SELECT archive_id, entry ->> 'path' AS file_path, entry ->> 'sha256' AS listed, entry ->> 'status' AS status
    FROM (SELECT archive_id, unnest(json_extract(body, '$.arquivos[*]')) AS entry FROM mirrors)
), seals AS (
    SELECT archive_id, body ->> 'parquet' AS file_path, body ->> 'sha256_parquet' AS hash FROM {_APPROVED_RECORDS}
    WHERE stage = 'AB04' AND run_id = string_split(file_path, '/')[3]
), facts AS (
    SELECT archive_id, 'file' AS kind FROM files
    UNION ALL SELECT archive_id, 'entry' FROM entries
    UNION ALL SELECT archive_id, 'new' FROM files ANTI JOIN entries USING (archive_id, file_path)
    UNION ALL SELECT archive_id, 'lost' FROM entries ANTI JOIN files USING (archive_id, file_path)
    UNION ALL SELECT archive_id, 'changed' FROM entries JOIN files USING (archive_id, file_path)
        WHERE (listed = hash) IS NOT TRUE
    UNION ALL SELECT archive_id, 'unverified' FROM entries
        WHERE (status IN ('ENVIADO_VERIFICADO', 'REUTILIZADO_VERIFICADO')) IS NOT TRUE
    UNION ALL SELECT archive_id, 'silver' FROM files ANTI JOIN seals USING (archive_id, file_path, hash)
        WHERE regexp_full_match(file_path, '(?s)datalake/02_silver/.+/os_2022_silver[.]parquet')
    UNION ALL SELECT archive_id, NULL FROM archive_files UNION ALL SELECT archive_id, NULL FROM archive_evidence
)
SELECT archive_id, mirror_run_id, count(*) FILTER (kind = 'file') AS file_count,
    count(*) FILTER (kind = 'new') AS new_files, count(*) FILTER (kind = 'lost') AS lost_files,
    count(*) FILTER (kind = 'changed') AS changed_files, count(*) FILTER (kind = 'unverified') AS unverified_files,
    count(*) FILTER (kind = 'silver') AS unapproved_silver,
    (file_count > 0 AND file_count = max(planned) AND file_count = count(*) FILTER (kind = 'entry')
        AND count(kind) = 2 * file_count) IS TRUE AS passed
FROM facts LEFT JOIN (
    SELECT archive_id, mirror_run_id, {sql.json_integer_field("body", "arquivos_previstos")} AS planned FROM mirrors
) USING (archive_id) GROUP BY 1, 2
"""
