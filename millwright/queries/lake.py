"""Queries for lake file manifests, replication and replica drift."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import manifests
from millwright.plans import lake
from millwright.queries import sql
from millwright.sources.ranges import build_range_manifest
from millwright.sources.replicas import TableReplica
from millwright.sources.tables import read_lake, read_table
from millwright.sources.workspace import Workspace

# Small enough to localize drift within a single workbook.
_FORM_RANGE_BYTES = 2048


def file_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a manifest of lake files with size and SHA-256, numbered in deterministic order."""
    return lake.write_manifest(
        Workspace.at(spark, output), read_lake(spark, data_dir)
    ).rows


FILE_MANIFEST_SQL = f"""
SELECT file_path, row_number() OVER (ORDER BY lower(file_path), file_path) AS file_no,
    octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256
FROM lake_files WHERE {sql.IS_MIRRORED}
"""


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each lake and replica folder, used to detect unchanged inputs."""
    stores = {
        "lake": read_lake(spark, data_dir),
        "replica": read_table(spark, data_dir, "replica_files"),
    }
    return manifests.compute_folder_fingerprints(stores)


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that differ between the lake and the replica, without copying any data."""
    stores = read_lake(spark, data_dir), read_table(spark, data_dir, "replica_files")
    return manifests.replica_drift(
        *(
            manifests.build_file_manifest(manifests.filter_mirrored_files(files))
            for files in stores
        )
    )


REPLICA_DRIFT_SQL = f"""
SELECT * FROM (
    SELECT file_path,
        CASE WHEN l.file_path IS NULL THEN 'only_in_replica' WHEN l.file_bytes IS NULL THEN 'unreadable_in_lake'
            WHEN r.file_path IS NULL THEN 'missing_in_replica' WHEN r.file_bytes IS NULL THEN 'unreadable_in_replica'
            WHEN l.file_bytes <> r.file_bytes THEN 'different_bytes' END AS drift,
        sha256(l.file_bytes) AS sha256, sha256(r.file_bytes) AS replica_sha256
    FROM lake_files l FULL JOIN replica_files r USING (file_path)
) WHERE drift IS NOT NULL AND {sql.IS_MIRRORED}
"""


def replica_drift_ranges(
    spark: SparkSession, data_dir: str, range_bytes: int = _FORM_RANGE_BYTES
) -> DataFrame:
    """Return byte ranges that differ between lake and replica, to distinguish truncations, edits and appends."""
    stores = read_lake(spark, data_dir), read_table(spark, data_dir, "replica_files")
    return manifests.find_drifted_ranges(
        *(
            build_range_manifest(manifests.filter_mirrored_files(files), range_bytes)
            for files in stores
        )
    )


REPLICA_DRIFT_RANGES_SQL = f"""
WITH files AS (
    SELECT file_path, drift AS whole, hex(l.file_bytes) AS ours, hex(r.file_bytes) AS theirs,
        greatest(octet_length(l.file_bytes), octet_length(r.file_bytes), 0) AS size
    FROM ({REPLICA_DRIFT_SQL}) LEFT JOIN lake_files l USING (file_path) LEFT JOIN replica_files r USING (file_path)
), ranges AS (
    SELECT file_path, start_byte, least(start_byte + {_FORM_RANGE_BYTES}, size) AS end_byte,
        CASE WHEN whole <> 'different_bytes' THEN whole
            WHEN 2 * start_byte >= greatest(length(ours), 1) THEN 'only_in_replica'
            WHEN 2 * start_byte >= greatest(length(theirs), 1) THEN 'missing_in_replica'
            WHEN substr(ours, 2 * start_byte + 1, {2 * _FORM_RANGE_BYTES})
                <> substr(theirs, 2 * start_byte + 1, {2 * _FORM_RANGE_BYTES}) THEN whole END AS drift
    FROM (SELECT *, unnest(range(0, greatest(size, 1), {_FORM_RANGE_BYTES})) AS start_byte FROM files)
)
SELECT file_path, drift, min(start_byte) AS start_byte, max(end_byte) AS end_byte FROM (
    SELECT *, start_byte - {_FORM_RANGE_BYTES} * rank() OVER (PARTITION BY file_path, drift ORDER BY start_byte) AS run
    FROM ranges WHERE drift IS NOT NULL
) GROUP BY file_path, drift, run
"""


def mirror_lake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage AZ02: add the missing files to a working copy of the replica, and verify every file by its hash."""
    workspace = Workspace.at(spark, output)
    replica = TableReplica(
        spark,
        workspace.path("replica_table"),
        read_table(spark, data_dir, "replica_files"),
    )
    evidence = read_table(spark, data_dir, "run_evidence")
    return lake.mirror_lake(
        workspace, read_lake(spark, data_dir), replica, evidence
    ).rows


MIRROR_LAKE_SQL = f"""
SELECT file_path,
    CASE WHEN l.file_bytes IS NULL THEN 'ERRO' WHEN r.file_path IS NULL THEN 'ENVIADO_VERIFICADO'
        WHEN r.file_bytes IS NULL THEN 'ERRO' WHEN l.file_bytes = r.file_bytes THEN 'REUTILIZADO_VERIFICADO'
        ELSE 'CONFLITO' END AS status,
    sha256(l.file_bytes) AS sha256, sha256(if(r.file_path IS NULL, l.file_bytes, r.file_bytes)) AS replica_sha256
FROM lake_files l LEFT JOIN replica_files r USING (file_path) WHERE {sql.IS_MIRRORED}
"""
