"""Write a checksum manifest for a directory tree, and later verify the tree or a replica against it.

The manifest (a "seal") holds a checksum per byte range and is written once. Verification reads only the tree being
checked, so it detects corruption even when an archive's source no longer exists, and reports which byte ranges to
fetch again. Neither job modifies the tree.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull

from millwright import model
from millwright.errors import require
from millwright.functions.digests import fingerprint, rows_fingerprint
from millwright.functions.files import is_lock_file
from millwright.functions.money import sum_or_zero
from millwright.functions.rules import count_by_value
from millwright.operators import manifests
from millwright.sources import storage
from millwright.sources.folders import read_folder_tree
from millwright.sources.ranges import RANGE_BYTES, RANGE_COLUMNS, build_range_manifest
from millwright.sources.workspace import StageResult, Workspace


def write_checksum_manifest(
    workspace: Workspace,
    folder: str,
    run_id: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> StageResult:
    """Write byte-range checksums for all non-lock files. The stage is approved if files exist and all are readable."""
    manifest_df = build_range_manifest(_files(workspace, folder), range_bytes)
    stage = workspace.begin(model.SEAL_STAGE, run_id)
    ranges = stage.save(
        "ranges",
        manifest_df,
        sha256_inventario=rows_fingerprint(RANGE_COLUMNS),
        arquivos_previstos=count_if(col("start_byte") == 0),
        bytes=sum_or_zero(col("end_byte") - col("start_byte")),
        problemas=count_if(isnull("sha256")),
    )
    is_approved = ranges.count > 0 and not ranges.figures["problemas"]
    return stage.finish(
        ranges.rows, is_approved, bytes_por_faixa=range_bytes, **ranges.figures
    )


def verify_folder(
    workspace: Workspace, folder: str, manifest_run_id: str, run_id: str | None = None
) -> StageResult:
    """Write the output of `find_drifted_ranges` for an approved manifest (the lake side) and `folder` (the replica).

    The stage is approved if every file in the manifest is present and byte-identical. As with a mirror, extra files are
    reported but do not fail the check. Raises if the manifest table has changed since it was written.
    """
    manifest_record = workspace.record(model.SEAL_STAGE, manifest_run_id) or {}
    require(
        manifest_record.get("status") == model.APPROVED,
        f"run {manifest_run_id} has no approved seal",
    )
    expected_df = workspace.table(manifest_record, "ranges")
    require(
        fingerprint(expected_df).sha256 == manifest_record["sha256_inventario"],
        f"the seal of run {manifest_run_id} has changed",
    )
    actual_df = build_range_manifest(
        _files(workspace, folder), manifest_record["bytes_por_faixa"]
    )

    stage = workspace.begin(model.SEAL_CHECK_STAGE, run_id)
    is_extra_file = (col("drift") == manifests.ONLY_IN_REPLICA) & (
        col("start_byte") == 0
    )
    findings = stage.save(
        "findings",
        manifests.find_drifted_ranges(expected_df, actual_df),
        problemas=count_if(~is_extra_file),
        contagem=count_by_value(col("drift"), manifests.DRIFT_TYPES),
    )
    return stage.finish(
        findings.rows,
        not findings.figures["problemas"],
        source_run=manifest_run_id,
        **findings.figures,
    )


def _files(workspace: Workspace, folder: str) -> DataFrame:
    spark = workspace.spark
    require(
        not storage.is_within_folder(spark, workspace.root, folder),
        f"the workspace must lie outside {folder}",
    )
    return read_folder_tree(spark, folder, "").filter(~is_lock_file())
