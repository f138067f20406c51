"""Validation of lakes against their latest approved mirror. Every table has an `archive_id` that isolates each lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, isnotnull, lit, max_by, struct

from millwright.functions.money import sum_or_zero
from millwright.functions.rules import all_of, all_failed_rules
from millwright.functions.text import is_one_of
from millwright.model import APPROVED, MIRROR_STAGE
from millwright.operators.evidence import as_count, get_readable_records
from millwright.operators.frames import union_by_name
from millwright.operators.manifests import REUSED, UPLOADED

MIRROR_FINDINGS = (
    "new_files",
    "lost_files",
    "changed_files",
    "unverified_files",
    "unapproved_silver",
)


def get_latest_mirrors(evidence: DataFrame) -> DataFrame:
    """Return the `mirror_run_id`, `planned_files` count and file `listing` of each lake's latest approved mirror."""
    listing = col("body.arquivos").alias("listing")
    planned_files = as_count(col("body.arquivos_previstos")).alias("planned_files")
    latest = max_by(
        struct(col("run_id").alias("mirror_run_id"), planned_files, listing), "run_id"
    ).alias("mirror")
    records = get_readable_records(
        evidence, [MIRROR_STAGE], ["status", "arquivos", "arquivos_previstos"]
    )
    approved = records.filter(col("body.status") == APPROVED)
    return approved.groupBy("archive_id").agg(latest).select("archive_id", "mirror.*")


def explode_mirror_entries(mirrors: DataFrame) -> DataFrame:
    """Explode `get_latest_mirrors` listings into `file_path`, `sha256` and `status` rows. Missing fields are null."""
    entries = mirrors.select("archive_id", explode("listing").alias("entry"))
    return entries.select(
        "archive_id",
        col("entry.path").alias("file_path"),
        "entry.sha256",
        "entry.status",
    )


def get_mirror_findings(
    inventory: DataFrame, entries: DataFrame, unapproved_silver: DataFrame
) -> DataFrame:
    """Compare the current manifest with the mirror's `entries`, returning one row per `finding` on a `file_path`."""
    stored = inventory.select("archive_id", "file_path", struct("sha256").alias("file"))
    listed = entries.select(
        "archive_id", "file_path", struct("sha256", "status").alias("entry")
    )
    is_stored = isnotnull("file")
    is_listed = isnotnull("entry")
    rules = {
        "new_files": ~is_listed,
        "lost_files": ~is_stored,
        "changed_files": is_stored
        & is_listed
        & ~all_of([col("file.sha256") == col("entry.sha256")]),
        "unverified_files": is_listed
        & ~is_one_of(col("entry.status"), (UPLOADED, REUSED)),
    }
    joined = stored.join(listed, ["archive_id", "file_path"], "full")
    return union_by_name(
        joined.select(
            "archive_id", "file_path", explode(all_failed_rules(rules)).alias("finding")
        ),
        unapproved_silver.select(
            "archive_id", "file_path", lit("unapproved_silver").alias("finding")
        ),
    )


def compute_mirror_verdicts(
    lakes: DataFrame,
    inventory: DataFrame,
    mirrors: DataFrame,
    entries: DataFrame,
    findings: DataFrame,
) -> DataFrame:
    """Count files and findings per lake. A lake passes if it has files, each mirrored exactly once, and no findings."""
    combined = union_by_name(
        lakes.select("archive_id"),
        inventory.select("archive_id", lit(1).alias("file")),
        entries.select("archive_id", lit(1).alias("entry")),
        findings.select("archive_id", "finding"),
    )
    counts = combined.groupBy("archive_id").agg(
        *(sum_or_zero(name).alias(f"{name}_count") for name in ("file", "entry")),
        *(
            count_if(col("finding") == finding).alias(finding)
            for finding in MIRROR_FINDINGS
        ),
    )
    file_count = col("file_count")
    is_complete = (
        (file_count > 0)
        & (file_count == col("planned_files"))
        & (file_count == col("entry_count"))
    )
    passed = all_of(
        [is_complete, *(col(finding) == 0 for finding in MIRROR_FINDINGS)]
    ).alias("passed")
    with_mirror = counts.join(mirrors, "archive_id", "left")
    return with_mirror.select(
        "archive_id", "mirror_run_id", "file_count", *MIRROR_FINDINGS, passed
    )
