"""Manifests of a lake's files by path, size and hash. Files are hashed where they are read; only hashes are compared."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring_index,
    when,
)

from millwright.functions.digests import files_fingerprint
from millwright.functions.files import file_name, is_lock_file, starts_with_any
from millwright.functions.money import sum_or_zero
from millwright.functions.rules import any_of, first_failed_rule
from millwright.functions.text import fold_case
from millwright.operators.frames import (
    get_lake_key_columns,
    union_by_name,
    with_empty_groups,
)
from millwright.operators.joins import fits_broadcast, materialize_if_large
from millwright.operators.ranking import with_rank
from millwright.sources.contents import content_column, file_digest

# Lake path prefixes to mirror, and folders of working notes to exclude.
MIRRORED_AREAS = ("datalake/", "quality/")
EXCLUDED_FOLDERS = (
    "analise_manutencao_2022",
    "manutencao_2022",
    "bi_analise_manutencao_2022",
)

# Per-file outcomes of a mirror run.
REUSED = "REUTILIZADO_VERIFICADO"
UPLOADED = "ENVIADO_VERIFICADO"
CONFLICT = "CONFLITO"
CORRUPTED = "DIVERGENCIA_APOS_UPLOAD"
ERROR = "ERRO"
MIRROR_STATUSES = (REUSED, UPLOADED, CONFLICT, CORRUPTED, ERROR)

# Types of drift between lake and replica, in order of precedence.
ONLY_IN_REPLICA = "only_in_replica"
DRIFT_TYPES = (
    ONLY_IN_REPLICA,
    "unreadable_in_lake",
    "missing_in_replica",
    "unreadable_in_replica",
    "different_bytes",
)


def filter_mirrored_files(files: DataFrame) -> DataFrame:
    """Filter to the files that belong in a manifest and in a replica."""
    path = col("file_path")
    is_excluded = arrays_overlap(
        split(fold_case(path), "/"), lit(list(EXCLUDED_FOLDERS))
    )
    return files.filter(
        starts_with_any(MIRRORED_AREAS) & ~is_lock_file() & ~is_excluded
    )


def build_file_manifest(files: DataFrame) -> DataFrame:
    """Compute each file's `size_bytes` and `sha256`. Both are null for an unreadable file."""
    key_cols = [*get_lake_key_columns(files), "file_path"]
    return files.select(*key_cols, file_digest(files).alias("digest")).select(
        *key_cols, "digest.*"
    )


def with_file_numbers(manifest: DataFrame) -> DataFrame:
    """Add `file_no`, using a sort order that is the same on case-sensitive and case-insensitive file systems."""
    numbered = with_rank(
        manifest.withColumn("key", fold_case("file_path")),
        "file_no",
        ["key", "file_path"],
    )
    return numbered.select("file_path", "file_no", "size_bytes", "sha256")


def with_table_folders(manifest: DataFrame) -> DataFrame:
    """Add an entry for every `*.parquet` folder of part files, hashed the same way as in its evidence record.

    If a file has the same path as such a folder, the file takes precedence.
    """
    folder = regexp_extract("file_path", r"^(.*\.parquet)/[^_./][^/]*\z", 1)
    tables = (
        manifest.filter(folder != "")
        .groupBy(folder.alias("folder"))
        .agg(
            F.sum("size_bytes").alias("size_bytes"),
            files_fingerprint(file_name()).alias("sha256"),
        )
    )
    files = manifest.filter(col("file_path").endswith(".parquet"))
    return union_by_name(
        manifest,
        tables.withColumnRenamed("folder", "file_path").join(
            files, "file_path", "left_anti"
        ),
    )


def compute_folder_fingerprints(
    stores: Mapping[str, DataFrame], depth: int = 3
) -> DataFrame:
    """Compute the file count, size and fingerprint of each store and of its folders down to `depth`.

    Matching fingerprints imply identical paths and contents, regardless of the store.
    """
    folder = substring_index(
        regexp_replace("file_path", r"(^|/)[^/]*\z", ""), "/", depth
    )
    manifests = [
        build_file_manifest(files.filter(~is_lock_file())).select(
            "*",
            lit(store).alias("store"),
            explode(array(folder, lit(None))).alias("folder"),
        )
        for store, files in stores.items()
    ]
    return (
        with_empty_groups(union_by_name(*manifests), "store", stores)
        .groupBy("store", "folder")
        .agg(
            count("file_path").alias("file_count"),
            sum_or_zero("size_bytes").alias("total_bytes"),
            files_fingerprint().alias("fingerprint"),
        )
    )


def _wrap_hash_in_struct(manifest: DataFrame, alias: str) -> DataFrame:
    """Wrap the hash in a struct, so that an outer join can distinguish unreadable files from missing ones."""
    return manifest.select("file_path", struct("sha256").alias(alias))


def _is_unreadable(side: str) -> Column:
    return isnotnull(side) & isnull(f"{side}.sha256")


def _classify_drift() -> Column:
    rules = (
        isnull("lake"),
        _is_unreadable("lake"),
        isnull("replica"),
        _is_unreadable("replica"),
    )
    return first_failed_rule(
        dict(zip(DRIFT_TYPES, (*rules, col("lake") != col("replica")), strict=True))
    ).alias("drift")


def replica_drift(lake: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the paths that differ between two manifests, each with its `drift` type. No files are copied."""
    joined = _wrap_hash_in_struct(lake, "lake").join(
        _wrap_hash_in_struct(replica, "replica"), "file_path", "full"
    )
    hash_cols = "lake.sha256", col("replica.sha256").alias("replica_sha256")
    return joined.select("file_path", _classify_drift(), *hash_cols).filter(
        isnotnull("drift")
    )


def find_drifted_ranges(lake: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the `file_path`, `drift`, `start_byte` and `end_byte` of each byte range that differs.

    Both inputs must come from `build_range_manifest` with the same range size. Adjacent ranges with the same drift
    type are merged, so a truncated copy has `different_bytes` in the range where it ends and `missing_in_replica`
    for the rest. A file of unknown size is reported as unreadable for the full length of the other side.
    Only drifted ranges are shuffled by file.
    """

    def wrap_range_in_struct(ranges: DataFrame, alias: str) -> DataFrame:
        return ranges.select(
            "file_path", "start_byte", struct("sha256", "end_byte").alias(alias)
        )

    joined = wrap_range_in_struct(lake, "lake").join(
        wrap_range_in_struct(replica, "replica"), ["file_path", "start_byte"], "full"
    )
    end_byte = greatest("lake.end_byte", "replica.end_byte", "start_byte").alias(
        "end_byte"
    )
    has_unknown_size = any_of(
        isnotnull(side) & isnull(f"{side}.end_byte") for side in ("lake", "replica")
    )
    classified = joined.select(
        "file_path",
        _classify_drift(),
        "start_byte",
        end_byte,
        has_unknown_size.alias("is_endless"),
    )

    file_window = Window.partitionBy("file_path").orderBy("start_byte")
    file_level_drift = F.max(when(col("is_endless"), col("drift"))).over(file_window)
    has_gap = lag("end_byte").over(file_window) != col("start_byte")
    return (
        classified.filter(isnotnull("drift"))
        .withColumn("drift", coalesce(file_level_drift, "drift"))
        .withColumn(
            "opens_run", has_gap | (lag("drift").over(file_window) != col("drift"))
        )
        .withColumn("run", count_if("opens_run").over(file_window))
        .groupBy("file_path", "drift", "run")
        .agg(
            F.min("start_byte").alias("start_byte"), F.max("end_byte").alias("end_byte")
        )
        .drop("run")
    )


def find_missing_files(
    files: DataFrame, lake: DataFrame, replica: DataFrame
) -> DataFrame:
    """Return the readable `files` missing from the replica, given the lake and replica manifests.

    An initial sync has few paths to exclude, and an incremental sync has few to include. The small path list is
    broadcast in either case, so file contents are shuffled only if both lists are large.
    """
    readable_files = files.filter(isnotnull(content_column(files)))
    replica_paths = replica.select("file_path")
    if fits_broadcast(replica_paths):
        return readable_files.join(broadcast(replica_paths), "file_path", "left_anti")
    missing_paths = materialize_if_large(
        lake.select("file_path").join(replica_paths, "file_path", "left_anti")
    )
    return readable_files.join(missing_paths, "file_path", "left_semi")


def compute_mirror_statuses(
    lake: DataFrame, replica_before: DataFrame, copies: DataFrame
) -> DataFrame:
    """Derive each lake file's `status` from the manifests of the lake, the pre-sync replica and the new copies."""
    replica_hash = coalesce("before", "copy").sha256
    already_exists = isnotnull("before")
    hashes_match = col("sha256") == replica_hash
    status = first_failed_rule(
        {
            ERROR: hashes_match.isNull(),
            REUSED: already_exists & hashes_match,
            CONFLICT: already_exists,
            UPLOADED: hashes_match,
        },
        otherwise=CORRUPTED,
    )
    return (
        lake.join(_wrap_hash_in_struct(replica_before, "before"), "file_path", "left")
        .join(_wrap_hash_in_struct(copies, "copy"), "file_path", "left")
        .select(
            "file_path",
            status.alias("status"),
            "sha256",
            replica_hash.alias("replica_sha256"),
        )
    )
