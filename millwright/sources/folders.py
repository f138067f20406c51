"""List a directory tree on the executors and return a DataFrame of file references.

Spark's `binaryFile` source lists on the driver, and skips empty files and names that start with `_` or `.`. An
inventory must report those files, so this module uses Arrow's file systems instead. It never opens the listed files;
see `contents` for that.
"""

import os
import posixpath
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from millwright.errors import require
from millwright.session import get_shuffle_partitions
from millwright.sources import storage
from millwright.sources.scratch import write_scratch

# A file reference: the root directory URI, the relative path, and the file size at listing time.
REFERENCE_TYPE = pa.struct(
    {"root": pa.string(), "path": pa.string(), "size_bytes": pa.int64()}
)

_TIME = pa.timestamp("us", "UTC")
_ENTRY = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": _TIME,
    }
)
_ENTRIES_PER_PAGE = 2000
_LISTINGS_PER_STEP = 32
_FILES_PER_STEP = 1000
_BYTES_PER_TASK = 128 << 20
_OPEN_COST_BYTES = 64 << 10


def read_folder_tree(spark: SparkSession, root: str, *folders: str) -> DataFrame:
    """Recursively list `folders` under `root`, returning each file's relative `file_path`, `modified_at` and `file_ref`.

    Listing is iterative. In each step, a task does a bounded traversal of its directories and emits the paths in
    batches; unvisited directories are redistributed across the cluster for the next step. Sizes and modification times
    are then fetched in parallel, even for a single flat directory. Output partitions are roughly balanced by file size.

    Symlinks are included only if they point to a file, so symlink cycles are safe. Entries deleted during the listing
    are skipped. A file or directory with a non-UTF-8 name appears as an unreadable file, with invalid bytes escaped.
    """
    for folder in folders:
        require(
            storage.exists(spark, f"{root}/{folder}"),
            f"there is no folder {root}/{folder}",
        )
    cores = spark.sparkContext.defaultParallelism
    uri = storage.to_full_uri(spark, root)
    pending_df = spark.range(1).select(explode(lit(list(folders))).alias("file_path"))
    file_dfs = []
    while True:
        listing_df = pending_df.repartition(cores, "file_path").mapInArrow(
            partial(_list, uri), from_arrow_schema(_ENTRY)
        )
        entries = write_scratch(listing_df, folders=count_if("is_folder"))
        file_dfs.append(entries.rows.where(~col("is_folder")))
        if not entries.figures["folders"]:
            break
        pending_df = entries.rows.where("is_folder").select("file_path")

    files_df = reduce(DataFrame.unionByName, file_dfs)
    has_metadata = isnotnull("size_bytes")
    references_df = to_file_references(root, files_df.where(has_metadata)).unionByName(
        look_up_files(root, files_df.where(~has_metadata))
    )
    return _repartition_by_workload(references_df)


def read_listed_files(root: str, listing: DataFrame) -> DataFrame:
    """Return the same columns as `read_folder_tree` for each `file_path` in `listing`, such as a storage inventory.

    No directories are listed, so task memory is independent of directory size on any file system. Paths are
    deduplicated before lookup, and only those that are currently files under `root` are returned. Files missing from
    `listing` are not discovered.
    """
    metadata_df = _read_path_metadata(
        root, listing.select("file_path").dropna().distinct()
    )
    return _repartition_by_workload(
        to_file_references(root, metadata_df.where(~col("is_folder")))
    )


def _repartition_by_workload(references: DataFrame) -> DataFrame:
    staged = write_scratch(
        references,
        work=zeroifnull(F.sum(col("file_ref.size_bytes") + _OPEN_COST_BYTES)),
    )
    cores = references.sparkSession.sparkContext.defaultParallelism
    return staged.rows.repartition(
        max(cores, min(staged.count, staged.figures["work"] // _BYTES_PER_TASK))
    )


def look_up_files(root: str, paths: DataFrame) -> DataFrame:
    """Return a file reference for each `file_path` that exists under `root`."""
    return to_file_references(root, _read_path_metadata(root, paths))


def _read_path_metadata(root: str, paths: DataFrame) -> DataFrame:
    lookup_fn = partial(_look_up_batches, storage.to_full_uri(paths.sparkSession, root))
    return repartition_paths(paths.select("file_path")).mapInArrow(
        lookup_fn, from_arrow_schema(_ENTRY)
    )


def to_file_references(root: str, entries: DataFrame) -> DataFrame:
    """Convert rows of `file_path`, `modified_at` and `size_bytes` to references to files under `root`."""
    uri = lit(storage.to_full_uri(entries.sparkSession, root))
    reference = struct(uri.alias("root"), col("file_path").alias("path"), "size_bytes")
    return entries.select("file_path", "modified_at", reference.alias("file_ref"))


def repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition paths across the cluster. The rows are small and fit in few partitions, but are costly to process."""
    spark = paths.sparkSession
    return paths.repartition(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def open_subtree_filesystem(uri: str) -> fs.SubTreeFileSystem:
    """Open a file system rooted at a URI from `storage.to_full_uri`, for use on executors."""
    base_fs, base_path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(base_path, base_fs)


def is_path_available(tree: fs.FileSystem, path: str) -> bool:
    """Return whether `path` is inside `tree` and does not exist yet."""
    return (
        _is_safe_relative_path(path)
        and tree.get_file_info(path).type == fs.FileType.NotFound
    )


@contextmanager
def whole_file(
    tree: fs.FileSystem, path: str, replace: bool = True
) -> Iterator[pa.NativeFile]:
    """Write `path` atomically via a temporary file. If `replace` is false, raise `FileExistsError` if it exists."""
    folder = path.rpartition("/")[0] or "."
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    tree.create_dir(folder)
    try:
        with tree.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        if not replace and not is_path_available(tree, path):
            raise FileExistsError(path)
        tree.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            tree.delete_file(temp_path)
        raise


def _is_safe_relative_path(path: str) -> bool:
    return not path.startswith("/") and ".." not in path.split("/")


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["file_path"].to_pylist())


def _to_record_batches(entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(page, _ENTRY)
        for page in batched(entries, _ENTRIES_PER_PAGE)
    )


def _file_info_to_entry(info: fs.FileInfo) -> dict:
    is_folder = info.type == fs.FileType.Directory
    return {
        "file_path": info.path,
        "is_folder": is_folder,
        "size_bytes": info.size,
        "modified_at": info.mtime,
    }


def _list(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree = open_subtree_filesystem(uri)
    return _to_record_batches(
        entry for folder in _iter_paths(batches) for entry in _walk(tree, folder)
    )


def _walk(tree: fs.SubTreeFileSystem, folder: str) -> Iterator[dict]:
    """Traverse `folder` breadth-first up to the per-step limits, yielding files and unvisited directories."""
    queue = deque([folder])
    remaining_listings = _LISTINGS_PER_STEP - 1
    entry_count = 0
    while queue and entry_count < _FILES_PER_STEP:
        for entry in _list_entries(tree, queue.popleft()):
            entry_count += 1
            if entry["is_folder"] and remaining_listings:
                queue.append(entry["file_path"])
                remaining_listings -= 1
            else:
                yield entry
    yield from ({"file_path": path, "is_folder": True} for path in queue)


def _list_entries(tree: fs.SubTreeFileSystem, folder: str) -> Iterator[dict]:
    """Yield the immediate children of `folder`.

    A mounted file system returns names lazily and needs one call per file for any other metadata. HDFS and object
    stores include sizes and modification times in the listing, and Arrow buffers all pages before returning them.
    """
    if not isinstance(tree.base_fs, fs.LocalFileSystem):
        yield from map(
            _file_info_to_entry,
            tree.get_file_info(fs.FileSelector(folder, allow_not_found=True)),
        )
        return
    with suppress(FileNotFoundError), os.scandir(
        posixpath.join(tree.base_path, folder).encode()
    ) as entries:
        for entry in entries:
            name = entry.name.decode(errors="backslashreplace")
            path = posixpath.join(folder, name)
            if name.encode() != entry.name:
                # Later tasks cannot resolve the escaped path, so read its metadata now.
                stat = entry.stat(follow_symlinks=False)
                yield _file_info_to_entry(
                    fs.FileInfo(
                        path,
                        fs.FileType.File,
                        mtime_ns=stat.st_mtime_ns,
                        size=stat.st_size,
                    )
                )
            elif not entry.is_symlink() or os.path.isfile(entry):
                yield {"file_path": path, "is_folder": entry.is_dir()}


def _look_up_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_infos = map(
        open_subtree_filesystem(uri).get_file_info,
        filter(_is_safe_relative_path, _iter_paths(batches)),
    )
    return _to_record_batches(
        _file_info_to_entry(info)
        for info in file_infos
        if info.type != fs.FileType.NotFound
    )
