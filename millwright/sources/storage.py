"""Utilities for folders and small JSON records on any file system accessible to the Spark session.

Existing files and folders are never overwritten.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from millwright.errors import require


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def to_full_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a URI qualified with Spark's default scheme and host, so it resolves the same on every node."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` like `to_full_uri`, but without percent-encoding, as Spark's catalog expects for a location."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or one of its descendants."""
    return f"{to_full_uri(spark, path)}/".startswith(
        to_full_uri(spark, folder).removesuffix("/") + "/"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a small folder's direct children. Returns an empty list if the folder is missing."""
    fs, fs_path = hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(fs_path)]


def iter_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the same names as `list_names`, for large folders. HDFS and object stores paginate the listing."""
    fs, fs_path = hadoop_path(spark, folder)
    if fs.exists(fs_path):
        entries = fs.listStatusIterator(fs_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    fs, fs_path = hadoop_path(spark, folder)
    fs.mkdirs(fs_path)


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder`, failing if it already exists."""
    require(not exists(spark, folder), f"{folder} already exists")
    ensure_folder(spark, folder)


def commit_path(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or folder to its final path, so readers never see a partial write."""
    fs, target = hadoop_path(spark, path)
    fs.mkdirs(target.getParent())
    require(not fs.exists(target), f"{path} already exists")
    require(
        fs.rename(hadoop_path(spark, draft)[1], target), f"{path} could not be created"
    )


def create_json(spark: SparkSession, path: str, record: dict) -> dict:
    """Atomically write a new JSON file and return the record as stored. Decimals are serialized as strings."""
    text = json.dumps(record, ensure_ascii=False, indent=2, default=str)
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, fs_path = hadoop_path(spark, staging_path)
    stream = fs.create(fs_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_path(spark, staging_path, path)
    return json.loads(text)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON object at `path`, or return None if the file is missing or corrupt."""
    fs, fs_path = hadoop_path(spark, path)
    if not fs.exists(fs_path):
        return None
    stream = fs.open(fs_path)
    try:
        record = json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()
    return record if isinstance(record, dict) else None


@dataclass(frozen=True)
class VersionStore:
    """A log of numbered version pointers to fully written data folders.

    Writers write to a new folder and then publish a pointer to it; readers resolve the latest pointer. An
    interrupted write is therefore never visible, and multiple tables can be committed atomically.
    """

    spark: SparkSession
    root: str

    def new_location(self) -> str:
        """Return a unique data folder path, relative to the root."""
        return f"data/{uuid.uuid4().hex}"

    def get(self, number: int) -> dict | None:
        """Return the pointer for version `number`, if it has been published."""
        return read_json(self.spark, self._pointer_path(number))

    def latest(self) -> dict | None:
        """Return the pointer with the highest version number, or None if none has been published.

        Versions are contiguous from 0 or 1, so an exponential search finds the latest in O(log n) existence checks.
        """

        def is_unpublished(number: int) -> bool:
            return not exists(self.spark, self._pointer_path(number))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2, key=is_unpublished
            )
            - 1
        )
        if number < 0:
            return None
        pointer = self.get(number)
        require(pointer, f"version {number} of {self.root} is damaged")
        return pointer

    def publish(self, number: int, **pointer: object) -> None:
        """Publish a version pointer. Fails if a concurrent writer has already published `number`."""
        create_json(
            self.spark, self._pointer_path(number), {"number": number, **pointer}
        )

    def _pointer_path(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"
