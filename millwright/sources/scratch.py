"""Write tables and materialize intermediate results in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss, and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millwright.errors import require
from millwright.sources.storage import hadoop_path

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCOPE_PROPERTY = "millwright.scratchScope"
# Limit file size, because each file is hashed and copied by a single task.
_MAX_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class WriteResult:
    """A written table, with the row count and metrics observed during the write."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]


def write_table(rows: DataFrame, path: str, /, **metrics: Column) -> WriteResult:
    """Write a new Parquet table, computing the aggregates in `metrics` in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in metrics.items()]
    observed_df = rows.observe(observation, F.count("*").alias("_count"), *metric_exprs)
    observed_df.write.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE).parquet(path)
    metric_values = observation.get
    return WriteResult(
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        metric_values.pop("_count"),
        metric_values,
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Falls back to a temporary folder in local mode only."""
    if (
        folder := spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder.rstrip("/")
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    require(
        is_local, f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
    )
    return _default_local_folder()


@cache
def _default_local_folder() -> str:
    return tempfile.mkdtemp(prefix="millwright-")


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for persistent output."""
    return f"{get_shared_folder(spark)}/millwright-{purpose}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a temporary table path, deleted when the current `scratch_scope` ends or otherwise on application exit."""
    if scope_folder := spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY):
        return f"{scope_folder}/{uuid.uuid4().hex}"
    return f"{_new_scratch_folder(spark)}/rows"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Any data needed afterwards must be written elsewhere.

    This prevents a long-running session from filling the shared folder. The scope is thread-local, but is inherited
    by threads that the block starts with `run_in_parallel`.
    """
    sc = spark.sparkContext
    folder = _new_scratch_folder(spark)
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        fs, fs_path = hadoop_path(spark, folder)
        fs.delete(fs_path, True)


def _new_scratch_folder(spark: SparkSession) -> str:
    folder = new_output_path(spark, "scratch")
    fs, fs_path = hadoop_path(spark, folder)
    fs.mkdirs(fs_path)
    fs.deleteOnExit(fs_path)
    return folder


def write_scratch(rows: DataFrame, /, **metrics: Column) -> WriteResult:
    """Write a scratch table like `materialize`, also returning the row count and the aggregates in `metrics`."""
    return write_table(rows, scratch_path(rows.sparkSession), **metrics)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a `scratch_path` and read them back, so they are computed only once."""
    path = scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
