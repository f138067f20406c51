"""Read an existing table as a stream to backfill a streaming job.

Spark's file source never splits a file across micro-batches, so an interruption would lose all progress on a very
large file. Such files are instead streamed in slices planned from the Parquet footer. No data is copied up front, so a
job writes its first result as soon as it has read one batch.
"""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, inline
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from millwright.operators.frames import estimate_size_bytes
from millwright.sources.storage import VersionStore
from millwright.sources.tables import SCHEMAS, read_table, table_path
from millwright.streaming.slices import BATCH_PLAN_SCHEMA, decode_slices, plan_batches

BYTES_PER_CORE_AND_BATCH = 512 << 20

# By default Spark ignores files over a week older than the newest one, such as copies with a preserved mtime.
_MAX_FILE_AGE = "100000d"


def stream_folder(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and new Parquet files in `folder` with the declared schema of `table`."""
    return (
        _reader(spark, table)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    plan_folder: str,
    columns: Sequence[str] = ("*",),
    min_batches: int = 3,
) -> DataFrame:
    """Stream `columns` of an input table (a single file or a growing folder) with its declared schema.

    Existing data is split into roughly `min_batches` or more size-limited micro-batches. The first call plans slices
    for files larger than a batch and saves the plan in `plan_folder`; a job must resume with the same plan. All other
    files, including those added later, are read unsliced by Spark's native file source.
    """
    cores = spark.sparkContext.defaultParallelism
    source_df = read_table(spark, data_dir, table)
    batch_bytes = min(
        cores * BYTES_PER_CORE_AND_BATCH,
        estimate_size_bytes(source_df) // min_batches + 1,
    )
    # The streaming file source only accepts a single file if its path is a glob pattern.
    path_glob = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", table_path(data_dir, table)).removesuffix(
            "t"
        )
        + "[t]"
    )
    plan_store = VersionStore(spark, plan_folder)
    plan = plan_store.latest() or _plan_slices(plan_store, path_glob, batch_bytes)

    stream_df = (
        _reader(spark, table)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path_glob)
    )
    unsliced_df = stream_df.where(
        ~col("_metadata.file_path").isin(plan["sliced_files"])
    ).select(*columns)
    if not plan["sliced_files"]:
        return unsliced_df
    plan_reader = spark.readStream.schema(from_arrow_schema(BATCH_PLAN_SCHEMA)).option(
        "maxFilesPerTrigger", 1
    )
    slices_df = plan_reader.parquet(f"{plan_store.root}/{plan['location']}").select(
        "file_uri", inline("slices")
    )
    decode = partial(decode_slices, to_arrow_schema(unsliced_df.schema))
    return unsliced_df.unionByName(
        slices_df.repartition(cores).mapInArrow(decode, unsliced_df.schema)
    )


def _reader(spark: SparkSession, table: str) -> DataStreamReader:
    return spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", _MAX_FILE_AGE)


def _plan_slices(plan_store: VersionStore, path_glob: str, batch_bytes: int) -> dict:
    """Write one small plan file per batch for each source file over `batch_bytes`, and publish the sliced file list.

    Each sliced file spans at least one batch, so the list's length is bounded by the number of batches.
    """
    spark = plan_store.spark
    location = plan_store.new_location()
    observation = Observation()
    large_files_df = (
        spark.read.format("binaryFile")
        .load(path_glob)
        .where(col("_metadata.file_size") > batch_bytes)
    )
    sizes_df = large_files_df.select(
        col("_metadata.file_path").alias("file_uri"), "_metadata.file_size"
    )
    slice_bytes = batch_bytes // spark.sparkContext.defaultParallelism + 1
    plan_df = sizes_df.mapInArrow(
        partial(plan_batches, batch_bytes, slice_bytes),
        from_arrow_schema(BATCH_PLAN_SCHEMA),
    )
    observed_df = plan_df.observe(observation, collect_set("file_uri").alias("files"))
    observed_df.write.option("maxRecordsPerFile", 1).parquet(
        f"{plan_store.root}/{location}"
    )
    plan_store.publish(
        0, location=location, sliced_files=sorted(observation.get["files"])
    )
    return plan_store.get(0)
