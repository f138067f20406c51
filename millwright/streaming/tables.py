"""Parquet tables for streaming upserts, with exactly-once commits per micro-batch.

Each batch writes a folder containing only the keys it changed, so write cost scales with batch size, not table size.
Reads merge the folders by key. A batch is committed once its version pointer is published under its
batch ID, so a batch that Spark replays after a restart is detected and skipped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from millwright.errors import require
from millwright.sources.storage import VersionStore

# Compact this many folders of one generation into one of the next, keeping the folder count logarithmic.
_FOLDERS_PER_MERGE = 8

Merge = Callable[[DataFrame], DataFrame]


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the merge function for append-only tables."""
    return rows


def keep_latest(keys: Sequence[str]) -> Merge:
    """Return a merge function that keeps the row from the latest batch for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*keys)
            .agg(max_by(struct(*rows.columns), "batch_id").alias("row"))
            .select("row.*")
        )

    return merge


@dataclass(frozen=True)
class StreamTable:
    """A merge-on-read table stored under `root`.

    `merge` combines rows across batches and must accept its own output. `present` transforms the merged rows on read.
    """

    spark: SparkSession
    root: str
    merge: Merge = keep_all
    present: Callable[[DataFrame], DataFrame] = keep_all

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return self._versions().get(batch_id) is not None

    def add_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write and commit a batch, skipping it if it is already committed."""
        if self.has_batch(batch_id):
            return
        previous_version = (
            self._versions().get(batch_id - 1) if batch_id else {"folders": []}
        )
        require(
            previous_version,
            f"{self.root} lacks batch {batch_id - 1}, so it does not belong to this checkpoint",
        )
        batch_df = rows.withColumn("batch_id", lit(batch_id).cast("bigint"))
        folders = [*previous_version["folders"], self._write(batch_df, generation=0)]
        while len(folders) >= _FOLDERS_PER_MERGE:
            older_folders = folders[:-_FOLDERS_PER_MERGE]
            recent_folders = folders[-_FOLDERS_PER_MERGE:]
            if recent_folders[0]["generation"] != recent_folders[-1]["generation"]:
                break
            compacted_df = self.merge(self._read(recent_folders, batch_df.schema))
            folders = [
                *older_folders,
                self._write(compacted_df, recent_folders[0]["generation"] + 1),
            ]
        self._versions().publish(
            batch_id, folders=folders, schema=batch_df.schema.jsonValue()
        )

    def read(self) -> DataFrame:
        """Read the table as of its latest committed batch."""
        latest_version = self._versions().latest()
        require(latest_version, f"no batch has reached {self.root} yet")
        unmerged_df = self._read(
            latest_version["folders"], StructType.fromJson(latest_version["schema"])
        )
        return self.present(self.merge(unmerged_df).drop("batch_id"))

    def _write(self, rows: DataFrame, generation: int) -> dict:
        location = self._versions().new_location()
        rows.write.parquet(f"{self.root}/{location}")
        return {"location": location, "generation": generation}

    def _read(self, folders: list[dict], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder['location']}" for folder in folders)
        )

    def _versions(self) -> VersionStore:
        return VersionStore(self.spark, self.root)
