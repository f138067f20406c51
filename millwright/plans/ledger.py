"""The ledger: an incremental cache of parsed evidence shared by all audits, in typed Parquet partitioned by stage.

Records are keyed by stage, run id, write time and `stamp` (the hash of the JSON text for a table row, or the size for a
file). An update parses only new records and appends them as a segment. If a record was deleted or modified, or the
segment limit is reached, existing segments are compacted without reparsing. The JSON records remain the source of
truth; a ledger holds only derived data.
"""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64
from pyspark.sql.types import StructType

from millwright.errors import Refused
from millwright.operators.evidence import parse_evidence
from millwright.operators.frames import (
    get_lake_key_columns,
    create_literal_df,
    union_by_name,
)
from millwright.plans.inputs import code_hash
from millwright.sources import storage
from millwright.sources.scratch import write_scratch
from millwright.sources.workspace import Workspace, with_record_texts

_MAX_SEGMENTS = 8
# Source files that determine how record bodies are parsed and stored. Changing any of them starts a new ledger.
_PARSER = ("operators/evidence.py", "functions/amounts.py", "plans/ledger.py")


@dataclass(frozen=True)
class LedgerEntries:
    """All records with their typed `body` (null if malformed), and the number of records parsed in this refresh."""

    rows: DataFrame
    parsed: int


def refresh_table_ledger(
    workspace: Workspace, name: str, evidence: DataFrame
) -> LedgerEntries:
    """Incrementally refresh the workspace's ledger `name` from an evidence table."""
    stamped_df = evidence.withColumn("stamp", xxhash64("body_json"))
    return _Ledger.of(workspace, f"tables/{name}").update(stamped_df, lambda df: df)


def refresh_workspace_ledger(workspace: Workspace) -> LedgerEntries:
    """Refresh the ledger of the workspace's own evidence. Executors list the files and read only new ones."""
    stamped_df = workspace.evidence_files().withColumn(
        "stamp", col("file_ref.size_bytes")
    )
    return _Ledger.of(workspace, "own").update(stamped_df, with_record_texts)


@dataclass(frozen=True)
class _Ledger:
    spark: SparkSession
    versions: storage.VersionStore

    @classmethod
    def of(cls, workspace: Workspace, name: str) -> "_Ledger":
        root = workspace.path(f"ledgers/{name}/{code_hash(_PARSER)}")
        return cls(workspace.spark, storage.VersionStore(workspace.spark, root))

    def update(
        self, records: DataFrame, load_json: Callable[[DataFrame], DataFrame]
    ) -> LedgerEntries:
        join_keys = [
            *get_lake_key_columns(records),
            "stage",
            "run_id",
            "written_at",
            "stamp",
        ]
        latest = self.versions.latest() or {"number": 0, "segments": []}
        segments, new_df = latest["segments"], records
        if segments:
            existing_df = self._read(segments, StructType.fromJson(latest["schema"]))
            keys_df = union_by_name(
                *(
                    df.select(*join_keys, lit(df is records).alias("is_new"))
                    for df in (existing_df, records)
                )
            )
            key_status_df = keys_df.groupBy(*join_keys).agg(
                F.min("is_new").alias("is_new"), (~F.max("is_new")).alias("is_gone")
            )
            changes = write_scratch(
                key_status_df.filter("is_new OR is_gone"), gone=count_if("is_gone")
            )
            if not changes.count:
                return LedgerEntries(existing_df.drop("stamp"), 0)
            if changes.figures["gone"] or len(segments) >= _MAX_SEGMENTS:
                segments, _ = self._write(
                    existing_df.join(changes.rows, join_keys, "left_anti")
                )
            new_df = records.join(changes.rows, join_keys, "left_semi")
        parsed_df = parse_evidence(load_json(new_df))
        new_segments, parsed_count = self._write(parsed_df)
        # If a concurrent audit published first, keep its version and return this result only to the caller.
        with suppress(Refused):
            self.versions.publish(
                latest["number"] + 1,
                segments=segments + new_segments,
                schema=parsed_df.schema.jsonValue(),
            )
        return LedgerEntries(
            self._read(segments + new_segments, parsed_df.schema).drop("stamp"),
            parsed_count,
        )

    def _write(self, rows: DataFrame) -> tuple[list[str], int]:
        """Write `rows` as a segment. Return its location in a list (empty if there are no rows) and the row count."""
        location = self.versions.new_location()
        observation = Observation()
        observed_df = rows.observe(observation, count("*").alias("rows"))
        observed_df.write.partitionBy("stage").parquet(
            f"{self.versions.root}/{location}"
        )
        return [location] if observation.get["rows"] else [], observation.get["rows"]

    def _read(self, segments: list[str], schema: StructType) -> DataFrame:
        segment_dfs = [
            self.spark.read.schema(schema).parquet(f"{self.versions.root}/{location}")
            for location in segments
        ]
        # An empty-string partition value is read back as null.
        return union_by_name(
            *segment_dfs or [create_literal_df(self.spark, [], schema)]
        ).fillna({"stage": ""})
