"""The workspace: the root folder for job output.

    evidence/<stage>/<run id>.json                a stage's evidence record, written last
    quality/<stage>/<run id>/<attempt>/<table>/   its findings, lists and other tables
    datalake/02_silver/<run id>/, 03_gold/...     published snapshots

A workspace is append-only. A stage is complete if and only if its record exists, and its tables are
resolved through that record, so partial output from an interrupted attempt is never read.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, regexp_replace

from millwright.errors import require
from millwright.functions.files import path_segment
from millwright.model import APPROVED, FAILED, QUALITY_FOLDER
from millwright.sources import storage
from millwright.sources.contents import BYTES, REFERENCE, load_file_bytes
from millwright.sources.folders import read_folder_tree
from millwright.sources.scratch import (
    WriteResult,
    materialize,
    new_output_path,
    write_table,
)

logger = logging.getLogger(__name__)

# Matches a record's file name and captures its run id. Excludes staging files and hidden files.
_RECORD_NAME = r"([^/_.][^/]*)\.json"


def new_run_id() -> str:
    """Generate a run id that sorts by creation time."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S_%f")


@dataclass(frozen=True)
class StageResult:
    """A stage's main table and its evidence record."""

    rows: DataFrame
    record: dict

    @property
    def run_id(self) -> str:
        return self.record["run_id"]

    @property
    def approved(self) -> bool:
        return self.record["status"] == APPROVED


@dataclass(frozen=True)
class Workspace:
    """An output root on a file system shared by all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Workspace":
        """Return the workspace at `root`, defaulting to a new one in the session's shared checkpoint folder."""
        return cls(
            spark,
            str(root).rstrip("/") if root else new_output_path(spark, "workspace"),
        )

    def path(self, location: str) -> str:
        """Resolve a relative location against the workspace root."""
        return f"{self.root}/{location}"

    def begin(
        self, stage: str, run_id: str | None = None, *, resume: bool = False
    ) -> "Stage":
        """Start a stage. Fails if the stage has already used `run_id`, unless resuming an interrupted attempt."""
        run_id = run_id or new_run_id()
        folder = f"{QUALITY_FOLDER}/{stage}/{run_id}"
        has_finished = storage.exists(self.spark, self._record_path(stage, run_id))
        has_started = storage.exists(self.spark, self.path(folder))
        require(
            not has_finished and (resume or not has_started),
            f"run {run_id} of {stage} already exists",
        )
        storage.ensure_folder(self.spark, self.path(folder))
        return Stage(self, stage, run_id, f"{folder}/{uuid.uuid4().hex[:8]}")

    def record(self, stage: str, run_id: str) -> dict | None:
        """Return a stage's evidence record for one run, or None if it is missing or corrupt."""
        return storage.read_json(self.spark, self._record_path(stage, run_id))

    def latest_record(self, stage: str) -> dict | None:
        """Return a stage's readable record with the highest run id, regardless of status, or None if there is none."""
        folder = self.path(f"evidence/{stage}")
        corrupt_names = set()

        def is_candidate(name: str) -> bool:
            return bool(re.fullmatch(_RECORD_NAME, name)) and name not in corrupt_names

        while latest_name := max(
            filter(is_candidate, storage.iter_names(self.spark, folder)), default=None
        ):
            if record := storage.read_json(self.spark, f"{folder}/{latest_name}"):
                return record
            corrupt_names.add(latest_name)
        return None

    def add_record(
        self, stage: str, run_id: str, approved: bool, /, **fields: object
    ) -> dict:
        """Write a new evidence record and return it as stored."""
        status = APPROVED if approved else FAILED
        header = {
            "etapa": stage,
            "run_id": run_id,
            "status": status,
            "data_hora": datetime.now(UTC).isoformat(),
        }
        path = self._record_path(stage, run_id)
        record = storage.create_json(self.spark, path, header | fields)
        logger.info("%s of run %s: %s, recorded in %s", stage, run_id, status, path)
        return record

    @contextmanager
    def recording_failure(self, stage: str, **fields: object) -> Iterator[dict]:
        """If the block raises, write a failure record with the fields of the yielded dict and re-raise.

        The record gets its own run id, so it neither masks an approved record nor blocks a retry.
        """
        try:
            yield fields
        except Exception as error:
            self.add_record(
                stage, new_run_id(), False, **fields, erro=describe_error(error)
            )
            raise

    def table(self, record: dict, name: str) -> DataFrame:
        """Read a table referenced by an evidence record."""
        return self.spark.read.parquet(self.path(record["tabelas"][name]))

    def evidence(self, run_id: str | None = None) -> DataFrame:
        """Read the records of one run or all runs as a DataFrame of `run_id`, `stage`, `written_at` and `body_json`.

        A single run has at most one record per stage, looked up by path. For all runs, executors list the files.
        """
        stages = storage.list_names(self.spark, self.path("evidence"))
        if stages and not run_id:
            return materialize(with_record_texts(self.evidence_files()))
        candidate_paths = (self._record_path(stage, run_id) for stage in stages)
        paths = [path for path in candidate_paths if storage.exists(self.spark, path)]
        return self.spark.read.text(paths, wholetext=True).select(
            regexp_replace("_metadata.file_name", r"\.json$", "").alias("run_id"),
            regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1).alias("stage"),
            col("_metadata.file_modification_time").alias("written_at"),
            col("value").alias("body_json"),
        )

    def evidence_files(self) -> DataFrame:
        """List the `run_id`, `stage`, `written_at` and `file_ref` of every record without opening the files."""
        storage.ensure_folder(self.spark, self.path("evidence"))
        run_id = regexp_extract("file_path", rf"^evidence/[^/]+/{_RECORD_NAME}\z", 1)
        columns = (
            run_id.alias("run_id"),
            path_segment(2).alias("stage"),
            col("modified_at").alias("written_at"),
        )
        return (
            read_folder_tree(self.spark, self.root, "evidence")
            .filter(run_id != "")
            .select(*columns, REFERENCE)
        )

    def _record_path(self, stage: str, run_id: str) -> str:
        require(
            re.fullmatch(r"[A-Za-z0-9][\w-]*", run_id, re.ASCII),
            f"{run_id!r} is not a valid run id",
        )
        return self.path(f"evidence/{stage}/{run_id}.json")


@dataclass(frozen=True)
class Stage:
    """A single attempt at a pipeline stage within a run."""

    workspace: Workspace
    code: str
    run_id: str
    folder: str
    tables: dict[str, str] = field(default_factory=dict)

    def save(self, name: str, rows: DataFrame, /, **metrics: Column) -> WriteResult:
        """Write one of the stage's tables, computing the aggregates in `metrics` in the same pass."""
        self.tables[name] = f"{self.folder}/{name}"
        return write_table(rows, self.workspace.path(self.tables[name]), **metrics)

    def finish(
        self, rows: DataFrame, approved: bool, /, **fields: object
    ) -> StageResult:
        """Write the evidence record, which marks the stage as complete."""
        record = self.workspace.add_record(
            self.code, self.run_id, approved, **fields, tabelas=self.tables
        )
        return StageResult(rows, record)


def with_record_texts(files: DataFrame) -> DataFrame:
    """Replace the file reference in `evidence_files` rows with `body_json`, which is null for unreadable files."""
    return (
        load_file_bytes(files)
        .withColumn("body_json", col(BYTES).cast("string"))
        .drop(BYTES)
    )


def describe_error(error: Exception) -> str:
    """Format an exception as a single line for an evidence record."""
    return f"{type(error).__name__}: {error}".splitlines()[0]
