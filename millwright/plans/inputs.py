"""Fingerprint job inputs to detect reruns, and checkpoint progress so interrupted jobs can resume."""

import hashlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from millwright.errors import require
from millwright.functions.digests import files_fingerprint, fingerprint
from millwright.functions.files import is_lock_file
from millwright.model import APPROVED
from millwright.operators.landing import get_landing_workbooks
from millwright.operators.manifests import build_file_manifest
from millwright.session import run_in_parallel
from millwright.sources.storage import VersionStore
from millwright.sources.workspace import (
    StageResult,
    Workspace,
    describe_error,
    new_run_id,
)

# Package paths whose code affects job output.
_JOB_CODE_PATHS = (
    "__init__.py",
    "model.py",
    "functions",
    "operators",
    "plans",
    "sources",
)


def describe_inputs(
    files: DataFrame, sheets: list[DataFrame], *settings: object
) -> dict:
    """Return the landing workbook count and a hash combining the workbooks with the `inputs_hash` of the other inputs.

    Lock files are excluded so that opening a workbook does not trigger a new run.
    """
    manifest_df = build_file_manifest(
        get_landing_workbooks(files).filter(~is_lock_file())
    )
    (workbook_count, landing_hash), other_inputs_hash = run_in_parallel(
        files.sparkSession,
        manifest_df.agg(count("*"), files_fingerprint()).first,
        partial(inputs_hash, sheets, *settings),
    )
    return {
        "sha256": _hash_values(landing_hash, other_inputs_hash),
        "arquivos_landing": workbook_count,
    }


def inputs_hash(tables: list[DataFrame], *settings: object) -> str:
    """Return a combined hash of the tables, settings and job source code."""
    fingerprints = run_in_parallel(
        tables[0].sparkSession, *(partial(fingerprint, table) for table in tables)
    )
    return _hash_values(
        code_hash(), settings, [table.columns for table in tables], fingerprints
    )


@cache
def code_hash(parts: tuple[str, ...] = _JOB_CODE_PATHS) -> str:
    """Hash the source files under the package paths in `parts`. Any change to them invalidates previous results."""

    def read_source_files(entry: Traversable) -> Iterator[bytes]:
        if entry.is_dir():
            for child in sorted(entry.iterdir(), key=lambda child: child.name):
                yield from read_source_files(child)
        elif entry.name.endswith(".py"):
            yield entry.read_bytes()

    return _hash_values(
        *(
            content
            for name in parts
            for content in read_source_files(resources.files("millwright") / name)
        )
    )


@dataclass
class Progress:
    """Progress of a run on one set of inputs, checkpointed after each stage so a restart can resume."""

    workspace: Workspace
    notes: VersionStore
    run_id: str
    finished: list[str]

    @classmethod
    def of(
        cls, workspace: Workspace, inputs_sha256: str, *, force: bool = False
    ) -> "Progress":
        """Load the latest checkpoint for these inputs, or start a new run if there is none or `force` is set."""
        checkpoints = VersionStore(
            workspace.spark, workspace.path(f"progress/{inputs_sha256}")
        )
        if not force and (latest := checkpoints.latest()):
            return cls(workspace, checkpoints, latest["run_id"], latest["finished"])
        progress = cls(workspace, checkpoints, new_run_id(), [])
        progress._note()
        return progress

    def run(self, stages: Mapping[str, Callable[[], StageResult]]) -> None:
        """Run the unfinished stages in order. If one errors or is not approved, record the failure and raise."""
        for stage, run_stage in stages.items():
            if stage in self.finished:
                continue
            try:
                # The job may have stopped after writing the stage's evidence but before checkpointing.
                record = self.workspace.record(stage, self.run_id) or run_stage().record
                require(
                    record["status"] == APPROVED,
                    f"{stage} failed; see its run {record['run_id']}",
                )
            except Exception as error:
                self._note(failed=stage, error=describe_error(error))
                raise
            self.finished.append(stage)
            self._note()

    def _note(self, **failure: str) -> None:
        latest = self.notes.latest()
        next_version = latest["number"] + 1 if latest else 0
        self.notes.publish(
            next_version, run_id=self.run_id, finished=self.finished, **failure
        )


def _hash_values(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()
