"""Run pipeline stages sequentially with checkpoints, so an interrupted run resumes after its last completed stage."""

import hashlib
import inspect
import logging
from collections.abc import Callable, Hashable, Sequence
from functools import partial
from itertools import chain, count
from pathlib import Path
from types import CodeType

from pyspark.sql import DataFrame, SparkSession

from millwright.errors import require
from millwright.llm.corpus import read_corpus_table, read_labels
from millwright.plans.inputs import code_hash, inputs_hash
from millwright.sources import storage
from millwright.sources.scratch import scratch_scope, write_table

logger = logging.getLogger(__name__)

# A (name, transform) pair. The transform takes the session, the previous stage's output and the input table directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    root: str,
    resources: Sequence[str] = (),
) -> DataFrame:
    """Apply `stages` to the documents in `data_dir` and return the persisted output of the last stage.

    Each stage is written as Parquet to `root`/name and is complete once `root`/name.json records its output `folder`
    and number of `rows`. A restart skips completed stages. Partial output from an interrupted stage is left in place,
    and the retry writes to a sibling folder. A `root` is rejected if it was initialized with different inputs, stages
    or operator code, or if the contents of the local files in `resources` (such as a tokenizer) have changed.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    # Fingerprint the documents by file metadata to avoid scanning the text.
    file_metadata = docs.select(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    ).distinct()
    code_signature = (
        code_hash(("llm",)),
        [(name, _stage_signature(transform)) for name, transform in stages],
        list(map(_file_hash, resources)),
    )
    fingerprint = inputs_hash(
        [file_metadata, read_labels(spark, data_dir)], *code_signature
    )
    run_record = _load_or_create_record(
        spark, f"{root}/inputs.json", lambda: {"sha256": fingerprint}
    )
    require(
        run_record["sha256"] == fingerprint,
        f"{root} holds a run on other inputs or by other code",
    )

    for stage in stages:
        docs = _materialize_stage(stage, docs, data_dir, root)
    return docs


def _stage_signature(value: object) -> object:
    """Build a stage's signature from its bytecode, its source file hash and the immutable values bound to it."""
    if isinstance(value, partial):
        return _stage_signature(
            (value.func, value.args, *sorted(value.keywords.items()))
        )
    if inspect.isfunction(value):
        closure_values = [
            cell.cell_contents
            for cell in value.__closure__ or ()
            if cell.cell_contents is not value
        ]
        return _file_hash(value.__code__.co_filename), _stage_signature(
            (value.__code__, value.__defaults__, *closure_values)
        )
    if isinstance(value, CodeType):
        return value.co_code, value.co_names, _stage_signature(value.co_consts)
    if isinstance(value, tuple | frozenset):
        return list(
            map(
                _stage_signature,
                value if isinstance(value, tuple) else sorted(value, key=repr),
            )
        )
    return repr(value) if isinstance(value, Hashable) else None


def _file_hash(path: str) -> str | None:
    return (
        hashlib.sha256(Path(path).read_bytes()).hexdigest()
        if Path(path).is_file()
        else None
    )


def _materialize_stage(
    stage: Stage, docs: DataFrame, data_dir: str, root: str
) -> DataFrame:
    spark, (name, transform) = docs.sparkSession, stage

    def execute_stage() -> dict:
        candidate_folders = chain([name], (f"{name}-{attempt}" for attempt in count(2)))
        folder = next(
            folder
            for folder in candidate_folders
            if not storage.exists(spark, f"{root}/{folder}")
        )
        with scratch_scope(spark):
            return {
                "folder": folder,
                "rows": write_table(
                    transform(spark, docs, data_dir), f"{root}/{folder}"
                ).count,
            }

    record = _load_or_create_record(spark, f"{root}/{name}.json", execute_stage)
    logger.info("%s has %d rows", name, record["rows"])
    return spark.read.parquet(f"{root}/{record['folder']}")


def _load_or_create_record(
    spark: SparkSession, path: str, build_record: Callable[[], dict]
) -> dict:
    """Return the JSON record at `path`, building and writing it first if it does not exist."""
    return storage.read_json(spark, path) or storage.create_json(
        spark, path, build_record()
    )
