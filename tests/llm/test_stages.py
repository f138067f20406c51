"""An interrupted run resumes after its last completed stage, and only if its inputs are unchanged."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millwright.errors import Refused
from millwright.llm.stages import run_stages
from millwright.sources import storage
from tests.support.compare import assert_rows
from tests.support.stops import stopped_at


def test_restart_reruns_only_interrupted_stage_and_rejects_changed_inputs(
    spark, tmp_path
):
    started_stages, root = [], tmp_path / "run"

    def make_filter_stage(name, condition):
        def stage(spark, docs, data_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, stage

    def run():
        stages = [
            make_filter_stage("even", "doc_id % 2 = 0"),
            make_filter_stage("large", "doc_id > 4"),
        ]
        return run_stages(spark, stages, str(tmp_path), str(root))

    pq.write_table(pa.table({"doc_id": range(10)}), tmp_path / "documents.parquet")
    with stopped_at(
        storage, "create_json", lambda _, path, record: path.endswith("large.json")
    ):
        run()
    assert_rows(run(), [(6,), (8,)])
    assert_rows(run(), [(6,), (8,)])
    assert started_stages == ["even", "large", "large"]
    assert json.loads((root / "large.json").read_text()) == {
        "folder": "large-2",
        "rows": 2,
    }

    pq.write_table(pa.table({"doc_id": range(11)}), tmp_path / "documents.parquet")
    with pytest.raises(Refused, match="other inputs"):
        run()


def test_restart_rejects_changed_stage_or_resource(spark, tmp_path):
    def make_limit_stage(num_rows):
        return lambda spark, docs, data_dir: docs.limit(num_rows)

    def run(stage):
        return run_stages(
            spark,
            [("only", stage)],
            str(tmp_path),
            str(tmp_path / "run"),
            [str(tokenizer_path)],
        ).count()

    pq.write_table(pa.table({"doc_id": range(200)}), tmp_path / "documents.parquet")
    tokenizer_path = tmp_path / "tokenizer.json"
    tokenizer_path.write_text("one")
    assert run(make_limit_stage(10)) == run(make_limit_stage(10)) == 10
    for stage, contents in (
        (make_limit_stage(200), "one"),
        (lambda spark, docs, data_dir: docs, "one"),
        (make_limit_stage(10), "two"),
    ):
        tokenizer_path.write_text(contents)
        with pytest.raises(Refused, match="other code"):
            run(stage)
