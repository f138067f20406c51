"""Each pipeline stage consumes the output of the previous stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    edge_case_documents,
    generate_text,
    split_words,
)


@pytest.fixture
def run_on(spark, tmp_path, tokenizer_dir):
    """Provide a function that runs the pipeline on synthetic tables and returns the rows each stage wrote."""

    def run(documents, labels, extra_columns=()):
        for name, rows, schema in (
            ("documents", documents, DOCUMENT_SCHEMA),
            ("labels", labels, LABEL_SCHEMA),
        ):
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row, strict=False)) for row in rows], schema
            )
            for column in extra_columns:
                table = table.append_column(
                    column, pa.array([f"my {column}"] * len(rows), pa.string())
                )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
        return {
            name: pq.read_table(tmp_path / "stages" / name).to_pylist()
            for name, _ in corpus_pipeline.STAGES
        }

    return run


def test_each_stage_produces_expected_output(run_on):
    clean = [(n, generate_text(n, 120), "books" if n % 4 else "web") for n in range(24)]
    duplicates = [
        (100, generate_text(0, 120), "web"),
        (101, generate_text(1, 120) + " more", "books"),
    ]
    low_quality = [
        (200 + n, generate_text(200 + n, 120).replace(" ", "### "), "web")
        for n in range(6)
    ] + [(300, None, None)]
    stages = run_on(
        clean + duplicates + low_quality,
        [(n, int(n < 200)) for n in (*range(12), *range(200, 204))],
    )

    def get_doc_ids(stage):
        return sorted(row["doc_id"] for row in stages[stage])

    assert get_doc_ids("quality_rules") == [*range(24), 100, 101]
    assert get_doc_ids("exact_dedup") == [*range(1, 24), 100, 101]
    assert get_doc_ids("near_dedup") == [*range(1, 24), 100]
    words_by_source = Counter(
        row["source"] for row in stages["mixing"] for _ in split_words(row["text"])
    )
    assert words_by_source == {"books": 960, "web": 1920}
    assert (
        get_doc_ids("packing") == get_doc_ids("mixing")
        and list(stages["mixing"][0]) == DOCUMENT_SCHEMA.names
    )
    assert all(
        len(chunk["token_ids"]) == 4 * chunk["doc_tokens"]
        for chunk in stages["packing"]
    )


def test_all_stages_handle_edge_case_rows_and_clashing_columns(run_on):
    extra_columns = ["record", "row_key", "size", "start", "length", "offset"]
    stages = run_on(
        edge_case_documents(), [(None, 1, None), (9001, None, None)], extra_columns
    )
    assert Counter(row["doc_id"] for row in stages["quality_rules"]) == {
        None: 2,
        9001: 7,
        9002: 2,
        9003: 1,
    }
    assert Counter(row["doc_id"] for row in stages["near_dedup"]) == {
        None: 2,
        9001: 1,
        9002: 2,
        9003: 1,
    }
    assert all(
        row[name] == f"my {name}" for row in stages["mixing"] for name in extra_columns
    )
    first_chunks = [chunk for chunk in stages["packing"] if chunk["start"] == 0]
    assert Counter(chunk["doc_id"] for chunk in first_chunks) == Counter(
        row["doc_id"] for row in stages["mixing"]
    )
    stored_bytes = sum(len(chunk["token_ids"]) for chunk in stages["packing"])
    assert stored_bytes == 4 * sum(chunk["doc_tokens"] for chunk in first_chunks)


def test_empty_input_returns_no_rows(run_on):
    assert not any(run_on([], []).values())
