"""Fixtures for small synthetic test corpora."""

import os
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA


@pytest.fixture
def stored(spark, tmp_path):
    """Return a factory that writes rows to Parquet files and reads them back as a DataFrame in the given session."""
    input_ids = count()

    def create_parquet_df(rows, schema=DOCUMENT_SCHEMA, session=spark, files=2):
        folder = tmp_path / f"input-{next(input_ids)}"
        folder.mkdir()
        records = [dict(zip(schema.names, row, strict=False)) for row in rows]
        for part in range(files):
            pq.write_table(
                pa.Table.from_pylist(records[part::files], schema),
                folder / f"{part}.parquet",
            )
        return session.read.parquet(str(folder))

    return create_parquet_df


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads a sample table without Spark."""
    return lambda table_name: pq.read_table(
        Path(sample_dir, f"{table_name}.parquet")
    ).to_pylist()


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return os.environ["TOKENIZER_DIR"]
