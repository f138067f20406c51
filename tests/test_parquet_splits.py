"""Tests for split-based Parquet decoding with column pruning. All files, including corrupt ones, are synthetic."""

import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, size

from millwright.model import SILVER_LAYER, SILVER_TYPES, to_ddl
from millwright.sources.folders import read_folder_tree
from millwright.sources.parquet_files import SPLIT_BYTES, decode_parquet, plan_splits
from tests.support.compare import assert_rows
from tests.support.plant import write_tree
from tests.support.tables import arrow_table, file_row, order

ORDERS = arrow_table(
    [order(n, n, service_text=f"serviço {n}") for n in range(600)], to_ddl(SILVER_TYPES)
)
# Fits two row groups when all columns are read.
SMALL_SPLIT_BYTES = 35_000


def to_parquet_bytes(table=ORDERS, damaged=None):
    """Serialize a snapshot in 100-row groups, optionally corrupting the `damaged` column in the last row group."""
    buffer = io.BytesIO()
    pq.write_table(
        table.rename_columns(list(SILVER_LAYER.stored_types)),
        buffer,
        row_group_size=100,
    )
    if damaged:
        column_chunk = (
            pq.read_metadata(buffer)
            .row_group(5)
            .column(table.column_names.index(damaged))
        )
        buffer.seek(column_chunk.dictionary_page_offset)
        buffer.write(b"\xff" * column_chunk.total_compressed_size)
    return buffer.getvalue()


def with_years(years):
    return ORDERS.set_column(1, "order_year", pa.array(years))


def select_file_rows(chunks_df, path):
    return chunks_df.filter(col("file_path") == path).select(inline("rows"))


def values(table):
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(params=["bytes", "references"])
def held(request, spark, tables, tmp_path):
    def make_files_df(**contents):
        files = [file_row(path, content) for path, content in contents.items()]
        if request.param == "bytes":
            return tables("lake_files", files).drop("modified_at")
        write_tree(tmp_path / "tree", files)
        return read_folder_tree(spark, str(tmp_path / "tree"), "").drop("modified_at")

    return make_files_df


def test_splits_cover_each_row_group_once_and_grow_with_column_pruning():
    footer = pq.read_metadata(io.BytesIO(to_parquet_bytes()))
    assert plan_splits(footer, range(16), SMALL_SPLIT_BYTES) == [[0, 1], [2, 3], [4, 5]]
    assert plan_splits(footer, range(16), 1) == [[row_group] for row_group in range(6)]
    assert plan_splits(footer, [0, 15], SMALL_SPLIT_BYTES) == [list(range(6))]


def test_row_groups_of_single_file_are_decoded_once_across_tasks(held):
    decoded_df = select_file_rows(
        decode_parquet(
            held(one=to_parquet_bytes()), SILVER_LAYER, split_bytes=SMALL_SPLIT_BYTES
        ),
        "one",
    )
    assert_rows(decoded_df, values(ORDERS))
    # Each task writes a separate output file.
    task_outputs = (
        pq.read_table(path.removeprefix("file://"))["rows"]
        for path in decoded_df.inputFiles()
    )
    assert (
        sorted(
            filter(
                None,
                (len(chunks.combine_chunks().flatten()) for chunks in task_outputs),
            )
        )
        == [200] * 3
    )


@pytest.mark.parametrize("split_bytes", [SMALL_SPLIT_BYTES, SPLIT_BYTES])
def test_partially_corrupt_file_yields_no_rows(held, split_bytes):
    files_df = held(
        sound=to_parquet_bytes(),
        empty=to_parquet_bytes(ORDERS[:0]),
        widened=to_parquet_bytes(with_years([2022] * 600)),
        unreadable=to_parquet_bytes(damaged="service_text"),
        wrong_schema=to_parquet_bytes(with_years([2022] * 599 + [10**6])),
    )
    chunks_df = decode_parquet(files_df, SILVER_LAYER, split_bytes=split_bytes)
    summary_df = chunks_df.groupBy("file_path").agg(
        F.max("problem"), count_if(col("chunk") == 0), F.sum(size("rows"))
    )
    rejected = [(problem, problem, 1, 0) for problem in ("unreadable", "wrong_schema")]
    assert_rows(
        summary_df,
        [
            ("sound", None, 1, 600),
            ("empty", None, 1, 0),
            ("widened", None, 1, 600),
            *rejected,
        ],
    )
    assert_rows(select_file_rows(chunks_df, "widened"), values(ORDERS))
