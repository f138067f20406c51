"""Backfills stream a stored table in multiple micro-batches, emitting each row exactly once without a staging copy."""

import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.queries.streams import stream_gold_totals
from millwright.sources.tables import SCHEMAS, read_table
from millwright.streaming.backfill import stream_table
from millwright.streaming.slices import decode_slices, slice_file
from millwright.streaming.tables import StreamTable
from tests.support.stops import stopped_at
from tests.support.tables import NOON, arrow_table, order, record, write_table


def read_slices(path: Path, slices: list[dict], schema: pa.Schema) -> pa.Table:
    slice_batch = pa.RecordBatch.from_pylist(
        [{"file_uri": path.as_uri(), **spec} for spec in slices]
    )
    return pa.Table.from_batches(decode_slices(schema, iter([slice_batch])), schema)


def collect_new_batches(
    spark, data_dir: Path, table: str, output_dir: Path
) -> list[list]:
    """Run the table's stream from its checkpoint and return the rows of each new micro-batch."""
    batches = []
    df = stream_table(spark, str(data_dir), table, str(output_dir / "slices"))
    writer = df.writeStream.foreachBatch(
        lambda batch, _: batches.append(batch.collect())
    ).trigger(availableNow=True)
    writer.option(
        "checkpointLocation", str(output_dir / "checkpoint")
    ).start().awaitTermination()
    return batches


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5000), max_size=5),
    st.integers(1, 50_000),
    st.integers(1, 50_000),
)
def test_file_slices_cover_each_row_exactly_once(
    tmp_path_factory, row_group_sizes, batch_bytes, slice_bytes
):
    path = tmp_path_factory.mktemp("slices") / "rows.parquet"
    schema = pa.schema({"n": pa.int64()})
    total = 0
    with pq.ParquetWriter(path, schema) as writer:
        for size in row_group_sizes:
            writer.write_table(pa.table({"n": range(total, total + size)}, schema))
            total += size
    batches = slice_file(
        pq.read_metadata(path), path.stat().st_size, batch_bytes, slice_bytes
    )
    assert [
        n
        for slices in batches
        for n in read_slices(path, slices, schema)["n"].to_pylist()
    ] == list(range(total))


def test_small_row_groups_are_batched_without_splitting(tmp_path):
    pq.write_table(
        pa.table({"n": range(900)}), tmp_path / "rows.parquet", row_group_size=100
    )
    batches = slice_file(
        pq.read_metadata(tmp_path / "rows.parquet"),
        9000,
        batch_bytes=3000,
        slice_bytes=1500,
    )
    assert [[spec["row_group"] for spec in slices] for slices in batches] == [
        [0, 1, 2],
        [3, 4, 5],
        [6, 7, 8],
    ]


@pytest.mark.parametrize("names", [["absent", "n"], ["absent"]])
def test_slice_prunes_unused_columns_and_fills_missing_columns_with_null(
    tmp_path, names
):
    path = tmp_path / "rows.parquet"
    pq.write_table(
        pa.table({"N": pa.array(range(9), pa.int16()), "unwanted": ["text"] * 9}), path
    )
    pruned_column = pq.read_metadata(path).row_group(0).column(1)
    # Deliberately corrupt the column chunk so that any attempt to read it fails.
    with path.open("r+b") as stream:
        stream.seek(pruned_column.dictionary_page_offset)
        stream.write(b"\xff" * pruned_column.total_compressed_size)
    table = read_slices(
        path,
        [{"row_group": 0, "start": 3, "end": 5}],
        pa.schema(dict.fromkeys(names, pa.int64())),
    )
    assert table.to_pydict() == {
        name: {"absent": [None, None], "n": [3, 4]}[name] for name in names
    }


def test_stream_matches_batch_read_for_sliced_unsliced_late_and_backdated_files(
    spark, tmp_path
):
    data_dir = tmp_path / "100% of a lake"
    table_dir = data_dir / "run_evidence.parquet"
    table_dir.mkdir(parents=True)

    def write_file(name: str, row_count: int) -> None:
        table = arrow_table(
            [record(f"{name} {n // 2}", "AB00") for n in range(row_count)],
            SCHEMAS["run_evidence"],
        )
        pq.write_table(
            table,
            table_dir / f"{name}.parquet",
            row_group_size=3000,
            use_deprecated_int96_timestamps=True,
        )

    for name, row_count in {"large + 5%": 5000, "small": 2, "empty": 0}.items():
        write_file(name, row_count)
    batches = collect_new_batches(spark, data_dir, "run_evidence", tmp_path)
    assert len(batches) >= 3 and max(map(len, batches)) < 2500
    write_file("later", 5000)
    write_file("restored", 2)
    os.utime(table_dir / "restored.parquet", (NOON.timestamp(), NOON.timestamp()))
    batches += collect_new_batches(spark, data_dir, "run_evidence", tmp_path)
    expected_rows = read_table(spark, str(data_dir), "run_evidence").collect()
    assert Counter(row for batch in batches for row in batch) == Counter(expected_rows)
    assert collect_new_batches(spark, data_dir, "run_evidence", tmp_path) == []


def test_unsliced_files_are_streamed_without_python_udf(spark, tmp_path):
    table_dir = tmp_path / "work_orders.parquet"
    table_dir.mkdir()
    for i in range(6):
        pq.write_table(
            arrow_table([order(i)], SCHEMAS["work_orders"]), table_dir / f"{i}.parquet"
        )
    df = stream_table(spark, str(tmp_path), "work_orders", str(tmp_path / "slices"))
    assert "MapInArrow" not in df._jdf.queryExecution().analyzed().toString()
    batches = collect_new_batches(spark, tmp_path, "work_orders", tmp_path)
    assert len(batches) >= 3 and sum(map(len, batches)) == 6


def test_first_batch_commits_before_backlog_is_read_without_copying_source(
    spark, tmp_path
):
    write_table(tmp_path, "work_orders", [order(i) for i in range(600)])
    output_dir = tmp_path / "out"
    with stopped_at(
        StreamTable, "add_batch", lambda table, df, batch_id: batch_id == 1
    ):
        stream_gold_totals(spark, str(tmp_path), str(output_dir))
    (table_dir,) = output_dir.rglob("table")
    assert StreamTable(spark, str(table_dir)).read().first().order_count == 200
    planned_batches, gold_rows = 3, 1
    assert (
        sum(pq.read_metadata(file).num_rows for file in output_dir.rglob("*.parquet"))
        == planned_batches + gold_rows
    )
    assert (
        stream_gold_totals(spark, str(tmp_path), str(output_dir)).first().order_count
        == 600
    )
