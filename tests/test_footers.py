"""Snapshots are judged by their footers. All files and records, the damaged ones too, are made up for the test."""

import io
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from millwright.model import GOLD_LAYER, SILVER_LAYER
from millwright.queries.archives import check_snapshot_footers
from millwright.sources import footers
from millwright.sources.folders import read_folder_tree
from tests.support.compare import assert_rows
from tests.support.tables import order, record, snapshot_bytes, read_stored_rows

SILVER_SNAPSHOT = snapshot_bytes(SILVER_LAYER, [order(1), order(2)])
GOLD_SNAPSHOT = snapshot_bytes(GOLD_LAYER, [{"order_count": 2}])
# Run ID -> (files keyed by path relative to the snapshot, record overrides, expected file count, row count, verdict).
RUN_CASES = {
    "sound": ({"": SILVER_SNAPSHOT}, {}, 1, 2, "ok"),
    "parts": (
        {
            "/a": SILVER_SNAPSHOT,
            "/b": SILVER_SNAPSHOT,
            "/_SUCCESS": b"",
            "/old/c": SILVER_SNAPSHOT,
        },
        {"linhas": 4},
        2,
        4,
        "ok",
    ),
    "lost_part": ({"/a": SILVER_SNAPSHOT}, {"linhas": 4}, 1, 2, "wrong_count"),
    "cut_part": (
        {"/a": SILVER_SNAPSHOT, "/b": SILVER_SNAPSHOT[:-9]},
        {},
        2,
        None,
        "unreadable",
    ),
    "emptied": ({"": b""}, {}, 1, None, "unreadable"),
    "mixed": (
        {"/a": SILVER_SNAPSHOT, "/b": GOLD_SNAPSHOT},
        {"linhas": 3},
        2,
        3,
        "wrong_schema",
    ),
    "uncounted": ({"": SILVER_SNAPSHOT}, {"linhas": None}, 1, 2, "wrong_count"),
    "failed": ({"": SILVER_SNAPSHOT}, {"status": "REPROVADO"}, 1, 2, "not_approved"),
    "moved": ({"": SILVER_SNAPSHOT}, {"parquet": "elsewhere"}, 1, 2, "wrong_path"),
}


def test_reads_only_footer_of_large_file(monkeypatch):
    class ByteCountingStream(io.BytesIO):
        bytes_read = 0

        def read(self, size=-1):
            chunk = super().read(size)
            self.bytes_read += len(chunk)
            return chunk

    stream = ByteCountingStream()
    pq.write_table(
        pa.table({"noise": [random.Random(n).randbytes(1000) for n in range(9000)]}),
        stream,
        3000,
    )
    monkeypatch.setattr(footers, "open_content", lambda _: stream)
    (batch,) = footers._read_footer_batches(
        iter([pa.record_batch({"file_path": ["large"], "file_bytes": [b""]})])
    )
    assert batch["footer"].to_pylist() == [
        {"row_count": 9000, "row_groups": 3, "names": ["noise"]}
    ]
    assert 0 < stream.bytes_read < 100_000


def test_footer_row_counts_match_decoded_sample_files(standard_spark, sample_dir):
    def count_decoded_rows(content):
        try:
            return len(pq.ParquetFile(pa.BufferReader(content or b"")).read())
        except pa.ArrowInvalid:
            return None

    expected = [
        (row["file_path"], layer.name, count_decoded_rows(row["file_bytes"]))
        for row in read_stored_rows(sample_dir, "lake_files")
        for layer in (SILVER_LAYER, GOLD_LAYER)
        if re.fullmatch(layer.location("[^/]+"), row["file_path"])
    ]
    assert expected
    assert_rows(
        check_snapshot_footers(standard_spark, sample_dir).select(
            "file_path", "layer", "row_count"
        ),
        expected,
    )
