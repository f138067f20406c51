"""Helpers for measuring the memory usage of a task function."""

import tracemalloc
from collections.abc import Iterator

import pyarrow as pa


def measure_rows_and_peak_memory(batches: Iterator[pa.RecordBatch]) -> tuple[int, int]:
    """Consume a task's batches and return the row count and the sum of peak Python and Arrow memory in bytes."""
    row_count = 0
    peak_arrow_bytes = 0
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for batch in batches:
            row_count, peak_arrow_bytes = row_count + len(batch), max(
                peak_arrow_bytes, pa.total_allocated_bytes() - baseline_bytes
            )
        return row_count, peak_arrow_bytes + tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
