"""Executor-side helpers for ragged arrays, stored as a flat NumPy array plus per-row element counts."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(counts), dtype=np.int32), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + count)` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to zero."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(sorted_values))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row counts."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten Arrow lists into values and per-row counts. Null lists are treated as empty."""
    values = pc.list_flatten(lists)
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return (
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    ), counts


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of non-null `text`, not counting each slice's last row."""
    for batch in batches:
        byte_offsets = counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, count in zip(*find_runs(byte_offsets // max_bytes), strict=True):
            yield batch.slice(start, count)


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null strings and their offsets, in `counts_to_offsets` format."""
    _, offset_buffer, data = (large_strings := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[large_strings.offset :][
        : len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and `offsets`."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a pseudorandom bijection on 64-bit integers."""
    state = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))
