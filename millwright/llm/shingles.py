"""Compact shingle sets that store only the shingles shared with other documents.

A shingle that is unique to one document cannot appear in any intersection, so it only contributes to the set size.
Shingles that occur in exactly the same documents always match together, so they are merged into one *token* weighted by
their count. This reduces a thousand-word near-duplicate to a few tokens while keeping intersection sizes exact.

Finding the documents that contain each shingle takes one request/reply round trip. A *batch* of documents sends each
distinct shingle to its hash bucket once, along with the ID of the *group* of documents in the batch that contain it
(the `circles` column). This limits skew: even a shingle found in a third of the corpus is sent only once per batch.
The bucket replies only for shared shingles, and the batch assembles its sets from the replies.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from millwright.llm.arrays import (
    to_list_array,
    flatten_lists,
    counts_to_offsets,
    concat_ranges,
    row_indices,
    find_runs,
    splitmix64,
    slice_text_batches,
)
from millwright.llm.corpus import row_key, text_or_empty
from millwright.operators.frames import repartition_if_small
from millwright.session import get_shuffle_partitions

# Bytes of text per batch. A bucket receives about as many shingles as a batch sends.
BATCH_BYTES = 4 << 20

_MIN_BUCKETS = 256
_BATCHES_PER_TASK = 3
_ROW_KEY = pa.struct({"doc_id": pa.int64(), "variant": pa.int64()})
_BATCH_MANIFEST = pa.list_(
    pa.struct(
        {"row_key": _ROW_KEY, "size": pa.int64(), "circles": pa.list_(pa.int32())}
    )
)
_INTS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
# Each batch also sends its document manifest (`roster`) to a dedicated negative bucket, which forwards it unchanged.
_REQUEST = pa.schema(
    {
        "bucket": pa.int64(),
        "batch": pa.int64(),
        "roster": _BATCH_MANIFEST,
        "circles": _INTS,
        "holders": _INTS,
        "hashes": _LONGS,
    }
)
_REPLY = pa.schema(
    {
        "batch": pa.int64(),
        "roster": _BATCH_MANIFEST,
        "circles": _INTS,
        "holders": _LONGS,
        "tokens": _LONGS,
        "weights": _LONGS,
    }
)
_SET = pa.schema(
    {"row_key": _ROW_KEY, "size": pa.int64(), "tokens": _LONGS, "weights": _LONGS}
)
_WORD_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def build_shared_shingle_sets(
    docs: DataFrame, shingle_words: int, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return one row per input row: `row_key`, the shingle set `size`, and the shared `tokens` with their `weights`.

    Tokens follow a single corpus-wide order, by ascending document frequency.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        _MIN_BUCKETS,
        2 * get_shuffle_partitions(docs.sparkSession),
        math.ceil(text_bytes / batch_bytes),
    )
    texts = repartition_if_small(
        docs.select(row_key().alias("row_key"), text_or_empty().alias("text")),
        "row_key",
    )
    num_tasks = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(text_bytes / BATCH_BYTES / _BATCHES_PER_TASK),
    )
    task_id = pmod(
        when(col("bucket") < 0, xxhash64("bucket")).otherwise(col("bucket")), num_tasks
    ).cast("int")
    # Sort each partition so that a retried task produces the same batches.
    return (
        texts.sortWithinPartitions("row_key.variant", "row_key.doc_id")
        .mapInArrow(
            partial(_build_requests, shingle_words, buckets, batch_bytes),
            from_arrow_schema(_REQUEST),
        )
        .withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "bucket")
        .applyInArrow(_build_replies, from_arrow_schema(_REPLY))
        .groupBy("batch")
        .applyInArrow(_assemble_sets, from_arrow_schema(_SET))
    )


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles in ascending order, and the text index of each hash."""
    words, counts = flatten_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    dict_encoded = words.dictionary_encode()
    is_word = pc.binary_length(words).to_numpy() > 0
    distinct = dict_encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
        dict_encoded.indices.to_numpy()[is_word]
    ]
    counts = np.bincount(row_indices(counts)[is_word], minlength=len(texts))

    # Zero-pad between texts so that a text shorter than `shingle_words` still yields one shingle.
    starts = counts_to_offsets(counts + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = word_hashes
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_words):
        window_hashes = (
            window_hashes * _WORD_MULTIPLIER + padded[shift : shift + starts[-1]]
        )

    shingle_counts = np.maximum(counts - shingle_words + 1, counts > 0)
    hashes = window_hashes[concat_ranges(starts[:-1], shingle_counts)]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    doc_idx = row_indices(shingle_counts)[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    return hashes[is_first], doc_idx[is_first]


def _build_requests(
    shingle_words: int,
    buckets: int,
    batch_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch_id, batch in enumerate(
        slice_text_batches(batches, batch_bytes), TaskContext.get().partitionId() << 32
    ):
        hashes, doc_idx = shingle_hashes(batch["text"], shingle_words)
        starts, doc_freqs = find_runs(hashes)
        _, first_idx, group_ids = np.unique(
            _set_hashes(doc_idx, starts), return_index=True, return_inverse=True
        )

        members = doc_idx[concat_ranges(starts[first_idx], doc_freqs[first_idx])]
        memberships = row_indices(doc_freqs[first_idx])[
            np.argsort(members, kind="stable")
        ]
        manifest = [
            batch["row_key"].cast(_ROW_KEY),
            pa.array(np.bincount(doc_idx, minlength=len(batch))),
            to_list_array(memberships, np.bincount(members, minlength=len(batch))),
        ]
        manifest = pa.StructArray.from_arrays(
            manifest, fields=list(_BATCH_MANIFEST.value_type)
        )
        yield _build_record_batch(
            _REQUEST,
            bucket=[-1 - batch_id],
            batch=[batch_id],
            roster=to_list_array(manifest, [len(batch)]),
        )

        distinct = hashes[starts].view(np.int64)
        # Sort by group ID within each bucket so that the group IDs and document frequencies compress well.
        order = np.argsort(distinct % buckets * len(first_idx) + group_ids)
        bucket_ids = distinct[order] % buckets
        bucket_starts, counts = find_runs(bucket_ids)
        yield _build_record_batch(
            _REQUEST,
            bucket=bucket_ids[bucket_starts],
            batch=np.full(len(bucket_starts), batch_id),
            circles=to_list_array(group_ids[order].astype(np.int32), counts),
            holders=to_list_array(doc_freqs[order].astype(np.int32), counts),
            hashes=to_list_array(distinct[order], counts),
        )


def _build_replies(requests: pa.Table) -> pa.Table:
    if requests["bucket"][0].as_py() < 0:
        manifest_columns = {
            name: requests[name].combine_chunks() for name in ("batch", "roster")
        }
        return pa.table(_build_record_batch(_REPLY, **manifest_columns))
    hashes, counts = flatten_lists(requests["hashes"])
    order = np.argsort(hashes.to_numpy())
    starts, batch_counts = find_runs(hashes.to_numpy()[order])
    doc_freqs = np.add.reduceat(
        _flatten_to_numpy(requests["holders"])[order], starts, dtype=np.int64
    )

    is_shared = doc_freqs > 1
    order = order[concat_ranges(starts[is_shared], batch_counts[is_shared])]
    batch_counts = batch_counts[is_shared]
    doc_freqs = doc_freqs[is_shared]
    starts = counts_to_offsets(batch_counts)[:-1]
    batch_ids = requests["batch"].to_numpy()[row_indices(counts)[order]]
    group_ids = _flatten_to_numpy(requests["circles"])[order]
    doc_set_hashes = _set_hashes(
        splitmix64(batch_ids) + group_ids.astype(np.uint64), starts
    ).view(np.int64)
    tokens, first_idx, weights = np.unique(
        doc_set_hashes, return_index=True, return_counts=True
    )

    entries = concat_ranges(starts[first_idx], batch_counts[first_idx])
    batch_order = np.argsort(batch_ids[entries], kind="stable")
    entries = entries[batch_order]
    token_idx = row_indices(batch_counts[first_idx])[batch_order]
    batch_starts, counts = find_runs(batch_ids[entries])
    columns = {
        "circles": group_ids[entries],
        "holders": doc_freqs[first_idx][token_idx],
        "tokens": tokens[token_idx],
    }
    columns = {
        name: to_list_array(values, counts)
        for name, values in {**columns, "weights": weights[token_idx]}.items()
    }
    return pa.table(
        _build_record_batch(_REPLY, batch=batch_ids[entries[batch_starts]], **columns)
    )


def _assemble_sets(replies: pa.Table) -> pa.Table:
    manifest, _ = flatten_lists(replies["roster"])
    tokens, first_idx, inverse = np.unique(
        _flatten_to_numpy(replies["tokens"]), return_index=True, return_inverse=True
    )
    weights = np.bincount(inverse, _flatten_to_numpy(replies["weights"])).astype(
        np.int64
    )
    group_ids = _flatten_to_numpy(replies["circles"])[first_idx]
    doc_freqs = _flatten_to_numpy(replies["holders"])[first_idx]

    memberships, group_counts = flatten_lists(manifest.field("circles"))
    group_order = np.argsort(group_ids)
    starts, ends = (
        np.searchsorted(group_ids[group_order], memberships.to_numpy(), side)
        for side in ("left", "right")
    )
    token_idx = group_order[concat_ranges(starts, ends - starts)]
    doc_idx = np.repeat(row_indices(group_counts), ends - starts)
    token_idx = token_idx[np.lexsort((token_idx, doc_freqs[token_idx], doc_idx))]
    counts = np.bincount(doc_idx, minlength=len(manifest))
    columns = [
        to_list_array(tokens[token_idx], counts),
        to_list_array(weights[token_idx], counts),
    ]
    return pa.table(
        [manifest.field("row_key"), manifest.field("size"), *columns], schema=_SET
    )


def _set_hashes(members: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return an order-independent hash of each run of members."""
    return np.add.reduceat(splitmix64(members), starts)


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(lists)[0].to_numpy()


def _build_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling the remaining schema fields with nulls."""
    nulls = {
        field.name: pa.nulls(len(columns["batch"]), field.type) for field in schema
    }
    return pa.record_batch(nulls | columns, schema=schema)
