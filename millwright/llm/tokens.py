"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from millwright.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    row_indices,
    slice_text_batches,
)
from millwright.llm.corpus import text_or_empty
from millwright.operators.frames import repartition_if_small

# Token IDs are stored as contiguous unsigned little-endian 32-bit integers.
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)
_SLICE_BYTES = 4 << 20
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 10_000
_WORDS_PER_TEXT = 200
# Texts are split before whitespace, and between an ASCII letter and one of these punctuation marks.
_SPACES, _MARKS = b" \t\n\v\f\r", b".,;:!?#$%&*"
_LETTERS = bytes(byte for byte in range(128) if chr(byte).isalpha())


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split into pieces of `max_length` IDs (the last may be shorter).

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and binary `token_ids`.
    A null or empty text yields only `end_id`, and each duplicate row yields its own pieces. The tokenizer file is only
    needed on the driver.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    texts = repartition_if_small(
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text")),
        "doc_id",
    )
    return texts.mapInArrow(partial(_cut, tokenizer, max_length, end_id), _PIECE_SCHEMA)


class CachingEncoder:
    """A tokenizer wrapper that caches the token IDs of each distinct word.

    Most words in a text have been seen before, and a cache lookup is several times faster than repeating the BPE
    merges. Word-level caching is only valid if the tokenizer drops whitespace and splits letters from punctuation;
    other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        probe = "a".join(("", *(_SPACES + _MARKS).decode()))
        pre_tokens = (
            [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(probe)]
            if pre_tokenizer
            else []
        )
        self._by_words = pre_tokens == [
            character for character in probe if not character.isspace()
        ]
        self._known: dict[str, bytes] = {}
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as one flat array, and the token count of each text."""
        words, bounds = (
            _split_words(texts)
            if self._by_words
            else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        distinct_ids = pa.array(
            self._remembered(distinct) if self._by_words else self._ids(distinct),
            pa.large_binary(),
        )
        _, offsets, data = distinct_ids.take(dict_encoded.indices).buffers()
        token_offsets = np.frombuffer(offsets, np.int64)[bounds] // ID_TYPE.itemsize
        return np.frombuffer(data, ID_TYPE, token_offsets[-1]), np.diff(token_offsets)

    def _remembered(self, words: list[str]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        encoded_words = list(map(self._known.get, words))
        cache_misses = {True: [], False: []}
        for index in [index for index, ids in enumerate(encoded_words) if ids is None]:
            cache_misses[words[index].lstrip(" \n").isalpha()].append(index)
        for encode, indices in (
            (self._ids_of_plain_words, cache_misses[True]),
            (self._ids, cache_misses[False]),
        ):
            for batch in batched(indices, _WORDS_PER_TEXT):
                for index, ids in zip(
                    batch, encode([words[index] for index in batch]), strict=True
                ):
                    encoded_words[index] = self._known[words[index]] = ids
        return encoded_words

    def _ids_of_plain_words(self, words: list[str]) -> list[bytes]:
        """Encode alphabetic words as one joined text, which is twice as fast as encoding them separately.

        Falls back to separate encoding unless there is exactly one end-of-word token per word.
        """
        (joined_ids,) = self._ids([" ".join(words)])
        ends = (
            np.flatnonzero(self._ends_word[np.frombuffer(joined_ids, ID_TYPE)]) + 1
        ) * ID_TYPE.itemsize
        if len(ends) != len(words):
            return self._ids(words)
        return [joined_ids[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def _ids(self, texts: list[str]) -> list[bytes]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for start in range(0, len(texts), _WORDS_PER_CALL)
            for encoding in encode(texts[start : start + _WORDS_PER_CALL])
        ]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words (with leading whitespace) and punctuation runs, reusing the same data buffer.

    Returns the segments and each text's offset into them.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    class_lookup = np.zeros(256, np.uint8)
    letter, punctuation, space = 1, 2, 3
    (
        class_lookup[list(_LETTERS)],
        class_lookup[list(_MARKS)],
        class_lookup[list(_SPACES)],
    ) = (letter, punctuation, space)
    byte_class = class_lookup[np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]]
    is_boundary = np.zeros(len(byte_class) + 1, bool)
    is_boundary[1:-1] = (byte_class[1:] == space) | (
        (byte_class[1:] == punctuation) & (byte_class[:-1] == letter)
    )
    is_boundary[bounds - bounds[0]] = True
    word_offsets = np.flatnonzero(is_boundary) + bounds[0]
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), data],
    )
    return words, np.searchsorted(word_offsets, bounds)


def _cut(
    shared: Broadcast, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Store the encoder and its word cache in the broadcast value, which workers reuse across tasks.
    if "encoder" not in shared.value:
        shared.value["encoder"] = CachingEncoder(shared.value["definition"])
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        ids, counts = shared.value["encoder"].encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id)
        doc_tokens = counts + 1
        piece_counts = -(-doc_tokens // max_length)
        doc_idx = row_indices(piece_counts)
        start = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
        length = np.minimum(doc_tokens[doc_idx] - start, max_length)
        offsets = (counts_to_offsets(length) * ID_TYPE.itemsize).astype(np.int32)
        token_ids = pa.Array.from_buffers(
            pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_idx],
                "token_ids": token_ids,
            }
        )
