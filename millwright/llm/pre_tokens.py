"""Split batches of texts into pre-tokens: the segments that a tokenizer never merges across."""

import os
import re
from base64 import b64decode
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from millwright.errors import require
from millwright.llm.arrays import (
    flatten_lists,
    row_indices,
    texts_to_buffers,
    texts_from_buffers,
)

_UNKNOWN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
# English contraction suffixes that a byte-level tokenizer keeps attached to the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# SentencePiece's space marker.
_SPACE_MARK = "▁"


class _ByteLevelSplitter:
    """Vectorized pre-tokenization for a standard byte-level tokenizer.

    Boundaries depend on the classes of adjacent characters. `classify_char` gets each character's class from the
    tokenizer's own library, so the two stay consistent whichever Unicode version it supports.
    """

    def __init__(self, classify_char: Callable[[str], int]):
        self._class_of = classify_char
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens in order and the pre-token count per text."""
        data, text_offsets = texts_to_buffers(texts)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        # Pad with two characters so that every rule can look ahead.
        code_points = np.frombuffer(
            (str(data, "utf-8") + "\n\n").encode("utf-32-le"), np.uint32
        )
        is_text_start = np.zeros(len(code_points), bool)
        is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
        classes = self._classes_of(code_points)

        # Each run of one class is a pre-token. The last character of a whitespace run is split off or, if it is a
        # plain space, prefixed to the next run.
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:]
        )
        is_boundary = is_text_start.copy()
        is_boundary[:-1] |= is_last_space
        is_boundary[1:] |= (classes[1:] != classes[:-1]) & ~(
            is_last_space & (code_points[:-1] == ord(" "))
        )
        apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_text_start[matches + offset]
                ]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        split_offsets = char_offsets[is_boundary[: len(char_offsets)]]
        return texts_from_buffers(data, split_offsets), np.diff(
            np.searchsorted(split_offsets, text_offsets)
        )

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes[code_points]
        uncached = np.flatnonzero(classes == _UNKNOWN)
        for code_point in np.unique(code_points[uncached]).tolist():
            self._classes[code_point] = self._class_of(chr(code_point))
        classes[uncached] = self._classes[code_points[uncached]]
        return classes


class PreTokenizer:
    """Pre-tokenization and per-pre-token token counting for a Hugging Face tokenizer.

    Standard byte-level tokenizers use vectorized splitting. All others run their own pre-tokenizer on each text.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = tokenizer.pre_tokenizer
        is_literal = not any(
            token.lstrip or token.rstrip or token.single_word or token.normalized
            for token in added_tokens
        )
        require(
            pre_tokenizer is not None and is_literal,
            "the tokenizer needs a pre-tokenizer and literal added tokens",
        )
        self._added = "|".join(
            map(
                re.escape,
                sorted(
                    (token.content for token in added_tokens), key=len, reverse=True
                ),
            )
        )
        is_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._by_classes = is_byte_level and tokenizer.normalizer is None
        self._cut = (
            _ByteLevelSplitter(self._class_of).cut
            if self._by_classes
            else self._cut_singly
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return all pre-tokens in order, the source text index of each, and the added-token count per text."""
        segments = texts
        segment_counts = np.ones(len(texts), np.int64)
        if self._added:
            segments, segment_counts = flatten_lists(
                pc.split_pattern_regex(texts, self._added)
            )
        pre_tokens, pre_token_counts = self._cut(segments)
        return (
            pre_tokens,
            np.repeat(row_indices(segment_counts), pre_token_counts),
            segment_counts - 1,
        )

    def pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token count for each pre-token produced by `cut`."""
        if self._by_classes:
            encoded = self._tokenizer.encode_batch_fast(
                pre_tokens.to_pylist(), add_special_tokens=False
            )
        else:
            encoded = map(self._tokenizer.model.tokenize, pre_tokens.to_pylist())
        return pa.array(map(len, encoded), pa.int32())

    def _cut_singly(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = (
            texts.to_pylist()
            if normalizer is None
            else map(normalizer.normalize_str, texts.to_pylist())
        )
        pre_tokens = [
            [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
            for text in normalized
        ]
        return flatten_lists(pa.array(pre_tokens, pa.list_(pa.large_string())))

    def _class_of(self, char: str) -> int:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        examples = {_LETTER: "a", _NUMBER: "1", _SIGN: "."}
        return next(
            (
                char_class
                for char_class, example in examples.items()
                if len(pre_tokenize(example + char)) == 1
            ),
            _SPACE,
        )


class TiktokenPreTokenizer:
    """Pre-tokenization and token counting for a `tiktoken` ranks file.

    A ranks file defines neither special tokens nor a split pattern. Texts are split with the standard byte-level
    rules, so counts are correct only for a vocabulary trained with those rules.
    """

    def __init__(self, definition: bytes):
        def build_encoding(pattern: str, ranks: dict[bytes, int]) -> Encoding:
            return Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )

        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, definition.splitlines()))
        }
        single_bytes = {bytes([byte]): byte for byte in range(256)}
        require(
            single_bytes.keys() <= ranks.keys(),
            "the vocabulary must have a rank for every single byte",
        )
        self._uncut = build_encoding(r"(?s).+", ranks)
        class_patterns = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
        self._probes = {
            char_class: build_encoding(pattern, single_bytes)
            for char_class, pattern in class_patterns.items()
        }
        self._cutter = _ByteLevelSplitter(self._class_of)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into pre-tokens; see `PreTokenizer.cut`."""
        pre_tokens, pre_token_counts = self._cutter.cut(texts)
        return pre_tokens, row_indices(pre_token_counts), np.zeros(len(texts), np.int64)

    def pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token count for each pre-token produced by `cut`."""
        return pa.array(
            map(len, map(self._uncut.encode_ordinary, pre_tokens.to_pylist())),
            pa.int32(),
        )

    def _class_of(self, char: str) -> int:
        # An encoding returns no tokens for text that its pattern does not match.
        return next(
            (
                char_class
                for char_class, probe in self._probes.items()
                if probe.encode_ordinary(char)
            ),
            _SIGN,
        )


class SentencePiecePreTokenizer:
    """Pre-tokenization and token counting for a SentencePiece model, which has no pre-tokenizer of its own.

    The model prepends a space to each text. If no vocabulary piece has a space after a non-space character, merges
    never cross those boundaries, so a pre-token is a run of spaces plus the following word. Other models are rejected,
    as are models that normalize text.
    """

    def __init__(self, definition: bytes):
        self._model = model = SentencePieceProcessor(model_proto=definition)
        pieces = model.id_to_piece(list(range(len(model))))
        probe_text = " Ａ  B\t "
        spans_words = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        preserves_text = model.normalize(probe_text) == f" {probe_text}".replace(
            " ", _SPACE_MARK
        )
        require(
            preserves_text and not spans_words,
            "the model must keep texts as they are, and its pieces within words",
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts as in `PreTokenizer.cut`. Special tokens are treated as plain text, so their counts are zero."""
        normalized = pc.replace_substring(texts, _SPACE_MARK, " ")
        data, text_offsets = texts_to_buffers(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(normalized, 0, 0, " ")
            )
        )
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        text_indices = row_indices(
            np.diff(np.searchsorted(split_offsets, text_offsets))
        )
        return (
            texts_from_buffers(data, split_offsets),
            text_indices,
            np.zeros(len(texts), np.int64),
        )

    def pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token count for each pre-token produced by `cut`."""
        # The model re-adds the stripped leading space unless the text is empty. That lone space counts as one token.
        encoded = self._model.encode(
            pc.utf8_slice_codeunits(pre_tokens, 1).to_pylist(), num_threads=1
        )
        return pa.array((len(ids) or 1 for ids in encoded), pa.int32())
