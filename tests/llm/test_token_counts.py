"""Token counts match the length of the tokenizer's encoding of each full text. All texts are synthetic."""

import json
from base64 import b64decode
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from millwright.errors import Refused
from millwright.llm import queries
from millwright.llm.pre_tokens import (
    SentencePiecePreTokenizer,
    PreTokenizer,
    TiktokenPreTokenizer,
)
from millwright.llm.token_counts import BROADCAST_BYTES, count_tokens, pre_token_pieces
from tests.llm.corpora import edge_case_documents, generate_text, with_clashing_columns
from tests.support.compare import assert_rows

FRAGMENTS = [
    *"  ''stmdA1²٣.\n\t\x1c\x85\xa0 ᠎́é中😀",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|",
    "|>",
]
EDGE_CASE_TEXTS = [
    "it's  they'll 'd ''s 'Re\n\n 12.5%",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>",
    "<|endof",
    "text|> ",
]
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SENTENCEPIECE_FRAGMENTS = [
    *FRAGMENTS,
    "▁",
    " " * 9,
    "\x00",
    "<s>",
    "</s>",
    "<0x41>",
    "the",
]
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex of a standard byte-level tokenizer.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def byte_level(tokenizer_dir):
    return f"{tokenizer_dir}/{queries.COUNTING_TOKENIZER}"


@pytest.fixture(scope="module")
def halves(byte_level):
    return PreTokenizer(Path(byte_level).read_text()), Tokenizer.from_file(byte_level)


@pytest.fixture(scope="module")
def piece_halves(tokenizer_dir):
    model_proto = Path(tokenizer_dir, SENTENCEPIECE_MODEL).read_bytes()
    return SentencePiecePreTokenizer(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


@pytest.fixture(scope="module")
def rank_halves(tokenizer_dir):
    path = Path(tokenizer_dir, RANKS_FILE)
    return TiktokenPreTokenizer(path.read_bytes()), load_tiktoken_encoding(path)


def load_tiktoken_encoding(path):
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    return Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def sum_piece_token_counts(tokenizer, texts):
    pre_tokens, text_indices, totals = tokenizer.cut(pa.array(["before", *texts])[1:])
    for text_index, token_count in zip(
        text_indices, tokenizer.pieces(pre_tokens).to_pylist(), strict=True
    ):
        totals[text_index] += token_count
    return list(totals)


def reference_token_counts(path, rows):
    texts = [row[1] or "" for row in rows]
    if path.endswith(".model"):
        encodings = SentencePieceProcessor(model_file=path).encode(texts)
    elif path.endswith(".tiktoken"):
        encodings = map(load_tiktoken_encoding(path).encode_ordinary, texts)
    else:
        encodings = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    return [
        (row[0], len((row[1] or "").encode()), len(ids))
        for row, ids in zip(rows, encodings, strict=True)
    ]


def assert_splits_match_tokenizer(tokenizer_pair, texts):
    pre_tokenizer, reference = tokenizer_pair
    expected = [
        (text_index, segment[start:end])
        for text_index, text in enumerate(texts)
        for segment in text.split("<|endoftext|>")
        for _, (start, end) in reference.pre_tokenizer.pre_tokenize_str(segment)
    ]
    pre_tokens, text_indices, added_token_counts = pre_tokenizer.cut(
        pa.array(["before", *texts])[1:]
    )
    assert list(zip(text_indices, pre_tokens.to_pylist(), strict=True)) == expected
    assert list(added_token_counts) == [text.count("<|endoftext|>") for text in texts]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_batch_pre_tokenization_matches_reference(halves, texts):
    assert_splits_match_tokenizer(halves, texts)


def test_pre_tokenization_matches_reference_across_unicode_ranges(halves):
    code_points = [
        code_point
        for code_point in range(0, 0x32000, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_splits_match_tokenizer(
        halves,
        [
            "".join(map(chr, code_points[i : i + 50]))
            for i in range(0, len(code_points), 50)
        ],
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(SENTENCEPIECE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_counts_sum_to_sentencepiece_encoding_length(piece_halves, texts):
    pre_tokenizer, reference = piece_halves
    assert sum_piece_token_counts(pre_tokenizer, texts) == [
        len(reference.encode(text)) for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_pre_token_counts_sum_to_tiktoken_encoding_length(rank_halves, texts):
    pre_tokenizer, reference = rank_halves
    assert sum_piece_token_counts(pre_tokenizer, texts) == [
        len(reference.encode_ordinary(text)) for text in texts
    ]


def test_rejects_tiktoken_ranks_with_missing_byte_tokens():
    with pytest.raises(Refused, match="every single byte"):
        TiktokenPreTokenizer(b"YQ== 0\n")


def test_rejects_sentencepiece_model_with_pieces_spanning_words(tokenizer_dir):
    model_proto = Path(tokenizer_dir, SENTENCEPIECE_MODEL).read_bytes()
    # The synthetic piece has the same byte length as the one it replaces.
    with pytest.raises(Refused, match="within words"):
        SentencePiecePreTokenizer(
            model_proto.replace("▁together".encode(), "▁of▁the".encode(), 1)
        )


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [(queries.COUNTING_TOKENIZER, size) for size in (0, 2000, BROADCAST_BYTES)]
    + [(queries.TOKENIZER, 2000), (SENTENCEPIECE_MODEL, 2000), (RANKS_FILE, 2000)],
)
def test_counts_match_full_text_encoding(
    stored, large_scale_spark, tokenizer_dir, name, broadcast_bytes
):
    rows = [
        *edge_case_documents(),
        *enumerate(EDGE_CASE_TEXTS),
        *((doc_id, generate_text(doc_id % 20, 40)) for doc_id in range(10, 70)),
    ]
    docs = with_clashing_columns(stored(rows, session=large_scale_spark))
    path = f"{tokenizer_dir}/{name}"
    assert_rows(
        count_tokens(docs, path, broadcast_bytes), reference_token_counts(path, rows)
    )


def test_pre_token_pieces_returns_one_row_per_distinct_pre_token(stored, byte_level):
    docs = stored([(1, "the cat the cat"), (2, "the xqzv")])
    assert_rows(
        pre_token_pieces(docs, byte_level),
        [("the", 2, 1), (" the", 1, 1), (" cat", 1, 1), (" xqzv", 1, 4)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_text_has_no_tokens(stored, byte_level, rows):
    assert_rows(
        count_tokens(stored(rows), byte_level), [(doc_id, 0, 0) for doc_id, _ in rows]
    )


def test_rejects_tokenizer_without_pre_tokenizer(byte_level):
    with pytest.raises(Refused, match="needs a pre-tokenizer"):
        PreTokenizer(
            json.dumps(
                json.loads(Path(byte_level).read_text()) | {"pre_tokenizer": None}
            )
        )


def test_query_matches_reference_on_sample_data(
    standard_spark, sample_dir, sample_rows, byte_level
):
    counts = reference_token_counts(
        byte_level, [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    )
    assert_rows(
        queries.token_counts(standard_spark, sample_dir),
        [(*row, row[2] > 1024) for row in counts],
    )
