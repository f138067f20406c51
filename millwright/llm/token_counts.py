"""Count the tokens in each document without materializing its token IDs.

A tokenizer never merges across pre-tokens, and a corpus has far fewer distinct pre-tokens than occurrences. Each
distinct pre-token is therefore tokenized once to get its token count (`pieces`), and a document's total is the sum of
`frequency * pieces` over its pre-tokens.

Pre-token frequencies are highly skewed, so the join is split in two. The most common pre-tokens, up to a fixed byte
budget, are broadcast and joined map-side. Only the remaining long tail is shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    inline,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from millwright.llm.arrays import to_list_array, row_sums, slice_text_batches
from millwright.llm.corpus import text_or_empty
from millwright.llm.pre_tokens import (
    SentencePiecePreTokenizer,
    PreTokenizer,
    TiktokenPreTokenizer,
)
from millwright.operators.frames import repartition_if_small
from millwright.operators.joins import hot_key_hashes, join_lookup
from millwright.sources.scratch import materialize

BROADCAST_BYTES = 8 << 20

_SLICE_BYTES = 4 << 20
# Per-entry overhead in the broadcast table, excluding the text.
_ENTRY_BYTES = 8
_BANDS_PER_DOUBLING = 4
_FREQUENCY = pa.struct({"pre_token": pa.string(), "frequency": pa.int64()})
_PARTIAL_COUNT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "settled": pa.int64(),
        "rare": pa.list_(_FREQUENCY),
    }
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return one row per input row: `doc_id`, `n_bytes` (UTF-8 size of the full text) and `n_tokens`.

    The tokenizer can be a `tokenizers` JSON file, a SentencePiece `.model`, or a `.tiktoken` rank file for a vocabulary
    with standard byte-level pre-tokenization. The file is only needed on the driver. No BOS or EOS token is added.
    A special token that appears literally in a text counts as one token with a JSON tokenizer, and is treated as
    ordinary text otherwise.

    Null and empty texts have zero tokens, duplicate rows get the same count, other columns are ignored, and empty input
    produces empty output. `broadcast_bytes` does not affect the result.
    """
    tokenizer = _broadcast_tokenizer(docs, tokenizer_path)
    texts = _prepare_texts(docs)
    vocabulary = materialize(_build_vocabulary(texts, tokenizer))
    is_common = _most_common_filter(vocabulary, broadcast_bytes)
    common_vocab = vocabulary.where(is_common).select("pre_token", "pieces").toArrow()
    count_partition = partial(
        _compute_partial_counts,
        tokenizer,
        docs.sparkSession.sparkContext.broadcast(common_vocab),
    )
    partial_counts = texts.mapInArrow(
        count_partition, from_arrow_schema(_PARTIAL_COUNT_SCHEMA)
    )
    partial_counts = materialize(
        partial_counts.withColumn("row_no", monotonically_increasing_id())
    )

    rare_vocab = vocabulary.where(~is_common)
    frequencies = partial_counts.select("row_no", inline("rare"))
    hot_hashes = hot_key_hashes(rare_vocab, ["pre_token"], counted_in="documents")
    joined = join_lookup(
        frequencies, rare_vocab, ["pre_token"], row_id="row_no", hot_hashes=hot_hashes
    )
    rare_counts = joined.groupBy("row_no").agg(
        F.sum(col("frequency") * col("pieces")).alias("rest")
    )
    n_tokens = col("settled") + zeroifnull("rest")
    return partial_counts.join(rare_counts, "row_no", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def pre_token_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct `pre_token` with its document frequency (`documents`) and token count (`pieces`).

    Useful for finding the pre-tokens that a tokenizer fragments the most.
    """
    return _build_vocabulary(
        _prepare_texts(docs), _broadcast_tokenizer(docs, tokenizer_path)
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    text = make_valid_utf8(text_or_empty())
    return repartition_if_small(
        docs.select(
            col("doc_id").cast("bigint"), n_bytes.alias("n_bytes"), text.alias("text")
        ),
        "doc_id",
    )


def _broadcast_tokenizer(docs: DataFrame, path: str) -> Broadcast:
    file = Path(path)
    return docs.sparkSession.sparkContext.broadcast(
        {"definition": file.read_bytes(), "suffix": file.suffix}
    )


def _get_or_load_tokenizer(
    tokenizer: Broadcast,
) -> PreTokenizer | SentencePiecePreTokenizer | TiktokenPreTokenizer:
    # Cache the parsed tokenizer in the broadcast value, which workers reuse across tasks.
    if "opened" not in tokenizer.value:
        definition = tokenizer.value["definition"]
        tokenizer_cls = {
            ".model": SentencePiecePreTokenizer,
            ".tiktoken": TiktokenPreTokenizer,
        }.get(tokenizer.value["suffix"])
        tokenizer.value["opened"] = (
            tokenizer_cls(definition)
            if tokenizer_cls
            else PreTokenizer(definition.decode())
        )
    return tokenizer.value["opened"]


def _build_vocabulary(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    @arrow_udf("int")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return _get_or_load_tokenizer(tokenizer).pieces(pre_tokens)

    partial_doc_freqs = texts.select("text").mapInArrow(
        partial(_count_document_frequencies, tokenizer),
        "pre_token string, documents bigint",
    )
    doc_freqs = partial_doc_freqs.groupBy("pre_token").agg(
        F.sum("documents").alias("documents")
    )
    return doc_freqs.withColumn("pieces", count_pieces("pre_token"))


def _most_common_filter(vocabulary: DataFrame, max_bytes: int) -> Column:
    """Return a predicate selecting the pre-tokens with the highest document frequency that fit in `max_bytes`.

    Collects at most 256 rows to the driver.
    """
    band = floor(log2("documents") * _BANDS_PER_DOUBLING)
    band_sizes = sorted(
        vocabulary.groupBy(band)
        .agg(F.sum(octet_length("pre_token") + _ENTRY_BYTES))
        .collect()
    )[::-1]
    cumulative_bytes = accumulate(size for _, size in band_sizes)
    return band > next(
        (
            band_id
            for (band_id, _), size in zip(band_sizes, cumulative_bytes, strict=True)
            if size > max_bytes
        ),
        -1,
    )


def _count_pre_tokens(tokenizer: Broadcast, texts: pa.Array) -> tuple:
    """Count the occurrences of each pre-token in each text.

    Returns the distinct pre-tokens; the text index, pre-token index and frequency of each (text, pre-token) pair that
    occurs; and the number of added tokens in each text.
    """
    pre_tokens, doc_idx, added_counts = _get_or_load_tokenizer(tokenizer).cut(texts)
    dict_encoded = pre_tokens.dictionary_encode()
    pairs, frequencies = np.unique(
        doc_idx.astype(np.int64) << 32 | dict_encoded.indices.to_numpy(),
        return_counts=True,
    )
    return (
        dict_encoded.dictionary.cast(pa.string()),
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        frequencies,
        added_counts,
    )


def _count_document_frequencies(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        distinct, _, codes, _, _ = _count_pre_tokens(tokenizer, batch["text"])
        yield pa.record_batch({"pre_token": distinct, "documents": np.bincount(codes)})


def _compute_partial_counts(
    tokenizer: Broadcast, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's token count from added tokens and `common` pre-tokens, and its `rare` pre-token frequencies."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        distinct, doc_idx, codes, frequencies, added_counts = _count_pre_tokens(
            tokenizer, batch["text"]
        )
        matched_pieces = common.value["pieces"].take(
            pc.index_in(distinct, value_set=common.value["pre_token"])
        )
        piece_counts = matched_pieces.fill_null(-1).to_numpy()[codes]
        is_rare = piece_counts < 0
        partial_counts = added_counts + row_sums(
            frequencies * piece_counts * ~is_rare,
            np.bincount(doc_idx, minlength=len(batch)),
        )
        rare_entries = pa.StructArray.from_arrays(
            [distinct.take(codes[is_rare]), frequencies[is_rare]], type=_FREQUENCY
        )
        rare_by_doc = to_list_array(
            rare_entries, np.bincount(doc_idx[is_rare], minlength=len(batch))
        )
        yield pa.record_batch(
            [batch["doc_id"], batch["n_bytes"], partial_counts, rare_by_doc],
            schema=_PARTIAL_COUNT_SCHEMA,
        )
