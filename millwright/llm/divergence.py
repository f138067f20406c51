"""Measure vocabulary divergence between sources of the same language.

A *group* is a (language, source) pair, and a term's *level* is its count in that group. The distance between two groups
is a sum over all terms of a function of the term's two levels, so it only requires their *joint table*: a contingency
table of the number of terms per combination of levels. Given an indicator matrix X with one row per term and one column
per (group, level), the Gram matrix X^T X contains all joint tables.

The multiplication is blocked along both axes. A *slab* is a block of a few thousand terms and a *panel* is a block of a
few dozen sources. Each task multiplies two panels within one slab. Spark then sums the cells' integer distances.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    nullifzero,
    pmod,
    posexplode,
    row_number,
    sequence,
    try_multiply,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from millwright.llm.arrays import (
    to_list_array,
    flatten_lists,
    row_indices,
    find_runs,
    texts_to_buffers,
    slice_text_batches,
    texts_from_buffers,
)
from millwright.llm.corpus import text_or_empty
from millwright.operators.frames import repartition_if_small, union_by_name
from millwright.operators.joins import join_lookup
from millwright.sources.scratch import materialize

_GROUP = ("lang", "source")
_SLICE_BYTES = 8 << 20
# Maximum number of indicator columns per dense matrix multiplication.
_BLOCK_COLUMNS = 1024
# UTF-8 byte lookup table: lowercases A-Z, maps ASCII non-letters to spaces and leaves other bytes unchanged.
_TERM_BYTES = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 32
        for byte in range(256)
    ],
    "u1",
)
_USE = pa.struct({"source": pa.string(), "count": pa.int64()})
_TALLY = pa.schema(
    {
        "lang": pa.string(),
        "term": pa.string(),
        "documents": pa.int64(),
        "uses": pa.list_(_USE),
    }
)
_CELL = pa.struct({"level": pa.int64(), "other_level": pa.int64(), "terms": pa.int64()})
_JOINT_TABLE = pa.schema(
    dict.fromkeys(("lang", "source", "other"), pa.string())
    | {"mass": pa.int64(), "other_mass": pa.int64(), "cells": pa.list_(_CELL)}
)


@dataclass(frozen=True)
class DivergenceConfig:
    """Metric parameters and block sizes for the divergence audit. Block sizes do not affect the results.

    A language's vocabulary is the V terms found in at least `min_documents` of its documents. Given N occurrences of
    those terms, a term's *share* is `1 + floor(scale * (count + smoothing) / (N + smoothing * V))`. `scale` must not
    exceed 3 * 10^9.
    """

    min_documents: int = 10
    smoothing: int = 2
    scale: int = 1_000_000_000
    top_terms: int = 10
    slab_terms: int = 4096
    panel_sources: int = 32


def source_divergence(
    docs: DataFrame, audit: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Return `lang`, `source`, `part`, `item`, `value` and `rank` rows for all groups, including those without terms.

    The distance between shares p and q is `floor((p - q)^2 / (p + q))`. Where `part` is `pair`, the items are all other
    sources of the language and the value is that distance summed over the vocabulary (0 if it is empty). Where `part`
    is `term`, the items are the group's `top_terms` most overrepresented terms relative to the whole language. Ranks
    start at 1 in descending value order, with ties broken by the item's byte order.

    A null text, language or source is treated as an empty string. Duplicate rows are counted and other columns are
    ignored. Empty input produces empty output.
    """
    counts = materialize(term_counts(docs, audit.min_documents))
    vocabulary = materialize(counts.select("lang", "term").distinct())
    group_stats = materialize(_build_group_stats(docs, counts, vocabulary, audit))
    term_stats = join_lookup(counts, group_stats, _GROUP, row_id="term")

    cells = _build_joint_tables(term_stats, group_stats, vocabulary).select(
        "*", inline("cells")
    )
    cell_distance = _triangular_distance(
        _smoothed_share("level", "mass", audit),
        _smoothed_share("other_level", "other_mass", audit),
    )
    distances = cells.groupBy(*_GROUP, "other").agg(
        zeroifnull(F.sum(col("terms") * cell_distance)).alias("value")
    )
    both_directions = explode(create_map("source", "other", "other", "source"))
    pairs = distances.select("lang", both_directions.alias("source", "item"), "value")

    group_share = _smoothed_share("count", "mass", audit)
    lang_share = _smoothed_share("lang_count", "lang_mass", audit)
    terms = term_stats.where(group_share > lang_share).select(
        *_GROUP,
        col("term").alias("item"),
        _triangular_distance(group_share, lang_share).alias("value"),
    )
    return union_by_name(
        _rank_items(pairs, "pair"),
        _rank_items(terms, "term").where(col("rank") <= audit.top_terms),
    )


def term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return each vocabulary `term` with its `count` per group that uses it and its language-wide `lang_count`.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Each batch of a few megabytes is
    pre-aggregated to one row per term, regardless of frequency. Those rows are shuffled once and aggregated
    incrementally, so a task holds one row per term and source regardless of corpus size.
    """
    texts = repartition_if_small(docs, "doc_id").select(
        *(text_or_empty(name).alias(name) for name in (*_GROUP, "text"))
    )
    doc_count_if_first = when(col("place") == 0, col("documents"))
    term_window = Window.partitionBy("term", "lang")
    lang_totals = {
        "documents": F.sum("documents").over(term_window),
        "lang_count": F.sum("count").over(term_window),
    }
    return (
        texts.mapInArrow(_count_terms, from_arrow_schema(_TALLY))
        .repartition("term", "lang")
        .select("lang", "term", "documents", posexplode("uses").alias("place", "use"))
        .groupBy("term", "lang", "use.source")
        .agg(
            F.sum("use.count").alias("count"),
            F.sum(doc_count_if_first).alias("documents"),
        )
        .withColumns(lang_totals)
        .where(col("documents") >= min_documents)
        .select(*_GROUP, "term", "lang_count", "count")
    )


def compute_joint_cells(
    count_matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[np.ndarray]:
    """Compute joint table cells from `count_matrix`, which has one row per term and one column per group.

    Yields a five-row array per block of terms: group, other group, level, other level and number of terms. The group
    is selected by the `left` mask. The other group is selected by the `right` mask and has a higher index.
    """
    num_groups = count_matrix.shape[1]
    # Terms with similar frequencies have few distinct levels, so sorting makes most blocks tall and skinny.
    blocks = [
        count_matrix[np.argsort(count_matrix.sum(axis=1))] * num_groups
        + np.arange(num_groups)
    ]
    while blocks:
        block = blocks.pop()
        columns, column_indices = np.unique(block, return_inverse=True)
        if len(columns) > _BLOCK_COLUMNS and len(block) > 1:
            blocks += np.array_split(block, 2)
            continue
        level, group = np.divmod(columns, num_groups)
        # Each dot product sums fewer than 2^24 ones, so float32 is exact.
        indicators = np.zeros((len(block), len(columns)), np.float32)
        np.put_along_axis(indicators, column_indices.reshape(block.shape), 1, axis=1)
        left_cols = np.flatnonzero(left[group])
        right_cols = np.flatnonzero(right[group])
        product = indicators[:, left_cols].T @ indicators[:, right_cols]
        row, column = np.nonzero(
            (product > 0) & (group[left_cols, None] < group[right_cols])
        )
        left_idx = left_cols[row]
        right_idx = right_cols[column]
        yield np.stack(
            [
                group[left_idx],
                group[right_idx],
                level[left_idx],
                level[right_idx],
                product[row, column].astype(np.int64),
            ]
        )


def _safe_int_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, nullifzero(divisor))


def _smoothed_share(count: str, mass: str, audit: DivergenceConfig) -> Column:
    smoothed = col(count) + audit.smoothing
    total = col(mass)
    scaled_long = try_multiply(smoothed, lit(audit.scale))
    scaled_decimal = smoothed.cast("decimal(19,0)") * audit.scale
    return 1 + coalesce(
        _safe_int_divide(scaled_long, total), _safe_int_divide(scaled_decimal, total)
    )


def _triangular_distance(share: Column, other: Column) -> Column:
    return _safe_int_divide((share - other) * (share - other), share + other)


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*_GROUP).orderBy(desc("value"), "item"))
    return items.select(
        *_GROUP, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _build_group_stats(
    docs: DataFrame, counts: DataFrame, vocabulary: DataFrame, audit: DivergenceConfig
) -> DataFrame:
    """Return each group's index within its language (`number`), share denominators and block layout."""
    doc_groups = docs.select(*(text_or_empty(name).alias(name) for name in _GROUP))
    sizes = (
        union_by_name(doc_groups, counts.select(*_GROUP, "count"))
        .groupBy(*_GROUP)
        .agg(F.sum("count").alias("size"))
    )
    vocab_sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("kept"))
    # These windows hold one row per source, which is small compared with the output's one row per source pair.
    lang_window = Window.partitionBy("lang")
    smoothing_mass = audit.smoothing * col("kept")
    return (
        sizes.join(vocab_sizes, "lang", "left")
        .fillna(0)
        .select(
            *_GROUP,
            (row_number().over(lang_window.orderBy("source")) - 1).alias("number"),
            (col("size") + smoothing_mass).alias("mass"),
            (F.sum("size").over(lang_window) + smoothing_mass).alias("lang_mass"),
            ceil(F.count("*").over(lang_window) / audit.panel_sources).alias("panels"),
            greatest(ceil(col("kept") / audit.slab_terms), lit(1)).alias("slabs"),
        )
        .withColumn("panel", floor(col("number") / audit.panel_sources))
    )


def _build_joint_tables(
    term_stats: DataFrame, group_stats: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Build the joint table `cells` for each slab and each pair of sources in a language.

    Only nonzero counts are shuffled. Each task also receives its group metadata and the number of terms in its slab.
    """
    slab = pmod(xxhash64("term"), col("slabs")).alias("slab")
    languages = group_stats.where(col("number") == 0).select("lang", "slabs")
    slab_sizes = (
        join_lookup(vocabulary, languages, ["lang"], row_id="term")
        .groupBy("lang", slab)
        .count()
    )
    group_rows = group_stats.join(
        slab_sizes.withColumnRenamed("count", "slab_terms"), "lang", "left"
    ).fillna(0)
    term_rows = term_stats.select(
        "lang", slab, "number", "panel", "panels", "term", "count"
    )
    return (
        union_by_name(group_rows.drop("lang_mass", "slabs"), term_rows)
        .withColumn("partner", explode(sequence(lit(0), col("panels") - 1)))
        .withColumns(
            {"left": least("panel", "partner"), "right": greatest("panel", "partner")}
        )
        .drop("panels", "partner")
        .groupBy("slab", "lang", "left", "right")
        .applyInArrow(_compute_joint_table, from_arrow_schema(_JOINT_TABLE))
    )


def _compute_joint_table(entries: pa.Table) -> pa.Table:
    group_rows = entries.filter(pc.field("term").is_null()).sort_by("number")
    term_rows = entries.filter(pc.field("term").is_valid())
    count_matrix = np.zeros(
        (group_rows["slab_terms"][0].as_py(), len(group_rows)), np.int64
    )
    term_ids = term_rows["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    count_matrix[
        term_ids,
        np.searchsorted(
            group_rows["number"].to_numpy(), term_rows["number"].to_numpy()
        ),
    ] = term_rows["count"].to_numpy()

    left, right = (
        group_rows["panel"].to_numpy() == group_rows[side].to_numpy()
        for side in ("left", "right")
    )
    # Add a zero-count cell per pair so that languages with an empty vocabulary still produce their pairs.
    pairs = np.stack(np.nonzero(np.triu(np.outer(left, right), 1)))
    cells = np.hstack(
        [
            np.pad(pairs, ((0, 3), (0, 0))),
            *compute_joint_cells(count_matrix, left, right),
        ]
    )
    pair_keys = cells[0] * len(group_rows) + cells[1]
    order = np.argsort(pair_keys)
    starts, sizes = find_runs(pair_keys[order])
    left_groups, right_groups = (
        group_rows.take(cells[side, order[starts]]) for side in (0, 1)
    )
    tables = to_list_array(
        pa.StructArray.from_arrays(list(cells[2:, order]), fields=list(_CELL)), sizes
    )
    columns = [
        left_groups["lang"],
        left_groups["source"],
        right_groups["source"],
        left_groups["mass"],
        right_groups["mass"],
        tables,
    ]
    return pa.table(columns, schema=_JOINT_TABLE)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        data, offsets = texts_to_buffers(batch["text"])
        words, sizes = flatten_lists(
            pc.ascii_split_whitespace(texts_from_buffers(_TERM_BYTES[data], offsets))
        )
        terms, langs, sources = (
            column.dictionary_encode()
            for column in (words, batch["lang"], batch["source"])
        )
        is_term = pc.binary_length(words).to_numpy() > 0
        doc_indices = row_indices(sizes)[is_term]
        # Encode each (term, language) pair as a single integer key.
        keys = terms.indices.to_numpy()[is_term].astype(np.int64) * len(
            langs.dictionary
        )
        keys += langs.indices.to_numpy()[doc_indices]

        term_doc_keys, _ = np.unique(
            keys * len(batch) + doc_indices, return_counts=True
        )
        term_source_keys, counts = np.unique(
            keys * len(batch) + sources.indices.to_numpy()[doc_indices],
            return_counts=True,
        )
        keys, source_ids = np.divmod(term_source_keys, len(batch))
        starts, sources_per_key = find_runs(keys)
        term_ids, lang_ids = np.divmod(keys[starts], len(langs.dictionary))
        source_counts = pa.StructArray.from_arrays(
            [sources.dictionary.take(source_ids), counts], fields=list(_USE)
        )
        columns = {
            "lang": langs.dictionary.take(lang_ids),
            "term": terms.dictionary.take(term_ids),
            "documents": find_runs(term_doc_keys // len(batch))[1],
            "uses": to_list_array(source_counts, sources_per_key),
        }
        yield pa.record_batch(columns, schema=_TALLY)
