"""Mix sources according to target weights, with exact word budgets.

Each document gets a pseudorandom hash key. Documents are sorted by key within each source, and prefix sums over range
partitions give their word offsets. A source's budget is a number of full epochs plus a remainder that ends at a
specific word of one document. Only keys and sizes are sorted. Per-source data stays in a DataFrame regardless of the
number of sources, and a skewed source can span as many partitions as it needs.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    try_divide,
    when,
    xxhash64,
)

from millwright.llm.corpus import (
    WORD,
    non_text_fields,
    text_or_empty,
    record_struct,
    word_count,
)
from millwright.operators.frames import create_literal_df
from millwright.operators.joins import join_lookup, null_safe_join
from millwright.operators.ranking import with_rank
from millwright.sources.scratch import materialize, write_scratch

# Adds a non-negative `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up weights by source name, using `default` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [
            {"source": source, "weight": float(weight)}
            for source, weight in weights.items()
        ]
        weights_df = create_literal_df(
            sources.sparkSession, rows, "source string, weight double"
        )
        return null_safe_join(
            sources, broadcast(weights_df), ["source"], "left"
        ).fillna({"weight": default})

    return add_weights


def cycling_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `cycle` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
        ranked = with_rank(sources, "number", [col("source").asc_nulls_last()])
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in cycle])[cycle_index]
        ).drop("number")

    return add_weights


@dataclass(frozen=True)
class Mix:
    """Configuration for a weighted mix of `scale` times the corpus size, with at most `max_epochs` epochs per source.

    A source's shortfall is redistributed to the others by weight. If all sources are exhausted, the mix is smaller.
    """

    weighting: Weighting
    scale: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def allocate_words(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return `doc_id`, `size` in words, `source_size`, the source's `target`, `taken` and `source` for each input row.

    `taken` counts words across all epochs and sums per source to the target, rounded to a whole word. Null is treated
    as its own source, null and empty texts have size 0, and duplicate rows are counted separately. Empty input
    produces empty output.
    """
    doc_offsets, _ = _compute_offsets_and_budgets(docs, mix)
    allocated_words = col("epochs") * col("size") + _words_within_budget(col("rest"))
    return doc_offsets.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        allocated_words.alias("taken"),
        "source",
    )


def mix_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Build the mixed corpus with the columns of `docs`, one row per document copy selected by `allocate_words`.

    In each source, the document where the budget runs out is truncated at that word, and its `n_chars` is updated if
    the column exists. Documents without words are dropped. Documents are selected by comparing their key with their
    source's cutoff key, so the texts are not shuffled when there are few sources.
    """
    doc_offsets, budgets = _compute_offsets_and_budgets(docs, mix)
    last_keys = (
        doc_offsets.filter(col("before") < col("rest"))
        .groupBy("source")
        .agg(
            F.max(struct("key", (col("rest") - col("before")).alias("words"))).alias(
                "last"
            )
        )
    )
    cutoffs = materialize(
        null_safe_join(
            budgets.select("source", "epochs"), last_keys, ["source"], "left"
        )
    )
    records = docs.filter(col("text").rlike(WORD)).select(
        "source", _shuffle_key(mix), record_struct()
    )
    with_cutoffs = join_lookup(records, cutoffs, ["source"])

    num_copies = col("epochs") + when(col("key") < col("last.key"), 1).otherwise(0)
    full_copies = with_cutoffs.select(
        "record", explode(array_repeat(lit(0), num_copies.cast("int")))
    ).select("record")
    return full_copies.unionByName(
        _allocate_remaining_budget(with_cutoffs.filter(col("key") == col("last.key")))
    ).select("record.*")


def add_source_targets(source_sizes: DataFrame, mix: Mix) -> DataFrame:
    """Add a `target` word count to a DataFrame of `source` and `source_size`, using water-filling.

    Each target is the source's weight times a common fill level, capped at the source's limit. Sources saturate in
    order of limit / weight, so each prefix of that order is tried as the saturated set. An incorrect prefix
    underestimates the level, so the maximum is the level that iterative redistribution would converge to.
    """
    weighted = write_scratch(
        mix.weighting(source_sizes).withColumn(
            "limit", col("source_size") * mix.max_epochs
        ),
        size=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    ranked = with_rank(
        weighted.rows.filter(col("weight") > 0),
        "number",
        [col("limit") / col("weight"), "source"],
        running_sums={"limits": "limit", "weights": "weight"},
    )
    remaining_words = (weighted.figures["size"] or 0) * float(mix.scale) - (
        col("limits") - col("limit")
    )
    remaining_weight = (weighted.figures["weight"] or 0.0) - (
        col("weights") - col("weight")
    )
    fill_level = (
        ranked.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    return weighted.rows.select(
        *source_sizes.columns,
        least("limit", col("weight") * fill_level).alias("target"),
    )


def _shuffle_key(mix: Mix) -> Column:
    return xxhash64(lit(mix.seed), "doc_id", text_or_empty()).alias("key")


def _words_within_budget(budget: Column) -> Column:
    """Return how many of a source's first `budget` words fall in the document starting at word offset `before`."""
    return greatest(least(budget - col("before"), col("size")), lit(0))


def _compute_offsets_and_budgets(
    docs: DataFrame, mix: Mix
) -> tuple[DataFrame, DataFrame]:
    """Return the document sizes with their word offsets (`before`) and source budgets, plus the per-source budgets."""
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            _shuffle_key(mix),
            word_count(text_or_empty()).alias("size"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = with_rank(
        add_source_targets(source_sizes, mix),
        "number",
        ["source"],
        running_sums={"source_end": "source_size"},
    )
    target_words = F.round("target").cast("bigint")
    epoch_size = greatest("source_size", lit(1))
    budgets = materialize(
        targets.drop("number").withColumns(
            {
                "epochs": call_function("div", target_words, epoch_size),
                "rest": target_words % epoch_size,
            }
        )
    )
    ranked = with_rank(
        doc_sizes,
        "number",
        ["source", "key", "doc_id", "row_no"],
        running_sums={"end": "size"},
    )
    word_offset = (col("end") - col("size")) - (col("source_end") - col("source_size"))
    return (
        join_lookup(ranked, budgets, ["source"], row_id="row_no").withColumn(
            "before", word_offset
        ),
        budgets,
    )


def _allocate_remaining_budget(cutoff_rows: DataFrame) -> DataFrame:
    """Allocate each source's remaining budget to the rows at its cutoff key (a single row unless it has duplicates)."""
    tied_rows = materialize(
        cutoff_rows.select(
            "source",
            "record",
            col("last.words").alias("words"),
            word_count(col("record.text")).alias("size"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    ranked = with_rank(tied_rows, "number", ["source", non_text_fields(), "row_no"])
    min_ranks = ranked.groupBy("source").agg(F.min("number").alias("first"))
    allocations = (
        join_lookup(ranked, min_ranks, ["source"], row_id="row_no")
        .withColumn("before", (col("number") - col("first")) * col("size"))
        .withColumn("share", _words_within_budget(col("words")).cast("int"))
    )
    words_with_whitespace = regexp_extract_all(
        "record.text", lit(rf"\G[\x20\x09-\x0D]*+{WORD}"), 0
    )
    truncated_text = array_join(F.slice(words_with_whitespace, 1, col("share")), "")
    truncated = col("record").withField("text", truncated_text)
    record_schema = tied_rows.schema["record"].dataType
    if "n_chars" in record_schema.names:
        truncated = truncated.withField(
            "n_chars", length(truncated_text).cast(record_schema["n_chars"].dataType)
        )
    output_record = when(col("share") == col("size"), col("record")).otherwise(
        truncated
    )
    return allocations.filter(col("share") > 0).select(output_record.alias("record"))
