"""Pack tokenized documents into training sequences by solving a cutting-stock problem.

Spark builds a histogram of piece lengths. A linear program over that histogram decides which combinations of lengths
to use and how often (`cutting_stock`, `sequence_plan`). Spark then ranks the pieces by length, and the rank alone
determines each piece's sequence and slot. The only documents split are those longer than a sequence and a few of those
that fill the last sequences.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from millwright.errors import require
from millwright.llm.sequence_plan import Placement, plan_placements
from millwright.llm.tokens import ID_TYPE
from millwright.operators.ranking import with_rank
from millwright.sources.scratch import materialize

MAX_WIDTHS = 256


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int,
    max_widths: int = MAX_WIDTHS,
    seed: int = 0,
    digest: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `tokenize_into_pieces`. Both start at 0 and leave no gaps.

    A few pieces may be split into parts. The linear program has at most `max_widths` rows, regardless of corpus size.
    Pieces of equal length are assigned in a seeded random order. Sequences with the same pattern have consecutive
    ids, so shuffle them before training. Empty input returns no rows.

    `digest` can replace the final `token_ids` with a smaller representation before the Spark shuffle.
    """
    keyed_pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            "_piece", monotonically_increasing_id()
        )
    )
    length = when(col("length").between(1, sequence_length), col("length")).otherwise(0)
    histogram = dict(sorted(keyed_pieces.groupBy(length).count().collect()))
    require(
        0 not in histogram, f"every piece must hold from 1 to {sequence_length} tokens"
    )
    plan = np.array(
        plan_placements(histogram, sequence_length, max_widths), np.int64
    ).reshape(-1, len(Placement._fields))
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), Placement._fields)
    )

    sort_keys = keyed_pieces.select(
        "_piece", "length", xxhash64(lit(seed), "doc_id", "start").alias("draw")
    )
    slot_index = col("dealt") + col("rank") - col("first_rank")
    offset_window = (
        Window.partitionBy("sequence_id")
        .orderBy("draw", "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    assignments = materialize(
        with_rank(sort_keys, "rank", ["length", "draw", "_piece"])
        .join(broadcast(placements), "length")
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .withColumn(
            "sequence_id", col("first_sequence") + slot_index % col("sequences")
        )
        .withColumn(
            "offset", F.sum("part_length").over(offset_window) - col("part_length")
        )
        .withColumn("_cut", nullif("part_length", "length"))
        .select(
            "_piece", col("part_start").alias("_from"), "_cut", "sequence_id", "offset"
        )
    )
    parts = digest(
        _split_pieces(
            keyed_pieces,
            assignments.filter(isnotnull("_cut")).select("_piece", "_from", "_cut"),
        )
    )
    return parts.join(assignments, ["_piece", "_from"]).drop("_piece", "_from", "_cut")


def assemble_sequences(
    packed: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, `segments` (document positions) and `token_ids`.

    Token ids are padded to `sequence_length`, unless the token count is a power of two.
    """
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, part_ids: concat(acc, part_ids)
    )
    pad_bytes = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("parts", lambda part: part.dropFields("token_ids")).alias("segments"),
        rpad(
            token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), pad_bytes
        ).alias("token_ids"),
    )


def _split_pieces(pieces: DataFrame, splits: DataFrame) -> DataFrame:
    """Replace the pieces in `splits` with their parts. `splits` has at most one row per placement, so it is broadcast."""
    parts = pieces.join(broadcast(splits), "_piece", "left").withColumn(
        "_from", zeroifnull("_from")
    )
    updated_cols = {
        "start": col("start") + col("_from"),
        "length": coalesce("_cut", "length"),
    }
    if "token_ids" in pieces.columns:
        byte_offset, byte_length = (
            (col(name) * ID_TYPE.itemsize).cast("int") for name in ("_from", "_cut")
        )
        updated_cols["token_ids"] = coalesce(
            substring("token_ids", byte_offset + 1, byte_length), "token_ids"
        )
    return parts.withColumns(updated_cols)
