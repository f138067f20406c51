"""Find all label pairs within an edit distance of two, without a full cross join.

Labels are first blocked by their digits, since machines 12 and 13 are not spelling variants of each other.
Small blocks are compared pairwise. Oversized blocks are split using the pigeonhole principle of Pass-Join
(Li, Deng, Wang and Feng, VLDB 2011): if a string is split into three segments, any string within two edits
contains one of them unchanged at nearly the same position. Strings that share a segment form a new block,
where the same holds for their remainders, so splitting repeats until every block is small. No match is missed.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from millwright.functions.text import normalize_whitespace
from millwright.operators.frames import repartition_if_small, union_by_name
from millwright.operators.joins import hot_key_hashes, join_lookup
from millwright.session import get_shuffle_partitions
from millwright.sources.scratch import materialize, write_scratch

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1
# Blocks that need at most this many comparisons are compared pairwise without further splitting.
_MAX_BLOCK_COMPARISONS = 2500

# Where to probe for a segment of a string that is `length_diff` shorter: the segment index and its position
# shift. At least one unchanged segment n has at most n edits before it and the remaining edits after it.
_PROBES = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDIT_DISTANCE + 1)
    for segment in range(_NUM_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDIT_DISTANCE - segment
]


def _normalize_nfd(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFD")


def normalize_label(label: Column | str) -> Column:
    """Normalize a label's whitespace, lowercase it and strip accents."""
    nfd_udf = pandas_udf(_normalize_nfd, "string")
    return regexp_replace(nfd_udf(lower(normalize_whitespace(label))), r"\p{M}", "")


def find_similar_labels(
    orders: DataFrame, max_comparisons: int = _MAX_BLOCK_COMPARISONS
) -> DataFrame:
    """Return all label pairs whose normalized forms have the same digits and an edit distance of at most two."""
    counts = orders.where(isnotnull("asset_label")).groupBy("asset_label").count()
    labels = materialize(counts.withColumn("plain", normalize_label("asset_label")))
    normalized = materialize(labels.groupBy("plain").agg(count("*").alias("spellings")))
    exact_matches = normalized.where(col("spellings") > 1).select(
        col("plain").alias("first"),
        col("plain").alias("second"),
        lit(0).alias("distance"),
    )
    pairs = union_by_name(
        exact_matches,
        find_near_duplicate_texts(
            normalized.select(col("plain").alias("text")), max_comparisons
        ),
    )

    def build_variant_lookup(side: str) -> DataFrame:
        return labels.select(
            col("plain").alias(side),
            struct("asset_label", "count").alias(f"{side}_label"),
        )

    # A normalized label with many variants fans out into many pairs, so repartition between the joins to avoid skew.
    num_partitions = max(
        orders.sparkSession.sparkContext.defaultParallelism,
        get_shuffle_partitions(orders.sparkSession),
    )
    partial_pairs = join_lookup(
        pairs, build_variant_lookup("first"), ["first"], row_id="second"
    )
    partial_pairs = partial_pairs.repartition(num_partitions, "first_label", "second")
    hot_hashes = hot_key_hashes(
        normalized.withColumn("pairs", col("spellings") ** 2),
        ["plain"],
        counted_in="pairs",
    )
    pairs = join_lookup(
        partial_pairs,
        build_variant_lookup("second"),
        ["second"],
        row_id="first_label",
        hot_hashes=hot_hashes,
    )

    label_a, label_b = (
        func("first_label", "second_label") for func in (least, greatest)
    )
    return pairs.where(
        (col("distance") > 0) | (col("first_label") < col("second_label"))
    ).select(
        label_a.asset_label.alias("label_a"),
        label_b.asset_label.alias("label_b"),
        "distance",
        label_a["count"].alias("orders_a"),
        label_b["count"].alias("orders_b"),
    )


def find_near_duplicate_texts(
    texts: DataFrame, max_comparisons: int = _MAX_BLOCK_COMPARISONS
) -> DataFrame:
    """Return the (`first`, `second`) pairs of distinct `text` values with the same digits and a `distance` of 1 or 2.

    Each string is emitted twice: as the shorter side of a pair, which is split into segments, and as the longer side.
    """
    entries = texts.select(
        xxhash64(regexp_replace("text", "[^0-9]", "")).alias("block"),
        "text",
        col("text").alias("rest"),
        explode(lit([False, True])).alias("is_longer"),
    )
    is_longer = col("is_longer")
    is_oversized = col("crowded")
    candidate_dfs = []
    while True:
        blocks = write_scratch(
            _find_candidate_blocks(entries, max_comparisons),
            crowded=count_if(is_oversized),
        )
        block_entries = join_lookup(entries, blocks.rows, ["block"], row_id="text")
        candidate_dfs.append(block_entries.where(~is_oversized))
        if not blocks.figures["crowded"]:
            break
        entries = materialize(
            _split_blocks(
                repartition_if_small(
                    block_entries.where(is_oversized), "text", like=entries
                )
            )
        )

    candidates = union_by_name(*candidate_dfs)
    shorter = candidates.where(~is_longer).select("block", col("text").alias("first"))
    longer = candidates.where(is_longer).select("block", col("text").alias("second"))
    first_key, second_key = (struct(length(side), side) for side in ("first", "second"))
    distance = levenshtein("first", "second", MAX_EDIT_DISTANCE).alias("distance")
    scored_pairs = (
        shorter.join(longer, "block")
        .where(first_key < second_key)
        .select("first", "second", distance)
    )
    return scored_pairs.where(col("distance") > 0).distinct()


def _find_candidate_blocks(entries: DataFrame, max_comparisons: int) -> DataFrame:
    """Return the blocks that may contain a pair, flagging those that need another split as `crowded`."""
    is_longer = col("is_longer")
    comparisons = count_if(~is_longer).cast("double") * count_if(is_longer)
    # With at most two characters remaining, a block's shorter strings all match, so splitting cannot prune them.
    can_split = F.max(when(~is_longer, length("rest"))) > MAX_EDIT_DISTANCE
    blocks = entries.groupBy("block").agg(
        ((comparisons > 0) & (F.min("text") < F.max("text"))).alias("shared"),
        ((comparisons > max_comparisons) & can_split).alias("crowded"),
    )
    return blocks.where("shared").drop("shared")


def _split_blocks(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-block per candidate segment, removing that segment from its `rest`."""
    remainder, probe = col("rest"), col("probe")
    length_diff = probe[0]
    segment = probe[1]
    shift = probe[2]
    shorter_length = length(remainder) - length_diff
    start, end = (
        floor(shorter_length * boundary / _NUM_SEGMENTS).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    is_aligned = (length_diff == 0) & (shift == 0)
    in_bounds = (shorter_length >= 0) & (start >= 0) & (end <= length(remainder))
    return (
        entries.withColumn("probe", explode(lit([list(probe) for probe in _PROBES])))
        .where((col("is_longer") | is_aligned) & in_bounds)
        .select(
            xxhash64(
                "block",
                shorter_length,
                segment,
                substring(remainder, start + 1, end - start),
            ).alias("block"),
            "text",
            concat(left(remainder, start), substr(remainder, end + 1)).alias("rest"),
            "is_longer",
        )
        .distinct()
    )
