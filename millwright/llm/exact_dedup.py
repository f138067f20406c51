"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer ID (`name`). Adjacent
IDs are then paired and assigned new IDs, level by level, until each document has one. IDs come from comparing actual
values, so hash collisions cannot cause false matches. The texts are shuffled once. Later levels shuffle only integers,
half as many each time, and skip documents that already have their final ID.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    row_number,
    sequence,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from millwright.llm.corpus import filter_documents_by_keys, row_key, text_or_empty
from millwright.operators.frames import union_by_name
from millwright.operators.joins import hot_key_hashes, join_lookup, materialize_if_large
from millwright.session import get_shuffle_partitions
from millwright.sources.scratch import materialize, write_scratch

BLOCK_BYTES = 1024

# Values are hashed into buckets and sorted within each. A block ID encodes the bucket and the rank within it.
_BUCKETS = 1 << 18
_MAX_LEVELS = 32
_NO_NAME = -1


def find_duplicate_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per group is marked `kept`: the one
    with the largest ID (nulls sort lowest), or one copy if that row is duplicated. Empty input produces empty output.
    """
    rows = materialize(
        docs.select(
            row_key().alias("row_key"),
            monotonically_increasing_id().alias("row_no"),
            sha2(text_or_empty(), 256).alias("text_sha256"),
        )
    )
    with_identity = materialize(
        join_lookup(
            rows,
            assign_text_identities(docs, block_bytes),
            ["row_key"],
            row_id="row_no",
        )
    )
    groups = with_identity.groupBy("identity").agg(
        F.count("*").alias("group_size"),
        F.max(struct("row_key.doc_id", "row_no")).alias("keeper"),
    )
    duplicate_groups = materialize_if_large(groups.filter(col("group_size") > 1))
    is_unique = col("keeper").isNull()
    return join_lookup(
        with_identity, duplicate_groups, ["identity"], "left", row_id="row_no"
    ).select(
        "row_key.doc_id",
        when(is_unique, col("row_key.doc_id"))
        .otherwise(col("keeper.doc_id"))
        .alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("row_no") == col("keeper.row_no"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as `kept`, with all their original columns."""
    canonical_keys = (
        assign_text_identities(docs, block_bytes)
        .groupBy("identity")
        .agg(F.max("row_key").alias("row_key"))
    )
    return filter_documents_by_keys(docs, canonical_keys)


def assign_text_identities(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign each distinct `row_key` an `identity` that two documents share if and only if their texts are equal.

    Identities are not comparable across calls.
    """
    blocks = _split_into_blocks(docs, block_bytes)
    identity_dfs = []
    for level in count():
        block_ids, has_more_levels = _assign_block_ids(blocks)
        identity = col("name") * _MAX_LEVELS + level
        identity_dfs.append(
            block_ids.filter(col("width") == 1).select(
                "row_key", identity.alias("identity")
            )
        )
        if not has_more_levels:
            break
        blocks = _pair_adjacent_blocks(block_ids.filter(col("width") > 1))
    return union_by_name(*identity_dfs).distinct()


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into leaf blocks with their bytes (`value`), index (`place`) and document's block count (`width`)."""
    num_blocks = greatest(ceil(length("content") / block_bytes), lit(1)).cast("int")
    return (
        docs.select(
            row_key().alias("row_key"), text_or_empty().cast("binary").alias("content")
        )
        .select(
            "*",
            num_blocks.alias("width"),
            explode(sequence(lit(0), num_blocks - 1)).alias("place"),
        )
        .withColumn(
            "value", substring("content", col("place") * block_bytes + 1, block_bytes)
        )
        .drop("content")
    )


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    """Build the next level by combining each pair of adjacent block IDs into one value."""
    is_left = col("place") % 2 == 0
    left = F.max(when(is_left, col("name")))
    right = F.max(when(is_left, _NO_NAME).otherwise(col("name")))
    parent_cols = [
        shiftright(col("width") + 1, 1).alias("width"),
        shiftright("place", 1).alias("place"),
    ]
    return block_ids.groupBy("row_key", *parent_cols).agg(
        array(left, right).alias("value")
    )


def _assign_block_ids(blocks: DataFrame) -> tuple[DataFrame, bool]:
    """Replace each `value` with its ID (`name`), and report whether any document still has multiple blocks.

    Hot values are salted across buckets to avoid skew, so they get a different ID in each. Each of those buckets emits
    the value once, and all of the value's IDs are then remapped to the smallest.
    """
    hot_hashes = hot_key_hashes(blocks, ["value"])
    num_salts = get_shuffle_partitions(blocks.sparkSession)
    salt = when(
        xxhash64("value").isin(hot_hashes),
        pmod(xxhash64("row_key", "place", spark_partition_id()), num_salts),
    )
    bucket_window = Window.partitionBy("bucket").orderBy("value")
    is_first_salted_row = col("salt").isNotNull() & (
        rank().over(bucket_window) == row_number().over(bucket_window)
    )
    scratch = write_scratch(
        blocks.withColumn("salt", salt)
        .withColumn("bucket", pmod(xxhash64("value", "salt"), _BUCKETS))
        .select(
            "row_key",
            "width",
            "place",
            (
                dense_rank().over(bucket_window).cast("bigint") * _BUCKETS
                + col("bucket")
            ).alias("name"),
            when(is_first_salted_row, col("value")).alias("split_value"),
        ),
        unfinished=count_if(col("width") > 1),
    )
    block_ids = scratch.rows.drop("split_value")
    if hot_hashes:
        canonical_id = F.min("name").over(Window.partitionBy("split_value"))
        id_mapping = scratch.rows.filter(col("split_value").isNotNull()).select(
            "name", canonical_id.alias("smallest")
        )
        joined = join_lookup(
            block_ids, materialize(id_mapping), ["name"], "left", hot_hashes=[]
        )
        block_ids = joined.withColumn("name", coalesce("smallest", "name")).drop(
            "smallest"
        )
    return block_ids, scratch.figures["unfinished"] > 0
