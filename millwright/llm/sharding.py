"""Build training shards with a two-pass external shuffle.

The first pass uses a seeded hash to partition the records uniformly into buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of all records,
which is split evenly into shards. The records are shuffled across the cluster only once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    col,
    get,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    transform,
    when,
    xxhash64,
)

from millwright.llm.corpus import let, non_text_fields, text_or_empty, record_struct
from millwright.operators.joins import hot_key_hashes
from millwright.operators.ranking import with_rank
from millwright.sources.scratch import materialize, write_scratch

# Bytes counted per record in addition to its text.
RECORD_OVERHEAD_BYTES = 16
BUCKET_BYTES = 128 << 20

# A bucket's permutation is a single array, so buckets of tiny records also need a row limit.
_BUCKET_ROWS = 100_000


def record_size(text: Column | str = "text") -> Column:
    """Return a record's size in bytes: its text plus a fixed overhead."""
    return octet_length(text_or_empty(text)).cast("bigint") + RECORD_OVERHEAD_BYTES


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of `assign_shuffled_shards` as Parquet to new `path`/shard=N directories and read it back.

    Reading a shard's files in part-number order yields its records in `slot` order.
    """
    sharded_df = assign_shuffled_shards(docs, num_shards, seed, bucket_bytes)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def assign_shuffled_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, replacing any existing columns with those names.

    Slots are contiguous from 0, and shard row counts differ by at most one; with fewer rows than shards, some shards
    are empty. The order depends on the rows and the seed, not on how the input is partitioned. Rows with nulls,
    duplicate texts and duplicate rows are all assigned like any other row.
    """
    records = docs.select(record_struct()).withColumn(
        "key", xxhash64(lit(seed), non_text_fields(), "record.text")
    )
    record_stats = write_scratch(
        records.select("key", record_size("record.text").alias("size")),
        size=F.sum("size"),
    )
    records, keys = _salt_repeated_rows(records, record_stats.rows.select("key"))
    num_buckets = math.ceil(
        max(
            num_shards,
            (record_stats.figures["size"] or 0) / bucket_bytes,
            record_stats.count / _BUCKET_ROWS,
        )
    )
    bucket = pmod("key", num_buckets).cast("int").alias("bucket")

    bucket_counts = with_rank(
        keys.groupBy(bucket).count(),
        "number",
        ["bucket"],
        running_sums={"end": "count"},
    )
    permutations = bucket_counts.repartitionById(num_buckets, "bucket").select(
        "bucket",
        (col("end") - col("count")).alias("start"),
        fisher_yates_positions(col("count"), xxhash64(lit(seed), "bucket")).alias(
            "places"
        ),
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("bucket").orderBy("key", "record.doc_id"))
        - 1
    )
    bucketed_df = (
        records.select("*", bucket)
        .repartitionById(num_buckets, "bucket")
        .withColumn("arrival", index_in_bucket)
    )
    # Both sides are already partitioned by bucket. The permutations grow with the data and must not be broadcast.
    joined_df = bucketed_df.join(permutations.hint("merge"), "bucket")

    position = col("start") + col("places")[col("arrival")]
    total_rows = lit(max(record_stats.count, 1)).cast("bigint")
    shard = call_function("div", position * num_shards, total_rows)
    slot = position - call_function(
        "div", shard * total_rows + (num_shards - 1), lit(num_shards)
    )
    output_record = (
        col("record")
        .dropFields("shard", "slot")
        .withField("slot", slot)
        .withField("shard", shard.cast("int"))
    )
    return joined_df.select(output_record.alias("record")).select("record.*")


def fisher_yates_positions(size: Column, seed: Column) -> Column:
    """Return the final positions of `size` records when step i swaps positions i and `xxhash64(seed, i) mod (i + 1)`.

    Swapping in an immutable array would copy it at every step, so the moves are traced instead. Step i makes two
    moves: move 2i puts record i at the random position, and move 2i + 1 puts the displaced record at position i. A
    record stays where it is until the next move to that position displaces it. Sorting the moves by target position
    links each move to its successor, and pointer doubling finds the end of every chain, in O(n log n) overall.
    """
    num_moves = 2 * size.cast("bigint")

    def get_target_position(move: Column) -> Column:
        step = shiftright(move, 1)
        return when(move % 2 == 1, step).otherwise(pmod(xxhash64(seed, step), step + 1))

    def build_successors(moves_by_position: Column) -> Column:
        def encode_successor(entry: Column, index: Column) -> Column:
            move = entry % num_moves
            next_entry = get(moves_by_position, index + 1)
            same_position = next_entry - next_entry % num_moves == entry - move
            return move * num_moves + when(
                same_position, (next_entry % num_moves).bitwiseOR(1)
            ).otherwise(move)

        return transform(
            sort_array(transform(moves_by_position, encode_successor)),
            lambda entry: (entry % num_moves).cast("int"),
        )

    moves_by_position = sort_array(
        transform(
            sequence(lit(0), num_moves - 1),
            lambda move: get_target_position(move) * num_moves + move,
        )
    )
    last_moves = aggregate(
        sequence(lit(1), ceil(log2(num_moves))),
        let(moves_by_position, build_successors),
        lambda successors, _: transform(successors, lambda move: successors[move]),
    )
    last_move_per_record = F.filter(last_moves, lambda _, move: move % 2 == 0)
    return transform(
        last_move_per_record,
        lambda move: get_target_position(move.cast("bigint")).cast("int"),
    )


def _salt_repeated_rows(
    records: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the keys of rows duplicated often enough to overflow a bucket, so that each copy gets its own key."""
    hot_hashes = hot_key_hashes(keys, ["key"])
    if not hot_hashes:
        return records, keys
    is_hot = xxhash64("key").isin(hot_hashes)
    hot_df = materialize(
        records.filter(is_hot).withColumn("row_no", monotonically_increasing_id())
    )
    salted_df = with_rank(hot_df, "copy", ["key", "row_no"]).select(
        "record", xxhash64("key", "copy").alias("key")
    )
    return records.filter(~is_hot).unionByName(salted_df), keys.filter(
        ~is_hot
    ).unionByName(salted_df.select("key"))
