"""Compare two tables by key or as multisets of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    col,
    count,
    count_if,
    explode,
    first,
    inline_outer,
    lit,
    struct,
    when,
    xxhash64,
)

from millwright.functions.digests import row_hash
from millwright.functions.money import sum_or_zero
from millwright.functions.rules import all_of, any_of, all_failed_rules
from millwright.operators.frames import union_by_name


def compare_keys(
    left: DataFrame, right: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Compare two tables with the same columns, returning `left_rows`, `right_rows` and `agrees` per key.

    A key agrees if it has one row on each side and both have the same 128-bit hash. Only keys and hashes are
    shuffled. `aggregates` can use `is_left` to distinguish the sides. `right` may have an extra `copies` column
    with the number of rows that each of its rows represents.
    """
    combined = union_by_name(
        left.withColumn("is_left", lit(True)), right.withColumn("is_left", lit(False))
    )
    copies = col("copies") if "copies" in right.columns else lit(1)
    key_stats = combined.groupBy(key).agg(
        count_if("is_left").alias("left_rows"),
        sum_or_zero(when(~col("is_left"), copies)).alias("right_rows"),
        all_of(bit_xor(hash_part) == 0 for hash_part in row_hash(left.columns)).alias(
            "agrees"
        ),
        *aggregates,
    )
    return key_stats.withColumn("agrees", is_one_to_one() & col("agrees"))


def pair_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """For each key in either table, return `left_rows`, `right_rows` and one row per side as `left` and `right`.

    This replaces a full outer join. Duplicate keys are partially aggregated before the single shuffle, so a key
    duplicated on both sides causes neither row explosion nor skew. Null keys form one group.
    """

    def pack_as_struct(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            key, struct(*(name for name in df.columns if name != key)).alias(side)
        )

    # Order codes share a prefix, which defeats the sort's prefix comparison, so group by a hash first.
    groups = union_by_name(
        pack_as_struct(left, "left"), pack_as_struct(right, "right")
    ).groupBy(xxhash64(key).alias("_hash"), key)
    return groups.agg(
        *(count(side).alias(f"{side}_rows") for side in ("left", "right")),
        *(first(side, ignorenulls=True).alias(side) for side in ("left", "right")),
    ).drop("_hash")


def is_one_to_one() -> Column:
    """Check whether a compared or paired key has exactly one row on each side."""
    return (col("left_rows") == 1) & (col("right_rows") == 1)


def sides_match(fields: Sequence[str]) -> Column:
    """Check whether the two rows of a pair match on all `fields`, using null-safe equality."""
    left, right = (
        struct(*(f"{side}.{field}" for field in fields)) for side in ("left", "right")
    )
    return left == right


def diff_fields(fields: Sequence[str]) -> Column:
    """Return an array of (`field`, `left_value`, `right_value`) structs for the fields that differ in a pair."""

    def to_string_array(side: str) -> Column:
        return array(
            *(col(f"{side}.{field}").cast("string") for field in fields)
        ).alias(f"{side}_value")

    cells = arrays_zip(
        lit(list(fields)).alias("field"),
        to_string_array("left"),
        to_string_array("right"),
    )
    return F.filter(cells, lambda cell: ~cell.left_value.eqNullSafe(cell.right_value))


def explode_pair_findings(
    pairs: DataFrame,
    key_rules: Mapping[str, Column],
    field_rule: str,
    fields: Sequence[str],
) -> DataFrame:
    """Explode the result of `pair_by_key` to one row per finding, identified by `rule`.

    Each failed rule in `key_rules` produces one finding. One-to-one pairs also produce one `field_rule` finding
    for each field returned by `diff_fields`.
    """
    rules = {**key_rules, field_rule: is_one_to_one() & ~sides_match(fields)}
    return (
        pairs.filter(any_of(rules.values()))
        .withColumn("rule", explode(all_failed_rules(rules)))
        .select("*", inline_outer(when(col("rule") == field_rule, diff_fields(fields))))
    )


def table_difference(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the value combinations of `columns` whose counts, `left_rows` and `right_rows`, differ.

    One aggregation covers both directions, whereas two `exceptAll` calls would shuffle everything twice.
    """
    combined = union_by_name(
        left.select(*columns, lit(True).alias("_is_left")),
        right.select(*columns, lit(False).alias("_is_left")),
    )
    counts = combined.groupBy(*columns).agg(
        count_if("_is_left").alias("left_rows"),
        count_if(~col("_is_left")).alias("right_rows"),
    )
    return counts.filter(col("left_rows") != col("right_rows"))
