"""Build the star schema: an order-grain fact table with a month dimension and four label dimensions."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from millwright.functions.codes import month_key
from millwright.functions.digests import row_hash
from millwright.functions.money import sum_or_zero
from millwright.model import (
    ASSET_DIMENSION,
    DIMENSIONS,
    FACT_COLUMNS,
    MONTH_DIMENSION,
    ORDER_COLUMNS,
    Dimension,
)
from millwright.operators.frames import union_by_name, with_empty_groups
from millwright.operators.joins import fits_broadcast, hot_key_hashes, join_lookup
from millwright.operators.ranking import with_rank
from millwright.session import run_in_parallel
from millwright.sources.scratch import write_scratch
from millwright.sources.warehouse import Members, Star

DIGEST_COLUMNS = ("order_id", "asset_label", "total_value", "hash_high", "hash_low")

_MEMBER_COLUMNS = ("member_label", "order_year", "order_month")
MEMBER_KEY = ("label_column", *_MEMBER_COLUMNS)


def get_distinct_members(orders: DataFrame) -> DataFrame:
    """Return the distinct non-null `member_label` values per `label_column` for all five dimensions in one pass.

    Each member includes its order `count`. Month members also include `order_year` and `order_month`.
    """
    period_cols = ["order_year", "order_month"]
    labels = orders.unpivot(
        period_cols,
        [dimension.label for dimension in DIMENSIONS],
        "label_column",
        "member_label",
    )
    month_only_cols = {name: when(_is_month(), col(name)) for name in period_cols}
    return (
        labels.filter(isnotnull("member_label"))
        .withColumns(month_only_cols)
        .groupBy(*MEMBER_KEY)
        .count()
    )


def _is_month() -> Column:
    return col("label_column") == MONTH_DIMENSION.label


def assign_surrogate_keys(members: DataFrame) -> DataFrame:
    """Add a deterministic `member_key`: the rank in code-point order for labels, or the `month_key` for months."""
    ranked = with_rank(members, "member_key", _MEMBER_COLUMNS, section="label_column")
    period_key = month_key(col("order_year"), col("order_month"))
    return ranked.withColumn(
        "member_key", when(_is_month(), period_key).otherwise(col("member_key"))
    )


def split_into_dimensions(keyed_members: DataFrame) -> Members:
    """Split the output of `assign_surrogate_keys` into the five dimension tables."""
    return {
        dimension.name: keyed_members.filter(col("label_column") == dimension.label)
        .withColumnsRenamed(
            {"member_key": dimension.key, "member_label": dimension.label}
        )
        .select(dimension.key, *dimension.columns)
        for dimension in DIMENSIONS
    }


def build_dimensions(orders: DataFrame) -> Members:
    """Build all five dimension tables from `orders`."""
    return split_into_dimensions(assign_surrogate_keys(get_distinct_members(orders)))


def list_dimension_members(orders: DataFrame) -> DataFrame:
    """Return the members of all five dimensions in one table, with `conflict` set for months with multiple names."""
    keyed_members = assign_surrogate_keys(get_distinct_members(orders))
    has_duplicate_key = count("*").over(Window.partitionBy("member_key")) > 1
    return union_by_name(
        keyed_members.filter(_is_month()).withColumns(
            {"dim_name": lit(MONTH_DIMENSION.name), "conflict": has_duplicate_key}
        ),
        keyed_members.filter(~_is_month()).withColumns(
            {"dim_name": col("label_column"), "conflict": lit(False)}
        ),
    ).select("dim_name", "member_key", "member_label", "conflict")


def get_hot_member_hashes(keyed_members: DataFrame) -> list[int]:
    """Return the `hot_key_hashes` of the labels and keys from `assign_surrogate_keys`, using their existing counts."""
    months = keyed_members.filter(_is_month())
    key_specs = [
        (keyed_members, ["member_label"]),
        (keyed_members, ["member_key"]),
        (months, [*_MEMBER_COLUMNS[1:], "member_label"]),
    ]
    jobs = (
        partial(hot_key_hashes, df, keys, counted_in="count") for df, keys in key_specs
    )
    return sorted(set().union(*run_in_parallel(keyed_members.sparkSession, *jobs)))


def needs_shuffle(members: Members) -> bool:
    """Return whether any dimension is too large to broadcast, in which case hot keys can skew the join."""
    return not all(map(fits_broadcast, members.values()))


def profile_fact_keys(star: Star) -> tuple[Star, int]:
    """Return the star with `hot_hashes` set and its fact row count, in one scan of at most the key columns."""
    if not needs_shuffle(star.members):
        return replace(star, hot_hashes=[]), star.fact.count()
    keys = star.fact.unpivot(
        [], [dimension.key for dimension in DIMENSIONS], "column", "key"
    )
    key_counts = write_scratch(
        keys.groupBy("column", "key").count(), uses=sum_or_zero("count")
    )
    hot_hashes = hot_key_hashes(key_counts.rows, ["key"], counted_in="count")
    return replace(star, hot_hashes=hot_hashes), key_counts.figures["uses"] // len(
        DIMENSIONS
    )


def build_fact(
    orders: DataFrame, members: Members, hot_hashes: Sequence[int] | None = None
) -> DataFrame:
    """Replace order labels with surrogate keys from `members`. `hot_hashes` may come from `get_hot_member_hashes`."""
    for dimension in DIMENSIONS:
        lookup = members[dimension.name]
        orders = join_lookup(
            orders, lookup, dimension.columns, row_id="order_id", hot_hashes=hot_hashes
        )
    return orders.select(*FACT_COLUMNS)


def join_dimensions(
    star: Star,
    dimensions: Iterable[Dimension],
    how: str = "inner",
    row_id: Column | str = "order_id",
) -> DataFrame:
    """Join the fact table to the given dimensions.

    Duplicate dimension keys fan out fact rows. Unmatched rows are dropped, or get null labels if `how` is `left`.
    """
    joined = star.fact
    for dimension in dimensions:
        lookup = star.members[dimension.name]
        joined = join_lookup(
            joined,
            lookup,
            [dimension.key],
            how,
            row_id=row_id,
            hot_hashes=star.hot_hashes,
        )
    return joined


def build_order_view(star: Star) -> DataFrame:
    """Denormalize the star into the Silver schema."""
    return join_dimensions(star, DIMENSIONS).select(*ORDER_COLUMNS)


def with_digest(orders: DataFrame) -> DataFrame:
    """Add the hash columns of `DIGEST_COLUMNS`, computed over every order column except the asset label.

    The digest replaces the full row when comparing Silver with the star. Excluding the label lets the
    star side be hashed before the only join that may need a shuffle.
    """
    high, low = row_hash(
        [name for name in ORDER_COLUMNS if name != ASSET_DIMENSION.label]
    )
    return orders.withColumns({"hash_high": high, "hash_low": low})


def compute_order_digests(orders: DataFrame) -> DataFrame:
    """Compute the digest of each order."""
    return with_digest(orders).select(*DIGEST_COLUMNS)


def compute_star_digests(
    star: Star, *extra_cols: Column | str, how: str = "inner"
) -> DataFrame:
    """Return the equivalent of `compute_order_digests` for the star's order view, plus any `extra_cols`."""
    # Digests are never filtered, so the salt can include the partition id, which also spreads duplicate fact rows.
    row_id = struct("order_id", spark_partition_id())
    hashed = with_digest(
        join_dimensions(
            star, [dim for dim in DIMENSIONS if dim != ASSET_DIMENSION], how, row_id
        )
    )
    return join_dimensions(
        replace(star, fact=hashed), [ASSET_DIMENSION], how, row_id
    ).select(*DIGEST_COLUMNS, *extra_cols)


def foreign_key_report(star: Star) -> DataFrame:
    """Report, per dimension, the orphan fact rows a join would drop and the duplicate keys that would fan out.

    Instead of running the join, count references and members per key in one scan of the fact table's key columns.
    """
    dim_names = [dimension.name for dimension in DIMENSIONS]
    foreign_keys = star.fact.select(
        *(col(dimension.key).alias(dimension.name) for dimension in DIMENSIONS)
    )
    references = foreign_keys.unpivot([], dim_names, "dim_name", "key").withColumn(
        "use", lit(1)
    )
    members = [
        star.members[dimension.name].select(
            lit(dimension.name).alias("dim_name"),
            col(dimension.key).alias("key"),
            lit(1).alias("member"),
        )
        for dimension in DIMENSIONS
    ]
    per_key = union_by_name(references, *members).groupBy("dim_name", "key")
    counts = per_key.agg(count("use").alias("uses"), count("member").alias("members"))
    is_orphan = col("members") == 0
    return (
        with_empty_groups(counts, "dim_name", dim_names)
        .groupBy("dim_name")
        .agg(
            sum_or_zero("uses").alias("fact_rows"),
            sum_or_zero(when(is_orphan, col("uses"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
            count_if(col("members") > 1).alias("repeated_keys"),
            sum_or_zero(col("uses") * col("members")).alias("matched_rows"),
        )
        .withColumn("passed", (col("orphan_rows") == 0) & (col("repeated_keys") == 0))
    )
