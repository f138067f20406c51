"""Reconcile a stored star schema with Silver and compute the changes needed to sync it."""

import math
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from millwright.functions.money import money_sum, sum_or_zero
from millwright.functions.rules import all_of, all_failed_rules, first_failed_rule
from millwright.model import (
    ASSET_DIMENSION,
    DIMENSIONS,
    MONEY_TYPE,
    MONTH_DIMENSION,
    ORDER_COLUMNS,
)
from millwright.operators.comparison import (
    compare_keys,
    diff_fields,
    is_one_to_one,
    pair_by_key,
)
from millwright.operators.frames import union_by_name
from millwright.operators.joins import (
    fits_broadcast,
    hot_key_hashes,
    join_lookup,
    null_safe_join,
    materialize_if_large,
)
from millwright.operators.kpis import aggregate_totals
from millwright.operators.star import (
    MEMBER_KEY,
    build_fact,
    split_into_dimensions,
    get_distinct_members,
    assign_surrogate_keys,
    compute_order_digests,
    build_order_view,
    compute_star_digests,
    with_digest,
    join_dimensions,
)
from millwright.operators.totals import CONTROL_DIMENSIONS, by_dimension
from millwright.sources.scratch import materialize
from millwright.sources.warehouse import Members, Star

KEEP, INSERT, UPDATE, DELETE = ACTIONS = ("keep", "insert", "update", "delete")
WAREHOUSE_RULES = (
    "missing_in_warehouse",
    "missing_in_silver",
    "repeated_in_warehouse",
    "field_differs",
    "join_count",
    "sum_differs",
    "count_differs",
)

_COMPARED_FIELDS = [name for name in ORDER_COLUMNS if name != "order_id"]
# If a month's default key collides with another member's, it is offset by a multiple of this value.
_MONTH_KEY_SPAN = 10_000_000


def _deduplicate_dimensions(star: Star, preserved_labels: Collection[str] = ()) -> Star:
    """Deduplicate each dimension by key, recording the original row count in `<name>_copies`.

    Joining the result gives the order view's row counts without fan-out, however many duplicates a key has.
    Different labels for the same key remain separate rows only for the columns in `preserved_labels`.
    """
    members = {}
    for dimension in DIMENSIONS:
        group_keys = [
            dimension.key,
            *(dimension.columns if dimension.label in preserved_labels else ()),
        ]
        first_values = [
            first(column).alias(column)
            for column in dimension.columns
            if column not in group_keys
        ]
        row_count = count("*").alias(f"{dimension.name}_copies")
        members[dimension.name] = (
            star.members[dimension.name]
            .groupBy(*group_keys)
            .agg(*first_values, row_count)
        )
    return replace(star, members=members)


def _view_row_count() -> Column:
    """Return the number of order view rows that a joined row of the deduplicated star represents."""
    return math.prod(col(f"{dimension.name}_copies") for dimension in DIMENSIONS)


def compute_view_digests(star: Star) -> DataFrame:
    """Return the order view's digests and control dimensions for reconciliation, with row counts in `copies`."""
    return compute_star_digests(
        _deduplicate_dimensions(star, CONTROL_DIMENSIONS),
        *CONTROL_DIMENSIONS,
        _view_row_count().alias("copies"),
    )


def find_mismatched_ids(silver: DataFrame, view_digests: DataFrame) -> DataFrame:
    """Return the ids without an exact one-to-one match between Silver and `view_digests`, with their row counts."""
    comparison = compare_keys(
        compute_order_digests(silver),
        view_digests.drop(*CONTROL_DIMENSIONS),
        "order_id",
    )
    return comparison.filter(~col("agrees")).drop("agrees")


def compare_order_hashes(silver: DataFrame, star: Star) -> DataFrame:
    """Compare Silver and fact hashes per id, ignoring the asset, and return `agrees`, `asset_label` and `asset_key`.

    Skips the only dimension that may need a shuffle, so identically bucketed tables are compared without one.
    """
    non_asset_dims = [
        dimension for dimension in DIMENSIONS if dimension != ASSET_DIMENSION
    ]

    def aggregate_by_id(
        df: DataFrame, side: str, row_count: Column, asset_col: str
    ) -> DataFrame:
        summary = struct(
            F.sum(row_count).alias("rows"), F.max("hash_high"), F.max("hash_low")
        )
        return (
            with_digest(df)
            .groupBy("order_id")
            .agg(summary.alias(side), F.max(asset_col).alias(asset_col))
        )

    row_count = math.prod(
        col(f"{dimension.name}_copies") for dimension in non_asset_dims
    )
    fact_hashes = aggregate_by_id(
        join_dimensions(_deduplicate_dimensions(star), non_asset_dims),
        "right",
        row_count,
        ASSET_DIMENSION.key,
    )
    joined = aggregate_by_id(silver, "left", lit(1), ASSET_DIMENSION.label).join(
        fact_hashes, "order_id", "full"
    )
    is_match = all_of([col("left.rows") == 1, col("left") == col("right")])
    return joined.select(
        "order_id", is_match.alias("agrees"), ASSET_DIMENSION.label, ASSET_DIMENSION.key
    )


def get_mismatch_candidates(silver: DataFrame, star: Star) -> tuple[DataFrame, Star]:
    """Filter Silver and the star to the ids that fail `compare_order_hashes` or the asset label check."""
    key = ASSET_DIMENSION.key
    label = ASSET_DIMENSION.label
    comparison = materialize(compare_order_hashes(silver, star))
    assets = get_members_with_unique_keys(star)[ASSET_DIMENSION.name].withColumnRenamed(
        label, "member"
    )
    labelled = join_lookup(
        comparison.filter("agrees"),
        assets,
        [key],
        "left",
        row_id="order_id",
        hot_hashes=star.hot_hashes,
    )
    label_mismatches = labelled.filter(~all_of([col(label) == col("member")]))
    candidate_ids = materialize(
        union_by_name(comparison.filter(~col("agrees")), label_mismatches).select(
            "order_id"
        )
    )
    orders, fact = (
        join_lookup(df, candidate_ids, ["order_id"], "left_semi")
        for df in (silver, star.fact)
    )
    return orders, replace(star, fact=fact)


def reconcile_orders(
    silver: DataFrame, star: Star, mismatched_ids: DataFrame
) -> DataFrame:
    """Report the orders and fields that differ between the order view and Silver.

    Takes the materialized output of `find_mismatched_ids`, and fetches full rows only for ids whose digests differ.
    """
    id_rules = {
        "missing_in_warehouse": col("right_rows") == 0,
        "missing_in_silver": col("left_rows") == 0,
        "repeated_in_warehouse": col("right_rows") > 1,
    }
    differing_ids = materialize_if_large(
        mismatched_ids.filter(is_one_to_one()).select("order_id")
    )
    id_counts = mismatched_ids.withColumn("rows", greatest("left_rows", "right_rows"))
    hot_hashes = (
        []
        if fits_broadcast(differing_ids)
        else hot_key_hashes(id_counts, ["order_id"], counted_in="rows")
    )
    orders, fact = (
        join_lookup(df, differing_ids, ["order_id"], "left_semi", hot_hashes=hot_hashes)
        for df in (silver, star.fact)
    )
    pairs = pair_by_key(orders, build_order_view(replace(star, fact=fact)), "order_id")
    field_diffs = pairs.select(
        lit("field_differs").alias("rule"),
        "order_id",
        inline(diff_fields(_COMPARED_FIELDS)),
    )
    return union_by_name(
        field_diffs.toDF(
            "rule", "order_id", "field", "silver_value", "warehouse_value"
        ),
        mismatched_ids.select(
            explode(all_failed_rules(id_rules)).alias("rule"), "order_id"
        ),
    )


def compute_control_totals(silver: DataFrame, view_digests: DataFrame) -> DataFrame:
    """Return one row of counts and sums for Silver and `view_digests`, plus the `uneven_fields` whose counts differ."""
    sides = {"silver": (silver, lit(1)), "view": (view_digests, col("copies"))}
    subtotals = [
        aggregate_totals(df, *CONTROL_DIMENSIONS, row_count.alias("copies")).select(
            *CONTROL_DIMENSIONS,
            (col("order_count") * col("copies")).alias(f"{side}_rows"),
            (col("total_value") * col("copies")).alias(f"{side}_value"),
        )
        for side, (df, row_count) in sides.items()
    ]

    def sum_totals_if(condition: Column) -> list[Column]:
        return [
            sum_func(when(condition, col(name))).alias(name)
            for side in sides
            for sum_func, name in (
                (sum_or_zero, f"{side}_rows"),
                (money_sum, f"{side}_value"),
            )
        ]

    member_totals = (
        by_dimension(union_by_name(*subtotals))
        .groupBy("dimension", "member")
        .agg(*sum_totals_if(lit(True)))
    )
    is_grand_total = col("dimension") == "all"
    mismatched_field = when(
        ~is_grand_total & (col("silver_rows") != col("view_rows")), col("dimension")
    )
    return member_totals.agg(
        *sum_totals_if(is_grand_total),
        collect_set(mismatched_field).alias("uneven_fields"),
    )


def get_members_with_unique_keys(star: Star) -> Members:
    """Return the dimension rows with a unique key. Rows that share a key are ambiguous and are all excluded."""
    deduplicated = _deduplicate_dimensions(star).members
    return {
        name: df.filter(col(f"{name}_copies") == 1).drop(f"{name}_copies")
        for name, df in deduplicated.items()
    }


def find_dimensions_with_duplicate_keys(star: Star) -> set[str]:
    """Return the names of the dimensions that contain duplicate keys."""
    keys = [
        star.members[dim.name].select(lit(dim.name), dim.key).toDF("name", "key")
        for dim in DIMENSIONS
    ]
    duplicates = (
        union_by_name(*keys).groupBy("name", "key").count().filter(col("count") > 1)
    )
    return {name for (name,) in duplicates.select("name").distinct().collect()}


def detect_fact_changes(star: Star, source_orders: DataFrame) -> DataFrame:
    """Return one row per existing or source id, with its `action` and the `old_value` of its fact rows.

    Dimension keys must be unique. A fact row is kept only if it is the sole row for its id and matches the source.
    """
    old_value = (
        F.sum(when(col("is_left"), col("total_value")))
        .cast(MONEY_TYPE)
        .alias("old_value")
    )
    action = first_failed_rule(
        {
            KEEP: col("agrees"),
            INSERT: col("left_rows") == 0,
            DELETE: col("right_rows") == 0,
        },
        otherwise=UPDATE,
    )
    comparison = compare_keys(
        compute_star_digests(star, how="left"),
        compute_order_digests(source_orders),
        "order_id",
        old_value,
    )
    return comparison.select("order_id", action.alias("action"), "old_value")


def get_changed_ids(changes: DataFrame) -> DataFrame:
    """Return the ids to insert, update or delete."""
    return changes.filter(col("action") != KEEP).select("order_id")


def get_max_keys(star: Star) -> dict[str, int]:
    """Return the maximum of each key column across its dimension and the fact table, with a floor of 0."""
    keys = [dimension.key for dimension in DIMENSIONS]
    dim_key_dfs = [
        star.members[dimension.name].select(dimension.key) for dimension in DIMENSIONS
    ]
    max_values = (
        union_by_name(star.fact.select(*keys), *dim_key_dfs)
        .agg(*map(F.max, keys))
        .first()
    )
    return {
        key: max(value or 0, 0) for key, value in zip(keys, max_values, strict=True)
    }


def build_new_members(
    members: Members, incoming: DataFrame, max_keys: dict[str, int]
) -> Members:
    """Build the dimension rows missing from `members` for the `incoming` orders, omitting dimensions with none.

    New labels get surrogate keys above `max_keys`, so an existing key is never reassigned.
    """
    required = get_distinct_members(incoming)
    existing = get_distinct_members(union_by_name(*members.values()))
    keyed_members = assign_surrogate_keys(
        null_safe_join(required, existing, MEMBER_KEY, "left_anti")
    )
    affected_label_cols = {
        label for (label,) in keyed_members.select("label_column").distinct().collect()
    }
    tables = split_into_dimensions(keyed_members)
    new_members = {}
    for dimension in (dim for dim in DIMENSIONS if dim.label in affected_label_cols):
        old = members[dimension.name]
        new = tables[dimension.name]
        offset = max_keys[dimension.key]
        if dimension == MONTH_DIMENSION:
            used_keys = old.select(
                dimension.key,
                lit((offset // _MONTH_KEY_SPAN + 2) * _MONTH_KEY_SPAN).alias("offset"),
            )
            new = new.join(used_keys, dimension.key, "left")
            offset = zeroifnull("offset")
        new_members[dimension.name] = new.select(
            (col(dimension.key) + offset).alias(dimension.key), *dimension.columns
        )
    return new_members


def get_affected_months(
    fact: DataFrame, changed_ids: DataFrame, new_rows: DataFrame
) -> list[int | None]:
    """Return the distinct month keys of `new_rows` and of the existing fact rows for `changed_ids`."""
    stale_rows = join_lookup(
        fact.select("order_id", MONTH_DIMENSION.key),
        changed_ids,
        ["order_id"],
        "left_semi",
    )
    return [
        key
        for (key,) in union_by_name(stale_rows, new_rows)
        .select(MONTH_DIMENSION.key)
        .distinct()
        .collect()
    ]


def merge_fact_months(
    fact: DataFrame, changed_ids: DataFrame, new_rows: DataFrame, months: list | None
) -> DataFrame:
    """Filter the fact table to `months` (all if None), drop the rows for `changed_ids` and append `new_rows`."""
    if months is not None:
        key = col(MONTH_DIMENSION.key)
        fact = fact.filter(key.isin(months) | (key.isNull() & lit(None in months)))
    return union_by_name(
        join_lookup(fact, changed_ids, ["order_id"], "left_anti"), new_rows
    )


def build_incoming_fact(incoming: DataFrame, members: Members) -> DataFrame:
    """Build fact rows for the `incoming` orders, using both existing and newly added `members`."""
    # An existing dimension may have several keys for one label; incoming orders use the lowest.
    min_key_members = {
        dimension.name: members[dimension.name]
        .groupBy(*dimension.columns)
        .agg(F.min(dimension.key).alias(dimension.key))
        for dimension in DIMENSIONS
    }
    return build_fact(incoming, min_key_members)
