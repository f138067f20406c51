"""Standardise asset labels using the manually maintained alias mapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from millwright.functions.money import merged_totals
from millwright.model import APPROVED
from millwright.operators.frames import union_by_name
from millwright.operators.joins import join_lookup
from millwright.operators.kpis import aggregate_totals
from millwright.operators.ranking import with_rank
from millwright.sources.scratch import write_scratch


def get_current_aliases(aliases: DataFrame) -> DataFrame:
    """Return one row per label in the mapping with its latest approved `alias`, or null if it has none."""
    is_usable = (col("review_status") == APPROVED) & isnotnull("standard_label")
    latest_first = struct(-col("map_version").cast("bigint"), "standard_label")
    return aliases.groupBy("asset_label").agg(
        F.min(when(is_usable, latest_first)).standard_label.alias("alias")
    )


def rank_original_and_aliased_labels(
    orders: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Rank total value by `original` label and, separately, by `standard` label after one alias hop.

    Orders are aggregated per label before the alias join, and their own labels are never overwritten.
    """
    label_totals = aggregate_totals(orders, "asset_label").join(
        get_current_aliases(aliases), "asset_label", "left"
    )
    aliased = label_totals.select(
        col("asset_label").alias("spelling"),
        col("asset_label").alias("original"),
        coalesce("alias", "asset_label").alias("standard"),
        "order_count",
        "total_value",
    )
    totals = (
        aliased.unpivot(
            ["spelling", "order_count", "total_value"],
            ["original", "standard"],
            "ranking",
            "asset_label",
        )
        .groupBy("ranking", "asset_label")
        .agg(*merged_totals(), count("spelling").alias("spelling_count"))
    )
    return with_rank(
        totals, "value_rank", [desc("total_value"), "asset_label"], section="ranking"
    )


def resolve_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each label's alias chain to its `final_label`, or flag it as ending in a cycle.

    Uses pointer jumping: each iteration advances an unresolved label to its target's target, so a chain of
    n aliases takes about log2(n) iterations. The unresolved label closest to a final label is always resolved
    by the next iteration, so an iteration that resolves nothing leaves exactly the labels that end in a cycle.
    """
    is_renamed = coalesce("alias", "asset_label") != col("asset_label")
    edges = get_current_aliases(aliases).select(
        "asset_label",
        coalesce("alias", "asset_label").alias("target"),
        is_renamed.cast("bigint").alias("hops"),
        is_renamed.alias("is_open"),
    )
    is_unresolved = col("is_open")
    current = write_scratch(edges, open=count_if(is_unresolved))
    resolved = []
    while current.figures["open"]:
        all_labels = union_by_name(current.rows, *resolved)
        resolved.append(current.rows.filter(~is_unresolved))
        current = write_scratch(
            _advance_alias_targets(current.rows.filter(is_unresolved), all_labels),
            open=count_if(is_unresolved),
        )
        if current.figures["open"] == current.count:
            break
    return union_by_name(current.rows, *resolved).select(
        "asset_label",
        when(~is_unresolved, col("target")).alias("final_label"),
        when(~is_unresolved, col("hops")).cast("int").alias("hops"),
        is_unresolved.alias("cyclic"),
    )


def _advance_alias_targets(unresolved: DataFrame, all_labels: DataFrame) -> DataFrame:
    """Advance each unresolved label to its target's target. A target missing from the mapping is final."""
    next_hops = all_labels.select(
        col("asset_label").alias("target"),
        struct("target", "hops", "is_open").alias("next"),
    )
    return join_lookup(
        unresolved, next_hops, ["target"], "left", row_id="asset_label"
    ).select(
        "asset_label",
        coalesce("next.target", "target").alias("target"),
        (col("hops") + zeroifnull("next.hops")).alias("hops"),
        col("next.is_open").eqNullSafe(True).alias("is_open"),
    )
