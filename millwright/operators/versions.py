"""Reconcile a revised annual table with its legacy version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    sort_array,
    upper,
    when,
    zeroifnull,
)

from millwright.functions.amounts import amount
from millwright.functions.codes import order_code
from millwright.functions.money import money_sum, percent
from millwright.functions.rules import first_failed_rule
from millwright.functions.text import folded, is_blank, trim_to_null
from millwright.model import MONEY_TYPE
from millwright.operators.cleaning import drop_blank_rows
from millwright.operators.frames import union_by_name, with_total_group
from millwright.operators.joins import join_lookup, materialize_if_large
from millwright.operators.tags import resolve_tags

_SIDES = ("old", "new")
_DESCRIPTION_COLUMNS = ("month_name", "asset_label", "service_text")


def _normalize_entries(sheet: DataFrame, side: str) -> DataFrame:
    """Drop blank rows, normalize the order id and type, and parse the value into the column named by `side`."""
    return drop_blank_rows(sheet).select(
        "row_no",
        order_code("order_id").alias("order_id"),
        upper(trim_to_null("order_type")).alias("order_type"),
        coalesce(amount("total_value"), lit(0)).cast(MONEY_TYPE).alias(side),
    )


def _side_totals() -> list[Column]:
    return [
        *(count(side).alias(f"{side}_rows") for side in _SIDES),
        *(money_sum(side).alias(f"{side}_value") for side in _SIDES),
    ]


def _delta_columns() -> dict[str, Column]:
    return {
        "row_change": col("new_rows") - col("old_rows"),
        "value_change": (col("new_value") - col("old_value")).cast(MONEY_TYPE),
    }


def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare the row counts, distinct id counts and total values of both tables, per order type and overall."""
    entries = with_total_group(
        union_by_name(_normalize_entries(old, "old"), _normalize_entries(new, "new")),
        "order_type",
    )
    id_totals = entries.groupBy("is_total", "order_type", "order_id").agg(
        *_side_totals()
    )
    has_id = isnotnull("order_id")
    return (
        id_totals.groupBy("is_total", "order_type")
        .agg(
            *(F.sum(f"{side}_rows").alias(f"{side}_rows") for side in _SIDES),
            *(
                count_if(has_id & (col(f"{side}_rows") > 0)).alias(f"{side}_ids")
                for side in _SIDES
            ),
            *(money_sum(f"{side}_value").alias(f"{side}_value") for side in _SIDES),
        )
        .withColumns(_delta_columns())
        .withColumn(
            "value_change_pct",
            percent(col("value_change"), col("old_value"), MONEY_TYPE),
        )
    )


def version_bridge(old: DataFrame, new: DataFrame, tags: DataFrame) -> DataFrame:
    """Break down the change in row count and value into components that sum exactly to the total change.

    Old ids with a `merge` tag are remapped to their target order before aggregation.
    """
    id_totals = (
        _apply_merge_tags(old, new, tags).groupBy("order_id").agg(*_side_totals())
    )
    return (
        _with_component(id_totals)
        .groupBy("component")
        .agg(
            count("order_id").alias("id_count"),
            *(
                F.sum(name).alias(name)
                for name in ("old_rows", "new_rows", "row_change")
            ),
            money_sum("value_change").alias("value_change"),
        )
    )


def get_bridge_orders(old: DataFrame, new: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each changed id in `version_bridge`, with its component and its old and new row counts and values.

    `merged_ids` lists the other old ids merged into it. Rows with a null id are aggregated into a single row.
    """
    former_id = when(col("former_id") != col("order_id"), col("former_id"))
    merged_ids = nullif(
        array_join(sort_array(collect_set(former_id)), ","), lit("")
    ).alias("merged_ids")
    id_totals = _with_component(
        _apply_merge_tags(old, new, tags)
        .groupBy("order_id")
        .agg(merged_ids, *_side_totals())
    )
    return id_totals.filter(col("component") != "unchanged").select(
        "order_id", "component", *id_totals.columns[1:-1]
    )


def _apply_merge_tags(old: DataFrame, new: DataFrame, tags: DataFrame) -> DataFrame:
    """Union both tables' entries, remapping old ids to their merge target and keeping the original in `former_id`."""
    merges = resolve_tags(tags, {"merge": "merged_into"})
    old_entries = join_lookup(
        _normalize_entries(old, "old"), merges, ["order_id"], "left", row_id="row_no"
    )
    id_cols = {
        "former_id": col("order_id"),
        "order_id": coalesce("merged_into", "order_id"),
    }
    return union_by_name(
        old_entries.withColumns(id_cols), _normalize_entries(new, "new")
    )


def _with_component(id_totals: DataFrame) -> DataFrame:
    component = first_failed_rule(
        {
            "unidentified": isnull("order_id"),
            "added": col("old_rows") == 0,
            "removed": col("new_rows") == 0,
            "merged": col("row_change") < 0,
            "repeated": col("row_change") > 0,
            "revalued": col("value_change") != 0,
        },
        otherwise="unchanged",
    )
    return id_totals.withColumns(_delta_columns()).withColumn("component", component)


def match_unresolved_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Suggest a matching order for each old row whose id is missing, duplicated or absent from the new table.

    Candidates are the new table's orders with the same month, asset and service. They are aggregated per
    description before the join, so boilerplate text cannot cause a many-to-many fan-out.
    """
    legacy_id = order_code("order_id").alias("legacy_id")
    old_rows = drop_blank_rows(old).select("row_no", legacy_id, *_DESCRIPTION_COLUMNS)
    id_occurrences = union_by_name(
        old_rows.select("legacy_id", "row_no"),
        new.select(legacy_id, lit(True).alias("known")),
    )
    reason = first_failed_rule(
        {
            "no_id": isnull("legacy_id"),
            "repeated_id": count("row_no") > 1,
            "unknown_id": count("known") == 0,
        }
    )
    unresolved_ids = (
        id_occurrences.groupBy("legacy_id")
        .agg(reason.alias("reason"))
        .filter(isnotnull("reason"))
    )
    join_keys = {name: folded(name) for name in _DESCRIPTION_COLUMNS}
    unresolved_rows = join_lookup(
        old_rows, materialize_if_large(unresolved_ids), ["legacy_id"], row_id="row_no"
    ).withColumns(join_keys)

    new_rows = new.filter(~is_blank("service_text")).withColumns(
        join_keys | {"order_id": order_code("order_id")}
    )
    candidates = new_rows.groupBy(*_DESCRIPTION_COLUMNS).agg(
        count_distinct("order_id").alias("candidate_count"),
        F.min("order_id").alias("candidate"),
    )
    return join_lookup(
        unresolved_rows, candidates, _DESCRIPTION_COLUMNS, "left", row_id="row_no"
    ).select(
        "row_no",
        "legacy_id",
        "reason",
        zeroifnull("candidate_count").alias("candidate_count"),
        when(col("candidate_count") == 1, col("candidate")).alias("matched_id"),
    )
