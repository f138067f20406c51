"""Sector suggestions for new orders, based on manual classifications from earlier years.

A machine stays in its sector, and machines of the same type usually share one. The model therefore counts sectors
at three levels of the asset label: its first word, its words without digits, and the full label. Each level is
smoothed with its parent (the next coarser level) as the prior, so a level with few orders stays close to its
parent and an unseen label backs off to the estimate for its machine type. Training only aggregates counts, so it
takes one pass and gives the same result on any cluster.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_replace,
    struct,
    substring_index,
    trim,
    when,
)

from millwright.functions.text import folded
from millwright.operators.frames import union_by_name, with_global_aggregates
from millwright.operators.joins import join_lookup, null_safe_join, materialize_if_large
from millwright.sources.scratch import materialize

_LABEL_LEVELS = ("first_word", "words", "whole")
# Smoothing pseudo-count: the parent level's estimate has the weight of this many orders.
_PRIOR_ORDERS = 1.0


def _with_label_levels(labels: DataFrame) -> DataFrame:
    return (
        labels.withColumn("whole", folded("asset_label"))
        .withColumn(
            "words", trim(regexp_replace("whole", r"(^| )[^ 0-9]*+[0-9][^ ]*+", ""))
        )
        .withColumn("first_word", substring_index("words", " ", 1))
    )


def suggest_sectors(orders: DataFrame) -> DataFrame:
    """Return the latest year's orders with a `suggested_sector`, predicted without using their own `sector`.

    `confidence` is the estimated probability of the suggestion. Both are null if there is no earlier year.
    """
    is_new = col("order_year") == lit(orders.agg(F.max("order_year")).first()[0])
    training_sector = when(~is_new, col("sector"))
    grouped_orders = orders.filter(is_new | isnotnull("sector")).groupBy(
        "asset_label", training_sector.alias("sector")
    )
    sector_counts = materialize(
        _with_label_levels(grouped_orders.agg(count(training_sector).alias("votes")))
    )
    suggestions = materialize_if_large(_suggest_sectors_by_label(sector_counts))
    new_orders = orders.filter(is_new).select("order_id", "sector", "asset_label")
    return join_lookup(
        new_orders, suggestions, ["asset_label"], "left", row_id="order_id"
    ).select(
        "order_id",
        "sector",
        "suggested_sector",
        col("chance").cast("decimal(5,4)").alias("confidence"),
    )


def _suggest_sectors_by_label(sector_counts: DataFrame) -> DataFrame:
    """Return the most likely sector for each label in the new orders, given order counts per label and sector.

    Each of these labels has a placeholder row with a null sector and a zero count. At each level, the only
    candidates are the sectors observed there and the parent level's top sector, which the placeholder represents.
    This keeps the tables sparse and avoids a cross join of labels and sectors.
    """
    counts_with_total = with_global_aggregates(
        sector_counts.filter(col("votes") > 0), F.sum("votes").alias("votes")
    )
    probabilities = counts_with_total.groupBy(
        lit("").alias("key"), "sector", col("sector").alias("suggested_sector")
    ).agg((F.sum("votes") / F.max("overall.votes")).alias("chance"))
    for parent, level in pairwise([lit(""), *map(col, _LABEL_LEVELS)]):
        level_counts = sector_counts.groupBy(
            parent.alias("coarser"), level.alias("key"), "sector"
        ).agg(F.sum("votes").alias("votes"))
        totals = sector_counts.groupBy(level.alias("key")).agg(
            F.sum("votes").alias("total")
        )
        priors = union_by_name(
            probabilities.filter(isnotnull("sector")),
            _select_most_likely_sectors(probabilities),
        ).withColumnRenamed("key", "coarser")
        joined = null_safe_join(
            join_lookup(level_counts, totals, ["key"], row_id="sector"),
            priors,
            ["coarser", "sector"],
        )
        posterior = (col("votes") + col("chance") * _PRIOR_ORDERS) / (
            col("total") + _PRIOR_ORDERS
        )
        probabilities = materialize(
            joined.select(
                "key", "sector", "suggested_sector", posterior.alias("chance")
            )
        )
    labels_to_score = sector_counts.filter(isnull("sector")).select(
        "asset_label", col(_LABEL_LEVELS[-1]).alias("key")
    )
    return join_lookup(
        labels_to_score,
        _select_most_likely_sectors(probabilities),
        ["key"],
        row_id="asset_label",
    ).drop("key")


def _select_most_likely_sectors(probabilities: DataFrame) -> DataFrame:
    """Return the most likely sector for each key, breaking ties by ascending sector name."""
    top_sector = min_by("suggested_sector", struct(-col("chance"), "suggested_sector"))
    return probabilities.groupBy("key").agg(
        top_sector.alias("suggested_sector"), F.max("chance").alias("chance")
    )
