"""Value concentration analysis: Pareto curves and the share of value in the largest orders and groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    min_by,
    when,
    zeroifnull,
)

from millwright.functions.money import merged_totals, money_sum, percent
from millwright.model import MONEY_TYPE
from millwright.operators.frames import with_global_aggregates
from millwright.operators.kpis import aggregate_totals
from millwright.operators.quantiles import (
    Position,
    at_fraction,
    compute_order_statistics,
    top_n_start,
)
from millwright.operators.ranking import rank_top_n, with_rank

# Number of top orders in each selection. Fractions round up, so a fifth of 337 orders is 68.
LARGEST_ORDERS: Mapping[str, Position] = {
    "top_ten": lambda _: lit(10),
    "top_fifth": at_fraction(1, 5),
}


def _with_cumulative_value(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    ranked = with_rank(
        aggregate_totals(orders, *keys),
        "value_rank",
        [desc("total_value"), *keys],
        running_sums={"cumulative_value": "total_value"},
    )
    return ranked.withColumn(
        "cumulative_value", col("cumulative_value").cast(MONEY_TYPE)
    )


def compute_pareto_curve(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank all groups by descending value and add their cumulative value and share. Ties are broken by key."""
    curve = _with_cumulative_value(orders, keys)
    cumulative_pct = percent(col("cumulative_value"), col("overall.total_value")).alias(
        "cumulative_pct"
    )
    return with_global_aggregates(curve, money_sum().alias("total_value")).select(
        *curve.columns, cumulative_pct
    )


def pareto_cutoff(
    orders: DataFrame, keys: Sequence[str], target_pct: int = 80
) -> DataFrame:
    """Return one row with the number of groups needed to reach `target_pct` of a positive total, compared unrounded."""
    curve = with_global_aggregates(
        _with_cumulative_value(orders, keys), money_sum().alias("total_value")
    )
    total = col("overall.total_value")
    reaches_target = (total > 0) & (col("cumulative_value") * 100 >= total * target_pct)
    return curve.agg(
        F.count("*").alias("group_count"),
        money_sum().alias("total_value"),
        F.min(when(reaches_target, col("value_rank"))).alias("groups_needed"),
        min_by("cumulative_value", when(reaches_target, col("value_rank"))).alias(
            "reached_value"
        ),
    ).withColumn("reached_pct", percent(col("reached_value"), col("total_value")))


def order_concentration(
    orders: DataFrame, selections: Mapping[str, Position] = LARGEST_ORDERS
) -> DataFrame:
    """Return the value and share of the largest orders, one row per selection, without sorting the orders."""
    positions = {name: top_n_start(count) for name, count in selections.items()}
    statistics = compute_order_statistics(
        orders, [], positions | {"smallest": lambda _: lit(1)}
    )
    selected_value, total_value = (
        zeroifnull(f"{name}.tail_value").cast(MONEY_TYPE)
        for name in ("taken", "smallest")
    )
    by_selection = explode(map_from_arrays(lit(list(selections)), array(*selections)))
    return statistics.select(
        "smallest", by_selection.alias("selection", "taken")
    ).select(
        "selection",
        zeroifnull("taken.tail_count").alias("order_count"),
        selected_value.alias("selected_value"),
        col("taken.value").alias("smallest_value"),
        total_value.alias("total_value"),
        percent(selected_value, total_value).alias("value_pct"),
    )


def get_top_groups(orders: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the top groups by value, with the cumulative share of total value at each `group_rank`."""
    groups = aggregate_totals(orders, *keys)
    top_groups = rank_top_n(
        groups, "group_rank", [desc("total_value"), *keys, "order_count"], limit
    )
    running_total = F.sum("total_value").over(Window.orderBy("group_rank"))
    return with_global_aggregates(top_groups, *merged_totals(), of=groups).select(
        "group_rank",
        *keys,
        "total_value",
        percent(running_total, col("overall.total_value")).alias("cumulative_pct"),
    )
