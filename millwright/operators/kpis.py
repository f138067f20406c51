"""Order counts, values and shares by month, type and sector.

All functions take orders in the Silver schema, so they work on both a snapshot and the warehouse's order view.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, max_by, struct, when

from millwright.functions.money import (
    mean_value,
    merged_totals,
    order_totals,
    percent,
    conditional_totals,
)
from millwright.model import ADAPTATION, DEVELOPMENT, GOLD_KEYS, MAINTENANCE
from millwright.operators.frames import with_global_aggregates
from millwright.operators.joins import null_safe_join
from millwright.operators.quantiles import (
    MEDIAN_POSITIONS,
    median_value,
    compute_medians,
    compute_order_statistics,
    top_n_start,
)

_ORDER_TYPES = {
    "maintenance": MAINTENANCE,
    "development": DEVELOPMENT,
    "adaptation": ADAPTATION,
}


def _type_totals(*type_names: str) -> list[Column]:
    order_type = col("order_type")
    return [
        total
        for name in type_names
        for total in conditional_totals(name, order_type == _ORDER_TYPES[name])
    ]


def aggregate_totals(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate `order_count` and the exact `total_value` per group. Null keys form their own group."""
    return orders.groupBy(*keys).agg(*order_totals())


def with_shares(totals: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add `count_pct` and `value_pct`, relative to the grand total or to small windows over `partition_cols`."""
    count = col("order_count")
    value = col("total_value")
    if partition_cols:
        window = Window.partitionBy(*partition_cols)
        overall = struct(
            F.sum(count).over(window).alias("order_count"),
            F.sum(value).over(window).alias("total_value"),
        )
        totals = totals.withColumn("overall", overall)
    else:
        totals = with_global_aggregates(totals, *merged_totals())
    shares = {
        "count_pct": percent(count, col("overall.order_count")),
        "value_pct": percent(value, col("overall.total_value")),
    }
    return totals.withColumns(shares).drop("overall")


def gold_totals(orders: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate Gold order count and value by `extra_keys`, month, type and sector. Supports streaming input."""
    bigint_casts = {
        name: col(name).cast("bigint") for name in ("order_year", "order_month")
    }
    return aggregate_totals(orders.withColumns(bigint_casts), *extra_keys, *GOLD_KEYS)


def overall_kpis(orders: DataFrame) -> DataFrame:
    """Return a single row with the order count, total value, mean, exact median and maintenance totals."""
    return orders.agg(*order_totals(), *_type_totals("maintenance")).select(
        "order_count",
        "total_value",
        mean_value().alias("mean_value"),
        compute_medians(orders, []).scalar().alias("median_value"),
        "maintenance_count",
        "maintenance_value",
    )


def monthly_kpis(orders: DataFrame) -> DataFrame:
    """Return the order count, total value, mean and maintenance totals for each month that has orders."""
    month_keys = ("order_year", "order_month", "month_name")
    totals = orders.groupBy(*month_keys).agg(
        *order_totals(), *_type_totals("maintenance")
    )
    mean = mean_value().alias("mean_value")
    return totals.select(
        *month_keys,
        "order_count",
        "total_value",
        mean,
        "maintenance_count",
        "maintenance_value",
    )


def type_sector_kpis(orders: DataFrame) -> DataFrame:
    """Return the order count, total value, mean and shares of the grand total per order type and sector."""
    return with_shares(
        aggregate_totals(orders, "order_type", "sector").withColumn(
            "mean_value", mean_value()
        )
    )


def compute_dimension_shares(
    orders: DataFrame, breakdowns: Mapping[str, tuple[Column, Sequence[str]]]
) -> DataFrame:
    """Compute several breakdowns in a single pass over the orders, each as shares of its own total.

    `breakdowns` maps each scope name to its filter condition and the dimension columns to group by.
    """
    dimensions = dict.fromkeys(
        name for _, names in breakdowns.values() for name in names
    )
    scope_flags = [
        condition.alias(f"in_{scope}") for scope, (condition, _) in breakdowns.items()
    ]
    memberships = [
        struct(
            col(f"in_{scope}").alias("applies"),
            lit(scope).alias("scope"),
            lit(name).alias("dimension"),
            col(name).cast("string").alias("member"),
        )
        for scope, (_, names) in breakdowns.items()
        for name in names
    ]
    totals = (
        aggregate_totals(orders, *dimensions, *scope_flags)
        .select("*", inline(array(*memberships)))
        .filter("applies")
    )
    return with_shares(
        totals.groupBy("scope", "dimension", "member").agg(*merged_totals()),
        ["scope", "dimension"],
    )


def compute_half_year_shares(orders: DataFrame) -> DataFrame:
    """Compute the order count and value per half-year, with their shares of the annual totals."""
    half_year = when(col("order_month") <= 6, 1).otherwise(2).alias("half_year")
    return with_shares(
        aggregate_totals(orders, "order_year", half_year), ["order_year"]
    )


def peak_months(orders: DataFrame) -> DataFrame:
    """Find each year's peak month by count (`orders`) and by total (`value`). Ties go to the earliest month."""
    month_totals = struct("order_month", "order_count", "total_value")
    tie_breaker = -col("order_month").cast("int")
    peaks = (
        aggregate_totals(orders, "order_year", "order_month")
        .groupBy("order_year")
        .agg(
            max_by(month_totals, struct("order_count", tie_breaker)).alias("orders"),
            max_by(month_totals, struct("total_value", tie_breaker)).alias("value"),
        )
    )
    by_measure = peaks.unpivot("order_year", ["orders", "value"], "measure", "peak")
    return by_measure.select("order_year", "measure", "peak.*")


def dashboard_cards(orders: DataFrame, slicer: str = "sector") -> DataFrame:
    """Build dashboard metrics per value of the non-null `slicer` column, plus an unfiltered row keyed by null."""

    def with_rollup_rows(df: DataFrame) -> DataFrame:
        return df.withColumn(slicer, explode(array(slicer, lit(None))))

    slices = orders.groupBy(slicer).agg(*order_totals(), *_type_totals(*_ORDER_TYPES))
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in slices.dtypes
        if name != slicer
    ]
    totals = with_rollup_rows(slices).groupBy(slicer).agg(*sums)
    value_counts = with_rollup_rows(orders.groupBy(slicer, "total_value").count())
    stats = compute_order_statistics(
        value_counts,
        [slicer],
        MEDIAN_POSITIONS | {"top_ten": top_n_start(lambda _: lit(10))},
        "count",
    )
    cards = with_global_aggregates(
        null_safe_join(totals, stats, [slicer]), *sums, of=slices
    )
    return cards.select(
        slicer,
        "order_count",
        "total_value",
        mean_value().alias("mean_value"),
        median_value().alias("median_value"),
        *(f"{name}_{metric}" for name in _ORDER_TYPES for metric in ("count", "value")),
        col("top_ten.tail_value").alias("top_ten_value"),
        col("overall.total_value").alias("global_value"),
        percent(col("total_value"), col("overall.total_value")).alias("global_pct"),
    )
