"""Maintenance analysis: the frequency, cost and nature of the work done on each asset.

Functions that take `tagged` require the columns added by `tags.with_case_and_nature`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    grouping,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from millwright.functions.codes import month_name
from millwright.functions.money import (
    merged_totals,
    money_sum,
    order_totals,
    percent,
    conditional_totals,
    sum_or_zero,
)
from millwright.model import (
    ALL_SECTORS,
    CORRECTIVE,
    MAINTENANCE,
    MONEY_TYPE,
    MONTHS,
    NO_CASE,
    PREVENTIVE,
    PROBABLY_PREVENTIVE,
    REPORT_YEAR,
    NOT_ASSESSED,
)
from millwright.operators.frames import (
    with_empty_groups,
    with_global_aggregates,
    with_total_group,
)
from millwright.operators.joins import join_lookup
from millwright.operators.kpis import aggregate_totals


def is_maintenance(year: int | None = REPORT_YEAR) -> Column:
    """Return a predicate for maintenance orders (exact type match) in `year`, or in any year if it is None."""
    matches_type = col("order_type") == MAINTENANCE
    return matches_type if year is None else matches_type & (col("order_year") == year)


def filter_maintenance_orders(
    orders: DataFrame, year: int | None = REPORT_YEAR
) -> DataFrame:
    """Filter to the year's maintenance orders and drop the now-constant `order_type` column."""
    return orders.filter(is_maintenance(year)).drop("order_type")


def month_sector_totals(orders: DataFrame) -> DataFrame:
    """Return the order count and value for each month and sector that has orders."""
    return aggregate_totals(orders, "order_year", "order_month", "month_name", "sector")


def build_monthly_series(orders: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Build a zero-filled 12-month series of maintenance count and value for every sector in `orders`."""
    counted_month = when(is_maintenance(year), col("order_month")).alias(
        "counted_month"
    )
    month_grid = aggregate_totals(orders, "sector", counted_month).withColumn(
        "order_month", explode(lit(list(MONTHS)))
    )
    matches_month = col("counted_month") == col("order_month")
    return (
        month_grid.withColumns(
            {
                name: when(matches_month, col(name))
                for name in ("order_count", "total_value")
            }
        )
        .groupBy(
            "sector", "order_month", month_name(col("order_month")).alias("month_name")
        )
        .agg(*merged_totals())
    )


def summarize_population(tagged: DataFrame) -> DataFrame:
    """Return one row: row count, distinct id count, value, and totals for case-linked and confirmed-nature orders."""
    return tagged.agg(
        F.count("*").alias("row_count"),
        count_distinct("order_id").alias("distinct_ids"),
        money_sum().alias("total_value"),
        *conditional_totals("linked", col("documented_case") != NO_CASE),
        *conditional_totals("confirmed", _is_confirmed()),
    )


def _is_confirmed() -> Column:
    return col("nature").isin(CORRECTIVE, PREVENTIVE)


def nature_kpis(tagged: DataFrame) -> DataFrame:
    """Return corrective and preventive maintenance KPIs per sector, with a grand total as the last row.

    The corrective share is relative to confirmed orders only, since an unassessed order could be either.
    """
    nature = col("nature")
    sector_totals = (
        with_total_group(tagged, "sector")
        .groupBy("is_total", "sector")
        .agg(
            F.count(nature).alias("order_count"),
            money_sum().alias("total_value"),
            *conditional_totals("corrective", nature == CORRECTIVE),
            *conditional_totals("preventive", nature == PREVENTIVE),
            count_if(nature == PROBABLY_PREVENTIVE).alias("probable_count"),
            count_if(nature == NOT_ASSESSED).alias("unassessed_count"),
            count_if(_is_confirmed()).alias("confirmed_count"),
        )
    )
    return sector_totals.select(
        "is_total",
        when(col("is_total"), ALL_SECTORS).otherwise(col("sector")).alias("sector"),
        # An unpartitioned window is safe here: there is only one row per sector.
        row_number().over(Window.orderBy("is_total", "sector")).alias("report_row"),
        *sector_totals.columns[2:],
        percent(col("corrective_count"), col("confirmed_count"), "decimal(6,2)").alias(
            "corrective_pct"
        ),
    )


def nature_coverage(tagged: DataFrame) -> DataFrame:
    """Compute the count, value and share of orders per nature, plus the overall share of confirmed orders."""
    count = col("order_count")
    nature_totals = aggregate_totals(
        tagged, "nature", _is_confirmed().alias("confirmed")
    )
    confirmed_count = sum_or_zero(when(col("confirmed"), count)).alias(
        "confirmed_count"
    )
    return with_global_aggregates(
        nature_totals, *merged_totals(), confirmed_count
    ).select(
        *nature_totals.columns,
        percent(count, col("overall.order_count")).alias("count_pct"),
        percent(col("overall.confirmed_count"), col("overall.order_count")).alias(
            "coverage_pct"
        ),
    )


def cross_check_groupings(orders: DataFrame, tagged: DataFrame) -> DataFrame:
    """Roll up each grouping of the tagged orders and reconcile its totals against the orders before tagging."""
    groupings = {
        "orders": ["order_id"],
        "label_sector": ["sector", "asset_label"],
        "month_sector": ["order_month", "sector"],
        "case": ["documented_case"],
        "nature": ["nature"],
    }
    keys = list(dict.fromkeys(key for columns in groupings.values() for key in columns))
    # No grouping set is a subset of another, so the grouped keys identify which set a row belongs to.
    set_name = coalesce(
        *(
            when(sum(map(grouping, columns)) == 0, name)
            for name, columns in groupings.items()
        )
    )
    groups = tagged.groupingSets(list(groupings.values()), *keys).agg(
        set_name.alias("grouping_name"), *order_totals()
    )
    totals = (
        with_empty_groups(groups, "grouping_name", groupings)
        .groupBy("grouping_name")
        .agg(F.count("order_count").alias("group_count"), *merged_totals())
    )
    totals_match = struct("order_count", "total_value") == col("overall")
    return with_global_aggregates(totals, *order_totals(), of=orders).select(
        *totals.columns, totals_match.alias("agrees")
    )


def case_drilldown(orders: DataFrame, tagged: DataFrame) -> DataFrame:
    """Compare each case's orders with all orders that have the same labels, per month and in total.

    The `other_*` columns cover orders that share a label with the case but are not part of it. Orders are
    pre-aggregated by label and month, so a label shared by many cases fans out to at most twelve rows per case.
    """
    has_label = isnotnull("asset_label")
    case_orders = tagged.filter(has_label & (col("documented_case") != NO_CASE))
    monthly_totals = collect_list(struct("order_month", "order_count", "total_value"))
    case_label_totals = (
        aggregate_totals(case_orders, "documented_case", "asset_label", "order_month")
        .groupBy("documented_case", "asset_label")
        .agg(monthly_totals.alias("own"))
    )
    by_label = aggregate_totals(
        orders.filter(has_label), "asset_label", "order_month"
    ).groupBy("asset_label")
    case_months = (
        join_lookup(
            case_label_totals,
            by_label.agg(monthly_totals.alias("scope")),
            ["asset_label"],
        )
        .unpivot("documented_case", ["own", "scope"], "part", "months")
        .select("documented_case", "part", inline("months"))
    )

    def subset_totals(subset: str, count_alias: str, value_alias: str) -> list[Column]:
        in_subset = col("part") == subset
        return [
            sum_or_zero(when(in_subset, col("order_count"))).alias(count_alias),
            money_sum(when(in_subset, col("total_value"))).alias(value_alias),
        ]

    grouping_sets = [["documented_case", "order_month"], ["documented_case"]]
    case_totals = case_months.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *subset_totals("scope", "order_count", "total_value"),
        *subset_totals("own", "confirmed_count", "confirmed_value"),
    )
    return with_global_aggregates(case_totals, *order_totals(), of=orders).select(
        *case_totals.columns,
        (col("order_count") - col("confirmed_count")).alias("other_count"),
        (col("total_value") - col("confirmed_value"))
        .cast(MONEY_TYPE)
        .alias("other_value"),
        percent(col("confirmed_value"), col("overall.total_value")).alias(
            "confirmed_pct"
        ),
    )
